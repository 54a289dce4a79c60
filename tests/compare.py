"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"width differs at {i}: {x} vs {y}"
        for j, (a, b) in enumerate(zip(x, y)):
            assert same(a, b, rel), f"row {i} col {j}: {a!r} != {b!r}\n got  {x}\n want {y}"
