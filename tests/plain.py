"""Plain-Python statements of the measurement-file rules, used as a brute-force
check of the Spark jobs on small tables."""

from __future__ import annotations

import math
import re
import statistics

import numpy as np
import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def load(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def classify(path: str, length: int, content: bytes):
    """(status, material_id, lines as field lists or None, separator)."""
    base = path.rsplit("/", 1)[-1]
    named = base.startswith("F") and base.endswith(".csv")
    key = ((path.split("/", 1)[0] if "/" in path else "") + path[-8:-4]) if named else None
    if not named:
        return "ignored_name", None, None
    if length == 0:
        return "empty", key, None
    if content[:2] == b"\xff\xfe":
        codec = "utf-16-le"
    elif content[:2] == b"\xfe\xff":
        codec = "utf-16-be"
    else:
        return "no_bom", key, None
    try:
        text = content[2:].decode(codec)
    except UnicodeDecodeError:
        return "undecodable", key, None
    lines = re.split(r"\r\n|\r|\n", text) if text else []
    if lines and text and re.search(r"(\r\n|\r|\n)$", text):
        lines = lines[:-1]
    if not lines:
        return "no_separator", key, None
    if len(lines[0].split("\t")) > 1:
        sep = "\t"
    elif len(lines[0].split(" ")) > 1:
        sep = " "
    else:
        return "no_separator", key, None
    fields = [[] if ln == "" else ln.split(sep) for ln in lines]
    for f in fields:
        if len(f) in (2, 4):
            for i in range(0, len(f), 2):
                if f[i].startswith("距離") and not DECIMAL.fullmatch(f[i + 1]):
                    return "non_numeric", key, None
    return "accepted", key, fields


def pairs(fields):
    for no, f in enumerate(fields, start=1):
        if len(f) in (2, 4):
            yield no, 1, f[0], f[1]
            if len(f) == 4:
                yield no, 2, f[2], f[3]


def distances(fields):
    return [float(v) * 1000 for _, _, n, v in pairs(fields) if n.startswith("距離")]


def stats(vals, usl=13.5):
    mean = statistics.fmean(vals) if vals else None
    sd = statistics.stdev(vals) if len(vals) >= 2 else None
    cpk = (usl - mean) / (3 * sd) if sd else None
    return mean, sd, cpk


def r2(x):
    return None if x is None else float(np.rint(x * 100) / 100)


def accepted(root):
    out = []
    for f in load(root, "measurement_files"):
        st, key, fields = classify(f["path"], f["length"], f["content"])
        if st == "accepted":
            out.append((f, key, fields))
    return out


def isclose(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
