"""Ordered scans (sessions, busy time, overlaps) against direct Python loops."""

import collections
import datetime as dt
import os

from fabline.plans import equipment as E
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root
from tests.plain import load

import pytest

FOLDERS = ["sf0.01", "odd"]


def _distinct_rows(root):
    seen, out = set(), []
    for r in load(root, "process_log"):
        key = tuple((k, "nan" if isinstance(v, float) and v != v else v) for k, v in r.items())
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions(spark, folder):
    root = os.path.join(data_root(), folder)
    gap = dt.timedelta(minutes=30)
    by_eqp = collections.defaultdict(list)
    for r in _distinct_rows(root):
        if r["st_time"] is not None:
            by_eqp[r["eqp_id"]].append((r["st_time"], r["end_time"] or r["st_time"], r["material_id"].strip()))
    want = []
    for eqp, ps in by_eqp.items():
        ps.sort()
        cur, reach = None, None
        for st, end, k in ps:
            if cur is None or st > reach + gap:
                if cur:
                    want.append((eqp, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [st, end, 0, set()]
                reach = end
            cur[1] = max(cur[1], end)
            cur[2] += 1
            cur[3].add(k)
            reach = max(reach, end)
        want.append((eqp, cur[0], cur[1], cur[2], len(cur[3])))
    assert_same_rows(rows_of_spark(E.equipment_sessions_job(spark, root)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_utilization(spark, folder):
    root = os.path.join(data_root(), folder)
    per = collections.defaultdict(list)
    for r in _distinct_rows(root):
        s, e = r["st_time"], r["end_time"]
        if s is not None and e is not None and e > s:
            per[r["eqp_id"]].append((s, e))
    want = []
    for eqp, iv in per.items():
        iv.sort()
        merged = []
        for s, e in iv:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        busy = collections.defaultdict(float)
        for s, e in merged:
            d = s.date()
            while dt.datetime.combine(d, dt.time()) < e:
                a = max(s, dt.datetime.combine(d, dt.time()))
                b = min(e, dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
                if b > a:
                    busy[d] += (b - a).total_seconds()
                d += dt.timedelta(days=1)
        starts = collections.Counter(s.date() for s, _ in iv)
        for d, b in busy.items():
            want.append((eqp, d, b, b / 86400, starts[d]))
    assert_same_rows(rows_of_spark(E.equipment_daily_utilization_job(spark, root)), want, rel=1e-9)


def test_approx_distinct_within_allowed_error(spark):
    ROOT = os.path.join(data_root(), "sf0.01")
    exact = collections.defaultdict(set)
    passes = collections.Counter()
    for r in load(ROOT, "process_log"):
        if r["st_time"] is not None:
            k = (r["eqp_id"], r["st_time"].date())
            exact[k].add(r["material_id"].strip(" \t　"))
            passes[k] += 1
    got = rows_of_spark(E.approx_distinct_panels_per_eqp_job(spark, ROOT))
    assert len(got) == len(exact)
    worst = [abs(a - len(exact[(e, d)])) / len(exact[(e, d)]) for e, d, p, a in got]
    assert all(p == passes[(e, d)] for e, d, p, _ in got)
    assert max(worst) <= 0.10 and sum(w <= 0.05 for w in worst) >= 0.95 * len(worst)
