"""Measurement-file jobs against a plain-Python statement of the same rules."""

import collections

import pytest

from fabline.plans import capability as C
from tests import plain
from tests.compare import assert_same_rows, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_status(spark, folder):
    root = _root(folder)
    want = []
    for f in plain.load(root, "measurement_files"):
        st, key, fields = plain.classify(f["path"], f["length"], f["content"])
        n = len(plain.distances(fields)) if st == "accepted" else None
        want.append((f["path"], key, st, n))
    got = rows_of_spark(C.measurement_file_status_job(spark, root))
    assert_same_rows(got, want)
    assert {r[2] for r in want} >= {"accepted"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_panel_capability(spark, folder):
    root = _root(folder)
    want = []
    for f, key, fields in plain.accepted(root):
        m, s, c = plain.stats(plain.distances(fields))
        want.append((f["path"], key, plain.r2(m), plain.r2(s), plain.r2(c)))
    got = {r[0]: r for r in rows_of_spark(C.panel_capability_job(spark, root))}
    assert len(got) == len(want)
    for w in want:
        g = got[w[0]]
        assert g[1] == w[1]
        for a, b in zip(g[2:], w[2:]):
            # Rounded values may differ by one step only at exact ties of the
            # summation order.
            assert plain.isclose(a, b, 0.0101), (g, w)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lines_and_readings(spark, folder):
    root = _root(folder)
    lines, prs = [], []
    for f, key, fields in plain.accepted(root):
        for i, fl in enumerate(fields, start=1):
            lines.append((f["path"], i, tuple(fl), len(fl)))
        for no, pn, name, value in plain.pairs(fields):
            dist = name.startswith("距離")
            prs.append((f["path"], no, pn, key, name, value, dist, float(value) * 1000 if dist else None))
    assert_same_rows(rows_of_spark(C.measurement_lines_job(spark, root)), lines)
    assert_same_rows(rows_of_spark(C.measurement_readings_job(spark, root)), prs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pooled_and_lot_capability(spark, folder):
    root = _root(folder)
    by_panel = collections.defaultdict(list)
    files = collections.Counter()
    for f, key, fields in plain.accepted(root):
        by_panel[key] += plain.distances(fields)
        files[key] += 1
    want = [(k, files[k], len(v), *plain.stats(v)) for k, v in by_panel.items()]
    assert_same_rows(rows_of_spark(C.panel_capability_pooled_job(spark, root)), want, rel=1e-9)

    lot_of = {p["material_id"]: p["lot_id"] for p in plain.load(root, "panels")}
    by_lot = collections.defaultdict(list)
    panels = collections.defaultdict(set)
    for k, v in by_panel.items():
        if k in lot_of and v:
            by_lot[lot_of[k]] += v
            panels[lot_of[k]].add(k)
    want = []
    for lot, v in by_lot.items():
        m, s, c = plain.stats(v)
        want.append((lot, len(panels[lot]), len(v), m, s, min(v), max(v), c))
    assert_same_rows(rows_of_spark(C.lot_capability_job(spark, root)), want, rel=1e-9)


def test_first_panels_by_key_is_a_prefix_of_the_sorted_rows(spark):
    root = _root("sf0.01")
    allrows = sorted(rows_of_spark(C.panel_capability_job(spark, root)), key=lambda r: (r[1], r[0]))
    top = rows_of_spark(C.first_panels_by_key_job(spark, root))
    assert [r[0] for r in top] == list(range(1, 11))
    assert [(r[1], r[2]) for r in top] == [(r[1], r[0]) for r in allrows[:10]]


def test_quantiles_within_allowed_rank_error(spark):
    root = _root("sf0.01")
    import bisect
    lot_prod = {r["lot_id"]: r["product_code"] for r in plain.load(root, "lots")}
    prod = {p["material_id"]: lot_prod.get(p["lot_id"]) for p in plain.load(root, "panels")}
    vals = collections.defaultdict(list)
    for f, key, fields in plain.accepted(root):
        if prod.get(key):
            vals[prod[key]] += plain.distances(fields)
    got = rows_of_spark(C.approx_distance_quantiles_job(spark, root))
    assert {r[0] for r in got} == set(vals)
    for code, n, *ps in got:
        v = sorted(vals[code])
        assert n == len(v)
        for p, q in zip((0.1, 0.5, 0.9), ps):
            lo, hi = bisect.bisect_left(v, q), bisect.bisect_right(v, q)
            assert lo / n <= p + 0.01 + 1e-9 and hi / n >= p - 0.01 - 1e-9, (code, p, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_intake(spark, folder):
    from fabline.sources.measurement import STATUSES
    root = _root(folder)
    per_day = collections.defaultdict(lambda: collections.Counter())
    for f in plain.load(root, "measurement_files"):
        st, key, fields = plain.classify(f["path"], f["length"], f["content"])
        d = f["modification_time"].date()
        per_day[d]["files"] += 1
        per_day[d][st] += 1
        if st == "accepted":
            per_day[d]["readings"] += len(plain.distances(fields))
    want = [(d, c["files"], *[c[s] for s in STATUSES], c["readings"]) for d, c in per_day.items()]
    assert_same_rows(rows_of_spark(C.measurement_daily_intake_job(spark, root)), want)


def test_tree_is_listed_at_any_depth(spark, tmp_path):
    from fabline.sources import measurement as M
    files = {"F1.csv": b"x", "a/F 2%.csv": b"", "a/b/c/Fé.csv": b"yz", "a/b/f3.csv": b"n", "a/F4.CSV": b"n", "_a/F5.csv": b"n", "a/.F6.csv": b"n"}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "empty").mkdir()
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        found = {r.path: (r.length, bytes(r.content)) for r in M.read_measurement_tree(spark, root).collect()}
        assert found == {p: (len(files[p]), files[p]) for p in ("F1.csv", "a/b/c/Fé.csv")}
        assert {r.path for r in M.list_measurement_tree(spark, root).collect()} == {*found, "a/F 2%.csv"}


def test_files_are_parsed_some_at_a_time():
    import pandas as pd

    from fabline.sources import measurement
    n = 2 * measurement.FILES_AT_ONCE + 1
    content = b"\xff\xfe" + "距離1\t0.5\r\n".encode("utf-16-le")
    batch = pd.DataFrame({"path": [str(i) for i in range(n)], "content": [content] * n})
    found = list(measurement._parser(["status", "distances"])(iter([batch])))
    assert [len(b) for b in found] == [measurement.FILES_AT_ONCE] * 2 + [1]
    assert found[2].to_dict("records") == [{"path": str(n - 1), "status": "accepted", "distances": [0.5]}]


def test_line_text_is_dropped_file_by_file_unless_asked_for(monkeypatch):
    import weakref

    import pandas as pd

    from fabline.sources import measurement
    texts, held = [], []

    class Text(list):
        pass

    def parse(raw):
        held.append(sum(t() is not None for t in texts))
        text = Text()
        texts.append(weakref.ref(text))
        return "accepted", "\t", text, 0, []

    monkeypatch.setattr(measurement, "parse_file", parse)
    batch = pd.DataFrame({"path": [str(i) for i in range(50)], "content": [b""] * 50})
    assert sum(len(b) for b in measurement._parser(["status", "distances"])(iter([batch]))) == 50
    assert max(held) <= 1
