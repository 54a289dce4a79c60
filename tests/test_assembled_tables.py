"""Tables assembled from first passes, features and readings, cell by cell against plain Python."""

import collections
import re

import pytest

from fabline.functions.columns import PROCESS_VALUES
from fabline.plans import capability as C
from fabline.plans import process_log as P
from tests import plain
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def long_values(spark, sf0001):
    """Expected values of measured panels: (panel, process, unit label, column) -> value."""
    measured = {key for _, key, _ in plain.accepted(sf0001)}
    first = P.first_pass_per_unit_job(spark, sf0001).collect()
    return {(r.material_id, r.process_code, r.unit_label, c): r[c] for r in first for c in PROCESS_VALUES
            if r.material_id in measured and r[c] is not None}


def test_reading_families(spark, sf0001):
    lots = {r["lot_id"]: r["product_code"] for r in plain.load(sf0001, "lots")}
    product = {r["material_id"]: lots.get(r["lot_id"]) for r in plain.load(sf0001, "panels")}
    groups = collections.defaultdict(list)
    for _, key, fields in plain.accepted(sf0001):
        for _, _, name, value in plain.pairs(fields):
            if (family := re.sub("[0-9]+$", "", name)) and plain.DECIMAL.fullmatch(value):
                groups[product.get(key), family].append(float(value))
    want = [(*k, len(v), *plain.stats(v)[:2], min(v), max(v)) for k, v in groups.items()]
    assert len({k[1] for k in groups}) > 1
    assert_same_rows(rows_of_spark(C.capability_by_reading_kind_job(spark, sf0001)), want, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_remeasured_panels(spark, sf001, odd, folder):
    root = odd if folder == "odd" else sf001
    times = {r["path"]: r["modification_time"] for r in plain.load(root, "measurement_files")}
    by_panel = collections.defaultdict(list)
    for r in C.panel_capability_job(spark, root).collect():
        by_panel[r.material_id].append(r)
    want = []
    for key, rows in by_panel.items():
        if len(rows) > 1:
            means = [r["mean"] for r in rows if r["mean"] is not None]
            low, high = (min(means), max(means)) if means else (None, None)
            want.append((key, len(rows), low, high, high - low if means else None, max((times[r.path], r.path) for r in rows)[1]))
    assert want
    assert_same_rows(rows_of_spark(C.remeasured_panels_job(spark, root)), want)


def test_long_values(spark, sf0001, long_values):
    got = {(r.material_id, r.process_code, r.unit_label, r.column_name): r.value
           for r in P.all_process_values_long_job(spark, sf0001).collect()}
    assert got == long_values and len(got) > 100
