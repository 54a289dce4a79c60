"""Properties: results do not depend on row order or partitioning; waits are
positive or NULL; wide tables have exactly the spine's rows.  Inputs are made
up by hypothesis for the tests."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fabline.plans import operations as O
from fabline.plans import process_log as P
from fabline.plans.capability import panel_spine
from fabline.sources.tables import Tables
from tests.conftest import data_root

OP_SCHEMA = ("lot_id bigint, entry_date date, entry_time string, kind string, op_no bigint, op_name string, "
             "operator_id string, remark string, loaded_at timestamp_ntz")

entry = st.tuples(
    st.integers(1, 3), st.integers(8, 12), st.integers(0, 23), st.integers(0, 59),
    st.sampled_from(["OPST", "COMP", "HOLD", "opst"]), st.integers(1, 5))


def _frame(spark, rows):
    data = [(lot, dt.date(2024, 1, d), f"{h}:{m:02d}:00", k, 10 * op, f"OP{op}", "W", None, dt.datetime(2024, 1, d))
            for lot, d, h, m, k, op in rows]
    return spark.createDataFrame(data, OP_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(entry, min_size=1, max_size=60), st.integers(1, 7), st.randoms())
def test_waits_ignore_order_and_partitioning(spark, rows, parts, rnd):
    a = _frame(spark, rows)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    b = _frame(spark, shuffled).repartition(parts)
    wa = sorted(tuple(r) for r in O.operation_wait_times(a, "2024-01-11").collect())
    wb = sorted(tuple(r) for r in O.operation_wait_times(b, "2024-01-11").collect())
    assert wa == wb
    assert all(r[4] is None or r[4] > 0 for r in wa)
    assert all((r[3] is None) == (r[4] is None) for r in wa)


def test_wide_tables_have_the_spine_rows(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    spine = panel_spine(t.measurement_files, t.panels)
    fp = P.first_pass_per_unit(P.clean_log(t))
    wide = P.widen_all_processes(fp, spine)
    assert wide.count() == spine.count() == wide.select("material_id").distinct().count()
    one = P.widen_process_log(fp, spine, "C12")
    assert one.count() == spine.count()
    assert one.join(spine, "material_id", "left_anti").count() == 0


def test_first_pass_ignores_partitioning(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    clean = P.clean_log(t)
    a = sorted(map(tuple, P.first_pass_per_unit(clean).collect()), key=repr)
    b = sorted(map(tuple, P.first_pass_per_unit(clean.repartition(5, F.col("eqp_id"))).collect()), key=repr)
    assert a == b
