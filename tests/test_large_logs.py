"""Steps that must hold and read little of a large equipment log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fabline.functions.columns import PROCESS_VALUES
from fabline.operators.relational import distinct_rows
from fabline.plans import analytics, equipment
from fabline.plans.capability import lot_cpk_bootstrap_interval
from fabline.sources.tables import Tables
from tests.conftest import data_root


def _log(spark, rows=40):
    """Passes of two machines made up for the test; every tenth row comes twice."""
    i = F.col("id")
    log = spark.range(rows).select(
        F.concat(F.lit("P"), i % 5).alias("material_id"), F.lit("C1").alias("process_code"), F.lit("U").alias("unit_name"),
        F.lit(None).cast("int").alias("log_num"), F.timestamp_add("MINUTE", i * 20, F.lit("2024-01-01").cast("timestamp_ntz")).alias("st_time"),
        F.concat(F.lit("E"), i % 2).alias("eqp_id"), *[(i * 1.0).alias(c) for c in PROCESS_VALUES], F.lit("x").alias("remark"))
    log = log.withColumn("end_time", F.timestamp_add("MINUTE", F.lit(5), F.col("st_time"))).withColumn("measured_dt", F.col("end_time"))
    return log.unionByName(log.where("temp_c % 10 = 0"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_read_from_storage_not_from_the_values(spark):
    rows = [("a", "f", 1.0), ("a", "g", 5.0), ("b", "f", 3.0), ("b", "h", 7.0), ("c", "h", 7.0)]
    long = spark.createDataFrame(rows, "material_id string, feature string, value double")
    cells, features = analytics.panel_cells(long)
    vectors, kept = analytics.standardized_vectors(cells, features, features, complete=False)
    assert kept == ["f"]                              # g and h never vary
    assert {r.material_id: list(r.features) for r in vectors.collect()} == {"a": [-1.0], "b": [1.0]}
    assert "Exchange" not in _plan(vectors) and "Aggregate" not in _plan(vectors)
    wide = long.unionByName(spark.createDataFrame([("a", "h", 1.0), ("b", "g", 1.0)], long.schema))
    cells, features = analytics.panel_cells(wide)
    vectors, kept = analytics.standardized_vectors(cells, features, features, complete=True)
    assert kept == ["f", "g", "h"]
    assert {r.material_id: list(r.features) for r in vectors.collect()} == {"a": [-1.0, 1.0, -1.0], "b": [1.0, -1.0, 1.0]}


def test_sessions_read_stored_passes_instead_of_the_log(spark):
    sessions = equipment.equipment_sessions(_log(spark))
    assert "temp_c" not in _plan(sessions)
    assert [tuple(r) for r in sessions.groupBy("eqp_id").agg(F.count("*"), F.sum("passes")).orderBy("eqp_id").collect()] == [
        ("E0", 20, 20), ("E1", 20, 20)]               # 35 idle minutes between the passes of a machine


def test_rework_compares_starts_not_whole_rows(spark):
    log = _log(spark).withColumn("process_label", F.lit("one"))
    rework = equipment.rework_passes(log.distinct())
    assert "remark" not in _plan(rework)
    assert {(r.material_id, r.unit_label, r.passes) for r in rework.collect()} == {(f"P{i}", "U", 8) for i in range(5)}


def test_rows_are_shuffled_before_they_are_compared(spark):
    log = _log(spark)
    for df in (distinct_rows(log), equipment.equipment_cycle_time(log), equipment.parameter_summary(log), equipment.late_arrivals(log)):
        below = _plan(df).rsplit("Exchange", 1)[1]
        assert "Aggregate" not in below
    assert distinct_rows(log).count() == 40
    signed = spark.createDataFrame([(0.0, None), (-0.0, None), (float("nan"), "a"), (float("nan"), "a")], "x double, `a.b` string")
    assert distinct_rows(signed).count() == 2


def test_control_limits_compare_shuffled_rows(spark):
    assert "REPARTITION_BY_COL" in _plan(equipment.parameter_control_violations(_log(spark)))


def test_lots_are_dealt_out_before_they_are_resampled(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    assert "REPARTITION_BY_NUM" in _plan(lot_cpk_bootstrap_interval(t.measurement_files, t.panels))


def test_first_rows_carry_no_column_twice(spark):
    from fabline.operators.relational import first_row_per_key
    df = spark.createDataFrame([("a", 2, 1.0, "x"), ("a", 1, None, "y"), ("a", 1, 3.0, "z"), ("b", None, None, "w")], "k string, t int, v double, w string")
    first = first_row_per_key(df, ["k"], ["t", "v"], ["t", "v", "w"])
    assert sorted(map(tuple, first.collect())) == [("a", 1, 3.0, "z"), ("b", None, None, "w")]
    plan = first._jdf.queryExecution().analyzed().toString()
    assert "_p0" in plan and "_p1" not in plan            # only w is no part of the order


def test_only_rows_outside_the_limits_are_compared(spark, monkeypatch):
    """Made-up log: a steady baseline, then usual values and one far off that comes twice."""
    import datetime as dt

    from fabline.functions.columns import PROCESS_VALUES
    from fabline.plans import equipment
    names = ["material_id", "process_code", "eqp_id", "unit_name", "st_time", *PROCESS_VALUES]
    row = lambda i, day, v: (f"P{i}", "C1", "E1", "U", dt.datetime(2024, 1, day, i % 24), v, *[None] * (len(PROCESS_VALUES) - 1))
    rows = [row(i, 2, 10.0 + i % 3) for i in range(40)] + [row(i, 20, 11.0) for i in range(50)] + [row(99, 21, 50.0)] * 2 + [row(98, 21, float("nan"))]
    log = spark.createDataFrame(rows, "material_id string, process_code string, eqp_id string, unit_name string, st_time timestamp_ntz, "
                                + ", ".join(f"{c} double" for c in names[5:]))
    compared, distinct = [], equipment.distinct_rows
    monkeypatch.setattr(equipment, "distinct_rows", lambda df: compared.append(df) or distinct(df))
    found = equipment.parameter_control_violations(log).collect()
    assert [(r.material_id, r.parameter, r.value) for r in found] == [("P99", PROCESS_VALUES[0], 50.0)]
    assert compared[-1].count() == 2
