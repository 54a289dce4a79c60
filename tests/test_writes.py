"""The datasets the jobs write: per-process logs, quarantine and validation splits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fabline.functions.columns import LEAD_COLUMNS
from fabline.plans import operations as O
from fabline.plans import process_log as P
from fabline.plans import quality as Q
from fabline.sources.published import published
from fabline.sources.tables import Tables
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def test_per_process_datasets_drop_empty_columns_and_lead(spark):
    t = Tables(spark, ROOT)
    clean = P.clean_log(t)
    out = tempfile.mkdtemp(prefix="pp-")
    manifest = P.write_per_process(clean, out)
    labels = {r.process_code: r.label for r in t.process_labels.collect()}
    assert {m["process_code"] for m in manifest} == {r[0] for r in clean.select("process_code").distinct().collect()}
    for m in manifest:
        assert m["path"].endswith("/" + P.dataset_folder(m["process_code"], labels.get(m["process_code"], m["process_code"])))
        df = spark.read.parquet(m["path"])
        assert df.columns[:len(LEAD_COLUMNS)] == list(LEAD_COLUMNS)
        part = clean.where(F.col("process_code") == m["process_code"])
        for c in P.CLEAN_COLUMNS:
            if c in LEAD_COLUMNS or c in ("process_code", "process_label"):
                continue
            has_value = part.where(F.col(c).isNotNull()).limit(1).count() > 0
            assert (c in df.columns) == has_value, (m["process_code"], c)
        assert df.count() == part.count()
    c03 = spark.read.parquet([m["path"] for m in manifest if m["process_code"] == "C03"][0])
    assert "log_num" not in c03.columns


def test_quarantine_split_is_complete(spark):
    t = Tables(spark, ROOT)
    out = tempfile.mkdtemp(prefix="q-")
    Q.write_quarantine(t.process_log, t.panels, out)
    valid = spark.read.parquet(f"{out}/valid")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() + bad.count() == t.process_log.count()
    assert set(valid.columns) >= {"process_code", "day"}
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_validation_split_is_complete(spark):
    t = Tables(spark, ROOT)
    acc = O.accepted_entries(t.op_log, t.lots)
    rej = O.op_log_validation(t.op_log, t.lots)
    assert acc.count() + rej.count() == t.op_log.count()
    assert acc.where(F.col("entry_ts").isNull()).count() == 0


def test_lot_waits_wide_matches_long_waits(spark):
    t = Tables(spark, ROOT)
    long = {(r.lot_id, r.op_no): r.wait_s for r in O.operation_wait_times(t.op_log).collect()}
    wide = O.lot_waits_wide(t.op_log)
    ops = sorted({op for _, op in long})
    assert wide.columns == ["lot_id", *[f"wait_{o}" for o in ops]]
    rows = wide.collect()
    assert len(rows) == len({lot for lot, _ in long})
    for r in rows:
        for o in ops:
            assert r[f"wait_{o}"] == long.get((r.lot_id, o))


def test_equal_labels_and_numeric_codes_stay_apart(spark, tmp_path):
    """Two processes with one label, one with a code of digits (made up for the test)."""
    from fabline.plans import process_log as P
    from pyspark.sql import functions as F
    base = spark.range(3).select(F.concat(F.lit("P"), "id").alias("material_id"), F.lit(1.5).alias("temp_c"))
    rows = base.withColumn("process_code", F.lit("003")).unionByName(base.withColumn("process_code", F.lit("012")))
    rows = rows.withColumn("process_label", F.lit("Drill"))
    back = P.read_per_process(spark, P.write_per_process(rows, str(tmp_path)), rows)
    assert sorted((r.process_code, r.material_id) for r in back.collect()) == [(c, f"P{i}") for c in ("003", "012") for i in range(3)]


def test_readers_see_the_old_or_the_new_delivery(spark, tmp_path):
    """A rerun that fails after its first datasets leaves the old delivery in place (rows made up for the test)."""
    root = str(tmp_path / "out")
    assert published(spark, root) == []

    def rows(value: float):
        base = spark.range(3).select(F.concat(F.lit("P"), "id").alias("material_id"), F.lit(value).alias("temp_c"))
        both = base.withColumn("process_code", F.lit("A")).unionByName(base.withColumn("process_code", F.lit("B")))
        return both.withColumn("process_label", F.lit("Drill"))

    def seen() -> set:
        back = P.read_per_process(spark, published(spark, root), rows(0.0))
        return {(r.process_code, r.temp_c) for r in back.collect()}

    P.write_per_process(rows(1.0), root)
    assert seen() == {("A", 1.0), ("B", 1.0)}
    old, write_all = P.read_per_process(spark, published(spark, root), rows(0.0)), P.run_concurrently

    def first_only(write, items):
        write_all(write, items[:1])
        assert seen() == {("A", 1.0), ("B", 1.0)}
        raise RuntimeError("lost in the middle of the run")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(P, "run_concurrently", first_only)
        P.write_per_process(rows(2.0), root)
    assert seen() == {("A", 1.0), ("B", 1.0)}
    P.write_per_process(rows(3.0), root)
    assert seen() == {("A", 3.0), ("B", 3.0)}
    assert {r.temp_c for r in old.collect()} == {1.0}
