"""Incremental maintenance of the stored panel feature table.

A run reads the input folders (measurement file rows and operation log
rows, as they land) and finds the inputs it has not processed yet.  New
measurement files are parsed and their readings stored; older ones are never
parsed again.  Then the features of the touched panels are computed anew: those
with a new file, and those of lots with new log entries.  They are appended under
the run's number, and a reader takes each panel's row from its latest run.  Only
then are the inputs recorded as processed.

A run stopped at any point leaves its inputs unrecorded, so the next run has the
same number, replaces what the stopped one wrote and reaches the same table; a
run with no new input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabline.plans.capability import exploded_distances, panel_stats
from fabline.plans.features import FEATURE_COLUMNS, features_of_stats
from fabline.plans.operations import DEFAULT_CUTOFF, operation_wait_times
from fabline.sources import measurement as M
from fabline.streaming.stores import _exists, _overwrite, latest_version

RUN = "run"


def _sources(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def upsert_panel_features(spark: SparkSession, files_dir: str, op_log_dir: str, panels: DataFrame,
                          lots: DataFrame, product_specs: DataFrame, store: str,
                          cutoff: str = DEFAULT_CUTOFF) -> int:
    """One incremental run; returns the number of panels computed anew."""
    table, readings, progress = f"{store}/table", f"{store}/readings", f"{store}/progress"
    files = _sources(spark.read.parquet(files_dir))
    op_log = _sources(spark.read.parquet(op_log_dir))
    run = 0
    new_files, new_ops = files, op_log
    if _exists(spark, progress):
        done = spark.read.schema(f"source_file string, {RUN} int").parquet(progress)
        run = done.agg(F.coalesce(F.max(RUN), F.lit(-1))).first()[0] + 1
        new_files = files.join(done, "source_file", "left_anti")
        new_ops = op_log.join(done, "source_file", "left_anti")
    sources = new_files.select("source_file").unionByName(new_ops.select("source_file")).distinct()
    if sources.isEmpty():
        return 0
    parsed = M.accepted_files(new_files, "distances").select("path", "modification_time", "material_id", "distances")
    parsed = parsed.withColumn(RUN, F.lit(run))
    _overwrite(parsed, readings, [RUN])
    known = spark.read.schema(parsed.schema).parquet(readings).where(F.col(RUN) <= run)
    touched = (known.where(F.col(RUN) == run).select("material_id").unionByName(
        panels.join(new_ops.select("lot_id").distinct(), "lot_id", "left_semi").select("material_id")).distinct())
    own_panels = panels.join(touched, "material_id", "left_semi")
    ops = op_log.drop("source_file").join(own_panels.select("lot_id").distinct(), "lot_id", "left_semi")
    stats = panel_stats(exploded_distances(known.join(touched, "material_id", "left_semi")))
    features = features_of_stats(stats, own_panels, lots, product_specs, operation_wait_times(ops, cutoff))
    features = features.withColumn(RUN, F.lit(run))
    _overwrite(features, table, [RUN])
    _overwrite(sources.withColumn(RUN, F.lit(run)), progress, [RUN])
    return spark.read.schema(features.schema).parquet(table).where(F.col(RUN) == run).count()


def read_features(spark: SparkSession, store: str) -> DataFrame:
    return latest_version(spark.read.parquet(f"{store}/table"), "material_id", RUN).select(*FEATURE_COLUMNS)
