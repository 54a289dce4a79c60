"""Capability of the distance process from measurement files.

Every job here starts from the binary file listing and decodes it with
:mod:`fabline.sources.measurement`.  Statistics are grouped aggregates; a
file's readings come from one input row, so the partial aggregate collapses
them before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabline.functions.columns import monday_of
from fabline.operators.capability import DEFAULT_USL, capability_state, merged_capability, process_capability, round_statistics
from fabline.session import materialize
from fabline.sources import measurement as M
from fabline.sources.tables import Tables


def exploded_distances(parsed: DataFrame, scale: float = 1000.0) -> DataFrame:
    """One row per reading in ``distances``, and one row with a NULL reading for a
    file that has none, so that it keeps its row."""
    return (parsed.select("path", "modification_time", "material_id", F.explode_outer("distances").alias("v"))
            .select("path", "modification_time", "material_id", (F.col("v") * F.lit(float(scale))).alias("value_um")))


def file_distances(files: DataFrame, scale: float = 1000.0) -> DataFrame:
    """:func:`exploded_distances` of each accepted file."""
    return exploded_distances(M.accepted_files(files, "distances"), scale)


def panel_capability(files: DataFrame, usl: float = DEFAULT_USL, scale: float = 1000.0) -> DataFrame:
    """Per accepted file: panel key, mean, sample deviation and Cpk, rounded
    to two decimals after Cpk is computed.  Two files of one panel give two rows."""
    stats = process_capability(file_distances(files, scale), ["path", "material_id"], "value_um", usl)
    return round_statistics(stats).select("path", "material_id", "mean", "stddev", "cpk")


def panel_file_stats(files: DataFrame, usl: float = DEFAULT_USL, scale: float = 1000.0) -> DataFrame:
    """One aggregate per panel over its accepted files: file count, first file
    time and the pooled statistics.  The spine and the pooled capability are
    both read from it, so a job that needs both parses the files once."""
    return panel_stats(file_distances(files, scale), usl)


def panel_stats(distances: DataFrame, usl: float = DEFAULT_USL) -> DataFrame:
    """The aggregate of :func:`panel_file_stats` over readings already parsed."""
    return process_capability(distances, ["material_id"], "value_um", usl,
                              extra=[F.countDistinct("path").alias("files"),
                                     F.min("modification_time").alias("first_file_time")])


def panel_capability_pooled(files: DataFrame, usl: float = DEFAULT_USL, scale: float = 1000.0,
                            stats: DataFrame | None = None) -> DataFrame:
    """Per panel, pooling the readings of all its accepted files; not rounded."""
    stats = stats if stats is not None else panel_file_stats(files, usl, scale)
    return stats.select("material_id", "files", "n", "mean", "stddev", "cpk")


def measurement_lines(files: DataFrame) -> DataFrame:
    """Accepted files as ragged rows of fields, one row per line."""
    return M.lines(files).select("path", "line_no", "fields", F.size("fields").cast("int").alias("n_fields"))


def measurement_readings(files: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Every name/value pair of accepted files, distances in micrometres."""
    return M.readings(files, scale).drop("modification_time")


def measurement_file_status(files: DataFrame) -> DataFrame:
    """Every listed file with its status and, when accepted, its reading count."""
    return M.file_status(files)


def measurement_daily_intake(files: DataFrame) -> DataFrame:
    """Measurement-file intake per day of arrival (modification time): files
    listed, files per status, and distance readings accepted, so that a run
    of rejected or misnamed files is seen the day it lands."""
    st = M.file_status(files, keep=["modification_time"]).withColumn("day", F.to_date("modification_time"))
    per_status = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in M.STATUSES]
    return st.groupBy("day").agg(F.count("*").alias("files"), *per_status,
                                 F.coalesce(F.sum("n_readings"), F.lit(0)).alias("readings"))


def measurement_folder_summary(spark: SparkSession, root: str, usl: float = DEFAULT_USL) -> DataFrame:
    """Files and capability of each folder below ``root`` that directly holds
    measurement files, so a bad measuring run shows by its folder.

    ``folder`` is relative to ``root``, '' for ``root`` itself.  Empty files count
    among ``files``; ``accepted`` ones give the readings.
    """
    folder = F.regexp_replace("path", "/?[^/]*$", "").alias("folder")
    tree = M.list_measurement_tree(spark, root)
    listed = tree.groupBy(folder).agg(F.count("*").alias("files"))
    stats = process_capability(file_distances(M.with_content(tree, root)).withColumn("folder", folder), ["folder"],
                               "value_um", usl, extra=[F.countDistinct("path").alias("accepted")])
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return listed.join(stats, "folder", "left").select(
        "folder", "files", none("accepted"), none("n").alias("readings"), "mean", "stddev", "cpk")


def panel_spine(files: DataFrame, panels: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Distinct panels with an accepted file, with their lot: the rows of every
    per-panel output."""
    stats = stats if stats is not None else panel_file_stats(files)
    return (stats.select("material_id", "files", "first_file_time")
            .join(panels.select("material_id", "lot_id"), "material_id", "left")
            .select("material_id", "lot_id", "files", "first_file_time"))


def _with_product(readings: DataFrame, panels: DataFrame, lots: DataFrame, how: str = "inner") -> DataFrame:
    keyed = panels.select("material_id", "lot_id").join(lots.select("lot_id", "product_code"), "lot_id", "left")
    return readings.join(keyed, "material_id", how)


def lot_capability(files: DataFrame, panels: DataFrame, usl: float = DEFAULT_USL) -> DataFrame:
    """Capability of each lot from all distance readings of its known panels."""
    r = distance_values(files).join(panels.select("material_id", "lot_id"), "material_id")
    stats = process_capability(r, ["lot_id"], "value_um", usl, extra=[
        F.countDistinct("material_id").alias("panels"),
        F.min("value_um").alias("min_um"), F.max("value_um").alias("max_um")])
    return stats.select("lot_id", "panels", "n", "mean", "stddev", "min_um", "max_um", "cpk")


def distance_values(files: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Non-null distance readings of accepted files."""
    return file_distances(files, scale).where(F.col("value_um").isNotNull())


def product_weekly_capability(files: DataFrame, panels: DataFrame, lots: DataFrame,
                              usl: float = DEFAULT_USL) -> DataFrame:
    """Weekly (Monday-based) capability per product, dated by file modification time."""
    r = _with_product(distance_values(files), panels, lots).withColumn(
        "week_start", monday_of("modification_time"))
    stats = process_capability(r.where(F.col("product_code").isNotNull()),
                               ["product_code", "week_start"], "value_um", usl,
                               extra=[F.countDistinct("material_id").alias("panels")])
    return stats.select("product_code", "week_start", "panels", "n", "mean", "stddev", "cpk")


def readings_above_limit(files: DataFrame, usl: float = DEFAULT_USL) -> DataFrame:
    """Out-of-spec readings per panel."""
    return (distance_values(files).groupBy("material_id").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("value_um") > usl, 1)).alias("above"),
        F.max("value_um").alias("max_um"))
        .withColumn("share", F.col("above") / F.col("n"))
        .select("material_id", "n", "above", "share", "max_um"))


def reading_histogram(files: DataFrame, panels: DataFrame, lots: DataFrame, width: float = 0.5) -> DataFrame:
    """Fixed-width histogram of readings per product."""
    r = _with_product(distance_values(files), panels, lots).where(F.col("product_code").isNotNull())
    r = r.withColumn("bin_start", F.floor(F.col("value_um") / width) * F.lit(width))
    return (r.groupBy("product_code", "bin_start").agg(
        F.count("*").alias("readings"), F.countDistinct("material_id").alias("panels"))
        .select("product_code", F.col("bin_start").cast("double"), "readings", "panels"))


def capability_by_reading_kind(files: DataFrame, panels: DataFrame, lots: DataFrame) -> DataFrame:
    """Summary of every measurement name family (name without trailing digits), unscaled."""
    from fabline.functions.columns import DECIMAL_NUMBER
    r = (M.readings(files).where(F.col("raw_value").rlike(DECIMAL_NUMBER))
         .withColumn("family", F.regexp_replace("name", "[0-9]+$", ""))
         .where(F.col("family") != "")
         .withColumn("v", F.col("raw_value").try_cast("double")))
    r = _with_product(r, panels, lots, how="left")
    return (r.groupBy("product_code", "family").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value")))


def remeasured_panels(files: DataFrame) -> DataFrame:
    """Panels with two or more accepted files and how far their rounded means differ."""
    stats = process_capability(file_distances(files), ["path", "material_id", "modification_time"], "value_um")
    cap = round_statistics(stats)
    g = cap.groupBy("material_id").agg(
        F.count("*").alias("files"), F.min("mean").alias("min_mean"), F.max("mean").alias("max_mean"),
        F.max(F.struct("modification_time", "path")).getField("path").alias("latest_path"))
    return (g.where(F.col("files") >= 2)
            .withColumn("spread", F.col("max_mean") - F.col("min_mean"))
            .select("material_id", "files", "min_mean", "max_mean", "spread", "latest_path"))


def first_panels_by_key(files: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` capability rows with the smallest (material_id, path): a top-n report."""
    cap = panel_capability(files)
    w = Window.orderBy("material_id", "path")
    top = cap.orderBy("material_id", "path").limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "material_id", "path", "mean", "stddev", "cpk")


def approx_distance_quantiles(files: DataFrame, panels: DataFrame, lots: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per product, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy), so memory does not grow with the readings.
    """
    r = _with_product(distance_values(files), panels, lots).where(F.col("product_code").isNotNull())
    q = F.percentile_approx("value_um", [0.1, 0.5, 0.9], accuracy)
    return (r.groupBy("product_code").agg(F.count("*").alias("n"), q.alias("q"))
            .select("product_code", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def low_capability_panels(files: DataFrame, panels: DataFrame, lots: DataFrame,
                          threshold: float = 1.33) -> DataFrame:
    """Pooled panels whose Cpk is below ``threshold`` or undefined."""
    pooled = panel_capability_pooled(files).where(F.col("cpk").isNull() | (F.col("cpk") < threshold))
    keyed = panels.select("material_id", "lot_id").join(lots.select("lot_id", "product_code"), "lot_id", "left")
    return (pooled.join(keyed, "material_id", "left")
            .withColumn("reason", F.when(F.col("cpk").isNull(), "undefined").otherwise("below"))
            .select("material_id", "lot_id", "product_code", "mean", "cpk", "reason"))


def lot_cpk_bootstrap_interval(files: DataFrame, panels: DataFrame, usl: float = DEFAULT_USL,
                               replicates: int = 200, level: float = 0.95, seed: int = 7) -> DataFrame:
    """Percentile confidence interval of each lot's Cpk by a Poisson panel bootstrap.

    Readings of one panel are correlated, so panels are resampled as clusters:
    each panel's sums enter replicate ``b`` with a Poisson(1) weight drawn from
    a hash of (panel, b, seed).  The work is panels x replicates rows, computed
    with plain aggregates; no group is collected anywhere.  Files are parsed once,
    into one stored row of sums per panel.
    """
    states = materialize(capability_state(distance_values(files), ["material_id"], "value_um")
                         .join(panels.select("material_id", "lot_id"), "material_id"), "panel-states")
    point = merged_capability(states, ["lot_id"], usl).select("lot_id", "n", "cpk")
    s = F.col("n") * F.col("mean")
    per_panel = states.select("lot_id", "material_id", F.col("n").alias("k"), s.alias("s"), (F.col("squares") + s * F.col("mean")).alias("ss"))
    # Each task resamples lots of its own, so it keeps sums of few lots at a time.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = per_panel.repartition(tasks, "lot_id").withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = (F.pmod(F.xxhash64("material_id", "b", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    # Inverse CDF of Poisson(1) at u.
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507297]
    w = F.lit(7)
    for k in reversed(range(len(cdf))):
        w = F.when(u < cdf[k], F.lit(k)).otherwise(w)
    b = b.withColumn("w", w)
    rep = b.groupBy("lot_id", "b").agg(
        F.sum(F.col("w") * F.col("k")).alias("n"), F.sum(F.col("w") * F.col("s")).alias("s"),
        F.sum(F.col("w") * F.col("ss")).alias("ss"))
    mean = F.col("s") / F.col("n")
    var = (F.col("ss") - F.col("n") * mean * mean) / (F.col("n") - 1)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    rep = rep.where(F.col("n") >= 2).withColumn(
        "cpk_b", F.when(sd > 0, (F.lit(usl) - mean) / (sd * 3)))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = rep.groupBy("lot_id").agg(
        F.percentile("cpk_b", lo).alias("cpk_low"), F.percentile("cpk_b", hi).alias("cpk_high"),
        F.count("cpk_b").alias("replicates"))
    return point.join(ci, "lot_id", "left").select("lot_id", "n", "cpk", "cpk_low", "cpk_high", "replicates")


# --- jobs over a data folder -------------------------------------------------

def panel_capability_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_capability(Tables(spark, root).measurement_files)


def panel_capability_pooled_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_capability_pooled(Tables(spark, root).measurement_files)


def measurement_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return measurement_lines(Tables(spark, root).measurement_files)


def measurement_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return measurement_readings(Tables(spark, root).measurement_files)


def measurement_file_status_job(spark: SparkSession, root: str) -> DataFrame:
    return measurement_file_status(Tables(spark, root).measurement_files)


def measurement_daily_intake_job(spark: SparkSession, root: str) -> DataFrame:
    return measurement_daily_intake(Tables(spark, root).measurement_files)


def panel_spine_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return panel_spine(t.measurement_files, t.panels)


def lot_capability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lot_capability(t.measurement_files, t.panels)


def product_weekly_capability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_weekly_capability(t.measurement_files, t.panels, t.lots)


def readings_above_limit_job(spark: SparkSession, root: str) -> DataFrame:
    return readings_above_limit(Tables(spark, root).measurement_files)


def reading_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reading_histogram(t.measurement_files, t.panels, t.lots)


def capability_by_reading_kind_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capability_by_reading_kind(t.measurement_files, t.panels, t.lots)


def remeasured_panels_job(spark: SparkSession, root: str) -> DataFrame:
    return remeasured_panels(Tables(spark, root).measurement_files)


def first_panels_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    return first_panels_by_key(Tables(spark, root).measurement_files)


def approx_distance_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_distance_quantiles(t.measurement_files, t.panels, t.lots)


def low_capability_panels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return low_capability_panels(t.measurement_files, t.panels, t.lots)


def lot_cpk_bootstrap_interval_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lot_cpk_bootstrap_interval(t.measurement_files, t.panels)
