"""Inspection verdicts, data reconciliation and ingest validation.

Verdict reports use each panel's final inspection; machine-linked reports
use the machine of the panel's first pass through each process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabline.functions.columns import PROCESS_VALUES, day_of, from_micros, micros_of, row_digest, strip_key
from fabline.functions.sqltext import strip_sql
from fabline.operators.capability import DEFAULT_USL, capability_state, merged_capability
from fabline.operators.relational import bucketed_prefix, distinct_rows, first_row_per_key
from fabline.plans.capability import distance_values, panel_capability_pooled
from fabline.plans.operations import usable_entries
from fabline.plans.process_log import CLEAN_SQL_CTE, clean_log
from fabline.session import materialize, storage_dir
from fabline.sources import measurement as M
from fabline.sources.tables import Tables


def latest_verdict(inspections: DataFrame) -> DataFrame:
    """Each inspected panel's final verdict (latest time, then largest id)."""
    best = F.max(F.struct("inspected_at", "inspection_id", "verdict", "defect_code")).alias("b")
    g = inspections.groupBy("material_id").agg(
        best, F.count("*").alias("inspections"), (F.countDistinct("verdict") > 1).alias("changed"))
    return g.select("material_id", "b.inspection_id", "b.inspected_at", "b.verdict", "b.defect_code",
                    "inspections", "changed")


def first_machine(clean: DataFrame) -> DataFrame:
    """Machine of each (process, panel): eqp_id of its earliest cleaned row
    (NULL start times last, ties by the smallest machine)."""
    return first_row_per_key(clean, ["process_code", "material_id"], ["st_time", "eqp_id"], ["eqp_id"])


def equipment_capability(clean: DataFrame, files: DataFrame, usl: float = DEFAULT_USL) -> DataFrame:
    """Capability of the panels that each machine ran first in its process.

    Readings are summed up per panel before they meet the machines, so a panel
    joins one row per process and not all of its readings.
    """
    states = capability_state(distance_values(files), ["material_id"], "value_um")
    m = first_machine(clean).join(states, "material_id")
    stats = merged_capability(m, ["process_code", "eqp_id"], usl, extra=[F.count("*").alias("panels")])
    return stats.select("process_code", "eqp_id", "panels", "n", "mean", "stddev", "cpk")


def capability_vs_verdict(files: DataFrame, inspections: DataFrame) -> DataFrame:
    pooled = panel_capability_pooled(files)
    v = latest_verdict(inspections).select("material_id", "verdict")
    j = pooled.join(v, "material_id", "left").withColumn("verdict", F.coalesce("verdict", F.lit("NONE")))
    return j.groupBy("verdict").agg(
        F.count("*").alias("panels"), F.avg("mean").alias("avg_mean"), F.avg("cpk").alias("avg_cpk"),
        F.count(F.when(F.col("cpk").isNull(), 1)).alias("undefined_cpk"))


def _final_ok_ng(inspections: DataFrame) -> DataFrame:
    return (latest_verdict(inspections).where(F.col("verdict").isin("OK", "NG"))
            .select("material_id", (F.col("verdict") == "NG").alias("is_ng")))


def defect_rate_by_equipment(clean: DataFrame, inspections: DataFrame) -> DataFrame:
    j = first_machine(clean).join(_final_ok_ng(inspections), "material_id")
    return (j.groupBy("process_code", "eqp_id").agg(
        F.count("*").alias("panels"), F.count(F.when(F.col("is_ng"), 1)).alias("ng"))
        .withColumn("ng_rate", F.col("ng") / F.col("panels")))


def defect_excursions(clean: DataFrame, inspections: DataFrame) -> DataFrame:
    """Each machine's worst period: when its NG panels most exceeded what its usual
    share lets expect, and how many panels without a verdict ran then.

    A period begins and ends with a judged panel.  Among equal excesses the earliest
    start counts, then the earliest end.  Every NG panel adds the machine's OK panels
    to a running sum and every OK panel takes its NG panels away, all whole numbers;
    the worst period is the largest rise of that sum.  It is found from running sums
    and a running minimum per day, so no machine is scanned as one task.
    """
    key = ["process_code", "eqp_id"]
    passes = (first_row_per_key(clean, ["process_code", "material_id"], ["st_time", "eqp_id"], ["eqp_id", "st_time"])
              .where(F.col("st_time").isNotNull()).join(_final_ok_ng(inspections), "material_id", "left"))
    moments = materialize(passes.groupBy(*key, "st_time").agg(
        F.count("is_ng").alias("judged"), F.count(F.when(F.col("is_ng"), 1)).alias("ng"),
        F.count(F.when(F.col("is_ng").isNull(), 1)).alias("unjudged")), "machine-verdicts")
    total = (moments.groupBy(*key).agg(F.sum("judged").alias("all_judged"), F.sum("ng").alias("all_ng"))
             .where((F.col("all_ng") > 0) & (F.col("all_ng") < F.col("all_judged"))))
    rise = F.col("ng") * F.col("all_judged") - F.col("judged") * F.col("all_ng")
    day = F.to_date("st_time")
    steps = (moments.where("judged > 0").join(total, key)
             .select(*key, "st_time", "all_judged", "all_ng", rise.alias("rise"), micros_of("st_time").alias("at")))
    sums = bucketed_prefix(steps, key, ["st_time"], "rise", "sum", day, "level")
    sums = sums.withColumn("from", F.struct((F.col("rise") - F.col("level")).alias("depth"), (-F.col("at")).alias("start")))
    lows = bucketed_prefix(sums, key, ["st_time"], "from", "max", day, "low")
    worst = lows.groupBy(*key, "all_judged", "all_ng").agg(F.max(F.struct(
        (F.col("level") + F.col("low.depth")).alias("excess"), F.col("low.start").alias("start"), (-F.col("at")).alias("end"))).alias("w"))
    periods = worst.select(*key, from_micros(-F.col("w.start")).alias("period_start"), from_micros(-F.col("w.end")).alias("period_end"),
                           (F.col("w.excess") / F.col("all_judged")).alias("excess"))
    return (moments.join(periods, key).where(F.col("st_time").between(F.col("period_start"), F.col("period_end")))
            .groupBy(*key, "period_start", "period_end", "excess")
            .agg(F.sum("judged").alias("judged"), F.sum("ng").alias("ng"), F.sum("unjudged").alias("unjudged"))
            .select(*key, "period_start", "period_end", "judged", "ng", "excess", "unjudged"))


def top_defect_lots(inspections: DataFrame, panels: DataFrame, lots: DataFrame, k: int = 20,
                    min_panels: int = 10) -> DataFrame:
    """The ``k`` lots with the highest NG share: a top-k report."""
    j = _final_ok_ng(inspections).join(panels.select("material_id", "lot_id"), "material_id")
    g = (j.groupBy("lot_id").agg(F.count("*").alias("panels"), F.count(F.when(F.col("is_ng"), 1)).alias("ng"))
         .where(F.col("panels") >= min_panels).withColumn("ng_rate", F.col("ng") / F.col("panels"))
         .join(lots.select("lot_id", "product_code"), "lot_id", "left"))
    top = g.orderBy(F.desc("ng_rate"), F.desc("panels"), F.asc("lot_id")).limit(k)
    w = Window.orderBy(F.desc("ng_rate"), F.desc("panels"), F.asc("lot_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lot_id", "product_code", "panels", "ng",
                      "ng_rate")


def lot_reconciliation(lots: DataFrame, panels: DataFrame, process_log: DataFrame, files: DataFrame,
                       inspections: DataFrame) -> DataFrame:
    pl = panels.select("material_id", "lot_id")
    logged_keys = process_log.select(strip_key("material_id").alias("material_id")).distinct()
    measured_keys = M.accepted_files(files).select("material_id").distinct()
    inspected_keys = inspections.select("material_id").distinct()

    def count_of(keys, name):
        return pl.join(keys, "material_id", "left_semi").groupBy("lot_id").agg(F.count("*").alias(name))

    reg = pl.groupBy("lot_id").agg(F.count("*").alias("registered"))
    out = lots.select("lot_id", F.col("planned_panels").alias("planned"))
    for df in (reg, count_of(logged_keys, "logged"), count_of(measured_keys, "measured"),
               count_of(inspected_keys, "inspected")):
        out = out.join(df, "lot_id", "left")
    out = out.fillna(0, ["registered", "logged", "measured", "inspected"])
    return out.withColumn("missing_measurement", F.col("registered") - F.col("measured"))


def orphan_log_keys(process_log: DataFrame, panels: DataFrame) -> DataFrame:
    d = process_log.withColumn("material_id", strip_key("material_id"))
    o = d.join(panels.select("material_id"), "material_id", "left_anti")
    return o.groupBy("material_id").agg(
        F.count("*").alias("rows"), F.countDistinct("process_code").alias("processes"),
        F.min("measured_dt").alias("first_measured"), F.max("measured_dt").alias("last_measured"))


def unmeasured_panels(panels: DataFrame, process_log: DataFrame, files: DataFrame) -> DataFrame:
    logged = (process_log.select(strip_key("material_id").alias("material_id"), "measured_dt")
              .groupBy("material_id").agg(F.max("measured_dt").alias("last_log_time")))
    accepted = F.col("status") == "accepted"
    filed = (M.file_status(files).where(F.col("status") != "ignored_name")
             .groupBy("material_id").agg(F.count(F.when(accepted, 1)).alias("accepted"), F.count(F.when(~accepted, 1)).alias("rejected_files")))
    p = panels.where(~F.coalesce(F.col("scrapped"), F.lit(False))).select("material_id", "lot_id")
    return (p.join(logged, "material_id").join(filed, "material_id", "left").fillna(0, ["accepted", "rejected_files"]).where("accepted = 0")
            .select("material_id", "lot_id", "last_log_time", "rejected_files"))


def panel_timeline(process_log: DataFrame, op_log: DataFrame, files: DataFrame, inspections: DataFrame,
                   panels: DataFrame) -> DataFrame:
    """Time-ordered events of registered panels from all four sources (long form;
    sort by ``material_id, event_time`` when reading one panel)."""
    reg = panels.select("material_id", "lot_id")
    passes = (distinct_rows(process_log)
              .select(strip_key("material_id").alias("material_id"), F.lit("pass").alias("source"),
                      F.col("st_time").alias("event_time"),
                      F.concat(F.col("process_code"), F.lit("/"), F.col("unit_name")).alias("code")))
    passes = passes.join(reg.select("material_id"), "material_id", "left_semi")
    ops = (usable_entries(op_log.distinct()).select("lot_id", "kind", "op_no", "t")
           .join(reg, "lot_id")
           .select("material_id", F.lit("op").alias("source"), F.col("t").alias("event_time"),
                   F.concat_ws(" ", "kind", F.col("op_no").cast("string")).alias("code")))
    fl = (M.accepted_files(files).select("material_id", F.lit("file").alias("source"),
                                         F.col("modification_time").alias("event_time"), F.col("path").alias("code"))
          .join(reg.select("material_id"), "material_id", "left_semi"))
    ins = (inspections.select("material_id", F.lit("inspection").alias("source"),
                              F.col("inspected_at").alias("event_time"), F.col("verdict").alias("code"))
           .join(reg.select("material_id"), "material_id", "left_semi"))
    return passes.unionByName(ops).unionByName(fl).unionByName(ins).where(F.col("event_time").isNotNull())


# --- ingest validation of the equipment log ----------------------------------------

QUARANTINE_REASONS = ("null_start", "null_end", "end_before_start", "unknown_panel", "padded_key", "nan_value")


def with_quarantine_reason(process_log: DataFrame, panels: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failed rule, NULL for a valid row) and ``row_hash``
    (SHA-256 of the raw row, nulls and NaN included, so equal rows share it)."""
    cols = process_log.columns
    known = panels.select(F.col("material_id").alias("__k"), F.lit(True).alias("__known"))
    d = process_log.withColumn("__k", strip_key("material_id")).join(known, "__k", "left")
    any_nan = F.lit(False)
    for c in PROCESS_VALUES:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    reason = (F.when(F.col("st_time").isNull(), "null_start")
              .when(F.col("end_time").isNull(), "null_end")
              .when(F.col("end_time") < F.col("st_time"), "end_before_start")
              .when(F.col("__known").isNull(), "unknown_panel")
              .when(F.col("material_id") != F.col("__k"), "padded_key")
              .when(any_nan, "nan_value"))
    return (d.withColumn("reason", reason).withColumn("row_hash", row_digest(cols))
            .drop("__k", "__known"))


def process_log_quarantine(process_log: DataFrame, panels: DataFrame) -> DataFrame:
    q = with_quarantine_reason(process_log, panels)
    return (q.where(F.col("reason").isNotNull())
            .select("row_hash", "material_id", "process_code", "measured_dt", "reason"))


#: Tasks that share one process and day when valid rows are written, and so its files at most.
WRITE_SALTS = 4


def write_quarantine(process_log: DataFrame, panels: DataFrame, out_root: str) -> None:
    """Valid rows to ``valid/`` partitioned by process and day of measurement;
    failing rows with their reason to ``quarantine/``."""
    q = with_quarantine_reason(process_log, panels)
    (q.where(F.col("reason").isNull()).drop("reason")
     .withColumn("day", day_of("measured_dt"))
     .repartition("process_code", "day", F.pmod(F.xxhash64("row_hash"), F.lit(WRITE_SALTS))).drop("row_hash")
     .write.mode("overwrite").partitionBy("process_code", "day").parquet(f"{out_root}/valid"))
    (q.where(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(f"{out_root}/quarantine"))


# --- jobs over a data folder ---------------------------------------------------


def latest_verdict_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_verdict(Tables(spark, root).inspection_results)


def equipment_capability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return equipment_capability(clean_log(t), t.measurement_files)


def capability_vs_verdict_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capability_vs_verdict(t.measurement_files, t.inspection_results)


def defect_rate_by_equipment_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return defect_rate_by_equipment(clean_log(t), t.inspection_results)


def defect_excursions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return defect_excursions(clean_log(t), t.inspection_results)


def top_defect_lots_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_defect_lots(t.inspection_results, t.panels, t.lots)


def lot_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lot_reconciliation(t.lots, t.panels, t.process_log, t.measurement_files, t.inspection_results)


def orphan_log_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_log_keys(t.process_log, t.panels)


def unmeasured_panels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmeasured_panels(t.panels, t.process_log, t.measurement_files)


def panel_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return panel_timeline(t.process_log, t.op_log, t.measurement_files, t.inspection_results, t.panels)


def process_log_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined rows, return the quarantined rows read back."""
    t = Tables(spark, root)
    out = storage_dir(spark, "process_log_quarantine")
    write_quarantine(t.process_log, t.panels, out)
    return (spark.read.parquet(f"{out}/quarantine")
            .select("row_hash", "material_id", "process_code", "measured_dt", "reason"))



# --- reference SQL (DuckDB, tables as views) -------------------------------------

LATEST_VERDICT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY inspected_at DESC, inspection_id DESC) AS rn,
                  count(*) OVER (PARTITION BY material_id) AS inspections
           FROM inspection_results),
c AS (SELECT material_id, count(DISTINCT verdict) > 1 AS changed FROM inspection_results GROUP BY material_id)
SELECT r.material_id, inspection_id, inspected_at, verdict, defect_code, inspections, c.changed
FROM r JOIN c USING (material_id) WHERE rn = 1"""

TOP_DEFECT_LOTS_SQL = "WITH v AS (" + LATEST_VERDICT_SQL + """),
j AS (SELECT p.lot_id, v.verdict = 'NG' AS is_ng FROM v JOIN panels p ON p.material_id = v.material_id
      WHERE v.verdict IN ('OK', 'NG')),
g AS (SELECT lot_id, count(*) AS panels, count(*) FILTER (WHERE is_ng) AS ng FROM j GROUP BY lot_id
      HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY ng / panels DESC, panels DESC, g.lot_id) AS INTEGER) AS rank,
       g.lot_id, l.product_code, panels, ng, ng / panels AS ng_rate
FROM g LEFT JOIN lots l ON l.lot_id = g.lot_id
ORDER BY rank LIMIT 20"""

ORPHAN_LOG_KEYS_SQL = f"""
WITH d AS (SELECT {strip_sql('material_id')} AS material_id, process_code, measured_dt FROM process_log)
SELECT material_id, count(*) AS rows, count(DISTINCT process_code) AS processes,
       min(measured_dt) AS first_measured, max(measured_dt) AS last_measured
FROM d WHERE material_id NOT IN (SELECT material_id FROM panels) GROUP BY material_id"""

DEFECT_RATE_BY_EQUIPMENT_SQL = "WITH" + CLEAN_SQL_CTE + """,
m AS (SELECT process_code, material_id, eqp_id, row_number() OVER (PARTITION BY process_code, material_id
                                   ORDER BY st_time NULLS LAST, eqp_id NULLS LAST) AS rn FROM clean),
v AS (""" + LATEST_VERDICT_SQL + """)
SELECT m.process_code, m.eqp_id, count(*) AS panels, count(*) FILTER (WHERE v.verdict = 'NG') AS ng,
       count(*) FILTER (WHERE v.verdict = 'NG') / count(*) AS ng_rate
FROM m JOIN v ON v.material_id = m.material_id
WHERE m.rn = 1 AND v.verdict IN ('OK', 'NG') GROUP BY m.process_code, m.eqp_id"""

# Every pair of a start and an end is compared.
DEFECT_EXCURSIONS_SQL = "WITH" + CLEAN_SQL_CTE + """,
m AS (SELECT process_code, material_id, eqp_id, st_time, row_number() OVER (PARTITION BY process_code, material_id
                                   ORDER BY st_time NULLS LAST, eqp_id NULLS LAST) AS rn FROM clean),
v AS (""" + LATEST_VERDICT_SQL + """),
g AS (SELECT process_code, eqp_id, st_time AS t, count(*) FILTER (WHERE verdict IN ('OK', 'NG')) AS judged,
             count(*) FILTER (WHERE verdict = 'NG') AS ng, count(*) AS panels
      FROM m LEFT JOIN v ON v.material_id = m.material_id WHERE rn = 1 AND st_time IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(judged) OVER w AS j, sum(ng) OVER w AS n, sum(panels) OVER w AS p,
             sum(judged) OVER (PARTITION BY process_code, eqp_id) AS all_j, sum(ng) OVER (PARTITION BY process_code, eqp_id) AS all_n
      FROM g WINDOW w AS (PARTITION BY process_code, eqp_id ORDER BY t)),
pairs AS (SELECT a.process_code, a.eqp_id, a.t AS period_start, b.t AS period_end, b.j - a.j + a.judged AS judged,
                 b.n - a.n + a.ng AS ng, b.p - a.p + a.panels AS panels, a.all_j, a.all_n
          FROM c a JOIN c b ON a.process_code = b.process_code AND a.eqp_id = b.eqp_id AND a.t <= b.t
          WHERE a.judged > 0 AND b.judged > 0 AND a.all_n > 0 AND a.all_n < a.all_j)
SELECT process_code, eqp_id, period_start, period_end, CAST(judged AS BIGINT) AS judged, CAST(ng AS BIGINT) AS ng,
       CAST(ng * all_j - judged * all_n AS DOUBLE) / all_j AS excess, CAST(panels - judged AS BIGINT) AS unjudged
FROM pairs QUALIFY row_number() OVER (PARTITION BY process_code, eqp_id
                                      ORDER BY ng * all_j - judged * all_n DESC, period_start, period_end) = 1"""
