"""Equipment reports over the raw equipment log: process values, pass
durations, busy time, sessions, concurrency, routes, repeats and lateness.

Reports that count passes work on distinct log rows (exact copies counted
once).  Ordered scans over one machine's passes are split by day with
:func:`fabline.operators.relational.bucketed_prefix`, so a machine that runs
a large share of all passes is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabline.functions.columns import (BOOKKEEPING_COLUMNS, PROCESS_VALUES, day_of, monday_of, nan_to_null,
                                       seconds_between, strip_key)
from fabline.functions.sqltext import nan_null_sql, secs_sql, strip_sql
from fabline.operators.relational import bucketed_prefix, distinct_rows
from fabline.plans.process_log import CLEAN_SQL_CTE, clean_log, pass_flags, with_unit_labels
from fabline.session import materialize
from fabline.sources.tables import Tables

# Product code of the monitor (dummy) panels run through every unit.
MONITOR_PRODUCT = "DMY001"


def distinct_log(process_log: DataFrame) -> DataFrame:
    """Distinct raw rows with NaN process values as NULL."""
    return distinct_rows(process_log).withColumns({c: nan_to_null(c) for c in PROCESS_VALUES})


def parameter_values(process_log: DataFrame) -> DataFrame:
    """Long form of distinct rows: one row per non-null process value, with
    ``parameter`` its lower-case column name."""
    d = distinct_log(process_log)
    ids = ["material_id", "process_code", "eqp_id", "unit_name", "st_time"]
    long = d.select(*ids, *PROCESS_VALUES).unpivot(ids, list(PROCESS_VALUES), "parameter", "value")
    return long.where(F.col("value").isNotNull()).withColumn("parameter", F.lower("parameter"))


def parameter_summary(process_log: DataFrame) -> DataFrame:
    return parameter_values(process_log).groupBy("process_code", "eqp_id", "unit_name", "parameter").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def parameter_daily_drift(process_log: DataFrame) -> DataFrame:
    """Daily mean per machine and parameter and its change from the previous day with data."""
    v = parameter_values(process_log).where(F.col("st_time").isNotNull()).withColumn("day", day_of("st_time"))
    daily = v.groupBy("eqp_id", "parameter", "day").agg(
        F.min("process_code").alias("process_code"), F.count("*").alias("n"), F.avg("value").alias("mean"))
    w = Window.partitionBy("eqp_id", "parameter").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("delta", F.col("mean") - F.lag("mean").over(w))
            .select("eqp_id", "parameter", "day", "process_code", "n", "mean", "prev_day", "delta"))


def parameter_control_violations(process_log: DataFrame, baseline_end: str = "2024-01-15 00:00:00",
                                 min_baseline: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Values beyond ``sigmas`` deviations of the machine/unit/parameter baseline."""
    v = parameter_values(process_log).where(F.col("st_time").isNotNull())
    cut = F.to_timestamp_ntz(F.lit(baseline_end))
    # Stored first, so the planner sees how few rows the baselines have and need not shuffle by machine.
    base = materialize(v.where(F.col("st_time") < cut).groupBy("eqp_id", "unit_name", "parameter")
                       .agg(F.count("*").alias("bn"), F.avg("value").alias("bmean"), F.stddev_samp("value").alias("bsd"))
                       .where((F.col("bn") >= min_baseline) & (F.col("bsd") > 0)), "baselines")
    # Few rows hold such a value, so only these are compared with each other to drop repeats.
    limits = base.groupBy("eqp_id", "unit_name").agg(F.map_from_entries(F.collect_list(
        F.struct("parameter", F.struct((F.col("bmean") - sigmas * F.col("bsd")).alias("low"), (F.col("bmean") + sigmas * F.col("bsd")).alias("high"))))).alias("__limits"))
    beyond = F.lit(False)
    for c in PROCESS_VALUES:
        limit = F.col("__limits")[c]
        beyond = beyond | (nan_to_null(c) < limit["low"]) | (nan_to_null(c) > limit["high"])
    outside = (process_log.where(F.col("st_time") >= cut).join(limits, ["eqp_id", "unit_name"]).where(beyond)
               .select(*process_log.columns))
    after = parameter_values(outside).join(base, ["eqp_id", "unit_name", "parameter"])
    z = (F.col("value") - F.col("bmean")) / F.col("bsd")
    return (after.where((F.col("value") < F.col("bmean") - sigmas * F.col("bsd"))
                        | (F.col("value") > F.col("bmean") + sigmas * F.col("bsd")))
            .select("material_id", "eqp_id", "unit_name", "parameter", "st_time", "value", z.alias("z")))


def equipment_cycle_time(process_log: DataFrame) -> DataFrame:
    d = (distinct_rows(process_log)
         .where(F.col("st_time").isNotNull() & F.col("end_time").isNotNull()
                & (F.col("end_time") >= F.col("st_time")))
         .withColumn("duration_s", seconds_between("st_time", "end_time")))
    return d.groupBy("eqp_id", "unit_name").agg(
        F.min("process_code").alias("process_code"), F.count("*").alias("passes"),
        F.avg("duration_s").alias("avg_s"), F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").cast("bigint").alias("p50_s"))


def _intervals(process_log: DataFrame) -> DataFrame:
    return (distinct_rows(process_log)
            .where(F.col("st_time").isNotNull() & F.col("end_time").isNotNull()
                   & (F.col("end_time") > F.col("st_time"))))


def equipment_daily_utilization(process_log: DataFrame) -> DataFrame:
    """Length of the union of each machine's pass intervals per day.

    Intervals are cut at midnights first; the union inside one day depends
    only on that day's pieces, so each (machine, day) is merged on its own.
    """
    iv = _intervals(process_log).select("eqp_id", "st_time", "end_time")
    days = F.sequence(day_of("st_time"), day_of(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = iv.select("eqp_id", "st_time", "end_time", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    pieces = pieces.select(
        "eqp_id", "day", F.greatest("st_time", midnight).alias("s"), F.least("end_time", next_midnight).alias("e"),
        (day_of("st_time") == F.col("day")).alias("starts_here"))
    w = Window.partitionBy("eqp_id", "day").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("prev_end", F.max("e").over(w))
    pieces = pieces.withColumn("island", F.sum(F.when(F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end")), 1)
                                               .otherwise(0)).over(
        Window.partitionBy("eqp_id", "day").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)))
    islands = pieces.groupBy("eqp_id", "day", "island").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.count(F.when(F.col("starts_here"), 1)).alias("starts"))
    micros = F.timestamp_diff("MICROSECOND", F.col("s"), F.col("e"))
    return (islands.groupBy("eqp_id", "day").agg((F.sum(micros) / 1e6).alias("busy_s"),
                                                 F.sum("starts").alias("passes"))
            .withColumn("utilization", F.col("busy_s") / 86400.0)
            .select("eqp_id", "day", "busy_s", "utilization", "passes"))


def equipment_sessions(process_log: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Run sessions per machine: a new session starts at a pass that begins more
    than ``gap`` after the latest end of all earlier passes."""
    p = (distinct_rows(process_log).where(F.col("st_time").isNotNull())
         .select("eqp_id", "st_time", "end_time", strip_key("material_id").alias("material_id"))
         .withColumn("reach", F.coalesce("end_time", "st_time")).drop("end_time"))
    p = materialize(p, "machine-passes")             # every running value reads its passes twice
    order = ["st_time", "reach", "material_id"]
    bucket = day_of("st_time")
    p = bucketed_prefix(p, ["eqp_id"], order, "reach", "max", bucket, "prev_reach", inclusive=False)
    gap = F.expr(f"INTERVAL {int(gap_minutes * 60_000_000)} MICROSECOND")
    p = p.withColumn("new", F.when(F.col("prev_reach").isNull() | (F.col("st_time") > F.col("prev_reach") + gap), 1)
                     .otherwise(0)).drop("prev_reach")
    p = bucketed_prefix(materialize(p, "session-starts"), ["eqp_id"], order, "new", "sum", bucket, "session")
    return (p.groupBy("eqp_id", "session").agg(
        F.min("st_time").alias("session_start"), F.max("reach").alias("session_end"),
        F.count("*").alias("passes"), F.countDistinct("material_id").alias("panels"))
        .drop("session"))


def concurrent_unit_passes(process_log: DataFrame) -> DataFrame:
    """Overlapping pass pairs per machine and unit, counted by a sweep over
    start and end events instead of by pairing passes."""
    p = (process_log.where(F.col("end_time") > F.col("st_time"))
         .select("eqp_id", "unit_name", strip_key("material_id").alias("k"), "st_time", "end_time").distinct())
    ev = p.select("eqp_id", "unit_name", "k", F.col("st_time").alias("t"), F.lit(1).alias("d")).unionByName(
        p.select("eqp_id", "unit_name", "k", F.col("end_time").alias("t"), F.lit(-1).alias("d")))
    # Ends sort before starts at the same instant: intervals are half-open.
    order = ["t", "d"]
    bucket = day_of("t")

    def active_before_starts(by):
        s = bucketed_prefix(ev, by, order, "d", "sum", bucket, "active")
        return s.where(F.col("d") == 1).withColumn("before", F.col("active") - 1)

    allp = active_before_starts(["eqp_id", "unit_name"])
    total = allp.groupBy("eqp_id", "unit_name").agg(
        F.sum("before").alias("pairs"), F.max("active").alias("max_concurrency"))
    same = (active_before_starts(["eqp_id", "unit_name", "k"]).groupBy("eqp_id", "unit_name")
            .agg(F.sum("before").alias("same")))
    out = total.join(same, ["eqp_id", "unit_name"], "left").withColumn(
        "overlapping_pairs", (F.col("pairs") - F.coalesce("same", F.lit(0))).cast("bigint"))
    return (out.where(F.col("overlapping_pairs") > 0)
            .select("eqp_id", "unit_name", "overlapping_pairs", F.col("max_concurrency").cast("bigint")))


def approx_distinct_panels_per_eqp(process_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Passes and an approximate distinct panel count per machine and day.
    HyperLogLog++ sketches merge map-side, so memory per group is fixed."""
    d = process_log.where(F.col("st_time").isNotNull()).withColumn("k", strip_key("material_id"))
    return d.groupBy("eqp_id", day_of("st_time").alias("day")).agg(
        F.count("*").alias("passes"), F.approx_count_distinct("k", rsd).alias("panels_approx"))


def duplicate_log_report(process_log: DataFrame) -> DataFrame:
    """Exact repeats and repeats that differ only in bookkeeping, per process."""
    rows = process_log.groupBy("process_code").agg(F.count("*").alias("rows"))
    dn = distinct_rows(process_log).groupBy("process_code").agg(F.count("*").alias("distinct_rows"))
    core_cols = [c for c in process_log.columns if c not in BOOKKEEPING_COLUMNS]
    core = distinct_rows(process_log.select(*[strip_key(c).alias(c) if c == "material_id" else F.col(c) for c in core_cols]))
    cn = core.groupBy("process_code").agg(F.count("*").alias("distinct_core"))
    return (rows.join(dn, "process_code").join(cn, "process_code")
            .withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows"))
            .withColumn("bookkeeping_repeats", F.col("distinct_rows") - F.col("distinct_core")))


def late_arrivals(process_log: DataFrame, limit_s: int = 3600) -> DataFrame:
    d = (distinct_rows(process_log).where(F.col("end_time").isNotNull())
         .withColumn("delay_s", seconds_between("end_time", "measured_dt")))
    return d.groupBy("process_code", day_of("end_time").alias("day")).agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("delay_s") > limit_s, 1)).alias("late"),
        F.max("delay_s").alias("max_delay_s"))


def monitor_panel_usage(process_log: DataFrame, panels: DataFrame, lots: DataFrame,
                        monitor_product: str = MONITOR_PRODUCT) -> DataFrame:
    mon_lots = lots.where(F.col("product_code") == monitor_product).select("lot_id")
    mon = (panels.join(mon_lots, "lot_id", "left_semi")
                             .select(F.col("material_id").alias("k"), F.lit(True).alias("is_mon")))
    d = (distinct_rows(process_log).where(F.col("st_time").isNotNull())
         .withColumn("k", strip_key("material_id")).join(mon, "k", "left"))
    g = d.groupBy("eqp_id", day_of("st_time").alias("day")).agg(
        F.count(F.when(F.col("is_mon"), 1)).alias("monitor_passes"),
        F.count(F.when(F.col("is_mon").isNull(), 1)).alias("product_passes"))
    return g.withColumn("monitor_share", F.col("monitor_passes") / (F.col("monitor_passes") + F.col("product_passes")))


def recipe_usage(process_log: DataFrame) -> DataFrame:
    d = distinct_rows(process_log).where(F.col("st_time").isNotNull() & F.col("recipe_code").isNotNull())
    return d.groupBy("process_code", "pn", "recipe_code", monday_of("st_time").alias("week_start")).agg(
        F.count("*").alias("passes"), F.countDistinct(strip_key("material_id")).alias("panels"))


def _process_firsts(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("st_time").isNotNull()).groupBy("material_id", "process_code")
            .agg(F.min("st_time").alias("first"), F.max("end_time").alias("last_end_t"),
                 F.max("st_time").alias("last_st")))


def panel_route_sequence(clean: DataFrame) -> DataFrame:
    """Process codes of each panel ordered by their first start (ties by code)."""
    f = _process_firsts(clean)
    g = f.groupBy("material_id").agg(F.sort_array(F.collect_list(F.struct("first", "process_code"))).alias("s"),
                                     F.min("first").alias("first_start"), F.max("first").alias("last_start"))
    return g.select("material_id", F.transform("s", lambda x: x["process_code"]).alias("route"),
                    F.size("s").cast("int").alias("processes"), "first_start", "last_start")


def route_order_deviations(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Panels whose labelled steps are out of standard route order, with the
    first step that follows a step of higher route position."""
    f = _process_firsts(clean).join(labels.select("process_code", "route_seq"), "process_code")
    g = f.groupBy("material_id").agg(F.sort_array(F.collect_list(F.struct("first", "process_code", "route_seq")))
                                     .alias("s"))
    inv = F.expr("filter(sequence(1, size(s)), i -> exists(slice(s, 1, i - 1), x -> x.route_seq > s[i - 1].route_seq))")
    g = g.withColumn("inv", inv).where(F.size("inv") > 0)
    return g.select("material_id", F.transform("s", lambda x: x["process_code"]).alias("route"),
                    F.expr("s[inv[0] - 1].process_code").alias("first_inversion"))


def panel_process_coverage(clean: DataFrame, panels: DataFrame, labels: DataFrame) -> DataFrame:
    """Per registered panel: how many labelled process steps its cleaned log
    covers, and which labelled steps are missing (in route order), so gaps in
    the wide per-panel tables are visible before they are built.

    The standard route (labelled steps by route position) is schema-sized: it
    is read once and enters the plan as a literal array.
    """
    steps = labels.orderBy("route_seq", "process_code").select("process_code").collect()
    route = F.array(*[F.lit(r[0]) for r in steps]) if steps else F.array().cast("array<string>")
    have = (clean.select("material_id", "process_code").distinct()
            .where(F.col("process_code").isin([r[0] for r in steps]))
            .groupBy("material_id").agg(F.collect_set("process_code").alias("have")))
    missing = F.filter(route, lambda c: ~F.coalesce(F.array_contains(F.col("have"), c), F.lit(False)))
    return (panels.select("material_id", "lot_id").join(have, "material_id", "left")
            .select("material_id", "lot_id", F.coalesce(F.size("have"), F.lit(0)).cast("int").alias("covered"),
                    F.lit(len(steps)).cast("int").alias("labelled"), missing.alias("missing")))


def rework_passes(clean: DataFrame) -> DataFrame:
    # Only these columns are compared, so that tasks need not hold whole rows.
    pass_key = ["process_code", "material_id", "unit_name", "log_num"]
    starts = clean.where(F.col("st_time").isNotNull()).select(*pass_key, "st_time").distinct()
    g = starts.groupBy(*pass_key).agg(
        F.count("*").alias("passes"), F.min("st_time").alias("first_start"), F.max("st_time").alias("last_start"))
    return (with_unit_labels(g.where(F.col("passes") >= 2), pass_flags(clean))
            .select("process_code", "material_id", "unit_label", "passes", "first_start", "last_start",
                    seconds_between("first_start", "last_start").alias("span_s")))


def inter_process_gap(clean: DataFrame) -> DataFrame:
    """Queue time between consecutive process steps of each panel."""
    f = _process_firsts(clean).withColumn("last_end", F.coalesce("last_end_t", "last_st"))
    w = Window.partitionBy("material_id").orderBy("first", "process_code")
    f = f.withColumn("to_process", F.lead("process_code").over(w)).withColumn("to_first", F.lead("first").over(w))
    return (f.where(F.col("to_process").isNotNull())
            .select("material_id", F.col("process_code").alias("from_process"), "to_process",
                    seconds_between("last_end", "to_first").alias("gap_s")))


# --- jobs over a data folder ---------------------------------------------------


def _log(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).process_log


def parameter_summary_job(spark, root):
    return parameter_summary(_log(spark, root))


def parameter_daily_drift_job(spark, root):
    return parameter_daily_drift(_log(spark, root))


def parameter_control_violations_job(spark, root):
    return parameter_control_violations(_log(spark, root))


def equipment_cycle_time_job(spark, root):
    return equipment_cycle_time(_log(spark, root))


def equipment_daily_utilization_job(spark, root):
    return equipment_daily_utilization(_log(spark, root))


def equipment_sessions_job(spark, root):
    return equipment_sessions(_log(spark, root))


def concurrent_unit_passes_job(spark, root):
    return concurrent_unit_passes(_log(spark, root))


def approx_distinct_panels_per_eqp_job(spark, root):
    return approx_distinct_panels_per_eqp(_log(spark, root))


def duplicate_log_report_job(spark, root):
    return duplicate_log_report(_log(spark, root))


def late_arrivals_job(spark, root):
    return late_arrivals(_log(spark, root))


def monitor_panel_usage_job(spark, root):
    t = Tables(spark, root)
    return monitor_panel_usage(t.process_log, t.panels, t.lots)


def recipe_usage_job(spark, root):
    return recipe_usage(_log(spark, root))


def panel_route_sequence_job(spark, root):
    return panel_route_sequence(clean_log(Tables(spark, root)))


def route_order_deviations_job(spark, root):
    t = Tables(spark, root)
    return route_order_deviations(clean_log(t), t.process_labels)


def panel_process_coverage_job(spark, root):
    t = Tables(spark, root)
    return panel_process_coverage(clean_log(t), t.panels, t.process_labels)


def rework_passes_job(spark, root):
    return rework_passes(clean_log(Tables(spark, root)))


def inter_process_gap_job(spark, root):
    return inter_process_gap(clean_log(Tables(spark, root)))


# --- reference SQL (DuckDB, tables as views) -------------------------------------

_DISTINCT_SQL = "(SELECT DISTINCT * FROM process_log)"

PARAMETER_VALUES_SQL_CTE = "\nv AS (" + "\nUNION ALL\n".join(
    f"SELECT material_id, process_code, eqp_id, unit_name, st_time, '{c}' AS parameter, "
    f"{nan_null_sql(c)} AS value FROM {_DISTINCT_SQL} d WHERE {nan_null_sql(c)} IS NOT NULL"
    for c in PROCESS_VALUES) + ")"

PARAMETER_SUMMARY_SQL = "WITH" + PARAMETER_VALUES_SQL_CTE + """
SELECT process_code, eqp_id, unit_name, parameter, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM v GROUP BY process_code, eqp_id, unit_name, parameter"""

PARAMETER_DAILY_DRIFT_SQL = "WITH" + PARAMETER_VALUES_SQL_CTE + """,
d AS (SELECT eqp_id, parameter, CAST(st_time AS DATE) AS day, min(process_code) AS process_code,
             count(*) AS n, avg(value) AS mean
      FROM v WHERE st_time IS NOT NULL GROUP BY eqp_id, parameter, CAST(st_time AS DATE))
SELECT eqp_id, parameter, day, process_code, n, mean,
       lag(day) OVER (PARTITION BY eqp_id, parameter ORDER BY day) AS prev_day,
       mean - lag(mean) OVER (PARTITION BY eqp_id, parameter ORDER BY day) AS delta
FROM d"""

PARAMETER_CONTROL_VIOLATIONS_SQL = "WITH" + PARAMETER_VALUES_SQL_CTE + """,
b AS (SELECT eqp_id, unit_name, parameter, count(*) AS bn, avg(value) AS bmean, stddev_samp(value) AS bsd
      FROM v WHERE st_time < TIMESTAMP '2024-01-15 00:00:00' GROUP BY eqp_id, unit_name, parameter
      HAVING count(*) >= 30 AND stddev_samp(value) > 0)
SELECT v.material_id, v.eqp_id, v.unit_name, v.parameter, v.st_time, v.value, (v.value - b.bmean) / b.bsd AS z
FROM v JOIN b ON b.eqp_id = v.eqp_id AND b.unit_name = v.unit_name AND b.parameter = v.parameter
WHERE v.st_time >= TIMESTAMP '2024-01-15 00:00:00'
  AND (v.value < b.bmean - 3 * b.bsd OR v.value > b.bmean + 3 * b.bsd)"""

EQUIPMENT_CYCLE_TIME_SQL = f"""
WITH d AS (SELECT *, {secs_sql('st_time', 'end_time')} AS duration_s FROM {_DISTINCT_SQL} x
           WHERE st_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= st_time),
r AS (SELECT *, row_number() OVER (PARTITION BY eqp_id, unit_name ORDER BY duration_s) AS rn,
             count(*) OVER (PARTITION BY eqp_id, unit_name) AS cnt FROM d)
SELECT eqp_id, unit_name, min(process_code) AS process_code, count(*) AS passes, avg(duration_s) AS avg_s,
       min(duration_s) AS min_s, max(duration_s) AS max_s,
       min(duration_s) FILTER (WHERE rn * 2 >= cnt) AS p50_s
FROM r GROUP BY eqp_id, unit_name"""

DUPLICATE_LOG_REPORT_SQL = f"""
WITH a AS (SELECT process_code, count(*) AS rows FROM process_log GROUP BY process_code),
d AS (SELECT process_code, count(*) AS distinct_rows FROM {_DISTINCT_SQL} x GROUP BY process_code),
c AS (SELECT process_code, count(*) AS distinct_core FROM (
        SELECT DISTINCT {strip_sql('material_id')} AS material_id, process_code, unit_name, log_num, measured_dt,
               st_time, end_time, eqp_id, {", ".join(PROCESS_VALUES)}, aux_1, remark FROM process_log) y
      GROUP BY process_code)
SELECT a.process_code, rows, distinct_rows, distinct_core, rows - distinct_rows AS exact_repeats,
       distinct_rows - distinct_core AS bookkeeping_repeats
FROM a JOIN d USING (process_code) JOIN c USING (process_code)"""

LATE_ARRIVALS_SQL = f"""
SELECT process_code, CAST(end_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE {secs_sql('end_time', 'measured_dt')} > 3600) AS late,
       max({secs_sql('end_time', 'measured_dt')}) AS max_delay_s
FROM {_DISTINCT_SQL} x WHERE end_time IS NOT NULL GROUP BY process_code, CAST(end_time AS DATE)"""

MONITOR_PANEL_USAGE_SQL = f"""
WITH m AS (SELECT p.material_id FROM panels p JOIN lots l ON l.lot_id = p.lot_id WHERE l.product_code = 'DMY001'),
d AS (SELECT x.eqp_id, CAST(x.st_time AS DATE) AS day,
             {strip_sql('x.material_id')} IN (SELECT material_id FROM m) AS is_mon
      FROM {_DISTINCT_SQL} x WHERE x.st_time IS NOT NULL)
SELECT eqp_id, day, count(*) FILTER (WHERE is_mon) AS monitor_passes,
       count(*) FILTER (WHERE NOT is_mon) AS product_passes,
       count(*) FILTER (WHERE is_mon) / count(*) AS monitor_share
FROM d GROUP BY eqp_id, day"""

RECIPE_USAGE_SQL = f"""
SELECT process_code, pn, recipe_code, CAST(date_trunc('week', st_time) AS DATE) AS week_start,
       count(*) AS passes, count(DISTINCT {strip_sql('material_id')}) AS panels
FROM {_DISTINCT_SQL} x WHERE st_time IS NOT NULL AND recipe_code IS NOT NULL
GROUP BY process_code, pn, recipe_code, CAST(date_trunc('week', st_time) AS DATE)"""

EXACT_PANELS_PER_EQP_DAY = f"""
SELECT eqp_id, CAST(st_time AS DATE) AS day, count(*) AS passes, count(DISTINCT {strip_sql('material_id')}) AS panels
FROM process_log WHERE st_time IS NOT NULL GROUP BY eqp_id, CAST(st_time AS DATE)"""

CONCURRENT_UNIT_PASSES_SQL = f"""
WITH p AS (SELECT DISTINCT eqp_id, unit_name, {strip_sql('material_id')} AS k, st_time, end_time
           FROM process_log WHERE st_time IS NOT NULL AND end_time IS NOT NULL AND end_time > st_time),
q AS (SELECT *, row_number() OVER () AS id FROM p),
pairs AS (SELECT a.eqp_id, a.unit_name, count(*) AS overlapping_pairs
          FROM q a JOIN q b ON a.eqp_id = b.eqp_id AND a.unit_name = b.unit_name AND a.id < b.id
           AND a.k <> b.k AND a.st_time < b.end_time AND b.st_time < a.end_time
          GROUP BY a.eqp_id, a.unit_name),
conc AS (SELECT a.eqp_id, a.unit_name, max(c) AS max_concurrency FROM (
           SELECT a.eqp_id, a.unit_name, a.id, count(*) AS c FROM q a JOIN q b
             ON a.eqp_id = b.eqp_id AND a.unit_name = b.unit_name AND b.st_time <= a.st_time AND b.end_time > a.st_time
           GROUP BY a.eqp_id, a.unit_name, a.id) a GROUP BY a.eqp_id, a.unit_name)
SELECT pairs.eqp_id, pairs.unit_name, overlapping_pairs, max_concurrency
FROM pairs JOIN conc USING (eqp_id, unit_name)"""

PANEL_ROUTE_SEQUENCE_SQL = "WITH" + CLEAN_SQL_CTE + """,
f AS (SELECT material_id, process_code, min(st_time) AS first FROM clean WHERE st_time IS NOT NULL
      GROUP BY material_id, process_code)
SELECT material_id, list(process_code ORDER BY first, process_code) AS route, CAST(count(*) AS INTEGER) AS processes,
       min(first) AS first_start, max(first) AS last_start
FROM f GROUP BY material_id"""

REWORK_PASSES_SQL = "WITH" + CLEAN_SQL_CTE + f""",
p AS (SELECT DISTINCT process_code, material_id, unit_label, st_time FROM labelled WHERE st_time IS NOT NULL)
SELECT process_code, material_id, unit_label, count(*) AS passes, min(st_time) AS first_start,
       max(st_time) AS last_start, {secs_sql('min(st_time)', 'max(st_time)')} AS span_s
FROM p GROUP BY process_code, material_id, unit_label HAVING count(*) >= 2"""

INTER_PROCESS_GAP_SQL = "WITH" + CLEAN_SQL_CTE + f""",
f AS (SELECT material_id, process_code, min(st_time) AS first,
             coalesce(max(end_time), max(st_time)) AS last_end
      FROM clean WHERE st_time IS NOT NULL GROUP BY material_id, process_code),
o AS (SELECT *, lead(process_code) OVER w AS to_process, lead(first) OVER w AS to_first
      FROM f WINDOW w AS (PARTITION BY material_id ORDER BY first, process_code))
SELECT material_id, process_code AS from_process, to_process, {secs_sql('last_end', 'to_first')} AS gap_s
FROM o WHERE to_process IS NOT NULL"""

PANEL_PROCESS_COVERAGE_SQL = "WITH" + CLEAN_SQL_CTE + """,
h AS (SELECT DISTINCT c.material_id, c.process_code FROM clean c JOIN process_labels l USING (process_code)),
n AS (SELECT count(*) AS labelled FROM process_labels)
SELECT p.material_id, p.lot_id,
       CAST((SELECT count(*) FROM h WHERE h.material_id = p.material_id) AS INTEGER) AS covered,
       CAST((SELECT labelled FROM n) AS INTEGER) AS labelled,
       coalesce((SELECT list(l.process_code ORDER BY l.route_seq, l.process_code) FROM process_labels l
                 WHERE l.process_code NOT IN (SELECT process_code FROM h WHERE h.material_id = p.material_id)),
                []) AS missing
FROM panels p"""

ROUTE_ORDER_DEVIATIONS_SQL = "WITH" + CLEAN_SQL_CTE + """,
f AS (SELECT c.material_id, c.process_code, min(c.st_time) AS first, any_value(l.route_seq) AS route_seq
      FROM clean c JOIN process_labels l ON l.process_code = c.process_code
      WHERE c.st_time IS NOT NULL GROUP BY c.material_id, c.process_code),
o AS (SELECT *, row_number() OVER w AS rn,
             max(route_seq) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM f WINDOW w AS (PARTITION BY material_id ORDER BY first, process_code)),
inv AS (SELECT material_id, min(rn) AS first_rn FROM o WHERE prev_max > route_seq GROUP BY material_id)
SELECT o.material_id, list(o.process_code ORDER BY o.rn) AS route,
       any_value(CASE WHEN o.rn = inv.first_rn THEN o.process_code END) AS first_inversion
FROM o JOIN inv USING (material_id) GROUP BY o.material_id"""
