"""Lot operation log jobs: waits before operations, processing and hold times,
throughput, work in process and routes.

Entries are usable when their kind is one of the wanted kinds exactly (case
and blanks matter) and their entry time parses as ``H:mm:ss``; the entry
timestamp is the entry date plus that time.  Everything is keyed by lot, so
lots never influence each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabline.functions.columns import CLOCK_TIME, entry_timestamp, from_micros, micros_of, seconds_between
from fabline.operators.relational import asof_prior
from fabline.plans.process_log import discover
from fabline.sources.tables import Tables

# Cutoff day of the wait calculation; entries of that whole day count.
DEFAULT_CUTOFF = "2024-01-25"

# Event kinds of the operation log.
KINDS = ("OPST", "COMP", "HOLD", "RLSE", "MOVE")


def usable_entries(op_log: DataFrame, kinds: Sequence[str] = ("OPST", "COMP"),
                   cutoff: str | None = None) -> DataFrame:
    """Entries of the wanted kinds with a parseable time, as
    ``lot_id, op_no, op_name, kind, t``; optionally only up to ``cutoff`` day."""
    df = op_log
    if cutoff is not None:
        df = df.where(F.col("entry_date") <= F.to_date(F.lit(cutoff)))
    df = df.where(F.col("kind").isin(list(kinds)) & F.col("entry_time").rlike(CLOCK_TIME))
    return df.select("lot_id", "op_no", "op_name", "kind",
                     entry_timestamp("entry_date", "entry_time").alias("t"))


def operation_wait_times(op_log: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Per (lot, operation) with a start: its latest start, the latest
    completion of any operation of the lot strictly before it, and the wait
    in whole seconds (NULL without such a completion).

    Starts and completions are matched in one scan of the log.  A window over each
    day of a lot looks back within the day; what is left then is a row per lot, day
    and operation, over which a second window looks back to earlier days.
    """
    t = micros_of("t")
    e = usable_entries(op_log, cutoff=cutoff).select(
        "lot_id", "op_no", F.to_date("t").alias("day"), t.alias("at"),
        F.when(F.col("kind") == "OPST", t).alias("start"), F.when(F.col("kind") == "COMP", t).alias("comp"))
    within = Window.partitionBy("lot_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last_start = F.max(F.when(F.col("start").isNotNull(), F.struct("start", "before"))).alias("last")
    days = (e.withColumn("before", F.max("comp").over(within))
            .groupBy("lot_id", "day", "op_no").agg(last_start, F.max("comp").alias("comp"))
            .withColumn("day", F.unix_date("day")))
    earlier = Window.partitionBy("lot_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    found = (days.withColumn("before", F.coalesce("last.before", F.max("comp").over(earlier)))
             .where(F.col("last").isNotNull())
             .groupBy("lot_id", "op_no").agg(F.max(F.struct("last.start", "before")).alias("m"))
             .select("lot_id", "op_no", from_micros(F.col("m.start")).alias("start_time"), from_micros(F.col("m.before")).alias("comp_time")))
    return found.withColumn("wait_s", seconds_between("comp_time", "start_time"))


def lot_finish_forecast(op_log: DataFrame, lots: DataFrame, at: str = "2024-01-20 12:00:00") -> DataFrame:
    """When each lot unfinished at ``at`` will finish.

    A lot is finished once it has completed the highest operation seen.  The rest
    of an unfinished lot's way is taken as the median time that finished lots of its
    product needed from the same operation on; it is NULL when there are none, and
    the expected finish may lie before ``at`` for a lot that is late.
    """
    e = usable_entries(op_log).where(F.col("t") <= F.lit(at).cast("timestamp_ntz"))
    final = e.agg(F.max("op_no")).first()[0]
    comp = F.when(F.col("kind") == "COMP", F.col("t"))
    steps = e.groupBy("lot_id", "op_no").agg(F.max(comp).alias("comp"))
    done = F.when(F.col("comp").isNotNull(), F.struct("comp", "op_no"))
    finish = F.max(F.when(F.col("op_no") == F.lit(final), F.col("comp"))).alias("finish")
    state = (steps.groupBy("lot_id").agg(F.max(done).alias("last"), finish)
             .join(lots.select("lot_id", "product_code"), "lot_id", "left"))
    finished = state.where("finish is not null").select("lot_id", "product_code", "finish")
    rest = (steps.where("comp is not null").join(finished, "lot_id")
            .groupBy("product_code", F.col("op_no").alias("last_op"))
            .agg(F.count("*").alias("based_on"), F.median(seconds_between("comp", "finish")).alias("remaining_s")))
    expected = from_micros(micros_of("last_comp") + (F.col("remaining_s") * 1_000_000).cast("long"))
    return (state.where("finish is null")
            .select("lot_id", "product_code", F.col("last.op_no").alias("last_op"), F.col("last.comp").alias("last_comp"))
            .join(rest, ["product_code", "last_op"], "left")
            .select("lot_id", "product_code", "last_op", "last_comp", F.coalesce("based_on", F.lit(0)).cast("long").alias("based_on"),
                    "remaining_s", expected.alias("expected_finish")))


def prior_completion_for_each_start(op_log: DataFrame) -> DataFrame:
    """Every distinct start with the latest strictly earlier completion of its
    lot (smallest operation number among simultaneous ones)."""
    e = usable_entries(op_log)
    starts = (e.where(F.col("kind") == "OPST")
              .select("lot_id", "op_no", F.col("t").alias("start_time")).distinct())
    comps = (e.where(F.col("kind") == "COMP")
             .select("lot_id", F.col("t").alias("comp_time"), F.col("op_no").alias("comp_op_no")).distinct())
    m = asof_prior(starts, comps, ["lot_id"], "start_time", "comp_time", payload=["comp_op_no"])
    return m.select("lot_id", "op_no", "start_time", F.col("match_ts").alias("comp_time"),
                    F.col("match_comp_op_no").alias("comp_op_no"),
                    seconds_between("match_ts", "start_time").alias("wait_s"))


def latest_start_per_operation(op_log: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Entries at each operation's latest start, one row per distinct name, with
    the operation's start count."""
    s = usable_entries(op_log, cutoff=cutoff).where(F.col("kind") == "OPST")
    agg = s.groupBy("lot_id", "op_no").agg(F.max("t").alias("start_time"), F.count("*").alias("starts"))
    at = s.join(agg, ["lot_id", "op_no"]).where(F.col("t") == F.col("start_time"))
    return at.select("lot_id", "op_no", "start_time", "op_name", "starts").distinct()


def lot_waits_wide(op_log: DataFrame, cutoff: str | None = DEFAULT_CUTOFF,
                   ops: Sequence[int] | None = None) -> DataFrame:
    """One row per lot with a ``wait_<op_no>`` column per operation number."""
    w = operation_wait_times(op_log, cutoff)
    ops = list(ops) if ops is not None else discover(w, "op_no")
    piv = w.groupBy("lot_id").pivot("op_no", ops).agg(F.max("wait_s"))
    return piv.select("lot_id", *[F.col(f"`{o}`").alias(f"wait_{o}") for o in ops])


def operation_processing_time(op_log: DataFrame) -> DataFrame:
    """Per (lot, operation): last start to the first completion of that
    operation at or after it."""
    e = usable_entries(op_log)
    starts = (e.where(F.col("kind") == "OPST").groupBy("lot_id", "op_no")
              .agg(F.max("t").alias("start_time")))
    comps = e.where(F.col("kind") == "COMP").select("lot_id", "op_no", F.col("t").alias("ct"))
    first_comp = (starts.join(comps, ["lot_id", "op_no"], "left")
                  .groupBy("lot_id", "op_no", "start_time")
                  .agg(F.min(F.when(F.col("ct") >= F.col("start_time"), F.col("ct"))).alias("comp_time")))
    return first_comp.select("lot_id", "op_no", "start_time", "comp_time",
                             seconds_between("start_time", "comp_time").alias("proc_s"))


def lot_cycle_time(op_log: DataFrame) -> DataFrame:
    e = usable_entries(op_log)
    is_st, is_cp = F.col("kind") == "OPST", F.col("kind") == "COMP"
    g = e.groupBy("lot_id").agg(
        F.min(F.when(is_st, F.col("t"))).alias("first_start"),
        F.max(F.when(is_cp, F.col("t"))).alias("last_comp"),
        F.countDistinct(F.when(is_st, F.col("op_no"))).alias("ops_started"),
        F.countDistinct(F.when(is_cp, F.col("op_no"))).alias("ops_completed"))
    return g.select("lot_id", "first_start", "last_comp",
                    seconds_between("first_start", "last_comp").alias("cycle_s"),
                    "ops_started", "ops_completed")


def hold_durations(op_log: DataFrame) -> DataFrame:
    """Holds per (lot, operation), each paired with the earliest release strictly
    after it; unpaired holds are open."""
    e = usable_entries(op_log.distinct(), kinds=("HOLD", "RLSE")).select("lot_id", "op_no", "kind", "t")
    holds = e.where(F.col("kind") == "HOLD").select("lot_id", "op_no", F.col("t").alias("hold_t"))
    rel = e.where(F.col("kind") == "RLSE").select("lot_id", "op_no", F.col("t").alias("rel_t"))
    # Earliest release strictly after a hold = as-of match looking forward, done
    # backward on negated time.
    nh = holds.withColumn("neg_t", from_micros(-micros_of("hold_t")))
    nr = rel.withColumn("neg_t", from_micros(-micros_of("rel_t")))
    m = asof_prior(nh, nr.select("lot_id", "op_no", "neg_t"), ["lot_id", "op_no"], "neg_t", "neg_t",
                   bucket="month")
    m = m.withColumn("rel_t", from_micros(-micros_of("match_ts")))
    return m.groupBy("lot_id", "op_no").agg(
        F.count("*").alias("holds"),
        F.count(F.when(F.col("match_ts").isNull(), 1)).alias("open_holds"),
        F.coalesce(F.sum(seconds_between("hold_t", "rel_t")), F.lit(0)).cast("bigint").alias("held_s"))


def wip_snapshot(op_log: DataFrame, lots: DataFrame, at: str = "2024-01-20 12:00:00") -> DataFrame:
    """Lots started at an operation but not completed there at moment ``at``."""
    e = usable_entries(op_log).where(F.col("t") <= F.to_timestamp_ntz(F.lit(at)))
    g = e.groupBy("lot_id", "op_no").agg(
        F.max(F.when(F.col("kind") == "OPST", F.col("t"))).alias("last_start"),
        F.max(F.when(F.col("kind") == "COMP", F.col("t"))).alias("last_comp"))
    wip = g.where(F.col("last_start").isNotNull()
                  & (F.col("last_comp").isNull() | (F.col("last_start") > F.col("last_comp"))))
    return (wip.join(lots.select("lot_id", "product_code"), "lot_id", "left")
            .groupBy("op_no", "product_code")
            .agg(F.countDistinct("lot_id").alias("lots"), F.min("last_start").alias("oldest_start")))


def daily_completions(op_log: DataFrame) -> DataFrame:
    e = usable_entries(op_log, kinds=("COMP",)).withColumn("entry_date", F.to_date("t"))
    return e.groupBy("op_no", "entry_date").agg(
        F.countDistinct("lot_id").alias("lots"),
        F.countDistinct("lot_id", "t").alias("completions"))


def wait_time_percentiles(op_log: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Across lots, per operation: count, mean, lower median, 90th percentile
    (smallest wait with at least N% of lots at or below it) and maximum."""
    w = operation_wait_times(op_log, cutoff).where(F.col("wait_s").isNotNull())
    # percentile_disc returns the smallest value whose cumulative share reaches p.
    return w.groupBy("op_no").agg(
        F.count("*").alias("lots"), F.avg("wait_s").alias("avg_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p50_s"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p90_s"),
        F.max("wait_s").alias("max_s"))


def product_operation_waits(op_log: DataFrame, lots: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Waits before each operation summarized per product: lots with a start,
    lots with a wait, mean, min and max wait.  Queue planning is done per
    product, whose routes and recipes differ."""
    w = operation_wait_times(op_log, cutoff).join(lots.select("lot_id", "product_code"), "lot_id", "left")
    return w.groupBy("product_code", "op_no").agg(
        F.count("*").alias("lots"), F.count("wait_s").alias("waited"), F.avg("wait_s").alias("avg_s"),
        F.min("wait_s").alias("min_s"), F.max("wait_s").alias("max_s"))


def route_variants(op_log: DataFrame, lots: DataFrame) -> DataFrame:
    """Distinct operation sequences per product, by each operation's first start."""
    s = (usable_entries(op_log, kinds=("OPST",)).groupBy("lot_id", "op_no")
         .agg(F.min("t").alias("first")))
    seq = s.groupBy("lot_id").agg(F.sort_array(F.collect_list(F.struct("first", "op_no"))).alias("s"))
    seq = seq.select("lot_id", F.transform("s", lambda x: x["op_no"]).alias("route"))
    return (seq.join(lots.select("lot_id", "product_code"), "lot_id", "left")
            .groupBy("product_code", "route").agg(F.count("*").alias("lots")))


def op_log_validation(op_log: DataFrame, lots: DataFrame) -> DataFrame:
    """Rejected entries with the first failing rule."""
    known = op_log.join(lots.select("lot_id").withColumn("__known", F.lit(True)), "lot_id", "left")
    reason = (F.when(F.col("entry_time").isNull(), "null_time")
              .when(~F.col("entry_time").rlike(CLOCK_TIME), "bad_time")
              .when(~F.col("kind").isin(list(KINDS)), "unknown_kind")
              .when(F.col("__known").isNull(), "unknown_lot")
              .when(F.col("op_name").isNull(), "null_op_name"))
    return (known.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("lot_id", "entry_date", "entry_time", "kind", "op_no", "loaded_at", "reason"))


def accepted_entries(op_log: DataFrame, lots: DataFrame) -> DataFrame:
    """Entries that pass every validation rule, typed, with their entry timestamp."""
    known = op_log.join(lots.select("lot_id"), "lot_id", "left_semi")
    ok = (F.col("entry_time").rlike(CLOCK_TIME) & F.col("kind").isin(list(KINDS))
          & F.col("op_name").isNotNull())
    return known.where(ok).withColumn("entry_ts", entry_timestamp("entry_date", "entry_time"))


# --- jobs over a data folder ---------------------------------------------------


def operation_wait_times_job(spark: SparkSession, root: str) -> DataFrame:
    return operation_wait_times(Tables(spark, root).op_log)


def lot_finish_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lot_finish_forecast(t.op_log, t.lots)


def prior_completion_for_each_start_job(spark: SparkSession, root: str) -> DataFrame:
    return prior_completion_for_each_start(Tables(spark, root).op_log)


def latest_start_per_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_start_per_operation(Tables(spark, root).op_log)


def lot_waits_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return lot_waits_wide(Tables(spark, root).op_log)


def operation_processing_time_job(spark: SparkSession, root: str) -> DataFrame:
    return operation_processing_time(Tables(spark, root).op_log)


def lot_cycle_time_job(spark: SparkSession, root: str) -> DataFrame:
    return lot_cycle_time(Tables(spark, root).op_log)


def hold_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return hold_durations(Tables(spark, root).op_log)


def wip_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wip_snapshot(t.op_log, t.lots)


def daily_completions_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_completions(Tables(spark, root).op_log)


def wait_time_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return wait_time_percentiles(Tables(spark, root).op_log)


def product_operation_waits_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_operation_waits(t.op_log, t.lots)


def route_variants_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_variants(t.op_log, t.lots)


def op_log_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the log, write accepted and rejected entries, return the rejects."""
    from fabline.session import storage_dir
    t = Tables(spark, root)
    out = storage_dir(spark, "op_log_validation")
    rejected = op_log_validation(t.op_log, t.lots)
    accepted_entries(t.op_log, t.lots).write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


# --- reference SQL (DuckDB, tables as views) -------------------------------------

# Usable entries: wanted kind exactly, entry time H:mm:ss or HH:mm:ss, timestamp t.
ENTRIES_SQL_CTE = r"""
entries AS (
  SELECT lot_id, op_no, op_name, kind, entry_date,
         CAST(entry_date AS TIMESTAMP)
           + to_hours(TRY_CAST(split_part(entry_time, ':', 1) AS BIGINT))
           + to_minutes(TRY_CAST(split_part(entry_time, ':', 2) AS BIGINT))
           + to_seconds(TRY_CAST(split_part(entry_time, ':', 3) AS BIGINT)) AS t
  FROM op_log
  WHERE regexp_full_match(entry_time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)"""

OPERATION_WAIT_TIMES_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
e AS (SELECT * FROM entries WHERE entry_date <= DATE '2024-01-25' AND kind IN ('OPST', 'COMP')),
s AS (SELECT lot_id, op_no, max(t) AS start_time FROM e WHERE kind = 'OPST' GROUP BY lot_id, op_no),
m AS (
  SELECT s.*, (SELECT max(c.t) FROM e c WHERE c.kind = 'COMP' AND c.lot_id = s.lot_id
                 AND c.t < s.start_time) AS comp_time
  FROM s)
SELECT lot_id, op_no, start_time, comp_time,
       CAST(date_diff('second', comp_time, start_time) AS BIGINT) AS wait_s
FROM m"""

PRIOR_COMPLETION_FOR_EACH_START_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
s AS (SELECT DISTINCT lot_id, op_no, t AS start_time FROM entries WHERE kind = 'OPST'),
c AS (SELECT DISTINCT lot_id, op_no, t FROM entries WHERE kind = 'COMP'),
m AS (SELECT s.*, (SELECT max(c.t) FROM c WHERE c.lot_id = s.lot_id AND c.t < s.start_time) AS comp_time FROM s)
SELECT m.lot_id, m.op_no, m.start_time, m.comp_time,
       (SELECT min(c.op_no) FROM c WHERE c.lot_id = m.lot_id AND c.t = m.comp_time) AS comp_op_no,
       CAST(date_diff('second', m.comp_time, m.start_time) AS BIGINT) AS wait_s
FROM m"""

LATEST_START_PER_OPERATION_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
s AS (SELECT * FROM entries WHERE kind = 'OPST' AND entry_date <= DATE '2024-01-25'),
a AS (SELECT lot_id, op_no, max(t) AS start_time, count(*) AS starts FROM s GROUP BY lot_id, op_no)
SELECT DISTINCT a.lot_id, a.op_no, a.start_time, s.op_name, a.starts
FROM a JOIN s ON s.lot_id = a.lot_id AND s.op_no = a.op_no AND s.t = a.start_time"""

OPERATION_PROCESSING_TIME_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
s AS (SELECT lot_id, op_no, max(t) AS start_time FROM entries WHERE kind = 'OPST' GROUP BY lot_id, op_no),
m AS (SELECT s.*, (SELECT min(c.t) FROM entries c WHERE c.kind = 'COMP' AND c.lot_id = s.lot_id
                     AND c.op_no = s.op_no AND c.t >= s.start_time) AS comp_time FROM s)
SELECT lot_id, op_no, start_time, comp_time,
       CAST(date_diff('second', start_time, comp_time) AS BIGINT) AS proc_s FROM m"""

LOT_CYCLE_TIME_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
e AS (SELECT * FROM entries WHERE kind IN ('OPST', 'COMP')),
g AS (SELECT lot_id, min(t) FILTER (WHERE kind = 'OPST') AS first_start,
             max(t) FILTER (WHERE kind = 'COMP') AS last_comp,
             count(DISTINCT op_no) FILTER (WHERE kind = 'OPST') AS ops_started,
             count(DISTINCT op_no) FILTER (WHERE kind = 'COMP') AS ops_completed
      FROM e GROUP BY lot_id)
SELECT lot_id, first_start, last_comp, CAST(date_diff('second', first_start, last_comp) AS BIGINT) AS cycle_s,
       ops_started, ops_completed FROM g"""

DAILY_COMPLETIONS_SQL = "WITH" + ENTRIES_SQL_CTE + r"""
SELECT op_no, CAST(t AS DATE) AS entry_date, count(DISTINCT lot_id) AS lots,
       count(DISTINCT (lot_id, t)) AS completions
FROM entries WHERE kind = 'COMP' GROUP BY op_no, CAST(t AS DATE)"""

WIP_SNAPSHOT_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
g AS (SELECT lot_id, op_no, max(t) FILTER (WHERE kind = 'OPST') AS last_start,
             max(t) FILTER (WHERE kind = 'COMP') AS last_comp
      FROM entries WHERE kind IN ('OPST', 'COMP') AND t <= TIMESTAMP '2024-01-20 12:00:00'
      GROUP BY lot_id, op_no)
SELECT g.op_no, l.product_code, count(DISTINCT g.lot_id) AS lots, min(g.last_start) AS oldest_start
FROM g LEFT JOIN lots l ON l.lot_id = g.lot_id
WHERE g.last_start IS NOT NULL AND (g.last_comp IS NULL OR g.last_start > g.last_comp)
GROUP BY g.op_no, l.product_code"""

HOLD_DURATIONS_SQL = "WITH" + ENTRIES_SQL_CTE.replace("FROM op_log", "FROM (SELECT DISTINCT * FROM op_log) o") + r""",
e AS (SELECT lot_id, op_no, kind, t FROM entries WHERE kind IN ('HOLD', 'RLSE')),
h AS (SELECT h.lot_id, h.op_no, h.t,
             (SELECT min(r.t) FROM e r WHERE r.kind = 'RLSE' AND r.lot_id = h.lot_id AND r.op_no = h.op_no
                AND r.t > h.t) AS rel
      FROM e h WHERE h.kind = 'HOLD')
SELECT lot_id, op_no, count(*) AS holds, count(*) FILTER (WHERE rel IS NULL) AS open_holds,
       CAST(coalesce(sum(date_diff('second', t, rel)), 0) AS BIGINT) AS held_s
FROM h GROUP BY lot_id, op_no"""

WAIT_TIME_PERCENTILES_SQL = "WITH w AS (" + OPERATION_WAIT_TIMES_SQL + r"""),
v AS (SELECT op_no, wait_s, row_number() OVER (PARTITION BY op_no ORDER BY wait_s) AS rn,
             count(*) OVER (PARTITION BY op_no) AS n FROM w WHERE wait_s IS NOT NULL)
SELECT op_no, count(*) AS lots, avg(wait_s) AS avg_s,
       min(wait_s) FILTER (WHERE rn * 2 >= n) AS p50_s,
       min(wait_s) FILTER (WHERE rn * 10 >= n * 9) AS p90_s,
       max(wait_s) AS max_s
FROM v GROUP BY op_no"""

ROUTE_VARIANTS_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
f AS (SELECT lot_id, op_no, min(t) AS first FROM entries WHERE kind = 'OPST' GROUP BY lot_id, op_no),
r AS (SELECT lot_id, list(op_no ORDER BY first, op_no) AS route FROM f GROUP BY lot_id)
SELECT l.product_code, r.route, count(*) AS lots FROM r LEFT JOIN lots l ON l.lot_id = r.lot_id
GROUP BY l.product_code, r.route"""

OP_LOG_VALIDATION_SQL = r"""
SELECT o.lot_id, o.entry_date, o.entry_time, o.kind, o.op_no, o.loaded_at,
  CASE WHEN o.entry_time IS NULL THEN 'null_time'
       WHEN NOT regexp_full_match(o.entry_time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
       WHEN o.kind NOT IN ('OPST', 'COMP', 'HOLD', 'RLSE', 'MOVE') THEN 'unknown_kind'
       WHEN l.lot_id IS NULL THEN 'unknown_lot'
       WHEN o.op_name IS NULL THEN 'null_op_name' END AS reason
FROM op_log o LEFT JOIN lots l ON l.lot_id = o.lot_id
WHERE reason IS NOT NULL"""

LOT_FINISH_FORECAST_SQL = "WITH" + ENTRIES_SQL_CTE + r""",
e AS (SELECT * FROM entries WHERE kind IN ('OPST', 'COMP') AND t <= TIMESTAMP '2024-01-20 12:00:00'),
c AS (SELECT lot_id, op_no, max(t) AS comp FROM e WHERE kind = 'COMP' GROUP BY lot_id, op_no),
f AS (SELECT c.lot_id, l.product_code, c.comp AS finish FROM c LEFT JOIN lots l ON l.lot_id = c.lot_id
      WHERE c.op_no = (SELECT max(op_no) FROM e)),
r AS (SELECT f.product_code, c.op_no, count(*) AS based_on, median(date_diff('second', c.comp, f.finish)) AS remaining_s
      FROM c JOIN f ON f.lot_id = c.lot_id GROUP BY f.product_code, c.op_no),
u AS (SELECT DISTINCT lot_id FROM e WHERE lot_id NOT IN (SELECT lot_id FROM f)),
z AS (SELECT lot_id, op_no, comp FROM c QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY comp DESC, op_no DESC) = 1)
SELECT u.lot_id, l.product_code, z.op_no AS last_op, z.comp AS last_comp, coalesce(r.based_on, 0) AS based_on,
       CAST(r.remaining_s AS DOUBLE) AS remaining_s,
       z.comp + to_microseconds(CAST(r.remaining_s * 1000000 AS BIGINT)) AS expected_finish
FROM u LEFT JOIN lots l ON l.lot_id = u.lot_id LEFT JOIN z ON z.lot_id = u.lot_id
LEFT JOIN r ON r.product_code = l.product_code AND r.op_no = z.op_no"""

PRODUCT_OPERATION_WAITS_SQL = "WITH w AS (" + OPERATION_WAIT_TIMES_SQL + """)
SELECT l.product_code, w.op_no, count(*) AS lots, count(w.wait_s) AS waited, avg(w.wait_s) AS avg_s,
       min(w.wait_s) AS min_s, max(w.wait_s) AS max_s
FROM w LEFT JOIN lots l ON l.lot_id = w.lot_id GROUP BY l.product_code, w.op_no"""
