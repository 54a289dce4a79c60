"""Relational building blocks: top-1 per key, numbered sorting, as-of matching
and running values, all as DataFrame plans.

Hot keys are expected (one panel or machine can own a large share of rows),
so per-key reductions are written as aggregates, which combine map-side
before the shuffle, rather than as windows that pull a whole key into one
task.  Ordered scans (as-of matching, running maxima) are split into time
buckets and carry each bucket's summary forward over a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabline.functions.columns import quote, time_bucket
from fabline.session import storage_dir


def non_null_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One aggregate: per group, how many non-null (and non-NaN) values each column holds."""
    types = dict(df.dtypes)

    def present(c: str) -> Column:
        x = F.col(quote(c))
        if types[c] in ("double", "float"):
            return F.count(F.nanvl(x, F.lit(None).cast(types[c])))
        return F.count(x)

    return df.groupBy(*[F.col(quote(b)) for b in by]).agg(*[present(c).alias(c) for c in cols])


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for wide tables with few repeats.

    Rows are shuffled before they are compared.  Otherwise every task that reads the
    table first keeps nearly all rows of its part in memory, to find few repeats there.
    """
    return df.repartition(*[F.col(quote(c)) for c in df.columns]).distinct()


# --- keyed reductions ---------------------------------------------------------


def _null_last_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that order rows by ``cols`` ascending with NULLs last."""
    out = []
    for i, c in enumerate(cols):
        x = F.col(quote(c))
        out.append(x.isNull().alias(f"_n{i}"))
        out.append(x.alias(f"_v{i}"))
    return out


def first_row_per_key(df: DataFrame, by: Sequence[str], order_by: Sequence[str],
                      values: Sequence[str] | None = None) -> DataFrame:
    """The earliest whole row per key by ``order_by`` ascending, NULLs last.

    Written as ``min(struct(order key, values))`` in a grouped aggregate: a
    partial aggregate keeps one candidate per key and partition before the
    shuffle, so a key holding a third of the rows costs no more than any other.
    Columns of the order are not carried a second time as values.
    """
    values = [c for c in (values if values is not None else df.columns) if c not in by]
    place = {c: f"_v{i}" for i, c in enumerate(order_by)}
    rest = [c for c in values if c not in place]
    place |= {c: f"_p{i}" for i, c in enumerate(rest)}
    best = F.min(F.struct(*_null_last_key(order_by), *[F.col(quote(c)).alias(place[c]) for c in rest])).alias("_best")
    keys = [F.col(quote(b)) for b in by]
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{place[c]}").alias(c) for c in values])


def sort_by_key(df: DataFrame, cols: Sequence[str], position: str = "position", partitions: int | None = None,
                path: str | None = None) -> DataFrame:
    """Writes ``df`` in ascending order, NULLs last, with the place of each row from 1 on in ``position``.

    Read in the order of their names, the files under ``path`` (by default a new
    folder of shared storage) hold the whole order.  Rows are shuffled once, into
    ranges of the order.  The ranges are kept on the executors' disks, counted, and
    then numbered as they stream into their files; a lost range is made again.
    """
    order = [F.asc_nulls_last(quote(c)) for c in cols]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = path or storage_dir(df.sparkSession, "sorted")
    ranges = df.repartitionByRange(n, *order).sortWithinPartitions(*order).persist(StorageLevel.DISK_ONLY)
    try:
        within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)       # counts from 0 in every partition
        placed = ranges.withColumns({"__range": F.spark_partition_id(), "__place": within})
        sizes = placed.groupBy("__range").agg(F.count("*").alias("__n"))
        before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
        (placed.join(F.broadcast(starts), "__range")                             # one row per range
         .withColumn(position, F.col("__start") + F.col("__place") + 1).drop("__range", "__place", "__start")
         .write.parquet(path))
    finally:
        ranges.unpersist()
    return df.sparkSession.read.parquet(path)


# --- ordered scans -------------------------------------------------------------


def asof_prior(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str, right_ts: str,
               payload: Sequence[str] = (), bucket: str = "day") -> DataFrame:
    """Backward as-of match: for every left row, the right row of the same key
    with the latest timestamp strictly before the left timestamp.

    Adds ``match_ts`` and one ``match_<c>`` per payload column (NULL without a
    match).  Among right rows sharing the latest time, the smallest payload
    wins.  The scan runs per (key, time bucket): both sides are unioned, sorted
    inside a bucket with left rows first on ties (which makes the match strict),
    and each bucket's latest right row is carried forward from earlier buckets
    through a small per-bucket window, so no key is ever scanned as one task.
    """
    by = list(by)
    neg = [_numeric(right, c) for c in payload]
    rtype = _struct_type(right, right_ts, payload)
    ltype = "struct<" + ", ".join(f"{quote(n)}: {t}" for n, t in left.dtypes) + ">"
    rk = F.struct(F.col(quote(right_ts)).alias("t"),
                  *[(-F.col(quote(c)) if neg[i] else F.col(quote(c))).alias(f"p{i}")
                    for i, c in enumerate(payload)])

    def bucket_of(ts: str) -> Column:
        return time_bucket(F.col(quote(ts)), bucket)

    lside = left.select(*[F.col(quote(b)) for b in by], F.col(quote(left_ts)).alias("__t"),
                        F.lit(0).alias("__side"), F.struct(*[F.col(quote(c)) for c in left.columns]).alias("__l"),
                        F.lit(None).cast(rtype).alias("__rk"))
    rside = right.where(F.col(quote(right_ts)).isNotNull()).select(
        *[F.col(quote(b)) for b in by], F.col(quote(right_ts)).alias("__t"), F.lit(1).alias("__side"),
        F.lit(None).cast(ltype).alias("__l"), rk.alias("__rk"))
    both = lside.unionByName(rside).withColumn("__b", bucket_of("__t"))
    w = (Window.partitionBy(*by, "__b").orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.withColumn("__local", F.max("__rk").over(w)).where(F.col("__side") == 0)
    # Carry: the latest right row of all strictly earlier buckets of the key,
    # over one row per (key, bucket).
    per_bucket = both.groupBy(*by, "__b").agg(F.max("__rk").alias("__bmax"))
    wb = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.max("__bmax").over(wb)).drop("__bmax")
    m = (scanned.join(carry, [*by, "__b"], "left")
         .withColumn("__m", F.greatest(F.col("__local"), F.col("__carry"))))
    sel = [F.col("__l." + quote(c)).alias(c) for c in left.columns]
    sel.append(F.col("__m.t").alias("match_ts"))
    for i, c in enumerate(payload):
        v = F.col(f"__m.p{i}")
        sel.append((-v if neg[i] else v).alias(f"match_{c}"))
    return m.select(*sel)


def _numeric(df: DataFrame, c: str) -> bool:
    return dict(df.dtypes)[c] in ("bigint", "int", "smallint", "tinyint", "double", "float")


def _struct_type(df: DataFrame, ts: str, payload: Sequence[str]) -> str:
    types = dict(df.dtypes)
    fields = [f"t: {types[ts]}"] + [f"p{i}: {types[c]}" for i, c in enumerate(payload)]
    return "struct<" + ", ".join(fields) + ">"


def bucketed_prefix(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, how: str,
                    bucket: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Running ``max`` or ``sum`` of ``value`` per key in ``order``, computed per
    (key, bucket) and completed with the totals of all earlier buckets.

    ``bucket`` must be monotone in ``order`` (a day or hour of the ordering
    time).  Each window then holds one key's bucket, and the carry comes from a
    window over one row per (key, bucket), so a key that owns a large share of
    the rows is still scanned by many tasks.  With ``inclusive`` false the
    current row is left out of its own prefix.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    by = list(by)
    d = df.withColumn("__bk", bucket)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*by, "__bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("__local", agg(value).over(w))
    totals = d.groupBy(*by, "__bk").agg(agg(value).alias("__tot"))
    wb = Window.partitionBy(*by).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("__carry", agg("__tot").over(wb)).drop("__tot")
    d = d.join(carry, [*by, "__bk"], "left")
    if how == "max":
        res = F.greatest("__local", "__carry")
    else:
        res = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    return d.withColumn(out, res).drop("__bk", "__local", "__carry")
