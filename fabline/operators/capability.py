"""Grouped mean, sample standard deviation and one-sided capability index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.functions.columns import cpk, round2

# Upper specification limit of the distance process, in micrometres.
DEFAULT_USL = 13.5


def group_mean_std(df: DataFrame, by: Sequence[str], value: str, extra=()) -> DataFrame:
    """Count, mean and sample (n - 1) standard deviation per group, missing
    values skipped.  A partial aggregate runs before the shuffle, so only one
    buffer per group and partition crosses the network."""
    return df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        *extra,
    )


def process_capability(df: DataFrame, by: Sequence[str], value: str, usl: float = DEFAULT_USL,
                       extra=()) -> DataFrame:
    """:func:`group_mean_std` plus ``cpk = (usl - mean) / (3 * stddev)``,
    NULL when the deviation is missing or zero.  It may be negative."""
    stats = group_mean_std(df, by, value, extra)
    return stats.withColumn("cpk", cpk(F.col("mean"), F.col("stddev"), usl))


def capability_state(df: DataFrame, by: Sequence[str], value: str, extra=()) -> DataFrame:
    """One row per group that stands for its values in any later :func:`merged_capability`:
    count, mean, squared deviations from it, least and largest value."""
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("low"), F.max(value).alias("high"), *extra)


def merged_capability(states: DataFrame, by: Sequence[str], usl: float = DEFAULT_USL, extra=()) -> DataFrame:
    """The statistics of :func:`process_capability` over all values behind ``states``, grouped anew.

    Squares are taken around the limit, near which values lie, so that their sums lose no digits.
    """
    n, away = F.col("n"), F.col("mean") - F.lit(usl)
    sums = states.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum(n * away).alias("_away"), F.sum(F.col("squares") + n * away * away).alias("_squares"),
        F.min("low").alias("_low"), F.max("high").alias("_high"), *extra)
    spread = F.sqrt(F.greatest(F.col("_squares") - F.col("_away") * F.col("_away") / n, F.lit(0.0)) / (n - 1))
    stats = sums.withColumns({"mean": F.col("_away") / n + F.lit(usl), "stddev": F.when(
        n > 1, F.when(F.col("_low") == F.col("_high"), F.lit(0.0)).otherwise(spread))})
    return stats.withColumn("cpk", cpk(F.col("mean"), F.col("stddev"), usl)).drop("_away", "_squares", "_low", "_high")


def round_statistics(df: DataFrame, cols: Sequence[str] = ("mean", "stddev", "cpk")) -> DataFrame:
    """Round the statistics half to even at two decimals, after the index is computed."""
    return df.withColumns({c: round2(c) for c in cols})
