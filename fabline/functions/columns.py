"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All white space of Unicode: blank, tab, U+3000, ...
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# A decimal number: optional sign, digits with an optional fraction, ASCII only.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Entry times of the operation log: H:mm:ss or HH:mm:ss with hour 0-23.
CLOCK_TIME = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Bookkeeping columns of the equipment log that carry no process meaning.
BOOKKEEPING_COLUMNS = ("unit_num", "parts_num", "recipe_code", "pn", "jn", "openo", "lotno", "lot_num")

# Measured process values of the equipment log, in table order.
PROCESS_VALUES = ("temp_c", "pressure_kpa", "speed_mpm", "current_a", "dwell_s", "conc_gl",
                  "flow_lpm", "vacuum_pa")

# Leading columns of every per-process log dataset, in this order.
LEAD_COLUMNS = ("material_id", "unit_name", "measured_dt", "st_time", "end_time", "eqp_id")


def col_of(c: str | Column) -> Column:
    return F.col(quote(c)) if isinstance(c, str) else c


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, nulls and NaN included, times to the microsecond."""
    how = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(quote(c)) for c in columns]), how), 256)


def quote(name: str) -> str:
    """Backtick a column name so dots and other symbols are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def strip_key(c: str | Column) -> Column:
    """Strip Unicode white space from both ends (plain ``trim`` only removes blanks)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so averages and emptiness tests skip it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_decimal(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(DECIMAL_NUMBER), F.lit(False))


def base_name(path: str | Column) -> Column:
    return F.substring_index(col_of(path), "/", -1)


def is_measurement_name(path: str | Column) -> Column:
    """Measurement files are named ``F*.csv``; case matters."""
    name = base_name(path)
    return name.startswith("F") & name.endswith(".csv")


def key_from_path(path: str | Column) -> Column:
    """Panel key of a measurement file: its first folder (the lot prefix) plus
    the four characters before ``.csv``."""
    p = col_of(path)
    folder = F.when(F.instr(p, "/") > 0, F.substring_index(p, "/", 1)).otherwise(F.lit(""))
    return F.concat(folder, F.substring(p, -8, 4))


def round2(c: str | Column) -> Column:
    """Round to two decimals the way NumPy does: scale, round half to even, unscale.

    ``1.015`` gives ``1.01`` here (its binary value is below the tie), where a
    decimal rounding would give ``1.02``.
    """
    return F.rint(col_of(c) * 100) / 100


def cpk(mean: Column, stddev: Column, usl: float) -> Column:
    """One-sided capability index against an upper limit; NULL when undefined."""
    return F.when(stddev.isNotNull() & (stddev != 0), (F.lit(usl) - mean) / (stddev * 3))


def unit_label(unit: str | Column, log_num: str | Column, label_with_pass: Column | None = None) -> Column:
    """``<unit>_<pass>``, with ``nan`` for a missing pass number; just the unit
    when ``label_with_pass`` is false (a process that never records passes)."""
    u, n = col_of(unit), col_of(log_num)
    full = F.concat(u, F.lit("_"), F.coalesce(n.cast("string"), F.lit("nan")))
    if label_with_pass is None:
        return full
    return F.when(label_with_pass, full).otherwise(u)


def entry_timestamp(date: str | Column, time: str | Column) -> Column:
    """Combine an entry date and an ``H:mm:ss`` text into a zone-less timestamp;
    NULL when the time does not parse."""
    t = col_of(time)
    parts = F.split(t, ":")
    stamp = F.make_timestamp_ntz(
        F.year(col_of(date)), F.month(col_of(date)), F.dayofmonth(col_of(date)),
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), parts.getItem(2).cast("int"))
    return F.when(F.coalesce(t.rlike(CLOCK_TIME), F.lit(False)), stamp)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def monday_of(ts: str | Column) -> Column:
    """The Monday starting the week of a timestamp or date."""
    d = F.to_date(col_of(ts))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def day_of(ts: str | Column) -> Column:
    return F.to_date(col_of(ts))


def derive_output_name(path: str | Column, suffix: str = "_processed") -> Column:
    """Base name of a path with ``suffix`` inserted before the extension."""
    name = base_name(path)
    return F.when(F.instr(name, ".") > 0,
                  F.regexp_replace(name, r"^(.*)(\.[^.]*)$", "$1" + suffix.replace("$", "\\$") + "$2")
                  ).otherwise(F.concat(name, F.lit(suffix)))


def cast_and_scale(c: str | Column, factor: float = 1000.0) -> Column:
    """Text read as a decimal number times ``factor`` (millimetres to
    micrometres by default); NULL when it is not a number."""
    x = col_of(c)
    return F.when(is_decimal(x), x.try_cast("double") * F.lit(factor))


def round_numeric(df: DataFrame) -> DataFrame:
    """Round every double column half to even at two decimals (see :func:`round2`)."""
    return df.withColumns({n: round2(n) for n, t in df.dtypes if t in ("double", "float")})


# Zone-free arithmetic on zone-less timestamps: nothing here depends on the
# session time zone, so results do not move across daylight-saving changes.
def epoch() -> Column:
    """1970-01-01 00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_of(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), col_of(ts))


def from_micros(m: str | Column) -> Column:
    """The zone-less timestamp ``m`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", col_of(m), epoch())


def hour_start(ts: str | Column) -> Column:
    """The start of the hour of a zone-less timestamp."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def time_bucket(ts: str | Column, unit: str) -> Column:
    """A monotone bucket of a zone-less timestamp: hour, day, week (Monday) or month."""
    t = col_of(ts)
    if unit == "hour":
        return hour_start(t)
    if unit == "day":
        return F.to_date(t)
    if unit == "week":
        return monday_of(t)
    if unit == "month":
        return F.trunc(F.to_date(t), "MM")
    raise ValueError(f"unknown bucket {unit!r}")
