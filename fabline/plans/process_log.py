"""Equipment log jobs: cleaning, first passes, unit labels and wide per-panel tables.

The cleaned log is the equipment log restricted to registered panels, with
exact duplicate rows removed, bookkeeping columns dropped, keys stripped of
padding and NaN turned into NULL.  Wide tables are built from one row per
(process, panel, unit label) and pivoted last, so the data stays long and
keyed for as long as possible.
"""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabline.functions.columns import LEAD_COLUMNS, PROCESS_VALUES, nan_to_null, quote, strip_key, unit_label
from fabline.functions.sqltext import nan_null_sql, strip_sql
from fabline.operators.relational import distinct_rows, first_row_per_key, non_null_counts, sort_by_key
from fabline.session import materialize, storage_dir
from fabline.sources.published import new_delivery, publish
from fabline.sources.tables import Tables

# Columns of the cleaned log, in order.
CLEAN_COLUMNS = ("material_id", "process_code", "process_label", "unit_name", "measured_dt", "st_time",
                 "end_time", "eqp_id", "log_num", *PROCESS_VALUES, "remark")

# Values a first pass keeps; also its tie-break order after the start time.
PASS_VALUES = ("measured_dt", "st_time", "end_time", "eqp_id", *PROCESS_VALUES, "remark")


def label_lookup(process_codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach ``process_label``: the display label, else the code itself."""
    lab = labels.select("process_code", F.col("label").alias("__label"))
    return (process_codes.join(lab, "process_code", "left")
            .withColumn("process_label", F.coalesce("__label", "process_code")).drop("__label"))


def tidy_rows(process_log: DataFrame) -> DataFrame:
    """Log rows without bookkeeping columns, keys stripped of white space and NaN turned into NULL."""
    return process_log.select(
        strip_key("material_id").alias("material_id"), "process_code", "unit_name", "measured_dt",
        "st_time", "end_time", "eqp_id", "log_num",
        *[nan_to_null(c).alias(c) for c in PROCESS_VALUES], "remark")


def extract_process_logs(process_log: DataFrame, labels: DataFrame, panels: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Cleaned log rows of the registered panels.

    Exact duplicate rows go first (all columns compared); bookkeeping columns
    are dropped and the key stripped afterwards, so rows that differed only in
    bookkeeping stay twice.  Keys are matched after stripping Unicode white
    space; case matters.

    Set ``whole_rows`` where every column is delivered: rows are then compared as in
    :func:`fabline.operators.relational.distinct_rows`.  Without it the planner can drop
    columns and comparisons that a report does not need.
    """
    wanted = panels.select(F.col("material_id").alias("__k"))
    kept = process_log.withColumn("__k", strip_key("material_id")).join(wanted, "__k", "left_semi").drop("__k")
    kept = distinct_rows(kept) if whole_rows else kept.distinct()
    return label_lookup(tidy_rows(kept), labels).select(*CLEAN_COLUMNS)


def log_from_tables(tables: dict[str, DataFrame], template: DataFrame) -> DataFrame:
    """Stack one equipment-log table per process step into the shape of the
    single log table: column names lower-cased, ``process_code`` from the
    mapping key, columns a step lacks filled with NULL of the template's type.

    This is how logs read with :func:`fabline.sources.jdbc.table_family_scan`
    (one database table per step, differing columns) enter the cleaning job.
    """
    types = dict(template.dtypes)
    parts = []
    for code, df in tables.items():
        low = df.select(*[F.col(quote(c)).alias(c.lower()) for c in df.columns])
        low = low.withColumn("process_code", F.lit(code))
        parts.append(low.select(*[F.col(quote(c)).cast(t).alias(c) if c in low.columns
                                  else F.lit(None).cast(t).alias(c) for c, t in types.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pass_flags(clean: DataFrame) -> DataFrame:
    """One row per process: whether it ever records a pass number.

    Repeated rows do not matter here, so the planner reads only these two columns.
    """
    return clean.groupBy("process_code").agg(F.max(F.col("log_num").isNotNull()).alias("__has_pass"))


def with_unit_labels(clean: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Add ``unit_label``: ``<unit>_<pass>`` ('nan' for a missing pass), or just
    the unit when the process never records a pass number."""
    flags = pass_flags(clean) if flags is None else flags
    return (clean.join(F.broadcast(flags), "process_code")       # one row per process
            .withColumn("unit_label", unit_label("unit_name", "log_num", F.col("__has_pass")))
            .drop("__has_pass"))


def first_pass_per_full_label(clean: DataFrame) -> DataFrame:
    """Earliest cleaned row per (process, panel, ``<unit>_<pass>`` label), with that label in ``__full``;
    NULL start times last, ties broken by the remaining values in order.

    The panel leads the key: it tells most rows apart, so sorting them compares little else.
    """
    full = clean.withColumn("__full", unit_label("unit_name", "log_num"))
    order = ["st_time"] + [c for c in PASS_VALUES if c != "st_time"]
    return first_row_per_key(full, ["material_id", "process_code", "unit_name", "__full"], order,
                             [*PASS_VALUES, "log_num"])


def with_short_labels(first: DataFrame, flags: DataFrame) -> DataFrame:
    """First passes with their ``unit_label``, which is just the unit in a process without pass numbers."""
    return (first.join(F.broadcast(flags), "process_code")          # one row per process
            .withColumn("unit_label", F.when(F.col("__has_pass"), F.col("__full")).otherwise(F.col("unit_name")))
            .drop("__has_pass", "__full", "unit_name", "log_num"))


def first_pass_per_unit(clean: DataFrame) -> DataFrame:
    """Earliest cleaned row per (process, panel, unit label); NULL start times
    last, ties broken by the remaining values in order.

    Rows are grouped by the full ``<unit>_<pass>`` label, which forms the same
    groups as the bare unit in a process without pass numbers.
    """
    return (with_short_labels(first_pass_per_full_label(clean), pass_flags(clean))
            .select("process_code", "material_id", "unit_label", *PASS_VALUES))


def panel_passes(process_log: DataFrame, panels: DataFrame) -> DataFrame:
    """``process_code, material_id, unit_label`` and the process values of every first pass of a
    registered panel, stored for readers that need them more than once.

    The log is reduced to first passes before these are matched with the panels.  However many
    panels there are, whole log rows are shuffled once, and the rows of a panel that holds a
    large share of the log never meet in one task.
    """
    first = first_pass_per_full_label(tidy_rows(process_log)).select(
        "process_code", "material_id", "unit_name", "__full", "log_num", *PROCESS_VALUES)
    first = materialize(first.join(panels.select("material_id"), "material_id", "left_semi"), "first-passes")
    return with_short_labels(first, pass_flags(first))


def unit_labels_per_process(clean: DataFrame) -> DataFrame:
    """Each process's unit labels with their volumes."""
    return with_unit_labels(clean).groupBy("process_code", "unit_label").agg(
        F.count("*").alias("rows"), F.countDistinct("material_id").alias("panels"),
        F.min("st_time").alias("first_start"))


def empty_columns_per_process(process_log: DataFrame) -> DataFrame:
    """(process, column) pairs where the column holds no value (NULL or NaN)."""
    cols = [c for c in process_log.columns if c not in ("material_id", "process_code")]
    counts = non_null_counts(process_log, ["process_code"], cols)
    long = counts.unpivot(["process_code"], cols, "column_name", "n")
    return (long.where(F.col("n") == 0)
            .select("process_code", F.lower("column_name").alias("column_name")))


def process_label_lookup(process_log: DataFrame, labels: DataFrame) -> DataFrame:
    counts = process_log.groupBy("process_code").agg(F.count("*").alias("rows"))
    lab = labels.select("process_code", "label")
    return (counts.join(lab, "process_code", "left")
            .select("process_code", F.coalesce("label", "process_code").alias("label"),
                    F.col("label").isNotNull().alias("has_label"), "rows"))


def _check_names(names: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen and seen[low] != n:
            raise ValueError(f"column names {seen[low]!r} and {n!r} collide ignoring case")
        if low in seen:
            raise ValueError(f"duplicate column name {n!r}")
        seen[low] = n


def discover(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (unit labels, operation
    numbers): schema information only, sorted."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def present_values(first_pass: DataFrame, by: Sequence[str] = ("process_code", "unit_label"),
                   values: Sequence[str] = PASS_VALUES) -> dict[tuple, list[str]]:
    """For every (process, unit label) of ``first_pass``, the value columns that
    hold at least one value.  One aggregate over the long first passes; only
    the counts (a few per label) reach the driver.  This fixes the columns of
    the wide tables before they are built, so no wide table is scanned twice."""
    rows = non_null_counts(first_pass, list(by), list(values)).collect()
    return {tuple(r[b] for b in by): [c for c in values if r[c] > 0] for r in rows}


def widen(first_pass: DataFrame, spine: DataFrame, label_col: str = "unit_label",
          present: dict | None = None, prefix: str = "", values: Sequence[str] = PASS_VALUES) -> DataFrame:
    """One row per spine panel with every (label, value) pair that holds a value
    as a column ``<prefix><value>_<label>``; panels without passes keep NULLs.

    ``present`` maps a label to its non-empty value columns (see
    :func:`present_values`); it is computed here when not given.
    """
    fp = first_pass.join(spine.select("material_id"), "material_id", "left_semi")
    if present is None:
        present = {k[0]: v for k, v in present_values(fp, [label_col], values).items()}
    labels = sorted(u for u, cols in present.items() if cols)
    keys = spine.select("material_id").distinct()
    if not labels:
        return keys
    payload = F.struct(*[F.col(quote(c)) for c in values])
    piv = fp.groupBy("material_id").pivot(label_col, labels).agg(F.first(payload))
    names = [f"{prefix}{c}_{u}" for u in labels for c in present[u]]
    _check_names(["material_id", *names])
    flat = piv.select("material_id", *[F.col(quote(u) + "." + quote(c)).alias(f"{prefix}{c}_{u}")
                                       for u in labels for c in present[u]])
    return keys.join(flat, "material_id", "left")


def widen_process_log(first_pass: DataFrame, spine: DataFrame, process_code: str,
                      present: dict | None = None) -> DataFrame:
    """The wide per-panel table of one process."""
    fp = first_pass.where(F.col("process_code") == process_code)
    return widen(fp, spine, present=present)


def widen_all_processes(first_pass: DataFrame, spine: DataFrame,
                        processes: Sequence[str] | None = None) -> DataFrame:
    """All processes side by side, columns ``<process>__<value>_<unit label>``.

    One pivot over (process, unit label) replaces a chain of per-process joins,
    so the passes are shuffled by panel once.  Processes come in the given
    order (default: sorted by code).
    """
    fp = first_pass.join(spine.select("material_id"), "material_id", "left_semi")
    if processes is not None:
        fp = fp.where(F.col("process_code").isin(list(processes)))
    present = present_values(fp)
    rank = {p: i for i, p in enumerate(processes)} if processes is not None else {}
    keys = sorted((k for k, cols in present.items() if cols), key=lambda k: (rank.get(k[0], 0), k))
    k = spine.select("material_id").distinct()
    if not keys:
        return k
    fp = fp.withColumn("__pl", F.concat_ws("__", "process_code", "unit_label"))
    payload = F.struct(*[F.col(quote(c)) for c in PASS_VALUES])
    piv = fp.groupBy("material_id").pivot("__pl", [f"{p}__{u}" for p, u in keys]).agg(F.first(payload))
    sel, names = [], []
    for p, u in keys:
        for c in present[(p, u)]:
            names.append(f"{p}__{c}_{u}")
            sel.append(F.col(quote(f"{p}__{u}") + "." + quote(c)).alias(names[-1]))
    _check_names(["material_id", *names])
    return k.join(piv.select("material_id", *sel), "material_id", "left")


def all_process_values_long(first_pass: DataFrame, spine: DataFrame) -> DataFrame:
    """Long form of the first-pass values of spine panels: one row per non-null value."""
    fp = first_pass.join(spine.select("material_id"), "material_id", "left_semi")
    long = fp.unpivot(["material_id", "process_code", "unit_label"], list(PROCESS_VALUES),
                      "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .select("material_id", "process_code", "unit_label", F.lower("column_name").alias("column_name"),
                    "value"))


# --- per-process datasets -------------------------------------------------------


def safe_name(label: str) -> str:
    """A folder name for a process label: path separators and control characters replaced."""
    return re.sub(r"[/\\\x00-\x1f:*?\"<>|]", "_", label)


def dataset_folder(code: str, label: str) -> str:
    """Folder of a process's dataset: its label, then its code, which tells equal labels apart."""
    return f"{safe_name(label)}-{urllib.parse.quote(code, safe='')}"


def write_per_process(clean: DataFrame, out_root: str, lead: Sequence[str] = LEAD_COLUMNS) -> list[dict]:
    """Write one dataset per process, named by its label, and publish them together.

    A reader of :func:`fabline.sources.published.published` sees the datasets of the
    last complete run until all new ones are written.  Each dataset omits the columns with no value in its process and starts
    with the leading columns.  The log is staged once, partitioned by process,
    so each process dataset reads only its own partition.  Returns one manifest
    entry per process.
    """
    spark = clean.sparkSession
    cols = [c for c in clean.columns if c not in ("process_code", "process_label")]
    delivery = new_delivery(out_root)
    stage = f"{delivery}/_staged"
    clean.write.mode("overwrite").partitionBy("process_code").parquet(stage)
    staged = spark.read.schema(clean.schema).parquet(stage)      # else codes such as 003 come back as numbers
    counts = non_null_counts(staged, ["process_code", "process_label"], cols).collect()
    manifest = []
    for row in sorted(counts, key=lambda r: r["process_code"]):
        keep = [c for c in cols if row[c] > 0 or c in lead]
        order = [c for c in lead if c in keep] + [c for c in keep if c not in lead]
        manifest.append({"process_code": row["process_code"], "process_label": row["process_label"],
                         "path": f"{delivery}/{dataset_folder(row['process_code'], row['process_label'])}", "columns": order})

    def write(m: dict) -> None:
        part = staged.where(F.col("process_code") == m["process_code"])
        (part.select(*[F.col(quote(c)) for c in m["columns"]], "process_code", "process_label")
         .write.mode("overwrite").parquet(m["path"]))

    run_concurrently(write, manifest)
    publish(spark, out_root, delivery, manifest)
    return manifest


def run_concurrently(fn, items, threads: int = 8) -> None:
    """Submit one Spark job per item from several driver threads, so small
    per-group writes share the cluster instead of running one after another."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
        for f in [pool.submit(fn, it) for it in items]:
            f.result()


def read_per_process(spark: SparkSession, manifest: list[dict], schema_of: DataFrame) -> DataFrame:
    """Read the per-process datasets back as one table with the given columns."""
    types = dict(schema_of.dtypes)
    parts = []
    for m in manifest:
        df = spark.read.parquet(m["path"])
        parts.append(df.select(*[F.col(quote(c)) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                                 for c in schema_of.columns]))
    if not parts:
        return schema_of.limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_step_table(table: DataFrame, panels: DataFrame, code: str) -> DataFrame:
    """One step's own source table for the wanted panels, under its own columns.

    Exact repeats go first, then the bookkeeping column, so rows that differed only
    there stay twice.  Keys lose white space at both ends; NaN becomes null.
    """
    wanted = panels.select(F.col("material_id").alias("__k")).distinct()
    kept = (table.distinct().drop("lot_num").withColumn("material_id", strip_key("material_id"))
            .join(wanted, F.col("material_id") == F.col("__k"), "left_semi"))
    return kept.select(F.lit(code).alias("process_code"), *[
        (nan_to_null(c) if kind in ("double", "float") else F.col(quote(c))).alias(c) for c, kind in kept.dtypes])


def extract_step_tables(tables: dict[str, DataFrame], panels: DataFrame, out_root: str) -> DataFrame:
    """Clean every step's table, write each without its empty columns and return all rows stacked by column name."""
    spark = panels.sparkSession
    cleaned = {code: clean_step_table(t, panels, code) for code, t in tables.items()}
    folders = {code: f"{out_root}/{urllib.parse.quote(code, safe='')}" for code in cleaned}

    def write(code: str) -> None:
        rows = materialize(cleaned[code], "step-table")
        held = rows.agg(*[F.count(quote(c)).alias(c) for c in rows.columns]).first()
        rows.select(*[quote(c) for c in rows.columns if held[c] or c in ("process_code", *LEAD_COLUMNS)]).write.parquet(folders[code])

    run_concurrently(write, list(cleaned))
    out = None
    for code, rows in cleaned.items():
        written = spark.read.parquet(folders[code])
        missing = {c: F.lit(None).cast(kind) for c, kind in rows.dtypes if c not in written.columns}
        part = written.withColumns(missing) if missing else written
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# --- jobs over a data folder ------------------------------------------------------


def clean_log(t: Tables, whole_rows: bool = False) -> DataFrame:
    return extract_process_logs(t.process_log, t.process_labels, t.panels, whole_rows)


def extract_process_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the log, write one dataset per process and return the rows read back."""
    clean = clean_log(Tables(spark, root), whole_rows=True)
    manifest = write_per_process(clean, storage_dir(spark, "process_logs"))
    return read_per_process(spark, manifest, clean)


#: Order of the numbered log.
LOG_ORDER = ("material_id", "st_time", "process_code", "unit_name", "log_num", "measured_dt", "end_time", "eqp_id",
             *PROCESS_VALUES, "remark")


def ordered_process_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned log as one numbered sequence, panel by panel in time order, written in that order and read back."""
    return sort_by_key(clean_log(Tables(spark, root), whole_rows=True), LOG_ORDER).select("position", *CLEAN_COLUMNS)


#: Columns of the stacked step tables.
STEP_COLUMNS = ("process_code", "material_id", "unit_name", "measured_dt", "st_time", "end_time", "eqp_id", "log_num",
                "spindle_krpm", "feed_mpm", "hit_count", "energy_mj", "offset_x_um", "offset_y_um", "mask_id", "temp_c",
                "speed_mpm", "spray_kpa")


def extract_step_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The source tables of single process steps, cleaned and stacked into one log."""
    t = Tables(spark, root)
    tables = {code: t.table(f"steplog_{code.lower()}") for code in ("C08", "C26", "C33")}
    return extract_step_tables(tables, t.panels, storage_dir(spark, "step-tables")).select(*STEP_COLUMNS)


def first_pass_per_unit_job(spark: SparkSession, root: str) -> DataFrame:
    return first_pass_per_unit(clean_log(Tables(spark, root)))


def unit_labels_per_process_job(spark: SparkSession, root: str) -> DataFrame:
    return unit_labels_per_process(clean_log(Tables(spark, root)))


def empty_columns_per_process_job(spark: SparkSession, root: str) -> DataFrame:
    return empty_columns_per_process(Tables(spark, root).process_log)


def process_label_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return process_label_lookup(t.process_log, t.process_labels)


def all_process_values_long_job(spark: SparkSession, root: str) -> DataFrame:
    from fabline.plans.capability import panel_spine
    t = Tables(spark, root)
    return all_process_values_long(first_pass_per_unit(clean_log(t)), panel_spine(t.measurement_files, t.panels))


def widen_process_log_job(spark: SparkSession, root: str, process_code: str | None = None) -> DataFrame:
    """The wide table of one process (by default the first process in route order)."""
    from fabline.plans.capability import panel_spine
    t = Tables(spark, root)
    if process_code is None:
        first = t.process_labels.orderBy("route_seq").select("process_code").first()
        process_code = first[0]
    # Stored first: the columns are found in one pass over them and filled in another.
    inputs = {"first-pass": first_pass_per_unit(clean_log(t)).where(F.col("process_code") == process_code),
              "spine": panel_spine(t.measurement_files, t.panels).select("material_id")}
    stored: dict[str, DataFrame] = {}
    run_concurrently(lambda name: stored.update({name: materialize(inputs[name], name)}), list(inputs))
    return widen_process_log(stored["first-pass"], stored["spine"], process_code)


# --- reference SQL (DuckDB, tables as views) -------------------------------------

_VALUES_SQL = ", ".join(f"{nan_null_sql(c)} AS {c}" for c in PROCESS_VALUES)

CLEAN_SQL_CTE = f"""
kept AS (SELECT DISTINCT * FROM process_log
         WHERE {strip_sql('material_id')} IN (SELECT material_id FROM panels)),
clean AS (
  SELECT {strip_sql('material_id')} AS material_id, k.process_code,
         coalesce(l.label, k.process_code) AS process_label, unit_name, measured_dt, st_time, end_time,
         eqp_id, log_num, {_VALUES_SQL}, remark
  FROM kept k LEFT JOIN process_labels l ON l.process_code = k.process_code),
labelled AS (
  SELECT *, CASE WHEN count(log_num) OVER (PARTITION BY process_code) > 0
                 THEN unit_name || '_' || coalesce(CAST(log_num AS VARCHAR), 'nan')
                 ELSE unit_name END AS unit_label
  FROM clean)"""

_LOG_ORDER_SQL = ", ".join(f"{c} NULLS LAST" for c in LOG_ORDER)

ORDERED_PROCESS_LOG_SQL = "WITH" + CLEAN_SQL_CTE + f"""
SELECT row_number() OVER (ORDER BY {_LOG_ORDER_SQL}) AS position, {", ".join(CLEAN_COLUMNS)} FROM clean"""

_STEP_TABLES_SQL = "\nUNION ALL BY NAME\n".join(f"""
SELECT '{code}' AS process_code, {strip_sql('material_id')} AS material_id, unit_name, measured_dt, st_time, end_time, eqp_id,
       {columns}
FROM (SELECT DISTINCT * FROM steplog_{code.lower()})
WHERE {strip_sql('material_id')} IN (SELECT material_id FROM panels)""" for code, columns in {
    "C08": ", ".join(["log_num", "hit_count", *[f"{nan_null_sql(c)} AS {c}" for c in ("spindle_krpm", "feed_mpm")]]),
    "C26": ", ".join(["mask_id", *[f"{nan_null_sql(c)} AS {c}" for c in ("energy_mj", "offset_x_um", "offset_y_um")]]),
    "C33": ", ".join(["log_num", *[f"{nan_null_sql(c)} AS {c}" for c in ("temp_c", "speed_mpm", "spray_kpa")]])}.items())

EXTRACT_STEP_TABLES_SQL = f"SELECT {', '.join(STEP_COLUMNS)} FROM ({_STEP_TABLES_SQL})"

EXTRACT_PROCESS_LOGS_SQL = "WITH" + CLEAN_SQL_CTE + "\nSELECT " + ", ".join(CLEAN_COLUMNS) + " FROM clean"

_ORDER_SQL = ", ".join(f"{c} NULLS LAST" for c in ["st_time"] + [c for c in PASS_VALUES if c != "st_time"])

FIRST_PASS_PER_UNIT_SQL = "WITH" + CLEAN_SQL_CTE + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY process_code, material_id, unit_label
                                        ORDER BY {_ORDER_SQL}) AS rn FROM labelled)
SELECT process_code, material_id, unit_label, {", ".join(PASS_VALUES)} FROM ranked WHERE rn = 1"""

UNIT_LABELS_PER_PROCESS_SQL = "WITH" + CLEAN_SQL_CTE + """
SELECT process_code, unit_label, count(*) AS rows, count(DISTINCT material_id) AS panels,
       min(st_time) AS first_start
FROM labelled GROUP BY process_code, unit_label"""

_LOG_COLUMNS = ("unit_name", "log_num", "measured_dt", "st_time", "end_time", "eqp_id", "unit_num", "parts_num",
                "recipe_code", "pn", "jn", "openo", "lotno", "lot_num", *PROCESS_VALUES, "aux_1", "remark")
_DOUBLES = (*PROCESS_VALUES, "aux_1")

EMPTY_COLUMNS_PER_PROCESS_SQL = "WITH c AS (SELECT process_code, " + ", ".join(
    f"count({nan_null_sql(c) if c in _DOUBLES else c}) AS {c}" for c in _LOG_COLUMNS
) + " FROM process_log GROUP BY process_code)\n" + "\nUNION ALL\n".join(
    f"SELECT process_code, '{c}' AS column_name FROM c WHERE {c} = 0" for c in _LOG_COLUMNS)

PROCESS_LABEL_LOOKUP_SQL = """
SELECT p.process_code, coalesce(l.label, p.process_code) AS label, l.label IS NOT NULL AS has_label, p.rows
FROM (SELECT process_code, count(*) AS rows FROM process_log GROUP BY process_code) p
LEFT JOIN process_labels l ON l.process_code = p.process_code"""
