"""Workbook deliveries: the operation log per lot, the cleaned equipment log per
process and product, and step workbooks widened to one row per panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabline.functions.columns import base_name, derive_output_name, unit_label
from fabline.operators.relational import first_row_per_key
from fabline.plans.process_log import clean_log
from fabline.session import materialize, storage_dir
from fabline.sources.measurement import list_measurement_tree
from fabline.sources.tables import Tables
from fabline.sources.workbook import export_sparse_workbooks, export_workbooks, read_workbooks

OP_LOG_COLUMNS = ("lot_id", "entry_date", "entry_time", "kind", "op_no", "op_name", "operator_id", "remark")


def op_log_workbook_roundtrip(op_log: DataFrame, out_root: str) -> DataFrame:
    """Write one workbook per lot (first sheet, header row, dates as dates,
    times as text), then read every workbook back as one table with the
    workbook base name kept."""
    spark = op_log.sparkSession
    rows = op_log.select(*OP_LOG_COLUMNS)
    manifest = export_workbooks(rows, ["lot_id"], out_root, order_by=["entry_date", "entry_time"], one_sheet=True)
    manifest.count()
    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes)
    return read_workbooks(spark, out_root, schema)


def process_workbook_export(clean: DataFrame, panels: DataFrame, lots: DataFrame, out_root: str) -> DataFrame:
    """One workbook per (process, product) of the cleaned log, rows sorted by
    panel then start time (NULLs last), on further sheets when one is full;
    returns the manifest."""
    product = panels.select("material_id", "lot_id").join(lots.select("lot_id", "product_code"), "lot_id", "left")
    rows = clean.join(product.drop("lot_id"), "material_id", "left")
    return export_workbooks(rows, ["process_code", "product_code"], out_root, order_by=["material_id", "st_time"])


def widen_step_workbooks(spark: SparkSession, folder: str, spine: DataFrame, schema: StructType, out_root: str) -> DataFrame:
    """Widens every workbook ``<step>_<lot_id>.xlsx`` of ``folder`` to one row per measured
    panel of its lot and delivers it as ``<step>_<lot_id>_processed.xlsx``.

    ``schema`` has all columns that the sources may hold; each source has only its own.
    ``spine`` lists the measured panels with their lots.  A panel's earliest pass per unit
    label gives its values, in columns ``<value>_<unit label>`` that hold at least one.
    Returns source, output, panels and columns (sorted) of every source.  The values stay
    one row each up to the sheet, so workbooks may differ in their columns and have thousands.
    """
    key, label = ["source", "material_id"], ["unit_name", "log_num"]
    names = [f.name for f in schema.fields if f.name not in ("material_id", *label)]
    lot = F.regexp_extract("source", r"_(\d+)\.xlsx$", 1).try_cast("long")
    sources = list_measurement_tree(spark, folder, "*.xlsx").select(base_name("path").alias("source")).withColumn("lot_id", lot)
    panels = materialize(sources.join(spine.select("material_id", "lot_id").distinct(), "lot_id").select(*key), "step-panels")
    rows = materialize(read_workbooks(spark, folder, schema, file_column="source"), "step-rows")      # files are read once
    passes = rows.groupBy("source").agg((F.count("log_num") > 0).alias("has_pass"))
    labelled = rows.join(panels, key, "left_semi").join(passes, "source").withColumn("unit_label", unit_label("unit_name", "log_num", F.col("has_pass")))
    first = first_row_per_key(labelled, [*key, "unit_label"], ["st_time", *[n for n in names if n != "st_time"]], names)

    def cell(name: str, kind: str):
        whole, number = kind in ("int", "bigint"), kind in ("double", "float")
        as_ = lambda is_, t: (F.col(name) if is_ else F.lit(None)).cast(t)
        text = F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else F.col(name).cast("string")
        return F.struct(F.concat(F.lit(f"{name}_"), "unit_label").alias("name"), as_(whole, "long").alias("whole"), as_(number, "double").alias("number"),
                        (F.lit(None) if whole or number else text).cast("string").alias("text"), F.col(name).isNotNull().alias("held"))

    kinds = dict(first.dtypes)
    cells = materialize(first.select(*key, F.inline(F.array(*[cell(n, kinds[n]) for n in names]))).where("held").drop("held"), "step-cells")
    columns = (cells.select("source", "name").distinct()
               .withColumn("at", F.row_number().over(Window.partitionBy("source").orderBy("name"))))
    number = lambda kind: F.lit(None).cast(kind)
    one = lambda at, text: F.struct(at.cast("int").alias("at"), number("long").alias("whole"), number("double").alias("number"), text.alias("text"))
    heads = (sources.join(columns, "source", "left").groupBy("source")
             .agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), one(F.col("at"), F.col("name"))))).alias("cells"))
             .select("source", F.lit(0).cast("long").alias("place"), F.concat(F.array(one(F.lit(0), F.lit("material_id"))), "cells").alias("cells")))
    filled = (cells.join(columns, ["source", "name"]).groupBy(*key)
              .agg(F.array_sort(F.collect_list(F.struct(F.col("at").cast("int").alias("at"), "whole", "number", "text"))).alias("cells")))
    place = F.row_number().over(Window.partitionBy("source").orderBy("material_id")).cast("long")
    body = panels.join(filled, key, "left").select("source", place.alias("place"), F.concat(
        F.array(one(F.lit(0), F.col("material_id"))), F.coalesce("cells", F.array().cast(heads.schema["cells"].dataType))).alias("cells"))
    book = derive_output_name("source")
    written = materialize(export_sparse_workbooks(heads.unionByName(body).withColumn("book", book), out_root), "step-manifest")
    listed = heads.select("source", book.alias("book"), F.array_sort(F.transform("cells", lambda c: c["text"])).alias("columns"))
    return written.join(listed, "book").select("source", F.col("book").alias("output"), F.col("rows").alias("panels"), "columns")


def op_log_workbook_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    return op_log_workbook_roundtrip(Tables(spark, root).op_log, storage_dir(spark, "op_log_workbooks"))


def process_workbook_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the workbooks and return the manifest, stored once so that
    reading it does not write the files again."""
    t = Tables(spark, root)
    run = storage_dir(spark, "process_workbooks")
    manifest = process_workbook_export(clean_log(t, whole_rows=True), t.panels, t.lots, f"{run}/books")
    manifest.write.mode("overwrite").parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest").select(
        "process_code", "product_code", F.col("rows").cast("bigint"), "path")
