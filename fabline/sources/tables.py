"""Parquet tables of a data folder, read lazily by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "process_log", "measurement_files", "op_log", "inspection_results",
    "panels", "lots", "product_specs", "process_labels",
)


class Tables:
    """Lazy accessor for ``<root>/<name>.parquet``.

    Reads are declarative, so column pruning and filter pushdown reach the
    Parquet scan of whichever columns a job uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
