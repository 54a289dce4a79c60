"""Deliveries of several datasets that readers see all at once.

A delivery is written into a folder of its own.  Only when every dataset is complete
does one small file name it as the newest, so a reader gets the old datasets or the new
ones, never some of each, and a run that fails leaves the old delivery in place.  Earlier
deliveries stay readable for those who still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_ENTRY = ("version long, delivery string, "
          "datasets array<struct<process_code: string, process_label: string, path: string, columns: array<string>>>")


def new_delivery(root: str) -> str:
    """A folder under ``root`` for the datasets of one delivery."""
    return f"{root.rstrip('/')}/delivery-{uuid.uuid4().hex[:12]}"


def _newest(spark: SparkSession, root: str) -> Row | None:
    try:
        entries = spark.read.schema(_ENTRY).json(f"{root.rstrip('/')}/_published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return entries.orderBy(F.desc("version"), "delivery").first()


def publish(spark: SparkSession, root: str, delivery: str, manifest: list[dict]) -> None:
    """Makes the complete datasets of ``manifest`` the current ones under ``root``.

    Of two runs that publish at the same moment, one counts as the newer for every reader.
    """
    newest = _newest(spark, root)
    version = newest.version + 1 if newest else 1
    rows = [(m["process_code"], m["process_label"], m["path"], m.get("columns")) for m in manifest]
    # One row in one file, which appears whole.
    (spark.createDataFrame([(version, delivery, rows)], _ENTRY).coalesce(1)
     .write.mode("append").json(f"{root.rstrip('/')}/_published"))


def published(spark: SparkSession, root: str) -> list[dict]:
    """Datasets of the newest complete delivery under ``root``; none before the first."""
    newest = _newest(spark, root)
    return [d.asDict() for d in newest.datasets] if newest else []
