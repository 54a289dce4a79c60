"""Keyed scans of database tables over JDBC.

Equipment logs often live in one database table per process step, with
differing columns.  ``jdbc_keyed_scan`` reads the rows of a list of panels
from one table in parallel: the key list is split into ``partitions``
predicates, each read by its own task, and the filter runs in the database.
``table_family_scan`` runs one such scan per process code and tags the rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _literal(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def key_predicates(key: str, keys: Sequence[str], partitions: int) -> list[str]:
    """``key IN (...)`` predicates, one per partition, covering every key once."""
    if not _NAME.match(key):
        raise ValueError(f"bad column name {key!r}")
    keys = sorted(set(keys))
    n = max(1, min(partitions, len(keys)))
    chunks = [keys[i::n] for i in range(n)]
    return [f"{key} IN ({', '.join(_literal(k) for k in c)})" for c in chunks if c]


def jdbc_keyed_scan(spark: SparkSession, url: str, table: str, key: str, keys: Sequence[str],
                    properties: dict | None = None, partitions: int = 8, distinct: bool = True) -> DataFrame:
    """All columns of ``table`` for the listed keys, read by ``partitions`` tasks.

    Table and column names are validated; key literals are escaped.  With
    ``distinct`` exact duplicate rows are removed in Spark afterwards.
    """
    if not _NAME.match(table):
        raise ValueError(f"bad table name {table!r}")
    df = spark.read.jdbc(url, table, predicates=key_predicates(key, keys, partitions),
                         properties=dict(properties or {}))
    return df.distinct() if distinct else df


def table_family_scan(read: Callable[[str], DataFrame], template: str, codes: Iterable[str],
                      code_column: str = "process_code") -> dict[str, DataFrame]:
    """One lazy scan per code of tables named ``template.format(code)``, each
    tagged with its code.  Schemas may differ between codes, so the result is
    a mapping; ``union_by_name`` stacks them when one table is wanted."""
    return {code: read(template.format(code)).withColumn(code_column, F.lit(code)) for code in codes}
