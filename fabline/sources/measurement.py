"""Measurement files: UTF-16 text with a byte-order mark, one file per panel.

Files arrive as a binary listing (``path``, ``modification_time``, ``length``,
``content``), the shape ``spark.read.format("binaryFile")`` gives.  Name,
length and byte-order mark are tested by Spark expressions at the scan; only
candidate files reach the per-file parser, which runs on the executors in
Arrow batches (``mapInPandas``).  Pairs, readings and statistics are then
plain Spark operators; a file's readings stay in its partition until the
partial aggregate has reduced them to one buffer per file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs as pa_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from fabline.functions.columns import DECIMAL_NUMBER, is_measurement_name, key_from_path
from fabline.session import materialize
from fabline.sources.files import file_system

# Prefix of the names of distance readings (距離 = "distance").
DISTANCE_PREFIX = "距離"

# File status values, in the order the rules are tested.
STATUSES = ("ignored_name", "empty", "no_bom", "undecodable", "no_separator", "non_numeric", "accepted")


# What parsing a file gives, in the order of ``parse_file``.
PARSED = {"status": StringType(), "sep": StringType(), "fields": ArrayType(ArrayType(StringType())),
          "n_readings": LongType(), "distances": ArrayType(DoubleType())}

#: Files whose parsed content a task holds at a time.
FILES_AT_ONCE = 500

_DECIMAL = re.compile(DECIMAL_NUMBER)
_LINE_END = re.compile(r"\r\n|\r|\n")


def parse_file(raw: bytes):
    """Decode and split one measurement file:
    ``(status, separator, fields, n_readings, distances)``.

    The bytes must start with a UTF-16 byte-order mark (checked before this
    is called).  Decoding is strict: an unpaired surrogate or an odd byte
    count makes the file ``undecodable``.  Lines end at LF, CRLF or CR and a
    final line end does not start another line.  The separator is a tab when
    line 1 splits into more than one field by tab, else a blank when it does
    by blank, else the file has ``no_separator``.  Consecutive separators
    give empty fields; an empty line gives no fields.  A distance reading
    that is not a decimal number makes the file ``non_numeric``; the
    distance values of an accepted file are returned unscaled, in file order.
    """
    codec = "utf-16-le" if raw[:2] == b"\xff\xfe" else "utf-16-be"
    try:
        text = raw[2:].decode(codec)
    except UnicodeDecodeError:
        return "undecodable", None, None, None, None
    lines = _LINE_END.split(text) if text else []
    if lines and _LINE_END.match(text[-1]):
        lines.pop()
    if not lines:
        return "no_separator", None, None, None, None
    if len(lines[0].split("\t")) > 1:
        sep = "\t"
    elif len(lines[0].split(" ")) > 1:
        sep = " "
    else:
        return "no_separator", None, None, None, None
    fields = [line.split(sep) if line else [] for line in lines]
    values = []
    for f in fields:
        if len(f) == 2 or len(f) == 4:
            for i in range(0, len(f), 2):
                if f[i].startswith(DISTANCE_PREFIX):
                    if not _DECIMAL.fullmatch(f[i + 1]):
                        return "non_numeric", sep, None, None, None
                    values.append(float(f[i + 1]))
    return "accepted", sep, fields, len(values), values


def _parser(outputs: Sequence[str]):
    """Batch parser that returns only ``outputs`` to Spark, for some files at a time, so that
    a task never holds what it has parsed of a whole batch.  What is not asked for, such as
    the text of all lines, is dropped file by file."""
    places = [list(PARSED).index(name) for name in outputs]

    def parse(batches):
        for pdf in batches:
            for start in range(0, len(pdf), FILES_AT_ONCE):
                part = pdf.iloc[start:start + FILES_AT_ONCE]
                parsed = [[p[i] for i in places] for p in (parse_file(bytes(c)) for c in part["content"])]
                out = part.drop(columns=["content"])
                for i, name in enumerate(outputs):
                    out[name] = [p[i] for p in parsed]
                yield out

    return parse


def list_measurement_tree(spark: SparkSession, root: str, glob: str = "F*.csv") -> DataFrame:
    """Every file at any depth below ``root`` whose name fits ``glob``, zero-byte ones included:
    path (relative to ``root``), modification_time (zone-less, in the session time zone), length.

    The tree is listed level by level, each folder by a task, and every level is stored, so
    the driver never holds a path.  Names that start with a dot or an underscore are left
    out with all below them, as Spark's own sources do.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = file_system(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = [f for f in fs.get_file_info(pa_fs.FileSelector(f"{top}/{folder}".rstrip("/"))) if f.base_name[0] not in "._"]
                inner = [f.type == pa_fs.FileType.Directory for f in found]
                kept = [(f"{folder}/{f.base_name}".lstrip("/"), d, f.mtime, f.size or 0) for f, d in zip(found, inner)
                        if d or fnmatchcase(f.base_name, glob)]
                yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], t) for i, t in enumerate(
                    (pa.string(), pa.bool_(), pa.timestamp("us", "UTC"), pa.int64()))], ["path", "is_folder", "at", "length"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        level = materialize(folders.repartition(tasks, "path").mapInArrow(
            entries, "path string, is_folder boolean, at timestamp, length long"), "tree-level")
        found = level.where("not is_folder").select("path", F.col("at").cast("timestamp_ntz").alias("modification_time"), "length")
        files = found if files is None else files.unionByName(found)
        folders = level.where("is_folder").select("path")
        if folders.isEmpty():
            return files


def with_content(listed: DataFrame, root: str) -> DataFrame:
    """Adds the ``content`` of each listed file below ``root``, read by the tasks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = file_system(root)
        for batch in batches:
            for i, path in enumerate(batch.column(0).to_pylist()):
                with fs.open_input_stream(f"{top}/{path}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])

    return listed.select("path", "modification_time", "length").mapInArrow(
        read, "path string, modification_time timestamp_ntz, length long, content binary")


def read_measurement_tree(spark: SparkSession, root: str, glob: str = "F*.csv") -> DataFrame:
    """Measurement files at any depth below ``root`` as a binary table.

    ``path`` is relative to ``root``, so that its first folder is the lot prefix.
    Zero-byte files are not among them; :func:`list_measurement_tree` has them.
    """
    return with_content(list_measurement_tree(spark, root, glob).where("length > 0"), root)


def has_bom(content: str | Column = "content") -> Column:
    head = F.hex(F.substring(F.col(content) if isinstance(content, str) else content, 1, 2))
    return head.isin("FFFE", "FEFF")


def candidate_filter() -> Column:
    """Files worth decoding: measurement name, not empty, with a byte-order mark."""
    return is_measurement_name("path") & (F.col("length") > 0) & has_bom("content")


def decoded_files(files: DataFrame, outputs: Sequence[str] = ("status", "n_readings")) -> DataFrame:
    """Parse every candidate file (measurement name, non-empty, with a
    byte-order mark) once, in a ``mapInPandas`` step on the executors.

    Returns ``path``, ``modification_time``, ``material_id`` and the ``outputs``
    asked for, of those in ``PARSED``: ``fields`` has one array per line and
    ``distances`` the unscaled readings, both for accepted files only.  Column
    pruning does not reach into Python, so ask only for what is used: statistics
    need no line text.
    """
    cand = files.where(candidate_filter())
    passed = ["path", *[c for c in ("modification_time",) if c in files.columns], "content"]
    cand = cand.select(*passed)
    keep = [f for f in cand.schema.fields if f.name != "content"]
    schema = StructType(keep + [StructField(name, PARSED[name]) for name in outputs])
    return cand.mapInPandas(_parser(outputs), schema).withColumn("material_id", key_from_path("path"))


def accepted_files(files: DataFrame, *outputs: str) -> DataFrame:
    """Parsed files that pass every rule, with the ``outputs`` asked for."""
    return decoded_files(files, ["status", *outputs]).where(F.col("status") == "accepted")


def file_status(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per listed file: ``path, material_id, status, n_readings``.

    The status is the first rule that applies: ignored_name, empty, no_bom,
    undecodable, no_separator, non_numeric, accepted.  Only candidates reach
    the parser; the others are classified from name, length and first bytes.
    """
    named = is_measurement_name("path")
    rest = files.where(~candidate_filter()).select(
        "path", *keep,
        F.when(named, key_from_path("path")).alias("material_id"),
        F.when(~named, F.lit("ignored_name"))
         .when(F.col("length") == 0, F.lit("empty"))
         .otherwise(F.lit("no_bom")).alias("status"),
        F.lit(None).cast("bigint").alias("n_readings"),
    )
    return rest.unionByName(decoded_files(files).select("path", *keep, "material_id", "status", "n_readings"))


def lines(files: DataFrame) -> DataFrame:
    """One row per line of each accepted file: ``path, modification_time,
    material_id, line_no, fields``."""
    acc = accepted_files(files, "fields").select("path", "modification_time", "material_id",
                                                 F.posexplode("fields").alias("pos", "f"))
    return acc.select("path", "modification_time", "material_id",
                      (F.col("pos") + 1).cast("int").alias("line_no"), F.col("f").alias("fields"))


def readings(files: DataFrame, scale: float = 1000.0) -> DataFrame:
    """All name/value pairs of accepted files, one row per pair, from lines of
    exactly two or four fields.

    ``value_um`` is the reading times ``scale`` for distance pairs
    (millimetres to micrometres by default), else NULL.
    """
    ln = lines(files).where(F.size("fields").isin(2, 4))
    f = F.col("fields")
    first = F.struct(F.lit(1).alias("pair_no"), f[0].alias("name"), f[1].alias("raw_value"))
    second = F.struct(F.lit(2).alias("pair_no"), f[2].alias("name"), f[3].alias("raw_value"))
    pairs = F.when(F.size(f) == 4, F.array(first, second)).otherwise(F.array(first))
    p = ln.select("path", "modification_time", "line_no", "material_id", F.explode(pairs).alias("p"))
    is_dist = F.col("p.name").startswith(DISTANCE_PREFIX)
    return p.select(
        "path", "modification_time", "line_no",
        F.col("p.pair_no").cast("int").alias("pair_no"),
        "material_id",
        F.col("p.name").alias("name"),
        F.col("p.raw_value").alias("raw_value"),
        is_dist.alias("is_distance"),
        F.when(is_dist, F.col("p.raw_value").try_cast("double") * F.lit(scale)).alias("value_um"),
    )
