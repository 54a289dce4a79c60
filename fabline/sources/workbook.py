"""Spreadsheet workbooks (.xlsx) as a source and a sink.

No spreadsheet library is needed: a workbook is a zip of XML parts, written
and read with the standard library inside Spark tasks.  Export sorts all rows
by group and lets every task format and compress its stretch of them, so the
rows of a large group are the work of many tasks; one task per workbook then
only joins the finished fragments into a file.  It returns a manifest.  Import
lists files with the binary source and parses each one in ``mapInPandas``,
so files are read in parallel.

Values supported: text (inline strings on write; shared and inline strings
on read), numbers, booleans, dates (date-formatted serials) and timestamps
(ISO text on write, so microseconds survive; date-formatted serials are also
read).  A missing
cell is NULL; an empty text cell is an empty string.  Characters that XML
cannot hold are escaped as ``_xHHHH_``, as spreadsheet applications do.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import io
import itertools
import numbers
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pa_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from fabline.sources.files import file_system

MAX_ROWS = 1_048_576  # rows of one sheet, header included
MAX_COLS = 16_384
FRAGMENT_ROWS = 5_000  # rows that are compressed together
FRAME_ROWS = 10_000  # rows read before they are handed to Spark

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_EPOCH = dt.date(1899, 12, 30)
_BAD_XML = re.compile("[\x00-\x08\x0b-\x1f\ud800-\udfff￾￿]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that show dates.
_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))


def _escape_text(s: str) -> str:
    s = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), s)
    s = _BAD_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)), s)
    return escape(s)


def _unescape_text(s: str) -> str:
    if "_x" not in s:
        return s
    out, pos = [], 0
    for m in re.finditer(r"_x005F(_x[0-9A-Fa-f]{4}_)|_x([0-9A-Fa-f]{4})_", s):
        out.append(s[pos:m.start()])
        out.append(m.group(1) if m.group(1) else chr(int(m.group(2), 16)))
        pos = m.end()
    out.append(s[pos:])
    return "".join(out)


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _cell(v) -> str:
    """A cell; its place in the row says which column it belongs to, so a missing value is an empty one."""
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return "<c/>"
    if isinstance(v, (bool, np.bool_)):
        return f'<c t="b"><v>{int(v)}</v></c>'
    if isinstance(v, dt.datetime):
        # Timestamps go out as ISO text: a day-fraction serial cannot hold
        # microseconds exactly, and the text reads back to the same value.
        return f'<c t="inlineStr"><is><t>{v.isoformat(sep=" ", timespec="microseconds")}</t></is></c>'
    if isinstance(v, dt.date):
        return f'<c s="1"><v>{(v - _EPOCH).days}</v></c>'
    if isinstance(v, numbers.Integral):
        return f"<c><v>{int(v)}</v></c>"
    if isinstance(v, numbers.Real):
        return f"<c><v>{float(v)!r}</v></c>"
    return f'<c t="inlineStr"><is><t xml:space="preserve">{_escape_text(str(v))}</t></is></c>'


def _deflated(text: str) -> tuple[int, int, bytes]:
    """Checksum and length of a text and its compressed bytes, which others can follow."""
    data = text.encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    return zlib.crc32(data), len(data), packer.compress(data) + packer.flush(zlib.Z_FULL_FLUSH)


_deflated_part = functools.lru_cache(maxsize=64)(_deflated)  # for parts that most workbooks share


def _row(cells) -> str:
    return "<row>" + "".join(map(_cell, cells)) + "</row>"


def sheet_fragment(rows) -> tuple[int, int, int, bytes]:
    """Some neighbouring rows of a sheet in their final form: number of rows, then as :func:`_deflated`."""
    texts = [_row(row) for row in rows]
    return len(texts), *_deflated("".join(texts))


def _crc_product(a: int, b: int) -> int:
    """Product of two remainders of the CRC-32 polynomial; the highest bit is the coefficient of 1."""
    out = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            out ^= b
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return out


def joined_crc(first: int, second: int, length: int) -> int:
    """CRC-32 of two byte strings in a row from theirs and the second one's length."""
    shift, power = 1 << 31, 1 << 23                  # 1, and the step over one byte
    while length:
        if length & 1:
            shift = _crc_product(shift, power)
        power = _crc_product(power, power)
        length >>= 1
    return _crc_product(shift, first) ^ second


class FragmentZip:
    """A zip archive whose entries are joined from compressed fragments, in one pass over ``file``."""

    def __init__(self, file):
        self.file, self.at, self.entries = file, 0, []

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        self.name, self.start, self.crc, self.size = name.encode(), self.at, 0, 0
        # Sizes follow the data (flag 8); as the data may be long, they take eight bytes each (field 1).
        self._write(struct.pack("<4s5H3L2H", b"PK\3\4", 45, 0x808, 8, 0, 33, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(self.name), 20)
                    + self.name + struct.pack("<2H2Q", 1, 16, 0, 0))
        self.data = self.at

    def add(self, crc: int, length: int, deflated: bytes) -> None:
        self.crc, self.size = joined_crc(self.crc, crc, length) if self.size else crc, self.size + length
        self._write(deflated)

    def end(self) -> None:
        self._write(b"\x03\x00")                     # an empty last block
        packed = self.at - self.data
        self._write(struct.pack("<4sL2Q", b"PK\7\x08", self.crc, packed, self.size))
        self.entries.append(struct.pack("<4s6H3L5H2L", b"PK\1\2", 45, 45, 0x808, 8, 0, 33, self.crc, 0xFFFFFFFF, 0xFFFFFFFF,
                                        len(self.name), 28, 0, 0, 0, 0, 0xFFFFFFFF) + self.name
                            + struct.pack("<2H3Q", 1, 24, self.size, packed, self.start))

    def close(self) -> None:
        start, n = self.at, len(self.entries)
        self._write(b"".join(self.entries))
        end, size = self.at, self.at - start
        if start > 0xFFFFFFFE:
            self._write(struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, size, start))
            self._write(struct.pack("<4sLQL", b"PK\6\7", 0, end, 1))
        self._write(struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, n, n, size, min(start, 0xFFFFFFFF), 0))


_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STYLES = (f'{_XML}<styleSheet xmlns="{_NS}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
           '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf/>'
           '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')


class WorkbookWriter:
    """Joins fragments of rows into a workbook as they come, so memory holds one fragment at a time.

    Every sheet starts with ``header``, a fragment of one row.  A fragment that no longer fits goes on in a
    further sheet, named like the first with a number.
    """

    def __init__(self, file, header: tuple[int, int, int, bytes], sheet_name: str = "Sheet1", max_rows: int = MAX_ROWS):
        self.zip = FragmentZip(file)
        self.header, self.sheet_name, self.max_rows = header, sheet_name, max_rows
        self.sheets = 0
        self._next_sheet()

    def _next_sheet(self) -> None:
        self._end_sheet()
        self.sheets += 1
        self.zip.begin(f"xl/worksheets/sheet{self.sheets}.xml")
        self.zip.add(*_deflated_part(f'{_XML}<worksheet xmlns="{_NS}"><sheetData>'))
        self.zip.add(*self.header[1:])
        self.rows = 1

    def _end_sheet(self) -> None:
        if self.sheets:
            self.zip.add(*_deflated_part("</sheetData></worksheet>"))
            self.zip.end()

    def add(self, rows: int, crc: int, length: int, deflated: bytes) -> None:
        """Adds a :func:`sheet_fragment`."""
        if self.rows + rows > self.max_rows:
            self._next_sheet()
        self.zip.add(crc, length, deflated)
        self.rows += rows

    def close(self) -> None:
        self._end_sheet()
        each = range(1, self.sheets + 1)
        titles = [self.sheet_name, *[f"{self.sheet_name} ({k})" for k in each[1:]]]
        parts = {
            "[Content_Types].xml": (
                f'<Types xmlns="{_PACKAGE}/content-types">'
                '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                f'<Default Extension="xml" ContentType="application/xml"/>'
                f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>'
                + "".join(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="{_TYPE}.worksheet+xml"/>' for k in each)
                + f'<Override PartName="/xl/styles.xml" ContentType="{_TYPE}.styles+xml"/></Types>'),
            "_rels/.rels": (
                f'<Relationships xmlns="{_PACKAGE}/relationships">'
                f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_NS}" xmlns:r="{_REL}"><sheets>'
                + "".join(f'<sheet name="{escape(t)}" sheetId="{k}" r:id="rId{k}"/>' for k, t in zip(each, titles))
                + "</sheets></workbook>"),
            "xl/_rels/workbook.xml.rels": (
                f'<Relationships xmlns="{_PACKAGE}/relationships">'
                + "".join(f'<Relationship Id="rId{k}" Type="{_REL}/worksheet" Target="worksheets/sheet{k}.xml"/>' for k in each)
                + f'<Relationship Id="rId{self.sheets + 1}" Type="{_REL}/styles" Target="styles.xml"/></Relationships>'),
        }
        for name, text in {**{name: _XML + text for name, text in parts.items()}, "xl/styles.xml": _STYLES}.items():
            self.zip.begin(name)
            self.zip.add(*_deflated_part(text))
            self.zip.end()
        self.zip.close()


def workbook_bytes(header: Sequence[str], rows, sheet_name: str = "Sheet1") -> bytes:
    """A workbook with ``header`` in row 1 and ``rows`` below it."""
    buf = io.BytesIO()
    book = WorkbookWriter(buf, sheet_fragment([header]), sheet_name)
    book.add(*sheet_fragment(rows))
    book.close()
    return buf.getvalue()


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.iter(f"{{{_NS}}}sheet"):
        rid = s.get("{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id")
        t = targets[rid].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else "xl/" + t))
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.iter(f"{{{_NS}}}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dy]|m(?!s)", code))
    xfs = st.find(f"{{{_NS}}}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMATS or custom.get(fid):
            out.add(i)
    return out


def parse_workbook(data: bytes, sheet: str | int = 0) -> tuple[list[str], list[list]]:
    """Header and value rows of one sheet.  Date-formatted numbers become
    ``datetime``; numbers stay as their text so callers choose the type."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        sheets = _sheet_paths(z)
        if isinstance(sheet, int):
            part = sheets[sheet][1]
        else:
            part = dict(sheets)[sheet]
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{{{_NS}}}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t")))
        dates = _date_styles(z)
        root = ET.fromstring(z.read(part))
    grid = []
    for row in root.iter(f"{{{_NS}}}row"):
        r = int(row.get("r")) if row.get("r") else len(grid) + 1
        cells = {}
        for j, c in enumerate(row.iter(f"{{{_NS}}}c")):
            ref = c.get("r")
            col = _col_index(ref) if ref else j
            t = c.get("t", "n")
            v = c.find(f"{{{_NS}}}v")
            if t == "inlineStr":
                val = _unescape_text("".join(x.text or "" for x in c.iter(f"{{{_NS}}}t")))
            elif v is None:
                continue
            elif t == "s":
                val = _unescape_text(shared[int(v.text)])
            elif t in ("str", "e"):
                val = _unescape_text(v.text or "")
            elif t == "b":
                val = v.text == "1"
            elif int(c.get("s", "0")) in dates:
                serial = float(v.text)
                val = dt.datetime.combine(_EPOCH, dt.time()) + dt.timedelta(days=serial)
            else:
                val = ("num", v.text)
            cells[col] = val
        grid.append((r, cells))
    if not grid:
        return [], []
    width = max((max(c) + 1 for _, c in grid if c), default=0)
    header = [str(grid[0][1].get(j, "")) for j in range(width)]
    rows = [[cells.get(j) for j in range(width)] for _, cells in grid[1:]]
    return header, rows


def _convert(v, spark_type: str):
    if v is None:
        return None
    if isinstance(v, tuple):  # a number cell
        text = v[1]
        if spark_type in ("bigint", "int", "smallint", "tinyint"):
            return int(float(text)) if ("." in text or "E" in text.upper()) else int(text)
        if spark_type in ("double", "float"):
            return float(text)
        if spark_type == "date":
            return _EPOCH + dt.timedelta(days=int(float(text)))
        return text
    if isinstance(v, dt.datetime):
        return v.date() if spark_type == "date" else (v if spark_type.startswith("timestamp") else v.isoformat(" "))
    if isinstance(v, bool):
        return v if spark_type == "boolean" else str(v).upper()
    if spark_type in ("bigint", "int"):
        return int(v)
    if spark_type == "double":
        return float(v)
    if spark_type == "date":
        return dt.date.fromisoformat(v)
    if spark_type.startswith("timestamp"):
        return dt.datetime.fromisoformat(v)
    return v


def sheet_names(data: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        return [name for name, _ in _sheet_paths(z)]


def read_workbooks(spark: SparkSession, path: str, schema: StructType | str, sheet: str | int | None = 0,
                   glob: str = "*.xlsx", file_column: str = "workbook") -> DataFrame:
    """Read every workbook under ``path`` (any depth) as one table.

    Columns are matched to the header by name; ``file_column`` keeps each
    row's workbook base name.  ``sheet`` is a name or position; None reads all
    sheets.  Files are parsed in parallel; the rows of small ones are handed on together.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    out_schema = StructType(list(schema.fields)).add(file_column, "string")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(path).select("path", "content"))

    def frame(found: dict[str, list]) -> pd.DataFrame:
        times = {name for name, t in types.items() if t.startswith("timestamp")}
        return pd.DataFrame({name: pd.Series(v, dtype=None if name in times else "object") for name, v in found.items()})

    def parse(batches):
        found: dict[str, list] = {name: [] for name in (*types, file_column)}
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                content = bytes(content)
                for name in sheet_names(content) if sheet is None else [sheet]:
                    header, rows = parse_workbook(content, name)
                    pos = {h: i for i, h in enumerate(header)}
                    for column, t in types.items():
                        i = pos.get(column)
                        found[column] += [None] * len(rows) if i is None else [_convert(r[i], t) for r in rows]
                    found[file_column] += [p.rsplit("/", 1)[-1]] * len(rows)
                    if len(found[file_column]) >= FRAME_ROWS:
                        yield frame(found)
                        found = {name: [] for name in found}
        if found[file_column]:
            yield frame(found)

    return files.mapInPandas(parse, out_schema)


def _book_name(key: Sequence) -> str:
    """Readable file name of a group; a digest of the exact key keeps keys apart that read alike."""
    readable = "__".join("null" if k is None else re.sub(r"[^\w.-]", "_", str(k)) for k in key)
    return f"{readable}__{hashlib.sha1(repr(tuple(key)).encode()).hexdigest()[:8]}.xlsx"


def export_workbooks(df: DataFrame, by: Sequence[str], out_root: str, order_by: Sequence[str] = (),
                     sheet_name: str = "Sheet1", one_sheet: bool = False, max_rows: int = MAX_ROWS) -> DataFrame:
    """Write one workbook per group of ``by`` under ``out_root`` and return a
    manifest ``<by...>, rows, path``.

    Rows are sorted by group and ``order_by`` (NULLs last) over all tasks; each
    formats and compresses its part, and one task per workbook joins the parts, so a
    group of any size needs no more memory than one fragment.  A group above
    ``max_rows`` goes on in further sheets; with ``one_sheet`` it is refused before any
    file is written.  A file is written under a temporary name and renamed when
    complete, so a retried task leaves no partial file.  ``out_root`` is a new folder on
    storage that every executor can write.
    """
    by, cols = list(by), df.columns
    if one_sheet:
        too_big = df.groupBy(*by).count().where(F.col("count") > max_rows - 1).limit(5).collect()
        if too_big:
            raise ValueError(f"groups larger than one sheet: {[tuple(r)[:-1] for r in too_big]}")
    if len(cols) > MAX_COLS:
        raise ValueError("too many columns for one sheet")

    def rows_of(batch: pa.RecordBatch) -> list[str]:
        return [_row(row) for row in zip(*[c.to_pylist() for c in batch.columns])]

    return _write_books(df, by, order_by, out_root, _book_name, rows_of, cols, sheet_name, max_rows)


def export_sparse_workbooks(rows: DataFrame, out_root: str, sheet_name: str = "Sheet1", max_rows: int = MAX_ROWS) -> DataFrame:
    """Writes workbooks that each have columns of their own; returns ``book, rows, path``.

    ``rows`` has ``book`` (a file name), ``place`` and ``cells``, an array of ``at`` (the
    column from 0 on) and ``whole``, ``number`` or ``text``, ordered by ``at``.  Place 0 is
    the header, further ones are rows; so no table is ever as wide as the widest workbook.
    """
    def rows_of(batch: pa.RecordBatch) -> list[str]:
        lists = batch.column(2)
        flat = lists.flatten()
        held = {field.name: values.to_pylist() for field, values in zip(flat.type, flat.flatten())}
        if max(held["at"], default=0) >= MAX_COLS:
            raise ValueError(f"too many columns for one sheet: one of {batch.column(0).unique().to_pylist()[:5]}")
        cells = zip(held["at"], (_cell(text if number is None else number) if whole is None else f"<c><v>{whole}</v></c>"
                                 for whole, number, text in zip(held["whole"], held["number"], held["text"])))
        out = []
        for n in lists.value_lengths().to_pylist():
            texts, width = ["<row>"], 0
            for at, text in itertools.islice(cells, n or 0):
                texts.append("<c/>" * (at - width) + text)
                width = at + 1
            out.append("".join(texts) + "</row>")
        return out

    made = _write_books(rows.select("book", "place", "cells"), ["book"], ["place"], out_root, lambda key: key[0], rows_of, None, sheet_name, max_rows)
    return made.select("book", "rows", "path")


def _write_books(df: DataFrame, by: list[str], order_by: Sequence[str], out_root: str, name_of: Callable[[Sequence], str],
                 rows_of: Callable[[pa.RecordBatch], list[str]], header: Sequence[str] | None, sheet_name: str, max_rows: int) -> DataFrame:
    """Formats the sorted rows of all groups as fragments and joins those of each group into a workbook.

    ``rows_of`` gives every row of a batch in its final form.  Without a ``header`` the first row of a group is its own, and its second column is 0.
    """
    cols = df.columns
    root = out_root.rstrip("/")
    keys = [cols.index(b) for b in by]
    most = min(FRAGMENT_ROWS, max_rows - 1)
    group = ", ".join(f"`{b}` {t}" for b, t in df.dtypes if b in by)
    names = [b for b in cols if b in by]
    places = sorted(keys)

    def fragments(batches):
        part, order = TaskContext.get().partitionId(), 0
        texts: list[str] = []
        key, own, alone = (), "", False

        def finished() -> pa.RecordBatch:
            fields = [pa.array([k], batch.schema.field(i).type) for k, i in zip(key, places)]
            made = part, order, len(texts), *_deflated("".join(texts))
            fields += [pa.array([v], t) for v, t in zip(made, (pa.int64(),) * 5 + (pa.binary(),))]
            return pa.RecordBatch.from_arrays(fields, [*names, "__part", "__order", "__rows", "__crc", "__length", "__data"])

        for batch in batches:
            found = zip(*[batch.column(i).to_pylist() for i in places])
            heads = itertools.repeat(False) if header is not None else [p == 0 for p in batch.column(1).to_pylist()]
            for text, values, head in zip(rows_of(batch), found, heads):
                if texts and (alone or len(texts) == most or repr(values) != own):
                    yield finished()
                    texts, order = [], order + 1
                if not texts:
                    key, own = values, repr(values)
                texts.append(text)
                alone = head
        if texts:
            yield finished()

    def write(batches):
        fs, folder = file_system(root)
        fs.create_dir(folder, recursive=True)
        key = book = stream = None
        part, count = "", 0

        def finish() -> pa.RecordBatch:
            book.close()
            stream.close()
            name = name_of([key[names.index(b)] for b in by])
            if fs.get_file_info(f"{folder}/{name}").type == pa_fs.FileType.File:
                fs.delete_file(part)                 # an earlier attempt of this task had finished it
            else:
                fs.move(part, f"{folder}/{name}")
            columns = [pa.array([k], batch.schema.field(i).type) for i, k in enumerate(key)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([count], pa.int64()), pa.array([f"{root}/{name}"])],
                                              [*names, "rows", "path"])

        for batch in batches:
            for i in range(batch.num_rows):          # one fragment at a time
                *own, _, _, rows, crc, length, data = (c[i].as_py() for c in batch.columns)
                if book is None or repr(own) != repr(key):
                    if book:
                        yield finish()
                    key, count = own, 0
                    part = f"{folder}/{uuid.uuid4().hex}.tmp"
                    stream = fs.open_output_stream(part)
                    first = (rows, crc, length, data) if header is None else sheet_fragment([header])
                    book = WorkbookWriter(stream, first, sheet_name, max_rows)
                    if header is None:
                        continue
                book.add(rows, crc, length, data)
                count += rows
        if book:
            yield finish()

    order = [F.col(f"`{c}`").asc_nulls_last() for c in (*by, *order_by)]
    made = df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        fragments, f"{group}, __part long, __order long, __rows long, __crc long, __length long, __data binary")
    own = [F.col(f"`{b}`") for b in by]
    return (made.repartition(*own).sortWithinPartitions(*own, "__part", "__order")
            .mapInArrow(write, f"{group}, rows bigint, path string").select(*own, "rows", "path"))
