"""Workbook export and import: round trips and a hand-assembled workbook."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from fabline.plans.exports import op_log_workbook_roundtrip
from fabline.sources.tables import Tables
from fabline.sources.workbook import parse_workbook, read_workbooks, workbook_bytes
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def test_op_log_round_trip_is_exact(spark):
    root = os.path.join(data_root(), "odd")
    op = Tables(spark, root).op_log
    out = tempfile.mkdtemp(prefix="wb-")
    back = op_log_workbook_roundtrip(op, out)
    cols = ["lot_id", "entry_date", "entry_time", "kind", "op_no", "op_name", "operator_id", "remark"]
    assert_same_rows(rows_of_spark(back.select(*cols)), rows_of_spark(op.select(*cols)))
    per_lot = {r.lot_id: r.n for r in back.groupBy("lot_id").agg(F.countDistinct("workbook").alias("n")).collect()}
    assert set(per_lot.values()) == {1}
    assert back.select("workbook").distinct().count() == len(per_lot)


def test_text_edge_cases_survive(spark):
    # Made-up values for the test: blanks, control characters, escapes, Unicode.
    texts = ["", " lead", "trail　", "a\x01b", "_x0041_", "改行\nあり", "x" * 5000]
    data = workbook_bytes(["t", "n", "d"], [[t, i, dt.date(2024, 1, 8)] for i, t in enumerate(texts)] + [[None, None, None]])
    header, rows = parse_workbook(data)
    assert header == ["t", "n", "d"]
    assert [r[0] for r in rows[:-1]] == texts
    assert rows[-1] == [None, None, None]


def _hand_made_workbook() -> bytes:
    """A two-sheet workbook written by hand with shared strings, inline strings,
    blank cells, a date serial and times both as text and as day fractions."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet2 = (f'<worksheet {ns}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
              '<c r="D1" t="s"><v>3</v></c></row>'
              '<row r="2"><c r="A2" s="1"><v>45315</v></c><c r="B2" t="inlineStr"><is><t>08:00:00</t></is></c>'
              '<c r="C2" t="s"><v>4</v></c><c r="D2"><v>10</v></c></row>'
              '<row r="3"><c r="A3" s="1"><v>45315</v></c><c r="B3" s="2"><v>0.375</v></c>'
              '<c r="D3"><v>20</v></c></row>'
              '</sheetData></worksheet>')
    shared = (f'<sst {ns}><si><t>入力日</t></si><si><t>入力時</t></si><si><t>処理種</t></si>'
              '<si><t>オペNo.元</t></si><si><t>OPST</t></si></sst>')
    styles = (f'<styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" formatCode="h:mm:ss"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    wb = (f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="一" sheetId="1" r:id="rId1"/>'
          '<sheet name="工程" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_reads_a_hand_made_workbook(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    with open(os.path.join(d, "log.xlsx"), "wb") as fh:
        fh.write(_hand_made_workbook())
    df = read_workbooks(spark, d, "`入力日` date, `処理種` string, `オペNo.元` bigint", sheet="工程")
    rows = sorted((tuple(r) for r in df.collect()), key=lambda r: r[2])
    assert rows == [(dt.date(2024, 1, 24), "OPST", 10, "log.xlsx"), (dt.date(2024, 1, 24), None, 20, "log.xlsx")]
    header, raw = parse_workbook(_hand_made_workbook(), "工程")
    assert raw[0][1] == "08:00:00"
    assert raw[1][1] == dt.datetime(1899, 12, 30, 9, 0)


def test_process_workbook_export_reads_back_each_group(spark):
    from fabline.plans.exports import process_workbook_export
    from fabline.plans.process_log import clean_log
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    clean = clean_log(t)
    out = tempfile.mkdtemp(prefix="wb-")
    manifest = process_workbook_export(clean, t.panels, t.lots, out).collect()
    assert len({r.path for r in manifest}) == len(manifest)
    schema = ", ".join(f"`{n}` {ty}" for n, ty in clean.dtypes) + ", product_code string"
    back = read_workbooks(spark, out, schema)
    want = clean.join(t.panels.select("material_id", "lot_id").join(t.lots.select("lot_id", "product_code"), "lot_id"),
                      "material_id", "left").select(*clean.columns, "product_code")
    assert_same_rows(rows_of_spark(back.drop("workbook")), rows_of_spark(want))
    assert sum(r.rows for r in manifest) == clean.count()


def test_large_groups_go_on_in_further_sheets(spark, tmp_path):
    from fabline.sources.workbook import export_workbooks, sheet_names
    texts = F.element_at(F.array(F.lit("a\r\nb"), F.lit("a\nb"), F.lit("a\rb"), F.lit(None)), (F.col("id") % 4 + 1).cast("int"))
    rows = spark.range(25).select((F.col("id") % 2).alias("k"), "id", texts.alias("t"))
    manifest = export_workbooks(rows, ["k"], str(tmp_path), ["id"], max_rows=6).collect()
    assert sorted((r.k, r.rows) for r in manifest) == [(0, 13), (1, 12)]
    with open(manifest[0].path, "rb") as file:
        assert len(sheet_names(file.read())) == 3
    back = read_workbooks(spark, str(tmp_path), "k bigint, id bigint, t string", sheet=None).drop("workbook")
    assert_same_rows(rows_of_spark(back), rows_of_spark(rows))
    with pytest.raises(ValueError, match="larger than one sheet"):
        export_workbooks(rows, ["k"], str(tmp_path / "other"), one_sheet=True, max_rows=6)


def test_a_group_of_many_fragments_reads_back_in_order(spark, tmp_path, monkeypatch):
    from fabline.sources import workbook
    monkeypatch.setattr(workbook, "FRAGMENT_ROWS", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")     # so that many tasks share the group
    try:
        rows = spark.range(2000).select(F.when(F.col("id") % 50 == 0, None).otherwise(F.lit("all")).alias("k"), "id",
                                        F.when(F.col("id") % 3 > 0, F.concat(F.lit("é<&"), "id")).alias("t")).repartition(5)
        manifest = workbook.export_workbooks(rows, ["k"], str(tmp_path), ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.k or "", r.rows) for r in manifest) == [("", 40), ("all", 1960)]
    path = next(r.path for r in manifest if r.k)
    with zipfile.ZipFile(path) as book:
        assert book.testzip() is None                # checksums of joined fragments hold
    with open(path, "rb") as file:
        _, found = parse_workbook(file.read())
    assert [int(r[1][1]) for r in found] == [i for i in range(2000) if i % 50]
    back = read_workbooks(spark, str(tmp_path), "k string, id bigint, t string").drop("workbook")
    assert_same_rows(rows_of_spark(back), rows_of_spark(rows))


def test_joined_checksums_equal_those_of_the_whole():
    import zlib
    from fabline.sources.workbook import joined_crc
    for n in (0, 1, 2, 255, 70_001):
        a, b = b"some bytes", bytes(i * i % 251 for i in range(n))
        assert joined_crc(zlib.crc32(a), zlib.crc32(b), n) == zlib.crc32(a + b)


def test_books_with_columns_of_their_own(spark, tmp_path):
    from fabline.sources.workbook import export_sparse_workbooks
    cell = "struct(int({0}) AS at, {1} AS whole, cast(null AS double) AS number, {2} AS text)"
    every = "transform(sequence(0, {n}), i -> " + cell + ")"
    head = lambda book, n: f"SELECT '{book}' AS book, 0L AS place, " + every.format("i", "cast(null AS long)", "concat('c', i)", n=n) + " AS cells"
    rows = spark.sql(" UNION ALL ".join([
        head("wide.xlsx", 5000), head("empty.xlsx", 1),
        "SELECT 'wide.xlsx', 1L, " + every.format("i", "i * 2L", "cast(null AS string)", n=5000),
        "SELECT 'wide.xlsx', 2L, array(" + cell.format("4999", "cast(null AS long)", "'last'") + ")"]))
    found = {r.book: r for r in export_sparse_workbooks(rows, str(tmp_path)).collect()}
    assert {b: r.rows for b, r in found.items()} == {"wide.xlsx": 2, "empty.xlsx": 0}
    with open(found["wide.xlsx"].path, "rb") as file:
        header, body = parse_workbook(file.read())
    assert header == [f"c{i}" for i in range(5001)]
    assert body[0] == [("num", str(2 * i)) for i in range(5001)] and body[1] == [None] * 4999 + ["last", None]


def test_step_workbooks_are_widened_under_derived_names(spark, tmp_path):
    """Two made-up sources: one with pass numbers, one of a lot without measured panels."""
    from fabline.plans.exports import widen_step_workbooks
    schema = spark.createDataFrame([], "material_id string, unit_name string, st_time timestamp_ntz, log_num int, v double").schema
    at = lambda h: dt.datetime(2024, 1, 8, h)
    (tmp_path / "in").mkdir()
    books = {"S1_7.xlsx": [["A", "U", at(2), 1, 2.5], ["A", "U", at(1), 1, 1.5], ["A", "U", at(1), None, None], ["C", "U", at(1), 3, 9.0]],
             "S2_8.xlsx": [["X", "U", at(1), None, 1.0]]}
    for name, rows in books.items():
        (tmp_path / "in" / name).write_bytes(workbook_bytes(schema.names, rows))
    spine = spark.createDataFrame([("A", 7), ("B", 7)], "material_id string, lot_id long")
    found = {r.source: r for r in widen_step_workbooks(spark, str(tmp_path / "in"), spine, schema, str(tmp_path / "out")).collect()}
    assert (found["S1_7.xlsx"].output, found["S1_7.xlsx"].panels) == ("S1_7_processed.xlsx", 2)
    assert found["S1_7.xlsx"].columns == ["material_id", "st_time_U_1", "st_time_U_nan", "v_U_1"]
    assert tuple(found["S2_8.xlsx"])[1:] == ("S2_8_processed.xlsx", 0, ["material_id"])
    header, rows = parse_workbook((tmp_path / "out" / "S1_7_processed.xlsx").read_bytes())
    assert header == ["material_id", "st_time_U_1", "st_time_U_nan", "v_U_1"]
    assert rows == [["A", "2024-01-08 01:00:00.000000", "2024-01-08 01:00:00.000000", ("num", "1.5")], ["B", None, None, None]]


def test_step_workbooks_are_read_once(spark, tmp_path, monkeypatch):
    from fabline.plans import exports
    schema = spark.createDataFrame([], "material_id string, unit_name string, st_time timestamp_ntz, log_num int, v double").schema
    (tmp_path / "in").mkdir()
    for lot in (7, 8):
        (tmp_path / "in" / f"S1_{lot}.xlsx").write_bytes(workbook_bytes(schema.names, [[f"A{lot}", "U", dt.datetime(2024, 1, 8), None, lot / 2]]))
    reads = []
    monkeypatch.setattr(exports, "read_workbooks", lambda *a, **k: reads.append(a) or read_workbooks(*a, **k))
    spine = spark.createDataFrame([("A7", 7), ("A8", 8)], "material_id string, lot_id long")
    found = exports.widen_step_workbooks(spark, str(tmp_path / "in"), spine, schema, str(tmp_path / "out")).collect()
    assert [r.columns for r in found] == [["material_id", "st_time_U", "v_U"]] * 2
    assert len(reads) == 1
