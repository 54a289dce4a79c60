"""Small hand-built cases: padded keys, duplicates, ties, bad files, restarts.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fabline.plans import capability as C
from fabline.plans import operations as O
from fabline.plans import process_log as P

LOG_SCHEMA = (
    "material_id string, process_code string, unit_name string, log_num int, measured_dt timestamp_ntz, "
    "st_time timestamp_ntz, end_time timestamp_ntz, eqp_id string, unit_num string, parts_num string, "
    "recipe_code string, pn string, jn string, openo string, lotno string, lot_num string, temp_c double, "
    "pressure_kpa double, speed_mpm double, current_a double, dwell_s double, conc_gl double, flow_lpm double, "
    "vacuum_pa double, aux_1 double, remark string")


def _log_row(key, log_num, hhmm, a, b, lot):
    t = dt.datetime(2024, 1, 24, int(hhmm[:2]), int(hhmm[3:]))
    return (key, "C99", "U", log_num, t, t, t, "EQ1", None, None, None, None, None, None, None, lot,
            a, b, None, None, None, None, None, None, None, None)


@pytest.fixture()
def fx1(spark):
    rows = [
        _log_row("PNL0001  ", 1, "08:10", 2.0, None, "L1"),
        _log_row("PNL0001", 1, "08:00", 1.0, None, "L1"),
        _log_row("PNL0001", 2, "09:10", 4.0, 40.0, "L1"),
        _log_row("PNL0001", 2, "09:00", 3.0, 30.0, "L1"),
        _log_row("PNL0002", 1, "08:30", 5.0, None, "L1"),
        _log_row("PNL0002", 1, "08:30", 5.0, None, "L1"),
        _log_row("PNL0002", 1, "08:30", 5.0, None, "L2"),
        _log_row("PNL0099", 3, "07:00", 9.0, 90.0, "L1"),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    panels = spark.createDataFrame([(f"PNL000{i}", 1) for i in (1, 2, 3)], "material_id string, lot_id bigint")
    labels = spark.createDataFrame([("C03", "C03_x", 1)], "process_code string, label string, route_seq int")
    return log, panels, labels


def test_extract_keeps_bookkeeping_repeats_and_drops_unwanted(fx1):
    log, panels, labels = fx1
    clean = P.extract_process_logs(log, labels, panels)
    rows = clean.collect()
    assert len(rows) == 6
    assert {r.material_id for r in rows} == {"PNL0001", "PNL0002"}
    assert {r.process_label for r in rows} == {"C99"}  # no label: the code itself
    assert clean.columns == list(P.CLEAN_COLUMNS)


def test_widen_first_pass_per_unit(fx1):
    log, panels, labels = fx1
    clean = P.extract_process_logs(log, labels, panels)
    fp = P.first_pass_per_unit(clean)
    wide = P.widen(fp, panels.select("material_id"))
    got = {r.material_id: r.asDict() for r in wide.collect()}
    assert set(got) == {"PNL0001", "PNL0002", "PNL0003"}
    assert got["PNL0001"]["temp_c_U_1"] == 1.0 and got["PNL0001"]["temp_c_U_2"] == 3.0
    assert got["PNL0001"]["pressure_kpa_U_2"] == 30.0
    assert got["PNL0002"]["temp_c_U_1"] == 5.0 and got["PNL0002"]["temp_c_U_2"] is None
    assert all(v is None for k, v in got["PNL0003"].items() if k != "material_id")
    assert "pressure_kpa_U_1" not in wide.columns and not any(c.endswith("_U_3") for c in wide.columns)


def test_unit_label_without_pass_numbers(spark, fx1):
    log, panels, labels = fx1
    clean = P.extract_process_logs(log.withColumn("log_num", F.lit(None).cast("int")), labels, panels)
    assert {r.unit_label for r in P.with_unit_labels(clean).collect()} == {"U"}


def test_null_start_sorts_last_and_empty_log(spark, fx1):
    log, panels, labels = fx1
    nulled = log.withColumn("st_time", F.when(F.col("temp_c") == 1.0, None).otherwise(F.col("st_time")))
    fp = P.first_pass_per_unit(P.extract_process_logs(nulled, labels, panels))
    first = {(r.material_id, r.unit_label): r.temp_c for r in fp.collect()}
    assert first[("PNL0001", "U_1")] == 2.0
    empty = P.extract_process_logs(log.limit(0), labels, panels)
    assert empty.count() == 0 and P.first_pass_per_unit(empty).count() == 0


def _utf16(text, bom=b"\xff\xfe", codec="utf-16-le"):
    return bom + text.encode(codec)


@pytest.fixture()
def fx2(spark):
    t = dt.datetime(2024, 1, 20)
    files = {
        "LOT0000001/F_0001.csv": _utf16("装置\tM1\r\n距離1\t0.008\t距離2\t0.010\r\n距離3\t0.012\t\t\r\n角度1\t90.0\r\n"
                                        "距離9\t9.9\tignored\r\n"),
        "LOT0000001/sub/F_0002.csv": _utf16("装置 M1\n距離1 0.004 距離2 0.005\n距離3 0.006\n"),
        "LOT0000001/F_0003.csv": _utf16("装置\tM1\r\n距離1\t0.009\r\n"),
        "LOT0000001/F_0004.csv": _utf16("距離1\t0.005\t距離2\t0.005\r\n"),
        "LOT0000001/F_0005.csv": _utf16("距離1\t0.014\t距離2\t0.015\r\n距離3\t0.016\r\n"),
        "LOT0000001/F_0006.csv": _utf16("角度1\t90\r\n"),
        "LOT0000001/F_0007.csv": "距離1\t0.01\r\n".encode("utf-16-le"),
        "LOT0000001/F_0008.csv": _utf16("距離1,0.01\r\n"),
        "LOT0000001/F_0009.csv": _utf16("距離1\tabc\r\n"),
        "LOT0000001/F_0010.csv": b"\xff\xfe" + "距離1\t".encode("utf-16-le") + b"\x00\xd8",
        "LOT0000001/f_0011.csv": _utf16("距離1\t0.01\r\n"),
        "LOT0000001/F_0012.txt": _utf16("距離1\t0.01\r\n"),
        "LOT0000001/F_0013.csv": b"",
        "LOT0000001/F_0014.csv": _utf16("距離1\t0.005\r\n", b"\xfe\xff", "utf-16-be"),
    }
    rows = [(p, t, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_fixture_capability(fx2):
    got = {r.path.rsplit("/", 1)[-1]: (r.material_id, r.mean, r.stddev, r.cpk)
           for r in C.panel_capability(fx2).collect()}
    assert got["F_0001.csv"] == ("LOT00000010001", 10.0, 2.0, 0.58)
    assert got["F_0002.csv"] == ("LOT00000010002", 5.0, 1.0, 2.83)
    assert got["F_0003.csv"][1:] == (9.0, None, None)
    assert got["F_0004.csv"][1:] == (5.0, 0.0, None)
    assert got["F_0005.csv"][1:] == (15.0, 1.0, -0.5)
    assert got["F_0006.csv"][1:] == (None, None, None)
    assert got["F_0014.csv"][1:] == (5.0, None, None)
    assert len(got) == 7


def test_fixture_file_status(fx2):
    st = {r.path.rsplit("/", 1)[-1]: r.status for r in C.measurement_file_status(fx2).collect()}
    assert st["F_0007.csv"] == "no_bom"
    assert st["F_0008.csv"] == "no_separator"
    assert st["F_0009.csv"] == "non_numeric"
    assert st["F_0010.csv"] == "undecodable"
    assert st["f_0011.csv"] == "ignored_name" and st["F_0012.txt"] == "ignored_name"
    assert st["F_0013.csv"] == "empty"
    assert sum(v == "accepted" for v in st.values()) == 7


def test_rounding_is_half_even_on_the_binary_value(spark):
    from fabline.functions.columns import round2
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (0.575,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [0.12, 1.01, 0.55, 0.57]


OP_SCHEMA = ("lot_id bigint, entry_date date, entry_time string, kind string, op_no bigint, op_name string, "
             "operator_id string, remark string, loaded_at timestamp_ntz")


def _op(lot, day, time, kind, op):
    d = dt.date(2024, 1, day)
    return (lot, d, time, kind, op, f"OP{op}", "W1", None, dt.datetime(2024, 1, day))


@pytest.fixture()
def fx3(spark):
    rows = [
        _op(1, 24, "08:00:00", "OPST", 10), _op(1, 24, "09:00:00", "COMP", 10),
        _op(1, 24, "09:30:00", "OPST", 20), _op(1, 24, "10:00:00", "COMP", 20),
        _op(1, 24, "10:45:00", "OPST", 20), _op(1, 24, "11:00:00", "HOLD", 30),
        _op(1, 24, "12:00:00", "COMP", 20), _op(1, 24, "12:00:00", "OPST", 30),
        _op(1, 25, "23:00:00", "OPST", 40), _op(1, 25, "23:30:00", "COMP", 50),
        _op(1, 26, "08:00:00", "OPST", 40),
        # a second lot with interleaved times must not change lot 1
        _op(2, 24, "10:30:00", "COMP", 10), _op(2, 24, "11:59:59", "COMP", 20), _op(2, 24, "8:15:00", "OPST", 10),
        _op(2, 24, "--:--:--", "COMP", 10), _op(2, 24, "12:00:00", "opst", 30),
    ]
    return spark.createDataFrame(rows, OP_SCHEMA)


def test_fixture_waits(fx3):
    got = {(r.lot_id, r.op_no): r.wait_s for r in O.operation_wait_times(fx3, "2024-01-25").collect()}
    assert got[(1, 10)] is None
    assert got[(1, 20)] == 2700
    assert got[(1, 30)] == 7200
    assert got[(1, 40)] == 126000
    assert (1, 50) not in got
    assert got[(2, 10)] is None and len(got) == 5


def test_asof_equals_naive_inequality_match(spark, fx3):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        day = rnd.randint(8, 20)
        rows.append(_op(rnd.randint(1, 4), day, f"{rnd.randint(0, 23)}:{rnd.randint(0, 59):02d}:00",
                        rnd.choice(["OPST", "COMP"]), 10 * rnd.randint(1, 6)))
    df = spark.createDataFrame(rows, OP_SCHEMA)
    got = {(r.lot_id, r.op_no, r.start_time): (r.comp_time, r.comp_op_no)
           for r in O.prior_completion_for_each_start(df).collect()}
    def ts(r):
        h, m, s = map(int, r[2].split(":"))
        return dt.datetime.combine(r[1], dt.time(h, m, s))
    comps = [(r[0], ts(r), r[4]) for r in rows if r[3] == "COMP"]
    starts = {(r[0], r[4], ts(r)) for r in rows if r[3] == "OPST"}
    assert len(got) == len(starts)
    for lot, op, t in starts:
        before = [c for c in comps if c[0] == lot and c[1] < t]
        if not before:
            assert got[(lot, op, t)] == (None, None)
        else:
            best = max(c[1] for c in before)
            assert got[(lot, op, t)] == (best, min(c[2] for c in before if c[1] == best))


def test_reads_real_files_from_a_folder_tree(spark, fx2, tmp_path):
    from fabline.sources.measurement import read_measurement_tree
    for r in fx2.collect():
        p = tmp_path / r.path
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(bytes(r.content))
    listed = read_measurement_tree(spark, str(tmp_path))
    paths = {r.path for r in listed.collect()}
    # The glob keeps F*.csv at any depth; zero-byte files are not listed by the binary source.
    assert "LOT0000001/sub/F_0002.csv" in paths and "LOT0000001/F_0012.txt" not in paths
    assert "LOT0000001/f_0011.csv" not in paths and "LOT0000001/F_0013.csv" not in paths
    from_files = {r.path: tuple(r)[1:] for r in C.panel_capability(listed).collect()}
    in_memory = {r.path: tuple(r)[1:] for r in C.panel_capability(fx2).collect()}
    assert from_files == in_memory


def test_tables_per_process_step_enter_the_cleaning_job(spark, fx1):
    log, panels, labels = fx1
    # One table per step with source-style upper-case names and its own columns.
    per_step = {code: log.drop("process_code", "aux_1", "remark")
                .select(*[F.col(c).alias(c.upper()) for c in log.columns if c not in ("process_code", "aux_1", "remark")])
                for code in ("C03", "C07A")}
    stacked = P.log_from_tables(per_step, log)
    assert stacked.columns == log.columns and stacked.count() == 2 * log.count()
    clean = P.extract_process_logs(stacked, labels, panels)
    assert clean.where(F.col("process_code") == "C03").count() == 6
    assert {r.process_label for r in clean.collect()} == {"C03_x", "C07A"}
