"""Scalar column functions and small operators on made-up rows."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fabline.functions import columns as C
from fabline.operators import relational as R
from fabline.operators.capability import capability_state, merged_capability, process_capability
from fabline.sources.jdbc import key_predicates
from tests.compare import same


def test_strip_key_removes_unicode_space(spark):
    df = spark.createDataFrame([("A1  ",), ("\tA1",), ("A1　",), ("a1",)], "k string")
    assert [r[0] for r in df.select(C.strip_key("k")).collect()] == ["A1", "A1", "A1", "a1"]


def test_entry_timestamp_accepts_h_and_hh(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 8), t) for t in ("8:05:00", "08:05:00", "24:00:00", "12-30-00", None)],
                               "d date, t string")
    got = [r[0] for r in df.select(C.entry_timestamp("d", "t")).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 8, 8, 5)] * 2 and got[2:] == [None, None, None]


def test_week_start_and_output_name(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 14, 23, 0), "a/b/C03_x.xlsx")], "t timestamp_ntz, p string")
    r = df.select(C.monday_of("t"), C.derive_output_name("p")).first()
    assert r[0] == dt.date(2024, 1, 8) and r[1] == "C03_x_processed.xlsx"


def test_cast_and_scale_rejects_text(spark):
    df = spark.createDataFrame([("0.0123",), ("abc",), ("0.0083mm",), ("-",)], "v string")
    got = [r[0] for r in df.select(C.cast_and_scale("v")).collect()]
    assert abs(got[0] - 12.3) < 1e-9 and got[1:] == [None, None, None]


def test_unit_label(spark):
    df = spark.createDataFrame([("PRS.B", 1), ("LAM", None)], "u string, n int")
    assert [r[0] for r in df.select(C.unit_label("u", "n")).collect()] == ["PRS.B_1", "LAM_nan"]


def test_first_row_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([("k", None, "z"), ("k", 2, "b"), ("k", 2, "a"), ("j", None, "y")],
                               "key string, t int, v string")
    got = {r.key: (r.t, r.v) for r in R.first_row_per_key(df, ["key"], ["t", "v"], ["t", "v"]).collect()}
    assert got == {"k": (2, "a"), "j": (None, "y")}


def test_bucketed_prefix_matches_plain_window(spark):
    import random
    rnd = random.Random(1)
    rows = [("m" + str(rnd.randint(0, 2)), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 6000)),
             rnd.randint(0, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int").withColumn("i", F.monotonically_increasing_id())
    out = R.bucketed_prefix(df, ["k"], ["t", "i"], "v", "sum", F.date_trunc("DAY", F.col("t").cast("timestamp")), "s")
    got = {r.i: r.s for r in out.collect()}
    ordered = sorted((r.k, r.t, r.i, r.v) for r in df.collect())
    run = {}
    for k, t, i, v in ordered:
        run[k] = run.get(k, 0) + v
        assert got[i] == run[k]


def test_jdbc_predicates_cover_keys_once():
    preds = key_predicates("MATERIAL_ID", ["a", "b", "c", "o'k", "a"], 2)
    assert len(preds) == 2 and "'o''k'" in " ".join(preds)
    assert sum(p.count("'") for p in preds) == 2 * 4 + 2


def test_sort_positions_are_consecutive_across_partitions(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.choice([None, *range(50)]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    out = R.sort_by_key(df, ["k"], partitions=5).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 501))
    keys = [r.k for r in out]
    assert keys == sorted(keys, key=lambda k: (k is None, k if k is not None else 0))


def test_sort_positions_hold_when_ranges_come_from_a_sample(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("k")).repartition(16)
    out = R.sort_by_key(df, ["k"], partitions=16).agg(F.countDistinct("position").alias("n"), F.max("position").alias("m")).first()
    assert (out.n, out.m) == (300_000, 300_000)


def test_entry_time_with_a_line_end_is_not_a_time(spark):
    from fabline.functions.columns import CLOCK_TIME
    df = spark.createDataFrame([("08:00:00",), ("08:00:00\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(CLOCK_TIME)).collect()] == [True, False]


def test_row_digest_tells_microseconds_apart(spark):
    from fabline.functions.columns import row_digest
    df = spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00.000001' t UNION ALL SELECT timestamp_ntz'2024-01-01 00:00:00.000002'")
    assert df.select(row_digest(["t"])).distinct().count() == 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_sorted_files_hold_the_order(spark, tmp_path, partitions):
    keys = F.when(F.col("id") % 10 == 3, None).otherwise(F.hash("id") % 50)
    df = spark.range(3000).select(keys.alias("k"), "id").repartition(6)
    out = R.sort_by_key(df, ["k", "id"], partitions=partitions, path=str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("part-*.parquet"))
    rows = [r for f in files for r in pq.read_table(f).to_pylist()]
    assert len(files) == partitions and [r["position"] for r in rows] == list(range(1, 3001))
    assert rows == sorted(rows, key=lambda r: (r["k"] is None, r["k"] or 0, r["id"])) and out.count() == 3000


def test_merged_states_equal_statistics_of_all_values(spark):
    values = spark.range(4000).select((F.col("id") % 90).alias("part"), (F.col("id") % 90 % 7).alias("g"),
                                      F.when(F.col("id") % 90 % 7 == 2, 1e6 + 0.1).otherwise(1e6 + F.rand(3)).alias("v"))
    values = values.unionByName(spark.createDataFrame([(1000, 8, 5.0), (1001, 9, None)], "part long, g long, v double"))
    want = {r.g: r for r in process_capability(values, ["g"], "v").collect()}
    got = {r.g: r for r in merged_capability(capability_state(values, ["part", "g"], "v"), ["g"], usl=1e6).collect()}
    assert set(got) == set(want) - {9} and got[2].stddev == 0 and got[2].cpk is None and got[8].stddev is None
    for g, r in got.items():
        assert r.n == want[g].n and r.mean == pytest.approx(want[g].mean, rel=1e-12) and same(r.stddev, want[g].stddev, rel=1e-6)
