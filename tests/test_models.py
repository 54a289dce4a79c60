"""Quarantine row identity and the regression against a direct NumPy fit."""

import os

import numpy as np
from pyspark.sql import functions as F

from fabline.plans import analytics as AN
from fabline.plans import quality as Q
from fabline.plans.capability import panel_capability_pooled, panel_spine
from fabline.plans import process_log as P
from fabline.plans.process_log import all_process_values_long, clean_log, first_pass_per_unit, panel_passes
from fabline.sources.tables import Tables
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def test_row_hash_identifies_raw_rows(spark):
    t = Tables(spark, ODD)
    q = Q.with_quarantine_reason(t.process_log, t.panels).where(F.col("reason").isNotNull())
    raw_cols = t.process_log.columns
    assert q.select("row_hash").distinct().count() == q.select(*raw_cols).distinct().count()


def test_regression_matches_numpy(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), panel_spine(t.measurement_files, t.panels))
    pooled = panel_capability_pooled(t.measurement_files)
    got = {r.feature: (r.coefficient, r.n, r.r2) for r in AN.distance_mean_regression(long, pooled).collect()}
    feats = [f for f in got if f != "intercept"]
    target = {r.material_id: r.mean for r in pooled.where("mean IS NOT NULL").collect()}
    vals = {}
    for r in long.collect():
        if r.material_id in target:
            vals.setdefault(r.material_id, {})[f"{r.process_code}|{r.unit_label}|{r.column_name}"] = r.value
    # Coverage rule: features present for at least 95% of the panels with a mean.
    counts = {}
    for v in vals.values():
        for f in v:
            counts[f] = counts.get(f, 0) + 1
    cand = sorted(f for f, c in counts.items() if c >= 0.95 * len(target))
    rows = [k for k, v in vals.items() if all(f in v for f in cand)]
    X = np.array([[vals[k][f] for f in cand] for k in rows])
    keep = [i for i in range(len(cand)) if X[:, i].std() > 0]
    assert [cand[i] for i in keep] == feats
    Z = (X[:, keep] - X[:, keep].mean(axis=0)) / X[:, keep].std(axis=0)
    y = np.array([target[k] for k in rows])
    A = np.column_stack([np.ones(len(rows)), Z])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert got["intercept"][1] == len(rows)
    assert np.isclose(got["intercept"][0], beta[0], rtol=1e-6)
    for f, b in zip(feats, beta[1:]):
        assert np.isclose(got[f][0], b, rtol=1e-5, atol=1e-8), f
    r2 = 1 - ((y - A @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert np.isclose(got["intercept"][2], r2, rtol=1e-6)


def test_classifier_ranks_unseen_ng_panels_first(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), t.panels)
    rows = AN.verdict_classifier(long, t.inspection_results, t.panels, t.lots, t.product_specs).collect()
    assert len(rows) == long.select("material_id").distinct().count()
    assert all(0.0 <= r.p_ng <= 1.0 for r in rows)
    test = [r for r in rows if r.split == "test"]
    ng, ok = ([r.p_ng for r in test if r.verdict == v] for v in ("NG", "OK"))
    ranked = np.mean([(a > b) + (a == b) / 2 for a in ng for b in ok])      # a constant model gives 0.5
    assert ranked > 0.6
    marked = [r.verdict == "NG" for r in test if r.predicted_ng]
    assert np.mean(marked) > 1.5 * len(ng) / len(test)                      # marked panels fail more often than others


def test_classifier_without_both_verdicts_gives_their_share(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), t.panels)
    only_ok = AN.verdict_classifier(long, t.inspection_results.where("verdict = 'OK'"), t.panels, t.lots, t.product_specs)
    assert {(r.p_ng, r.predicted_ng) for r in only_ok.collect()} == {(0.0, False)}
    none = AN.verdict_classifier(long, t.inspection_results.limit(0), t.panels, t.lots, t.product_specs)
    assert {(r.p_ng, r.predicted_ng) for r in none.collect()} == {(None, None)}


def test_change_point_found_at_planted_shift():
    # A made-up daily series with a level shift after day 12.
    days = np.array([f"2024-01-{d:02d}" for d in range(1, 25)])
    rng = np.random.default_rng(0)
    means = np.r_[rng.normal(100, 0.5, 12), rng.normal(106, 0.5, 12)]
    found = AN._segment(days, means, 3, 4.0)
    assert found and found[0][0] == "2024-01-13"


def test_changepoints_and_anomalies_on_a_made_up_log(spark):
    import datetime as dt
    from tests.test_fixtures import LOG_SCHEMA
    rows = []
    for d in range(1, 25):
        for h in range(6):
            t = dt.datetime(2024, 1, d, h)
            temp = (100.0 if d <= 12 else 106.0) + 0.1 * ((d * 7 + h) % 5)
            if d == 20 and h == 3:
                temp = 160.0  # one made-up outlier pass
            rows.append((f"P{d:02d}{h}", "C99", "U", 1, t, t, t, "EQ1", None, None, None, None, None, None, None,
                         None, temp, None, None, None, None, None, None, None, None, None))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    cps = AN.parameter_changepoints(log).where("parameter = 'temp_c'").orderBy("order").collect()
    assert cps and str(cps[0].day) == "2024-01-13"
    top = AN.process_anomaly_scores(log).orderBy(F.desc("score")).first()
    assert top.material_id == "P203" and top.top_parameter == "temp_c"


def _passes(spark, temp, pressure, unit="U"):
    """A made-up log of one machine with two process values per pass."""
    import datetime as dt
    from tests.test_fixtures import LOG_SCHEMA
    names = [c.split()[0] for c in LOG_SCHEMA.split(",")]
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i, (a, b) in enumerate(zip(temp, pressure)):
        row = dict.fromkeys(names) | {"material_id": f"P{i}", "process_code": "C99", "unit_name": unit, "log_num": i,
                                      "measured_dt": t, "st_time": t, "end_time": t, "eqp_id": "EQ1", "temp_c": a, "pressure_kpa": b}
        rows.append(tuple(row[c] for c in names))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_usual_values_in_an_unusual_combination_rank_first(spark):
    rng = np.random.default_rng(5)
    temp = rng.normal(100, 2, 300)
    pressure = 3 * temp + rng.normal(0, 0.5, 300)
    temp[7], pressure[7] = 102.5, 3 * 97.5                   # each within 1.3 deviations of its mean
    log = _passes(spark, map(float, temp), map(float, pressure))
    best = AN.process_anomaly_scores(log).orderBy(F.desc("score")).first()
    assert best.material_id == "P7" and best.n_params == 2 and best.top_abs_z > 5


def test_anomaly_scores_equal_the_distance_by_covariance(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (50, 2)) @ np.array([[2.0, 1.0], [0.0, 0.5]]) + [70, 600]
    got = {r.material_id: r.score for r in AN.process_anomaly_scores(_passes(spark, *x.T.tolist())).collect()}
    r = np.corrcoef(x.T) * 50 / 58 + np.eye(2) * 8 / 58      # eight passes' worth of unrelated values
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    want = np.sqrt(np.einsum("ni,ij,nj->n", z, np.linalg.inv(r), z) / 2)
    assert np.allclose([got[f"P{i}"] for i in range(50)], want)


def test_anomaly_scores_of_passes_with_gaps(spark):
    temp, pressure = [1.0, 2.0, None, 4.0, float("nan")], [5.0, 5.0, 5.0, None, 5.0]
    got = {r.material_id: (r.n_params, r.top_parameter) for r in AN.process_anomaly_scores(_passes(spark, temp, pressure)).collect()}
    assert got == {p: (1, "temp_c") for p in ("P0", "P1", "P3")}      # pressure never varies
    assert AN.process_anomaly_scores(_passes(spark, [], [])).count() == 0


def test_bootstrap_is_deterministic_and_brackets_the_estimate(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    from fabline.plans.capability import lot_cpk_bootstrap_interval
    a = {r.lot_id: tuple(r) for r in lot_cpk_bootstrap_interval(t.measurement_files, t.panels).collect()}
    b = {r.lot_id: tuple(r) for r in lot_cpk_bootstrap_interval(t.measurement_files, t.panels).collect()}
    assert a == b
    inside = [lo <= cpk <= hi for _, _, cpk, lo, hi, _ in a.values() if cpk is not None and lo is not None]
    assert inside and sum(inside) >= 0.9 * len(inside)


def test_clusters_cover_every_panel(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), panel_spine(t.measurement_files, t.panels))
    out = AN.panel_clustering(long, k=4).collect()
    assert len(out) == long.select("material_id").distinct().count()
    assert {r.cluster for r in out} <= {0, 1, 2, 3} and all(r.distance >= 0 for r in out)


def test_panels_of_one_profile_share_a_cluster(spark):
    """Three made-up profiles of two values, far apart from each other."""
    rng = np.random.default_rng(4)
    centre = [(0, 0), (50, 0), (0, 50)]
    rows = [(f"P{i}", "C99", "U_1", c, float(centre[i % 3][j] + rng.normal())) for i in range(60) for j, c in enumerate(("a", "b"))]
    long = spark.createDataFrame(rows, "material_id string, process_code string, unit_label string, column_name string, value double")
    cluster = {r.material_id: r.cluster for r in AN.panel_clustering(long, k=3).collect()}
    groups = [{cluster[f"P{i}"] for i in range(g, 60, 3)} for g in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3


def test_correlation_of_a_value_that_never_varies_is_null(spark):
    pooled = spark.createDataFrame([(f"P{i}", float(i)) for i in range(4)], "material_id string, mean double")
    rows = [(f"P{i}", "C99", "U_1", c, v) for i in range(4) for c, v in (("flat", 1.0), ("rising", 2.0 * i))]
    long = spark.createDataFrame(rows, "material_id string, process_code string, unit_label string, column_name string, value double")
    got = {r.parameter: (r.pearson, r.slope) for r in AN.parameter_cpk_correlation(long, pooled).collect()}
    assert got["flat"] == (None, None) and np.allclose(got["rising"], (1.0, 0.5))


def test_every_shift_of_a_series_is_found():
    import numpy as np
    from fabline.plans import analytics as AN
    rng = np.random.default_rng(2)
    means = np.concatenate([np.full(12, level) for level in (0, 10, 25, 5, 30, 12)]) + rng.normal(0, 0.1, 72)
    found = AN._segment(np.arange(72), means, 3, 4.0)
    assert {"12", "24", "36", "48", "60"} <= {f[0] for f in found}


def test_unmeasured_uninspected_panels_are_scored(spark, sf0001):
    """Every registered panel with a first-pass value is scored and clustered, whether measured or not."""
    from fabline.plans import analytics as AN
    from fabline.plans.process_log import clean_log, first_pass_per_unit
    from fabline.sources.tables import Tables
    from fabline.functions.columns import PROCESS_VALUES
    from pyspark.sql import functions as F
    first = first_pass_per_unit(clean_log(Tables(spark, sf0001)))
    want = {r[0] for r in first.where(F.coalesce(*PROCESS_VALUES).isNotNull()).select("material_id").distinct().collect()}
    assert {r[0] for r in AN.verdict_classifier_job(spark, sf0001).select("material_id").collect()} == want
    assert {r[0] for r in AN.panel_clustering_job(spark, sf0001).select("material_id").collect()} == want


def test_machine_effects_equal_penalised_least_squares(spark):
    """Compared with a dense solution over one column for each machine and product (values made up for the test)."""
    rnd = np.random.default_rng(2)
    n = 60
    lot, first, second = rnd.integers(0, 9, n), rnd.integers(0, 3, n), rnd.integers(0, 2, n)
    y = 10 + 0.3 * first - 0.5 * second + 0.2 * (lot % 3) + rnd.normal(0, 0.1, n)
    pooled = spark.createDataFrame([(f"P{i}", float(v)) for i, v in enumerate(y)] + [("none", None)], "material_id string, mean double")
    machines = spark.createDataFrame(
        [(f"P{i}", "A", f"a{first[i]}" if i % 7 else None) for i in range(n)] + [(f"P{i}", "B", f"b{second[i]}") for i in range(n)],
        "material_id string, process_code string, eqp_id string")
    panels = spark.createDataFrame([(f"P{i}", int(lot[i])) for i in range(n)], "material_id string, lot_id long")
    lots = spark.createDataFrame([(i, f"x{i % 3}") for i in range(8)], "lot_id long, product_code string")
    used = np.arange(n) % 7 > 0
    columns = {("A", f"a{k}"): (first == k) & used for k in range(3)} | {("B", f"b{k}"): second == k for k in range(2)}
    products = [(lot % 3 == k) & (lot < 8) for k in range(3)]
    x = np.array([np.ones(n), *columns.values(), *products], float).T
    found = np.linalg.solve(x.T @ x + np.diag([0] + [1] * (x.shape[1] - 1)), x.T @ y)[1:]
    want = {}
    for process in "AB":
        own = [(k, c, e) for (k, c), e in zip(columns.items(), found) if k[0] == process]
        average = sum(c.sum() * e for _, c, e in own) / sum(c.sum() for _, c, _ in own)
        want |= {k: (c.sum(), y[c].mean() - y.mean(), e - average) for k, c, e in own}
    got = {(r.process_code, r.eqp_id): (r.panels, r.raw_diff, r.effect)
           for r in AN.adjusted_machine_effects(machines, pooled, panels, lots).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], atol=1e-6) for k in want)


def test_values_of_passes_equal_their_long_form(spark, sf0001):
    """Every panel's values are the same whether gathered from passes or from one row per value."""
    t = Tables(spark, sf0001)
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), t.panels)
    gathered = [AN.panel_cells(AN.feature_long(long)), AN.pass_cells(panel_passes(t.process_log, t.panels))]
    a, b = ({(r.material_id, features[c.idx], c.value) for r in cells.collect() for c in r.cells} for cells, features in gathered)
    assert a == b and gathered[0][1] == gathered[1][1]


def test_log_rows_are_reduced_before_they_are_matched_with_panels(spark, sf0001, monkeypatch):
    """With more panels than can be broadcast, the match must not shuffle whole log rows."""
    t = Tables(spark, sf0001)
    plans = []
    monkeypatch.setattr(P, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        P.panel_passes(t.process_log, t.panels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans[0].index("Join") < plans[0].index("Aggregate")       # printed from the last step to the first


def test_vectors_are_standardized_with_gaps_at_the_mean(spark):
    rows = [("a", [(0, 1.0), (2, 5.0)]), ("b", [(2, 5.0), (0, 3.0), (1, 4.0)]), ("c", [(1, 8.0)]), ("d", [(2, 5.0)])]
    cells = spark.createDataFrame(rows, "material_id string, cells array<struct<idx: int, value: double>>")
    vectors, kept = AN.standardized_vectors(cells, ["x", "y", "flat"], ["x", "y", "flat"], complete=False)
    assert kept == ["x", "y"]
    assert {r.material_id: r.features.toArray().tolist() for r in vectors.collect()} == {"a": [-1, 0], "b": [1, -1], "c": [0, 1]}
