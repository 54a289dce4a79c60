"""Models over panel features: correlation, regression, classification,
clustering, change points and anomaly scores.

Model fitting uses Spark MLlib, whose estimators aggregate over partitions
(tree aggregation of gradient or normal-equation sums), so no panel group
or feature matrix is collected to the driver.  Only the fitted coefficients,
a few numbers per feature, come back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fabline.functions.columns import PROCESS_VALUES, row_digest
from fabline.plans.capability import panel_capability_pooled, panel_file_stats, panel_spine
from fabline.plans.equipment import distinct_log, parameter_daily_drift
from fabline.plans.features import ATTRIBUTES, panel_attributes
from fabline.plans.process_log import all_process_values_long, clean_log, first_pass_per_unit, panel_passes, present_values
from fabline.plans.quality import first_machine, latest_verdict
from fabline.session import materialize
from fabline.sources.tables import Tables


def feature_long(values_long: DataFrame) -> DataFrame:
    """``material_id, feature, value`` with feature 'process|unit label|parameter'."""
    return values_long.select(
        "material_id", F.concat_ws("|", "process_code", "unit_label", "column_name").alias("feature"), "value")


def parameter_cpk_correlation(values_long: DataFrame, pooled: DataFrame, min_panels: int = 3) -> DataFrame:
    pairs = values_long.join(pooled.where(F.col("mean").isNotNull()).select("material_id", "mean"), "material_id")
    g = pairs.groupBy("process_code", "unit_label", "column_name").agg(
        F.count("*").alias("n"), F.covar_pop("value", "mean").alias("c"),
        F.var_pop("value").alias("vx"), F.var_pop("mean").alias("vy"))
    ok = (F.col("vx") > 0) & (F.col("vy") > 0)
    return (g.where(F.col("n") >= min_panels)
            .select("process_code", "unit_label", F.col("column_name").alias("parameter"), "n",
                    F.when(ok, F.col("c") / F.sqrt("vx") / F.sqrt("vy")).alias("pearson"), F.when(ok, F.col("c") / F.col("vx")).alias("slope")))


def adjusted_machine_effects(machines: DataFrame, pooled: DataFrame, panels: DataFrame, lots: DataFrame) -> DataFrame:
    """Each machine's own influence on the mean distance, apart from that of the
    product and of the other processes' machines, which whole lots share.

    A panel's mean is modelled as a constant plus an effect of its product and of
    its machine in each process, by least squares with the sum of squared effects
    added.  Only counts and sums per pair of effects leave the panels; the system
    solved from them is as large as the number of machines and products.
    ``raw_diff`` is the plain difference from the average panel.
    """
    y = (pooled.where("mean is not null").select("material_id", "mean")
         .join(panels.groupBy("material_id").agg(F.min("lot_id").alias("lot_id")), "material_id"))
    centre = y.agg(F.avg("mean")).first()[0]
    schema = "process_code string, eqp_id string, panels long, raw_diff double, effect double"
    if centre is None:
        return pooled.sparkSession.createDataFrame([], schema)
    y = materialize(y.select("material_id", "lot_id", (F.col("mean") - centre).alias("y")), "panel-means")
    product = y.join(lots.select("lot_id", "product_code"), "lot_id").where("product_code is not null")
    effects = machines.where("eqp_id is not null").select("material_id", "process_code", "eqp_id").unionByName(
        product.select("material_id", F.lit(None).cast("string").alias("process_code"), F.col("product_code").alias("eqp_id")))
    item = F.struct("process_code", "eqp_id")
    per_panel = materialize(effects.join(y, "material_id").groupBy("material_id", "y")
                            .agg(F.collect_set(item).alias("items")), "panel-effects")
    each = per_panel.select("y", "items", F.explode("items").alias("a"))
    sums = each.groupBy("a").agg(F.count("*").alias("n"), F.sum("y").alias("s")).collect()
    pairs = each.select("a", F.explode("items").alias("b")).where("a < b").groupBy("a", "b").count().collect()
    place = {tuple(r.a): i + 1 for i, r in enumerate(sums)}
    gram, right = np.zeros((len(sums) + 1, len(sums) + 1)), np.zeros(len(sums) + 1)
    gram[0, 0] = y.count()
    for r in sums:
        i = place[tuple(r.a)]
        gram[i, i], gram[0, i], gram[i, 0], right[i] = r.n + 1, r.n, r.n, r.s
    for r in pairs:
        i, j = place[tuple(r.a)], place[tuple(r.b)]
        gram[i, j] = gram[j, i] = r["count"]
    found = np.linalg.solve(gram, right)
    rows = [(*r.a, r.n, r.s / r.n, float(found[place[tuple(r.a)]])) for r in sums if r.a.process_code is not None]
    out = pooled.sparkSession.createDataFrame(rows, schema)
    process = Window.partitionBy("process_code")
    average = F.sum(F.col("effect") * F.col("panels")).over(process) / F.sum("panels").over(process)
    return out.select("process_code", "eqp_id", "panels", F.round("raw_diff", 6).alias("raw_diff"),
                      F.round(F.col("effect") - average, 6).alias("effect"))


def panel_cells(long: DataFrame) -> tuple[DataFrame, list[str]]:
    """``material_id, cells``: each panel's values of long ``material_id, feature, value``
    rows as (place of the feature, value), stored once; and the features, sorted.

    A panel has one value per feature, so its list is bounded by the feature count.
    """
    features = sorted(r[0] for r in long.select("feature").distinct().collect())
    places = long.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, idx int")
    cells = (long.join(F.broadcast(places), "feature").groupBy("material_id")
             .agg(F.collect_list(F.struct("idx", "value")).alias("cells")))
    return materialize(cells, "panel-cells"), features


def pass_cells(passes: DataFrame) -> tuple[DataFrame, list[str]]:
    """What :func:`panel_cells` gives for the long values of ``passes``, which hold one column per
    process value.  Passes are several times fewer than values, so less is sorted and shuffled."""
    def name(*parts: str | None) -> str:
        return "|".join(p for p in parts if p is not None)

    held = present_values(passes, values=PROCESS_VALUES)
    features = sorted({name(*label, c) for label, columns in held.items() for c in columns})
    place = {f: i for i, f in enumerate(features)}
    places = passes.sparkSession.createDataFrame(
        [(*label, [place.get(name(*label, c)) for c in PROCESS_VALUES]) for label in held],
        "p string, u string, at array<int>")
    labelled = passes.join(F.broadcast(places), passes["process_code"].eqNullSafe(F.col("p")) & passes["unit_label"].eqNullSafe(F.col("u")))
    values = F.array(*[F.struct(F.col("at")[i].alias("idx"), F.col(c).alias("value")) for i, c in enumerate(PROCESS_VALUES)])
    cells = (labelled.where(F.coalesce(*PROCESS_VALUES).isNotNull())
             .select("material_id", F.filter(values, lambda v: v["value"].isNotNull()).alias("values"))
             .groupBy("material_id").agg(F.flatten(F.collect_list("values")).alias("cells")))
    return materialize(cells, "panel-cells"), features


def standardized_vectors(cells: DataFrame, features: list[str], chosen: list[str], complete: bool
                         ) -> tuple[DataFrame, list[str]]:
    """``material_id, features`` (a dense vector in the order of ``chosen``) from
    the ``cells`` of :func:`panel_cells`, without a wide pivot.

    Each feature is standardized by its mean and population deviation over
    the panels used; features with zero deviation are dropped.  With
    ``complete`` only panels holding every feature are kept, else gaps become
    0 (the feature mean).  The vectors are stored, since models read them many times.
    """
    chosen_at = [features.index(f) for f in chosen]
    asked = F.array(*[F.lit(i in set(chosen_at)) for i in range(len(features))])
    used = cells if len(chosen) == len(features) else cells.withColumn("cells", F.filter("cells", lambda c: asked[c["idx"]]))
    if complete:
        used = used.where(F.size("cells") == len(chosen))
    found = {r.idx: r for r in used.select(F.inline("cells")).groupBy("idx")
             .agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd")).where("sd > 0").collect()}
    kept = [i for i in chosen_at if i in found]
    place, mu, sd = np.full(len(features), -1), np.zeros(len(features)), np.ones(len(features))
    for p, i in enumerate(kept):
        place[i], mu[i], sd[i] = p, found[i].mu, found[i].sd

    @F.arrow_udf("array<double>")
    def dense(idx: pa.Array, value: pa.Array) -> pa.Array:
        row, i = pc.list_parent_indices(idx).to_numpy(), idx.flatten().to_numpy()
        z = (value.flatten().to_numpy(zero_copy_only=False) - mu[i]) / sd[i]
        known = place[i] >= 0
        out = np.zeros((len(idx), len(kept)))
        out[row[known], place[i[known]]] = z[known]
        return pa.ListArray.from_arrays(np.arange(len(idx) + 1, dtype=np.int32) * len(kept), out.ravel())

    varies = F.array(*[F.lit(i in found) for i in range(len(features))])
    out = (used.where(F.exists("cells", lambda c: varies[c["idx"]]))
           .select("material_id", array_to_vector(dense("cells.idx", "cells.value")).alias("features")))
    return materialize(out, "panel-vectors"), [features[i] for i in kept]


def distance_mean_regression(values_long: DataFrame, pooled: DataFrame, coverage: float = 0.95) -> DataFrame:
    """OLS of panel mean distance on standardized first-pass values.

    Features are the (process, unit label, parameter) combinations present for
    at least ``coverage`` of the panels with a mean; training rows are the
    panels having all of them.
    """
    spark = values_long.sparkSession
    target = pooled.where(F.col("mean").isNotNull()).select("material_id", "mean")
    long = feature_long(values_long).join(target.select("material_id"), "material_id", "left_semi")
    n_panels = target.count()
    cells, features = panel_cells(long)
    cover = cells.select(F.explode("cells.idx").alias("idx")).groupBy("idx").agg(F.count("*").alias("c"))
    feats = sorted(features[r.idx] for r in cover.where(F.col("c") >= coverage * n_panels).collect())
    schema = "feature string, coefficient double, n bigint, r2 double"
    if not feats:
        return spark.createDataFrame([], schema)
    vec, kept = standardized_vectors(cells, features, feats, complete=True)
    data = materialize(vec.join(target, "material_id"), "regression-rows")
    n = data.count()
    if n == 0 or not kept:
        return spark.createDataFrame([], schema)
    model = LinearRegression(featuresCol="features", labelCol="mean", fitIntercept=True, regParam=0.0,
                             standardization=False, solver="normal").fit(data)
    r2 = float(model.summary.r2)
    rows = [("intercept", float(model.intercept), n, r2)]
    rows += [(f, float(c), n, r2) for f, c in zip(kept, model.coefficients.toArray())]
    return spark.createDataFrame(rows, schema)


def _panel_matrix(values: DataFrame) -> tuple[DataFrame, list[str]]:
    """Standardized first-pass vectors of all panels over every feature; gaps
    sit at the feature mean.  ``values`` are long, or passes with a column per process value."""
    cells, features = panel_cells(feature_long(values)) if "column_name" in values.columns else pass_cells(values)
    return standardized_vectors(cells, features, features, complete=False)


def verdict_classifier(values_long: DataFrame, inspections: DataFrame, panels: DataFrame, lots: DataFrame,
                       product_specs: DataFrame, seed: int = 11, test_share: float = 0.25) -> DataFrame:
    """Logistic model of a final NG verdict from standardized first-pass values
    and all product attributes.  Inspected panels are split by a hash of the key
    into training and held-out rows; every panel is scored.

    Most values have no bearing on the verdict, so the sum of absolute coefficients
    is penalized, just enough that a value without influence seldom gets one.
    NG panels are few: ``predicted_ng`` marks those at or above the probability that
    as many training panels reach as were NG.

    Returns ``material_id, verdict, split, p_ng, predicted_ng``; held-out rows
    show how well the model ranks panels it has not seen.
    """
    x, features = _panel_matrix(values_long)
    attrs = panel_attributes(panels, lots, product_specs).select(
        "material_id", *[F.coalesce(F.col(a).cast("string"), F.lit("unknown")).alias(a) for a in ATTRIBUTES])
    v = latest_verdict(inspections).select("material_id", "verdict")
    d = x.join(attrs, "material_id", "left").fillna("unknown", list(ATTRIBUTES)).join(v, "material_id", "left")
    u = F.pmod(F.xxhash64("material_id", F.lit(seed)), F.lit(1000)) / 1000.0
    d = d.withColumn("label", F.when(F.col("verdict") == "NG", 1.0).when(F.col("verdict") == "OK", 0.0))
    d = d.withColumn("split", F.when(F.col("label").isNull(), "score").when(u < test_share, "test")
                     .otherwise("train"))
    index, flags = [f"{a}_index" for a in ATTRIBUTES], [f"{a}_flags" for a in ATTRIBUTES]
    coded = StringIndexer(inputCols=list(ATTRIBUTES), outputCols=index).fit(d).transform(d)
    coded = OneHotEncoder(inputCols=index, outputCols=flags, dropLast=False).fit(coded).transform(coded)
    vec = materialize(VectorAssembler(inputCols=["features", *flags], outputCol="all_features").transform(coded)
                      .select("material_id", "verdict", "split", "label", "all_features"), "verdict-vectors")
    train = vec.where(F.col("split") == "train")
    n, share = train.agg(F.count("*"), F.avg("label")).first()
    if not n or share in (0.0, 1.0):
        p = F.lit(share).cast("double")
        return vec.select("material_id", "verdict", "split", p.alias("p_ng"), (p == 1.0).alias("predicted_ng"))
    penalty = np.sqrt(share * (1 - share) * 2 * np.log(len(features) + 2) / n)
    model = LogisticRegression(featuresCol="all_features", labelCol="label", regParam=float(penalty), elasticNetParam=1.0,
                               maxIter=100).fit(train)
    scored = model.transform(vec).withColumn("p_ng", vector_to_array("probability")[1])
    level = scored.where(F.col("split") == "train").approxQuantile("p_ng", [1 - share], 0.001)[0]
    return scored.select("material_id", "verdict", "split", "p_ng", (F.col("p_ng") >= level).alias("predicted_ng"))


def panel_clustering(values_long: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """k-means clusters of standardized first-pass value profiles."""
    vec, _ = _panel_matrix(values_long)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = [c.tolist() for c in model.clusterCenters()]
    out = model.transform(vec)
    arr = vector_to_array("features")
    cen = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dist = F.sqrt(F.aggregate(F.zip_with(arr, F.element_at(cen, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, z: acc + z))
    return out.select("material_id", F.col("cluster").cast("int"), dist.alias("distance"))


_CP_SCHEMA = StructType([StructField("eqp_id", StringType()), StructField("parameter", StringType()),
                         StructField("day", StringType()), StructField("before_mean", DoubleType()),
                         StructField("after_mean", DoubleType()), StructField("score", DoubleType()),
                         StructField("order", LongType())])


def _segment(days: np.ndarray, means: np.ndarray, min_seg: int, threshold: float):
    """Binary segmentation of one daily-mean series: repeatedly split the
    segment with the strongest mean shift (a t-like statistic) while it
    exceeds ``threshold``."""
    found = []
    segments = [(0, len(means))]
    while segments:
        best = None
        for a, b in segments:
            x = means[a:b]
            n = len(x)
            if n < 2 * min_seg:
                continue
            sd = np.std(np.diff(x)) / np.sqrt(2) if n > 2 else 0.0
            if not sd or not np.isfinite(sd):
                continue
            cs = np.cumsum(x)
            for i in range(min_seg, n - min_seg + 1):
                m1, m2 = cs[i - 1] / i, (cs[-1] - cs[i - 1]) / (n - i)
                stat = abs(m2 - m1) / sd * np.sqrt(i * (n - i) / n)
                if best is None or stat > best[0]:
                    best = (stat, a, b, a + i, m1, m2)
        if best is None or best[0] < threshold:
            break
        stat, a, b, cut, m1, m2 = best
        found.append((str(days[cut]), float(m1), float(m2), float(stat)))
        segments = [s for s in segments if s != (a, b)] + [(a, cut), (cut, b)]
    return found


def parameter_changepoints(process_log: DataFrame, min_seg: int = 3, threshold: float = 4.0) -> DataFrame:
    """Days where a machine's daily mean of a process value shifts, found by
    binary segmentation of each (machine, parameter) series of daily means.

    Each series has one row per day with data, so a group is bounded by the
    number of days, not by the number of passes.
    """
    daily = parameter_daily_drift(process_log).select("eqp_id", "parameter", F.col("day").cast("string").alias("day"),
                                                      "mean")

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        found = _segment(pdf["day"].to_numpy(), pdf["mean"].to_numpy(dtype=float), min_seg, threshold)
        rows = [(pdf["eqp_id"].iloc[0], pdf["parameter"].iloc[0], d, b, a, s, i + 1)
                for i, (d, b, a, s) in enumerate(found)]
        return pd.DataFrame(rows, columns=[f.name for f in _CP_SCHEMA.fields])

    out = daily.groupBy("eqp_id", "parameter").applyInPandas(per_series, _CP_SCHEMA)
    return out.withColumn("day", F.to_date("day"))


_VALUE_PAIRS = [(i, j) for i in range(len(PROCESS_VALUES)) for j in range(i)]


def _misfit(z: np.ndarray, r: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How badly each row of standardized values ``z`` fits the correlations ``r``
    (one column per pair of values) seen in ``n`` passes; gaps are NaN.

    Returns the number of values, their distance, and the place and size of the
    value that deviates most from what the others let expect, in deviations.
    """
    known = np.isfinite(z)
    z = np.where(known, z, 0.0)
    k = known.sum(axis=1)
    prior = z.shape[1] / (n + z.shape[1])                 # few passes say little about how values belong together
    m = np.broadcast_to(np.eye(z.shape[1]), (len(z), z.shape[1], z.shape[1])).copy()
    for c, (i, j) in enumerate(_VALUE_PAIRS):
        both = known[:, i] & known[:, j] & np.isfinite(r[:, c])
        m[:, i, j] = m[:, j, i] = np.where(both, r[:, c], 0.0) * (1 - prior)
    w, v = np.linalg.eigh(m)
    w = np.maximum(w, prior[:, None])                     # pairs with gaps may contradict each other
    inverse = np.einsum("nik,nk,njk->nij", v, 1 / w, v)
    pull = np.einsum("nij,nj->ni", inverse, z)
    distance = np.sqrt(np.maximum((pull * z).sum(axis=1), 0.0) / np.maximum(k, 1))
    apart = np.where(known, np.abs(pull) / np.sqrt(np.einsum("nii->ni", inverse)), -1.0)
    top = apart.argmax(axis=1)
    return k, distance, top, apart[np.arange(len(z)), top]


def process_anomaly_scores(process_log: DataFrame) -> DataFrame:
    """Per distinct pass, how unusual its combination of values is for its machine and unit.

    ``score`` is the Mahalanobis distance of the pass from the machine's and unit's
    mean, divided by the root of the number of values: values that are each usual
    score high if they do not go together as they do in other passes.
    ``top_parameter`` is the value that deviates most from what the pass's other
    values let expect, by ``top_abs_z`` standard deviations.  Values that never vary
    tell nothing; passes without other values are left out.

    Means, deviations and correlations are merged from partial sums, so a machine
    with a large share of the passes is no group of its own in any task.
    """
    def number(c: str) -> Column:
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))

    columns = process_log.columns
    d = (materialize(distinct_log(process_log), "distinct-log").withColumn("pass_id", row_digest(columns))
         .select("pass_id", "material_id", "process_code", "eqp_id", "unit_name", "st_time",
                 *[number(c).alias(c) for c in PROCESS_VALUES]))
    usual = d.groupBy("eqp_id", "unit_name").agg(
        F.count("*").alias("passes"),
        F.array(*[F.avg(c) for c in PROCESS_VALUES]).alias("mu"),
        F.array(*[F.stddev_samp(c) for c in PROCESS_VALUES]).alias("sd"),
        F.array(*[F.covar_samp(PROCESS_VALUES[i], PROCESS_VALUES[j]) for i, j in _VALUE_PAIRS]).alias("cov"))
    r = [F.try_divide(F.col("cov")[c], F.col("sd")[i] * F.col("sd")[j]) for c, (i, j) in enumerate(_VALUE_PAIRS)]
    usual = usual.withColumn("r", F.array(*r)).drop("cov")
    # Stored first, so the planner sees how few rows the statistics have and need not shuffle by machine.
    usual = materialize(usual, "machine-correlations")
    z = F.array(*[F.when(F.col("sd")[i] > 0, (F.col(c) - F.col("mu")[i]) / F.col("sd")[i])
                  for i, c in enumerate(PROCESS_VALUES)])

    @F.pandas_udf("n_params long, score double, top int, top_abs_z double")
    def misfit(z: pd.Series, r: pd.Series, n: pd.Series) -> pd.DataFrame:
        if not len(z):
            return pd.DataFrame({"n_params": [], "score": [], "top": [], "top_abs_z": []})
        found = _misfit(np.stack(z.to_numpy()).astype(float), np.stack(r.to_numpy()).astype(float), n.to_numpy(float))
        return pd.DataFrame(dict(zip(("n_params", "score", "top", "top_abs_z"), found)))

    ids = ["pass_id", "material_id", "process_code", "eqp_id", "unit_name", "st_time"]
    scored = (d.join(usual, ["eqp_id", "unit_name"]).withColumn("z", z)
              .where(F.exists("z", lambda x: x.isNotNull())).select(*ids, misfit("z", "r", "passes").alias("m")))
    names = F.array(*[F.lit(c) for c in PROCESS_VALUES])
    return scored.select(*ids, "m.n_params", "m.score", names[F.col("m.top")].alias("top_parameter"), "m.top_abs_z")


# --- jobs over a data folder ---------------------------------------------------


def _all_panel_values(t: Tables) -> DataFrame:
    """First-pass values of every registered panel, measured or not."""
    return panel_passes(t.process_log, t.panels)


def parameter_cpk_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), panel_spine(t.measurement_files, t.panels))
    return parameter_cpk_correlation(long, panel_capability_pooled(t.measurement_files))


def adjusted_machine_effects_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adjusted_machine_effects(first_machine(clean_log(t)), panel_capability_pooled(t.measurement_files), t.panels, t.lots)


def distance_mean_regression_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = materialize(panel_file_stats(t.measurement_files), "file-stats")      # files are parsed once
    long = all_process_values_long(first_pass_per_unit(clean_log(t)), panel_spine(t.measurement_files, t.panels, stats))
    return distance_mean_regression(materialize(long, "values_long"), panel_capability_pooled(t.measurement_files, stats=stats))


def verdict_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return verdict_classifier(_all_panel_values(t), t.inspection_results, t.panels, t.lots, t.product_specs)


def panel_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_clustering(_all_panel_values(Tables(spark, root)))


def parameter_changepoints_job(spark: SparkSession, root: str) -> DataFrame:
    return parameter_changepoints(Tables(spark, root).process_log)


def process_anomaly_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return process_anomaly_scores(Tables(spark, root).process_log)

