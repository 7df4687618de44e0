"""Jobs of the learning stage: scaling, oversampling, classifiers, forecasts, clusters and the full run.

Model inputs are cut from their lineage with reliable checkpoints in the
shared checkpoint folder before any iterative fit, so a lost executor costs a
re-read of the checkpoint, not a recomputation from the raw feeds.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FORECAST_TARGETS, MIN_FORECAST_TEST_ROWS, SEED, TOP_TYPES, TYPE_FOREST_TREES, \
    TYPE_GRID_POINTS
from riskloom.operators import clustering, metrics, models, resampling
from riskloom.operators import modelrows as mr
from riskloom.operators.panel import panel_features as build_features
from riskloom.operators.profiling import top_type_list
from riskloom.plans.modeling import ModelInputs
from riskloom.session import checkpoint_dir

CLASSIFIERS = ("rf", "gbt", "lr")
KEYS = ["entity", "period"]


class Learning(ModelInputs):
    """Model inputs plus the scaled, split and oversampled training sets.

    ``sizes`` may hold other model sizes than the usual ones, by kind of classifier.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sizes: dict[str, dict] | None = None, **kw):
        super().__init__(spark, data_dir, **kw)
        self.sizes = sizes or {}
        checkpoint_dir(spark)

    @cached_property
    def labelled(self) -> DataFrame:
        """Feature matrix with its part (fit / validation / test), checkpointed."""
        return self.matrix.join(self.parts, KEYS).checkpoint()

    @cached_property
    def scaler(self):
        return resampling.fit_standardizer(self.labelled.filter(F.col("part") == "fit"), "features")

    @cached_property
    def standardized(self) -> DataFrame:
        means, stds = self.scaler
        return self.labelled.select(*KEYS, "part", "label",
                                    resampling.apply_standardizer("features", means, stds).alias("scaled"))

    @cached_property
    def oversampled(self) -> DataFrame:
        fit = self.standardized.filter(F.col("part") == "fit")
        return resampling.smote(fit, "scaled", seed=SEED).checkpoint()

    def scored(self, kind: str, model=None) -> DataFrame:
        model = model or self.classifier(kind)
        rows = self.standardized.filter(F.col("part").isin("validation", "test"))
        return models.positive_probability(model, rows, "scaled").select(*KEYS, "part", "label", "p")

    def classifier(self, kind: str, **params):
        cache = self.__dict__.setdefault("_classifiers", {})
        if kind not in cache:
            params = self.sizes.get(kind, {}) | params
            cache[kind] = models.fit_classifier(kind, self.oversampled, "scaled", **params)
        return cache[kind]


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return Learning(spark, data_dir).standardized


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Learning(spark, data_dir).oversampled


def approx_smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampling whose neighbours are found along random lines instead of by an exact search."""
    lrn = Learning(spark, data_dir)
    fit = lrn.standardized.filter(F.col("part") == "fit")
    return resampling.smote(fit, "scaled", seed=SEED, neighbours=resampling.projected_neighbours)


def rf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return Learning(spark, data_dir).scored("rf")


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return Learning(spark, data_dir).scored("gbt")


def lr_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return Learning(spark, data_dir).scored("lr")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    lrn = Learning(spark, data_dir)
    rows = models.feature_importance(lrn.classifier("rf"), lrn.feature_names, 20)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Per model: F1-best threshold on validation rows, then test F1, precision, recall, AP and AUC."""
    val = scored.filter(F.col("part") == "validation").select("model", "label", F.col("p").alias("score"))
    test = scored.filter(F.col("part") == "test").select("model", "label", F.col("p").alias("score"))
    thr = metrics.best_threshold(metrics.f1_curve(val, group="model"), group="model")
    ev = metrics.evaluate_at_threshold(test, thr, group="model")
    return ev.select("model", "threshold", "f1", "precision", "recall", "ap", "auc")


def _all_scores(lrn: Learning) -> DataFrame:
    out = None
    for kind in CLASSIFIERS:
        s = lrn.scored(kind).withColumn("model", F.lit(kind))
        out = s if out is None else out.unionByName(s)
    return out


def evaluate_models(lrn: Learning) -> DataFrame:
    """Test figures of the three classifiers; the scores are stored, as several curves are drawn from them."""
    return evaluate_scores(_all_scores(lrn).checkpoint())


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_models(Learning(spark, data_dir))


def per_type_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One balanced forest per frequent incident type on unscaled features, tuned on test rows."""
    lrn = Learning(spark, data_dir)
    types = top_type_list(lrn.incidents, TOP_TYPES)
    labels = mr.type_labels(lrn.model_rows.select(*KEYS), lrn.incidents, types)
    base = lrn.matrix.select(*KEYS, "features")
    rows = []
    scored_all = None
    for t in types:
        data = labels.filter(F.col("incident_type") == t).join(base, KEYS)
        train = data.filter(F.col("period") < F.lit(lrn.cutoff))
        test = data.filter(F.col("period") >= F.lit(lrn.cutoff))
        n_train_pos = train.filter(F.col("label") == 1).count()
        n_test_pos = test.filter(F.col("label") == 1).count()
        if n_train_pos < 2 or n_test_pos < 1:
            rows.append((t, n_train_pos, n_test_pos, True))
            continue
        fit = resampling.smote(train, "features", seed=SEED)
        fit = models.balanced_weights(fit.withColumn("_v", array_to_vector("features")))
        model = models.random_forest(num_trees=TYPE_FOREST_TREES, weight="w").fit(fit)
        s = models.positive_probability(model, test, "features").select(
            F.lit(t).alias("incident_type"), "label", F.col("p").alias("score"))
        scored_all = s if scored_all is None else scored_all.unionByName(s)
        rows.append((t, n_train_pos, n_test_pos, False))
    head = spark.createDataFrame(rows, "incident_type string, n_train_pos long, n_test_pos long, skipped boolean")
    if scored_all is None:
        return head.select("*", *[F.lit(None).cast("double").alias(c) for c in ("threshold", "f1", "ap")])
    curve = metrics.f1_curve(scored_all, group="incident_type", points=TYPE_GRID_POINTS)
    best = metrics.best_threshold(curve, group="incident_type")
    ap = metrics.average_precision(metrics.pr_curve(scored_all, group="incident_type"), group="incident_type")
    res = best.join(ap.select("incident_type", "ap"), "incident_type")
    return head.join(res, "incident_type", "left").select(
        "incident_type", "n_train_pos", "n_test_pos", "skipped", "threshold", "f1", "ap")


def _forecasts(lrn: Learning):
    """Fit one forest per lead target; returns (metric rows, {target: model})."""
    targets = mr.lead_targets(lrn.model_rows, FORECAST_TARGETS)
    data = targets.join(lrn.matrix.select(*KEYS, "features"), KEYS).checkpoint()
    rows, fitted = [], {}
    for name, _, _ in FORECAST_TARGETS:
        d = data.filter(F.col("target") == name)
        train = d.filter(F.col("period") < F.lit(lrn.cutoff))
        test = d.filter(F.col("period") >= F.lit(lrn.cutoff))
        n_train, n_test = train.count(), test.count()
        if n_test < MIN_FORECAST_TEST_ROWS or n_train == 0:
            rows.append((name, n_train, n_test, True, None, None, None))
            continue
        model = models.fit_regressor(train, "features", "future")
        pred = models.predict(model, test, "features", "predicted")
        m = metrics.regression_metrics(pred, actual="future", predicted="predicted", group="target").first()
        rows.append((name, n_train, n_test, False, m["mae"], m["rmse"], m["r2"]))
        fitted[name] = model
    return rows, fitted


def horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _forecasts(Learning(spark, data_dir))
    return spark.createDataFrame(rows, "target string, n_train long, n_test long, skipped boolean, mae double, "
                                       "rmse double, r2 double")


def gated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    lrn = Learning(spark, data_dir)
    rows, fitted = _forecasts(lrn)
    out = lrn.matrix.select(*KEYS, "features")
    for name, _, _, skipped, _, _, r2 in rows:
        col = f"pred_{name}"
        if not skipped and r2 is not None and r2 > 0:
            out = models.predict(fitted[name], out, "features", col)
        else:
            out = out.withColumn(col, F.lit(None).cast("double"))
    return out.select(*KEYS, *[f"pred_{n}" for n, _, _ in FORECAST_TARGETS])


def _train_profiles(lrn: Learning):
    train = mr.entity_profiles(lrn.train_rows)
    cols = list(mr.PROFILE_COLUMNS)
    means, stds = clustering.fit_scaler(train, cols)
    return train.select("entity", clustering.scaled_array(cols, means, stds).alias("features")), means, stds


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lrn = Learning(spark, data_dir)
    pts, _, _ = _train_profiles(lrn)
    curve, _ = clustering.kmeans_select(pts, "features")
    return spark.createDataFrame(curve, "k int, cost double, silhouette double, chosen boolean")


def rolling_backtest(spark: SparkSession, data_dir: str, sizes: dict[str, dict] | None = None) -> DataFrame:
    """How well each classifier would have warned: refitted before every test quarter, scored on that quarter.

    Features, scaling, oversampling and models of a quarter see panel rows up to its last month only.
    """
    whole = Learning(spark, data_dir)
    panel = whole.panel_base.checkpoint()
    anchored = panel.filter(F.col("temp_mean").isNotNull()).select("period")
    months = [r["period"] for r in anchored.distinct().orderBy("period").collect()]
    months = [m for m in months if m >= mr.split_cutoff(anchored)]
    quarters = {}
    for month in months:
        quarters.setdefault((month.year, (month.month - 1) // 3), []).append(month)
    results = []
    for first, *_, last in [q if len(q) > 1 else q * 2 for q in quarters.values()]:
        lrn = Learning(spark, data_dir, sizes)
        lrn.panel_features = build_features(panel.filter(F.col("period") <= F.lit(last)), lrn.variables).checkpoint()
        lrn.cutoff = first
        counts = lrn.labelled.agg(
            F.count_if(F.col("part") != "test").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test"),
            F.count_if((F.col("part") == "test") & (F.col("label") == 1)).alias("n_pos"),
            F.count_distinct(F.when(F.col("part") == "fit", F.col("label"))).alias("classes"))
        counts = counts.select(F.lit(first).alias("fold"), "n_train", "n_test", "n_pos",
                               (F.col("classes") < 2).alias("skipped")).checkpoint()
        kinds = spark.createDataFrame([(kind,) for kind in CLASSIFIERS], "model string")
        rows = kinds.crossJoin(F.broadcast(counts))  # three models, one row of counts
        if counts.first()["skipped"]:
            figures = rows.select("model", *[F.lit(None).cast("double").alias(c) for c in ("threshold", "f1", "ap", "auc")])
        else:
            figures = evaluate_models(lrn).select("model", "threshold", "f1", "ap", "auc")
        results.append(rows.join(figures, "model").select("fold", "model", "n_train", "n_test", "n_pos", "skipped",
                                                          "threshold", "f1", "ap", "auc").checkpoint())
    return reduce(DataFrame.unionByName, results)
