"""The full early-warning run, and scores for any month from its stored parts.

A training run writes everything it fits under its folder: forecast models, cluster model with
each entity's rarity, scaling, the best classifier, cut points and the transition matrix.
Scoring reads these parts and fits nothing, so the same month always gets the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clustering, metrics, models, resampling, risk
from riskloom.operators import modelrows as mr
from riskloom.operators.profiling import histogram
from riskloom.plans.learning import KEYS, Learning, _forecasts, _train_profiles, evaluate_models
from riskloom.plans.modeling import ModelInputs
from riskloom.plans.prepare import prepare_tables
from riskloom.session import work_dir

MODEL_KINDS = {"rf": RandomForestClassificationModel, "gbt": GBTClassificationModel, "lr": LogisticRegressionModel}
FORECAST_SCHEMA = "target string, n_train long, n_test long, skipped boolean, mae double, rmse double, r2 double"

#: Folder of the last training run of this process, by session and data folder.
_last_run: dict[tuple[str, str], str] = {}


class StoredParts:
    """What a training run fitted, in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, "models", name)

    def save_values(self, **values) -> None:
        """Numbers and names, as one line of JSON; written last, so a folder that has it is complete."""
        self.spark.createDataFrame([(json.dumps(values),)], "value string").coalesce(1).write.mode("overwrite").text(
            self.path("values"))

    def values(self) -> dict:
        return json.loads(self.spark.read.text(self.path("values")).first()[0])

    def save(self, name: str, part) -> None:
        """A fitted model or a table."""
        if isinstance(part, DataFrame):
            part.write.mode("overwrite").parquet(self.path(name))
        else:
            part.write().overwrite().save(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def _with_extras(matrix: DataFrame, forecasts: dict, clusters: DataFrame | None) -> DataFrame:
    """The feature matrix with forecasts and, last, cluster, distance and rarity among the features."""
    out = matrix.select(*KEYS, "label", "features")
    for name, model in forecasts.items():
        out = models.predict(model, out, "features", f"pred_{name}")
    predicted = F.array(*[F.col(f"pred_{name}") for name in forecasts]).cast("array<double>")
    out = out.select(*KEYS, "label", F.concat("features", predicted).alias("features"))
    return clustering.attach_clusters(out, clusters)


def train(spark: SparkSession, data_dir: str, out: str, sizes: dict[str, dict] | None = None,
          monthly: DataFrame | None = None) -> Learning:
    """Fit all models on the train months and store them under ``out`` with their metrics tables.

    ``monthly`` has the stored monthly statistics of the folder; without it they are made from the feeds.
    """
    parts, lrn = StoredParts(spark, out), Learning(spark, data_dir, sizes)
    if monthly is not None:
        lrn.monthly_wide = monthly
    lrn.panel_features.write.mode("overwrite").parquet(os.path.join(out, "features"))
    # Forecasts gated by test R^2 become extra features for the classifiers.
    rows, fitted = _forecasts(lrn)
    spark.createDataFrame(rows, FORECAST_SCHEMA).write.mode("overwrite").parquet(os.path.join(out, "forecasts"))
    gated = {n: fitted[n] for n, _, _, skipped, _, _, r2 in rows if not skipped and r2 is not None and r2 > 0}
    for name, model in gated.items():
        parts.save(f"forecast_{name}", model)
    # Clusters on train profiles give each entity a rarity.
    points, means, stds = _train_profiles(lrn)
    curve, centres = clustering.kmeans_select(points, "features")
    clusters = None
    if centres:
        columns = list(mr.PROFILE_COLUMNS)
        every = mr.entity_profiles(lrn.model_rows).select(
            "entity", clustering.scaled_array(columns, means, stds).alias("v"))
        parts.save("clusters", clustering.rarity(clustering.assign_nearest(every, "v", centres)).drop("v"))
        clusters = parts.table("clusters")
        spark.createDataFrame(curve, "k int, cost double, silhouette double, chosen boolean").write.mode(
            "overwrite").parquet(os.path.join(out, "clusters"))
    extended = _with_extras(lrn.matrix, gated, clusters).checkpoint()
    lrn.matrix = extended.select(*KEYS, "label", "features")
    # Classifiers, tuned on validation rows and ranked on test rows.
    ranked = models.rank_models(evaluate_models(lrn)).checkpoint()
    ranked.write.mode("overwrite").parquet(os.path.join(out, "classifiers"))
    best = ranked.filter("best").first()["model"]
    parts.save("classifier", lrn.classifier(best))
    # Fusion of the best classifier's probability with rarity and rainfall anomaly.
    probs = models.positive_probability(lrn.classifier(best), lrn.standardized, "scaled")
    evidence = lrn.model_rows.select(*KEYS, F.col("prec_mean_z").alias("prec_z"))
    probs = (probs.select(*KEYS, "part", "label", "p").join(evidence, KEYS)
             .join(extended.select(*KEYS, "rarity"), KEYS).checkpoint())
    fused = probs.filter(F.col("part") == "test").select("label", risk.posterior("p").alias("score"))
    figures = metrics.evaluate_at_threshold(fused, metrics.best_threshold(metrics.f1_curve(fused)))
    models.leaderboard(ranked.drop("best"), figures).write.mode("overwrite").parquet(os.path.join(out, "leaderboard"))
    histogram(fused, "score", "label", 40).write.mode("overwrite").parquet(os.path.join(out, "posterior_hist"))
    # Markov chain on train probabilities (validation rows included, synthetic rows not).
    lo, hi, matrix, stationary = risk.fit_state_chain(probs.filter(F.col("part").isin("fit", "validation")))
    parts.save("transitions", matrix)
    risk.chain_table(lo, hi, matrix, stationary).write.mode("overwrite").parquet(os.path.join(out, "state_chain"))
    parts.save_values(classifier=best, forecasts=list(gated), clustered=bool(centres), scaler=lrn.scaler, lo=lo, hi=hi)
    _last_run[spark.sparkContext.applicationId, data_dir] = out
    return lrn


def score(inputs: ModelInputs, folder: str, month: dt.date) -> DataFrame:
    """Risk of every model row of ``month`` from the parts stored in ``folder``; no rows for a month without any."""
    parts = StoredParts(inputs.spark, folder)
    values = parts.values()
    matrix = mr.feature_matrix(inputs.panel_features.filter(F.col("period") == F.lit(month)), keep=["prec_mean_z"])
    forecasts = {name: RandomForestRegressionModel.load(parts.path(f"forecast_{name}")) for name in values["forecasts"]}
    rows = _with_extras(matrix, forecasts, parts.table("clusters") if values["clustered"] else None)
    rows = rows.join(matrix.select(*KEYS, F.col("prec_mean_z").alias("prec_z")), KEYS)
    scaled = rows.withColumn("scaled", resampling.apply_standardizer("features", *values["scaler"]))
    model = MODEL_KINDS[values["classifier"]].load(parts.path("classifier"))
    scored = models.positive_probability(model, scaled, "scaled").select(*KEYS, "p", "rarity", "prec_z")
    snapshot = risk.risk_snapshot(scored, values["lo"], values["hi"], parts.table("transitions"))
    return snapshot.select(*KEYS, "p", "rarity", "prec_z", "posterior", "state", "p_high_next", "alert_score", "level",
                           "rank")


def early_warning(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  sizes: dict[str, dict] | None = None) -> DataFrame:
    """The full run: prepared tables, features, forecasts, clusters, classifiers, fusion, chain, dashboard.

    Every intermediate and fitted part is written under ``out_dir``; the returned DataFrame is the
    dashboard of the latest model month, sorted by alert score.
    """
    out = out_dir or work_dir(spark, "early_warning")
    prepared = os.path.join(out, "prepared")
    prepare_tables(spark, data_dir, prepared)
    inputs = train(spark, data_dir, out, sizes, spark.read.parquet(os.path.join(prepared, "monthly_wide")))
    latest = inputs.model_rows.agg(F.max("period")).first()[0]
    dashboard = score(inputs, out, latest).select(*KEYS, "posterior", "p_high_next", "alert_score", "state", "level", "rank")
    dashboard.orderBy("rank").write.mode("overwrite").parquet(os.path.join(out, "dashboard"))
    risk.alert_summary(dashboard).write.mode("overwrite").parquet(os.path.join(out, "alert_levels"))
    return spark.read.parquet(os.path.join(out, "dashboard")).drop("rank")


def score_month(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2024, 5, 1),
                model_dir: str | None = None) -> DataFrame:
    """Risk of every entity in a chosen month, by models trained and stored earlier.

    ``model_dir`` is the folder of a training run.  By default it is the last run of this process
    over the same data folder; without one, a training run comes first.
    """
    folder = model_dir or _last_run.get((spark.sparkContext.applicationId, data_dir))
    if folder is None:
        folder = work_dir(spark, "models")
        inputs = train(spark, data_dir, folder)  # its panel is stored already
    else:
        inputs = ModelInputs(spark, data_dir)
    return score(inputs, folder, month).drop("rank")
