"""Distributed model fitting with ``pyspark.ml``: classifiers, forecasters and their scores.

Feature vectors travel as ``array<double>`` columns on keyed rows and are
turned into ML vectors only at the fit/transform boundary.  Training data never
leaves the executors; only fitted parameters and metric rows reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import GBT_CLASSIFIER, LR_CLASSIFIER, RF_CLASSIFIER, RF_REGRESSOR, SEED


def balanced_weights(rows: DataFrame, label: str = "label", out: str = "w") -> DataFrame:
    """Weight n / (2 n_c) per row of class c."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(0.0)
    expr = None
    for c, k in counts.items():
        val = F.lit(n / (len(counts) * k))
        expr = F.when(F.col(label) == c, val) if expr is None else expr.when(F.col(label) == c, val)
    return rows.withColumn(out, expr if expr is not None else w)


def _vec(rows: DataFrame, vector: str) -> DataFrame:
    return rows.withColumn("_v", array_to_vector(F.col(vector)))


def random_forest(num_trees=RF_CLASSIFIER["num_trees"], max_depth=RF_CLASSIFIER["max_depth"],
                  min_leaf=RF_CLASSIFIER["min_leaf"], seed=SEED, weight=None, subset="sqrt"):
    rf = RandomForestClassifier(featuresCol="_v", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy=subset, seed=seed)
    if weight:
        rf.setWeightCol(weight)
    return rf


def gradient_boosting(rounds=GBT_CLASSIFIER["rounds"], max_depth=GBT_CLASSIFIER["max_depth"],
                      step=GBT_CLASSIFIER["step"], subsample=GBT_CLASSIFIER["subsample"], seed=SEED):
    return GBTClassifier(featuresCol="_v", labelCol="label", maxIter=rounds, maxDepth=max_depth, stepSize=step,
                         subsamplingRate=subsample, seed=seed)


def logistic_regression(total_weight: float, C=LR_CLASSIFIER["C"], max_iter=LR_CLASSIFIER["max_iter"]):
    """L2 logistic regression minimising sum(w * logloss) + |beta|^2 / (2C), intercept unpenalised.

    Spark minimises mean(w * logloss) + regParam/2 |beta|^2 over the weighted
    rows, so regParam = 1 / (C * sum(w)) gives the same optimum.
    """
    return LogisticRegression(featuresCol="_v", labelCol="label", weightCol="w", maxIter=max_iter,
                              regParam=1.0 / (C * total_weight), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, tol=1e-10)


def fit_classifier(kind: str, train: DataFrame, vector: str = "scaled", **params):
    """Fit 'rf', 'gbt' or 'lr' on (label, vector) rows."""
    data = _vec(train, vector)
    if kind == "rf":
        return random_forest(**params).fit(data)
    if kind == "gbt":
        return gradient_boosting(**params).fit(data)
    if kind == "lr":
        data = balanced_weights(data)
        total = data.agg(F.sum("w")).first()[0]
        return logistic_regression(total, **params).fit(data)
    raise ValueError(f"unknown classifier {kind!r}")


def positive_probability(model, rows: DataFrame, vector: str = "scaled", out: str = "p") -> DataFrame:
    """Rows with the model's probability of label 1."""
    scored = model.transform(_vec(rows, vector))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("_v", "rawPrediction", "probability",
                                                                          "prediction")


def fit_regressor(train: DataFrame, vector: str, target: str, num_trees=RF_REGRESSOR["num_trees"],
                  max_depth=RF_REGRESSOR["max_depth"], min_leaf=RF_REGRESSOR["min_leaf"], seed=SEED):
    rf = RandomForestRegressor(featuresCol="_v", labelCol=target, numTrees=num_trees, maxDepth=max_depth,
                               minInstancesPerNode=min_leaf, featureSubsetStrategy="all", seed=seed)
    return rf.fit(_vec(train, vector))


def predict(model, rows: DataFrame, vector: str, out: str) -> DataFrame:
    return model.transform(_vec(rows, vector)).withColumnRenamed("prediction", out).drop("_v")


def feature_importance(model, names, top: int = 20) -> list[tuple[int, str, float]]:
    """The largest normalised impurity importances, ties to the earlier feature position."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    ranked = sorted(range(len(names)), key=lambda j: (-imp[j], j))[:top]
    return [(r + 1, names[j], float(imp[j]) / total) for r, j in enumerate(ranked)]


def rank_models(evaluated: DataFrame, order=("rf", "gbt", "lr")) -> DataFrame:
    """Mark the best model by F1, ties in the given model order."""
    pri = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    w = Window.orderBy(F.desc("f1"), pri)
    return evaluated.withColumn("best", F.row_number().over(w) == 1)


def leaderboard(evaluated: DataFrame, posterior: DataFrame) -> DataFrame:
    """Test metrics of the classifiers, exactly one marked as best, and of the fused risk as 'bayes'."""
    fused = posterior.select(F.lit("bayes").alias("model"), "f1", "ap", "auc", F.lit(False).alias("best"))
    return rank_models(evaluated).select("model", "f1", "ap", "auc", "best").unionByName(fused)
