"""Values of percentiles, forecast errors, rarity, snapshots and sketches on small tables; numpy gives the expected ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import clustering, metrics, models, profiling, risk
from riskloom.operators.orderstats import percentiles
from riskloom.sources import feeds


def test_percentiles_match_numpy_in_every_group(spark):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(size=501).round(1), "b": rng.normal(size=2), None: np.array([3.0]), "none": np.array([])}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("a", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    wanted = (0.0, 0.25, 0.33, 0.95, 1.0)
    found = {r.g: (r.n, r.q) for r in percentiles(df, "x", wanted, ["g"]).collect()}
    for g, values in groups.items():
        assert found[g][0] == len(values)
        assert np.allclose(found[g][1], np.quantile(values, wanted)) if len(values) else found[g][1] == [None] * 5
    every = np.concatenate(list(groups.values()))
    assert np.allclose(percentiles(df, "x", wanted).first()["q"], np.quantile(every, wanted))
    assert tuple(percentiles(df.limit(0), "x", [0.5]).first()) == (0, [None])


def test_sketches_stay_near_the_exact_values(spark):
    rows = spark.range(40_000).select(
        F.lit("temp").alias("variable"), F.concat(F.lit("s"), F.col("id") % 900).alias("station_code"),
        F.concat(F.lit("e"), F.col("id") % 70).alias("entity"), (F.col("id") * 7919 % 40_000).cast("double").alias("value"))
    profile = profiling.approx_reading_profile(rows).first()
    assert profile.n_rows == 40_000 and abs(profile.n_stations - 900) <= 45 and abs(profile.n_entities - 70) <= 3
    assert abs(profile.p95 - 38_000) <= 40
    cuts = risk.approx_state_thresholds(rows, "value").first()
    assert cuts.n == 40_000 and abs(cuts.lo - 13_200) <= 40 and abs(cuts.hi - 26_400) <= 40


def test_regression_metrics_by_target(spark):
    rows = [("rain", 1.0, 2.0), ("rain", 3.0, 3.0), ("rain", 5.0, 3.0), ("flat", 2.0, 2.0), ("flat", 2.0, 2.0), ("off", 2.0, 3.0)]
    found = {r.target: r for r in metrics.regression_metrics(spark.createDataFrame(rows, "target string, actual double, predicted double")).collect()}
    rain = found["rain"]
    assert (rain.n, rain.mae) == (3, 1.0) and rain.rmse == pytest.approx((5 / 3) ** 0.5) and rain.r2 == pytest.approx(1 - 5 / 8)
    assert found["flat"].r2 == 1.0 and found["off"].r2 == 0.0


def test_rarity_is_the_standardised_distance_to_the_nearest_centre(spark):
    points = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [3.0, 4.0]), ("c", [10.0, 1.0]), ("d", [5.0, 0.0])], "entity string, v array<double>")
    found = {r.entity: r for r in clustering.rarity(clustering.assign_nearest(points, "v", [[0.0, 0.0], [10.0, 0.0]])).collect()}
    assert {e: (r.cluster, r.distance) for e, r in found.items()} == {"a": (0, 0.0), "b": (0, 5.0), "c": (1, 1.0), "d": (0, 5.0)}
    distances = np.array([0.0, 5.0, 1.0, 5.0])
    assert np.allclose([found[e].rarity for e in "abcd"], (distances - distances.mean()) / distances.std())


def test_snapshot_ranks_by_the_weighted_alert_score(spark):
    rows = spark.createDataFrame([("x", 0.9, 0.0, 0.0), ("y", 0.5, None, None), ("b", 0.2, 0.0, 0.0), ("a", 0.2, 0.0, 0.0)],
                                 "entity string, p double, rarity double, prec_z double")
    chain = [(i, j, v) for i, row in enumerate([(.7, .2, .1), (.3, .4, .3), (.1, .3, .6)]) for j, v in enumerate(row)]
    found = risk.risk_snapshot(rows, 0.3, 0.7, spark.createDataFrame(chain, "from_state int, to_state int, p double"))
    found = [(r.rank, r.entity, r.state, round(r.p_high_next, 6), round(r.alert_score, 6), r.level) for r in found.orderBy("rank").collect()]
    assert found == [(1, "x", "high", 0.6, 0.81, "red"), (2, "y", "medium", 0.3, 0.44, "orange"),
                     (3, "a", "low", 0.1, 0.17, "yellow"), (4, "b", "low", 0.1, 0.17, "yellow")]


def test_posterior_is_evaluated_at_a_threshold(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.2)], "label int, score double")
    found = metrics.evaluate_at_threshold(scored, spark.createDataFrame([(0.5,)], "threshold double")).first()
    assert [found[c] for c in ("f1", "precision", "recall", "auc")] == [0.5, 0.5, 0.5, 0.75]
    assert found["ap"] == pytest.approx(0.5 + 0.5 * 2 / 3)


def test_boosted_trees_and_importances_find_the_feature_that_decides(spark):
    rng = np.random.default_rng(5)
    rows = [(int(x[1] > 0.5), x.tolist()) for x in rng.normal(size=(400, 3))]
    df = spark.createDataFrame(rows, "label int, x array<double>")
    model = models.fit_classifier("gbt", df, "x")
    scored = models.positive_probability(model, df, "x")
    assert scored.where((F.col("p") >= 0.5) != (F.col("label") == 1)).isEmpty()
    ranked = models.feature_importance(model, ["first", "second", "third"], top=2)
    assert ranked[0][:2] == (1, "second") and ranked[0][2] > 0.9 and len(ranked) == 2


def test_unfinished_extract_is_written_again_and_a_finished_one_kept(spark, tmp_path):
    path = str(tmp_path / "rows.csv")
    os.mkdir(path)
    rows = spark.createDataFrame([("a, \"b\"", None), ("", " c\n")], "x string, y string")
    assert feeds.write_extract(rows, path) and not feeds.write_extract(rows.limit(1), path)
    back = spark.read.csv(path, header=True, schema=rows.schema, multiLine=True, escape='"', nullValue=feeds.CSV_NULL,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_feed_without_a_required_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "feed.parquet")
    spark.createDataFrame([("s", "1")], "station_code string, value string").write.parquet(path)
    with pytest.raises(ValueError, match="observed_at"):
        feeds.read_reading_table(spark, path, "temp")
