import datetime as dt
import math

from pyspark.sql import functions as F

from riskloom.operators import clustering, metrics, panel, risk


def _series(spark, values):
    rows = [("A", dt.date(2021, i + 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "entity string, period date, x double")


def test_trailing_means_and_ranks(spark):
    df = _series(spark, [10.0, 20.0, 20.0, None, 30.0, 5.0])
    out = df.select("period", *panel.trailing_mean_columns("x", (3,)), panel.percentile_rank_column("x"),
                    *panel.lag_columns("x", (1,))).orderBy("period").collect()
    roll = [r.x_roll3 for r in out]
    assert roll[0] is None and roll[1:3] == [10.0, 15.0]
    assert abs(roll[3] - 50 / 3) < 1e-9 and roll[4:] == [20.0, 25.0]
    assert [r.x_rank for r in out] == [0.4, 0.7, 0.7, None, 1.0, 0.2]
    assert [r.x_lag1 for r in out] == [None, 10.0, 20.0, 20.0, None, 30.0]


def test_zscore_constant_series_is_zero(spark):
    df = _series(spark, [22.0] * 12)
    assert {r[0] for r in df.select(panel.zscore_column("x")).collect()} == {0.0}


def _scored(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")


def test_auc_and_average_precision(spark):
    s = _scored(spark)
    assert abs(metrics.roc_auc(s).first()["auc"] - 0.75) < 1e-12
    assert abs(metrics.average_precision(metrics.pr_curve(s)).first()["ap"] - 0.833333333) < 1e-6


def test_auc_one_class_is_zero(spark):
    s = spark.createDataFrame([(0, 0.1), (0, 0.4)], "label int, score double")
    assert metrics.roc_auc(s).first()["auc"] == 0.0
    assert metrics.average_precision(metrics.pr_curve(s)).first()["ap"] == 0.0


def test_f1_curve_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(int(rnd.random() < 0.3), round(rnd.random(), 2)) for _ in range(300)]
    s = spark.createDataFrame(rows, "label int, score double")
    curve = {r.i: r for r in metrics.f1_curve(s).collect()}
    for i in (0, 17, 100, 199):
        t = 0.99 if i == 199 else 0.01 + i * 0.98 / 199
        tp = sum(1 for y, p in rows if p >= t and y == 1)
        fp = sum(1 for y, p in rows if p >= t and y == 0)
        fn = sum(1 for y, p in rows if p < t and y == 1)
        assert (curve[i].tp, curve[i].fp, curve[i].fn) == (tp, fp, fn)
    best = metrics.best_threshold(metrics.f1_curve(s)).first()
    assert best.f1 == max(r.f1 for r in curve.values())


def test_class_report_accuracy(spark):
    cm = metrics.confusion_matrix(_scored(spark), 0.5)
    rep = {r.name: r for r in metrics.class_report(cm).collect()}
    assert rep["accuracy"].precision == 0.75 and rep["accuracy"].support == 4
    assert rep["1"].recall == 0.5 and rep["0"].recall == 1.0


def test_alert_outcomes_cover_all_pairs(spark):
    rows = spark.createDataFrame([("direct", "red", 1), ("direct", "red", 0), ("direct", "none", 1), ("nearby", "none", 0)],
                                 "tier string, level string, label int")
    got = {(r.tier, r.level): tuple(r)[2:] for r in risk.alert_outcomes(rows).collect()}
    assert len(got) == 12 and got["direct", "red"] == (2, 1, 0.5, 0.5) and got["direct", "none"] == (1, 1, 1.0, 0.5)
    assert got["nearby", "none"] == (1, 0, 0.0, None) and got["direct", "orange"] == (0, 0, None, 0.0)


def test_silhouette_example(spark):
    pts = spark.createDataFrame([([0.0], 0), ([1.0], 0), ([4.0], 1), ([6.0], 1)], "scaled array<double>, cluster int")
    assert abs(clustering.silhouette(pts).first()["silhouette"] - 0.653734) < 1e-6


def test_posterior_laws(spark):
    df = spark.createDataFrame([(0.9, None, None), (0.5, 5.0, 0.0), (0.5, 0.0, 0.0), (0.1, -1.0, -2.0)],
                               "p double, rarity double, prec_z double")
    post = [r[0] for r in df.select(risk.posterior("p")).collect()]
    assert abs(post[0] - 0.9 / (1 + 1e-8)) < 1e-12
    assert abs(post[1] - 7 / 11) < 1e-6 and abs(post[2] - 0.5) < 1e-6 and abs(post[3] - 0.1) < 1e-6


def test_state_thresholds_and_states(spark):
    df = spark.createDataFrame([(x / 10,) for x in range(1, 10)], "p double")
    t = risk.state_thresholds(df).first()
    assert abs(t.lo - 0.364) < 1e-9 and abs(t.hi - 0.628) < 1e-9
    s = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (float("nan"),)], "p double")
    assert [r[0] for r in s.select(risk.state_of("p", 0.33, 0.66)).collect()] == [0, 1, 2, 1]


def test_transition_matrix_example(spark):
    rows = [("A", dt.date(2021, m, 1), s) for m, s in zip((1, 2, 3), (0, 1, 2))] + \
           [("B", dt.date(2021, m, 1), s) for m, s in zip((1, 2, 3), (0, 0, 1))]
    states = spark.createDataFrame(rows, "entity string, period date, state int")
    p = {(r.from_state, r.to_state): r.p for r in risk.transition_matrix(states).collect()}
    assert abs(p[(0, 0)] - 1 / 3) < 1e-12 and abs(p[(0, 1)] - 2 / 3) < 1e-12 and p[(1, 2)] == 1.0
    assert all(abs(p[(2, j)] - 1 / 3) < 1e-12 for j in range(3))


def test_stationary_and_forecast(spark):
    rows = [(i, j, v) for i, row in enumerate([(.7, .2, .1), (.3, .4, .3), (.1, .3, .6)]) for j, v in enumerate(row)]
    m = spark.createDataFrame(rows, "from_state int, to_state int, p double")
    share = {r.state: r.share for r in risk.stationary_distribution(m).collect()}
    for s, want in zip(range(3), (15 / 38, 11 / 38, 12 / 38)):
        assert abs(share[s] - want) < 1e-9
    two = risk.matrix_power(m, 2).filter(F.col("from_state") == 0).first()
    assert [round(two.p_low, 6), round(two.p_medium, 6), round(two.p_high, 6)] == [0.56, 0.25, 0.19]


def test_alert_levels(spark):
    df = spark.createDataFrame([(0.6,), (0.35,), (0.15,), (0.05,), (0.10,), (0.25,), (0.5,), (float("nan"),), (None,)],
                               "score double")
    got = [r[0] for r in df.select(risk.alert_level("score")).collect()]
    assert got == ["red", "orange", "yellow", "none", "yellow", "orange", "red", "none", "none"]
    w = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0)], "a double, b double")
    assert [round(r[0], 12) for r in w.select(risk.alert_score("a", "b")).collect()] == [0.7, 0.3]
    assert math.isclose(0.7 + 0.3, 1.0)
