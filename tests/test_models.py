"""Model-side invariants on small generated data with a planted signal."""

import random

import numpy as np

from riskloom.operators import clustering, metrics, models, resampling


def _planted(spark, n=400, seed=3):
    # Generated rows: the label depends on the first feature only.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.gauss(0, 1) for _ in range(4)]
        y = int(x[0] + 0.3 * rnd.gauss(0, 1) > 1.2)
        rows.append((f"e{i:04d}", y, x))
    return spark.createDataFrame(rows, "entity string, label int, scaled array<double>")


def test_smote_balances_and_stays_between_neighbours(spark):
    df = _planted(spark)
    n_pos = df.filter("label = 1").count()
    n_neg = df.filter("label = 0").count()
    out = resampling.smote(df, "scaled", k=5, seed=42)
    assert out.filter("label = 1").count() == n_neg
    assert out.filter("synthetic").count() == n_neg - n_pos
    pos = np.array([r.scaled for r in df.filter("label = 1").collect()])
    lo, hi = pos.min(axis=0), pos.max(axis=0)
    for r in out.filter("synthetic").collect():
        v = np.array(r.scaled)
        assert np.all(v >= lo - 1e-9) and np.all(v <= hi + 1e-9)


def test_smote_does_not_depend_on_partitioning(spark):
    df = _planted(spark)
    a = sorted(tuple(r.scaled) for r in resampling.smote(df.repartition(1), "scaled").filter("synthetic").collect())
    b = sorted(tuple(r.scaled) for r in resampling.smote(df.repartition(7), "scaled").filter("synthetic").collect())
    assert a == b


def test_smote_skips_with_one_positive(spark):
    rows = [("a", 1, [0.0]), ("b", 0, [1.0]), ("c", 0, [2.0])]
    df = spark.createDataFrame(rows, "entity string, label int, scaled array<double>")
    assert resampling.smote(df, "scaled").count() == 3


def _points(spark, x):
    rows = [(i, row) for i, row in enumerate(x.tolist())]
    return spark.createDataFrame(rows, "i long, x array<double>").repartition(5).checkpoint()


def test_exact_neighbours_brute_force(spark):
    x = np.array([[0.0], [1.0], [4.0], [6.0], [6.5]])
    nb = {r.i: r.near for r in resampling.exact_neighbours(_points(spark, x), 2).collect()}
    assert nb[0] == [1, 2] and nb[3] == [4, 2]
    x = np.random.default_rng(5).normal(size=(5000, 3)).round(1)  # several blocks, many ties
    nb = {r.i: r.near for r in resampling.exact_neighbours(_points(spark, x), 5).collect()}
    for i in range(0, 5000, 97):
        d = ((x - x[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        assert nb[i] == np.argsort(d, kind="stable")[:5].tolist()


def test_projected_neighbours_are_mostly_the_nearest(spark):
    x = np.random.default_rng(6).normal(size=(600, 4))
    points = _points(spark, x)
    exact = {r.i: set(r.near) for r in resampling.exact_neighbours(points, 5).collect()}
    near = {r.i: r.near for r in resampling.projected_neighbours(points, 5, orders=16).collect()}
    assert all(len(set(n)) == 5 and i not in n for i, n in near.items()) and len(near) == 600
    assert sum(len(exact[i] & set(n)) for i, n in near.items()) > 0.6 * 5 * 600


def test_kmeans_finds_separate_groups(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(c, 0.1, size=(40, 2)) for c in (0, 5, 10)])
    points = spark.createDataFrame([(row,) for row in x.tolist()], "features array<double>")
    curve, centres = clustering.kmeans_select(points, k_max=5, starts=4, refit_starts=4)
    assert [k for k, _, _, chosen in curve if chosen] == [3] and [k for k, *_ in curve] == [2, 3, 4, 5]
    means = np.array([x[i:i + 40].mean(axis=0) for i in (0, 40, 80)])
    assert np.allclose(centres, means, atol=1e-9)
    cost = ((x.reshape(3, 40, 2) - means[:, None]) ** 2).sum()
    assert abs(curve[1][1] - cost) < 1e-6


def test_classifiers_beat_chance(spark):
    df = _planted(spark)
    train = resampling.smote(df, "scaled")
    for kind, params in (("rf", {"num_trees": 20}), ("lr", {})):
        model = models.fit_classifier(kind, train, "scaled", **params)
        scored = models.positive_probability(model, df, "scaled").select("label", df["label"].alias("l2"), "p")
        auc = metrics.roc_auc(scored.select("label", scored["p"].alias("score"))).first().auc
        assert auc > 0.8, kind


def test_standardizer_uses_population_std(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    means, stds = resampling.fit_standardizer(df, "features")
    assert means == [2.0, 5.0] and stds == [1.0, 1.0]


def test_leaderboard_marks_one_classifier_and_never_the_fused_risk(spark):
    tied = spark.createDataFrame([("lr", 0.5, 0.1, 0.2), ("gbt", 0.5, 0.3, 0.4), ("rf", 0.4, 0.5, 0.6)],
                                 "model string, f1 double, ap double, auc double")
    fused = spark.createDataFrame([(0.9, 0.8, 0.7)], "f1 double, ap double, auc double")
    board = {r.model: (r.f1, r.best) for r in models.leaderboard(tied, fused).collect()}
    assert board == {"rf": (0.4, False), "gbt": (0.5, True), "lr": (0.5, False), "bayes": (0.9, False)}
