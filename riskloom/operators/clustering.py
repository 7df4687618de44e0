"""Profile scaling, nearest-centroid assignment, rarity, k-means selection and silhouettes.

Profiles have one row per entity, a dimension that grows far more slowly than
the readings.  Scaling parameters and centroids are small model parameters:
they are fitted as aggregates, kept as numbers, and applied as column
expressions, so scoring needs no join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import KMEANS_K_MAX, KMEANS_REFIT_STARTS, KMEANS_STARTS, SEED
from riskloom.operators.blocks import compare_blocks, matrix
from riskloom.session import checkpoint_dir

RARITY_EPS = 1e-8


def fit_scaler(profiles: DataFrame, columns) -> tuple[list[float], list[float]]:
    """Per-column mean and population std (0 becomes 1) of the fit profiles."""
    row = profiles.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(columns))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(columns))]
    return means, stds


def scaled_array(columns, means, stds):
    """Array column of (x_j - mean_j) / std_j."""
    return F.array(*[(F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(columns, means, stds)])


def _dist(vec, centre) -> F.Column:
    return F.sqrt(F.aggregate(F.zip_with(vec, F.array(*[F.lit(float(x)) for x in centre]),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))


def assign_nearest(points: DataFrame, vector: str, centres) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and ``distance``."""
    best = F.least(*[F.struct(_dist(F.col(vector), c).alias("d"), F.lit(i).alias("k"))
                     for i, c in enumerate(centres)]) if len(centres) > 1 else \
        F.struct(_dist(F.col(vector), centres[0]).alias("d"), F.lit(0).alias("k"))
    return points.withColumn("_b", best).select("*", F.col("_b.k").cast("int").alias("cluster"),
                                                 F.col("_b.d").alias("distance")).drop("_b")


def rarity(assigned: DataFrame) -> DataFrame:
    """(distance - mean distance) / (population std of distances + 1e-8) over all rows."""
    row = assigned.agg(F.avg("distance").alias("m"), F.stddev_pop("distance").alias("s")).first()
    m, s = (row["m"] or 0.0), (row["s"] or 0.0)
    return assigned.withColumn("rarity", (F.col("distance") - F.lit(m)) / F.lit(s + RARITY_EPS))


def _silhouettes(points: DataFrame, reference: DataFrame, numbers: int) -> DataFrame:
    """Silhouette of every point under each of several clusterings, as rows (which, s).

    Both are stored tables with ``id``, vector ``x`` and ``labels``, one cluster number per clustering.
    Distances are to the reference points; a pair of blocks returns only a distance sum and a
    count per point, clustering and cluster.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own, others, x, y = left["id"].to_numpy(), right["id"].to_numpy(), matrix(left["x"]), matrix(right["x"])
        labels = matrix(right["labels"])
        sides = [np.unique(labels[:, w], return_inverse=True) for w in range(numbers)]
        out = []
        for i, row in zip(own, x):
            d = np.sqrt(((y - row) ** 2).sum(axis=1))
            counted = (others != i).astype(float)
            for w, (names, side) in enumerate(sides):
                out.append((np.full(len(names), i), np.full(len(names), w), names,
                            np.bincount(side, d, len(names)), np.bincount(side, counted, len(names))))
        names = ["id", "which", "cluster", "total", "n"]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out))))).cast(pa.schema(
            [("id", pa.int64()), ("which", pa.int32()), ("cluster", pa.int32()), ("total", pa.float64()),
             ("n", pa.float64())]))

    sums = compare_blocks(points, reference, compare, "id long, which int, cluster int, total double, n double", 1024)
    sums = sums.groupBy("id", "which", "cluster").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    own = F.col("cluster") == F.col("labels")[F.col("which")]
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    both = sums.join(points.select("id", "labels"), "id").groupBy("id", "which").agg(
        F.max(F.when(own, mean)).alias("a"), F.min(F.when(~own, mean)).alias("b"))
    value = (F.col("b") - F.col("a")) / F.greatest("a", "b")
    return both.select("which", F.when(F.greatest("a", "b") > 0, F.coalesce(value, F.lit(0.0))).otherwise(0.0).alias("s"))


def _labelled(points: DataFrame, vector: str, labels) -> DataFrame:
    checkpoint_dir(points.sparkSession)
    rows = points.select(F.col(vector).alias("x"), F.array(*labels).cast("array<int>").alias("labels"))
    return rows.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def silhouette(points: DataFrame, vector: str = "scaled", label: str = "cluster") -> DataFrame:
    """Mean Euclidean silhouette; 0 for a point alone in its cluster, -1 with one cluster."""
    rows = _labelled(points, vector, [label])
    n, k = rows.agg(F.count(F.lit(1)), F.count_distinct(F.col("labels")[0])).first()
    value = _silhouettes(rows, rows, 1).agg(F.avg("s")).first()[0] if k > 1 else -1.0
    return points.sparkSession.createDataFrame([(n, k, value)], "n_points long, n_clusters int, silhouette double")


def sampled_silhouette(points: DataFrame, vector: str = "scaled", label: str = "cluster", key: str = "entity",
                       sample: int = 2000, seed: int = SEED) -> DataFrame:
    """Silhouette estimated against a hashed sample of about ``sample`` reference points.

    Every point is scored (nothing is dropped); only the reference set that
    the distances are averaged over is sampled, by a hash of the key, so the
    estimate does not depend on partitioning.
    """
    n = points.count()
    rate = min(1.0, sample / max(n, 1))
    h = (F.abs(F.xxhash64(F.col(key), F.lit(seed))) % 1_000_000) / 1_000_000.0
    checkpoint_dir(points.sparkSession)
    rows = points.select(F.col(vector).alias("x"), F.array(label).cast("array<int>").alias("labels"),
                         (h < rate).alias("sampled"), F.monotonically_increasing_id().alias("id")).checkpoint()
    reference = rows.filter("sampled").drop("sampled").checkpoint()
    m, k = reference.agg(F.count(F.lit(1)), F.count_distinct(F.col("labels")[0])).first()
    value = _silhouettes(rows.drop("sampled"), reference, 1).agg(F.avg("s")).first()[0] if k > 1 else -1.0
    return points.sparkSession.createDataFrame(
        [(n, m, k, value)], "n_points long, n_reference long, n_clusters int, silhouette double")


def _seeds(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """First centres, spread out: each is drawn with a chance that grows with its squared distance to the others."""
    centres = [sample[rng.integers(len(sample))]]
    while len(centres) < k:
        d = np.min([((sample - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(sample[rng.choice(len(sample), p=d / d.sum() if d.sum() > 0 else None)])
    return np.array(centres)


def fit_kmeans(points: DataFrame, vector: str, starts: list[np.ndarray], max_iter: int = 40,
               tol: float = 1e-6) -> list[tuple[float, np.ndarray]]:
    """(cost, centres) of k-means from each of many sets of first centres.

    All sets move together: one pass over the points updates every one of them, and only sums
    per centre leave the tasks.  ``points`` is a stored table.
    """
    dims = starts[0].shape[1]
    sums = [f"x{j}" for j in range(dims)]
    schema = "start int, cluster int, n double, cost double, " + ", ".join(f"{c} double" for c in sums)
    centres = [np.array(c, dtype=float) for c in starts]
    for _ in range(max_iter):
        sets = list(centres)

        def assign(batches):
            for batch in batches:
                x = matrix(pa.chunked_array([batch.column(vector)]))
                for s, own in enumerate(sets):
                    d = np.stack([((x - c) ** 2).sum(axis=1) for c in own])
                    near = d.argmin(axis=0)
                    rows = [np.full(len(own), s), np.arange(len(own)), np.bincount(near, minlength=len(own)),
                            np.bincount(near, d.min(axis=0), len(own))]
                    rows += [np.bincount(near, x[:, j], len(own)) for j in range(dims)]
                    kinds = [pa.int32()] * 2 + [pa.float64()] * (dims + 2)
                    yield pa.RecordBatch.from_arrays([pa.array(r).cast(t) for r, t in zip(rows, kinds)],
                                                     ["start", "cluster", "n", "cost", *sums])

        totals = (points.select(vector).mapInArrow(assign, schema).groupBy("start", "cluster")
                  .agg(*[F.sum(c).alias(c) for c in ("n", "cost", *sums)]).collect())
        costs, fitted = np.zeros(len(centres)), centres
        following = [c.copy() for c in centres]
        for r in totals:
            costs[r["start"]] += r["cost"]
            if r["n"]:
                following[r["start"]][r["cluster"]] = np.array([r[c] for c in sums]) / r["n"]
        moved = max(np.abs(a - b).max() for a, b in zip(centres, following))
        centres = following
        if moved <= tol:
            break
    return list(zip(costs.tolist(), fitted))


def kmeans_select(points: DataFrame, vector: str = "features", k_max: int = KMEANS_K_MAX,
                  starts: int = KMEANS_STARTS, refit_starts: int = KMEANS_REFIT_STARTS, seed: int = SEED,
                  sample: int = 2000):
    """Try K = 2..min(k_max, n // 2): the lowest-cost of ``starts`` k-means fits per K and its silhouette.

    First centres are drawn from at most ``sample`` points, chosen by a hash; the fits use all points.
    Returns (curve rows, centres of the chosen K refitted with ``refit_starts``
    starts, ordered by centre so cluster numbers are stable), or ([], None) under
    four points.
    """
    checkpoint_dir(points.sparkSession)
    data = points.select(vector).checkpoint()
    n = data.count()
    if n < 4:
        return [], None
    drawn = data.orderBy(F.xxhash64(vector, F.lit(seed)), vector).limit(sample).collect()
    drawn = np.array([r[vector] for r in drawn], dtype=float)
    rng = np.random.default_rng(seed)
    ks = range(2, min(k_max, n // 2) + 1)
    fits = fit_kmeans(data, vector, [_seeds(drawn, k, rng) for k in ks for _ in range(starts)])
    best = [min(fits[i * starts:(i + 1) * starts], key=lambda fit: fit[0]) for i in range(len(ks))]

    def nearest(centres: np.ndarray):
        return F.array_position(*_distances(vector, centres)).cast("int") - 1

    rows = _labelled(data, vector, [nearest(c) for _, c in best])
    used = rows.agg(*[F.count_distinct(F.col("labels")[w]) for w in range(len(ks))]).first()
    means = {r["which"]: r["s"] for r in _silhouettes(rows, rows, len(ks)).groupBy("which").agg(F.avg("s").alias("s")).collect()}
    scores = [means[w] if used[w] > 1 else -1.0 for w in range(len(ks))]
    chosen = ks[int(np.argmax(scores))]
    refits = fit_kmeans(data, vector, [_seeds(drawn, chosen, rng) for _ in range(refit_starts)])
    centres = sorted(min(refits, key=lambda fit: fit[0])[1].tolist())
    return [(k, float(cost), float(s), k == chosen) for k, (cost, _), s in zip(ks, best, scores)], centres


def _distances(vector: str, centres):
    """The distances to all centres and the smallest of them."""
    every = F.array(*[_dist(F.col(vector), c) for c in centres])
    return every, F.array_min(every)


def attach_clusters(matrix_rows: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Model rows with their entity's cluster, distance and rarity, in columns and at the end of ``features``.

    ``clusters`` has one row per entity.  An entity without one gets nulls, which count as 0 among the
    features.  Without a cluster model (None or no rows) the features stay as they are.
    """
    names = ("cluster", "distance", "rarity")
    if clusters is None or clusters.isEmpty():
        kinds = ("int", "double", "double")
        return matrix_rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(names, kinds)])
    joined = matrix_rows.join(clusters.select("entity", *names), "entity", "left")
    added = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names])
    return joined.withColumn("features", F.concat("features", added)).select(*matrix_rows.columns, *names)
