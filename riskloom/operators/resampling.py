"""Feature standardisation and SMOTE oversampling of the minority class.

Standardisation statistics are one aggregate pass (a mean and a population
std per feature position), fitted on the fit rows only and applied to every
row as an array expression.

SMOTE adds synthetic positives x + u (y - x), with y one of the k nearest other
positives of x.  Positives get a number by the order of their values, their
neighbours are searched on the executors, and synthetic rows find x and y by
number.  Every draw is a hash of the seed and the synthetic row's number, so the
output does not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import SEED, SMOTE_K
from riskloom.operators.blocks import compare_blocks, matrix
from riskloom.operators.prefix import running_total
from riskloom.session import checkpoint_dir


def fit_standardizer(rows: DataFrame, vector: str = "features", dims: int | None = None):
    """Per-position mean and population std (0 becomes 1) of an array column."""
    if dims is None:
        dims = len(rows.select(vector).first()[vector])
    r = rows.agg(*[F.avg(F.col(vector)[j]).alias(f"m{j}") for j in range(dims)],
                 *[F.stddev_pop(F.col(vector)[j]).alias(f"s{j}") for j in range(dims)]).first()
    means = [float(r[f"m{j}"] or 0.0) for j in range(dims)]
    stds = [float(r[f"s{j}"]) if r[f"s{j}"] else 1.0 for j in range(dims)]
    return means, stds


def apply_standardizer(vector: str, means, stds):
    m = F.array(*[F.lit(x) for x in means])
    s = F.array(*[F.lit(x) for x in stds])
    return F.transform(F.col(vector), lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))


def _unit(seed: int, salt: int) -> Column:
    """A uniform number in [0, 1) from the row's ``id``, the seed and a salt."""
    return F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)), F.lit(1 << 52)) / float(1 << 52)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """Merge partial lists ``near`` of (distance, neighbour) into the k first of each point ``i``."""
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
    return found.groupBy("i").agg(F.transform(merged, lambda x: x["j"]).alias("near"))


def exact_neighbours(points: DataFrame, k: int) -> DataFrame:
    """(i, near): the k nearest other points of every point, ties to the lower number.

    ``points`` is a stored table of numbers ``i`` and vectors ``x``.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own, others, x, y = left["i"].to_numpy(), right["i"].to_numpy(), matrix(left["x"]), matrix(right["x"])
        near = []
        for i, row in zip(own, x):
            d = ((y - row) ** 2).sum(axis=1)
            d[others == i] = np.inf
            first = [j for j in np.lexsort((others, d))[:k] if np.isfinite(d[j])]
            near.append([{"d": d[j], "j": others[j]} for j in first])
        kind = pa.list_(pa.struct([("d", pa.float64()), ("j", pa.int64())]))
        return pa.table({"i": own, "near": pa.array(near, kind)})

    return _nearest(compare_blocks(points, points, compare, "i long, near array<struct<d double, j long>>"), k)


def projected_neighbours(points: DataFrame, k: int, orders: int = 8, seed: int = SEED) -> DataFrame:
    """(i, near): approximately the k nearest other points, for sets too large for all distances.

    Near points lie near each other on most lines.  All points are put in order along ``orders``
    random lines; the 2k points around each one in an order are its candidates, and the true
    distances of all candidates decide.  The work grows in proportion to the number of points.
    """
    dims = len(points.first()["x"])
    lines = np.random.default_rng(seed).normal(size=(orders, dims))

    def along(line) -> Column:
        parts = F.zip_with("x", F.array(*[F.lit(float(v)) for v in line]), lambda a, b: a * b)
        return F.aggregate(parts, F.lit(0.0), lambda total, v: total + v)

    places = F.posexplode(F.array(*[along(line) for line in lines])).alias("line", "at")
    placed = points.select("i", places).withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(placed, ["at", "i"], "one", "rank", group="line").select("line", "rank", "i").checkpoint()
    steps = F.explode(F.array(*[F.lit(s) for s in range(-k, k + 1) if s])).alias("step")
    around = ranked.select("line", "i", "rank", steps).select("line", "i", (F.col("rank") + F.col("step")).alias("rank"))
    pairs = around.join(ranked.withColumnRenamed("i", "j"), ["line", "rank"]).select("i", "j").distinct()
    pairs = pairs.join(points, "i").join(points.select(F.col("i").alias("j"), F.col("x").alias("y")), "j")
    squares = F.aggregate(F.zip_with("x", "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, v: total + v)
    return _nearest(pairs.select("i", F.array(F.struct(squares.alias("d"), "j")).alias("near")), k)


def smote(rows: DataFrame, vector: str = "scaled", label: str = "label", k: int = SMOTE_K, seed: int = SEED,
          neighbours=exact_neighbours) -> DataFrame:
    """Fit rows (synthetic false) plus N - P synthetic positives; unchanged when P < 2 or N <= P.

    ``neighbours`` finds the k nearest positives: exactly, or approximately with ``projected_neighbours``.
    """
    counts = rows.groupBy(label).count().collect()
    n_pos = sum(r["count"] for r in counts if r[label] == 1)
    n_neg = sum(r["count"] for r in counts if r[label] == 0)
    base = rows.select(F.lit(False).alias("synthetic"), F.col(label).cast("int").alias("label"), vector)
    if n_pos < 2 or n_neg <= n_pos:
        return base
    checkpoint_dir(rows.sparkSession)
    positives = rows.filter(F.col(label) == 1).select(F.col(vector).alias("x"), F.lit(1).cast("long").alias("one"))
    points = running_total(positives, "x", "one", "i", inclusive=False).select("i", "x").checkpoint()
    k = min(k, n_pos - 1)
    near = neighbours(points, k)
    draws = rows.sparkSession.range(n_neg - n_pos).select(
        F.floor(_unit(seed, 1) * n_pos).alias("i"), F.floor(_unit(seed, 2) * k).cast("int").alias("c"),
        _unit(seed, 3).alias("u"))
    drawn = draws.join(points.join(near, "i"), "i").select("x", "u", F.col("near")[F.col("c")].alias("i"))
    drawn = drawn.join(points.select("i", F.col("x").alias("y")), "i")
    between = F.transform(F.arrays_zip("x", "y"), lambda p: p["x"] + F.col("u") * (p["y"] - p["x"]))
    return base.unionByName(drawn.select(F.lit(True).alias("synthetic"), F.lit(1).alias("label"), between.alias(vector)))
