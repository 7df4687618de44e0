"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.operators.blocks import compare_blocks, matrix

#: Side length up to which numpy multiplies directly.
_LEAF = 16
#: Scaled components are held within this bound, so that a product of 30,000 of them fits 64 bits.
_LARGEST = 1 << 24
#: Anchors multiplied at once, which bounds the scores held in memory.
_TILE = 512


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices with seven half-size products a level (Strassen).

    Odd sides get a row or column of zeros.  Intermediate sums may wrap around, which cancels out:
    the result is exact whenever it fits 64 bits itself.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    a = np.pad(a, ((0, rows & 1), (0, inner & 1)))
    b = np.pad(b, ((0, inner & 1), (0, columns & 1)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = multiply(a11 + a22, b11 + b22)
    left, right = multiply(a21 + a22, b11), multiply(a22, b21 - b11)
    upper, lower = multiply(a11, b12 - b22), multiply(a11 + a12, b22)
    out = np.empty((2 * r, 2 * c), dtype=np.int64)
    out[:r, :c] = both + right - lower + multiply(a12 - a22, b21 + b22)
    out[:r, c:] = upper + lower
    out[r:, :c] = left + right
    out[r:, c:] = both - left + upper + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` first rows by falling score, ties by smaller id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


_HEAP = pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())]))


def _heap(scores: np.ndarray, ids: np.ndarray) -> list[dict]:
    return [{"below": -int(s), "vec_id": int(i)} for s, i in zip(scores, ids)]


def _merged(count: int) -> Column:
    """The first entries of all partial heaps of a group."""
    return F.slice(F.array_sort(F.flatten(F.collect_list("heap"))), 1, count)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Stored (row, vec_id, label, x): rows with a label and a vector of finite components, each floor(scale * value).

    Shorter vectors are filled up with zeros; scaled components beyond 2^24 are held at that bound.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    bound = float(_LARGEST)
    scaled = F.transform("embedding", lambda v: F.floor(
        F.greatest(F.least(v.cast("double") * scale, F.lit(bound)), F.lit(-bound))).cast("int"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("x"))
    dims = max(rows.agg(F.max(F.size("x"))).first()[0] or 0, 1)
    filled = F.concat("x", F.array_repeat(F.lit(0), F.lit(dims) - F.size("x")))
    return stored(rows.select("vec_id", "label", filled.alias("x"), F.monotonically_increasing_id().alias("row")), "vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The best negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  A score is the
    inner product of scaled integer vectors; higher ones come first, ties by smaller vec_id.  Positives
    are an anchor's first other rows of its label.  A negative has another label and a score of ``low``
    to ``high`` percent of the positive's.  Anchors meet all rows in blocks, and each pair of blocks
    leaves only its first few rows per anchor, which merge into the answer.

    Rows without vec_id or label, and vectors that are null or hold null or non-finite components, take no
    part.  Rows that share a vec_id each count as a row.  An empty table gives no rows.
    """
    rows = usable_vectors(vectors, scale)
    anchors = stored(rows.where(is_anchor), "anchors")

    def tiles(left: pa.Table, right: pa.Table):
        """Per anchor of a block: its position, its scores and which rows share its label."""
        queries, others, labels = matrix(left["x"]).astype(np.int64), matrix(right["x"]).astype(np.int64), right["label"].to_numpy()
        own = left["label"].to_numpy()
        for start in range(0, len(queries), _TILE):
            scores = multiply(queries[start:start + _TILE], others.T)
            for i, line in enumerate(scores, start):
                yield i, line, labels == own[i]

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        own, numbers, ids = left["row"].to_numpy(), right["row"].to_numpy(), right["vec_id"].to_numpy()
        heaps = []
        for i, scores, same in tiles(left, right):
            at = np.flatnonzero(same & (numbers != own[i]))
            at = at[_first(scores[at], ids[at], positives)]
            heaps.append(_heap(scores[at], ids[at]))
        return pa.table({"row": own, "heap": pa.array(heaps, _HEAP)})

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        own, ids, wanted = left["row"].to_numpy(), right["vec_id"].to_numpy(), left["positives"].to_pylist()
        found = []
        for i, scores, same in tiles(left, right):
            at = np.flatnonzero(~same)
            at = at[np.lexsort((ids[at], -scores[at]))]
            hundredfold = -100 * scores[at]
            for place, positive in enumerate(wanted[i]):
                score = -positive["below"]
                first, end = np.searchsorted(hundredfold, -high * score), np.searchsorted(hundredfold, -low * score, "right")
                chosen = at[first:min(end, first + negatives)]
                if len(chosen):
                    found.append((own[i], place, _heap(scores[chosen], ids[chosen])))
        rows, places, heaps = zip(*found) if found else ((), (), ())
        return pa.table({"row": pa.array(rows, pa.int64()), "place": pa.array(places, pa.int32()), "heap": pa.array(heaps, _HEAP)})

    heap = "heap array<struct<below long, vec_id long>>"
    best = compare_blocks(anchors, rows, find_positives, f"row long, {heap}", 8192, 16384)
    best = best.groupBy("row").agg(_merged(positives).alias("positives"))
    anchors = stored(anchors.join(best, "row"), "anchors-with-positives")
    mined = compare_blocks(anchors, rows, find_negatives, f"row long, place int, {heap}", 8192, 16384)
    mined = mined.groupBy("row", "place").agg(_merged(negatives).alias("heap"))
    out = mined.join(anchors.select("row", F.col("vec_id").alias("anchor_id"), "positives"), "row").select(
        "anchor_id", F.col("positives")[F.col("place")].alias("positive"), F.posexplode("heap").alias("at", "negative"))
    return out.select("anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                      F.col("negative.vec_id").alias("negative_id"), (-F.col("positive.below")).alias("positive_score"),
                      (-F.col("negative.below")).alias("negative_score"))
