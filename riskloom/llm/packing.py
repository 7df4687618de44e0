"""Pack pieces of text into as few training sequences as possible.

Only the lengths matter for packing, and there are at most as many different ones as a
sequence has tokens.  So Spark counts the pieces of each length, the fullest combinations are
chosen from those counts, and every piece finds its sequence by its rank among the pieces of
its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.store import join_texts, stored

#: Parts that the pieces of one length are ranked in, so that a frequent length is no hot group.
_SALTS = 256


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with repeats, of the fullest bin that holds one of the longest pieces.

    ``counts`` has the pieces left by length.  Bit s of a number says that the lengths seen so
    far can fill exactly s tokens; walking back from the highest bit gives the combination.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    steps, sums = [], 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        part = 1
        while left:
            taken = min(part, left)
            steps.append((length, taken, sums))
            sums |= (sums << (length * taken)) & mask
            left -= taken
            part *= 2
        if sums >> room:
            break
    full = sums.bit_length() - 1
    chosen = {longest: 1}
    for length, taken, before in reversed(steps):
        if not before >> full & 1:
            chosen[length] = chosen.get(length, 0) + taken
            full -= length * taken
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill bins one after another, each with the fullest combination of what is left.

    A combination is used as often as the counts allow before the next is looked for.  Returns
    rows (length, first rank, first bin, pieces a bin, offset): pieces of that length from that
    rank on go to the bins from that one on.
    """
    counts, used, rows, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], bins, n, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        bins += times
    return sorted(rows)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset (bigint): where each piece goes.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns are kept, but none
    may be named like the two added ones.  Pieces of a sequence follow each other without gaps
    from offset 0.  Equal rows are packed one by one.
    """
    spark = pieces.sparkSession
    # Only row numbers and lengths are sorted and placed: the pieces themselves stay in their files.
    pieces = stored(pieces, "pieces").withColumn("_number", F.monotonically_increasing_id())
    salted = pieces.select("_number", "length", F.pmod(F.xxhash64("_number"), F.lit(_SALTS)).cast("int").alias("_salt"))
    groups = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_count")), "piece-counts")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    if not counts:
        return pieces.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    shared = spark.sparkContext.broadcast(np.array(plan_bins(counts, capacity), dtype=np.int64).T)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, bins, repeats, offsets = shared.value
        starts = lengths << 44 | ranks
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, length << 44 | rank, side="right") - 1
            turn = rank - ranks[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_number"), pa.array(bins[at] + turn // repeats[at]),
                 pa.array(offsets[at] + turn % repeats[at] * length)], names=["_number", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_salt", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_salt").orderBy("_number")
    ranked = (salted.withColumn("_rank", F.row_number().over(own)).join(groups, ["length", "_salt"])
              .select("_number", "length", (F.col("_rank") - 1 + F.col("_before")).cast("long").alias("_rank")))
    places = stored(ranked.mapInArrow(place, "_number long, sequence_id long, offset long"), "places")
    return join_texts(pieces, places, "_number", F.lit(32), "inner").drop("_number")
