"""Find benchmark passages inside training documents by winnowed fingerprints.

For a passage of n words, both sides are cut into runs of about n / 2 words and only the
smallest run hash of every n-word window is kept.  Any n words that a document shares with
a benchmark item then share a kept run, so looking up the kept ones (about two in seven for
ten-word windows) misses nothing.  Each hit is extended to the whole windows around it,
which must occur in the item as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.words import ALPHANUMERIC, SLICE_BYTES, Windows, Words, text_slices

#: Bytes of benchmark text whose windows are sent to the executors at once.
BLOCK_BYTES = 32_000_000


def _passages(items: list[str], window: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By window length: kept run hashes, and window hashes with their items, both sorted."""
    found: dict[int, list] = {}
    for first, end, data, offsets in text_slices(pa.array(items, pa.string())):
        words = Words(data, offsets, ALPHANUMERIC, lower=True)
        sizes = np.diff(words.first)
        for length in {min(window, int(n)) for n in np.unique(sizes) if n}:
            windows = Windows(words, length)
            row = words.rows()
            own = (sizes >= window) if length == window else (sizes == length)
            starts = np.flatnonzero(windows.valid & own[row[:len(windows.valid)]])
            kept = windows.kept()
            found.setdefault(length, []).append(
                (windows.runs[kept[own[row[kept]]]], windows.hashes(starts), first + row[starts]))
    out = {}
    for length, parts in found.items():
        runs, hashes, item = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        out[length] = np.unique(runs), hashes[order], item[order]
    return out


def _holds(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in the sorted table."""
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _marks(words: Words, passages: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word is inside a found window; rows and items that share a window."""
    edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
    rows, items = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for length, (runs, hashes, item) in passages.items():
        windows = Windows(words, length)
        kept = windows.kept()
        starts = windows.around(kept[_holds(runs, windows.runs[kept])])
        own = windows.hashes(starts)
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        times = high - low
        hit = starts[times > 0]
        edge[hit] += 1
        edge[hit + length] -= 1
        rows.append(np.repeat(np.searchsorted(words.first, starts, side="right") - 1, times))
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items.append(item[np.repeat(low, times) + place])
    pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)]), axis=1)
    return np.cumsum(edge)[:-1] > 0, pairs[0], pairs[1]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that belong to a passage of a benchmark item.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A passage is any ``window`` consecutive words of an item, or all its words if it has fewer.

    Returns doc_id, n_words, hit_words (0-based positions of the words in a passage) and
    item_ids (strings, sorted).  A null text has no words.  Rows with the same doc_id and
    text give one row; equal ids with different texts one each.  An item without an id marks
    words but isn't named; an empty benchmark marks nothing.

    The documents are read once for every ``BLOCK_BYTES`` of benchmark text, whose windows
    go to the executors; only rows of documents are shuffled, without their texts.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
        T.StructField("item_ids", T.ArrayType(T.StringType()))])
    parts = None
    for block in range(blocks):
        of_block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            (_passages(of_block["text"].to_pylist(), window), of_block["item_id"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages, names = shared.value
            names = pa.array(names, pa.string())
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                    words = Words(data, offsets, ALPHANUMERIC, lower=True)
                    inside, rows, found = _marks(words, passages)
                    hits = np.flatnonzero(inside)
                    at = np.searchsorted(hits, words.first)
                    row_of = np.searchsorted(words.first, hits, side="right") - 1
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").slice(first, end - first),
                        batch.column("text_key").slice(first, end - first),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hits - words.first[row_of], pa.int32())),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(end - first + 1)), pa.int32()),
                                                 names.take(pa.array(found))),
                    ], names=["doc_id", "text_key", "n_words", "hit_words", "item_ids"])

        part = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(search, schema)
        parts = part if parts is None else parts.union(part)
    sets = {name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
            for name in ("hit_words", "item_ids")}
    return (parts.groupBy("doc_id", "text_key").agg(F.max("n_words").alias("n_words"), *sets.values())
            .withColumn("item_ids", F.array_compact("item_ids")).drop("text_key"))
