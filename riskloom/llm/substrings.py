"""Remove long passages that an earlier document already has.

A window of words can only repeat if the shorter runs in it do.  So short runs are compared first,
across all documents.  Only windows around runs found in different texts are looked at again, with
runs of twice the length, and so on up to whole windows or until no candidate is left.  Of the
runs of one length, the smallest hash of every window is enough: texts with a common window have
that one in common too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.store import join_texts, stored
from riskloom.llm.words import SLICE_BYTES, SPACED, Windows, Words, text_slices


def _lists(at: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)


def run_lengths(window: int, shortest: int) -> list[int]:
    """Lengths of the runs to compare before whole windows: each about half the next, none below ``shortest``."""
    lengths = [-(-window // 2)]
    while -(-lengths[0] // 2) >= shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _first_runs(docs: DataFrame, window: int, length: int) -> DataFrame:
    """doc_id, digest, content, n_words and the winnowed runs of every text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words = Words(data, offsets, SPACED, lower=False)
                windows = Windows(words, window, length)
                kept = windows.kept()
                own = [batch.column(name).slice(first, end - first) for name in ("doc_id", "digest", "content")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.diff(words.first), pa.int64()),
                     _lists(np.searchsorted(kept, words.first), pa.array(windows.runs[kept].view(np.int64)))],
                    names=["doc_id", "digest", "content", "n_words", "runs"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("digest", T.StringType()),
        T.StructField("content", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", F.md5("text").alias("digest"), F.xxhash64("text").alias("content"),
                       "text").mapInArrow(compute, schema)


def _candidates(words: Words, window: int, length: int, repeated: pa.Array) -> np.ndarray:
    """Starts of the windows whose smallest run of ``length`` words is among the repeated ones."""
    windows = Windows(words, window, length)
    kept = windows.kept()
    return windows.around(kept[np.isin(windows.runs[kept], repeated.to_numpy().view(np.uint64))])


def _longer_runs(docs: DataFrame, window: int, length: int, longer: int) -> DataFrame:
    """doc_id, content and the winnowed runs of ``longer`` words in windows that are still candidates."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words = Words(data, offsets, SPACED, lower=False)
                starts = _candidates(words, window, length, batch.column("runs").slice(first, end - first).flatten())
                windows = Windows(words, window, longer)
                kept = windows.kept(starts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name).slice(first, end - first) for name in ("doc_id", "content")],
                     _lists(np.searchsorted(kept, words.first), pa.array(windows.runs[kept].view(np.int64)))],
                    names=["doc_id", "content", "runs"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("content", T.LongType()),
                           T.StructField("runs", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "content", "text", "runs").mapInArrow(compute, schema)


def _whole_windows(docs: DataFrame, window: int, length: int) -> DataFrame:
    """Both halves (head, tail), doc_id and start of every window that is still a candidate."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words = Words(data, offsets, SPACED, lower=False)
                starts = _candidates(words, window, length, batch.column("runs").slice(first, end - first).flatten())
                halves = Windows(words, window)
                row = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves.runs[starts].view(np.int64)),
                     pa.array(halves.runs[starts + halves.shift].view(np.int64)),
                     batch.column("doc_id").take(pa.array(row + first)),
                     pa.array(starts - words.first[row], pa.int32())],
                    names=["head", "tail", "doc_id", "start"])

    schema = T.StructType([
        T.StructField("head", T.LongType()), T.StructField("tail", T.LongType()),
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.IntegerType())])
    return docs.select("doc_id", "text", "runs").mapInArrow(compute, schema)


def _surviving(runs: DataFrame) -> DataFrame:
    """doc_id, content and those of its runs that different texts have; ``runs`` has doc_id, content and run."""
    repeated = stored(runs.groupBy("run").agg(F.min("content").alias("least"), F.max("content").alias("most"))
                      .where("least <> most").select(F.col("run").alias("again")), "repeated-runs")
    return stored(runs.join(repeated, F.col("run") == F.col("again"))
                  .groupBy("doc_id", "content").agg(F.collect_set("run").alias("runs")), "runs-by-document")


def _without(docs: DataFrame, window: int) -> DataFrame:
    """Drop the words covered by the windows at ``starts``; a start of -1 drops them all."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                total = len(words)
                if starts.is_valid:
                    at = np.unique(starts.values.to_numpy())
                    edge = np.zeros(total + 1, dtype=np.int64)
                    if at[0] < 0:
                        edge[0] = 1
                    else:
                        edge[at] += 1
                        edge[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
                counts.append(total)
                removed.append(total - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return docs.select("doc_id", "text", "starts").mapInArrow(compute, schema)


def remove_repeats(docs: DataFrame, window: int = 50, shortest: int = 12) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Words are split at ASCII white
    space and compared as they are; windows are ``window`` consecutive words.  Comparison starts
    with runs of at least ``shortest`` words, which changes the work but not the result.

    Returns doc_id, n_words, n_removed and kept (the remaining words joined by spaces), one row
    per input row.  A null text has no words.  A row without doc_id stays whole and counts for no
    other; so do rows that share a doc_id but not a text.  Equal rows count as one document.

    Exact copies of a text are settled by a digest and only their first document takes part in
    the comparison of runs and windows, so a large group of copies costs one text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lengths = run_lengths(window, shortest)
    runs = stored(_first_runs(docs.where("doc_id is not null"), window, lengths[0]), "first-runs")
    unclear = (runs.groupBy("doc_id").agg(F.min("content").alias("least"), F.max("content").alias("most"))
               .where("least <> most").select("doc_id"))
    runs = runs.join(unclear, "doc_id", "left_anti")
    firsts = stored(runs.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first_id")), "first-copies")
    marked = runs.join(firsts, F.col("digest") == F.col("of"))
    copies = marked.where((F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)).select("doc_id")

    alive = _surviving(marked.where("doc_id = first_id").select("doc_id", "content", F.explode("runs").alias("run")))
    length = lengths[0]
    for longer in lengths[1:]:
        if alive.isEmpty():
            break
        again = _longer_runs(join_texts(docs, alive, "doc_id", F.size("runs") * 8 + 48, "inner"), window, length, longer)
        again = stored(again, "longer-runs")
        alive, length = _surviving(again.select("doc_id", "content", F.explode("runs").alias("run"))), longer

    windows = _whole_windows(join_texts(docs, alive, "doc_id", F.size("runs") * 8 + 48, "inner"), window, length)
    owners = stored(windows.groupBy(F.col("head").alias("h"), F.col("tail").alias("t"))
                    .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                    .where("first_id < last_id").drop("last_id"), "repeated-windows")
    found = (windows.join(owners, (F.col("head") == F.col("h")) & (F.col("tail") == F.col("t")))
             .where(F.col("doc_id") > F.col("first_id")).groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    cuts = stored(found.union(copies.distinct().select("doc_id", F.array(F.lit(-1)))), "cuts")
    return _without(join_texts(docs, cuts, "doc_id", F.size("starts") * 4 + 40, "left"), window)
