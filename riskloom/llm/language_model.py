"""Score texts with a hierarchical Pitman-Yor language model over all training text.

A word is drawn in the restaurant of its context, the whole word before it.  All these restaurants share a
parent, the root.  Customers are words, tables are the draws passed on to the parent.

Words are dealt to buckets by hash.  A bucket holds everything about its words in all contexts, so Gibbs
sampling runs inside it.  There are as many restaurants as different words, each spread over many buckets:
between the rounds of sampling a shuffle adds up how many tables each has.  With a discount of 1/2 the number
of tables of a dish has a simple full conditional, so a sweep reseats all customers of a dish at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.llm.words import SPACED, Words, join_runs, mix, text_slices

_DISCOUNT = 0.5
_STRENGTH = 1.0
#: Words are known by 48 bits of their hash, contexts by 40; the first 16 tell the bucket.
_WORD_BITS, _CONTEXT_BITS, _BUCKET_BITS = ~np.uint64(0xFFFF), ~np.uint64(0xFFFFFF), np.uint64(0xFFFF << 48)
#: Hash of the end of a text, which counts as a word.  It is the context of the first word of the next text.
_END = np.uint64(0x9B97A5F3C1000000)
#: Tokens gathered before they are passed on, and bytes of text for each bucket.
_BATCH_TOKENS, _BUCKET_BYTES = 1 << 21, 1 << 24
#: What is known about a bucket, in rows: its cells, its seats, or numbers by context for one part of the contexts.
_PIECES = "bucket int, part int, words binary, contexts binary, numbers binary"
_CELLS, _SEATS = -2, -1


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, equal bytes of all numbers side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words, contexts, rows) of the tokens in slices of a text column; a context is the word before."""
    for first, end, data, offsets in text_slices(column):
        words = Words(data, offsets, SPACED, lower=True)
        rows, texts = words.rows(), np.arange(end - first)
        told = np.append(words.hash & _WORD_BITS, _END)
        filled = np.diff(words.first) > 0
        before = np.arange(len(rows)) - 1
        before[words.first[:-1][filled]] = -1
        final = np.where(filled, words.first[1:] - 1, -1)
        yield (first, np.concatenate([told[:-1], np.full(len(texts), _END)]), told[np.concatenate([before, final])] & _CONTEXT_BITS,
               np.concatenate([rows, texts]))


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One number for each word in its context: 16 bits of the word, so that its contexts lie close, and 48 of both."""
    return words & _BUCKET_BITS | mix(join_runs(contexts, words, 1)) >> np.uint64(16)


def _joined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The arrays of a list end to end; the list is emptied, so that they aren't held twice."""
    out = tuple(map(np.concatenate, zip(*found)))
    found.clear()
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of the first text, words, contexts, texts counted from there) for some millions of tokens at a time."""
    start, found, held = None, [], 0
    for batch in batches:
        numbers = batch.column("number").to_numpy()
        for first, words, contexts, rows in _tokens(batch.column("text")):
            start = numbers[first] if start is None else start
            found.append((words, contexts, (rows + (numbers[first] - start)).astype(np.uint32)))
            held += len(words)
            if held >= _BATCH_TOKENS:
                yield int(start), *_joined(found)
                start, held = None, 0
    if held:
        yield int(start), *_joined(found)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The stretch of each bucket in sorted keys."""
    own = (keys >> np.uint64(48)).astype(np.int64) * buckets >> 16
    edges = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(own)]])
    for start, end in zip(edges[:-1], edges[1:]):
        if end > start:
            yield int(own[start]), slice(start, end)


def draw_tables(customers: np.ndarray, weight: np.ndarray, growth: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The number of tables of each dish, drawn from its full conditional.

    ``weight`` is the chance weight of a dish's first new table and ``growth`` what each table adds to it.
    With discount 1/2 the chance of t + 1 tables against t is (weight + growth t) 4 (c - t) / (t (2c - t - 1)).
    Only a range around the likeliest number is listed, 8 standard deviations to each side.
    """
    tables = np.ones(len(customers), dtype=np.int64)
    open_ = np.flatnonzero(customers > 1)
    if not len(open_):
        return tables
    c, a, g = customers[open_].astype(float), weight[open_], growth[open_]
    sides = 2 * c - 1 + 4 * a
    peak = np.clip((sides - np.sqrt(np.maximum(sides * sides - 16 * a * c, 0))) / 2, 1, c)
    spread = 1 / np.sqrt(1 / peak + np.maximum(1 / np.maximum(c - peak, 0.5) - 1 / (2 * c - peak - 0.5), 0))
    low = np.maximum(1, np.floor(peak - 8 * spread - 8)).astype(np.int64)
    count = np.minimum(c, np.ceil(peak + 8 * spread + 8)).astype(np.int64) - low + 1
    start = np.cumsum(count) - count
    dish = np.repeat(np.arange(len(count)), count)
    t = (np.arange(len(dish)) - start[dish] + low[dish] - 1).astype(float)
    t[start] = 1.0
    steps = np.log((a[dish] + g[dish] * t) * 4 * np.maximum(c[dish] - t, 0.5) / (t * np.maximum(2 * c[dish] - t - 1, 0.5)))
    steps[start] = 0
    chance = np.cumsum(steps)
    chance = np.exp(chance - np.maximum.reduceat(chance, start)[dish])
    total = np.cumsum(chance)
    before = total[start] - chance[start]
    at = np.searchsorted(total, before + rng.random(len(count)) * (total[start + count - 1] - before), side="right")
    tables[open_] = low + np.clip(at - start, 0, count - 1)
    return tables


class Root(NamedTuple):
    """Customers and tables of the root, and the chance of a word nobody has seen."""

    customers: float
    tables: float
    base: float


class Bucket:
    """Counts and seating of the words of one bucket: cells (word, context), sorted, and words.

    ``contexts`` are those of the cells and the words themselves, as ``own`` tells.
    """

    def __init__(self, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.first_word = np.flatnonzero(np.append(True, np.diff(words) != 0))
        self.words = words[self.first_word]
        self.word_of = np.repeat(np.arange(len(self.words)), np.diff(np.append(self.first_word, len(words))))
        self.contexts, at = np.unique(np.append(contexts, self.words & _CONTEXT_BITS), return_inverse=True)
        self.context_of, self.own = np.split(at, [len(contexts)])
        self.uses = np.add.reduceat(self.counts, self.first_word)
        self.seats = [np.ones(len(x), dtype=np.int64) for x in (words, self.words)]

    def by_context(self, numbers: np.ndarray) -> np.ndarray:
        """Sums over the cells of each context."""
        return np.bincount(self.context_of, numbers, len(self.contexts)).astype(np.int64)

    def root_chances(self, root: Root) -> np.ndarray:
        """Chance of each word in the root."""
        passed = (_STRENGTH + _DISCOUNT * root.tables) * root.base
        return (np.add.reduceat(self.seats[0], self.first_word) - _DISCOUNT * self.seats[1] + passed) / (root.customers + _STRENGTH)

    def log_chances(self, root: Root, tables: np.ndarray, customers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 chances in parts, with the tables and customers of all contexts.

        The chance of a word in a context is the context's chance to pass a draw on, times the word's weight: its
        own customers there against those passed on, and its chance in the root.  Returns the weight by cell, the
        weight by word where the context doesn't have it, and the chance to pass on by word as a context.
        """
        passed, chance = _STRENGTH + _DISCOUNT * tables, self.root_chances(root)
        own = (self.counts - _DISCOUNT * self.seats[0]) / passed[self.context_of]
        return np.log10(own + chance[self.word_of]), np.log10(chance), np.log10(passed / (customers + _STRENGTH))[self.own]

    def sweep(self, root: Root, tables: np.ndarray, rng: np.random.Generator) -> None:
        """Reseat all dishes, given all other tables: cells first, then words."""
        chance = self.root_chances(root)[self.word_of]
        others = np.maximum(tables[self.context_of] - self.seats[0], 0)
        self.seats[0] = draw_tables(self.counts, (_STRENGTH + _DISCOUNT * others) * chance, _DISCOUNT * chance, rng)
        customers = np.add.reduceat(self.seats[0], self.first_word)
        weight = (_STRENGTH + _DISCOUNT * np.maximum(root.tables - self.seats[1], 0)) * root.base
        self.seats[1] = draw_tables(customers, weight, np.full(len(customers), _DISCOUNT * root.base), rng)


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, contexts, counts) of several lists as one, sorted, with equal pairs added up; ``parts`` is emptied."""
    words, contexts, counts = _joined(parts)
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    first = np.flatnonzero(np.append(True, (np.diff(words) != 0) | (np.diff(contexts) != 0)))
    return words[first], contexts[first], np.add.reduceat(counts[order], first)


def count_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """Stored cells of all buckets: how often the texts have each word after each other word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, contexts, _ in _gathered(batches):
            words, contexts, counts = _merged([(words, contexts, np.ones(len(words), dtype=np.int64))])
            for bucket, own in _by_bucket(words, buckets):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "words": [pack(words[own])],
                                                  "contexts": [pack(contexts[own])], "numbers": [pack(counts[own])]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bucket = [], 0, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            bucket = row["bucket"]
            held.append((unpack(row["words"], np.uint64), unpack(row["contexts"], np.uint64), unpack(row["numbers"], np.int64)))
            if sum(len(h[0]) for h in held) > 2 * size + _BATCH_TOKENS:
                held = [_merged(held)]
                size = len(held[0][0])
        words, contexts, counts = _merged(held)
        state = Bucket(words, contexts, counts)
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "part": pa.array([_CELLS], pa.int32()), "words": [pack(words)],
            "contexts": [pack(contexts)], "numbers": [pack(state.counts)], "n_words": [len(state.words)],
            "n_cells": [len(words)], "n_tokens": [int(counts.sum())]})

    parts = docs.select("number", "text").mapInArrow(count, "bucket int, words binary, contexts binary, numbers binary")
    return stored(parts.groupBy("bucket").applyInArrow(merge, f"{_PIECES}, n_words long, n_cells long, n_tokens long"), "cells")


def _bucket(pieces: list[dict]) -> tuple[Bucket, np.ndarray]:
    """A bucket from its pieces, with the tables and customers of its contexts in all buckets."""
    pieces = sorted(pieces, key=lambda piece: piece["part"])
    state = Bucket(*[unpack(pieces[0][c], t) for c, t in (("words", np.uint64), ("contexts", np.uint64), ("numbers", np.int64))])
    if pieces[1]["part"] == _SEATS:
        state.seats = np.split(unpack(pieces[1]["numbers"], float), [len(state.counts)])
    return state, np.concatenate([unpack(p["numbers"], float).reshape(2, -1) for p in pieces if p["part"] >= 0], axis=1)


def _told(bucket: int, state: Bucket, tables: np.ndarray, parts: int) -> Iterator[dict]:
    """Tables and customers by context in one bucket, a piece for each part of the contexts."""
    numbers = np.stack([tables, state.by_context(state.counts)]).astype(float)
    for part, own in _by_bucket(state.contexts, parts):
        yield {"bucket": bucket, "part": part, "contexts": pack(state.contexts[own]), "numbers": pack(numbers[:, own].ravel())}


_PIECE = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("words", pa.binary()), ("contexts", pa.binary()), ("numbers", pa.binary())])


def _shared(told: DataFrame) -> DataFrame:
    """Every bucket's numbers by context, summed over all buckets, in the order it told them."""
    def add(parts: pa.Table) -> pa.Table:
        contexts = [unpack(c.as_py(), np.uint64) for c in parts["contexts"]]
        known, at = np.unique(np.concatenate(contexts), return_inverse=True)
        numbers = np.concatenate([unpack(n.as_py(), float).reshape(2, -1) for n in parts["numbers"]], axis=1)
        sums = np.stack([np.bincount(at, n, len(known)) for n in numbers])
        ends = np.cumsum([len(c) for c in contexts])[:-1]
        return pa.Table.from_pylist([{"bucket": b.as_py(), "part": p.as_py(), "numbers": pack(sums[:, own].ravel())}
                                     for b, p, own in zip(parts["bucket"], parts["part"], np.split(at, ends))], _PIECE)

    return told.groupBy("part").applyInArrow(add, _PIECES)


def seat_customers(cells: DataFrame, root: Root, parts: int, samples: int, sweeps: int, exchanges: int, seed: int) -> tuple[DataFrame, Root]:
    """All pieces of the buckets with their average seating over ``samples``, and the root under it.

    In each of ``exchanges`` rounds all buckets run ``sweeps`` Gibbs sweeps with the table counts of the others
    from the round before; the last round goes on for one more sweep per sample.
    """
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            state = Bucket(*[unpack(row[c], t) for c, t in (("words", np.uint64), ("contexts", np.uint64), ("numbers", np.int64))])
            yield pa.RecordBatch.from_pylist(list(_told(row["bucket"], state, state.by_context(state.seats[0]), parts)), _PIECE)

    def sampler(turn: int, root: Root, kept: int):
        def sample(pieces: pa.Table) -> pa.Table:
            state, (tables, _) = _bucket(pieces.to_pylist())
            bucket = pieces["bucket"][0].as_py()
            rng = np.random.default_rng([seed, turn, bucket])
            seats = [np.zeros(len(s)) for s in state.seats]
            for i in range(sweeps + kept - 1):
                state.sweep(root, tables, rng)
                if i >= sweeps - 1:
                    seats = [total + s / kept for total, s in zip(seats, state.seats)]
            told = pa.Table.from_pylist(
                [{"bucket": bucket, "part": _SEATS, "numbers": pack(np.concatenate(seats)) if turn == exchanges - 1 else None},
                 *_told(bucket, state, np.bincount(state.context_of, seats[0], len(state.contexts)), parts)], _PIECE)
            return told.append_column("customers", pa.array([seats[0].sum()] + [0.0] * (len(told) - 1))).append_column(
                "tables", pa.array([seats[1].sum()] + [0.0] * (len(told) - 1)))
        return sample

    columns = _PIECE.names
    cells = cells.select(columns)
    shared = _shared(cells.mapInArrow(begin, _PIECES))
    for turn in range(exchanges):
        seated = stored(cells.union(shared).groupBy("bucket").applyInArrow(
            sampler(turn, root, samples if turn == exchanges - 1 else 1), f"{_PIECES}, customers double, tables double"), "seated")
        customers, tables = seated.agg(F.sum("customers"), F.sum("tables")).first()
        root = Root(customers or 0, tables or 0, root.base)
        shared = _shared(seated.where("part >= 0").select(columns))
    return cells.union(seated.where(F.col("part") == _SEATS).select(columns)).union(shared), root


def score_texts(docs: DataFrame, learned: DataFrame, samples: int = 3, sweeps: int = 2, exchanges: int = 3, seed: int = 42) -> DataFrame:
    """Every document's log10 probability under a model of the ``learned`` documents.

    Returns doc_id, n_tokens, n_known (tokens that the learned texts have), train_tokens, base_score (log10 with
    smoothed counts of single words) and score.  Tokens are the words between white space in lower case, and
    one end.  ``docs`` must be a stored table, as its rows are numbered in two scans.

    A null text is an empty one, which still has its end.  Rows that share a doc_id are scored one by one.
    Without learned texts every token is unknown and both scores are 0.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text")
    size = learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(size // _BUCKET_BYTES + 1, 1 << 16)
    cells = count_pairs(learned.select(F.monotonically_increasing_id().alias("number"), "text"), buckets)
    vocabulary, pairs, tokens = (v or 0 for v in cells.agg(F.sum("n_words"), F.sum("n_cells"), F.sum("n_tokens")).first())
    # With few parts of the contexts, the pieces exchanged grow slower than the square of the buckets.
    pieces, root = seat_customers(cells, Root(pairs, vocabulary, 1 / (vocabulary + 1)), 4 * isqrt(buckets - 1) + 1,
                                  samples, sweeps, exchanges, seed)
    # A bucket with a very frequent word gets several tasks, each with its own copy of the bucket.
    loads = {r["bucket"]: r["n_tokens"] for r in cells.select("bucket", "n_tokens").collect()}
    copies = [int(loads.get(b, 0) // (4 * _BATCH_TOKENS)) + 1 for b in range(buckets)]
    shared = spark.sparkContext.broadcast(copies)  # one number a bucket

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (start, words, contexts, places) in enumerate(_gathered(batches)):
            order = np.lexsort((contexts, words))
            words, contexts, places = words[order], contexts[order], places[order]
            for bucket, own in _by_bucket(words, buckets):
                first = np.flatnonzero(np.append(True, (np.diff(words[own]) != 0) | (np.diff(contexts[own]) != 0)))
                counts = np.diff(np.append(first, own.stop - own.start))
                yield pa.RecordBatch.from_pylist(
                    [{"bucket": bucket, "copy": (start + turn) % shared.value[bucket], "start": start, "words": pack(words[own][first]),
                      "contexts": pack(contexts[own][first]), "counts": pack(counts.astype(np.uint32)), "places": pack(places[own])}],
                    pa.schema([("bucket", pa.int32()), ("copy", pa.int32()), ("start", pa.int64()), ("words", pa.binary()),
                               ("contexts", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())]))

    def found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return at, known[at] == wanted

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        # A bucket without learned words holds one that no text has.
        nobody = [{"part": _CELLS, "words": pack(np.zeros(1, np.uint64)), "contexts": pack(np.zeros(1, np.uint64)), "numbers": pack(np.zeros(1, np.int64))},
                  {"part": _SEATS, "numbers": pack(np.zeros(2))}, {"part": 0, "numbers": pack(np.zeros(2))}]
        state, (tables, customers) = _bucket(known.select(_PIECE.names).to_pylist() or nobody)
        cells = pair_keys(state.words[state.word_of], state.contexts[state.context_of])
        order = np.argsort(cells)
        cells, (in_cell, in_root, passed) = cells[order], state.log_chances(root, tables, customers)
        in_cell, unseen = in_cell[order], np.log10((_STRENGTH + _DISCOUNT * root.tables) * root.base / (root.customers + _STRENGTH))
        out = []
        for start, words, contexts, counts, places in zip(*[asked[c] for c in ("start", "words", "contexts", "counts", "places")]):
            words, contexts = unpack(words.as_py(), np.uint64), unpack(contexts.as_py(), np.uint64)
            counts, places = unpack(counts.as_py(), np.uint32), unpack(places.as_py(), np.uint32)
            word, seen = found(state.words, words)
            cell, paired = found(cells, pair_keys(words, contexts))
            chances = np.where(paired, in_cell[cell], np.where(seen, in_root[word], unseen)) + passed[word] * seen
            values = (np.ones(len(words)), seen, np.log10((state.uses[word] * seen + 1) / (tokens + vocabulary + 1)), chances)
            texts, text = np.unique(places, return_inverse=True)
            sums = [np.bincount(text, np.repeat(v, counts), len(texts)) for v in values]
            out.append({"start": start.as_py(), "texts": pack(texts), "sums": pack(np.concatenate(sums))})
        return pa.Table.from_pylist(out, pa.schema([("start", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary())]))

    def add(parts: pa.Table) -> pa.Table:
        texts = [unpack(t.as_py(), np.uint32) for t in parts["texts"]]
        sums = np.concatenate([unpack(s.as_py(), float).reshape(4, -1) for s in parts["sums"]], axis=1)
        texts, text = np.unique(np.concatenate(texts), return_inverse=True)
        n, known, base, score = [np.bincount(text, s, len(texts)) for s in sums]
        return pa.table({"number": parts["start"][0].as_py() + texts.astype(np.int64), "n_tokens": np.rint(n).astype(np.int64),
                         "n_known": np.rint(known).astype(np.int64), "base_score": base, "score": score})

    asked = numbered.select("number", "text").mapInArrow(ask, "bucket int, copy int, start long, words binary, contexts binary, counts binary, places binary")
    spread = F.explode(F.sequence(F.lit(0), F.element_at(F.array(*[F.lit(c - 1) for c in copies]), F.col("bucket") + 1)))
    answers = asked.groupBy("bucket", "copy").cogroup(pieces.withColumn("copy", spread).groupBy("bucket", "copy")).applyInArrow(
        answer, "start long, texts binary, sums binary")
    scores = answers.groupBy("start").applyInArrow(add, "number long, n_tokens long, n_known long, base_score double, score double")
    return numbered.select("number", "doc_id").join(scores, "number").select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
