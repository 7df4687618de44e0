"""The language model against plain counts, exact conditionals and the sum rule of probability."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import language_model as lm
from riskloom.llm import queries


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_tables_follow_their_full_conditional():
    c, weight, growth, draws = 6, 0.8, 0.05, 40_000
    numbers = np.zeros((c + 1, c + 1))  # generalised Stirling numbers for a discount of 1/2
    numbers[0, 0] = 1
    for n in range(1, c + 1):
        for t in range(1, n + 1):
            numbers[n, t] = numbers[n - 1, t - 1] + (n - 1 - t / 2) * numbers[n - 1, t]
    want = np.array([numbers[c, t] * np.prod([weight + growth * j for j in range(t)]) for t in range(1, c + 1)])
    got = lm.draw_tables(np.full(draws, c), np.full(draws, weight), np.full(draws, growth), np.random.default_rng(3))
    assert np.abs(np.bincount(got, minlength=c + 1)[1:] / draws - want / want.sum()).max() < 0.01
    big = lm.draw_tables(np.array([1, 10**9, 10**6]), np.array([1.0, 1e-4, 1e9]), np.zeros(3), np.random.default_rng(4))
    assert big[0] == 1 and big[1] < 10 and big[2] > 0.99e6


def test_chances_of_all_words_in_a_context_add_up_to_one():
    rng = np.random.default_rng(5)
    names = np.arange(1, 62, dtype=np.uint64) << np.uint64(24)  # the last one is never drawn
    words, contexts = names[rng.zipf(1.5, 4000) % 60], names[rng.integers(0, 3, 4000)]
    state = lm.Bucket(*lm._merged([(words, contexts, np.ones(4000, dtype=np.int64))]))
    for _ in range(3):
        for sweep in (True, False):
            root = lm.Root(state.seats[0].sum(), state.seats[1].sum(), 1 / (len(state.words) + 1))
            tables = state.by_context(state.seats[0])
            if sweep:
                state.sweep(root, tables, rng)
        in_cell, in_root, passed = state.log_chances(root, tables, state.by_context(state.counts))
        nobody = (1 + root.tables / 2) * root.base / (root.customers + 1)
        for context in (*names[:3], names[40]):  # no word comes after the last one
            weights = 10 ** in_root
            here = state.contexts[state.context_of] == context
            weights[state.word_of[here]] = 10 ** in_cell[here]
            assert (weights.sum() + nobody) * 10 ** passed[state.words == context] == pytest.approx(1)


def test_a_context_is_the_whole_word_before(spark):
    # Made-up texts: both first words end alike, so only the whole word tells what follows.
    learned = spark.createDataFrame([(i, "stone wall" if i % 2 else "throne room") for i in range(200)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "stone wall"), (2, "stone room"), (3, "throne room"), (4, "throne wall")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm.score_texts(docs, learned).collect()}
    assert min(scores[1], scores[3]) > max(scores[2], scores[4]) + 1


def test_scores_of_a_folder(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, text in docs.items() if i not in held for w in words(text))
    total, size = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in queries.text_probabilities(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        tokens, r = words(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in tokens))
        assert r.score < 0
    assert sum(got[i].score for i in held) > 0.98 * sum(got[i].base_score for i in held)


def test_many_buckets_give_the_counts_of_one(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.4, 30) % 200) for _ in range(300)]  # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for size in (lm._BUCKET_BYTES, 3000):
        monkeypatch.setattr(lm, "_BUCKET_BYTES", size)
        found.append(sorted(lm.score_texts(docs, docs.where("doc_id % 5 > 0")).collect()))
    one, many = found
    assert [r[:4] for r in one] == [r[:4] for r in many]
    assert [r.base_score for r in one] == pytest.approx([r.base_score for r in many])
    assert sum(r.score for r in one) == pytest.approx(sum(r.score for r in many), rel=0.01)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, " \t"), (3, "x" * 100_000), (4, "A é")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in lm.score_texts(docs, docs.where("doc_id = 1")).collect())
    assert rows == [(0, 1, 1), (1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 2, 1), (4, 3, 2)]
    unseen = lm.score_texts(docs, docs.limit(0)).collect()
    assert len(unseen) == 6 and {(r.train_tokens, r.n_known, r.base_score, abs(r.score)) for r in unseen} == {(0, 0, 0.0, 0.0)}
    assert lm.score_texts(docs.limit(0), docs).collect() == []
