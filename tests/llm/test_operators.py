"""Corpus operators against brute force on small tables with odd rows.  All texts are made up."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import (decontamination, language, lines, packing, personal_data, quality, simhash, substrings,
                          tokens, toxicity, vectors)
from riskloom.llm.components import connected_components
from riskloom.llm.samples import spread_passages

ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a row without id"), (4, "one")]


def _texts(seed, count, words=40, vocabulary=60):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(words))) for _ in range(count)]


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_every_shared_window_is_found(table):
    texts = _texts(1, 60, vocabulary=6)
    items = [(i, t) for i, t in enumerate(_texts(2, 12, words=16, vocabulary=6))] + [(50, "w1 w2"), (51, None), (None, "w3 w4 w5")]
    docs = [(i + 10, t) for i, t in enumerate(texts)] + ODD
    found = _by_id(decontamination.find_passages(table(docs), table(items, "item_id long, text string"), window=6))
    for doc_id, text in docs:
        words, hit, names = (text or "").lower().split(), set(), set()
        for item, passage in items:
            own = (passage or "").split()
            size = min(6, len(own))
            spans = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in spans]
            hit.update(j for i in at for j in range(i, i + size))
            names.update([str(item)] if at and item is not None else [])
        assert (found[doc_id]["hit_words"], found[doc_id]["item_ids"]) == (sorted(hit), sorted(names))


def test_items_with_equal_texts_are_spread_over_blocks(table, monkeypatch):
    sizes, passages = [], decontamination._passages
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(decontamination, "_passages", lambda items, window: sizes.append(len(items)) or passages(items, window))
    items = table([(i, "w1 w2 w3 w4 w5") for i in range(200)], "item_id long, text string")
    found = _by_id(decontamination.find_passages(table([(1, "w0 w1 w2 w3 w4 w5"), (2, "w1 w2")]), items))
    assert sum(sizes) == 200 and max(sizes) < 120
    assert found[1]["item_ids"] == sorted(str(i) for i in range(200)) and found[1]["hit_words"] == [1, 2, 3, 4, 5]
    assert found[2]["item_ids"] == []


def test_fingerprint_groups_match_all_pairs(table):
    base = _texts(3, 30, words=200)
    docs = [(i, t) for i, t in enumerate(base + base[:9] + [t + " w0" for t in base])] + [(900, None), (901, "")]
    found = _by_id(simhash.near_duplicates(table(docs)))
    prints = {i: simhash.text_fingerprint(t, 3) for i, t in docs}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert found[900]["fingerprint"] == 0


def test_runs_double_up_to_half_a_window():
    assert substrings.run_lengths(50, 12) == [13, 25] and substrings.run_lengths(50, 3) == [4, 7, 13, 25]
    assert substrings.run_lengths(9, 2) == [2, 3, 5] and substrings.run_lengths(8, 12) == [4]


@pytest.mark.parametrize("window,shortest", [(8, 12), (8, 2), (9, 2), (13, 3)])
def test_repeated_windows_are_removed_from_later_documents(table, window, shortest):
    base = _texts(4, 12, words=80, vocabulary=9)
    docs = [(i, t) for i, t in enumerate(base + base[3:6] + [a + " " + b for a, b in zip(base, base[4:])])] + [(90, None), (None, base[0])]
    found = _by_id(substrings.remove_repeats(table(docs), window, shortest))
    first = {}
    for doc_id, text in docs[:-1]:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc_id)
    for doc_id, text in docs[:-1]:
        words = (text or "").split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id for j in range(i, i + window)}
        assert found[doc_id]["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[doc_id]["n_removed"] == len(gone)
    assert found[None]["n_removed"] == 0


def test_edit_distance_in_bits_matches_the_built_in_one(spark):
    rng = random.Random(5)
    pairs = [("".join(rng.choice("abñ") for _ in range(rng.randrange(9))), "".join(rng.choice("abñ") for _ in range(rng.randrange(9))))
             for _ in range(1500)]
    pairs = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        assert pairs.where(lines.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).isEmpty()


def test_lines_within_two_edits_of_an_earlier_one_go(table):
    line = "the quick brown fox jumps over the lazy dog again"
    docs = [(1, f"{line}\nshort"), (2, f"{line[:9]}X{line[10:]}!\nown line of the second text\n\nshort"), (3, "kept\n\nas it is"),
            (4, line + " and again"), (5, None), (None, line)]
    found = _by_id(lines.remove_repeated_lines(table(docs)))
    assert [found[i]["text"] for i in (1, 2, 3, 4, 5, None)] == [
        docs[0][1], "own line of the second text", docs[2][1], docs[3][1], None, line]
    assert found[2]["n_removed"] == 2 and found[2]["n_words"] == "x"


def test_near_lines_match_all_pairs(table, spark):
    rng = random.Random(11)
    made = []
    for size in [*range(12, 34)] * 4:
        made.append("".join(rng.choice("abcdefgh ijk") for _ in range(size)).strip() + "x")
    made += [f"order {rng.randrange(10**5):05d} was sent on day {rng.randrange(30):02d}" for _ in range(120)]
    for line in made[:80] * 2:
        line = list(line)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choice(["", "Q", "7"])
        made.append("".join(line).strip())
    rng.shuffle(made)
    docs = [(i, "\n".join(made[i * 8:i * 8 + 8])) for i in range(-(-len(made) // 8))]
    first = {}
    for at, line in enumerate(made):
        first.setdefault(line, at)
    pairs = [(a, b, min(2, min(len(a), len(b)) // 15)) for b in first for a in first if first[a] < first[b]]
    near = spark.createDataFrame(pairs, "a string, b string, edits int").where("levenshtein(a, b) <= edits")
    gone = {r["b"] for r in near.select("b").distinct().collect()}
    found = _by_id(lines.remove_repeated_lines(table(docs)))
    kept = [line for i, _ in docs for line in found[i]["text"].split("\n") if line]
    assert kept == [line for at, line in enumerate(made) if first[line] == at and line not in gone]
    assert any(len(line) < 30 for line in gone) and any(line.startswith("order") for line in gone)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((60, 16))
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(np.concatenate([base, base + rng.normal(0, 0.1, base.shape), base[:9]]))]
    rows = [(i, v, i % 60 % 3) for i, v, _ in rows]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] + rows[0][1][1:], 0)]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([k for _, _, k in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [found[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    assert [found[i]["component_id"] for i in range(len(rows))] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in odd)


def test_buckets_grow_in_number_and_not_in_size():
    assert vectors.table_shape(10_000, 0.93, 4e-4) == (24, 10)
    for count in (10**6, 10**9):
        tables, bits = vectors.table_shape(count, 0.93, 4e-4)
        assert count / 2**bits <= 512 and (1 - (1 - np.arccos(0.93) / np.pi) ** bits) ** tables <= 4e-4
    assert vectors.table_shape(0, 1.0, 4e-4) == (1, 10)


def test_passages_for_training_come_from_the_whole_text(spark):
    text = "".join(f"{i:05d}" for i in range(20_000))
    row = spark.createDataFrame([(text, "short")], "a string, b string").select(
        spread_passages(F.col("a"), 1600).alias("a"), spread_passages(F.col("b"), 1600).alias("b")).first()
    passages = row["a"].split("\n")
    assert row["b"] == "short" and len(passages) == 16 and all(len(p) == 100 and p in text for p in passages)
    assert text.startswith(passages[0]) and text.endswith(passages[-1])


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  two  spaces\n\n\nand lines    x", "déjà vu 1234!", "naïve\tend \n", None, "", "日本語 テキスト です", *_texts(7, 40, 90)]
    pieces = tokens.token_pieces(table(list(enumerate(texts))), path, end_id=2, capacity=32)
    packed = packing.pack(pieces, capacity=32).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r["length"] == 32 for r in own[1:])
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 32 and len(ends) <= -(-sum(ends.values()) // 32) + 2


def test_the_fullest_combination_is_found():
    assert packing.fullest_combination({7: 1, 5: 2, 4: 1, 1: 1}, 16) == {7: 1, 5: 1, 4: 1}
    assert packing.fullest_combination({10: 3}, 16) == {10: 1}


def test_added_spans_are_learned_from_every_proposal(table, monkeypatch):
    learned = []

    class Recording(personal_data.GBTClassifier):
        def fit(self, rows, params=None):
            learned.append(rows.agg(F.sum("weight")).first()[0])
            return super().fit(rows, params)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recording)
    # Made-up addresses: half of them are no IP addresses, as their parts are too large.
    text = ", ".join(f"10.0.{i}.7, 10.0.{i}.777" for i in range(200))
    found = personal_data.find_personal_data(table([(i, text) for i in range(100)]))
    assert {len(r.base) for r in found.collect()} == {200}
    # A text has 400 proposed addresses, and 980 numbers of two digits or more that might be cards.
    assert learned == [pytest.approx(138_000)]


def test_personal_data_has_strict_spans_and_positions(table):
    text = "é jo.8@mail.example.com, +1 (551) 555-0826; 4111 1111 1111 1111 but not 4111111111111112 or 300.1.1.1 at 10.0.0.7."
    docs = [(5, text), (6, "1 " * 30_000 + "a." * 30_000), *ODD]
    found = _by_id(personal_data.find_personal_data(table(docs)))
    values = [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in found[5]["base"]]
    assert values == [("email", "jo.8@mail.example.com"), ("phone", "+1 (551) 555-0826"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7")]
    assert all(found[i]["spans"] == [] for i in (1, 2, 3, 4, 6, None))


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    """Strict forms by plain patterns: leftmost matches that pass the check of their kind."""
    def digits(value):
        return re.sub("[^0-9]", "", value)

    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and _luhn(digits(v))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, passes) in enumerate(forms)
                  for m in re.finditer(form, text) if passes(m[0]))


def test_strict_spans_match_plain_patterns_on_random_strings(table):
    rng = random.Random(12)
    # Made-up fragments of addresses and numbers, joined at random.
    bits = ["a", "é", "b9", "@", ".", "-", " ", "+", "(", ")", "%", ",", "7", "41", "10.0.0.7", "4111 1111 1111 1111", "x@y.zz", "+1 551 555 0826", "255"]
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(40)))) for i in range(3000)]
    docs.append((9999, " x ".join(f"{i}.{i % 300}.1.2" for i in range(30_000))))
    found = _by_id(personal_data.find_personal_data(table(docs)))
    for i, text in docs:
        assert [tuple(span) for span in found[i]["base"]] == _plain_spans(text), text[:200]


@pytest.fixture
def labelled(spark):
    rng = random.Random(8)
    good, bad = ("the river runs past old stone houses".split(), "zug fahrt durch das tal nach norden".split())
    rows = []
    for i in range(400):
        words = [rng.choice(bad if i % 2 else good) for _ in range(30)]
        if i % 4 < 2:
            words[rng.randrange(30)] = "vile"
        text = " ".join(words) if i % 8 < 5 else "$$ ".join(words).upper()
        rows.append((i, text, "de" if i % 2 else "en", int(i % 4 < 2), int(i % 8 < 5)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")


def _right(scores, docs, column, cut=0.5):
    rows = scores.join(docs.select("doc_id", column), "doc_id").where("doc_id % 5 = 0").collect()
    return sum((r["score"] >= cut) == bool(r[column]) for r in rows) / len(rows)


def test_classifiers_on_held_out_texts(labelled, table):
    odd, learn = table(ODD), labelled.where("doc_id % 5 <> 0")
    found = language.identify_language(labelled, learn).join(labelled.select("doc_id", "lang"), "doc_id").where("doc_id % 5 = 0")
    assert found.where("lang <> lang_pred").isEmpty()
    assert {r["lang_pred"] for r in language.identify_language(odd, learn).where("doc_id < 4").collect()} == {"und"}
    labels = learn.select("doc_id", F.col("toxic").alias("label"))
    assert _right(toxicity.score_toxicity(labelled, labelled, labels), labelled, "toxic") == 1
    labels = learn.where("doc_id % 3 = 0").select("doc_id", F.col("good").alias("label"))
    assert _right(quality.score_quality(labelled, learn, labels), labelled, "good") > 0.95
    assert quality.score_quality(odd, learn, labels).count() == toxicity.score_toxicity(odd, labelled, labels).count() == 5


def test_quality_is_learned_where_every_text_has_a_label(labelled):
    learn = labelled.where("doc_id % 5 <> 0")
    labels = learn.select("doc_id", F.col("good").alias("label"))
    assert _right(quality.score_quality(labelled, learn, labels), labelled, "good") > 0.95


def test_toxic_texts_of_a_less_frequent_language_are_found(spark):
    rng = random.Random(9)
    # Made up: ordinary words of both languages, and two words of each that stand for insults.
    kinds = {"en": (1200, [f"river{i}" for i in range(60)], ["vile", "scum"]),
             "es": (30, [f"llanura{i}" for i in range(60)], ["canalla", "gentuza"])}
    rows = []
    for lang, (count, words, marks) in kinds.items():
        for i in range(count):
            text = [rng.choice(words) for _ in range(30)]
            if i % 3 == 0:
                text[rng.randrange(15)], text[rng.randrange(15, 30)] = marks
            rows.append((len(rows), " ".join(text), lang, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", F.col("toxic").alias("label"))
    found = _by_id(toxicity.score_toxicity(docs, docs, labels))
    assert [i for i, _, _, toxic in rows if (found[i]["score"] >= 0.5) != bool(toxic)] == []


def test_empty_tables(table):
    docs = table([])
    assert simhash.near_duplicates(docs).isEmpty() and substrings.remove_repeats(docs).isEmpty()
    assert lines.remove_repeated_lines(docs).isEmpty() and personal_data.find_personal_data(docs).isEmpty()
    assert packing.pack(docs.selectExpr("doc_id", "0 as piece", "1L as length"), 8).isEmpty()
    assert decontamination.find_passages(docs, table([], "item_id long, text string")).isEmpty()
