"""Toxic texts by how much better a dictionary of toxic text compresses them.

Two zstandard dictionaries are built from labelled texts: one of what is typical of toxic texts,
one of what is typical of the others.  What is typical is found in each language by itself, so
that a less frequent one has its words in them too.  A window that the toxic dictionary shortens much more than
the other one is a hit.  How much more, and what a number of hits says about a text, is calibrated
on the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.samples import labelled_sample
from riskloom.llm.words import ALPHANUMERIC, Words, text_slices

#: Windows are single words.  This goes before each, in windows and dictionaries alike, because
#: zstandard doesn't try to compress very short input.
_LEAD = b"\0\1\2\3\4\5\6\7\0\7\6\5\4\3\2\1"
#: All words start alike, so the search has to go through the whole dictionary to find the one that goes on alike.
_SETTINGS = {"min_match": 4, "strategy": zstandard.STRATEGY_LAZY2, "window_log": 20, "chain_log": 17, "hash_log": 14,
             "search_log": 12, "target_length": 64, "write_content_size": False, "write_checksum": False,
             "write_dict_id": False}
#: A word enters a dictionary if at least this share of the texts of its kind and language has it ...
_LEAST_SHARE = 0.03
#: ... and if it is this many times as frequent as in the texts of the other kind, both in its language and in all.
_LEAST_RATIO = 8
#: Distinct words whose result a worker remembers before it starts anew.
_REMEMBERED = 2_000_000
_MOST_HITS = 3
#: Parts of the labelled texts; the words of each are compared with dictionaries made from the others.
_PARTS = 5
#: Texts of each kind to learn from in any language, however many languages share the sample.
_LEAST_SAMPLE = 100


def _words(text: str) -> list[bytes]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = Words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
    low = data.tobytes().lower()
    return [low[a:b] for a, b in zip(words.start, words.end)]


def typical_words(texts: list[list[bytes]], others: list[list[bytes]], everywhere: Counter, total: int) -> dict[bytes, int]:
    """Words that are typical of ``texts``, as against ``others``, and how many texts have them.

    ``everywhere`` counts the texts of the other kind in all languages that have a word, of
    ``total``.  A word counts once per text and once per word before it, whichever is less, so a
    passage copied into many texts doesn't make its words typical.
    """
    seen, pairs, elsewhere = Counter(), set(), Counter()
    for words in texts:
        seen.update(set(words))
        pairs.update(zip([b"", *words], words))
    for words in others:
        elsewhere.update(set(words))
    contexts = Counter(word for _, word in pairs)
    counts = {word: min(n, contexts[word]) for word, n in seen.items()}
    return {word: n for word, n in counts.items() if n >= max(3, _LEAST_SHARE * len(texts))
            and (n + 0.5) / (len(texts) + 1) >= _LEAST_RATIO * max((elsewhere[word] + 0.5) / (len(others) + 1),
                                                                   (everywhere[word] + 0.5) / (total + 1))}


@dataclass
class ToxicityModel:
    """Contents of both dictionaries, the saving that makes a hit, and the score by number of hits."""

    toxic: bytes
    ordinary: bytes
    threshold: float
    scores: list[float]

    def open(self) -> None:
        """Make the compressors; they can't be sent to executors."""
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        self._pair = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.toxic, self.ordinary)]

    def saving(self, word: bytes) -> float:
        """Bytes by which the toxic dictionary does better, as a share of the word with its spaces."""
        window = _LEAD + b" " + word + b" "
        toxic, ordinary = (len(compressor.compress(window)) for compressor in self._pair)
        return (ordinary - toxic) / (len(word) + 2)


def _dictionary(split: list[list[bytes]], marks: list[int], langs: list[str], kind: int) -> bytes:
    """The words typical of texts of one kind in any language, the most frequent last."""
    groups: dict[tuple[bool, str], list[list[bytes]]] = {}
    for words, mark, lang in zip(split, marks, langs):
        groups.setdefault((mark == kind, lang), []).append(words)
    everywhere = Counter(word for words, mark in zip(split, marks) if mark != kind for word in set(words))
    total = sum(mark != kind for mark in marks)
    typical: Counter = Counter()
    for (own, lang), texts in groups.items():
        if own:
            typical.update(typical_words(texts, groups.get((False, lang), []), everywhere, total))
    words = sorted(typical, key=lambda word: (typical[word], word))
    return _LEAD + b"".join(_LEAD + b" " + word + b" " for word in words) + _LEAD


def _model(split: list[list[bytes]], marks: list[int], langs: list[str]) -> ToxicityModel:
    return ToxicityModel(*[_dictionary(split, marks, langs, kind) for kind in (1, 0)], 1.0, [])


def _savings(split: list[list[bytes]], marks: list[int], langs: list[str]) -> list[np.ndarray]:
    """What each word of each text saves with dictionaries to which the text adds nothing."""
    out = [np.empty(0)] * len(split)
    for part in range(_PARTS):
        model = _model(*[[value for i, value in enumerate(values) if i % _PARTS != part] for values in (split, marks, langs)])
        model.open()
        known = {word: model.saving(word) for word in {word for words in split[part::_PARTS] for word in words}}
        for i in range(part, len(split), _PARTS):
            out[i] = np.array([known[word] for word in split[i]])
    return out


def train(texts: list[str], groups: list[tuple[int, str]], totals: dict[tuple[int, str], int]) -> ToxicityModel:
    """Build the dictionaries; choose the threshold that has the best F1 with some number of hits.

    ``groups`` has whether a text is toxic, and its language; ``totals`` the texts that each
    stands for.  Threshold and scores come from texts that the dictionaries used for them don't
    know, as chance words of known texts would pass for hits.
    """
    unique = dict(zip(texts, groups))
    split, (kinds, langs) = [_words(text) for text in unique], zip(*unique.values())
    model = _model(split, kinds, langs)
    savings = _savings(split, kinds, langs)
    marks, count = np.array(kinds), Counter(unique.values())
    weight = np.array([totals[group] / count[group] for group in unique.values()])
    best, hits = -1.0, np.zeros(len(split), dtype=int)
    for threshold in np.arange(0.3, 1.0, 0.05):
        own = np.array([min(_MOST_HITS, int((values >= threshold).sum())) for values in savings])
        for least in range(1, _MOST_HITS + 1):
            found = own >= least
            right = (weight * (found & (marks == 1))).sum()
            f1 = 2 * right / max(1e-9, (weight * found).sum() + (weight * marks).sum())
            if f1 >= best:
                best, model.threshold, hits = f1, float(threshold), own
    prior = (weight * marks).sum() / max(1e-9, weight.sum())
    for n in range(_MOST_HITS + 1):
        at = hits == n
        model.scores.append(float(((weight * (at & (marks == 1))).sum() + prior) / ((weight * at).sum() + 1)))
    model.scores = list(np.maximum.accumulate(model.scores))
    return model


def _group(label: str) -> tuple[int, str]:
    mark, lang = label.split(" ", 1)
    return int(mark), lang


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, per_label: int = 1500) -> DataFrame:
    """Chance that each whole text is toxic, learned from about ``per_label`` texts of each kind.

    ``docs`` and ``learn_from`` have doc_id and text; ``labels`` has doc_id and label (1 toxic,
    0 not, null ignored).  If ``learn_from`` has lang, its languages share the sample evenly,
    and each has its own toxic words; otherwise all texts count as one language.  Returns doc_id, n_hits (windows with a hit) and score (0 to 1), one
    row per input row.  Null and empty texts have no windows and the score of a text without
    hits; if there is nothing to learn from, all scores are 0.
    """
    languages = 1
    labels = labels.where("label is not null").select("doc_id", F.concat(F.col("label").cast("int"), F.lit(" ")).alias("label"))
    if "lang" in learn_from.columns:
        langs = learn_from.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"))
        languages = max(1, langs.agg(F.count_distinct("lang")).first()[0])
        labels = labels.join(langs, "doc_id").select("doc_id", F.concat("label", "lang").alias("label"))
    texts, groups, totals = labelled_sample(learn_from, labels, max(_LEAST_SAMPLE, per_label // languages), 20_000)
    groups, totals = [_group(label) for label in groups], {_group(label): n for label, n in totals.items()}
    model = train(texts, groups, totals) if texts else ToxicityModel(_LEAD, _LEAD, 2.0, [0.0] * (_MOST_HITS + 1))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        model.open()
        known: dict[int, bool] = {}
        scores = np.array(model.scores)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), 1 << 20):
                words = Words(data, offsets, ALPHANUMERIC, lower=True)
                keys, at, word = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(known) > _REMEMBERED:
                    known.clear()
                hit = np.zeros(len(keys), dtype=bool)
                low = data.tobytes().lower()
                for i, key in enumerate(keys.tolist()):
                    found = known.get(key)
                    if found is None:
                        found = known[key] = model.saving(low[words.start[at[i]]:words.end[at[i]]]) >= model.threshold
                    hit[i] = found
                hits = np.diff(np.append(0, np.cumsum(hit[word]))[words.first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(hits, pa.int64()),
                     pa.array(scores[np.minimum(hits, _MOST_HITS)])], names=["doc_id", "n_hits", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_hits", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)
