"""Token ids of whole texts, cut into pieces of bounded length.

Corpora repeat their words, so each worker encodes every distinct word once and puts the
ids of a text together from those.  Texts are only parted where a word is followed by white
space, which a byte-level vocabulary never joins into one token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from riskloom.llm.words import range_hashes, text_slices

#: How byte-level vocabularies of this kind part a text before encoding.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text encoded at once.  What a worker takes for a slice stays with it until it ends, so slices are small.
_TEXT_BYTES = 500_000
#: Bytes of words and their ids that a worker remembers before it starts anew; a word takes about 40.
_REMEMBERED_BYTES = 16_000_000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary(path: str) -> dict[bytes, int]:
    """Ids by token of a byte-level BPE file in which ids follow the order of the merges."""
    byte_of = _byte_characters()
    tokens = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return {bytes(byte_of[c] for c in token): i for token, i in tokens.items() if all(c in byte_of for c in token)}


def added_tokens(path: str) -> dict[bytes, int]:
    """Ids of the tokens that a vocabulary file sets apart: they are found in a text before anything else."""
    return {token.content.encode(): i for i, token in Tokenizer.from_file(path).get_added_tokens_decoder().items()}


class _Encoder:
    """Ids of distinct words, kept in arrays sorted by the words' hashes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.bytes_of[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.start = self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def remembered(self) -> int:
        """Bytes taken by the words known so far."""
        return self.keys.nbytes + self.start.nbytes + self.size.nbytes + self.ids.nbytes

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, most of them in one call."""
        joined = np.array([w[:1].isspace() and not w[-1:].isspace() for w in words])
        plain = [w for w, whole in zip(words, joined) if whole]
        ids = np.array(self.encoding.encode_ordinary(b"".join(plain).decode()), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(w) for w in plain]) if plain else []) + 1
        alone = [self.encoding.encode_ordinary(w.decode()) for w, whole in zip(words, joined) if not whole]
        size = np.empty(len(words), dtype=np.int64)
        size[joined], size[~joined] = np.diff(ends, prepend=0), [len(x) for x in alone]
        start = np.empty(len(words), dtype=np.int64)
        start[joined] = ends - size[joined]
        start[~joined] = len(ids) + np.cumsum(size[~joined]) - size[~joined]
        start += len(self.ids)
        self.ids = np.concatenate([self.ids, ids, *(np.array(x, dtype=np.uint32) for x in alone)])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.start, self.size = np.insert(self.start, place, start), np.insert(self.size, place, size)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, and how many each text has."""
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        before = np.append(np.uint8(0), data[:-1])
        lead = np.append(np.zeros(2, dtype=np.uint8), data[:-2])[:len(data)]
        solid = ((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead <= 0xDF))
        cut = space & solid
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        keys, first, word = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        if self.remembered() > _REMEMBERED_BYTES:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool) if not len(self.keys) else \
            self.keys[np.minimum(place, len(self.keys) - 1)] != keys
        if new.any():
            text = data.tobytes()
            self.learn(keys[new], [text[start[i]:end[i]] for i in first[new]])
            place = np.searchsorted(self.keys, keys)
        place = place[word]
        size = self.size[place]
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.start[place] - total[:-1], size)]
        return ids, np.diff(total[np.searchsorted(start, offsets)])


def encode_texts(encoder: _Encoder, added: dict[bytes, int], data: np.ndarray,
                 offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice, and how many each has; an added token parts its text in two."""
    found = re.finditer(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))), data.tobytes()) if added else ()
    found = [(m.start(), m.end(), added[m[0]]) for m in found]
    # Where one text ends and the next begins, the two may only look like a token.
    found = [m for m in found if not np.any((offsets > m[0]) & (offsets < m[1]))]
    if not found:
        return encoder.encode(data, offsets)
    start, end, own = np.array(found).T
    edges = np.unique(np.concatenate([offsets, start, end]))
    ids, sizes = encoder.encode(data, edges)
    part = np.searchsorted(edges, start)
    first = (np.cumsum(sizes) - sizes)[part]
    kept = np.ones(len(ids), dtype=bool)
    for i, size in zip(first, sizes[part]):
        kept[i + 1:i + size] = False
    ids[first], sizes[part] = own, 1
    return ids[kept], np.diff(np.append(0, np.cumsum(sizes))[np.searchsorted(edges, offsets)])


@lru_cache(maxsize=1)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> _Encoder:
    """The worker's encoder, kept from task to task."""
    return _Encoder(dict(ranks))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are ignored and a null text is empty.
    ``tokenizer`` is the path of a byte-level BPE file on the machine that plans the job.
    All pieces of a cut text have ``capacity`` tokens except the first, which may be shorter.

    Returns doc_id, piece (from 0), start (tokens of the text before it), length and ids
    (binary: unsigned little-endian 32-bit numbers).
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary(tokenizer).items()), added_tokens(tokenizer)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = shared.value
        encoder = _encoder(ranks)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), _TEXT_BYTES):
                ids, sizes = encode_texts(encoder, added, data, offsets)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = (sizes - (pieces - 1) * capacity)[row]
                length = np.where(piece == 0, head, capacity)
                bounds = np.append(0, np.cumsum(length)) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(np.where(piece == 0, 0, head + (piece - 1) * capacity), pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(row),
                                          [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]),
                ], names=["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, schema)
