"""Token ids equal those of the tokenizers library where texts hold the file's added tokens."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm import tokens
from riskloom.llm.words import text_slices


def test_ids_with_added_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    added = tokens.added_tokens(path)
    # Made-up texts of scraps; some only look like an added token, or do so across two texts.
    scraps = [*[t.decode() for t in added] * 3, "<|endof", "text|>", " ", "  ", "\n", "a", "Word", "é", "'s", "12", ".", "<|"]
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(scraps, k=rnd.randrange(9))) for _ in range(3000)]
    encoder = tokens._Encoder(tokens.vocabulary(path))
    got = []
    for _, _, data, offsets in text_slices(pa.array(texts)):
        ids, sizes = tokens.encode_texts(encoder, added, data, offsets)
        got += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_remembered_words_take_bounded_memory():
    """Words that keep coming, here made-up numbers, don't pile up in a worker, and their ids stay right."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokens._Encoder(tokens.vocabulary(path))
    for first in range(0, 800_000, 50_000):
        text = " ".join(map(str, range(first, first + 50_000))).encode()
        ids, _ = encoder.encode(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
        assert encoder.remembered() < 20_000_000
    assert ids.tolist() == Tokenizer.from_file(path).encode(text.decode(), add_special_tokens=False).ids
