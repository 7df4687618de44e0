"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every fingerprint is sent to all values within half the allowed distance.  Two fingerprints
within the whole distance meet at a value between them, so one shuffle finds every close pair
without comparing all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.components import connected_components
from riskloom.llm.store import stored

_HASH_SEED = 42
#: Bits of each byte value, highest first, as XXH64 digests are big-endian.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACE = np.arange(8, dtype=np.int64) * 256
#: Shingles whose digests are held at once.
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text: the bits set in over half of its shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    totals = np.zeros((8, 256), dtype=np.int64)
    for first in range(0, count, _CHUNK):
        part = words[first:min(first + _CHUNK, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), dtype=np.uint8)
        totals += np.bincount((digests.reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    bits = (totals @ _BITS).ravel() * 2 > count
    return int(np.packbits(bits).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a text without words has fingerprint zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def close_fingerprints(prints: DataFrame, half: int = 1) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``2 * half`` bits apart.

    Fingerprints sent to one value are all within ``2 * half`` bits of each other, so a link
    from each to the next in order connects them; there are no more of them than there are
    values within ``half`` bits, however many documents share a fingerprint.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    own = F.col("fingerprint")
    by_value = Window.partitionBy("value").orderBy("fingerprint")
    return (prints.select("fingerprint").distinct()
            .select(own, F.explode(F.array(*[own.bitwiseXOR(F.lit(mask)) for mask in masks])).alias("value"))
            .select(own.alias("a"), F.lag("fingerprint").over(by_value).alias("b"))
            .where(F.col("b").isNotNull()).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * half))


def near_duplicates(docs: DataFrame, shingle: int = 3, half: int = 1) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``2 * half`` bits.

    ``docs`` has doc_id and text; other columns are ignored.  Words are split at ASCII white
    space with A-Z in lower case.  Returns doc_id, fingerprint (long) and component_id, the
    smallest doc_id of the group, one row per input row.  Null and empty texts have fingerprint
    zero and link like any other.  A null doc_id is grouped too but never names a group that
    has another id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "first-ids")
    groups = connected_components(close_fingerprints(firsts, half))
    groups = (firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    groups = stored(groups, "groups")
    names = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    groups = stored(groups.join(names, "component").select(F.col("fingerprint").alias("of"), "component_id"), "groups")
    return (prints.join(groups, F.col("fingerprint") == F.col("of"))
            .select("doc_id", "fingerprint", "component_id"))
