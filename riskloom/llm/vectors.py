"""Near-duplicate embeddings by random-hyperplane signs and exact cosines.

Signs against random hyperplanes put similar vectors into the same bucket of at least one of
several tables.  Only vectors that share a bucket are compared, by their exact cosine.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.components import connected_components
from riskloom.llm.store import stored

#: A larger bucket is compared in pairs of blocks of about this many vectors.
_BLOCK = 512
#: Rows that one call of the comparison gets, from as many buckets as it takes.
_ROWS = 4096


#: Signs of a bucket for up to half a million vectors; twice as many vectors get one sign more.
_LEAST_BITS = 10


def table_shape(count: int, min_cosine: float, missed: float) -> tuple[int, int]:
    """Number of tables and of signs in each, so that buckets stay as large however many vectors there are.

    At most the share ``missed`` of the pairs at exactly ``min_cosine`` has no bucket in common.
    """
    bits = min(30, max(_LEAST_BITS, math.ceil(math.log2(max(1, count) / _BLOCK))))
    shared = (1 - math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi) ** bits
    return max(1, math.ceil(math.log(missed) / math.log1p(-min(shared, 1 - 1e-9)))), bits


def _planes(dims: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng([dims, tables, bits]).standard_normal((dims, tables * bits))


def _signed(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """vec_id, digest of label and vector, the vector's bytes and its bucket in each table.

    A vector that can't be compared has a null digest.
    """
    weights = 1 << np.arange(bits)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, raws, codes = [], [], []
            for vector, label in zip(batch.column("embedding"), batch.column("label")):
                values = None
                if vector.is_valid and label.is_valid and len(vector) and not vector.values.null_count:
                    values = vector.values.to_numpy().astype("<f8")
                if values is None or not np.isfinite(values).all() or not values.any():
                    digests.append(None), raws.append(None), codes.append(None)
                    continue
                raw = values.tobytes()
                digests.append(hashlib.blake2b(f"{label.as_py()}:".encode() + raw, digest_size=16).digest())
                raws.append(raw)
                codes.append(values / np.abs(values).max())
            known = [i for i, code in enumerate(codes) if code is not None]
            for dims in {len(codes[i]) for i in known}:
                same = [i for i in known if len(codes[i]) == dims]
                signs = np.stack([codes[i] for i in same]) @ _planes(dims, tables, bits) > 0
                for i, row in zip(same, signs.reshape(len(same), tables, bits) @ weights):
                    codes[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(digests, pa.binary()),
                 pa.array(raws, pa.binary()), pa.array(codes, pa.list_(pa.int32()))],
                names=["vec_id", "label", "digest", "raw", "codes"])

    schema = T.StructType([
        vectors.schema["vec_id"], vectors.schema["label"], T.StructField("digest", T.BinaryType()),
        T.StructField("raw", T.BinaryType()), T.StructField("codes", T.ArrayType(T.IntegerType()))])
    return vectors.select("vec_id", "embedding", "label").mapInArrow(compute, schema)


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest index that each of ``count`` nodes reaches over the links (a, b)."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if np.array_equal(before, root):
            return root


def _compare(min_cosine: float, id_type: pa.DataType):
    """For each bucket of a table of rows: links and a linked vector of every vector with links."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("bucket", "ascending"), ("low", "ascending"),
                                              ("high", "ascending"), ("first_id", "ascending")])
        column = {name: rows[name].to_numpy() for name in ("bucket", "low", "high", "own", "place", "copies")}
        codes = np.stack(rows["codes"].to_numpy())
        raws = rows["raw"].to_pylist()
        new = np.ones(len(rows), dtype=bool)
        new[1:] = np.any([column[k][1:] != column[k][:-1] for k in ("bucket", "low", "high")], axis=0)
        bounds = np.append(np.flatnonzero(new), len(rows))
        at, links, root = [], [], []
        for first, end in zip(bounds[:-1], bounds[1:]):
            if end - first < 2:
                continue
            table = column["place"][first]
            sizes = {len(raws[i]) for i in range(first, end)}
            if len(sizes) > 1:
                groups = [np.array([i for i in range(first, end) if len(raws[i]) == n]) for n in sizes]
            else:
                groups = [np.arange(first, end)]
            for own in groups:
                units = np.frombuffer(b"".join([raws[i] for i in own])).reshape(len(own), -1)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                norms = np.sqrt((units * units).sum(axis=1))
                a, b = np.nonzero(np.triu(units @ units.T / norms[:, None] / norms >= min_cosine, 1))
                if column["low"][first] != column["high"][first]:
                    across = column["own"][own[a]] != column["own"][own[b]]
                    a, b = a[across], b[across]
                met = (codes[own[a], :table] == codes[own[b], :table]).any(axis=1)
                a, b = a[~met], b[~met]
                if len(a):
                    total = np.zeros(len(own), dtype=np.int64)
                    np.add.at(total, a, column["copies"][own[b]])
                    np.add.at(total, b, column["copies"][own[a]])
                    linked = np.flatnonzero(total)
                    at.append(own[linked]), links.append(total[linked])
                    root.append(own[_roots(a, b, len(own))[linked]])
        none = [np.empty(0, dtype=np.int64)]
        ids = rows["first_id"].combine_chunks()
        return pa.table({"vec_id": ids.take(pa.array(np.concatenate(at or none))).cast(id_type),
                         "links": pa.array(np.concatenate(links or none)),
                         "root": ids.take(pa.array(np.concatenate(root or none))).cast(id_type)})

    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, missed: float = 4e-4) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and group what is linked.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are ignored.
    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, its own included) and kept (whether that is its own), one row per input row.
    A vector links with nothing if it or its label is null, or if it is empty, all zero or holds
    a null or non-finite number; vectors of different lengths don't link.  Equal rows count as
    vectors of their own.

    No link is below ``min_cosine``.  A pair at angle a shares a bucket of b signs with chance
    (1 - a / pi) ** b in each table.  Signs and tables grow with the number of vectors so that at most
    the share ``missed`` of the pairs at ``min_cosine`` is not found, and less of the closer ones.  Copies of a vector are compared once.  Large
    buckets are split into blocks, and only counts and one link per vector leave a comparison.
    """
    tables, bits = table_shape(vectors.count(), min_cosine, missed)
    signed = stored(_signed(vectors, tables, bits), "signed-vectors")
    unique = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("raw").alias("raw"), F.first("codes").alias("codes")), "distinct-vectors")
    placed = (unique.select("first_id", "copies", "label", "raw", "codes", F.posexplode("codes").alias("place", "code"))
              .withColumn("bucket", F.xxhash64("label", "place", "code")))
    large = stored(placed.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("n"))
                   .where(F.col("n") > _BLOCK).select("of", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")),
                   "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (placed.join(large, F.col("bucket") == F.col("of"), "left")
              .withColumn("own", F.pmod(F.xxhash64("first_id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("first_id", "copies", "raw", "codes", "place", "bucket", "own",
                      F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    calls = unique.count() * tables // _ROWS + 1
    id_type = T.StructType([vectors.schema["vec_id"]])
    schema = T.StructType([T.StructField("vec_id", id_type[0].dataType), T.StructField("links", T.LongType()),
                           T.StructField("root", id_type[0].dataType)])
    arrow_id = pa.int64() if id_type[0].dataType == T.LongType() else \
        pa.int32() if id_type[0].dataType == T.IntegerType() else pa.string()
    links = stored(placed.groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(calls)).alias("call"))
                   .applyInArrow(_compare(min_cosine, arrow_id), schema), "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (unique.select("digest", "first_id", "copies")
             .join(totals, F.col("first_id") == F.col("vec_id"), "left")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select(F.col("digest").alias("of"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    known = stored(known, "vector-groups")
    component = F.coalesce("component", "vec_id")
    return (signed.select("vec_id", "digest").join(known, F.col("digest") == F.col("of"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
