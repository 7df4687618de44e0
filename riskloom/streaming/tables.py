"""Keyed tables on Parquet with partition-level upserts.

A table is a Parquet folder partitioned by a few low-cardinality columns.
An upsert rewrites only the partitions that the incoming rows touch: the
touched partitions of the current table are read, merged with the new rows and
written to a redo folder beside the table; then they replace the old ones with
dynamic partition overwrite.  The first rows of a table replace nothing, so they
are written in place.  A stop in the middle of that loses nothing: the next
reader finds the finished redo copy and puts it in place again.  Merges keep one row per key by a total order on
version columns, so applying the same rows again, or in any split, gives the
same table (idempotent and order-independent).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    # A table folder holds at least one partition folder once a write has committed.
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def same_key(a: DataFrame, b: DataFrame, keys) -> Column:
    """Join condition: all ``keys`` are equal, nulls included."""
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def latest_per_key(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the greatest by the ``order`` columns (compared in sequence).

    Remaining ties are broken by the other columns in column order (null lowest),
    so the winner never depends on partitioning.
    """
    order = [c for c in order if c not in keys]
    cols = order + [c for c in rows.columns if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_b"))
    return best.select(*[F.col(c if c in keys else f"_b.{c}").alias(c) for c in rows.columns])


class KeyedTable:
    """A Parquet table with a key, version-ordering columns and partition columns."""

    def __init__(self, spark: SparkSession, path: str, keys, order, partitions):
        self.spark, self.path = spark, path
        self.keys, self.order, self.partitions = list(keys), list(order), list(partitions)

    def _files(self, path: str):
        """The file system of a path, and the path in its terms."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _swap(self, redo: str) -> None:
        """Put the partitions of a redo copy in place, and note that it is done."""
        if exists(self.spark, redo):
            (self.spark.read.parquet(redo).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.partitions).parquet(self.path))
        files, done = self._files(f"{redo}/_SWAPPED")
        files.create(done, True).close()

    def recover(self) -> None:
        """Repeat a swap that was stopped: its redo copy is complete but not noted as done."""
        files, folder = self._files(f"{self.path}_redo")
        for copy in files.listStatus(folder) if files.exists(folder) else ():
            redo = copy.getPath().toString()
            written, swapped = (files.exists(self._files(f"{redo}/{name}")[1]) for name in ("_SUCCESS", "_SWAPPED"))
            if written and not swapped:
                self._swap(redo)

    def read(self) -> DataFrame | None:
        self.recover()
        return self.spark.read.parquet(self.path) if exists(self.spark, self.path) else None

    def touched(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.partitions).distinct()

    def current_of(self, parts: DataFrame) -> DataFrame | None:
        cur = self.read()
        if cur is None:
            return None
        # The touched partition list is one row per partition value.
        return cur.join(F.broadcast(parts), self.partitions, "left_semi")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Writes ``rows`` by partition, each in a few files of fair size."""
        return rows.hint("rebalance", *self.partitions).write.partitionBy(*self.partitions)

    def replace(self, merged: DataFrame) -> None:
        """Write ``merged`` over exactly the partitions it holds."""
        redo = f"{self.path}_redo/{uuid.uuid4().hex}"
        self._writer(merged).parquet(redo)
        self._swap(redo)
        files, copy = self._files(redo)
        files.delete(copy, True)

    def changed_groups(self, rows: DataFrame, groups, note: str) -> DataFrame:
        """Values of the ``groups`` columns in ``rows`` and in the versions that they may replace.

        Call it before ``upsert``.  The groups are appended to the folder ``note``, one for each batch:
        if a batch is repeated after its merge, the replaced versions are gone but their groups are not.
        """
        found = rows.select(*groups)
        cur = self.current_of(self.touched(rows))
        if cur is not None:
            found = cur.join(rows, same_key(cur, rows, self.keys), "left_semi").select(*groups).unionByName(found)
        found.distinct().write.mode("append").parquet(note)
        return self.spark.read.schema(found.schema).parquet(note).distinct()

    def upsert(self, rows: DataFrame, distinct_keys: bool = False) -> None:
        """Merge ``rows`` by key, keeping the greatest version of each key.

        With ``distinct_keys`` the caller knows that no two of the ``rows`` share a key.
        """
        cur = self.current_of(self.touched(rows))
        if cur is None:
            first = rows if distinct_keys else latest_per_key(rows, self.keys, self.order)
            self._writer(first).mode("append").parquet(self.path)
        else:
            both = cur.unionByName(rows.select(*cur.columns))
            self.replace(latest_per_key(both, self.keys, self.order))
