"""Intermediate results kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the written rows: they are computed once, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of a side table up to which it is sent to the executors instead of moving the texts.
SENT_BYTES = 64_000_000


def join_texts(docs: DataFrame, side: DataFrame, key: str | list[str], row_bytes: Column, how: str) -> DataFrame:
    """Join long texts to a stored side table whose rows take about ``row_bytes`` each.

    A side table of at most ``SENT_BYTES`` is broadcast, so that texts stay where they are;
    a larger one is joined by a shuffle.  The rows are the same either way.
    """
    size = side.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return docs.join(F.broadcast(side) if size <= SENT_BYTES else side, key, how)
