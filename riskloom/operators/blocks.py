"""Compare every row of one table with every row of another, a pair of blocks at a time.

Some questions need all distances: nearest neighbours, silhouettes, best matches of stated
queries.  Spark deals the rows to blocks of a fixed size and brings each pair of blocks to one
task, which returns only a small summary per row.  No pair of rows ever becomes a row, no side is
collected or broadcast, and a task's memory doesn't depend on the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a two-dimensional array."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def compare_blocks(left: DataFrame, right: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                   left_rows: int = 4096, right_rows: int = 4096) -> DataFrame:
    """The rows that ``compare`` returns for every pair of blocks.

    Both tables must be stored ones (a checkpoint or written files), so that a task that runs
    again finds the same rows in its blocks.
    """
    n_left = -(-left.count() // left_rows)
    n_right = -(-right.count() // right_rows)
    if not n_left or not n_right:
        return left.sparkSession.createDataFrame([], schema)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        number = F.pmod(F.monotonically_increasing_id(), F.lit(own_blocks)).cast("int")
        return (df.withColumn(own, number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .groupBy("_left", "_right"))

    return (dealt(left, "_left", n_left, "_right", n_right)
            .cogroup(dealt(right, "_right", n_right, "_left", n_left)).applyInArrow(compare, schema))
