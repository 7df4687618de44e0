"""Distributed running totals over a global order.

A window ordered over a whole table runs in one task.  Instead the rows are
range-partitioned on the order key, each partition is summed, the handful of
partition totals give each partition its offset, and a window inside each
partition adds the local running total.  Work and memory per task stay bounded
by the partition size; only one row per partition meets in a single place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir


def running_total(df: DataFrame, order, value, out: str, inclusive: bool = True, descending: bool = False,
                  group=(), partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows before (and, if ``inclusive``, at) each row.

    Sums restart for each value of the ``group`` columns.  ``order`` (a name or
    list of names) must be unique per row within a group; ``value`` may be a
    name or a list of names, giving one output per value with ``out`` as prefix
    when several are given.
    """
    group = [group] if isinstance(group, str) else list(group)
    order = [order] if isinstance(order, str) else list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if len(values) == 1 else [f"{out}_{v}" for v in values]
    keys = [F.desc(c) if descending else F.asc(c) for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range boundaries come from a sample, so a second evaluation could place rows differently:
    # totals and rows are both read from one stored copy.
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *group, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*group, "_pid").agg(*[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_pid", *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}")
                                              for i in range(len(values))])
    local_end = 0 if inclusive else -1
    local = Window.partitionBy("_pid", *group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, local_end)
    # At most one offset row per partition and group value.
    j = ranged.join(F.broadcast(offsets), [*group, "_pid"])
    cols = [(F.col(f"_o{i}") + F.coalesce(F.sum(v).over(local), F.lit(0))).alias(o)
            for i, (v, o) in enumerate(zip(values, outs))]
    return j.select(*df.columns, *cols)
