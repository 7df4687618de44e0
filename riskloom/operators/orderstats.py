"""Exact percentiles of columns of any size, with bounded memory per task.

Spark's own exact percentile keeps every distinct value of a group in one buffer.  Here rows are
counted per value first, and running totals of the counts say which values hold the wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.prefix import running_total


def percentiles(df: DataFrame, value, quantiles: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """Per group: n, the count of non-null values, and q, their linearly interpolated percentiles.

    ``value`` is a column or its name.  A group without values has n = 0 and null percentiles; a
    null group is a group.  Without ``group`` there is always exactly one row.
    """
    value = F.col(value) if isinstance(value, str) else value
    key = F.struct(*[F.col(c) for c in group] or [F.lit(0)])  # equal structs may hold nulls, unlike equal columns
    counts = (df.select(*group, value.cast("double").alias("_x")).groupBy(*group, "_x").agg(F.count("_x").alias("_n"))
              .withColumn("_key", key))
    ranked = running_total(counts, "_x", "_n", "_up_to", group="_key")
    totals = ranked.groupBy("_key").agg(F.max("_up_to").alias("_total"))
    picks = []
    for i, quantile in enumerate(quantiles):
        place = (F.col("_total") - 1) * F.lit(float(quantile))
        picks += [F.min(F.when(F.col("_up_to") > edge(place), F.col("_x"))).alias(f"_{name}{i}")
                  for name, edge in (("low", F.floor), ("high", F.ceil))]
    found = ranked.join(totals, "_key").groupBy(*group).agg(F.coalesce(F.max("_total"), F.lit(0)).cast("bigint").alias("n"), *picks)

    def between(i: int, quantile: float):
        place, low, high = (F.col("n") - 1) * F.lit(float(quantile)), F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(*group, "n", F.array(*[between(i, quantile) for i, quantile in enumerate(quantiles)]).alias("q"))
