"""Monthly statistics of readings, per entity and region-wide, from one pass.

The readings are aggregated once, grouped by (entity, period, variable), and the
variables of an entity-month are put side by side afterwards.  Partial aggregation
runs before the shuffle, so a hot entity costs no more than any other, and everything
after this step works on entity-months instead of readings:

* the long per-entity table is an unpivot of the wide aggregate (no shuffle);
* the region table merges the per-entity moments (count, mean, M2) of every
  group, the null-entity group included, with the parallel-variance formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import VARIABLES
from riskloom.functions.parse import month_start

STAT_NAMES = ("mean", "std", "min", "max", "n")


def merge_moments(parts: DataFrame, keys) -> DataFrame:
    """Per ``keys``: n, mean, m2, min and max of the rows that the ``parts`` (n, total, mean, m2, min, max) summarise.

    The mean comes first and m2 = sum(m2_i + n_i (mean_i - mean)^2) after it, so that no
    large squares cancel; both are plain aggregates with a partial step.
    """
    means = parts.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        (F.sum("total") / F.sum("n")).alias("_mu"))
    joined = parts.join(means, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return joined.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("_mu").alias("mean"),
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_mu"), 2)).alias("m2"),
        F.min("min").alias("min"), F.max("max").alias("max"))


def pooled_mean(mean: str, n: str, group: Window) -> Column:
    """Mean over all parts of a group; equal means stay exactly as they are, so that no spread appears from rounding."""
    low, high = F.min(mean).over(group), F.max(mean).over(group)
    total = F.sum(F.col(n) * F.col(mean)).over(group)
    return F.when(low == high, low).otherwise(total / F.nullif(F.sum(n).over(group), F.lit(0)))


def spread_about(mean: str, n: str, m2: str, centre: str) -> Column:
    """Sum of squares of a part's values about another centre than its own mean."""
    return F.col(m2) + F.col(n) * F.pow(F.col(mean) - F.col(centre), 2)


def sample_std(n: str = "n", m2: str = "m2"):
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(F.col(m2), F.lit(0.0)) / (F.col(n) - 1)))


def monthly_wide(clean: DataFrame, variables=VARIABLES) -> DataFrame:
    """(entity, period) rows, null entity included, with ``v_mean, v_std, v_min,
    v_max, v_n, v_m2`` for each variable ``v`` (``v_n`` is 0 without readings)."""
    # One set of aggregates over the readings, whatever their variable: a set for each would triple the work per row.
    by_variable = (clean.filter(F.col("variable").isin(*variables))
                   .groupBy("entity", month_start("ts").alias("period"), "variable")
                   .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                        F.max("value").alias("max"), F.count("value").alias("n"),
                        (F.var_pop("value") * F.count("value")).alias("m2")))
    aggs = []
    for v in variables:
        own = {s: F.max(F.when(F.col("variable") == v, F.col(s))) for s in (*STAT_NAMES, "m2")}
        own["n"] = F.coalesce(own["n"], F.lit(0).cast("long"))
        aggs += [c.alias(f"{v}_{s}") for s, c in own.items()]
    return by_variable.groupBy("entity", "period").agg(*aggs)


def _long(wide: DataFrame, variables, with_m2: bool = False) -> DataFrame:
    names = list(STAT_NAMES) + (["m2"] if with_m2 else [])
    structs = [F.struct(F.lit(v).alias("variable"), *[F.col(f"{v}_{s}").alias(s) for s in names])
               for v in variables]
    return (wide.select("entity", "period", F.explode(F.array(*structs)).alias("s"))
            .select("s.variable", "period", "entity", *[f"s.{s}" for s in names])
            .filter(F.col("n") > 0))


def entity_stats_from_wide(wide: DataFrame, variables=VARIABLES) -> DataFrame:
    """Long (variable, period, entity) statistics; null entities left out."""
    return _long(wide.filter(F.col("entity").isNotNull()), variables)


def region_stats_from_wide(wide: DataFrame, variables=VARIABLES) -> DataFrame:
    """(variable, period) statistics over all readings, null entities included.

    Pooled over raw rows: the mean weighs each entity by its row count.
    """
    groups = _long(wide, variables, with_m2=True).withColumn("total", F.col("n") * F.col("mean"))
    merged = merge_moments(groups, ["variable", "period"])
    return merged.select("variable", "period", "mean", sample_std().alias("std"), "min", "max", "n")


def monthly_entity_stats(clean: DataFrame, variables=VARIABLES) -> DataFrame:
    """Mean, sample std (null for one reading), min, max and count per (variable, period, entity)."""
    return entity_stats_from_wide(monthly_wide(clean, variables), variables)


def monthly_region_stats(clean: DataFrame, variables=VARIABLES) -> DataFrame:
    """Region-wide monthly statistics per variable over every reading, null entities included."""
    return region_stats_from_wide(monthly_wide(clean, variables), variables)
