"""Reading anomalies: values far from their entity's mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import ANOMALY_Z
from riskloom.functions.text import normalize_key
from riskloom.operators.joins import bounded_broadcast
from riskloom.operators.stats import pooled_mean, sample_std, spread_about

FLAG_COLUMNS = ("entity_mean", "entity_std", "z", "is_anomaly")


def entity_moments(clean: DataFrame, group=("variable",), key: str = "entity") -> DataFrame:
    """Mean and sample std of value per (group..., key) over all rows, null keys left out."""
    return (clean.filter(F.col(key).isNotNull()).groupBy(*group, key)
            .agg(F.avg("value").alias("entity_mean"), F.stddev_samp("value").alias("entity_std")))


def flag_anomalies(clean: DataFrame, group=("variable",), key: str = "entity", threshold: float = ANOMALY_Z,
                   moments: DataFrame | None = None) -> DataFrame:
    """Add entity mean, sample std, z and ``|z| > threshold``; no row is dropped.

    z is 0 when the std is 0 or null or the key is null.  The per-entity moments
    are an aggregate (partial aggregation absorbs hot keys) joined back by key;
    they are broadcast when their row count is within the broadcast bound, and
    joined by shuffle otherwise.  Existing flag columns are replaced.
    """
    base = clean.drop(*[c for c in FLAG_COLUMNS if c in clean.columns])
    m = moments if moments is not None else entity_moments(base, group, key)
    m = bounded_broadcast(m)
    return _flagged(base.join(m, [*group, key], "left"), threshold)


def _flagged(j: DataFrame, threshold: float) -> DataFrame:
    """Rows beside their entity's moments, with z and the flag."""
    z = F.when(F.col("entity_std") > 0, (F.col("value") - F.col("entity_mean")) / F.col("entity_std")).otherwise(0.0)
    return j.withColumn("z", z).withColumn("is_anomaly", F.abs(F.col("z")) > threshold)


def flag_spelled_anomalies(spelled: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """``flag_anomalies`` by variable for clean readings whose entity is as the feed spells it.

    Each spelling gets its canonical entity and that entity's moments in one small table, which
    the readings are joined to, so no name is made canonical reading by reading.
    """
    parts = spelled.filter(F.col("entity").isNotNull()).groupBy("variable", F.col("entity").alias("spelling")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("value")).alias("m2"))
    group = Window.partitionBy("variable", "entity")
    parts = parts.withColumn("entity", normalize_key("spelling"))
    parts = parts.withColumn("entity_mean", pooled_mean("mean", "n", group))
    parts = parts.withColumns({"m2": F.sum(spread_about("mean", "n", "m2", "entity_mean")).over(group),
                               "n": F.sum("n").over(group)})
    names = parts.select("variable", "spelling", "entity", "entity_mean", sample_std().alias("entity_std"))
    rows = spelled.withColumnRenamed("entity", "spelling").join(bounded_broadcast(names), ["variable", "spelling"], "left")
    return _flagged(rows.select(*spelled.columns, "entity_mean", "entity_std"), threshold)


def anomaly_rate(flagged: DataFrame, group=("variable",)) -> DataFrame:
    """Rows, flagged rows and their percentage per group."""
    return (flagged.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_anomaly").alias("n_anomalies"))
            .withColumn("pct", F.lit(100.0) * F.col("n_anomalies") / F.col("n_rows")))
