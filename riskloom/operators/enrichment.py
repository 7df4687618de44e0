"""Incident enrichment: monthly conditions for every incident, through the station map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import VARIABLES
from riskloom.functions.parse import month_start
from riskloom.operators.panel import FILLED_STATS

STATS = ("mean", "std", "min", "max", "n")


def enrich_incidents(incidents: DataFrame, smap: DataFrame, wide: DataFrame, region: DataFrame,
                     variables=VARIABLES) -> DataFrame:
    """One row per incident with the monthly statistics of its mapped source entity.

    Each statistic still missing is taken from the region for that month; ``v_n``
    is never filled.  ``v_tier`` is the map tier when local data exists, else
    ``regional`` when a region figure exists, else ``no_data``.
    """
    inc = incidents.select("report_id", "entity", "incident_type", month_start("occurred").alias("period"))
    m = smap.select("entity", F.col("tier").alias("map_tier"), "source_entity", "distance_km")
    local = wide.filter(F.col("entity").isNotNull()).select(
        F.col("entity").alias("source_entity"), "period",
        *[F.col(f"{v}_{s}").alias(f"l_{v}_{s}") for v in variables for s in STATS])
    reg_aggs = [F.first(F.when(F.col("variable") == v, F.col(s)), ignorenulls=True).alias(f"r_{v}_{s}")
                for v in variables for s in FILLED_STATS]
    reg = region.groupBy("period").agg(*reg_aggs)
    j = (inc.join(m, "entity", "left")
         .join(local, ["source_entity", "period"], "left")
         .join(F.broadcast(reg), "period", "left"))
    cols = []
    for v in variables:
        cols += [F.coalesce(F.col(f"l_{v}_{s}"), F.col(f"r_{v}_{s}")).alias(f"{v}_{s}") for s in FILLED_STATS]
        n = F.when(F.col(f"l_{v}_n") > 0, F.col(f"l_{v}_n"))
        mean = F.coalesce(F.col(f"l_{v}_mean"), F.col(f"r_{v}_mean"))
        cols += [n.alias(f"{v}_n"),
                 F.when(n.isNotNull(), F.col("map_tier")).when(mean.isNotNull(), F.lit("regional"))
                 .otherwise(F.lit("no_data")).alias(f"{v}_tier")]
    return j.select("report_id", "entity", "incident_type", "period", "map_tier", "source_entity", "distance_km",
                    *cols)


def match_coverage(enriched: DataFrame, variables=VARIABLES) -> DataFrame:
    """Incidents, share, entities and share with a monthly mean, per (variable, effective tier)."""
    structs = [F.struct(F.lit(v).alias("variable"), F.col(f"{v}_tier").alias("tier"),
                        F.col(f"{v}_mean").alias("mean")) for v in variables]
    long = enriched.select("entity", F.explode(F.array(*structs)).alias("s")).select("entity", "s.*")
    g = long.groupBy("variable", "tier").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.count_distinct("entity").alias("n_entities"),
        F.avg(F.col("mean").isNotNull().cast("double")).alias("with_mean"))
    total = F.sum("n_incidents").over(Window.partitionBy("variable"))
    return g.select("variable", "tier", "n_incidents", (F.col("n_incidents") / total).alias("share"),
                    "n_entities", "with_mean")
