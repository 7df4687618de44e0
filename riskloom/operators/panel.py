"""Dense entity-by-month panel, regional fallback and window features.

The panel's grain is (entity, period).  It is built from aggregates only
(monthly statistics and incident counts), so nothing here touches individual
readings.  Window features partition by entity; each entity contributes at most
one row per reading month, so every window partition is small and bounded by
the month span, whatever the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import RAINY_MONTHS, VARIABLES
from riskloom.functions.parse import month_start
from riskloom.operators.stats import monthly_wide, region_stats_from_wide

FILLED_STATS = ("mean", "std", "min", "max")


def panel_entities(wide: DataFrame, incidents: DataFrame) -> DataFrame:
    """Distinct non-null entities of monthly statistics and incidents."""
    return (wide.select("entity").union(incidents.select("entity"))
            .filter(F.col("entity").isNotNull()).distinct())


def incident_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (entity, month of occurrence); null entities and dates never match."""
    return (incidents.filter(F.col("entity").isNotNull() & F.col("occurred").isNotNull())
            .groupBy("entity", month_start("occurred").alias("period"))
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def entity_period_grid(entities: DataFrame, periods: DataFrame) -> DataFrame:
    """Every entity with every period.

    Periods are first-of-month dates; each entity row expands the calendar
    between the first and last period and keeps the months present in
    ``periods``.  That table holds at most one row per month of the span, so the
    broadcast is bounded by the span, not by the data volume.
    """
    bounds = periods.agg(F.min("period").alias("lo"), F.max("period").alias("hi"), F.count("period").alias("n"))
    lo, hi, n = bounds.first()
    if not n:
        raise ValueError("the readings have no months: the panel needs at least one period")
    months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    if n > months:
        raise ValueError("periods must be first days of months")
    cal = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month"))).alias("period")
    return entities.select("entity", cal).join(F.broadcast(periods), "period").select("entity", "period")


def dense_panel(wide: DataFrame, incidents: DataFrame) -> DataFrame:
    """(entity, period) for every entity and reading month, with incident count and 0/1 label.

    ``wide`` has the monthly statistics: all entities and months with a clean reading.
    """
    grid = entity_period_grid(panel_entities(wide, incidents), wide.select("period").distinct())
    counts = incident_counts(incidents)
    n = F.coalesce(F.col("n_incidents"), F.lit(0)).cast("bigint")
    return (grid.join(counts, ["entity", "period"], "left")
            .select("entity", "period", n.alias("n_incidents"), (n > 0).cast("int").alias("label")))


def _region_wide(region: DataFrame, variables) -> DataFrame:
    """Region statistics pivoted to one row per period (at most one row per month)."""
    aggs = [F.first(F.when(F.col("variable") == v, F.col(s)), ignorenulls=True).alias(f"r_{v}_{s}")
            for v in variables for s in FILLED_STATS]
    return region.groupBy("period").agg(*aggs)


def fallback_columns(variables=VARIABLES) -> list:
    cols = []
    for v in variables:
        for s in FILLED_STATS:
            cols.append(F.coalesce(F.col(f"{v}_{s}"), F.col(f"r_{v}_{s}")).alias(f"{v}_{s}"))
        cols.append(F.when(F.col(f"{v}_n") > 0, F.col(f"{v}_n")).alias(f"{v}_n"))
    return cols


def panel_base_from(panel: DataFrame, wide: DataFrame, region: DataFrame, variables=VARIABLES) -> DataFrame:
    """Attach monthly conditions to panel rows, each statistic filled from the region when missing.

    ``v_n`` is the entity's own count and is never filled.
    """
    local = wide.filter(F.col("entity").isNotNull()).select(
        "entity", "period", *[f"{v}_{s}" for v in variables for s in ("mean", "std", "min", "max", "n")])
    joined = (panel.join(local, ["entity", "period"], "left")
              .join(F.broadcast(_region_wide(region, variables)), "period", "left"))
    return joined.select("entity", "period", "n_incidents", "label", *fallback_columns(variables))


def panel_base(clean: DataFrame, incidents: DataFrame, variables=VARIABLES) -> DataFrame:
    """Dense panel with incident label and monthly conditions, regional fallback per statistic."""
    wide = monthly_wide(clean, variables)
    region = region_stats_from_wide(wide, variables)
    return panel_base_from(dense_panel(wide, incidents), wide, region, variables)


def fallback_join(panel: DataFrame, entity_stats: DataFrame, region_stats: DataFrame,
                  variables=VARIABLES) -> DataFrame:
    """Long form: one row per panel row and variable, statistics filled from the region.

    ``from_region`` is true when the entity has no statistics row for that month.
    """
    vars_df = F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable")
    rows = panel.select("entity", "period", vars_df)
    loc = entity_stats.select("variable", "period", "entity", *[F.col(s).alias(f"l_{s}") for s in
                                                                 ("mean", "std", "min", "max", "n")],
                              F.lit(True).alias("_has"))
    reg = region_stats.select("variable", "period", *[F.col(s).alias(f"r_{s}") for s in FILLED_STATS])
    j = (rows.join(loc, ["variable", "period", "entity"], "left")
         .join(F.broadcast(reg), ["variable", "period"], "left"))
    return j.select("variable", "entity", "period",
                    *[F.coalesce(F.col(f"l_{s}"), F.col(f"r_{s}")).alias(s) for s in FILLED_STATS],
                    F.col("l_n").alias("n"), F.col("_has").isNull().alias("from_region"))


# ---------------------------------------------------------------- window features

def _by_entity() -> Window:
    return Window.partitionBy("entity")


def _ordered() -> Window:
    return Window.partitionBy("entity").orderBy("period")


def lag_columns(x: str, lags=(1, 2, 3)) -> list:
    """``x`` of the panel row k rows earlier in the entity (rows, not calendar months)."""
    return [F.lag(x, k).over(_ordered()).alias(f"{x}_lag{k}") for k in lags]


def trailing_mean_columns(x: str, widths=(3, 6)) -> list:
    """Mean of the non-null ``x`` among the w rows before the current one."""
    return [F.avg(x).over(_ordered().rowsBetween(-w, -1)).alias(f"{x}_roll{w}") for w in widths]


def zscore_column(x: str) -> object:
    """(x - entity mean) / entity sample std over its whole history; std 0 or null becomes 1."""
    g = _by_entity()
    sd = F.coalesce(F.nullif(F.stddev_samp(x).over(g), F.lit(0.0)), F.lit(1.0))
    return ((F.col(x) - F.avg(x).over(g)) / sd).alias(f"{x}_z")


def percentile_rank_column(x: str) -> object:
    """Average rank of ties among the entity's non-null values, divided by their count."""
    v = Window.partitionBy("entity").orderBy(F.asc_nulls_last(x))
    avg_rank = (F.rank().over(v) + F.count(x).over(v)) / 2.0
    return F.when(F.col(x).isNotNull(), avg_rank / F.count(x).over(_by_entity())).alias(f"{x}_rank")


def label_lag_columns(lags=(1, 2)) -> list:
    """Label of the row k rows earlier, 0 when there is none."""
    return [F.lag("label", k, 0).over(_ordered()).cast("int").alias(f"label_lag{k}") for k in lags]


def calendar_columns(period: str = "period", rainy=RAINY_MONTHS) -> list:
    m = F.month(period)
    angle = F.lit(2 * math.pi) * m / 12
    return [m.alias("month"), F.year(period).alias("year"), F.sin(angle).alias("month_sin"),
            F.cos(angle).alias("month_cos"), m.isin(*rainy).cast("int").alias("rainy_season")]


def calendar_features(periods: DataFrame) -> DataFrame:
    return periods.select("period", *calendar_columns())


def mean_columns(variables=VARIABLES) -> list[str]:
    return [f"{v}_mean" for v in variables]


def panel_features(base: DataFrame, variables=VARIABLES) -> DataFrame:
    """The base model features: statistics, lags, trailing means, z-scores, ranks,
    calendar columns and label lags, all computed before any row is dropped."""
    feats = []
    for x in mean_columns(variables):
        feats += lag_columns(x) + trailing_mean_columns(x) + [zscore_column(x), percentile_rank_column(x)]
    return base.select("*", *feats, *calendar_columns(), *label_lag_columns())
