"""Exploratory summaries of incidents, readings and enriched incidents.

All summaries are aggregations; sorted reports keep an explicit final
tie-breaker on the value so their order is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import IMPACT_COLUMNS, VARIABLES
from riskloom.functions.parse import month_start
from riskloom.operators.orderstats import percentiles

LATENESS_BUCKETS = (("hour", 3600.0), ("day", 86400.0), ("week", 7 * 86400.0), ("month", 30 * 86400.0),
                    ("later", None))


def ranked_counts(df: DataFrame, field: str, value: Column | str | None = None) -> DataFrame:
    """(field, value, n, rank) for the non-null values of one column, rank by n desc then value."""
    v = F.col(value) if isinstance(value, str) else (value if value is not None else F.col(field))
    g = df.select(v.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(F.lit(field)).orderBy(F.desc("n"), "value")
    return g.select(F.lit(field).alias("field"), "value", "n", F.row_number().over(w).cast("int").alias("rank"))


def category_counts(incidents: DataFrame, smap: DataFrame) -> DataFrame:
    """Frequency and rank of each authority, type and entity, and of each station-map tier."""
    out = None
    for f in ("authority", "incident_type", "entity"):
        part = ranked_counts(incidents, f)
        out = part if out is None else out.unionByName(part)
    return out.unionByName(ranked_counts(smap, "tier"))


def top_values(df: DataFrame, field: str, k: int) -> DataFrame:
    """The k most frequent non-null values of a column (ties to the smaller value), with rank."""
    g = df.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    top = g.orderBy(F.desc("n"), "value").limit(k)
    w = Window.partitionBy(F.lit(field)).orderBy(F.desc("n"), "value")
    return top.select(F.lit(field).alias("field"), F.row_number().over(w).cast("int").alias("rank"), "value", "n")


def top_categories(incidents: DataFrame, n_entities: int = 15, n_types: int = 5) -> DataFrame:
    return top_values(incidents, "entity", n_entities).unionByName(top_values(incidents, "incident_type", n_types))


def seasonality(incidents: DataFrame) -> DataFrame:
    """Incident counts by month of year and by year (dated incidents only)."""
    dated = incidents.filter(F.col("occurred").isNotNull())
    g = dated.groupBy(F.month("occurred").alias("m"), F.year("occurred").alias("y")).agg(
        F.count(F.lit(1)).alias("k"))
    by_month = g.groupBy(F.lit("month").alias("grain"), F.col("m").alias("bucket")).agg(F.sum("k").alias("n"))
    by_year = g.groupBy(F.lit("year").alias("grain"), F.col("y").alias("bucket")).agg(F.sum("k").alias("n"))
    return by_month.unionByName(by_year).select("grain", F.col("bucket").cast("int"), F.col("n").cast("bigint"))


def top_type_list(incidents: DataFrame, k: int = 5) -> list[str]:
    """The k most frequent cleaned types (ties to the smaller name): a k-row report."""
    rows = top_values(incidents, "incident_type", k).orderBy("rank").collect()
    return [r["value"] for r in rows]


def type_month_crosstab(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Month-of-year by top type counts, zero-filled over the months that occur."""
    rows = incidents.filter(F.col("occurred").isNotNull() & F.col("incident_type").isNotNull())
    tops = top_type_list(rows, k)
    months = rows.select(F.month("occurred").alias("month")).distinct()
    grid = months.select("month", F.explode(F.array(*[F.lit(t) for t in tops] or [F.lit(None).cast("string")]))
                         .alias("incident_type")).filter(F.col("incident_type").isNotNull())
    counts = (rows.filter(F.col("incident_type").isin(*tops) if tops else F.lit(False))
              .groupBy(F.month("occurred").alias("month"), "incident_type").agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, ["month", "incident_type"], "left")
            .select(F.col("month").cast("int"), "incident_type", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def describe_columns(df: DataFrame, columns, name: str = "measure") -> DataFrame:
    """n, mean, sample std, min, exact quartiles (linear interpolation) and max per column."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("x")) for c in columns]
    long = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    g = long.groupBy(name).agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
                                F.max("x").alias("max"))
    return g.join(percentiles(long, "x", (0.25, 0.5, 0.75), [name]), name).select(
        name, "n", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max")


def impact_summary(incidents: DataFrame) -> DataFrame:
    return describe_columns(incidents, list(IMPACT_COLUMNS) + ["severity"])


def top_severe(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k most severe incidents; ties to the earlier date (nulls last), smaller id, earlier version."""
    order = [F.desc("severity"), F.asc_nulls_last("occurred"), F.asc("report_id"), F.asc("updated_at")]
    top = incidents.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank"),
                      "report_id", "occurred", "entity", "incident_type", "severity")


def dataset_profile(readings: DataFrame, exact: bool = True) -> DataFrame:
    """Per variable: rows, time range, value range and mean, distinct entities and stations, p95.

    ``exact`` uses the exact interpolated percentile; otherwise a bounded-error sketch.
    """
    profile = readings.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.count_distinct("entity").alias("n_entities"), F.count_distinct("station_code").alias("n_stations"),
        *([] if exact else [F.percentile_approx("value", 0.95, 10000).alias("p95")]))
    if not exact:
        return profile
    return profile.join(percentiles(readings, "value", [0.95], ["variable"]).select("variable", F.col("q")[0].alias("p95")), "variable")


def approx_reading_profile(readings: DataFrame, rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Exact row count with sketch-based distinct counts and 95th percentile, per variable.

    HyperLogLog++ at relative standard deviation ``rsd`` and a quantile summary
    with rank error 1/``accuracy`` keep every aggregate buffer bounded.
    """
    return readings.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("station_code", rsd).alias("n_stations"),
        F.approx_count_distinct("entity", rsd).alias("n_entities"),
        F.percentile_approx("value", 0.95, accuracy).alias("p95"))


def histogram(df: DataFrame, value: str, group: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of ``value`` per group, empty bins included, with densities.

    Bin b covers [lo + (b-1)w, lo + bw) and the maximum falls in the last bin; a
    constant group is widened by 0.5 on each side.
    """
    rng = df.groupBy(group).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"), F.count(value).alias("_tot"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(group, "_tot",
                     F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    vals = df.filter(F.col(value).isNotNull()).join(F.broadcast(rng), group)
    b0 = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    # Snap to the literal bin edges, which floating division can miss by one.
    b1 = (F.when(F.col(value) < lower(b0), b0 - 1)
          .when((b0 < bins) & (F.col(value) >= lower(b0 + 1)), b0 + 1).otherwise(b0))
    counts = vals.groupBy(group, F.greatest(F.lit(1), b1).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    j = grid.join(counts, [group, "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return j.select(group, F.col("bin").cast("int"), lower(F.col("bin")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"), n.alias("n"),
                    (n / (F.col("_tot") * F.col("_w"))).alias("density"))


def aligned_series(region: DataFrame, incidents: DataFrame, variables=VARIABLES) -> DataFrame:
    """Monthly region means of all variables (months where all are present) with incident counts."""
    wide = region.groupBy("period").agg(
        *[F.first(F.when(F.col("variable") == v, F.col("mean")), ignorenulls=True).alias(v) for v in variables])
    wide = wide.dropna(subset=list(variables))
    counts = (incidents.filter(F.col("occurred").isNotNull())
              .groupBy(month_start("occurred").alias("period")).agg(F.count(F.lit(1)).alias("n_incidents")))
    return (wide.join(counts, "period", "left")
            .select("period", *variables, F.coalesce("n_incidents", F.lit(0)).cast("bigint").alias("n_incidents")))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r for every ordered pair of columns; null when a column is constant or n < 2."""
    aggs = []
    for x in columns:
        for y in columns:
            cov = F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double"))
            sd = F.stddev_samp(F.col(x).cast("double")) * F.stddev_samp(F.col(y).cast("double"))
            r = F.when(sd > 0, F.lit(1.0) if x == y else F.try_divide(cov, sd))
            aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("m")).select(F.explode("m").alias("c")).select("c.*")


def conditions_by_type(enriched: DataFrame, variables=VARIABLES) -> DataFrame:
    """Per incident type: incidents, and the mean and count of each variable's monthly mean."""
    aggs = [F.count(F.lit(1)).alias("n_incidents")]
    for v in variables:
        aggs += [F.avg(f"{v}_mean").alias(f"{v}_avg"), F.count(f"{v}_mean").alias(f"{v}_count")]
    return enriched.filter(F.col("incident_type").isNotNull()).groupBy("incident_type").agg(*aggs)


def box_stats(enriched: DataFrame, k: int = 5, variables=VARIABLES) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of monthly means for the top k types."""
    tops = top_type_list(enriched, k)
    rows = enriched.filter(F.col("incident_type").isin(*tops) if tops else F.lit(False))
    structs = [F.struct(F.lit(v).alias("variable"), F.col(f"{v}_mean").alias("x")) for v in variables]
    long = (rows.select("incident_type", F.explode(F.array(*structs)).alias("s"))
            .select("incident_type", "s.*").filter(F.col("x").isNotNull()))
    q = percentiles(long, "x", (0.25, 0.5, 0.75), ["incident_type", "variable"])
    q = q.select("incident_type", "variable", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fences = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
              .withColumn("_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = long.join(fences.select("incident_type", "variable", "_lf", "_uf"), ["incident_type", "variable"])
    w = j.groupBy("incident_type", "variable").agg(
        F.min(F.when(F.col("x") >= F.col("_lf"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_uf"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lf")) | (F.col("x") > F.col("_uf"))).alias("n_outliers"))
    return q.join(w, ["incident_type", "variable"]).select(
        "incident_type", "variable", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def _contrast(means: DataFrame, flags: DataFrame, keys) -> DataFrame:
    j = means.join(flags, [*keys, "period"], "left").withColumn("_w", F.coalesce("_inc", F.lit(False)))
    g = j.groupBy("scope", "variable").agg(
        F.count_if("_w").alias("n_with"), F.count_if(~F.col("_w")).alias("n_without"),
        F.avg(F.when(F.col("_w"), F.col("mean"))).alias("mean_with"),
        F.avg(F.when(~F.col("_w"), F.col("mean"))).alias("mean_without"),
        F.stddev_samp(F.when(~F.col("_w"), F.col("mean"))).alias("_sd"))
    g = g.filter((F.col("n_with") > 0) & (F.col("n_without") > 0))
    diff = F.col("mean_with") - F.col("mean_without")
    return g.select("scope", "variable", "n_with", "n_without", "mean_with", "mean_without", diff.alias("diff"),
                    F.when(F.col("_sd") > 0, diff / F.col("_sd")).alias("z"))


def incident_month_contrast(entity_stats: DataFrame, region: DataFrame, incidents: DataFrame) -> DataFrame:
    """Monthly means in months with and without incidents, region-wide and per entity."""
    dated = incidents.filter(F.col("occurred").isNotNull()).select("entity", month_start("occurred").alias("period"))
    region_flags = dated.select("period").distinct().withColumn("_inc", F.lit(True))
    entity_flags = (dated.filter(F.col("entity").isNotNull()).distinct().withColumn("_inc", F.lit(True))
                    .withColumnRenamed("entity", "scope"))
    reg = region.filter(F.col("mean").isNotNull()).select(F.lit("region").alias("scope"), "variable", "period",
                                                           "mean")
    ent = entity_stats.filter(F.col("mean").isNotNull()).select(F.col("entity").alias("scope"), "variable",
                                                                "period", "mean")
    return _contrast(reg, region_flags, []).unionByName(_contrast(ent, entity_flags, ["scope"]))


def observed_balance(readings: DataFrame, incidents: DataFrame, variable: str = "temp") -> DataFrame:
    """Entity-months with readings of one variable: with an incident, without, and their ratio."""
    months = (readings.filter((F.col("variable") == variable) & F.col("entity").isNotNull())
              .select("entity", month_start("ts").alias("period")).distinct())
    inc = (incidents.filter(F.col("entity").isNotNull() & F.col("occurred").isNotNull())
           .select("entity", month_start("occurred").alias("period")).distinct().withColumn("_i", F.lit(True)))
    j = months.join(inc, ["entity", "period"], "left")
    g = j.agg(F.count(F.lit(1)).alias("n_months"), F.count_if(F.col("_i").isNotNull()).alias("n_with"))
    return g.select("n_months", "n_with", (F.col("n_months") - F.col("n_with")).alias("n_without"),
                    ((F.col("n_months") - F.col("n_with")) / F.greatest(F.col("n_with"), F.lit(1))).alias("ratio"))


def late_arrival_audit(readings: DataFrame) -> DataFrame:
    """How late readings arrive, per variable, in five buckets (all present)."""
    late = F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))
    secs = late / 1e6
    bucket = F.lit("later")
    for name, limit in reversed(LATENESS_BUCKETS[:-1]):
        bucket = F.when(secs <= limit, F.lit(name)).otherwise(bucket)
    g = readings.select("variable", bucket.alias("bucket"), (secs / 86400.0).alias("days")).groupBy(
        "variable", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("days").alias("max_days"))
    names = F.explode(F.array(*[F.lit(b) for b, _ in LATENESS_BUCKETS])).alias("bucket")
    grid = readings.select("variable").distinct().select("variable", names)
    j = grid.join(g, ["variable", "bucket"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    share = n / F.sum(n).over(Window.partitionBy("variable"))
    return j.select("variable", "bucket", n.alias("n"), share.alias("share"), "max_days")
