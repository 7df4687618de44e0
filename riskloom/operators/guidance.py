"""Guidance for those who run the stations and the warnings: suspect stations, rain limits, new sites, drifted features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import NEARBY_RADIUS_KM
from riskloom.functions.parse import month_start
from riskloom.operators.prefix import running_total
from riskloom.operators.spatial import pair_distances
from riskloom.session import checkpoint_dir

#: Calendar columns say when a row is, not what was measured, so they can't drift.
CALENDAR = ("month", "year", "month_sin", "month_cos", "rainy_season")


def neighbour_check(readings: DataFrame, radius_km: float = NEARBY_RADIUS_KM, limit: float = 3.0) -> DataFrame:
    """Monthly mean of every station beside that of the stations around it.

    ``readings`` are current versions.  They are read once, for one stored row per station and month;
    stations are then paired through the distance grid.  A station that always differs from its
    neighbours, as by altitude, is judged by how far a month lies from its usual difference.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    checkpoint_dir(readings.sparkSession)
    # The station is a struct, which may hold a null code and still equals itself in a join.
    months = (readings.groupBy(F.struct("variable", "station_code").alias("entity"), month_start("ts").alias("period"))
              .agg(F.avg("value").alias("mean"), F.count_if(located).alias("n"),
                   F.sum(F.when(located, F.col("lat"))).alias("lat"), F.sum(F.when(located, F.col("lon"))).alias("lon"))
              .checkpoint())
    places = (months.filter("n > 0").groupBy("entity")
              .agg((F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lon") / F.sum("n")).alias("lon")))
    pairs = pair_distances(places, places, radius_km).filter(
        (F.col("entity.variable") == F.col("target_entity.variable")) & (F.col("entity") != F.col("target_entity")))
    around = (pairs.join(months.select(F.col("entity").alias("target_entity"), "period", "mean"), "target_entity")
              .groupBy("entity", "period").agg(F.count(F.lit(1)).alias("n_neighbours"), F.avg("mean").alias("expected")))
    own = Window.partitionBy("entity")
    rows = (months.select("entity", "period", "mean").join(around, ["entity", "period"], "left").fillna(0, "n_neighbours")
            .withColumn("difference", F.col("mean") - F.col("expected"))
            .withColumns({"_m": F.avg("difference").over(own), "_s": F.stddev_samp("difference").over(own)}))
    z = F.when(F.col("difference").isNotNull(), F.when(F.col("_s") > 0, (F.col("difference") - F.col("_m")) / F.col("_s")).otherwise(0.0))
    return (rows.withColumn("z", z).select("entity.variable", "entity.station_code", "period", "mean", "n_neighbours", "expected",
                                           "difference", "z", F.coalesce(F.abs("z") > limit, F.lit(False)).alias("suspect")))


def rain_totals(readings: DataFrame, windows=(1, 3, 7)) -> DataFrame:
    """Rain of the full days before each day: (window_days, entity, day, total), where a gauge reported.

    Amounts are summed per gauge and day once; each day then counts for the days it precedes.
    """
    daily = (readings.filter((F.col("variable") == "prec") & (F.col("value") >= 0) & F.col("entity").isNotNull())
             .groupBy("entity", "station_code", "sensor_code", F.to_date("ts").alias("date")).agg(F.sum("value").alias("rain")))
    ahead = F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.lit(i).alias("after"))
                                for w in windows for i in range(1, w + 1)]))
    return (daily.select("*", ahead.alias("a"))
            .groupBy("a.window_days", "entity", F.expr("date_add(date, a.after)").alias("day"), "station_code", "sensor_code")
            .agg(F.sum("rain").alias("rain"))
            .groupBy("window_days", "entity", "day").agg(F.round(F.avg("rain"), 6).alias("total")))


def rain_triggers(incidents: DataFrame, readings: DataFrame, windows=(1, 3, 7)) -> DataFrame:
    """Per incident type and window: the rain total at which a warning has the best F1, and how it does.

    Between the totals of two incident days a lower limit only adds false alarms, so the totals of
    incident days are the only limits to try.  How many days each would warn on comes from running
    totals over all days.
    """
    checkpoint_dir(readings.sparkSession)
    days = rain_totals(readings, windows).checkpoint()
    warned = running_total(days.groupBy("window_days", "total").agg(F.count(F.lit(1)).alias("n")), "total", "n", "n_warned",
                           descending=True, group="window_days").select("window_days", "total", "n_warned")
    sizes = days.groupBy("window_days").agg(F.count(F.lit(1)).alias("n_days"))
    struck = incidents.select("entity", "incident_type", F.col("occurred").alias("day")).dropna().distinct()
    limits = days.join(struck, ["entity", "day"]).groupBy("window_days", "incident_type", "total").agg(F.count(F.lit(1)).alias("n"))
    kind = Window.partitionBy("window_days", "incident_type")
    limits = limits.withColumns({"hits": F.sum("n").over(kind.orderBy(F.desc("total"))), "n_struck": F.sum("n").over(kind)})
    limits = limits.join(warned, ["window_days", "total"])
    f1 = 2 * F.col("hits") / (F.col("n_struck") + F.col("n_warned"))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("total")).alias("low"), "hits", "n_struck", "n_warned")).alias("b")
    return (limits.groupBy("window_days", "incident_type").agg(best).join(F.broadcast(sizes), "window_days")
            .select("window_days", "incident_type", (-F.col("b.low") + F.lit(0.0)).alias("threshold_mm"), "n_days", "b.hits",
                    (F.col("b.n_struck") - F.col("b.hits")).alias("misses"),
                    (F.col("b.n_warned") - F.col("b.hits")).alias("false_alarms"), "b.f1"))


def station_siting(counts: DataFrame, positions: DataFrame, centroids: DataFrame, sites: int = 10,
                   reach_km: float = NEARBY_RADIUS_KM) -> DataFrame:
    """The places where new stations bring measured data closest to incidents, chosen one after another.

    ``counts`` has the entities without readings and their n_incidents; ``positions`` and
    ``centroids`` have entity, lat and lon of unmeasured and measured ones.  A place's gap is the distance to
    measured data, ``reach_km`` at most.  Each step takes the place that lowers the sum of
    n_incidents x gap the most; savings within a metre are equal, and the smaller name wins.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    nearest = pair_distances(positions, centroids, reach_km).groupBy("entity").agg(F.min("distance_km").alias("gap"))
    places = counts.join(nearest, "entity", "left").fillna(reach_km, "gap").checkpoint()
    within = pair_distances(positions, positions, reach_km).filter("entity <> target_entity")
    # A new station serves its own place at distance 0, wherever that is.
    reach = within.union(places.select("entity", "entity", F.lit(0.0))).checkpoint()
    chosen = []
    for rank in range(1, sites + 1):
        left = places.join(reach, "entity").filter(~F.col("target_entity").isin([row[1] for row in chosen]))
        saved = F.sum(F.col("n_incidents") * F.greatest(F.col("gap") - F.col("distance_km"), F.lit(0.0)))
        best = (left.groupBy("target_entity").agg(saved.alias("km_saved"))
                .orderBy(F.desc(F.round("km_saved", 3)), "target_entity").first())
        if best is None:
            break
        own = places.filter(F.col("entity") == best["target_entity"]).first()
        chosen.append((rank, own["entity"], own["n_incidents"], best["km_saved"]))
        served = reach.filter(F.col("target_entity") == best["target_entity"]).select("entity", F.col("distance_km").alias("_km"))
        places = (places.join(served, "entity", "left")
                  .select("entity", "n_incidents", F.least("gap", "_km").alias("gap")).checkpoint())
    return spark.createDataFrame(chosen, "rank int, entity string, n_incidents bigint, km_saved double")


def feature_drift(rows: DataFrame, cutoff, features: list[str]) -> DataFrame:
    """How far each feature of each test month has moved from the same month of the year in training.

    ``rows`` are model rows with their missing values; those before ``cutoff`` are train rows.  Values
    are counted first, so the ordered windows hold each value of a feature and month once.
    """
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.round(F.col(name).cast("double"), 6).alias("x"))
                                 for name in features]))
    long = rows.select("period", values.alias("v")).groupBy("period", "v.feature", "v.x").agg(F.count(F.lit(1)).alias("n"))
    train, test = long.filter(F.col("period") < F.lit(cutoff)), long.filter(F.col("period") >= F.lit(cutoff))
    months = test.select("period").distinct().withColumn("_month", F.month("period"))  # at most one row a month
    then = (train.withColumn("_month", F.month("period")).drop("period").join(F.broadcast(months), "_month")
            .select("period", "feature", "x", F.col("n").alias("then"), F.lit(0).cast("bigint").alias("now")))
    both = (then.unionByName(test.select("period", "feature", "x", F.lit(0).cast("bigint").alias("then"), F.col("n").alias("now")))
            .groupBy("period", "feature", "x").agg(F.sum("then").alias("then"), F.sum("now").alias("now")))
    group = Window.partitionBy("period", "feature")
    known = F.col("x").isNotNull()

    def share(side: str) -> Column:
        """Share of known values up to this one; null if there are none."""
        present = F.when(known, F.col(side)).otherwise(0)
        total = F.sum(present).over(group)
        return F.when(known & (total > 0), F.sum(present).over(group.orderBy("x")) / total)

    def missing(side: str) -> Column:
        total = F.sum(side)
        return F.when(total > 0, F.sum(F.when(known, 0).otherwise(F.col(side))) / total)

    return (both.withColumn("_apart", F.abs(share("then") - share("now"))).groupBy("period", "feature")
            .agg(missing("then").alias("missing_train"), missing("now").alias("missing_now"), F.max("_apart").alias("ks")))
