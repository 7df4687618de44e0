"""Station positions, nearest-station search and the three-tier station map.

Each incident place is matched to measured data in three tiers: its own
readings (``direct``), the nearest measured entity strictly under the radius
(``nearby``), or the region-wide figures (``regional``).

The nearest-station search never forms all place-by-station pairs: points are
bucketed on a 3-D grid over the sphere whose cell edge equals the radius, each
place looks only at the 27 cells around its own, and the exact haversine
distance is applied to those candidates.  This is an equi-join on the cell key,
so it scales with the number of true neighbours, and it handles the poles and
the date line because it works on Cartesian coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import NEARBY_RADIUS_KM
from riskloom.functions.geo import grid_cell, haversine_km, neighbour_cells

TIERS = ("direct", "nearby", "regional")


def reading_entities(readings: DataFrame) -> DataFrame:
    """Distinct non-null entities of clean readings, or of a table derived from them."""
    return readings.filter(F.col("entity").isNotNull()).select("entity").distinct()


def station_positions(readings: DataFrame) -> DataFrame:
    """Coordinate sums per (variable, entity, station_code) with an entity, over the ``n_located`` complete ones.

    One row per station: whatever is asked about places afterwards needs no second look at the readings.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return readings.filter(F.col("entity").isNotNull()).groupBy("variable", "entity", "station_code").agg(
        F.count_if(located).alias("n_located"), F.sum(F.when(located, F.col("lat"))).alias("lat_sum"),
        F.sum(F.when(located, F.col("lon"))).alias("lon_sum"))


def station_centroids(stations: DataFrame) -> DataFrame:
    """Per measured entity: the plain mean over variables of its mean station coordinates,
    the number of variables with coordinates and of distinct stations.

    ``stations`` are the rows of :func:`station_positions`.
    """
    by_station = stations.filter(F.col("n_located") > 0)
    by_var = by_station.groupBy("variable", "entity").agg(
        (F.sum("lat_sum") / F.sum("n_located")).alias("vlat"), (F.sum("lon_sum") / F.sum("n_located")).alias("vlon"))
    stations = by_station.groupBy("entity").agg(F.count_distinct("station_code").alias("n_stations"))
    pos = by_var.groupBy("entity").agg(F.avg("vlat").alias("lat"), F.avg("vlon").alias("lon"),
                                       F.count(F.lit(1)).cast("int").alias("n_variables"))
    return pos.join(stations, "entity").select("entity", "lat", "lon", "n_variables", "n_stations")


def incident_places(incidents: DataFrame, measured: DataFrame) -> DataFrame:
    """Incident entities without readings, at the mean of their incidents' complete coordinates."""
    located = incidents.filter(F.col("entity").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.join(measured, "entity", "left_anti")
            .groupBy("entity").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))


def pair_distances(places: DataFrame, targets: DataFrame, radius_km: float = NEARBY_RADIUS_KM) -> DataFrame:
    """(entity, target_entity, distance_km) for every place-target pair strictly within the radius."""
    t = targets.select(F.col("entity").alias("target_entity"), F.col("lat").alias("tlat"),
                       F.col("lon").alias("tlon"), grid_cell(F.col("lat"), F.col("lon"), radius_km).alias("cell"))
    p = places.select("entity", "lat", "lon",
                      F.explode(neighbour_cells(grid_cell(F.col("lat"), F.col("lon"), radius_km))).alias("cell"))
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("tlat"), F.col("tlon"))
    return (p.join(t, "cell").select("entity", "target_entity", d.alias("distance_km"))
            .filter(F.col("distance_km") < radius_km))


def station_map(incidents: DataFrame, stations: DataFrame, radius_km: float = NEARBY_RADIUS_KM,
                centroids: DataFrame | None = None) -> DataFrame:
    """One row per incident entity: tier, source entity and distance in km (0.1 km)."""
    measured = reading_entities(stations)
    cents = centroids if centroids is not None else station_centroids(stations)
    ents = incidents.filter(F.col("entity").isNotNull()).select("entity").distinct()
    pairs = pair_distances(incident_places(incidents, measured), cents, radius_km)
    nearest = (pairs.groupBy("entity")
               .agg(F.min(F.struct("distance_km", "target_entity")).alias("best"))
               .select("entity", F.col("best.target_entity").alias("near_entity"),
                       F.col("best.distance_km").alias("near_km")))
    j = (ents.join(measured.withColumn("_direct", F.lit(True)), "entity", "left")
         .join(nearest, "entity", "left"))
    tier = (F.when(F.col("_direct"), F.lit("direct"))
            .when(F.col("near_entity").isNotNull(), F.lit("nearby")).otherwise(F.lit("regional")))
    src = F.when(F.col("_direct"), F.col("entity")).when(F.col("near_entity").isNotNull(), F.col("near_entity"))
    dist = F.when(F.col("_direct"), F.lit(0.0)).when(F.col("near_entity").isNotNull(), F.round("near_km", 1))
    return j.select("entity", tier.alias("tier"), src.alias("source_entity"), dist.alias("distance_km"))


def nearby_listing(smap: DataFrame) -> DataFrame:
    """Nearby matches by distance, then regional-only entities by name, numbered within each tier."""
    rows = smap.filter(F.col("tier").isin("nearby", "regional"))
    order = Window.partitionBy("tier").orderBy(
        F.when(F.col("tier") == "nearby", F.col("distance_km")).asc_nulls_last(), F.col("entity"))
    return rows.select("tier", F.row_number().over(order).cast("int").alias("pos"), "entity", "source_entity",
                       "distance_km")


def station_coverage(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Incidents in entities with and without readings, with their share."""
    flagged = incidents.join(reading_entities(readings).withColumn("_m", F.lit(True)), "entity", "left")
    has = F.coalesce(F.col("_m"), F.lit(False))
    counts = flagged.groupBy(has.alias("has_station")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def incident_entity_counts(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("entity").isNotNull()).groupBy("entity").agg(F.count(F.lit(1)).alias("n_incidents"))


def coverage_flags(incidents: DataFrame, readings: DataFrame, top: int = 15, variables=("temp", "prec", "hum")
                   ) -> DataFrame:
    """For the entities with most incidents, which variables have readings there."""
    tops = incident_entity_counts(incidents).orderBy(F.desc("n_incidents"), "entity").limit(top)
    measured = readings.filter(F.col("entity").isNotNull()).groupBy("entity").agg(
        *[F.max((F.col("variable") == v).cast("int")).alias(f"_{v}") for v in variables])
    j = tops.join(measured, "entity", "left")
    return j.select("entity", "n_incidents",
                    *[F.coalesce(F.col(f"_{v}") == 1, F.lit(False)).alias(f"has_{v}") for v in variables])


def covered_entities(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Entities with both incidents and readings."""
    inc = incidents.filter(F.col("entity").isNotNull()).select("entity")
    return inc.intersect(reading_entities(readings))


def uncovered_entities(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Entities with incidents and no reading at all."""
    inc = incidents.filter(F.col("entity").isNotNull()).select("entity").distinct()
    return inc.join(reading_entities(readings), "entity", "left_anti")


def key_universe(incidents: DataFrame, wide: DataFrame) -> DataFrame:
    """All non-null entities, where each appears, and its number of reading months."""
    months = (wide.filter(F.col("entity").isNotNull())
              .groupBy("entity").agg(F.count_distinct("period").alias("n_periods")))
    inc = incidents.filter(F.col("entity").isNotNull()).select("entity").distinct().withColumn("_i", F.lit(True))
    j = months.join(inc, "entity", "full")
    return j.select("entity", F.col("n_periods").isNotNull().alias("in_readings"),
                    F.coalesce(F.col("_i"), F.lit(False)).alias("in_incidents"),
                    F.coalesce(F.col("n_periods"), F.lit(0)).cast("bigint").alias("n_periods"))
