"""Jobs of the exploration stage: station matching, coverage and summaries.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import VARIABLES
from riskloom.operators import enrichment, profiling, sensors, spatial
from riskloom.operators.cleaning import clean_incidents
from riskloom.plans.inputs import Feeds


def _f(spark, data_dir) -> Feeds:
    return Feeds(spark, data_dir)


def station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.station_centroids(_f(spark, data_dir).stations)


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    places = spatial.incident_places(f.incidents, spatial.reading_entities(f.stations))
    return spatial.pair_distances(places, spatial.station_centroids(f.stations))


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.station_map(f.incidents, f.stations)


def nearby_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearby_listing(station_map(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.station_coverage(f.incidents, f.stations)


def coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.coverage_flags(f.incidents, f.stations)


def covered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.covered_entities(f.incidents, f.stations)


def uncovered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.uncovered_entities(f.incidents, f.stations)


def key_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return spatial.key_universe(f.incidents, f.monthly_wide)


def enriched_incidents(f: Feeds) -> DataFrame:
    smap = spatial.station_map(f.incidents, f.stations)
    return enrichment.enrich_incidents(f.incidents, smap, f.monthly_wide, f.region_stats, f.variables)


def incident_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_incidents(_f(spark, data_dir))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.match_coverage(enriched_incidents(_f(spark, data_dir)))


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stations to trust: a quality report per sensor over every delivered row."""
    return sensors.station_health(_f(spark, data_dir).raw_readings)


def antecedent_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain of the seven days before each current incident report of the two authorities."""
    f = _f(spark, data_dir)
    return sensors.antecedent_rain(f.current_incidents, spatial.station_map(f.incidents, f.stations), f.current_readings)


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures per entity as known when the month closed, beside the final ones."""
    f = _f(spark, data_dir)
    return sensors.point_in_time_panel(f.dense_panel, sensors.conditions_as_known(f.readings, f.variables),
                                       sensors.incidents_as_known(clean_incidents(f.raw_incidents)), f.variables)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return profiling.category_counts(f.incidents, spatial.station_map(f.incidents, f.stations))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_categories(_f(spark, data_dir).incidents)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.seasonality(_f(spark, data_dir).incidents)


def type_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.type_month_crosstab(_f(spark, data_dir).incidents)


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.impact_summary(_f(spark, data_dir).incidents)


def top_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_severe(_f(spark, data_dir).incidents)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_profile(_f(spark, data_dir).readings)


def approx_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_reading_profile(_f(spark, data_dir).readings)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_f(spark, data_dir).readings, "value", "variable", 50)


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return profiling.aligned_series(f.region_stats, f.incidents, f.variables)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(aligned_series(spark, data_dir), list(VARIABLES) + ["n_incidents"])


def conditions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conditions_by_type(enriched_incidents(_f(spark, data_dir)))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(enriched_incidents(_f(spark, data_dir)))


def incident_month_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _f(spark, data_dir)
    return profiling.incident_month_contrast(f.entity_stats, f.region_stats, f.incidents)


def observed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir, ("temp",))
    return profiling.observed_balance(f.readings, f.incidents)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrival_audit(_f(spark, data_dir).readings)
