"""Jobs that guide those who run the stations, the warnings and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import guidance, spatial
from riskloom.plans.inputs import Feeds
from riskloom.plans.modeling import ModelInputs


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that drift or fail while their values look plausible, by comparison with those around them."""
    return guidance.neighbour_check(Feeds(spark, data_dir).current_readings)


def rain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each kind of incident, the rain of the days before at which a warning works best."""
    feeds = Feeds(spark, data_dir, ("prec",))
    return guidance.rain_triggers(feeds.current_incidents, feeds.current_readings)


def station_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places for new stations, by how much closer they bring measured data to incidents."""
    feeds = Feeds(spark, data_dir)
    measured = spatial.reading_entities(feeds.stations)
    counts = spatial.incident_entity_counts(feeds.current_incidents).join(measured, "entity", "left_anti")
    positions = spatial.incident_places(feeds.incidents, measured).join(counts.select("entity"), "entity", "left_semi")
    return guidance.station_siting(counts, positions, spatial.station_centroids(feeds.stations))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features have moved since training, month by month, to tell when stored models need retraining."""
    inputs = ModelInputs(spark, data_dir)
    features = [name for name in inputs.feature_names if name not in guidance.CALENDAR]
    return guidance.feature_drift(inputs.model_rows, inputs.cutoff, features)
