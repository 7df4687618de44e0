"""The shared first steps of every job: read, scope and clean the feeds of a folder.

A folder holds one Parquet table per feed: ``temperature_obs``, ``rainfall_obs``,
``humidity_obs`` and ``incident_reports``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import AUTHORITIES, VARIABLES
from riskloom.operators.cleaning import clean_incidents, clean_readings
from riskloom.operators.panel import dense_panel, panel_base_from, panel_features
from riskloom.operators.scope import extract_incidents, extract_yearly
from riskloom.operators.spatial import station_positions
from riskloom.operators.stats import entity_stats_from_wide, monthly_wide, region_stats_from_wide
from riskloom.session import checkpoint_dir
from riskloom.sources.feeds import read_incidents, read_readings
from riskloom.streaming.feeds import READING_KEY, READING_ORDER, latest_incidents
from riskloom.streaming.tables import latest_per_key


class Feeds:
    """DataFrames over one data folder, built when first asked for."""

    def __init__(self, spark: SparkSession, data_dir: str, variables=VARIABLES):
        self.spark = spark
        self.data_dir = data_dir
        self.variables = tuple(variables)

    @cached_property
    def raw_readings(self) -> DataFrame:
        return read_readings(self.spark, self.data_dir, self.variables)

    @cached_property
    def raw_incidents(self) -> DataFrame:
        return read_incidents(self.spark, self.data_dir)

    @cached_property
    def scoped_readings(self) -> DataFrame:
        return extract_yearly(self.raw_readings)

    @cached_property
    def scoped_incidents(self) -> DataFrame:
        return extract_incidents(self.raw_incidents)

    @cached_property
    def readings(self) -> DataFrame:
        """Clean, in-scope readings."""
        return clean_readings(self.scoped_readings)

    @cached_property
    def spelled_readings(self) -> DataFrame:
        """Clean, in-scope readings whose entity is still as the feed spells it."""
        return clean_readings(self.scoped_readings, place=F.col)

    @cached_property
    def incidents(self) -> DataFrame:
        """Clean, in-scope incidents."""
        return clean_incidents(self.scoped_incidents)

    @cached_property
    def current_readings(self) -> DataFrame:
        """The latest version of each clean reading."""
        return latest_per_key(self.readings, READING_KEY, READING_ORDER)

    @cached_property
    def current_incidents(self) -> DataFrame:
        """The latest version of each report, if it is in scope."""
        return latest_incidents(self.raw_incidents).filter(F.col("authority").isin(*AUTHORITIES))

    @cached_property
    def monthly_wide(self) -> DataFrame:
        """Monthly statistics, stored once: panel, region figures and labels all derive from this small table."""
        checkpoint_dir(self.spark)
        return monthly_wide(self.readings, self.variables).checkpoint()

    @cached_property
    def stations(self) -> DataFrame:
        """Station positions, stored once for all place questions of a job."""
        checkpoint_dir(self.spark)
        return station_positions(self.readings).checkpoint()

    @cached_property
    def entity_stats(self) -> DataFrame:
        return entity_stats_from_wide(self.monthly_wide, self.variables)

    @cached_property
    def region_stats(self) -> DataFrame:
        return region_stats_from_wide(self.monthly_wide, self.variables)

    @cached_property
    def panel_base(self) -> DataFrame:
        return panel_base_from(self.dense_panel, self.monthly_wide, self.region_stats, self.variables)

    @cached_property
    def dense_panel(self) -> DataFrame:
        return dense_panel(self.monthly_wide, self.incidents)

    @cached_property
    def panel_features(self) -> DataFrame:
        return panel_features(self.panel_base, self.variables)
