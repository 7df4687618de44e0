"""Jobs of the preparation stage: scoping, cleaning, monthly statistics and the panel.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import FIRST_YEAR, LAST_YEAR, VARIABLES
from riskloom.operators import cleaning, panel
from riskloom.operators.anomalies import anomaly_rate as _anomaly_rate
from riskloom.operators.anomalies import flag_spelled_anomalies
from riskloom.operators.scope import extract_yearly as extract
from riskloom.operators.stats import entity_stats_from_wide, monthly_wide, region_stats_from_wide
from riskloom.plans.inputs import Feeds
from riskloom.session import work_dir
from riskloom.sources import feeds as feed_io

ENTITY_KEYS = ("entity", "period")


def extract_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows of the two regional authorities, authority cleaned."""
    return Feeds(spark, data_dir).scoped_incidents


def extract_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows of the main region and the scoped years, tagged by variable."""
    return Feeds(spark, data_dir).scoped_readings


def union_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly slices of the three reading feeds, appended by column name; each slice reads its own year only."""
    slices = [extract(feed_io.read_readings(spark, data_dir, [variable]), first_year=year, last_year=year)
              for variable in VARIABLES for year in range(FIRST_YEAR, LAST_YEAR + 1)]
    return feed_io.union_slices(slices)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw entity texts of all four feeds with their canonical key."""
    f = Feeds(spark, data_dir)
    return cleaning.key_dictionary([f.raw_readings, f.raw_incidents])


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw incident types with their canonical form and row count."""
    return cleaning.type_dictionary(Feeds(spark, data_dir).raw_incidents)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, in-scope readings."""
    return Feeds(spark, data_dir).readings


def reading_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and dropped per variable while cleaning readings."""
    return cleaning.reading_drop_counts(Feeds(spark, data_dir).scoped_readings)


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, in-scope incidents with severity."""
    return Feeds(spark, data_dir).incidents


def severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity summary per cleaned incident type."""
    return cleaning.severity_by_type(Feeds(spark, data_dir).incidents)


def load_raw_feeds(spark: SparkSession, data_dir: str, extract_dir: str | None = None) -> DataFrame:
    """All reading rows tagged by variable; raw extracts kept write-once in ``extract_dir``."""
    out = extract_dir or work_dir(spark, "raw_extracts")
    return feed_io.load_raw_feeds(spark, data_dir, out)


def scan_csv(spark: SparkSession, data_dir: str, extract_dir: str | None = None) -> DataFrame:
    """Reading rows read back from headed CSV extracts of the feeds (written first when absent)."""
    out = extract_dir or work_dir(spark, "raw_extracts")
    feed_io.load_raw_feeds(spark, data_dir, out)
    return feed_io.read_readings(spark, out, fmt="csv").select(*feed_io.READING_COLUMNS)


def monthly_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).entity_stats


def monthly_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).region_stats


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with its entity mean, std, z and anomaly flag."""
    flagged = flag_spelled_anomalies(Feeds(spark, data_dir).spelled_readings)
    return flagged.select("variable", "station_code", "ts", "value", "entity", "entity_mean", "entity_std", "z",
                          "is_anomaly")


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomaly_rate(flag_spelled_anomalies(Feeds(spark, data_dir).spelled_readings))


def prepare_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and flag the feeds, write the prepared tables as Parquet and return the monthly entity stats.

    Written under ``out_dir``: ``incidents`` (clean, with severity), ``readings``
    (anomaly-flagged, partitioned by variable), ``entity_stats`` and
    ``region_stats`` (partitioned by variable; skipped when empty) and
    ``dropped`` (rows dropped per variable).
    """
    out_dir = out_dir or work_dir(spark, "prepared")
    f = Feeds(spark, data_dir)
    f.incidents.write.mode("overwrite").parquet(os.path.join(out_dir, "incidents"))
    flagged, readings_path = flag_spelled_anomalies(f.spelled_readings), os.path.join(out_dir, "readings")
    flagged.write.mode("overwrite").partitionBy("variable").parquet(readings_path)
    cleaning.reading_drop_counts(f.scoped_readings).write.mode("overwrite").parquet(os.path.join(out_dir, "dropped"))
    wide_path = os.path.join(out_dir, "monthly_wide")
    # The written readings are typed already, so the statistics need not parse the feeds again.
    readings = spark.read.schema(flagged.schema).parquet(readings_path)
    monthly_wide(readings, f.variables).write.mode("overwrite").parquet(wide_path)
    wide = spark.read.parquet(wide_path)
    ent, reg = entity_stats_from_wide(wide, f.variables), region_stats_from_wide(wide, f.variables)
    for stats, name in ((ent, "entity_stats"), (reg, "region_stats")):
        if not stats.isEmpty():
            stats.write.mode("overwrite").partitionBy("variable").parquet(os.path.join(out_dir, name))
    return ent


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).dense_panel


def fallback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return panel.fallback_join(f.dense_panel, f.entity_stats, f.region_stats, f.variables)


def panel_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).panel_base


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).panel_features


def _feature_subset(spark: SparkSession, data_dir: str, suffixes) -> DataFrame:
    f = Feeds(spark, data_dir)
    cols = [f"{v}_mean_{s}" for v in f.variables for s in suffixes]
    return f.panel_features.select(*ENTITY_KEYS, *cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_subset(spark, data_dir, ("lag1", "lag2", "lag3"))


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_subset(spark, data_dir, ("roll3", "roll6"))


def panel_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_subset(spark, data_dir, ("z",))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_subset(spark, data_dir, ("rank",))


def label_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).panel_features.select(*ENTITY_KEYS, "label_lag1", "label_lag2")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.calendar_features(Feeds(spark, data_dir).monthly_wide.select("period").distinct())
