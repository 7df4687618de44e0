"""Jobs that maintain current tables and aggregates incrementally from the feeds.

Each run writes into a fresh folder under the session's checkpoint folder and
returns the resulting table; pass ``out_dir`` to keep state across runs (a
second run over the same folder resumes from its stream checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import work_dir
from riskloom.streaming import feeds


def reading_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.reading_upsert(spark, data_dir, out_dir or work_dir(spark, "reading_upsert"))


def incident_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.incident_upsert(spark, data_dir, out_dir or work_dir(spark, "incident_upsert"))


def reading_stream_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.reading_stream_monthly(spark, data_dir, out_dir or work_dir(spark, "reading_stream"))


def stream_anomaly_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.stream_anomaly_flags(spark, data_dir, out_dir or work_dir(spark, "anomaly_stream"))


def incident_stream_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feeds.incident_stream_counts(spark, data_dir, out_dir or work_dir(spark, "incident_stream"))
