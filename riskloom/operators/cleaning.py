"""Typed, canonical readings and incidents from scoped raw rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import IMPACT_COLUMNS, SEVERITY_WEIGHTS
from riskloom.functions.parse import parse_count, parse_date, parse_number, parse_timestamp
from riskloom.functions.text import normalize_code, normalize_key, normalize_type

CLEAN_READING_COLUMNS = ["variable", "station_code", "sensor_code", "ts", "value", "entity", "lat", "lon",
                         "ingested_at"]


def typed_readings(scoped: DataFrame, place=normalize_key) -> DataFrame:
    """Parse time, value and coordinates and make the entity from its text with ``place``; no row dropped."""
    return scoped.select(
        "variable", "station_code", "sensor_code",
        parse_timestamp("observed_at").alias("ts"),
        parse_number("value").alias("value"),
        place("entity").alias("entity"),
        parse_number("lat").alias("lat"),
        parse_number("lon").alias("lon"),
        "ingested_at",
    )


def clean_readings(scoped: DataFrame, place=normalize_key) -> DataFrame:
    """Typed readings without the rows lacking a time or a value.

    Null entities, sentinels and outliers stay; repeated rows are kept.  ``place`` makes the canonical
    entity; with ``F.col`` it stays as the feed spells it.
    """
    return typed_readings(scoped, place).filter(F.col("ts").isNotNull() & F.col("value").isNotNull())


def reading_drop_counts(scoped: DataFrame) -> DataFrame:
    """Per variable: rows read and rows dropped for lacking a time or a value."""
    t = typed_readings(scoped)
    bad = F.col("ts").isNull() | F.col("value").isNull()
    return t.groupBy("variable").agg(F.count(F.lit(1)).alias("n_read"), F.count_if(bad).alias("n_dropped"))


def severity(weights: dict[str, float] = SEVERITY_WEIGHTS, present=None):
    """Weighted sum of impact count columns; an absent column counts as 0."""
    terms = [F.lit(w) * F.col(c) for c, w in weights.items() if present is None or c in present]
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def clean_incidents(scoped: DataFrame) -> DataFrame:
    """Typed incidents with canonical entity and type, counts (bad values 0) and severity.

    No row is dropped; repeated rows are kept.
    """
    counts = [parse_count(c).alias(c) for c in IMPACT_COLUMNS]
    typed = scoped.select(
        "report_id",
        normalize_code("authority").alias("authority"),
        parse_date("occurred_at").alias("occurred"),
        normalize_key("entity").alias("entity"),
        normalize_type("incident_type").alias("incident_type"),
        *counts,
        parse_number("lat").alias("lat"),
        parse_number("lon").alias("lon"),
        "updated_at",
    )
    cols = typed.columns
    out = typed.withColumn("severity", severity())
    return out.select(*cols[:10], "severity", *cols[10:])


def key_dictionary(raw_columns: list[DataFrame]) -> DataFrame:
    """One row per distinct raw entity text (null included) with its canonical key."""
    raws = reduce(lambda a, b: a.union(b), [df.select(F.col("entity").alias("raw")) for df in raw_columns])
    return raws.distinct().select("raw", normalize_key("raw").alias("key"))


def type_dictionary(incidents: DataFrame) -> DataFrame:
    """One row per distinct raw incident type (null included): canonical type and row count."""
    return (incidents.groupBy(F.col("incident_type").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
            .select("raw", normalize_type("raw").alias("type"), "n"))


def severity_by_type(clean: DataFrame) -> DataFrame:
    """Per cleaned type (null its own group): count, total, mean, exact median and max of severity."""
    return clean.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("severity").alias("total"),
        F.avg("severity").alias("mean"),
        F.median("severity").alias("median"),
        F.max("severity").alias("max"),
    )
