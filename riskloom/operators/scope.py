"""Scoping of the raw feeds: which authorities and which region and years count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import AUTHORITIES, FIRST_YEAR, LAST_YEAR, REGION
from riskloom.functions.parse import parse_timestamp
from riskloom.functions.text import normalize_code


def extract_incidents(incidents: DataFrame, authorities=AUTHORITIES) -> DataFrame:
    """Incident rows of the given authorities, matched after upper-casing and trimming.

    The authority comes back in its cleaned form; other columns are unchanged and
    repeated rows are kept.
    """
    code = normalize_code("authority")
    return incidents.withColumn("authority", code).filter(F.col("authority").isin(*authorities))


def extract_yearly(readings: DataFrame, region: str = REGION, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """Reading rows of one region whose parsed time lies in [first_year, last_year + 1).

    The range is tested on the raw text: parsable times sort as text in the order of
    time, and a test of the text reaches the Parquet scan as a pushed filter.
    """
    lo, hi = dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1)
    out = (readings
           .filter((F.col("region") == region)
                   & (F.col("observed_at") >= str(lo))
                   & (F.col("observed_at") < str(hi))
                   & parse_timestamp("observed_at").isNotNull())
           .withColumn("year", F.substring("observed_at", 1, 4).cast("int")))
    cols = [c for c in readings.columns if c != "variable"]
    return out.select("variable", "year", *cols)
