"""Raw feed schemas, readers and write-once extracts.

Every field of a feed is read as text, except the arrival stamps; the cleaning
operators parse them.  Declaring the schema keeps the plan independent of the
data and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import INCIDENT_TABLE, READING_TABLES

READING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "station_code", "sensor_code", "observed_at", "value", "unit",
        "station_name", "region", "entity", "lat", "lon")]
    + [T.StructField("ingested_at", T.TimestampType())]
)

INCIDENT_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in (
        "authority", "occurred_at", "entity", "incident_type", "families_affected",
        "homes_destroyed", "homes_damaged", "injured", "deaths", "lat", "lon", "notes")]
    + [T.StructField("updated_at", T.TimestampType())]
)

# Microsecond timestamps survive a CSV round trip only with an explicit format.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Nulls are written as this token so that empty texts and missing fields stay apart.
CSV_NULL = "\\N"

# Rows in one file of an extract.
EXTRACT_ROWS = 1_000_000

READING_COLUMNS = ["variable"] + [f.name for f in READING_SCHEMA.fields]
OPTIONAL_READING_COLUMNS = ("lat", "lon", "station_code")
OPTIONAL_INCIDENT_COLUMNS = ("families_affected", "homes_destroyed", "homes_damaged", "injured", "deaths", "lat", "lon",
                             "notes")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType, optional) -> DataFrame:
    """Select the declared columns in order; absent ``optional`` columns become typed NULLs, others are an error."""
    present = set(df.columns)
    missing = [name for name in schema.fieldNames() if name not in present and name not in optional]
    if missing:
        raise ValueError(f"the feed lacks required columns: {', '.join(missing)}")
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_reading_table(spark: SparkSession, path: str, variable: str, fmt: str = "parquet") -> DataFrame:
    """One reading feed, tagged with its variable, with the declared all-text schema."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, schema=READING_SCHEMA, multiLine=True, escape='"',
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                             timestampFormat=CSV_TIMESTAMP_FORMAT, nullValue=CSV_NULL)
    else:
        raw = spark.read.parquet(path)
    return _conform(raw, READING_SCHEMA, OPTIONAL_READING_COLUMNS).select(F.lit(variable).alias("variable"), "*")


def read_readings(spark: SparkSession, data_dir: str, variables=None, fmt: str = "parquet") -> DataFrame:
    """The reading feeds as one long table with a ``variable`` column.

    The union is by column name, so a feed lacking an optional column yields
    NULL there.  Repeated rows are kept.
    """
    variables = variables or tuple(READING_TABLES)
    frames = []
    for var in variables:
        ext = "csv" if fmt == "csv" else "parquet"
        path = os.path.join(data_dir, f"{READING_TABLES[var]}.{ext}")
        frames.append(read_reading_table(spark, path, var, fmt))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_slices(slices: list[DataFrame]) -> DataFrame:
    """Append yearly slices of tagged reading rows (with ``variable`` and ``year``) by column name.

    The columns of a slice may come in any order; an optional one that it lacks is null in its
    rows.  Every row stays, repeated ones too, with its values as they are.
    """
    tags = [T.StructField("variable", T.StringType()), T.StructField("year", T.IntegerType())]
    schema = T.StructType(tags + READING_SCHEMA.fields)
    return reduce(DataFrame.unionByName, [_conform(s, schema, OPTIONAL_READING_COLUMNS) for s in slices])


def read_incidents(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The incident log with its declared schema (text fields, typed id and stamp)."""
    if fmt == "csv":
        raw = spark.read.csv(os.path.join(data_dir, f"{INCIDENT_TABLE}.csv"), header=True, schema=INCIDENT_SCHEMA,
                             multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False, timestampFormat=CSV_TIMESTAMP_FORMAT,
                             nullValue=CSV_NULL)
    else:
        raw = spark.read.parquet(table_path(data_dir, INCIDENT_TABLE))
    return _conform(raw, INCIDENT_SCHEMA, OPTIONAL_INCIDENT_COLUMNS)


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended: a folder of a stopped write has no success marker."""
    path = os.path.join(path, "_SUCCESS")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_extract(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Write a headed CSV extract once: a finished extract is left untouched, the rest of a
    stopped write is replaced, and an empty source writes nothing.  Returns True when it wrote."""
    spark = df.sparkSession
    if _finished(spark, path):
        return False
    if skip_empty and df.isEmpty():
        return False
    # Fields may hold line breaks, so one task reads a whole file: files are kept small.
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("maxRecordsPerFile", EXTRACT_ROWS).option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("nullValue", CSV_NULL).csv(path))
    return True


def load_raw_feeds(spark: SparkSession, data_dir: str, extract_dir: str | None = None) -> DataFrame:
    """All reading rows tagged by variable, every column unchanged.

    With ``extract_dir`` each source (the three reading feeds and the incident
    log) is also kept as a write-once, headed CSV extract.
    """
    readings = read_readings(spark, data_dir)
    if extract_dir is not None:
        for var, name in READING_TABLES.items():
            write_extract(readings.filter(F.col("variable") == var).drop("variable"),
                          os.path.join(extract_dir, f"{name}.csv"))
        write_extract(read_incidents(spark, data_dir), os.path.join(extract_dir, f"{INCIDENT_TABLE}.csv"))
    return readings.select(*READING_COLUMNS)
