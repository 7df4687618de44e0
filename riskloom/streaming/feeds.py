"""Incremental maintenance of current readings, incidents, monthly statistics and flags.

The feeds arrive as streams of row versions: re-deliveries, corrections and
late rows.  Each micro-batch is merged into a keyed table of current versions
(latest ``ingested_at`` / ``updated_at`` wins), and only the aggregates whose
groups the batch changed are recomputed and upserted: those of its rows and those
of the versions they replace, as a correction may move a row to another group.  A
group that lost all its rows keeps a row with count 0, which readers leave out.
Progress lives in the Structured Streaming checkpoint, and every batch's effect is
an idempotent merge, so a restart after a stop replays at most the last batch with
the same result: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import AUTHORITIES, INCIDENT_TABLE, READING_TABLES, REGION
from riskloom.functions.parse import month_start, parse_number, parse_timestamp
from riskloom.operators.anomalies import flag_anomalies
from riskloom.operators.cleaning import clean_incidents, clean_readings
from riskloom.operators.joins import bounded_broadcast
from riskloom.operators.scope import extract_yearly
from riskloom.operators.stats import entity_stats_from_wide, monthly_wide
from riskloom.session import checkpoint_dir
from riskloom.sources.feeds import INCIDENT_SCHEMA, READING_COLUMNS, READING_SCHEMA
from riskloom.streaming.tables import KeyedTable, is_folder, latest_per_key, same_key

READING_KEY = ["variable", "station_code", "sensor_code", "ts"]
READING_ORDER = ["ingested_at", "value"]


def _month_key(ts: str = "ts"):
    """Partition value yyyymm as an int, so that reading the table back infers the same type."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def clean_batch(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) rows of a batch of raw reading rows tagged by variable.

    In-scope rows are typed as in cleaning; region rows whose time or value does
    not parse are set aside as they came, with the reason, instead of being dropped silently.
    """
    reason = (F.when(parse_timestamp("observed_at").isNull(), F.lit("unparsable time"))
              .when(parse_number("value").isNull(), F.lit("unparsable value")))
    arrived = F.coalesce(_month_key("ingested_at"), F.lit(0)).alias("arrived")
    quarantined = (raw.filter(F.col("region") == REGION).select(*READING_COLUMNS, reason.alias("reason"), arrived)
                   .filter(F.col("reason").isNotNull()))
    return clean_readings(extract_yearly(raw)).withColumn("month", _month_key()), quarantined


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Rows set aside, each different one once, however often its batch is merged."""
    return KeyedTable(spark, path, READING_COLUMNS, ["reason"], ["variable", "arrived"])


def readings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, READING_KEY, READING_ORDER, ["variable", "month"])


def merge_readings(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Merge raw reading rows into the current-readings table."""
    valid, bad = clean_batch(raw)
    quarantine_table(spark, quarantine_path).upsert(bad)
    readings_table(spark, table_path).upsert(valid)


def reading_upsert(spark: SparkSession, data_dir: str, out_dir: str, batches: int = 1) -> DataFrame:
    """Merge the three reading feeds into the current-readings table, in ``batches`` slices of arrival time."""
    from riskloom.sources.feeds import read_readings

    raw = read_readings(spark, data_dir)
    table = os.path.join(out_dir, "current_readings")
    quarantine = os.path.join(out_dir, "quarantine")
    if batches <= 1:
        merge_readings(spark, raw, table, quarantine)
    else:
        raw = raw.withColumn("_t", F.unix_micros(F.col("ingested_at")))
        cuts = raw.approxQuantile("_t", [i / batches for i in range(1, batches)], 0.0)
        edges = [None] + cuts + [None]
        for lo, hi in zip(edges[:-1], edges[1:]):
            part = raw
            if lo is not None:
                part = part.filter(F.col("_t") > lo)
            if hi is not None:
                part = part.filter(F.col("_t") <= hi)
            merge_readings(spark, part.drop("_t"), table, quarantine)
    cols = ["variable", "station_code", "sensor_code", "ts", "value", "entity", "lat", "lon", "ingested_at"]
    return spark.read.parquet(table).select(*cols)


# ---------------------------------------------------------------- incidents

def incidents_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["report_id"], ["updated_at"], ["bucket"])


def latest_incidents(raw: DataFrame, buckets: int = 16) -> DataFrame:
    """The latest version of each report in a batch, cleaned; no authority filter."""
    clean = clean_incidents(raw).withColumn("bucket", F.pmod(F.xxhash64("report_id"), F.lit(buckets)).cast("int"))
    return latest_per_key(clean, ["report_id"], ["updated_at"])


def incident_upsert(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    from riskloom.sources.feeds import read_incidents

    table = os.path.join(out_dir, "current_incidents")
    incidents_table(spark, table).upsert(latest_incidents(read_incidents(spark, data_dir)))
    cols = ["report_id", "authority", "occurred", "entity", "incident_type", "families_affected", "homes_destroyed",
            "homes_damaged", "injured", "deaths", "severity", "lat", "lon", "updated_at"]
    return spark.read.parquet(table).select(*cols)


# ---------------------------------------------------------------- streams

#: Batches in which waiting files are merged.  Each batch may rewrite the whole table, so their number must not
#: grow with the files; with two, a stop costs half of the work.
BACKLOG_BATCHES = 2


def _file_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A stream over the Parquet files of one feed in a folder (``name.parquet`` or ``name/`` parts)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if is_folder(spark, path):
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, -(-files // BACKLOG_BATCHES))).parquet(path)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reading feeds as one stream with a declared schema, tagged by variable."""
    out = None
    for var, name in READING_TABLES.items():
        s = _file_stream(spark, data_dir, name, READING_SCHEMA).select(F.lit(var).alias("variable"), "*")
        out = s if out is None else out.unionByName(s)
    return out


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _merge_stream_batch(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Merge a micro-batch of readings; returns variable, month and entity of all groups it changes."""
    valid, bad = clean_batch(raw)
    quarantine_table(spark, os.path.join(out_dir, "quarantine")).upsert(bad)
    table = readings_table(spark, os.path.join(out_dir, "current_readings"))
    changed = table.changed_groups(valid, ["variable", "month", "entity"],
                                   os.path.join(out_dir, "_changed_readings", str(batch_id)))
    table.upsert(valid)
    return changed


def reading_stream_monthly(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Monthly entity statistics over current reading versions, maintained batch by batch."""
    keys = ["variable", "period", "entity"]
    current = readings_table(spark, os.path.join(out_dir, "current_readings"))
    stats = KeyedTable(spark, os.path.join(out_dir, "monthly_stats"), keys, ["version"], ["variable"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _merge_stream_batch(spark, batch, out_dir, batch_id).filter(F.col("entity").isNotNull())
        rows = current.read()
        if rows is None:
            return
        rows = rows.join(bounded_broadcast(changed), ["variable", "month", "entity"], "left_semi")
        period = F.to_date(F.concat(F.col("month").cast("string"), F.lit("01")), "yyyyMMdd").alias("period")
        fresh = (changed.select("variable", period, "entity")
                 .join(entity_stats_from_wide(monthly_wide(rows)), keys, "left")
                 .fillna(0, "n").withColumn("version", F.lit(batch_id).cast("bigint")))
        stats.upsert(fresh)

    _run(_reading_stream(spark, data_dir), handle, os.path.join(out_dir, "_progress_monthly"))
    return (spark.read.parquet(stats.path).filter(F.col("n") > 0)
            .select(*keys, "mean", "std", "min", "max", "n"))


def stream_anomaly_flags(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Anomaly flags of current readings, recomputed for every entity a batch changes.

    The table is partitioned by station, which a correction never changes, so each reading has one place.
    """
    current = readings_table(spark, os.path.join(out_dir, "current_readings"))
    flags = KeyedTable(spark, os.path.join(out_dir, "flags"), READING_KEY, ["version"], ["variable", "bucket"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _merge_stream_batch(spark, batch, out_dir, batch_id).select("variable", "entity").distinct()
        rows = current.read()
        if rows is None:
            return
        rows = rows.join(bounded_broadcast(changed), same_key(rows, changed, ["variable", "entity"]), "left_semi")
        flags.upsert(flag_anomalies(rows).select(
            *READING_KEY, "value", "entity", "z", "is_anomaly", F.lit(batch_id).cast("bigint").alias("version"),
            F.pmod(F.xxhash64("station_code"), F.lit(64)).cast("int").alias("bucket")), distinct_keys=True)

    _run(_reading_stream(spark, data_dir), handle, os.path.join(out_dir, "_progress_flags"))
    return spark.read.parquet(flags.path).select(*READING_KEY, "value", "entity", "z", "is_anomaly")


def incident_stream_counts(spark: SparkSession, data_dir: str, out_dir: str,
                           authorities=AUTHORITIES) -> DataFrame:
    """Monthly incident counts per entity over the current version of each report."""
    keys = ["entity", "period"]
    current = incidents_table(spark, os.path.join(out_dir, "current_incidents"))
    counts = KeyedTable(spark, os.path.join(out_dir, "incident_counts"), keys, ["version"], ["bucket"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(spark)
        latest = latest_incidents(batch).checkpoint()
        changed = current.changed_groups(latest, ["entity", "occurred"],
                                         os.path.join(out_dir, "_changed_incidents", str(batch_id)))
        current.upsert(latest)
        rows = current.read()
        if rows is None:
            return
        changed = changed.select("entity", month_start("occurred").alias("period")).dropna().distinct()
        found = (rows.filter(F.col("authority").isin(*authorities))
                 .select("entity", month_start("occurred").alias("period"))
                 .join(bounded_broadcast(changed), keys, "left_semi")
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_incidents")))
        counts.upsert(changed.join(found, keys, "left").fillna(0, "n_incidents").withColumns({
            "version": F.lit(batch_id).cast("bigint"),
            "bucket": F.pmod(F.xxhash64("entity"), F.lit(16)).cast("int")}))

    stream = _file_stream(spark, data_dir, INCIDENT_TABLE, INCIDENT_SCHEMA)
    _run(stream, handle, os.path.join(out_dir, "_progress_incidents"))
    return spark.read.parquet(counts.path).filter(F.col("n_incidents") >= 1).select(*keys, "n_incidents")
