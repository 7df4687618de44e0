"""What single stations deliver: their health, the rain before incidents, and figures as known at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import AUTHORITIES, VARIABLES
from riskloom.functions.parse import month_start, parse_number, parse_timestamp
from riskloom.streaming.tables import latest_per_key

SENSOR = ["variable", "station_code", "sensor_code"]
_DAY_MICROS = 86_400_000_000


def station_health(raw: DataFrame) -> DataFrame:
    """One row per sensor of raw reading rows: repeats, bad fields, corrections and the longest silence.

    The longest silence is found inside each month first and then between the months, so no
    task has to order all times of a busy station.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("k"))
    typed = copies.select(*SENSOR, "k", parse_timestamp("observed_at").alias("ts"), parse_number("value").alias("x"))
    times = typed.groupBy(*SENSOR, "ts").agg(
        F.sum("k").alias("n_rows"), F.sum(F.col("k") - 1).alias("n_repeats"),
        F.sum(F.when(F.col("x").isNull(), F.col("k")).otherwise(0)).alias("n_bad_value"),
        (F.min("x") < F.max("x")).alias("corrected"))
    times = times.withColumns({"month": month_start("ts"), "at": F.unix_micros("ts")})
    inside = Window.partitionBy(*SENSOR, "month").orderBy("at")
    timed = F.col("ts").isNotNull()
    months = times.withColumn("gap", F.col("at") - F.lag("at").over(inside)).groupBy(*SENSOR, "month").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_repeats").alias("n_repeats"),
        F.sum(F.when(timed, 0).otherwise(F.col("n_rows"))).alias("n_bad_time"),
        F.sum("n_bad_value").alias("n_bad_value"), F.count_if(timed & F.col("corrected")).alias("n_corrected"),
        F.sum(F.when(timed, F.col("n_rows") - F.col("n_bad_value")).otherwise(0)).alias("n_usable"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.max("gap").alias("gap"))
    between = F.col("first_at") - F.lag("last_at").over(Window.partitionBy(*SENSOR).orderBy("month"))
    return months.withColumn("between", between).groupBy(*SENSOR).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_repeats").alias("n_repeats"), F.sum("n_bad_time").alias("n_bad_time"),
        F.sum("n_bad_value").alias("n_bad_value"), F.sum("n_corrected").alias("n_corrected"),
        (F.sum("n_usable") / F.sum("n_rows")).alias("usable_share"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        (F.greatest(F.max("gap"), F.max("between")) / _DAY_MICROS).alias("longest_gap_days"))


def antecedent_rain(incidents: DataFrame, smap: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Rain in the ``days`` full days before each incident, where its entity is measured.

    ``incidents`` and ``readings`` hold current versions; ``smap`` names the source entity of each
    entity.  Amounts are summed per sensor and day once; a window is then a handful of days to look
    up by equality, and incidents of one place and day share it.  The day of the incident never counts.
    """
    daily = (readings.filter((F.col("variable") == "prec") & (F.col("value") >= 0) & F.col("entity").isNotNull())
             .groupBy(F.col("entity").alias("source_entity"), F.to_date("ts").alias("day"), "station_code", "sensor_code")
             .agg(F.sum("value").alias("rain"), F.count(F.lit(1)).alias("n")))
    placed = incidents.join(smap.select("entity", "source_entity"), "entity", "left")
    before = F.sequence(F.date_sub("occurred", days), F.date_sub("occurred", 1))
    windows = (placed.select("source_entity", "occurred").dropna().distinct()
               .select("source_entity", "occurred", F.explode(before).alias("day")))
    sensors = (windows.join(daily, ["source_entity", "day"])
               .groupBy("source_entity", "occurred", "station_code", "sensor_code")
               .agg(F.sum("rain").alias("rain"), F.sum("n").alias("n")))
    found = sensors.groupBy("source_entity", "occurred").agg(
        F.avg("rain").alias("rain_mm"), F.sum("n").alias("n_readings"),
        F.count_distinct("station_code").alias("n_stations"))
    return (placed.join(found, ["source_entity", "occurred"], "left").fillna(0, ["n_readings", "n_stations"])
            .select("report_id", "entity", "incident_type", "occurred", "source_entity", "rain_mm", "n_readings",
                    "n_stations"))


def _closing(period):
    """First instant after a month."""
    return F.add_months(period, 1).cast("timestamp")


def conditions_as_known(readings: DataFrame, variables=VARIABLES) -> DataFrame:
    """Monthly mean and count per entity from the versions known at the month's end, and from the last ones.

    ``readings`` are all delivered versions.  Both versions of a reading come from one grouping by
    its key; a correction may also move it to another entity.
    """
    version = F.struct("ingested_at", "value", "entity", "lat", "lon")
    period = month_start("ts")
    both = readings.groupBy("variable", "station_code", "sensor_code", "ts").agg(
        F.max(F.when(F.col("ingested_at") < _closing(period), version)).alias("known"), F.max(version).alias("final"))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}.entity").alias("entity"),
                                         F.col(f"{s}.value").alias("value")) for s in ("known", "final")]))
    rows = both.select("variable", period.alias("period"), sides.alias("s")).select("variable", "period", "s.*")
    aggs = []
    for v in variables:
        for side in ("known", "final"):
            x = F.when((F.col("variable") == v) & (F.col("side") == side), F.col("value"))
            aggs += [F.avg(x).alias(f"{v}_mean_{side}"), F.count(x).alias(f"{v}_n_{side}")]
    return rows.filter(F.col("entity").isNotNull()).groupBy("entity", "period").agg(*aggs)


def incidents_as_known(versions: DataFrame, authorities=AUTHORITIES) -> DataFrame:
    """Monthly incidents per entity by the report versions known at the month's end, and by the last ones.

    ``versions`` are clean report versions of every authority.  A version is the known one of its
    own month if it was published before the month's end and its successor wasn't.
    """
    rows = versions.select("report_id", "updated_at", "authority", "entity", "occurred")
    rows = latest_per_key(rows, ["report_id", "updated_at"], [])
    following = F.lead("updated_at").over(Window.partitionBy("report_id").orderBy("updated_at"))
    end = _closing(F.col("period"))
    rows = rows.withColumns({"period": month_start("occurred"), "following": following})
    known = (F.col("updated_at") < end) & (F.col("following").isNull() | (F.col("following") >= end))
    return (rows.filter(F.col("authority").isin(*authorities) & F.col("entity").isNotNull() & F.col("period").isNotNull())
            .groupBy("entity", "period").agg(F.count_if(known).alias("incidents_known"),
                                             F.count_if(F.col("following").isNull()).alias("incidents_final")))


def point_in_time_panel(panel: DataFrame, conditions: DataFrame, incidents: DataFrame, variables=VARIABLES) -> DataFrame:
    """Every (entity, period) of ``panel`` with its known and final figures; a count without rows is 0."""
    keys = ["entity", "period"]
    counts = ["incidents_known", "incidents_final"]
    figures = [f"{v}_{s}_{side}" for v in variables for side in ("known", "final") for s in ("mean", "n")]
    joined = panel.select(*keys).join(incidents, keys, "left").join(conditions, keys, "left")
    return joined.fillna(0, counts + [c for c in figures if "_n_" in c]).select(*keys, *counts, *figures)
