"""For those who decide on alerts: probabilities that match how often incidents follow, and a monthly bulletin."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import ALERT_LEVELS, VARIABLES


def calibrate(rows: DataFrame, score: str = "posterior") -> DataFrame:
    """Add ``calibrated``: the non-decreasing function of ``score`` closest to the labels of train rows.

    ``rows`` has label and split ('train' or 'test').  Equal scores are averaged before the fit, so
    its size depends on how many scores differ.  Between train scores the function is linear, outside
    them it is constant; without train rows it is null.
    """
    train = (rows.filter((F.col("split") == "train") & F.col(score).isNotNull()).groupBy(score)
             .agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("n")))
    if train.isEmpty():
        return rows.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol=score, labelCol="share", weightCol="n", predictionCol="calibrated").fit(train)
    return model.transform(rows)


def alert_bulletin(alerts: DataFrame, rows: DataFrame, variables=VARIABLES) -> DataFrame:
    """The latest month's alert of each place: what changed, for how long, and what supports it.

    ``alerts`` has one row per entity and period with level and alert_score; ``rows`` are the model
    rows with their label and the reading count ``<variable>_n`` of each variable, null without readings.
    """
    order = F.array(*[F.lit(name) for name, _ in reversed(ALERT_LEVELS)])
    month = F.year("period") * 12 + F.month("period")
    own = Window.partitionBy("entity").orderBy("_month")
    on = F.col("level") != "none"
    # Months of one unbroken run of alerts share the difference of month and position.
    runs = alerts.withColumn("_month", month).withColumns({
        "_on": on, "_run": F.col("_month") - F.row_number().over(Window.partitionBy("entity", on).orderBy("_month")),
        "previous_level": F.when(F.lag("_month").over(own) == F.col("_month") - 1, F.lag("level").over(own))})
    length = F.count(F.lit(1)).over(Window.partitionBy("entity", "_on", "_run"))
    runs = runs.withColumn("months_on_alert", F.when(F.col("_on"), length).otherwise(0).cast("int"))
    latest = alerts.agg(F.max("period")).first()[0]
    past = (alerts.filter(F.col("period") < F.lit(latest)).join(rows.select("entity", "period", "label"), ["entity", "period"])
            .groupBy("level").agg(F.avg("label").cast("double").alias("past_hit_rate")))
    counts = [F.col(f"{v}_n") for v in variables]
    data = rows.select("entity", "period", F.array_compact(F.array(*[F.when(n.isNotNull(), F.lit(v)) for v, n in zip(variables, counts)]))
                       .alias("own_variables"), sum(F.coalesce(n, F.lit(0)) for n in counts).cast("bigint").alias("n_readings"))
    step = F.array_position(order, F.col("level")) - F.array_position(order, F.col("previous_level"))
    change = F.when(step.isNull(), "new").when(step > 0, "raised").when(step < 0, "lowered").otherwise("same")
    return (runs.filter(F.col("period") == F.lit(latest)).join(data, ["entity", "period"], "left")
            .join(F.broadcast(past), "level", "left")  # one row per level
            .select("entity", "period", "level", "alert_score", "previous_level", change.alias("change"), "months_on_alert",
                    F.coalesce("own_variables", F.array().cast("array<string>")).alias("own_variables"),
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"), "past_hit_rate"))
