"""Running totals over sampled ranges, silhouettes on samples, and decompositions beyond U+FFFF."""

from pyspark.sql import functions as F

from riskloom.functions.text import normalize_key
from riskloom.operators.clustering import sampled_silhouette, silhouette
from riskloom.operators.prefix import running_total


def test_running_total_is_exact_for_many_distinct_keys_without_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.lit(1).alias("one"))
        last = running_total(rows, "key", "one", "total").agg(F.max("total"), F.countDistinct("total")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(last) == (400_000, 400_000)


def test_sampled_silhouette_with_all_points_is_exact(spark):
    points = spark.createDataFrame([("a", [0.0], 0), ("b", [1.0], 0), ("c", [2.5], 0), ("d", [5.0], 1), ("e", [7.0], 1)],
                                   "entity string, scaled array<double>, cluster int")
    assert abs(sampled_silhouette(points).first()["silhouette"] - silhouette(points).first()["silhouette"]) < 1e-12


def test_names_decompose_beyond_the_first_plane(spark):
    row = spark.createDataFrame([("\U0001D401ogotá",)], "name string").select(normalize_key("name")).first()
    assert row[0] == "BOGOTA"
