"""riskloom: Spark-native early-warning analytics over sensor feeds and incident logs.

The package turns raw sensor readings (temperature, rainfall, humidity) and an
incident log into a dense entity-by-month panel, model features, risk states and
tiered alerts.  Every operator takes and returns ``pyspark.sql.DataFrame`` objects
so Catalyst plans the whole chain; models use ``pyspark.ml``.

Sub-packages
------------
``sources``    raw feed schemas, readers and write-once extracts
``functions``  column expressions: text keys, lenient parsing, geodesy, grids
``operators``  DataFrame -> DataFrame building blocks
``plans``      composed jobs taking ``(spark, data_dir)``
``streaming``  incremental, restartable versions of the feed jobs
"""

__all__ = ["config"]
