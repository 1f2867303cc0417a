"""The hourly table behind the dashboards, refreshed from the points written since the last run.

A folder holds three tables. ``points`` keeps the latest write of each field and ``hourly``
the dashboards' rows, both partitioned by date and run: a run writes the dates anew that
it has points for. ``runs`` lists these dates. It is written last, and readers only look
at what it lists, so a run that failed has changed nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.time import bucket_end
from sensorlake.operators.points import pivot_points
from sensorlake.schemas import READINGS_MEASUREMENT
from sensorlake.sources.tables import overwrite_partitions, read_or_empty

POINTS = ("measurement string, sensor_id string, time timestamp, field string, value double, "
          "write_seq long, date date, run long")
HOURLY = ("sensor_id string, bucket_end timestamp, readings long, temperature double, humidity double, "
          "anomaly_prediction double, humidity_prediction double, anomalies long, "
          "last_reading timestamp, last_write long, date date, run long")
RUNS = "date date, last_write long, run long"
MEANS = ["temperature", "humidity", "anomaly_prediction", "humidity_prediction"]


def refresh_hourly(points: DataFrame, folder: str, threshold: float = 0.8) -> bool:
    """Take in the points written since the last run; False if there are none."""
    spark = points.sparkSession
    runs = read_or_empty(spark, f"{folder}/runs", RUNS).agg(F.max("run"), F.max("last_write")).first()
    number, taken = (runs[0] or 0) + 1, runs[1]
    new = points.where((F.col("measurement") == READINGS_MEASUREMENT) & F.col("sensor_id").isNotNull())
    if taken is not None:
        new = new.where(F.col("write_seq") > taken)
    new = new.select("measurement", "sensor_id", "time", "field", "value", "write_seq",
                     F.to_date("time").alias("date"))
    dates = new.groupBy("date").agg(F.max("write_seq").alias("last_write")).collect()  # a row per day
    if not dates:
        return False
    held = current(spark, folder, "points", POINTS).where(F.col("date").isin([d.date for d in dates]))
    merged = (held.drop("run").unionByName(new)
              .groupBy("measurement", "sensor_id", "time", "field", "date")
              .agg(F.max_by("value", "write_seq").alias("value"), F.max("write_seq").alias("write_seq")))
    run = F.lit(number).cast("long")
    overwrite_partitions(merged.withColumn("run", run), f"{folder}/points", ["date", "run"], gather=False)
    written = spark.read.schema(POINTS).parquet(f"{folder}/points").where(F.col("run") == number)
    overwrite_partitions(hourly_rows(written, threshold).withColumn("run", run), f"{folder}/hourly",
                         ["date", "run"])
    overwrite_partitions(spark.createDataFrame([(*d, number) for d in dates], RUNS), f"{folder}/runs", ["run"])
    return True


def hourly_rows(points: DataFrame, threshold: float) -> DataFrame:
    """Means, anomalies and the last reading and write of each sensor and hour."""
    hour = [F.col("sensor_id"), bucket_end("time", 3600).alias("bucket_end")]
    wide = pivot_points(points)
    score = F.col("anomaly_prediction")
    rows = wide.groupBy(*hour).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in MEANS],
        F.count_if(~F.isnan(score) & (score >= threshold)).alias("anomalies"),
        F.max("time").alias("last_reading"))
    writes = points.groupBy(*hour).agg(F.max("write_seq").alias("last_write"), F.min("date").alias("date"))
    return rows.join(writes, ["sensor_id", "bucket_end"])


def current(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """The table as of the last complete run: each date as the last run wrote it that had points for it."""
    newest = read_or_empty(spark, f"{folder}/runs", RUNS).groupBy("date").agg(F.max("run")).collect()
    parts = [f"{date}/{run}" for date, run in newest]
    return read_or_empty(spark, f"{folder}/{table}", schema).where(
        F.concat_ws("/", F.col("date").cast("string"), F.col("run").cast("string")).isin(parts))


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder, "hourly", HOURLY).drop("date", "run")
