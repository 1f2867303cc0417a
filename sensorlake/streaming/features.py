"""Producer features maintained incrementally in a stream.

A table beside the features keeps the recent readings of each sensor: its last one and
those of the trailing 5 minutes before it. A micro-batch is put behind them, and the
features of both are computed as in batch jobs, cut by sensor and time slice, so no
task holds all readings of a busy sensor. A reading older than the last one already
seen is flagged ``late``, gets null features and changes no later ones. For input
ordered across micro-batches (rows of one millisecond in one batch) the result equals
``operators.features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.time import day_of_week, hour_of_day
from sensorlake.operators.features import FIVE_MINUTES_MS, producer_features, status_flag
from sensorlake.operators.ingest import dedupe_records, good_readings, parse_records
from sensorlake.sources.log import read_message_stream
from sensorlake.sources.tables import VersionedTable, overwrite_partitions
from sensorlake.streaming.runner import start_batches

FEATURES = ("row_id string, sensor_id string, ts timestamp, temperature double, "
            "humidity double, hour_of_day int, day_of_week int, temp_change_rate double, "
            "humidity_change_rate double, avg_temp_last_5min double, status_flag int, "
            "late boolean")
RECENT = ("row_id string, sensor_id string, ts timestamp, temperature double, humidity double, "
          "partition int, offset long")
RECENT_COLUMNS = ["row_id", "sensor_id", "ts", "temperature", "humidity", "partition", "offset"]
ORDER = ["ts", "partition", "offset"]


def last_places(readings: DataFrame) -> DataFrame:
    """The place in order of each sensor's last reading."""
    return readings.groupBy("sensor_id").agg(F.max(F.struct(*ORDER)).alias("_last"))


def mark_late(readings: DataFrame, recent: DataFrame) -> DataFrame:
    """Add ``late``: whether the sensor has a recent reading at the same place in order or after it."""
    late = F.coalesce(F.struct(*ORDER) <= F.col("_last"), F.lit(False))
    return readings.join(last_places(recent), "sensor_id", "left").withColumn("late", late).drop("_last")


def continued_features(marked: DataFrame, recent: DataFrame) -> DataFrame:
    """Features of new readings that continue the recent ones."""
    on_time = marked.where("not late").drop("late").withColumn("_new", F.lit(True))
    known = recent.withColumn("_new", F.lit(False))
    fresh = producer_features(on_time.unionByName(known), ["sensor_id"]).where("_new")
    nothing = F.lit(None).cast("double")
    late = marked.where("late").select(
        "*", hour_of_day(F.col("ts")).alias("hour_of_day"), day_of_week(F.col("ts")).alias("day_of_week"),
        nothing.alias("temp_change_rate"), nothing.alias("humidity_change_rate"),
        nothing.alias("avg_temp_last_5min"), status_flag("temperature").alias("status_flag"))
    return (fresh.drop("_new").withColumn("late", F.lit(False)).unionByName(late)
            .drop("partition", "offset"))


def still_recent(marked: DataFrame, recent: DataFrame, frame_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Readings that features of later ones may need."""
    rows = recent.unionByName(marked.where("not late").drop("late"))
    age = F.unix_millis("_last.ts") - F.unix_millis("ts")
    return rows.join(last_places(rows), "sensor_id").where(age <= frame_ms).select(*RECENT_COLUMNS)


def start_stream_features(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Maintain the feature table; each micro-batch owns its ``batch_id`` partition and its
    version of the recent readings, so a repeated batch gives the same rows."""
    stream = read_message_stream(spark, source, max_files_per_trigger)
    kept = VersionedTable(f"{table.rstrip('/')}-recent")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recent = kept.before(batch.sparkSession, batch_id)
        if recent is None:
            recent = batch.sparkSession.createDataFrame([], RECENT)
        readings = good_readings(parse_records(dedupe_records(batch))).select(*RECENT_COLUMNS)
        marked = mark_late(readings, recent).persist()
        try:
            overwrite_partitions(continued_features(marked, recent).withColumn(
                "batch_id", F.lit(int(batch_id))), table, ["batch_id"])
            kept.write(still_recent(marked, recent), batch_id)
        finally:
            marked.unpersist()

    return start_batches(stream, write_batch, checkpoint, available_now, processing_time)


def read_feature_table(spark: SparkSession, table: str) -> DataFrame:
    """Features, one row per reading: that of the first batch that had it, as a record that
    comes again is late by then."""
    first = Window.partitionBy("row_id").orderBy("batch_id")
    return (spark.read.schema(f"{FEATURES}, batch_id int").parquet(table)
            .withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank", "batch_id"))
