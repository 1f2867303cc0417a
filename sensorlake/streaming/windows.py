"""Sliding-window statistics maintained from the reading stream with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.ingest import good_readings, parse_records
from sensorlake.sources.log import read_message_stream
from sensorlake.sources.tables import latest_version, overwrite_partitions

WINDOWS = ("sensor_id string, window_start timestamp, window_end timestamp, n long, avg_temperature double, "
           "min_temperature double, max_temperature double, avg_humidity double, batch_id int")


def sliding_window_stats(readings: DataFrame, size: str = "60 seconds",
                         slide: str = "30 seconds", watermark: str | None = "10 minutes") -> DataFrame:
    """Per sensor and window [start, start + size) sliding by ``slide``: n, mean/min/max
    temperature and mean humidity. With a watermark on a stream, state for a
    window is dropped once event time passes its end plus the delay."""
    if watermark:
        readings = readings.withWatermark("ts", watermark)
    w = F.window("ts", size, slide)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("humidity").alias("avg_humidity"))
    return agg.select("sensor_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "n", "avg_temperature",
                      "min_temperature", "max_temperature", "avg_humidity")


def start_sliding_stats(spark: SparkSession, source: str, table: str, checkpoint: str,
                        size: str = "60 seconds", slide: str = "30 seconds",
                        watermark: str = "10 minutes", max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Maintain the window table. The aggregation state lives in the checkpoint; in
    update mode each micro-batch emits the windows it changed, upserted into
    ``table`` by (sensor_id, window_start). Windows still open when a bounded
    run ends therefore hold their final values, and finished windows stop
    changing once the watermark passes them. A record that comes again counts once; its
    id is kept until the watermark has passed all windows it could change."""
    stream = read_message_stream(spark, source, max_files_per_trigger)
    readings = (good_readings(parse_records(stream)).withWatermark("ts", f"{watermark} {size}")
                .dropDuplicates(["row_id", "ts"]))
    stats = sliding_window_stats(readings, size, slide, watermark=None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(int(batch_id))), table,
                             ["batch_id"])

    writer = (stats.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_window_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_version(spark, table, ["sensor_id", "window_start"], "batch_id", WINDOWS).drop("batch_id")
