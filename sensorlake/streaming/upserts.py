"""Keyed and append-only tables maintained from the reading stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.ingest import dedupe_records, good_readings, parse_records
from sensorlake.operators.points import readings_to_points
from sensorlake.sources.log import read_message_stream
from sensorlake.sources.tables import (VersionedTable, latest_version, overwrite_partitions,
                                       read_or_empty, read_version)
from sensorlake.streaming.offsets import joined_ranges, offset_ranges, unread
from sensorlake.streaming.runner import start_batches

ALERT_THRESHOLD = 80.0

LATEST_FIELDS = ["ts", "partition", "offset", "row_id", "temperature", "humidity",
                 "status_flag", "location"]
LATEST = ("sensor_id string, latest struct<ts: timestamp, partition: int, offset: long, row_id: string, "
          "temperature: double, humidity: double, status_flag: int, location: string>, readings long")
ALERTS = ("row_id string, sensor_id string, ts timestamp, temperature double, location string, "
          "arrival timestamp, batch_id int")
POINTS = ("row_id string, sensor_id string, time timestamp, field string, value double, "
          "measurement string, date date, batch_id int")


def new_records(batch: DataFrame, batch_id: int, offsets: VersionedTable) -> tuple[DataFrame, DataFrame]:
    """Records that no earlier micro-batch had, and the ranges of all offsets read by now."""
    known, ranges = offsets.before(batch.sparkSession, batch_id), offset_ranges(batch)
    if known is None:
        return batch, ranges
    return unread(batch, known), joined_ranges(known.unionByName(ranges))


# Latest reading per sensor -------------------------------------------------------------

def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Per sensor: the reading with the greatest (ts, partition, offset) and the number
    of readings. A struct max is order-independent, so batches merge in any order."""
    return readings.groupBy("sensor_id").agg(
        F.max(F.struct(*LATEST_FIELDS)).alias("latest"),
        F.count(F.lit(1)).alias("readings"))


def merge_latest(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch summary into the keyed table: newer readings replace older ones,
    late readings never do, counts add up. The table has one row per sensor."""
    if previous is None:
        return batch
    joined = previous.alias("p").join(batch.alias("b"), "sensor_id", "full_outer")
    return joined.select(
        "sensor_id",
        F.greatest(F.col("p.latest"), F.col("b.latest")).alias("latest"),
        (F.coalesce(F.col("p.readings"), F.lit(0)) + F.coalesce(F.col("b.readings"), F.lit(0)))
        .alias("readings"))


def read_latest_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest version of the keyed table (optionally the newest before a batch id)."""
    newest = read_version(spark, table, "version", before)
    return spark.createDataFrame([], LATEST) if newest is None else newest


def start_latest_reading_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Keep a keyed table of each sensor's latest reading. Batch ``k`` writes version
    ``k`` = merge(version before k, batch k); a re-run of batch k rebuilds the
    same version from the same inputs, so replays change nothing. The ranges of offsets
    read so far are kept in a table beside it, so a record that comes again in a
    later batch counts once."""
    stream = read_message_stream(spark, source, max_files_per_trigger)
    latest, offsets = VersionedTable(table), VersionedTable(f"{table.rstrip('/')}-offsets")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new, ranges = new_records(batch, batch_id, offsets)
        summary = latest_per_sensor(good_readings(parse_records(dedupe_records(new))))
        latest.write(merge_latest(latest.before(batch.sparkSession, batch_id), summary), batch_id)
        offsets.write(ranges, batch_id)

    return start_batches(stream, write_batch, checkpoint, available_now, processing_time)


def latest_readings_view(table: DataFrame) -> DataFrame:
    return table.select("sensor_id", "latest.row_id", "latest.ts", "latest.temperature",
                        "latest.humidity", "latest.status_flag", "latest.location",
                        F.col("readings").cast("bigint").alias("readings"))


# Temperature alerts --------------------------------------------------------------------

def temperature_alerts(parsed: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Good readings strictly above the anomaly temperature threshold."""
    return (good_readings(parsed).where(F.col("temperature") > F.lit(float(threshold)))
            .select("row_id", "sensor_id", "ts", "temperature", "location",
                    F.col("broker_ts").alias("arrival")))


def start_temperature_alerts(spark: SparkSession, source: str, table: str, checkpoint: str,
                             threshold: float = ALERT_THRESHOLD,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Append alerts as readings arrive; each batch owns its ``batch_id`` partition."""
    stream = read_message_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = temperature_alerts(parse_records(dedupe_records(batch)), threshold)
        overwrite_partitions(alerts.withColumn("batch_id", F.lit(int(batch_id))), table,
                             ["batch_id"])

    return start_batches(stream, write_batch, checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Alerts, one per row_id (the latest batch's copy)."""
    return latest_version(spark, table, ["row_id"], "batch_id", ALERTS).drop("batch_id")


# Points ---------------------------------------------------------------------------------

def start_points_ingest(spark: SparkSession, source: str, folder: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append temperature and humidity points of good readings to the points folder,
    partitioned by measurement and date (and the owning micro-batch). Records that an
    earlier micro-batch had are left out, by the ranges of offsets kept beside the folder."""
    stream = read_message_stream(spark, source, max_files_per_trigger)
    offsets = VersionedTable(f"{folder.rstrip('/')}-offsets")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new, ranges = new_records(batch, batch_id, offsets)
        pts = readings_to_points(good_readings(parse_records(dedupe_records(new))))
        overwrite_partitions(pts.withColumn("batch_id", F.lit(int(batch_id))), folder,
                             ["measurement", "date", "batch_id"])
        offsets.write(ranges, batch_id)

    return start_batches(stream, write_batch, checkpoint, available_now, processing_time)


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, folder, POINTS).drop("batch_id")
