"""Alert episodes of live readings, kept current in a table.

A folder holds three tables, each partitioned by the micro-batch that wrote it, so a batch
that runs again replaces its own rows. ``readings`` keeps each reading with its
judgement, ``episodes`` the versions of every episode, and ``clock`` the newest reading time.
A batch works out anew only the episodes that its readings can change: those near
them in time, however late the readings are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.alerts import SLICE_SECONDS, judged_episodes
from sensorlake.operators.ingest import dedupe_records, good_readings, parse_records
from sensorlake.operators.labels import anomaly_label
from sensorlake.operators.sequences import with_slice
from sensorlake.sources.log import read_message_stream
from sensorlake.sources.tables import newest_rows, overwrite_partitions, read_or_empty
from sensorlake.streaming.runner import start_batches

READINGS = ("sensor_id string, ts timestamp, temperature double, anomalous boolean, broker_ts timestamp, "
            "partition int, offset long, date date, batch_id long")
EPISODES = ("sensor_id string, first_alert timestamp, last_alert timestamp, alerts long, "
            "max_temperature double, longest_run long, batch_id long")
CLOCK = "newest timestamp, batch_id long"
KEY = ["sensor_id", "first_alert"]
ARRIVAL = ["broker_ts", "partition", "offset"]


def start_live_alerts(spark: SparkSession, source: str | DataFrame, training: Callable[[], DataFrame],
                      folder: str, checkpoint: str, gap_seconds: int = 1800,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Judge readings against the training statistics and keep each sensor's episodes current.

    ``training()`` returns the training table. It is called for every micro-batch, so newer
    statistics hold from the next batch on. Of a sensor's readings of one time the last
    that arrived counts. ``gap_seconds`` is the quiet time that ends an episode.
    """
    stream = read_message_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(int(batch_id)).cast("long").alias("batch_id")
        good = good_readings(parse_records(dedupe_records(batch)))
        judged = anomaly_label(good, stats_from=training()).select(
            "sensor_id", "ts", "temperature", (F.col("is_temp_anomaly") == 1).alias("anomalous"), *ARRIVAL,
            F.to_date("ts").alias("date"), number)
        overwrite_partitions(judged, f"{folder}/readings", ["date", "batch_id"])
        session = batch.sparkSession
        held = read_or_empty(session, f"{folder}/readings", READINGS).where(F.col("batch_id") <= batch_id)
        new = held.where(F.col("batch_id") == batch_id)
        known = read_or_empty(session, f"{folder}/episodes", EPISODES).where(F.col("batch_id") < batch_id)
        changed = changed_episodes(held, new, newest_rows(known, KEY, "batch_id"), gap_seconds)
        overwrite_partitions(changed.select("*", number), f"{folder}/episodes", ["batch_id"])
        overwrite_partitions(new.agg(F.max("ts").alias("newest")).select("newest", number),
                             f"{folder}/clock", ["batch_id"])

    return start_batches(stream, write_batch, checkpoint, available_now, processing_time)


def changed_episodes(held: DataFrame, new: DataFrame, known: DataFrame, gap_seconds: int) -> DataFrame:
    """Episodes that the ``new`` readings among those ``held`` can change, as they are now.

    Those of ``known`` that are no longer there, as they were merged or their readings replaced,
    come back with 0 alerts.
    """
    width = min(SLICE_SECONDS, gap_seconds)
    reach = -(-gap_seconds // width)

    def slices(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last)).alias("_slice")

    def slice_of(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (width * 1_000_000))

    touched = with_slice(new, "ts", width).select("sensor_id", "_slice").distinct()
    around = touched.select("sensor_id", slices(F.col("_slice") - reach, F.col("_slice") + reach)).distinct()
    spread = known.where("alerts > 0").select("*", slices(slice_of(F.col("first_alert")),
                                                          slice_of(F.col("last_alert"))))
    # An episode is affected as soon as one of its slices is near a new reading.
    affected = spread.join(around, ["sensor_id", "_slice"], "left_semi").select(*KEY).distinct()
    whole = spread.join(affected, KEY).select("sensor_id", "_slice")
    needed = around.union(whole).distinct()

    days = (needed.select(F.explode(F.array(*[F.to_date(F.timestamp_seconds((F.col("_slice") + end) * width))
                                              for end in (0, 1)])).alias("date")).distinct())
    dates = [row.date for row in days.collect()]  # of the batch's readings, late ones included
    readings = (with_slice(held.where(F.col("date").isin(dates)), "ts", width)
                .join(needed, ["sensor_id", "_slice"], "left_semi").groupBy("sensor_id", "ts")
                .agg(F.max(F.struct(*ARRIVAL, "temperature", "anomalous")).alias("last"))
                .select("sensor_id", "ts", "last.temperature", "last.anomalous"))
    gone = affected.withColumn("_was", F.lit(True))
    return judged_episodes(readings, gap_seconds).join(gone, KEY, "full_outer").select(
        *KEY, "last_alert", F.coalesce("alerts", F.lit(0)).alias("alerts"), "max_temperature", "longest_run")


def read_live_alerts(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """The episodes; one is closed when the newest reading of all comes after its quiet time."""
    newest = read_or_empty(spark, f"{folder}/clock", CLOCK).agg(F.max("newest").alias("newest")).scalar()
    rows = newest_rows(read_or_empty(spark, f"{folder}/episodes", EPISODES), KEY, "batch_id")
    over = F.unix_micros(newest) >= F.unix_micros("last_alert") + gap_seconds * 1_000_000
    return rows.where("alerts > 0").drop("batch_id").withColumn("closed", over)
