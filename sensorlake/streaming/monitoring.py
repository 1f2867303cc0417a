"""One stream behind the dashboards: scored documents, time-series points and rejects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.geo import parse_location
from sensorlake.operators.ingest import (dedupe_records, good_readings, message_rejects,
                                         parse_records)
from sensorlake.operators.points import readings_to_points
from sensorlake.schemas import READING_POINT_FIELDS
from sensorlake.sources.log import read_message_stream
from sensorlake.sources.tables import overwrite_partitions
from sensorlake.streaming.scoring import (load_models_or_placeholder, score_readings, to_documents,
                                          write_documents)

ARRIVAL = ("broker_ts", "partition", "offset")
POINT_KEY = ("measurement", "sensor_id", "time", "date")

DocumentSink = Callable[[DataFrame, int], None]


def document_table(table: str) -> DocumentSink:
    """Documents go to a Parquet table (see ``scoring.read_documents``)."""
    return lambda docs, batch_id: write_documents(docs, table, batch_id)


def scored_points(scored: DataFrame) -> DataFrame:
    """Points of scored readings: measures, flag, scores and valid coordinates. The anomaly
    score is the probability of an anomaly. Columns of the arrival order stay."""
    latitude, longitude = parse_location("location")
    rows = (scored.withColumn("anomaly_prediction", F.col("anomaly_probability"))
            .withColumns({"latitude": latitude, "longitude": longitude}))
    return readings_to_points(rows, READING_POINT_FIELDS, keep=ARRIVAL).where("value is not null")


def start_live_monitoring(spark: SparkSession, source: str | DataFrame, points: str, rejects: str,
                          checkpoint: str, write_documents: DocumentSink,
                          model_dir: str | None = None, placeholder: bool = False,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over records from a live topic, or over files landing in a folder.

    Every micro-batch is parsed and scored once. Its documents go to ``write_documents(docs,
    batch_id)``, which should upsert by ``row_id`` (``document_table``, or
    ``tables.search_index_writer``); its points to ``points`` by measurement and date; its
    bad records to ``rejects``. Each batch owns its partitions, so a re-run replaces them.
    """
    models = load_models_or_placeholder(model_dir, placeholder)
    stream = read_message_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_readings(parse_records(dedupe_records(batch)), models).persist()
        number = F.lit(int(batch_id))
        try:
            write_documents(to_documents(scored), batch_id)
            # A batch covers few dates, so its points need not be moved to get few files.
            overwrite_partitions(scored_points(good_readings(scored)).withColumn("batch_id", number),
                                 points, ["measurement", "date", "batch_id"], gather=False)
            overwrite_partitions(message_rejects(scored).withColumn("batch_id", number),
                                 rejects, ["batch_id"])
        finally:
            scored.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """The points, one per sensor, time and field: the one that arrived last wins.

    All fields of a sensor and time are compared in one row, so a reading is moved once, not
    once for each of its points.
    """
    arrived = F.struct(*ARRIVAL, "row_id", "value")
    newest = [F.max(F.when(F.col("field") == name, arrived)).alias(name) for name in READING_POINT_FIELDS]
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("newest"))
                       for name in READING_POINT_FIELDS])
    return (spark.read.parquet(folder).groupBy(*POINT_KEY).agg(*newest)
            .select(*POINT_KEY, F.inline(fields)).where("newest is not null")
            .select("newest.row_id", "measurement", "sensor_id", "time", "field", "newest.value", "date"))
