"""Streaming jobs and the batch jobs around scoring.

Each streaming job here replays the exported log into a landing folder (one
file per slice, in arrival order) and runs its query over it with a file
source, which carries the same envelope columns as the Kafka source. Jobs
that demonstrate recovery stop after two micro-batches and resume from the
checkpoint until the log is drained.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.ml import models as ml
from sensorlake.operators import ingest, labels
from sensorlake.operators.features import FEATURE_COLUMNS, producer_features
from sensorlake.operators.points import pivot_points
from sensorlake.plans.common import messages, points, training
from sensorlake.plans.training import _summary_frame, fit_all, train_models_to
from sensorlake.schemas import DOCUMENT_COLUMNS
from sensorlake.session import run_folder
from sensorlake.sources.log import FILES_PER_SLICE, replay_log
from sensorlake.sources.tables import compact_versions, overwrite_partitions
from sensorlake.streaming import alerts, monitoring, runner, scoring, upserts, windows

SLICES = 10


def _landing(spark: SparkSession, data_dir: str, base: str, slices: int = SLICES) -> str:
    folder = f"{base}/landing"
    replay_log(messages(spark, data_dir), folder, slices)
    return folder


def run_with_restart(start: Callable[..., StreamingQuery], stop_after: int = 2) -> None:
    """Run one micro-batch (one landed slice) per trigger, stop after ``stop_after``
    batches, then restart from the same checkpoint until the source is drained."""
    first = start(max_files_per_trigger=FILES_PER_SLICE, available_now=False, processing_time="2 seconds")
    runner.await_batches(first, stop_after)
    runner.drain(start(max_files_per_trigger=FILES_PER_SLICE, available_now=True,
                       processing_time=None))


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then stream the log through scoring into the document
    table (upsert by row_id) and the console; return the document table."""
    base = run_folder(spark, "scoring")
    model_dir = f"{base}/models"
    train_models_to(spark, data_dir, model_dir)
    source = _landing(spark, data_dir, base, slices=4)
    query = scoring.start_scoring_stream(spark, source, f"{base}/documents", f"{base}/checkpoint",
                                         model_dir=model_dir,
                                         max_files_per_trigger=FILES_PER_SLICE)
    runner.drain(query)
    return scoring.read_documents(spark, f"{base}/documents").select(
        *DOCUMENT_COLUMNS, "anomaly_probability")


def restart_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with placeholders a tenth of the log per micro-batch, stop after the second
    batch, resume from the checkpoint until drained, then replay the last batch;
    return the document table, which must equal one uninterrupted run."""
    base = run_folder(spark, "scoring_restart")
    source = _landing(spark, data_dir, base)
    table, checkpoint = f"{base}/documents", f"{base}/checkpoint"

    def start(**kw):
        return scoring.start_scoring_stream(spark, source, table, checkpoint, placeholder=True,
                                            console=False, **kw)

    run_with_restart(start)
    runner.reopen_last_batch(spark, checkpoint)
    runner.drain(start(max_files_per_trigger=FILES_PER_SLICE, available_now=True))
    return scoring.read_documents(spark, table).select(*DOCUMENT_COLUMNS)


def with_last_offset(records: DataFrame) -> DataFrame:
    """Add ``_top``, the largest offset of the partition: one row each, so that table is sent to
    the records, which stay where they are."""
    top = records.groupBy("partition").agg(F.max("offset").alias("_top"))
    return records.join(F.broadcast(top), "partition")


def overlapping_batches(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records below 60 % of their partition's largest offset, and those from 40 %. The log is cut
    before it is parsed, so a batch parses its own records only, and each once."""
    placed = with_last_offset(log)
    return (placed.where(F.col("offset") < F.col("_top") * 0.6).drop("_top"),
            placed.where(F.col("offset") >= F.col("_top") * 0.4).drop("_top"))


def merge_document_batches(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write a first batch of placeholder-scored documents (offsets below 60 % of their
    partition's largest), then merge an overlapping second batch (from 40 %) by
    row_id, twice, to show the merge is idempotent."""
    first, second = overlapping_batches(messages(spark, data_dir))
    scoring.write_documents(scoring.score_records(first, None), table, 1)
    scoring.write_documents(scoring.score_records(second, None), table, 2)
    scoring.write_documents(scoring.score_records(second, None), table, 2)


def upsert_scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping batches of scored documents by row_id; return the table."""
    table = f"{run_folder(spark, 'documents')}/documents"
    merge_document_batches(spark, data_dir, table)
    return scoring.read_documents(spark, table).select(
        *DOCUMENT_COLUMNS, F.col("batch_id").cast("int"))


def compact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping batches into the document table, then compact it into one
    row per row_id (the version of the last batch), so readers skip version
    resolution; return the compacted table."""
    base = run_folder(spark, "documents")
    merge_document_batches(spark, data_dir, f"{base}/documents")
    compact_versions(spark, f"{base}/documents", ["row_id"], "batch_id", f"{base}/compacted")
    return spark.read.parquet(f"{base}/compacted").select(
        *DOCUMENT_COLUMNS, F.col("batch_id").cast("int"))


def with_predictions(readings: DataFrame, *predictions: DataFrame) -> DataFrame:
    """Readings with separately made predictions, by row_id. Both are as long as the log, so
    they are joined by sorting."""
    for made in predictions:
        readings = readings.join(made.hint("merge"), "row_id", "inner")
    return readings


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with each saved model separately, then join the three prediction
    sets back onto the readings by row_id (inner joins, each row exactly once)."""
    model_dir = f"{run_folder(spark, 'attach')}/models"
    train_models_to(spark, data_dir, model_dir)
    readings = ingest.parse_records(ingest.dedupe_records(messages(spark, data_dir)))
    out = readings.select("row_id", "sensor_id", "ts", "temperature", "humidity",
                          "status_flag", "location")
    for name, column in (("status", "status_prediction"), ("anomaly", "anomaly_prediction"),
                         ("humidity", "humidity_prediction")):
        model = ml.load(f"{model_dir}/{name}")
        preds = ml.predict(model, readings).select("row_id", F.col("prediction").alias(column))
        out = with_predictions(out, preds)
    return out


def train_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models on features recomputed from the log (per sensor), the
    anomaly label computed over those rows; save them and summarise."""
    parsed = ingest.parse_records(ingest.dedupe_records(messages(spark, data_dir)))
    readings = ingest.good_readings(parsed).select(
        "row_id", "sensor_id", "ts", "temperature", "humidity", "partition", "offset")
    feats = producer_features(readings, ["sensor_id"]).select(*FEATURE_COLUMNS)
    labelled = labels.anomaly_label(feats)
    rows = fit_all(labelled, f"{run_folder(spark, 'models_from_log')}")
    return _summary_frame(spark, rows)


def score_points_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: recompute features per sensor from stored readings, score them with the
    three saved models and write the scores partitioned by date."""
    base = run_folder(spark, "backfill")
    model_dir = f"{base}/models"
    train_models_to(spark, data_dir, model_dir)
    wide = (pivot_points(points(spark, data_dir))
            .where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
            .select("sensor_id", "time", "temperature", "humidity"))
    feats = producer_features(wide, ["sensor_id"], time_col="time", tie_breakers=(),
                              time_unit="us", decimals=6)
    scored = ml.score_frame(ml.load_all(model_dir), feats)
    out = scored.select("sensor_id", "time", "hour_of_day", "day_of_week", "temp_change_rate",
                        "humidity_change_rate", "avg_temp_last_5min", "status_prediction",
                        "anomaly_prediction", "humidity_prediction")
    path = f"{base}/scores"
    overwrite_partitions(out.withColumn("date", F.to_date("time")), path, ["date"])
    return spark.read.parquet(path).drop("date")


def latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a keyed table of each sensor's latest reading (with a stop
    and restart); return the table."""
    base = run_folder(spark, "latest")
    source = _landing(spark, data_dir, base)
    table, checkpoint = f"{base}/latest", f"{base}/checkpoint"

    def start(**kw):
        return upserts.start_latest_reading_upsert(spark, source, table, checkpoint, **kw)

    run_with_restart(start)
    return upserts.latest_readings_view(upserts.read_latest_table(spark, table))


def stream_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings above 80 degrees into an alert table (with a stop and restart)."""
    base = run_folder(spark, "alerts")
    source = _landing(spark, data_dir, base)
    table, checkpoint = f"{base}/alerts", f"{base}/checkpoint"

    def start(**kw):
        return upserts.start_temperature_alerts(spark, source, table, checkpoint, **kw)

    run_with_restart(start)
    return upserts.read_alerts(spark, table)


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute windows sliding every 30 s per sensor (10-minute watermark, state
    in the checkpoint); return the window table."""
    base = run_folder(spark, "windows")
    source = _landing(spark, data_dir, base)
    table, checkpoint = f"{base}/windows", f"{base}/checkpoint"

    def start(**kw):
        return windows.start_sliding_stats(spark, source, table, checkpoint, **kw)

    run_with_restart(start)
    return windows.read_window_table(spark, table)


def stream_points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the points folder (with a stop and restart); return the points."""
    base = run_folder(spark, "points_stream")
    source = _landing(spark, data_dir, base)
    folder, checkpoint = f"{base}/points", f"{base}/checkpoint"

    def start(**kw):
        return upserts.start_points_ingest(spark, source, folder, checkpoint, **kw)

    run_with_restart(start)
    runner.reopen_last_batch(spark, checkpoint)
    runner.drain(start(max_files_per_trigger=FILES_PER_SLICE, available_now=True))
    return upserts.read_points(spark, folder).select("row_id", "measurement", "sensor_id", "time",
                                                     "field", "value", "date")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer features maintained per sensor in a stream (with a stop
    and restart); late readings are flagged and get null features."""
    from sensorlake.streaming import features as stream_feats
    base = run_folder(spark, "stream_features")
    source = _landing(spark, data_dir, base)
    table, checkpoint = f"{base}/features", f"{base}/checkpoint"

    def start(**kw):
        return stream_feats.start_stream_features(spark, source, table, checkpoint, **kw)

    run_with_restart(start)
    return stream_feats.read_feature_table(spark, table)


def live_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents, points and rejects current from the log, with placeholder scores (with
    a stop, a restart and a replayed batch); return the points."""
    base = run_folder(spark, "monitoring")
    source = _landing(spark, data_dir, base)

    def start(**kw):
        return monitoring.start_live_monitoring(
            spark, source, f"{base}/points", f"{base}/rejects", f"{base}/checkpoint",
            monitoring.document_table(f"{base}/documents"), placeholder=True, **kw)

    run_with_restart(start)
    runner.reopen_last_batch(spark, f"{base}/checkpoint")
    runner.drain(start(max_files_per_trigger=FILES_PER_SLICE, available_now=True))
    return monitoring.read_points(spark, f"{base}/points")


def live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into the table of alert episodes (with a stop, a restart and a replayed
    batch); return the episodes."""
    base = run_folder(spark, "live_alerts")
    source = _landing(spark, data_dir, base)

    def start(**kw):
        return alerts.start_live_alerts(spark, source, lambda: training(spark, data_dir),
                                        f"{base}/alerts", f"{base}/checkpoint", **kw)

    run_with_restart(start)
    runner.reopen_last_batch(spark, f"{base}/checkpoint")
    runner.drain(start(max_files_per_trigger=FILES_PER_SLICE, available_now=True))
    return alerts.read_live_alerts(spark, f"{base}/alerts")
