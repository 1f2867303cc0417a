"""Jobs over the message log: decoding, ingestion, quality and bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.geo import parse_location as _parse_location
from sensorlake.functions.scores import (ANOMALY_MULTIPLIER, HUMIDITY_MULTIPLIER,
                                         STATUS_MULTIPLIER, placeholder_unit)
from sensorlake.operators import ingest, quality, registry
from sensorlake.operators.features import (COMPUTED_FEATURES, FEATURE_COLUMNS,
                                           producer_features)
from sensorlake.operators.points import readings_to_points
from sensorlake.plans.common import messages
from sensorlake.schemas import READING_COLUMNS, READING_FIELDS
from sensorlake.session import run_folder
from sensorlake.sources.tables import overwrite_partitions, read_or_empty, write_table
from sensorlake.streaming import offsets

# Offsets that each load of the log has brought.
LOADED = "topic string, partition int, first long, last long, load string"


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the log, parsed, with diagnostics (see ``ingest.parse_records``)."""
    return ingest.parse_records(ingest.dedupe_records(messages(spark, data_dir)))


def good_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.good_readings(parsed_log(spark, data_dir))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log records as text (partition, offset, key and value), copies kept."""
    return ingest.decode_envelope(messages(spark, data_dir))


def dedupe_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) with the number of copies it had."""
    return ingest.count_copies(messages(spark, data_dir))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets and broker times covered per topic partition."""
    return quality.offset_ranges(messages(spark, data_dir))


def ingest_log(log: DataFrame, readings_path: str, rejects_path: str,
               load: str | None = None) -> str:
    """Parse a load of the log and write it: readings (bad ones flagged) partitioned by UTC
    reading date, and bad records to the quarantine table. Both are also
    partitioned by ``load`` (default: a hash of the offset ranges), so replaying
    the same offsets overwrites its own output. Records that another load has
    brought already are left out, so an overlapping replay changes nothing either.

    They are told by the ranges of offsets of each load, which a third table beside the
    readings keeps, so stored readings are not read again. A load writes its ranges
    last: one that failed is repeated before other loads of the same offsets."""
    load = load or offsets.load_id(log)
    ranges_path = f"{readings_path.rstrip('/')}-offsets"
    others = read_or_empty(log.sparkSession, ranges_path, LOADED).where(F.col("load") != load)
    new = offsets.unread(log, offsets.joined_ranges(others.drop("load")))
    parsed = ingest.parse_records(ingest.dedupe_records(new))
    number = F.lit(load).alias("load")
    overwrite_partitions(parsed.select(*READING_COLUMNS, "topic", F.to_date("ts").alias("date"), number),
                         readings_path, ["date", "load"])
    overwrite_partitions(ingest.message_rejects(parsed, "topic").select("*", number), rejects_path, ["load"])
    overwrite_partitions(offsets.offset_ranges(new).select("*", number), ranges_path, ["load"])
    return load


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into the readings and quarantine tables; return the readings table."""
    base = run_folder(spark, "ingest")
    ingest_log(messages(spark, data_dir), f"{base}/readings", f"{base}/rejects")
    schema = parsed_log(spark, data_dir).select(*READING_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{base}/readings").select(*READING_COLUMNS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: bad records with raw text, a reason and the wrong fields."""
    return ingest.message_rejects(parsed_log(spark, data_dir))


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric coordinates of every ingested reading's location text."""
    parsed = parsed_log(spark, data_dir)
    lat, lon = _parse_location("location")
    return parsed.select("row_id", "location", lat.alias("latitude"), lon.alias("longitude"))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings -> keyed JSON messages: key = sensor id bytes, value = the 11 reading fields
    (timestamp as epoch milliseconds; null fields are left out)."""
    fields = []
    for name, _ in READING_FIELDS:
        if name == "timestamp":
            fields.append(F.unix_millis("ts").alias("timestamp"))
        else:
            fields.append(F.col(name))
    value = F.to_json(F.struct(*fields))
    return readings.select("row_id", F.encode("sensor_id", "UTF-8").alias("key"),
                           F.encode(value, "UTF-8").alias("value"))


def json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good readings re-encoded as keyed JSON messages for the topic."""
    parsed = parsed_log(spark, data_dir).where(~F.col("bad"))
    return encode_readings(parsed)


def placeholder_scores_frame(readings: DataFrame) -> DataFrame:
    """Deterministic stand-in predictions for readings, marked ``score_source='placeholder'``."""
    def u(multiplier):
        return placeholder_unit("offset", "partition", multiplier)

    return readings.select(
        "row_id", u(STATUS_MULTIPLIER).alias("status_prediction"),
        u(ANOMALY_MULTIPLIER).alias("anomaly_prediction"),
        (F.col("humidity") + u(HUMIDITY_MULTIPLIER) * 5.0 - 2.5).alias("humidity_prediction"),
        F.lit("placeholder").alias("score_source"))


def placeholder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores for every ingested record."""
    return placeholder_scores_frame(parsed_log(spark, data_dir))


def compute_features(spark: SparkSession, data_dir: str,
                     slice_seconds: int | str | None = None) -> DataFrame:
    """Producer features recomputed per sensor from the log."""
    readings = good_readings(spark, data_dir).select(
        "row_id", "sensor_id", "ts", "temperature", "humidity", "partition", "offset")
    return producer_features(readings, ["sensor_id"], slice_seconds=slice_seconds).select(
        *FEATURE_COLUMNS)


def global_features(spark: SparkSession, data_dir: str,
                    slice_seconds: int | str | None = None) -> DataFrame:
    """Producer features over all sensors as one sequence."""
    readings = good_readings(spark, data_dir).select(
        "row_id", "sensor_id", "ts", "temperature", "humidity", "partition", "offset")
    return producer_features(readings, [], slice_seconds=slice_seconds).select(*FEATURE_COLUMNS)


def feature_skew_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily check of the features that producers send (scoring uses them) against those
    recomputed from the log (training uses them)."""
    sent = {name: f"sent_{name}" for name in COMPUTED_FEATURES}
    readings = good_readings(spark, data_dir).select(
        "sensor_id", "ts", "temperature", "humidity", "partition", "offset",
        *[F.col(name).alias(column) for name, column in sent.items()])
    return quality.feature_skew_daily(producer_features(readings, ["sensor_id"]), sent)


def flag_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same sensor, and by how much."""
    return quality.flag_late_readings(good_readings(spark, data_dir))


def ingestion_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reading-to-arrival delay percentiles per arrival hour."""
    return quality.ingestion_latency(parsed_log(spark, data_dir))


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per arrival minute and the busiest second of each minute."""
    return quality.throughput_per_minute(ingest.dedupe_records(messages(spark, data_dir)))


def quality_report(parsed: DataFrame) -> DataFrame:
    late = quality.flag_late_readings(ingest.good_readings(parsed))
    return quality.message_quality_daily(parsed, late)


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality counts of the log, appended per day to a quality table (a rerun
    replaces the days it covers)."""
    path = f"{run_folder(spark, 'quality')}/daily"
    report = write_table(quality_report(parsed_log(spark, data_dir)), path, ["date"])
    return report.select("date", "records", "null_value", "not_json", "wrong_type",
                         "no_timestamp", "no_location", "bad_location", "late")


def sensor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The devices behind the log; ids that differ only in case or outer spaces are one device."""
    return registry.sensor_registry(good_readings(spark, data_dir))


def active_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and approximate distinct sensors per UTC day."""
    return quality.active_sensors_daily(good_readings(spark, data_dir))


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good readings stored as temperature and humidity points, partitioned by
    measurement and date; returns the stored points."""
    path = f"{run_folder(spark, 'points')}/points"
    pts = readings_to_points(good_readings(spark, data_dir))
    return write_table(pts, path, ["measurement", "date"]).select(
        "row_id", "measurement", "sensor_id", "time", "field", "value", "date")
