"""Shared loaders for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import table_path, use_utc
from sensorlake.sources.log import read_message_log

# Instant of the monthly review: reports look back from here.
REVIEW_AS_OF = "2025-03-31 00:00:00"

MESSAGES = "sensor_messages"
POINTS = "sensor_points"
TRAINING = "training_readings"


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, POINTS))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_message_log(spark, table_path(data_dir, MESSAGES))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, TRAINING))
