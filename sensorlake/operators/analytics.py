"""The six time-series reports over wide readings (see ``operators.points.pivot_points``).

Every report takes an explicit ``as_of`` (default now) so a result can be
reproduced, and returns an empty frame with the usual schema when nothing
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import format_location
from sensorlake.functions.time import bucket_start, interval_seconds
from sensorlake.operators.points import lookback, wide_readings
from sensorlake.operators.timeseries import (bucket_means, correlations, densify, forward_fill,
                                             pack_series)
from sensorlake.schemas import READING_POINT_FIELDS

HOUR = 3600


def sensor_stats(points: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Per sensor over the last ``hours``: reading count, mean of hourly means of
    temperature, humidity and anomaly score, last reading time and its location.

    Hourly means first (one partial aggregation), then one row per sensor; the
    latest location rides along through both steps with ``max_by`` on time.
    """
    start, stop = lookback(as_of, hours=hours)
    wide = wide_readings(points, start, stop)
    hourly = (wide.groupBy("sensor_id", bucket_start("time", HOUR).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.avg("temperature").alias("t"), F.avg("humidity").alias("h"),
                   F.avg("anomaly_prediction").alias("a"),
                   F.max("time").alias("last"),
                   F.max_by("latitude", "time").alias("lat"),
                   F.max_by("longitude", "time").alias("lon")))
    stats = hourly.groupBy("sensor_id").agg(
        F.sum("n").alias("reading_count"), F.avg("t").alias("avg_temperature"),
        F.avg("h").alias("avg_humidity"), F.avg("a").alias("avg_anomaly_score"),
        F.max("last").alias("last_reading"),
        F.max_by("lat", "last").alias("lat"), F.max_by("lon", "last").alias("lon"))
    return stats.select("sensor_id", F.col("reading_count").cast("bigint"), "avg_temperature",
                        "avg_humidity", "avg_anomaly_score", "last_reading",
                        format_location("lat", "lon").alias("location"))


def sensor_trends(points: DataFrame, sensor_id: str | None = None, as_of=None,
                  hours: float = 24, resolution: str = "15m") -> DataFrame:
    """Bucketed, forward-filled temperature, humidity and anomaly-score series of one
    sensor, or of every sensor in one pass when ``sensor_id`` is None."""
    seconds = interval_seconds(resolution)
    start, stop = lookback(as_of, hours=hours)
    wide = wide_readings(points, start, stop, sensor_ids=sensor_id)
    means = bucket_means(wide.withColumnRenamed("anomaly_prediction", "anomaly_score"),
                         ["sensor_id"], ["temperature", "humidity", "anomaly_score"],
                         seconds, stop)
    dense = densify(means, ["sensor_id"], start, stop, seconds)
    filled = forward_fill(dense, ["sensor_id"], "bucket_end",
                          ["temperature", "humidity", "anomaly_score"])
    return filled.select("sensor_id", "bucket_end", "temperature", "humidity", "anomaly_score")


def _anomaly_rows(points, as_of, hours, threshold):
    start, stop = lookback(as_of, hours=hours)
    wide = wide_readings(points, start, stop)
    return wide.where(F.col("anomaly_prediction") >= F.lit(float(threshold)))


def _anomaly_columns():
    return [F.col("temperature"), F.col("humidity"), F.col("anomaly_prediction"),
            format_location("latitude", "longitude").alias("location"),
            F.col("status_flag").cast("int").alias("status_flag")]


def anomalies(points: DataFrame, as_of=None, hours: float = 24, threshold: float = 0.8,
              limit: int = 100) -> DataFrame:
    """Newest readings whose anomaly score reaches ``threshold``, at most ``limit`` overall
    (newest first, ties by sensor). Planned as a top-k: each task keeps its best
    ``limit`` rows before the single merge."""
    rows = _anomaly_rows(points, as_of, hours, threshold)
    top = rows.orderBy(F.col("time").desc(), F.col("sensor_id").asc()).limit(int(limit))
    return top.select("sensor_id", F.col("time").alias("timestamp"), *_anomaly_columns())


def newest_n_per_sensor(points: DataFrame, as_of=None, hours: float = 24,
                        threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The anomaly list limited per sensor: each sensor's ``n`` newest qualifying readings.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a busy sensor ships at most ``n`` rows per task.
    """
    rows = _anomaly_rows(points, as_of, hours, threshold)
    w = Window.partitionBy("sensor_id").orderBy(F.col("time").desc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(n))
    return ranked.select("sensor_id", F.col("time").alias("timestamp"),
                         F.col("rank").cast("int"), *_anomaly_columns())


def sensor_locations(points: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Each sensor's latest reading in the last ``days``, kept only when that reading has
    valid coordinates (an older located reading does not stand in)."""
    start, stop = lookback(as_of, days=days)
    wide = wide_readings(points, start, stop)
    cols = ["latitude", "longitude", "status_flag", "temperature", "humidity"]
    latest = wide.groupBy("sensor_id").agg(
        F.max("time").alias("last_reading"), *[F.max_by(c, "time").alias(c) for c in cols])
    valid = (F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    return latest.where(valid).select(
        "sensor_id", "latitude", "longitude", "last_reading",
        F.col("status_flag").cast("int").alias("status_flag"),
        F.col("temperature").alias("current_temperature"),
        F.col("humidity").alias("current_humidity"))


def _check_field(field: str) -> str:
    if field not in READING_POINT_FIELDS:
        raise ValueError(f"unknown field {field!r}; expected one of {READING_POINT_FIELDS}")
    return field


def hourly_series(points: DataFrame, sensor_ids=None, as_of=None, days: float = 7,
                  field: str = "temperature") -> DataFrame:
    """Hourly means of one field over the range, one row per hour bucket for each sensor
    with data; empty hours stay null (no fill). ``sensor_ids=None`` means all."""
    field = _check_field(field)
    start, stop = lookback(as_of, days=days)
    wide = wide_readings(points, start, stop, sensor_ids=sensor_ids)
    means = (bucket_means(wide.select("sensor_id", "time", F.col(field).alias("value")),
                          ["sensor_id"], ["value"], HOUR, stop)
             .where(F.col("value").isNotNull()))
    dense = densify(means, ["sensor_id"], start, stop, HOUR)
    return dense.select("sensor_id", "bucket_end", "value")


def historical_comparison(points: DataFrame, sensor_ids, as_of=None, days: float = 7,
                          field: str = "temperature") -> DataFrame:
    """Hourly mean of one field for the listed sensors, side by side; gaps stay null and
    sensors without data give no rows."""
    return hourly_series(points, list(sensor_ids), as_of, days, field)


def packed_series(points: DataFrame, as_of=None, days: float = 7,
                  field: str = "temperature") -> DataFrame:
    """Each sensor's hourly series as parallel ``timestamps`` / ``values`` arrays."""
    series = hourly_series(points, None, as_of, days, field)
    return pack_series(series, ["sensor_id"], "bucket_end", "value")


CORRELATION_PAIRS = {
    "temperature_humidity": ("temperature", "humidity"),
    "temperature_anomaly": ("temperature", "anomaly_prediction"),
    "humidity_anomaly": ("humidity", "anomaly_prediction"),
    "humidity_prediction_accuracy": ("humidity", "humidity_prediction"),
}


def sensor_correlation(points: DataFrame, sensor_id: str | None = None, as_of=None,
                       days: float = 7) -> DataFrame:
    """Four Pearson correlations per sensor over its hourly means (hours without rows
    dropped); null when fewer than two hours pair up or a side is constant."""
    start, stop = lookback(as_of, days=days)
    wide = wide_readings(points, start, stop, sensor_ids=sensor_id)
    cols = ["temperature", "humidity", "anomaly_prediction", "humidity_prediction"]
    hourly = bucket_means(wide, ["sensor_id"], cols, HOUR, stop)
    return correlations(hourly, ["sensor_id"], CORRELATION_PAIRS).select(
        "sensor_id", *CORRELATION_PAIRS.keys())
