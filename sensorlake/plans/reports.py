"""Time-series reports over the point store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import analytics
from sensorlake.operators.points import pivot_points as _pivot
from sensorlake.operators.points import scan_points as _scan
from sensorlake.plans.common import REVIEW_AS_OF, points


def pivot_points(spark: SparkSession, data_dir: str,
                 measurement: str = "sensor_data") -> DataFrame:
    """Wide rows (one per sensor and time) from the long point export, latest write wins."""
    return _pivot(points(spark, data_dir), measurement)


def scan_points(spark: SparkSession, data_dir: str, measurement: str = "sensor_data",
                start="2025-03-10 00:00:00", stop="2025-03-17 00:00:00",
                filters: dict | None = None) -> DataFrame:
    """One measurement over a half-open range with tag filters (site_00 by default)."""
    if filters is None:
        filters = {"site": "site_00", "sensor_id": None}
    return _scan(points(spark, data_dir), measurement, start, stop, filters)


def sensor_stats(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF,
                 hours: float = 24) -> DataFrame:
    """Per-sensor statistics over the last day."""
    return analytics.sensor_stats(points(spark, data_dir), as_of, hours)


def sensor_trends(spark: SparkSession, data_dir: str, sensor_id: str | None = None,
                  as_of=REVIEW_AS_OF, hours: float = 24, resolution: str = "15m") -> DataFrame:
    """15-minute forward-filled trends of every sensor (or one) over the last day."""
    return analytics.sensor_trends(points(spark, data_dir), sensor_id, as_of, hours, resolution)


def anomalies(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF, hours: float = 24,
              threshold: float = 0.8, limit: int = 100) -> DataFrame:
    """The newest 100 anomalous readings of the last day."""
    return analytics.anomalies(points(spark, data_dir), as_of, hours, threshold, limit)


def newest_n_per_sensor(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF,
                        hours: float = 24, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The newest 5 anomalous readings of each sensor in the last day."""
    return analytics.newest_n_per_sensor(points(spark, data_dir), as_of, hours, threshold, n)


def sensor_locations(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF,
                     days: float = 7) -> DataFrame:
    """Latest located position of each sensor seen in the last week."""
    return analytics.sensor_locations(points(spark, data_dir), as_of, days)


COMPARED_SENSORS = ["sensor_0", "sensor_1", "sensor_2", "no_such_sensor"]


def historical_comparison(spark: SparkSession, data_dir: str, sensor_ids=None,
                          as_of=REVIEW_AS_OF, days: float = 7,
                          field: str = "temperature") -> DataFrame:
    """Hourly temperature of a few sensors over the last week, side by side."""
    ids = COMPARED_SENSORS if sensor_ids is None else sensor_ids
    return analytics.historical_comparison(points(spark, data_dir), ids, as_of, days, field)


def pack_series(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF, days: float = 7,
                field: str = "temperature") -> DataFrame:
    """Every sensor's hourly series of the last week as parallel arrays."""
    return analytics.packed_series(points(spark, data_dir), as_of, days, field)


def sensor_correlation(spark: SparkSession, data_dir: str, sensor_id: str | None = None,
                       as_of=REVIEW_AS_OF, days: float = 7) -> DataFrame:
    """Correlations between hourly means of each sensor over the last week."""
    return analytics.sensor_correlation(points(spark, data_dir), sensor_id, as_of, days)
