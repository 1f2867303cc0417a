"""Monitoring reports over the point store (the data behind dashboard panels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import alerts, coverage, dashboard
from sensorlake.operators import monitoring as mon
from sensorlake.operators.device_health import with_latest_reports
from sensorlake.operators.points import lookback, pivot_points, time_range
from sensorlake.operators.points import union_measurements as _union
from sensorlake.plans.common import REVIEW_AS_OF, points
from sensorlake.session import run_folder
from sensorlake.sources.tables import overwrite_partitions


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_points(points(spark, data_dir))


def threshold_status(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF) -> DataFrame:
    """Current temperature and humidity of each sensor against fixed limits."""
    return mon.threshold_status(_wide(spark, data_dir), as_of)


def geo_grid(spark: SparkSession, data_dir: str, cell_degrees: float = 10.0) -> DataFrame:
    """Heat-map cells of 10 degrees."""
    return mon.geo_grid(_wide(spark, data_dir), cell_degrees)


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity band of each anomalous reading."""
    return mon.anomaly_severity(_wide(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly measured against predicted humidity per sensor."""
    return mon.actual_vs_predicted(_wide(spark, data_dir))


def anomaly_timeline(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Hourly temperature per sensor with anomalous hours marked."""
    return mon.anomaly_timeline(_wide(spark, data_dir), threshold)


def reading_histogram(spark: SparkSession, data_dir: str, field: str = "temperature",
                      lo: float = 0.0, hi: float = 100.0, bins: int = 20) -> DataFrame:
    """Distribution of temperature in 5-degree bins."""
    return mon.reading_histogram(_wide(spark, data_dir), field, lo, hi, bins)


def anomaly_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the anomaly score with each environmental factor."""
    return mon.anomaly_factors(_wide(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                  gap_seconds: int = 1800) -> DataFrame:
    """Alert episodes separated by 30 quiet minutes."""
    return alerts.alert_history(_wide(spark, data_dir), threshold, gap_seconds)


def alert_investigation(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                        gap_seconds: int = 1800) -> DataFrame:
    """Context of each alert episode: the last normal reading before it, the recovery after
    it, and how many other sensors were alerting meanwhile."""
    episodes = alerts.episode_context(_wide(spark, data_dir), threshold, gap_seconds)
    path = f"{run_folder(spark, 'alerts')}/episodes"
    episodes.write.parquet(path)
    return alerts.with_other_sensors(spark.read.parquet(path))


def anomaly_runs(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                 min_length: int = 2) -> DataFrame:
    """Runs of at least two consecutive anomalous readings per sensor."""
    return mon.anomaly_runs(_wide(spark, data_dir), threshold, min_length)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and AUC of the anomaly score against the status flag."""
    return mon.roc_curve(spark, _wide(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count/mean/min/max per sensor and field, written partitioned by date (a
    rerun replaces the dates it covers); returns the stored rollup."""
    path = f"{run_folder(spark, 'rollup')}/hourly"
    rollup = mon.hourly_rollup(_wide(spark, data_dir))
    overwrite_partitions(rollup.withColumn("date", mon.rollup_date()), path, ["date"])
    return spark.read.parquet(path).select("sensor_id", "bucket_end", "field", "n", "mean",
                                           "min", "max")


def union_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows of both measurements stacked by column name."""
    return _union(points(spark, data_dir))


def format_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """'lat, lon' text of every wide reading."""
    return mon.location_text(_wide(spark, data_dir))


def wide_readings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise wide readings once, partitioned by UTC date (a rerun replaces the dates
    it covers), so dashboards read pruned dates instead of re-pivoting the points."""
    path = f"{run_folder(spark, 'wide')}/readings"
    wide = _wide(spark, data_dir).withColumn("date", F.to_date("time"))
    overwrite_partitions(wide, path, ["date"])
    return spark.read.parquet(path)


def sensor_gaps_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, first/last reading and the longest silence."""
    return mon.daily_gaps(_wide(spark, data_dir))


def device_health_latest(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF) -> DataFrame:
    """Latest battery and signal report of each sensor, judged against limits."""
    return mon.device_health_latest(pivot_points(points(spark, data_dir), "device_health"), as_of)


def model_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each sensor's readings whose status score disagrees with the flag."""
    return mon.model_drift_daily(_wide(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                    gap_seconds: int = 1800) -> DataFrame:
    """Alert episodes that overlap at one site, as one incident each, so an event there raises
    one alarm instead of one per sensor."""
    stored = points(spark, data_dir)
    episodes = alerts.alert_history(pivot_points(stored), threshold, gap_seconds)
    return alerts.alert_incidents(episodes, alerts.sensor_sites(stored))


def anomaly_device_health(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Battery and signal of the device at each anomaly, to tell failing devices from real events."""
    stored = points(spark, data_dir)
    score = F.col(mon.SCORE)
    anomalies = (pivot_points(stored, fields=[mon.SCORE]).where(~F.isnan(score) & (score >= threshold))
                 .select("sensor_id", "time", score))
    return with_latest_reports(anomalies, pivot_points(stored, "device_health"),
                               {"battery_pct": "battery_at", "rssi_dbm": "rssi_at"})


def store_coverage(stored: DataFrame, folder: str, start=None, stop=None) -> None:
    """Write the daily coverage summaries of the points in [start, stop), whole UTC days."""
    wide = pivot_points(time_range(stored, start, stop), fields=["latitude", "longitude"])
    overwrite_partitions(coverage.daily_coverage(wide), folder, ["date"])


def sensor_coverage(spark: SparkSession, data_dir: str, as_of=REVIEW_AS_OF,
                    spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Sensors that covered each map area over the last day, week and month, answered from
    stored daily summaries. The last day is added to those of earlier ones, as a daily job does."""
    folder = f"{run_folder(spark, 'coverage')}/daily"
    yesterday, until = lookback(as_of, days=1)
    store_coverage(points(spark, data_dir), folder, stop=yesterday)
    store_coverage(points(spark, data_dir), folder, yesterday, until)
    return coverage.covered(spark.read.parquet(folder), until.date(), list(spans))


def dashboard_refresh(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The hourly dashboard table after several scheduled runs, each of which takes in only the
    points written since the one before."""
    folder = run_folder(spark, "dashboard")
    stored = points(spark, data_dir)
    last = stored.agg(F.max("write_seq")).first()[0] or 0
    for run in range(1, runs + 1):
        dashboard.refresh_hourly(stored.where(F.col("write_seq") <= last * run // runs), folder)
    return dashboard.read_hourly(spark, folder)
