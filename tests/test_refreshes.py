"""Tables that are kept current from new rows alone equal a build from all rows."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators import coverage, dashboard
from sensorlake.operators.device_health import with_latest_reports
from sensorlake.operators.points import pivot_points
from sensorlake.plans import monitoring
from sensorlake.plans.common import points
from tests.compare import spark_rows


def test_hourly_table_takes_in_late_and_corrected_points(spark, tmp_path):
    rows = [("sensor_data", "a", "temperature", 20.0, "2025-03-01 10:05:00", 1),
            ("sensor_data", "a", "temperature", 30.0, "2025-03-01 10:10:00", 2),
            ("sensor_data", "b", "temperature", 10.0, "2025-03-02 10:10:00", 3),
            ("sensor_data", "a", "temperature", 40.0, "2025-03-01 10:05:00", 4),  # a correction
            ("sensor_data", "a", "humidity", 50.0, "2025-03-01 10:59:00", 5)]  # a late point
    frame = spark.createDataFrame(rows, "measurement string, sensor_id string, field string, value double, "
                                        "at string, write_seq long").withColumn("time", F.to_timestamp("at"))
    folder, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    assert not dashboard.refresh_hourly(frame.where("false"), folder)
    for last in (3, 3, 4, 5):
        assert dashboard.refresh_hourly(frame.where(F.col("write_seq") <= last), folder) or last == 3
    dashboard.refresh_hourly(frame, whole)
    assert spark_rows(dashboard.read_hourly(spark, folder)) == spark_rows(dashboard.read_hourly(spark, whole))
    # Only the first run wrote the day that had no new points.
    days = spark.read.parquet(f"{folder}/hourly").groupBy("date").agg(F.count_distinct("run").alias("runs"))
    assert {str(r.date): r.runs for r in days.collect()} == {"2025-03-01": 3, "2025-03-02": 1}


def test_a_failed_refresh_is_repeated(spark, tmp_path, sf0001, monkeypatch):
    stored, folder = points(spark, sf0001), str(tmp_path / "steps")
    dashboard.refresh_hourly(stored.where("write_seq % 2 = 0 and write_seq < 1000"), folder)
    before = spark_rows(dashboard.read_hourly(spark, folder))

    def broken(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(dashboard, "hourly_rows", broken)
    try:
        dashboard.refresh_hourly(stored, folder)
    except OSError:
        pass
    monkeypatch.undo()
    assert spark_rows(dashboard.read_hourly(spark, folder)) == before


def test_sensor_coverage_is_near_the_exact_count(spark, sf001):
    got = {(r.days, r.cell_lat, r.cell_lon): r for r in monitoring.sensor_coverage(spark, sf001).collect()}
    wide = pivot_points(points(spark, sf001)).where("latitude between -90 and 90 and longitude between -180 and 180")
    seen = 0
    for days in (1, 7, 30):
        span = wide.where((F.col("time") < "2025-03-31") & (F.col("time") >= F.lit(
            dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc) - dt.timedelta(days=days))))
        for row in span.groupBy(F.floor(F.col("latitude") / 10).alias("lat"),
                                F.floor(F.col("longitude") / 10).alias("lon")).agg(
                F.count("*").alias("readings"), F.count_distinct("sensor_id").alias("sensors")).collect():
            cell = got[days, row.lat, row.lon]
            assert cell.readings == row.readings
            assert abs(cell.sensors - row.sensors) <= 0.05 * row.sensors
            seen += 1
    assert seen == len(got) > 0


def test_a_sensor_of_several_days_counts_once(spark):
    wide = spark.createDataFrame([("a", "2025-03-01", 1.0, 1.0), ("a", "2025-03-02", 1.0, 1.0),
                                  ("b", "2025-03-02", 1.0, 1.0), ("c", "2025-03-02", 95.0, 1.0)],
                                 "sensor_id string, at string, latitude double, longitude double")
    daily = coverage.daily_coverage(wide.withColumn("time", F.to_timestamp("at")))
    rows = coverage.covered(daily, dt.date(2025, 3, 3), [1, 5]).collect()
    assert {(r.days, r.readings, round(r.sensors)) for r in rows} == {(1, 2, 2), (5, 3, 2)}


def test_latest_report_before_an_event(spark):
    events = spark.createDataFrame([("a", 100), ("a", 9000), ("b", 5), (None, 5)], "sensor_id string, s long")
    reports = spark.createDataFrame([("a", 100, 90.0, None), ("a", 101, 80.0, -70.0), ("b", 6, 1.0, 1.0)],
                                    "sensor_id string, s long, battery double, signal double")
    at = F.timestamp_seconds("s").alias("time")
    got = with_latest_reports(events.select("sensor_id", at), reports.select("sensor_id", at, "battery", "signal"),
                              {"battery": "battery_at", "signal": "signal_at"})
    assert {(r.sensor_id, r.battery, r.signal) for r in got.collect()} == {
        ("a", 90.0, None), ("a", 80.0, -70.0), ("b", None, None), (None, None, None)}
    assert got.count() == 4
