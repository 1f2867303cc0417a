"""Bucketed reports and query edges on hand-built points (all values made up for the test)."""

import datetime as dt

import pytest

from sensorlake.functions.geo import format_location, parse_location
from sensorlake.operators import analytics
from sensorlake.operators.timeseries import correlations
from tests.builders import SUNDAY, points


def t(h, m=0):
    return SUNDAY + dt.timedelta(hours=h, minutes=m)


@pytest.fixture(scope="module")
def buckets(spark):
    return points(spark, [("a", t(1, 10), {"temperature": 10}), ("a", t(1, 20), {"temperature": 20}),
                          ("a", t(3), {"temperature": 60}), ("a", t(4, 30), {"temperature": 99})])


def test_gaps_stay_null(spark, buckets):
    rows = analytics.historical_comparison(buckets, ["a", "zz"], as_of=t(4, 30),
                                           days=4.5 / 24).orderBy("bucket_end").collect()
    assert [r.bucket_end.hour * 60 + r.bucket_end.minute for r in rows] == [60, 120, 180, 240, 270]
    assert [r.value for r in rows] == [None, 15.0, None, 60.0, None]


def test_trends_forward_fill(spark, buckets):
    rows = analytics.sensor_trends(buckets, "a", as_of=t(4, 30), hours=4.5,
                                   resolution="1h").orderBy("bucket_end").collect()
    assert [r.temperature for r in rows] == [None, 15.0, 15.0, 60.0, 60.0]


def test_stats_mean_of_hourly_means(spark, buckets):
    row = analytics.sensor_stats(buckets, as_of=t(4, 30), hours=4.5).collect()[0]
    assert row.reading_count == 3 and row.avg_temperature == 37.5
    assert row.last_reading.replace(tzinfo=None) == t(3).replace(tzinfo=None)


def test_threshold_is_inclusive_and_limits(spark):
    pts = points(spark, [("a", t(1, i), {"anomaly_prediction": s})
                         for i, s in enumerate([0.79, 0.8, 0.81])])
    rows = analytics.anomalies(pts, as_of=t(2), hours=2).collect()
    assert sorted(r.anomaly_prediction for r in rows) == [0.8, 0.81]
    two = points(spark, [(s, t(1, i), {"anomaly_prediction": 0.9}) for s in "ab" for i in range(3)])
    assert analytics.anomalies(two, as_of=t(2), hours=2, limit=2).count() == 2
    per = analytics.newest_n_per_sensor(two, as_of=t(2), hours=2, n=2).collect()
    assert len(per) == 4 and {r.rank for r in per} == {1, 2}


def test_location_of_latest_reading_only(spark):
    pts = points(spark, [("a", t(1), {"latitude": 1.0, "longitude": 2.0}),
                         ("a", t(2), {"temperature": 5.0}),
                         ("b", t(1), {"latitude": 91.0, "longitude": 2.0})])
    assert analytics.sensor_locations(pts, as_of=t(3), days=1).count() == 0


def test_unknown_sensor_gives_empty_result_with_schema(spark, buckets):
    df = analytics.sensor_trends(buckets, "nobody", as_of=t(4, 30), hours=4.5)
    assert df.count() == 0 and df.columns == ["sensor_id", "bucket_end", "temperature",
                                               "humidity", "anomaly_score"]


def test_parse_and_format_location(spark):
    df = spark.createDataFrame([("1.5, -2",), ("x",), ("91, 0",), ("10.0000;20.0000",), ("",),
                                (None,), (" 45.12345 ,  -170.5 ",)], "loc string")
    lat, lon = parse_location("loc")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(1.5, -2.0), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (45.12345, -170.5)]
    text = df.select(lat.alias("a"), lon.alias("b")).select(format_location("a", "b")).collect()
    assert text[0][0] == "1.5000, -2.0000" and text[1][0] is None


def test_correlation_edges(spark):
    df = spark.createDataFrame([("k", 1.0, 1.0), ("k", 2.0, 3.0), ("k", 4.0, 4.0),
                                ("k", None, 9.0), ("c", 1.0, 5.0), ("c", 2.0, 5.0),
                                ("one", 1.0, 2.0)], "key string, x double, y double")
    got = {r.key: r.r for r in correlations(df, ["key"], {"r": ("x", "y")}).collect()}
    assert got["k"] == pytest.approx(13 / 14) and got["c"] is None and got["one"] is None


def test_range_filter_reaches_the_scan(spark, sf0001):
    from sensorlake.plans.reports import sensor_stats
    plan = sensor_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time" in plan
    assert "SortAggregate" not in plan


def test_date_partitions_are_pruned(spark, sf0001):
    from sensorlake.operators.points import time_range
    from sensorlake.plans.messages import write_points
    stored = write_points(spark, sf0001)
    folder = stored.inputFiles()[0].split("/measurement=")[0]
    table = spark.read.parquet(folder)
    df = time_range(table, "2025-03-10 00:00:00", "2025-03-11 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date#" in plan.split("PartitionFilters")[1][:400]
    rows = df.collect()
    assert rows and all(r.time.day == 10 for r in rows)


def test_reports_read_a_materialised_wide_table(spark, sf0001):
    from sensorlake.plans.common import points as read_points
    from sensorlake.plans.monitoring import wide_readings_daily
    wide = wide_readings_daily(spark, sf0001)
    pts = read_points(spark, sf0001)
    as_of = "2025-03-31 00:00:00"
    for report in (lambda p: analytics.sensor_stats(p, as_of, 72),
                   lambda p: analytics.sensor_correlation(p, None, as_of, 7),
                   lambda p: analytics.anomalies(p, as_of, 72, 0.8, 100)):
        def norm(rows):
            return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                          for r in rows)
        assert norm(report(wide).collect()) == norm(report(pts).collect())
    plan = analytics.sensor_stats(wide, as_of, 24)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan.split("PartitionFilters")[1][:300]
