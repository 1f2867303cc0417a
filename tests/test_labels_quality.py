"""Labels on made-up readings, and approximate log statistics against exact ones."""

import pytest
from pyspark.sql import functions as F
from sensorlake.plans import messages


def test_latency_percentiles_within_rank_tolerance(spark, sf0001):
    got = messages.ingestion_latency_percentiles(spark, sf0001).collect()
    parsed = messages.parsed_log(spark, sf0001).where(~F.col("bad") & F.col("ts").isNotNull())
    lat = parsed.select(F.date_trunc("hour", "broker_ts").alias("h"),
                        (F.unix_millis("broker_ts") - F.unix_millis("ts")).alias("l"))
    by_hour = {}
    for r in lat.collect():
        by_hour.setdefault(r.h, []).append(r.l)
    assert len(got) == len(by_hour)
    for r in got:
        values = sorted(by_hour[r.hour_start])
        assert r.n == len(values) and r.max_latency_ms == values[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values)) + 1


def test_active_sensors_within_five_percent(spark, sf001):
    got = {r.date: r for r in messages.active_sensors_daily(spark, sf001).collect()}
    good = messages.good_readings(spark, sf001)
    exact = good.groupBy(F.to_date("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("s")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.d].readings == r.n
        assert abs(got[r.d].sensors - r.s) <= 0.05 * r.s


def test_lateness_orders_same_tick_arrivals_by_offset(spark):
    """Made-up readings: two arrive in the same microsecond; offset order decides."""
    import datetime as dt

    from sensorlake.operators.quality import flag_late_readings
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("a1", "a", t0 + dt.timedelta(seconds=10), t0, 0, 1),
            ("a2", "a", t0 + dt.timedelta(seconds=5), t0, 0, 2),
            ("a3", "a", t0 + dt.timedelta(seconds=7), t0 + dt.timedelta(hours=2), 1, 0),
            ("b1", "b", t0, t0 + dt.timedelta(hours=3), 0, 3)]
    df = spark.createDataFrame(rows, "row_id string, sensor_id string, ts timestamp, "
                               "broker_ts timestamp, partition int, offset long")
    got = {r.row_id: (r.late, r.lateness_ms)
           for r in flag_late_readings(df, slice_seconds=60).collect()}
    assert got == {"a1": (False, 0), "a2": (True, 5000), "a3": (True, 3000), "b1": (False, 0)}
