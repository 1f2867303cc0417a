"""Alert episodes: where they end, and which other sensors alert meanwhile."""

import datetime as dt

from sensorlake.operators.alerts import alert_history, episode_context, with_other_sensors
from tests.builders import SUNDAY

SCHEMA = "sensor_id string, time timestamp, anomaly_prediction double, temperature double, humidity double"


def minute(m):
    return SUNDAY + dt.timedelta(minutes=m)


def wide(spark, rows):
    """rows: (sensor, minute, score), all made up for the test."""
    return spark.createDataFrame([(s, minute(m), score, float(m), None) for s, m, score in rows], SCHEMA)


def test_other_sensors_count_once_and_only_while_open(spark):
    rows = [("a", m, 0.9) for m in range(0, 121, 20)]     # open from 0 to 150
    rows += [("b", 5, 0.9), ("b", 35, 0.9), ("b", 90, 0.9)]  # two episodes: 35 comes as 5 ends
    rows += [("c", 150, 0.9), ("d", 149, 0.9)]             # c begins as a ends
    got = with_other_sensors(episode_context(wide(spark, rows), gap_seconds=1800)).collect()
    counts = sorted((r.sensor_id, int(r.first_alert.timestamp() - SUNDAY.timestamp()) // 60, r.other_sensors) for r in got)
    assert counts == [("a", 0, 2), ("b", 5, 1), ("b", 35, 1), ("b", 90, 1), ("c", 150, 1), ("d", 149, 2)]


def test_context_skips_null_scores_and_long_silences(spark):
    rows = [("a", 0, 0.1), ("a", 5000, None), ("a", 5001, 0.8), ("a", 5002, 0.2), ("a", 5003, 0.9),
            ("a", 5004, None), ("a", 9000, 0.3), ("b", 7, 0.95)]
    got = {r.sensor_id: r for r in episode_context(wide(spark, rows)).collect()}
    assert (got["a"].temperature_before, got["a"].humidity_before) == (0.0, None)
    assert got["a"].recovered_at.timestamp() == minute(9000).timestamp()
    assert (got["b"].normal_before, got["b"].recovered_at) == (None, None)
    assert alert_history(wide(spark, rows)).count() == 2
    assert alert_history(wide(spark, [])).count() == 0
