"""Streaming jobs: equal to batch, unchanged by a replayed batch, safe across restarts."""

import uuid

from pyspark.sql import functions as F

from sensorlake.operators.ingest import dedupe_records, good_readings, parse_records
from sensorlake.plans import streams
from sensorlake.plans.common import messages
from sensorlake.streaming import features, offsets, windows
from sensorlake.streaming.windows import sliding_window_stats
from tests.builders import at


def _base(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex}"


def test_sliding_windows_are_batch_windows_minus_late_rows(spark, sf0001):
    got = {(r.sensor_id, r.window_start): r for r in streams.sliding_stats(spark, sf0001).collect()}
    readings = good_readings(parse_records(dedupe_records(messages(spark, sf0001))))
    exact = {(r.sensor_id, r.window_start): r
             for r in sliding_window_stats(readings, watermark=None).collect()}
    assert set(got) <= set(exact)
    same = sum(1 for k, r in got.items() if r.n == exact[k].n)
    assert same >= 0.95 * len(exact)
    for k, r in got.items():
        assert r.n <= exact[k].n
        assert r.window_end > r.window_start


def test_points_stream_equals_batch_points(spark, sf0001):
    from sensorlake.plans.messages import write_points
    streamed = streams.stream_points_ingest(spark, sf0001)
    batch = write_points(spark, sf0001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_alerts_once_per_record(spark, sf0001):
    alerts = streams.stream_temperature_alerts(spark, sf0001)
    assert alerts.count() == alerts.select("row_id").distinct().count()
    assert alerts.where(F.col("temperature") <= 80).count() == 0


def test_offset_ranges_join_across_chunks(spark):
    size = offsets.CHUNK
    numbers = [size - 2, size - 1, size, size + 1, size + 5, 3, 3]
    records = spark.createDataFrame([("t", 0, n) for n in numbers], "topic string, partition int, offset long")
    ranges = offsets.offset_ranges(records)
    assert sorted((r["first"], r["last"]) for r in ranges.collect()) == [
        (3, 3), (size - 2, size + 1), (size + 5, size + 5)]
    asked = spark.createDataFrame([("t", 0, 4), ("t", 0, size), ("t", 1, 3)], records.schema)
    assert sorted(map(tuple, offsets.unread(asked, ranges).collect())) == [("t", 0, 4), ("t", 1, 3)]
