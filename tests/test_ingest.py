"""Parsing the message log: types, fills, flags and reasons on hand-built records."""

from pyspark.sql import functions as F

from sensorlake.operators.ingest import count_copies, dedupe_records, parse_records
from sensorlake.plans import messages, streams
from sensorlake.plans.messages import encode_readings, ingest_log
from tests.builders import envelope, reading_json

# Made-up log records for the test, one per case.
CASES = [
    (0, 0, reading_json("s1", 0, 70.5, 40.0, extra_field="ignored")),
    (0, 0, reading_json("s1", 0, 70.5, 40.0, extra_field="ignored")),   # whole copy
    (0, 1, '{"sensor_id":"s1","temperature":70.5,"timestamp":1704585600001}'),
    (0, 2, '{"sensor_id":"s1","hour_of_day":"x","temperature":3}'),
    (0, 3, '{"sensor_id":"s1","temperature":1}'),
    (0, 4, "not json"),
    (0, 5, None),
    (0, 6, "[1, 2]"),
    (0, 7, '{"sensor_id":"s1","temperature":"70.5","day_of_week":""}'),
    (0, 8, '{"sensor_id":null,"temperature":null,"location":null}'),
    (0, 9, '{"sensor_id":"s1","status_flag":1.0}'),
    (0, 10, '{"sensor_id":"s1","temperature":12.5,"humid'),
    (1, 0, '  {"sensor_id":" Sensor_1 ","humidity":55,"location":"x"}'),
]


def _parsed(spark):
    rows = parse_records(dedupe_records(envelope(spark, CASES))).collect()
    return {(r.partition, r.offset): r for r in rows}


def test_parse_flags_and_fills(spark):
    p = _parsed(spark)
    assert len(p) == 12  # the whole copy counts once
    full = p[(0, 0)]
    assert not full.bad and full.sensor_id == "s1" and full.temperature == 70.5
    assert full.humidity == 40.0 and full.location == "1.0000, 2.0000"
    assert full.row_id == "s1_0_0"
    missing = p[(0, 1)]
    assert not missing.bad and missing.humidity == 0.0 and missing.ts is not None
    wrong = p[(0, 2)]
    assert wrong.bad and wrong.reason == "wrong_type" and wrong.wrong_fields == ["hour_of_day"]
    assert wrong.hour_of_day == 0 and wrong.temperature == 3.0
    no_time = p[(0, 3)]
    assert not no_time.bad and no_time.ts is None
    assert p[(0, 4)].reason == "not_json" and p[(0, 4)].temperature == 0.0
    assert p[(0, 5)].reason == "null_value" and p[(0, 5)].raw is None
    assert p[(0, 6)].reason == "not_json" and p[(0, 6)].wrong_fields == []
    two = p[(0, 7)]
    assert two.reason == "wrong_type" and two.wrong_fields == ["day_of_week", "temperature"]
    nulls = p[(0, 8)]
    assert not nulls.bad and nulls.sensor_id is None and nulls.row_id == "0_8"
    assert p[(0, 9)].wrong_fields == ["status_flag"]
    assert p[(0, 10)].reason == "not_json"
    spaced = p[(1, 0)]
    assert not spaced.bad and spaced.sensor_id == " Sensor_1 " and spaced.location == "x"


def test_copies_counted(spark):
    rows = {(r.partition, r.offset): r.copies for r in count_copies(envelope(spark, CASES)).collect()}
    assert rows[(0, 0)] == 2 and rows[(0, 1)] == 1 and len(rows) == 12


def test_publish_round_trip(spark):
    """Encoding good readings and parsing them back gives the same reading fields."""
    parsed = parse_records(dedupe_records(envelope(spark, CASES))).where(~F.col("bad"))
    encoded = encode_readings(parsed).join(parsed.select("row_id", "partition", "offset"),
                                           "row_id")
    again = parse_records(encoded.select(
        "key", "value", F.lit("sensor-data").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")))
    cols = ["row_id", "sensor_id", "ts", "temperature", "humidity", "hour_of_day",
            "day_of_week", "temp_change_rate", "humidity_change_rate", "avg_temp_last_5min",
            "status_flag", "location", "bad"]
    left = sorted(map(tuple, parsed.select(*cols).collect()), key=str)
    right = sorted(map(tuple, again.select(*cols).collect()), key=str)
    assert left == right
    assert all(not r.bad for r in again.collect())


def test_replaying_a_load_leaves_tables_unchanged(spark, sf0001):
    from sensorlake.plans.common import messages as read_log
    from sensorlake.session import run_folder
    base = run_folder(spark, "ingest-test")
    log = read_log(spark, sf0001)
    first = ingest_log(log, f"{base}/readings", f"{base}/rejects")
    before = sorted(map(tuple, spark.read.parquet(f"{base}/readings").collect()))
    again = ingest_log(log, f"{base}/readings", f"{base}/rejects")
    after = sorted(map(tuple, spark.read.parquet(f"{base}/readings").collect()))
    assert first == again and before == after
    rejects = spark.read.parquet(f"{base}/rejects")
    assert rejects.count() == rejects.select("partition", "offset").distinct().count() > 0


def test_loads_of_several_topics_and_without_bad_records(spark, tmp_path):
    readings, rejects = str(tmp_path / "readings"), str(tmp_path / "rejects")
    clean = envelope(spark, [(0, i, reading_json("s1", i, 20.0, 40.0)) for i in range(9)])
    other = clean.where("offset < 6").withColumn("topic", F.lit("other-topic"))
    for log in (clean.where("false"), clean, clean, other, clean.union(other)):
        ingest_log(log, readings, rejects)
    assert spark.read.parquet(readings).groupBy("topic").count().count() == 2
    assert spark.read.parquet(readings).count() == 15


def test_text_after_the_object_is_not_json(spark):
    tails = ["", ' ,"end of record"', ',"end of record",null', ',"end of record","x"']
    log = envelope(spark, [(0, i, reading_json("s1", 0, 1.0, 1.0) + tail) for i, tail in enumerate(tails)])
    assert [r.bad for r in parse_records(log).orderBy("offset").collect()] == [False, True, True, True]


def test_an_empty_log_gives_empty_tables(spark, tmp_path):
    envelope(spark, []).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    for job in (messages.ingest_messages, messages.write_points, messages.message_quality_daily,
                streams.restart_scoring_stream, streams.stream_points_ingest, streams.latest_reading_upsert):
        assert job(spark, str(tmp_path)).count() == 0
