"""Records, replays and settings made up to be at the edge of what jobs accept."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorlake.functions.geo import parse_location
from sensorlake.ml.models import HUMIDITY, STATUS
from sensorlake.operators.ingest import parse_records
from sensorlake.plans.messages import ingest_log
from sensorlake.schemas import ENVELOPE_SCHEMA
from sensorlake.sources.tables import overwrite_partitions

AT = dt.datetime(2025, 3, 5, 12)


def log(spark, values, start=0):
    rows = [(None, v.encode(), "sensor-data", 0, start + i, AT, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_odd_records_never_stop_a_load(spark):
    good = '{"sensor_id":"s","temperature":1.5,"timestamp":%d}'
    cases = [(good % 1741176000000, None), (good % 1741176000000000000, None),
             (good % 1741176000000000, None), (good % 1 + " garbage", "not_json"), (good % 1 * 2, "not_json"),
             (good % 1 + "," + good % 1, "not_json"), (good % 1 + "] x", "not_json"), ("[1]", "not_json"),
             ('{"temperature":1,"temperature":2.5}', None), ('{"temperature":1e400}', "wrong_type"),
             (" \n" + good % 1 + " \n", None)]
    out = parse_records(log(spark, [c[0] for c in cases])).orderBy("offset").collect()
    assert [r.reason for r in out] == [c[1] for c in cases]
    assert out[0].ts is not None and out[1].ts is None and out[2].ts is None
    assert out[8].temperature == 2.5 and out[9].temperature == 0


def test_overlapping_replay_changes_nothing(spark, tmp_path):
    values = ['{"sensor_id":"s","temperature":%d,"timestamp":1741176000000}' % i for i in range(20)] + ["x", "y"]
    readings, rejects = str(tmp_path / "readings"), str(tmp_path / "rejects")
    ingest_log(log(spark, values), readings, rejects)
    for part in (log(spark, values), log(spark, values[7:], start=7)):
        ingest_log(part, readings, rejects)
        assert spark.read.parquet(readings).count() == 22 and spark.read.parquet(rejects).count() == 2
    ingest_log(log(spark, values[7:] + values[:3], start=7), readings, rejects)
    assert spark.read.parquet(readings).count() == 25


def test_few_files_for_each_date(spark, tmp_path):
    rows = spark.range(4000).repartition(8).select("id", (F.col("id") % 10).alias("date"))
    overwrite_partitions(rows, str(tmp_path / "t"), ["date"])
    files = [f for _, _, names in os.walk(tmp_path / "t") for f in names if f.endswith(".parquet")]
    assert len(files) == 10


def test_location_text_with_a_line_end(spark):
    row = spark.range(1).select(*parse_location(F.lit("1.5, 2.5\n"))).first()
    assert row[0] is None and row[1] is None


def test_model_settings_override_defaults(spark):
    status = type(STATUS)(**{**vars(STATUS), "params": {"numTrees": 20}}).estimator()
    humidity = type(HUMIDITY)(**{**vars(HUMIDITY), "params": {"maxIter": 10}}).estimator()
    assert status.getNumTrees() == 20 and status.getMaxDepth() == 5 and humidity.getMaxIter() == 10
