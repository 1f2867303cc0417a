"""Records read with fixed types give what the parser for all other texts gives."""

import json

from pyspark.sql import functions as F

from sensorlake.operators.ingest import _plain_object, parse_records
from tests.builders import envelope, reading_json


def changed(**fields):
    return json.dumps(json.loads(reading_json("s1", 1_000, 20.5, 50.0)) | fields, separators=(",", ":"))


# Made-up texts: ordinary readings, and some at the edge of what counts as plain.
TEXTS = [changed(), changed(temperature=-3), changed(humidity=0.1, timestamp=-5), changed(status_flag=2 ** 40),
         changed(location=""), changed(location="1.5, -2.25"), changed(temperature=-0.0),
         changed(temperature=123456789.123456), changed(temperature="20.5"), changed(sensor_id=7),
         changed(hour_of_day=1.0), changed(humidity=None), changed(location='a"b'), changed(location="é"),
         '{"sensor_id":"a","sensor_id":"b","timestamp":1}', '{"timestamp":7,"timestamp":"x"}', '{"temperature":01}',
         '{"temperature":1e400}', '{"timestamp":12345678901234567890}', '{"sensor_id":"a"}{}', '{"sensor_id":"a"}\n', "{}"]


def parsed(spark, texts):
    log = envelope(spark, [(0, n, text) for n, text in enumerate(texts)])
    return [row.asDict() | {"raw": None, "temperature": repr(row.temperature)}
            for row in parse_records(log).orderBy("offset").collect()]


def test_a_space_changes_nothing(spark):
    # A space after the brace is enough for a text not to count as plain.
    assert parsed(spark, TEXTS) == parsed(spark, [text.replace("{", "{ ", 1) for text in TEXTS])


def test_ordinary_readings_are_plain(spark):
    rows = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    plain = [row[0] for row in rows.select(F.col("text").rlike(_plain_object())).collect()]
    assert plain == [True] * 6 + [False, True] + [False] * 6 + [True] + [False] * 7
