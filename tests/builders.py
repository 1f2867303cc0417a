"""Small hand-built inputs for the tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from sensorlake.schemas import ENVELOPE_SCHEMA

UTC = dt.timezone.utc
SUNDAY = dt.datetime(2024, 1, 7, tzinfo=UTC)  # 2024-01-07 was a Sunday


def at(ms: int) -> dt.datetime:
    return SUNDAY + dt.timedelta(milliseconds=ms)


def envelope(spark, records):
    """records: (partition, offset, value_text_or_None[, broker_time]) tuples."""
    rows = []
    for rec in records:
        part, off, value = rec[:3]
        broker = rec[3] if len(rec) > 3 else at(off)
        rows.append((None, None if value is None else value.encode("utf-8"), "sensor-data", part,
                     off, broker, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def reading_json(sensor, ms, temperature, humidity, location="1.0000, 2.0000", **extra):
    body = {"sensor_id": sensor, "temperature": temperature, "humidity": humidity,
            "timestamp": int(SUNDAY.timestamp() * 1000) + ms, "hour_of_day": 0,
            "day_of_week": 0, "temp_change_rate": 0, "humidity_change_rate": 0,
            "avg_temp_last_5min": temperature, "status_flag": int(temperature > 70),
            "location": location}
    body.update(extra)
    return json.dumps(body)


POINT_SCHEMA = ("write_seq long, measurement string, sensor_id string, site string, "
                "time timestamp, field string, value double")


def points(spark, rows):
    """rows: (sensor_id, time, {field: value}) -> long points, write_seq in order."""
    out, seq = [], 0
    for sensor, time, fields in rows:
        for field, value in fields.items():
            seq += 1
            out.append((seq, "sensor_data", sensor, "site_00", time, field, float(value)))
    return spark.createDataFrame(out, POINT_SCHEMA)
