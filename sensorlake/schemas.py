"""Schemas and field lists shared by every stage."""

from pyspark.sql import types as T

TOPIC = "sensor-data"

# Envelope of one record of the message log, as a stream reader of the topic sees it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The eleven fields of a reading message, in their published order, with the
# JSON kind each must have: "number" (any JSON number), "integer" (a JSON
# integer literal) or "string".
READING_FIELDS = [
    ("sensor_id", "string"),
    ("temperature", "number"),
    ("humidity", "number"),
    ("timestamp", "integer"),
    ("hour_of_day", "integer"),
    ("day_of_week", "integer"),
    ("temp_change_rate", "number"),
    ("humidity_change_rate", "number"),
    ("avg_temp_last_5min", "number"),
    ("status_flag", "integer"),
    ("location", "string"),
]

MEASURES = ["temperature", "humidity", "temp_change_rate", "humidity_change_rate",
            "avg_temp_last_5min"]
INT_FIELDS = ["hour_of_day", "day_of_week", "status_flag"]

# Columns of a typed reading after ingestion.
READING_COLUMNS = ["row_id", "sensor_id", "ts", "temperature", "humidity", "hour_of_day",
                   "day_of_week", "temp_change_rate", "humidity_change_rate",
                   "avg_temp_last_5min", "status_flag", "location", "partition", "offset", "bad"]

# Point store layout (long form).
POINT_COLUMNS = ["write_seq", "measurement", "sensor_id", "site", "time", "field", "value"]

READINGS_MEASUREMENT = "sensor_data"
HEALTH_MEASUREMENT = "device_health"

# Fields of each measurement in the point store, in wide-column order.
READING_POINT_FIELDS = ["temperature", "humidity", "status_flag", "status_prediction",
                        "anomaly_prediction", "humidity_prediction", "latitude", "longitude"]
HEALTH_POINT_FIELDS = ["battery_pct", "rssi_dbm"]
MEASUREMENT_FIELDS = {
    READINGS_MEASUREMENT: READING_POINT_FIELDS,
    HEALTH_MEASUREMENT: HEALTH_POINT_FIELDS,
}

# The labelled training table, in the fixed CSV column order.
TRAINING_SCHEMA = T.StructType([
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("temp_change_rate", T.DoubleType()),
    T.StructField("humidity_change_rate", T.DoubleType()),
    T.StructField("avg_temp_last_5min", T.DoubleType()),
    T.StructField("status_flag", T.IntegerType()),
])
TRAINING_COLUMNS = [f.name for f in TRAINING_SCHEMA.fields]

# Scored document written by the scoring stream, keyed by row_id.
DOCUMENT_COLUMNS = ["row_id", "sensor_id", "timestamp", "temperature", "humidity", "status_flag",
                    "status_prediction", "anomaly_prediction", "humidity_prediction", "location"]
