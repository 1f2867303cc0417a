"""Column expressions: built-in Spark functions only, so they stay in generated code."""

from sensorlake.functions.geo import format_location, parse_location
from sensorlake.functions.time import (bucket_end, bucket_start, day_of_week, epoch_ms_to_ts,
                                       hour_of_day, ts_to_text)

__all__ = [
    "bucket_end", "bucket_start", "day_of_week", "epoch_ms_to_ts", "format_location",
    "hour_of_day", "parse_location",
    "ts_to_text",
]
