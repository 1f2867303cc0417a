"""Point-store operators: range scans, tag filters and the long-to-wide pivot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import (HEALTH_MEASUREMENT, MEASUREMENT_FIELDS, POINT_COLUMNS,
                                READING_POINT_FIELDS, READINGS_MEASUREMENT)


def to_instant(value) -> dt.datetime:
    """A UTC instant from a datetime (naive means UTC) or 'YYYY-MM-DD[ HH:MM[:SS]]' text."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an exact UTC instant (pushed down to Parquet as is)."""
    return F.lit(to_instant(value))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def lookback(as_of=None, hours: float = 0, days: float = 0) -> tuple[dt.datetime, dt.datetime]:
    """(start, stop) of the half-open range [as_of - hours - days, as_of); as_of defaults to now."""
    stop = to_instant(as_of) if as_of is not None else now_utc()
    return stop - dt.timedelta(hours=hours, days=days), stop


def time_range(df: DataFrame, start=None, stop=None, time_col: str = "time",
               date_col: str = "date") -> DataFrame:
    """Keep ``start <= time < stop``; either bound may be None.

    When the table also has a ``date`` column (the UTC date of the time, as in a
    store partitioned by date), the matching date bounds are added so whole
    date partitions are pruned before any file is opened.
    """
    cond = F.lit(True)
    has_date = date_col in df.columns
    if start is not None:
        cond = cond & (F.col(time_col) >= ts_lit(start))
        if has_date:
            cond = cond & (F.col(date_col) >= F.lit(to_instant(start).date()))
    if stop is not None:
        cond = cond & (F.col(time_col) < ts_lit(stop))
        if has_date:
            cond = cond & (F.col(date_col) <= F.lit(to_instant(stop).date()))
    return df.where(cond)


def tag_filter(df: DataFrame, filters: dict | None) -> DataFrame:
    """AND of equality tests; a filter whose value is None is skipped. A null tag never
    equals a value."""
    for column, value in (filters or {}).items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def scan_points(points: DataFrame, measurement: str = READINGS_MEASUREMENT, start=None,
                stop=None, filters: dict | None = None) -> DataFrame:
    """One measurement over [start, stop) with tag equality filters; every write is returned."""
    df = points.where(F.col("measurement") == F.lit(measurement))
    df = tag_filter(time_range(df, start, stop), filters)
    return df.select(*POINT_COLUMNS)


def pivot_points(points: DataFrame, measurement: str = READINGS_MEASUREMENT,
                 fields: list[str] | None = None) -> DataFrame:
    """Long points -> one wide row per (sensor_id, time); the latest write of each field wins.

    A single hash aggregate: for each field, ``max_by(value, write_seq)`` over
    that field's points only (other rows give a null ordering and are
    ignored). Listing the fields avoids the extra job of a dynamic pivot. The
    shuffle key is (sensor_id, time), so a busy sensor is spread over all
    partitions.
    """
    fields = list(fields or MEASUREMENT_FIELDS[measurement])
    df = points.where((F.col("measurement") == F.lit(measurement))
                      & F.col("sensor_id").isNotNull() & F.col("field").isin(fields))
    aggs = [F.max_by("value", F.when(F.col("field") == F.lit(f), F.col("write_seq"))).alias(f)
            for f in fields]
    return df.groupBy("sensor_id", "time").agg(*aggs)


def wide_readings(points: DataFrame, start=None, stop=None, sensor_ids=None,
                  measurement: str = READINGS_MEASUREMENT) -> DataFrame:
    """Wide readings in [start, stop), optionally for some sensors. Filters are applied to
    the long points first so they reach the Parquet scan.

    ``points`` may also be a table that is already wide (one row per sensor and
    time with the field columns, such as the date-partitioned output of
    ``wide_readings_daily``): then no pivot runs, and date partitions outside
    the range are pruned.
    """
    df = time_range(points, start, stop)
    if sensor_ids is not None:
        ids = [sensor_ids] if isinstance(sensor_ids, str) else list(sensor_ids)
        df = df.where(F.col("sensor_id").isin(ids))
    if "field" not in points.columns:
        return df.select("sensor_id", "time", *MEASUREMENT_FIELDS[measurement])
    return pivot_points(df, measurement)


def union_measurements(points: DataFrame) -> DataFrame:
    """Wide rows of both measurements stacked by column name; absent columns are null."""
    readings = pivot_points(points, READINGS_MEASUREMENT).withColumn(
        "measurement", F.lit(READINGS_MEASUREMENT))
    health = pivot_points(points, HEALTH_MEASUREMENT).withColumn(
        "measurement", F.lit(HEALTH_MEASUREMENT))
    stacked = readings.unionByName(health, allowMissingColumns=True)
    return stacked.select("measurement", "sensor_id", "time", *READING_POINT_FIELDS,
                          *MEASUREMENT_FIELDS[HEALTH_MEASUREMENT])


def readings_to_points(readings: DataFrame, fields=("temperature", "humidity"),
                       measurement: str = READINGS_MEASUREMENT, keep=()) -> DataFrame:
    """Typed readings -> long points (one per reading and field), with the UTC date and the
    columns named in ``keep``."""
    stacked = readings.select(
        "row_id", "sensor_id", F.col("ts").alias("time"), *keep,
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"))
                            for f in fields])).alias("p"))
    return stacked.select("row_id", F.lit(measurement).alias("measurement"), "sensor_id", "time",
                          "p.field", "p.value", F.to_date("time").alias("date"), *keep)
