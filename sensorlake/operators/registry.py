"""Devices behind readings whose sensor ids come in several spellings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import parse_location


def device_id(sensor_id: str) -> Column:
    """A sensor id without spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(F.col(sensor_id)), ascii_uppercase, ascii_lowercase)


def sensor_registry(readings: DataFrame) -> DataFrame:
    """One row per device: its spellings, readings, first and last time, and last valid place.

    Readings are added up per spelling before the shuffle, so a busy device is no
    burden, and the list of spellings is made from one row for each.
    """
    latitude, longitude = parse_location("location")
    place = F.struct("ts", "partition", "offset", latitude.alias("latitude"), longitude.alias("longitude"))
    spellings = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.max(F.when(latitude.isNotNull(), place)).alias("place"))
    devices = spellings.groupBy(device_id("sensor_id").alias("device")).agg(
        F.array_sort(F.collect_list("sensor_id")).alias("spellings"), F.sum("readings").alias("readings"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max("place").alias("place"))
    return devices.select("device", "spellings", "readings", "first_seen", "last_seen",
                          "place.latitude", "place.longitude")
