"""Coordinates as the 'lat, lon' text that readings carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_location(location) -> tuple[Column, Column]:
    """Return (latitude, longitude) columns parsed from 'lat, lon'.

    The text must hold exactly two comma-separated parts, each a decimal number
    once trimmed of spaces, with latitude in [-90, 90] and longitude in
    [-180, 180]. Anything else, and null or empty text, gives two nulls.
    """
    loc = _c(location)
    parts = F.split(loc, ",", -1)
    lat_txt = F.trim(F.get(parts, 0))
    lon_txt = F.trim(F.get(parts, 1))
    lat = lat_txt.try_cast("double")
    lon = lon_txt.try_cast("double")
    valid = (loc.isNotNull() & (F.size(parts) == 2)
             & lat_txt.rlike(DECIMAL_PATTERN) & lon_txt.rlike(DECIMAL_PATTERN)
             & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    return (F.when(valid, lat).otherwise(F.lit(None).cast("double")),
            F.when(valid, lon).otherwise(F.lit(None).cast("double")))


def format_location(latitude, longitude) -> Column:
    """'lat, lon' with four decimals each (half-up), null when either is null."""
    lat, lon = _c(latitude), _c(longitude)
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.format_string("%.4f, %.4f", lat, lon))
