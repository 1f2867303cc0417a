"""Sensors per map area over any span of days, from daily summaries that can be merged.

A summary holds a sketch of the sensors seen in a cell on a day. Merged sketches count a
sensor of several days once, so no reading is needed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches of 2**14 registers: a standard error of about 0.8 percent, 16 KB at most.
SKETCH_BITS = 14


def daily_coverage(wide: DataFrame, cell_degrees: float = 10.0) -> DataFrame:
    """Readings and a sketch of the sensors for each UTC date and cell with valid coordinates."""
    valid = wide.where(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    return valid.groupBy(
        F.to_date("time").alias("date"), F.floor(F.col("latitude") / cell_degrees).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("sensor_id", SKETCH_BITS).alias("seen"))


def covered(summaries: DataFrame, until: dt.date, spans: list[int]) -> DataFrame:
    """For each span, the ``days`` before ``until``: readings and estimated sensors of each cell."""
    days = F.explode(F.array(*[F.lit(int(n)) for n in spans])).alias("days")
    recent = summaries.where((F.col("date") < F.lit(until))
                             & (F.col("date") >= F.lit(until - dt.timedelta(days=max(spans)))))
    return (recent.select("*", days).where(F.col("date") >= F.date_sub(F.lit(until), F.col("days")))
            .groupBy("days", "cell_lat", "cell_lon").agg(
                F.sum("readings").alias("readings"),
                F.hll_sketch_estimate(F.hll_union_agg("seen")).cast("double").alias("sensors")))
