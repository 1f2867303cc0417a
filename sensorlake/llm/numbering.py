"""Places of rows within ordered groups, also where one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str = "place") -> DataFrame:
    """Add ``name``, a row's place from 0 among those with the same ``keys``, nulls first.

    Rows are dealt out by ranges of keys and order and counted within each range. Only a
    key that a range continues needs to know how many rows earlier ranges hold, so that
    table has at most one row for each range.
    """
    ranged = stored(rows.repartitionByRange(*keys, *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(*keys, "_range").count().select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_at"),
        F.sum("count").over(earlier).alias("_before")).where("_before is not null")
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order)) - 1
    same = F.col("_range") == F.col("_at")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return (ranged.withColumn(name, place.cast("long")).join(F.broadcast(held), same, "left")
            .select(*rows.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).alias(name)))
