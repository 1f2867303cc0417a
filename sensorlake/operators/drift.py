"""How far live readings have moved from the data that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_count(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``upto``: the sum of ``n`` over the keys' values up to and including ``value``.

    Values are ordered within each unit of their range only; the sums of lower units are
    carried in from a small table, so many distinct values don't meet in one task.
    """
    counts = counts.withColumn("_unit", F.floor("value"))
    lower = Window.partitionBy(*keys).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    units = counts.groupBy(*keys, "_unit").agg(F.sum("n").alias("_sum"))
    units = units.select(*keys, "_unit", F.coalesce(F.sum("_sum").over(lower), F.lit(0)).alias("_lower"))
    within = Window.partitionBy(*keys, "_unit").orderBy("value")
    return (counts.withColumn("_within", F.sum("n").over(within)).join(units, [*keys, "_unit"])
            .withColumn("upto", F.col("_within") + F.col("_lower")).drop("_unit", "_within", "_lower"))


def distribution_drift(live: DataFrame, trained: DataFrame, features: list[str]) -> DataFrame:
    """Per ``date`` of ``live`` and feature: ``readings``, the Kolmogorov-Smirnov ``distance``
    between its values and the trained ones, and how many lie ``outside`` the trained range.

    Both sides are counted per distinct value first. Between two live values the live share
    stands still and the trained share only grows, so the greatest difference lies at a
    live value or just below one, and trained values need not be repeated for each date.
    Null and NaN trained values are left out. A feature without any has null results.
    """
    def counted(df: DataFrame, *keys: str) -> DataFrame:
        values = df.unpivot(list(keys), [F.col(f).cast("double").alias(f) for f in features], "feature", "value")
        return (values.where("value is not null and not isnan(value)")
                .groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n")))

    seen, known = counted(live, "date"), counted(trained)
    places = (known.select("feature", "value", "n")
              .unionByName(seen.select("feature", "value", F.lit(0).cast("long").alias("n")).distinct())
              .groupBy("feature", "value").agg(F.sum("n").alias("n")))
    places = with_running_count(places, ["feature"]).select(
        "feature", "value", F.col("upto").alias("_known_upto"), F.col("n").alias("_known_here"))
    ranges = known.groupBy("feature").agg(F.sum("n").alias("_known"), F.min("value").alias("_least"),
                                          F.max("value").alias("_most"))
    days = seen.groupBy("date", "feature").agg(F.sum("n").alias("readings"))
    rows = (with_running_count(seen, ["date", "feature"]).join(places, ["feature", "value"])
            .join(days, ["date", "feature"]).join(ranges, "feature", "left"))
    at = F.abs(F.col("upto") / F.col("readings") - F.col("_known_upto") / F.col("_known"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("readings")
                  - (F.col("_known_upto") - F.col("_known_here")) / F.col("_known"))
    beyond = F.when(F.col("value").between(F.col("_least"), F.col("_most")), 0).when(
        F.col("_known").isNotNull(), F.col("n"))
    return rows.groupBy("date", "feature").agg(
        F.sum("n").alias("readings"), F.max(F.greatest(at, below)).alias("distance"),
        F.sum(beyond).alias("outside"))
