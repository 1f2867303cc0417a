"""Time-series building blocks: buckets, dense grids, forward fill, packing, correlation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numeric import pearson
from sensorlake.functions.time import bucket_end
from sensorlake.operators.points import to_instant


def bucket_label(ts, seconds: int, stop=None) -> Column:
    """Label of the epoch-aligned bucket holding ``ts``: its end, cut at ``stop``."""
    end = bucket_end(ts, seconds)
    if stop is None:
        return end
    return F.least(end, F.lit(to_instant(stop)))


def bucket_labels(start, stop, seconds: int) -> Column:
    """All labels of the range [start, stop): each epoch-aligned boundary in (start, stop),
    then ``stop`` itself (the cut last bucket). Bounded by the range and width."""
    start_i, stop_i = to_instant(start), to_instant(stop)
    width = dt.timedelta(seconds=seconds)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first = epoch + ((start_i - epoch) // width + 1) * width
    if first >= stop_i:
        return F.array(F.lit(stop_i))
    inner = F.sequence(F.lit(first), F.lit(stop_i - dt.timedelta(microseconds=1)),
                       F.expr(f"interval {int(seconds)} seconds"))
    return F.concat(inner, F.array(F.lit(stop_i)))


def bucket_means(df: DataFrame, keys: list[str], columns: list[str], seconds: int,
                 stop=None, time_col: str = "time", label: str = "bucket_end") -> DataFrame:
    """Mean of the non-null values of each column per key and bucket (partial aggregation
    happens map-side, so a busy key costs one row per task before the shuffle)."""
    return (df.groupBy(*keys, bucket_label(F.col(time_col), seconds, stop).alias(label))
            .agg(*[F.avg(c).alias(c) for c in columns]))


def densify(means: DataFrame, keys: list[str], start, stop, seconds: int,
            label: str = "bucket_end") -> DataFrame:
    """One row per key with data and per bucket label of the range; empty buckets null.

    The grid is built per key from the parameters (no cross join), then joined
    to the bucket means on (keys, label).
    """
    grid = (means.select(*keys).distinct()
            .select(*keys, F.explode(bucket_labels(start, stop, seconds)).alias(label)))
    return grid.join(means, [*keys, label], "left")


def forward_fill(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Carry each column's last non-null value forward per key; leading nulls stay."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def pack_series(df: DataFrame, keys: list[str], order: str, value: str,
                times_name: str = "timestamps", values_name: str = "values") -> DataFrame:
    """Per key, parallel arrays of times (ascending) and values, nulls kept in place.

    Meant for bucketed series, whose length is bounded by range / width.
    """
    packed = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("t"), F.col(value).alias("v"))))
        .alias("_s"))
    return packed.select(*keys, F.col("_s.t").alias(times_name), F.col("_s.v").alias(values_name))


def correlations(df: DataFrame, keys: list[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Pearson correlation per key for each named (x, y) pair, over rows where both are
    non-null; null for fewer than two such rows or a constant side."""
    return df.groupBy(*keys).agg(*[pearson(x, y).alias(name) for name, (x, y) in pairs.items()])
