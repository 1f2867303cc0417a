"""Ordered, per-key computations that stay parallel when one key is very busy.

Window functions partitioned by a sensor put all of that sensor's rows in one
task. Here rows are cut into time slices: each (key, slice) is an independent
window partition, and what a slice needs from the past (a running max, the
previous row, the tail of a trailing frame) is carried in from a small
per-(key, slice) summary table. With many keys that table is large too, so it is joined
by sorting and never sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_slice(df: DataFrame, time_col: str, slice_seconds: int, name: str = "_slice") -> DataFrame:
    """Add the epoch-aligned time slice number of ``time_col``."""
    width = int(slice_seconds) * 1_000_000
    us = F.unix_micros(F.col(time_col))
    return df.withColumn(name, ((us - F.pmod(us, F.lit(width))) / width).cast("long"))


def carry_max(df: DataFrame, keys: list[str], value: Column, name: str,
              slice_col: str = "_slice") -> DataFrame:
    """Add ``name``: the max of ``value`` over all rows of the same keys in earlier slices.

    The per-(keys, slice) maxima form a table bounded by keys x slices; a
    running max over it (per key, ordered by slice) gives each slice its seed,
    which joins back on (keys, slice). ``value`` may be a struct (lexicographic
    max), e.g. to carry the last row of the previous non-empty slice.
    """
    per_slice = df.groupBy(*keys, slice_col).agg(F.max(value).alias("_m"))
    w = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_slice.select(*keys, slice_col, F.max("_m").over(w).alias(name))
    return df.join(seeds.hint("merge"), [*keys, slice_col], "left")


def with_tail_copies(df: DataFrame, time_ticks: Column, frame_ticks: int, slice_seconds: int,
                     ticks_per_second: int = 1000, slice_col: str = "_slice") -> DataFrame:
    """Each row once in its own slice (``_own = true``) plus a copy in every later slice
    whose trailing frame reaches back to it (``_own = false``), in a single pass:
    one explode instead of a union, so the input is computed once."""
    width = int(slice_seconds) * int(ticks_per_second)
    reach = time_ticks + F.lit(int(frame_ticks))
    last_needed = ((reach - F.pmod(reach, F.lit(width))) / width).cast("long")
    own = F.col(slice_col)
    targets = F.sequence(own, F.greatest(own, last_needed))
    return (df.withColumn("_target", F.explode(targets))
            .withColumn("_own", F.col("_target") == F.col(slice_col))
            .withColumn(slice_col, F.col("_target")).drop("_target"))


def carry_previous_slice(df: DataFrame, keys: list[str], columns: list[str], name: str,
                         slice_col: str = "_slice") -> DataFrame:
    """Add ``name``: a struct of ``columns`` as they stand in the latest earlier slice of
    the same keys. ``columns`` must be constant within a (keys, slice) group (e.g.
    the value of the slice's last row, taken with a window). The per-slice table
    is a hash aggregate; ``lag`` over it (per key, ordered by slice) finds the
    previous non-empty slice, and the result joins back on (keys, slice)."""
    per_slice = df.groupBy(*keys, slice_col).agg(*[F.max(c).alias(c) for c in columns])
    w = Window.partitionBy(*keys).orderBy(slice_col)
    seeds = per_slice.select(*keys, slice_col,
                             F.lag(F.struct(*columns)).over(w).alias(name))
    return df.join(seeds.hint("merge"), [*keys, slice_col], "left")


SLICE_LADDER = [86400, 21600, 3600, 900, 300, 60, 10, 1]


def auto_slice_seconds(df: DataFrame, keys: list[str], time_col: str,
                       target_rows: int = 2_000_000) -> int:
    """Widest slice (from ``SLICE_LADDER``) whose busiest (key, slice) is expected to
    hold at most ``target_rows`` rows, judged from the busiest (key, hour) in one
    aggregation pass (only the key and time columns are read)."""
    hour = F.floor(F.unix_seconds(F.col(time_col)) / 3600)
    busiest = (df.groupBy(*keys, hour.alias("_h")).count()
               .agg(F.max("count")).first()[0]) or 0
    for width in SLICE_LADDER:
        per_slice = busiest * width / 3600.0
        if per_slice <= target_rows:
            return width
    return SLICE_LADDER[-1]
