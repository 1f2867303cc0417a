"""Which records of a topic a job has read, as ranges of offsets.

A topic numbers the records of each partition one after the other, so what has been
read is a few ranges, however long the log is. A record that comes again in a later
micro-batch lies in one of them; a late one that was never read does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
# Offsets that one window task orders; ranges that go on in the next chunk are joined after.
CHUNK = 1 << 20


def offset_ranges(records: DataFrame) -> DataFrame:
    """``topic, partition, first, last``: the unbroken runs of offsets in ``records``."""
    offsets = (records.select(*PARTITION, "offset").distinct()
               .withColumn("chunk", F.floor(F.col("offset") / CHUNK)))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "chunk").orderBy("offset"))
    runs = offsets.withColumn("run", F.col("offset") - place).groupBy(*PARTITION, "chunk", "run")
    return joined_ranges(runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
                         .drop("chunk", "run"))


def load_id(records: DataFrame) -> str:
    """A stable id for a load of the log: a hash of the ranges of offsets it covers."""
    mark = offset_ranges(records).agg(F.bit_xor(F.xxhash64(*PARTITION, "first", "last"))).first()[0]
    return f"{(mark or 0) % (1 << 64):016x}"


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap become one."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (ranges.withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PARTITION, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("run"))


def unread(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offsets are in none of ``ranges``."""
    r, known = records.alias("r"), ranges.alias("known")
    return r.join(known, (F.col("r.topic") == F.col("known.topic"))
                  & (F.col("r.partition") == F.col("known.partition"))
                  & F.col("r.offset").between(F.col("known.first"), F.col("known.last")), "left_anti")
