"""Bookkeeping and data-quality views of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import parse_location
from sensorlake.functions.time import bucket_start


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per topic partition: offsets and broker times covered, and how many offsets are
    missing from the range (for checkpoint bookkeeping and restarts)."""
    agg = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("topic", "partition", "min_offset", "max_offset", "records",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                      .alias("missing"), "first_ts", "last_ts")


def ingestion_latency(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay from reading time to broker arrival per arrival hour: exact count and max,
    approximate p50/p95/p99 (``percentile_approx`` sketches merge map-side, so a
    busy hour costs no more than a quiet one in shuffle)."""
    rows = (parsed.where(~F.col("bad") & F.col("ts").isNotNull())
            .select(bucket_start("broker_ts", 3600).alias("hour_start"),
                    (F.unix_millis("broker_ts") - F.unix_millis("ts")).alias("latency_ms")))
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"),
                                         F.max("latency_ms").alias("max_latency_ms"))
    return agg.select("hour_start", "n", F.col("p")[0].cast("double").alias("p50"),
                      F.col("p")[1].cast("double").alias("p95"),
                      F.col("p")[2].cast("double").alias("p99"), "max_latency_ms")


def throughput_per_minute(records: DataFrame) -> DataFrame:
    """Messages per arrival minute and the busiest whole second within it."""
    per_second = records.groupBy(bucket_start("timestamp", 1).alias("second")).agg(
        F.count(F.lit(1)).alias("n"))
    return (per_second.groupBy(bucket_start("second", 60).alias("minute_start"))
            .agg(F.sum("n").cast("bigint").alias("messages"),
                 F.max("n").cast("bigint").alias("peak_second")))


def active_sensors_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per UTC day (exact) and distinct reporting sensors (HyperLogLog++
    estimate; sketches merge map-side, so it scales to any number of sensors)."""
    return (readings.groupBy(F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors")))


def flag_late_readings(readings: DataFrame, slice_seconds: int = 900) -> DataFrame:
    """Flag readings that arrive after a newer reading of the same sensor.

    prior_max is the greatest reading time among the sensor's rows that arrived
    earlier (arrival order: broker time, partition, offset). Raw rows are
    windowed only per (sensor, arrival tick), to order rows that arrived in the
    same microsecond; the running max across ticks runs on a per-(sensor, tick)
    table in (sensor, slice) window partitions, seeded with the max of earlier
    slices. A busy sensor or a burst of arrivals never lands in one task.
    """
    from sensorlake.operators.sequences import carry_max
    df = readings.withColumn("_at", F.unix_micros("broker_ts"))
    tick = ["sensor_id", "_at"]
    in_tick = (Window.partitionBy(*tick).orderBy("partition", "offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_within_tick", F.max("ts").over(in_tick))
    width = int(slice_seconds) * 1_000_000
    per_tick = (df.groupBy(*tick).agg(F.max("ts").alias("_tick_max"))
                .withColumn("_slice", ((F.col("_at") - F.pmod("_at", F.lit(width))) / width)
                            .cast("long")))
    before = (Window.partitionBy("sensor_id", "_slice").orderBy("_at")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_tick = per_tick.withColumn("_before", F.max("_tick_max").over(before))
    per_tick = carry_max(per_tick, ["sensor_id"], F.col("_tick_max"), "_seed")
    per_tick = per_tick.select(*tick, F.greatest("_before", "_seed").alias("_earlier_ticks"))
    df = df.join(per_tick.hint("merge"), tick, "left")
    prior = F.greatest("_within_tick", "_earlier_ticks")
    late = F.coalesce(F.col("ts") < prior, F.lit(False))
    return df.select(
        "row_id", "sensor_id", "ts", F.col("broker_ts").alias("arrival"), late.alias("late"),
        F.when(late, F.unix_millis(prior) - F.unix_millis("ts")).otherwise(F.lit(0))
        .cast("bigint").alias("lateness_ms"))


def message_quality_daily(parsed: DataFrame, late: DataFrame) -> DataFrame:
    """Daily data-quality counts by UTC date of arrival: rejects by reason, missing
    timestamp, missing or unparseable location, and late readings."""
    good = ~F.col("bad")
    loc_empty = F.col("location").isNull() | (F.col("location") == "")
    lat, _ = parse_location("location")
    per_row = parsed.select(
        F.to_date("broker_ts").alias("date"), "row_id",
        (F.col("reason") == "null_value").cast("int").alias("null_value"),
        (F.col("reason") == "not_json").cast("int").alias("not_json"),
        (F.col("reason") == "wrong_type").cast("int").alias("wrong_type"),
        (good & F.col("ts").isNull()).cast("int").alias("no_timestamp"),
        (good & loc_empty).cast("int").alias("no_location"),
        (good & ~loc_empty & lat.isNull()).cast("int").alias("bad_location"))
    counts = per_row.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["null_value", "not_json", "wrong_type", "no_timestamp", "no_location",
                    "bad_location"]])
    late_counts = (late.where("late").groupBy(F.to_date("arrival").alias("date"))
                   .agg(F.count(F.lit(1)).alias("late")))
    return (counts.join(late_counts, "date", "left")
            .select("date", "records", "null_value", "not_json", "wrong_type", "no_timestamp",
                    "no_location", "bad_location",
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


def feature_skew_daily(features: DataFrame, sent: dict[str, str],
                       tolerance: float = 0.015) -> DataFrame:
    """Per UTC day and feature: readings whose recomputed value is more than ``tolerance``
    from the one the producer sent, and how many sensors they come from.

    ``sent`` names the sent column of each feature. Rows are added up per sensor and day
    first, so counting sensors needs no distinct over readings.
    """
    differs = {f: F.abs(F.col(f) - F.col(s)) > tolerance for f, s in sent.items()}
    per_sensor = features.groupBy(F.to_date("ts").alias("date"), "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(d).alias(f) for f, d in differs.items()])
    long = per_sensor.select("date", "readings", F.explode(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("differing")) for f in sent])).alias("f"))
    return (long.select("date", "f.feature", "readings", "f.differing")
            .groupBy("date", "feature")
            .agg(F.sum("readings").alias("readings"), F.sum("differing").alias("differing"),
                 F.count_if(F.col("differing") > 0).alias("sensors"))
            .select("date", "feature", "readings", "differing",
                    (F.col("differing") / F.col("readings")).alias("share"), "sensors"))
