"""Alert episodes: anomalous readings of a sensor, grouped where quiet time separates them.

Readings are first summarised per sensor and time slice. A slice is shorter than the
quiet gap, so its alerts always belong to one episode, and everything that looks
across slices runs on that summary. Its size is bounded by the clock, not by the
number of readings, so a busy sensor costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequences import carry_max, with_slice

SCORE = "anomaly_prediction"
SLICE_SECONDS = 900


def _after(time: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + int(seconds) * 1_000_000)


def _numbered(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``_episode``, counted per sensor, to slices with ``first_alert`` and ``last_alert``."""
    order = Window.partitionBy("sensor_id").orderBy("_slice")
    new = F.col("first_alert") >= _after("_previous", gap_seconds)
    return (slices.withColumn("_previous", F.lag("last_alert").over(order))
            .withColumn("_episode", F.count_if(F.coalesce(new, F.lit(True))).over(order)))


def alert_history(wide: DataFrame, threshold: float = 0.8, gap_seconds: int = 1800) -> DataFrame:
    """Alert episodes per sensor: readings with a score of at least ``threshold``, a new
    episode starting when one comes ``gap_seconds`` (1 or more) or more after the previous one."""
    alerts = with_slice(wide.where(F.col(SCORE) >= threshold), "time",
                        min(SLICE_SECONDS, gap_seconds))
    slices = alerts.groupBy("sensor_id", "_slice").agg(
        F.min("time").alias("first_alert"), F.max("time").alias("last_alert"),
        F.count(F.lit(1)).alias("alerts"), F.max(SCORE).alias("max_score"),
        F.max("temperature").alias("max_temperature"))
    episodes = _numbered(slices, gap_seconds).groupBy("sensor_id", "_episode").agg(
        F.min("first_alert").alias("first_alert"), F.max("last_alert").alias("last_alert"),
        F.sum("alerts").alias("alerts"), F.max("max_score").alias("max_score"),
        F.max("max_temperature").alias("max_temperature"))
    return episodes.select("sensor_id", "first_alert", "last_alert",
                           _after("last_alert", gap_seconds).alias("episode_end"),
                           "alerts", "max_score", "max_temperature")


def episode_context(wide: DataFrame, threshold: float = 0.8, gap_seconds: int = 1800) -> DataFrame:
    """Alert episodes with the sensor's last normal reading before each and the time of the
    first normal one after it, however long the silence in between; null if there is none.

    A reading is normal when its score is below ``threshold``; a null score is neither.
    """
    rows = with_slice(wide.where(F.col(SCORE).isNotNull())
                      .select("sensor_id", "time", SCORE, "temperature", "humidity"),
                      "time", min(SLICE_SECONDS, gap_seconds))
    same = Window.partitionBy("sensor_id", "_slice")
    alert = F.when(F.col(SCORE) >= threshold, F.col("time"))
    rows = (rows.withColumn("_first", F.min(alert).over(same))
            .withColumn("_last", F.max(alert).over(same)))
    normal, reading = F.col(SCORE) < threshold, F.struct("time", "temperature", "humidity")
    slices = rows.groupBy("sensor_id", "_slice").agg(
        F.max(alert).alias("last_alert"), F.min(alert).alias("first_alert"),
        F.max(F.when(normal & (F.col("time") < F.col("_first")), reading)).alias("_before"),
        F.min(F.when(normal & (F.col("time") > F.col("_last")), F.col("time"))).alias("_after"),
        F.max(F.when(normal, reading)).alias("_newest"),
        F.min(F.when(normal, F.col("time"))).alias("_oldest"))
    order = Window.partitionBy("sensor_id").orderBy("_slice")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    slices = slices.select(
        "sensor_id", "_slice", "first_alert", "last_alert",
        F.coalesce("_before", F.max("_newest").over(earlier)).alias("_before"),
        F.coalesce("_after", F.min("_oldest").over(later)).alias("_after"))
    episodes = (_numbered(slices.where("first_alert is not null"), gap_seconds)
                .groupBy("sensor_id", "_episode")
                .agg(F.min("first_alert").alias("first_alert"),
                     F.max("last_alert").alias("last_alert"),
                     F.min_by("_before", "_slice").alias("_before"),
                     F.max_by("_after", "_slice").alias("recovered_at")))
    return episodes.select(
        "sensor_id", "first_alert", "last_alert",
        _after("last_alert", gap_seconds).alias("episode_end"),
        F.col("_before.time").alias("normal_before"),
        F.col("_before.temperature").alias("temperature_before"),
        F.col("_before.humidity").alias("humidity_before"), "recovered_at")


def with_other_sensors(episodes: DataFrame, slice_seconds: int = 1800) -> DataFrame:
    """Add ``other_sensors``: how many other sensors have an episode open at some moment of
    this one. Episodes are open from ``first_alert`` up to, not including, ``episode_end``.

    Episodes meet in the time slices that both are open in. Each meeting counts in the
    slice in which it begins, and of a sensor's episodes only the first one met, so
    the count is a plain sum that tasks add up before the shuffle.
    """
    width = int(slice_seconds) * 1_000_000
    first, end = F.unix_micros("first_alert"), F.unix_micros("episode_end")

    def slice_of(us: Column) -> Column:
        return F.floor(us / width)

    spans = (episodes.select("sensor_id", first.alias("s"), end.alias("e"))
             .withColumn("p", F.lag("e").over(Window.partitionBy("sensor_id").orderBy("s")))
             .withColumn("slice", F.explode(F.sequence(slice_of(F.col("s")),
                                                       slice_of(F.col("e") - 1)))))
    a, b = spans.alias("a"), spans.alias("b")
    met = a.join(b, (F.col("a.slice") == F.col("b.slice"))
                 & (F.col("a.sensor_id") != F.col("b.sensor_id"))
                 & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e"))
                 & (slice_of(F.greatest("a.s", "b.s")) == F.col("a.slice"))
                 & (F.col("b.p").isNull() | (F.col("b.p") <= F.col("a.s"))))
    counts = met.groupBy(F.col("a.sensor_id").alias("sensor_id"),
                         F.timestamp_micros("a.s").alias("first_alert")).agg(
        F.count(F.lit(1)).alias("other_sensors"))
    return (episodes.join(counts, ["sensor_id", "first_alert"], "left")
            .withColumn("other_sensors", F.coalesce("other_sensors", F.lit(0))))


def judged_episodes(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Alert episodes of readings that are judged already (``sensor_id, ts, temperature,
    anomalous``; one per sensor and time), with ``longest_run``, the most anomalous readings
    in a row: a single glitch has 1, a lasting anomaly many.
    """
    rows = with_slice(readings, "ts", min(SLICE_SECONDS, gap_seconds))
    normal = F.when(~F.col("anomalous"), F.col("ts"))
    so_far = Window.partitionBy("sensor_id", "_slice").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = carry_max(rows.withColumn("_within", F.max(normal).over(so_far)), ["sensor_id"], normal, "_seed")
    # Readings of one run share the last normal reading before them.
    runs = rows.where("anomalous").groupBy(
        "sensor_id", "_slice", F.greatest("_within", "_seed").alias("_run")).agg(
        F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert"),
        F.count(F.lit(1)).alias("alerts"), F.max("temperature").alias("max_temperature"))
    slices = runs.groupBy("sensor_id", "_slice").agg(
        F.min("first_alert").alias("first_alert"), F.max("last_alert").alias("last_alert"))
    numbers = _numbered(slices, gap_seconds).select("sensor_id", "_slice", "_episode")

    def summed(rows: DataFrame, *keys: str, longest: str) -> DataFrame:
        return rows.groupBy("sensor_id", "_episode", *keys).agg(
            F.min("first_alert").alias("first_alert"), F.max("last_alert").alias("last_alert"),
            F.sum("alerts").alias("alerts"), F.max("max_temperature").alias("max_temperature"),
            F.expr(longest).alias("longest_run"))

    whole_runs = summed(runs.join(numbers, ["sensor_id", "_slice"]), "_run", longest="sum(alerts)")
    return summed(whole_runs, longest="max(longest_run)").drop("_episode")


def sensor_sites(points: DataFrame) -> DataFrame:
    """Each sensor's site: that of its last written point that has one, else null."""
    return points.where("sensor_id is not null").groupBy("sensor_id").agg(
        F.max_by("site", F.when(F.col("site").isNotNull(), F.col("write_seq"))).alias("site"))


def alert_incidents(episodes: DataFrame, sites: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Episodes of one site that are open at the same time, directly or through others, as one row.

    A sensor without a site is a site of its own. An episode opens an incident when all
    earlier ones of the site have ended. Their latest end is a running maximum that
    time slices hand on, so a large site is not ordered in one task.
    """
    place = F.coalesce(F.concat(F.lit("site "), "site"), F.concat(F.lit("sensor "), "sensor_id"))
    rows = with_slice(episodes.join(sites, "sensor_id", "left").withColumn("_place", place),
                      "first_alert", slice_seconds)
    order = Window.partitionBy("_place", "_slice").orderBy("first_alert", "sensor_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = carry_max(rows.withColumn("_within", F.max("episode_end").over(earlier)), ["_place"],
                     F.col("episode_end"), "_seed")
    ended = F.greatest("_within", "_seed")
    opens = F.when(ended.isNull() | (F.col("first_alert") >= ended), F.col("first_alert"))
    rows = rows.withColumn("_opens", opens).drop("_within", "_seed")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = carry_max(rows.withColumn("_within", F.max("_opens").over(so_far)), ["_place"],
                     F.col("_opens"), "_seed")
    return rows.groupBy("_place", "site", F.greatest("_within", "_seed").alias("incident_start")).agg(
        F.min(F.struct("first_alert", "sensor_id")).alias("_first"),
        F.max("episode_end").alias("incident_end"), F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("episodes"), F.sum("alerts").alias("alerts"),
        F.max("max_score").alias("max_score")).select(
        "incident_start", F.col("_first.sensor_id").alias("first_sensor"), "site", "incident_end",
        "sensors", "episodes", "alerts", "max_score")
