"""Monitoring views over wide readings: current status, heat-map cells, severity,
trends against predictions, histograms, correlations, anomalous runs, score drift,
ROC points and hourly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import format_location
from sensorlake.functions.numeric import pearson
from sensorlake.functions.time import bucket_end, bucket_start
from sensorlake.operators.points import ts_lit
from sensorlake.operators.sequences import carry_max, with_slice
from sensorlake.schemas import READING_POINT_FIELDS

HOUR = 3600
SCORE = "anomaly_prediction"


def threshold_status(wide: DataFrame, as_of, temperature_max: float = 70.0,
                     humidity_min: float = 20.0, humidity_max: float = 80.0) -> DataFrame:
    """Each sensor's latest reading before ``as_of`` judged against fixed limits."""
    latest = wide.where(F.col("time") < ts_lit(as_of)).groupBy("sensor_id").agg(
        F.max("time").alias("last_reading"),
        F.max_by("temperature", "time").alias("temperature"),
        F.max_by("humidity", "time").alias("humidity"))
    t, h = F.col("temperature"), F.col("humidity")
    return latest.select(
        "sensor_id", "last_reading", "temperature", "humidity",
        F.when(t.isNull(), None).when(t > temperature_max, "high").otherwise("ok")
        .alias("temperature_state"),
        F.when(h.isNull(), None).when(h < humidity_min, "low").when(h > humidity_max, "high")
        .otherwise("ok").alias("humidity_state"))


def geo_grid(wide: DataFrame, cell_degrees: float = 10.0, threshold: float = 0.8) -> DataFrame:
    """Heat-map cells of ``cell_degrees``: readings, distinct sensors, mean temperature and
    anomalies per cell of valid coordinates."""
    valid = wide.where(F.col("latitude").between(-90.0, 90.0)
                       & F.col("longitude").between(-180.0, 180.0))
    cells = valid.select(
        F.floor(F.col("latitude") / cell_degrees).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cell_lon"),
        "sensor_id", "temperature", SCORE)
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor_id").alias("sensors"),
        F.avg("temperature").alias("avg_temperature"),
        F.count_if(F.col(SCORE) >= threshold).alias("anomalies"))


def anomaly_severity(wide: DataFrame, cuts=(0.8, 0.9, 0.95)) -> DataFrame:
    """Severity band of each anomalous reading: low [c1, c2), medium [c2, c3), high >= c3."""
    low, mid, high = cuts
    s = F.col(SCORE)
    return wide.where(s >= low).select(
        "sensor_id", "time", SCORE,
        F.when(s >= high, "high").when(s >= mid, "medium").otherwise("low").alias("severity"))


def actual_vs_predicted(wide: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Per sensor and hour (labelled by its end): measured and predicted humidity, the mean
    residual and the root mean squared residual."""
    rows = wide.where(F.col("humidity").isNotNull() & F.col("humidity_prediction").isNotNull())
    resid = F.col("humidity") - F.col("humidity_prediction")
    return rows.groupBy("sensor_id", bucket_end("time", seconds).alias("bucket_end")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("humidity").alias("humidity"),
        F.avg("humidity_prediction").alias("predicted"), F.avg(resid).alias("residual"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"))


def anomaly_timeline(wide: DataFrame, threshold: float = 0.8, seconds: int = HOUR) -> DataFrame:
    """Hourly temperature per sensor with anomalous hours marked."""
    agg = wide.groupBy("sensor_id", bucket_end("time", seconds).alias("bucket_end")).agg(
        F.avg("temperature").alias("temperature"),
        F.count_if(F.col(SCORE) >= threshold).alias("anomalies"),
        F.max(SCORE).alias("max_score"))
    return agg.withColumn("flagged", F.col("anomalies") > 0)


def reading_histogram(wide: DataFrame, field: str = "temperature", lo: float = 0.0,
                      hi: float = 100.0, bins: int = 20) -> DataFrame:
    """Equal-width bins over [lo, hi); bin 0 holds values below lo and bin bins+1 values at
    or above hi."""
    if field not in READING_POINT_FIELDS:
        raise ValueError(f"unknown field {field!r}")
    width = (hi - lo) / bins
    v = F.col(field)
    b = (F.when(v < lo, 0).when(v >= hi, bins + 1)
         .otherwise(F.floor((v - lo) / width).cast("int") + 1))
    counts = wide.where(v.isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    n = F.col("bin")
    return counts.select(
        F.col("bin").cast("int"),
        F.when(n == 0, None).when(n == bins + 1, F.lit(hi)).otherwise(lo + (n - 1) * width)
        .cast("double").alias("lower"),
        F.when(n == 0, F.lit(lo)).when(n == bins + 1, None).otherwise(lo + n * width)
        .cast("double").alias("upper"),
        "count")


FACTORS = ["temperature", "humidity", "humidity_prediction", "status_flag"]


def anomaly_factors(wide: DataFrame, factors=None) -> DataFrame:
    """Correlation of the anomaly score with each factor over all readings, in one pass."""
    factors = list(factors or FACTORS)
    aggs = []
    for f in factors:
        aggs += [F.regr_count(SCORE, f).alias(f"n_{f}"), pearson(f, SCORE).alias(f"c_{f}")]
    one = wide.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f"n_{f}").alias("n"),
                                        F.col(f"c_{f}").alias("correlation"))
                               for f in factors]))
    return one.select(rows.alias("r")).select("r.factor", F.col("r.n").cast("bigint").alias("n"),
                                              "r.correlation")


def anomaly_runs(wide: DataFrame, threshold: float = 0.8, min_length: int = 2,
                 slice_seconds: int = 900) -> DataFrame:
    """Maximal runs of consecutive anomalous readings per sensor (a null score breaks a
    run), at least ``min_length`` long.

    Each anomalous row belongs to the run opened after the sensor's latest
    non-anomalous row before it; that "last break" is a running max, computed
    per (sensor, time slice) and seeded from earlier slices, so the run key is
    found without ordering a whole sensor in one task.
    """
    anomalous = F.coalesce(F.col(SCORE) >= threshold, F.lit(False))
    rows = with_slice(wide.select("sensor_id", "time", SCORE, anomalous.alias("_a")),
                      "time", slice_seconds)
    brk = F.when(~F.col("_a"), F.col("time"))
    running = (Window.partitionBy("sensor_id", "_slice").orderBy("time")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_within", F.max(brk).over(running))
    rows = carry_max(rows, ["sensor_id"], brk, "_seed")
    run_key = F.greatest("_within", "_seed")
    runs = rows.where("_a").groupBy("sensor_id", run_key.alias("_run")).agg(
        F.min("time").alias("run_start"), F.max("time").alias("run_end"),
        F.count(F.lit(1)).alias("length"), F.max(SCORE).alias("max_score"))
    return runs.where(F.col("length") >= min_length).select(
        "sensor_id", "run_start", "run_end", "length", "max_score")


def roc_curve(spark: SparkSession, wide: DataFrame, label: str = "status_flag",
              score: str = SCORE, steps: int = 100) -> DataFrame:
    """ROC points at thresholds 0, 1/steps, ..., 1 and the trapezoid AUC.

    Scores are binned once (bin k = the largest threshold index with
    k/steps <= score), so the data is aggregated in one pass to at most
    steps + 2 rows; cumulative sums over that tiny table give every point.
    """
    rows = wide.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    s = F.col(score)
    k0 = F.floor(s * steps).cast("long")
    k1 = F.when((k0 + 1) / steps <= s, k0 + 1).when(k0 / steps > s, k0 - 1).otherwise(k0)
    k = F.when(s < 0, -1).when(k1 > steps, steps).otherwise(k1)
    bins = rows.groupBy(k.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    total_pos = bins.agg(F.sum("pos")).scalar()
    total_neg = bins.agg(F.sum("neg")).scalar()
    grid = spark.range(0, steps + 1).select(F.col("id").alias("k"))
    dense = grid.join(bins, "k", "left").fillna(0, ["pos", "neg"])
    down = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow)
    pts = dense.select(
        (F.col("k") / float(steps)).alias("threshold"),
        F.when(total_pos > 0, F.sum("pos").over(down) / total_pos).alias("tpr"),
        F.when(total_neg > 0, F.sum("neg").over(down) / total_neg).alias("fpr"))
    ends = spark.range(0, 2).select(F.col("id").cast("double").alias("fpr"),
                                    F.col("id").cast("double").alias("tpr"))
    curve = pts.select("fpr", "tpr").unionByName(ends)
    order = Window.orderBy("fpr", "tpr")
    area = curve.select(((F.col("fpr") - F.lag("fpr").over(order))
                         * (F.col("tpr") + F.lag("tpr").over(order)) / 2).alias("a"))
    auc = area.agg(F.sum("a")).scalar()
    return pts.select("threshold", "tpr", "fpr", auc.alias("auc"))


def hourly_rollup(wide: DataFrame, fields=None, seconds: int = HOUR) -> DataFrame:
    """Per sensor, hour (labelled by its end) and field: count, mean, min and max of the
    field's non-null values. Fields are unpivoted, so one aggregation covers all."""
    fields = list(fields or READING_POINT_FIELDS)
    long = wide.select("sensor_id", bucket_end("time", seconds).alias("bucket_end"),
                       F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                                    F.col(f).cast("double").alias("value"))
                                           for f in fields])).alias("p"))
    long = long.select("sensor_id", "bucket_end", "p.field", "p.value").where(
        F.col("value").isNotNull())
    return long.groupBy("sensor_id", "bucket_end", "field").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def rollup_date(bucket_end_col: str = "bucket_end", seconds: int = HOUR):
    """UTC date an hour bucket belongs to (the date of its start)."""
    return F.to_date(bucket_start(F.timestamp_micros(F.unix_micros(bucket_end_col) - 1), seconds))


def location_text(wide: DataFrame) -> DataFrame:
    return wide.select("sensor_id", "time",
                       format_location("latitude", "longitude").alias("location"))


def daily_gaps(wide: DataFrame, slice_seconds: int = 900) -> DataFrame:
    """Per sensor and UTC date of reading: readings, first and last reading time, and the
    longest silence ending that day (seconds since the sensor's previous reading,
    which may lie on an earlier day; null for the sensor's very first reading).

    The previous reading comes from ``lag`` within (sensor, day) window partitions,
    seeded for each day's first row by the latest reading of earlier days.
    """
    rows = with_slice(wide.select("sensor_id", "time"), "time", slice_seconds)
    w = Window.partitionBy("sensor_id", "_slice").orderBy("time")
    rows = rows.withColumn("_lag", F.lag("time").over(w))
    rows = carry_max(rows, ["sensor_id"], F.col("time"), "_seed")
    prev = F.coalesce(F.col("_lag"), F.col("_seed"))
    gap = (F.unix_micros("time") - F.unix_micros(prev)) / 1e6
    return (rows.groupBy("sensor_id", F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_reading"),
                 F.max("time").alias("last_reading"), F.max(gap).alias("max_gap_seconds")))


def device_health_latest(health: DataFrame, as_of, battery_min: float = 20.0,
                         rssi_min: float = -90.0) -> DataFrame:
    """Each sensor's latest device-health report before ``as_of`` with battery and signal
    judged against limits ('low' below the limit, else 'ok'; null when missing)."""
    latest = health.where(F.col("time") < ts_lit(as_of)).groupBy("sensor_id").agg(
        F.max("time").alias("last_report"),
        F.max_by("battery_pct", "time").alias("battery_pct"),
        F.max_by("rssi_dbm", "time").alias("rssi_dbm"))
    b, r = F.col("battery_pct"), F.col("rssi_dbm")
    return latest.select(
        "sensor_id", "last_report", "battery_pct", "rssi_dbm",
        F.when(b.isNull(), None).when(b < battery_min, "low").otherwise("ok").alias("battery_state"),
        F.when(r.isNull(), None).when(r < rssi_min, "low").otherwise("ok").alias("signal_state"))


def model_drift_daily(wide: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings with a status flag and a status score, and those
    where the two disagree. Values from 0.5 up stand for 1, so classes and scores between
    0 and 1 are judged alike; null and NaN count as absent."""
    score, flag = F.nanvl("status_prediction", F.lit(None)), F.nanvl("status_flag", F.lit(None))
    rows = wide.select("sensor_id", F.to_date("time").alias("date"),
                       ((score >= 0.5) != (flag >= 0.5)).alias("differs"))
    return (rows.where(F.col("differs").isNotNull()).groupBy("sensor_id", "date")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if("differs").alias("disagreements"))
            .withColumn("share", F.col("disagreements") / F.col("readings")))
