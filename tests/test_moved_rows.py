"""Tables as long as the log are moved between tasks no more often than needed."""

from pyspark.sql import functions as F

from sensorlake.operators import dashboard
from sensorlake.plans.common import points
from sensorlake.sources import tables
from sensorlake.streaming import monitoring
from tests.compare import spark_rows
from tests.test_join_plans import plan


def stored_points(spark, folder):
    """Made-up points: the sensor's second reading of the same time has no latitude."""
    rows = [("a_0_1", "temperature", 20.0, 1), ("a_0_1", "latitude", 5.0, 1),
            ("a_0_2", "temperature", 21.0, 2), ("a_0_2", "humidity", 50.0, 2)]
    (spark.createDataFrame(rows, "row_id string, field string, value double, offset long")
     .select("*", F.lit("sensor_data").alias("measurement"), F.lit("a").alias("sensor_id"),
             F.timestamp_seconds(F.lit(60)).alias("time"), F.lit("1970-01-01").cast("date").alias("date"),
             F.timestamp_seconds(F.lit(61)).alias("broker_ts"), F.lit(0).alias("partition"))
     .write.parquet(folder))
    return monitoring.read_points(spark, folder)


def test_newest_points_are_found_by_sensor_and_time(spark, tmp_path):
    newest = stored_points(spark, str(tmp_path / "points"))
    assert sorted((r.field, r.row_id, r.value) for r in newest.collect()) == [
        ("humidity", "a_0_2", 50.0), ("latitude", "a_0_1", 5.0), ("temperature", "a_0_2", 21.0)]
    moved = [line for line in plan(newest).splitlines() if "hashpartitioning" in line]
    assert moved and not any("field" in line.split("hashpartitioning(")[1].split(")")[0] for line in moved)


def test_refreshed_points_are_written_where_they_are(spark, sf0001, tmp_path, monkeypatch):
    gathered = {}

    def write(df, path, partition_cols, gather=True):
        gathered[path.rsplit("/", 1)[1]] = gather
        tables.overwrite_partitions(df, path, partition_cols, gather=gather)

    monkeypatch.setattr(dashboard, "overwrite_partitions", write)
    dashboard.refresh_hourly(points(spark, sf0001), str(tmp_path / "steps"))
    assert gathered == {"points": False, "hourly": True, "runs": True}
    assert spark_rows(dashboard.read_hourly(spark, str(tmp_path / "steps")))
