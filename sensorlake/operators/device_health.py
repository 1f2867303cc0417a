"""What is known about a device at a given moment: its latest reports up to then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequences import carry_max, with_slice


def with_latest_reports(events: DataFrame, reports: DataFrame, fields: dict[str, str],
                        slice_seconds: int = 3600) -> DataFrame:
    """Each event (``sensor_id, time, ...``) with the sensor's latest report at or before it.

    ``reports`` has ``sensor_id``, ``time`` and the columns that ``fields`` names, each with the
    name for the time of its report. Every field is looked up by itself, however old its
    last report is; without one, value and time are null.

    Events and reports are put in one order. A latest report is a running maximum by time, which
    slices hand on to later ones, so events never meet all reports of their sensor.
    """
    rows = events.withColumn("_event", F.lit(True)).unionByName(
        reports.select("sensor_id", "time", *fields), allowMissingColumns=True)
    rows = with_slice(rows, "time", slice_seconds)
    up_to_now = Window.partitionBy("sensor_id", "_slice").orderBy("time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    for field in fields:
        report = F.when(F.col(field).isNotNull(), F.struct("time", field))
        rows = carry_max(rows.withColumn(f"_in_{field}", F.max(report).over(up_to_now)), ["sensor_id"],
                         report, f"_before_{field}")
    latest = {field: F.coalesce(f"_in_{field}", f"_before_{field}") for field in fields}
    return rows.where("_event").select(*events.columns, *[
        column for field, at in fields.items()
        for column in (latest[field][field].alias(field), latest[field]["time"].alias(at))])
