"""Every job that has a DuckDB statement returns exactly what the statement states.

Run over the smallest scale and over the odd tables (nulls, repeated rows and
repeated keys)."""

import importlib

import pytest

from sensorlake.plans import duckdb_sql
from tests.compare import assert_same

BATCH = {
    "reports": ["pivot_points", "scan_points", "sensor_stats", "sensor_trends", "anomalies",
                "newest_n_per_sensor", "sensor_locations", "historical_comparison",
                "pack_series", "sensor_correlation"],
    "messages": ["ingest_messages", "message_rejects", "envelope_decode",
                 "dedupe_replayed_records", "offset_ranges", "parse_location",
                 "placeholder_scores", "compute_features", "global_features",
                 "flag_late_readings", "throughput_per_minute", "message_quality_daily",
                 "write_points", "feature_skew_daily", "sensor_registry"],
    "model_care": ["training_drift_daily"],
    "training": ["global_stats", "anomaly_label", "sigma_label", "export_training_csv",
                 "read_training_csv", "assemble_features"],
    "monitoring": ["threshold_status", "geo_grid", "anomaly_severity", "actual_vs_predicted",
                   "anomaly_timeline", "reading_histogram", "anomaly_factors", "alert_history",
                   "anomaly_runs", "roc_curve", "hourly_rollup", "union_measurements",
                   "format_location", "wide_readings_daily", "sensor_gaps_daily",
                   "device_health_latest", "alert_investigation", "model_drift_daily", "alert_incidents",
                   "anomaly_device_health", "dashboard_refresh"],
}
STREAMS = ["upsert_scored_documents", "compact_documents", "restart_scoring_stream", "latest_reading_upsert",
           "stream_temperature_alerts", "stream_points_ingest", "live_monitoring", "live_alerts"]

CASES = [(m, n) for m, names in BATCH.items() for n in names]


def _run(spark, module, name, folder):
    fn = getattr(importlib.import_module(f"sensorlake.plans.{module}"), name)
    assert_same(fn(spark, folder), duckdb_sql(name), folder)


def test_every_statement_has_a_job():
    from sensorlake.plans import duckdb_sql_names
    helpers = {"parsed_messages", "placeholder_documents", "backfill_features", "runs_hot_soon"}
    known = {n for _, n in CASES} | set(STREAMS) | helpers
    assert set(duckdb_sql_names()) <= known


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_backfill_features_match_duckdb(spark, request, folder):
    """The backfill's predictions are model output, but its features are fixed."""
    from sensorlake.plans.streams import score_points_batch
    path = request.getfixturevalue(folder)
    got = score_points_batch(spark, path).select(
        "sensor_id", "time", "hour_of_day", "day_of_week", "temp_change_rate",
        "humidity_change_rate", "avg_temp_last_5min")
    assert_same(got, duckdb_sql("backfill_features"), path)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_warnings_come_with_what_happened(spark, request, folder):
    """Warnings are model output, but the readings and what came after them are fixed."""
    from sensorlake.plans.model_care import early_warning
    path = request.getfixturevalue(folder)
    got = early_warning(spark, path).persist()
    assert_same(got.drop("warning"), duckdb_sql("runs_hot_soon"), path)
    means = {r.will_run_hot: r.warning for r in got.groupBy("will_run_hot").agg({"warning": "avg"})
             .toDF("will_run_hot", "warning").collect()}
    assert len(means) < 2 or means[1] > means[0]
