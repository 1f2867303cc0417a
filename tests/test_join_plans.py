"""Tables as long as the log are joined by sorting, not sent whole through the driver."""

import pytest
from sensorlake.plans import messages, streams
from tests.builders import envelope, reading_json


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    # Made-up readings of two sensors.
    rows = [(0, n, reading_json(f"s{n % 2}", n * 1000, 20.0 + n, 50.0)) for n in range(40)]
    envelope(spark, rows).write.parquet(f"{folder}/sensor_messages.parquet")
    return folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def estimated_size(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_parsed_readings_are_not_taken_for_a_small_table(spark, log_dir):
    log = spark.read.parquet(f"{log_dir}/sensor_messages.parquet")
    readings = messages.good_readings(spark, log_dir).select("row_id", "sensor_id", "ts")
    assert estimated_size(readings) > estimated_size(log) / 20


def test_compute_features_broadcasts_nothing(spark, log_dir):
    assert "BroadcastExchange" not in plan(messages.compute_features(spark, log_dir))


def test_lateness_broadcasts_nothing(spark, log_dir):
    assert "BroadcastExchange" not in plan(messages.flag_late_readings(spark, log_dir))


def test_last_offsets_are_sent_to_the_readings(spark, log_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        joined = plan(streams.with_last_offset(messages.parsed_log(spark, log_dir)))
    finally:
        spark.conf.set(threshold, before)
    assert "BuildRight" in joined and "SortMergeJoin" not in joined


def test_a_batch_parses_its_own_records_once(spark, log_dir):
    first, second = streams.overlapping_batches(messages.messages(spark, log_dir))
    assert sorted(r.offset for r in first.collect()) == list(range(24))
    assert sorted(r.offset for r in second.collect()) == list(range(16, 40))
    documents = streams.scoring.score_records(first, None)
    assert "Generate" not in plan(first) and plan(documents).count("Generate explode") == 1


def test_predictions_are_joined_by_sorting(spark, log_dir):
    parsed = messages.parsed_log(spark, log_dir)
    scores = messages.placeholder_scores_frame(parsed).select("row_id", "status_prediction")
    joined = streams.with_predictions(parsed.select("row_id", "sensor_id"), scores)
    assert joined.count() == 40 and "BroadcastExchange" not in plan(joined)


def test_all_jobs_on_features_and_lateness_broadcast_nothing(spark, log_dir):
    for job in (messages.global_features, messages.feature_skew_daily):
        assert "BroadcastExchange" not in plan(job(spark, log_dir))


def test_quality_report_broadcasts_only_daily_counts(spark, log_dir):
    report = plan(messages.quality_report(messages.parsed_log(spark, log_dir)))
    assert report.count("BroadcastExchange") <= 1 and report.count("SortMergeJoin") >= 2
