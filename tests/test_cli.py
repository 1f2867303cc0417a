"""The command-line runner finds jobs by name and writes their result."""

import pytest

from sensorlake.__main__ import find_job, main


def test_finds_jobs_by_name():
    assert find_job("sensor_stats").__module__ == "sensorlake.plans.reports"
    assert find_job("ingest_messages").__module__ == "sensorlake.plans.messages"
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job_and_writes_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "stats")
    main(["sensor_stats", sf0001, "--show", "0", "--out", out])
    assert spark.read.parquet(out).count() > 0
