"""Model fitting, persistence and scoring on the training table."""

import pytest

from sensorlake.ml import models as ml
from sensorlake.plans import training


def test_one_class_label_is_rejected(spark):
    # Made-up training rows for the test: every label is 0.
    rows = [(float(i), 50.0, 1, 2, 0.0, 0.0, float(i), 0) for i in range(10)]
    df = spark.createDataFrame(rows, "temperature double, humidity double, hour_of_day int, "
                               "day_of_week int, temp_change_rate double, "
                               "humidity_change_rate double, avg_temp_last_5min double, "
                               "status_flag int")
    with pytest.raises(ValueError, match="class"):
        ml.fit(ml.STATUS, df)


def test_predict_batch_probabilities(spark, sf001):
    rows = training.predict_batch(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.prediction in (0.0, 1.0)
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == float(r.probability[1] > r.probability[0])


def test_held_out_models_beat_constant_baselines(spark, sf001):
    got = {r.model: r for r in training.evaluate_models(spark, sf001).collect()}
    assert got["status"].value > got["status"].baseline
    assert got["anomaly"].value >= got["anomaly"].baseline
    assert got["humidity"].value < got["humidity"].baseline
    assert all(r.test_rows > 0 for r in got.values())


def test_save_load_identical(spark, sf0001):
    assert {(r.model, r.mismatches) for r in training.save_load_models(spark, sf0001).collect()} \
        == {("status", 0), ("anomaly", 0), ("humidity", 0)}
