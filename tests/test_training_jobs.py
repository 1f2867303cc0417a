"""Training jobs: rows used, settings and feature order; predictions for every reading once."""

import pytest
from pyspark.sql import functions as F

from sensorlake.ml import models as ml
from sensorlake.operators.ingest import dedupe_records, good_readings, parse_records
from sensorlake.plans import streams, training
from sensorlake.plans.common import messages


def test_train_models_summary(spark, sf0001):
    labelled = training.labelled_training(spark, sf0001)
    got = {r.model: r for r in training.train_models(spark, sf0001).collect()}
    assert set(got) == set(ml.SPECS)
    for name, spec in ml.SPECS.items():
        assert got[name].rows_used == labelled.dropna(subset=[spec.label, *spec.features]).count()
        assert (got[name].label, got[name].features) == (spec.label, spec.features)


def test_single_models_use_their_settings(spark, sf0001):
    status = training.train_status_model(spark, sf0001).first()
    assert (status.num_trees, status.max_depth, status.num_features) == (10, 5, 7)
    humidity = training.train_humidity_model(spark, sf0001).first()
    assert (humidity.num_trees, humidity.num_features) == (20, 5)
    anomaly = training.train_anomaly_model(spark, sf0001).first()
    used = ml.ANOMALY.usable(training.labelled_training(spark, sf0001))
    assert anomaly.num_features == 5
    assert anomaly.rows_used == used.count()
    assert anomaly.positives == used.where("is_temp_anomaly = 1").count()


def test_train_from_messages_uses_all_good_readings(spark, sf0001):
    good = good_readings(parse_records(dedupe_records(messages(spark, sf0001)))).count()
    got = streams.train_from_messages(spark, sf0001).collect()
    assert {r.model for r in got} == set(ml.SPECS)
    assert {r.rows_used for r in got} == {good}


def test_joined_and_streamed_predictions_cover_each_record_once(spark, sf0001):
    records = parse_records(dedupe_records(messages(spark, sf0001)))
    expected = sorted(r.row_id for r in records.select("row_id").collect())
    joined = streams.attach_predictions(spark, sf0001)
    assert sorted(r.row_id for r in joined.select("row_id").collect()) == expected
    streamed = streams.score_message_stream(spark, sf0001)
    assert sorted(r.row_id for r in streamed.select("row_id").collect()) == expected
    assert streamed.where(F.col("anomaly_probability").isNull()).count() == 0


def test_missing_model_is_an_error(tmp_path, spark):
    with pytest.raises(Exception, match="exist|metadata"):
        ml.load_all(str(tmp_path / "no-models"))
