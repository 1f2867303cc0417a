"""Choosing model settings and refreshing saved models."""

import pytest
from pyspark.sql import functions as F

from sensorlake.ml import models as ml
from sensorlake.plans import model_care
from sensorlake.plans.training import fit_all, labelled_training


def test_settings_are_chosen_by_held_out_quality(spark, sf0001, tmp_path):
    df = labelled_training(spark, sf0001)
    tried = {"status": model_care.Setting("depth", "maxDepth", (3, 1)),
             "anomaly": model_care.Setting("regularisation", "regParam", (0.0, 0.1))}
    rows = model_care.choose_settings(df, str(tmp_path), tried)
    assert [r[:3] for r in rows] == [("status", "depth", 1.0), ("status", "depth", 3.0),
                                     ("anomaly", "regularisation", 0.0),
                                     ("anomaly", "regularisation", 0.1)]
    for name in tried:
        mine = [r for r in rows if r[0] == name]
        assert {r[3] for r in mine} == {ml.SPECS[name].usable(df).count()}
        assert all(0 <= r[5] <= 1 for r in mine)
        best = max(r[5] for r in mine)
        assert [r[2] for r in mine if r[6]] == [min(r[2] for r in mine if r[5] == best)]
    depth = next(r[2] for r in rows if r[0] == "status" and r[6])
    assert ml.load(f"{tmp_path}/status").stages[-1].getOrDefault("maxDepth") == depth


def test_only_beaten_models_are_replaced(spark, sf0001, tmp_path):
    df = labelled_training(spark, sf0001).drop("zscore")
    misled = (df.withColumn("status_flag", 1 - F.col("status_flag"))
              .withColumn("humidity", F.col("humidity") + 500))
    fit_all(misled, str(tmp_path))
    first = {r[0]: r for r in model_care.refresh(df, df, str(tmp_path))}
    assert first["status"][6] and first["humidity"][6]
    assert first["status"][5] > first["status"][4] and first["humidity"][5] < first["humidity"][4]
    again = model_care.refresh(df, df, str(tmp_path))  # the same models are not better
    assert not any(r[6] for r in again)
    untested = model_care.refresh(df, df.limit(0), str(tmp_path))
    assert {r[2:] for r in untested} == {(0, "accuracy", None, None, False),
                                         (0, "rmse", None, None, False)}


def test_one_class_is_an_error(spark, sf0001, tmp_path):
    df = labelled_training(spark, sf0001).drop("zscore").withColumn("status_flag", F.lit(1))
    with pytest.raises(ValueError, match="status_flag"):
        model_care.refresh(df, df, str(tmp_path))
