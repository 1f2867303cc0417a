"""Care of the saved models: choosing their settings, refreshing them from newer readings and
watching for drift; and a model that warns ahead."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.ml import models as ml
from sensorlake.operators import labels
from sensorlake.operators.drift import distribution_drift
from sensorlake.operators.features import runs_hot_soon
from sensorlake.operators.points import ts_lit
from sensorlake.plans.common import training
from sensorlake.plans.messages import compute_features as _compute_features, parsed_log
from sensorlake.plans.training import labelled_training, train_models_to
from sensorlake.schemas import MEASURES, TRAINING_COLUMNS
from sensorlake.session import run_folder


@dataclass
class Setting:
    """A setting to choose: its name in reports, the estimator's parameter, values to try."""

    name: str
    param: str
    values: tuple[float, ...]


SETTINGS = {
    "status": Setting("trees", "numTrees", (10, 20)),
    "anomaly": Setting("regularisation", "regParam", (0.0, 0.1)),
    "humidity": Setting("rounds", "maxIter", (10, 20)),
}
FOLDS = 3
NEWEST_WEEK = "2025-03-24 00:00:00"


def metric_name(spec: ml.ModelSpec) -> str:
    return "accuracy" if spec.kind == "classifier" else "rmse"


def better(spec: ml.ModelSpec, value: float, other: float) -> bool:
    return value > other if spec.kind == "classifier" else value < other


def _loss(spec: ml.ModelSpec, predicted: Column) -> Column:
    label = F.col(spec.label).cast("double")
    return ((predicted == label).cast("double") if spec.kind == "classifier"
            else (predicted - label) ** 2)


def _fold_total(spec: ml.ModelSpec, train: DataFrame, test: DataFrame) -> float:
    """Right answers (or squared errors) on ``test`` of a model fitted on ``train``. With fewer
    than two classes to learn, the one there is, or 0, is predicted."""
    only = None
    if spec.kind == "classifier":
        found = train.agg(F.min(spec.label).alias("a"), F.max(spec.label).alias("z")).first()
        only = (found.a or 0) if found.a == found.z else None
    elif train.isEmpty():
        only = 0
    scored = (ml.predict(ml.fit(spec, train), test) if only is None
              else test.withColumn(spec.prediction, F.lit(float(only))))
    return scored.agg(F.sum(_loss(spec, F.col(spec.prediction)))).first()[0] or 0.0


def choose_settings(df: DataFrame, model_dir: str,
                    settings: dict[str, Setting] | None = None) -> list[tuple]:
    """Try each value of each model's setting by cross-validation on ``df`` (training columns and
    ``is_temp_anomaly``), then fit with the best value on all rows and save under ``model_dir``.

    Folds follow from a hash of the row, so equal rows share one. On a tie the smaller
    value wins. A model without usable rows, or with one class only, is an error.
    """
    out = []
    fold = F.pmod(F.xxhash64(*TRAINING_COLUMNS), F.lit(FOLDS))
    df = df.withColumn("_fold", fold).persist()
    try:
        for name, setting in (settings or SETTINGS).items():
            base = ml.SPECS[name]
            used = base.usable(df)
            rows = used.count()
            tried = []
            for value in sorted(setting.values):
                spec = replace(base, params={**base.params, setting.param: value})
                total = sum(_fold_total(spec, used.where(F.col("_fold") != k),
                                        used.where(F.col("_fold") == k)) for k in range(FOLDS))
                mean = total / max(rows, 1)
                tried.append((spec, value, mean if spec.kind == "classifier" else mean ** 0.5))
            best = tried[0]
            for one in tried[1:]:
                if better(base, one[2], best[2]):
                    best = one
            ml.save(ml.fit(best[0], used), f"{model_dir}/{name}")
            out += [(name, setting.name, float(value), rows, metric_name(base), float(score),
                     value == best[1]) for _, value, score in tried]
    finally:
        df.unpersist()
    return out


def select_model_settings(spark: SparkSession, data_dir: str,
                          settings: dict[str, Setting] | None = None) -> DataFrame:
    """Held-out quality of each model at each setting tried; the best ones are fitted and saved."""
    rows = choose_settings(labelled_training(spark, data_dir), run_folder(spark, "chosen_models"),
                           settings)
    return spark.createDataFrame(rows, "model string, parameter string, setting double, "
                                       "rows_used bigint, metric string, score double, chosen boolean")


def refresh(past: DataFrame, newest: DataFrame, model_dir: str) -> list[tuple]:
    """Fit new models on ``past``, test them and those saved under ``model_dir`` on ``newest``,
    and replace a saved model only where the new one is strictly better.

    Anomaly labels of both tables use the temperatures of ``past``. Without test rows
    there are no values and nothing is replaced.
    """
    train, test = (labels.anomaly_label(df, stats_from=past) for df in (past, newest))
    out = []
    for name, spec in ml.SPECS.items():
        new, rows = ml.fit(spec, train), spec.usable(test)
        tested, values = rows.count(), (None, None)
        if tested:
            values = tuple(float(ml.metric(spec, ml.predict(model, rows)))
                           for model in (ml.load(f"{model_dir}/{name}"), new))
        promoted = tested > 0 and better(spec, values[1], values[0])
        if promoted:
            ml.save(new, f"{model_dir}/{name}")
        out.append((name, spec.usable(train).count(), tested, metric_name(spec), *values, promoted))
    return out


def refresh_models(spark: SparkSession, data_dir: str, since: str = NEWEST_WEEK) -> DataFrame:
    """Train models on the training table, then replace those that models fitted on the log's
    readings before ``since`` beat on the readings from then on."""
    base = run_folder(spark, "refresh")
    train_models_to(spark, data_dir, f"{base}/models")
    _compute_features(spark, data_dir).write.parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    rows = refresh(features.where(F.col("ts") < ts_lit(since)),
                   features.where(F.col("ts") >= ts_lit(since)), f"{base}/models")
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, "
                                       "metric string, current_value double, new_value double, "
                                       "promoted boolean")


WARNING = replace(ml.STATUS, label="will_run_hot")


def warn_ahead(past: DataFrame, newest: DataFrame, model_path: str) -> DataFrame:
    """Add ``warning``, the probability that a sensor will run hot, to ``newest``, by a model
    fitted on ``past`` and saved. If the past has one label only, that is the warning and
    there is no model; without past readings it is null."""
    found = past.agg(F.min(WARNING.label).alias("a"), F.max(WARNING.label).alias("z")).first()
    if found.a == found.z:
        return newest.withColumn("warning", F.lit(found.a).cast("double"))
    model = ml.fit(WARNING, past)
    ml.save(model, model_path)
    chances = vector_to_array(model.stages[-1].getProbabilityCol())
    return ml.predict(model, newest).withColumn("warning", chances[1])


def early_warning(spark: SparkSession, data_dir: str, since: str = NEWEST_WEEK,
                  within_seconds: int = 600) -> DataFrame:
    """Warn of sensors that will run hot within ten minutes: fitted on readings whose ten minutes
    end before ``since``, applied to those from then on, with what really came."""
    base = run_folder(spark, "early_warning")
    labelled = runs_hot_soon(_compute_features(spark, data_dir), within_seconds)
    labelled.write.parquet(f"{base}/readings")
    rows = spark.read.schema(labelled.schema).parquet(f"{base}/readings")
    judged = F.timestamp_seconds(F.unix_millis("ts") / 1000 + within_seconds)
    warned = warn_ahead(rows.where(judged < ts_lit(since)), rows.where(F.col("ts") >= ts_lit(since)),
                        f"{base}/model")
    return warned.select("row_id", "sensor_id", "ts", "will_run_hot", "warning")


def training_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance of the readings sent for scoring from the training data, per feature."""
    live = parsed_log(spark, data_dir).where("not bad and ts is not null")
    return distribution_drift(live.select(F.to_date("ts").alias("date"), *MEASURES),
                              training(spark, data_dir), MEASURES)
