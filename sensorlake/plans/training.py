"""Training jobs: labels, CSV round trip, the three models, their evaluation and use."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.ml import models as ml
from sensorlake.operators import labels
from sensorlake.plans.common import training
from sensorlake.schemas import TRAINING_COLUMNS
from sensorlake.session import run_folder
from sensorlake.sources import training as csv


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of temperature over the training table."""
    return labels.global_stats(training(spark, data_dir))


def anomaly_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with z-score and the threshold-or-2-sigma anomaly label."""
    return labels.anomaly_label(training(spark, data_dir)).select(
        *TRAINING_COLUMNS, "zscore", "is_temp_anomaly")


def sigma_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with z-score and the 2-sigma-only anomaly label."""
    return labels.sigma_label(training(spark, data_dir)).select(
        *TRAINING_COLUMNS, "zscore", "is_temp_anomaly")


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV with a header; return the files read back."""
    folder = f"{run_folder(spark, 'training_csv')}/csv"
    csv.export_training_csv(training(spark, data_dir), folder)
    return csv.read_training_csv(spark, folder)


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training CSV, then read it back inferring types."""
    folder = f"{run_folder(spark, 'training_csv')}/csv"
    csv.export_training_csv(training(spark, data_dir), folder)
    return csv.read_training_csv(spark, folder, infer_schema=True)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status model's seven features as one vector per complete row (shown as an
    array), with the count of rows left out for a null feature."""
    df = training(spark, data_dir)
    complete = df.na.drop(subset=ml.STATUS_FEATURES)
    any_null = F.greatest(*[F.col(c).isNull() for c in ml.STATUS_FEATURES])
    n_rejected = df.where(any_null).agg(F.count(F.lit(1))).scalar()
    vec = VectorAssembler(inputCols=ml.STATUS_FEATURES, outputCol="v", handleInvalid="error")
    return vec.transform(complete).select(vector_to_array("v").alias("features"), "status_flag",
                                          n_rejected.alias("rejected"))


def labelled_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.anomaly_label(training(spark, data_dir))


def fit_all(df: DataFrame, model_dir: str) -> list[dict]:
    """Fit and save the three models on ``df`` (which carries is_temp_anomaly); return a
    summary per model."""
    out = []
    df = df.persist()
    try:
        for spec in (ml.STATUS, ml.ANOMALY, ml.HUMIDITY):
            model = ml.fit(spec, df)
            ml.save(model, f"{model_dir}/{spec.name}")
            used = spec.usable(df)
            scored = ml.predict(model, used)
            out.append({"model": spec.name, "label": spec.label, "features": spec.features,
                        "rows_used": used.count(), "train_metric": ml.metric(spec, scored),
                        "fitted": model})
    finally:
        df.unpersist()
    return out


SUMMARY_SCHEMA = ("model string, label string, features array<string>, rows_used bigint, "
                  "train_metric double")


def _summary_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["model"], r["label"], r["features"], r["rows_used"], float(r["train_metric"]))
         for r in rows], SUMMARY_SCHEMA)


def train_models_to(spark: SparkSession, data_dir: str, model_dir: str) -> list[dict]:
    return fit_all(labelled_training(spark, data_dir), model_dir)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label anomalies, fit the status, anomaly and humidity models, save all three;
    one summary row per model."""
    model_dir = f"{run_folder(spark, 'models')}"
    return _summary_frame(spark, train_models_to(spark, data_dir, model_dir))


def train_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the status random forest; one summary row."""
    df = training(spark, data_dir)
    spec = ml.STATUS
    model = ml.fit(spec, df)
    ml.save(model, f"{run_folder(spark, 'models')}/status")
    used = spec.usable(df)
    acc = ml.metric(spec, ml.predict(model, used))
    forest = model.stages[-1]
    return spark.createDataFrame(
        [(used.count(), int(forest.getNumTrees), int(forest.getOrDefault("maxDepth")),
          len(spec.features), float(acc))],
        "rows_used bigint, num_trees int, max_depth int, num_features int, train_accuracy double")


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the anomaly logistic regression; one summary row."""
    df = labelled_training(spark, data_dir)
    spec = ml.ANOMALY
    model = ml.fit(spec, df)
    ml.save(model, f"{run_folder(spark, 'models')}/anomaly")
    used = spec.usable(df)
    acc = ml.metric(spec, ml.predict(model, used))
    counts = used.agg(F.count(F.lit(1)).alias("n"), F.sum(spec.label).alias("p")).first()
    return spark.createDataFrame(
        [(counts["n"], int(counts["p"] or 0), len(spec.features), float(acc))],
        "rows_used bigint, positives bigint, num_features int, train_accuracy double")


def train_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the humidity gradient-boosted trees; one summary row."""
    df = training(spark, data_dir)
    spec = ml.HUMIDITY
    model = ml.fit(spec, df)
    ml.save(model, f"{run_folder(spark, 'models')}/humidity")
    used = spec.usable(df)
    rmse = ml.metric(spec, ml.predict(model, used))
    return spark.createDataFrame(
        [(used.count(), int(model.stages[-1].getNumTrees), len(spec.features), float(rmse))],
        "rows_used bigint, num_trees int, num_features int, train_rmse double")


def save_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three models, load them back and count prediction mismatches
    between the fitted and the loaded versions (expected 0)."""
    model_dir = run_folder(spark, "models")
    summary = train_models_to(spark, data_dir, model_dir)
    df = labelled_training(spark, data_dir)
    frames = []
    for row in summary:
        spec = ml.SPECS[row["model"]]
        used = spec.usable(df)
        first = ml.predict(row["fitted"], used).withColumnRenamed("prediction", "_fitted")
        first = first.drop("features", f"_{spec.name}_probability", f"_{spec.name}_raw")
        both = ml.predict(ml.load(f"{model_dir}/{spec.name}"), first)
        cmp = both.agg(
            F.count(F.lit(1)).alias("rows_compared"),
            F.coalesce(F.sum(F.when(~F.col("_fitted").eqNullSafe(F.col("prediction")), 1)),
                       F.lit(0)).cast("bigint").alias("mismatches"))
        frames.append(cmp.select(F.lit(spec.name).alias("model"), "rows_compared", "mismatches"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved status model to complete training rows: prediction and the two
    class probabilities."""
    model_dir = run_folder(spark, "models")
    df = training(spark, data_dir)
    ml.save(ml.fit(ml.STATUS, df), f"{model_dir}/status")
    model = ml.load(f"{model_dir}/status")
    rows = df.na.drop(subset=ml.STATUS_FEATURES)
    scored = ml.predict(model, rows)
    return scored.select(*TRAINING_COLUMNS, "prediction",
                         vector_to_array(model.stages[-1].getProbabilityCol())
                         .alias("probability"))


def holdout_split(df: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split on row content: a hash of all columns, so equal rows always
    land on the same side and reruns give the same split."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1000))
    cut = int(round((1 - test_share) * 1000))
    return df.where(h < cut), df.where(h >= cut)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy (status, anomaly) and RMSE (humidity) against constant baselines."""
    df = labelled_training(spark, data_dir).persist()
    train, test = holdout_split(df.select(*TRAINING_COLUMNS, "is_temp_anomaly"))
    rows = []
    for spec in (ml.STATUS, ml.ANOMALY, ml.HUMIDITY):
        model = ml.fit(spec, train)
        test_rows = spec.usable(test)
        value = ml.metric(spec, ml.predict(model, test_rows))
        used_train = spec.usable(train)
        if spec.kind == "classifier":
            majority = (used_train.groupBy(spec.label).count()
                        .orderBy(F.col("count").desc(), F.col(spec.label)).first()[spec.label])
            base = test_rows.agg(F.avg((F.col(spec.label) == F.lit(majority)).cast("double"))).first()[0]
            metric_name = "accuracy"
        else:
            mean = used_train.agg(F.avg(spec.label)).first()[0]
            base = test_rows.agg(F.sqrt(F.avg((F.col(spec.label) - F.lit(mean)) ** 2))).first()[0]
            metric_name = "rmse"
        rows.append((spec.name, metric_name, float(value),
                     None if base is None else float(base), test_rows.count()))
    df.unpersist()
    return spark.createDataFrame(
        rows, "model string, metric string, value double, baseline double, test_rows bigint")
