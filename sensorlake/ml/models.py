"""Fit, save, load and apply the three models.

Each model is a ``Pipeline`` of a ``VectorAssembler`` (fixed feature order,
``handleInvalid='error'``) and one estimator, saved as a ``PipelineModel``
folder. Rows with a null among a model's label and features are left out of
its fit. Training frames are persisted while the estimators iterate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42

STATUS_FEATURES = ["temperature", "humidity", "hour_of_day", "day_of_week", "temp_change_rate",
                   "humidity_change_rate", "avg_temp_last_5min"]
ANOMALY_FEATURES = ["humidity", "hour_of_day", "day_of_week", "temp_change_rate",
                    "avg_temp_last_5min"]
HUMIDITY_FEATURES = ["temperature", "hour_of_day", "day_of_week", "humidity_change_rate",
                     "avg_temp_last_5min"]


@dataclass
class ModelSpec:
    """One model. ``params`` adds to or overrides the settings in ``estimator``."""

    name: str
    label: str
    features: list[str]
    kind: str  # "classifier" or "regressor"
    prediction: str = "prediction"
    params: dict = field(default_factory=dict)

    def estimator(self):
        if self.name == "status":
            return RandomForestClassifier(**{**dict(
                labelCol=self.label, featuresCol="features", predictionCol=self.prediction,
                probabilityCol=f"_{self.name}_probability",
                rawPredictionCol=f"_{self.name}_raw", numTrees=10, maxDepth=5, maxBins=32,
                impurity="gini", bootstrap=True, featureSubsetStrategy="auto", seed=SEED),
                **self.params})
        if self.name == "anomaly":
            return LogisticRegression(**{**dict(
                labelCol=self.label, featuresCol="features", predictionCol=self.prediction,
                probabilityCol=f"_{self.name}_probability",
                rawPredictionCol=f"_{self.name}_raw", maxIter=100, regParam=0.0, tol=1e-6,
                standardization=True, fitIntercept=True, threshold=0.5),
                **self.params})
        from pyspark.ml.regression import GBTRegressor
        return GBTRegressor(**{**dict(
            labelCol=self.label, featuresCol="features", predictionCol=self.prediction, maxIter=20,
            maxDepth=5, stepSize=0.1, lossType="squared", maxBins=32, seed=SEED), **self.params})

    def pipeline(self) -> Pipeline:
        assembler = VectorAssembler(inputCols=self.features, outputCol="features",
                                    handleInvalid="error")
        return Pipeline(stages=[assembler, self.estimator()])

    def usable(self, df: DataFrame) -> DataFrame:
        """Rows with no null among the label and features."""
        return df.na.drop(subset=[self.label, *self.features])


STATUS = ModelSpec("status", "status_flag", STATUS_FEATURES, "classifier")
ANOMALY = ModelSpec("anomaly", "is_temp_anomaly", ANOMALY_FEATURES, "classifier")
HUMIDITY = ModelSpec("humidity", "humidity", HUMIDITY_FEATURES, "regressor")
SPECS = {s.name: s for s in (STATUS, ANOMALY, HUMIDITY)}


def require_two_classes(df: DataFrame, label: str) -> None:
    """Fail clearly when a classifier's label has a single class (nothing to learn)."""
    classes = df.agg(F.count_distinct(label).alias("k")).first()["k"]
    if classes < 2:
        raise ValueError(f"label {label!r} has {classes} class(es); a classifier needs two")


def fit(spec: ModelSpec, df: DataFrame) -> PipelineModel:
    """Fit ``spec`` on the usable rows of ``df`` (repeats count each time)."""
    rows = spec.usable(df).select(spec.label, *spec.features)
    if spec.kind == "classifier":
        rows = rows.withColumn(spec.label, F.col(spec.label).cast("double"))
        require_two_classes(rows, spec.label)
    rows = rows.persist()
    try:
        return spec.pipeline().fit(rows)
    finally:
        rows.unpersist()


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_all(folder: str) -> dict[str, PipelineModel]:
    """Load the three models saved under ``folder/<name>``."""
    return {name: load(f"{folder}/{name}") for name in SPECS}


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply one model, adding ``prediction`` and, for classifiers, probabilities."""
    return model.transform(df)


def metric(spec: ModelSpec, scored: DataFrame) -> float:
    """Accuracy for classifiers, RMSE for the regressor."""
    if spec.kind == "classifier":
        ev = MulticlassClassificationEvaluator(labelCol=spec.label,
                                               predictionCol=spec.prediction,
                                               metricName="accuracy")
        return ev.evaluate(scored.withColumn(spec.label, F.col(spec.label).cast("double")))
    return RegressionEvaluator(labelCol=spec.label, predictionCol=spec.prediction,
                               metricName="rmse").evaluate(scored)


def score_frame(models: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Chain the three models on ``df`` (no joins): adds status_prediction,
    anomaly_prediction (0/1 class), anomaly_probability (class 1) and
    humidity_prediction. Each model's assembler and estimator columns are
    renamed apart so the stages do not collide."""
    out = df
    for name, target in (("status", "status_prediction"), ("anomaly", "anomaly_prediction"),
                         ("humidity", "humidity_prediction")):
        model = models[name]
        stages = model.stages
        stages[0].setOutputCol(f"_{name}_features")
        stages[-1].setFeaturesCol(f"_{name}_features")
        stages[-1].setPredictionCol(target)
        out = model.transform(out)
        if name == "anomaly":
            out = out.withColumn("anomaly_probability",
                                 vector_to_array(F.col(stages[-1].getProbabilityCol()))[1])
        drop = [f"_{name}_features"]
        if hasattr(stages[-1], "getProbabilityCol"):
            drop += [stages[-1].getProbabilityCol(), stages[-1].getRawPredictionCol()]
        out = out.drop(*drop)
    return out
