"""The labelled training table as CSV, in its fixed eight-column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import TRAINING_COLUMNS, TRAINING_SCHEMA


def export_training_csv(df: DataFrame, folder: str) -> str:
    """Write CSV files with a header line, replacing the folder's contents; nulls are
    empty fields."""
    (df.select(*TRAINING_COLUMNS).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .csv(folder))
    return folder


def read_training_csv(spark: SparkSession, folder: str, infer_schema: bool = False) -> DataFrame:
    """Read the training CSV with its header: the explicit schema by default, or
    inferring types (a separate scan) as the original training job did."""
    reader = spark.read.option("header", True).option("nullValue", "")
    if infer_schema:
        df = reader.option("inferSchema", True).csv(folder)
        return df.select(*[df[c].cast(f.dataType).alias(c)
                           for c, f in zip(TRAINING_COLUMNS, TRAINING_SCHEMA.fields)])
    return reader.schema(TRAINING_SCHEMA).csv(folder)
