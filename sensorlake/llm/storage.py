"""Tables of a data folder, and intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import run_folder, table_path

BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of about 4 MB, unless the session sets a size.

    The executor and its workers hold whole batches, and keep the memory for later tasks.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so lost executors cost no earlier work.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
