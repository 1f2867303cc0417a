"""Replay-safe Parquet tables.

Without a transactional table format, idempotence comes from layout: every
write names the partitions it owns (a date, a load or micro-batch id) and
overwrites exactly those (dynamic partition overwrite). Writing the same input
again replaces its own files and leaves the rest of the table alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str],
                         fmt: str = "parquet", gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    ``gather`` brings the rows of a partition together first, so it gets few files;
    large partitions are still split over tasks.
    """
    if gather:
        df = df.hint("rebalance", *partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_table(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """``overwrite_partitions``, then the whole table. One without rows has its columns too."""
    overwrite_partitions(df, path, partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, path: str, key: list[str], version_col: str,
                   schema: str | None = None) -> DataFrame:
    """Read a keyed table written as versions (micro-batches): for each key, the row
    of the greatest version wins. With its ``schema``, a table without rows can be read too."""
    df = read_or_empty(spark, path, schema) if schema else spark.read.parquet(path)
    return newest_rows(df, key, version_col)


def newest_rows(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """For each key, the row of its greatest version."""
    w = Window.partitionBy(*key).orderBy(F.col(version_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def newest_version(spark: SparkSession, path: str, version_col: str,
                   before: int | None = None) -> int | None:
    """The greatest version (below ``before``) of a table partitioned by version, by the
    names of its folders, so that no data is read."""
    if not path_exists(spark, path):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    versions = [int(n.partition("=")[2]) for n in names if n.startswith(f"{version_col}=")]
    return max((v for v in versions if before is None or v < before), default=None)


def read_version(spark: SparkSession, path: str, version_col: str,
                 before: int | None = None) -> DataFrame | None:
    """The newest version (below ``before``) of such a table, or None; other versions are not read."""
    version = newest_version(spark, path, version_col, before)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/{version_col}={version}")


class VersionedTable:
    """A small table that each micro-batch writes anew as its own version.

    A re-run batch reads the version before its own, so that one must stay. Older ones
    that this object wrote are removed; those of earlier runs are left alone.
    """

    def __init__(self, path: str, version_col: str = "version"):
        self.path, self.version_col, self.written = path, version_col, []

    def before(self, spark: SparkSession, version: int) -> DataFrame | None:
        return read_version(spark, self.path, self.version_col, version)

    def write(self, df: DataFrame, version: int) -> None:
        spark = df.sparkSession
        folder = f"{self.path}/{self.version_col}={version}"
        new = not path_exists(spark, folder)
        overwrite_partitions(df.withColumn(self.version_col, F.lit(int(version))), self.path,
                             [self.version_col])
        previous = newest_version(spark, self.path, self.version_col, version)
        for old in [v for v in self.written if previous is not None and v < previous]:
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self.version_col}={old}")
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            self.written.remove(old)
        if new:
            self.written.append(version)


def search_index_options(nodes: str, resource: str, id_field: str = "row_id",
                         batch_entries: int = 1000) -> dict:
    """Options for an Elasticsearch-style document sink (``format("es")``) that upserts
    by ``id_field``: a repeated id replaces the stored document. Needs the
    elasticsearch-spark connector on the classpath."""
    return {"es.nodes": nodes, "es.resource": resource, "es.mapping.id": id_field,
            "es.write.operation": "upsert", "es.batch.size.entries": str(int(batch_entries))}


def search_index_writer(nodes: str, resource: str, id_field: str = "row_id",
                        fmt: str = "es") -> Callable[[DataFrame, int], None]:
    """A sink for the documents of a stream: each micro-batch is upserted into a search index."""
    options = search_index_options(nodes, resource, id_field)

    def write(docs: DataFrame, batch_id: int) -> None:
        docs.write.format(fmt).options(**options).mode("append").save()

    return write


def compact_versions(spark: SparkSession, table: str, key: list[str], version_col: str,
                     out: str) -> str:
    """Rewrite a versioned keyed table as one row per key (its latest version) into
    ``out``, so readers no longer resolve versions; the compacted rows keep the
    version that wrote them."""
    latest_version(spark, table, key, version_col).write.mode("overwrite").parquet(out)
    return out
