"""From raw documents to packed training sequences, stage by stage.

Each stage reads the documents that the one before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import find_leaks
from sensorlake.llm.jobs import TOXIC_FROM, default_tokenizer, pseudonym_key
from sensorlake.llm.ngram_join import near_duplicate_classes
from sensorlake.llm.packing import pack_sequences
from sensorlake.llm.pseudonyms import pseudonymize
from sensorlake.llm.selection import without
from sensorlake.llm.storage import small_batches, stored, table
from sensorlake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    small_batches(spark)
    scores = score_toxicity(docs, table(spark, data_dir, "labels"))
    return without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, that with the smallest id.

    Near-duplicates share 80 percent of their five-word n-grams.
    """
    small_batches(spark)
    classes = stored(near_duplicate_classes(docs, words=5, percent=80), "classes")
    first = without(docs, classes.where("doc_id <> component_id"))
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return first
    again = first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(first, repeated).unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(docs, find_leaks(docs, table(spark, data_dir, "benchmark")))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymize(docs, pseudonym_key(spark)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return pack_sequences(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, with each result written before the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
