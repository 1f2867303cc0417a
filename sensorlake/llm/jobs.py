"""The operators of this package applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as
Parquet. Two jobs take tables instead: ``audited_rows`` and ``shared_beginnings``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.byte_pairs import decode_ids, encode_texts
from sensorlake.llm.decontamination import find_leaks
from sensorlake.llm.language_id import predict_language
from sensorlake.llm.manifest import folded_root, row_digest, with_witnesses
from sensorlake.llm.ngram_join import near_duplicate_classes
from sensorlake.llm.packing import pack_sequences
from sensorlake.llm.pages import extract_main_text
from sensorlake.llm.prefix_trie import build_trie
from sensorlake.llm.pseudonyms import pseudonymize
from sensorlake.llm.storage import table
from sensorlake.llm.substring_dedup import remove_repeated_passages
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.toxicity import score_toxicity
from sensorlake.llm.vector_search import top_products

TOXIC_FROM = 0.3
KEY_SETTING = "spark.sensorlake.pseudonym.key"


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_col: str, folds: int) -> Column:
    """A fixed split of ids, the same in every run and on every table."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    pieces = pack_sequences(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to judge it."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = score_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    left = remove_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicates, by four-word n-grams and 85 percent."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the labels is held out to judge it."""
    docs = table(spark, data_dir, "documents")
    found = predict_language(docs, docs.where(fold("doc_id", 3) != 1))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key set for the deployment, or a new one that links values within this run only."""
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else secrets.token_bytes(32)


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products with other vectors, for every 50th vector."""
    vectors = table(spark, data_dir, "embeddings").where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity'))")
    whole = vectors.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(whole.where("vec_id % 50 = 0"), whole)


def default_ranks() -> str:
    """The ranks of the same vocabulary, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again, as digests."""
    ranks = ranks or default_ranks()
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def audited_rows(docs: DataFrame, found: str) -> DataFrame:
    """The manifest of documents, with each one's text as ``found`` checked against its root."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"),
                         row_digest(*fields, found).alias("found"))
    rows = with_witnesses(leaves, group="lang", order="doc_id")
    beside = F.array_join(F.transform("witness", lambda step: F.concat(step.before, step.after)), "")
    return (rows.withColumn("folded_root", folded_root("found", "witness"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversations, with a digest of the ids that end at each node.

    Ids are joined by ranges first, so that many equal conversations make few rows.
    """
    nodes, ends = build_trie(turns, conversations)
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / 65536).alias("range")).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    listed = ranges.groupBy("node").agg(F.array_join(F.transform(F.array_sort(
        F.collect_list(F.struct("range", "ids"))), lambda part: part.ids), ",").alias("ids"))
    return nodes.join(listed, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.sha2(F.coalesce("ids", F.lit("")), 256).alias("ends_sha256"))
