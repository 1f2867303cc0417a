"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Two documents link when the n-grams they share are at least ``percent`` percent of
those that either has. The job finds all classes of documents connected by links
without comparing all pairs:

1. Texts with the same n-gram set become one node.
2. N-grams are ranked rare first. Linked sets must share an n-gram within a short
   prefix of this order, so only prefixes are joined. Set sizes, the places of the
   first shared n-gram and n-gram counts by hash range rule out most pairs.
3. Under each shared n-gram, every node is first compared with one hub, the node
   whose prefix is shared most. Copies with a few edits nearly all link to it.
4. Pairs that still lie in different classes are compared directly. Pairs within a
   class need no comparison, so a group of copies costs about as many checks as it
   has members.

The rank comes from a fixed-size table of document frequencies by hash range. Any
common order gives the same links; frequencies only keep frequent n-grams out of
the prefixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import stored
from sensorlake.llm.words import WordHasher, mixed

RANK_BITS = 16
# Hash ranges in which a set's n-grams are counted: so many at least, and one for 4 to 8 n-grams.
LEAST_BINS = 64
# Whole sets leave a Python worker in batches of about so many n-grams.
BATCH_GRAMS = 1 << 19
# Ids of up to so many documents are sent to all executors (8 bytes each); more are joined.
BROADCAST_IDS = 2_000_000


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 4, percent: int = 85) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that links reach, the
    document included. Letters A-Z are lower-cased; words are runs of characters
    other than ASCII white space. A text with fewer than ``words`` words has one
    n-gram, all of it. Null texts and texts without words have none and link with
    nothing. Repeated rows link with each other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    frequency = range_frequencies(rows, words)
    sets = stored(rows.mapInArrow(
        prefixes(words, percent, frequency),
        f"id {kind}, node long, size int, prefix array<long>, bins array<short>"), "shingles")
    entries = shared_prefixes(sets.where("size > 0").select("node", "size", "prefix")
                              .dropDuplicates(["node"]), percent)

    near_hub = stored(alike(hub_pairs(entries, percent), sets, percent), "pairs")
    links = stored(verified(near_hub, rows, sets, words, percent), "links")
    labels = connected_components(links)
    rest = stored(alike(cross_pairs(entries, labels, percent), sets, percent)
                  .join(near_hub, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        more = verified(rest, rows, sets, words, percent)
        labels = connected_components(links.union(more))

    labelled = (sets.select("id", "node", "size").join(labels, "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    least = labelled.where("size > 0").groupBy("label").agg(F.min("id").alias("least"))
    return labelled.join(least, "label", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def shingle_sets(hasher: WordHasher, column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each row."""
    for block in hasher.blocks(column):
        bounds = block.bounds
        ends = np.repeat(bounds[1:], np.diff(bounds))
        starts = np.arange(len(block.hashes))
        short = np.repeat(np.diff(bounds) < words, np.diff(bounds))
        whole = short & (starts == np.repeat(bounds[:-1], np.diff(bounds)))
        kept = np.flatnonzero(whole | (starts + words <= ends))
        grams = hasher.words.slices(block.hashes, kept, np.minimum(kept + words, ends[kept]))
        cuts = np.searchsorted(kept, bounds)
        for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.unique(grams[a:z])


def set_hash(grams: np.ndarray) -> np.uint64:
    return mixed(mixed(grams).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams)))[0]


def range_frequencies(rows: DataFrame, words: int) -> np.ndarray:
    """N-grams over all documents, each counted once a document, by the top bits of their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(lower=True), np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            for grams in shingle_sets(hasher, batch.column(0), words):
                np.add.at(total, grams >> np.uint64(64 - RANK_BITS), 1)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"top": full, "n": total[full]})

    out = np.zeros(1 << RANK_BITS, np.int64)
    for top, n in (rows.select("text").mapInArrow(count, "top long, n long")
                   .groupBy("top").agg(F.sum("n")).toLocalIterator()):
        out[top] = n
    return out


def prefix_length(size: int, percent: int) -> int:
    """Two linked sets share one of so many first n-grams of either, in any common order."""
    return size - -(-percent * size // 100) + 1 if size else 0


def range_counts(grams: np.ndarray) -> np.ndarray:
    """N-grams by hash range. The number of ranges is a power of two that grows with the set."""
    bins = max(LEAST_BINS, 1 << max(len(grams).bit_length() - 3, 0))
    counts = np.bincount((grams % np.uint64(bins)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 32767).astype(np.int16)


def prefixes(words: int, percent: int, frequency: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            node, size, prefix, bins = [], [], [], []
            for grams in shingle_sets(hasher, batch.column(1), words):
                order = np.argsort(frequency[grams >> np.uint64(64 - RANK_BITS)], kind="stable")
                prefix.append(grams[order[:prefix_length(len(grams), percent)]].view(np.int64))
                bins.append(range_counts(grams))
                node.append(set_hash(grams))
                size.append(len(grams))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "node": np.array(node, np.uint64).view(np.int64),
                "size": np.array(size, np.int32), "prefix": pa.array(prefix, pa.list_(pa.int64())),
                "bins": pa.array(bins, pa.list_(pa.int16()))})

    return run


def shared_prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """Prefix n-grams that at least two nodes have: gram, node, size, place in the order.

    ``weight`` is the share of the node's prefix that other nodes have too.
    """
    grams = nodes.select("node", "size", F.posexplode("prefix").alias("place", "gram"))
    shared = grams.groupBy("gram").count().where("count > 1").select("gram")
    found = stored(grams.join(shared, "gram"), "prefixes")
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    weight = found.groupBy("node", "size").count().select(
        "node", (F.col("count") * 1000 / length).cast("int").alias("weight"))
    return stored(found.join(weight, "node"), "prefixes")


def enough(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether ``shared`` common n-grams make two sets of these sizes link."""
    return shared * (100 + percent) >= (size + other) * percent


def may_link(percent: int) -> Column:
    """Whether sets of ``m`` and ``n`` n-grams may link if places ``i`` and ``j`` are their first in common.

    Any pair that links passes at its first common n-gram, whatever it does at later ones.
    """
    return enough(F.least(F.col("m") - F.col("i"), F.col("n") - F.col("j")),
                  F.col("m"), F.col("n"), percent)


def hub_pairs(entries: DataFrame, percent: int) -> DataFrame:
    hubs = entries.groupBy("gram").agg(F.max(F.struct("weight", "node", "size", "place")).alias("hub"))
    pairs = entries.join(hubs, "gram").where("node <> hub.node").select(
        F.col("node").alias("a"), F.col("hub.node").alias("b"), F.col("size").alias("m"),
        F.col("hub.size").alias("n"), F.col("place").alias("i"), F.col("hub.place").alias("j"))
    return pairs.where(may_link(percent)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def cross_pairs(entries: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose nodes are in different classes so far."""
    rows = (entries.drop("weight").join(labels, "node", "left")
            .withColumn("label", F.coalesce("label", "node")))
    split = (rows.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("gram"))
    rows = stored(rows.join(split, "gram"), "prefixes")
    left = rows.select("gram", *[F.col(c).alias(d) for c, d in
                                 (("node", "a"), ("size", "m"), ("place", "i"), ("label", "k"))])
    right = rows.select("gram", *[F.col(c).alias(d) for c, d in
                                  (("node", "b"), ("size", "n"), ("place", "j"), ("label", "l"))])
    return left.join(right, "gram").where((F.col("a") < F.col("b")) & (F.col("k") != F.col("l"))
                                          & may_link(percent)).select("a", "b").distinct()


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose n-gram counts by hash range allow a link.

    Sets of sizes that may link have equally many ranges, or one has twice as many. Its upper
    half is then added to the lower one, which gives the counts of the other's ranges.
    """
    def like(x: str, y: str) -> Column:
        n = F.size(y)
        half = F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), lambda low, high: low.cast("int") + high)
        return F.when(F.size(x) > n, half).otherwise(F.col(x).cast("array<int>"))

    pairs = stored(pairs, "pairs")
    asked = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    nodes = stored(sets.select("node", "size", "bins").join(asked, "node", "left_semi")
                   .dropDuplicates(["node"]), "bins")
    a = nodes.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("bins").alias("x"))
    b = nodes.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("bins").alias("y"))
    most = F.aggregate(F.zip_with(like("x", "y"), like("y", "x"), lambda x, y: F.least(x, y)), F.lit(0),
                       lambda total, value: total + value)
    full = F.greatest(F.array_max("x"), F.array_max("y")) == 32767  # a count that no longer tells
    return (pairs.join(a, "a").join(b, "b")
            .where(full | enough(most, F.col("m"), F.col("n"), percent)).select("a", "b"))


def verified(pairs: DataFrame, rows: DataFrame, sets: DataFrame, words: int,
             percent: int) -> DataFrame:
    """Pairs that link, by their whole n-gram sets.

    One text is read for each node, found by the smallest id. Nodes whose rows all lack an
    id are looked for among the texts without one.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            held, size = [], 0
            for row, grams in enumerate(shingle_sets(hasher, batch.column(1), words), 1):
                held.append(grams)
                size += len(grams)
                if size >= BATCH_GRAMS or row == len(batch):
                    yield pa.RecordBatch.from_pydict({
                        "asked": batch.column(0).slice(row - len(held), len(held)),
                        "node": np.array([set_hash(x) for x in held], np.uint64).view(np.int64),
                        "grams": pa.array([x.view(np.int64) for x in held], pa.list_(pa.int64()))})
                    held, size = [], 0

    def built(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(build, "asked long, node long, grams array<long>")

    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    chosen = stored(sets.groupBy("node").agg(F.min("id").alias("id")).join(needed, "node")
                    .select("node", "id"), "chosen")
    nameless = chosen.where("id is null").select("node")
    named = chosen.where("id is not null")
    if chosen.count() <= BROADCAST_IDS:
        named = F.broadcast(named)
    # An id may come again with another text, which is not the node's.
    whole = built(rows.join(named, "id").select("node", "text")).where("asked = node").drop("asked")
    if not nameless.isEmpty():
        texts = rows.where("id is null").select(F.lit(None).cast("long").alias("node"), "text")
        whole = whole.union(built(texts).drop("asked").join(nameless, "node", "left_semi")
                            .dropDuplicates(["node"]))
    whole = stored(whole, "sets")
    both = (pairs.join(whole.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"))
    return both.where(enough(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent)
                      ).select("a", "b").distinct()
