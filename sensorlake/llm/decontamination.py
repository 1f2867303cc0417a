"""Benchmark items that leaked into training documents.

Documents are cut into overlapping passages, and each passage queries an index of
the benchmark items with BM25. Scores are shares of the score that an item has with
itself, so one threshold serves short and long items.

The search skips whatever can't reach the threshold. Frequent words are left out at
first, as all of them together add little to any item. The other words' highest
scores in each block of items are summed for all passages at once; only for blocks
that may reach the threshold are items looked at, and only for those that still may
is the exact score worked out. Matches are then verified word by word.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.llm.words import WordHasher

K1, B = 1.2, 0.75
ITEM_BLOCK = 64
INDEX_ITEMS = 20_000  # items indexed and sent to the executors at a time
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=\S+\s+\S+\s+\S+)", re.ASCII)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
               threshold: float = 0.5, overlap: float = 0.5,
               index_items: int = INDEX_ITEMS) -> DataFrame:
    """``<id>, <item>, score, question_overlap, answer_overlap`` for each leaked item of a document.

    An item's answer is in ``answer_col``, or else the last sentence of its text, if that
    has several. A leak has a passage with at least ``threshold`` of the item's
    BM25 score, and at least the share ``overlap`` of the word triples of both question and
    answer. Of several such passages the best counts. Letters A-Z are lower-cased; null
    and empty texts and items match nothing. Repeated documents are reported each,
    repeated items once. Other columns are ignored.

    Executors hold an index of about ``index_items`` items at a time. Word rarity and item
    lengths are taken over all items, so scores don't depend on how these are split.
    """
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    given = (items.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"),
                     answer.alias("answer")).dropDuplicates(["item", "text"]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, item "
              f"{items.schema[item_col].dataType.simpleString()}, "
              "score double, question_overlap double, answer_overlap double")
    given, totals = with_word_counts(given)
    parts = totals.items // index_items + 1
    found = None
    for part in range(parts):
        held = given.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(ItemIndex(held, totals, threshold)))
        here = rows.mapInArrow(search_partition(index, threshold, overlap), schema)
        found = here if found is None else found.union(here)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def with_word_counts(items: DataFrame) -> tuple[DataFrame, Row]:
    """Items that have words, each with ``holders`` (how many items hold each of its words), and
    totals over all of them: ``items``, ``mean`` and ``longest`` number of words."""
    text = F.translate(F.concat_ws(" ", "text", "answer"), ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(text, r"[\x09-\x0D ]+"), "")
    items = stored(items.withColumn("words", words).where("size(words) > 0")
                   .withColumn("row", F.monotonically_increasing_id()), "benchmark_items")
    totals = items.agg(F.count("row").alias("items"), F.avg(F.size("words")).alias("mean"),
                       F.max(F.size("words")).alias("longest")).first()
    held = items.select("row", F.explode(F.array_distinct("words")).alias("word"))
    counts = held.join(held.groupBy("word").count(), "word").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("holders"))
    return stored(items.drop("words").join(counts, "row"), "benchmark_words"), totals


def triples(words: list[bytes]) -> set[tuple]:
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


class Postings:
    """For each word a list of (target, weight), as flat arrays."""

    def __init__(self, lists: list[dict[int, float]]):
        self.sizes = np.array([len(x) for x in lists], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.targets = np.array([t for x in lists for t in x], np.int64)
        self.weights = np.array([w for x in lists for w in x.values()], np.float64)

    def of(self, passages: np.ndarray, words: np.ndarray) -> tuple:
        """Passage, target and weight of every posting of the passages' words."""
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[words] - ends + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(passages, sizes), self.targets[at], self.weights[at]


def totals_by(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of weights of each."""
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, weights, len(keys))


class ItemIndex:
    """Inverted index of items with the highest weight of each word in each block of items."""

    def __init__(self, rows: list[Row], totals: Row, threshold: float):
        self.items, self.parts, bags, holders = [], [], [], {}
        for row in rows:
            question, answer = row.text, row.answer
            if answer is None:
                sentences = SENTENCE_END.split(question.strip(WHITE_SPACE))
                question, answer = " ".join(sentences[:-1]), sentences[-1]
                if not question:
                    question, answer = answer, ""
            parts = [part.encode().lower().split() for part in (question, answer)]
            self.items.append(row.item)
            self.parts.append(tuple(triples(part) for part in parts))
            bags.append(Counter(parts[0] + parts[1]))
            holders.update((word.encode(), k) for word, k in row.holders.items())
        self.longest = totals.longest or 1
        rarity = {word: np.log(1 + (totals.items - k + 0.5) / (k + 0.5)) for word, k in holders.items()}
        self.weights = []
        for bag in bags:
            length = bag.total() / totals.mean
            raw = {w: rarity[w] * k * (K1 + 1) / (k + K1 * (1 - B + B * length))
                   for w, k in bag.items()}
            total = sum(raw.values())
            self.weights.append({w: x / total for w, x in raw.items()})
        self.rest = self.leave_out_frequent(Counter(holders), threshold / 2)
        self.blocks = len(bags) // ITEM_BLOCK + 1
        self.block_rest = np.array([self.rest[i * ITEM_BLOCK:(i + 1) * ITEM_BLOCK].max(initial=0)
                                    for i in range(self.blocks)])
        self.build_postings()

    def leave_out_frequent(self, holders: Counter, most: float) -> np.ndarray:
        """Leave out the most frequent words while no item loses over ``most``; what each loses."""
        by_word = defaultdict(list)
        for i, weights in enumerate(self.weights):
            for word, weight in weights.items():
                by_word[word].append((i, weight))
        lost, self.left_out = np.zeros(len(self.weights)), set()
        for word, _ in holders.most_common():
            if any(lost[i] + weight > most for i, weight in by_word[word]):
                break
            for i, weight in by_word[word]:
                lost[i] += weight
            self.left_out.add(word)
        return lost

    def build_postings(self) -> None:
        by_item, by_block = defaultdict(dict), defaultdict(dict)
        for i, weights in enumerate(self.weights):
            for word, weight in weights.items():
                if word not in self.left_out:
                    by_item[word][i] = weight
                    block = by_block[word]
                    block[i // ITEM_BLOCK] = max(block.get(i // ITEM_BLOCK, 0.0), weight)
        words = list(by_item)
        hasher = WordHasher(lower=True)
        hashes = np.array([next(hasher.blocks(pa.array([w.decode()]))).hashes[0] for w in words],
                          np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.by_item = Postings([by_item[words[i]] for i in order])
        self.by_block = Postings([by_block[words[i]] for i in order])

    def candidates(self, passages: np.ndarray, words: np.ndarray, threshold: float) -> Iterator:
        """``(passage, item)`` pairs that may reach the threshold."""
        passage, block, weight = self.by_block.of(passages, words)
        keys, most = totals_by(passage * self.blocks + block, weight)
        keys = keys[most + self.block_rest[keys % self.blocks] >= threshold - 1e-9]
        near = np.isin(passages, keys // self.blocks)
        passage, item, weight = self.by_item.of(passages[near], words[near])
        within = np.isin(passage * self.blocks + item // ITEM_BLOCK, keys)
        pairs, total = totals_by((passage * len(self.items) + item)[within], weight[within])
        item = pairs % len(self.items)
        enough = total + self.rest[item] >= threshold - 1e-9
        return zip((pairs[enough] // len(self.items)).tolist(), item[enough].tolist())


def search_partition(index, threshold: float, overlap: float) -> Callable:
    names = ("id", "item", "score", "question_overlap", "answer_overlap")

    def leaks(block, held: ItemIndex) -> dict[tuple[int, int], tuple]:
        """Best match of each (document, item) of a block."""
        step, best = held.longest, {}
        at = np.minimum(np.searchsorted(held.hashes, block.hashes), len(held.hashes) - 1)
        hits = np.flatnonzero(held.hashes[at] == block.hashes)
        doc = np.searchsorted(block.bounds, hits, "right") - 1
        # Passages have two steps of words and begin at every step, so each word is in two.
        counts = np.diff(block.bounds) // step + 2
        base = np.cumsum(counts) - counts
        later = base[doc] + (hits - block.bounds[doc]) // step + 1
        pairs = np.unique(np.concatenate([later, later - 1]) * len(held.hashes)
                          + np.tile(at[hits], 2))
        for passage, item in held.candidates(pairs // len(held.hashes), pairs % len(held.hashes),
                                             threshold):
            d = int(np.searchsorted(base, passage, "right")) - 1
            start = block.bounds[d] + (passage - base[d] - 1) * step
            a, z = max(start, block.bounds[d]), min(start + 2 * step, block.bounds[d + 1])
            words = block.data[block.starts[a]:block.ends[z - 1]].tobytes().lower().split()
            weights, here = held.weights[item], triples(words)
            score = sum(weights.get(w, 0.0) for w in set(words))
            shares = [len(part & here) / len(part) if part else 1.0 if len(words) else 0.0
                      for part in held.parts[item]]
            shares = [max(share, float(is_short(part, words))) for share, part in
                      zip(shares, held.parts[item])]
            if score >= threshold and min(shares) >= overlap:
                best[d, item] = max(best.get((d, item), ()), (score, *shares))
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hasher = pickle.loads(index.value), WordHasher(lower=True)
        for batch in batches:
            ids = batch.column(0)
            out = []
            for block in hasher.blocks(batch.column(1)) if len(held.hashes) else ():
                out += [(ids[block.first + d].as_py(), held.items[item], *match)
                        for (d, item), match in leaks(block, held).items()]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    return run


def is_short(part: set[tuple], words: list[bytes]) -> bool:
    """Whether a part of fewer than three words is in the passage as it stands."""
    if len(part) != 1 or len(gram := next(iter(part))) > 2:
        return False
    return any(tuple(words[i:i + len(gram)]) == gram for i in range(len(words)))
