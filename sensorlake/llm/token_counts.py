"""Greedy longest-match token counts without building the tokens.

The vocabulary is a trie over bytes. Each node knows how many tokens are complete
once its text can't go on, and the node where matching resumes after them. So a
word is read once, byte by byte, whatever its pieces are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.packing import byte_characters

KNOWN_WORDS = 1_000_000


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words`` and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``. Each word, a run of
    characters other than ASCII white space, is matched with one space before it;
    the longest token that fits is taken again and again. A word that no tokens
    spell counts as one. Null and empty texts have 0 of both. Repeated rows are
    counted each. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    back = byte_characters()
    tokens = [bytes(back[c] for c in token) for token in vocabulary if all(c in back for c in token)]
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(tokens))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count_partition(automaton), f"id {kind}, n_words long, n_tokens long"
                           ).withColumnRenamed("id", id_col)


def build_automaton(tokens: Iterable[bytes]) -> tuple[dict[int, int], list[int], list[int]]:
    """``(steps, resume, complete)``.

    ``steps[node << 8 | byte]`` is the next node. Where there is none, ``complete[node]``
    tokens end and matching goes on at ``resume[node]``, or fails at -1. Node 0 is the
    empty text.
    """
    steps: dict[int, int] = {}
    ends, order = [False], []
    for token in filter(None, tokens):
        node = 0
        for byte in token:
            key = node << 8 | byte
            if key not in steps:
                steps[key] = len(ends)
                ends.append(False)
            node = steps[key]
        ends[node] = True
    children: list[list[int]] = [[] for _ in ends]
    for key in steps:
        children[key >> 8].append(key)
    resume, complete = [-1] * len(ends), [0] * len(ends)
    order = list(children[0])
    for key in order:  # shorter texts first
        parent, byte, node = key >> 8, key & 255, steps[key]
        order += children[node]
        if ends[node]:
            resume[node], complete[node] = 0, 1
            continue
        at, done = resume[parent], complete[parent]
        while at >= 0 and at << 8 | byte not in steps:
            at, done = resume[at], done + complete[at]
        if at >= 0:
            resume[node], complete[node] = steps[at << 8 | byte], done
    return steps, resume, complete


class WordCounts(dict):
    """Number of tokens of each word, worked out when first asked for."""

    def __init__(self, automaton: tuple):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        steps, resume, complete = self.automaton
        node = done = 0
        for byte in b" " + word:
            while (key := node << 8 | byte) not in steps:
                done, node = done + complete[node], resume[node]
                if node < 0:
                    self[word] = 1
                    return 1
            node = steps[key]
        while node > 0:
            done, node = done + complete[node], resume[node]
        self[word] = done if node == 0 else 1
        return self[word]


def count_partition(automaton) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(automaton.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").encode().split()
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
                if len(counts) > KNOWN_WORDS:
                    counts.clear()
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "n_words": words,
                                              "n_tokens": tokens})

    return run
