"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A text is split into words by a pattern. Within a word the two neighbours whose joined
bytes have the lowest rank are merged, the leftmost first, until no neighbours form a
token. Places of possible merges wait in one bucket for each rank. A hierarchy of bitmaps
tells which buckets hold any, so the lowest one is found by a few find-first-set steps,
and a word of a million bytes costs no more per byte than a short one.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer texts are split in parts, which end where white space begins: no word goes on there.
PART_CHARS = 1 << 20
BREAK = r"(?<=\S)\s"
# Characters of words that are held with their ids.
HELD_CHARS = 6_000_000


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN) -> DataFrame:
    """One row per input row: id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    ``ranks`` is the path of a file with a token in base64 and its rank in each line; all 256
    single bytes must be tokens. No string is special. Null and empty texts have no
    tokens. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode_batches(shared_file(docs, ranks), pattern),
                           f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``, the bytes that the ids stand for; null for null ids."""
    schema = T.StructType(encoded.schema.fields + [T.StructField(name, T.BinaryType())])
    return encoded.mapInArrow(decode_batches(shared_file(encoded, ranks), ids_col, name), schema)


def shared_file(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RankQueue:
    """Places by rank, the lowest rank first.

    A bit of the lowest level is set while its rank has places; a bit of a higher level, while
    the 64 bits that it stands for have any.
    """

    def __init__(self, ranks: int):
        self.places: dict[int, list[int]] = {}
        self.levels = [[0] * (ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def add(self, rank: int, places: list[int]) -> None:
        if rank in self.places:
            self.places[rank] += places
            return
        self.places[rank] = places
        for level in self.levels:
            word = level[rank >> 6]
            level[rank >> 6] = word | 1 << (rank & 63)
            if word:
                return
            rank >>= 6

    def lowest(self) -> int:
        """The lowest rank that has places; there must be one."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank

    def take(self, rank: int) -> list[int]:
        """Remove and return all places of a rank."""
        places = self.places.pop(rank)
        for level in self.levels:
            level[rank >> 6] ^= 1 << (rank & 63)
            if level[rank >> 6]:
                break
            rank >>= 6
        return places


class WordIds:
    """Packed ids of words. New words are merged together, in one queue."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.queue = ranks, RankQueue(max(ranks.values()) + 1)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.packed: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts that are given as words."""
        if self.chars > HELD_CHARS:
            self.packed, self.chars = {}, 0
        self.learn(list(set().union(*texts).difference(self.packed)))
        return [b"".join(map(self.packed.__getitem__, words)) for words in texts]

    def learn(self, words: list[str]) -> None:
        split = []
        for word in words:
            raw = word.encode()
            whole = self.ranks.get(raw)
            if whole is None:
                split.append((word, raw))
            else:
                self.packed[word] = whole.to_bytes(4, "little")
        self.chars += sum(map(len, words))
        if split:
            bounds = np.cumsum([0, *(len(raw) for _, raw in split)])
            ids, cuts = self.merged(b"".join(raw for _, raw in split), bounds)
            packed = ids.astype("<u4").tobytes()
            cuts = (4 * cuts).tolist()
            for (word, _), first, end in zip(split, cuts, cuts[1:]):
                self.packed[word] = packed[first:end]

    def merged(self, raw: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts left when no neighbours in a word form a token, and each word's bounds.

        Words lie side by side in ``raw``. They don't touch each other's merges, so one queue
        serves all: its lowest rank is also the lowest of each word that has it.
        """
        size, find, queue = len(raw), self.ranks.get, self.queue
        wall = bytearray(size + 1)  # a word begins or the last one ends here
        np.frombuffer(wall, np.uint8)[bounds] = 1
        codes = np.frombuffer(raw, np.uint8)
        ids = self.single[codes].tolist()
        ends = [*range(1, size + 1), 0]  # of the part that begins here; 0: none does
        before = list(range(-1, size))  # where the part to the left begins

        ranks = self.pairs[codes[:-1].astype(np.int64) << 8 | codes[1:]]
        ranks[np.frombuffer(wall, np.uint8)[1:-1] == 1] = -1
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        firsts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        for rank, places in zip(ranks[order[firsts]].tolist(), np.split(order, firsts[1:])):
            queue.add(rank, places.tolist())

        while queue.places:
            rank = queue.lowest()
            length, places = self.sizes[rank], sorted(queue.take(rank))
            for at, place in enumerate(places):
                middle, end = ends[place], place + length
                if not middle or ends[middle] != end:
                    continue  # one of the two was merged with another since
                ids[place], ends[place], ends[middle], before[end] = rank, end, 0, place
                lower = False
                if not wall[end]:
                    next_rank = find(raw[place:ends[end]])
                    if next_rank is not None:
                        queue.add(next_rank, [place])
                        lower = next_rank < rank
                if not wall[place]:
                    left = before[place]
                    next_rank = find(raw[left:end])
                    if next_rank is not None:
                        queue.add(next_rank, [left])
                        lower = lower or next_rank < rank
                if lower:
                    if at + 1 < len(places):
                        queue.add(rank, places[at + 1:])
                    break
        left_over = np.flatnonzero(ends)
        return np.array(ids)[left_over], np.searchsorted(left_over, bounds)


def text_parts(text: str, wall: regex.Pattern) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS:
        cut = wall.search(text, at + PART_CHARS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode_batches(ranks, pattern: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split, wall = WordIds(parse_ranks(ranks.value)), regex.compile(pattern), regex.compile(BREAK)
        for batch in batches:
            found: list[list[bytes]] = [[] for _ in range(len(batch))]
            rows, parts, chars = [], [], 0
            for row, text in enumerate(batch.column(1)):
                for part in text_parts(text.as_py() or "", wall):
                    rows.append(row)
                    parts.append(split.findall(part))
                    chars += len(part)
                    if chars >= PART_CHARS:
                        for at, ids in zip(rows, words.encode(parts)):
                            found[at].append(ids)
                        rows, parts, chars = [], [], 0
            for at, ids in zip(rows, words.encode(parts)):
                found[at].append(ids)
            whole = [b"".join(ids) for ids in found]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "n_tokens": pa.array([len(x) // 4 for x in whole], pa.int64()),
                "ids": pa.array(whole, pa.binary())})

    return run


def decode_batches(ranks, ids_col: str, name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: raw for raw, rank in parse_ranks(ranks.value).items()}
        for batch in batches:
            texts = [None if ids is None else
                     b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, name])

    return run
