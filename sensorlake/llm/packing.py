"""Packing tokenised documents into training sequences of a fixed length.

Documents keep their order. Sequences may end at a document's end for free, at a
sentence's end for a small price, and inside a long sentence for a larger one.
Dynamic programming over these places minimises padding plus prices: the best
start for a sequence that ends at a place is the cheapest one in a window that
slides with it, which a monotone queue holds at constant cost per place.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import WordHasher

# How byte-level BPE vocabularies split text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Longer white space than the pattern's matcher can take; the characters are those it knows as such.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
END_OF_TEXT = 0
SENTENCE_CUT, HARD_CUT = 4, 8
HARD_STEP = 16  # a longer sentence may be cut at every so many tokens
CHUNK_TOKENS = 1 << 18


def pack_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = 1024) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``. A document is its
    token ids followed by id 0, so null and empty texts have one token. Columns:
    the id, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    piece's place in its sequence). Each partition is packed in its own order, so
    only its last sequence is left short; long documents span sequences. Repeated
    rows are packed each. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        pack_partition(spec, length),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
        "offset long").withColumnRenamed("id", id_col)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary, and back."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(spec: str) -> tiktoken.Encoding:
    """The same ids as the tokenizer file gives, from a faster encoder."""
    parsed, back = json.loads(spec), byte_characters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(back[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("tokenizer", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def token_bytes(encoding: tiktoken.Encoding) -> list[bytes]:
    """Each id's bytes; ids that are not used have none."""
    out = [b""] * encoding.n_vocab
    for token in [*encoding.token_byte_values(), *encoding.special_tokens_set]:
        token = token.encode() if isinstance(token, str) else token
        out[encoding.encode_single_token(token)] = token
    return out


class Encoder:
    """Token ids of blocks of documents, with each distinct word encoded once.

    The pattern never joins a word to white space after it, so a text may be cut
    where white space begins, and its ids are those of the parts.
    """

    most = 2_000_000  # distinct words held

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.hasher = encoding, WordHasher()
        self.widths = np.array([len(t) for t in token_bytes(encoding)])
        self.clear()

    def encode(self, part: bytes) -> np.ndarray:
        text, ids, at = part.decode(), [], 0
        for space in LONG_SPACE.finditer(text):
            # The pattern takes white space as one piece, without the last character before a word.
            end = space.end() - (space.end() < len(text))
            ids += [self.encoding.encode_to_numpy(text[at:space.start()], allowed_special="all"),
                    np.array(self.encoding._encode_single_piece(text[space.start():end]), np.uint32)]
            at = end
        ids.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(ids) if at else ids[0]

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some consecutive documents, each with the last id, and their bounds."""
        for block in self.hasher.blocks(texts):
            cut = np.zeros(len(block.data) + 1, bool)
            cut[block.offsets] = cut[block.ends] = True
            cuts = np.flatnonzero(cut)
            parts = self.numbers(block.data, cuts)
            sizes = self.sizes[parts]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            flat = self.ids[np.repeat(self.starts[parts] - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[np.searchsorted(cuts, block.offsets)]
            yield (np.insert(flat, bounds[1:], END_OF_TEXT).astype("<u4"),
                   bounds + np.arange(len(bounds)))

    def numbers(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The place of each part's ids in the store, after adding new ones."""
        hashes = self.hasher.bytes.slices(self.hasher.values[data], cuts[:-1], cuts[1:])
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self.clear()
        found = [self.known.get(h, -1) for h in unique.tolist()]
        places = np.array(found, np.int64)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            starts, ends = cuts[first[missing]], cuts[first[missing] + 1]
            # Parts that hold a word after white space can be encoded as one text.
            space = self.hasher.space
            single = ~space[data[starts]] | space[data[ends - 1]]
            order = np.argsort(single, kind="stable")
            missing, starts, ends = missing[order], starts[order], ends[order]
            many = len(order) - int(single.sum())
            raw = data.tobytes()
            parts = [raw[a:z] for a, z in zip(starts.tolist(), ends.tolist())]
            joined = self.encode(b"".join(parts[:many]))
            after = np.searchsorted(np.cumsum(self.widths[joined]),
                                    np.cumsum(ends[:many] - starts[:many])) + 1
            alone = [self.encode(x) for x in parts[many:]]
            sizes = np.append(np.diff(after, prepend=0), [len(x) for x in alone]).astype(np.int64)
            places[missing] = np.arange(len(missing)) + len(self.sizes)
            self.known.update(zip(unique[missing].tolist(), places[missing].tolist()))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.concatenate([self.ids, joined, *alone])
        return places[inverse]


class CutPlaces:
    """Finds where documents' tokens may be cut, and at what price."""

    def __init__(self, encoding: tiktoken.Encoding):
        tokens = token_bytes(encoding)
        self.stop = np.array([t.rstrip(b"\"')")[-1:] in {b".", b"!", b"?"} for t in tokens])
        self.gap = np.array([t[:1] in {b" ", b"\n", b"\t", b"\r"} for t in tokens])
        self.line = np.array([b"\n" in t for t in tokens])

    def find(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places after 0; each of ``ends``, the documents' ends, is one and free."""
        soft = np.zeros(len(ids) + 1, bool)
        soft[1:-1] = (self.stop[ids[:-1]] & self.gap[ids[1:]]) | self.line[ids[:-1]]
        soft[ends] = True
        soft = np.flatnonzero(soft)
        extra = (np.diff(soft, prepend=0) - 1) // HARD_STEP
        last = np.cumsum(extra + 1) - 1
        places = np.repeat(soft, extra + 1)
        places -= HARD_STEP * (np.repeat(last, extra + 1) - np.arange(len(places)))
        prices = np.full(len(places), HARD_CUT)
        prices[last] = SENTENCE_CUT
        prices[last[np.searchsorted(soft, ends)]] = 0
        return places, prices


def best_cuts(places: list[int], prices: list[int], length: int) -> list[int]:
    """Ends of the sequences that cost least, for places in ascending order up to the end.

    Neighbouring places are at most ``length`` apart.
    """
    # key = cost up to a place + the place; a sequence from i to j costs key(i) + length - j.
    queue, best = deque([(0, 0, -1)]), []
    for at, (place, price) in enumerate(zip(places, prices)):
        while queue[0][1] < place - length:
            queue.popleft()
        key, _, origin = queue[0]
        best.append(origin)
        key += length + price
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, at))
    cuts, at = [], len(places) - 1
    while at >= 0:
        cuts.append(places[at])
        at = best[at]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents, holding at most one chunk and one document."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence = length, first
        self.docs, self.places, self.prices, self.size = [], [], [], 0

    def add(self, docs: list, ids: np.ndarray, bounds: np.ndarray, places: np.ndarray,
            prices: np.ndarray) -> None:
        self.docs += [(doc, ids[a:z], 0) for doc, a, z in zip(docs, bounds, bounds[1:])]
        self.places += (places + self.size).tolist()
        self.prices += prices.tolist()
        self.size += len(ids)

    def pieces(self, final: bool = False) -> Iterator[tuple]:
        """All finished sequences; the last one waits for more documents unless ``final``."""
        cuts = best_cuts(self.places, self.prices, self.length)
        done = cuts if final else cuts[:-1]
        docs, at, used = deque(self.docs), 0, 0  # used: tokens taken of the first document
        for cut in done:
            offset = 0
            while at < cut:
                doc, ids, before = docs[0]
                n = min(cut - at, len(ids) - used)
                yield (doc, before + used, n, ids[used:used + n].tobytes(), before + len(ids),
                       self.sequence, offset)
                at, used, offset = at + n, used + n, offset + n
                if used == len(ids):
                    docs.popleft()
                    used = 0
            self.sequence += 1
        if docs and used:
            doc, ids, before = docs[0]
            docs[0] = (doc, ids[used:], before + used)
        self.docs = list(docs)
        kept = [(p - at, c) for p, c in zip(self.places, self.prices) if p > at]
        self.places, self.prices = [p for p, _ in kept], [c for _, c in kept]
        self.size -= at


def pack_partition(spec, length: int) -> Callable:
    names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(spec.value)
        encoder, cuts = Encoder(encoding), CutPlaces(encoding)
        packer = Packer(length, TaskContext.get().partitionId() << 33)
        kind = None

        def table(final: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pieces(final))) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, [kind, pa.int64(), pa.int64(), pa.binary(),
                                                          *[pa.int64()] * 3])], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            docs, at = batch.column(0).to_pylist(), 0
            for ids, bounds in encoder.blocks(batch.column(1)):
                packer.add(docs[at:at + len(bounds) - 1], ids, bounds, *cuts.find(ids, bounds[1:]))
                at += len(bounds) - 1
                if packer.size >= CHUNK_TOKENS:
                    yield table(False)
        if packer.docs:
            yield table(True)

    return run
