"""Removal of long word sequences that occur more than once in a corpus.

Any window of ``width`` consecutive words that also starts somewhere else marks
its words for removal, whether the other place is in another document or the
same one.

Windows are not compared with each other. A difference cover is a set of
residues such that any two positions have a common shift, shorter than the
period, that brings both onto the cover. So two equal windows always hold an
equal shorter window, an anchor, that starts at a cover position in both. The
job hashes anchors only, finds those that occur twice, extends them to all full
windows that contain one, and counts these exactly.

Documents travel in compressed blocks of a few megabytes, and hashes as packed
arrays, one per block and hash range. A hash that occurs many times within a
block leaves it once or twice, so no range grows with a frequent passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.llm.words import WordHasher

# Every difference modulo 21 is a difference of two of these residues.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 16 << 20
BLOCKS = "block long, docs binary"
KEYS = "block long, slice long, hashes binary"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 35) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed`` and ``kept``, the text left.

    Words are runs of characters other than ASCII white space; ``kept`` joins the
    words left by one space. Null texts have no words. Documents shorter than
    ``width`` words keep all of them. Repeated rows are documents of their own, so
    they remove each other. An empty table gives an empty table; other columns
    are ignored.
    """
    if width <= PERIOD:
        raise ValueError(f"width must be over {PERIOD} words")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(pack_documents, BLOCKS), "passage_blocks", "none")
    slices = hash_slices(blocks)
    anchors = blocks.mapInArrow(anchor_hashes(width, slices), KEYS)
    candidates = with_repeated(blocks, anchors).applyInArrow(window_hashes(width, slices), KEYS)
    kind = docs.schema[id_col].dataType.simpleString()
    out = f"id {kind}, n_words long, n_removed long, kept string"
    return (with_repeated(blocks, candidates).applyInArrow(kept_words(width), out)
            .withColumnRenamed("id", id_col))


def hash_slices(blocks: DataFrame) -> int:
    """Number of hash ranges: a few per shuffle partition, more when they would grow too large."""
    size = blocks.count() * BLOCK_BYTES
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, size // RANGE_BYTES)


def with_repeated(blocks: DataFrame, keys: DataFrame):
    """Pair each block with those of its hashes that occur twice or more anywhere."""
    repeated = keys.groupBy("slice").applyInArrow(repeated_hashes, "block long, hashes binary")
    return blocks.groupBy("block").cogroup(repeated.groupBy("block"))


def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed blocks of rows, numbered by partition and place."""
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema,
                               options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_pydict(
            {"block": pa.array([number], pa.int64()),
             "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        step = max(1, int(len(batch) * BLOCK_BYTES / max(batch.nbytes, 1) / 4))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            held.append(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield packed()
                number, held, size = number + 1, [], 0
    if held:
        yield packed()


def unpacked(docs: bytes) -> Iterator[pa.RecordBatch]:
    return iter(pa.ipc.open_stream(docs))


def sliced(block: int, hashes: np.ndarray, slices: int) -> pa.Table:
    """Hashes by range, each once, or twice if it occurs more often."""
    unique, count = np.unique(hashes, return_counts=True)
    kept = np.repeat(unique, np.minimum(count, 2))
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    cuts = [0, *np.searchsorted(kept, edges), len(kept)]
    full = [i for i in range(slices) if cuts[i] < cuts[i + 1]]
    return pa.table({"block": pa.array([block] * len(full), pa.int64()),
                     "slice": pa.array(full, pa.int64()),
                     "hashes": pa.array([kept[cuts[i]:cuts[i + 1]].tobytes() for i in full],
                                        pa.binary())})


def repeated_hashes(keys: pa.Table) -> pa.Table:
    """For each block, its hashes that occur at least twice in this range."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in keys.column("hashes")]
    unique, count = np.unique(np.concatenate(parts), return_counts=True)
    repeated = unique[count > 1]
    found = [np.unique(x[member(x, repeated)]) for x in parts]
    blocks = keys.column("block").to_pylist()
    kept = [i for i, x in enumerate(found) if len(x)]
    return pa.table({"block": pa.array([blocks[i] for i in kept], pa.int64()),
                     "hashes": pa.array([found[i].tobytes() for i in kept], pa.binary())})


def windows_in(bounds: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows that lie within one document."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.arange(bounds[0], bounds[-1])
    return starts[starts + width <= ends]


def anchor_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    starts = windows_in(bounds, length)
    place = (starts - np.repeat(bounds[:-1], np.diff(bounds))[starts - bounds[0]]) % PERIOD
    return starts[np.isin(np.arange(PERIOD), COVER)[place]]


def anchor_hashes(width: int, slices: int) -> Callable:
    length = width - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for block, docs in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [hasher.windows(b.hashes, anchor_starts(b.bounds, length), length)
                         for part in unpacked(docs.as_buffer())
                         for b in hasher.blocks(part.column(1))]
                yield from sliced(block, np.concatenate(found), slices).to_batches()

    return run


def member(values: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``repeated``."""
    if not len(repeated):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)
    return repeated[at] == values


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Positions within ``width`` from any of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0


def all_repeated(found: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in found.column("hashes")]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def window_hashes(width: int, slices: int) -> Callable:
    length = width - PERIOD + 1

    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        """Hashes of all full windows that contain a repeated anchor."""
        hasher, repeated, out = WordHasher(), all_repeated(found), [np.zeros(0, np.uint64)]
        if len(repeated):
            for part in unpacked(blocks.column("docs")[0].as_buffer()):
                for b in hasher.blocks(part.column(1)):
                    anchors = anchor_starts(b.bounds, length)
                    anchors = anchors[member(hasher.windows(b.hashes, anchors, length), repeated)]
                    # A window holds the anchor if it starts less than a period before it.
                    near = covered(len(b.hashes), np.maximum(anchors - PERIOD + 1, 0), PERIOD)
                    starts = windows_in(b.bounds, width)
                    out.append(hasher.windows(b.hashes, starts[near[starts]], width))
        return sliced(blocks.column("block")[0].as_py(), np.concatenate(out), slices)

    return run


def kept_words(width: int) -> Callable:
    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        hasher, repeated = WordHasher(), all_repeated(found)
        ids, words, removed, kept = [], [], [], []
        for part in unpacked(blocks.column("docs")[0].as_buffer()):
            ids.append(part.column(0))
            for b in hasher.blocks(part.column(1)):
                starts = windows_in(b.bounds, width)
                starts = starts[member(hasher.windows(b.hashes, starts, width), repeated)]
                gone = covered(len(b.hashes), starts, width)
                sums = np.concatenate([[0], np.cumsum(gone)])
                words.append(np.diff(b.bounds))
                removed.append(np.diff(sums[b.bounds]))
                kept += joined(b, gone)
        return pa.table({"id": pa.chunked_array(ids), "n_words": np.concatenate(words),
                         "n_removed": np.concatenate(removed), "kept": pa.array(kept, pa.string())})

    return run


def joined(block, gone: np.ndarray) -> list[str]:
    """Each document's words that stay, joined by one space."""
    out = []
    for a, z in zip(block.bounds[:-1], block.bounds[1:]):
        if a == z:
            out.append("")
            continue
        text = block.data[block.starts[a]:block.ends[z - 1]].tobytes().split()
        if gone[a:z].any():
            text = [w for w, cut in zip(text, gone[a:z].tolist()) if not cut]
        out.append(b" ".join(text).decode())
    return out
