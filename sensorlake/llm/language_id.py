"""Language identification with hyperdimensional text profiles.

Each letter has a fixed random vector of +1 and -1. A trigram binds the vectors of
its letters by a product, after rotating each by its place, and a text bundles its
trigrams by a sum. Texts of one language point the same way, so a text is compared
with the bundle of all training texts of each language by cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = 64  # letters share codes beyond a-z; code 0 is anything else
DIMENSIONS = 1024
CHUNK = 256


def predict_language(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred`` and ``score`` (0 to 1).

    Profiles are learned from all rows of ``training`` with a language and a text. A text
    that is null or has no letter, or any text when nothing was learned, gets ``und``
    and 0. Equal scores go to the first language in order. Repeated rows count again
    in training and are predicted each. Other columns are ignored.
    """
    counts = (training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(lang_col).cast("string").alias("lang"),
                      F.col(text_col).cast("string").alias("text"))
              .mapInArrow(count_trigrams, "lang string, trigram long, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")))
    profiles: dict[str, np.ndarray] = {}
    # At most CODES ** 3 rows a language, whatever the number of texts.
    for lang, trigram, n in counts.toLocalIterator():
        profiles.setdefault(lang, np.zeros(CODES ** 3))[trigram] = n
    names, vectors = sorted(profiles), TrigramVectors()
    prototypes = np.zeros((len(names), DIMENSIONS))
    for row, name in enumerate(names):
        seen = np.flatnonzero(profiles[name])
        for part in np.array_split(seen, len(seen) // 4096 + 1):
            prototypes[row] += profiles[name][part] @ vectors[part]
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(nearest_profile(names, prototypes.astype(np.float32)),
                           f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


class TrigramVectors:
    """Vectors of trigrams by number, bound from the letters' vectors when first needed."""

    def __init__(self):
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]

    def __getitem__(self, trigrams: np.ndarray) -> np.ndarray:
        a, b, c = self.places
        return (a[trigrams // CODES ** 2] * b[trigrams // CODES % CODES]
                * c[trigrams % CODES]).astype(np.float32)


def letter_codes() -> np.ndarray:
    """Codes of all characters below U+10000; letters beyond a-z share the codes from 27."""
    points = np.arange(1 << 16)
    letters = np.array([chr(p).isalpha() for p in points])
    return np.where((points >= 97) & (points < 123), points - 96,
                    np.where(letters, 27 + points % (CODES - 27), 0)).astype(np.int64)


def trigrams(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(document, trigram)`` of all trigrams; runs of other characters count as one."""
    texts = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = codes[points & 0xFFFF]
    doc = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    kept = np.ones(len(code), bool)
    kept[1:] = (code[1:] > 0) | (code[:-1] > 0) | (doc[1:] != doc[:-1])
    code, doc = code[kept], doc[kept]
    inside = doc[2:] == doc[:-2]
    return doc[2:][inside], (code[:-2] * CODES ** 2 + code[1:-1] * CODES + code[2:])[inside]


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, totals = letter_codes(), {}
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch.slice(at, CHUNK)
            langs = np.array(part.column(0).to_pylist(), object)
            docs, found = trigrams(part.column(1).to_pylist(), codes)
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(CODES ** 3, np.int64))
                total += np.bincount(found[(langs == lang)[docs]], minlength=CODES ** 3)
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "trigram": seen, "n": total[seen]})


def nearest_profile(names: list[str], prototypes: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, vectors = letter_codes(), TrigramVectors()
        for batch in batches:
            langs, scores = [], []
            for at in range(0, len(batch), CHUNK):
                texts = [text or "" for text in batch.column(1).slice(at, CHUNK).to_pylist()]
                cosines = compare(texts, codes, vectors, prototypes)
                for text, row in zip(texts, cosines):
                    known = bool(names) and any(map(str.isalpha, text))
                    best = int(row.argmax()) if known else 0
                    langs.append(names[best] if known else "und")
                    scores.append(min(1.0, (1 + float(row[best])) / 2) if known else 0.0)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(scores, pa.float64())})

    return run


def compare(texts: list[str], codes: np.ndarray, vectors: TrigramVectors,
            prototypes: np.ndarray) -> np.ndarray:
    """Cosines of each text with each prototype."""
    docs, found = trigrams(texts, codes)
    seen, place = np.unique(found, return_inverse=True)
    profile = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(seen), 4096):
        size = min(4096, len(seen) - at)
        here = (place >= at) & (place < at + size)
        counts = np.bincount(docs[here] * size + place[here] - at, minlength=len(texts) * size)
        profile += counts.reshape(len(texts), size).astype(np.float32) @ vectors[seen[at:at + size]]
    norms = np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
    return profile / norms @ prototypes.T
