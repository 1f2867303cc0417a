"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs, by spacing letters out and by repeating
them. Each suspect word becomes a lattice of letters that may be meant, and the most
likely path under a character trigram model of the corpus is what is scored. Words
without such signs have one path and stay as they are.

Word and word-stem weights are learned from labelled documents, and calibrated on
other labelled documents than those they came from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.language_id import CODES, count_trigrams, letter_codes

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
STEMS = (3, 4, 5)
LEAST_DOCUMENTS = 3
NO_CALIBRATION = -5.0  # base of the curve when labels are too few to calibrate it
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€]+[^\W\d_]|[0-9@$!|+€][^\W\d_]|([^\W\d_])\1\1"
                       r"|(?<![^\W\d_])[^\W\d_](?:[.\-_*/][^\W\d_]){2,}(?![^\W\d_])")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
REPEATED = re.compile(r"(.)\1\1")
KNOWN_WORDS = 200_000
OTHER_WORD = 8.0  # what a word that is not common costs besides its letters


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   sample: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: id and ``score`` (0 to 1, higher: more likely toxic).

    ``labels`` marks ids of ``docs`` with 0 or 1; other labels are ignored, and of several
    for one id the highest counts. Weights are fitted on about ``sample`` labelled ids,
    chosen by a hash of the id. The character model counts all of ``docs``. Null and
    empty texts get the score of a text without any sign of toxicity. Without labels
    of both kinds all scores are 0. Repeated rows are scored each. Other columns are
    ignored.
    """
    marked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("long").alias("label")))
    total = marked.count()
    if total > sample:
        marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * sample // total)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    labelled = rows.join(F.broadcast(marked), "id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
    calibration = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    model = character_model(rows)
    common = common_words(labelled)
    weights = word_weights(labelled.where(~calibration), model, common)
    slope, base = calibrated(labelled.where(calibration), weights, model, common)
    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInArrow(evidence(weights, model, common), f"id {kind}, evidence double")
            .select(F.col("id").alias(id_col),
                    (1 / (1 + F.exp(-(F.col("evidence") * slope + base)))).alias("score")))


def character_model(rows: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, by ``letter_codes``."""
    counts = np.zeros(CODES ** 3)
    found = (rows.where("text is not null").select(F.lit("all").alias("lang"), "text")
             .mapInArrow(count_trigrams, "lang string, trigram long, n long")
             .groupBy("trigram").agg(F.sum("n").alias("n")))
    for trigram, n in found.toLocalIterator():  # at most CODES ** 3 rows
        counts[trigram] = n
    counts = counts.reshape(CODES, CODES, CODES)
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + CODES)
    double = (counts.sum(0) + 5 * single) / (counts.sum((0, 2)) + 5)[:, None]
    return np.log((counts + 5 * double) / (counts.sum(2) + 5)[:, :, None]).astype(np.float32)


class Restorer:
    """Finds the letters most likely meant by a disguised word."""

    def __init__(self, model: np.ndarray, common: dict[str, float] | None = None):
        self.model, self.codes = model, letter_codes()
        self.common = common or {}
        self.longest = max(map(len, self.common), default=0)
        self.bonus = math.log(20)  # about what a letter costs, so that length decides nothing

    def lattice(self, word: str) -> list[tuple[str, ...]]:
        """The texts that each sign or run of signs may stand for."""
        out = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            sign, size = run[1], len(run[0])
            letters = tuple(LOOKALIKES.get(sign, sign if sign.isalpha() else ""))
            if not letters:
                continue  # a separator
            if size > 2:
                out.append(tuple(x * n for x in letters for n in (1, 2)))
            else:
                out += [letters] * size
        return out

    def restore(self, word: str) -> str:
        """Viterbi decoding; a state is the last two letters."""
        states: dict[tuple[int, int], tuple] = {(0, 0): (0.0, None)}  # score and path, last letters first
        for choices in [*self.lattice(word.lower()), (" ",)]:
            following: dict[tuple[int, int], tuple] = {}
            for (a, b), (score, path) in states.items():
                for letters in choices:
                    x, y, total = a, b, score
                    for letter in letters:
                        code = int(self.codes[ord(letter) & 0xFFFF])
                        total += float(self.model[x, y, code]) + self.bonus
                        x, y = y, code
                    if total > following.get((x, y), (-math.inf,))[0]:
                        following[x, y] = total, (letters, path)
            states = following
        path, found = max(states.values(), key=lambda state: state[0])[1], []
        while path:
            letters, path = path
            found.append(letters)
        return "".join(reversed(found)).strip()

    def words(self, part: str) -> set[str]:
        """Words of a part of a text without white space, or of letters spaced out."""
        found = set(WORD.findall(part.lower()))
        if " " in part or DISGUISED.search(part):
            word = self.restore(part.lstrip(".,;:?\"'()").rstrip(".,;:?!\"'()"))
            found.update(self.split(word) if " " in part else [word])
        return found

    def split(self, letters: str) -> list[str]:
        """The likeliest words that make up a row of letters, common ones or others."""
        # Up to each place: score, start of the last word, and the same if that is not a common one.
        best, other = [(0.0, 0)], (-math.inf, 0)
        for end in range(1, len(letters) + 1):
            other = max(other, (best[-1][0] - OTHER_WORD, end - 1))
            other = other[0] - self.bonus, other[1]
            best.append(max([other, *(
                (best[start][0] + self.common[word], start)
                for start in range(max(0, end - self.longest), end)
                if (word := letters[start:end]) in self.common)]))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return found


def parts(text: str) -> set[str]:
    """Distinct parts of a text between white space, and rows of single signs."""
    found = set(text.split())
    found.update(SPACED.findall(text))
    return found


def features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in STEMS if len(word) > n)]


def common_words(labelled: DataFrame) -> dict[str, float]:
    """Log share of each word that several documents hold, to tell where spaced-out words end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(set(WORD.findall(text.lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    rows = (labelled.select("text").mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).collect())
    total = sum(n for _, n in rows)  # bounded by the sample
    return {word: math.log(n / total) for word, n in rows}


def word_weights(labelled: DataFrame, model: np.ndarray, common: dict[str, float]) -> dict[str, float]:
    """How much likelier each word or stem is in toxic documents, as a logarithm."""
    def count(known: frozenset | None) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restorer, seen, memo = Restorer(model, common), Counter(), {}
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    here = set()
                    for part in parts(text):
                        if part not in memo:
                            memo[part] = [f for word in restorer.words(part) for f in features(word)
                                          if known is None or f in known]
                        here.update(memo[part])
                    seen.update(here)
            yield pa.RecordBatch.from_pydict({"feature": pa.array(list(seen), pa.string()),
                                              "n": pa.array(list(seen.values()), pa.int64())})
        return run

    def documents(label: int, known: frozenset | None) -> dict[str, int]:
        rows = (labelled.where(F.col("label") == label).select("text")
                .mapInArrow(count(known), "feature string, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= (
                    LEAST_DOCUMENTS if known is None else 1)))
        return {feature: n for feature, n in rows.collect()}  # bounded by the sample

    sizes = {label: n for label, n in labelled.groupBy("label").count().collect()}
    toxic = documents(1, None)
    clean = documents(0, frozenset(toxic))
    weights = {f: math.log((n + 0.1) / (sizes.get(1, 0) + 1))
               - math.log((clean.get(f, 0) + 1) / (sizes.get(0, 0) + 1)) for f, n in toxic.items()}
    return {f: w for f, w in weights.items() if w > 0}


def evidence(weights: dict[str, float], model: np.ndarray, common: dict[str, float]) -> Callable:
    """The two strongest signs in each text, added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(model, common), {}
        begins = {f.lstrip("=")[:STEMS[0]] for f in weights}

        def weights_of(part: str) -> tuple[float, ...]:
            """The strongest sign, or the two strongest words of letters spaced out."""
            word = part.strip(".,").lower()
            if word.isalpha() and word[:STEMS[0]] not in begins and not REPEATED.search(word):
                return ()
            found = sorted((max(weights.get(f, 0.0) for f in features(word))
                            for word in restorer.words(part)), reverse=True)
            return tuple(value for value in found[:2 if " " in part else 1] if value)

        def strongest(text: str) -> float:
            first = second = 0.0
            for part in parts(text):
                values = known.get(part)
                if values is None:
                    values = known[part] = weights_of(part)
                for value in values:
                    if value > second:
                        first, second = max(first, value), min(first, value)
            return first + second

        for batch in batches:
            out = []
            for text in batch.column(1):
                out.append(strongest(text.as_py() or ""))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "evidence": out})

    return run


def calibrated(labelled: DataFrame, weights: dict[str, float], model: np.ndarray,
               common: dict[str, float]) -> tuple[float, float]:
    """Slope and base of the logistic curve from evidence to probability."""
    rows = (labelled.select(F.col("label").alias("id"), "text")
            .mapInArrow(evidence(weights, model, common), "id long, evidence double")
            .groupBy("id", F.round("evidence", 1).alias("x")).count().collect())
    if len({row.id for row in rows}) < 2:
        return (1.0, NO_CALIBRATION) if weights else (0.0, -math.inf)
    y, x, n = (np.array(v, float) for v in zip(*rows))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton steps, held back a little where the classes split cleanly
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (n * (y - p)) - 0.1 * beta
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.linalg.solve(curve, slope)
    return float(max(beta[0], 0.0)), float(beta[1])
