"""Exact search for the largest inner products between vectors.

Vectors are grouped into buckets of similar length, longest first. Once a query has
``k`` results, its k-th score sets a lowest useful cosine for each bucket. Beyond 1,
the bucket and all shorter ones are skipped. A high one bounds the candidates'
largest query coordinate; a low one bounds their length. What is left is verified by
its exact product.

Queries and candidates meet in blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES, CANDIDATES, BUCKET = 512, 16384, 256
HIGH_COSINE = 0.5
SLACK = 1e-9


def top_products(queries: DataFrame, candidates: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "vector", k: int = 5) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` largest products of each query.

    Vectors hold whole numbers, small enough for products below 2**53. A candidate with the
    query's id is left out. Ties go to the smaller id. Null or empty vectors, and
    candidates of another dimension than the query's, take no part. A repeated
    candidate row counts again; repeated query ids are answered once, for the
    first vector in order. Other columns are ignored.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"))

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    asked = rows(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    given = rows(candidates)
    parts = given.count() // CANDIDATES + 1
    groups = asked.count() // QUERIES + 1
    asked = (asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
             .withColumn("part", F.explode(numbers(parts))))
    given = (given.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)))
             .withColumn("group", F.explode(numbers(groups))))
    found = (asked.groupBy("group", "part").cogroup(given.groupBy("group", "part"))
             .applyInArrow(search_block(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def by_dimension(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield int(size), ids[at], flat[starts[at][:, None] + np.arange(size)]


def search_block(k: int) -> Callable:
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            given = {size: Buckets(ids, vectors) for size, ids, vectors in by_dimension(candidates)}
            for size, ids, vectors in by_dimension(queries):
                if size in given:
                    for query, vector in zip(ids.tolist(), vectors):
                        found, scores = given[size].best(query, vector, k)
                        out.append((np.full(len(found), query), found, scores))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return run


class Buckets:
    """Candidates by falling length, cut into buckets."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def best(self, query: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        length = np.linalg.norm(vector)
        unit = vector / max(length, 1e-300)
        focus = int(np.abs(unit).argmax())
        for at in range(0, len(self.ids), BUCKET):
            near = np.arange(at, min(at + BUCKET, len(self.ids)))
            if len(ids) == k:
                least = scores[-1]
                most = length * self.lengths[at]
                if most * (1 + SLACK) < least:
                    break
                cosine = least / most if most else 0.0
                if cosine > HIGH_COSINE:
                    # A unit vector within this angle of the query has its focus coordinate here.
                    width = np.sqrt(max(0.0, (1 - unit[focus] ** 2) * (1 - min(cosine, 1.0) ** 2)))
                    middle = unit[focus] * min(cosine, 1.0)
                    low = middle - width if unit[focus] > -cosine else -1.0
                    high = middle + width if unit[focus] < cosine else 1.0
                    place = self.units[near, focus]
                    near = near[(place >= low - 1e-6) & (place <= high + 1e-6)]
                elif least > 0:
                    near = near[self.lengths[near] * length * (1 + SLACK) >= least]
            near = near[self.ids[near] != query]
            ids = np.append(ids, self.ids[near])
            scores = np.append(scores, self.vectors[near] @ vector)
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores
