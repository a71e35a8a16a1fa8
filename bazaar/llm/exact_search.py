"""Exact search for the vectors with the largest inner products.

A vector is cut into segments, and each segment is known by its mean and its deviation. From these alone
follows a least distance between two vectors, and so a largest inner product. Few long segments rule out
candidates cheaply, more and shorter ones rule out others, and only survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of segments, coarse to fine.
SEGMENTS = (2, 8, 32)
#: Vectors that one task compares with as many queries.
BLOCK = 8192
#: Queries compared at once, and candidates that give them their first limit.
BATCH, FIRST = 256, 1024
#: Components this large have products beyond 64 bits.
TOO_LARGE = float(1 << 20)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` parts, scaled so that the inner product of two such rows is never below that of the vectors."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.column_stack([np.sqrt(part.shape[1]) * of(part, axis=1) for of in (np.mean, np.std) for part in parts])


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) of each query's ``k`` largest products; ties go to the smaller id.

    ``own`` and ``ids`` name the queries and vectors, all whole numbers; a query is not compared with its own id.
    """
    largest = max(int(np.abs(queries).max()), int(np.abs(vectors).max()))
    exact = np.float64 if largest ** 2 * vectors.shape[1] < 1 << 53 else np.int64  # both are exact, the first is faster
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    statistics = [segment_statistics(vectors, n) for n in SEGMENTS]
    slack = 1e-9 * np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)
    found = []
    for start in range(0, len(queries), BATCH):
        q, name = queries[start:start + BATCH], own[start:start + BATCH]
        margin = slack * np.linalg.norm(q.astype(np.float64), axis=1)[:, None] + 1e-6
        first = np.where(name[:, None] == ids[:FIRST], -np.inf, q @ vectors[:FIRST].T)
        limit = np.partition(first, -k, axis=1)[:, -k][:, None] if first.shape[1] >= k else np.full((len(q), 1), -np.inf)
        left = np.arange(len(vectors))
        alive = name[:, None] != ids
        for n, known in zip(SEGMENTS, statistics):
            alive &= segment_statistics(q, n) @ known[left].T + margin >= limit
            some = alive.any(axis=0)
            left, alive = left[some], alive[:, some]
        product = q @ vectors[left].T
        if len(left) > k:
            ranked = np.where(alive, product, -np.inf)
            alive &= ranked >= np.partition(ranked, -k, axis=1)[:, -k][:, None]
        row, column = np.nonzero(alive)
        value, vector = product[row, column].astype(np.int64), left[column]
        order = np.lexsort((ids[vector], -value, row))
        row, vector, value = row[order], vector[order], value[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((row[place < k] + start, vector[place < k], value[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest inner products of each of ``queries`` with ``vectors``, both (vec_id, embedding).

    Columns query_id, rank (from 1), vec_id and score. Components are multiplied by ``scale`` and rounded down,
    so products are whole numbers. Ties go to the smaller vec_id, and no query finds its own vec_id. Rows take no
    part if vec_id or vector are null, or if it is empty, of another length than most vectors, or holds components
    that are null, not finite or, once multiplied, 1048576 and more. Of rows with the same vec_id, the smallest vector counts.

    Queries and vectors are dealt into blocks by a hash, and each pair of blocks is one small task, whatever the
    vectors are. The number of pairs grows with both tables, as an exact search must.
    """
    def valid(rows: DataFrame) -> DataFrame:
        usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE / scale)) & (F.size("embedding") > 0)
        return rows.where(F.col("vec_id").isNotNull() & usable).select(
            F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))

    known, asked = valid(vectors), valid(queries)
    widths = known.groupBy(F.size("vector").alias("width")).count()
    usual = widths.agg(F.max_by("width", F.struct("count", -F.col("width"))).alias("width"), F.sum("count").alias("rows")).first()
    width, across, down = usual["width"], -(-(usual["rows"] or 1) // BLOCK), -(-max(asked.count(), 1) // BLOCK)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return (rows.where(F.size("vector") == F.lit(width)).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def once(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, x = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
        order = np.lexsort((*x.T[::-1], ids))
        kept = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
        return ids[kept], x[kept]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (own, q), (ids, v) = once(left), once(right)
        row, vector, score = best_products(q, own, v, ids, k)
        return pd.DataFrame({"query_id": own[row], "vec_id": ids[vector], "score": score})

    found = (dealt(asked, "down", down, "across", across).groupBy("down", "across")
             .cogroup(dealt(known, "across", across, "down", down).groupBy("down", "across"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
