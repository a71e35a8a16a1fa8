"""Approximate nearest neighbours by cosine, with an adaptive scan over dimensions.

Vectors are dealt into lists around centroids; a query looks into the lists
nearest to it, and into more if those hold too few. Inside a list, vectors are randomly rotated, which spreads their
length evenly over all dimensions, and distances grow one block of columns at a
time. After each block a hypothesis test compares the distance extrapolated
from the columns so far with the best ones known, and most candidates are
abandoned long before their last column. Survivors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.sampling import spread_sample

#: Columns added between tests, and the test's width: larger abandons later and loses less.
COLUMNS = 16
WIDTH = 2.1
#: Vectors of a list that one task scans at once.
BLOCK_ROWS = 50_000


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class ListIndex:
    """``centroids`` of the lists, the random ``rotation``, and how many lists a query ``probes``."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        near = _unit(vectors) @ self.centroids.T
        n = min(n, near.shape[1])
        return np.argpartition(-near, n - 1, axis=1)[:, :n]

    def probed(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) to search: ``probes`` lists for each vector, or more until they hold ``least`` candidates."""
        lists = self.nearest_lists(vectors, self.probes)
        rows = np.repeat(np.arange(len(vectors)), lists.shape[1])
        few = np.flatnonzero(sizes[lists].sum(axis=1) < least)
        if not len(few):
            return rows, lists.ravel()
        order = np.argsort(-(_unit(vectors[few]) @ self.centroids.T), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        row, place = np.nonzero((before < least) | (np.arange(order.shape[1]) < self.probes))
        enough = ~np.isin(rows, few)
        return np.concatenate([rows[enough], few[row]]), np.concatenate([lists.ravel()[enough], order[row, place]])


def fit_lists(vectors: np.ndarray, lists: int, k: int, recall: float, seed: int = 0, steps: int = 12) -> ListIndex:
    """K-means on a sample of vectors. ``probes`` is the number of lists that hold ``recall`` of the
    sample's own nearest neighbours."""
    draw = np.random.default_rng(seed)
    x = _unit(vectors)
    lists = max(1, min(lists, len(x)))
    centroids = x[draw.choice(len(x), lists, replace=False)]
    for _ in range(steps):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        size = np.linalg.norm(sums, axis=1)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-12)[:, None], centroids)
    own = (x @ centroids.T).argmax(axis=1)
    tried = draw.choice(len(x), min(len(x), 500), replace=False)
    near = x[tried] @ x.T
    near[np.arange(len(tried)), tried] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(x[tried] @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, own[best], axis=1).ravel())
    rotation = np.linalg.qr(draw.standard_normal((x.shape[1], x.shape[1])))[0]
    return ListIndex(centroids, rotation, int(needed[int(recall * (len(needed) - 1))]) + 1)


def scan(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among the k nearest; the others were abandoned on partial distances."""
    q, v = _unit(queries) @ rotation, _unit(vectors) @ rotation
    width = v.shape[1]
    first = min(len(v), 4 * k + 16)
    limit = np.full(len(q), np.inf)
    if first > k:
        limit = np.partition(2 - 2 * q @ v[:first].T, k, axis=1)[:, k]
    c = min(COLUMNS, width)
    partial = ((q[:, :c] ** 2).sum(axis=1)[:, None] + (v[:, :c] ** 2).sum(axis=1) - 2 * q[:, :c] @ v[:, :c].T)
    test = lambda distance, columns, most: columns == width or distance * (width / columns) <= most * (1 + WIDTH / np.sqrt(columns)) ** 2
    a, b = np.nonzero(test(partial, c, limit[:, None]) & np.ones_like(partial, bool))
    distance = partial[a, b]
    while c < width:
        more = min(c + COLUMNS, width)
        distance = distance + ((q[a, c:more] - v[b, c:more]) ** 2).sum(axis=1)
        c = more
        kept = distance <= limit[a] + 1e-9 if c == width else test(distance, c, limit[a])
        a, b, distance = a[kept], b[kept], distance[kept]
    return a, b


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample: int = 20_000, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both (vec_id, embedding).

    Columns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to the
    smaller vec_id. A query's own vec_id is no candidate. Vectors that are null, zero, of unusual length
    or that hold null or non-finite components take no part. ``sample`` bounds the vectors that
    the index is fitted on; all are indexed. Of equal vectors, only the k + 1 smallest ids can matter.
    """
    def valid(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(
            F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))

    schema = "query_id long, rank int, vec_id long, score double"
    known = valid(vectors)
    drawn = [r["embedding"] for r in spread_sample(known, "vec_id", sample).collect()]
    if not drawn:
        return vectors.sparkSession.createDataFrame([], schema)
    width = int(np.bincount([len(x) for x in drawn]).argmax())
    index = fit_lists(np.array([x for x in drawn if len(x) == width]), int(np.sqrt(known.count())), k, recall)

    def dealt(choose):
        def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    x = np.stack(frame["embedding"]).astype(np.float32)
                    row, lists = choose(x)
                    packed = np.array([v.tobytes() for v in x], object)
                    yield pd.DataFrame({"list": lists.astype(np.int32), "id": frame["vec_id"].to_numpy()[row], "vector": packed[row]})

        return apply

    kind = "list int, id long, vector binary"
    same = Window.partitionBy("embedding").orderBy("vec_id")
    usable = lambda rows: rows.where(F.size("embedding") == width)
    candidates = (usable(known).dropDuplicates().withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1)
                  .drop("_copy").mapInPandas(dealt(lambda x: (np.arange(len(x)), index.nearest_lists(x, 1).ravel())), kind))
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in candidates.groupBy("list").count().collect():  # at most one row for each centroid of the index
        sizes[r["list"]] = r["count"]
    blocks = F.broadcast(vectors.sparkSession.createDataFrame(
        [(i, -(-n // BLOCK_ROWS)) for i, n in enumerate(sizes.tolist()) if n], "list int, blocks int"))
    placed = candidates.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    asked = (usable(valid(queries)).dropDuplicates().mapInPandas(dealt(lambda x: index.probed(x, sizes, k + 1)), kind).join(blocks, "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = (np.frombuffer(b"".join(x["vector"]), np.float32).reshape(len(x), -1).astype(np.float64) for x in (left, right))
        ids, own = right["id"].to_numpy(), left["id"].to_numpy()
        found = []
        for start in range(0, len(q), 256):
            a, b = scan(q[start:start + 256], v, index.rotation, k)
            a = a + start
            a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
            few = np.flatnonzero(np.bincount(a - start, minlength=len(q[start:start + 256])) < k) + start
            if len(few):  # too many were abandoned, or there are no more
                kept = ~np.isin(a, few)
                a, b = np.concatenate([a[kept], np.repeat(few, len(v))]), np.concatenate([b[kept], np.tile(np.arange(len(v)), len(few))])
                a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
            score = (q[a] * v[b]).sum(axis=1) / (np.linalg.norm(q[a], axis=1) * np.linalg.norm(v[b], axis=1))
            part = pd.DataFrame({"row": a, "query_id": own[a], "vec_id": ids[b], "score": score})
            found.append(part.sort_values(["row", "score", "vec_id"], ascending=[True, False, True]).groupby("row").head(k).drop(columns="row"))
        return pd.concat(found)

    found = asked.groupBy("list", "block").cogroup(placed.groupBy("list", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
