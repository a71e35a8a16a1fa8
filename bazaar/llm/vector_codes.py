"""Compression of vectors into short codes, one byte for each part of a vector.

Every part position has a codebook, fitted by Lloyd's rounds in whole numbers, so that results do not
depend on how rows are spread. Each part remembers its nearest entry and the exact distance to it. Where
that entry stayed fixed since the last round, no other fixed entry can have come closer, so only moved
entries are compared with the stored distance. Parts whose own entry moved look through the whole codebook.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import Scratch

#: Components this large have distances beyond 64 bits.
TOO_LARGE = float(1 << 17)


class Codes(NamedTuple):
    """``rows``: each kept row whole in ``row``, with ``nearest`` (an entry for each part) and ``error``.

    ``codebooks``: for each part position, its entries by index.
    """

    rows: DataFrame
    codebooks: list[np.ndarray]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number ``points`` to ``entries``, both with one row each."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # then floating point is exact, and much faster
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p ** 2).sum(axis=1)[:, None] + (e ** 2).sum(axis=1) - 2 * p @ e.T).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, nearest: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest of ``entries`` and its squared distance; ties go to the lower index.

    ``nearest`` and ``distance`` are those before the entries in ``moved`` changed; -1 where there are none yet.
    """
    nearest, distance = nearest.copy(), distance.copy()
    changed = np.flatnonzero(moved)
    fixed = (nearest >= 0) & ~moved[nearest]
    rescanned = np.flatnonzero(~fixed)
    if len(rescanned):
        found = squared_distances(points[rescanned], entries)
        nearest[rescanned] = found.argmin(axis=1)
        distance[rescanned] = found.min(axis=1)
    compared = np.flatnonzero(fixed)
    if len(compared) and len(changed):
        found = squared_distances(points[compared], entries[changed])
        rival, closest = changed[found.argmin(axis=1)], found.min(axis=1)
        better = (closest < distance[compared]) | ((closest == distance[compared]) & (rival < nearest[compared]))
        nearest[compared[better]], distance[compared[better]] = rival[better], closest[better]
    return nearest, distance


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _assigned(codebooks: list[np.ndarray], moved: list[np.ndarray]) -> Callable:
    """Assign all parts of all vectors anew."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {name: _matrix(batch.column(name), batch.num_rows) for name in ("points", "nearest", "distance")}
            parts = np.array_split(columns["points"], len(codebooks), axis=1)
            found = [assign(part, *book, columns["nearest"][:, i], columns["distance"][:, i])
                     for i, (part, book) in enumerate(zip(parts, zip(codebooks, moved)))]
            nearest, distance = (np.stack(x, axis=1) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("points"), _lists(nearest, pa.int32()), _lists(distance, pa.int64())],
                ["row", "points", "nearest", "distance"])

    return apply


def _sums(codebooks: list[np.ndarray]) -> Callable:
    """For each part and entry, the number and the sum of the parts assigned to it, added up within a task."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                parts = np.array_split(_matrix(batch.column("points"), batch.num_rows), len(codebooks), axis=1)
                nearest = _matrix(batch.column("nearest"), batch.num_rows)
                for i, (total, part) in enumerate(zip(totals, parts)):
                    np.add.at(total, nearest[:, i], np.column_stack([np.ones(len(part), np.int64), part]))
        for i, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            if len(used):
                place = np.tile(np.arange(total.shape[1]), len(used))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(place), i), pa.int32()), pa.array(np.repeat(used, total.shape[1]), pa.int32()),
                    pa.array(place, pa.int32()), pa.array(total[used].ravel())], ["part", "entry", "place", "total"])

    return apply


def _refitted(codebooks: list[np.ndarray], state: DataFrame) -> list[np.ndarray]:
    """Move each entry to the mean of its parts, rounded down; entries without parts stay."""
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    sums = state.select("points", "nearest").mapInArrow(_sums(codebooks), "part int, entry int, place int, total long")
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():  # at most one number for each of the codebooks'
        totals[r["part"]][r["entry"], r["place"]] = r["total"]
    return [np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), book) for total, book in zip(totals, codebooks)]


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codes:
    """Fit codebooks on all ``vectors`` (vec_id, embedding, and any other columns) and encode them.

    Components are multiplied by ``scale`` and rounded down. Each codebook starts with the parts of the
    ``entries`` smallest vec_ids; with fewer vectors it has fewer entries. Rows take no part if their vector is
    null, empty, of another length than most, or holds components that are null, not finite or 131072 and more.
    If lengths do not divide by ``parts``, the first parts are longer by one. Equal rows are encoded alike.
    """
    scratch = Scratch(vectors.sparkSession, "codes")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE)) & (F.size("embedding") > 0)
    points = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    unknown = lambda kind: F.array_repeat(F.lit(-1).cast(kind), parts)
    state = vectors.where(usable).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]).alias("row"), points.alias("points"),
        unknown("int").alias("nearest"), unknown("long").alias("distance"))
    usual = state.groupBy(F.size("points").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual:
        state = state.where(F.size("points") == usual["width"])
    first = state.orderBy(F.col("row.vec_id").asc_nulls_last(), "points").limit(entries).select("points").collect()
    codebooks = np.array_split(np.array([r["points"] for r in first], np.int64).reshape(len(first), usual["width"] if usual else parts), parts, axis=1)
    moved = [np.ones(len(book), bool) for book in codebooks]
    for done in range(rounds + 1):
        state = scratch.replace(state.mapInArrow(_assigned(codebooks, moved), state.schema))
        if done < rounds:
            before, codebooks = codebooks, _refitted(codebooks, state)
            moved = [(old != new).any(axis=1) for old, new in zip(before, codebooks)]
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, x: total + x)
    return Codes(state.select("row", "nearest", error.alias("error")), codebooks)
