"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Rows get global numbers 0 … n-1 that depend on the data alone, not on how it is
partitioned. A Feistel network permutes the numbers; a result beyond n-1 is fed
back in until it falls inside (cycle walking), so the permutation covers exactly
the rows there are. Shard and slot are then the remainder and the quotient of
the permuted number: they can be computed for any row, and the other way round,
without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered within buckets of a hash; only this many bucket sizes are summed in one task.
BUCKETS = 1 << 14
ROUNDS = 6


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def permuted(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The place of each of ``numbers`` in a keyed permutation of 0 … n-1."""
    half = np.uint64(max(1, ((max(2, n) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    open_rows = np.arange(len(out))
    while len(open_rows):
        left, right = out[open_rows] >> half, out[open_rows] & mask
        for k in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (_mixed(right + key) & mask)
        out[open_rows] = left << half | right
        open_rows = open_rows[out[open_rows] >= n]
    return out.astype(np.int64)


def _permuted(number: Column, n: Column, seed: int) -> Column:
    def apply(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), int(totals.iloc[0]), seed) if len(numbers) else [], dtype="int64")

    return F.pandas_udf(apply, "long")(number, n)


def numbered(rows: DataFrame, number: str = "row_number", total: str = "row_total") -> DataFrame:
    """``rows`` with a global number from 0 and the number of rows.

    Equal rows are counted before they are moved and spread out again afterwards, so
    a row that repeats without end does not gather in one task. Map columns can't be numbered.
    """
    names = rows.columns
    plain = rows.toDF(*(f"c{i}" for i in range(len(names))))
    distinct = (plain.groupBy(*plain.columns).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("bucket", F.pmod(F.xxhash64(*plain.columns), F.lit(BUCKETS)).cast("int")))
    sizes = distinct.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
                           F.sum("rows").over(Window.partitionBy(F.lit(0))).alias("total"))
    inside = Window.partitionBy("bucket").orderBy(*plain.columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = (distinct.withColumn("skip", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
              .join(F.broadcast(offsets), "bucket")
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))))
    return placed.select(*(F.col(f"c{i}").alias(n) for i, n in enumerate(names)),
                         (F.col("first") + F.col("skip") + F.col("copy")).alias(number), F.col("total").alias(total))


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (from 0, without gaps).

    Row counts of shards differ by one at most. Nulls, repeated rows and empty tables need no
    care. Pass only the columns that identify a row, and join wide ones back, if texts are long.
    """
    names = rows.columns
    found = numbered(rows.toDF(*(f"c{i}" for i in range(len(names)))))
    found = found.withColumn("place", _permuted(F.col("row_number"), F.col("row_total"), seed))
    return found.select(*(F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n not in ("shard", "slot")),
                        (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("long").alias("slot"))


def write_shards(rows: DataFrame, shards: int, path: str, seed: int = 0) -> None:
    """Write whole rows as Parquet, a folder ``shard=<n>`` for each shard, its rows in the order of their slots."""
    placed = shuffled_shards(rows, shards, seed)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
