"""Exact global orderings without a single-partition window.

``Window.orderBy`` with no partition sends every row to one task. Here the rows
are range-partitioned on a *total* order (the sort columns must end with a key
that is unique), numbered within each range, and the small table of range sizes
is prefix-summed to give every range its offset. The range assignment is
checkpointed because range bounds are sampled afresh by every exchange that
recomputes it: the branch that counts rows per range and the branch that
numbers them are pruned to different columns, so they are different exchanges,
and only a materialised assignment guarantees both see the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import cut_lineage

_RANGE = "_range"
_RN = "_range_row"
_ROW_ID_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33


def _range_count(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return n_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: list[Column], n_ranges: int | None) -> DataFrame:
    """Range-partition on ``order``, sort each range, number rows 1.. within it, and checkpoint."""
    ranged = (df.repartitionByRange(_range_count(df, n_ranges), *order)
              .sortWithinPartitions(*order)
              .withColumn(_RANGE, F.spark_partition_id())
              .withColumn(_RN, F.monotonically_increasing_id()
                          - F.col(_RANGE).cast("long") * F.lit(_ROW_ID_SHIFT) + F.lit(1)))
    return cut_lineage(ranged)


def _offsets(ranged: DataFrame, value: Column | None = None) -> DataFrame:
    """Per range: rows (and value sums) before it and in total. One row per range, so it is broadcast."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_s"))
    sizes = ranged.groupBy(_RANGE).agg(*aggs)
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    cols = [F.col(_RANGE),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
            F.sum("_n").over(everything).alias("_n_total")]
    if value is not None:
        cols += [F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
                 F.sum("_s").over(everything).alias("_s_total")]
    return F.broadcast(sizes.select(*cols))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         total: str | None = None, n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    With ``total`` set, also adds the row count under that name.
    """
    ranged = _ranged(df, order, n_ranges)
    out = (ranged.join(_offsets(ranged), _RANGE)
           .withColumn(name, F.col("_n_before") + F.col(_RN)))
    if total:
        out = out.withColumn(total, F.col("_n_total"))
    return out.drop(_RANGE, _RN, "_n_before", "_n_total")


def ntile_from_position(position: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based position among ``n`` rows; earlier tiles take the extra rows."""
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = (n - q * F.lit(tiles)).cast("long")
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def with_ntile(df: DataFrame, order: list[Column], tiles: int, name: str,
               n_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``ntile(tiles)`` over the total order ``order``, computed in parallel."""
    pos = with_global_position(df, order, name="_pos", total="_cnt", n_ranges=n_ranges)
    return (pos.withColumn(name, ntile_from_position(F.col("_pos"), F.col("_cnt"), tiles))
            .drop("_pos", "_cnt"))


def with_running_sum(df: DataFrame, order: list[Column], value: str, name: str,
                     position: str | None = None, total: str | None = None,
                     n_ranges: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` along ``order`` (current row included).

    Optionally adds the 1-based position and the grand total of ``value``.
    """
    ranged = _ranged(df, order, n_ranges)
    within = Window.partitionBy(_RANGE).orderBy(_RN).rowsBetween(Window.unboundedPreceding, 0)
    out = (ranged.join(_offsets(ranged, F.col(value)), _RANGE)
           .withColumn(name, F.col("_s_before") + F.sum(value).over(within)))
    if position:
        out = out.withColumn(position, F.col("_n_before") + F.col(_RN))
    if total:
        out = out.withColumn(total, F.col("_s_total"))
    return out.drop(_RANGE, _RN, "_n_before", "_n_total", "_s_before", "_s_total")
