"""Top-k helpers that never sort a whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``order`` (a total order), optionally numbered 1..k in ``rank``.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the numbering then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    if rank:
        head = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return head


def arg_max(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row of ``order``; no row if ``df`` is empty."""
    return df.orderBy(*order).limit(1)
