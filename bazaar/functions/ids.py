"""Ids as bytes, for joins and groups that would otherwise shuffle them as text.

The marketplace's ids are 32 random hex digits, which no codec for shuffled rows makes smaller. As
bytes they take half the space. Ids of any other form are taken as well, and come back as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")


def packed_id(name: str) -> Column:
    """32 lower-case hex digits as 16 bytes; all other texts as bytes of any other number, so that no two ids become equal."""
    text = F.col(name)
    digits, other = F.unhex(text), text.cast("binary")
    return (F.when((F.length(text) == 32) & (F.lower(F.hex(digits)) == text), digits)
            .when(F.length(other) < 16, other).otherwise(F.concat(other, F.lit(bytearray(1)))))


def restored_id(name: str) -> Column:
    packed, size = F.col(name), F.length(name)
    return (F.when(size == 16, F.lower(F.hex(packed))).when(size < 16, packed.cast("string"))
            .otherwise(F.substr(packed, F.lit(1), size - 1).cast("string")))


def packed(df: DataFrame) -> DataFrame:
    """``df`` with its ids as bytes. They are equal where the texts are, but sort in another order."""
    return df.withColumns({c: packed_id(c) for c, kind in df.dtypes if c in IDS and kind == "string"})


def restored(df: DataFrame) -> DataFrame:
    return df.withColumns({c: restored_id(c) for c, kind in df.dtypes if c in IDS and kind == "binary"})


def on_packed_ids(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``compute`` join and group its tables by packed ids; its result has the ids as texts again."""
    @wraps(compute)
    def computed(*given, **named) -> DataFrame:
        pack = lambda value: packed(value) if isinstance(value, DataFrame) else value
        return restored(compute(*map(pack, given), **{name: pack(value) for name, value in named.items()}))
    return computed
