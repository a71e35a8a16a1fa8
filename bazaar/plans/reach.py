"""How many different people, sellers and products were active in any span of months, exactly.

Distinct counts of months don't add up, as many people buy in more than one. So each month keeps, beside its
number of orders, one bit for everybody active in it. Bits of several months are joined by a logical or, and
counting them needs neither orders nor lines. Everybody gets a number when first seen, which stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import is_live, month_start
from bazaar.operators.ordering import with_global_position
from bazaar.plans.versions import Store, Tables, with_months

KINDS = ("people", "sellers", "products")


def _active(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """(month_start, kind, id) of everybody active in live orders, once per month."""
    month = month_start("purchase_date").alias("month_start")
    who = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"))
    people = fact_orders.where(is_live()).select(month, who("people", "customer_unique_id").alias("who"))
    sold = fact_items.where(is_live()).select(month, F.explode(F.array(who("sellers", "seller_id"), who("products", "product_id"))).alias("who"))
    return people.unionByName(sold).select("month_start", "who.*").where("id is not null").distinct()


class Reach:
    """Monthly summaries in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._store = Store(spark, folder, ("numbers", "months"), {"months": "month_start"})

    def add(self, fact_orders: DataFrame, fact_items: DataFrame) -> None:
        """Summarise the months that these facts hold, whole; other months' summaries are not touched."""
        before, active = self._store.tables(), _active(fact_orders, fact_items)
        ids = active.select("kind", "id").distinct()
        first, numbers = 0, {}
        if before:
            known = before.read(self.spark, "numbers")
            first, numbers = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0], before["numbers"]["parts"]
            ids = ids.join(known, ["kind", "id"], "left_anti")
        new = with_global_position(ids, [F.col("kind"), F.col("id")], "number").select("kind", "id", (F.col("number") - 1 + first).alias("number"))
        after = Tables(numbers=self._store.write("numbers", new))
        after["numbers"]["parts"] = {**numbers, str(len(numbers)): after["numbers"]["parts"]["all"]}

        numbered = active.join(after.read(self.spark, "numbers"), ["kind", "id"])
        bits = (numbered.groupBy("month_start", "kind", F.bitmap_bucket_number("number").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).withColumn("orders", F.lit(0).cast("long")))
        orders = (fact_orders.where(is_live()).groupBy(month_start("purchase_date").alias("month_start")).agg(F.count(F.lit(1)).alias("orders"))
                  .select("month_start", F.lit("orders").alias("kind"), F.lit(0).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bits"), "orders"))
        written = self._store.write("months", bits.unionByName(orders))
        after["months"] = with_months(before["months"], written, set(written["parts"])) if before else written
        self._store.publish((self._store.version() or 0) + 1, after)

    def _counted(self, summaries: DataFrame, *by: str) -> DataFrame:
        """Orders and different people, sellers and products of all ``summaries`` of a group."""
        joined = summaries.groupBy(*by, "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("active"), F.sum("orders").alias("orders"))
        return joined.groupBy(*by).agg(F.sum("orders").alias("orders"), *[
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("active"))), F.lit(0)).alias(kind) for kind in KINDS])

    def span(self, first: str, last: str) -> DataFrame:
        """One row for the months from ``first`` to ``last`` (``yyyy-mm-01``, both included)."""
        found = self._counted(self._store.tables().read(self.spark, "months").where(F.col("month_start").between(first, last)))
        return found.na.fill(0)

    def trailing(self, months: int = 12) -> DataFrame:
        """For each month from the first to the last with orders: the span of ``months`` that ends with it."""
        kept = self._store.tables().read(self.spark, "months").where("month_start is not null")
        ends = kept.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
        calendar = ends.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start"))
        reaches = F.expr(f"sequence(month_start, add_months(month_start, {months - 1}), interval 1 month)")
        found = self._counted(kept.withColumn("until", F.explode(reaches)), "until").withColumnRenamed("until", "month_start")
        return calendar.join(found, "month_start", "left").na.fill(0)
