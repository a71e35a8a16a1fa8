"""Which product categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import is_live


def category_pairs(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories that share live orders: orders, share of either category's baskets, and lift.

    A basket is an order with at least two different categories. Baskets with the same categories
    are counted first, so pairs are formed once for each combination and not for each order.
    """
    lines = (fact_items.where(is_live()).select("order_id", "product_id")
             .join(products.select("product_id", "category"), "product_id"))
    combinations = (lines.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
                    .where(F.size("categories") > 1)
                    .groupBy("categories").agg(F.count(F.lit(1)).alias("orders")))
    first = combinations.select("orders", "categories", F.explode("categories").alias("category_a"))
    pairs = (first.select("orders", "category_a", F.explode(F.filter("categories", lambda c: c > F.col("category_a"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders")))
    baskets = first.groupBy("category_a").agg(F.sum("orders").cast("double").alias("_baskets"))
    everything = combinations.agg(F.sum("orders").cast("double")).scalar()
    return (pairs.join(baskets.withColumnRenamed("_baskets", "_a"), "category_a")
            .join(baskets.select(F.col("category_a").alias("category_b"), F.col("_baskets").alias("_b")), "category_b")
            .select("category_a", "category_b", "orders",
                    (F.col("orders") / F.col("_a")).alias("share_of_a"),
                    (F.col("orders") / F.col("_b")).alias("share_of_b"),
                    (F.col("orders") * everything / (F.col("_a") * F.col("_b"))).alias("lift")))
