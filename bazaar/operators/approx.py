"""Approximate aggregates for quick dashboards over very large histories.

All of them are mergeable sketches Spark computes as partial aggregates
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for quantiles),
so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import MONEY, is_completed, is_live, month_start

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_buyers(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct people buying live orders per purchase month."""
    people = customers.select("customer_id", "customer_unique_id")
    return (orders.where(is_live()).select("customer_id", month_start("purchased_at").alias("month_start"))
            .join(people, "customer_id", "inner")
            .where(F.col("customer_unique_id").isNotNull())
            .groupBy("month_start")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("approx_people")))


def approx_delivery_quantiles(fact_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state over completed orders."""
    done = fact_orders.where(is_completed() & F.col("actual_delivery_days").isNotNull())
    q = F.percentile_approx("actual_delivery_days", [0.5, 0.9], accuracy)
    return (done.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders",
                    F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def approx_top_products(items: DataFrame, orders: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Products whose share of live order lines is at least ``threshold``, with their line counts.

    Lines are counted per product with map-side partial aggregation, so a very
    popular product costs one counter per partition; the cut-off compares with the
    total line count taken from the same aggregate.
    """
    live_orders = orders.where(is_live()).select("order_id")
    per_product = (items.select("order_id", "product_id")
                   .join(live_orders, "order_id", "left_semi")
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_units")))
    total = per_product.agg(F.sum("approx_units")).scalar()
    return per_product.where(F.col("approx_units") >= F.lit(threshold) * total)


def approx_value_quartiles(lifetime: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                           quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quartile cut points of people's lifetime value (values that occur in the data)."""
    cuts = lifetime.agg(F.percentile_approx("lifetime_value", list(quantiles), accuracy).alias("_cuts"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (cuts.select(F.arrays_zip(qs.alias("q"), F.col("_cuts").alias("cut_value")).alias("_z"))
            .select(F.inline("_z"))
            .select(F.col("q").cast("double").alias("q"), F.col("cut_value").cast(MONEY).alias("cut_value")))
