"""Star schema: four dimensions and two facts built from the cleaned tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import MONEY, days_between
from bazaar.functions.ids import on_packed_ids

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2019-01-01"


def _with_centroid(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Zips have five digits, so there are at most 100,000 centroids, and they go to the rows instead of the rows to them."""
    geo = centroids.select("zip_code_prefix", "lat", "lng")
    return df.join(F.broadcast(geo), "zip_code_prefix", "left")


def dim_customers(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Buyers with the centroid of their zip; unmatched (or null) zips keep null coordinates."""
    return _with_centroid(customers, centroids).select(
        "customer_id", "customer_unique_id", "zip_code_prefix", "city", "state", "lat", "lng")


def dim_sellers(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Sellers with their zip centroid; no seller is dropped."""
    return _with_centroid(sellers, centroids).select(
        "seller_id", "zip_code_prefix", "city", "state", "lat", "lng")


def dim_products(products: DataFrame) -> DataFrame:
    """Typed product attributes without the three raw size columns."""
    return products.select(
        "product_id", "category", "category_pt", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g",
        "product_volume_cm3")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``; weeks start on Monday."""
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (spark.range(max(n_days, 0))
            .select(day.alias("date_day"))
            .select(
                "date_day",
                F.year("date_day").alias("year"),
                F.quarter("date_day").alias("quarter"),
                F.month("date_day").alias("month"),
                F.trunc("date_day", "month").alias("month_start"),
                F.dayofmonth("date_day").alias("day_of_month"),
                F.trunc("date_day", "week").alias("week_start")))


@on_packed_ids
def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's buyer, purchase date and status; lines of unknown orders drop."""
    o = orders.select("order_id", "customer_id",
                      F.col("purchased_at").cast("date").alias("purchase_date"), "order_status")
    return items.join(o, "order_id", "inner").select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
        "purchase_date", "order_status", "shipping_limit_at", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("total_item_value"))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: line count and money totals (repeated lines count)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(MONEY).alias("gross_merchandise_value"),
        F.sum("freight_value").cast(MONEY).alias("freight_value"),
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("order_total_value"))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, most instalments, and the alphabetically first payment type."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.min("payment_type").alias("primary_payment_type"))


def is_late(delivered: str = "delivered_to_customer_at", estimate: str = "estimated_delivery_at"):
    """Null if undelivered; true if delivered after the estimate; false otherwise (also with no estimate)."""
    d, e = F.col(delivered), F.col(estimate)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).when(d > e, F.lit(True)).otherwise(F.lit(False))


def order_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its buyer's state, promise and lateness, for analyses that need no lines or payments."""
    buyers = customers.select("customer_id", F.col("state").alias("customer_state"))
    return orders.join(buyers, "customer_id", "left").select(
        "order_id", "customer_state", "order_status", "purchased_at", "delivered_to_customer_at", "estimated_delivery_at",
        F.col("purchased_at").cast("date").alias("purchase_date"),
        days_between("purchased_at", "estimated_delivery_at").alias("estimated_delivery_days"),
        is_late().alias("is_late"))


FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
    "purchased_at", "purchase_date", "approved_at", "delivered_to_carrier_at",
    "delivered_to_customer_at", "estimated_delivery_at", "item_count",
    "gross_merchandise_value", "freight_value", "order_total_value", "payment_value",
    "max_installments", "primary_payment_type", "review_score", "actual_delivery_days",
    "estimated_delivery_days", "delivery_delay_days", "is_late", "approval_days",
    "seller_handling_days", "carrier_transit_days",
)


@on_packed_ids
def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with buyer, item and payment totals, review score, durations and lateness.

    Lines and payments are aggregated per order *before* joining, so the two
    one-to-many sides cannot multiply each other. The three per-order inputs are
    all hash-partitioned on ``order_id`` by their own aggregation, so the chain of
    joins on ``order_id`` reuses that partitioning.
    """
    return assemble_fact_orders(orders, customers, order_item_totals(items),
                                order_payment_totals(payments), reviews.select("order_id", "review_score"))


def assemble_fact_orders(orders: DataFrame, customers: DataFrame, item_totals: DataFrame,
                         payment_totals: DataFrame, review_scores: DataFrame) -> DataFrame:
    """The order fact from typed orders, cleaned buyers and per-order totals and review scores.

    Shared by the batch build and the streaming upsert, which keeps the per-order
    totals in streaming state instead of recomputing them.
    """
    buyers = customers.select("customer_id", "customer_unique_id",
                              F.col("state").alias("customer_state"))
    zero = F.lit(0).cast(MONEY)
    base = (orders.join(buyers, "customer_id", "left")
            .join(item_totals, "order_id", "left")
            .join(payment_totals, "order_id", "left")
            .join(review_scores, "order_id", "left"))
    return base.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
        "purchased_at",
        F.col("purchased_at").cast("date").alias("purchase_date"),
        "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at", "estimated_delivery_at",
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        F.coalesce("gross_merchandise_value", zero).alias("gross_merchandise_value"),
        F.coalesce("freight_value", zero).alias("freight_value"),
        F.coalesce("order_total_value", zero).alias("order_total_value"),
        "payment_value", "max_installments", "primary_payment_type", "review_score",
        days_between("purchased_at", "delivered_to_customer_at").alias("actual_delivery_days"),
        days_between("purchased_at", "estimated_delivery_at").alias("estimated_delivery_days"),
        days_between("estimated_delivery_at", "delivered_to_customer_at").alias("delivery_delay_days"),
        is_late().alias("is_late"),
        days_between("purchased_at", "approved_at").alias("approval_days"),
        days_between("approved_at", "delivered_to_carrier_at").alias("seller_handling_days"),
        days_between("delivered_to_carrier_at", "delivered_to_customer_at").alias("carrier_transit_days"),
    )
