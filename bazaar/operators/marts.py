"""Business marts: stored aggregates at a declared grain over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import (
    MONEY, exact_mean, is_completed, is_delivered, is_live, mean, money_sum, month_start, share_true,
)
from bazaar.functions.ids import on_packed_ids, packed, restored
from bazaar.operators.ordering import ntile_from_position, with_global_position
from bazaar.session import cut_lineage

TOP_PRODUCTS_N = 50
TILES = 4


@on_packed_ids
def monthly_sales(fact_orders: DataFrame) -> DataFrame:
    """Live orders per purchase month: volume, people, money, mean order value, review and late rate.

    The late rate divides by every live order, so undelivered orders count as on time.
    """
    live = fact_orders.where(is_live()).select(
        month_start("purchase_date").alias("month_start"), F.col("order_id").isNotNull().alias("_order"), "customer_unique_id", "item_count",
        "gross_merchandise_value", "freight_value", "order_total_value", "review_score", "is_late")
    # Each person's orders of a month come together as they are, as they are smaller than running sums per person.
    return (live.repartition("month_start", "customer_unique_id").groupBy("month_start")
            .agg(F.count_if("_order").alias("orders"),  # an order is one row of the fact
                 F.countDistinct("customer_unique_id").alias("customers"),
                 F.sum("item_count").cast("bigint").alias("items_sold"),
                 money_sum("gross_merchandise_value").alias("gross_merchandise_value"),
                 money_sum("freight_value").alias("freight_value"),
                 money_sum("order_total_value").alias("total_revenue"),
                 exact_mean("order_total_value").alias("avg_order_value"),
                 mean("review_score").alias("avg_review_score"),
                 share_true("is_late").alias("late_delivery_rate")))


def live_lines(fact_items: DataFrame) -> DataFrame:
    return fact_items.where(is_live()).withColumn("month_start", month_start("purchase_date"))


def top_products_monthly(fact_items: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS_N) -> DataFrame:
    """Per month, the ``n`` products with most live-line revenue (then units, then id).

    Ranking happens before the category lookup, so the join sees only ``n`` rows per
    month; the ``row_number() <= n`` filter is planned as a window group limit that
    trims each map partition to its own top ``n`` before the shuffle on month.
    """
    # All lines of a product's month come together at once, so that its orders are counted without a second shuffle.
    per_product = (packed(live_lines(fact_items))
                   .repartition("month_start", "product_id")
                   .groupBy("month_start", "product_id")
                   .agg(F.count(F.lit(1)).alias("units_sold"),
                        F.countDistinct("order_id").alias("orders"),
                        money_sum("price").alias("revenue"),
                        money_sum("freight_value").alias("freight")))
    w = Window.partitionBy("month_start").orderBy(
        F.col("revenue").desc(), F.col("units_sold").desc(), F.col("product_id").asc_nulls_last())
    ranked = (restored(per_product).withColumn("revenue_rank", F.row_number().over(w))
              .where(F.col("revenue_rank") <= n))
    return (ranked.join(products.select("product_id", "category"), "product_id", "left")
            .select("month_start", "product_id", "category", "units_sold", "orders",
                    "revenue", "freight", "revenue_rank"))


@on_packed_ids
def category_region_sales(fact_items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Live-line units, orders and revenue per month, product category and buyer state.

    Lines are first added up per order, where the join with its buyer has brought them together.
    """
    enriched = (live_lines(fact_items)
                .join(products.select("product_id", "category"), "product_id", "left")
                .join(customers.select("customer_id", F.col("state").alias("customer_state")),
                      "customer_id", "left"))
    groups = ("month_start", "category", "customer_state")
    per_order = (enriched.groupBy("customer_id", "order_id", *groups)
                 .agg(F.count(F.lit(1)).alias("units_sold"), money_sum("price").alias("revenue")))
    return (per_order.groupBy(*groups)
            .agg(F.sum("units_sold").alias("units_sold"),
                 F.count("order_id").alias("orders"),
                 money_sum("revenue").alias("revenue")))


@on_packed_ids
def customer_lifetime(fact_orders: DataFrame) -> DataFrame:
    """Per person over live orders: state, orders, lifetime money, dates, review and recency."""
    live = fact_orders.where(is_live())
    latest = live.agg(F.max("purchase_date")).scalar()
    return (live.groupBy("customer_unique_id")
            .agg(F.min("customer_state").alias("state"),
                 F.count("order_id").alias("order_count"),  # an order is one row of the fact
                 money_sum("order_total_value").alias("lifetime_value"),
                 money_sum("gross_merchandise_value").alias("lifetime_merchandise_value"),
                 exact_mean("order_total_value").alias("avg_order_value"),
                 F.min("purchase_date").alias("first_purchase_date"),
                 F.max("purchase_date").alias("last_purchase_date"),
                 mean("review_score").alias("avg_review_score"))
            .withColumn("recency_days", F.datediff(latest, F.col("last_purchase_date"))))


def segment(r: str = "r_score", m: str = "m_score", orders: str = "order_count"):
    """First match wins: gold, silver, repeat, lapsed, else standard."""
    r, m, orders = F.col(r), F.col(m), F.col(orders)
    return (F.when((m == 4) & (r >= 3), "gold")
            .when((m >= 3) & (r >= 2), "silver")
            .when(orders > 1, "repeat")
            .when(r == 1, "lapsed")
            .otherwise("standard"))


def _order_key(value, person) -> F.Column:
    """Ascending order by value and then person; nulls of either come last."""
    return F.struct(value.isNull(), value, person.isNull(), person)


def with_quartiles(people: DataFrame, scores: dict[str, F.Column], tiles: int, n_ranges: int | None = None) -> DataFrame:
    """Add, for each score, the exact ``ntile(tiles)`` in ascending order, ties by person.

    Only (score, value, person) is sorted, all scores in one pass, to find the person that ends
    each tile; everybody else is compared with those few.
    """
    person = F.col("customer_unique_id")
    named = [F.struct(F.lit(n).alias("score"), v.cast(MONEY).alias("value"), person.alias("person")) for n, v in scores.items()]
    keys = people.select(F.inline(F.array(*named)))
    order = [F.col("score"), F.col("value").asc_nulls_last(), F.col("person").asc_nulls_last()]
    placed = with_global_position(keys, order, total="_rows", n_ranges=n_ranges)
    size = (F.col("_rows") / len(scores)).cast("long")
    inside = (F.col("position") - 1) % size + 1
    ends = placed.withColumn("tile", ntile_from_position(inside, size, tiles)).where(
        (inside == size) | (ntile_from_position(inside + 1, size, tiles) != F.col("tile")))
    last = ends.where(F.col("tile") < tiles).select("score", "tile", "value", "person").collect()
    for name, value in scores.items():
        tile = F.lit(1)
        for end in last:
            if end["score"] == name:
                edge = _order_key(F.lit(end["value"]).cast(MONEY), F.lit(end["person"]).cast("string"))
                beyond = _order_key(value.cast(MONEY), person) > edge
                tile = F.greatest(tile, F.when(beyond, F.lit(end["tile"] + 1)).otherwise(F.lit(1)))
        people = people.withColumn(name, tile.cast("int"))
    return people


def customer_metrics(fact_orders: DataFrame, tiles: int = TILES, n_ranges: int | None = None) -> DataFrame:
    """Lifetime metrics, recency / frequency / monetary quartiles and a segment per person.

    Each quartile is an exact ``ntile`` over all people with ties broken by the person id.
    """
    scored = with_quartiles(cut_lineage(customer_lifetime(fact_orders)), {
        "r_score": -F.col("recency_days"), "f_score": F.col("order_count"), "m_score": F.col("lifetime_value")}, tiles, n_ranges)
    return scored.select(
        "customer_unique_id", "state", "order_count", "lifetime_value", "lifetime_merchandise_value",
        "avg_order_value", "first_purchase_date", "last_purchase_date", "avg_review_score",
        F.col("recency_days").cast("int").alias("recency_days"), "r_score", "f_score", "m_score",
        segment().alias("customer_segment"))


@on_packed_ids
def seller_performance(fact_items: DataFrame, fact_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every seller with live-line volume and delivered-line handling time, late rate and review.

    The late rate is over delivered *lines*, so an order weighs by its line count.
    A seller holding a large share of lines is spread by the partial aggregation.
    """
    sales = (fact_items.where(is_live()).groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("units_sold"),
                  F.countDistinct("order_id").alias("orders"),
                  money_sum("price").alias("revenue"),
                  F.countDistinct("product_id").alias("distinct_products")))
    order_facts = fact_orders.select("order_id", "seller_handling_days", "is_late",
                                     F.col("review_score").alias("_review"))
    delivered = (fact_items.where(is_delivered()).select("order_id", "seller_id")
                 .join(order_facts, "order_id", "inner")
                 .groupBy("seller_id")
                 .agg(mean("seller_handling_days").alias("avg_seller_handling_days"),
                      share_true("is_late").alias("late_rate"),
                      mean("_review").alias("avg_review_score")))
    return (sellers.select("seller_id", F.col("state").alias("seller_state"), F.col("city").alias("seller_city"))
            .join(sales, "seller_id", "left")
            .join(delivered, "seller_id", "left")
            .select("seller_id", "seller_state", "seller_city", "units_sold", "orders", "revenue",
                    "distinct_products", "avg_seller_handling_days", "late_rate", "avg_review_score"))


def delivery_performance_by_state(fact_orders: DataFrame) -> DataFrame:
    """Completed orders per buyer state: volume, mean days, late rate and lateness, legs, freight, review."""
    done = fact_orders.where(is_completed())
    late_delay = F.when(F.col("is_late"), F.col("delivery_delay_days"))
    return (done.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 mean("actual_delivery_days").alias("avg_delivery_days"),
                 mean("estimated_delivery_days").alias("avg_estimated_days"),
                 share_true("is_late").alias("late_rate"),
                 mean(late_delay).alias("avg_days_late_when_late"),
                 mean("seller_handling_days").alias("avg_seller_handling_days"),
                 mean("carrier_transit_days").alias("avg_carrier_transit_days"),
                 exact_mean("freight_value").alias("avg_freight_value"),
                 mean("review_score").alias("avg_review_score")))
