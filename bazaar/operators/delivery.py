"""Delivery readiness analyses over the order fact and the state mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import elapsed_days, exact_mean, is_completed, is_delivered, is_live, mean, share_true
from bazaar.operators.ranking import arg_max, top_k
from bazaar.operators.sales import REPORT_WINDOW, in_window


def slow_order() -> list:
    """Slowest mean delivery first (unknown last), ties by state."""
    return [F.col("avg_delivery_days").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]


def delivery_state_ranking(dp: DataFrame) -> DataFrame:
    """The state mart, slowest first, numbered by ``slow_rank``.

    The mart has one row per buyer state, a small fixed domain, so one ordered window suffices.
    """
    return dp.select(F.row_number().over(Window.orderBy(*slow_order())).cast("int").alias("slow_rank"),
                     *dp.columns).orderBy("slow_rank")


def delivery_state_extremes(ranking: DataFrame, slow: int = 5, late: int = 5, fast: int = 3) -> DataFrame:
    """Slowest, most often late and fastest states tagged in one result (a state may repeat)."""
    slowest = ranking.where(F.col("slow_rank") <= slow).select(
        F.lit("slowest").alias("list"), F.col("slow_rank").alias("position"),
        "customer_state", F.col("avg_delivery_days").alias("value"))
    late_order = [F.col("late_rate").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    most_late = top_k(ranking, late_order, late, "position").select(
        F.lit("most_late").alias("list"), F.col("position").cast("int").alias("position"),
        "customer_state", F.col("late_rate").alias("value"))
    fastest = top_k(ranking, [F.col("slow_rank").desc()], fast, "position").select(
        F.lit("fastest").alias("list"), F.col("position").cast("int").alias("position"),
        "customer_state", F.col("avg_delivery_days").alias("value"))
    return slowest.unionByName(most_late).unionByName(fastest)


def national_delivery(fact_orders: DataFrame) -> DataFrame:
    """Mean delivery days over delivered orders and the late rate over completed orders."""
    completed = is_completed()
    return fact_orders.agg(
        F.avg(F.when(is_delivered(), F.col("actual_delivery_days").cast("double"))).alias("avg_delivery_days"),
        F.count_if(completed).alias("completed_orders"),
        F.try_divide(F.count_if(completed & F.col("is_late")).cast("double"),
                     F.count_if(completed).cast("double")).alias("late_rate"))


def delivery_leg_split(fact_orders: DataFrame) -> DataFrame:
    """Mean approval, seller handling and carrier transit days over delivered orders."""
    return fact_orders.where(is_delivered()).agg(
        mean("approval_days").alias("avg_approval_days"),
        mean("seller_handling_days").alias("avg_seller_handling_days"),
        mean("carrier_transit_days").alias("avg_carrier_transit_days"))


def review_by_lateness(fact_orders: DataFrame) -> DataFrame:
    """Review score and delay of late against on-time delivered, reviewed orders."""
    return (fact_orders
            .where(is_delivered() & F.col("review_score").isNotNull() & F.col("is_late").isNotNull())
            .groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean("review_score").alias("avg_review"),
                 mean("delivery_delay_days").alias("avg_delay_days")))


def volume_vs_late_rate(monthly: DataFrame, window=REPORT_WINDOW) -> DataFrame:
    """Orders and late percentage per month inside the window."""
    return (in_window(monthly, window)
            .select("month_start", "orders", (F.col("late_delivery_rate") * 100).alias("late_pct"))
            .orderBy("month_start"))


def worst_late_month(monthly: DataFrame, window=REPORT_WINDOW) -> DataFrame:
    """The window's month with the highest late rate; the earliest wins a tie."""
    worst = arg_max(in_window(monthly, window),
                    [F.col("late_delivery_rate").desc_nulls_last(), F.col("month_start").asc()])
    return worst.select(F.date_format("month_start", "yyyy-MM").alias("month"),
                        F.col("late_delivery_rate").alias("rate"))


def promise_gap(fact_orders: DataFrame) -> DataFrame:
    """Mean promised against mean actual delivery days over delivered orders."""
    return (fact_orders.where(is_delivered())
            .agg(mean("estimated_delivery_days").alias("avg_estimated_days"),
                 mean("actual_delivery_days").alias("avg_actual_days"))
            .withColumn("gap_days", F.col("avg_estimated_days") - F.col("avg_actual_days")))


def late_states(fact_orders: DataFrame, k: int = 8) -> DataFrame:
    """States with the highest late rates among completed orders."""
    per_state = (fact_orders.where(is_completed()).groupBy("customer_state")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      mean("actual_delivery_days").alias("avg_delivery_days"),
                      exact_mean("freight_value").alias("avg_freight"),
                      share_true("is_late").alias("late_rate")))
    return top_k(per_state, [F.col("late_rate").desc_nulls_last(), F.col("customer_state").asc_nulls_last()], k)


def seller_buyer_state_flows(fact_items: DataFrame, fact_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Live order lines by seller state and buyer state: volume, revenue, freight and delivery days.

    Delivery days are averaged over lines, so an order weighs by its line count.
    """
    orders = fact_orders.select("order_id", "customer_state", "actual_delivery_days")
    lines = (fact_items.where(is_live()).select("order_id", "seller_id", "price", "freight_value")
             .join(orders, "order_id", "left")
             .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left"))
    return (lines.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum("price").cast("decimal(18,2)").alias("revenue"),
                 exact_mean("freight_value").alias("avg_freight"),
                 mean("actual_delivery_days").alias("avg_delivery_days")))


def late_delivery_causes(fact_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buyer state, whether late orders were held up by the seller, the carrier or both.

    An order's deadline is that of its last line. The seller alone is to blame if the order would have
    been punctual without the seller's overrun.
    """
    deadlines = items.groupBy("order_id").agg(F.max("shipping_limit_at").alias("deadline"))
    late = (fact_orders.where(is_completed() & F.col("is_late")).join(deadlines, "order_id")
            .withColumn("overrun", elapsed_days("deadline", "delivered_to_carrier_at"))
            .withColumn("delay", elapsed_days("estimated_delivery_at", "delivered_to_customer_at")))
    cause = (F.when(F.col("delivered_to_carrier_at").isNull(), "unknown").when(F.col("overrun") <= 0, "carrier")
             .when(F.col("overrun") >= F.col("delay"), "seller").otherwise("both"))
    found = late.groupBy("customer_state", cause.alias("cause")).agg(F.count(F.lit(1)).alias("late_orders"), F.avg("delay").alias("avg_delay_days"))
    state = Window.partitionBy("customer_state")  # at most four rows a state
    return found.select("customer_state", "cause", "late_orders",
                        (F.col("late_orders") / F.sum("late_orders").over(state)).alias("share"), "avg_delay_days")


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders that wait for approval, the seller or the carrier at the end of each day, and those of them past their promise.

    Each order adds one on the day it enters a state and takes one away on the day it leaves, so orders are read
    once, and only the days are added up in order.
    """
    open_orders = orders.where(is_live() & ~(is_delivered() & F.col("delivered_to_customer_at").isNull()))
    bought = F.col("purchased_at").cast("date")
    since = lambda name: F.when(F.col(name).isNotNull(), F.greatest(F.col(name).cast("date"), bought))
    approved, shipped, arrived = since("approved_at"), since("delivered_to_carrier_at"), since("delivered_to_customer_at")
    stay = lambda state, start, end: F.struct(F.lit(state).alias("state"), start.alias("start"), end.alias("end"))
    stays = F.array(stay("awaiting_approval", bought, F.least(approved, shipped, arrived)), stay("with_seller", approved, F.least(shipped, arrived)),
                    stay("with_carrier", shipped, arrived), stay("overdue", since("estimated_delivery_at"), arrived))
    real = F.filter(stays, lambda s: s["start"].isNotNull() & (s["end"].isNull() | (s["start"] < s["end"])))
    moves = open_orders.select(F.inline(real)).select("state", F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))).where("day is not null")
    states = ("awaiting_approval", "with_seller", "with_carrier", "overdue")
    changes = moves.groupBy("day").agg(*[F.sum(F.when(F.col("state") == s, F.col("change")).otherwise(0)).alias(s) for s in states])
    span = open_orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return calendar.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(s).over(until), F.lit(0)).alias(s) for s in states])
