"""Sales readiness analyses over the marts.

The report window applies to the monthly trend, its derived figures and the
top-product lists; category, state and customer views cover all months.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import MONEY, exact_mean, is_live, mean, money_sum, month_start
from bazaar.operators.marts import live_lines
from bazaar.operators.ordering import with_running_sum
from bazaar.operators.ranking import arg_max, top_k

REPORT_WINDOW = ("2017-01-01", "2018-08-01")


def in_window(df: DataFrame, window=REPORT_WINDOW, column: str = "month_start") -> DataFrame:
    lo, hi = window
    return df.where(F.col(column).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def monthly_trend(monthly: DataFrame, window=REPORT_WINDOW, last: int | None = None) -> DataFrame:
    """Monthly sales rows inside the window in month order; ``last`` keeps only the latest months."""
    rows = in_window(monthly, window)
    if last:
        rows = rows.orderBy(F.col("month_start").desc()).limit(last)
    return rows.orderBy("month_start")


def peak_month(monthly: DataFrame, window=REPORT_WINDOW) -> DataFrame:
    """The window's highest-revenue month as ``yyyy-MM`` with its revenue; the earliest wins a tie."""
    best = arg_max(in_window(monthly, window), [F.col("total_revenue").desc(), F.col("month_start").asc()])
    return best.select(F.date_format("month_start", "yyyy-MM").alias("peak_month"),
                       F.col("total_revenue").alias("peak_revenue"))


def revenue_by_year(monthly: DataFrame, window=REPORT_WINDOW) -> DataFrame:
    """Revenue per calendar year inside the window (the last year is year to date)."""
    return (in_window(monthly, window)
            .groupBy(F.year("month_start").alias("year"))
            .agg(money_sum("total_revenue").alias("revenue")))


def seasonality(monthly: DataFrame, window=REPORT_WINDOW) -> DataFrame:
    """Mean monthly revenue per month of year, with the strongest month flagged.

    At most twelve rows exist, so flagging the strongest over them is a tiny window.
    """
    per_month = (in_window(monthly, window)
                 .groupBy(F.month("month_start").alias("month"))
                 .agg(exact_mean("total_revenue").alias("avg_revenue"),
                      F.count(F.lit(1)).alias("months")))
    order = Window.orderBy(F.col("avg_revenue").desc(), F.col("month").asc())
    return per_month.withColumn("strongest", F.row_number().over(order) == 1)


def top_products_listing(top: DataFrame, window=REPORT_WINDOW, month: str | None = None,
                         k: int | None = None) -> DataFrame:
    """Monthly top-product rows in the window by month and rank; optionally one month and its first ``k``."""
    rows = in_window(top, window)
    if month:
        rows = rows.where(F.col("month_start") == F.lit(month).cast("date"))
    if k:
        rows = rows.where(F.col("revenue_rank") <= k)
    return rows.orderBy("month_start", "revenue_rank")


def product_persistence(top: DataFrame, window=REPORT_WINDOW, min_months: int = 6) -> DataFrame:
    """Months each product spent in the window's monthly top lists, and whether it reached ``min_months``."""
    return (in_window(top, window).groupBy("product_id")
            .agg(F.min("category").alias("category"),
                 F.countDistinct("month_start").alias("months_in_top"))
            .withColumn("persistent", F.col("months_in_top") >= min_months))


def top_product_categories(top: DataFrame, window=REPORT_WINDOW, k: int = 5) -> DataFrame:
    """Categories ranked by the revenue of their rows in the window's monthly top lists."""
    per_category = (in_window(top, window).where(F.col("category").isNotNull())
                    .groupBy("category").agg(money_sum("revenue").alias("revenue")))
    return top_k(per_category, [F.col("revenue").desc(), F.col("category").asc()], k, "category_rank")


def category_revenue(cr: DataFrame, k: int = 5) -> DataFrame:
    """Top categories by live-line revenue over all months."""
    per_category = (cr.where(F.col("category").isNotNull())
                    .groupBy("category").agg(money_sum("revenue").alias("revenue")))
    return top_k(per_category, [F.col("revenue").desc(), F.col("category").asc()], k, "category_rank")


def state_revenue(cr: DataFrame) -> DataFrame:
    return (cr.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(money_sum("revenue").alias("revenue")))


def state_revenue_share(cr: DataFrame, k: int = 5) -> DataFrame:
    """Top buyer states by revenue with their share of revenue across all states."""
    per_state = state_revenue(cr)
    total = per_state.agg(F.sum("revenue").cast("double")).scalar()
    ranked = top_k(per_state, [F.col("revenue").desc(), F.col("customer_state").asc()], k, "state_rank")
    return ranked.select("customer_state", "revenue",
                         F.try_divide(F.col("revenue").cast("double"), total).alias("share"),
                         "state_rank")


def category_state_pivot(cr: DataFrame, rows: int = 8, cols: int = 5, fill: int = 0) -> DataFrame:
    """Revenue of the top ``rows`` categories by the top ``cols`` states, in long form, gaps filled.

    The two short rankings are folded into one row of two arrays and exploded, so
    the grid is formed from at most ``rows`` x ``cols`` values without a join.
    """
    cats = category_revenue(cr, rows).select(
        F.lit(0).alias("_g"), F.struct("category_rank", "category").alias("_c"),
        F.lit(None).cast("struct<state_rank:int,customer_state:string>").alias("_s"))
    states = state_revenue_share(cr, cols).select(
        F.lit(0).alias("_g"),
        F.lit(None).cast("struct<category_rank:int,category:string>").alias("_c"),
        F.struct("state_rank", "customer_state").alias("_s"))
    grid = (cats.unionByName(states).groupBy("_g")
            .agg(F.collect_list("_c").alias("_cats"), F.collect_list("_s").alias("_states"))
            .select(F.explode("_cats").alias("_c"), "_states")
            .select(F.col("_c.category").alias("category"), F.explode("_states").alias("_s"))
            .select("category", F.col("_s.customer_state").alias("customer_state")))
    sums = (cr.groupBy("category", "customer_state").agg(F.sum("revenue").alias("_rev")))
    return (grid.join(sums, ["category", "customer_state"], "left")
            .select("category", "customer_state",
                    F.coalesce(F.col("_rev"), F.lit(fill)).cast(MONEY).alias("revenue")))


def pivot_state_totals(pivot: DataFrame, k: int = 10) -> DataFrame:
    """Column totals of the category-by-state matrix (only its categories count)."""
    per_state = pivot.groupBy("customer_state").agg(money_sum("revenue").alias("revenue"))
    return top_k(per_state, [F.col("revenue").desc(), F.col("customer_state").asc()], k)


def category_state_matrix(pivot: DataFrame) -> DataFrame:
    """The wide matrix for display: one row per category, one column per state.

    The state names come from the (at most ``cols``) distinct states of the long form.
    """
    states = sorted(r[0] for r in pivot.select("customer_state").distinct().collect())
    return pivot.groupBy("category").pivot("customer_state", states).agg(F.first("revenue"))


def segment_summary(cm: DataFrame) -> DataFrame:
    """Per segment: people, revenue, mean value and orders, and shares of revenue and people."""
    total_value = cm.agg(F.sum("lifetime_value").cast("double")).scalar()
    total_people = cm.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (cm.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money_sum("lifetime_value").alias("revenue"),
                 exact_mean("lifetime_value").alias("avg_ltv"),
                 mean("order_count").alias("avg_orders"))
            .withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"), total_value))
            .withColumn("customer_share", F.try_divide(F.col("customers").cast("double"), total_people))
            .orderBy(F.col("revenue").desc(), F.col("customer_segment").asc()))


def repeat_customer_rate(cm: DataFrame) -> DataFrame:
    """Share of people with more than one live order (not the size of the repeat segment)."""
    return (cm.agg(F.count(F.lit(1)).alias("people"),
                   F.count_if(F.col("order_count") > 1).alias("repeat_people"))
            .withColumn("repeat_customer_rate",
                        F.try_divide(F.col("repeat_people").cast("double"), F.col("people").cast("double"))))


def segment_contribution(cm: DataFrame, segment: str = "gold") -> DataFrame:
    """Size of one segment and its share of all lifetime value."""
    member = F.col("customer_segment") == F.lit(segment)
    return cm.agg(
        F.lit(segment).alias("segment"),
        F.count_if(member).alias("customers"),
        F.try_divide(F.sum(F.when(member, F.col("lifetime_value")).otherwise(0)).cast("double"),
                     F.sum("lifetime_value").cast("double")).alias("value_share"))


def segment_top_states(cm: DataFrame, segment: str = "gold", k: int = 5) -> DataFrame:
    """States holding most people of one segment, with each state's share of the segment."""
    members = cm.where((F.col("customer_segment") == F.lit(segment)) & F.col("state").isNotNull())
    total = members.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_state = members.groupBy("state").agg(F.count(F.lit(1)).alias("customers"))
    return (top_k(per_state, [F.col("customers").desc(), F.col("state").asc()], k)
            .withColumn("share", F.try_divide(F.col("customers").cast("double"), total)))


def segment_top_categories(fact_items: DataFrame, customers: DataFrame, cm: DataFrame,
                           products: DataFrame, segment: str = "gold", k: int = 10) -> DataFrame:
    """Categories one segment's people spend most on, over lines of every order status.

    Lines are reduced to (product, person) before the product lookup, so the
    last join sees one row per product a person bought.
    """
    people = cm.where(F.col("customer_segment") == F.lit(segment)).select("customer_unique_id")
    per_person = (fact_items.select("customer_id", "product_id", "price")
                  .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
                  .join(people, "customer_unique_id", "left_semi")
                  .groupBy("product_id", "customer_unique_id").agg(F.sum("price").alias("_spent")))
    per_category = (per_person.join(products.select("product_id", "category"), "product_id", "inner")
                    .groupBy("category")
                    .agg(F.sum("_spent").cast(MONEY).alias("revenue"),
                         F.countDistinct("customer_unique_id").alias("buyers")))
    return top_k(per_category, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], k)


def seller_order() -> list:
    """Sellers by revenue, highest first, ties to the smallest id."""
    return [F.col("revenue").desc(), F.col("seller_id").asc_nulls_last()]


def seller_pareto(sp: DataFrame, k: int = 50) -> DataFrame:
    """The top ``k`` sellers by revenue with the running share of all seller revenue.

    Only the first ``k`` rows need a running sum, so they are taken with a
    distributed top-k and the denominator is a scalar total over all sellers.
    """
    sellers = sp.where(F.col("revenue").isNotNull())
    total = sellers.agg(F.sum("revenue").cast("double")).scalar()
    head = top_k(sellers, seller_order(), k, "seller_rank")
    running = F.sum("revenue").over(Window.orderBy(*seller_order())
                                    .rowsBetween(Window.unboundedPreceding, 0))
    return head.select(
        F.col("seller_rank").cast("int").alias("seller_rank"), "seller_id", "seller_state", "seller_city",
        "units_sold", "orders", "revenue",
        F.try_divide(running.cast("double"), total).alias("cum_share"))


def seller_cumulative_share(sp: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Every seller with revenue, its rank and running share, computed over range partitions."""
    sellers = sp.where(F.col("revenue").isNotNull())
    ranked = with_running_sum(sellers, seller_order(), "revenue", "_running",
                              position="seller_rank", total="_total", n_ranges=n_ranges)
    return ranked.withColumn(
        "cum_share", F.try_divide(F.col("_running").cast("double"), F.col("_total").cast("double"))
    ).drop("_running", "_total")


def sellers_for_share(sp: DataFrame, share: float = 0.8, n_ranges: int | None = None) -> DataFrame:
    """How many top sellers reach ``share`` of revenue (landing exactly on it adds one) and how many have revenue."""
    ranked = seller_cumulative_share(sp, n_ranges)
    return ranked.agg((F.count_if(F.col("cum_share") <= F.lit(share)) + 1).alias("sellers_needed"),
                      F.count(F.lit(1)).alias("seller_count"))


def top_seller_labels(sp: DataFrame, k: int = 15) -> DataFrame:
    """Top sellers labelled ``city (STATE)`` for charts; null when either part is missing."""
    return seller_pareto(sp, k).select(
        "seller_rank", "seller_id", "revenue",
        F.concat(F.col("seller_city"), F.lit(" ("), F.col("seller_state"), F.lit(")")).alias("label"))


def star_revenue(fact_items: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Line price revenue by calendar month, category and buyer state through the date dimension.

    Inner joins: purchases outside the calendar, unknown products and unknown
    buyers drop. The calendar has one row per day between fixed bounds, so it is broadcast.
    """
    cal = F.broadcast(dates.select(F.col("date_day").alias("purchase_date"), "month_start"))
    return (fact_items.join(cal, "purchase_date", "inner")
            .join(products.select("product_id", "category"), "product_id", "inner")
            .join(customers.select("customer_id", "state"), "customer_id", "inner")
            .groupBy("month_start", "category", "state")
            .agg(money_sum("price").alias("revenue")))


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly payment mix of live orders: rows, orders, value and share of the month's value per type.

    The month totals come from a window over the already aggregated (month, type)
    rows, which number at most a few per month.
    """
    live = orders.where(is_live()).select("order_id", month_start("purchased_at").alias("month_start"))
    rows = (payments.join(live, "order_id", "inner")
            .groupBy("month_start", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.countDistinct("order_id").alias("orders"),
                 money_sum("payment_value").alias("value"),
                 mean("payment_installments").alias("avg_installments")))
    month_total = F.sum("value").over(Window.partitionBy("month_start"))
    share = F.when(month_total != 0, F.col("value").cast("double") / month_total.cast("double"))
    return rows.withColumn("value_share", share)


def seller_concentration_monthly(fact_items: DataFrame, sellers: DataFrame, k: int = 50, share: str = "0.8",
                                 n_ranges: int | None = None) -> DataFrame:
    """Per month: the top ``k`` sellers' part of live revenue, and how many sellers it takes to reach ``share``.

    All months share one running sum over range partitions; a month's own starts where the month before ended.
    Landing exactly on the share takes one more seller.
    """
    revenue = (live_lines(fact_items).join(sellers.select("seller_id"), "seller_id", "left_semi")
               .groupBy("month_start", "seller_id").agg(money_sum("price").alias("revenue")))
    ranked = with_running_sum(revenue, [F.col("month_start"), *seller_order()], "revenue", "_running",
                              position="_place", n_ranges=n_ranges)
    months = ranked.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("sellers"), money_sum("revenue").alias("_month"), (F.min("_place") - 1).alias("_before"),
        F.min_by(F.col("_running") - F.col("revenue"), "_place").alias("_earlier"))
    running = (F.col("_running") - F.col("_earlier")).cast(MONEY)
    top = F.when(F.col("_place") - F.col("_before") <= k, F.col("revenue"))
    return (ranked.join(months, "month_start").groupBy("month_start", "sellers", F.col("_month").alias("revenue"))
            .agg(money_sum(top).alias("top_revenue"),
                 (F.count_if(running <= F.lit(Decimal(share)) * F.col("_month")) + 1).alias("_needed"))
            .select("month_start", "sellers", "revenue", "top_revenue",
                    F.try_divide(F.col("top_revenue").cast("double"), F.col("revenue").cast("double")).alias("top_share"),
                    F.when(F.col("revenue") != 0, F.col("_needed")).alias("sellers_needed")))
