"""Monthly monitoring: late deliveries that a state's recent past does not explain, and raw data that drifts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import is_completed, month_start

#: Raw columns watched for drift: compared as text, or by value.
WATCHED_TEXTS = {"market_orders": ("order_status",), "order_payments": ("payment_type",)}
WATCHED_NUMBERS = {"order_items": ("price", "freight_value"), "order_payments": ("payment_installments", "payment_value"),
                   "order_reviews": ("review_score",)}


def _log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series at n + 8 and the steps back from there."""
    x = n.cast("double") + 8
    steps = reduce(lambda a, b: a * b, [n + i for i in range(1, 9)], F.lit(1.0))
    series = 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return (x + 0.5) * F.log(x) - x + F.log(F.lit(2 * 3.141592653589793)) / 2 + series - F.log(steps)


def chance_of_at_least(hits: Column, trials: Column, rate: Column) -> Column:
    """The probability of ``hits`` or more among ``trials`` independent ones of this ``rate``, between 0 and 1.

    Up to the expected number it is a half or more and given as 1. Above it, terms shrink fast, so their number
    grows only with the root of ``trials``.
    """
    spread = F.sqrt(trials * rate * (1 - rate))
    last = F.least(trials - 1, (hits + 12 * spread + 100).cast("bigint"))
    first = (_log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits)
             + hits * F.log(rate) + (trials - hits) * F.log(1 - rate))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * (trials - i) / (i + 1) * rate / (1 - rate)
        return F.struct(term.alias("term"), (so_far["sum"] + term).alias("sum"))

    more = F.when(last >= hits, F.sequence(hits, last)).otherwise(F.array().cast("array<bigint>"))
    tail = F.exp(first) * F.aggregate(more, start, add, lambda x: x["sum"])
    return F.when(hits <= trials * rate, 1.0).otherwise(F.least(F.lit(1.0), tail))


def delivery_watch(orders: DataFrame, past_months: int = 6, surprise: float = 0.001) -> DataFrame:
    """Deliveries per month of arrival and buyer state, with an alert where far more came late than usual.

    The usual rate is that of the state's ``past_months`` before, leaning towards a half where there were few
    deliveries. A month alerts if so many late ones would have a probability below ``surprise``.
    """
    monthly = (orders.where(is_completed() & F.col("customer_state").isNotNull())
               .groupBy(month_start("delivered_to_customer_at").alias("month_start"), "customer_state")
               .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late_orders")))
    number = F.year("month_start") * 12 + F.month("month_start")
    before = Window.partitionBy("customer_state").orderBy(number).rangeBetween(-past_months, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    watched = monthly.withColumn("usual_rate", (past("late_orders") + 1) / (past("orders") + 2))
    chance = chance_of_at_least(F.col("late_orders"), F.col("orders"), F.col("usual_rate"))
    return watched.select("month_start", "customer_state", "orders", "late_orders",
                          (F.col("late_orders") / F.col("orders")).alias("late_rate"), "usual_rate",
                          (chance < surprise).alias("alert"))


def data_drift(tables: dict[str, DataFrame], texts: dict = WATCHED_TEXTS, numbers: dict = WATCHED_NUMBERS) -> DataFrame:
    """How each month's raw values differ from those of the month before, per watched column.

    ``tables`` are the raw tables by name. Their rows belong to the month in which their order was purchased. Drift is
    the share of texts that changed, or the widest gap between the two distributions of a number. A number
    that can't be read counts as null. Rows are counted by value first, so later steps see distinct values only.
    """
    purchased = month_start(F.col("order_purchase_timestamp").try_cast("timestamp_ntz"))
    orders = tables["market_orders"].withColumn("month_start", purchased).where(F.col("month_start").isNotNull())
    of_orders = orders.select("order_id", "month_start").distinct()
    counted = []
    for name in dict.fromkeys([*texts, *numbers]):
        rows = orders if name == "market_orders" else tables[name].join(of_orders, "order_id")
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number"))
                  for c in texts.get(name, ())]
        values += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).try_cast("double").alias("number"))
                   for c in numbers.get(name, ())]
        counted.append(rows.select("month_start", F.lit(name).alias("table_name"), F.inline(F.array(*values)))
                       .groupBy("month_start", "table_name", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n")))
    column = ["table_name", "column_name"]
    months = (orders.select("month_start").distinct()
              .withColumn("next_month", F.lead("month_start").over(Window.partitionBy(F.lit(0)).orderBy("month_start"))))  # one row a month
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    first_seen = F.min("month_start").over(Window.partitionBy(*column, "text", "number"))
    by_value = (reduce(DataFrame.unionByName, counted).join(months, "month_start")
                .withColumn("new", (F.col("text").isNotNull() & (first_seen == F.col("month_start"))).cast("int")))
    # Each count stands in its own month, and as the past in the month after.
    sides = F.array(F.struct(F.col("month_start").alias("month"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("then"), F.col("new").alias("fresh")),
                    F.struct(F.col("next_month").alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("then"), F.lit(0).alias("fresh")))
    both = (by_value.select(*column, "text", "number", F.inline(sides)).where(F.col("month").isNotNull())
            .groupBy("month", *column, "text", "number").agg(*[F.sum(c).alias(c) for c in ("now", "then", "fresh")]))
    whole = Window.partitionBy("month", *column)
    upto = whole.orderBy(F.col("number").asc_nulls_first(), "text").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c, w: F.try_divide(F.sum(F.when(filled, F.col(c)).otherwise(0)).over(w), F.sum(F.when(filled, F.col(c))).over(whole))
    own = lambda c: F.try_divide(F.col(c), F.sum(F.when(filled, F.col(c))).over(whole))
    gap = F.when(F.col("text").isNotNull(), F.abs(own("now") - own("then")) / 2).when(F.col("number").isNotNull(), F.abs(share("now", upto) - share("then", upto)))
    found = (both.withColumn("gap", gap).groupBy(F.col("month").alias("month_start"), *column)
             .agg(F.sum("now").alias("rows"), F.sum(F.when(~filled, F.col("now")).otherwise(0)).alias("nulls"), F.sum("fresh").alias("fresh"),
                  F.sum(F.when(F.col("text").isNotNull(), F.col("gap"))).alias("changed"), F.max(F.when(F.col("number").isNotNull(), F.col("gap"))).alias("widest")))
    watched = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind is texts).alias("is_text"))
                        for kind in (texts, numbers) for t, columns in kind.items() for c in columns])
    return (months.select("month_start", F.inline(watched)).join(found, ["month_start", *column], "left")
            .select("month_start", *column, F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                    F.try_divide("nulls", "rows").alias("null_share"),
                    F.when(F.col("is_text"), F.coalesce("fresh", F.lit(0).cast("bigint"))).alias("new_values"),
                    F.when(F.col("is_text"), F.col("changed")).otherwise(F.col("widest")).alias("drift")))
