"""Looking ahead: delivery promises, demand by state and the risk of late arrival."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import days_between, elapsed_days, is_completed, is_live

HISTORY_END = "2018-01-01"
FORECAST_START = "2018-06-01"


def promise_backtest(orders: DataFrame, cut: str = HISTORY_END, kept_percent: int = 95) -> DataFrame:
    """Per buyer state, the shortest promise that past deliveries kept, and how later ones would have fared.

    A promise of d days ends at midnight d days after the purchase date. Orders are first counted by
    the days they needed, so the running shares are taken over a few hundred rows a state.
    """
    delivered = F.col("delivered_to_customer_at")
    into_the_day = (delivered > delivered.cast("date").cast("timestamp_ntz")).cast("int")
    past = F.col("purchase_date") < F.lit(cut).cast("date")
    by_days = (orders.where(is_completed())
               .withColumn("_days", F.greatest(F.lit(0), days_between("purchase_date", delivered) + into_the_day))
               .groupBy("customer_state", "_days")
               .agg(F.count_if(past).alias("_history"), F.count_if(~past).alias("_test"),
                    F.sum(F.when(~past, F.col("estimated_delivery_days"))).alias("_promised"),
                    F.count(F.when(~past, F.col("estimated_delivery_days"))).alias("_promises"),
                    F.count_if(~past & F.col("is_late")).alias("_late")))
    state = Window.partitionBy("customer_state")
    so_far = F.sum("_history").over(state.orderBy("_days").rowsBetween(Window.unboundedPreceding, 0))
    enough = (F.col("_all") > 0) & (100 * F.col("_kept") >= kept_percent * F.col("_all"))
    judged = (by_days.withColumn("_kept", so_far).withColumn("_all", F.sum("_history").over(state))
              .withColumn("promise_days", F.min(F.when(enough, F.col("_days"))).over(state)))
    broken = F.when(F.col("promise_days").isNotNull(), F.when(F.col("_days") > F.col("promise_days"), F.col("_test")).otherwise(0))
    return (judged.groupBy("customer_state")
            .agg(F.sum("_history").alias("history_orders"), F.max("promise_days").alias("promise_days"),
                 F.sum("_test").alias("test_orders"),
                 F.try_divide(F.sum("_promised"), F.sum("_promises")).alias("current_promise_days"),
                 F.try_divide(F.sum("_late"), F.sum("_test")).alias("current_late_rate"),
                 F.try_divide(F.sum(broken), F.sum("_test")).alias("new_late_rate"))
            .where(F.col("test_orders") > 0))


def demand_forecast(orders: DataFrame, start: str = FORECAST_START, months: int = 3,
                    level_months: int = 3, share_months: int = 12) -> DataFrame:
    """Expected live orders per buyer state for the ``months`` from ``start`` on.

    The country's monthly mean of the last ``level_months`` is split by each state's share of the last
    ``share_months``, which is steadier than a small state's own few orders.
    """
    first = F.lit(start).cast("date")
    since = lambda n: F.col("purchase_date") >= F.add_months(first, -n)
    states = (orders.where(is_live() & F.col("customer_state").isNotNull() & (F.col("purchase_date") < first))
              .groupBy("customer_state")
              .agg(F.count_if(since(level_months)).alias("_recent"), F.count_if(since(share_months)).alias("_year")))
    country = Window.partitionBy(F.lit(0))  # one row a state
    level = F.sum("_recent").over(country) / level_months
    expected = F.coalesce(F.try_divide(level * F.col("_year"), F.sum("_year").over(country)), F.lit(0.0))
    ahead = F.array(*[F.add_months(first, i) for i in range(months)])
    return (states.select("customer_state", expected.alias("forecast_orders"))
            .select(F.explode(ahead).alias("month_start"), "customer_state", "forecast_orders"))


def fit_late_risk(orders: DataFrame, cut: str = HISTORY_END, prior_orders: int = 20) -> DataFrame:
    """Typical delivery days per buyer state, how they spread, and how often orders came late, from those completed before ``cut``.

    States with few orders lean towards the country's mean, as if they had ``prior_orders`` more
    of its orders. The row without a state stands for all other buyers. Logarithms are summed as
    decimals, so the model does not depend on the order of rows.
    """
    history = orders.where(is_completed() & (F.col("purchase_date") < F.lit(cut).cast("date")))
    took = elapsed_days("purchased_at", "delivered_to_customer_at")
    log = F.log(took).cast("decimal(18,9)")
    sums = (history.where((took > 0) & F.col("customer_state").isNotNull())
            .rollup("customer_state")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(log).cast("double").alias("_sum"), F.sum(log * log).cast("double").alias("_squares"))
            .where(F.col("_n") > 0))
    country = lambda c: F.max(F.when(F.col("customer_state").isNull(), c)).over(Window.partitionBy(F.lit(0)))
    mean = F.col("_sum") / F.col("_n")
    spread = F.sqrt(F.greatest(country(F.col("_squares") / F.col("_n") - mean * mean), F.lit(1e-6)))
    leaning = (F.col("_sum") + prior_orders * country(mean)) / (F.col("_n") + prior_orders)
    model = sums.select("customer_state", F.exp(leaning).alias("typical_days"),
                        (math.pi / math.sqrt(3) / spread).alias("steepness"), F.lit(0.0).alias("shift"))
    return model.withColumn("shift", F.lit(_shift(history.where(F.col("estimated_delivery_at").isNotNull()), model)))


def _log_odds(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add the log odds of each order's promise being broken; null without any history."""
    other = model.where(F.col("customer_state").isNull())
    known = lambda name: F.coalesce(name, other.agg(F.max(name)).scalar())
    promised = F.greatest(elapsed_days("purchased_at", "estimated_delivery_at"), F.lit(0.01))
    odds = known("shift") - known("steepness") * F.log(promised / known("typical_days"))
    return orders.join(model, "customer_state", "left").withColumn(
        "_log_odds", F.when(odds.isNotNull(), F.greatest(F.lit(-50.0), F.least(F.lit(50.0), odds))))


def _shift(history: DataFrame, model: DataFrame) -> float:
    """What to add to all log odds so that past orders' risks add up to the number that came late."""
    bins = (_log_odds(history, model).groupBy(F.round("_log_odds", 1).alias("at")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late")).where("at is not null").collect())  # at most 1,001 bins
    late, low, high = sum(b["late"] for b in bins) + 0.5, -50.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = sum(b["orders"] / (1 + math.exp(-b["at"] - middle)) for b in bins)
        low, high = (middle, high) if expected < late else (low, middle)
    return low if bins else 0.0


def late_risk(orders: DataFrame, model: DataFrame, since: str = HISTORY_END) -> DataFrame:
    """The probability that each order bought from ``since`` on arrives after its promised date.

    Delivery times are taken as log-logistic around the state's typical days, and all risks are shifted to how
    often past orders came late. Only the buyer's state and the promise are used; both are known at purchase.
    Without any history the risk is 0.5. An order without a promise can't be late and has none.
    """
    risk = F.when(F.col("estimated_delivery_at").isNull(), 0.0).otherwise(F.coalesce(1 / (1 + F.exp(-F.col("_log_odds"))), F.lit(0.5)))
    later = orders.where(F.col("purchase_date") >= F.lit(since).cast("date"))
    return _log_odds(later, model).select("order_id", risk.alias("late_risk"))
