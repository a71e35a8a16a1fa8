"""Report datasets: the one-row headline figures and the long KPI document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import is_completed, is_delivered
from bazaar.operators import delivery, sales


def headline_kpis(spark: SparkSession, monthly: DataFrame, cm: DataFrame, fact_orders: DataFrame,
                  window=sales.REPORT_WINDOW) -> DataFrame:
    """One row of the figures behind the dashboard cards.

    The figures of each table come from one pass over it, and the row is put together without joins.
    """
    peak = sales.peak_month(monthly, window).select("peak_month", "peak_revenue")
    gold, share = F.col("customer_segment") == "gold", lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    people = cm.agg(share(F.count_if(F.col("order_count") > 1), F.count(F.lit(1))).alias("repeat_customer_rate"),
                    F.count_if(gold).alias("gold_customers"),
                    share(F.sum(F.when(gold, F.col("lifetime_value")).otherwise(0)), F.sum("lifetime_value")).alias("gold_value_share"))
    delivered = lambda column: F.avg(F.when(is_delivered(), F.col(column).cast("double")))
    deliveries = fact_orders.agg(delivered("actual_delivery_days").alias("avg_delivery_days"),
                                 share(F.count_if(is_completed() & F.col("is_late")), F.count_if(is_completed())).alias("late_rate"),
                                 delivered("seller_handling_days").alias("avg_seller_handling_days"),
                                 delivered("carrier_transit_days").alias("avg_carrier_transit_days"))
    parts = {"peak": peak, "people": people, "deliveries": deliveries}
    row = spark.range(1).select(*[df.select(F.struct(*df.columns)).scalar().alias(name) for name, df in parts.items()])
    return row.select(*[f"{name}.{column}" for name, df in parts.items() for column in df.columns])


KPI_COLUMNS = ("section", "kpi", "key", "value", "text")


def _kpi_rows(df: DataFrame, section: str, kpi: str, key: str | None, value: str | None,
              text: str | None = None) -> DataFrame:
    """Reshape a result into (section, kpi, key, value, text) rows."""
    return df.select(
        F.lit(section).alias("section"), F.lit(kpi).alias("kpi"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
        (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"),
        (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"))


def kpi_report(monthly: DataFrame, top: DataFrame, cr: DataFrame, cm: DataFrame, sp: DataFrame,
               fact_orders: DataFrame, dp: DataFrame, gold_categories: DataFrame, window=sales.REPORT_WINDOW) -> DataFrame:
    """All sales and delivery KPIs as one long table, nested into a document on export."""
    peak = sales.peak_month(monthly, window)
    season = sales.seasonality(monthly, window)
    persistence = sales.product_persistence(top, window).agg(
        F.count(F.lit(1)).alias("ever"), F.count_if("persistent").alias("persistent"))
    cm_rate = sales.repeat_customer_rate(cm)
    gold = sales.segment_contribution(cm, "gold")
    share = sales.sellers_for_share(sp)
    national = delivery.national_delivery(fact_orders)
    legs = delivery.delivery_leg_split(fact_orders)
    gap = delivery.promise_gap(fact_orders)
    ranking = delivery.delivery_state_ranking(dp)
    extremes = delivery.delivery_state_extremes(ranking)
    worst = delivery.worst_late_month(monthly, window)
    lateness = delivery.review_by_lateness(fact_orders)
    segments = sales.segment_summary(cm)
    parts = [
        _kpi_rows(peak, "sales", "peak_month", None, "peak_revenue", "peak_month"),
        _kpi_rows(sales.revenue_by_year(monthly, window), "sales", "revenue_by_year", "year", "revenue"),
        _kpi_rows(season.where("strongest"), "sales", "strongest_month", "month", "avg_revenue"),
        _kpi_rows(season, "sales", "avg_revenue_by_month", "month", "avg_revenue"),
        _kpi_rows(persistence, "sales", "products_ever_in_top", None, "ever"),
        _kpi_rows(persistence, "sales", "products_persistent", None, "persistent"),
        _kpi_rows(sales.top_product_categories(top, window), "sales", "top_list_categories", "category", "revenue"),
        _kpi_rows(sales.category_revenue(cr), "sales", "top_categories", "category", "revenue"),
        _kpi_rows(sales.state_revenue_share(cr), "sales", "top_state_share", "customer_state", "share"),
        _kpi_rows(cm_rate, "sales", "repeat_customer_rate", None, "repeat_customer_rate"),
        _kpi_rows(gold, "sales", "gold_customers", None, "customers"),
        _kpi_rows(gold, "sales", "gold_value_share", None, "value_share"),
        _kpi_rows(sales.segment_top_states(cm), "sales", "gold_top_states", "state", "share"),
        _kpi_rows(segments, "sales", "segment_revenue_share", "customer_segment", "revenue_share"),
        _kpi_rows(segments, "sales", "segment_customers", "customer_segment", "customers"),
        _kpi_rows(segments, "sales", "segment_avg_value", "customer_segment", "avg_ltv"),
        _kpi_rows(gold_categories, "sales", "gold_top_categories", "category", "revenue"),
        _kpi_rows(share, "sales", "sellers_for_80pct", None, "sellers_needed"),
        _kpi_rows(share, "sales", "sellers_with_revenue", None, "seller_count"),
        _kpi_rows(national, "delivery", "avg_delivery_days", None, "avg_delivery_days"),
        _kpi_rows(national, "delivery", "late_rate", None, "late_rate"),
        _kpi_rows(extremes.where(F.col("list") == "slowest"), "delivery", "slowest_states", "customer_state", "value"),
        _kpi_rows(extremes.where(F.col("list") == "most_late"), "delivery", "most_late_states", "customer_state", "value"),
        _kpi_rows(extremes.where(F.col("list") == "fastest"), "delivery", "fastest_states", "customer_state", "value"),
        _kpi_rows(legs, "delivery", "avg_approval_days", None, "avg_approval_days"),
        _kpi_rows(legs, "delivery", "avg_seller_handling_days", None, "avg_seller_handling_days"),
        _kpi_rows(legs, "delivery", "avg_carrier_transit_days", None, "avg_carrier_transit_days"),
        _kpi_rows(lateness, "delivery", "review_by_lateness", "is_late", "avg_review"),
        _kpi_rows(worst, "delivery", "worst_late_month", None, "rate", "month"),
        _kpi_rows(gap, "delivery", "avg_estimated_days", None, "avg_estimated_days"),
        _kpi_rows(gap, "delivery", "promise_gap_days", None, "gap_days"),
    ]
    return reduce(DataFrame.unionByName, parts)


def kpi_document(kpis: DataFrame) -> DataFrame:
    """Nest the long KPI table into one row: section -> kpi -> list of (key, value, text)."""
    per_kpi = (kpis.groupBy("section", "kpi")
               .agg(F.sort_array(F.collect_list(F.struct("key", "value", "text"))).alias("entries")))
    per_section = (per_kpi.groupBy("section")
                   .agg(F.map_from_entries(F.collect_list(F.struct("kpi", "entries"))).alias("kpis")))
    return per_section.agg(F.map_from_entries(F.collect_list(F.struct("section", "kpis"))).alias("document"))
