"""Runnable jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one builds the
warehouse tables it needs from the raw tables (lazily, in one Spark plan) and
applies one analysis, so its cost grows with the whole input. Instead of the folder,
jobs also take a ``Warehouse``, such as a stored one; then nothing stored is computed again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import (
    approx, baskets, cohorts, delivery, freight, geo, graph, hubs, marts, monitoring, people, planning, quality, reports, sales, staging, star, statements, wording,
)
from bazaar.plans.warehouse import MARTS, Warehouse

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


# Cleaning layer
def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_customers


def stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_sellers


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_orders


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_items


def stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_reviews


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_products


def stg_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_geolocation


# Star schema
def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_customers


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_sellers


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_products


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_date


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_order_items


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_orders


# Marts
def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).monthly_sales


def top_products_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).top_products_monthly


def category_region_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).category_region_sales


def customer_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).customer_metrics


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).seller_performance


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).delivery_performance_by_state


# Sales analyses
def monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.monthly_trend(_wh(spark, raw_dir).monthly_sales)


def peak_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.peak_month(_wh(spark, raw_dir).monthly_sales)


def revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_by_year(_wh(spark, raw_dir).monthly_sales)


def seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.seasonality(_wh(spark, raw_dir).monthly_sales)


def top_products_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.top_products_listing(_wh(spark, raw_dir).top_products_monthly)


def product_persistence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.product_persistence(_wh(spark, raw_dir).top_products_monthly)


def top_product_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.top_product_categories(_wh(spark, raw_dir).top_products_monthly)


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.category_revenue(_wh(spark, raw_dir).category_region_sales)


def state_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.state_revenue_share(_wh(spark, raw_dir).category_region_sales)


def category_state_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.category_state_pivot(_wh(spark, raw_dir).category_region_sales)


def pivot_state_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.pivot_state_totals(category_state_pivot(spark, raw_dir))


def segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.segment_summary(_wh(spark, raw_dir).customer_metrics)


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.repeat_customer_rate(_wh(spark, raw_dir).customer_metrics)


def segment_contribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.segment_contribution(_wh(spark, raw_dir).customer_metrics)


def segment_top_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.segment_top_states(_wh(spark, raw_dir).customer_metrics)


def segment_top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.segment_top_categories(w.fact_order_items, w.dim_customers, w.customer_metrics, w.dim_products)


def seller_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.seller_pareto(_wh(spark, raw_dir).seller_performance)


def sellers_for_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.sellers_for_share(_wh(spark, raw_dir).seller_performance)


def top_seller_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.top_seller_labels(_wh(spark, raw_dir).seller_performance)


def star_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.star_revenue(w.fact_order_items, w.dim_date, w.dim_products, w.dim_customers)


# Delivery analyses
def delivery_state_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.delivery_state_ranking(_wh(spark, raw_dir).delivery_performance_by_state)


def delivery_state_extremes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.delivery_state_extremes(delivery_state_ranking(spark, raw_dir))


def national_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.national_delivery(_wh(spark, raw_dir).fact_orders)


def delivery_leg_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.delivery_leg_split(_wh(spark, raw_dir).fact_orders)


def review_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.review_by_lateness(_wh(spark, raw_dir).fact_orders)


def volume_vs_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.volume_vs_late_rate(_wh(spark, raw_dir).monthly_sales)


def worst_late_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.worst_late_month(_wh(spark, raw_dir).monthly_sales)


def promise_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.promise_gap(_wh(spark, raw_dir).fact_orders)


def late_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.late_states(_wh(spark, raw_dir).fact_orders)


# Data quality
def _tables(w: Warehouse, names) -> dict[str, DataFrame]:
    return {n: w.table(n) for n in names}


def not_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return quality.not_null_violations(_tables(w, [t for t, _ in quality.NOT_NULL_RULES]))


def unique_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return quality.unique_violations(_tables(w, [t for t, _ in quality.UNIQUE_RULES]))


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    names = {r[0] for r in quality.RELATIONSHIP_RULES} | {r[2] for r in quality.RELATIONSHIP_RULES}
    return quality.orphan_references(_tables(w, names))


def accepted_value_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return quality.accepted_value_violations(_tables(w, [r[0] for r in quality.ACCEPTED_VALUE_RULES]))


def range_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir).once("fact_orders", "fact_order_items")
    rules = quality.default_range_rules()
    return quality.range_violations(_tables(w, {r.table for r in rules}), rules)


def row_count_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.row_count_check(_wh(spark, raw_dir).stg_orders)


def delivered_without_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.delivered_without_date(_wh(spark, raw_dir).fact_orders)


def delivery_before_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.delivery_before_purchase(_wh(spark, raw_dir).fact_orders)


def negative_order_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.negative_order_values(_wh(spark, raw_dir).fact_orders)


def payment_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.payment_mismatches(_wh(spark, raw_dir).fact_orders)


def rank_out_of_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.rank_out_of_bounds(_wh(spark, raw_dir).top_products_monthly)


# Further analyses
def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return approx.approx_monthly_buyers(w.stg_orders, w.stg_customers)


def approx_delivery_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_wh(spark, raw_dir).fact_orders)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return approx.approx_top_products(w.stg_order_items, w.stg_orders)


def approx_value_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_value_quartiles(marts.customer_lifetime(_wh(spark, raw_dir).fact_orders))


def buyer_seller_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return graph.buyer_seller_components(w.fact_order_items, w.stg_customers)


def zip_centroid_refined(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geo.zip_centroid_refined(staging.geolocation_points(_wh(spark, raw_dir).raw.geolocation))


def seller_buyer_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return delivery.seller_buyer_state_flows(w.fact_order_items, w.fact_orders, w.dim_sellers)


def delivery_distance_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return geo.delivery_distance_bands(w.fact_order_items, w.fact_orders, w.dim_sellers, w.dim_customers)


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.monthly_cohort_retention(_wh(spark, raw_dir).fact_orders)


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.payment_mix_monthly(w.stg_order_payments, w.stg_orders)


def headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir).once("fact_orders", "customer_metrics")
    return reports.headline_kpis(spark, w.monthly_sales, w.customer_metrics, w.fact_orders)


def kpi_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir).once("fact_orders", "fact_order_items", *MARTS)
    return reports.kpi_report(w.monthly_sales, w.top_products_monthly, w.category_region_sales,
                              w.customer_metrics, w.seller_performance, w.fact_orders,
                              w.delivery_performance_by_state, sales.segment_top_categories(
                                  w.fact_order_items, w.dim_customers, w.customer_metrics, w.dim_products))


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return delivery.late_delivery_causes(w.fact_orders, w.stg_order_items)


def order_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.order_backlog_daily(_wh(spark, raw_dir).stg_orders)


def seller_statements(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return statements.seller_statements(w.stg_orders, w.stg_order_items, w.stg_order_payments)


def category_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return baskets.category_pairs(w.fact_order_items, w.dim_products)


def seller_concentration_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.seller_concentration_monthly(w.fact_order_items, w.stg_sellers)


def person_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return people.person_address_history(w.stg_orders, w.stg_customers)


def late_review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return wording.late_review_words(w.stg_order_reviews, w.stg_orders)


def promise_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return planning.promise_backtest(star.order_deliveries(w.stg_orders, w.stg_customers))


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return planning.demand_forecast(star.order_deliveries(w.stg_orders, w.stg_customers))


def late_delivery_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Learn from completed orders, store the model, and score later orders from the stored one."""
    from bazaar.session import scratch_dir

    w = _wh(spark, raw_dir)
    orders = star.order_deliveries(w.stg_orders, w.stg_customers)
    model_dir = scratch_dir(spark, "late-risk")
    planning.fit_late_risk(orders).write.parquet(model_dir)
    return planning.late_risk(orders, spark.read.parquet(model_dir))


def delivery_watch(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return monitoring.delivery_watch(star.order_deliveries(w.stg_orders, w.stg_customers))


def data_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each month's raw values with the month before; columns that the files gained or lost are logged."""
    from bazaar.sources.raw import changed_columns

    raw = _wh(spark, raw_dir).raw
    tables = {name: raw[name] for name in dict.fromkeys(["market_orders", *monitoring.WATCHED_TEXTS, *monitoring.WATCHED_NUMBERS])}
    for table in tables:
        for column, change in changed_columns(spark, raw.raw_dir, table, raw.fmt).items():
            log.warning("%s: column %s was %s by the source", table, column, change)
    return monitoring.data_drift(tables)


def freight_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Learn freight from past lines, store the model, and quote later lines from the stored one."""
    from bazaar.session import cut_lineage, scratch_dir

    w = _wh(spark, raw_dir)
    # The parcels are read again by every step of the fit and by the quotes, so they are joined once.
    lines = cut_lineage(freight.parcels(w.fact_order_items, w.dim_products, w.dim_sellers, w.dim_customers))
    model_dir = scratch_dir(spark, "freight")
    freight.fit_freight(lines).write.parquet(model_dir)
    return freight.quote_freight(lines.where(F.col("purchase_date") >= F.lit(freight.HISTORY_END).cast("date")), spark.read.parquet(model_dir))


def regional_hubs(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return hubs.regional_hubs(hubs.orders_by_zip(w.stg_orders, w.dim_customers))


# Loading, building and publishing. Each run writes into a fresh folder under the
# shared checkpoint folder; schedulers call the functions in ``publish`` and
# ``sources.landing`` with their own target folders.
def raw_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.session import scratch_dir
    from bazaar.sources.landing import raw_load as land

    return land(spark, raw_dir, scratch_dir(spark, "raw"))


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.publish import warehouse_build as build
    from bazaar.session import scratch_dir

    return build(spark, raw_dir, scratch_dir(spark, "warehouse"))


def analysis_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.publish import analysis_exports as export
    from bazaar.session import scratch_dir

    return export(_wh(spark, raw_dir).once("fact_orders", "fact_order_items", *MARTS), scratch_dir(spark, "exports"))


def gated_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.publish import gated_refresh as refresh
    from bazaar.session import scratch_dir

    return refresh(spark, raw_dir, scratch_dir(spark, "refresh"))


def warehouse_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.publish import warehouse_tests as tests

    return tests(_wh(spark, raw_dir).once("fact_orders", "fact_order_items", *MARTS))


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.publish import quality_gate as gate

    return gate(_wh(spark, raw_dir).once("fact_orders", "fact_order_items", *MARTS))


def segment_category_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the warehouse, then put the question to the stored tables."""
    from bazaar.plans.publish import warehouse_build as build
    from bazaar.plans.questions import SEGMENT_CATEGORY_INDEX
    from bazaar.session import scratch_dir

    built = scratch_dir(spark, "warehouse")
    build(spark, raw_dir, built)
    return Warehouse.open(spark, built).sql(SEGMENT_CATEGORY_INDEX)


def quarantined_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    from bazaar.plans.quarantine import quarantined_refresh as refresh
    from bazaar.session import scratch_dir

    return refresh(spark, raw_dir, scratch_dir(spark, "refresh"))


def trailing_year_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Different people, sellers and products of the twelve months up to each month, from monthly summaries."""
    from bazaar.plans.reach import Reach
    from bazaar.session import scratch_dir

    w, summaries = _wh(spark, raw_dir), Reach(spark, scratch_dir(spark, "reach"))
    summaries.add(w.fact_orders, w.fact_order_items)
    return summaries.trailing()
