"""Plan shape: no Python evaluation, partial top-n before the shuffle, pruned scans."""

import os

import pytest

from bazaar.plans import jobs
from samples import data_root

PLANNED = ["fact_orders", "monthly_sales", "top_products_monthly", "category_region_sales",
           "seller_performance", "delivery_performance_by_state", "star_revenue", "payment_mix_monthly",
           "approx_delivery_quantiles", "monthly_cohort_retention", "seller_buyer_state_flows"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_top_n_is_trimmed_before_the_shuffle(spark):
    plan = _plan(jobs.top_products_monthly(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark):
    df = jobs.delivery_leg_split(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_reviews" not in plan or "review_comment_message" not in plan


def test_headline_figures_read_no_raw_table_twice(spark):
    """The order fact is computed once; what follows reads that copy and not the raw tables."""
    df = jobs.headline_kpis(spark, os.path.join(data_root(), "sf0.001"))
    assert "FileScan" not in _plan(df) and _plan(df).count("Subquery") <= 8
