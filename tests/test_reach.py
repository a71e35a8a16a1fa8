"""Distinct counts over months, from summaries, on the marketplace of eight orders."""

import datetime as dt

from bazaar.plans import jobs
from bazaar.plans.reach import Reach
from bazaar.plans.warehouse import Warehouse
from market import write_market


def test_trailing_years_worked_out_by_hand(spark, tmp_path):
    found = [tuple(r) for r in jobs.trailing_year_reach(spark, write_market(spark, str(tmp_path))).orderBy("month_start").collect()]
    month = lambda i: dt.date(2017 + i // 12, i % 12 + 1, 1)
    # Nobody buys from March 2017 to January 2018; then January 2017 and February 2017 leave the year one after the other.
    assert found == [(month(0), 2, 2, 2, 2), *[(month(i), 4, 3, 2, 3) for i in range(1, 12)], (month(12), 2, 2, 2, 2), (month(13), 2, 2, 1, 1)]


def test_summaries_answer_any_span_and_grow_by_month(spark, tmp_path):
    w, reach = Warehouse(spark, write_market(spark, str(tmp_path / "raw"))), Reach(spark, str(tmp_path / "reach"))
    early, late = "purchase_date < '2017-02-01'", "purchase_date >= '2017-02-01'"
    reach.add(w.fact_orders.where(early), w.fact_order_items.where(early))
    first = reach._store.tables()["months"]["parts"]
    assert tuple(reach.span("2017-01-01", "2018-12-01").first()) == (2, 2, 2, 2)
    for _ in range(2):  # adding months again replaces them
        reach.add(w.fact_orders.where(late), w.fact_order_items.where(late))
    assert reach._store.tables()["months"]["parts"]["2017-01"] == first["2017-01"]
    assert tuple(reach.span("2017-01-01", "2018-12-01").first()) == (6, 5, 2, 3)
    assert tuple(reach.span("2017-02-01", "2018-02-01").first()) == (4, 4, 2, 3)
    assert tuple(reach.span("2016-01-01", "2016-02-01").first()) == (0, 0, 0, 0)


def test_no_orders_no_months(spark, tmp_path):
    w, reach = Warehouse(spark, write_market(spark, str(tmp_path / "raw"))), Reach(spark, str(tmp_path / "reach"))
    reach.add(w.fact_orders.limit(0), w.fact_order_items.limit(0))
    assert reach.trailing().count() == 0 and tuple(reach.span("2017-01-01", "2018-01-01").first()) == (0, 0, 0, 0)
