"""Every analysis on the marketplace of eight orders, with figures worked out by hand from its table."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from bazaar.operators import sales, statements
from bazaar.plans import jobs
from bazaar.plans.publish import warehouse_build
from bazaar.plans.warehouse import STORED, Warehouse
from market import rows, write_market

JAN, FEB, LATER = "2017-01-01", "2017-02-01", "2018-02-01"
BY_MONTH = [
    (JAN, 2, 2, 3, 250, 35, 285, 142.5, 3, 0.5),
    (FEB, 2, 2, 2, 130, 18, 148, 74, 4, 0),
    (LATER, 2, 2, 2, 100, 10, 110, 55, 2, 0.5),  # o7 has no lines but counts as an order; o8 has no status and doesn't
]
TOP_PRODUCTS = [
    (JAN, "p1", "beauty", 2, 2, 200, 30, 1), (JAN, "p2", "toys", 1, 1, 50, 5, 2), (FEB, "p1", "beauty", 1, 1, 100, 15, 1),
    (FEB, "p3", "unknown", 1, 1, 30, 3, 2), (LATER, "p2", "toys", 2, 1, 100, 10, 1)]
BY_STATE = {
    "SP": ("SP", 2, 20, 17.5, 0.5, 10, 3, 16.5, 17.5, 3), "RJ": ("RJ", 1, 10, 20, 0, None, 2, 8, 15, 4), None: (None, 1, 4, 2, 1, 2, 0, 4, 10, 2)}

EXPECTED = {
    "stg_sellers": [("s1", "01001", "sao paulo", "SP"), ("s2", "20000", "rio", "RJ"), ("s3", "30000", "betim", "MG")],
    "dim_sellers": [("s1", "01001", "sao paulo", "SP", -23.6, -46.6), ("s2", "20000", "rio", "RJ", -22.9, -43.2), ("s3", "30000", "betim", "MG", None, None)],
    "dim_products": [("p1", "beauty", "beleza", *[None] * 5), ("p2", "toys", "brinquedos", *[None] * 5), ("p3", "unknown", None, *[None] * 5)],
    "dim_customers": [(c, u, *place) for c, u, place in [
        (c, u, {"SP": ("01001", "somewhere", "SP", -23.6, -46.6), "RJ": ("20000", "somewhere", "RJ", -22.9, -43.2)}.get(s, ("99999", "somewhere", None, None, None)))
        for c, u, s in zip("c1 c2 c3 c4 c5 c6 c7 c8".split(), "u1 u2 u3 u4 u1 u5 u6 u7".split(), ["SP", "SP", "RJ", "RJ", "SP", None, "RJ", "SP"])]],
    "fact_order_items": [(o, n, o.replace("o", "c"), p, s, day, status, "2017-01-13 12:00:00", price, freight, price + freight) for o, n, p, s, day, status, price, freight in [
        ("o1", 1, "p1", "s1", "2017-01-10", "delivered", 100, 10), ("o2", 1, "p2", "s1", "2017-01-15", "delivered", 50, 5),
        ("o2", 2, "p1", "s2", "2017-01-15", "delivered", 100, 20), ("o3", 1, "p1", "s1", "2017-02-01", "delivered", 100, 15),
        ("o4", 1, "p2", "s2", "2017-02-05", "canceled", 70, 7), ("o5", 1, "p3", "s2", "2017-02-20", "shipped", 30, 3),
        ("o6", 1, "p2", "s1", "2018-02-02", "delivered", 50, 5), ("o6", 2, "p2", "s1", "2018-02-02", "delivered", 50, 5),
        ("o8", 1, "p1", "s1", "2018-03-01", None, 100, 10)]],
    "monthly_sales": BY_MONTH,
    "monthly_trend": BY_MONTH,
    "top_products_monthly": TOP_PRODUCTS,
    "top_products_listing": TOP_PRODUCTS,
    "category_region_sales": [(JAN, "beauty", "SP", 2, 2, 200), (JAN, "toys", "SP", 1, 1, 50), (FEB, "beauty", "RJ", 1, 1, 100),
                              (FEB, "unknown", "SP", 1, 1, 30), (LATER, "toys", None, 2, 1, 100)],
    # Of five people, the first quarter has two; equal order counts go by person.
    "customer_metrics": [
        ("u1", "SP", 2, 143, 130, 71.5, "2017-01-10", "2017-02-20", 5, 355, 2, 4, 3, "silver"),
        ("u2", "SP", 1, 175, 150, 175, "2017-01-15", "2017-01-15", 1, 391, 1, 1, 4, "lapsed"),
        ("u3", "RJ", 1, 115, 100, 115, "2017-02-01", "2017-02-01", 4, 374, 1, 1, 2, "lapsed"),
        ("u5", None, 1, 110, 100, 110, "2018-02-02", "2018-02-02", 2, 8, 3, 2, 1, "standard"),
        ("u6", "RJ", 1, 0, 0, 0, "2018-02-10", "2018-02-10", None, 0, 4, 3, 1, "standard")],
    "seller_performance": [("s1", "SP", "sao paulo", 5, 4, 350, 2, 1.6, 0.6, 2.8), ("s2", "RJ", "rio", 2, 2, 130, 2, 4, 1, 1), ("s3", "MG", "betim", *[None] * 7)],
    "delivery_performance_by_state": list(BY_STATE.values()),
    "delivery_state_ranking": [(i + 1, *BY_STATE[s]) for i, s in enumerate(["SP", "RJ", None])],
    "delivery_state_extremes": [("slowest", 1, "SP", 20), ("slowest", 2, "RJ", 10), ("slowest", 3, None, 4), ("fastest", 1, None, 4), ("fastest", 2, "RJ", 10),
                                ("fastest", 3, "SP", 20), ("most_late", 1, None, 1), ("most_late", 2, "SP", 0.5), ("most_late", 3, "RJ", 0)],
    "peak_month": [("2017-01", 285)],
    "revenue_by_year": [(2017, 433), (2018, 110)],
    "seasonality": [(1, 285, 1, True), (2, 129, 2, False)],
    "product_persistence": [("p1", "beauty", 2, False), ("p2", "toys", 2, False), ("p3", "unknown", 1, False)],
    "top_product_categories": [("beauty", 300, 1), ("toys", 150, 2), ("unknown", 30, 3)],
    "category_revenue": [("beauty", 300, 1), ("toys", 150, 2), ("unknown", 30, 3)],
    "state_revenue_share": [("SP", 280, 280 / 380, 1), ("RJ", 100, 100 / 380, 2)],
    "category_state_pivot": [("beauty", "SP", 200), ("beauty", "RJ", 100), ("toys", "SP", 50), ("toys", "RJ", 0), ("unknown", "SP", 30), ("unknown", "RJ", 0)],
    "pivot_state_totals": [("SP", 280), ("RJ", 100)],
    "segment_summary": [("lapsed", 2, 290, 145, 1, 290 / 543, 0.4), ("silver", 1, 143, 143, 2, 143 / 543, 0.2), ("standard", 2, 110, 55, 1, 110 / 543, 0.4)],
    "repeat_customer_rate": [(5, 1, 0.2)],
    "segment_contribution": [("gold", 0, 0)],
    "segment_top_states": [],
    "segment_top_categories": [],
    "seller_pareto": [(1, "s1", "SP", "sao paulo", 5, 4, 350, 350 / 480), (2, "s2", "RJ", "rio", 2, 2, 130, 1)],
    "sellers_for_share": [(2, 2)],
    "top_seller_labels": [(1, "s1", 350, "sao paulo (SP)"), (2, "s2", 130, "rio (RJ)")],
    "star_revenue": [(JAN, "beauty", "SP", 200), (JAN, "toys", "SP", 50), (FEB, "beauty", "RJ", 100), (FEB, "toys", "RJ", 70), (FEB, "unknown", "SP", 30),
                     (LATER, "toys", None, 100), ("2018-03-01", "beauty", "SP", 100)],  # lines of every status
    "national_delivery": [(13.5, 4, 0.5)],
    "delivery_leg_split": [(0.4, 1.8, 11.25)],
    "review_by_lateness": [(False, 2, 4.5, -7.5), (True, 2, 1.5, 6)],
    "volume_vs_late_rate": [(JAN, 2, 50), (FEB, 2, 0), (LATER, 2, 50)],
    "worst_late_month": [("2017-01", 0.5)],  # the earlier of two equal months
    "promise_gap": [(15, 13.5, 1.5)],
    "late_states": [(None, 1, 4, 10, 1), ("SP", 2, 20, 17.5, 0.5), ("RJ", 1, 10, 15, 0)],
    "headline_kpis": [("2017-01", 285, 0.2, 0, 0, 13.5, 0.5, 1.8, 11.25)],
    "delivered_without_date": [("o7", "delivered", "2018-02-10 12:00:00")],
    "delivery_before_purchase": [],
    "negative_order_values": [],
    "payment_mismatches": [("o7", 0, 10, 10)],
    "rank_out_of_bounds": [],
    "accepted_value_violations": [],
    "seller_buyer_state_flows": [("RJ", "SP", 2, 2, 130, 11.5, 30), ("SP", "RJ", 1, 1, 100, 15, 10), ("SP", "SP", 2, 2, 150, 7.5, 20), ("SP", None, 2, 1, 100, 5, 4)],
    "delivery_distance_bands": [(0, 2, 7.5, 20, 0.5), (100, 2, 17.5, 20, 0.5)],
    "monthly_cohort_retention": [(JAN, 0, 2, 2, 1), (JAN, 1, 1, 2, 0.5), (FEB, 0, 1, 1, 1), (LATER, 0, 2, 2, 1)],
    "payment_mix_monthly": [(JAN, "boleto", 1, 1, 175, 1, 175 / 285), (JAN, "credit_card", 1, 1, 110, 1, 110 / 285), (FEB, "credit_card", 2, 2, 148, 1, 1),
                            (LATER, "credit_card", 2, 2, 70, 1, 70 / 120), (LATER, "voucher", 1, 1, 50, 1, 50 / 120)],
    "seller_concentration_monthly": [(JAN, 2, 250, 250, 1, 2), (FEB, 2, 130, 130, 1, 2), (LATER, 1, 100, 100, 1, 1)],
    "category_pairs": [("beauty", "toys", 1, 1, 1, 1)],
    # All lines were due on 2017-01-13. o2 left 7 days late and came 10.5 days late; o6 left more than a year late.
    "late_delivery_causes": [("SP", "both", 1, 1, 10.5), (None, "seller", 1, 1, 2.5)],
    "seller_statements": [(JAN, "s1", 2, 165, 165), (JAN, "s2", 1, 120, 120), (FEB, "s1", 1, 115, 115), (LATER, "s1", 1, 110, 110)],
}
#: Analyses that always give one row.
ONE_ROW = {"repeat_customer_rate", "segment_contribution", "sellers_for_share", "national_delivery", "delivery_leg_split", "promise_gap", "headline_kpis"}


def plain(value):
    if isinstance(value, dt.date):
        return str(value)
    return round(float(value), 9) if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool) else value


def results(spark, source, names):
    """The rows of each analysis, several at a time."""
    with ThreadPoolExecutor(8) as pool:
        found = pool.map(lambda name: getattr(jobs, name)(spark, source).collect(), names)
        return {name: sorted((tuple(plain(v) for v in row) for row in part), key=str) for name, part in zip(names, found)}


def opened(spark, built, raw_dir):
    """A built warehouse whose staging tables can be computed too."""
    w = Warehouse.open(spark, built)
    return Warehouse.of_tables(spark, {name: w.table(name) for name in STORED}, raw_dir)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The marketplace's warehouse, built and opened again."""
    folder = tmp_path_factory.mktemp("market")
    raw_dir, built = write_market(spark, str(folder / "raw")), str(folder / "built")
    counts = {r.table_name: r.rows for r in warehouse_build(spark, raw_dir, built).collect()}
    w = opened(spark, built, raw_dir)
    assert counts == {name: w.table(name).count() for name in STORED}
    return w


def test_figures_worked_out_by_hand(spark, stored):
    found = results(spark, stored, EXPECTED)
    expected = {name: sorted((tuple(plain(v) for v in row) for row in part), key=str) for name, part in EXPECTED.items()}
    assert {n: found[n] for n in EXPECTED if found[n] != expected[n]} == {}


def test_figures_of_one_segment(stored):
    people, total = stored.customer_metrics, Decimal(143) / Decimal(543)
    share = sales.segment_contribution(people, "silver").first()
    assert (share.customers, round(share.value_share, 9)) == (1, round(float(total), 9))
    assert [tuple(r) for r in sales.segment_top_states(people, "lapsed").collect()] == [("RJ", 1, 0.5), ("SP", 1, 0.5)]
    spent = sales.segment_top_categories(stored.fact_order_items, stored.dim_customers, people, stored.dim_products, "lapsed").collect()
    assert sorted(tuple(r) for r in spent) == [("beauty", Decimal(200), 2), ("toys", Decimal(50), 1)]


def test_checks_find_each_fault(spark, stored):
    nulls = {(r.table_name, r.column_name): (r.rows, r.null_rows) for r in jobs.not_null_violations(spark, stored).collect() if not r.passed}
    assert nulls == {("stg_customers", "state"): (8, 1)}
    ranges = {r.rule: (r.checked, r.violations) for r in jobs.range_violations(spark, stored).collect() if not r.passed}
    assert ranges == {"delivery_date_present": (8, 4)}
    assert tuple(jobs.row_count_check(spark, stored).first())[:2] == ("fact_orders", 8)
    assert all(r.passed for check in (jobs.unique_violations, jobs.orphan_references) for r in check(spark, stored).collect())


def test_checks_of_a_spoiled_marketplace(spark, tmp_path):
    """Faults put in on purpose: each is found once, and by its own check."""
    given = rows()
    orders, items = given["market_orders"], given["order_items"]
    orders[0] |= {"order_delivered_customer_date": "2017-01-09 12:00:00"}
    orders[1] |= {"order_status": "returned", "customer_id": "nobody"}
    items[0] |= {"price": "-100.00"}
    items.append(items[3] | {"seller_id": "unknown"})
    source = write_market(spark, str(tmp_path), {"market_orders": orders, "order_items": items})
    names = ["delivery_before_purchase", "negative_order_values", "accepted_value_violations", "orphan_references", "unique_violations", "range_violations"]
    found = results(spark, source, names)
    assert [r[0] for r in found["delivery_before_purchase"]] == ["o1"] == [r[0] for r in found["negative_order_values"]]
    assert found["accepted_value_violations"] == [("stg_orders", "order_status", "returned", 1)]
    assert [r for r in found["orphan_references"] if not r[-1]] == [
        ("stg_order_items.seller_id", "stg_sellers.seller_id", 1, 1, False), ("stg_orders.customer_id", "stg_customers.customer_id", 1, 1, False)]
    assert [r for r in found["unique_violations"] if not r[-1]] == [("stg_order_items", "order_id,order_item_id", 1, 2, False)]
    assert {"price_positive", "order_total_nonneg"} <= {r[0] for r in found["range_violations"] if r[2] > 0}


def test_an_empty_marketplace_has_empty_figures(spark, tmp_path):
    source = write_market(spark, str(tmp_path / "raw"), {table: [] for table in rows()})
    warehouse_build(spark, source, str(tmp_path / "built"))
    found = results(spark, opened(spark, str(tmp_path / "built"), source), EXPECTED)
    assert {n: len(found[n]) for n in EXPECTED if len(found[n]) != (n in ONE_ROW)} == {}


def test_backlog_equals_looking_at_every_order_every_day(spark, stored):
    found = {str(r.day): tuple(r)[1:] for r in jobs.order_backlog_daily(spark, stored).collect()}
    orders = [o for o in rows()["market_orders"] if o["order_id"] not in ("o4", "o7", "o8")]  # canceled, delivered without a date, no status
    day = dt.date(2017, 1, 10)
    assert len(found) == (dt.date(2018, 2, 2) - day).days + 1
    while str(day) in found:
        passed = lambda order, name: order[name] is not None and order[name][:10] <= str(day)
        counts = [0, 0, 0, 0]
        for order in (o for o in orders if passed(o, "order_purchase_timestamp") and not passed(o, "order_delivered_customer_date")):
            counts[2 if passed(order, "order_delivered_carrier_date") else 1 if passed(order, "order_approved_at") else 0] += 1
            counts[3] += passed(order, "order_estimated_delivery_date")
        assert found[str(day)] == tuple(counts), day
        day += dt.timedelta(1)
    assert day == dt.date(2018, 2, 3)


def test_left_over_cents_go_to_the_largest_remainders(spark):
    orders = spark.createDataFrame([("a", "delivered", dt.datetime(2018, 1, 2)), ("b", "delivered", dt.datetime(2018, 1, 3))],
                                   "order_id string, order_status string, purchased_at timestamp_ntz")
    lines = [("a", 1, "s3", 10), ("a", 2, "s1", 10), ("a", 3, "s2", 10), ("a", 3, "s2", 10), ("b", 1, "s1", 0)]
    items = spark.createDataFrame([(o, n, s, Decimal(p), Decimal(0)) for o, n, s, p in lines],
                                  "order_id string, order_item_id int, seller_id string, price decimal(18,2), freight_value decimal(18,2)")
    paid = spark.createDataFrame([("a", 1, Decimal("50.00")), ("a", 1, Decimal("50.00")), ("a", 2, Decimal("50.01"))],
                                 "order_id string, payment_sequential int, payment_value decimal(18,2)")
    found = {r.seller_id: r.received for r in statements.seller_statements(orders, items, paid).collect()}
    assert found == {"s1": Decimal("33.34"), "s2": Decimal("33.34"), "s3": Decimal("33.33")}
