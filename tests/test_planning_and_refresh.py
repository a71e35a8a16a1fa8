"""Baskets, seller concentration, addresses, review words, promises, forecasts, late risk and set-aside rows.

All ids, texts and amounts here are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.operators import baskets, people, planning, sales, staging, star, wording
from bazaar.plans import deliveries, quarantine
from bazaar.plans.questions import SEGMENT_CATEGORY_INDEX
from bazaar.sources.raw import  read_raw
from samples import data_root, raw

LINES = "order_id string, product_id string, seller_id string, purchase_date date, order_status string, price decimal(18,2)"


def test_pairs_count_each_basket_once(spark):
    bought = {"o1": "abb", "o2": "abc", "o3": "aa", "o4": "a?"}
    rows = [(o, p, "s", dt.date(2018, 1, 1), "delivered", Decimal(1)) for o, ps in bought.items() for p in ps]
    rows += [("o5", p, "s", dt.date(2018, 1, 1), status, Decimal(1)) for p in "ab" for status in ("canceled", None)]
    products = spark.createDataFrame([(p, p.upper()) for p in "abc"], "product_id string, category string")
    got = {(r.category_a, r.category_b): tuple(r)[2:] for r in baskets.category_pairs(spark.createDataFrame(rows, LINES), products).collect()}
    assert got == {("A", "B"): (2, 1.0, 1.0, 1.0), ("A", "C"): (1, 0.5, 1.0, 1.0), ("B", "C"): (1, 0.5, 1.0, 1.0)}


def test_seller_concentration_restarts_each_month(spark):
    def line(seller, month, price):
        return (f"o{seller}{month}", "p", seller, dt.date(2018, month, 9), "delivered", Decimal(price))
    rows = [line(s, m, p) for m in (1, 3) for s, p in zip("abcd", (50, 30, 15, 5))]
    rows += [line("a", 2, 0), line("b", 2, 0), line("unlisted", 1, 999)]
    sellers = spark.createDataFrame([(s,) for s in "abcd"], "seller_id string")
    got = sales.seller_concentration_monthly(spark.createDataFrame(rows, LINES), sellers, k=2, n_ranges=3).orderBy("month_start").collect()
    full = (4, Decimal(100), Decimal(80), 0.8, 3)
    assert [tuple(r)[1:] for r in got] == [full, (2, Decimal(0), Decimal(0), None, None), full]


def test_return_to_an_address_starts_a_version(spark):
    days = ["2018-01-01", "2018-01-02", "2018-01-03", "2018-01-03", "2018-01-05"]
    zips = ["1001", "01001", "2002", "3003", "1001"]
    orders = staging.stg_orders(raw(spark, "market_orders", [
        {"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": f"{d} 10:00:00"} for i, d in enumerate([*days, days[0]])]))
    customers = staging.stg_customers(raw(spark, "customers", [
        {"customer_id": f"c{i}", "customer_unique_id": "u", "customer_zip_code_prefix": z} for i, z in enumerate(zips)]))
    got = people.person_address_history(orders, customers).orderBy("version").collect()
    assert [(r.zip_code_prefix, r.valid_from.day, r.valid_to and r.valid_to.day, r.orders, r.is_current) for r in got] == [
        ("01001", 1, 3, 2, False), ("02002", 3, 3, 1, False), ("03003", 3, 5, 1, False), ("01001", 5, None, 1, True)]


def _orders(spark, rows):
    names = "order_id customer_state order_status purchased_at delivered_to_customer_at estimated_delivery_at".split()
    typed = [f"cast({n} as {'timestamp_ntz' if n.endswith('_at') else 'string'}) as {n}" for n in names]
    df = spark.createDataFrame([(f"o{i}", *r) for i, r in enumerate(rows)], ", ".join(f"{n} string" for n in names)).selectExpr(*typed)
    buyers = df.selectExpr("order_id as customer_id", "customer_state as state")
    return star.order_deliveries(df.drop("customer_state").withColumn("customer_id", F.col("order_id")), buyers)


def test_words_of_late_reviews(spark):
    orders = _orders(spark, [("SP", "delivered", "2018-01-01", f"2018-01-0{d}", "2018-01-05") for d in (9, 2, 3)])
    texts = ["Não veio!\r\nNÃO, 2x🙂", "nao veio 10", "…"]
    reviews = spark.createDataFrame([(f"o{i}", t) for i, t in enumerate(texts)] + [("o9", "veio")], "order_id string, review_comment_message string")
    got = {r.word: tuple(r)[1:] for r in wording.late_review_words(reviews, orders).collect()}
    assert got == {"não": (1, 0, 1.0, 0.0), "x": (1, 0, 1.0, 0.0), "veio": (1, 1, 1.0, 0.5), "nao": (0, 1, 0.0, 0.5)}


def test_promise_keeps_exactly_the_share(spark):
    past = [("SP", "delivered", "2017-01-01 10:00:00", "2017-01-06 00:00:00", "2017-01-20")] * 19
    past += [("SP", "delivered", "2017-01-01 10:00:00", "2017-01-06 00:00:01", "2017-01-20")]
    later = [(s, "delivered", "2018-01-01 10:00:00", f"2018-01-{d} 09:00:00", "2018-01-11") for s, d in (("SP", "05"), ("SP", "12"), (None, "03"))]
    got = {r.customer_state: tuple(r)[1:] for r in planning.promise_backtest(_orders(spark, past + later)).collect()}
    assert got == {"SP": (20, 5, 2, 10.0, 0.5, 0.5), None: (0, None, 1, 10.0, 0.0, None)}


def test_forecast_ignores_later_orders(spark):
    def sold(state, month, n):
        return [(state, "shipped", f"2018-{month:02}-15", None, None)] * n
    history = sold("SP", 3, 6) + sold("SP", 4, 6) + sold("RJ", 5, 6) + sold(None, 5, 3)
    history += [("AC", "shipped", "2016-10-01", None, None), ("RJ", "canceled", "2018-05-01", None, None)]
    read = lambda rows: sorted(tuple(r) for r in planning.demand_forecast(_orders(spark, rows)).collect())
    got = read(history)
    assert got == read(history + sold("RJ", 6, 50) + sold("MG", 7, 5))
    assert [(s, f) for m, s, f in got if m == dt.date(2018, 8, 1)] == [("AC", 0.0), ("RJ", 2.0), ("SP", 4.0)] and len(got) == 9


def test_late_risk_ranks_held_out_orders(spark):
    src = os.path.join(data_root(), "sf0.01")
    orders = star.order_deliveries(staging.stg_orders(read_raw(spark, src, "market_orders")), staging.stg_customers(read_raw(spark, src, "customers")))
    model = planning.fit_late_risk(orders).cache()
    scored = planning.late_risk(orders, model)
    known = scored.join(orders.where("order_status = 'delivered' and is_late is not null"), "order_id").select("late_risk", "is_late").collect()
    late, punctual = ([r.late_risk for r in known if r.is_late == k] for k in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in late for b in punctual) > 0.6 * len(late) * len(punctual)
    expected = sum(r.late_risk for r in known) / sum(r.is_late for r in known)  # late months cluster, so only roughly
    assert 0.3 < expected < 3
    assert scored.where(~F.col("late_risk").between(0, 1) | F.col("late_risk").isNull()).count() == 0
    other = _orders(spark, [(None, "created", "2018-02-01", None, "2018-02-10"), ("XX", None, "2018-02-01", None, "2018-02-01")])
    assert all(0 < r.late_risk <= 1 for r in planning.late_risk(other, model).collect())
    assert {r.late_risk for r in planning.late_risk(other, model.limit(0)).collect()} == {0.5}


def test_segment_shares_add_up(spark):
    spark.createDataFrame([("c1", "p1", 3), ("c1", "p2", 1), ("c2", "p2", 4), ("c9", "p1", 9)], "customer_id string, product_id string, price int").createOrReplaceTempView("fact_order_items")
    spark.createDataFrame([("c1", "u1"), ("c2", "u2")], "customer_id string, customer_unique_id string").createOrReplaceTempView("dim_customers")
    spark.createDataFrame([("u1", "gold"), ("u2", "lapsed")], "customer_unique_id string, customer_segment string").createOrReplaceTempView("customer_metrics")
    spark.createDataFrame([("p1", "a"), ("p2", "b")], "product_id string, category string").createOrReplaceTempView("dim_products")
    got = {(r.customer_segment, r.category): tuple(r)[2:] for r in spark.sql(SEGMENT_CATEGORY_INDEX).collect()}
    assert got == {("gold", "a"): (Decimal(3), 0.75, 0.375, 2.0), ("gold", "b"): (Decimal(1), 0.25, 0.625, 0.4),
                   ("lapsed", "b"): (Decimal(4), 1.0, 0.625, 1.6)}


def test_first_fitting_reason(spark):
    reason = lambda df, key: {r[key]: r.reason for r in df.collect()}
    customers = quarantine.judge_customers(raw(spark, "customers", [
        {"customer_id": "c1", "customer_state": " sp"}, {"customer_id": "c2"}, {"customer_id": "c3", "customer_state": "SPX"}]))
    assert reason(customers, "customer_id") == {"c1": "kept", "c2": "no_state", "c3": "no_state"}
    good = {"customer_id": "c1", "order_status": " Delivered", "order_purchase_timestamp": "2018-01-01 10:00:00"}
    changes = [{}, {"customer_id": "c2", "order_status": None}, {"order_status": None}, {"order_status": "returned"},
               {"order_purchase_timestamp": "2019-01-01 00:00:00"}, {"order_delivered_customer_date": "2018-01-01 09:00:00"},
               {"order_delivered_customer_date": "2018-09-08 23:00:00"}, {"order_delivered_customer_date": "2018-09-09 00:00:00"}]
    orders = quarantine.judge_orders(raw(spark, "market_orders", [{**good, **c, "order_id": str(i)} for i, c in enumerate(changes)]),
                                     customers.where("reason = 'kept'"))
    assert [r.reason for r in orders.orderBy("order_id").collect()] == [
        "kept", "no_buyer", "bad_status", "bad_status", "off_calendar", "bad_delivery", "kept", "bad_delivery"]
    line = {"order_id": "0", "product_id": "p", "seller_id": "s", "price": "1.00", "freight_value": "0.00"}
    changes = [{}, {}, {"order_id": "1"}, {"product_id": "q"}, {"seller_id": None}, {"price": "0.00"}, {"freight_value": "-0.01"}]
    items = quarantine.judge_items(raw(spark, "order_items", [{**line, **c, "order_item_id": str(max(i, 1))} for i, c in enumerate(changes)]),
                                   orders.where("reason = 'kept'"), raw(spark, "products", [{"product_id": "p"}]), raw(spark, "sellers", [{"seller_id": "s"}]))
    assert sorted(r.reason for r in items.collect()) == ["bad_price", "bad_price", "kept", "no_order", "no_product", "no_seller", "repeat"]


def test_exports_are_published_from_kept_rows(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    (tmp_path / "judged" / "customers" / "reason=old").mkdir(parents=True)  # left by an earlier run, and replaced
    counts = quarantine.quarantined_refresh(spark, src, str(tmp_path)).groupBy("table_name").agg(F.sum("rows")).collect()
    assert {t: n for t, n in counts} == {t: read_raw(spark, src, t).count() for t in
                                         ("customers", "market_orders", "order_items", "order_payments", "order_reviews")}
    assert (tmp_path / "exports" / "kpis").exists()


def test_changed_orders(spark):
    fact = lambda rows: spark.createDataFrame([(o, dt.date(2018, m, 3), v, Decimal(1)) for o, m, v in rows],
                                              "order_id string, purchase_date date, review_score int, order_total_value decimal(18,2)")
    before, after = [("a", 1, None), ("b", 1, None), ("c", 1, 5)], [("a", 1, None), ("b", 1, 4), ("c", 1, 5), ("d", 2, 1)]
    got = deliveries.changed_orders_monthly(fact(before), fact(after)).orderBy("month_start").collect()
    assert [(r.orders, r.added, r.revised, r.total_value) for r in got] == [(3, 0, 1, Decimal(3)), (1, 1, 0, Decimal(1))]
