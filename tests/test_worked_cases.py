"""Hand-worked cases for the cleaning, fact, mart, analysis and check operators.

All ids, names and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.operators import marts, quality, sales, staging, star
from samples import raw


def test_customer_cleaning(spark):
    df = raw(spark, "customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "1001",
         "customer_city": " Sao Paulo ", "customer_state": " sp"},
        {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": "123456",
         "customer_city": "SÃO PAULO", "customer_state": None},
    ])
    got = {r.customer_id: r for r in staging.stg_customers(df).collect()}
    assert (got["c1"].zip_code_prefix, got["c1"].city, got["c1"].state) == ("01001", "sao paulo", "SP")
    assert (got["c2"].zip_code_prefix, got["c2"].city, got["c2"].state) == ("12345", "são paulo", None)


def test_bad_timestamp_fails(spark):
    df = raw(spark, "market_orders", [{"order_id": "o1", "customer_id": "c1",
                                       "order_purchase_timestamp": "not a date",
                                       "order_estimated_delivery_date": "2018-01-01 00:00:00"}])
    with pytest.raises(Exception):
        staging.stg_orders(df).collect()


def test_review_pick(spark):
    def r(rid, answered):
        return {"review_id": rid, "order_id": "o1", "review_score": "3",
                "review_creation_date": "2018-01-01 00:00:00", "review_answer_timestamp": answered}
    df = raw(spark, "order_reviews", [r("a", "2018-01-01 10:00:00"), r("c", "2018-01-02 10:00:00"),
                                      r("b", "2018-01-02 10:00:00"), r("d", None), r("b", "2018-01-02 10:00:00")])
    got = staging.stg_order_reviews(df).collect()
    assert [x.review_id for x in got] == ["b"]


def test_centroid_box_and_repeats(spark):
    def p(lat, lng):
        return {"geolocation_zip_code_prefix": "1001", "geolocation_lat": str(lat),
                "geolocation_lng": str(lng), "geolocation_city": "x", "geolocation_state": " sp"}
    df = raw(spark, "geolocation", [p(-10, -50), p(-10, -50), p(-34, -74), p(40, -50)])
    row = staging.stg_geolocation(df).collect()[0]
    assert (row.zip_code_prefix, row.lat, row.lng, row.state, row.sample_count) == ("01001", -18.0, -58.0, "SP", 3)


def test_products_translation_and_volume(spark):
    prods = raw(spark, "products", [
        {"product_id": "p1", "product_category_name": "beleza", "product_length_cm": "2",
         "product_height_cm": "3", "product_width_cm": "4"},
        {"product_id": "p2", "product_category_name": "sem_traducao", "product_length_cm": None,
         "product_height_cm": "3", "product_width_cm": "4"},
        {"product_id": "p3", "product_category_name": None},
    ])
    tr = raw(spark, "product_category_translation", [
        {"product_category_name": "beleza", "product_category_name_english": "beauty"}])
    got = {r.product_id: r for r in staging.stg_products(prods, tr).collect()}
    assert got["p1"].category == "beauty" and got["p1"].product_volume_cm3 == 24.0
    assert got["p2"].category == "sem_traducao" and got["p2"].product_volume_cm3 is None
    assert got["p3"].category == "unknown"


def _orders(spark, rows):
    base = {"customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2018-01-01 23:59:00",
            "order_estimated_delivery_date": "2018-01-02 00:00:00"}
    return staging.stg_orders(raw(spark, "market_orders", [{**base, **r} for r in rows]))


def test_fact_orders_totals_and_lateness(spark):
    orders = _orders(spark, [
        {"order_id": "o1", "order_delivered_customer_date": "2018-01-02 00:01:00"},
        {"order_id": "o2", "order_status": "shipped"},
        {"order_id": "o3", "order_delivered_customer_date": "2018-01-05 00:00:00",
         "order_estimated_delivery_date": None},
    ])
    customers = staging.stg_customers(raw(spark, "customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"}]))
    items = staging.stg_order_items(raw(spark, "order_items", [
        {"order_id": "o1", "order_item_id": "1", "price": "10.00", "freight_value": "20.00"},
        {"order_id": "o1", "order_item_id": "2", "price": "2.00", "freight_value": "3.00"}]))
    pays = staging.stg_order_payments(raw(spark, "order_payments", [
        {"order_id": "o1", "payment_sequential": "1", "payment_type": "voucher", "payment_installments": "1",
         "payment_value": "30.00"},
        {"order_id": "o1", "payment_sequential": "2", "payment_type": "BOLETO ", "payment_installments": "1",
         "payment_value": "5.00"}]))
    reviews = staging.stg_order_reviews(raw(spark, "order_reviews", []))
    got = {r.order_id: r for r in star.fact_orders(orders, customers, items, pays, reviews).collect()}
    o1 = got["o1"]
    assert (o1.item_count, o1.gross_merchandise_value, o1.freight_value, o1.order_total_value) == (
        2, Decimal("12.00"), Decimal("23.00"), Decimal("35.00"))
    assert (o1.payment_value, o1.primary_payment_type) == (Decimal("35.00"), "boleto")
    assert (o1.actual_delivery_days, o1.is_late, o1.delivery_delay_days) == (1, True, 0)
    o2 = got["o2"]
    assert (o2.item_count, o2.order_total_value, o2.payment_value, o2.is_late) == (0, Decimal("0.00"), None, None)
    assert got["o3"].is_late is False


def _fact(spark, rows):
    schema = ("order_id string, customer_unique_id string, customer_state string, order_status string, "
              "purchase_date date, order_total_value decimal(18,2), gross_merchandise_value decimal(18,2), "
              "review_score int")
    return spark.createDataFrame(rows, schema)


def test_customer_segments_worked_example(spark):
    values = [80, 10, 50, 20, 30, 60, 70, 40]
    rows = []
    for i, v in enumerate(values):
        day = dt.date(2018, 1, 1) + dt.timedelta(days=10 * i)
        rows.append((f"o{i}", f"u{i}", "SP", "delivered", day, Decimal(v), Decimal(v), 5))
    # The fourth person has a second order on the same day, splitting the value.
    rows[3] = ("o3", "u3", "SP", "delivered", dt.date(2018, 1, 31), Decimal(10), Decimal(10), 5)
    rows.append(("o3b", "u3", "SP", "delivered", dt.date(2018, 1, 31), Decimal(10), Decimal(10), 5))
    got = {r.customer_unique_id: r.customer_segment for r in
           marts.customer_metrics(_fact(spark, rows), n_ranges=3).collect()}
    assert [got[f"u{i}"] for i in range(8)] == [
        "lapsed", "lapsed", "silver", "repeat", "standard", "silver", "gold", "standard"]


def test_six_people_tiles(spark):
    rows = [(f"o{i}", f"u{i}", "SP", "delivered", dt.date(2018, 1, 1), Decimal(i + 1), Decimal(i + 1), None)
            for i in range(6)]
    got = sorted((r.lifetime_value, r.m_score) for r in marts.customer_metrics(_fact(spark, rows)).collect())
    assert [m for _, m in got] == [1, 1, 2, 2, 3, 4]


def test_sellers_for_share_landing_exactly(spark):
    sp = spark.createDataFrame([(f"s{i}", Decimal(v)) for i, v in enumerate([50, 30, 15, 5])]
                               + [("s9", None)], "seller_id string, revenue decimal(18,2)")
    row = sales.sellers_for_share(sp, n_ranges=2).collect()[0]
    assert (row.sellers_needed, row.seller_count) == (3, 4)


def test_top_products_rank_ties(spark):
    lines = []
    for pid, price, units in [("p1", "100.00", 1), ("p2", "50.00", 2), ("p3", "18.00", 5)]:
        for u in range(units):
            lines.append((f"o-{pid}-{u}", pid, dt.date(2018, 1, 5), "delivered", Decimal(price), Decimal("0")))
    fi = spark.createDataFrame(lines, "order_id string, product_id string, purchase_date date, "
                                      "order_status string, price decimal(18,2), freight_value decimal(18,2)")
    products = spark.createDataFrame([("p1", "a")], "product_id string, category string")
    got = marts.top_products_monthly(fi, products, n=2).orderBy("revenue_rank").collect()
    assert [(r.product_id, r.revenue_rank, r.category) for r in got] == [("p2", 1, None), ("p1", 2, "a")]


def test_payment_mismatch_tolerance(spark):
    fo = spark.createDataFrame(
        [("o1", "delivered", Decimal("10.00"), Decimal("11.00")),
         ("o2", "delivered", Decimal("10.00"), Decimal("11.01")),
         ("o3", "delivered", Decimal("10.00"), None),
         ("o4", "shipped", Decimal("10.00"), Decimal("50.00"))],
        "order_id string, order_status string, order_total_value decimal(18,2), payment_value decimal(18,2)")
    got = quality.payment_mismatches(fo).collect()
    assert [(r.order_id, r.difference) for r in got] == [("o2", Decimal("1.01"))]


def test_not_null_rule_and_fraction(spark):
    df = spark.range(100).select(F.when(F.col("id") < 5, None).otherwise(F.col("id")).alias("x"))
    rules = [quality.RangeRule("present", "t", F.col("x").isNotNull(), F.lit(True), 0.95)]
    assert quality.range_violations({"t": df}, rules).collect()[0].passed is True
    df6 = spark.range(100).select(F.when(F.col("id") < 6, None).otherwise(F.col("id")).alias("x"))
    assert quality.range_violations({"t": df6}, rules).collect()[0].passed is False


def test_unique_and_orphans_catch_planted_defects(spark):
    child = spark.createDataFrame([("o1", 1), ("o1", 1), ("o2", 1), (None, 2)], "order_id string, n int")
    parent = spark.createDataFrame([("o1",)], "order_id string")
    tables = {"child": child, "parent": parent}
    uq = quality.unique_violations(tables, (("child", ("order_id",)),)).collect()[0]
    assert (uq.repeated_keys, uq.repeated_rows, uq.passed) == (1, 2, False)
    orph = quality.orphan_references(tables, (("child", "order_id", "parent", "order_id"),)).collect()[0]
    assert (orph.orphan_rows, orph.orphan_values, orph.passed) == (1, 1, False)
