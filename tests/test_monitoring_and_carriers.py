"""Delivery alerts, drift of raw data, freight quotes and carrier hubs. All rows are made up for the tests."""

import datetime as dt
from itertools import product
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import freight, hubs, monitoring
from bazaar.sources.raw import RAW_COLUMNS, changed_columns
from samples import raw


def test_chance_equals_the_sum_of_all_terms(spark):
    cases = [(k, n, p) for n, p in product((1, 2, 7, 60, 400), (0.002, 0.3, 0.5, 0.97)) for k in {0, 1, n // 3, n // 2, n - 1, n}]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for r in df.select("*", monitoring.chance_of_at_least(F.col("k"), F.col("n"), F.col("p")).alias("got")).collect():
        exact = sum(comb(r.n, i) * r.p ** i * (1 - r.p) ** (r.n - i) for i in range(r.k, r.n + 1))
        if r.k > r.n * r.p:
            assert r.got == pytest.approx(exact, rel=1e-8)
        else:
            assert r.got == 1 and exact > 0.4


def test_alerts_compare_with_the_half_year_before(spark):
    def arrived(month, orders, late, state="SP", status="delivered"):
        return [(state, status, f"{month}-15 10:00:00", i < late) for i in range(orders)]
    rows = [*arrived("2017-01", 50, 50), *arrived("2017-08", 98, 0), *arrived("2017-09", 10, 2), *arrived("2017-10", 10, 0),
            *arrived("2017-09", 5, 5, state=None), *arrived("2017-09", 5, 5, status="shipped"), ("SP", "delivered", None, None)]
    orders = spark.createDataFrame(rows, "customer_state string, order_status string, at string, is_late boolean").selectExpr(
        "*", "cast(at as timestamp_ntz) delivered_to_customer_at")
    got = {r.month_start.month: tuple(r)[2:] for r in monitoring.delivery_watch(orders).collect()}
    assert got == {1: (50, 50, 1.0, 0.5, True), 8: (98, 0, 0.0, 0.5, False), 9: (10, 2, 0.2, 0.01, False), 10: (10, 0, 0.0, 3 / 110, False)}
    again = monitoring.delivery_watch(orders.unionByName(orders.where("is_late and at like '2017-09%'"))).where("month_start = '2017-09-01'").first()
    assert (again.late_orders, again.alert) == (4, True)
    assert monitoring.delivery_watch(orders.limit(0)).count() == 0


def _watched(spark, orders, lines=(), paid=(), reviews=()):
    return monitoring.data_drift({
        "market_orders": raw(spark, "market_orders", [{"order_id": o, "order_status": s, "order_purchase_timestamp": t} for o, s, t in orders]),
        "order_items": raw(spark, "order_items", [{"order_id": o, "price": p, "freight_value": "1.00"} for o, p in lines]),
        "order_payments": raw(spark, "order_payments", [{"order_id": o, "payment_type": t} for o, t in paid]),
        "order_reviews": raw(spark, "order_reviews", [{"order_id": o, "review_score": s} for o, s in reviews])})


def test_drift_from_the_latest_month_with_orders(spark):
    orders = [("a", "delivered", "2018-01-05 00:00:00"), ("b", "shipped", "2018-01-31 23:59:59"), ("c", "delivered", "2018-03-01 00:00:00"),
              ("d", "Delivered", "2018-03-02 00:00:00"), (None, None, "2018-03-03 00:00:00"), ("e", "lost", None)]
    got = _watched(spark, orders, lines=[("a", "10.00"), ("b", "20.00"), ("b", "20.0"), ("c", "10"), ("d", None), ("e", "99.00"), ("x", "99.00")],
                   reviews=[("c", "5")]).collect()
    assert len(got) == 14
    by = {(r.month_start.month, r.column_name): tuple(r)[3:] for r in got}
    assert by[1, "order_status"] == (2, 0.0, 2, None)
    assert by[3, "order_status"] == (3, pytest.approx(1 / 3), 1, 0.5)
    assert by[1, "price"] == (3, 0.0, None, None)
    assert by[3, "price"] == (2, 0.5, None, pytest.approx(2 / 3))
    assert by[3, "freight_value"] == (2, 0.0, None, 0.0)
    assert by[3, "review_score"] == (1, 0.0, None, None)
    assert by[3, "payment_type"] == (0, None, 0, None)
    assert _watched(spark, []).count() == 0


def test_columns_that_a_source_changed(spark, tmp_path):
    names = [c for c in RAW_COLUMNS["sellers"] if c != "seller_city"] + ["seller_rating"]
    spark.createDataFrame([tuple("x" for _ in names)], names).write.parquet(str(tmp_path / "sellers.parquet"))
    assert changed_columns(spark, str(tmp_path), "sellers") == {"seller_rating": "added", "seller_city": "dropped"}


PARCEL = "order_id string, order_item_id int, purchase_date date, freight double, distance double, weight double, volume double, same_state double"


def test_quotes_recover_a_tariff(spark):
    draw = np.random.default_rng(3)
    def parcel(i, year):
        km, kg, litres, same = (*(float(x) for x in draw.uniform(0.1, 5, 3)), float(i % 2))
        return (f"o{year}{i}", 1, dt.date(year, 5, 1), 12 + 3 * km + 4 * kg + 0.5 * km * kg - 2 * same, km, kg, litres, same)
    past, ahead = ([parcel(i, year) for i in range(60)] for year in (2017, 2018))
    unknown = ("odd", 1, dt.date(2018, 5, 1), 0.0, None, None, None, None)
    asked = spark.createDataFrame([*ahead, ahead[0], unknown], PARCEL)
    model = freight.fit_freight(spark.createDataFrame(past, PARCEL).unionByName(asked.withColumn("freight", F.lit(1e6))))
    got = {r.order_id: r.quoted_freight for r in freight.quote_freight(asked, model).collect()}
    assert len(got) == 61 and 12 < got["odd"] < 60
    assert all(got[p[0]] == pytest.approx(p[3], abs=0.01) for p in ahead)
    nothing = freight.fit_freight(asked)
    assert {r.quoted_freight for r in freight.quote_freight(asked, nothing).collect()} == {0.0}
    assert freight.quote_freight(asked.limit(0), nothing).count() == 0


ZIP = "zip_code_prefix string, orders long, lat double, lng double"


@pytest.mark.parametrize("places", [1, 3, 4, 40])
def test_no_other_place_for_a_hub_saves_much(spark, places):
    draw = np.random.default_rng(places)
    rows = [(f"{i:05d}", int(draw.integers(1, 50)), float(draw.uniform(-10, 0)), float(draw.uniform(-45, -35))) for i in range(places)]
    got = {r.zip_code_prefix: r for r in hubs.regional_hubs(spark.createDataFrame(rows, ZIP)).collect()}
    lat, lng, weight = np.array([r[2] for r in rows]), np.array([r[3] for r in rows]), np.array([r[1] for r in rows])
    point = np.stack([np.cos(np.radians(lat)) * np.cos(np.radians(lng)), np.cos(np.radians(lat)) * np.sin(np.radians(lng)), np.sin(np.radians(lat))], 1)
    km = 6371.0 * 2 * np.arcsin(np.linalg.norm(point[:, None] - point[None], axis=2) / 2)
    cost = lambda chosen: (km[:, chosen].min(axis=1) * weight).sum()
    chosen = sorted({int(r.hub_zip) for r in got.values()})
    assert len(got) == places and len(chosen) == min(3, places)
    assert all(got[f"{h:05d}"].hub_zip == f"{h:05d}" for h in chosen)
    assert sum(r.orders * r.distance_km for r in got.values()) == pytest.approx(cost(chosen), abs=1e-3)
    for gone, new in product(chosen, range(places)):
        assert cost([h for h in chosen if h != gone] + [new]) >= 0.99 * cost(chosen) - 1e-6


def test_hubs_of_equal_places_and_of_none(spark):
    same = spark.createDataFrame([(f"{i:05d}", 1, -5.0, -40.0) for i in range(5)], ZIP)
    got = hubs.regional_hubs(same).collect()
    assert len({r.hub_zip for r in got if r.hub_zip == r.zip_code_prefix}) == 3 and {r.distance_km for r in got} == {0.0}
    assert hubs.regional_hubs(same.limit(0)).collect() == []


def test_parcels_are_joined_once_for_the_fit_and_the_quotes(spark, small_dir):
    from bazaar.plans import jobs

    quotes = jobs.freight_quotes(spark, small_dir)
    assert quotes.count() and not [f for f in quotes.inputFiles() if "order_items" in f]
