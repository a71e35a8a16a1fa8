"""Components, refined centroids and approximations against brute force or exact answers."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from bazaar.functions import EARTH_RADIUS_KM
from bazaar.operators import approx, geo, graph, marts
from bazaar.plans.warehouse import Warehouse
from samples import data_root


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"p:{rng.randrange(40)}", f"s:{rng.randrange(12)}") for _ in range(60)]
    edges += [("p:chain0", "s:chain0"), ("p:chain1", "s:chain0"), ("p:chain1", "s:chain1"),
              ("p:chain2", "s:chain1"), ("p:chain2", "s:chain2"), ("p:chain0", "s:chain0")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == _union_find(set(edges))


def test_rounds_run_over_links_between_sellers_only(spark, monkeypatch):
    rng = random.Random(8)
    sales = [(f"c{p}", f"{s}") for p, s in ((rng.randrange(60), rng.randrange(30)) for _ in range(70))] + [("c0", None), (None, "1")]
    lines = spark.createDataFrame([(c, s, "delivered") for c, s in sales], "customer_id string, seller_id string, order_status string")
    buyers = spark.createDataFrame([(f"c{i}", f"{i // 2}") for i in range(60)], "customer_id string, customer_unique_id string")
    rounds, over = graph.connected_components, []
    monkeypatch.setattr(graph, "connected_components", lambda links: over.extend(links.collect()) or rounds(links))
    got = graph.buyer_seller_components(lines, buyers).collect()
    edges = {(f"p:{int(c[1:]) // 2}", f"s:{s}") for c, s in sales if c and s}
    assert {r.node: (r.component, r.component_size) for r in got} == _union_find(edges) and len(got) == len({r.node for r in got})
    assert over and all(r.a.startswith("s:") and r.b.startswith("s:") for r in over)


def _haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2 - lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def _refine_plain(points, max_km=50.0, max_rounds=10):
    kept = list(points)
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        cent = {}
        for z, la, ln in kept:
            s = cent.setdefault(z, [0.0, 0.0, 0])
            s[0] += la
            s[1] += ln
            s[2] += 1
        far = [p for p in kept if _haversine(p[1], p[2], cent[p[0]][0] / cent[p[0]][2],
                                             cent[p[0]][1] / cent[p[0]][2]) > max_km]
        if not far:
            break
        kept = [p for p in kept if p not in far]
    return kept, rounds


def test_refined_centroids_match_plain_loop(spark):
    rng = random.Random(3)
    pts = []
    for z in range(6):
        for _ in range(20):
            pts.append((f"{z:05d}", -20 + z + rng.uniform(-0.1, 0.1), -45 + rng.uniform(-0.1, 0.1)))
    pts += [("00000", -5.0, -60.0), ("00001", -25.0, -50.0), ("00001", -25.2, -50.1), ("00002", -20.0, -45.0)]
    pts += [("00009", -10.0, -40.0), ("00009", -12.0, -40.0)]  # a zip whose two points are far apart
    df = spark.createDataFrame(pts, "zip_code_prefix string, lat double, lng double")
    got = {r.zip_code_prefix: r for r in geo.zip_centroid_refined(df).collect()}
    kept, rounds = _refine_plain(pts)
    for z in {p[0] for p in pts}:
        mine = [p for p in kept if p[0] == z]
        if not mine:
            assert z not in got
            continue
        r = got[z]
        assert r.sample_count == len(mine)
        assert r.dropped == sum(1 for p in pts if p[0] == z) - len(mine)
        assert math.isclose(r.lat, sum(p[1] for p in mine) / len(mine), rel_tol=1e-9)
        assert r.rounds == rounds


@pytest.fixture(scope="module")
def odd_warehouse(spark):
    return Warehouse(spark, os.path.join(data_root(), "odd"))


def test_approx_buyers_within_tolerance(spark, odd_warehouse):
    w = odd_warehouse
    got = {r.month_start: r.approx_people for r in approx.approx_monthly_buyers(w.stg_orders, w.stg_customers).collect()}
    exact = (w.stg_orders.where("order_status is not null and order_status not in ('canceled','unavailable')")
             .join(w.stg_customers.select("customer_id", "customer_unique_id"), "customer_id")
             .where(F.col("customer_unique_id").isNotNull())
             .groupBy(F.trunc(F.col("purchased_at").cast("date"), "month").alias("m"))
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect())
    assert set(got) == {r.m for r in exact}
    for r in exact:
        assert abs(got[r.m] - r.n) <= (2 if r.n < 100 else 0.05 * r.n)


def test_approx_quantiles_rank_tolerance(spark, odd_warehouse):
    fo = odd_warehouse.fact_orders
    got = {r.customer_state: r for r in approx.approx_delivery_quantiles(fo).collect()}
    done = (fo.where("order_status = 'delivered' and delivered_to_customer_at is not null "
                     "and actual_delivery_days is not null")
            .groupBy("customer_state").agg(F.sort_array(F.collect_list("actual_delivery_days")).alias("v"))
            .collect())
    for r in done:
        vals, n = r.v, len(r.v)
        g = got[r.customer_state]
        assert g.orders == n
        for q, x in ((0.5, g.p50_days), (0.9, g.p90_days)):
            lo = vals.index(x) + 1
            hi = n - vals[::-1].index(x)
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters(spark, odd_warehouse):
    w = odd_warehouse
    got = {r.product_id: r.approx_units for r in approx.approx_top_products(w.stg_order_items, w.stg_orders).collect()}
    live = w.stg_orders.where("order_status is not null and order_status not in ('canceled','unavailable')")
    counts = w.stg_order_items.join(live.select("order_id"), "order_id", "left_semi").groupBy("product_id").count()
    rows = counts.collect()
    total = sum(r["count"] for r in rows)
    for r in rows:
        if r["count"] >= 0.001 * total:
            assert abs(got[r.product_id] - r["count"]) <= 0.0005 * total
        if r["count"] < 0.0005 * total:
            assert r.product_id not in got


def test_value_quartiles_rank_tolerance(spark, odd_warehouse):
    lifetime = marts.customer_lifetime(odd_warehouse.fact_orders)
    vals = sorted(r.lifetime_value for r in lifetime.select("lifetime_value").collect())
    n = len(vals)
    for r in approx.approx_value_quartiles(lifetime).collect():
        lo = vals.index(r.cut_value) + 1
        hi = n - vals[::-1].index(r.cut_value)
        target, tol = math.ceil(r.q * n), 0.01 * n
        assert lo - tol <= target <= hi + tol
