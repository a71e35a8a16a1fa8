"""Ids as bytes: each comes back as it was, and no two become one. Joins shuffle little else."""

from pyspark.sql import functions as F

from bazaar.functions.ids import packed, restored
from bazaar.plans.deliveries import changed_orders_monthly
from bazaar.plans.erasure import _erased
from bazaar.plans.quarantine import judge_orders
from bazaar.plans.warehouse import Warehouse

HEX = "00ff" * 8


def test_any_id_comes_back(spark):
    ids = [None, "", "p1", HEX, HEX.upper(), HEX[:31], HEX + "a", "g" * 32, "x" * 15, "x" * 16, "x" * 16 + "\0", "\0" * 16, "São Paulo nº 12", bytes(range(65, 81)).hex(), "ABCDEFGHIJKLMNOP"]
    rows = packed(spark.createDataFrame([(i,) for i in ids], "order_id string"))
    assert [r[0] for r in restored(rows).collect()] == ids
    assert rows.distinct().count() == len(ids)
    assert rows.where(F.length("order_id") == 16).count() == 2


def _exchanges(df):
    """What the physical plan shuffles by, when no table is small enough to be sent to the others."""
    spark, limit = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    return plan, [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]


def test_customers_are_not_shuffled_for_their_centroids(spark, small_dir):
    assert not [keys for keys in _exchanges(Warehouse(spark, small_dir).dim_customers)[1] if "zip_code_prefix" in keys and "customer" in keys]
    assert "BroadcastHashJoin" in _exchanges(Warehouse(spark, small_dir).dim_customers)[0]


def test_orders_of_a_product_are_counted_in_one_shuffle(spark, small_dir):
    shuffles = _exchanges(Warehouse.of_tables(spark, {t: getattr(Warehouse(spark, small_dir), t) for t in ("fact_order_items", "dim_products")}).top_products_monthly)[1]
    assert not [keys for keys in shuffles if "month_start" in keys and "order_id" in keys]


def test_joins_by_id_shuffle_bytes(spark, small_dir):
    w = Warehouse(spark, small_dir)
    people = w.raw.customers.select("customer_unique_id")
    joined = {"deliveries": changed_orders_monthly(w.fact_orders.select("*"), w.fact_orders),
              "quarantine": judge_orders(w.raw.market_orders, w.raw.customers),
              "erasure": _erased(w.raw.customers, {"customer_unique_id": people, "customer_id": w.raw.customers.select("customer_id")},
                                 spark.createDataFrame([("made up",)], "secret string"))}
    assert [name for name, df in joined.items() if "unhex(" not in _exchanges(df)[0]] == []
