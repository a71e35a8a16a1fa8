"""A stored warehouse that takes raw rows in deliveries, at the cost of the months that they touch.

Each delivery's raw rows are kept in a folder of their own, and each leaves a whole version of the warehouse.
Orders that a delivery touches are joined anew. Only the months in which they were bought are written
again, in the facts and in the monthly marts; a new version takes all other months from the one before.
Taking a delivery again replaces its rows, so a rerun changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import MONEY, month_start
from bazaar.functions.ids import packed
from bazaar.operators import staging, star
from bazaar.plans.versions import MONTHLY, Store, Tables, months_of, with_months
from bazaar.plans.warehouse import DIMENSIONS, FACTS, MARTS, STORED, Warehouse
from bazaar.session import cut_lineage, join_path
from bazaar.sources.files import exists, replacing
from bazaar.sources.raw import raw_path, raw_schema

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")
#: Raw tables behind each dimension; a dimension whose tables got no rows stays as it is.
BEHIND = {"dim_customers": {"customers", "geolocation"}, "dim_sellers": {"sellers", "geolocation"},
          "dim_products": {"products", "product_category_translation"}, "dim_date": set()}


def _touched_orders(w: Warehouse, rows: dict[str, DataFrame]) -> DataFrame:
    """Ids of all orders that a delivery's rows belong to, those of its buyers included."""
    ids = [rows[t].select("order_id") for t in ORDER_TABLES if t in rows]
    if "customers" in rows:
        ids.append(w.raw.market_orders.join(rows["customers"], "customer_id", "left_semi").select("order_id"))
    return reduce(DataFrame.union, ids) if ids else w.spark.createDataFrame([], "order_id string")


def take_delivery(spark: SparkSession, store_dir: str, name: str, rows: dict[str, DataFrame]) -> Warehouse:
    """Add a delivery's raw rows (by table) and publish the warehouse as of then as version ``name``.

    Recency and quartiles rank all people, and sellers and states have figures over all months, so those three
    marts are computed again, from the stored facts.
    """
    raw_dir, store = join_path(store_dir, "raw"), Store(spark, store_dir)
    place = {table: join_path(raw_path(raw_dir, table), f"delivery={name}") for table in rows}
    w, before = Warehouse(spark, raw_dir), store.tables()
    if before:
        replaced = {t: spark.read.schema(raw_schema(t)).parquet(path) for t, path in place.items() if exists(spark, path)}
        touched = cut_lineage(_touched_orders(w, rows).union(_touched_orders(w, replaced)).distinct())
    for table, df in rows.items():
        replacing(df).parquet(place[table])
    w = Warehouse(spark, raw_dir)
    if not before:
        return store.build(name, w)

    after = Tables(before)
    for dimension in DIMENSIONS:
        if BEHIND[dimension] & set(rows):
            after[dimension] = store.write(dimension, w.table(dimension))
    anew = _joined_anew(w, touched)
    old = {fact: before.read(spark, fact) for fact in FACTS}
    months = months_of(anew["fact_orders"], old["fact_orders"].join(touched, "order_id", "left_semi"))
    for fact in FACTS:
        kept = before.read(spark, fact, months).join(touched, "order_id", "left_anti")
        after[fact] = with_months(before[fact], store.write(fact, kept.unionByName(anew[fact])), months)

    if BEHIND["dim_products"] & set(rows):  # months change in which a product was sold that has another category now
        columns = ("product_id", "category")
        renamed = after.read(spark, "dim_products").select(*columns).exceptAll(before.read(spark, "dim_products").select(*columns))
        months |= months_of(old["fact_order_items"].join(renamed, "product_id", "left_semi"))
    changed = Warehouse.of_tables(spark, {t: after.read(spark, t, months if t in FACTS else None) for t in DIMENSIONS + FACTS})
    whole = Warehouse.of_tables(spark, {t: after.read(spark, t) for t in DIMENSIONS + FACTS})
    for mart in MARTS:
        if mart in MONTHLY:
            after[mart] = with_months(before[mart], store.write(mart, changed.table(mart)), months)
        else:
            after[mart] = store.write(mart, whole.table(mart))
    store.publish(name, {t: after[t] for t in STORED})
    return store.open()


def _joined_anew(w: Warehouse, touched: DataFrame) -> dict[str, DataFrame]:
    """The facts of touched orders, from all raw rows so far."""
    of_touched = lambda df: df.join(touched, "order_id", "left_semi")
    orders, items = of_touched(w.stg_orders), of_touched(w.stg_order_items)
    return {"fact_order_items": star.fact_order_items(items, orders),
            "fact_orders": cut_lineage(star.fact_orders(orders, w.stg_customers, items, of_touched(w.stg_order_payments),
                                                        staging.stg_order_reviews(of_touched(w.raw.order_reviews))))}


def changed_orders_monthly(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per purchase month of the order fact ``after``: its orders, and how many are new or differ from ``before``."""
    before, after = packed(before), packed(after)
    whole = F.struct(*sorted(after.columns))
    old = before.select("order_id", F.struct(*sorted(after.columns)).alias("_old"))
    return (after.select("order_id", "purchase_date", "order_total_value", whole.alias("_new")).join(old, "order_id", "left")
            .groupBy(month_start("purchase_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_old").isNull()).alias("added"),
                 F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("revised"),
                 F.sum("order_total_value").cast(MONEY).alias("total_value")))
