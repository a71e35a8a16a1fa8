"""A refresh that sets bad raw rows aside instead of letting them stop the exports.

Each raw row gets the first reason that fits it, or ``kept``. Parents are judged first, so a row
that refers to one set aside is set aside too. The judged tables are stored by reason: reading the
kept rows opens only their folder, and the rest stays there whole for whoever mends the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import ORDER_STATUSES, PAYMENT_TYPES, days_between, lower_trim, money, ts, upper_trim
from bazaar.functions.ids import packed, restored
from bazaar.plans.publish import refresh
from bazaar.plans.warehouse import Warehouse
from bazaar.session import join_path
from bazaar.sources.files import replacing
from bazaar.sources.landing import raw_load
from bazaar.sources.raw import raw_schema

KEPT = "kept"
PURCHASE_YEARS = (2016, 2018)
LONGEST_DELIVERY_DAYS = 250


def _first_reason(**reasons: Column) -> Column:
    return F.coalesce(*[F.when(fits, F.lit(name)) for name, fits in reasons.items()], F.lit(KEPT))


def _with_parents(rows: DataFrame, **parents: tuple[str, DataFrame]) -> DataFrame:
    """Add, for each flag name, whether the row's key is among the parent's (null if not)."""
    rows = packed(rows)
    for flag, (key, parent) in parents.items():
        rows = rows.join(packed(parent.select(key)).distinct().withColumn(flag, F.lit(True)), key, "left")
    return restored(rows)


def judge_customers(customers: DataFrame) -> DataFrame:
    state = upper_trim("customer_state")
    return customers.withColumn("reason", _first_reason(no_state=state.isNull() | (F.length(state) != 2)))


def judge_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    status, bought, delivered = lower_trim("order_status"), ts("order_purchase_timestamp"), ts("order_delivered_customer_date")
    return _with_parents(orders, _buyer=("customer_id", customers)).withColumn("reason", _first_reason(
        no_buyer=F.col("_buyer").isNull(),
        bad_status=status.isNull() | ~status.isin(*ORDER_STATUSES),
        off_calendar=~F.year(bought).between(*PURCHASE_YEARS),
        bad_delivery=(delivered < bought) | (days_between(bought, delivered) > LONGEST_DELIVERY_DAYS)))


def judge_items(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    same_line = Window.partitionBy("order_id", F.col("order_item_id").cast("int")).orderBy("product_id", "seller_id", "price", "freight_value")
    found = _with_parents(items.withColumn("_copy", F.row_number().over(same_line)), _order=("order_id", orders),
                          _product=("product_id", products), _seller=("seller_id", sellers))
    return found.withColumn("reason", _first_reason(
        repeat=F.col("_copy") > 1,
        no_order=F.col("_order").isNull(), no_product=F.col("_product").isNull(), no_seller=F.col("_seller").isNull(),
        bad_price=(money("price") <= 0) | (money("freight_value") < 0)))


def judge_payments(payments: DataFrame) -> DataFrame:
    return payments.withColumn("reason", _first_reason(bad_type=~lower_trim("payment_type").isin(*PAYMENT_TYPES)))


def judge_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("reason", _first_reason(bad_score=~F.col("review_score").cast("int").between(1, 5)))


def quarantined_refresh(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load, judge every row, and refresh the warehouse from the kept ones; returns (table_name, reason, rows)."""
    landing = join_path(out_dir, "raw")
    raw_load(spark, raw_dir, landing, fmt)
    w = Warehouse(spark, landing)
    counts = []

    def keep(table: str, judged: DataFrame) -> None:
        path = join_path(out_dir, "judged", table)
        replacing(judged.select(*raw_schema(table).fieldNames(), "reason")).partitionBy("reason").parquet(path)
        stored = spark.read.schema(raw_schema(table).add("reason", "string")).parquet(path)
        counts.append(stored.groupBy(F.lit(table).alias("table_name"), "reason").agg(F.count(F.lit(1)).alias("rows")))
        w.raw.use(table, stored.where(F.col("reason") == KEPT).drop("reason"))

    keep("customers", judge_customers(w.raw.customers))
    keep("market_orders", judge_orders(w.raw.market_orders, w.raw.customers))
    keep("order_items", judge_items(w.raw.order_items, w.raw.market_orders, w.raw.products, w.raw.sellers))
    keep("order_payments", judge_payments(w.raw.order_payments))
    keep("order_reviews", judge_reviews(w.raw.order_reviews))
    refresh(w, out_dir)
    return reduce(DataFrame.unionByName, counts)
