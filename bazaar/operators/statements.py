"""What sellers are owed: each one's part of what buyers paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import MONEY, is_delivered, month_start


def seller_statements(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month and seller: delivered orders, what their lines cost, and the seller's part of the payments.

    An order's payments are shared in proportion to its sellers' charges. Parts are rounded down to the cent, and
    the cents left over go to the largest remainders, so a month's parts add up to what was paid. Repeated lines
    and payments count once; orders whose lines cost nothing are left out.
    """
    cents = lambda amount: F.round(amount * 100).cast("long")
    charges = (items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id", "seller_id")
               .agg(cents(F.sum(F.col("price") + F.col("freight_value"))).alias("charged")))
    paid = payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(cents(F.sum("payment_value")).alias("paid"))
    order = Window.partitionBy("order_id")  # the sellers of one order
    shared = (orders.where(is_delivered()).select("order_id", month_start("purchased_at").alias("month_start"))
              .join(charges, "order_id").join(paid, "order_id", "left").na.fill(0, ["paid"])
              .withColumn("total", F.sum("charged").over(order)).where("total > 0")
              .withColumn("part", F.expr("paid * charged div total")).withColumn("remainder", F.expr("paid * charged % total"))
              .withColumn("left", F.col("paid") - F.sum("part").over(order))
              .withColumn("place", F.row_number().over(order.orderBy(F.desc("remainder"), "seller_id"))))
    received = F.col("part") + (F.col("place") <= F.col("left")).cast("long")
    money = lambda amount: (F.sum(amount).cast("decimal(20,0)") / 100).cast(MONEY)
    return shared.groupBy("month_start", "seller_id").agg(
        F.count(F.lit(1)).alias("orders"), money("charged").alias("charged"), money(received).alias("received"))
