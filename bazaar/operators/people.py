"""People over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's addresses as dated versions: consecutive orders to one zip form a version.

    A return to an earlier zip starts a new version. The last version has no end and is current.
    """
    person = Window.partitionBy("customer_unique_id")
    in_time = person.orderBy("purchased_at", "order_id")
    placed = (orders.select("order_id", "customer_id", "purchased_at")
              .join(customers.select("customer_id", "customer_unique_id", "zip_code_prefix"), "customer_id"))
    moved = (F.row_number().over(in_time) == 1) | ~F.col("zip_code_prefix").eqNullSafe(F.lag("zip_code_prefix").over(in_time))
    versions = (placed.withColumn("_moved", moved.cast("int"))
                .withColumn("version", F.sum("_moved").over(in_time).cast("int"))
                .groupBy("customer_unique_id", "version")
                .agg(F.min("zip_code_prefix").alias("zip_code_prefix"), F.min("purchased_at").alias("valid_from"),
                     F.count(F.lit(1)).alias("orders")))
    following = person.orderBy("version")
    return versions.select(
        "customer_unique_id", "version", "zip_code_prefix", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"), "orders",
        F.lead("version").over(following).isNull().alias("is_current"))
