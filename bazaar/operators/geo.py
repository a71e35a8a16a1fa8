"""Geography: robust zip centroids and distance-based delivery analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exact_mean, haversine_km, is_completed, mean, share_true
from bazaar.session import cut_lineage

DISTANCE_BANDS_KM = (0, 100, 500, 1000, 2000)


def zip_centroid_refined(points: DataFrame, max_km: float = 50.0, max_rounds: int = 10) -> DataFrame:
    """Zip centroids after repeatedly dropping points more than ``max_km`` from their zip's centroid.

    ``points`` are the in-box points (zip_code_prefix, lat, lng). Each round
    recomputes the centroids of the kept points, drops the far points, and stops
    when a round drops nothing or after ``max_rounds`` rounds.
    """
    kept = cut_lineage(points.select("zip_code_prefix", "lat", "lng"))
    original = kept.groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("_start"))
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        centroids = (kept.groupBy("zip_code_prefix")
                     .agg(F.avg("lat").alias("_clat"), F.avg("lng").alias("_clng")))
        with_dist = kept.join(centroids, "zip_code_prefix")
        near = haversine_km("lat", "lng", "_clat", "_clng") <= F.lit(max_km)
        far_count = with_dist.where(~near).limit(1).count()
        if far_count == 0:
            break
        kept = cut_lineage(with_dist.where(near).select("zip_code_prefix", "lat", "lng"))
    final = (kept.groupBy("zip_code_prefix")
             .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                  F.count(F.lit(1)).alias("sample_count")))
    return (final.join(original, "zip_code_prefix")
            .select("zip_code_prefix", "lat", "lng", "sample_count",
                    (F.col("_start") - F.col("sample_count")).alias("dropped"),
                    F.lit(rounds).cast("int").alias("rounds")))


def completed_lines(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Lines of completed orders with the order's buyer state, delivery days and lateness."""
    orders = (fact_orders.where(is_completed())
              .select("order_id", "customer_state", "actual_delivery_days", "is_late"))
    return fact_items.select("order_id", "customer_id", "seller_id", "price", "freight_value").join(
        orders, "order_id", "inner")


def delivery_distance_bands(fact_items: DataFrame, fact_orders: DataFrame, sellers: DataFrame,
                            customers: DataFrame, bands=DISTANCE_BANDS_KM) -> DataFrame:
    """Freight, delivery days and lateness of completed lines by seller-to-buyer distance band."""
    s = sellers.select("seller_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    c = customers.select("customer_id", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    lines = (completed_lines(fact_items, fact_orders)
             .join(s, "seller_id", "inner").join(c, "customer_id", "inner")
             .where(F.col("_slat").isNotNull() & F.col("_slng").isNotNull()
                    & F.col("_clat").isNotNull() & F.col("_clng").isNotNull())
             .withColumn("_km", haversine_km("_slat", "_slng", "_clat", "_clng")))
    band = F.lit(bands[0])
    for lower in bands[1:]:
        band = F.when(F.col("_km") >= lower, F.lit(lower)).otherwise(band)
    return (lines.groupBy(band.cast("int").alias("band_km"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 exact_mean("freight_value").alias("avg_freight"),
                 mean("actual_delivery_days").alias("avg_delivery_days"),
                 share_true("is_late").alias("late_share")))
