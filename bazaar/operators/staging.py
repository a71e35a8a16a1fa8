"""Cleaning layer: typed, normalised views of the raw tables.

Each function takes raw all-string DataFrames and returns a typed DataFrame.
Casts are strict (ANSI), so a non-null value that does not parse fails the job
instead of silently turning into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import lower_trim, money, ts, upper_trim, zip5

# The country's bounding box; geolocation points outside it are dropped.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per buyer row: both ids, five-character zip, trimmed lower-case city, upper-case state."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        zip5("customer_zip_code_prefix").alias("zip_code_prefix"),
        lower_trim("customer_city").alias("city"),
        upper_trim("customer_state").alias("state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller row with the same address cleaning as buyers."""
    return sellers.select(
        "seller_id",
        zip5("seller_zip_code_prefix").alias("zip_code_prefix"),
        lower_trim("seller_city").alias("city"),
        upper_trim("seller_state").alias("state"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with normalised status and the five lifecycle timestamps parsed."""
    return orders.select(
        "order_id",
        "customer_id",
        lower_trim("order_status").alias("order_status"),
        ts("order_purchase_timestamp").alias("purchased_at"),
        ts("order_approved_at").alias("approved_at"),
        ts("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        ts("order_delivered_customer_date").alias("delivered_to_customer_at"),
        ts("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order lines, typed; exact repeated lines stay separate lines."""
    return items.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        ts("shipping_limit_date").alias("shipping_limit_at"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payment rows, typed, payment type trimmed and lower-cased; repeats kept."""
    return payments.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        lower_trim("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        money("payment_value").alias("payment_value"),
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id",
        "order_id",
        F.col("review_score").cast("int").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        ts("review_creation_date").alias("review_created_at"),
        ts("review_answer_timestamp").alias("review_answered_at"),
    )


def review_preference() -> list:
    """Order in which an order's reviews compete: latest answer first (no answer last), then smallest id."""
    return [F.col("review_answered_at").desc_nulls_last(), F.col("review_id").asc_nulls_last()]


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """One review per order: the most recently answered, ties to the smallest review id.

    ``row_number() == 1`` is planned as a window group limit, which keeps one
    candidate per order on the map side before the shuffle on ``order_id``.
    """
    w = Window.partitionBy("order_id").orderBy(*review_preference())
    return (typed_reviews(reviews)
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1)
            .drop("_pick"))


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Typed products with corrected column names, English category and volume.

    The translation is looked up by the exact raw category name.
    """
    names = translation.select(
        F.col("product_category_name").alias("_raw_name"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(names, F.col("product_category_name") == F.col("_raw_name"), "left")
    length = F.col("product_length_cm").cast("double")
    height = F.col("product_height_cm").cast("double")
    width = F.col("product_width_cm").cast("double")
    return joined.select(
        "product_id",
        F.col("product_category_name").alias("category_pt"),
        F.coalesce("_english", "product_category_name", F.lit("unknown")).alias("category"),
        F.col("product_name_lenght").cast("int").alias("product_name_length"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        F.col("product_photos_qty").cast("int").alias("product_photos_qty"),
        F.col("product_weight_g").cast("double").alias("product_weight_g"),
        length.alias("product_length_cm"),
        height.alias("product_height_cm"),
        width.alias("product_width_cm"),
        (length * height * width).alias("product_volume_cm3"),
    )


def geolocation_points(geolocation: DataFrame, lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> DataFrame:
    """Typed points inside the bounding box, with the padded zip and cleaned state."""
    lat = F.col("geolocation_lat").cast("double")
    lng = F.col("geolocation_lng").cast("double")
    return (geolocation
            .select(zip5("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                    lat.alias("lat"), lng.alias("lng"),
                    upper_trim("geolocation_state").alias("state"))
            .where(F.col("lat").between(*lat_range) & F.col("lng").between(*lng_range)))


def stg_geolocation(geolocation: DataFrame, lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> DataFrame:
    """One centroid per zip prefix over the points inside the box; repeated points all count.

    A hot zip (one prefix can hold a tenth of all points) is absorbed by the
    partial aggregation that runs before the shuffle.
    """
    return (geolocation_points(geolocation, lat_range, lng_range)
            .groupBy("zip_code_prefix")
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                 F.min("state").alias("state"), F.count(F.lit(1)).alias("sample_count")))
