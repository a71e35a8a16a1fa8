"""Freight quotes for order lines that are yet to be sold."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import haversine_km

HISTORY_END = "2018-01-01"
MODEL = "intercept double, weights array<double>, typical array<double>"
#: What a quote is drawn from: thousands of km, kilograms, litres, and whether the parcel stays in its state.
TRAITS = ("distance", "weight", "volume", "same_state")


def parcels(lines: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with what is known of their parcels before the sale; traits are null where a table lacks them."""
    place = lambda df, key, side: df.select(key, *[F.col(c).alias(f"{side}_{c}") for c in ("state", "lat", "lng")])
    return (lines.select("order_id", "order_item_id", "product_id", "seller_id", "customer_id", "purchase_date", "freight_value")
            .join(products.select("product_id", "product_weight_g", "product_volume_cm3"), "product_id", "left")
            .join(place(sellers, "seller_id", "from"), "seller_id", "left")
            .join(place(customers, "customer_id", "to"), "customer_id", "left")
            .select("order_id", "order_item_id", "purchase_date", F.col("freight_value").cast("double").alias("freight"),
                    (haversine_km("from_lat", "from_lng", "to_lat", "to_lng") / 1000).alias("distance"),
                    (F.col("product_weight_g") / 1000).cast("double").alias("weight"),
                    (F.col("product_volume_cm3") / 1000).cast("double").alias("volume"),
                    (F.col("from_state") == F.col("to_state")).cast("double").alias("same_state")))


def _inputs(typical: Column) -> Column:
    """The traits, with typical values for missing ones, and weight times distance, as carriers charge by both."""
    known = [F.coalesce(F.col(t), typical[i]) for i, t in enumerate(TRAITS)]
    return F.array(*known, known[0] * known[1])


def fit_freight(sold: DataFrame, cut: str = HISTORY_END) -> DataFrame:
    """One row that says how freight follows from a parcel's traits, learned from parcels bought before ``cut``.

    Without any history, all quotes are 0.
    """
    history = sold.where((F.col("purchase_date") < F.lit(cut).cast("date")) & F.col("freight").isNotNull())
    seen = history.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.avg(t), F.lit(0.0)).alias(t) for t in TRAITS]).first()
    typical = [seen[t] for t in TRAITS]
    intercept, weights = 0.0, [0.0] * (len(TRAITS) + 1)
    if seen["n"]:
        rows = history.select("freight", array_to_vector(_inputs(F.array(*map(F.lit, typical)))).alias("features"))
        model = LinearRegression(labelCol="freight").fit(rows)
        intercept, weights = float(model.intercept), [float(w) for w in model.coefficients]
    return sold.sparkSession.createDataFrame([(intercept, weights, typical)], MODEL)


def quote_freight(asked: DataFrame, model: DataFrame) -> DataFrame:
    """``quoted_freight`` for each line of ``asked``, never null or negative; copies of a line get one row."""
    terms = F.zip_with(_inputs(F.col("_model.typical")), "_model.weights", lambda x, w: x * w)
    quote = F.greatest(F.lit(0.0), F.aggregate(terms, F.col("_model.intercept"), lambda total, x: total + x))
    return (asked.withColumn("_model", model.select(F.struct("*")).scalar())
            .groupBy("order_id", "order_item_id").agg(F.min(quote).alias("quoted_freight")))
