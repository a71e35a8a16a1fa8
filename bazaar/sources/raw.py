"""The nine raw marketplace tables: names, all-string schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.session import join_path

# Raw columns per table, in file order; every column lands as a nullable string.
# ("lenght" is the source data's own spelling.)
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "market_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "order_payments": (
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ),
    "order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ),
    "product_category_translation": (
        "product_category_name", "product_category_name_english",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def raw_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    return join_path(raw_dir, f"{table}.{fmt}")


def read_raw(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet", file: str | None = None) -> DataFrame:
    """One raw table with exactly its declared string columns, selected by name.

    Parquet is read with the all-string schema, so an extra column in the file is
    ignored and a wrongly typed one fails instead of being coerced. ``file`` names the
    file or folder in ``raw_dir`` if it is not called after the table.
    """
    path = join_path(raw_dir, file) if file else raw_path(raw_dir, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(raw_schema(table)).parquet(path)
    if fmt == "csv":
        from bazaar.sources.csv import read_raw_csv

        return read_raw_csv(spark, path, table)
    raise ValueError(f"unsupported raw format {fmt!r}")


def changed_columns(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> dict[str, str]:
    """Columns that a raw file has beyond those declared ("added") or lacks ("dropped"); only its header is read."""
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    found = [c for c in reader.format(fmt).load(raw_path(raw_dir, table, fmt)).columns if not c.startswith("_")]
    declared = RAW_COLUMNS[table]
    return {c: "added" for c in found if c not in declared} | {c: "dropped" for c in declared if c not in found}


class RawTables:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def use(self, table: str, df: DataFrame) -> None:
        """Take ``table`` from ``df`` instead of its file."""
        self._cache[table] = df

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_COLUMNS:
            raise KeyError(table)
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.raw_dir, table, self.fmt)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as e:
            raise AttributeError(table) from e
