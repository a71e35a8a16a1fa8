"""The warehouse as composed DataFrames: staging, dimensions, facts and marts.

``Warehouse`` wires the operators together in dependency order. Every
attribute is a lazy DataFrame built once per instance, so one Spark plan can
reuse a fact in several branches (Spark reuses identical exchanges), and a
caller that needs a table many times can publish it (``build`` writes it) and
read it back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import marts, staging, star
from bazaar.session import cut_lineage, join_path
from bazaar.sources.raw import RawTables

STAGING = ("stg_customers", "stg_sellers", "stg_orders", "stg_order_items",
           "stg_order_payments", "stg_order_reviews", "stg_products", "stg_geolocation")
DIMENSIONS = ("dim_customers", "dim_sellers", "dim_products", "dim_date")
FACTS = ("fact_order_items", "fact_orders")
MARTS = ("monthly_sales", "top_products_monthly", "category_region_sales",
         "customer_metrics", "seller_performance", "delivery_performance_by_state")
STORED = DIMENSIONS + FACTS + MARTS


class Warehouse:
    """All warehouse tables derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                 calendar: tuple[str, str] = (star.CALENDAR_START, star.CALENDAR_END),
                 top_n: int = marts.TOP_PRODUCTS_N):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir, fmt)
        self.calendar = calendar
        self.top_n = top_n

    @classmethod
    def open(cls, spark: SparkSession, built_dir: str) -> Warehouse:
        """A warehouse built before: every stored table is read from ``built_dir``, nothing is computed again."""
        return cls.of_tables(spark, {name: spark.read.parquet(join_path(built_dir, name)) for name in STORED})

    @classmethod
    def of_tables(cls, spark: SparkSession, tables: dict[str, DataFrame], raw_dir: str = "") -> Warehouse:
        """A warehouse that takes these tables as they are and computes only others, from ``raw_dir``."""
        w = cls(spark, raw_dir)
        w.__dict__.update(tables)
        return w

    def sql(self, statement: str) -> DataFrame:
        """Run SQL in which the stored tables go by their names."""
        for name in STORED:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def once(self, *names: str) -> Warehouse:
        """Compute these tables now, so that several figures can be drawn from them; those at hand stay as they are."""
        for name in names:
            if name not in self.__dict__:
                self.__dict__[name] = cut_lineage(self.table(name))
        return self

    def table(self, name: str) -> DataFrame:
        if name not in STAGING + STORED:
            raise KeyError(name)
        return getattr(self, name)

    # Cleaning layer
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.market_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products, self.raw.product_category_translation)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocation)

    # Dimensions and facts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.stg_customers, self.stg_geolocation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.stg_sellers, self.stg_geolocation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.stg_order_items, self.stg_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.stg_orders, self.stg_customers, self.stg_order_items,
                                self.stg_order_payments, self.stg_order_reviews)

    # Marts
    @cached_property
    def monthly_sales(self) -> DataFrame:
        return marts.monthly_sales(self.fact_orders)

    @cached_property
    def top_products_monthly(self) -> DataFrame:
        return marts.top_products_monthly(self.fact_order_items, self.dim_products, self.top_n)

    @cached_property
    def category_region_sales(self) -> DataFrame:
        return marts.category_region_sales(self.fact_order_items, self.dim_products, self.dim_customers)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return marts.customer_metrics(self.fact_orders)

    @cached_property
    def seller_performance(self) -> DataFrame:
        return marts.seller_performance(self.fact_order_items, self.fact_orders, self.dim_sellers)

    @cached_property
    def delivery_performance_by_state(self) -> DataFrame:
        return marts.delivery_performance_by_state(self.fact_orders)
