"""Data-quality checks: each returns the violating rows or one summary row per rule.

Row-level checks on the same table are fused into a single aggregation, so a
table is scanned once however many columns are checked. Key checks group on
the key with partial aggregation, so a hot key is counted map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import CUSTOMER_SEGMENTS, ORDER_STATUSES, PAYMENT_TYPES, is_delivered


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Columns the cleaning rules require filled, per cleaned table.
NOT_NULL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_customers", ("customer_id", "customer_unique_id", "state")),
    ("stg_sellers", ("seller_id",)),
    ("stg_geolocation", ("zip_code_prefix",)),
    ("stg_products", ("product_id", "category")),
    ("stg_orders", ("order_id", "customer_id", "purchased_at")),
    ("stg_order_items", ("order_id", "product_id", "seller_id", "price")),
    ("stg_order_payments", ("order_id",)),
    ("stg_order_reviews", ("order_id",)),
)

# Keys that must not repeat, single or composite.
UNIQUE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_customers", ("customer_id",)),
    ("stg_sellers", ("seller_id",)),
    ("stg_geolocation", ("zip_code_prefix",)),
    ("stg_products", ("product_id",)),
    ("stg_orders", ("order_id",)),
    ("stg_order_reviews", ("order_id",)),
    ("stg_order_items", ("order_id", "order_item_id")),
)

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIP_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
)

# Accepted value sets after normalisation.
ACCEPTED_VALUE_RULES: tuple[tuple[str, str, tuple], ...] = (
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_payments", "payment_type", PAYMENT_TYPES),
    ("stg_order_reviews", "review_score", (1, 2, 3, 4, 5)),
    ("customer_metrics", "customer_segment", CUSTOMER_SEGMENTS),
)

# The same kinds of rules for the stored dimensions, facts and marts.
STORED_NOT_NULL_RULES = (
    ("dim_date", ("date_day",)),
    ("dim_customers", ("customer_id", "customer_unique_id")),
    ("dim_sellers", ("seller_id",)),
    ("dim_products", ("product_id", "category")),
    ("fact_order_items", ("order_id", "product_id", "seller_id", "customer_id", "purchase_date", "total_item_value")),
    ("fact_orders", ("order_id", "customer_id", "order_status", "purchase_date")),
    ("customer_metrics", ("customer_unique_id", "lifetime_value")),
    ("monthly_sales", ("month_start",)),
    ("top_products_monthly", ("revenue_rank",)),
    ("delivery_performance_by_state", ("customer_state",)),
    ("seller_performance", ("seller_id",)),
)
STORED_UNIQUE_RULES = (
    ("dim_date", ("date_day",)),
    ("dim_customers", ("customer_id",)),
    ("dim_sellers", ("seller_id",)),
    ("dim_products", ("product_id",)),
    ("fact_order_items", ("order_id", "order_item_id")),
    ("fact_orders", ("order_id",)),
    ("customer_metrics", ("customer_unique_id",)),
    ("monthly_sales", ("month_start",)),
    ("top_products_monthly", ("month_start", "product_id")),
    ("category_region_sales", ("month_start", "category", "customer_state")),
    ("delivery_performance_by_state", ("customer_state",)),
    ("seller_performance", ("seller_id",)),
)
STORED_RELATIONSHIP_RULES = (
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "purchase_date", "dim_date", "date_day"),
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
)

# What must hold besides the value ranges before exports are published.
GATE_NOT_NULL_RULES = (
    ("fact_orders", ("order_id", "customer_id", "purchased_at")),
    ("fact_order_items", ("product_id", "seller_id")),
    ("dim_customers", ("customer_unique_id",)),
    ("dim_products", ("category",)),
)
GATE_UNIQUE_RULES = (
    ("fact_orders", ("order_id",)),
    ("fact_order_items", ("order_id", "order_item_id")),
    ("dim_customers", ("customer_id",)),
    ("dim_products", ("product_id",)),
    ("monthly_sales", ("month_start",)),
    ("customer_metrics", ("customer_unique_id",)),
)
GATE_VALUE_RULES = (
    ("fact_orders", "order_status", ORDER_STATUSES),
    ("customer_metrics", "customer_segment", CUSTOMER_SEGMENTS),
)


def not_null_violations(tables: dict[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    """One row per (table, column): rows, null rows and whether there are none."""
    frames = []
    for table, columns in rules:
        counts = tables[table].agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
        per_rule = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
            for i, c in enumerate(columns)])
        frames.append(counts.select(F.lit(table).alias("table_name"), "_rows", F.inline(per_rule))
                      .select("table_name", "column_name", F.col("_rows").alias("rows"), "null_rows"))
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def unique_violations(tables: dict[str, DataFrame], rules=UNIQUE_RULES) -> DataFrame:
    """One row per key rule: distinct repeated key values and the rows carrying them.

    A single-column key ignores nulls; a composite key groups nulls together.
    """
    frames = []
    for table, columns in rules:
        df = tables[table]
        if len(columns) == 1:
            df = df.where(F.col(columns[0]).isNotNull())
        repeated = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        frames.append(repeated.agg(
            F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
            F.count(F.lit(1)).alias("repeated_keys"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("repeated_rows")))
    return _union(frames).withColumn("passed", F.col("repeated_keys") == 0)


def orphan_references(tables: dict[str, DataFrame], rules=RELATIONSHIP_RULES) -> DataFrame:
    """One row per foreign key: child rows and distinct values with no parent (null children skipped)."""
    frames = []
    for child, ccol, parent, pcol in rules:
        keys = tables[parent].select(F.col(pcol).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        orphans = (tables[child].select(F.col(ccol).alias("_key")).where(F.col("_key").isNotNull())
                   .join(keys, "_key", "left_anti"))
        frames.append(orphans.agg(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("_key").alias("orphan_values")))
    return _union(frames).withColumn("passed", F.col("orphan_rows") == 0)


def accepted_value_violations(tables: dict[str, DataFrame], rules=ACCEPTED_VALUE_RULES) -> DataFrame:
    """One row per rule and offending value with the rows carrying it; nulls are skipped."""
    frames = []
    for table, column, values in rules:
        c = F.col(column)
        frames.append(tables[table].where(c.isNotNull() & ~c.isin(*values))
                      .groupBy(c.cast("string").alias("value"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              "value", "rows"))
    return _union(frames)


@dataclass(frozen=True)
class RangeRule:
    """``ok`` must hold on the rows where ``applies`` holds, for at least ``fraction`` of them."""
    name: str
    table: str
    ok: Column
    applies: Column
    fraction: float = 1.0


def _between(c: str, lo=None, hi=None, strict_min: bool = False) -> Column:
    x = F.col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((x > lo) if strict_min else (x >= lo))
    if hi is not None:
        cond = cond & (x <= hi)
    return cond


def _present(*cols: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def default_range_rules() -> list[RangeRule]:
    """Value ranges, lengths and column order checked on the built tables."""
    return [
        RangeRule("order_total_nonneg", "fact_orders", _between("order_total_value", 0), _present("order_total_value")),
        RangeRule("review_in_range", "fact_orders", _between("review_score", 1, 5), _present("review_score")),
        RangeRule("delivery_days_range", "fact_orders", _between("actual_delivery_days", 0, 250),
                  _present("actual_delivery_days")),
        RangeRule("delivery_date_present", "fact_orders", F.col("delivered_to_customer_at").isNotNull(),
                  F.lit(True), 0.95),
        RangeRule("price_positive", "fact_order_items", _between("price", 0, strict_min=True), _present("price")),
        RangeRule("freight_nonneg", "fact_order_items", _between("freight_value", 0), _present("freight_value")),
        RangeRule("total_covers_price", "fact_order_items", F.col("total_item_value") >= F.col("price"),
                  _present("total_item_value", "price")),
        RangeRule("state_length", "dim_customers", F.length("state") == 2, _present("state")),
        RangeRule("lat_in_box", "dim_customers", _between("lat", -34, 6), _present("lat"), 0.99),
        RangeRule("revenue_nonneg", "monthly_sales", _between("total_revenue", 0), _present("total_revenue")),
        RangeRule("late_rate_range", "monthly_sales", _between("late_delivery_rate", 0, 1),
                  _present("late_delivery_rate")),
        RangeRule("orders_at_least_one", "customer_metrics", _between("order_count", 1), _present("order_count")),
    ]


def range_violations(tables: dict[str, DataFrame], rules: list[RangeRule] | None = None) -> DataFrame:
    """One row per rule: values checked, violations, and pass within the allowed fraction.

    All rules on one table are evaluated in a single aggregation.
    """
    rules = rules if rules is not None else default_range_rules()
    by_table: dict[str, list[RangeRule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    frames = []
    for table, trs in by_table.items():
        aggs = []
        for i, r in enumerate(trs):
            aggs += [F.count_if(r.applies).alias(f"_c{i}"), F.count_if(r.applies & ~r.ok).alias(f"_v{i}")]
        counts = tables[table].agg(*aggs)
        per_rule = F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"_c{i}").alias("checked"),
                     F.col(f"_v{i}").alias("violations"), F.lit(r.fraction).alias("_fraction"))
            for i, r in enumerate(trs)])
        frames.append(counts.select(F.inline(per_rule)))
    return (_union(frames)
            .withColumn("passed", F.col("violations") <= (1 - F.col("_fraction")) * F.col("checked"))
            .drop("_fraction"))


def row_count_check(df: DataFrame, table_name: str = "fact_orders",
                    lo: int = 90_000, hi: int = 120_000) -> DataFrame:
    """One row: the table's size and whether it lies within ``lo``..``hi`` inclusive."""
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi")
                  ).withColumn("passed", F.col("rows").between(F.col("lo"), F.col("hi")))


def delivered_without_date(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders with no delivery timestamp (a warning)."""
    return (fact_orders.where(is_delivered() & F.col("delivered_to_customer_at").isNull())
            .select("order_id", "order_status", "purchased_at"))


def delivery_before_purchase(fact_orders: DataFrame) -> DataFrame:
    """Orders delivered strictly before they were bought."""
    return (fact_orders.where(F.col("delivered_to_customer_at") < F.col("purchased_at"))
            .select("order_id", "purchased_at", "delivered_to_customer_at"))


def negative_order_values(fact_orders: DataFrame) -> DataFrame:
    """Orders with a negative total, merchandise value or freight (zero is fine)."""
    return (fact_orders.where((F.col("order_total_value") < 0) | (F.col("gross_merchandise_value") < 0)
                              | (F.col("freight_value") < 0))
            .select("order_id", "order_total_value", "gross_merchandise_value", "freight_value"))


def payment_mismatches(fact_orders: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Delivered, paid orders whose payments differ from the item total by more than ``tolerance`` (a warning)."""
    diff = F.col("payment_value") - F.col("order_total_value")
    return (fact_orders.where(is_delivered() & F.col("payment_value").isNotNull()
                              & (F.abs(diff) > F.lit(tolerance).cast("decimal(18,2)")))
            .select("order_id", "order_total_value", "payment_value",
                    diff.cast("decimal(18,2)").alias("difference")))


def rank_out_of_bounds(top: DataFrame, n: int = 50) -> DataFrame:
    """Monthly top-product rows whose rank is null or outside 1..n."""
    r = F.col("revenue_rank")
    return top.where(r.isNull() | (r < 1) | (r > n)).select("month_start", "product_id", "revenue_rank")
