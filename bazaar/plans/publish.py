"""Writing the warehouse and the analysis exports, and the daily gated refresh.

Stored tables are written once and read back, so every later table (and every
analysis) reads the materialised fact instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators import delivery, quality, reports, sales
from bazaar.plans.warehouse import DIMENSIONS, FACTS, MARTS, STAGING, STORED, Warehouse
from bazaar.session import cut_lineage, join_path
from bazaar.sources.files import replacing
from bazaar.sources.landing import raw_load, source_exists

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("rows", T.LongType(), False)])


# Every staging table is read whole by one of these tables, so a value that can't be cast stops the build there.
CASTS_TRIED = {"fact_orders": ("stg_orders", "stg_customers", "stg_order_items", "stg_order_payments", "stg_order_reviews"),
               "dim_sellers": ("stg_sellers", "stg_geolocation"), "dim_products": ("stg_products",)}


def _trying_casts(w: Warehouse, name: str) -> DataFrame:
    """The table ``name``, computed so that its staging tables' other columns are cast too. Texts need no cast."""
    if name not in CASTS_TRIED or name in w.__dict__:
        return w.table(name)
    tried = copy(w)
    for staged in CASTS_TRIED[name]:
        df = w.table(staged)
        cast = [f.name for f in df.schema if f.dataType != T.StringType()]
        if cast:
            tried.__dict__[staged] = df.observe(Observation(), *[F.count(F.col(c)).alias(c) for c in cast])
    return tried.table(name)


def build_tables(w: Warehouse, write: Callable[[str, DataFrame], DataFrame]) -> None:
    """Hand every stored table to ``write``, which returns it read back for the tables that need it.

    Tables that don't need each other are written at the same time, so small ones don't wait for large ones.
    A table that can't be made stops the build before any after it is begun.
    """
    for group in (DIMENSIONS + FACTS, MARTS):
        with ThreadPoolExecutor(len(group)) as pool:
            begun = [pool.submit(write, name, _trying_casts(w, name)) for name in group]
        w.__dict__.update(zip(group, [table.result() for table in begun]))


def warehouse_build(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet",
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Build the whole warehouse: staging as temp views, then dimensions, facts and marts as tables.

    Returns (table_name, rows) for the twelve stored tables, counted while they are written. Each table is
    overwritten in full, so a rerun after a stop gives identical tables.
    """
    w = warehouse or Warehouse(spark, raw_dir, fmt)
    for name in STAGING:
        w.table(name).createOrReplaceTempView(name)
    counts = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path, seen = join_path(out_dir, name), Observation()
        replacing(df.observe(seen, F.count(F.lit(1)).alias("rows"))).parquet(path)
        counts[name] = seen.get["rows"]
        return spark.read.schema(df.schema).parquet(path)

    build_tables(w, write)
    return spark.createDataFrame([(name, counts[name]) for name in STORED], COUNT_SCHEMA)


# Exports: name -> (job over a warehouse, sort columns)
EXPORTS = ("monthly_sales", "category_by_state_revenue", "customer_segments",
           "gold_customer_categories", "top50_sellers", "delivery_by_state")


# Rows of each export follow these columns; a minus sign means largest first.
EXPORT_ORDER = {
    "monthly_sales": ["month_start"],
    "category_by_state_revenue": ["category", "customer_state"],
    "customer_segments": ["-revenue", "customer_segment"],
    "gold_customer_categories": ["-revenue", "category"],
    "top50_sellers": ["seller_rank"],
    "delivery_by_state": ["slow_rank"],
}


def export_frames(w: Warehouse) -> dict[str, DataFrame]:
    """The six exported result sets, each sorted as its analysis states."""
    return {
        "monthly_sales": sales.monthly_trend(w.monthly_sales),
        "category_by_state_revenue": sales.category_state_pivot(w.category_region_sales)
        .orderBy("category", "customer_state"),
        "customer_segments": sales.segment_summary(w.customer_metrics),
        "gold_customer_categories": sales.segment_top_categories(
            w.fact_order_items, w.dim_customers, w.customer_metrics, w.dim_products)
        .orderBy(F.col("revenue").desc(), F.col("category").asc()),
        "top50_sellers": sales.seller_pareto(w.seller_performance).orderBy("seller_rank"),
        "delivery_by_state": delivery.delivery_state_ranking(w.delivery_performance_by_state),
    }


def rounded(df: DataFrame, digits: int = 3) -> DataFrame:
    """Round every floating-point column half-to-even; other columns stay as they are."""
    return df.select(*[F.bround(F.col(f.name), digits).alias(f.name)
                       if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                       for f in df.schema.fields])


def export_csv(df: DataFrame, path: str, order: list[str], digits: int = 3) -> int:
    """Write a small report table as one headered CSV file in the given order; returns the rows written."""
    rounded(df.repartition(1).sortWithinPartitions(*(F.desc(c[1:]) if c[0] == "-" else F.asc(c) for c in order)), digits).write.mode("overwrite").option(
        "header", "true").option("escape", '"').csv(path)
    return df.sparkSession.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).count()


def export_json(df: DataFrame, path: str) -> int:
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.text(path).count()


def analysis_exports(w: Warehouse, out_dir: str) -> DataFrame:
    """Write the six CSV exports and the KPI JSON document; returns (export, rows).

    Facts and marts that aren't stored yet are computed once, as most exports need several of them.
    """
    w = w.once(*FACTS, *MARTS)
    counts = [(name, export_csv(df, join_path(out_dir, name), EXPORT_ORDER[name])) for name, df in export_frames(w).items()]
    kpis = reports.kpi_report(w.monthly_sales, w.top_products_monthly, w.category_region_sales,
                              w.customer_metrics, w.seller_performance, w.fact_orders,
                              w.delivery_performance_by_state, sales.segment_top_categories(
                                  w.fact_order_items, w.dim_customers, w.customer_metrics, w.dim_products))
    counts.append(("kpis", export_json(reports.kpi_document(kpis), join_path(out_dir, "kpis"))))
    schema = T.StructType([T.StructField("export", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return w.spark.createDataFrame(counts, schema)


# Column types of each export when read back: dates as dates, numbers as doubles, text as strings.
_D, _N, _S = T.DateType(), T.DoubleType(), T.StringType()
EXPORT_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "monthly_sales": [("month_start", _D), ("orders", _N), ("customers", _N), ("items_sold", _N),
                      ("gross_merchandise_value", _N), ("freight_value", _N), ("total_revenue", _N),
                      ("avg_order_value", _N), ("avg_review_score", _N), ("late_delivery_rate", _N)],
    "category_by_state_revenue": [("category", _S), ("customer_state", _S), ("revenue", _N)],
    "customer_segments": [("customer_segment", _S), ("customers", _N), ("revenue", _N), ("avg_ltv", _N),
                          ("avg_orders", _N), ("revenue_share", _N), ("customer_share", _N)],
    "gold_customer_categories": [("category", _S), ("revenue", _N), ("buyers", _N)],
    "top50_sellers": [("seller_rank", _N), ("seller_id", _S), ("seller_state", _S), ("seller_city", _S),
                      ("units_sold", _N), ("orders", _N), ("revenue", _N), ("cum_share", _N)],
    "delivery_by_state": [("slow_rank", _N), ("customer_state", _S), ("delivered_orders", _N),
                          ("avg_delivery_days", _N), ("avg_estimated_days", _N), ("late_rate", _N),
                          ("avg_days_late_when_late", _N), ("avg_seller_handling_days", _N),
                          ("avg_carrier_transit_days", _N), ("avg_freight_value", _N),
                          ("avg_review_score", _N)],
}


def read_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the six CSV exports with explicit schemas and the KPI document; a missing one is an error."""
    frames = {}
    for name in (*EXPORTS, "kpis"):
        path = join_path(export_dir, name)
        if not source_exists(spark, path):
            raise FileNotFoundError(f"export missing: {name} (looked in {export_dir})")
        if name == "kpis":
            frames[name] = spark.read.json(path)
        else:
            schema = T.StructType([T.StructField(c, t, True) for c, t in EXPORT_SCHEMAS[name]])
            frames[name] = (spark.read.option("header", "true").option("escape", '"')
                            .option("mode", "FAILFAST").schema(schema).csv(path))
    return frames


def dataset_row_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """(dataset, rows) for every export read back, as a dashboard checks before drawing."""
    frames = read_exports(spark, export_dir)
    parts = [df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows")) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


# Quality: (check, severity). Warnings never stop a run.
def warehouse_tests(w: Warehouse) -> DataFrame:
    """The build's tests as one table: check, detail, violations, severity and status."""
    tables = {n: w.table(n) for n in STAGING + STORED}
    nn = quality.not_null_violations(tables, quality.NOT_NULL_RULES + quality.STORED_NOT_NULL_RULES).select(
        F.lit("not_null").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("detail"),
        F.col("null_rows").alias("violations"), F.lit("error").alias("severity"))
    uq = quality.unique_violations(tables, quality.UNIQUE_RULES + quality.STORED_UNIQUE_RULES).select(
        F.lit("unique").alias("check"), F.concat_ws(".", "table_name", "key_columns").alias("detail"),
        F.col("repeated_keys").alias("violations"), F.lit("error").alias("severity"))
    rel = quality.orphan_references(tables, quality.RELATIONSHIP_RULES + quality.STORED_RELATIONSHIP_RULES).select(
        F.lit("relationship").alias("check"), F.concat_ws(" -> ", "child", "parent").alias("detail"),
        F.col("orphan_rows").alias("violations"), F.lit("error").alias("severity"))
    rules = {f"{t}.{c}" for t, c, _ in quality.ACCEPTED_VALUE_RULES}
    acc = (quality.accepted_value_violations(tables)
           .groupBy(F.concat_ws(".", "table_name", "column_name").alias("detail"))
           .agg(F.sum("rows").alias("violations")))
    acc_all = (w.spark.createDataFrame([(r,) for r in sorted(rules)], "detail string")
               .join(acc, "detail", "left")
               .select(F.lit("accepted_values").alias("check"), "detail",
                       F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                       F.lit("error").alias("severity")))
    fo, top = w.fact_orders, w.top_products_monthly
    singular = [
        ("delivered_without_date", quality.delivered_without_date(fo), "warn"),
        ("delivery_before_purchase", quality.delivery_before_purchase(fo), "error"),
        ("negative_order_values", quality.negative_order_values(fo), "error"),
        ("payment_mismatches", quality.payment_mismatches(fo), "warn"),
        ("rank_out_of_bounds", quality.rank_out_of_bounds(top), "error"),
    ]
    sing = [df.agg(F.lit("singular").alias("check"), F.lit(name).alias("detail"),
                   F.count(F.lit(1)).alias("violations"), F.lit(sev).alias("severity"))
            for name, df, sev in singular]
    results = reduce(DataFrame.unionByName, [nn, uq, rel, acc_all, *sing])
    return results.withColumn(
        "status", F.when(F.col("violations") == 0, "pass")
        .when(F.col("severity") == "warn", "warn").otherwise("fail"))


def quality_gate(w: Warehouse, row_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Per built table: rows, checks run, failed checks and success.

    The size of the order fact is checked only against ``row_bounds`` that the caller gives.
    """
    rules = quality.default_range_rules()
    names = sorted({r.table for r in rules} | {r[0] for r in quality.GATE_UNIQUE_RULES})
    tables = {n: w.table(n) for n in names}
    table_of = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.table)])
    results = [
        quality.range_violations(tables, rules).select(table_of[F.col("rule")].alias("table_name"), "rule", "passed"),
        quality.not_null_violations(tables, quality.GATE_NOT_NULL_RULES).select(
            "table_name", F.concat(F.lit("not_null "), "column_name").alias("rule"), "passed"),
        quality.unique_violations(tables, quality.GATE_UNIQUE_RULES).select(
            "table_name", F.concat(F.lit("unique "), "key_columns").alias("rule"), F.col("repeated_keys") == 0),
    ]
    for table, column, values in quality.GATE_VALUE_RULES:
        odd = tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        results.append(odd.agg(F.lit(table).alias("table_name"), F.lit(f"values {column}").alias("rule"),
                               (F.count(F.lit(1)) == 0).alias("passed")))
    if row_bounds:
        results.append(quality.row_count_check(w.fact_orders, "fact_orders", *row_bounds).select(
            "table_name", F.lit("row_count").alias("rule"), "passed"))
    sizes = reduce(DataFrame.union, [t.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n, t in tables.items()])
    checks = (reduce(DataFrame.union, results).groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("checks"),
                   F.bool_and("passed").alias("success"),
                   F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("rule")))).alias("failed_checks")))
    return checks.join(sizes, "table_name").select("table_name", "rows", "checks", "success", "failed_checks")


def gated_refresh(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet",
                  row_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Load the raw tables, then build, test, gate and publish from what was loaded.

    Returns one row per output: (output, rows written or null, written).
    """
    landing = join_path(out_dir, "raw")
    landed = raw_load(spark, raw_dir, landing, fmt)
    refreshed = refresh(Warehouse(spark, landing), out_dir, row_bounds)
    return landed.select(F.col("table_name").alias("output"), "rows", F.lit(True).alias("written")).unionByName(refreshed)


def refresh(w: Warehouse, out_dir: str, row_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Build and test the warehouse, and publish exports only when no error-level check fails.

    Built tables are replaced before the gate runs; the gate guards only the
    exports. The quality report is written either way.
    """
    built = warehouse_build(w.spark, w.raw.raw_dir, join_path(out_dir, "warehouse"), warehouse=w)
    tests, gate = cut_lineage(warehouse_tests(w)), cut_lineage(quality_gate(w, row_bounds))
    report = tests.agg(F.collect_list(F.struct(*tests.columns)).alias("tests")).select(
        "tests", gate.agg(F.collect_list(F.struct(*gate.columns))).scalar().alias("gate"))
    export_json(report, join_path(out_dir, "quality"))
    failed = (tests.where(F.col("status") == "fail").limit(1).count()
              + gate.where(~F.col("success")).limit(1).count())
    outputs = built.select(F.col("table_name").alias("output"), "rows", F.lit(True).alias("written"))
    if failed:
        skipped = w.spark.createDataFrame([(n, None, False) for n in (*EXPORTS, "kpis")],
                                          "output string, rows bigint, written boolean")
        return outputs.unionByName(skipped)
    exported = analysis_exports(w, join_path(out_dir, "exports"))
    return outputs.unionByName(exported.select(F.col("export").alias("output"), "rows",
                                               F.lit(True).alias("written")))
