"""Warehouse tables maintained from streams of raw rows.

Rows of the five order tables may arrive in any order and long after the
order itself, so no watermark can bound them. Instead every stream is folded
into per-key aggregates held in the state store:

* per order: the order row, line totals, payment totals and the preferred
  review, from one union of four streams;
* per buyer row: the cleaned buyer attributes;
* per order: the preferred review with all its columns;
* per zip prefix: running coordinate sums, point count and smallest state.

Changed orders are then taken into the order fact, which is kept by purchase month. A late row costs its
month: the month's fact, its row of monthly sales, and its sums of deliveries by state are written again,
and all other months stay. A state's figures are put together from its months' sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import MONEY, is_completed, month_start
from bazaar.operators import marts, staging, star
from bazaar.plans.versions import Store, Tables, months_of, with_months
from bazaar.session import cut_lineage, join_path
from bazaar.streaming.upsert import UpsertTable, stream_raw

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")
ORDER_COLUMNS = ("customer_id", "order_status", "purchased_at", "approved_at", "delivered_to_carrier_at",
                 "delivered_to_customer_at", "estimated_delivery_at")
REVIEW_COLUMNS = ("review_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_created_at", "review_answered_at")


def _seconds(t: F.Column) -> F.Column:
    """Seconds since a fixed time without a zone, so that the session's zone and its clock changes play no part."""
    return (F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def arrived(*latest: str) -> F.Column:
    """When a row arrived: its micro-batch and, within it, the row whose times are latest."""
    return F.struct(F.current_timestamp().alias("batch"), *[F.coalesce(_seconds(F.col(c)), F.lit(0)).alias(c) for c in latest])


def review_rank_key() -> F.Column:
    """Smaller is preferred: answered before unanswered, later answers first, then smallest id."""
    answered = F.col("review_answered_at")
    return F.struct(answered.isNull().alias("unanswered"),
                    (-_seconds(answered)).alias("newest_first"),
                    F.col("review_id").alias("review_id"))


def _events(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The four order-keyed streams in one schema; columns a row does not carry are null."""
    typed_orders = staging.stg_orders(orders).select(
        "order_id", F.struct(*ORDER_COLUMNS).alias("_order"),
        arrived("delivered_to_customer_at", "delivered_to_carrier_at", "approved_at").alias("_arrived"))
    typed_items = staging.stg_order_items(items).select(
        "order_id", F.lit(1).alias("_is_item"), "price", "freight_value")
    typed_payments = staging.stg_order_payments(payments).select(
        "order_id", "payment_value", "payment_installments", "payment_type")
    typed_reviews = staging.typed_reviews(reviews).select(
        "order_id", "review_score", review_rank_key().alias("_review_key"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [typed_orders, typed_items, typed_payments, typed_reviews])


def order_state(events: DataFrame) -> DataFrame:
    """Per order: its newest row (once one has arrived), line and payment totals, and the preferred review's score."""
    return events.groupBy("order_id").agg(
        F.max_by("_order", "_arrived").alias("_order"),
        F.sum("_is_item").cast("bigint").alias("item_count"),
        F.sum("price").cast(MONEY).alias("gross_merchandise_value"),
        F.sum("freight_value").cast(MONEY).alias("freight_value"),
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("order_total_value"),
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.min("payment_type").alias("primary_payment_type"),
        F.min_by("review_score", "_review_key").alias("review_score"))


def buyer_state(customers: DataFrame) -> DataFrame:
    """Per buyer: the cleaned attributes of the newest row."""
    clean = staging.stg_customers(customers)
    columns = ("customer_unique_id", "zip_code_prefix", "city", "state")
    return (clean.select("customer_id", F.struct(*columns).alias("_row"), arrived().alias("_arrived"))
            .groupBy("customer_id").agg(F.max_by("_row", "_arrived").alias("_buyer")))


def review_state(reviews: DataFrame) -> DataFrame:
    """Per order: the preferred review with all its columns."""
    typed = staging.typed_reviews(reviews)
    return typed.groupBy("order_id").agg(
        F.min_by(F.struct(*REVIEW_COLUMNS), review_rank_key()).alias("_kept"))


def centroid_state(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: running sums and count of the points inside the box, and the smallest state."""
    return (staging.geolocation_points(geolocation).groupBy("zip_code_prefix")
            .agg(F.sum("lat").alias("lat_sum"), F.sum("lng").alias("lng_sum"),
                 F.count(F.lit(1)).alias("sample_count"), F.min("state").alias("state")))


DELIVERY_MEANS = {"avg_delivery_days": "actual_delivery_days", "avg_estimated_days": "estimated_delivery_days",
                  "avg_days_late_when_late": "late_days", "avg_seller_handling_days": "seller_handling_days",
                  "avg_carrier_transit_days": "carrier_transit_days", "avg_freight_value": "freight_value", "avg_review_score": "review_score"}


def delivery_sums(fact_orders: DataFrame) -> DataFrame:
    """Sums and counts of completed orders per purchase month and buyer state; they add up to any span of months."""
    done = fact_orders.where(is_completed()).withColumn("late_days", F.when(F.col("is_late"), F.col("delivery_delay_days")))
    return done.groupBy(month_start("purchase_date").alias("month_start"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late"),
        *[of(column).alias(f"{name}_{column}") for column in DELIVERY_MEANS.values() for name, of in (("sum", F.sum), ("count", F.count))])


def delivery_by_state(sums: DataFrame) -> DataFrame:
    """``delivery_performance_by_state`` from monthly sums."""
    mean = lambda column: F.try_divide(F.sum(f"sum_{column}").cast("double"), F.sum(f"count_{column}").cast("double"))
    late_rate = F.try_divide(F.sum("late").cast("double"), F.sum("orders").cast("double"))
    found = sums.groupBy("customer_state").agg(F.sum("orders").alias("delivered_orders"), late_rate.alias("late_rate"),
                                               *[mean(column).alias(name) for name, column in DELIVERY_MEANS.items()])
    first = ["customer_state", "delivered_orders", "avg_delivery_days", "avg_estimated_days", "late_rate"]
    return found.select(*first, *[name for name in DELIVERY_MEANS if name not in first])


class StreamedWarehouse:
    """A warehouse's tables kept from streams: an upsert table for each maintained aggregate, and the order fact with its marts."""

    def __init__(self, spark: SparkSession, state_dir: str):
        table = lambda name, key: UpsertTable(spark, join_path(state_dir, name), [key])
        self.spark = spark
        self._orders, self._buyers = table("orders", "order_id"), table("buyers", "customer_id")
        self._reviews, self._centroids = table("reviews", "order_id"), table("centroids", "zip_code_prefix")
        monthly = {"fact_orders": "purchase_date", "monthly_sales": "month_start", "delivery_sums": "month_start"}
        self.published = Store(spark, join_path(state_dir, "published"), tuple(monthly), monthly)

    # Ingest: consume everything currently available in the source folders.
    def ingest_orders(self, folders: dict[str, str], files_per_batch: int = 1) -> None:
        streams = {t: stream_raw(self.spark, folders[t], t, files_per_batch) for t in ORDER_TABLES}
        self._orders.run(order_state(_events(streams["market_orders"], streams["order_items"],
                                             streams["order_payments"], streams["order_reviews"])))

    def ingest_buyers(self, folder: str, files_per_batch: int = 1) -> None:
        self._buyers.run(buyer_state(stream_raw(self.spark, folder, "customers", files_per_batch)))

    def ingest_reviews(self, folder: str, files_per_batch: int = 1) -> None:
        self._reviews.run(review_state(stream_raw(self.spark, folder, "order_reviews", files_per_batch)))

    def ingest_geolocation(self, folder: str, files_per_batch: int = 1) -> None:
        self._centroids.run(centroid_state(stream_raw(self.spark, folder, "geolocation", files_per_batch)))

    def _changed_facts(self, orders_after: int, buyers_after: int, old: DataFrame | None) -> DataFrame:
        """Fact rows of all orders that changed, themselves or by their buyer."""
        orders = self._orders.read(orders_after).where(F.col("_order").isNotNull()).select("*", "_order.*")
        buyers = self._buyers.read().select("customer_id", "_buyer.*")
        changed = star.assemble_fact_orders(
            orders.select("order_id", *ORDER_COLUMNS), buyers,
            orders.select("order_id", "item_count", "gross_merchandise_value", "freight_value", "order_total_value"),
            orders.select("order_id", "payment_value", "max_installments", "primary_payment_type"),
            orders.select("order_id", "review_score"))
        if old is None:
            return changed
        new = self._buyers.read(buyers_after).select("customer_id", "_buyer.customer_unique_id", F.col("_buyer.state").alias("customer_state"))
        renamed = (old.drop("customer_unique_id", "customer_state").join(new, "customer_id")
                   .join(orders.select("order_id"), "order_id", "left_anti").select(*old.columns))
        return changed.unionByName(renamed)

    def refresh(self) -> None:
        """Take what was ingested since the last refresh into the order fact and its marts, and publish them together."""
        done, now = self.published.version() or [-1, -1], [self._orders.last(), self._buyers.last()]
        before = self.published.tables()
        if before and done == now:
            return
        old = before and before.read(self.spark, "fact_orders")
        changed = cut_lineage(self._changed_facts(*done, old))
        after, months, facts = Tables(before or {}), months_of(changed), changed
        if before:
            ids = changed.select("order_id")
            months |= months_of(old.join(ids, "order_id", "left_semi"))
            facts = before.read(self.spark, "fact_orders", months).join(ids, "order_id", "left_anti").unionByName(changed)

        def write(name: str, df: DataFrame) -> None:
            written = self.published.write(name, df)
            after[name] = with_months(before[name], written, months) if before else written

        write("fact_orders", facts)
        facts = after.read(self.spark, "fact_orders", months)
        write("monthly_sales", marts.monthly_sales(facts))
        write("delivery_sums", delivery_sums(facts))
        self.published.publish(now, after)
        self.published.clean()

    # Published tables
    def _table(self, name: str) -> DataFrame:
        return self.published.tables().read(self.spark, name)

    def fact_orders(self) -> DataFrame:
        return self._table("fact_orders")

    def monthly_sales(self) -> DataFrame:
        return self._table("monthly_sales")

    def delivery_performance_by_state(self) -> DataFrame:
        return delivery_by_state(self._table("delivery_sums"))

    def reviews(self) -> DataFrame:
        kept = self._reviews.read()
        return kept.select(F.col("_kept.review_id").alias("review_id"), "order_id",
                           *[F.col(f"_kept.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])

    def centroids(self) -> DataFrame:
        c = self._centroids.read()
        return c.select("zip_code_prefix", (F.col("lat_sum") / F.col("sample_count")).alias("lat"),
                        (F.col("lng_sum") / F.col("sample_count")).alias("lng"), "state", "sample_count")


UPSERT_COLUMNS = ("order_id", "customer_unique_id", "customer_state", "order_status", "purchase_date",
                  "item_count", "order_total_value", "payment_value", "review_score",
                  "actual_delivery_days", "is_late")


def stream_monthly_sales(spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the order, line, payment, review and buyer streams; return the current monthly sales."""
    w = StreamedWarehouse(spark, state_dir)
    w.ingest_orders(folders, files_per_batch)
    w.ingest_buyers(folders["customers"], files_per_batch)
    w.refresh()
    return w.monthly_sales()


def stream_order_upsert(spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the five order streams; return the upserted order fact."""
    w = StreamedWarehouse(spark, state_dir)
    w.ingest_orders(folders, files_per_batch)
    w.ingest_buyers(folders["customers"], files_per_batch)
    w.refresh()
    return w.fact_orders().select(*UPSERT_COLUMNS)


def stream_state_delivery(spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the order streams; return delivery performance by buyer state."""
    w = StreamedWarehouse(spark, state_dir)
    w.ingest_orders(folders, files_per_batch)
    w.ingest_buyers(folders["customers"], files_per_batch)
    w.refresh()
    return w.delivery_performance_by_state()


def stream_review_dedup(spark: SparkSession, reviews_folder: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the review stream; return one kept review per order."""
    w = StreamedWarehouse(spark, state_dir)
    w.ingest_reviews(reviews_folder, files_per_batch)
    return w.reviews()


def stream_zip_centroids(spark: SparkSession, geolocation_folder: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the geolocation stream; return the current zip centroids."""
    w = StreamedWarehouse(spark, state_dir)
    w.ingest_geolocation(geolocation_folder, files_per_batch)
    return w.centroids()
