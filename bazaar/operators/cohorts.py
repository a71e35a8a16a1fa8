"""Customer cohorts: how many people of each first-purchase month buy again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import is_live, month_start


def monthly_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Per (cohort month, months since): active people, cohort size and retention.

    People are reduced to their distinct active months first; the cohort is the
    earliest of those, found with a window partitioned by person (each person's
    months are few). Every person is active in month 0 of their own cohort, so the
    cohort size is the month-0 count, spread over the small aggregated table.
    """
    person_months = (fact_orders.where(is_live() & F.col("customer_unique_id").isNotNull())
                     .select("customer_unique_id", month_start("purchase_date").alias("month"))
                     .distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = (person_months.withColumn("cohort_month", first)
              .withColumn("months_since",
                          F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_people")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_people"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_people").cast("double") / F.col("cohort_size").cast("double"))
            .select("cohort_month", "months_since", "active_people", "cohort_size", "retention"))
