"""What buyers write about late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import is_completed
from bazaar.operators.star import is_late

# A letter and the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def late_review_words(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per word: how many reviews of late and of punctual deliveries use it, and their share of all such reviews.

    Letter case and repetition within a review don't count; accents do.
    """
    done = orders.where(is_completed()).select("order_id", is_late().alias("late"))
    told = (reviews.where(F.col("review_comment_message").isNotNull())
            .select("order_id", "review_comment_message").join(done, "order_id"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    late, punctual = (told.agg(F.count_if(kind).cast("double")).scalar() for kind in (F.col("late"), ~F.col("late")))
    return (told.select("late", F.explode(words).alias("word"))
            .groupBy("word").agg(F.count_if("late").alias("late_reviews"), F.count_if(~F.col("late")).alias("punctual_reviews"))
            .select("*", F.try_divide("late_reviews", late).alias("late_share"),
                    F.try_divide("punctual_reviews", punctual).alias("punctual_share")))
