"""What customers write in review comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import exact_round
from mercato.functions.text import composed


def _words(text: str) -> Column:
    found = F.regexp_extract_all(F.lower(composed(F.col(text))), F.lit(r"\p{L}+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def review_complaint_words(reviews: DataFrame, min_reviews: int = 30) -> DataFrame:
    """Words in at least `min_reviews` review comments, with their share in bad and in good reviews.

    Bad reviews have a score of 1 or 2, good ones of 4 or 5; others don't count. Words are runs of
    letters of any script in lower case, each counted once per review. Shares are of the reviews
    that have any word.
    """
    rated = reviews.where(F.col("review_score").isin(1, 2, 4, 5)).select(
        (F.col("review_score") <= 2).alias("bad"),
        F.array_distinct(F.concat(_words("review_comment_title"), _words("review_comment_message"))).alias("words"))
    counts = [F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")]
    total = F.broadcast(rated.where(F.size("words") > 0).agg(*counts).toDF("all_bad", "all_good"))
    return (rated.select("bad", F.explode("words").alias("word")).groupBy("word").agg(*counts)
            .where(F.col("bad_reviews") + F.col("good_reviews") >= min_reviews).crossJoin(total)
            .select("word", "bad_reviews", "good_reviews",
                    exact_round(100 * F.col("bad_reviews"), F.col("all_bad"), 2).alias("pct_of_bad"),
                    exact_round(100 * F.col("good_reviews"), F.col("all_good"), 2).alias("pct_of_good")))
