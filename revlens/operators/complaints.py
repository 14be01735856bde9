"""Words that set a product's poor reviews apart from its good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.reviews import review_records
from revlens.plans.current import CURRENT_REVIEWS_SQL, latest_readings

POOR, GOOD, TOP = 2, 4, 10


def complaint_words(reviews: DataFrame, top: int = TOP) -> DataFrame:
    """Per product the ``top`` words whose share of poor reviews exceeds that of good ones most.

    Words are runs of letters, marks and digits in lower case and count once a review. Within
    a product the shares have the same denominators, so whole numbers (``lead``) rank the
    words exactly. Counts are combined before every shuffle, and a product's words are cut
    to the top ones in each task first.
    """
    kind = F.when(F.col("stars") <= POOR, "poor").when(F.col("stars") >= GOOD, "good")
    judged = reviews.select("product_url", "text", kind.alias("kind")).where("kind is not null")
    is_kind = lambda k, out: F.count_if(F.col("kind") == k).alias(out)
    totals = judged.groupBy("product_url").agg(is_kind("poor", "all_poor"), is_kind("good", "all_good")).where("all_poor > 0")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    counts = (judged.select("product_url", "kind", F.explode(words).alias("word"))
              .groupBy("product_url", "word").agg(is_kind("poor", "poor"), is_kind("good", "good")).where("poor > 0"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    lead = wide("poor") * F.greatest(wide("all_good"), F.lit(1)) - wide("good") * wide("all_poor")
    excess = F.col("poor") / F.col("all_poor") - F.coalesce(F.try_divide("good", "all_good"), F.lit(0.0))
    order = Window.partitionBy("product_url").orderBy(F.desc("lead"), F.desc("poor"), "word")
    return (counts.join(totals, "product_url").withColumn("lead", lead).where("lead > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("product_url", "rank", "word", "poor", "good", excess.alias("excess")))


def complaint_words_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each product's poor reviews apart, each review counted as last read."""
    return complaint_words(latest_readings(review_records(spark, base_dir)))


COMPLAINT_WORDS_BY_PRODUCT_SQL = CURRENT_REVIEWS_SQL + r""",
judged AS (SELECT product_url, stars <= 2 AS is_poor, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM current_reviews WHERE stars <= 2 OR stars >= 4),
totals AS (SELECT product_url, count(*) FILTER (is_poor) AS p, count(*) FILTER (NOT is_poor) AS g FROM judged GROUP BY ALL HAVING p > 0),
counts AS (SELECT product_url, word, count(*) FILTER (is_poor) AS poor, count(*) FILTER (NOT is_poor) AS good
  FROM (SELECT product_url, is_poor, unnest(words) AS word FROM judged) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_url ORDER BY poor * greatest(g, 1) - good * p DESC, poor DESC, word) AS rank
  FROM counts JOIN totals USING (product_url) WHERE poor * greatest(g, 1) > good * p)
SELECT product_url, CAST(rank AS INTEGER) AS rank, word, poor, good, poor / p - CASE WHEN g > 0 THEN good / g ELSE 0 END AS excess
FROM ranked WHERE rank <= 10
"""
