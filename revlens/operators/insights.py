"""Further review and crawl insights built from the stored tables.

* ``price_history_by_product``: the price shown on every successful fetch of
  every product page, so price changes across crawls can be charted.
* ``review_volume_by_month``: reviews and exact mean rating per product and
  calendar month of the review date.
* ``shared_review_texts``: review texts posted on more than one product, a
  sign of copied or seeded reviews.
* ``country_rating_mix``: the share of each star rating among a country's
  rated reviews.
* ``crawl_freshness``: for every requested product, how old its current page
  copy was when it was requested, and whether a refetch is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.functions.html_pass import parse_pages
from revlens.operators.pages import PRODUCT_URL_PATTERN, canonical_product_url, crawled_pages
from revlens.session import read_table
from revlens.operators.reviews import (
    TYPED_REVIEWS_SQL,
    avg_rating_of,
    review_records,
    sql_avg_rating,
    typed_review_records,
)


def price_history_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per successful fetch of a product page: the displayed price as
    text and as a number (currency sign and thousands commas removed)."""
    fetches = crawled_pages(spark, base_dir).where(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & F.col("url").rlike(PRODUCT_URL_PATTERN)
    )
    parsed = parse_pages(fetches, "fetched_at")
    raw = fx.strip_ws("price_text")
    return parsed.select(
        F.col("url").alias("product_url"),
        "page_id",
        "fetched_at",
        raw.alias("price_raw"),
        fx.type_price(fx.strip_currency(raw)).alias("price"),
    )


def review_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per product and month of the review date (rows without a readable
    date are left out), with the exact mean rating of the month."""
    typed = typed_review_records(spark, base_dir).where(F.col("date").isNotNull())
    agg = typed.groupBy("product_url", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("s"), F.count("stars").alias("n")
    )
    return agg.select("product_url", "month", "reviews", avg_rating_of("s", "n").alias("avg_rating"))


def shared_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty review texts that appear on two or more products (exact text).

    Two aggregations: (text, product) pairs first, combined map-side, so a
    text repeated many times on one product costs one row per task; then per
    text the number of products and of review rows.
    """
    rows = review_records(spark, base_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    pairs = rows.groupBy("text", "product_url").agg(F.count(F.lit(1)).alias("n"))
    per_text = pairs.groupBy("text").agg(
        F.count(F.lit(1)).alias("products"), F.sum("n").alias("reviews")
    )
    return per_text.where(F.col("products") >= 2)


def country_rating_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and rating: rated reviews and their share of the country's rated reviews.

    Counts per (country, rating) combine map-side; the country totals come
    from the same small aggregate, so no review row is shuffled twice.
    """
    typed = typed_review_records(spark, base_dir).where(F.col("country").isNotNull() & F.col("stars").isNotNull())
    counts = typed.groupBy("country", "stars").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("country").agg(F.sum("reviews").alias("total"))
    return counts.join(totals, "country").select(
        "country", "stars", "reviews",
        (F.col("reviews") / F.col("total")).alias("share"),
    )


# A product page copy older than this when requested is due for a refetch.
REFETCH_AFTER_DAYS = 30


def crawl_freshness(spark: SparkSession, base_dir: str, refetch_after_days: int = REFETCH_AFTER_DAYS) -> DataFrame:
    """For every crawl target: its canonical product URL, when the current copy
    of that page was fetched, its age in days at request time (negative when
    fetched after the request), and whether a refetch is due (no current copy,
    or older than ``refetch_after_days``)."""
    targets = read_table(spark, base_dir, "crawl_targets").select(
        "target_id", "requested_at", canonical_product_url("product_url").alias("canonical")
    )
    ok = crawled_pages(spark, base_dir).where((F.col("http_status") == 200) & F.col("html").isNotNull())
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    joined = targets.join(latest, targets["canonical"] == latest["url"], "left")
    age = (F.unix_micros("requested_at") - F.unix_micros("fetched_at")) / F.lit(86_400_000_000.0)
    return joined.select(
        "target_id", "canonical", "fetched_at",
        age.alias("age_days"),
        (F.col("fetched_at").isNull() | (age > refetch_after_days)).alias("refetch_due"),
    )


REVIEW_VOLUME_BY_MONTH_SQL = f"""
WITH {TYPED_REVIEWS_SQL}
SELECT product_url, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS reviews,
  {sql_avg_rating()} AS avg_rating
FROM typed WHERE date IS NOT NULL GROUP BY 1, 2
"""

SHARED_REVIEW_TEXTS_SQL = """
SELECT text, CAST(COUNT(DISTINCT product_url) AS BIGINT) AS products, CAST(COUNT(*) AS BIGINT) AS reviews
FROM review_records WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING COUNT(DISTINCT product_url) >= 2
"""

COUNTRY_RATING_MIX_SQL = f"""
WITH {TYPED_REVIEWS_SQL},
c AS (SELECT country, stars, COUNT(*) AS reviews FROM typed
      WHERE country IS NOT NULL AND stars IS NOT NULL GROUP BY country, stars)
SELECT country, stars, CAST(reviews AS BIGINT) AS reviews,
  CAST(reviews AS DOUBLE) / SUM(reviews) OVER (PARTITION BY country) AS share
FROM c
"""

CRAWL_FRESHNESS_SQL = r"""
WITH latest AS (
  SELECT url, MAX(fetched_at) AS fetched_at FROM crawled_pages
  WHERE http_status = 200 AND html IS NOT NULL GROUP BY url),
t AS (SELECT target_id, requested_at, regexp_replace(product_url, '^\s+|\s+$', '', 'g') AS u FROM crawl_targets),
p AS (SELECT *, regexp_full_match(u, '(?i:https?://shop\.example)([/?#].*)?') AS ok,
        regexp_extract(u, '^(?i:https?://shop\.example)(/[^?#]*)?', 1) AS path FROM t),
c AS (SELECT *, regexp_extract(path, '^(?:/[^/]*)*?/(?:dp|gp/product)/([^/]*)', 1) AS code FROM p),
k AS (SELECT target_id, requested_at,
        CASE WHEN ok AND code <> '' THEN 'https://shop.example/dp/' || code END AS canonical FROM c)
SELECT target_id, canonical, l.fetched_at,
  (epoch_us(requested_at) - epoch_us(l.fetched_at)) / 86400000000.0 AS age_days,
  l.fetched_at IS NULL OR (epoch_us(requested_at) - epoch_us(l.fetched_at)) / 86400000000.0 > 30 AS refetch_due
FROM k LEFT JOIN latest l ON k.canonical = l.url
"""

PRICE_HISTORY_BY_PRODUCT_SQL = r"""
WITH f AS (SELECT url AS product_url, page_id, fetched_at,
    CASE WHEN regexp_matches(html, '<span [^>]*class="a-offscreen"[^>]*>')
      THEN regexp_replace(regexp_extract(html, '<span [^>]*class="a-offscreen"[^>]*>([^<]*)</span>', 1),
                          '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') END AS price_raw
  FROM crawled_pages
  WHERE http_status = 200 AND html IS NOT NULL AND regexp_full_match(url, 'https://shop\.example/dp/[^/?#]+'))
SELECT product_url, page_id, fetched_at, price_raw,
  CASE WHEN regexp_full_match(replace(substring(price_raw, 2), ',', ''), '[0-9]+(\.[0-9]{0,2})?')
       THEN TRY_CAST(replace(substring(price_raw, 2), ',', '') AS DECIMAL(12,2)) END AS price
FROM f
"""
