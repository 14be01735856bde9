"""Data-quality and approximate profiling jobs over the review records.

* ``invalid_review_records`` lists every missing or unusable date, price or
  rating so failing rows can be quarantined.
* ``repeated_review_records`` finds rows stored more than once.
* The ``approx_*`` jobs estimate distinct counts and price percentiles with
  bounded error and bounded state: HLL sketches for distinct counts,
  and relative-error log buckets for percentiles, so a hot product or country
  never needs its rows gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from revlens.functions import fields as fx
from revlens.operators.reviews import review_records, typed_review_records
from revlens.session import new_run_dir

VALIDATED_FIELDS = ["date", "price", "stars"]
# Review rows equal in these columns are copies of one record.
COPY_KEY = ["product_url", "page_no", "position", "crawl_id"]
# HLL sketch size (log2 of the register count): about 0.8% standard error at
# large counts, while small sets are counted almost exactly from coupon lists.
HLL_LG_K = 14
# Percentile buckets grow by this factor, so any value in a bucket is within
# half a percent of any other.
PERCENTILE_BUCKET_GROWTH = 1.005


def invalid_fields(raw: DataFrame) -> DataFrame:
    """One row per review row and failing field: 'missing' or 'invalid'."""
    typers = {"date": fx.type_date, "price": fx.type_price, "stars": fx.type_stars}
    checks = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.col(f).alias("raw"),
            typers[f](f).isNull().alias("untypable"),
        )
        for f in VALIDATED_FIELDS
    ])
    fields = raw.select("product_url", "page_no", "position", "crawl_id", F.inline(checks))
    problem = (
        F.when(F.col("raw").isNull() | (F.col("raw") == ""), "missing")
        .when(F.col("untypable"), "invalid")
    )
    return (
        fields.select("product_url", "page_no", "position", "crawl_id", "field",
                      problem.alias("problem"), "raw")
        .where(F.col("problem").isNotNull())
    )


def invalid_review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine of failing fields (Parquet, shared folder) and return it."""
    out = new_run_dir(spark, "review-quarantine")
    invalid_fields(review_records(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repeated_review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical review rows (all thirteen columns) with two or more copies.

    The table guarantees that rows equal in product_url, page_no, position and
    crawl_id are copies, so grouping on those four keys finds exactly the
    groups of identical rows while shuffling keys only, not review texts;
    partial aggregation collapses copies inside each task first.
    """
    raw = review_records(spark, base_dir)
    groups = raw.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        "product_url", "page_no", "position", "crawl_id", "copies"
    )


def approx_distinct(c) -> "F.Column":
    """Estimated number of distinct non-NULL values (mergeable HLL sketch).

    The sketch ignores empty strings, so every value gets the same one-character
    prefix first; the empty string then counts like any other value.
    """
    keyed = F.concat(F.lit("v"), c.cast("string") if not isinstance(c, str) else F.col(c))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K)), F.lit(0)).cast(DoubleType())


def approx_distinct_texts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct review texts per product (HLL sketch per product)."""
    raw = review_records(spark, base_dir)
    return raw.groupBy("product_url").agg(approx_distinct("text").alias("est_texts"))


def approx_facet_cardinalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per facet, one pass over the typed rows."""
    facets = ["colour", "country", "date", "size", "stars", "product_url", "text"]
    typed = typed_review_records(spark, base_dir)
    as_text = {"date": F.col("date").cast("string"), "stars": F.col("stars").cast("string")}
    one = typed.agg(*[approx_distinct(as_text.get(f, F.col(f))).alias(f) for f in facets])
    pairs = F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast(DoubleType()).alias("est_values")) for f in facets
    ])
    return one.select(F.inline(pairs))


def price_percentiles(typed: DataFrame, key: str, quantiles=(0.5, 0.9)) -> DataFrame:
    """Lower quantiles of price per ``key`` within half a percent.

    Prices fall into geometric buckets (growth 1.005). Counts per (key,
    bucket) are combined map-side; a window per key then runs over buckets,
    not rows, to find the bucket holding each quantile rank. The bucket's
    smallest price is reported, which is within the bucket's width of the
    exact quantile. A price of 0 has a bucket of its own.
    """
    log_growth = math.log(PERCENTILE_BUCKET_GROWTH)
    price = F.col("price").cast(DoubleType())
    bucket = F.when(price > 0, F.floor(F.log(price) / F.lit(log_growth))).otherwise(F.lit(-(2**62))).cast(LongType())
    rows = typed.where(F.col(key).isNotNull() & F.col("price").isNotNull())
    buckets = rows.groupBy(key, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo")
    )
    w_cum = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(key)
    ranked = buckets.select(
        key, "bucket", "lo",
        F.sum("n").over(w_cum).alias("cum"),
        F.sum("n").over(w_all).alias("total"),
    )
    cols = []
    for q in quantiles:
        # The exact quantile is the smallest price whose cumulative count reaches q * total.
        reach = F.col("cum") >= F.ceil(F.col("total") * F.lit(q))
        cols.append(F.min(F.when(reach, F.struct("bucket", "lo"))).getField("lo").cast(DoubleType())
                    .alias(f"p{int(round(q * 100))}"))
    return ranked.groupBy(key).agg(*cols)


def approx_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile price per reviewer country, within half a percent."""
    return price_percentiles(typed_review_records(spark, base_dir), "country")


INVALID_REVIEW_RECORDS_SQL = r"""
WITH v AS (
  SELECT product_url, page_no, position, crawl_id, 'date' AS field, date AS raw,
    NOT (regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date, '%d/%m/%Y') IS NOT NULL) AS bad
  FROM review_records
  UNION ALL
  SELECT product_url, page_no, position, crawl_id, 'price', price,
    NOT COALESCE(regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]{0,2})?')
        AND TRY_CAST(replace(price, ',', '') AS DECIMAL(12,2)) IS NOT NULL, false)
  FROM review_records
  UNION ALL
  SELECT product_url, page_no, position, crawl_id, 'stars', stars,
    NOT COALESCE(regexp_full_match(stars, '[0-9]+(\.[0-9]?)?') AND TRY_CAST(stars AS DECIMAL(2,1)) IS NOT NULL, false)
  FROM review_records)
SELECT product_url, page_no, position, crawl_id, field,
  CASE WHEN raw IS NULL OR raw = '' THEN 'missing' ELSE 'invalid' END AS problem, raw
FROM v WHERE raw IS NULL OR raw = '' OR COALESCE(bad, true)
"""

REPEATED_REVIEW_RECORDS_SQL = """
SELECT product_url, page_no, position, crawl_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM review_records
GROUP BY product_url, page_no, position, crawl_id, crawled_at, colour, country, date, price, size, stars, text, title
HAVING COUNT(*) >= 2
"""
