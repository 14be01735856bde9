"""Extract job: requested product URLs -> stored review table and error report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.extract import _SQL_RECORDS, ExtractionRun
from revlens.operators.pages import canonical_product_url
from revlens.session import new_run_dir, read_table


def requested_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical URLs of the crawl targets; each product once, unreadable URLs skipped."""
    targets = read_table(spark, base_dir, "crawl_targets")
    canon = targets.select(canonical_product_url("product_url").alias("product_url"))
    return canon.where(F.col("product_url").isNotNull()).distinct()


def run_crawl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Extract reviews for the requested products and write, under ``out_dir``,
    ``reviews`` (raw review table) and ``extraction_errors`` (the run's report).
    Returns ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "crawl")
    wanted = requested_products(spark, base_dir)
    run = ExtractionRun(spark, base_dir, products=wanted)
    run.records().write.mode("overwrite").parquet(os.path.join(out_dir, "reviews"))
    run.errors(wanted).write.mode("overwrite").parquet(os.path.join(out_dir, "extraction_errors"))
    return out_dir


def crawl_to_review_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole extract job; returns the written review table."""
    out_dir = run_crawl(spark, base_dir)
    return spark.read.parquet(os.path.join(out_dir, "reviews"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

# The crawl's review rows: extraction records of the requested products.
CRAWLED_RECORDS_SQL = _SQL_RECORDS + r""",
tt AS (SELECT regexp_replace(product_url, '^\s+|\s+$', '', 'g') AS u FROM crawl_targets),
tp AS (SELECT regexp_full_match(u, '(?i:https?://shop\.example)([/?#].*)?') AS ok,
        regexp_extract(regexp_extract(u, '^(?i:https?://shop\.example)(/[^?#]*)?', 1),
                       '^(?:/[^/]*)*?/(?:dp|gp/product)/([^/]*)', 1) AS code FROM tt),
wanted AS (SELECT DISTINCT 'https://shop.example/dp/' || code AS product_url FROM tp WHERE ok AND code <> ''),
crawled AS (SELECT product_url, page_no, position, colour, country, date, price, size, stars, text, title
  FROM records WHERE product_url IN (SELECT product_url FROM wanted))
"""

CRAWL_TO_REVIEW_TABLE_SQL = CRAWLED_RECORDS_SQL + "SELECT * FROM crawled"
