"""Dashboard jobs: exported CSV folders -> one selection's KPIs and breakdowns."""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.reviews import (
    DASHBOARD_ROWS_SQL,
    DEFAULT_SELECTION_LABEL,
    SELECTION_PASSED_CTES_SQL,
    dashboard_summary,
    facet_predicate,
    load_selection,
    type_reviews,
)
from revlens.plans.crawl import CRAWLED_RECORDS_SQL, run_crawl
from revlens.plans.store import store_view_as_csv
from revlens.sources.csv_files import csv_skip_bad_lines


def dashboard_from_export(spark: SparkSession, export_root: str, selection: dict[str, Any]) -> DataFrame:
    """Find the CSV files under ``export_root`` at any depth, drop malformed
    records, type the fields, apply ``selection`` and return the dashboard rows
    (a 'total' row with the KPIs plus sales per country, size and colour)."""
    typed = type_reviews(csv_skip_bad_lines(spark, export_root))
    return dashboard_summary(typed.where(facet_predicate(selection)))


def crawl_export_dashboard(spark: SparkSession, base_dir: str, label: str = DEFAULT_SELECTION_LABEL,
                           selection_id: int | None = None) -> DataFrame:
    """End-to-end job: extract reviews for the requested products (writing the
    error report), store them as one CSV folder, read it back, and compute one
    saved selection's dashboard numbers."""
    selection = load_selection(spark, base_dir, label, selection_id)
    run_dir = run_crawl(spark, base_dir)
    reviews = spark.read.parquet(os.path.join(run_dir, "reviews"))
    stored = store_view_as_csv(spark, reviews, "crawled_reviews", os.path.join(run_dir, "csv"))
    return dashboard_summary(type_reviews(stored).where(facet_predicate(selection)))


# --- reference SQL (DuckDB) ----------------------------------------------------------

CRAWL_EXPORT_DASHBOARD_SQL = CRAWLED_RECORDS_SQL + r""",
typed AS (SELECT NULLIF(colour, '') AS colour, country,
    CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]{0,2})?')
         THEN TRY_CAST(replace(price, ',', '') AS DECIMAL(12,2)) END AS price,
    NULLIF(size, '') AS size,
    CASE WHEN regexp_full_match(stars, '[0-9]+(\.[0-9]?)?') THEN TRY_CAST(stars AS DECIMAL(2,1)) END AS stars,
    text, title
  FROM crawled),
""" + SELECTION_PASSED_CTES_SQL.format(label=DEFAULT_SELECTION_LABEL) + DASHBOARD_ROWS_SQL
