"""Store jobs: review records -> CSV folders and back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.reviews import review_records
from revlens.sources.csv_files import (
    REVIEW_FIELDS,
    read_csv_export,
    read_single_csv,
    write_csv,
    write_single_csv,
)
from revlens.session import new_run_dir

SINK_COLUMNS = ["product_url", "page_no", "position", *REVIEW_FIELDS]
EXPORT_ORDER = ["product_url", "page_no", "position", "crawl_id"]
#: Rows of one partition when an export is read back in file order.
PART_ROWS = 20_000


def csv_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite a folder with headed CSV of every review record and read it back.

    The write is parallel (one part file per partition); page_no and position
    are written as decimal digits and read back as strings. Without
    ``out_dir`` the job writes to a new folder of its own; a given ``out_dir``
    has its contents replaced, which is what the job is for.
    """
    out_dir = out_dir or new_run_dir(spark, "csv-sink")
    rows = review_records(spark, base_dir).select(
        "product_url", F.col("page_no").cast("string"), F.col("position").cast("string"), *REVIEW_FIELDS
    )
    write_csv(rows, out_dir)
    return read_csv_export(spark, out_dir, SINK_COLUMNS)


def single_file_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the review records as exactly one CSV part file in a stable order
    (product_url, page_no, position, crawl_id) and read it back in file order."""
    out_dir = out_dir or new_run_dir(spark, "single-export")
    rows = review_records(spark, base_dir)
    written = write_single_csv(rows, out_dir, EXPORT_ORDER, REVIEW_FIELDS)
    # Row numbers tell where a row belongs. orderBy would first read and parse the whole file once more, for a sample.
    part = F.floor((F.col("row_no") - 1) / PART_ROWS).cast("int")
    return (read_single_csv(spark, out_dir, REVIEW_FIELDS)
            .repartitionById(written // PART_ROWS + 1, part).sortWithinPartitions("row_no"))


def store_view_as_csv(spark: SparkSession, df: DataFrame, view_name: str, out_dir: str) -> DataFrame:
    """Register ``df`` under a replaceable view name, overwrite ``out_dir`` with
    one headed CSV part file of the view's eight review fields, and read the
    folder back as strings."""
    df.createOrReplaceTempView(view_name)
    write_single_csv(spark.table(view_name).select(*REVIEW_FIELDS), out_dir)
    return read_single_csv(spark, out_dir, REVIEW_FIELDS).select(*REVIEW_FIELDS)


def review_table_to_csv(spark: SparkSession, base_dir: str, view_name: str = "reviews",
                        out_dir: str | None = None) -> DataFrame:
    """Store job: register the review records under a replaceable view name, overwrite one folder with
    a single headed CSV part file of their eight fields, and read it back as strings."""
    out_dir = out_dir or new_run_dir(spark, "review-csv")
    return store_view_as_csv(spark, review_records(spark, base_dir), view_name, out_dir)


def csv_part_files(out_dir: str) -> list[str]:
    """Names of the CSV part files in a local export folder."""
    return sorted(f for f in os.listdir(out_dir) if f.startswith("part-") and f.endswith(".csv"))


# --- reference SQL (DuckDB): what the exported folders hold ---------------------------

CSV_SINK_SQL = """
SELECT product_url, CAST(page_no AS VARCHAR) AS page_no, CAST(position AS VARCHAR) AS position,
  colour, country, date, price, size, stars, text, title FROM review_records
"""

REVIEW_TABLE_TO_CSV_SQL = "SELECT colour, country, date, price, size, stars, text, title FROM review_records"

SINGLE_FILE_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_url, page_no, position, crawl_id) AS BIGINT) AS row_no,
  colour, country, date, price, size, stars, text, title FROM review_records
"""
