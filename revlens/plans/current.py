"""The current review table: every review once, as it was last read.

Crawls read the same places (a product's page and position) again and again. The current
table holds the latest reading of each place. It is stored, and further crawls are added to
it in any order; adding one again changes nothing.

The table is a folder in any file system that Spark writes:

* ``data-*/bucket=N``: Parquet files, places dealt over buckets by a hash of product and page,
  so a product with a large share of all reviews fills many buckets;
* ``versions/version=N``: which buckets an addition rewrote, and where they are now.

An addition first finds the readings that are newer than the stored ones, from their keys alone,
and then rewrites only the buckets with such readings. It takes effect when its small version
file is written: a job that fails before leaves the table as it was, and of two jobs that add
at once the later one fails without effect. Older data stay until they are removed by hand.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.messages import RECORD_MEMBERS
from revlens.operators.pages import canonical_product_url
from revlens.operators.reviews import TYPED_REVIEWS_SQL, review_records, type_reviews
from revlens.session import new_run_dir, store_table

PLACE = ["product_url", "page_no", "position"]
#: What makes a reading later than another: its time, then its crawl, then the URL it was read from.
READING = ["crawled_at", "crawl_id", "read_url"]
COLUMNS = [*PLACE, "crawl_id", "crawled_at", *RECORD_MEMBERS]
BUCKETS = 64


def latest_readings(records: DataFrame) -> DataFrame:
    """Raw review records -> the latest reading of each place, typed, with ``read_url``.

    Products are told apart by their canonical URL. All fields come from one reading, so a
    missing value is never filled from an older one.
    """
    product = F.coalesce(canonical_product_url("product_url"), "product_url")
    rows = type_reviews(records).withColumn("read_url", F.col("product_url")).withColumn("product_url", product)
    latest = rows.groupBy(*PLACE).agg(F.max_by(F.struct(*READING, *RECORD_MEMBERS), F.struct(*READING)).alias("r"))
    return latest.select(*PLACE, "r.*")


@dataclass
class CurrentReviews:
    """A stored current review table at ``path``; ``buckets`` must stay the same for its life."""

    spark: SparkSession
    path: str
    buckets: int = BUCKETS

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("product_url", "page_no"), F.lit(self.buckets)).cast("int")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("bucket int, folder string, version int").parquet(os.path.join(self.path, "versions"))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _stored(self, schema, only: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of those in ``only``."""
        versions = self._versions()
        found = [] if versions is None else versions.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).collect()  # one row a bucket
        paths = sorted(os.path.join(self.path, r["folder"], f"bucket={r['bucket']}") for r in found if only is None or r["bucket"] in only)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current table; empty before the first addition."""
        return self._stored(latest_readings(review_records_like(self.spark)).schema).select(*COLUMNS)

    def add(self, records: DataFrame) -> bool:
        """Fold raw review records into the table; tells whether they changed it."""
        readings = latest_readings(records)
        stored = self._stored(readings.schema)
        known = stored.select(*PLACE, F.struct(*READING).alias("known"))
        newer = readings.join(known, PLACE, "left").where(F.col("known").isNull() | (F.struct(*READING) > F.col("known"))).drop("known")
        newer = store_table(newer.withColumn("bucket", self.bucket()), "newer-readings")
        touched = [r["bucket"] for r in newer.select("bucket").distinct().collect()]  # at most ``buckets``
        if not touched:
            return False
        kept = self._stored(readings.schema, touched).join(newer.select(*PLACE), PLACE, "left_anti").withColumn("bucket", self.bucket())
        folder = f"data-{uuid.uuid4().hex}"
        # Rebalancing gives each bucket as many files as its size asks for.
        kept.unionByName(newer).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(os.path.join(self.path, folder))
        versions = self._versions()
        last = -1 if versions is None else versions.agg(F.max("version")).first()[0]
        (self.spark.createDataFrame([(b, folder) for b in touched], "bucket int, folder string").coalesce(1)
         .write.mode("errorifexists").parquet(os.path.join(self.path, "versions", f"version={last + 1}")))
        return True


def review_records_like(spark: SparkSession) -> DataFrame:
    """No rows, with the columns of the raw review records."""
    fields = ", ".join(f"{m} string" for m in RECORD_MEMBERS)
    return spark.createDataFrame([], f"product_url string, page_no int, position int, crawl_id long, crawled_at timestamp, {fields}")


def current_review_table(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Every review once, as last read: all review records folded into the stored table at
    ``table`` (by default a new one)."""
    stored = CurrentReviews(spark, table or new_run_dir(spark, "current-reviews"))
    stored.add(review_records(spark, base_dir))
    return stored.read()


# --- reference SQL (DuckDB) ----------------------------------------------------------

CURRENT_REVIEWS_SQL = f"WITH {TYPED_REVIEWS_SQL}" + r""",
places AS (SELECT * EXCLUDE (product_url), product_url AS read_url,
    regexp_extract(regexp_extract(regexp_replace(product_url, '^\s+|\s+$', '', 'g'), '^(?i:https?://shop\.example)(/[^?#]*)?', 1),
                   '^(?:/[^/]*)*?/(?:dp|gp/product)/([^/]*)', 1) AS code FROM typed),
current_reviews AS (SELECT CASE WHEN code <> '' THEN 'https://shop.example/dp/' || code ELSE read_url END AS product_url,
    page_no, position, crawl_id, crawled_at, colour, country, date, price, size, stars, text, title FROM places
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN code <> '' THEN code ELSE read_url END, page_no, position ORDER BY crawled_at DESC, crawl_id DESC, read_url DESC) = 1)
"""
CURRENT_REVIEW_TABLE_SQL = CURRENT_REVIEWS_SQL + "SELECT * FROM current_reviews"
