"""Review extraction: stored pages -> raw eight-field review records.

For every product the walk (``revlens.operators.walk``) lists the listing
pages reached; each review block on those pages becomes one record, with the
product's title (variant suffix cut) and price (currency sign dropped)
attached by a many-to-one join. Missing elements give NULL fields instead of
stopping the run, and ``extraction_errors`` reports each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.functions.html_pass import blocks_of
from revlens.operators.pages import (
    _SQL_BLOCK_FIELDS,
    _SQL_DECODE_ENTITIES,
    _SQL_STRIP,
    PRODUCT_URL_PATTERN,
    block_fields,
    crawled_pages,
    current_copies,
)
from revlens.operators.walk import WALK_CTES_SQL, page_nodes, walk, walk_starts, walk_summary
from revlens.session import cut_lineage

RECORD_COLUMNS = ["product_url", "page_no", "position", "colour", "country", "date", "price", "size",
                  "stars", "text", "title"]
# Per-product tables (title, price, bound) up to this many rows are broadcast to
# the review blocks; beyond it the join shuffles and AQE splits skewed products.
PRODUCT_BROADCAST_LIMIT = 1_000_000


class ExtractionRun:
    """Nodes, starts and walk of one extraction run, computed once and shared."""

    def __init__(self, spark: SparkSession, base_dir: str | None, products: DataFrame | None = None,
                 pages: DataFrame | None = None):
        """Read ``crawled_pages`` under ``base_dir``, or use ``pages`` (same columns)."""
        self.spark = spark
        self.pages = pages if pages is not None else crawled_pages(spark, base_dir)
        self.nodes = page_nodes(current_copies(self.pages))
        starts = walk_starts(self.nodes)
        if products is not None:
            starts = starts.join(products.select("product_url").distinct(), "product_url", "left_semi")
        self.starts = cut_lineage(starts)
        self.few_products = self.starts.count() <= PRODUCT_BROADCAST_LIMIT
        self.visited = walk(self.nodes, self.starts)

    def per_product(self, df: DataFrame) -> DataFrame:
        """A per-product table, broadcast when the product count allows: the
        review blocks of one product may be a large share of all blocks."""
        return F.broadcast(df) if self.few_products else df

    def product_fields(self) -> DataFrame:
        """Title (suffix cut) and price (sign dropped) of every walked product."""
        products = self.nodes.select(
            F.col("url").alias("product_url"),
            fx.strip_title_suffix(fx.strip_ws("title_text")).alias("title"),
            fx.strip_currency(fx.strip_ws("price_text")).alias("price"),
        )
        return products.join(self.starts.select("product_url"), "product_url", "left_semi")

    def blocks(self) -> DataFrame:
        """Review fields of every block on every visited page."""
        pages = self.visited.join(self.nodes.select("url", "blocks"), "url")
        return block_fields(blocks_of(pages, "product_url", "page_no", "url"))

    def records(self) -> DataFrame:
        joined = self.blocks().join(self.per_product(self.product_fields()), "product_url", "left")
        return joined.select(*RECORD_COLUMNS)

    def attached(self) -> DataFrame:
        return self.blocks().join(self.per_product(self.product_fields()), "product_url", "left").select(
            "product_url", "page_no", "position", "title", "price"
        )

    def errors(self, scope_urls: DataFrame) -> DataFrame:
        """(url, position, reason) for every failed or incomplete extraction step.

        ``scope_urls`` holds the product URLs in scope (column product_url).
        """
        no_pos = F.lit(None).cast("int")
        products = self.nodes.select(
            F.col("url").alias("product_url"), "title_text", "price_text", "reviews_url"
        )
        scope = scope_urls.select("product_url").distinct()
        missing_products = scope.join(products, "product_url", "left_anti").select(
            F.col("product_url").alias("url"), no_pos.alias("position"), F.lit("page_missing").alias("reason")
        )
        present = scope.join(products, "product_url")
        element_errors = present.select(
            F.col("product_url").alias("url"),
            no_pos.alias("position"),
            F.explode(F.array_compact(F.array(
                F.when(F.col("title_text").isNull(), F.lit("no_title")),
                F.when(F.col("price_text").isNull(), F.lit("no_price")),
                F.when(F.col("reviews_url").isNull(), F.lit("no_reviews_link")),
            ))).alias("reason"),
        )
        starts = self.starts.join(scope, "product_url", "left_semi")
        first_pages = starts.where(F.col("start_ok")).join(
            self.nodes.select(F.col("url").alias("start_url"), "review_count"), "start_url"
        )
        no_count = first_pages.where(F.col("review_count").isNull()).select(
            F.col("start_url").alias("url"), no_pos.alias("position"), F.lit("no_count").alias("reason")
        )
        summary = walk_summary(self.nodes, starts, self.visited)
        stops = summary.join(starts.select("product_url", "start_url", "start_ok"), "product_url")
        walk_errors = stops.select(
            F.when(~F.col("start_ok"), F.col("start_url"))
            .when(F.col("stop") == "missing", F.col("next_url"))
            .when(F.col("stop") == "loop", F.col("last_url")).alias("url"),
            no_pos.alias("position"),
            F.when(F.col("stop") == "missing", "page_missing")
            .when(F.col("stop") == "loop", "link_loop").alias("reason"),
        ).where(F.col("reason").isNotNull())
        blocks = self.blocks().join(self.per_product(starts.select("product_url")), "product_url", "left_semi")
        block_errors = blocks.select(
            "url",
            "position",
            F.explode(F.array_compact(F.array(
                F.when(F.col("text").isNull(), F.lit("no_body")),
                F.when(F.col("stars").isNull(), F.lit("no_stars")),
                F.when(F.col("date").isNull(), F.lit("bad_date")),
            ))).alias("reason"),
        )
        return (
            missing_products.unionByName(element_errors).unionByName(no_count)
            .unionByName(walk_errors).unionByName(block_errors).distinct()
        )


def extract_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review records for every stored product, one per block reached by its walk."""
    return ExtractionRun(spark, base_dir).records()


def attach_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each walked review block with its product's title (suffix cut) and price (sign dropped)."""
    return ExtractionRun(spark, base_dir).attached()


def extract_reviews_drop_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The variant that never reads a product's last listing page: only pages
    below N, so products with ten reviews or fewer contribute nothing."""
    run = ExtractionRun(spark, base_dir)
    bounds = run.per_product(run.starts.select("product_url", "bound"))
    return run.records().join(bounds, "product_url").where(F.col("page_no") < F.col("bound")).select(*RECORD_COLUMNS)


def stored_product_urls(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").rlike(PRODUCT_URL_PATTERN)).select(F.col("url").alias("product_url")).distinct()


def extraction_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed or incomplete extraction step of the stored products, with its reason."""
    run = ExtractionRun(spark, base_dir)
    return run.errors(stored_product_urls(run.pages))


# --- reference SQL (DuckDB) ----------------------------------------------------------

_SQL_PRODUCT_TEXT = (
    "CASE WHEN regexp_matches(html, '<span [^>]*{attr}[^>]*>') THEN "
    + _SQL_STRIP.format(x=_SQL_DECODE_ENTITIES.format(
        x="regexp_extract(html, '<span [^>]*{attr}[^>]*>([^<]*)</span>', 1)")) + " END"
)

_SQL_RECORDS = (
    "WITH RECURSIVE " + WALK_CTES_SQL + ", "
    + _SQL_BLOCK_FIELDS.strip()[len("WITH "):]
    + """,
product AS (SELECT url AS product_url,
    """ + _SQL_PRODUCT_TEXT.replace("{attr}", 'id="productTitle"') + """ AS title_raw,
    """ + _SQL_PRODUCT_TEXT.replace("{attr}", 'class="a-offscreen"') + """ AS price_raw FROM n),
records AS (SELECT v.product_url, v.page_no, f.position, f.colour, f.country, f.date,
    substring(p.price_raw, 2) AS price, f.size, f.stars, f.text,
    substring(p.title_raw, 1, greatest(length(p.title_raw) - 19, 0)) AS title, v.bound
  FROM visited v JOIN fields f ON f.page_id = v.page_id LEFT JOIN product p ON p.product_url = v.product_url)
"""
)

EXTRACT_REVIEWS_SQL = _SQL_RECORDS + (
    "SELECT product_url, page_no, position, colour, country, date, price, size, stars, text, title FROM records"
)
EXTRACT_REVIEWS_DROP_LAST_PAGE_SQL = _SQL_RECORDS + (
    "SELECT product_url, page_no, position, colour, country, date, price, size, stars, text, title FROM records "
    "WHERE page_no < bound"
)
ATTACH_PRODUCT_SQL = _SQL_RECORDS + "SELECT product_url, page_no, position, title, price FROM records"

PRODUCT_DETAILS_SQL = _SQL_RECORDS + r"""
SELECT n.url AS product_url, n.page_id, p.title_raw, p.price_raw, n.reviews_url
FROM n JOIN product p ON p.product_url = n.url
WHERE regexp_full_match(n.url, 'https://shop\.example/dp/[^/?#]+')
"""

LISTING_DETAILS_SQL = _SQL_RECORDS + r"""
SELECT url, page_id, next_url, review_count,
  CAST(len(regexp_extract_all(html, '<div [^>]*data-hook="review"[^>]*>')) AS INTEGER) AS blocks
FROM n WHERE starts_with(url, 'https://shop.example/product-reviews/')
"""

PAGINATION_COVERAGE_SQL = _SQL_RECORDS + r""",
nb AS (SELECT url, len(regexp_extract_all(html, '<div [^>]*data-hook="review"[^>]*>')) AS blocks FROM n),
walked AS (SELECT v.product_url, COUNT(*) AS walked, SUM(nb.blocks) AS blocks, MAX(v.page_no) AS last_k,
    arg_max(v.url, v.page_no) AS last_url
  FROM visited v JOIN nb ON nb.url = v.url GROUP BY v.product_url),
prod AS (SELECT url AS product_url, reviews_url FROM n WHERE regexp_full_match(url, 'https://shop\.example/dp/[^/?#]+'))
SELECT prod.product_url, s.bound AS expected_pages, CAST(COALESCE(a.walked, 0) AS INTEGER) AS walked_pages,
  CAST(COALESCE(a.blocks, 0) AS BIGINT) AS blocks,
  CASE WHEN prod.reviews_url IS NULL THEN 'no_link'
       WHEN s.start_url IS NULL THEN 'missing'
       WHEN s.bound = 0 THEN 'bound'
       WHEN s.bound IS NOT NULL AND a.last_k >= s.bound THEN 'bound'
       WHEN ln.next_url IS NULL THEN 'last_page'
       WHEN nn.url IS NULL THEN 'missing'
       ELSE 'loop' END AS stop
FROM prod LEFT JOIN start s ON s.product_url = prod.product_url
  LEFT JOIN walked a ON a.product_url = prod.product_url
  LEFT JOIN n ln ON ln.url = a.last_url
  LEFT JOIN n nn ON nn.url = ln.next_url
"""

EXTRACTION_ERRORS_SQL = _SQL_RECORDS + r""",
stored AS (SELECT DISTINCT url FROM crawled_pages WHERE regexp_full_match(url, 'https://shop\.example/dp/[^/?#]+')),
prod AS (SELECT n.url AS product_url, n.reviews_url, p.title_raw, p.price_raw
  FROM n JOIN product p ON p.product_url = n.url WHERE n.url IN (SELECT url FROM stored)),
walked AS (SELECT product_url, MAX(page_no) AS last_k, arg_max(url, page_no) AS last_url
  FROM visited GROUP BY product_url),
ends AS (SELECT s.product_url, s.bound, a.last_k, a.last_url, ln.next_url, nn.url AS next_stored
  FROM start s JOIN walked a ON a.product_url = s.product_url
  JOIN n ln ON ln.url = a.last_url LEFT JOIN n nn ON nn.url = ln.next_url),
errors AS (
  SELECT url, CAST(NULL AS INTEGER) AS position, 'page_missing' AS reason
    FROM stored WHERE url NOT IN (SELECT url FROM n)
  UNION ALL SELECT product_url, NULL, 'no_title' FROM prod WHERE title_raw IS NULL
  UNION ALL SELECT product_url, NULL, 'no_price' FROM prod WHERE price_raw IS NULL
  UNION ALL SELECT product_url, NULL, 'no_reviews_link' FROM prod WHERE reviews_url IS NULL
  UNION ALL SELECT reviews_url, NULL, 'page_missing' FROM prod
    WHERE reviews_url IS NOT NULL AND reviews_url NOT IN (SELECT url FROM n)
  UNION ALL SELECT p.reviews_url, NULL, 'no_count' FROM prod p JOIN n f ON f.url = p.reviews_url
    WHERE f.review_count IS NULL
  UNION ALL SELECT next_url, NULL, 'page_missing' FROM ends
    WHERE (bound IS NULL OR last_k < bound) AND next_url IS NOT NULL AND next_stored IS NULL
  UNION ALL SELECT last_url, NULL, 'link_loop' FROM ends
    WHERE (bound IS NULL OR last_k < bound) AND next_url IS NOT NULL AND next_stored IS NOT NULL
  UNION ALL SELECT v.url, f.position, 'no_body' FROM visited v JOIN fields f ON f.page_id = v.page_id
    WHERE f.text IS NULL
  UNION ALL SELECT v.url, f.position, 'no_stars' FROM visited v JOIN fields f ON f.page_id = v.page_id
    WHERE f.stars IS NULL
  UNION ALL SELECT v.url, f.position, 'bad_date' FROM visited v JOIN fields f ON f.page_id = v.page_id
    WHERE f.date IS NULL)
SELECT DISTINCT url, position, reason FROM errors
"""
