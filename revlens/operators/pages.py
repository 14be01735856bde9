"""Per-page extraction: fields of stored product and review-listing pages.

Each query here reads ``crawled_pages``, runs the HTML pass once over the
pages it needs and derives its field with Spark expressions. The "current
copy" of a URL is its latest successful fetch: HTTP 200 with a body, latest
``fetched_at``, ties to the larger ``page_id``; failed fetches never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.functions.html_pass import blocks_of, parse_pages
from revlens.session import read_table

PRODUCT_URL_PATTERN = r"^https://shop\.example/dp/[^/?#]+\z"
LISTING_URL_PREFIX = "https://shop.example/product-reviews/"


def crawled_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawled_pages")


def pages_with_html(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawled_pages(spark, base_dir).where(F.col("html").isNotNull()).select("page_id", "url", "html")


# Current-copy ids up to this many are broadcast to the page scan, so that
# page bodies are never shuffled to pick the current copies.
CURRENT_ID_BROADCAST_LIMIT = 2_000_000


def current_copies(pages: DataFrame) -> DataFrame:
    """The current copy of every URL: (url, page_id, fetched_at, html).

    The winner of each URL is chosen on a narrow projection (url, fetched_at,
    page_id), where partial aggregation reduces repeated fetches before the
    shuffle; the page bodies are then kept by a semi-join on the winning ids,
    broadcast when their number is below a limit.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    winners = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c")).select(
        F.col("c.page_id").alias("page_id")
    )
    side = F.broadcast(winners) if winners.count() <= CURRENT_ID_BROADCAST_LIMIT else winners
    return ok.join(side, "page_id", "left_semi").select("url", "page_id", "fetched_at", "html")


def current_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_copies(crawled_pages(spark, base_dir))


# --- one value per stored page -------------------------------------------------------


def _page_values(spark: SparkSession, base_dir: str, name: str, value) -> DataFrame:
    parsed = parse_pages(pages_with_html(spark, base_dir))
    return parsed.select("page_id", "url", value.alias(name))


def product_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stripped text of the first productTitle span of every stored page."""
    return _page_values(spark, base_dir, "title", fx.strip_ws("title_text"))


def product_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stripped text of the first a-offscreen span: the displayed price."""
    return _page_values(spark, base_dir, "price", fx.strip_ws("price_text"))


def all_reviews_link(spark: SparkSession, base_dir: str, base_url: str = fx.SITE_BASE) -> DataFrame:
    """The absolute link from every stored page to its first review-listing page, when it has one."""
    return _page_values(spark, base_dir, "reviews_url", fx.absolute_link("reviews_href", base_url))


def next_page_link(spark: SparkSession, base_dir: str, base_url: str = fx.SITE_BASE) -> DataFrame:
    """The absolute link from every stored page to the next listing page; NULL on the last page."""
    return _page_values(spark, base_dir, "next_url", fx.absolute_link("next_href", base_url))


def review_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of written reviews a page announces: fourth word of its rating-count line."""
    return _page_values(spark, base_dir, "review_count", fx.count_from_rating_line("count_text"))


def page_count(spark: SparkSession, base_dir: str, page_size: int = fx.REVIEWS_PER_PAGE) -> DataFrame:
    """The announced review count of every stored page and the listing pages it needs."""
    pages = pages_with_html(spark, base_dir)
    counted = parse_pages(pages).select("page_id", fx.count_from_rating_line("count_text").alias("review_count"))
    return counted.select("page_id", "review_count", fx.page_count("review_count", page_size).alias("page_count"))


# --- one value per review block ------------------------------------------------------


def block_fields(blocks: DataFrame) -> DataFrame:
    """Raw review strings of each block -> the six review fields."""
    return blocks.select(
        "*",
        F.col("body").alias("text"),
        fx.first_word("stars_text").alias("stars"),
        fx.country_from_date_line("date_line").alias("country"),
        fx.date_from_date_line("date_line").alias("date"),
        F.when(F.col("has_strip"), fx.size_from_strip("strip_first")).otherwise(F.lit("")).alias("size"),
        F.when(F.col("has_strip"), fx.colour_from_strip("strip_last")).otherwise(F.lit("")).alias("colour"),
    )


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return block_fields(blocks_of(parse_pages(pages_with_html(spark, base_dir)), "page_id"))


def review_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review block of every stored page, in document order, with the block's id."""
    return _blocks(spark, base_dir).select("page_id", "position", "block_id")


def review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review block's body text (inner span of the review-body span), white space kept."""
    return _blocks(spark, base_dir).select("page_id", "position", "text")


def review_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review block's rating: the first word of its a-icon-alt span."""
    return _blocks(spark, base_dir).select("page_id", "position", "stars")


def review_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reviewer's country: the review-date line without its first two and last four words."""
    return _blocks(spark, base_dir).select("page_id", "position", "country")


def review_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's date from the last three words of the review-date line, as dd/MM/yyyy."""
    return _blocks(spark, base_dir).select("page_id", "position", "date")


def review_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's size variant: the third word of the format strip's first child, '' without a strip."""
    return _blocks(spark, base_dir).select("page_id", "position", "size")


def review_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's colour variant: the last word of the format strip's last child, '' without a strip."""
    return _blocks(spark, base_dir).select("page_id", "position", "colour")


def assemble_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six fields of every review block of every fetch, zipped by block."""
    return _blocks(spark, base_dir).select(
        "page_id", "position", "text", "stars", "country", "date", "size", "colour"
    )


# --- product and listing tables ------------------------------------------------------


def product_table(current: DataFrame, base_url: str = fx.SITE_BASE) -> DataFrame:
    """Current product pages -> (product_url, page_id, title_raw, price_raw, reviews_url)."""
    products = current.where(F.col("url").rlike(PRODUCT_URL_PATTERN))
    return parse_pages(products).select(
        F.col("url").alias("product_url"),
        "page_id",
        fx.strip_ws("title_text").alias("title_raw"),
        fx.strip_ws("price_text").alias("price_raw"),
        fx.absolute_link("reviews_href", base_url).alias("reviews_url"),
    )


def listing_table(current: DataFrame, base_url: str = fx.SITE_BASE) -> DataFrame:
    """Current listing pages -> (url, page_id, next_url, review_count, blocks, parsed blocks)."""
    listings = current.where(F.col("url").startswith(LISTING_URL_PREFIX))
    return parse_pages(listings).select(
        "url",
        "page_id",
        fx.absolute_link("next_href", base_url).alias("next_url"),
        fx.count_from_rating_line("count_text").alias("review_count"),
        F.size("blocks").cast("int").alias("n_blocks"),
        "blocks",
    )


def product_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product table from the current copy of every stored product page."""
    return product_table(current_pages(spark, base_dir))


def listing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing table from the current copy of every stored review-listing page."""
    return listing_table(current_pages(spark, base_dir)).select(
        "url", "page_id", "next_url", "review_count", F.col("n_blocks").alias("blocks")
    )


# --- requested URLs ------------------------------------------------------------------


def page_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested URL with the current copy of exactly that URL, if any."""
    targets = read_table(spark, base_dir, "crawl_targets")
    current = current_pages(spark, base_dir)
    return targets.join(current, targets["product_url"] == current["url"], "left").select(
        targets["target_id"], targets["product_url"], current["page_id"], current["fetched_at"], current["html"]
    )


def canonical_product_url(url, base_url: str = fx.SITE_BASE) -> "F.Column":
    """Any product URL form -> https://shop.example/dp/CODE, or NULL.

    Outer white space is removed; scheme and host compare case-insensitively
    (http or https, host shop.example); the code is the path segment after
    the first 'dp' segment or 'gp/product' pair; the query string is ignored.
    """
    u = fx.strip_ws(url)
    path = F.regexp_extract(u, r"^(?i:https?://shop\.example)(/[^?#]*)?(?:[?#].*)?\z", 1)
    matched = u.rlike(r"^(?i:https?://shop\.example)(?:[/?#].*)?\z")
    code = F.regexp_extract(path, r"^(?:/[^/]*)*?/(?:dp|gp/product)/([^/]*)", 1)
    return F.when(matched & (code != ""), F.concat(F.lit(base_url + "/dp/"), code))


def normalize_target_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested product URL with its canonical form, or NULL when it names no product."""
    targets = read_table(spark, base_dir, "crawl_targets")
    return targets.select("target_id", "product_url", canonical_product_url("product_url").alias("canonical"))


PAGE_LOOKUP_SQL = """
WITH cur AS (
  SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id,
         arg_max(fetched_at, (fetched_at, page_id)) AS fetched_at,
         arg_max(html, (fetched_at, page_id)) AS html
  FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY url)
SELECT t.target_id, t.product_url, c.page_id, c.fetched_at, c.html
FROM crawl_targets t LEFT JOIN cur c ON t.product_url = c.url
"""

NORMALIZE_TARGET_URLS_SQL = r"""
WITH t AS (SELECT target_id, product_url, regexp_replace(product_url, '^\s+|\s+$', '', 'g') AS u FROM crawl_targets),
p AS (SELECT *, regexp_full_match(u, '(?i:https?://shop\.example)([/?#].*)?') AS ok,
        regexp_extract(u, '^(?i:https?://shop\.example)(/[^?#]*)?', 1) AS path FROM t),
c AS (SELECT *, regexp_extract(path, '^(?:/[^/]*)*?/(?:dp|gp/product)/([^/]*)', 1) AS code FROM p)
SELECT target_id, product_url,
  CASE WHEN ok AND code <> '' THEN 'https://shop.example/dp/' || code END AS canonical FROM c
"""


# --- reference SQL (DuckDB) for the simple page fields --------------------------------
# Regular expressions over the stored markup. They rely on how the stored pages
# write these elements (attribute order, text without nested tags), which the
# HTML pass does not; they serve as an independent statement of the results.

_SQL_DECODE_ENTITIES = (
    "replace(replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
    "'&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&')"
)
_SQL_STRIP = "regexp_replace({x}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')"

_SQL_COUNT_PIECE = """
WITH p AS (SELECT page_id, url,
    regexp_extract(html, '<div[^>]*data-hook="cr-filter-info-review-rating-count"[^>]*>([^<]*)</div>', 1) AS t,
    regexp_matches(html, '<div[^>]*data-hook="cr-filter-info-review-rating-count"') AS has
  FROM crawled_pages WHERE html IS NOT NULL),
q AS (SELECT page_id, url, CASE WHEN has THEN replace(string_split(""" + _SQL_STRIP.format(x="t") + """, ' ')[4], ',', '')
  END AS piece FROM p),
c AS (SELECT page_id, url, CASE WHEN regexp_full_match(piece, '[0-9]+') THEN CAST(piece AS BIGINT) END AS review_count
  FROM q)
"""

REVIEW_COUNT_SQL = _SQL_COUNT_PIECE + "SELECT page_id, url, review_count FROM c"
PAGE_COUNT_SQL = _SQL_COUNT_PIECE + "SELECT page_id, review_count, (review_count + 9) // 10 AS page_count FROM c"

ALL_REVIEWS_LINK_SQL = """
SELECT page_id, url, CASE WHEN regexp_matches(html, '<a [^>]*data-hook="see-all-reviews-link-foot"[^>]*href="[^"]*"')
  THEN 'https://shop.example' || """ + _SQL_DECODE_ENTITIES.format(
    x="""regexp_extract(html, '<a [^>]*data-hook="see-all-reviews-link-foot"[^>]*href="([^"]*)"', 1)""") + """
  END AS reviews_url
FROM crawled_pages WHERE html IS NOT NULL
"""

NEXT_PAGE_LINK_SQL = """
SELECT page_id, url, CASE WHEN regexp_matches(html, '<li class="a-last"><a href="[^"]*"')
  THEN 'https://shop.example' || """ + _SQL_DECODE_ENTITIES.format(
    x="""regexp_extract(html, '<li class="a-last"><a href="([^"]*)"', 1)""") + """
  END AS next_url
FROM crawled_pages WHERE html IS NOT NULL
"""


def _sql_first_span_text(attribute: str, name: str) -> str:
    text = _SQL_DECODE_ENTITIES.format(x=f"""regexp_extract(html, '<span [^>]*{attribute}[^>]*>([^<]*)</span>', 1)""")
    return f"""
SELECT page_id, url, CASE WHEN regexp_matches(html, '<span [^>]*{attribute}[^>]*>')
  THEN {_SQL_STRIP.format(x=text)} END AS {name}
FROM crawled_pages WHERE html IS NOT NULL
"""


PRODUCT_TITLE_SQL = _sql_first_span_text('id="productTitle"', "title")
PRODUCT_PRICE_SQL = _sql_first_span_text('class="a-offscreen"', "price")

# Review blocks: each page split at its review-block start tags; a block's
# fields are read from its part of the page.
_SQL_BLOCK_FIELDS = r"""
WITH s AS (SELECT page_id, string_split_regex(html, '<div [^>]*data-hook="review"[^>]*>') AS parts,
                  regexp_extract_all(html, '<div [^>]*data-hook="review"[^>]*>') AS heads
           FROM crawled_pages WHERE html IS NOT NULL),
b AS (SELECT page_id, CAST(i - 1 AS INTEGER) AS position, heads[i] AS head, parts[i + 1] AS seg
      FROM s, range(1, len(heads) + 1) AS r(i)),
f AS (SELECT page_id, position,
    CASE WHEN regexp_matches(head, ' id="[^"]*"') THEN regexp_extract(head, ' id="([^"]*)"', 1) END AS block_id,
    CASE WHEN regexp_matches(seg, '<span class="[^"]*a-icon-alt[^"]*">')
         THEN regexp_extract(seg, '<span class="[^"]*a-icon-alt[^"]*">([^<]*)</span>', 1) END AS stars_text,
    CASE WHEN regexp_matches(seg, '<span data-hook="review-date"')
         THEN """ + _SQL_DECODE_ENTITIES.format(
    x="""regexp_extract(seg, '<span data-hook="review-date"[^>]*>([^<]*)</span>', 1)""") + r""" END AS line,
    regexp_matches(seg, '<a data-hook="format-strip"') AS has_strip,
    regexp_extract(seg, '<a data-hook="format-strip"[^>]*>(.*?)</a>', 1) AS strip,
    CASE WHEN regexp_matches(seg, '<span data-hook="review-body"[^>]*><span>')
         THEN """ + _SQL_DECODE_ENTITIES.format(
    x="""replace(regexp_extract(seg, '<span data-hook="review-body"[^>]*><span>(.*?)</span></span>', 1), '<br/>', '')"""
) + r""" END AS body
  FROM b),
g AS (SELECT *, string_split(line, ' ') AS pieces,
    array_to_string(list_slice(string_split(line, ' '), -3, -1), ' ') AS raw_date,
    """ + _SQL_DECODE_ENTITIES.format(
    x="CASE WHEN strip = '' OR starts_with(strip, '<') THEN NULL ELSE regexp_extract(strip, '^([^<]*)', 1) END"
) + r""" AS first_child,
    """ + _SQL_DECODE_ENTITIES.format(
    x="CASE WHEN strip = '' OR ends_with(strip, '>') THEN NULL ELSE regexp_extract(strip, '([^>]*)$', 1) END"
) + r""" AS last_child
  FROM f),
fields AS (SELECT page_id, position, block_id, body AS text,
    string_split(stars_text, ' ')[1] AS stars,
    CASE WHEN line IS NULL THEN NULL WHEN len(pieces) >= 7
         THEN array_to_string(list_slice(pieces, 3, len(pieces) - 4), ' ') ELSE '' END AS country,
    strftime(CASE
      WHEN regexp_full_match(raw_date, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
        THEN coalesce(try_strptime(raw_date, '%d %B %Y'), try_strptime(raw_date, '%d %b %Y'))
      WHEN regexp_full_match(raw_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
        THEN coalesce(try_strptime(raw_date, '%B %d, %Y'), try_strptime(raw_date, '%b %d, %Y'))
    END, '%d/%m/%Y') AS date,
    CASE WHEN has_strip THEN COALESCE(string_split(first_child, ' ')[3], '') ELSE '' END AS size,
    CASE WHEN has_strip THEN COALESCE(string_split(last_child, ' ')[-1], '') ELSE '' END AS colour
  FROM g)
"""

REVIEW_BLOCKS_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, block_id FROM fields"
REVIEW_TEXT_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, text FROM fields"
REVIEW_STARS_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, stars FROM fields"
REVIEW_COUNTRY_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, country FROM fields"
REVIEW_DATE_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, date FROM fields"
REVIEW_SIZE_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, size FROM fields"
REVIEW_COLOUR_SQL = _SQL_BLOCK_FIELDS + "SELECT page_id, position, colour FROM fields"
ASSEMBLE_RECORDS_SQL = _SQL_BLOCK_FIELDS + (
    "SELECT page_id, position, text, stars, country, date, size, colour FROM fields"
)
