"""Pagination walk: follow every product's review-listing links page by page.

A product's walk starts at its all-reviews link (page 1) and follows each
page's next link. Page k is visited only if k is at most N (N: the page count
announced on page 1; no bound when unknown; nothing when 0), its URL has a
current copy, and it was not visited before in this walk; the walk ends at
the first failure.

Following links one join per hop would need as many rounds as the longest
listing, and a hot product can have thousands of pages. Instead the walk uses
pointer doubling (list ranking): a jump table ``J_j(u)`` gives the page
``2^j`` links after ``u``, built with one self-join per level. Walks grow by
exponential search: each round appends the next chunk of every active walk
at once (16 pages, then 32, 64, ...) by expanding jump-table segments
top-down (one join per level), then cuts each walk at its first repeated URL
or at N. The number of
rounds is logarithmic in the longest walk, each round is a set of
distributed joins keyed by URL, and no product's pages are ever gathered in
one task. Every round's tables are checkpointed to the shared folder so
lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.functions.html_pass import parse_pages
from revlens.operators.pages import (
    _SQL_DECODE_ENTITIES,
    _SQL_STRIP,
    PRODUCT_URL_PATTERN,
    current_pages,
)
from revlens.session import cut_lineage, store_table

# The first round of every walk covers 2^FIRST_CHUNK_LEVEL pages (16); most
# listings end within it.
FIRST_CHUNK_LEVEL = 4
# Jump tables hold one (url, url) row per stored page; up to this many rows
# they are broadcast to the walk's joins, beyond it the joins shuffle by URL.
BROADCAST_PAGE_LIMIT = 1_000_000


def page_nodes(current: DataFrame, base_url: str = fx.SITE_BASE) -> DataFrame:
    """Parse the current copy of every URL once: the walk's node table.

    Columns: url, page_id, title_text, price_text, reviews_url, next_url,
    review_count, blocks. Stored as Parquet, because products, links and reviews
    all read from it, each a few columns.
    """
    nodes = parse_pages(current).select(
        "url",
        "page_id",
        "title_text",
        "price_text",
        fx.absolute_link("reviews_href", base_url).alias("reviews_url"),
        fx.absolute_link("next_href", base_url).alias("next_url"),
        fx.count_from_rating_line("count_text").alias("review_count"),
        "blocks",
    )
    return store_table(nodes, "page-nodes")


def walk_starts(nodes: DataFrame, page_size: int = fx.REVIEWS_PER_PAGE) -> DataFrame:
    """One row per product page: product_url, start_url, has_link, start_ok, bound (N)."""
    products = nodes.where(F.col("url").rlike(PRODUCT_URL_PATTERN)).select(
        F.col("url").alias("product_url"), F.col("reviews_url").alias("start_url")
    )
    first = nodes.select(
        F.col("url").alias("start_url"), F.col("review_count").alias("first_count"), F.lit(True).alias("start_ok")
    )
    return products.join(first, "start_url", "left").select(
        "product_url",
        "start_url",
        F.col("start_url").isNotNull().alias("has_link"),
        F.coalesce("start_ok", F.lit(False)).alias("start_ok"),
        fx.page_count("first_count", page_size).alias("bound"),
    )


def _spread(link: str, url: str) -> Column:
    """``link`` as a join key; missing links get keys of their own that match nothing, so
    that they do not meet in one partition."""
    return F.coalesce(F.col(link), F.concat(F.lit(" no link: "), F.col(url)))


def link_table(nodes: DataFrame) -> DataFrame:
    """(url, next_url, ptr): ptr is next_url when that URL has a current copy."""
    known = nodes.select(F.col("url").alias("known_url"), F.lit(True).alias("known"))
    return nodes.select("url", "next_url").join(known, _spread("next_url", "url") == F.col("known_url"), "left").select(
        "url", "next_url", F.when(F.col("known"), F.col("next_url")).alias("ptr")
    )


def _double(jump: DataFrame, small: bool) -> DataFrame:
    """J_{j+1}(u) = J_j(J_j(u)); NULL when the path ends first."""
    a = jump.alias("a")
    b = (F.broadcast(jump) if small else jump).alias("b")
    return a.join(b, _spread("a.ptr", "a.url") == F.col("b.url"), "left").select(
        F.col("a.url").alias("url"), F.col("b.ptr").alias("ptr")
    )


def _expand(segments: DataFrame, jumps: list[DataFrame], level: int, small: bool) -> DataFrame:
    """Segments (product_url, k, url) of length 2^level -> one row per page.

    Top-down: a segment of length 2^l at page k splits into the segment at k
    and, when the path is long enough, the one 2^(l-1) pages later. Each
    level is one join and one explode, so the row count doubles but the
    partitioning stays as it is.
    """
    for lvl in range(level, 0, -1):
        step = 2 ** (lvl - 1)
        j = F.broadcast(jumps[lvl - 1]) if small else jumps[lvl - 1]
        halves = F.array(
            F.struct(F.col("k").alias("k"), F.col("url").alias("url")),
            F.when(F.col("ptr").isNotNull(), F.struct((F.col("k") + step).alias("k"), F.col("ptr").alias("url"))),
        )
        segments = segments.join(j, "url", "left").select(
            "product_url", F.explode(F.array_compact(halves)).alias("s")
        ).select("product_url", "s.k", "s.url")
    return segments


def _cut_at_repeats(visited: DataFrame, few_products: bool = True) -> DataFrame:
    """Drop every page from the first URL a walk has already visited.

    The cut table has at most one row per product; it is broadcast when the
    product count allows, so a product with a long walk is not gathered in
    one partition by the join.
    """
    w = Window.partitionBy("product_url", "url")
    marked = visited.withColumn("first_k", F.min("k").over(w))
    repeats = marked.where(F.col("k") > F.col("first_k")).groupBy("product_url").agg(
        F.min("k").alias("cut")
    )
    repeats = F.broadcast(repeats) if few_products else repeats
    return visited.join(repeats, "product_url", "left").where(
        F.col("cut").isNull() | (F.col("k") < F.col("cut"))
    ).select("product_url", "k", "url")


def walk(nodes: DataFrame, starts: DataFrame, first_level: int = FIRST_CHUNK_LEVEL) -> DataFrame:
    """Visited pages of every walk: (product_url, page_no, url, page_id).

    Round r appends the next 2^(first_level + r - 1) pages of every active
    walk (chunks of 16, 32, 64, ... pages), cuts each walk at its first repeated
    URL and at its bound, and keeps walking only those whose chunk came out
    whole, are below their bound and whose last page links to a stored page.
    Finished walks are set aside, so later rounds only touch active walks.
    """
    spark = nodes.sparkSession
    links = cut_lineage(link_table(nodes))
    jumps = [cut_lineage(links.select("url", "ptr"))]
    small = links.count() <= BROADCAST_PAGE_LIMIT
    # One bound per product: broadcast when the product count allows, so that a
    # product with a very long walk is never gathered in one shuffle partition.
    bounds_small = starts.count() <= BROADCAST_PAGE_LIMIT

    def per_product(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if bounds_small else df

    bounds = per_product(starts.select("product_url", "bound"))
    frontier = starts.where(
        F.col("start_ok") & (F.col("bound").isNull() | (F.col("bound") > 0))
    ).select("product_url", F.lit(1).cast("long").alias("k"), F.col("start_url").alias("url"))
    live = spark.createDataFrame([], "product_url string, k long, url string")
    finished: list[DataFrame] = []
    length, level = 0, first_level
    while True:
        # Small (one row per active walk) and used twice: kept in memory.
        frontier = frontier.persist()
        if frontier.isEmpty():
            frontier.unpersist()
            break
        while len(jumps) < level:
            jumps.append(cut_lineage(_double(jumps[-1], small)))
        chunk = _expand(frontier, jumps, level, small).join(bounds, "product_url").where(
            F.col("bound").isNull() | (F.col("k") <= F.col("bound"))
        ).select("product_url", "k", "url")
        walks = cut_lineage(_cut_at_repeats(live.unionByName(chunk), bounds_small))
        length += 2 ** level
        last = walks.groupBy("product_url").agg(F.max(F.struct("k", "url")).alias("m")).select(
            "product_url", F.col("m.k").alias("k"), F.col("m.url").alias("url")
        )
        step = F.broadcast(jumps[0]) if small else jumps[0]
        nxt = cut_lineage(
            last.where(F.col("k") == length)
            .join(bounds, "product_url")
            .where(F.col("bound").isNull() | (F.col("k") < F.col("bound")))
            .join(step, "url")
            .where(F.col("ptr").isNotNull())
            .select("product_url", (F.col("k") + 1).alias("k"), F.col("ptr").alias("url"))
        )
        going_on = per_product(nxt.select("product_url"))
        finished.append(walks.join(going_on, "product_url", "left_anti"))
        live = walks.join(going_on, "product_url", "left_semi")
        frontier.unpersist()
        frontier = nxt
        level += 1
    visited = live
    for part in finished:
        visited = visited.unionByName(part)
    return visited.join(nodes.select("url", "page_id"), "url").select(
        "product_url", F.col("k").cast("int").alias("page_no"), "url", "page_id"
    )


def walk_summary(nodes: DataFrame, starts: DataFrame, visited: DataFrame) -> DataFrame:
    """Per product: expected_pages, walked_pages, blocks and why the walk stopped.

    The stop reason is the first that applies: 'no_link', 'missing' (a page
    the walk needs has no current copy), 'bound' (page N visited, or N is 0),
    'loop' (next link to a visited page), 'last_page' (no next link).
    """
    per = visited.join(nodes.select("url", F.size("blocks").alias("nb")), "url").groupBy("product_url").agg(
        F.count(F.lit(1)).alias("walked"),
        F.sum("nb").alias("blocks"),
        F.max(F.struct("page_no", "url")).alias("m"),
    )
    links = link_table(nodes).select(F.col("url").alias("last_url"), "next_url", "ptr")
    s = starts.join(per, "product_url", "left").select(
        "product_url", "has_link", "start_ok", "bound",
        F.coalesce("walked", F.lit(0)).alias("walked"),
        F.coalesce("blocks", F.lit(0)).alias("blocks"),
        F.col("m.page_no").alias("last_k"), F.col("m.url").alias("last_url"),
    ).join(links, "last_url", "left")
    stop = (
        F.when(~F.col("has_link"), "no_link")
        .when(~F.col("start_ok"), "missing")
        .when(F.col("bound") == 0, "bound")
        .when(F.col("bound").isNotNull() & (F.col("last_k") >= F.col("bound")), "bound")
        .when(F.col("next_url").isNull(), "last_page")
        .when(F.col("ptr").isNull(), "missing")
        .otherwise("loop")
    )
    return s.select(
        "product_url",
        F.col("bound").alias("expected_pages"),
        F.col("walked").cast("int").alias("walked_pages"),
        F.col("blocks").cast("long").alias("blocks"),
        stop.alias("stop"),
        "last_url",
        "next_url",
    )


def walk_all(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes, starts and visited pages for every stored product."""
    nodes = page_nodes(current_pages(spark, base_dir))
    starts = cut_lineage(walk_starts(nodes))
    return nodes, starts, walk(nodes, starts)


def pagination_walk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing pages every stored product's walk visits, in order."""
    _, _, visited = walk_all(spark, base_dir)
    return visited


def pagination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each product's walk got, against the announced page count, and why it stopped."""
    nodes, starts, visited = walk_all(spark, base_dir)
    return walk_summary(nodes, starts, visited).select(
        "product_url", "expected_pages", "walked_pages", "blocks", "stop"
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------
# The walk as a recursive query over the current copies, carrying each walk's
# visited URLs; page fields are read with the regular expressions of
# ``revlens.operators.pages``.

WALK_CTES_SQL = r"""
cur AS (
  SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(html, (fetched_at, page_id)) AS html
  FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY url),
node AS (SELECT url, page_id, html,
    CASE WHEN regexp_matches(html, '<a [^>]*data-hook="see-all-reviews-link-foot"[^>]*href="[^"]*"')
      THEN 'https://shop.example' || """ + _SQL_DECODE_ENTITIES.format(
    x="""regexp_extract(html, '<a [^>]*data-hook="see-all-reviews-link-foot"[^>]*href="([^"]*)"', 1)""") + r"""
    END AS reviews_url,
    CASE WHEN regexp_matches(html, '<li class="a-last"><a href="[^"]*"')
      THEN 'https://shop.example' || """ + _SQL_DECODE_ENTITIES.format(
    x="""regexp_extract(html, '<li class="a-last"><a href="([^"]*)"', 1)""") + r""" END AS next_url,
    CASE WHEN regexp_matches(html, '<div[^>]*data-hook="cr-filter-info-review-rating-count"') THEN
      replace(string_split(""" + _SQL_STRIP.format(
    x="""regexp_extract(html, '<div[^>]*data-hook="cr-filter-info-review-rating-count"[^>]*>([^<]*)</div>', 1)""") + r""",
      ' ')[4], ',', '') END AS count_piece
  FROM cur),
n AS (SELECT *, CASE WHEN regexp_full_match(count_piece, '[0-9]+') THEN CAST(count_piece AS BIGINT) END AS review_count
  FROM node),
start AS (SELECT p.url AS product_url, p.reviews_url AS start_url, (f.review_count + 9) // 10 AS bound
  FROM n p JOIN n f ON f.url = p.reviews_url
  WHERE regexp_full_match(p.url, 'https://shop\.example/dp/[^/?#]+')),
w(product_url, k, url, bound, seen) AS (
  SELECT product_url, 1, start_url, bound, [start_url] FROM start WHERE bound IS NULL OR bound > 0
  UNION ALL
  SELECT w.product_url, w.k + 1, x.next_url, w.bound, list_append(w.seen, x.next_url)
  FROM w JOIN n x ON x.url = w.url JOIN n y ON y.url = x.next_url
  WHERE (w.bound IS NULL OR w.k < w.bound) AND NOT list_contains(w.seen, x.next_url)),
visited AS (SELECT w.product_url, CAST(w.k AS INTEGER) AS page_no, w.url, n.page_id, w.bound
  FROM w JOIN n ON n.url = w.url)
"""

PAGINATION_WALK_SQL = "WITH RECURSIVE " + WALK_CTES_SQL + "SELECT product_url, page_no, url, page_id FROM visited"
