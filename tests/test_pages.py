"""HTML pass and per-page fields on made-up pages, plus stored-page checks."""

from __future__ import annotations

import gc
import re

import pytest

from revlens.functions import fields as fx
from revlens.functions.html_pass import page_fields, parse_pages
from revlens.operators import pages as pg

# Made-up product page: padded title, a first price and a decoy, entities,
# an unclosed <p>, and "</p>" inside a script.
PRODUCT = """<html><head><script>var t="</p><b>";if(a<b&&c>d){}</script></head><body>
<div id="nav"><a href="/">Home</a> &amp; more<p>Sign in &nbsp;&rsaquo;</div>
<span id="productTitle" class="a-size-large">
      Red &amp; Blue Widget (128 GB) - Crimson
   </span>
<span class="a-price"><span class="a-offscreen">£1,049.00</span></span>
<span class="a-offscreen">£1.00</span>
<a data-hook="see-all-reviews-link-foot" href="/product-reviews/QABC?pageNumber=1&amp;x=1">All</a>
</body></html>"""

# Made-up listing page: a decoy average rating outside the blocks, four blocks
# with a full strip, a one-child strip, no strip, and a body without inner span.
LISTING = """<html><body>
<span class="a-icon-alt">3.3 out of 5 stars</span>
<div data-hook="cr-filter-info-review-rating-count">
   2,310 total ratings, 1,204 with reviews
</div>
<div id="R1" data-hook="review" class="a-section review">
  <i><span class="a-icon-alt">4.0 out of 5 stars</span></i>
  <span data-hook="review-date">Reviewed in the United Kingdom 🇬🇧 on 3 May 2021</span>
  <a data-hook="format-strip">Size Name: 128GB<i class="sep"></i>Colour Name: Deep Purple</a>
  <span data-hook="review-body"><span>  Line one<br/>line &lt;two&gt; &amp; done  </span></span>
</div>
<div data-hook="review">
  <span class="x a-icon-alt y">1.0 out of 5 stars</span>
  <span data-hook="review-date">Reviewed in France 🇫🇷 on March 4, 2021</span>
  <a data-hook="format-strip">Colour Name: Blue</a>
  <span data-hook="review-body">no inner span</span>
</div>
<div data-hook="review-body"><span>not a block</span></div>
<div id="R3" data-hook="review">
  <span data-hook="review-date">Reviewed in Spain on 30 February 2022</span>
  <span data-hook="review-body"><span><b>bold</b> text</span></span>
</div>
<div id="R4" data-hook="review"><a data-hook="format-strip"></a>
  <span data-hook="review-date">a b</span></div>
<ul class="a-pagination"><li class="a-last"><a href="/product-reviews/QABC?pageNumber=2">Next</a></li></ul>
</body></html>"""

# Made-up last listing page: disabled next marker and a count line without the fourth word.
LAST_PAGE = """<ul><li class="a-disabled a-last">Next page</li></ul>
<div data-hook="cr-filter-info-review-rating-count">3 ratings</div>"""


@pytest.fixture(scope="module")
def made_up_pages(spark):
    rows = [(1, "https://shop.example/dp/QABC", PRODUCT),
            (2, "https://shop.example/product-reviews/QABC?pageNumber=1", LISTING),
            (3, "https://shop.example/product-reviews/QABC?pageNumber=2", LAST_PAGE)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_page_level_fields(spark, made_up_pages):
    parsed = parse_pages(made_up_pages)
    got = {r.page_id: r for r in parsed.select(
        "page_id",
        fx.strip_ws("title_text").alias("title"),
        fx.strip_ws("price_text").alias("price"),
        fx.absolute_link("reviews_href").alias("reviews_url"),
        fx.absolute_link("next_href").alias("next_url"),
        fx.count_from_rating_line("count_text").alias("n"),
        fx.page_count(fx.count_from_rating_line("count_text")).alias("pages"),
    ).collect()}
    assert got[1].title == "Red & Blue Widget (128 GB) - Crimson"
    assert got[1].price == "£1,049.00"
    assert got[1].reviews_url == "https://shop.example/product-reviews/QABC?pageNumber=1&x=1"
    assert got[2].next_url == "https://shop.example/product-reviews/QABC?pageNumber=2"
    assert (got[2].n, got[2].pages) == (1204, 121)
    assert got[3].next_url is None and got[3].n is None and got[3].pages is None


def test_block_fields(spark, made_up_pages):
    from revlens.functions.html_pass import blocks_of

    blocks = pg.block_fields(blocks_of(parse_pages(made_up_pages), "page_id")).where("page_id = 2")
    got = [(r.position, r.block_id, r.text, r.stars, r.country, r.date, r.size, r.colour)
           for r in blocks.orderBy("position").collect()]
    assert got == [
        (0, "R1", "  Line oneline <two> & done  ", "4.0", "the United Kingdom 🇬🇧", "03/05/2021", "128GB", "Purple"),
        (1, None, None, "1.0", "France 🇫🇷", "04/03/2021", "Blue", "Blue"),
        (2, "R3", "bold text", None, "Spain", None, "", ""),
        (3, "R4", None, None, "", None, "", ""),
    ]


def test_field_rules(spark):
    cases = spark.createDataFrame([
        ("Reviewed in the Netherlands 🇳🇱 on 3 May 2021", "Size Name: 128GB", "Colour Name: Deep Purple",
         "red widget (128 GB) - Crimson", "£1,099.00", "2,310 total ratings, 1,204 with reviews"),
        ("a b", "Size: L", None, "short", "", "3 ratings"),
    ], "line string, first string, last string, title string, price string, count string")
    got = cases.select(
        fx.country_from_date_line("line"), fx.date_from_date_line("line"), fx.size_from_strip("first"),
        fx.colour_from_strip("last"), fx.strip_title_suffix("title"), fx.strip_currency("price"),
        fx.count_from_rating_line("count"),
    ).collect()
    assert tuple(got[0]) == ("the Netherlands 🇳🇱", "03/05/2021", "128GB", "Purple", "red widget", "1,099.00", 1204)
    assert tuple(got[1]) == ("", None, "", "", "", "", None)


@pytest.mark.parametrize("text,expected", [
    ("3 May 2021", "03/05/2021"), ("March 4, 2021", "04/03/2021"), ("31 February 2021", None),
    ("may 3, 2021", "03/05/2021"), ("3 Sep 2021", "03/09/2021"), ("a while ago", None),
])
def test_normalize_written_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(fx.normalize_written_date("t")).first()[0]
    assert got == expected


def test_page_counts(spark):
    got = [r[0] for r in spark.createDataFrame([(0,), (10,), (11,), (1204,), (None,)], "n long")
           .select(fx.page_count("n")).collect()]
    assert got == [0, 1, 2, 121, None]


def test_current_copy_prefers_latest_success(spark):
    import datetime as dt

    # Made-up fetches of two URLs: an older and a newer success, a later failure, a 404.
    t = dt.datetime(2023, 5, 1)
    rows = [(1, "u", t, 200, "<p>a</p>"), (2, "u", t + dt.timedelta(hours=1), 503, None),
            (3, "u", t, 200, "<p>b</p>"), (4, "v", t, 404, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, http_status int, html string")
    got = {r.url: r.page_id for r in pg.current_copies(df).collect()}
    assert got == {"u": 3}


# Made-up requested URLs in the forms product links take.
@pytest.mark.parametrize("url,canonical", [
    ("  HTTPS://Shop.Example/Name/dp/Q123/ref=sr_1?k=v ", "https://shop.example/dp/Q123"),
    ("http://shop.example/gp/product/QX9", "https://shop.example/dp/QX9"),
    ("https://shop.example/dp/QAB/", "https://shop.example/dp/QAB"),
    ("https://other.example/dp/Q1", None),
    ("https://shop.example/search?q=dp", None),
    (None, None),
    ("https://shop.example/gp/product/dp/Q7", "https://shop.example/dp/dp"),
    ("ftp://shop.example/dp/Q1", None),
])
def test_canonical_product_url(spark, url, canonical):
    got = spark.createDataFrame([(url,)], "u string").select(pg.canonical_product_url("u")).first()[0]
    assert got == canonical


def test_stored_pages_match_python_reading(spark, sf_small):
    """The Spark fields agree with reading each stored page in plain Python."""
    pages = pg.pages_with_html(spark, sf_small)
    titles = {r.page_id: r.title for r in pg.product_title(spark, sf_small).collect()}
    counts = {r.page_id: r.review_count for r in pg.review_count(spark, sf_small).collect()}
    for r in pages.collect():
        f = page_fields(r.html)
        assert titles[r.page_id] == (f["title_text"].strip() if f["title_text"] is not None else None)
        piece = (f["count_text"] or "").strip().split(" ")
        n = piece[3].replace(",", "") if f["count_text"] is not None and len(piece) >= 4 else None
        assert counts[r.page_id] == (int(n) if n is not None and re.fullmatch(r"[0-9]+", n) else None)


def test_pages_reach_python_in_short_batches(made_up_pages):
    plan = parse_pages(made_up_pages)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InPandas" not in plan and "Arrow" not in plan


def test_a_read_page_is_freed_at_once():
    page = "<div><p>made up for the test<ul><li class='a-last'><a href='/next'>next</a></div>"
    page_fields(page)
    gc.collect()
    gc.disable()
    try:
        assert page_fields(page)["next_href"] == "/next"
        assert gc.collect() == 0
    finally:
        gc.enable()
