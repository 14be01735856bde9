"""HTML round trip: review rows rendered into product and listing pages with
Spark expressions, then extracted again, give back the rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.operators.extract import ExtractionRun

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def _escape(c):
    c = F.regexp_replace(c, "&", "&amp;")
    c = F.regexp_replace(c, "<", "&lt;")
    c = F.regexp_replace(c, ">", "&gt;")
    return F.regexp_replace(c, "\n", "<br/>")


def render(spark, reviews):
    """reviews: product code, title, price, stars, country, date, size, colour, text."""
    w = Window.partitionBy("code").orderBy("rid")
    r = reviews.withColumn("n", F.row_number().over(w) - 1).withColumn("page_no", (F.col("n") / 10).cast("int") + 1)
    counts = r.groupBy("code").agg(F.count(F.lit(1)).alias("total"), F.max("page_no").alias("pages"))
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month("date"))
    block = F.concat(
        F.lit('<div data-hook="review"><div><i><span class="a-icon-alt">'), F.col("stars"),
        F.lit(' out of 5 stars</span></i></div><span data-hook="review-date">Reviewed in '), F.col("country"),
        F.lit(" on "), F.dayofmonth("date").cast("string"), F.lit(" "), month, F.lit(" "),
        F.year("date").cast("string"), F.lit("</span>"),
        F.when(F.col("size").isNotNull(), F.concat(
            F.lit('<a data-hook="format-strip">Size Name: '), F.col("size"), F.lit("<i></i>Colour Name: "),
            F.col("colour"), F.lit("</a>"))).otherwise(F.lit("")),
        F.lit('<span data-hook="review-body"><span>'), _escape(F.col("text")), F.lit("</span></span></div>"),
    )
    listing = r.groupBy("code", "page_no").agg(F.array_join(F.array_sort(F.collect_list(
        F.struct("n", block.alias("b")))).getField("b"), "").alias("blocks")).join(counts, "code")
    base = "https://shop.example"
    next_link = F.when(F.col("page_no") < F.col("pages"), F.concat(
        F.lit('<ul><li class="a-last"><a href="/reviews/'), F.col("code"), F.lit("?page="),
        (F.col("page_no") + 1).cast("string"), F.lit('">Next</a></li></ul>'))).otherwise(
        F.lit('<ul><li class="a-disabled a-last">Next</li></ul>'))
    listing_pages = listing.select(
        F.concat(F.lit(base + "/reviews/"), F.col("code"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"),
        F.concat(F.lit('<span class="a-icon-alt">3.3 out of 5 stars</span>'
                       '<div data-hook="cr-filter-info-review-rating-count">\n  '),
                 F.col("total").cast("string"), F.lit(" total ratings, "), F.col("total").cast("string"),
                 F.lit(" with reviews\n</div>"), F.col("blocks"), next_link).alias("html"))
    products = reviews.groupBy("code").agg(F.first("title").alias("title"), F.first("price").alias("price"))
    product_pages = products.select(
        F.concat(F.lit(base + "/dp/"), F.col("code")).alias("url"),
        F.concat(F.lit('<span id="productTitle">\n  '), _escape(F.col("title")), F.lit(" (128 GB) - Crimson\n</span>"),
                 F.lit('<span class="a-offscreen">£'), F.col("price"), F.lit('</span><span class="a-offscreen">£1.00</span>'),
                 F.lit('<a data-hook="see-all-reviews-link-foot" href="/reviews/'), F.col("code"),
                 F.lit('?page=1">All reviews</a>')).alias("html"))
    pages = product_pages.unionByName(listing_pages)
    return pages.select(
        F.monotonically_increasing_id().alias("page_id"), "url",
        F.lit(dt.datetime(2023, 5, 1)).alias("fetched_at"), F.lit(200).alias("http_status"),
        F.lit("text/html").alias("content_type"), "html")


def test_round_trip(spark):
    # Made-up reviews: 23 for one product (three pages), 10 for another (exactly one page),
    # texts with markup characters, quotes, newlines and emoji.
    rows = []
    texts = ['Good & "solid" <b>', "Line one\nline two", "Émoji 👍 ok", "  spaced  ", "plain"]
    for i in range(33):
        code = "QA" if i < 23 else "QB"
        rows.append((i, code, "red widget" if code == "QA" else "blue & co", "1,049.00" if code == "QA" else "79.50",
                     f"{1 + i % 5}.0", ["the United Kingdom 🇬🇧", "France 🇫🇷", "Japan"][i % 3],
                     dt.date(2021, 1 + i % 12, 1 + i % 28), None if i % 7 == 0 else "128GB",
                     "Deep Purple" if i % 2 else "Blue", texts[i % 5]))
    reviews = spark.createDataFrame(rows, "rid long, code string, title string, price string, stars string, "
                                          "country string, date date, size string, colour string, text string")
    run = ExtractionRun(spark, None, pages=render(spark, reviews))
    got = Counter(tuple(r) for r in run.records().drop("product_url", "page_no", "position").collect())
    want = Counter()
    for rid, code, title, price, stars, country, d, size, colour, text in rows:
        want[(("" if size is None else colour.split(" ")[-1]), country, d.strftime("%d/%m/%Y"), price,
              ("" if size is None else size), stars, text.replace("\n", ""), title)] += 1
    assert got == want
