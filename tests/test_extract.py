"""Extraction of review records, the error report and the crawl job, against
a plain Python extraction of the stored pages."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from revlens.functions.html_pass import page_fields
from revlens.operators import extract as ex
from revlens.operators.pages import current_pages
from revlens.plans import crawl
from tests.test_walk import BASE, brute_force


def _date(line):
    raw = " ".join(line.split(" ")[-3:])
    for fmt in ("%d %B %Y", "%d %b %Y", "%B %d, %Y", "%b %d, %Y"):
        try:
            if re.fullmatch(r"\S+ \S+,? \S+", raw):
                return dt.datetime.strptime(raw, fmt).strftime("%d/%m/%Y")
        except ValueError:
            pass
    return None


def _count(text):
    if text is None:
        return None
    p = text.strip().split(" ")
    x = p[3].replace(",", "") if len(p) >= 4 else ""
    return int(x) if re.fullmatch(r"[0-9]+", x) else None


def python_extract(spark, base):
    cur = {r.url: page_fields(r.html) for r in current_pages(spark, base).collect()}
    listing = {u: (BASE + f["next_href"] if f["next_href"] is not None else None) for u, f in cur.items()}
    products = {}
    for u, f in cur.items():
        if re.fullmatch(r"https://shop\.example/dp/[^/?#]+", u):
            start = BASE + f["reviews_href"] if f["reviews_href"] is not None else None
            products[u] = (start, _count(cur[start]["count_text"]) if start in cur else None)
    visited, stops = brute_force(products, listing)
    records = []
    for product, k, url in visited:
        pf = cur[product]
        title = pf["title_text"].strip() if pf["title_text"] is not None else None
        price = pf["price_text"].strip() if pf["price_text"] is not None else None
        for pos, b in enumerate(cur[url]["blocks"]):
            line = b["date_line"]
            country = None if line is None else " ".join(line.split(" ")[2:-4])
            size = (b["strip_first"].split(" ")[2] if b["strip_first"] is not None and len(b["strip_first"].split(" ")) > 2
                    else "") if b["has_strip"] else ""
            colour = (b["strip_last"].split(" ")[-1] if b["strip_last"] is not None else "") if b["has_strip"] else ""
            records.append((product, k, pos, colour, country, None if line is None else _date(line),
                            None if price is None else price[1:], size,
                            None if b["stars_text"] is None else b["stars_text"].split(" ")[0], b["body"],
                            None if title is None else title[:-19] if len(title) > 19 else ""))
    return records, products, stops


@pytest.fixture(scope="module")
def expected(spark, sf_small):
    return python_extract(spark, sf_small)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_extract_reviews(spark, request, which):
    base = request.getfixturevalue(which)
    records, _, _ = python_extract(spark, base)
    assert Counter(map(tuple, ex.extract_reviews(spark, base).collect())) == Counter(records)


def test_drop_last_page(spark, sf_small, expected):
    records, products, _ = expected
    bound = {p: (None if c is None else (c + 9) // 10) for p, (s, c) in products.items()}
    want = Counter(r for r in records if bound[r[0]] is not None and r[1] < bound[r[0]])
    assert Counter(map(tuple, ex.extract_reviews_drop_last_page(spark, sf_small).collect())) == want


def python_errors(spark, base):
    """Every (url, position, reason) of the error report, derived step by step."""
    cur = {r.url: page_fields(r.html) for r in current_pages(spark, base).collect()}
    stored = {r.url for r in spark.read.parquet(f"{base}/crawled_pages.parquet").select("url").collect()}
    errors = set()
    for url in stored:
        if not re.fullmatch(r"https://shop\.example/dp/[^/?#]+", url):
            continue
        if url not in cur:
            errors.add((url, None, "page_missing"))
            continue
        f = cur[url]
        for key, reason in (("title_text", "no_title"), ("price_text", "no_price"), ("reviews_href", "no_reviews_link")):
            if f[key] is None:
                errors.add((url, None, reason))
        if f["reviews_href"] is None:
            continue
        u = BASE + f["reviews_href"]
        if u not in cur:
            errors.add((u, None, "page_missing"))
            continue
        count = _count(cur[u]["count_text"])
        if count is None:
            errors.add((u, None, "no_count"))
        n = None if count is None else (count + 9) // 10
        seen, k = set(), 1
        while n != 0:
            seen.add(u)
            for pos, b in enumerate(cur[u]["blocks"]):
                if b["body"] is None:
                    errors.add((u, pos, "no_body"))
                if b["stars_text"] is None:
                    errors.add((u, pos, "no_stars"))
                if b["date_line"] is None or _date(b["date_line"]) is None:
                    errors.add((u, pos, "bad_date"))
            if n is not None and k >= n:
                break
            nh = cur[u]["next_href"]
            if nh is None:
                break
            nxt = BASE + nh
            if nxt not in cur:
                errors.add((nxt, None, "page_missing"))
                break
            if nxt in seen:
                errors.add((u, None, "link_loop"))
                break
            u, k = nxt, k + 1
    return errors


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_extraction_errors(spark, request, which):
    base = request.getfixturevalue(which)
    got = {tuple(r) for r in ex.extraction_errors(spark, base).collect()}
    assert got == python_errors(spark, base)


def test_crawl_job(spark, sf_small, expected):
    records, _, _ = expected
    wanted = {r.product_url for r in crawl.requested_products(spark, sf_small).collect()}
    got = Counter(map(tuple, crawl.crawl_to_review_table(spark, sf_small).collect()))
    assert got == Counter(r for r in records if r[0] in wanted)
