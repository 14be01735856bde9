"""Pagination walk on made-up link graphs and on the stored pages, against a
plain step-by-step walk."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from revlens.functions.html_pass import page_fields
from revlens.operators import walk as wk
from revlens.operators.pages import current_pages

BASE = "https://shop.example"


def brute_force(products, listing):
    """products: {product: (start_url or None, count or None)}; listing: {url: next_url or None}."""
    visited, stops = [], {}
    for product, (start, count) in products.items():
        if start is None:
            stops[product] = "no_link"; continue
        if start not in listing:
            stops[product] = "missing"; continue
        n = None if count is None else (count + 9) // 10
        if n == 0:
            stops[product] = "bound"; continue
        seen, u, k = set(), start, 1
        while True:
            seen.add(u); visited.append((product, k, u))
            if n is not None and k >= n:
                stops[product] = "bound"; break
            nxt = listing[u]
            if nxt is None:
                stops[product] = "last_page"; break
            if nxt not in listing:
                stops[product] = "missing"; break
            if nxt in seen:
                stops[product] = "loop"; break
            u, k = nxt, k + 1
    return sorted(visited), stops


def _nodes(spark, products, listing, counts):
    rows = [(p, 1000 + i, s, None, None) for i, (p, (s, _)) in enumerate(products.items())]
    rows += [(u, 2000 + i, None, nxt, counts.get(u)) for i, (u, nxt) in enumerate(listing.items())]
    df = spark.createDataFrame(rows, "url string, page_id long, reviews_url string, next_url string, review_count long")
    return df.withColumn("blocks", F.array().cast("array<struct<x:int>>"))


def test_made_up_graphs(spark):
    def L(code, k):
        return f"{BASE}/product-reviews/{code}?pageNumber={k}"

    # Made-up link graphs; each product shows one way a walk can end.
    listing = {}
    # chain of 37 pages, count says 370 reviews
    for k in range(1, 38):
        listing[L("A", k)] = L("A", k + 1) if k < 37 else None
    # last page links back to page 1, count above the pages present
    for k in range(1, 6):
        listing[L("B", k)] = L("B", k + 1) if k < 5 else L("B", 1)
    # rho: 1 -> 2 -> 3 -> 4 -> 2, no count
    for k in range(1, 5):
        listing[L("C", k)] = L("C", k + 1) if k < 4 else L("C", 2)
    # next link to a page that is not stored
    listing[L("D", 1)] = L("D", 2)
    # count 0 and count 10 (one page) on a longer chain
    listing[L("E", 1)] = L("E", 2)
    listing[L("E", 2)] = None
    listing[L("F", 1)] = L("F", 2)
    listing[L("F", 2)] = None
    counts = {L("A", 1): 370, L("B", 1): 90, L("D", 1): 50, L("E", 1): 0, L("F", 1): 10}
    products = {f"{BASE}/dp/{c}": (L(c, 1), counts.get(L(c, 1))) for c in "ABCDEF"}
    products[f"{BASE}/dp/G"] = (None, None)
    products[f"{BASE}/dp/H"] = (L("H", 1), None)
    nodes = _nodes(spark, products, listing, counts)
    starts = wk.walk_starts(nodes)
    visited = wk.walk(nodes, starts)
    got = sorted((r.product_url, r.page_no, r.url) for r in visited.collect())
    expected, stops = brute_force(products, listing)
    assert got == expected
    summary = {r.product_url: r.stop for r in wk.walk_summary(nodes, starts, visited).collect()}
    assert summary == stops


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_stored_pages(spark, request, which):
    sf_small = request.getfixturevalue(which)
    got = sorted((r.product_url, r.page_no, r.url) for r in wk.pagination_walk(spark, sf_small).collect())
    cur = {r.url: page_fields(r.html) for r in current_pages(spark, sf_small).collect()}

    def count(text):
        if text is None:
            return None
        p = text.strip().split(" ")
        x = p[3].replace(",", "") if len(p) >= 4 else ""
        return int(x) if re.fullmatch(r"[0-9]+", x) else None

    listing = {u: (BASE + f["next_href"] if f["next_href"] is not None else None) for u, f in cur.items()}
    products = {}
    for u, f in cur.items():
        if re.fullmatch(r"https://shop\.example/dp/[^/?#]+", u):
            start = BASE + f["reviews_href"] if f["reviews_href"] is not None else None
            products[u] = (start, count(cur[start]["count_text"]) if start in cur else None)
    expected, stops = brute_force(products, listing)
    assert got == expected
    walked = {}
    for product, _, url in expected:
        n, b = walked.get(product, (0, 0))
        walked[product] = (n + 1, b + len(cur[url]["blocks"]))
    coverage = {r.product_url: (r.expected_pages, r.walked_pages, r.blocks, r.stop)
                for r in wk.pagination_coverage(spark, sf_small).collect()}
    assert coverage == {
        p: (None if c is None else (c + 9) // 10, *walked.get(p, (0, 0)), stops[p])
        for p, (s, c) in products.items()
    }



@st.composite
def link_graphs(draw):
    """Made-up link graphs: every page links to another page, a missing page or nowhere."""
    n_pages = draw(st.integers(min_value=1, max_value=40))
    pages = [f"{BASE}/product-reviews/G?pageNumber={i}" for i in range(n_pages)]
    missing = f"{BASE}/product-reviews/G?pageNumber=missing"
    targets = st.one_of(st.none(), st.just(missing), st.sampled_from(pages))
    listing = {p: draw(targets) for p in pages}
    starts = st.one_of(st.none(), st.just(missing), st.sampled_from(pages))
    counts = st.one_of(st.none(), st.integers(min_value=0, max_value=500))
    products = {}
    for j in range(draw(st.integers(min_value=1, max_value=6))):
        products[f"{BASE}/dp/P{j}"] = (draw(starts), None)
    page_counts = {p: draw(counts) for p in pages}
    products = {k: (s, page_counts.get(s)) for k, (s, _) in products.items()}
    return products, listing, page_counts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=link_graphs())
def test_walk_matches_step_by_step_on_any_graph(spark, graph):
    products, listing, page_counts = graph
    nodes = _nodes(spark, products, listing, {u: c for u, c in page_counts.items() if c is not None})
    starts = wk.walk_starts(nodes)
    visited = wk.walk(nodes, starts)
    expected, stops = brute_force(products, listing)
    assert sorted((r.product_url, r.page_no, r.url) for r in visited.collect()) == expected
    assert {r.product_url: r.stop for r in wk.walk_summary(nodes, starts, visited).collect()} == stops
