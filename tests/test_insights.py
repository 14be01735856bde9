"""Further insights: reference SQL, and price history against plain Python reading."""

from __future__ import annotations

import re

import pytest

from revlens.functions.html_pass import page_fields
from revlens.operators import insights
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_review_volume_by_month(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(insights.review_volume_by_month(spark, base), base, insights.REVIEW_VOLUME_BY_MONTH_SQL)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_shared_review_texts(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(insights.shared_review_texts(spark, base), base, insights.SHARED_REVIEW_TEXTS_SQL)


def test_price_history(spark, sf_small):
    got = {r.page_id: (r.product_url, r.price_raw, r.price) for r in
           insights.price_history_by_product(spark, sf_small).collect()}
    pages = spark.read.parquet(f"{sf_small}/crawled_pages.parquet").collect()
    expected = {}
    for p in pages:
        if p.http_status == 200 and p.html is not None and re.fullmatch(r"https://shop\.example/dp/[^/?#]+", p.url):
            raw = page_fields(p.html)["price_text"]
            raw = raw.strip() if raw is not None else None
            expected[p.page_id] = (p.url, raw)
    assert {k: v[:2] for k, v in got.items()} == expected
    assert all(v[2] is None or str(v[2]) == v[1][1:].replace(",", "") for v in got.values() if v[1])


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_country_rating_mix(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(insights.country_rating_mix(spark, base), base, insights.COUNTRY_RATING_MIX_SQL)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_crawl_freshness(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(insights.crawl_freshness(spark, base), base, insights.CRAWL_FRESHNESS_SQL)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_price_history_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(insights.price_history_by_product(spark, base), base, insights.PRICE_HISTORY_BY_PRODUCT_SQL)
