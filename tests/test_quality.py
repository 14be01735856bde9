"""Quality and approximate profiling jobs: exact ones against reference SQL,
approximate ones against exact counts computed by DuckDB."""

from __future__ import annotations

import pytest

from revlens.operators import quality as qa
from revlens.operators.reviews import TYPED_REVIEWS_SQL
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_invalid_review_records(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(qa.invalid_review_records(spark, base), base, qa.INVALID_REVIEW_RECORDS_SQL)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_repeated_review_records(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(qa.repeated_review_records(spark, base), base, qa.REPEATED_REVIEW_RECORDS_SQL)


def _within(est, exact, rel):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_approx_distinct_texts(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.product_url: r.est_texts for r in qa.approx_distinct_texts_by_product(spark, base).collect()}
    _, exact = duck_rows(base, "SELECT product_url, COUNT(DISTINCT text) FROM review_records GROUP BY 1")
    assert len(got) == len(exact)
    for url, n in exact:
        assert _within(got[url], n, 0.05), (url, got[url], n)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_approx_facet_cardinalities(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.facet: r.est_values for r in qa.approx_facet_cardinalities(spark, base).collect()}
    sql = (f"WITH {TYPED_REVIEWS_SQL} SELECT COUNT(DISTINCT colour), COUNT(DISTINCT country), COUNT(DISTINCT date), "
           "COUNT(DISTINCT size), COUNT(DISTINCT stars), COUNT(DISTINCT product_url), COUNT(DISTINCT text) FROM typed")
    _, rows = duck_rows(base, sql)
    names = ["colour", "country", "date", "size", "stars", "product_url", "text"]
    for name, n in zip(names, rows[0]):
        assert _within(got[name], n, 0.05), (name, got[name], n)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_approx_price_percentiles(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.country: (r.p50, r.p90) for r in qa.approx_price_percentiles(spark, base).collect()}
    sql = (f"WITH {TYPED_REVIEWS_SQL}, r AS (SELECT country, price, "
           "row_number() OVER (PARTITION BY country ORDER BY price) AS k, COUNT(*) OVER (PARTITION BY country) AS n "
           "FROM typed WHERE country IS NOT NULL AND price IS NOT NULL) "
           "SELECT country, MIN(price) FILTER (WHERE k >= ceil(0.5 * n)), MIN(price) FILTER (WHERE k >= ceil(0.9 * n)) "
           "FROM r GROUP BY country")
    _, rows = duck_rows(base, sql)
    assert len(got) == len(rows)
    for country, p50, p90 in rows:
        assert _within(got[country][0], float(p50), 0.01), (country, got[country], p50)
        assert _within(got[country][1], float(p90), 0.01), (country, got[country], p90)
