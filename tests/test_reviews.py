"""Review analytics against reference SQL, plus edge cases on built rows."""

from __future__ import annotations

import decimal

import pytest

from revlens.operators import reviews as rv
from tests.oracle import assert_same

CASES = [
    ("num_sales", rv.num_sales, rv.NUM_SALES_SQL, False),
    ("avg_rating", rv.avg_rating, rv.AVG_RATING_SQL, False),
    ("avg_price", rv.avg_price, rv.AVG_PRICE_SQL, False),
    ("sales_by_size", rv.sales_by_size, rv.SALES_BY_SIZE_SQL + " ORDER BY size", True),
    ("sales_by_colour", rv.sales_by_colour, rv.SALES_BY_COLOUR_SQL + " ORDER BY colour", True),
    ("sales_by_country", rv.sales_by_country, rv.SALES_BY_COUNTRY_SQL, False),
    ("country_sales_sorted", rv.country_sales_sorted, rv.COUNTRY_SALES_SORTED_SQL, False),
    ("type_review_records", rv.type_review_records, rv.TYPE_REVIEW_RECORDS_SQL, False),
    ("view_scan", rv.view_scan, rv.VIEW_SCAN_SQL, False),
    ("facet_value_counts", rv.facet_value_counts, rv.FACET_VALUE_COUNTS_SQL, False),
    ("facet_values", rv.facet_values, rv.FACET_VALUES_SQL, False),
    ("kpis_by_product", rv.kpis_by_product, rv.KPIS_BY_PRODUCT_SQL, False),
    ("kpi_labels", rv.kpi_labels, rv.KPI_LABELS_SQL, False),
    ("star_glyphs", rv.star_glyphs, rv.STAR_GLYPHS_SQL, False),
    ("sales_by_product_facet", rv.sales_by_product_facet, rv.SALES_BY_PRODUCT_FACET_SQL, False),
    ("facet_filter", rv.facet_filter, rv.FACET_FILTER_SQL, False),
    ("sales_summary", rv.sales_summary, rv.SALES_SUMMARY_SQL, False),
    ("dashboard_all_selections", rv.dashboard_all_selections, rv.DASHBOARD_ALL_SELECTIONS_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql, ordered=ordered)


def test_half_even_means(spark):
    from pyspark.sql import functions as F

    rows = [("a", "5.0"), ("a", "4.0"), ("a", "4.0"), ("a", "4.0"), ("b", "5.0"), ("b", "5.0"),
            ("b", "5.0"), ("b", "4.0"), ("c", None), ("c", "x")]
    df = spark.createDataFrame(rows, "p string, stars string").select("p", rv.fx.type_stars("stars").alias("stars"))
    got = {r.p: r.r for r in df.groupBy("p").agg(
        rv.avg_rating_of(F.sum("stars"), F.count("stars")).alias("r")).collect()}
    assert got == {"a": decimal.Decimal("4.2"), "b": decimal.Decimal("4.8"), "c": None}


def test_empty_selection_still_reports_total(spark):
    empty = spark.createDataFrame([], "colour string, country string, date date, price decimal(12,2), "
                                      "size string, stars decimal(2,1)")
    rows = rv.dashboard_summary(empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.grouping, r.value, r.sales, r.num_sales, r.avg_rating, r.avg_price) == (
        "total", None, decimal.Decimal("0.00"), 0, None, None)


def test_selection_semantics(spark):
    # Made-up review rows covering empty variants, an impossible date and an unreadable rating.
    raw = spark.createDataFrame(
        [("Blue", "UK", "03/05/2021", "1,049.00", "128GB", "4.0"),
         ("", "UK", "31/02/2021", "", "", "5.0"),
         ("Red", "FR", None, "10.00", "256GB", "x")],
        "colour string, country string, date string, price string, size string, stars string")
    def n(sel):
        return rv.filter_by_selection(raw, sel).count()
    assert n({}) == 3
    assert n({"colour": []}) == 0
    assert n({"colour": [None]}) == 1
    assert n({"stars": [4.0]}) == 1
    assert n({"date": ["03/05/2021", "31/02/2021"]}) == 1
    assert n({"date": [None]}) == 2
    assert n({"colour": ["Blue", None], "size": ["128GB"]}) == 1
