"""Properties: CSV round trips, selection identities, partition independence,
and the shape of the analytics plans."""

from __future__ import annotations

import io
import os
import tempfile
from collections import Counter
from contextlib import redirect_stdout
from hypothesis import strategies as st

from revlens.operators import reviews as rv

# Any Unicode text (lone surrogates cannot be encoded as UTF-8) without NUL
# characters, which Spark's CSV parser does not keep inside quoted fields.
field = st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40))


def test_selecting_every_value_keeps_every_row(spark, sf_odd):
    typed = rv.typed_review_records(spark, sf_odd)
    everything = {}
    for facet in rv.FACETS:
        values = [r[0] for r in typed.select(facet).distinct().collect()]
        if facet == "date":
            values = [None if v is None else v.strftime("%d/%m/%Y") for v in values]
        if facet == "stars":
            values = [None if v is None else float(v) for v in values]
        everything[facet] = values
    raw = rv.review_records(spark, sf_odd)
    assert rv.filter_by_selection(raw, everything).count() == raw.count()


def test_summary_equals_single_numbers(spark, sf_small):
    typed = rv.typed_review_records(spark, sf_small)
    summary = {(r.grouping, r.value): r for r in rv.dashboard_summary(typed).collect()}
    total = summary[("total", None)]
    assert total.num_sales == rv.num_sales(spark, sf_small).first()[0]
    assert total.avg_rating == rv.avg_rating(spark, sf_small).first()[0]
    assert total.avg_price == rv.avg_price(spark, sf_small).first()[0]
    for key, fn in (("country", rv.sales_by_country), ("size", rv.sales_by_size), ("colour", rv.sales_by_colour)):
        expected = {r[0]: r.sales for r in fn(spark, sf_small).collect()}
        assert {v: r.sales for (g, v), r in summary.items() if g == key} == expected


def test_results_do_not_depend_on_partitioning(spark, sf_odd):
    raw = rv.review_records(spark, sf_odd)
    results = []
    for n in (1, 7):
        typed = rv.type_reviews(raw.repartition(n))
        results.append(Counter(map(tuple, rv.dashboard_summary(typed).collect())))
        results.append(Counter(map(tuple, rv.product_kpis(typed).collect())))
    assert results[0] == results[2] and results[1] == results[3]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_selection_reaches_the_scan(spark, sf_small):
    plan = _plan(rv.facet_filter(spark, sf_small))
    assert "PushedFilters: [In(size," in plan.replace("IsNotNull(size), ", "")


def test_analytics_plans_stay_in_the_jvm(spark, sf_small):
    for fn in (rv.sales_summary, rv.dashboard_all_selections, rv.kpis_by_product, rv.facet_values):
        plan = _plan(fn(spark, sf_small))
        assert "Python" not in plan and "MapInPandas" not in plan, fn.__name__


def test_current_copies_keep_page_bodies_in_place(spark, sf_small):
    from revlens.operators.pages import current_pages

    plan = _plan(current_pages(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_walk_expansion_joins_are_broadcast(spark, sf_small):
    from revlens.operators import walk as wk

    nodes = wk.page_nodes(wk.current_pages(spark, sf_small))
    jumps = [wk.link_table(nodes).select("url", "ptr")]
    jumps.append(wk._double(jumps[0], True))
    segments = spark.createDataFrame([("p", 1, "u")], "product_url string, k long, url string")
    plan = _plan(wk._expand(segments, jumps, 2, True))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
