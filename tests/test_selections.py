"""All saved selections at once: equal to one selection after the other, without a nested loop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revlens.operators.reviews import FACETS, dashboard_summary, facet_predicate, summaries_for_selections
from tests.oracle import as_multiset


def test_selections_equal_single_ones(spark):
    # Made-up reviews and selections: missing values, empty lists, repeated and impossible elements, equal selections.
    colours, countries, sizes, days = ["Red", "Blue", None], ["Japan", ""], ["64GB", None], [dt.date(2021, 5, 3), dt.date(2022, 1, 1), None]
    rows = [(colours[k % 3], countries[k % 2], days[k % 7 % 3], sizes[k % 5 % 2], None if k % 11 == 0 else Decimal(k % 5 + 1), Decimal(k)) for k in range(200)]
    typed = spark.createDataFrame(rows, "colour string, country string, date date, size string, stars decimal(2,1), price decimal(12,2)")
    saved = [(1, None, None, None, None, None), (2, None, None, None, None, None), (3, ["Red", "Red", None], None, None, ["64GB"], None),
             (4, [], None, None, None, None), (5, None, ["Japan"], ["03/05/2021", "30/02/2021"], None, [4.0, 5.0]), (6, None, None, [None], None, [None, 1.0]),
             (7, None, None, ["30/02/2021"], None, None), (8, ["Green"], ["", "Japan"], None, [None], [1.0])]
    selections = spark.createDataFrame(saved, "selection_id long, colour array<string>, country array<string>, date array<string>, size array<string>, stars array<double>")
    got = summaries_for_selections(typed, selections)
    expected = [(r["selection_id"], *row) for r in selections.collect()
                for row in dashboard_summary(typed.where(facet_predicate({f: r[f] for f in FACETS}))).collect()]
    assert as_multiset(got.collect()) == as_multiset(expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
