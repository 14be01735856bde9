"""The stored current review table: crawls in any order, added twice, and the same table from SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revlens.operators.reviews import review_records
from revlens.plans.current import COLUMNS, CURRENT_REVIEW_TABLE_SQL, CurrentReviews, current_review_table, review_records_like
from tests.oracle import as_multiset, assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(current_review_table(spark, base), base, CURRENT_REVIEW_TABLE_SQL)


def test_crawls_add_up_in_any_order(spark, sf_tiny, tmp_path):
    records = review_records(spark, sf_tiny)
    crawls = sorted(r[0] for r in records.select("crawl_id").distinct().collect())
    whole = as_multiset(current_review_table(spark, sf_tiny).collect())
    for name, order in {"falling": crawls[::-1], "mixed": crawls[::2] + crawls[1::2]}.items():
        table = CurrentReviews(spark, str(tmp_path / name), buckets=4)
        # A few large steps and one repeated crawl, so that buckets are rewritten and left alone.
        for ids in (order[:2], order[2:], order[:1]):
            changed = table.add(records.where(records.crawl_id.isin(ids)))
        assert not changed
        assert as_multiset(table.read().collect()) == whole


def made_up(spark, rows):
    """Made-up readings: (url, page, position, crawl, hour, text, stars)."""
    like = review_records_like(spark)
    at = lambda hour: dt.datetime(2023, 4, 1, hour)
    return spark.createDataFrame([(u, p, k, c, at(h), None, "", None, "1,000.5", "", s, t, "x") for u, p, k, c, h, t, s in rows], like.schema)


def test_latest_reading_wins_as_a_whole(spark, tmp_path):
    plain, slash, query = (f"https://shop.example/dp/B1{end}" for end in ("", "/", "?th=1"))
    table = CurrentReviews(spark, str(tmp_path / "t"))
    assert table.read().columns == COLUMNS and table.read().count() == 0
    assert table.add(made_up(spark, [(plain, 1, 0, 1, 5, "old", "4.0"), (slash, 1, 1, 1, 5, "slash", "1.0"), (query, 1, 1, 1, 5, "query", "2.0")]))
    assert table.add(made_up(spark, [(query, 1, 0, 2, 6, "", None), ("not a product", 1, 0, 2, 6, "kept", "3.0")]))
    assert not table.add(made_up(spark, [(slash, 1, 0, 3, 4, "late arrival of an older reading", "5.0")]))
    got = {(r["product_url"], r["position"]): (r["crawl_id"], r["text"], r["stars"] and float(r["stars"])) for r in table.read().collect()}
    assert got == {(plain, 0): (2, "", None), (plain, 1): (1, "query", 2.0), ("not a product", 0): (2, "kept", 3.0)}
