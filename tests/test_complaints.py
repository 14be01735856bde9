"""Complaint words against SQL over the stored tables and a made-up product with ties."""

from __future__ import annotations

import os

import pytest

from revlens.operators.complaints import COMPLAINT_WORDS_BY_PRODUCT_SQL, complaint_words, complaint_words_by_product
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(complaint_words_by_product(spark, base), base, COMPLAINT_WORDS_BY_PRODUCT_SQL)


def test_ties_and_odd_reviews(spark):
    # Made-up reviews: "broken" leads by its share, "slow" and "Screen" tie, one review has no words.
    rows = [("p", 1.0, "Broken, broken screen!"), ("p", 2.0, "BROKEN slow"), ("p", 2.0, None), ("p", 5.0, "great screen"), ("p", 4.0, "slow but great"),
            ("p", 3.0, "ignored"), ("p", None, "ignored"), ("good only", 5.0, "fine"), ("poor only", 1.0, "née née 7")]
    got = complaint_words(spark.createDataFrame(rows, "product_url string, stars double, text string")).collect()
    assert sorted((r["product_url"], r["rank"], r["word"], r["poor"], r["good"], round(r["excess"], 6)) for r in got) == [
        ("p", 1, "broken", 2, 0, round(2 / 3, 6)), ("poor only", 1, "7", 1, 0, 1.0), ("poor only", 2, "née", 1, 0, 1.0), ("poor only", 3, "née", 1, 0, 1.0)]
