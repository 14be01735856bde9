"""CSV store jobs: exact round trips, one part file, stable order, overwrite."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from revlens.operators.reviews import review_records
from revlens.plans import store


def _ms(rows):
    return Counter(tuple(r) for r in rows)


def test_single_file_export_is_read_back_in_order_without_a_sample(spark, sf_small, monkeypatch):
    monkeypatch.setattr(store, "PART_ROWS", 50)
    got = store.single_file_export(spark, sf_small)
    count = review_records(spark, sf_small).count()
    assert [r.row_no for r in got.collect()] == list(range(1, count + 1))
    assert got.select(F.spark_partition_id()).distinct().count() == -(-count // 50) > 2
    assert "rangepartitioning" not in got._jdf.queryExecution().toString()
