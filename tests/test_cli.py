"""Command-line entry: lists jobs and stores a job's result."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from revlens.__main__ import JOBS, main
from revlens.operators import reviews


def test_list(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "sales_summary" in listed


def test_runs_a_job_into_a_folder(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(), "summary")
    assert main(["sales_summary", sf_small, out]) == 0
    stored = spark.read.parquet(out)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, reviews.sales_summary(spark, sf_small).collect()))
