"""Running results: late messages count, and reading does not grow with the number of batches."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.functions.messages import MESSAGE_SCHEMA
from revlens.streaming import jobs
from revlens.streaming.merged import MergedLog
from revlens.streaming.topics import Transport


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_messages_count_however_late(spark, tmp_path, order):
    # Made-up messages of three days, the last one weeks after the first.
    days = [dt.datetime(2023, 4, 1, 5, 59), dt.datetime(2023, 4, 2, 6, 0), dt.datetime(2023, 4, 30, 23, 30)]
    source, run = str(tmp_path / "topic"), jobs.StreamRun.at(str(tmp_path / "run"))
    value = lambda p: json.dumps({"product_url": p}).encode()
    for day in order:  # one batch each
        rows = [(None, value("ab"[k % 2]), "review-records", day, k, days[day] + dt.timedelta(minutes=k % 3), 0) for k in range(6)]
        spark.createDataFrame(rows + rows[:2], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_hourly_review_counts(spark, "", Transport("files", source), run)
    expected = Counter(((days[d] + dt.timedelta(minutes=k % 3)).replace(minute=0), "ab"[k % 2]) for d in range(3) for k in range(6))
    assert {(r["window_start"], r["product_url"]): r["reviews"] for r in got.collect()} == expected


def test_log_is_folded(spark, tmp_path):
    schema = spark.range(0).select(F.lit("").alias("k"), F.col("id").alias("n")).schema
    log = MergedLog(str(tmp_path / "log"), schema, ["k"], fold_every=3)
    batch = lambda i: spark.createDataFrame([("all", 1), (f"k{i % 2}", i)], schema)
    assert log.read(spark).collect() == []
    for i in range(8):
        log(batch(i), i)
        if i in (2, 4):
            log(batch(i), i)  # repeated after a failure
    assert log.parts(spark) == ["fold-5", "batch-6", "batch-7"]
    assert dict(map(tuple, log.read(spark).collect())) == {"all": 8, "k0": 12, "k1": 16}
