"""The live extraction stream: same reviews as the batch rules, whatever batch it stops at."""

from __future__ import annotations

import pytest

from revlens.__main__ import job_settings
from revlens.operators.messages import FRAGMENTS_TOPIC
from revlens.streaming import jobs
from revlens.streaming.topics import Transport, received
from tests.oracle import as_multiset, assert_same
from tests.test_messages import _split_messages, _stage


def test_matches_reference_sql(spark, sf_small):
    assert_same(jobs.stream_extract_to_topic(spark, sf_small), sf_small, jobs.STREAM_EXTRACT_TO_TOPIC_SQL)


def test_stops_at_any_batch_lose_and_repeat_nothing(spark, sf_tiny, monkeypatch):
    run, publish, calls = jobs.StreamRun.create(spark, "test-extract"), jobs.publish_batch, []

    def failing(*args):
        """Fails once before, once after the first and once after the second topic of each batch in turn."""
        calls.append(args)
        stop = len(calls) % 5
        if stop == 1:
            raise RuntimeError("stopped before publishing")
        publish(*args)
        if stop == 3:
            raise RuntimeError("stopped after publishing")

    folder, files = _split_messages(spark, sf_tiny)
    transport, stops = _stage(folder, files, len(files)), 0
    with monkeypatch.context() as m:
        m.setattr(jobs, "publish_batch", failing)
        while True:
            try:
                got = jobs.stream_extract_to_topic(spark, sf_tiny, transport=transport, run=run, max_files_per_trigger=1)
                break
            except Exception as exc:
                assert "stopped" in str(exc)
                stops += 1
    assert stops >= len(files)
    whole = jobs.stream_extract_to_topic(spark, sf_tiny)
    assert as_multiset(got.collect()) == as_multiset(whole.collect())

    rejected = received(spark, Transport("files", f"{run.output}/topics"), "reviews-rejected")
    fragments = spark.read.parquet(f"{sf_tiny}/messages.parquet").where(f"topic = '{FRAGMENTS_TOPIC}'").dropDuplicates(["partition", "offset"])
    good = {(r.partition, r.offset) for r in got.collect()}
    left = [(r.key, r.value) for r in fragments.collect() if (r.partition, r.offset) not in good]
    assert as_multiset((r.key, r.value) for r in rejected.collect()) == as_multiset(left) and left


def test_settings_from_the_command_line():
    found = job_settings(jobs.stream_extract_to_topic, ["topic=reviews", "source_topic=raw=1"], "broker:9092", "/somewhere")
    assert (found["topic"], found["source_topic"], found["transport"].location, found["run"].checkpoint) == ("reviews", "raw=1", "broker:9092", "/somewhere/checkpoint")
    for wrong in (["nothing=1"], ["topic"]):
        with pytest.raises(ValueError):
            job_settings(jobs.stream_extract_to_topic, wrong, None, None)
