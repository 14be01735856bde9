"""Message decoding and streaming jobs against plain Python decoding of the
captured messages, including stops and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
import tempfile
from collections import Counter

import pytest

from revlens.operators import messages as ms
from revlens.streaming import jobs
from revlens.streaming.topics import Transport, publish, publish_stub, read_batch
from tests.oracle import assert_same

MEMBERS = ["colour", "country", "date", "price", "size", "stars", "text", "title"]


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = (r.topic, r.partition, r.offset)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _obj(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        o = json.loads(text)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _as_str(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


@pytest.fixture(scope="module", params=["sf_small", "sf_odd"])
def captured(request, spark):
    base = request.getfixturevalue(request.param)
    rows = _distinct(spark.read.parquet(os.path.join(base, "messages.parquet")).collect())
    return base, rows


def test_records_to_table(spark, captured):
    base, rows = captured
    expected = Counter()
    for r in rows:
        o = _obj(r.value) if r.topic == "review-records" else None
        if o is not None:
            expected[tuple(_as_str(o.get(m)) for m in MEMBERS) + (r.partition, r.offset)] += 1
    got = Counter(tuple(r) for r in ms.records_to_table(spark, base).collect())
    assert got == expected


def test_undecodable_messages(spark, captured):
    base, rows = captured
    expected = {}
    for r in rows:
        if r.topic not in ("review-records", "review-fragments"):
            continue
        if r.value is None:
            reason = "null_value"
        else:
            try:
                bytes(r.value).decode("utf-8")
                reason = None if _obj(r.value) is not None else "not_json"
            except UnicodeDecodeError:
                reason = "not_utf8"
        if reason:
            expected[(r.topic, r.partition, r.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in ms.undecodable_messages(spark, base).collect()}
    assert got == expected


def _python_date(raw):
    for fmt in ("%d %B %Y", "%d %b %Y", "%B %d, %Y", "%b %d, %Y"):
        try:
            return dt.datetime.strptime(raw, fmt).strftime("%d/%m/%Y")
        except ValueError:
            pass
    return None


def test_fragment_scalars(spark, captured):
    base, rows = captured
    frags = [(r, _obj(r.value)) for r in rows if r.topic == "review-fragments"]
    dates = {(r.partition, r.offset): (r.raw, r.date_text) for r in ms.normalize_date(spark, base).collect()}
    prices = {(r.partition, r.offset): r.price for r in ms.strip_currency(spark, base).collect()}
    titles = {(r.partition, r.offset): r.title for r in ms.strip_title_suffix(spark, base).collect()}
    for r, o in frags:
        key = (r.partition, r.offset)
        if o is None:
            assert key not in dates
            continue
        if isinstance(o.get("review_date"), str):
            raw = " ".join(o["review_date"].split(" ")[-3:])
            assert dates[key] == (raw, _python_date(raw) if re.fullmatch(r"\S+ \S+,? \S+", raw) else None), key
        if isinstance(o.get("price"), str):
            assert prices[key] == o["price"][1:]
        if isinstance(o.get("title"), str):
            assert titles[key] == o["title"][:-19] if len(o["title"]) > 19 else titles[key] == ""


def test_topic_partition_stats(spark, captured):
    base, _ = captured
    assert_same(ms.topic_partition_stats(spark, base), base, ms.TOPIC_PARTITION_STATS_SQL)


def _split_messages(spark, base, parts=4):
    """Copy the captured messages into several files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="msgs-")
    df = spark.read.parquet(os.path.join(base, "messages.parquet"))
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return folder, files


def _stage(folder, files, upto):
    """A source folder holding the first ``upto`` files (hard links, no copies)."""
    src = os.path.join(folder, "src")
    os.makedirs(src, exist_ok=True)
    for name in files[:upto]:
        target = os.path.join(src, name)
        if not os.path.exists(target):
            os.link(os.path.join(folder, "all", name), target)
    return Transport("files", src)


def _typed(o):
    price = (o.get("price") or "").replace(",", "")
    price = decimal.Decimal(price) if re.fullmatch(r"[0-9]+(\.[0-9]{0,2})?", price) and len(price.split(".")[0]) <= 10 else None
    stars = o.get("stars") or ""
    stars = decimal.Decimal(stars) if re.fullmatch(r"[0-9](\.[0-9]?)?", stars) else None
    colour = o.get("colour") or None
    return o.get("country"), price, stars, colour


def test_stream_aggregates_survive_restart(spark, sf_small):
    rows = _distinct(spark.read.parquet(os.path.join(sf_small, "messages.parquet")).collect())
    sales, reviews, n_col = Counter(), Counter(), 0
    star_sum, star_n, price_sum, price_n = decimal.Decimal(0), 0, decimal.Decimal(0), 0
    for r in rows:
        o = _obj(r.value) if r.topic == "review-records" else None
        if o is None:
            continue
        country, price, stars, colour = _typed(o)
        if country is not None:
            reviews[country] += 1
            sales[country] += price or 0
        n_col += colour is not None
        if stars is not None:
            star_sum += stars; star_n += 1
        if price is not None:
            price_sum += price; price_n += 1
    folder, files = _split_messages(spark, sf_small)
    run = jobs.StreamRun.create(spark, "test-sales")
    kpi_run = jobs.StreamRun.create(spark, "test-kpis")
    for upto in (2, len(files)):  # stop after two files, then restart from the checkpoint
        t = _stage(folder, files, upto)
        got = jobs.stream_sales_by_country(spark, sf_small, transport=t, run=run, max_files_per_trigger=1)
        kpis = jobs.stream_kpis(spark, sf_small, transport=t, run=kpi_run, max_files_per_trigger=1)
    assert {r.country: (r.sales, r.reviews) for r in got.collect()} == {
        c: (sales[c].quantize(decimal.Decimal("0.01")), reviews[c]) for c in reviews}
    k = kpis.first()
    assert k.num_sales == n_col
    assert k.avg_rating == (star_sum / star_n).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
    assert k.avg_price == (price_sum / price_n).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)


def test_stream_ingest_and_dedup_survive_restart(spark, sf_small):
    folder, files = _split_messages(spark, sf_small)
    one_shot = jobs.stream_records_to_table(spark, sf_small, transport=_stage(folder, files, len(files)))
    dedup_once = jobs.stream_dedup_messages(spark, sf_small, transport=_stage(folder, files, len(files)))
    folder2, files2 = _split_messages(spark, sf_small)
    run, drun = jobs.StreamRun.create(spark, "test-ingest"), jobs.StreamRun.create(spark, "test-dedup")
    for upto in (1, 3, len(files2)):
        t = _stage(folder2, files2, upto)
        staged = jobs.stream_records_to_table(spark, sf_small, transport=t, run=run, max_files_per_trigger=1)
        dedup = jobs.stream_dedup_messages(spark, sf_small, transport=t, run=drun, max_files_per_trigger=1)
    assert Counter(map(tuple, staged.collect())) == Counter(map(tuple, one_shot.collect()))
    assert len(staged.collect()) == len({(r.partition, r.offset) for r in staged.collect()})
    assert sorted(map(tuple, dedup.collect())) == sorted(map(tuple, dedup_once.collect()))
    keep = {}
    rows = _distinct(spark.read.parquet(os.path.join(sf_small, "messages.parquet")).collect())
    for r in rows:
        if r.topic not in ("review-records", "review-fragments"):
            continue
        k = (r.topic, r.partition, r.offset) if r.value is None else (r.topic, r.key, bytes(r.value))
        if k not in keep or (r.partition, r.offset) < keep[k]:
            keep[k] = (r.partition, r.offset)
    assert sorted((r.topic, r.partition, r.offset) for r in dedup.collect()) == sorted(
        (k[0], *po) for k, po in keep.items())


def test_publish_round_trip(spark, sf_odd):
    got = jobs.publish_reviews_to_topic(spark, sf_odd)
    src = spark.read.parquet(os.path.join(sf_odd, "review_records.parquet"))
    expected = Counter(("reviews-out", *[r[c] for c in jobs.REVIEW_JSON_MEMBERS]) for r in src.collect())
    assert Counter(map(tuple, got.collect())) == expected


def test_stub_publish_and_topic_isolation(spark):
    t = Transport("files", tempfile.mkdtemp(prefix="topic-"))
    publish_stub(spark, t, "foobar")
    held = read_batch(spark, t, ["foobar"]).collect()
    assert len(held) == 100 and {bytes(r.value) for r in held} == {b"some_message_bytes"}
    assert all(r.key is None for r in held)
    assert read_batch(spark, t, ["my_data_consumer"]).count() == 0
    # Made-up messages: one keyed, one keyless with bytes that are not UTF-8.
    copy = spark.createDataFrame([(b"k", b"v"), (None, b"\xff")], "key binary, value binary")
    publish(copy, t, "copy")
    held = Counter((None if r.key is None else bytes(r.key), bytes(r.value))
                   for r in read_batch(spark, t, ["copy"]).collect())
    assert held == Counter([(b"k", b"v"), (None, b"\xff")])


def test_latest_subscription_sees_only_new_messages(spark, sf_small):
    import time

    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.read.parquet(os.path.join(sf_small, "messages.parquet"))
    msgs.write.mode("append").parquet(folder)
    t = Transport("files", folder)
    run = jobs.StreamRun.create(spark, "test-latest")
    assert jobs.topic_subscribe(spark, sf_small, start="latest", transport=t, run=run).count() == 0
    time.sleep(1.1)
    later = msgs.where("topic = 'review-fragments' AND partition = 0")
    later.write.mode("append").parquet(folder)
    got = jobs.topic_subscribe(spark, sf_small, start="latest", transport=t, run=run)
    assert got.count() == later.dropDuplicates(["partition", "offset"]).count()
    assert jobs.topic_subscribe(spark, sf_small, transport=t).count() == \
        msgs.where("topic = 'review-fragments'").dropDuplicates(["partition", "offset"]).count()


def test_every_message_is_printed(spark, sf_small, capsys):
    lines = jobs.stream_console_sink(spark, sf_small)
    n = lines.count()
    assert n > 20 and lines.columns == ["topic", "partition", "offset", "timestamp", "key_text", "value_text"]
    assert n == spark.read.parquet(f"{sf_small}/messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    jobs.print_rows(lines.limit(50).collect())
    assert capsys.readouterr().out.count("topic=") == 50


def test_stream_output_behind_a_file_uri(spark, sf_small):
    root = tempfile.mkdtemp()
    run = lambda name, scheme: jobs.StreamRun(f"{scheme}{root}/{name}/checkpoint", f"{scheme}{root}/{name}/output")
    plain, uri = (jobs.stream_kpis(spark, sf_small, run=run(n, s)).collect() for n, s in (("a", ""), ("b", "file:")))
    assert plain == uri and plain[0][0] > 0


def test_two_publications_and_a_published_stream_keep_every_message(spark):
    # Made-up payloads.
    topic = Transport("files", os.path.join(tempfile.mkdtemp(), "topic"))
    make = lambda name: spark.range(20).selectExpr("cast(null as binary) as key", f"cast(concat('{name}', id) as binary) as value")
    publish(make("a"), topic, "t")
    publish(make("b"), topic, "t")
    source = os.path.join(tempfile.mkdtemp(), "source")
    checkpoint = os.path.join(tempfile.mkdtemp(), "checkpoint")
    for name in ("c", "d"):  # the second pass continues after the first
        make(name).write.mode("append").parquet(source)
        publish(spark.readStream.schema("key binary, value binary").parquet(source), topic, "t", checkpoint)
    held = jobs.topic_subscribe(spark, "", "t", transport=topic)
    assert sorted(bytes(r.value).decode() for r in held.collect()) == sorted(f"{n}{i}" for n in "abcd" for i in range(20))


def test_repeated_members_and_long_days(spark, tmp_path):
    # Made-up payloads: repeated members, the last counting, and days of three digits.
    values = ['{"title": "a", "title": "b", "price": "1"}', '{"review_date": "Reviewed in Japan on 003 May 2021"}',
              '{"review_date": "Reviewed in Japan on 03 May 2021"}', '{"review_date": "Reviewed in Japan on May 3, 2021"}']
    rows = [(None, v.encode(), topic, 0, k, dt.datetime(2023, 4, 1), 0) for topic in (ms.RECORDS_TOPIC, ms.FRAGMENTS_TOPIC) for k, v in enumerate(values)]
    spark.createDataFrame(rows, ms.mx.MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages.parquet"))
    base = str(tmp_path)
    assert [(r.title, r.price) for r in ms.records_to_table(spark, base).where("offset = 0").collect()] == [("b", "1")]
    assert ms.undecodable_messages(spark, base).count() == 0
    assert {r.offset: r.date_text for r in ms.normalize_date(spark, base).collect()} == {1: None, 2: "03/05/2021", 3: "03/05/2021"}
    assert {r.offset: r.title for r in jobs.stream_records_to_table(spark, base).collect()}[0] == "b"
