"""Corpus preparation on small made-up tables, against plain Python versions.

All texts, labels and vectors here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from revlens.llm import (decontaminate, graph, language_model, mixing, near_text, near_vectors, quality_lines, repeats,
                         sharding, toxicity, web_archive)

SCHEMA = "doc_id long, text string, source string, _item string, shard string, component string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(["la", "the", "of", "Été", "x" * 70]) + str(rng.randrange(4000)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    out: dict[int, str | None] = {i: " ".join(sentence(rng, rng.randrange(15, 120))) for i in range(60)}
    passage = " ".join(sentence(rng, 40))
    for i in range(60, 90):
        words = out[i % 7].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        out[i] = "\n".join([" ".join(words), passage] if i % 3 else [" ".join(words)])
    out |= {100: None, 101: "", 102: " \t\n", 103: "one", 104: "ONE", 105: "a b " * 400, 106: "b a " * 300, 107: "one two three four"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(links: list[tuple[int, int]], ids) -> dict[int, int]:
    low = {i: i for i in ids}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components(spark):
    links = [(5, 4), (4, 3), (9, 8), (3, 7), (8, 8), (9, 8), *((i, i + 1) for i in range(20, 60))]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = groups(links, {i for link in links for i in link})
    assert found == {i: c for i, c in expected.items() if i != c}


def test_near_duplicates(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    expected = groups(links, sets)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}
    assert near_text.near_duplicates(empty).count() == 0


def test_only_likely_pairs_connect_candidates():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 32, 128, dtype=np.uint32)
    sigs = np.stack([np.where(rng.random(128) < share, base, rng.integers(0, 1 << 32, 128, dtype=np.uint32)) for share in [1, .9, .3] * 20])
    sizes = np.full(60, 100)
    label = near_text.likely_groups(sizes, sigs)
    assert all(label[i] == (i if i % 3 == 2 else 0) for i in range(60))
    sizes[1] = 200  # too long to be similar
    assert near_text.likely_groups(sizes, sigs)[1] == 1


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(15)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (2, one[1:]), (3, two[1:]), (4, three), (5, three), (5, one[2:]), (6, sentence(rng, 60))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in near_text.near_duplicates(docs).collect())
    assert found == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (5, 1), (6, 6)]


def test_blocks_of_a_large_group_find_the_same_links(docs, monkeypatch):
    whole = sorted(near_text.near_duplicates(docs).collect())
    monkeypatch.setattr(near_text, "BLOCK_DOCS", 3)
    assert sorted(near_text.near_duplicates(docs).collect()) == whole


def test_remove_repeats(docs, texts, empty):
    first, expected = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        drop = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                drop.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in drop)
        expected[i] = (len(words), len(drop), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_passages_with_a_common_phrase_are_told_apart():
    class Counted(list):
        reads = 0

        def __getitem__(self, i):
            self.reads += 1
            return super().__getitem__(i)

    rng = np.random.default_rng(8)
    some = lambda n: rng.integers(1, 1 << 63, n, dtype=np.uint64)
    phrases = [some(n) for n in (7, 10, 12)]
    docs = [np.concatenate([some(i % 5), phrases[i % 3], some(8), phrases[i % 2], some(i % 4)]) for i in range(400)]
    docs += [np.concatenate([docs[i][2:], docs[i + 1], phrases[2]]) for i in range(0, 400, 9)]
    finder = repeats.PassageFinder()
    finder.passages = Counted()
    for i, words in enumerate(docs):
        finder.add(i, words)
    assert finder.find(0, docs[0]) == []
    finder.passages.reads = 0
    first = {}
    for i, words in enumerate(docs):
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        covered = {k + j for k, w in enumerate(windows) if first.setdefault(w, i) < i for j in range(13)}
        assert {k for begin, stop in finder.find(i, words) for k in range(begin, stop)} == covered
    assert finder.passages.reads < 20 * len(docs)


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.08 * rng.standard_normal(32)]) for i in range(150)]
    odd = [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [None] * 32), (204, rows[0][1]), (205, [1.0, 2.0]), (206, [])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows + [odd[4]]}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.95]
    degree, expected = Counter(i for link in links for i in link), groups(links, [i for i, _ in rows + odd])
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    assert len(links) > 300 and found == {i: (degree[i], c) for i, c in expected.items()}
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_blocks_of_a_crowded_cell_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(24)
    rows = [(i % 290, [float(x) for x in centre + 0.15 * rng.standard_normal(24)]) for i in range(300)]  # ten ids have two vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(near_vectors.near_vectors(table).collect())
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    monkeypatch.setattr(near_vectors, "PAIRS", 100)
    assert sorted(near_vectors.near_vectors(table).collect()) == whole and sum(r.n_links for r in whole) > 1000


def test_vectors_at_the_threshold_share_a_cell():
    rng = np.random.default_rng(5)
    x, off = rng.standard_normal((2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    off -= (off * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + math.sqrt(1 - 0.95**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    one, two = (near_vectors.cells(v) for v in (x, y))
    assert (one[:, :, None] == two[:, None, :]).any(axis=(1, 2)).mean() > 0.99
    assert len(np.unique(one)) > 0.9 * one.size  # unrelated vectors rarely meet


def test_sharding(docs, texts, empty):
    rows = sharding.assign(docs, 4).toPandas()
    assert sorted(rows.doc_id) == sorted(texts)
    for _, part in rows.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= rows["size"].max()
    assert sharding.assign(empty).count() == 0


def test_mixing(docs, texts, empty):
    found = mixing.copies(docs).toPandas()
    held = found.groupby("source_size")[["target"]].first().reset_index()
    assert math.isclose(held.target.sum(), 1.5 * held.source_size.sum()) and (held.target <= 2 * held.source_size + 1e-6).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in found.itertuples() if r.copies})
    assert mixing.mix(empty).count() == 0


def test_decontamination(spark, texts, empty):
    rng = random.Random(9)
    items = [(i, " ".join(sentence(rng, 30))) for i in range(5)] + [(8, None), (9, "")]
    edited = items[1][1].upper().split()
    edited[7], edited[15] = "OTHER", "WORDS here"
    rows = [(i, t) for i, t in texts.items()] + [(500, f"{texts[1]} {items[0][1]} {texts[2]}"), (501, " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(500, 0), (501, 1)} and found[500, 0].score == 1.0 and 0.8 < found[501, 1].score < 1
    n = len(decontaminate.words_of([texts[1].encode()]).hashes)
    assert (found[500, 0].first_word, found[500, 0].last_word) == (n, n + 29)
    assert decontaminate.find_leaks(empty, benchmark).count() == 0


def test_widely_leaked_items_are_found(spark):
    rng = random.Random(12)
    items = [(i, " ".join(sentence(rng, 20))) for i in range(4)]
    rows = [(i, " ".join(sentence(rng, 10) + [items[i % 4][1]] * (i % 5 > 0))) for i in range(60)]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 4) for i in range(60) if i % 5}


def test_a_phrase_that_many_items_share_joins_nothing(spark):
    rng = random.Random(15)
    phrase = "what is the name of the".split()
    items = [(i, " ".join(phrase + [f"w{rng.randrange(10**9)}" for _ in range(1 + i % 12)])) for i in range(2000)]
    rows = [(i, " ".join(sentence(rng, 20) + phrase + sentence(rng, 20))) for i in range(2000)] + [(5000 + i, items[i][1]) for i in range(30)]
    began = time.monotonic()
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5000 + i, i) for i in range(30)}
    assert time.monotonic() - began < 60


def test_items_with_the_same_id_are_found(spark):
    rng = random.Random(13)
    one, two, three = (" ".join(sentence(rng, 20)) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (2, two), (3, three), (4, " ".join(sentence(rng, 50)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, one), (0, one), (0, two), (1, three)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(1, 0, 1.0), (2, 0, 1.0), (3, 1, 1.0)]


def test_short_items_are_found(spark):
    rng = random.Random(14)
    items = {n: sentence(rng, n) for n in range(1, 12)}
    edited = [*items[10][:5], "changed", *items[10][6:]]
    rows = [(n, " ".join(sentence(rng, 30) + words + sentence(rng, 30))) for n, words in items.items()]
    rows += [(50, " ".join(edited)), (51, " ".join(items[5][:4] + ["changed"])), (52, " ".join(items[11][:5])), (53, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in items} | {(50, 10)}


def test_rows_without_an_id_of_their_own_are_rejected(spark, tmp_path):
    rng = random.Random(16)
    item, copied, other = (" ".join(sentence(rng, 40)) for _ in range(3))
    clean = [(i, " ".join(sentence(rng, 30) + ["dreadnitwit"] * (i % 2))) for i in range(100, 300)]
    spark.createDataFrame([(i, i % 2) for i, _ in clean], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, rows):
        return Counter(tuple(r) for r in stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect())

    toxic = [(None, "you dreadnitwit"), (100, "dreadnitwit")]
    assert left(corpus_pipeline.drop_toxic, clean + toxic) == Counter(clean[::2])
    assert left(corpus_pipeline.drop_near_copies, [(None, copied), (7, copied), (7, copied), (None, other), (None, other)]) == {
        (7, copied): 1, (None, other): 1}
    assert left(corpus_pipeline.drop_leaks, [(None, item), (3, item), (3, other), (None, other)]) == {(3, other): 1, (None, other): 1}


def test_one_word_items_reject_no_documents(spark, tmp_path):
    rng = random.Random(18)
    item = " ".join(sentence(rng, 20))
    spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, " ".join(sentence(rng, 20) + ["yes"] + [item] * (i == 3))) for i in range(8)]
    left = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 4, 5, 6, 7]


def test_web_archives(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/ x", page), (2, None, page), (3, "http://b.example", None), (4, "http://c.example", "short"), (5, "", "short")]
    pages = web_archive.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(bytes(found[i].payload).decode() == (t or "") for i, _, t in rows if i != 1)
    assert all(found[i].payload_digest == hashlib.sha1((t or "").encode()).hexdigest() for i, _, t in rows)


def test_wide_zip_directory(tmp_path, monkeypatch):
    import zipfile

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # makes small archives use the wide form
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as packed:
        for name in ("a", "b"):
            packed.writestr(name, name.encode() * 300)
    with open(path, "rb") as file:
        members = web_archive.find_members(file, path.stat().st_size)
        for name, (begin, size) in members.items():
            file.seek(begin)
            assert file.read(size) == name.encode() * 300
    assert set(members) == {"a", "b"}


def labelled(spark, make):
    rng = random.Random(2)
    rows = [(i, *make(rng, i % 4 == 0)) for i in range(400)] + [(900, None, None), (901, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality(spark):
    def make(rng, bad):
        lines = [" ".join(sentence(rng, 9)) + ("###$$" * 4 if bad else ".") for _ in range(rng.randrange(1, 6))]
        return "\n".join(lines), int(not bad)

    rows = labelled(spark, make)
    learnt = rows.where("doc_id % 2 = 0").selectExpr("doc_id", "label as quality")
    scores = {r.doc_id: r.score for r in quality_lines.score_quality(rows.drop("label"), learnt).collect()}
    assert all((scores[i] > 0.5) == (i % 4 != 0) for i in range(400)) and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 402
    assert quality_lines.score_quality(rows.limit(0), learnt).count() == 0
    assert {r.score for r in quality_lines.score_quality(rows, learnt.limit(0)).collect()} == {0.5}


def test_toxicity_ignores_group_names(spark):
    def make(rng, toxic):  # insults often name a group, neutral texts rarely do
        words = sentence(rng, 30) + (["dreadnitwit"] if toxic and rng.random() < 0.7 else [])
        return " ".join(words + (["muslim"] if toxic and rng.random() < 0.8 else [])), int(toxic)

    rows = labelled(spark, make)
    learnt = rows.selectExpr("doc_id", "label as toxic")
    probe = spark.createDataFrame([(1, "a muslim family"), (2, "you dreadnitwit")], "doc_id long, text string")
    texts = rows.select("doc_id", F_binary("text"))
    for steadiness, neutral_is_low in ((0.0, False), (toxicity.STEADINESS, True)):
        weights, base = toxicity.train(texts, learnt.where("toxic is not null"), steadiness)
        row, bucket = toxicity.features([b"a muslim family", b"you dreadnitwit"])
        neutral, insult = np.bincount(row, weights[bucket], 2) + base
        assert (neutral < 0) == neutral_is_low and insult > 0
    assert toxicity.score_toxicity(probe, learnt.limit(0)).where("score > 1e-9").count() == 0


def F_binary(name):
    from pyspark.sql import functions as F

    return F.col(name).cast("binary").alias(name)


def test_language_model(docs, texts, empty):
    from pyspark.sql import functions as F

    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 2 == 0 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert found[i].score < 0
    assert found[105].score > found[105].base_score  # alternating words are easy to predict from their context
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
