"""Spot signatures against a plain version, and the likeness of edited texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from revlens.llm.spot_signatures import ANCHORS, CHAIN, GAP, REACH, compare_edits, fingerprint, signatures

PROSE = ("The committee will meet in the old town hall on Monday, and the mayor is to present a plan for the new bridge. "
         "Residents of both districts have asked for a footpath along the river since the flood. ") * 3
OTHER = "Cooking rice is easy: rinse the grains in cold water, bring a pot to the boil and wait for twelve minutes with the lid on. " * 3


def chains(text):
    """The anchors and chains of a text, as tuples of words."""
    words = re.findall(r"\w+", (text or "").lower())
    common = set(ANCHORS)
    spots = [i for i, w in enumerate(words) if w in common or not common & set(words[max(i - GAP, 0):max(i - GAP, 0) + GAP])]
    return {(words[i], *[w for w in words[i + 1:i + 1 + REACH] if w not in common][:CHAIN]) for i in spots}


def test_signatures_are_chains_behind_anchors(spark):
    texts = [PROSE, OTHER, "", "the", "one", "kettle teapot saucer spoon ladle whisk grater", "Der Hund und die Katze sind nicht im Garten."]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", signatures(F.col("text")).alias("s")).collect()
    for r in rows:
        assert len(r["s"]) == len(chains(texts[r["i"]]))


def compared(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    return compare_edits(df)


def test_edited_texts_and_likeness(spark):
    rows = [(1, PROSE, "x"), (5, PROSE, "y"), (7, OTHER, None), (-3, None, ""), (9, "ab\U0001f600cd", ""), (2**62, "Kurz.", "")]
    got = {r["doc_id"]: r for r in compared(spark, rows).collect()}
    ordered = sorted(rows, key=lambda r: -r[0])
    for (ident, text, _), (_, after, _) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after, r = text or "", after or "", got[ident]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        a, b, c = chains(text), chains(edited), chains(after)
        assert (r["n_chars"], r["edited"]) == (len(text), edited)
        assert r["near_edited"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert r["near_next"] == pytest.approx(len(a & c) / len(a | c) if a | c else 1.0)
    assert got[5]["near_next"] == 1.0 and got[7]["near_next"] < 0.05


def test_equal_texts_have_equal_fingerprints(spark):
    rows = compared(spark, [(1, PROSE, ""), (2, OTHER, ""), (3, PROSE, "")]).select("doc_id", fingerprint(F.col("found")).alias("f")).collect()
    f = {r["doc_id"]: r["f"] for r in rows}
    assert f[1] == f[3] != f[2]


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, PROSE, ""), (1, PROSE, ""), (None, OTHER, ""), (None, None, ""), (4, "x " * 200_000, "")]
    got = compared(spark, rows).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "4", "None", "None"]
    assert sorted(r["n_chars"] for r in got) == sorted(len(t or "") for _, t, _ in rows)


@pytest.mark.parametrize("rows", [[], [(1, PROSE, "")]])
def test_none_or_one_document(spark, rows):
    got = compared(spark, rows).collect()
    assert [r["edited"] for r in got] == [text[:len(text) - len(text) // 2] + text[:len(text) // 2] for _, text, _ in rows]
