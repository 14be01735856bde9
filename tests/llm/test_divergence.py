"""Distances between sources against plain Python sums over whole vocabularies."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revlens.llm import divergence
from revlens.llm.divergence import audit_sources, gallop, share


def plain(rows, least_docs):
    """Every group's shares of every kept term, term by term."""
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    for lang, of_lang in docs.items():
        kept = [t for t, n in of_lang.items() if n >= least_docs]
        sources = [s for (l, s) in counts if l == lang]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:divergence.TOP])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    """Texts in two languages whose sources prefer different words."""
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("Über", "a", "B", "ñ", "z") for b in ("eins", "zwei", "DREI", "four")] + ["x1y", "it's"]
    rows = [(lang, f"s{k}", " ".join(rng.choice(words, 12, p=rng.dirichlet(np.full(len(words), 0.3)))))
            for lang in ("en", "de") for k in range(5) for _ in range(8)]
    return rows + [("en", None, None), (None, None, "alone"), ("en", "empty", ""), ("de", "s1", "a " * 50_000), ("en", "s1", "twice"), ("en", "s1", "twice")]


@pytest.mark.parametrize("least_docs", [2, 8, 10_000])
@pytest.mark.parametrize("block", [1 << 20, 7])
def test_equals_sums_over_whole_vocabularies(spark, monkeypatch, least_docs, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, source string, text string, n long").repartition(4)
    assert sorted(map(tuple, audit_sources(df, least_docs).collect())) == plain(rows, least_docs)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_gallop_finds_places():
    rng = np.random.default_rng(3)
    for n, m in ((0, 5), (5, 0), (1, 1), (300, 20), (20, 5000), (1000, 1000)):
        a, b = (np.unique(rng.integers(0, 10_000, k)) for k in (n, m))
        assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()


def test_share_is_exact_for_large_counts():
    count, total, types = 3_141_592_653_589, 5_000_000_000_123, 12_345
    assert share(np.array([count]), total, types).tolist() == [1 + 10**9 * (count + 5) // (total + 5 * types)]
