"""Toxicity scores from a classifier that is held steady under swapped group names.

A document is the set of its words and word beginnings (letters and digits only,
ASCII letters in lower case), hashed. A logistic model learns from labelled documents; for
every labelled sentence that names a group of people, a copy with a neutral word in its
place is made, and any difference between the two scores is penalised. A mere mention of
a group so carries no weight, while insults do.

The model is fitted on a bounded sample: at most ``TRAIN_DOCUMENTS`` labelled documents,
chosen by a hash of their id, and the ``FEATURES`` features that tell their labels apart
best. Scoring runs over whole texts, blocks of documents at a time.

Defined cases: missing and empty texts have no features and get the model's base
score; repeated rows get equal scores; without labelled rows, or with one label
only, every score is the share of toxic labels (0 without any); an empty table gives an
empty result; only ids and texts of the input are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.quality_lines import fold
from revlens.llm.words import blocks, prefix_hashes, split_words
from revlens.session import read_table, ship_package

TRAIN_DOCUMENTS = 12_000
FEATURES = 512
#: Least distance of a feature's toxic share from the average, in standard errors.
TOLD = 5.0
#: Weight of the penalty on score differences between a sentence and its swapped copy.
STEADINESS = 5.0
PREFIXES = (4, 6)
BUCKETS = 1 << 20
STEPS = 200
#: Neutral words, and the names of groups of people that they stand in for.
IDENTITY_TERMS = {
    "person": ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner"),
    "people": ("women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
               "immigrants", "refugees", "foreigners"),
    "some": ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "black", "white", "asian", "latino", "african",
             "european", "arab", "gay", "straight", "lesbian", "bisexual", "transgender", "disabled", "deaf", "blind", "elderly"),
}
_NEUTRAL = {name: neutral for neutral, names in IDENTITY_TERMS.items() for name in names}
_TERM = re.compile(rb"\b(" + b"|".join(sorted((t.encode() for t in _NEUTRAL), key=len, reverse=True)) + rb")\b", re.IGNORECASE)
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True


def swap_terms(text: bytes) -> bytes:
    """``text`` with every group name replaced by its neutral word."""
    return _TERM.sub(lambda m: _NEUTRAL[m[1].decode().lower()].encode(), text)


def features(texts: list[bytes], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: row numbers and feature buckets, ordered by row.

    With ``keep``, only the buckets that it flags.
    """
    words = split_words([t.lower() for t in texts], _SEPARATORS)
    row = np.repeat(np.arange(len(texts)), words.counts)
    found = []
    for h in (words.hashes, *(prefix_hashes(words, n) for n in PREFIXES)):
        bucket = (h & np.uint64(BUCKETS - 1)).astype(np.int64)
        at = slice(None) if keep is None else keep[bucket]
        found.append(row[at] * BUCKETS + bucket[at])
    both = np.unique(np.concatenate(found))
    return both // BUCKETS, both % BUCKETS


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, swapped: tuple[np.ndarray, np.ndarray, np.ndarray],
        steadiness: float = STEADINESS) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic model over sparse 0/1 features.

    ``swapped`` lists where swapped copies differ: copy number, column, and +1 or -1.
    """
    n, k = len(toxic), int(max(columns.max(initial=0), swapped[1].max(initial=0))) + 1
    pair, pair_column, sign = swapped
    pairs = int(pair.max(initial=-1)) + 1
    importance = np.where(toxic > 0, np.sqrt(max(1.0, n / max(1.0, toxic.sum()) - 1)), 1.0)  # the rarer label counts more
    theta = np.zeros(k + 1)
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, STEPS + 1):
        error = importance * (toxic - _squash(np.bincount(rows, theta[columns], n) + theta[k]))
        slope = np.append(np.bincount(columns, error[rows], k), error.sum()) / n
        if pairs:
            change = np.bincount(pair, theta[pair_column] * sign, pairs)
            slope[:k] -= steadiness * np.bincount(pair_column, change[pair] * sign, k) / pairs
        slope[:k] -= 1e-4 * theta[:k]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:k], float(theta[k])


def _training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        texts = list(block["text"])
        swapped = [swap_terms(t) for t in texts]
        lists = []
        for version in (texts, [s if s != t.lower() and _TERM.search(t) else b"" for s, t in zip(swapped, texts)]):
            row, bucket = features(version)
            lists.append(np.split(bucket, np.searchsorted(row, np.arange(1, len(texts)))))
        yield pd.DataFrame({"toxic": block["toxic"], "own": lists[0], "swapped": lists[1]})


def train(texts: DataFrame, labels: DataFrame, steadiness: float = STEADINESS) -> tuple[np.ndarray, float]:
    """Weight per feature bucket, and the base, from ``labels`` (doc_id, toxic) and ``texts``."""
    rows = texts.join(F.broadcast(labels), "doc_id").mapInPandas(  # at most TRAIN_DOCUMENTS rows
        _training_rows, "toxic int, own array<int>, swapped array<int>").persist()
    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    weights = np.zeros(BUCKETS)
    if not 0 < bad < total:
        rows.unpersist()
        return weights, -500.0 if not bad else 500.0
    # Features by how far their share of toxic documents is from the average, in standard errors.
    share = bad / total
    told = F.abs(F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = (rows.select("toxic", F.explode("own").alias("f")).groupBy("f").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
            .where((F.col("n") >= 3) & (told >= TOLD)).orderBy(told.desc(), "f").limit(FEATURES).select("f").toPandas()["f"].to_numpy())
    names = split_words([t.encode() for t in _NEUTRAL], _SEPARATORS)
    terms = [h & np.uint64(BUCKETS - 1) for h in (names.hashes, *(prefix_hashes(names, n) for n in PREFIXES))]
    chosen = np.union1d(best, np.concatenate(terms).astype(np.int64))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [place[np.asarray(x, np.int64)] for x in batch["own"]]
            other = [place[np.asarray(x, np.int64)] for x in batch["swapped"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "own": [x[x >= 0] for x in own], "swapped": [x[x >= 0] for x in other],
                                "has_copy": [len(x) > 0 for x in other]})

    small = rows.mapInPandas(narrow, "toxic int, own array<int>, swapped array<int>, has_copy boolean").toPandas()
    rows.unpersist()
    own = [np.asarray(x, np.int64) for x in small["own"]]
    pair, column, sign, pairs = [], [], [], 0
    for mine, other in zip(own, small["swapped"].where(small["has_copy"])):
        if isinstance(other, float) or other is None:
            continue
        for part, s in ((np.setdiff1d(other, mine), 1.0), (np.setdiff1d(mine, other), -1.0)):
            pair.append(np.full(len(part), pairs))
            column.append(part.astype(np.int64))
            sign.append(np.full(len(part), s))
        pairs += 1
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    found, base = fit(np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own), small["toxic"].to_numpy(float),
                      (join(pair, np.int64), join(column, np.int64), join(sign, float)), steadiness)
    weights[chosen[:len(found)]] = found
    return weights, base


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", ident: str = "doc_id",
                   train_documents: int = TRAIN_DOCUMENTS, steadiness: float = STEADINESS) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, the chance that ``label`` is 1.

    ``labels`` holds the ids and labels that may be learnt from.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    chosen = (labels.select(F.col(ident).alias("doc_id"), F.col(label).cast("int").alias("toxic")).where("toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_documents))
    weights, base = train(texts, chosen, steadiness)
    used = np.flatnonzero(weights)
    values = weights[used]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(BUCKETS)
        table[used] = values
        for block in blocks(batches):
            row, bucket = features(list(block["text"]), table != 0)
            yield pd.DataFrame({"doc_id": block["doc_id"], "score": _squash(np.bincount(row, table[bucket], len(block)) + base)})

    return texts.mapInPandas(run, "doc_id long, score double")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score; one fold in three is never learnt from."""
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
