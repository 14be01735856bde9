"""Document quality from a linear-chain conditional random field over lines.

Every line gets character and word statistics, binned, of itself and of the lines
before and after it. A two-state chain (good or bad line, with a weight for staying in
the same state) turns them into a probability per line by the forward-backward
recursion; their mean weighted by line length, calibrated on the training documents,
is the document's score. Scoring runs over whole texts, blocks of documents at a time.

The chain is fitted on a bounded sample: at most ``TRAIN_DOCUMENTS`` labelled documents,
chosen by a hash of their id. Lines take their document's label.

Defined cases: missing and empty texts are one empty line and get that line's score;
repeated rows get equal scores; without labelled rows, or with one label only, every
score is the share of good labels (0.5 without any); an empty table gives an empty
result; only ids and texts of the input are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.words import blocks, mix, split_words
from revlens.session import read_table, ship_package

TRAIN_DOCUMENTS = 6000
BINS = 12
STEPS = 150
#: Character classes whose share of a line is a feature.
CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)),
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "sentence marks": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "beyond ASCII": bytes(range(128, 256)),
}


def fold(ident: str, parts: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(ident).cast("string").cast("binary")) % parts


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines per text, line lengths in bytes, and one row of statistics per line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts
    some = np.maximum(length, 1)
    columns = [np.log1p(length)]
    for chars in CLASSES.values():
        flag = np.zeros(256, np.int32)
        flag[list(chars)] = 1
        upto = np.concatenate([[0], np.cumsum(flag[data])])
        columns.append((upto[ends] - upto[starts]) / some)
    words = split_words([data.tobytes()])
    line = np.searchsorted(ends, words.starts)
    count = np.bincount(line, minlength=len(ends))
    _, first = np.unique(mix(words.hashes + line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line[first], minlength=len(ends))
    columns += [np.log1p(count), length / np.maximum(count, 1), distinct / np.maximum(count, 1)]
    per_text = np.array([t.count(b"\n") + 1 for t in texts])
    return per_text, length, np.stack(columns, axis=1).astype(np.float32)


def chain(unary: np.ndarray, counts: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once, as log-odds of the good state.

    Returns every line's marginal log-odds, and for every line but a chain's first
    the probability that it is in the same state as the line before (0 for the first).
    """
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    size = counts[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")  # chains longer than t
    pass_on = lambda x: np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)
    forward, backward, same = (np.zeros(len(unary)) for _ in range(3))
    for t, n in enumerate(active):
        at = begin[:n] + t
        forward[at] = unary[at] + (pass_on(forward[at - 1]) if t else 0)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        later = unary[at] + backward[at]
        before = forward[at - 1]
        backward[at - 1] = pass_on(later)
        equal, other = np.logaddexp(before + later, 0) + stay, np.logaddexp(before, later)
        same[at] = 1 / (1 + np.exp(np.clip(other - equal, -500, 500)))
    return forward + backward, same


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class LineModel:
    edges: np.ndarray  # bin borders, one row per statistic
    weights: np.ndarray
    stay: float
    scale: tuple[float, float]  # calibration: slope and intercept

    def cells(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weight positions of each line: its own bins and those of both neighbours."""
        n, k = features.shape
        own = np.stack([np.searchsorted(self.edges[j], features[:, j], side="right") for j in range(k)], axis=1)
        last = np.cumsum(counts) - 1
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[last - counts + 1] = BINS  # no line there
        after[last] = BINS
        return np.concatenate([own, before, after], axis=1) + np.arange(3 * k) * (BINS + 1)

    def quality(self, cells: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities, per document."""
        odds, _ = chain(self.weights[cells].sum(axis=1), counts, self.stay)
        begin = np.cumsum(counts) - counts
        weight = lengths + 1.0
        return np.add.reduceat(_squash(odds) * weight, begin) / np.add.reduceat(weight, begin)

    def score(self, texts: list[bytes]) -> np.ndarray:
        counts, lengths, features = line_features(texts)
        mean = np.clip(self.quality(self.cells(features, counts), lengths, counts), 1e-6, 1 - 1e-6)
        return _squash(self.scale[0] * np.log(mean / (1 - mean)) + self.scale[1])


def fit_lines(counts: np.ndarray, lengths: np.ndarray, features: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the chain to documents whose lines all carry their document's label."""
    edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    again = np.diff(edges, axis=1, prepend=-np.inf) == 0  # a frequent value gets a bin to itself
    model = LineModel(np.where(again, np.nextafter(edges, np.float32(np.inf)), edges), np.zeros(3 * features.shape[1] * (BINS + 1)), 1.0, (1.0, 0.0))
    cells = model.cells(features, counts)
    label = np.repeat(good, counts).astype(float)
    doc_weight = np.repeat(1 / counts, counts) / len(counts)  # each document counts once
    pairs = np.ones(len(label))
    pairs[np.cumsum(counts) - counts] = 0
    theta = np.zeros(len(model.weights) + 1)
    theta[-1] = 1.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):  # Adam on the regularised log-likelihood
        odds, same = chain(theta[:-1][cells].sum(axis=1), counts, theta[-1])
        error = (label - _squash(odds)) * doc_weight
        slope = np.bincount(cells.ravel(), np.repeat(error, cells.shape[1]), len(theta) - 1)
        slope = np.append(slope, ((1 - same) * pairs * doc_weight).sum()) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.stay = theta[:-1], float(theta[-1])
    quality = np.clip(model.quality(cells, lengths, counts), 1e-6, 1 - 1e-6)
    x = np.log(quality / (1 - quality))
    a, b = 1.0, 0.0
    for _ in range(30):  # Newton steps of a two-parameter logistic fit
        p = _squash(a * x + b)
        w = p * (1 - p) + 1e-6
        g = np.array([((good - p) * x).sum() - 1e-2 * (a - 1), (good - p).sum()])
        h = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum()]])
        a, b = np.array([a, b]) + np.linalg.solve(h, g)
    model.scale = (float(a), float(b))
    return model


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        counts, lengths, features = line_features(list(block["text"]))
        cut = np.cumsum(counts)[:-1]
        yield pd.DataFrame({
            "label": block["label"],
            "lengths": [x.astype(np.int64).tobytes() for x in np.split(lengths, cut)],
            "features": [x.tobytes() for x in np.split(features, cut)]})


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", ident: str = "doc_id",
                  train_documents: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, the chance that ``label`` is 1.

    ``labels`` holds the ids and labels that may be learnt from.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    chosen = (labels.select(F.col(ident).alias("doc_id"), F.col(label).cast("int").alias("label")).where("label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_documents))
    rows = (texts.join(F.broadcast(chosen), "doc_id")  # at most train_documents rows
            .mapInPandas(_statistics, "label int, lengths binary, features binary").toPandas())
    good = rows["label"].to_numpy(float)
    if len(rows) and 0 < good.mean() < 1:
        lengths = [np.frombuffer(x, np.int64) for x in rows["lengths"]]
        features = np.concatenate([np.frombuffer(x, np.float32) for x in rows["features"]])
        counts = np.array([len(x) for x in lengths])
        model = fit_lines(counts, np.concatenate(lengths), features.reshape(counts.sum(), -1), good)
        score = model.score
    else:
        constant = float(good.mean()) if len(rows) else 0.5
        score = lambda texts: np.full(len(texts), constant)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            yield pd.DataFrame({"doc_id": block["doc_id"], "score": score(list(block["text"]))})

    return texts.mapInPandas(run, "doc_id long, score double")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; one fold in five is never learnt from."""
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scores = score_quality(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
