"""Score texts with a hashed maximum-entropy language model.

The probability of a word given the words before it is factored by word class:
P(class | context) x P(word | class, context). Both factors are softmaxes over features of
the context: the previous word, the pair of previous words, and the word before the
previous one (a skip). The commonest words have classes of their own; the others are
classed by their first two bytes, in ranges of equal frequency.

The weights of both softmaxes lie in one table, looked up by hashes of the context feature
and, for the second, the class. A row holds one weight for each of ``WIDTH`` classes, or for
each of ``WIDTH`` slots of words of a class. The commonest words of a class have slots of
their own; the others are hashed to ``HASHED`` slots and share weights there, so context
moves them together and their log-frequencies tell them apart. The table grows with the
square root of the number of distinct words, so it fits in a task whatever the corpus size.

Training is distributed: in each round every task starts from the current weights,
takes gradient steps over its share of the training texts, and the mean of all tasks'
changes is applied. Word counts cover all training texts. Scoring looks common words up
in a table of bounded size; rarer ones are joined to their counts by Spark.

Defined cases: missing and empty texts consist of the end of text alone; repeated rows get
equal scores; without training texts every word is unknown; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.quality_lines import fold
from revlens.llm.words import blocks, eight_bytes, mix, split_words
from revlens.session import read_table, ship_package, store_table

#: Classes of words, and slots of words in a class.
WIDTH = 64
#: Words with a class of their own, and slots of a class that rarer words are hashed to.
OWN_CLASS, HASHED = 24, 16
ROUNDS = 2
BATCH = 2048
STEP = 0.5
#: Common words looked up in memory, and the slots of their table.
COMMON, SLOTS = 1 << 19, 1 << 21
END = np.uint64(0x0E0D0F7E87)
_END_ID = int(END)
_PARTS = 32  # pieces in which weight changes travel


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after every text, first two bytes, and text offsets."""
    words = split_words([t.lower() for t in texts])
    two = eight_bytes(words.data)[words.starts] & np.where(words.ends - words.starts > 1, 0xFFFF, 0xFF).astype(np.uint64)
    two = ((two & np.uint64(0xFF)) << np.uint64(8) | two >> np.uint64(8)).astype(np.int64)
    at = words.offsets[1:]
    return np.insert(words.hashes, at, END), np.insert(two, at, 0), words.offsets + np.arange(len(words.offsets))


def contexts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of each token's three context features."""
    last = np.concatenate([[END], hashes[:-1]])
    skip = np.concatenate([[END, END], hashes])[:len(hashes)]
    skip[offsets[:-1]] = END
    return np.stack([mix(last + np.uint64(1)), mix(skip + np.uint64(2)), mix(mix(last) * np.uint64(3) + skip)])


class Codes(NamedTuple):
    """Place of every word: its class times ``WIDTH`` plus its slot in the class."""

    named: np.ndarray  # sorted hashes of the words that have a slot of their own
    places: np.ndarray
    by_prefix: np.ndarray  # class of the other words by their first two bytes

    def of(self, hashes: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        shared = self.by_prefix[prefix] * WIDTH + (WIDTH - HASHED) + (hashes % np.uint64(HASHED)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.named, hashes), len(self.named) - 1)
        return np.where(self.named[at] == hashes, self.places[at], shared)


class Model(NamedTuple):
    """Word places, the mass (count plus one for every word) of each place, and trained weights."""

    codes: Codes
    mass: np.ndarray
    weights: np.ndarray

    def factors(self, context: np.ndarray, code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The two softmaxes of a batch: positions they apply to, weight rows, log-frequencies and outcomes."""
        rows, base = np.uint64(len(self.weights)), np.log(np.maximum(self.mass, 1e-30)).astype(np.float32)
        kind, slot = np.divmod(code, WIDTH)
        by_class = np.log(self.mass.sum(axis=1)).astype(np.float32)
        yield np.arange(len(code)), (context % rows).astype(np.int64), np.broadcast_to(by_class, (len(code), WIDTH)), kind
        some = np.flatnonzero(kind >= OWN_CLASS)
        inner = (context[:, some] >> np.uint64(20)) + kind[some].astype(np.uint64) * np.uint64(0x9E3779B1)
        yield some, (inner % rows).astype(np.int64), base[kind[some]], slot[some]

    def log_odds(self, context: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's place, given its context."""
        found = np.zeros(len(code))
        for i in range(0, len(code), BATCH):
            for some, rows, base, target in self.factors(context[:, i:i + BATCH], code[i:i + BATCH]):
                logits = context_logits(self.weights, rows, base)
                found[i + some] += logits[np.arange(len(target)), target] - np.log(np.exp(logits).sum(axis=1))
        return found

    def learn(self, pace: np.ndarray, context: np.ndarray, code: np.ndarray) -> None:
        """One gradient step per batch of tokens, with steps that shrink row by row."""
        for i in range(0, len(code), BATCH):
            for _, rows, base, target in self.factors(context[:, i:i + BATCH], code[i:i + BATCH]):
                slope = np.exp(context_logits(self.weights, rows, base))
                slope /= -slope.sum(axis=1, keepdims=True)
                slope[np.arange(len(target)), target] += 1
                for row in rows:
                    where, change = sums_by_row(row, slope)
                    pace[where] += np.einsum("ij,ij->i", change, change)
                    change *= (STEP / np.sqrt(pace[where] + 1))[:, None]
                    self.weights[where] += change


def sums_by_row(row: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``row``, and the sum of ``slope`` for each."""
    order = np.argsort(row)
    begin = np.flatnonzero(np.diff(row[order], prepend=-1))
    size = np.diff(begin, append=len(row))
    total = slope[order[begin]]
    repeated = size > 1  # most contexts of a batch occur once
    if repeated.any():
        again = order[np.repeat(repeated, size)]
        total[repeated] = np.add.reduceat(slope[again], np.cumsum(size[repeated]) - size[repeated])
    return row[order[begin]], total


def context_logits(weights: np.ndarray, rows: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Unscaled log-odds of the outcomes for each column of weight rows; the highest is 0."""
    logits = base + weights[rows[0]]
    logits += weights[rows[1]]
    logits += weights[rows[2]]
    logits -= logits.max(axis=1, keepdims=True)
    return logits


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        hashes, prefix, _ = tokens(list(block["text"]))
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pd.DataFrame({"word": word.view(np.int64), "prefix": prefix[first], "n": n})


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of ``texts`` by its hash, with its first two bytes and its count ``n``."""
    ship_package(texts.sparkSession)
    return store_table(texts.select("text").mapInPandas(_count, "word long, prefix int, n long")
                       .groupBy("word").agg(F.first("prefix").alias("prefix"), F.sum("n").alias("n")), "word-counts")


def common_words(counts: DataFrame) -> pd.DataFrame:
    """The commonest words, most frequent first: at most ``COMMON``, all those above a count that a small histogram gives."""
    level = F.floor(F.log2("n") * 16).cast("int")
    above, least = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # under a thousand levels
        above += row["count"]
        if above > COMMON:
            least = row["level"] + 1
            break
    return counts.where(level >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def place_words(counts: DataFrame, common: pd.DataFrame) -> tuple[Codes, np.ndarray]:
    """Classes and slots of all words, and the mass of each slot.

    ``common`` holds the commonest of ``counts``, most frequent first.
    """
    top = [_END_ID] + [int(w) for w in common["word"][:OWN_CLASS] if w != _END_ID][:OWN_CLASS - 1]
    others = counts.where(~F.col("word").isin(top)).groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()  # 65,536 rows at most
    mass = np.zeros(1 << 16)
    mass[others["prefix"]] = others["n"]
    share = np.cumsum(mass) / max(1.0, mass.sum())
    by_prefix = OWN_CLASS + np.minimum((share * (WIDTH - OWN_CLASS)).astype(np.int64), WIDTH - OWN_CLASS - 1)
    rest = common[~common["word"].isin(top)]
    kind = pd.Series(by_prefix[rest["prefix"]], rest.index, dtype=np.int64)
    slot = kind.groupby(kind).cumcount()
    own = slot < WIDTH - HASHED
    named = np.concatenate([np.array(top, np.int64), rest["word"][own].to_numpy(np.int64)]).view(np.uint64)
    places = np.concatenate([np.arange(len(top)) * WIDTH, (kind * WIDTH + slot)[own].to_numpy(np.int64)])
    order = np.argsort(named)
    codes = Codes(named[order], places[order], by_prefix)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(WIDTH * WIDTH, np.int64)
        for batch in batches:
            np.add.at(found, codes.of(batch["word"].to_numpy(np.int64).view(np.uint64), batch["prefix"].to_numpy()), batch["n"].to_numpy() + 1)
        yield pd.DataFrame({"place": np.flatnonzero(found), "mass": found[found > 0]})

    total = counts.mapInPandas(weigh, "place long, mass long").groupBy("place").agg(F.sum("mass").alias("mass")).toPandas()
    weight = np.zeros((WIDTH, WIDTH))
    weight[OWN_CLASS:, WIDTH - HASHED:] = 1  # room for an unknown word
    weight.reshape(-1)[total["place"]] += total["mass"]
    weight[:OWN_CLASS, 0] = np.maximum(weight[:OWN_CLASS, 0], 1)
    return codes, weight


def train(texts: DataFrame, codes: Codes, mass: np.ndarray, types: int) -> Model:
    """The model learnt from ``texts``, which hold ``types`` distinct words."""
    size = 1 << max(12, int(np.ceil(np.log2(16 * np.sqrt(types + 1)))))
    weights = np.zeros((size, WIDTH), np.float32)
    for turn in range(ROUNDS):
        start = weights

        def learn_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, pace, seen = Model(codes, mass, start.copy()), np.zeros(size, np.float32), 0
            for block in blocks(batches):
                hashes, prefix, offsets = tokens(list(block["text"]))
                own.learn(pace, contexts(hashes, offsets), codes.of(hashes, prefix))
                seen += len(hashes)
            if seen:
                moved = pace > 0  # rows this task has seen; others have no say in the mean
                parts = zip(np.split(own.weights - start, _PARTS), np.split(moved, _PARTS))
                yield pd.DataFrame([(k, c.tobytes(), m.astype(np.float32).tobytes()) for k, (c, m) in enumerate(parts)],
                                   columns=["part", "change", "moved"])

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for part, change, moved in zip(batch["part"], batch["change"], batch["moved"]):
                    now = sums.setdefault(part, [np.float32(0), np.float32(0)])
                    now[0], now[1] = now[0] + np.frombuffer(change, np.float32), now[1] + np.frombuffer(moved, np.float32)
            yield pd.DataFrame([(k, c.tobytes(), m.tobytes()) for k, (c, m) in sums.items()], columns=["part", "change", "moved"])

        kinds = "part int, change binary, moved binary"
        share = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        total = share.mapInPandas(learn_share, kinds).repartition(_PARTS, "part").mapInPandas(add_up, kinds).toPandas()  # one weight table
        weights = start.copy()
        for part, change, moved in total.itertuples(index=False):
            at = slice(part * size // _PARTS, (part + 1) * size // _PARTS)
            weights[at] += np.frombuffer(change, np.float32).reshape(-1, WIDTH) / np.maximum(np.frombuffer(moved, np.float32), 1)[:, None]
    return Model(codes, mass, weights)


def score_texts(docs: DataFrame, training: Column, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one
    word frequencies) and ``score`` (this model), both log10 probabilities of the whole text.

    ``training`` tells which rows of ``docs`` may be learnt from.
    """
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"), training.alias("_learn"))
    known = texts.where("_learn").select("doc_id", "text")
    counts = count_words(known)
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = common_words(counts)
    model = train(known, *place_words(counts, common), types)
    within = np.log10(np.maximum(model.mass, 1)).reshape(-1)
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    n = common["n"].to_numpy(np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
        slot = (words[::-1] % np.uint64(SLOTS)).astype(np.int64)  # of two words in a slot the more frequent stays
        held[slot], count[slot] = words[::-1], n[::-1]
        for block in blocks(batches):
            hashes, prefix, offsets = tokens(list(block["text"]))
            begin = offsets[:-1]
            slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
            found = held[slot] == hashes
            found &= count[slot] > 0
            gain = np.log10(np.where(found, count[slot], 0) + 1.0)
            code = model.codes.of(hashes, prefix)
            chance = model.log_odds(contexts(hashes, offsets), code) / np.log(10) + gain - within[code]
            rare = np.flatnonzero(~found)
            doc = np.searchsorted(offsets, rare, side="right") - 1
            yield pd.DataFrame({
                "doc_id": block["doc_id"], "n_tokens": np.diff(offsets), "n_found": np.add.reduceat(found.astype(np.int64), begin),
                "gain": np.add.reduceat(gain, begin), "model": np.add.reduceat(chance, begin),
                "rare": np.split(hashes[rare].view(np.int64), np.searchsorted(doc, np.arange(1, len(block))))})

    scored = store_table(texts.mapInPandas(score, "doc_id long, n_tokens long, n_found long, gain double, model double, rare array<long>")
                         .withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain")))
    gained = F.coalesce("more_gain", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_found") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") + gained - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"),
        (F.col("model") + gained).alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score; one fold in seven is never learnt from."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
