"""Find benchmark items, copied or edited, in training documents.

An item's seeds are its rarest word triples (or the whole item, if shorter), by the number of
items that hold them. How common they are in the documents does not matter, so an item keeps
its seeds when it leaked into many of them, while phrases that many items share ("what is the
name of the") join nothing. Document passages around seeds are joined to the items that hold the same seeds, and a Smith-Waterman alignment over
words scores each such pair, tolerating changed, added and dropped words.

Words are runs of letters and digits in lower case. The corpus is read
once and never shuffled; only passages with seeds leave a task.

Defined cases: missing and empty texts or items match nothing; an item of fewer
than ``LEAST_WORDS`` words must be there from end to end, with as many equal words as a
longer one needs at least (all of them in the shortest), so one-word items match every use of the word; repeated documents or items give one row per
pair of ids; different items with the same id are each looked for, and the best match counts; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.words import blocks, gram_hashes, inside_text, split_words
from revlens.session import read_table, ship_package, store_table

SEED_WORDS = 3
#: Triples as rare as this share of an item's rarest ones are its seeds: all that no other item has, in most items.
RARE_SHARE = 0.25
#: Seeds closer than this many words share a passage, which reaches this far beyond them.
REACH = 60
#: A leak: this many aligned words (all words of a shorter item), and this score per word.
LEAST_WORDS, LEAST_SCORE = 12, 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
#: Size of the filter that keeps other triples inside their task.
FILTER = 1 << 22
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True


def words_of(texts: list[bytes]):
    """Words of each text, in any alphabet's lower case."""
    return split_words([t.decode("utf-8", "replace").lower().encode() for t in texts], _SEPARATORS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where it ends in ``passage``."""
    before = np.zeros(len(passage) + 1)
    slope = GAP * np.arange(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        row = np.zeros(len(passage) + 1)
        row[1:] = np.maximum(0, np.maximum(before[:-1] + np.where(passage == word, MATCH, MISMATCH), before[1:] - GAP))
        before = np.maximum.accumulate(row + slope) - slope
        top = int(np.argmax(before))
        if before[top] > best:
            best, end = float(before[top]), top
    return best, end


def seeds_of(item: np.ndarray) -> np.ndarray:
    """Distinct triples of an item's words, or the whole of a shorter item."""
    return np.unique(gram_hashes(item, min(SEED_WORDS, len(item)))) if len(item) else item


def _filter(positions: np.ndarray) -> np.ndarray:
    table = np.zeros(FILTER, bool)
    table[positions] = True
    return table


def _filter_positions(hashes: DataFrame, column: str) -> np.ndarray:
    """Distinct filter positions of a hash column: at most ``FILTER`` numbers."""
    found = hashes.select(F.col(column).bitwiseAND(FILTER - 1).cast("int").alias("p")).distinct().toPandas()
    return found["p"].to_numpy()


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        words = words_of(list(block["text"]))
        yield pd.DataFrame({"item_id": block["item_id"],
                            "words": [words.hashes[i:j].view(np.int64) for i, j in zip(words.offsets[:-1], words.offsets[1:])]})


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", ident: str = "doc_id",
               least_words: int = LEAST_WORDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """Rows (doc_id, item_id, score, n_words, first_word, last_word) of leaked items.

    ``score`` is the alignment score per word of the item or the aligned passage
    (1: an exact copy); word positions count from 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    items = store_table(benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
                        .mapInPandas(_item_words, "item_id long, words array<long>")
                        .distinct().withColumn("item", F.monotonically_increasing_id()), "items")  # ids may repeat: each text has its own number

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, words in zip(batch["item"], batch["words"]):
                found = seeds_of(np.asarray(words, np.int64).view(np.uint64))
                yield pd.DataFrame({"item": item, "seed": found.view(np.int64)})

    held = store_table(items.mapInPandas(seeds, "item long, seed long"), "item-triples")
    rank = F.percent_rank().over(Window.partitionBy("item").orderBy("n_items"))
    seeded = store_table(held.join(held.groupBy("seed").agg(F.count("*").alias("n_items")), "seed")
                         .withColumn("rank", rank).where(F.col("rank") < RARE_SHARE).select("item", "seed"), "seeds")
    marked = _filter_positions(seeded, "seed")
    lengths = [r[0] for r in items.where(F.size("words") > 0).select(F.least(F.size("words"), F.lit(SEED_WORDS))).distinct().collect()]

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _filter(marked)
        for block in blocks(batches):
            words = words_of(list(block["text"]))
            at, seed = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for n in lengths:
                h = gram_hashes(words.hashes, n)
                at.append(np.flatnonzero(table[(h & np.uint64(FILTER - 1)).astype(np.int64)] & inside_text(words.offsets, n)))
                seed.append(h[at[-1]])
            order = np.argsort(np.concatenate(at), kind="stable")
            hit, seed = np.concatenate(at)[order], np.concatenate(seed)[order]
            row = np.searchsorted(words.offsets, hit, side="right") - 1
            new = np.flatnonzero((np.diff(hit, prepend=-REACH - 1) > REACH) | (np.diff(row, prepend=-1) != 0))
            out = []
            for group, held, r in zip(np.split(hit, new[1:]), np.split(seed, new[1:]), row[new]):
                begin = max(words.offsets[r], group[0] - REACH)
                end = min(words.offsets[r + 1], group[-1] + SEED_WORDS + REACH)
                out.append((block["doc_id"][r], begin - words.offsets[r], words.hashes[begin:end].view(np.int64), np.unique(held).view(np.int64)))
            if out:
                yield pd.DataFrame(out, columns=["doc_id", "begin", "passage", "seeds"])

    found = store_table(texts.mapInPandas(passages, "doc_id long, begin long, passage array<long>, seeds array<long>")
                        .withColumn("passage_id", F.monotonically_increasing_id()), "passages")
    pairs = found.select("passage_id", F.explode("seeds").alias("seed")).join(seeded, "seed").select("passage_id", "item").distinct()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, begin, passage, item_id, item in zip(batch["doc_id"], batch["begin"], batch["passage"], batch["item_id"], batch["words"]):
                least = min(len(item), least_score * least_words)
                if np.isin(item, passage).sum() < least:  # no alignment scores more than this
                    continue
                best, end = align(item, passage)
                if best < least:
                    continue
                _, size = align(item[::-1], passage[:end][::-1])  # the same alignment from its end: where it starts
                if size >= min(least_words, len(item)) and best >= least_score * min(size, len(item)):
                    out.append((doc, item_id, best / min(size, len(item)), size, begin + end - size, begin + end - 1))
            if out:
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "score", "n_words", "first_word", "last_word"])

    scored = (pairs.join(items, "item").join(found.select("passage_id", "doc_id", "begin", "passage"), "passage_id")
              .select("doc_id", "begin", "passage", "item_id", "words")
              .mapInPandas(score, "doc_id long, item_id long, score double, n_words long, first_word long, last_word long"))
    best = F.max_by(F.struct("score", "n_words", "first_word", "last_word"), F.struct("score", "n_words", "first_word"))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
