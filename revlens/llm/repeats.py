"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words; every word covered by a window that also
occurs in a document with a smaller id is removed.

1. Documents with equal word sequences are settled at once: all but the first lose
   every window. The others go on.
2. Each window is represented by the smallest hash of its five-word runs, its anchor;
   equal windows have equal anchors, and neighbours mostly share theirs, so a document
   has far fewer anchors than windows. Anchors found in two documents or more mark the
   segments that may recur.
3. The windows of those segments are counted: the recurring ones, taken from the first
   document that holds them, form the passages.
4. Passages are compiled into Aho-Corasick automata of bounded size, and the segments
   of all documents with the same anchors stream through them. The automata hold
   aligned seven-word tiles (a window always contains a whole one), and for a tile that
   many passages share, a common phrase, the windows around it instead, which tell the
   passages apart; a hit is extended word by word to the full common run.

Segments of one anchor group are dealt over several tasks when there are many, each
with a copy of the automaton, so a passage shared by any part of the corpus is no
bottleneck.

Defined cases: missing and empty texts have no words; texts shorter than a window lose
nothing; rows with repeated ids count as one document each, equal texts among them
losing nothing to each other; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.words import blocks, gram_hashes, inside_text, split_words
from revlens.session import read_table, ship_package, store_table

WINDOW, RUN, TILE = 13, 5, 7
#: Passage words of one automaton, and segment words of one task.
AUTOMATON_WORDS, TASK_WORDS = 50_000, 250_000


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The smallest run hash of the window that starts at each word."""
    least, width = gram_hashes(hashes, RUN), 1
    target = WINDOW - RUN + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        texts = list(block["text"])
        words = split_words(texts)
        found, good = anchors(words.hashes), inside_text(words.offsets, WINDOW)
        lists = []
        for i, j in zip(words.offsets[:-1], words.offsets[1:]):
            own = slice(i, max(i, j - WINDOW + 1))
            lists.append(np.unique(found[own][good[own]]).view(np.int64))
        yield pd.DataFrame({"doc_id": block["doc_id"], "n_words": words.counts, "anchors": lists,
                            "sha": [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]})


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of words whose windows have shared anchors first seen in one document."""
    for block in blocks(batches):
        words, out = split_words(list(block["text"])), []
        found = anchors(words.hashes).view(np.int64)
        for doc, i, j, shared, low in zip(block["doc_id"], words.offsets[:-1], words.offsets[1:], block["shared"], block["low"]):
            order = np.argsort(shared)
            shared, low = np.asarray(shared)[order], np.asarray(low)[order]
            mine = found[i:j - WINDOW + 1]
            at = np.minimum(np.searchsorted(shared, mine), len(shared) - 1)
            group = np.where(shared[at] == mine, low[at], -1)
            cut = np.flatnonzero(np.diff(group)) + 1
            for begin, end in zip(np.concatenate([[0], cut]), np.concatenate([cut, [len(group)]])):
                if begin < end and group[begin] >= 0:
                    out.append((doc, group[begin], begin, words.hashes[i + begin:i + end + WINDOW - 1].tobytes()))
        if out:
            yield pd.DataFrame(out, columns=["doc_id", "low", "begin", "words"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [gram_hashes(np.frombuffer(w, np.uint64), WINDOW).view(np.int64) for w in batch["words"]]
        n = [len(p) for p in parts]
        yield pd.DataFrame({"window": np.concatenate(parts), "doc_id": np.repeat(batch["doc_id"].to_numpy(), n),
                            "begin": np.repeat(batch["begin"].to_numpy(), n), "at": np.concatenate([np.arange(k) for k in n])})


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, low, words, at in zip(batch["doc_id"], batch["low"], batch["words"], batch["at"]):
            at, words = np.sort(np.asarray(at)), np.frombuffer(words, np.uint64)
            for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                out.append((doc, low, 0, words[run[0]:run[-1] + WINDOW].tobytes()))
        yield pd.DataFrame(out, columns=["doc_id", "low", "begin", "words"])


def _letters(hashes: np.ndarray) -> str:
    """One character per word, from 20 bits of its hash, for the automaton."""
    return ((hashes >> np.uint64(44)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


class PassageFinder:
    """An Aho-Corasick automaton over passages, each from the first document that holds it."""

    def __init__(self) -> None:
        self.passages: list[tuple[int, np.ndarray, str]] = []
        self.tiles: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.automaton = None

    def add(self, doc: int, words: np.ndarray) -> None:
        letters = _letters(words)
        for at in range(0, len(words) - TILE + 1, TILE):
            self.tiles[letters[at:at + TILE]].append((len(self.passages), at))
        self.passages.append((doc, words, letters))

    def patterns(self) -> dict[str, list[tuple[int, int]]]:
        """Where the passages hold each tile, or each window around a tile that has more places than windows around it."""
        found = defaultdict(list)
        for tile, places in self.tiles.items():
            if len(places) <= WINDOW - TILE + 1:
                found[tile] = places
                continue
            for passage, at in places:
                letters = self.passages[passage][2]
                for begin in range(max(0, at - WINDOW + TILE), min(at, len(letters) - WINDOW) + 1):
                    found[letters[begin:begin + WINDOW]].append((passage, begin))
        return found

    def find(self, doc: int, words: np.ndarray) -> list[tuple[int, int]]:
        """Word ranges of ``words`` that a passage of an earlier document covers."""
        import ahocorasick

        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for pattern, places in self.patterns().items():
                places.sort(key=lambda place: self.passages[place[0]][0])
                self.automaton.add_word(pattern, (len(pattern), places))
            self.automaton.make_automaton()
        if not self.passages:
            return []
        found, reached = [], {}
        covered = (0, 0)  # the latest range in which every word is covered
        text = _letters(words)
        for end, (size, places) in self.automaton.iter(text):
            at = end - size + 1
            around = max(0, at - WINDOW + size), min(len(words), at + WINDOW)  # all windows with this pattern
            for passage, offset in places:
                first, other, letters = self.passages[passage]
                if first >= doc or covered[0] <= around[0] and around[1] <= covered[1]:
                    break
                shift = at - offset
                if reached.get((passage, shift), -1) > at:
                    continue
                # Most places fit the tile alone: a window needs six more equal words next to it.
                left, right, more = at - 1, at + size, WINDOW - size
                while more and left >= max(0, shift) and text[left] == letters[left - shift]:
                    left, more = left - 1, more - 1
                while more and right < min(len(text), shift + len(letters)) and text[right] == letters[right - shift]:
                    right, more = right + 1, more - 1
                if more:
                    continue
                low, high = max(0, shift), min(len(words), shift + len(other))
                differ = np.flatnonzero(words[low:high] != other[low - shift:high - shift]) + low
                k = int(np.searchsorted(differ, at))
                begin = int(differ[k - 1]) + 1 if k else low
                stop = int(differ[k]) if k < len(differ) else high
                reached[passage, shift] = max(stop, at + 1)
                if stop - begin >= WINDOW:
                    found.append((begin, stop))
                    joined = begin <= covered[1] and covered[0] <= stop
                    covered = (min(begin, covered[0]), max(stop, covered[1])) if joined else (begin, stop)
        merged = []
        for begin, stop in sorted(found):
            if merged and begin <= merged[-1][1]:
                begin, last = merged.pop()
                stop = max(stop, last)
            merged.append((begin, stop))
        return merged


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come task by task, each task's passages before its segments."""
    task, finder = None, PassageFinder()
    for batch in batches:
        out = []
        for shard, part, is_text, doc, begin, words in zip(*(batch[c] for c in ("shard", "part", "is_text", "doc_id", "begin", "words"))):
            if (shard, part) != task:
                task, finder = (shard, part), PassageFinder()
            words = np.frombuffer(words, np.uint64)
            if is_text:
                out += [(doc, begin + i, begin + j) for i, j in finder.find(doc, words)]
            else:
                finder.add(doc, words)
        yield pd.DataFrame(out, columns=["doc_id", "begin", "stop"])


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks(batches):
        kept, removed = [], []
        for text, begins, stops in zip(block["text"], block["begins"], block["stops"]):
            words = text.split()
            drop = np.zeros(len(words) + 1, np.int64)
            np.add.at(drop, np.asarray(begins), 1)
            np.add.at(drop, np.asarray(stops), -1)
            keep = np.cumsum(drop)[:-1] == 0
            kept.append(b" ".join([w for w, k in zip(words, keep) if k]))
            removed.append(int((~keep).sum()))
        yield pd.DataFrame({"doc_id": block["doc_id"], "n_removed": removed, "kept": kept})


def remove_repeats(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, where words were
    removed from a part of the text, ``kept`` (the remaining words joined by spaces)."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    digests = store_table(texts.mapInPandas(_digest, "doc_id long, n_words long, sha string, anchors array<long>"), "digests")
    firsts = store_table(digests.groupBy("sha").agg(F.min("doc_id").alias("first")), "first-texts")

    # Anchors of two documents or more, and the first document of each.
    copies_of = store_table(digests.select("doc_id", "sha").join(firsts, "sha").where("doc_id > first").select("doc_id"), "copies")
    held = digests.select("doc_id", "anchors").join(copies_of, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = held.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    marked = (held.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_list("anchor").alias("shared"), F.collect_list("low").alias("low")))
    marked = store_table(marked.join(texts, "doc_id").select("doc_id", "text", "shared", "low"), "marked-texts")
    segments = store_table(marked.mapInPandas(_segments, "doc_id long, low long, begin long, words binary"), "segments")

    # Passages: recurring windows, where they first occur.
    windows = segments.select("doc_id", "begin", "words").mapInPandas(_windows, "window long, doc_id long, begin long, at int")
    origins = (windows.groupBy("window").agg(F.min(F.struct("doc_id", "begin", "at")).alias("o"), F.max("doc_id").alias("high"))
               .where("o.doc_id < high").select("o.*").groupBy("doc_id", "begin").agg(F.collect_list("at").alias("at")))
    passages = store_table(segments.join(origins, ["doc_id", "begin"]).select("doc_id", "low", "words", "at")
                           .mapInPandas(_passages, "doc_id long, low long, begin long, words binary"), "passages")

    # Segments stream through the automata of their anchor group.
    size = F.octet_length("words") / 8
    shards = max(1, int((passages.agg(F.sum(size)).first()[0] or 0) // AUTOMATON_WORDS) + 1)
    shard = F.pmod(F.xxhash64("low"), F.lit(shards)).cast("int").alias("shard")
    rows = ["doc_id", "begin", "words", shard]
    parts = store_table(segments.groupBy(shard).agg(F.ceil(F.sum(size) / TASK_WORDS).cast("int").alias("parts")), "parts")
    tasks = max(1, parts.agg(F.sum("parts")).first()[0] or 0)
    copies = passages.select(*rows, F.lit(0).alias("is_text")).join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = segments.select(*rows, F.lit(1).alias("is_text")).join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id", "begin"), "parts").cast("int"))
    ranges = (copies.unionByName(dealt).repartition(tasks, "shard", "part").sortWithinPartitions("shard", "part", "is_text")
              .select("shard", "part", "is_text", "doc_id", "begin", "words").mapInPandas(_locate, "doc_id long, begin long, stop long"))
    ranges = store_table(ranges.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("stop").alias("stops")), "ranges")
    cut = (marked.select("doc_id", "text").join(ranges, "doc_id").mapInPandas(_remove, "doc_id long, n_removed long, kept binary")
           .withColumnRenamed("n_removed", "n_cut"))

    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= WINDOW)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (digests.select("doc_id", "n_words", "sha").join(firsts, "sha").join(cut, "doc_id", "left")
            .select("doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(copy, nothing).when(F.col("n_cut") > 0, F.sha2("kept", 256)).otherwise(F.col("sha")).alias("kept_sha256"),
                    F.when(~copy, F.col("kept").cast("string")).alias("kept")))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, removed words, and digest of what is kept."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
