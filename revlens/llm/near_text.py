"""Near-duplicate documents: MinHash bands find candidates, signature batches prune
them by a posterior bound, and full shingle sets confirm every link.

1. One pass turns each text into its number of distinct word shingles, a digest of
   that set, and a MinHash signature. Documents with equal sets form a class; from
   here on only one document per class takes part.
2. The signatures of classes that share a band (two sets at the threshold share none of
   the 32 bands with a chance of about 5e-8) are compared batch by batch. After m
   agreements in n positions, and with a uniform prior, the similarity is at or above the
   threshold with probability P(Bin(n + 1, threshold) <= m); pairs below ``miss`` are
   dropped, and the others connect classes to candidate groups.
3. Inside a group, pairs that pass the same bound are compared on their full sets. Pairs
   that are connected already are skipped: components need links, not all pairs, and no
   pair is ever a row.
4. Groups too large for one task are cut into blocks, and every pair of blocks is one
   task of bounded memory.

Defined cases: missing, empty and white-space texts have no shingles and link with
nothing; a text shorter than one shingle counts as a single shingle; repeated ids
are one document for ``component_id`` and each keeps its row; an empty table gives
an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.graph import components, merge_labels, shared_keys, sorted_groups
from revlens.llm.words import blocks, gram_hashes, inside_text, split_words
from revlens.session import read_table, ship_package, store_table

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
BANDS, ROWS = 32, 4
BATCH = 16
#: Chance of pruning a pair that is at the threshold, at each batch of signature positions.
MISS = 1e-8
#: Most shingles and documents of one block of a candidate group.
BLOCK_SHINGLES, BLOCK_DOCS = 4_000_000, 8192
#: Most pairs of signatures compared at once.
PAIRS = 1 << 18
_PAD = np.uint64(0x5851F42D4C957F2D)
_rng = np.random.default_rng(20240607)
_XOR = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MUL = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, and the offsets where each text's begin."""
    words = split_words([t.lower() for t in texts])
    hashes, counts = words.hashes, words.counts
    lack = np.where((counts > 0) & (counts < n), n - counts, 0)
    if lack.any():  # a short text is one shingle: its words and padding
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], lack), _PAD)
        counts = counts + lack
    offsets = np.concatenate([[0], np.cumsum(counts)])
    found = gram_hashes(hashes, n)[inside_text(offsets, n)]
    return found, np.concatenate([[0], np.cumsum(np.maximum(counts - n + 1, 0))])


def signatures(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signature of every text that has shingles, one row each."""
    begins = offsets[:-1][np.diff(offsets) > 0]
    low = (found >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins), len(_MUL)), np.uint32)
    for k in range(len(_MUL)):
        out[:, k] = np.minimum.reduceat((low ^ _XOR[k]) * _MUL[k], begins) if len(begins) else 0
    return out


def set_key(distinct: np.ndarray) -> bytes | None:
    """Digest of a text's distinct shingles; None without any."""
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest() if len(distinct) else None


def _key(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            found, offsets = shingles(list(block["text"]), n)
            keys = [set_key(np.unique(found[i:j])) for i, j in zip(offsets[:-1], offsets[1:])]
            yield pd.DataFrame({"first": block["doc_id"], "set_key": keys, "text": block["text"]})
    return run


def _sign(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            found, offsets = shingles(list(block["text"]), n)
            signed = iter(signatures(found, offsets))
            sizes, keys, sigs = [], [], []
            for i, j in zip(offsets[:-1], offsets[1:]):
                distinct = np.unique(found[i:j])
                sizes.append(len(distinct))
                keys.append(set_key(distinct))
                sigs.append(next(signed).tobytes() if i < j else None)
            yield pd.DataFrame({"doc_id": block["doc_id"], "n_shingles": sizes, "set_key": keys, "signature": sigs})
    return run


def needed_matches(threshold: Fraction, miss: float, batch: int, total: int) -> list[int]:
    """Agreements a pair needs after each batch of positions to stay a candidate."""
    p, needed = float(threshold), []
    for n in range(batch, total + 1, batch):
        below, m = 0.0, 0
        while (below := below + comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)) < miss:
            m += 1
        needed.append(m)
    return needed


def linked_pairs(sets: list[np.ndarray], sigs: np.ndarray, side: np.ndarray | None = None,
                 threshold: Fraction = THRESHOLD, miss: float = MISS) -> list[tuple[int, int]]:
    """Links that connect the sets as all links at the threshold do.

    With ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.zeros(ids.max() + 1, bool)
    label = np.arange(len(sets))
    needed = needed_matches(threshold, miss, BATCH, sigs.shape[1])
    up, down = threshold.numerator, threshold.denominator
    links: list[tuple[int, int]] = []

    def confirm(i: int, among: np.ndarray) -> None:
        where = np.concatenate([np.arange(begins[j], begins[j + 1]) for j in among])
        common = np.add.reduceat(seen[ids[where]].astype(np.int64), np.concatenate([[0], np.cumsum(sizes[among])[:-1]]))
        for j in among[common * down >= (sizes[i] + sizes[among] - common) * up]:
            if label[i] != label[j]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]

    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        keep = (label[rest] != label[i]) & (np.minimum(sizes[rest], sizes[i]) * down >= np.maximum(sizes[rest], sizes[i]) * up)
        if side is not None:
            keep &= side[rest] != side[i]
        rest = rest[keep]
        agree = np.zeros(len(rest), np.int64)
        for b, least in enumerate(needed):
            if not len(rest):
                break
            part = slice(b * BATCH, (b + 1) * BATCH)
            agree = agree + (sigs[rest, part] == sigs[i, part]).sum(axis=1)
            rest, agree = rest[agree >= least], agree[agree >= least]
        if len(rest):
            mine = ids[begins[i]:begins[i + 1]]
            seen[mine] = True
            confirm(i, rest[[int(np.argmax(agree))]])  # often connects the others as well
            rest = rest[label[rest] != label[i]]
            for k in range(0, len(rest), 1024):
                confirm(i, rest[k:k + 1024])
            seen[mine] = False
    return links


def likely_groups(sizes: np.ndarray, sigs: np.ndarray, side: np.ndarray | None = None,
                  threshold: Fraction = THRESHOLD, miss: float = MISS) -> np.ndarray:
    """The lowest position that each set is connected with by pairs that may be at the threshold.

    With ``side``, only sets of different sides are compared.
    """
    up, down = threshold.numerator, threshold.denominator
    needed = needed_matches(threshold, miss, BATCH, sigs.shape[1])
    label, step = np.arange(len(sizes)), max(1, PAIRS // len(sizes))
    for begin in range(0, len(sizes), step):
        mine = np.arange(begin, min(begin + step, len(sizes)))[:, None]
        open_pairs = (mine < np.arange(len(sizes))) & (label[mine] != label)
        open_pairs &= np.minimum(sizes[mine], sizes) * down >= np.maximum(sizes[mine], sizes) * up
        if side is not None:
            open_pairs &= side[mine] != side
        a, b = np.nonzero(open_pairs)
        a, agree = a + begin, np.zeros(len(a), np.int64)
        for k, least in enumerate(needed):
            part = sigs[:, k * BATCH:(k + 1) * BATCH]
            agree = agree + (part[a] == part[b]).sum(axis=1)
            keep = agree >= least
            a, b, agree = a[keep], b[keep], agree[keep]
        if len(a):
            label = merge_labels(label, a, b)
    return label


def _likely(threshold: Fraction, miss: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["band", "i", "j"]):
            sigs = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
            side = group["side"].to_numpy() if group["i"].iloc[0] < group["j"].iloc[0] else None
            label, ids = likely_groups(group["size"].to_numpy(), sigs, side, threshold, miss), group["first"].to_numpy()
            at = np.flatnonzero(label != np.arange(len(label)))
            if len(at):
                yield pd.DataFrame({"a": ids[at], "b": ids[label[at]]})
    return run


def _compare(n: int, threshold: Fraction, miss: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        found, offsets = shingles([bytes(t) for t in group["text"]], n)
        sets = [np.unique(found[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
        sigs = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
        side = group["side"].to_numpy() if group["side"].nunique() > 1 else None
        ids = group["doc_id"].to_numpy()
        links = linked_pairs(sets, sigs, side, threshold, miss)
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")
    return run


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD, miss: float = MISS,
                    text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (whether the document is that smallest one)."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ident).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    signed = store_table(texts.mapInPandas(_sign(n), "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    classes = store_table(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.min_by("signature", "doc_id").alias("signature"), F.first("n_shingles").alias("size")), "classes")

    # Candidate groups: classes connected by pairs that share a band and may be similar enough.
    bands = classes.where("first is not null").select("set_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(F.substring("signature", k * (4 * ROWS) + 1, F.lit(4 * ROWS)), k))).alias("k", "band")).drop("k")
    sharing = (shared_keys(bands, "band", "set_key", BLOCK_DOCS).join(classes, "set_key")
               .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "first"))
    groups = components(sharing.select("band", "i", "j", "side", "first", "size", "signature")
                        .mapInPandas(_likely(threshold, miss), "a long, b long"))
    roots = groups.select(F.col("component").alias("id"), "component").distinct()
    members = (groups.union(roots).withColumnRenamed("id", "first")
               .join(classes, "first").select("first", "set_key", "component", "signature", "size"))
    members = store_table(members, "candidates")

    # One task per pair of blocks; nearly all groups are one block.
    size = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)
    cuts = members.groupBy("component").agg(F.ceil(size).cast("int").alias("n_blocks"))
    mine = F.pmod(F.xxhash64("first"), F.col("n_blocks")).cast("int")
    tasks = (members.join(cuts, "component").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("first", "set_key", "component", "signature", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                     F.col("mine").alias("side")))
    repeated = _repeats(signed)
    if repeated:  # an id may stand for several texts: each class is compared by a text of its own
        bodies = texts.mapInPandas(_key(n), "first long, set_key binary, text binary").dropDuplicates(["first", "set_key"])
        tasks = tasks.join(bodies, ["first", "set_key"])
    else:
        tasks = tasks.join(texts.withColumnRenamed("doc_id", "first"), "first")
    links = (tasks
             .select(F.col("first").alias("doc_id"), "component", "i", "j", "side", "signature", "text")
             .groupBy("component", "i", "j").applyInPandas(_compare(n, threshold, miss), "a long, b long"))
    if repeated:  # all texts of an id are one document
        held = signed.join(classes.select("set_key", "first"), "set_key").select("doc_id", "first").distinct()
        low = held.groupBy("doc_id").agg(F.min("first").alias("low"), F.count("*").alias("n")).where("n > 1")
        links = links.union(held.join(low, "doc_id").where("first <> low").select("first", "low"))
    found = components(links)
    return (signed.select("doc_id", "n_shingles", "set_key")
            .join(classes.select("set_key", "first"), "set_key", "left")
            .join(found.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _repeats(signed: DataFrame) -> bool:
    """Whether any id has several rows."""
    return not signed.groupBy("doc_id").count().where("count > 1").isEmpty()


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their group of near copies, on four-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), n=4)
