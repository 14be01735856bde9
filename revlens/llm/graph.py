"""Groups that share a key, compared inside tasks, and connected components of the links found."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import store_table


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns ``id`` and ``component``.

    ``links`` has two id columns; their direction, repeats and self-links do not
    matter. Ids that are their own component (roots and unlinked ids) have no row.

    Alternates two local steps until nothing changes: every id passes the smallest id
    of its neighbourhood to its larger neighbours, then to its smaller ones. The table
    never grows, and the number of rounds grows with the logarithm of the longest
    chain. Each round is stored, so a lost executor costs one round at most.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = store_table(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        edges = store_table(small, "links")


def shared_keys(entered: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Rows (``key``, ``member``, ``i``, ``j``, ``side``) to compare the members that share a key.

    Keys held by one member are left out, and of keys with the same members only the lowest
    stays. Members of a key are cut into blocks of about ``block``, and every pair of blocks
    (``i``, ``j``) is a group of its own, in which ``side`` is the member's block.
    """
    held = entered.groupBy(key).agg(F.count("*").alias("n"), F.min(member).alias("least"), F.bit_xor(F.xxhash64(member)).alias("mixed")).where("n > 1")
    once = held.groupBy("n", "least", "mixed").agg(F.min(key).alias(key)).select(key, F.ceil(F.col("n") / block).cast("int").alias("n_blocks"))
    return (entered.join(once, key).withColumn("side", F.pmod(F.xxhash64(member), F.col("n_blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select(key, member, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side"))


def sorted_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each value of the integer columns ``keys``, from batches sorted by them."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for begin, end in zip(cuts, cuts[1:]):
            yield rows.iloc[begin:end]
        rest = rows.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield rest


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the lowest position connected with each position) after linking ``a`` with ``b``."""
    a, b, root = label[a], label[b], np.arange(len(label))
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if np.array_equal(new, root):
            return root[label]
        root = new
