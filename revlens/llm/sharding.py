"""Spread documents over shards of equal bytes, words and rows by vector bin packing.

Documents with equal texts form a group that stays together. Groups are packed in
order of size; each goes to the shard where the dot product of its (bytes, words,
rows) with the shard's residual capacity is highest. A few moves then even out the bytes. The packing itself works on a
bounded list: groups below 1/``FINE`` of a shard are first summed into bundles by a
hash of their text, so the list holds at most ``FINE`` bundles and 3 x ``FINE``
larger groups per shard, whatever the number of documents. A group larger than half
a shard is split into measured parts.

Defined cases: a missing text has no bytes and groups with empty texts; repeated rows
are separate documents of one group; an empty table gives an empty result; other
columns of the input are not touched (``assign`` returns only its own columns).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.mixing import word_count
from revlens.session import read_table, store_table

SHARDS = 24
#: Bytes that a document takes besides its text (its stored length).
HEADER_BYTES = 8
#: Groups below this part of a shard are packed in bundles of about this size.
FINE = 512
_LOADS = ("size", "n_words", "n_rows")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (one row of loads each), larger items first."""
    total = items.sum(axis=0)
    share = items / np.where(total > 0, total, 1) * shards  # a full shard is 1 in every load
    left = np.ones((shards, items.shape[1]))
    where = np.zeros(len(items), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        where[i] = best = int(np.argmax(left @ share[i]))
        left[best] -= share[i]
    size = np.bincount(where, items[:, 0], shards)
    for _ in range(20 * shards):  # even out the bytes: move the item that best halves the widest gap
        high, low = int(size.argmax()), int(size.argmin())
        gap = size[high] - size[low]
        inside = np.flatnonzero((where == high) & (items[:, 0] < gap) & (items[:, 0] > 0))
        if not len(inside) or gap <= 0.001 * size[high]:
            break
        item = inside[np.abs(items[inside, 0] - gap / 2).argmin()]
        where[item] = low
        size[high], size[low] = size[high] - items[item, 0], size[low] + items[item, 0]
    return where


def assign(docs: DataFrame, shards: int = SHARDS, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Per document: ``ident``, ``size``, ``text_crc32``, ``n_words``, ``shard`` and ``slot``.

    Slots number a shard's documents from 0 without gaps.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = store_table(docs.select(
        F.col(ident), (F.octet_length(body) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), word_count(body).alias("n_words"), F.lit(1).cast("long").alias("n_rows"),
        F.xxhash64(body, F.crc32(body)).alias("_text"), F.pmod(F.xxhash64(F.col(ident), F.lit(3)), F.lit(1 << 20)).alias("_salt")), "sizes")
    sums = [F.sum(c).alias(c) for c in _LOADS]
    total = rows.agg(*sums).first()
    if total["size"] is None:
        return rows.select(ident, "size", "text_crc32", "n_words", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    part = F.greatest(*[F.col(c) * (shards / max(1, total[c])) for c in _LOADS])  # of one shard
    large = (rows.groupBy("_text").agg(*sums).where(part > 1 / FINE)
             .select("_text", F.when(part > 0.5, F.ceil(part * 4)).otherwise(1).cast("long").alias("_parts")))
    bundle = F.pmod(F.col("_text"), F.lit(FINE * shards))
    in_large = F.col("_parts").isNotNull()
    placed = rows.join(F.broadcast(large), "_text", "left").select(  # at most 3 * FINE groups per shard
        ident, "size", "text_crc32", "n_words", "n_rows", "_salt",
        F.when(in_large, F.col("_text")).otherwise(bundle).alias("_item"),
        F.when(in_large, F.col("_salt") % F.col("_parts")).otherwise(-1).alias("_part"))
    items = placed.groupBy("_item", "_part").agg(*sums).orderBy("_item", "_part").toPandas()
    items["shard"] = pack(items[list(_LOADS)].to_numpy(float), shards)
    where = spark.createDataFrame(items[["_item", "_part", "shard"]], "_item long, _part long, shard int")
    # Slots: documents are numbered within small cells of a shard, after the cells before them.
    cells = max(1, -(-total["n_rows"] // (shards * 4096)))
    dealt = store_table(placed.join(F.broadcast(where), ["_item", "_part"])
                        .select(ident, "size", "text_crc32", "n_words", "shard", (F.col("_salt") % cells).alias("_cell")), "placed")
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_n")).select(
        "shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(ident, "text_crc32")) - 1
    return (dealt.withColumn("_inside", inside).join(starts, ["shard", "_cell"])
            .select(ident, "size", "text_crc32", "n_words", "shard", (F.col("_start") + F.col("_inside")).alias("slot")))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, words and rows."""
    return assign(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "n_words")
