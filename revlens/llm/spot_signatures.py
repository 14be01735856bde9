"""Document fingerprints from spot signatures, and how alike two documents are.

A spot signature is a chain of content words behind an anchor, a very common word such as
"the" or "und". Boilerplate, menus and markup hold few common words, so the signatures
stand for the running text. The fingerprint of a text is its set of signatures.

* Words are runs of letters, marks and digits in lower case. A chain holds the ``CHAIN``
  content words that follow its anchor, anchors in between skipped.
* Where more than ``GAP`` words pass without an anchor, as in lists of key words, each
  further word is an anchor of its own, so no text with words lacks signatures.
* Fingerprints are compared by Jaccard similarity. Sets are partitioned by the logarithm of
  their length: partitions further than one apart can't reach the least similarity of
  interest, neither can sets whose exact lengths differ too much, and such pairs are 0
  without a look at their signatures.

All steps are built-in Spark expressions and joins.

Defined cases: missing texts are empty; texts without words have the empty fingerprint, which
is like itself (1) and unlike any other (0); rows with equal or missing ids stay apart, each
with its own neighbour; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import read_table, store_table

#: Function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were will with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux ce dans de des du elle est et il la le les ou par pas pour que qui sur un une "
    "al con del el en es las lo los no para por se su una y"
).split()
CHAIN, REACH, GAP = 2, 8, 5
#: Similarities below this are of no interest and count as 0.
LEAST = 0.01


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted distinct spot signatures of a text, as numbers."""
    common = sorted(set(anchors))

    def of_words(words: Column) -> Column:
        def spot(i: Column) -> Column:
            behind = F.slice(words, i + 1, F.lit(REACH))
            return F.shiftright(F.xxhash64(F.element_at(words, i), F.slice(F.filter(behind, lambda w: ~w.isin(common)), 1, chain)), 32).cast("int")

        def is_anchor(i: Column) -> Column:
            return F.element_at(words, i).isin(common) | ~F.exists(F.slice(words, F.greatest(i - GAP, F.lit(1)), F.lit(GAP)), lambda w: w.isin(common))

        places = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
        return F.array_sort(F.array_distinct(F.transform(F.filter(places, is_anchor), spot)))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.element_at(F.transform(F.array(words), of_words), 1)  # binds the words once


def fingerprint(found: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.right(F.lpad(F.hex(s.cast("long")), 16, "0"), F.lit(8))), "")


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths rule out ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    partition = lambda n: F.floor(F.log(n) / -math.log(least))
    apart = (small == 0) | (partition(large) - partition(small) > 1) | (small < large * least)
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(apart, 0.0).otherwise(common / (small + large - common))


def followers(ids: DataFrame) -> DataFrame:
    """``ids`` (a key and its size) in descending order of the key, each with ``next``, the key
    that follows; the first key follows the last.

    The order is made by one distributed sort. Inside a sorted part the follower is the next
    row; only the first key of every part travels to the part before.
    """
    key = F.col("key")
    at = F.monotonically_increasing_id()
    rows = store_table(ids.orderBy(key.desc()).withColumn("at", at).withColumn("part", F.shiftright(at, 33)), "order")
    heads = rows.groupBy("part").agg(F.min_by("key", "at").alias("head"))  # one row for each sorted part
    in_turn = Window.orderBy("part")
    after = F.coalesce(F.lead("head").over(in_turn), F.first("head").over(in_turn))
    behind = F.lead("key").over(Window.partitionBy("part").orderBy("at"))
    return (rows.withColumn("behind", behind).join(F.broadcast(heads.select("part", after.alias("after"))), "part")
            .select(*ids.columns, F.coalesce("behind", "after").alias("next")))


def _with_keys(docs: DataFrame, ident: str, text: str) -> tuple[DataFrame, DataFrame | None]:
    """Texts by key. Ids serve as keys; where they are missing or repeated, rows are numbered
    in their order instead, and the second result tells the id of every key."""
    rows = docs.select(F.col(ident).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if rows.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows.withColumnRenamed("doc_id", "key"), None
    ordered = rows.orderBy(F.col("doc_id").asc_nulls_first(), F.rand(0))  # equal ids may fill several tasks
    numbered = store_table(ordered.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text"), "numbered")
    return numbered.select("key", "text"), numbered.select("key", "doc_id")


def compare_edits(docs: DataFrame, text: str = "text", ident: str = "doc_id", least: float = LEAST) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, and how alike they are.

    The edited version has the text's last half replaced by as much of the beginning of the
    next document, in descending order of ids. Per row: ``doc_id``, ``n_chars``, ``edited``
    (the text), the two signature sets, and ``near_edited`` and ``near_next``, the likeness of
    the document to its edited version and to the next document.
    """
    rows, ids = _with_keys(docs, ident, text)
    order = followers(rows.select("key", F.char_length("text").alias("n_chars")))
    taken = order.select(F.col("next").alias("key"), F.col("key").alias("taker"), F.expr("n_chars div 2").alias("size"))

    # Each text goes to its own key once, and its beginning and signatures on to the document before. Signatures
    # are made where they are compared: that costs less than moving them.
    given = rows.join(taken, "key")
    given = given.select(F.col("taker").alias("key"), F.substring("text", F.lit(1), F.col("size")).alias("tail"), signatures(F.col("text")).alias("next_found"))
    n_chars = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.expr("char_length(text) div 2").cast("int")), "tail")
    met = (rows.join(given, "key")
           .select("key", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), signatures(F.col("text")).alias("found"), "next_found")
           .select("*", signatures(F.col("edited")).alias("edited_found")))
    met = met.join(ids, "key") if ids is not None else met.withColumnRenamed("key", "doc_id")
    return met.select("doc_id", "n_chars", "edited", "found", "edited_found",
                      likeness(F.col("found"), F.col("edited_found"), least).alias("near_edited"),
                      likeness(F.col("found"), F.col("next_found"), least).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their fingerprint, and its likeness to an edited text and to the next document."""
    compared = compare_edits(read_table(spark, sf_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"), fingerprint(F.col("found")).alias("fingerprint"),
                           fingerprint(F.col("edited_found")).alias("edited_fingerprint"), "near_edited", "near_next")
