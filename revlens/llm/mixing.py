"""Mix sources to target weights by repeating and thinning whole documents.

Words are summed per source, every source gets a target (its weight's share of the
mix, at most ``max_repeats`` times what it holds), and a document of a source with
repetition rate r = target / held words is emitted floor(r) times, plus once more
with probability r - floor(r), decided by a hash of the document. Everything runs
on built-in Spark expressions.

Defined cases: a missing text has no words and is emitted by its source's rate all
the same; a missing source is a source of its own; a source without any word has
rate 0; repeated rows are decided alike; an empty table gives an empty mix; other
columns of the input pass through ``mix`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import read_table, store_table

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to sources in code-point order, repeating; a missing source comes last.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a multiple of the words in the corpus.
MIX_SHARE = 1.5
#: Most copies of a document, and so the most a source can grow.
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 when it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A join key that is never null and orders like the code points, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (``_source``, ``size``): its words and its target.

    What a source cannot take beyond ``max_repeats`` times its words is shared among
    the others by weight, round by round, until no target is above its limit. Each
    round is one sum over the per-source table.
    """
    held = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("_source")) - 1  # one short row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = store_table(held.select("_source", "source_size", weight.alias("_weight"),
                                      (F.col("source_size") * max_repeats).cast("double").alias("_limit")), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # level: words per unit of weight, for sources below their limit
        capped = F.col("_weight") * level >= F.col("_limit")
        n, taken, open_weight = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("_limit"))), F.sum(F.when(~capped, F.col("_weight")))).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (taken or 0.0)) / open_weight
    target = F.when(capped, F.col("_limit")).otherwise(F.col("_weight") * level)
    return sources.select("_source", "source_size", target.alias("target"))


def _times(ident: str, held: str, target: str, seed: int) -> Column:
    """Copies of a document: the whole part of its source's rate, and a hash-decided one for the rest."""
    rate = F.when(F.col(held) > 0, F.col(target) / F.col(held)).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col(ident), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def copies(docs: DataFrame, text: str = "text", source: str = "source", ident: str = "doc_id", seed: int = 17,
           **targets) -> DataFrame:
    """Per document: ``ident``, ``size``, ``source_size``, ``target`` and ``copies``."""
    sizes = store_table(docs.select(F.col(ident), _key(F.col(source)).alias("_source"),
                                    word_count(F.col(text)).alias("size")), "sizes")
    return (sizes.join(source_targets(sizes, **targets), "_source")
            .select(ident, "size", "source_size", "target",
                    _times(ident, "source_size", "target", seed).alias("copies")))


def mix(docs: DataFrame, text: str = "text", source: str = "source", ident: str = "doc_id", seed: int = 17,
        **targets) -> DataFrame:
    """The mixed corpus: every document of ``docs`` as often as its source's rate asks for."""
    sizes = store_table(docs.select(_key(F.col(source)).alias("_source"), word_count(F.col(text)).alias("size"))
                        .groupBy("_source").agg(F.sum("size").alias("size")), "source-sizes")
    goals = source_targets(sizes, **targets).withColumnsRenamed({"source_size": "_held", "target": "_target"})
    times = _times(f"d.`{ident}`", "_goals._held", "_goals._target", seed)
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(goals.alias("_goals"), _key(F.col(f"d.`{source}`")) == F.col("_goals._source"))
            .select(*columns, F.explode(F.array_repeat(F.lit(True), times)).alias("__copy")).drop("__copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    found = copies(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
