"""Audit how far the sources of a language differ in their use of words.

1. Every task counts terms (runs of letters, A-Z in lower case) by language and source, and
   in how many documents of the language they occur. A language's vocabulary is its terms
   in ``LEAST_DOCS`` documents or more, numbered in their order.
2. Each source becomes a sorted array of (term number, count), cut into blocks of
   ``BLOCK`` numbers, so that no array grows beyond a bound.
3. Every unordered pair of sources is a task of its own for each block: the two arrays meet in
   a co-group and are merged by galloping search. The merge prices terms that both use and
   terms that only one uses; terms that neither uses cost the same each and are added by their
   number. The price of a pair holds both ways.
4. The same merge compares each source with its whole language and names the terms that the
   source favours.

Shares are whole numbers of billionths with ``PRIOR`` added to every count; all arithmetic is exact.

Defined cases: missing texts, languages and sources are empty strings; a source without terms
still has its pairs; repeated rows count each time; a language without vocabulary has
prices of 0; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import read_table, ship_package, store_table

LEAST_DOCS = 30
PRIOR = 5
TOP = 50
#: Vocabulary numbers of one array, and terms that a task holds before it passes its counts on.
BLOCK, HELD = 1 << 20, 1 << 18
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_LONG = np.iinfo(np.int64).max


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents per term and group; a row without a term tells that the group exists."""
    def passed() -> pd.DataFrame:
        rows = [(*group, t.decode(), n, docs[group][t]) for group, counts in total.items() for t, n in counts.items()]
        return pd.DataFrame([*rows, *((*group, None, 0, 0) for group in total)], columns=["lang", "source", "term", "n", "docs"])

    total, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            found = Counter(_TERM.findall(bytes(text).lower()))
            total[lang, source].update(found)
            docs[lang, source].update(found.keys())
            if sum(map(len, total.values())) > HELD:
                yield passed()
                total, docs = defaultdict(Counter), defaultdict(Counter)
    if total:
        yield passed()


def gallop(numbers: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``numbers`` is, or would be, in the sorted ``among``.

    The search starts at an estimate, every 64th number being placed first, and doubles its
    steps until it has passed the number; halving steps then find the place.
    """
    low = np.repeat(np.searchsorted(among, numbers[::64]), 64)[:len(numbers)]
    padded = np.append(among, _LONG)
    step = np.ones(len(numbers), np.int64)
    far = lambda: padded[np.minimum(low + step - 1, len(among))] < numbers
    while (short := far()).any():
        low, step = np.where(short, low + step, low), np.where(short, step * 2, step)
    high = np.minimum(low + step - 1, len(among))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        right = padded[middle] < numbers
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def share(count: np.ndarray, total: int, types: int) -> np.ndarray:
    """1 + floor(10**9 * (count + PRIOR) / (total + PRIOR * types)), by long division in thousands."""
    whole, rest = np.divmod(np.asarray(count, np.int64) + PRIOR, total + PRIOR * types)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + PRIOR * types)
        whole = whole * 1000 + digits
    return whole + 1


def _arrays(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted term numbers and their counts; a group without terms in this block has none."""
    if not len(group):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.asarray(group["ids"].iloc[0], np.int64), np.asarray(group["counts"].iloc[0], np.int64)


def _merged(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms that either side uses, with the counts of both."""
    (ids, counts), (other_ids, other_counts) = _arrays(a), _arrays(b)
    swap = len(ids) > len(other_ids)
    if swap:
        ids, counts, other_ids, other_counts = other_ids, other_counts, ids, counts
    at = gallop(ids, other_ids)
    both = np.append(other_ids, -1)[at] == ids
    met = np.zeros(len(other_ids), np.int64)
    met[at[both]] = counts[both]
    terms = np.concatenate([other_ids, ids[~both]])
    mine, theirs = np.concatenate([met, counts[~both]]), np.concatenate([other_counts, np.zeros((~both).sum(), np.int64)])
    return (terms, theirs, mine) if swap else (terms, mine, theirs)


def _price_pair(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """One block's part of the price of a pair, and how many terms it covers."""
    lang, source, other, _, n, other_n, types = key
    terms, mine, theirs = _merged(a, b)
    value = int(np.abs(share(mine, n, types) - share(theirs, other_n, types)).sum())
    return pd.DataFrame({"lang": [lang], "source": [source], "other": [other], "value": [value], "used": [len(terms)]})


def _favoured(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """One block's terms that the source uses more than its language does, the top ones."""
    lang, source, _, n, other_n, types = key
    terms, mine, theirs = _merged(a, b)
    value = share(mine, n, types) - share(theirs, other_n, types)
    take = np.flatnonzero((mine > 0) & (value > 0))
    take = take[np.lexsort((terms[take], -value[take]))][:TOP]
    return pd.DataFrame({"lang": lang, "source": source, "id": terms[take], "value": value[take]})


def _numbered(terms: DataFrame) -> DataFrame:
    """``terms`` with ``id``, gapless numbers in the order of language and term."""
    rows = store_table(terms.orderBy("lang", "term").withColumn("at", F.monotonically_increasing_id()), "vocabulary")
    part, row = F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part).agg(F.count("*").alias("size"))  # one row for each sorted part
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("part", part).join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(*terms.columns, (row + F.col("before")).alias("id"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, text: str = "text") -> DataFrame:
    """Rows (lang, source, part, item, value, rank): for part ``pair`` the price of each other
    source of the language, for part ``term`` the terms that the source favours most."""
    ship_package(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = store_table(texts.mapInPandas(_count, "lang string, source string, term string, n long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    vocabulary = store_table(_numbered(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                                       .where(F.col("docs") >= least_docs).drop("docs")), "numbered-terms")
    langs = vocabulary.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count("*").alias("types"))
    used = store_table(counts.where("term is not null").select("lang", "source", "term", "n").join(vocabulary.select("lang", "term", "id"), ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = store_table(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                         .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "lang_n", "types"))), "groups")

    def arrays(rows: DataFrame, *keys: str) -> DataFrame:
        """Sorted arrays of term numbers and counts, block by block."""
        pairs = F.array_sort(F.collect_list(F.struct("id", "n")))
        return (rows.groupBy(*keys, F.expr(f"id div {BLOCK}").alias("block")).agg(pairs.alias("terms"))
                .select(*keys, "block", F.col("terms.id").alias("ids"), F.col("terms.n").alias("counts")))

    by_source = store_table(arrays(used, "lang", "source"), "source-arrays")
    other = groups.select("lang", F.col("source").alias("other"), F.col("n").alias("other_n"))
    pairs = groups.select("lang", "source", "n", "types").join(other, "lang").where("source < other")
    keys = ["lang", "source", "other", "block", "n", "other_n", "types"]
    first = pairs.join(by_source, ["lang", "source"]).select(*keys, "ids", "counts")
    second = pairs.join(by_source.withColumnRenamed("source", "other"), ["lang", "other"]).select(*keys, "ids", "counts").toDF(*keys, "ids", "counts")
    priced = (first.groupBy(*keys).cogroup(second.groupBy(*keys)).applyInPandas(_price_pair, "lang string, source string, other string, value long, used long")
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("used").alias("used")))
    unused = _absent_price(F.col("n"), F.col("types")), _absent_price(F.col("other_n"), F.col("types"))
    value = F.coalesce("value", F.lit(0)) + (F.col("types") - F.coalesce("used", F.lit(0))) * F.coalesce(F.abs(unused[0] - unused[1]), F.lit(0))
    both = F.inline(F.array(F.struct(F.col("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pair_rows = (pairs.join(priced, ["lang", "source", "other"], "left").withColumn("value", value.cast("long"))
                 .select("lang", both, "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    keys = ["lang", "source", "block", "n", "lang_n", "types"]
    mine = groups.join(by_source, ["lang", "source"]).select(*keys, "ids", "counts")
    whole = arrays(vocabulary, "lang").join(mine.select(*keys), ["lang", "block"]).select(*keys, "ids", "counts").toDF(*keys, "ids", "counts")
    favoured = (mine.groupBy(*keys).cogroup(whole.groupBy(*keys)).applyInPandas(_favoured, "lang string, source string, id long, value long")
                .join(vocabulary.select("id", "term"), "id"))
    term_rows = favoured.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pair_rows.union(term_rows).withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP}")


def _absent_price(total, types):
    """The share of a term that does not occur, exactly; NULL without a vocabulary."""
    return F.expr("1").cast("long") + F.floor(F.try_divide(F.lit(PRIOR * 10**9).cast("decimal(20,0)"), (total + PRIOR * types).cast("decimal(18,0)"))).cast("long")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All sources of every language: their distance from each other and the terms that they favour."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
