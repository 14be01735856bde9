"""Review table analytics: typing, facet selections, KPIs and sales breakdowns.

The dashboard numbers are computed the way a data team would run them over
billions of review rows:

* typing is a projection of built-in expressions (no Python per row);
* every aggregate is algebraic (sums and counts), so Spark combines partial
  aggregates map-side before the shuffle, and a hot product or country costs
  one partial row per task rather than a skewed reducer;
* all dashboard numbers of a selection come from one scan and one shuffle via
  grouping sets;
* many saved selections are evaluated against a pre-aggregated facet cube, so
  the selection join touches distinct facet combinations, not review rows.

Semantics kept from the dashboard: "number of sales" counts reviews that carry
a colour, "sales" sums today's list price over reviews (not revenue), and
group-bys leave out missing keys.
"""

from __future__ import annotations

import datetime as _dt
import re
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from revlens.functions import fields as fx
from revlens.session import new_run_dir, read_table

FACETS = ["colour", "country", "date", "size", "stars"]
BREAKDOWNS = ["country", "size", "colour"]
DEFAULT_SELECTION_LABEL = "well rated"


# --- typing ------------------------------------------------------------------------


def type_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows (strings) -> typed rows; every row kept, no value fails the job."""
    typed = {
        "colour": fx.null_if_empty("colour"),
        "date": fx.type_date("date"),
        "price": fx.type_price("price"),
        "size": fx.null_if_empty("size"),
        "stars": fx.type_stars("stars"),
    }
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns])


def review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_records")


def typed_review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_reviews(review_records(spark, base_dir))


def type_review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed review table (Parquet, shared folder) and return it."""
    out = new_run_dir(spark, "typed-reviews")
    typed_review_records(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def view_scan(spark: SparkSession, base_dir: str, view_name: str = "reviews") -> DataFrame:
    """Register the review records under a replaceable view name and scan it."""
    review_records(spark, base_dir).createOrReplaceTempView(view_name)
    return spark.table(view_name)


# --- saved selections --------------------------------------------------------------


def _canonical_date(text: str | None) -> str | None:
    """A 'dd/MM/yyyy' selection element in canonical form, or None when no real date."""
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        _dt.datetime.strptime(text, "%d/%m/%Y")
    except ValueError:
        return None
    return text


def load_selection(
    spark: SparkSession, base_dir: str, label: str = DEFAULT_SELECTION_LABEL,
    selection_id: int | None = None,
) -> dict[str, Any]:
    """Read one saved selection (a parameter row, not data) to the driver.

    A selection maps each facet to its allowed values; a missing facet (None)
    is not filtered. The row with the given id wins; otherwise the row with
    the label, the smallest id first.
    """
    sel = read_table(spark, base_dir, "facet_selections")
    if selection_id is not None:
        sel = sel.where(F.col("selection_id") == selection_id)
    else:
        sel = sel.where(F.col("label") == label)
    rows = sel.orderBy("selection_id").limit(1).collect()
    if not rows:
        raise ValueError(f"no saved selection {selection_id if selection_id is not None else label!r}")
    row = rows[0].asDict()
    return {f: row[f] for f in FACETS}


def facet_predicate(selection: dict[str, Any]) -> Column:
    """Column predicate for a selection over typed rows.

    Strings match exactly, stars numerically, dates by calendar date; a None
    element selects missing values; an empty list selects nothing. For string
    facets an implied condition on the stored value is added so that the scan
    can skip data by its statistics.
    """
    pred = F.lit(True)
    for facet in FACETS:
        values = selection.get(facet)
        if values is None:
            continue
        wants_null = any(v is None for v in values)
        present = [v for v in values if v is not None]
        if facet == "stars":
            cond = F.col("stars").cast("double").isin([float(v) for v in present]) if present else F.lit(False)
        elif facet == "date":
            dates = sorted({d for d in (_canonical_date(v) for v in present) if d is not None})
            cond = (F.date_format("date", fx.STORED_DATE_PATTERN).isin(dates)) if dates else F.lit(False)
        else:
            cond = F.col(facet).isin(present) if present else F.lit(False)
        if wants_null:
            cond = cond | F.col(facet).isNull()
        pred = pred & F.coalesce(cond, F.lit(False))
    return pred


def _storage_hint(selection: dict[str, Any]) -> Column:
    """A condition implied by the selection that stored (raw) values can answer."""
    hint = F.lit(True)
    for facet in ("colour", "country", "size"):
        values = selection.get(facet)
        if values is None or any(v is None for v in values):
            continue
        hint = hint & (F.col(facet).isin(values) if values else F.lit(False))
    return hint


def filter_by_selection(raw: DataFrame, selection: dict[str, Any]) -> DataFrame:
    """Typed rows of ``raw`` that pass ``selection``."""
    return type_reviews(raw.where(_storage_hint(selection))).where(facet_predicate(selection))


def facet_filter(
    spark: SparkSession, base_dir: str, label: str = DEFAULT_SELECTION_LABEL,
    selection_id: int | None = None,
) -> DataFrame:
    """Typed review rows that pass one saved dashboard selection."""
    selection = load_selection(spark, base_dir, label, selection_id)
    return filter_by_selection(review_records(spark, base_dir), selection)


# --- KPIs --------------------------------------------------------------------------


def kpi_aggregates(prefix: str = "") -> list[Column]:
    """Partial sums behind every dashboard number (all algebraic)."""
    return [
        F.count(F.lit(1)).alias(prefix + "rows"),
        F.count("colour").alias(prefix + "num_sales"),
        F.sum("price").alias(prefix + "sum_price"),
        F.count("price").alias(prefix + "n_price"),
        F.sum("stars").alias(prefix + "sum_stars"),
        F.count("stars").alias(prefix + "n_stars"),
    ]


def avg_rating_of(sum_stars, n_stars) -> Column:
    return fx.exact_mean(sum_stars, n_stars, 1, fx.STARS_TYPE)


def avg_price_of(sum_price, n_price) -> Column:
    return fx.exact_mean(sum_price, n_price, 2, fx.PRICE_TYPE)


def sales_of(sum_price) -> Column:
    return F.coalesce(F.col(sum_price) if isinstance(sum_price, str) else sum_price,
                      F.lit(0)).cast(fx.SALES_TYPE)


def num_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of typed review rows that carry a colour."""
    return typed_review_records(spark, base_dir).agg(F.count("colour").alias("num_sales"))


def avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean rating, half to even to one decimal."""
    agg = typed_review_records(spark, base_dir).agg(F.sum("stars").alias("s"), F.count("stars").alias("n"))
    return agg.select(avg_rating_of("s", "n").alias("avg_rating"))


def avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean price per review, half to even to two decimals."""
    agg = typed_review_records(spark, base_dir).agg(F.sum("price").alias("s"), F.count("price").alias("n"))
    return agg.select(avg_price_of("s", "n").alias("avg_price"))


# --- breakdowns --------------------------------------------------------------------


def sales_by(typed: DataFrame, key: str) -> DataFrame:
    """Summed price per non-NULL value of ``key``; 0 when all prices are NULL."""
    return (
        typed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("price").alias("s"))
        .select(key, sales_of("s").alias("sales"))
    )


def sales_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed price per size variant, in size order."""
    return sales_by(typed_review_records(spark, base_dir), "size").orderBy("size")


def sales_by_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed price per colour variant, in colour order."""
    return sales_by(typed_review_records(spark, base_dir), "colour").orderBy("colour")


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed price per reviewer country (exact strings, flags and spacing included)."""
    return sales_by(typed_review_records(spark, base_dir), "country")


def country_sales_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ranked by summed price, smallest first (ties by country).

    The ranking window runs over the aggregated result, one row per country.
    """
    agg = sales_by(typed_review_records(spark, base_dir), "country")
    w = Window.orderBy(F.col("sales").asc(), F.col("country").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast(LongType())).orderBy("rank")


# --- one selection, all numbers ----------------------------------------------------


def _finish_summary(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn grouping-set partials into dashboard rows.

    ``parts`` holds ``keys``, ``grouping``, ``value`` and the partial sums. A
    zero 'total' row per key is already included by the caller so that an
    empty selection still reports its total.
    """
    merged = parts.groupBy(*keys, "grouping", "value").agg(
        F.sum("num_sales").alias("num_sales"),
        F.sum("sum_price").alias("sum_price"),
        F.sum("n_price").alias("n_price"),
        F.sum("sum_stars").alias("sum_stars"),
        F.sum("n_stars").alias("n_stars"),
    )
    total = F.col("grouping") == "total"
    return merged.select(
        *keys,
        "grouping",
        "value",
        sales_of("sum_price").alias("sales"),
        F.when(total, F.col("num_sales").cast(LongType())).alias("num_sales"),
        F.when(total, avg_rating_of("sum_stars", "n_stars")).alias("avg_rating"),
        F.when(total, avg_price_of("sum_price", "n_price")).alias("avg_price"),
    )


def _grouping_set_partials(df: DataFrame, keys: list[str]) -> DataFrame:
    """One pass of grouping sets: per key, totals and per country, size, colour."""
    sets = [[*keys, b] for b in BREAKDOWNS] + [list(keys)]
    agg = df.groupingSets(sets, *keys, *BREAKDOWNS).agg(
        F.grouping_id().alias("gid"),
        F.sum("num_sales").alias("num_sales"),
        F.sum("sum_price").alias("sum_price"),
        F.sum("n_price").alias("n_price"),
        F.sum("sum_stars").alias("sum_stars"),
        F.sum("n_stars").alias("n_stars"),
    )
    grouping = (
        F.when(F.col("gid") == 3, "country").when(F.col("gid") == 5, "size")
        .when(F.col("gid") == 6, "colour").otherwise("total")
    )
    value = (
        F.when(F.col("gid") == 3, F.col("country")).when(F.col("gid") == 5, F.col("size"))
        .when(F.col("gid") == 6, F.col("colour"))
    )
    out = agg.select(*keys, grouping.alias("grouping"), value.alias("value"),
                     "num_sales", "sum_price", "n_price", "sum_stars", "n_stars")
    return out.where((F.col("grouping") == "total") | F.col("value").isNotNull())


def _row_partials(typed: DataFrame) -> DataFrame:
    """Per-row partial sums, the unit the grouping sets add up."""
    return typed.select(
        *BREAKDOWNS,
        F.when(F.col("colour").isNotNull(), 1).otherwise(0).cast(LongType()).alias("num_sales"),
        F.col("price").alias("sum_price"),
        F.when(F.col("price").isNotNull(), 1).otherwise(0).cast(LongType()).alias("n_price"),
        F.col("stars").alias("sum_stars"),
        F.when(F.col("stars").isNotNull(), 1).otherwise(0).cast(LongType()).alias("n_stars"),
    )


def _zero_totals(spark: SparkSession, keys_df: DataFrame | None, keys: list[str]) -> DataFrame:
    zero = [
        F.lit("total").alias("grouping"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast(LongType()).alias("num_sales"),
        F.lit(None).cast(DecimalType(22, 2)).alias("sum_price"),
        F.lit(0).cast(LongType()).alias("n_price"),
        F.lit(None).cast(DecimalType(12, 1)).alias("sum_stars"),
        F.lit(0).cast(LongType()).alias("n_stars"),
    ]
    base = keys_df if keys_df is not None else spark.range(1)
    return base.select(*keys, *zero)


def dashboard_summary(typed: DataFrame) -> DataFrame:
    """All dashboard numbers for the rows of ``typed``: a 'total' row with the
    KPIs and one row per non-NULL country, size and colour with its sales."""
    spark = typed.sparkSession
    parts = _grouping_set_partials(_row_partials(typed), [])
    return _finish_summary(parts.unionByName(_zero_totals(spark, None, [])), [])


def sales_summary(
    spark: SparkSession, base_dir: str, label: str = DEFAULT_SELECTION_LABEL,
    selection_id: int | None = None,
) -> DataFrame:
    """KPIs plus sales by country, size and colour for one saved selection."""
    return dashboard_summary(facet_filter(spark, base_dir, label, selection_id))


# --- every saved selection at once -------------------------------------------------


def facet_cube(typed: DataFrame) -> DataFrame:
    """Typed rows pre-aggregated per distinct facet combination.

    Selections only look at the five facets, so each combination carries the
    partial sums of its rows; map-side combining keeps the shuffle small even
    when one combination holds a large share of the rows.
    """
    return typed.groupBy(*FACETS).agg(
        F.sum(F.when(F.col("colour").isNotNull(), 1).otherwise(0)).cast(LongType()).alias("num_sales"),
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_price"),
        F.sum("stars").alias("sum_stars"),
        F.count("stars").alias("n_stars"),
    )


def _facet_text(facet: str, c: Column) -> Column:
    """A facet's value as text, the same for stored values and for those of saved selections."""
    return {"date": F.date_format(c, fx.STORED_DATE_PATTERN), "stars": c.cast("double").cast("string")}.get(facet, c)


def _allowed_texts(facet: str) -> Column:
    """A selection's list for a facet as texts; dates that do not exist allow nothing, NULL allows missing values."""
    read = lambda e: F.try_to_date(e, fx.STORED_DATE_PATTERN) if facet == "date" else e
    texts = F.transform(facet, lambda e: F.struct(e.isNull().alias("missing"), _facet_text(facet, read(e)).alias("text")))
    return F.array_distinct(F.filter(texts, lambda t: t["missing"] | t["text"].isNotNull())["text"])


def selection_index(selections: DataFrame) -> DataFrame:
    """Selections by one facet value that a row must have to pass: the shortest of their lists.

    Columns: facet, value (one row for each value in that list), selection_ids of all equal
    selections, and the allowed texts of every facet. Selections without any list are found
    under the facet 'any'.
    """
    lists = selections.select("selection_id", *[_allowed_texts(f).alias(f"allowed_{f}") for f in FACETS])
    lists = lists.groupBy(*[f"allowed_{f}" for f in FACETS]).agg(F.collect_list("selection_id").alias("selection_ids"))
    shortest = F.array_min(F.filter(F.array(*[
        F.when(F.col(f"allowed_{f}").isNotNull(), F.struct(F.size(f"allowed_{f}").alias("n"), F.lit(f).alias("facet"))) for f in FACETS]), lambda x: x.isNotNull()))
    chosen = F.coalesce(shortest["facet"], F.lit("any"))
    values = F.when(chosen == "any", F.array(F.lit(None).cast("string")))
    for f in FACETS:
        values = values.when(chosen == f, F.col(f"allowed_{f}"))
    return lists.select(chosen.alias("facet"), F.explode(values).alias("value"), "selection_ids", *[f"allowed_{f}" for f in FACETS])


def summaries_for_selections(typed: DataFrame, selections: DataFrame) -> DataFrame:
    """Dashboard rows for every selection, tagged with ``selection_id``.

    Every facet combination looks itself up in the selections' index by each of its values,
    and only the selections found there test its other facets.
    """
    spark = typed.sparkSession
    texts = {f: _facet_text(f, F.col(f)) for f in FACETS}
    keys = [F.struct(F.lit(f).alias("facet"), texts[f].alias("value")) for f in FACETS]
    keys.append(F.struct(F.lit("any").alias("facet"), F.lit(None).cast("string").alias("value")))
    cube = facet_cube(typed).select("*", *[texts[f].alias(f"text_{f}") for f in FACETS], F.inline(F.array(*keys)))
    index = selection_index(selections)
    found = cube.join(index, (cube["facet"] == index["facet"]) & cube["value"].eqNullSafe(index["value"]))
    for f in FACETS:
        allowed, text = F.col(f"allowed_{f}"), F.col(f"text_{f}")
        found = found.where(allowed.isNull() | F.exists(allowed, lambda e: e.eqNullSafe(text)))
    parts = _grouping_set_partials(found.select(F.explode("selection_ids").alias("selection_id"), *BREAKDOWNS, "num_sales", "sum_price",
                                                "n_price", "sum_stars", "n_stars"), ["selection_id"])
    zeros = _zero_totals(spark, selections.select("selection_id"), ["selection_id"])
    return _finish_summary(parts.unionByName(zeros), ["selection_id"])


def dashboard_all_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs and sales breakdowns for every saved selection at once, tagged with ``selection_id``."""
    return summaries_for_selections(
        typed_review_records(spark, base_dir), read_table(spark, base_dir, "facet_selections")
    )


# --- facet lists -------------------------------------------------------------------


def _facet_texts(typed: DataFrame, extra: list[str]) -> DataFrame:
    """Unpivot the five facets to (facet, value text) rows."""
    texts = {
        "colour": F.col("colour"),
        "country": F.col("country"),
        "date": F.date_format("date", fx.STORED_DATE_PATTERN),
        "size": F.col("size"),
        "stars": F.col("stars").cast(fx.STARS_TYPE).cast("string"),
    }
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), texts[f].alias("value")) for f in FACETS])
    return typed.select(*extra, F.inline(pairs))


def facet_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of each facet, the missing value included."""
    unpivoted = _facet_texts(typed_review_records(spark, base_dir), [])
    return unpivoted.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("rows"))


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each facet ranked by first appearance in row order.

    Row order is (crawled_at, crawl_id, product_url, page_no, position). The
    first appearance per value is a min-aggregate (combined map-side); the
    ranking window then sees one row per distinct value.
    """
    order = F.struct("crawled_at", "crawl_id", "product_url", "page_no", "position")
    typed = typed_review_records(spark, base_dir).withColumn("_order", order)
    firsts = _facet_texts(typed, ["_order"]).groupBy("facet", "value").agg(F.min("_order").alias("first"))
    w = Window.partitionBy("facet").orderBy("first")
    return firsts.select("facet", "value", F.row_number().over(w).cast(LongType()).alias("first_rank"))


# --- per product -------------------------------------------------------------------


def product_kpis(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("product_url").agg(*kpi_aggregates())
    return agg.select(
        "product_url",
        F.col("rows").alias("reviews"),
        F.col("num_sales"),
        avg_rating_of("sum_stars", "n_stars").alias("avg_rating"),
        avg_price_of("sum_price", "n_price").alias("avg_price"),
        sales_of("sum_price").alias("sales"),
    )


def kpis_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's KPIs for every product: reviews, number of sales, averages and summed price."""
    return product_kpis(typed_review_records(spark, base_dir))


def kpi_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's dashboard labels: 'x out of 5' and 'y Pounds'."""
    k = product_kpis(typed_review_records(spark, base_dir))
    return k.select(
        "product_url",
        fx.rating_label("avg_rating").alias("rating_label"),
        fx.price_label("avg_price").alias("price_label"),
    )


def star_glyphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's exact mean rating and one ':star:' per star of its rounded mean."""
    typed = typed_review_records(spark, base_dir)
    agg = typed.groupBy("product_url").agg(F.sum("stars").alias("s"), F.count("stars").alias("n"))
    r = avg_rating_of("s", "n")
    return agg.select("product_url", r.alias("avg_rating"), fx.star_glyphs(r).alias("glyphs"))


def sales_by_product_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed price per product and country, size or colour value."""
    typed = typed_review_records(spark, base_dir)
    pairs = F.array(*[F.struct(F.lit(b).alias("grouping"), F.col(b).alias("value")) for b in BREAKDOWNS])
    unpivoted = typed.select("product_url", "price", F.inline(pairs)).where(F.col("value").isNotNull())
    return unpivoted.groupBy("product_url", "grouping", "value").agg(
        sales_of(F.sum("price")).alias("sales")
    )


# --- reference SQL (DuckDB) over the stored tables ---------------------------------

TYPED_REVIEWS_SQL = r"""
typed AS (
  SELECT product_url, page_no, position, crawl_id, crawled_at,
    NULLIF(colour, '') AS colour,
    country,
    CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]{0,2})?')
         THEN TRY_CAST(replace(price, ',', '') AS DECIMAL(12,2)) END AS price,
    NULLIF(size, '') AS size,
    CASE WHEN regexp_full_match(stars, '[0-9]+(\.[0-9]?)?')
         THEN TRY_CAST(stars AS DECIMAL(2,1)) END AS stars,
    text, title
  FROM review_records)
"""


def _sql_mean(units: str, n: str, scale: int, out: str) -> str:
    """Half-to-even mean of integer ``units`` over ``n`` in plain integer arithmetic."""
    q = f"(({units}) // ({n}))"
    r = f"(({units}) % ({n}))"
    adj = f"(CASE WHEN 2 * {r} > ({n}) OR (2 * {r} = ({n}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    step = "0.1" if scale == 1 else "0.01"
    return f"CASE WHEN ({n}) > 0 THEN CAST(CAST({q} + {adj} AS DECIMAL(38,0)) * {step} AS {out}) END"


def sql_avg_rating(prefix: str = "") -> str:
    """DuckDB: exact mean of ``stars`` rounded half to even to one decimal."""
    return _sql_avg_rating(prefix)


def sql_avg_price(prefix: str = "") -> str:
    """DuckDB: exact mean of ``price`` rounded half to even to two decimals."""
    return _sql_avg_price(prefix)


def _sql_avg_rating(prefix: str = "") -> str:
    return _sql_mean(f"CAST(SUM({prefix}stars) * 10 AS HUGEINT)", f"COUNT({prefix}stars)", 1, "DECIMAL(2,1)")


def _sql_avg_price(prefix: str = "") -> str:
    return _sql_mean(f"CAST(SUM({prefix}price) * 100 AS HUGEINT)", f"COUNT({prefix}price)", 2, "DECIMAL(12,2)")


NUM_SALES_SQL = f"WITH {TYPED_REVIEWS_SQL} SELECT CAST(COUNT(colour) AS BIGINT) AS num_sales FROM typed"
AVG_RATING_SQL = f"WITH {TYPED_REVIEWS_SQL} SELECT {_sql_avg_rating()} AS avg_rating FROM typed"
AVG_PRICE_SQL = f"WITH {TYPED_REVIEWS_SQL} SELECT {_sql_avg_price()} AS avg_price FROM typed"


def _sql_sales_by(key: str) -> str:
    return (
        f"WITH {TYPED_REVIEWS_SQL} SELECT {key}, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS sales "
        f"FROM typed WHERE {key} IS NOT NULL GROUP BY {key}"
    )


SALES_BY_SIZE_SQL = _sql_sales_by("size")
SALES_BY_COLOUR_SQL = _sql_sales_by("colour")
SALES_BY_COUNTRY_SQL = _sql_sales_by("country")
COUNTRY_SALES_SORTED_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, s AS (SELECT country, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS sales "
    "FROM typed WHERE country IS NOT NULL GROUP BY country) "
    "SELECT country, sales, CAST(row_number() OVER (ORDER BY sales, country) AS BIGINT) AS rank FROM s"
)

TYPE_REVIEW_RECORDS_SQL = f"WITH {TYPED_REVIEWS_SQL} SELECT * FROM typed"
VIEW_SCAN_SQL = "SELECT * FROM review_records"

_SQL_FACET_TEXTS = r"""
facets AS (
  SELECT 'colour' AS facet, colour AS value, * EXCLUDE (colour) FROM typed
  UNION ALL SELECT 'country', country, * EXCLUDE (country) FROM typed
  UNION ALL SELECT 'date', strftime(date, '%d/%m/%Y'), * EXCLUDE (date) FROM typed
  UNION ALL SELECT 'size', size, * EXCLUDE (size) FROM typed
  UNION ALL SELECT 'stars', CAST(stars AS VARCHAR), * EXCLUDE (stars) FROM typed)
"""

FACET_VALUE_COUNTS_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, {_SQL_FACET_TEXTS} "
    "SELECT facet, value, CAST(COUNT(*) AS BIGINT) AS rows FROM facets GROUP BY facet, value"
)

FACET_VALUES_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, {_SQL_FACET_TEXTS}, "
    "firsts AS (SELECT facet, value, MIN((crawled_at, crawl_id, product_url, page_no, position)) AS first "
    "FROM facets GROUP BY facet, value) "
    "SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY first) AS BIGINT) AS first_rank FROM firsts"
)

KPIS_BY_PRODUCT_SQL = (
    f"WITH {TYPED_REVIEWS_SQL} SELECT product_url, CAST(COUNT(*) AS BIGINT) AS reviews, "
    f"CAST(COUNT(colour) AS BIGINT) AS num_sales, {_sql_avg_rating()} AS avg_rating, "
    f"{_sql_avg_price()} AS avg_price, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS sales "
    "FROM typed GROUP BY product_url"
)

KPI_LABELS_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, k AS (SELECT product_url, {_sql_avg_rating()} AS r, {_sql_avg_price()} AS p "
    "FROM typed GROUP BY product_url) "
    "SELECT product_url, CAST(r AS VARCHAR) || ' out of 5' AS rating_label, "
    "regexp_replace(CAST(p AS VARCHAR), '(\\.[0-9])0$', '\\1') || ' Pounds' AS price_label FROM k"
)

STAR_GLYPHS_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, k AS (SELECT product_url, {_sql_avg_rating()} AS r FROM typed GROUP BY product_url) "
    "SELECT product_url, r AS avg_rating, "
    "CASE WHEN r IS NOT NULL THEN repeat(':star:', CAST(round_even(r, 0) AS INTEGER)) END AS glyphs FROM k"
)

SALES_BY_PRODUCT_FACET_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, u AS ("
    "SELECT product_url, 'country' AS grouping, country AS value, price FROM typed "
    "UNION ALL SELECT product_url, 'size', size, price FROM typed "
    "UNION ALL SELECT product_url, 'colour', colour, price FROM typed) "
    "SELECT product_url, grouping, value, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS sales "
    "FROM u WHERE value IS NOT NULL GROUP BY product_url, grouping, value"
)

_SQL_SELECTION_PASS = r"""
  (s.colour IS NULL OR list_bool_or([ (e IS NULL AND t.colour IS NULL) OR e = t.colour FOR e IN s.colour ]))
  AND (s.country IS NULL OR list_bool_or([ (e IS NULL AND t.country IS NULL) OR e = t.country FOR e IN s.country ]))
  AND (s.size IS NULL OR list_bool_or([ (e IS NULL AND t.size IS NULL) OR e = t.size FOR e IN s.size ]))
  AND (s.stars IS NULL OR list_bool_or([ (e IS NULL AND t.stars IS NULL) OR e = CAST(t.stars AS DOUBLE) FOR e IN s.stars ]))
  AND (s.date IS NULL OR list_bool_or([ (e IS NULL AND t.date IS NULL)
        OR (regexp_full_match(e, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND CAST(try_strptime(e, '%d/%m/%Y') AS DATE) = t.date)
        FOR e IN s.date ]))
"""


def _sql_summary(selected_rows: str, keys: str) -> str:
    """Dashboard rows over the CTE ``passed`` (typed rows plus ``keys``)."""
    k = f"{keys}, " if keys else ""
    return (
        f"SELECT {k}'total' AS grouping, CAST(NULL AS VARCHAR) AS value, "
        f"CAST(COALESCE(SUM(t.price), 0) AS DECIMAL(22,2)) AS sales, CAST(COUNT(t.colour) AS BIGINT) AS num_sales, "
        f"{_sql_avg_rating('t.')} AS avg_rating, {_sql_avg_price('t.')} AS avg_price "
        f"FROM {selected_rows} {'GROUP BY ' + keys if keys else ''} "
        + "".join(
            f"UNION ALL SELECT {k}'{b}', t.{b}, CAST(COALESCE(SUM(t.price), 0) AS DECIMAL(22,2)), NULL, NULL, NULL "
            f"FROM {selected_rows} {'AND' if 'WHERE' in selected_rows else 'WHERE'} t.{b} IS NOT NULL "
            f"GROUP BY {k}t.{b} "
            for b in BREAKDOWNS
        )
    )


DASHBOARD_ALL_SELECTIONS_SQL = (
    f"WITH {TYPED_REVIEWS_SQL}, passed AS (SELECT s.selection_id, t.* FROM typed t JOIN facet_selections s ON "
    f"{_SQL_SELECTION_PASS}) "
    + _sql_summary("facet_selections s LEFT JOIN passed t ON t.selection_id = s.selection_id", "s.selection_id")
    .replace("SELECT s.selection_id, 'total'", "SELECT s.selection_id AS selection_id, 'total'")
)


def _sql_one_selection(label: str) -> str:
    return (
        f"WITH {TYPED_REVIEWS_SQL}, chosen AS (SELECT * FROM facet_selections WHERE label = '{label}' "
        "ORDER BY selection_id LIMIT 1), "
        f"passed AS (SELECT t.* FROM typed t, chosen s WHERE {_SQL_SELECTION_PASS}) "
    )


FACET_FILTER_SQL = _sql_one_selection(DEFAULT_SELECTION_LABEL) + "SELECT * FROM passed"

# CTEs choosing one saved selection (by label) and the rows of ``typed`` that pass it,
# and the dashboard rows over ``passed``; for use after a CTE named ``typed``.
SELECTION_PASSED_CTES_SQL = (
    "chosen AS (SELECT * FROM facet_selections WHERE label = '{label}' ORDER BY selection_id LIMIT 1), "
    "passed AS (SELECT t.* FROM typed t, chosen s WHERE " + _SQL_SELECTION_PASS.replace("{", "{{").replace("}", "}}")
    + ") "
)
DASHBOARD_ROWS_SQL = _sql_summary("passed t", "")
SALES_SUMMARY_SQL = _sql_one_selection(DEFAULT_SELECTION_LABEL) + _sql_summary("passed t", "")
