"""Column expressions for review fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never calls Python per row. The rules follow the review
extractor: fields are cut out of page strings by word position (words are the
pieces between single spaces, empty pieces included), and dashboard numbers
are exact decimal means rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

PRICE_TYPE = DecimalType(12, 2)
STARS_TYPE = DecimalType(2, 1)
SALES_TYPE = DecimalType(22, 2)

# Characters the extractor cuts from the end of a product title: the variant
# suffix such as " (128 GB) - Crimson".
TITLE_SUFFIX_LEN = 19
# Reviews shown on one listing page.
REVIEWS_PER_PAGE = 10
# Site base that relative links are resolved against.
SITE_BASE = "https://shop.example"

# Written review date forms: day-first and month-first, full or three-letter
# English month names (parsing ignores letter case).
WRITTEN_DATE_PATTERNS = ("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy")
WRITTEN_DATE_FORM = r"^(?i:[0-9]{1,2} [a-z]+ [0-9]{4}|[a-z]+ [0-9]{1,2}, [0-9]{4})\z"
# Stored review date form.
STORED_DATE_PATTERN = "dd/MM/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c) -> Column:
    """Pieces of ``c`` between single spaces; empty pieces are kept."""
    return F.split(_col(c), " ", -1)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def null_if_empty(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def strip_title_suffix(c, suffix_len: int = TITLE_SUFFIX_LEN) -> Column:
    """Drop the last ``suffix_len`` characters (code points); short titles give ''."""
    c = _col(c)
    return F.substring(c, F.lit(1), F.greatest(F.char_length(c) - suffix_len, F.lit(0)))


def strip_currency(c) -> Column:
    """Drop the first character, the currency sign; '' stays ''."""
    c = _col(c)
    return F.substring(c, F.lit(2), F.greatest(F.char_length(c), F.lit(0)))


def first_word(c) -> Column:
    return F.substring_index(_col(c), " ", 1)


def last_words(c, n: int) -> Column:
    """The last ``n`` pieces joined with single spaces (all of them when fewer)."""
    return F.substring_index(_col(c), " ", -n)


def country_from_date_line(c) -> Column:
    """'Reviewed in <country> on <date>': drop the first two and last four pieces."""
    parts = words(c)
    n = F.size(parts)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.when(n >= 7, F.array_join(F.slice(parts, F.lit(3), n - 6), " ")).otherwise(F.lit(""))
    )


def normalize_written_date(c) -> Column:
    """Written date ('3 May 2021', 'May 3, 2021') as 'dd/MM/yyyy'; NULL when no real date."""
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c, p) for p in WRITTEN_DATE_PATTERNS])
    return F.when(c.rlike(WRITTEN_DATE_FORM), F.date_format(parsed, STORED_DATE_PATTERN))


def date_from_date_line(c) -> Column:
    return normalize_written_date(last_words(c, 3))


def size_from_strip(first_child) -> Column:
    """Third piece of the format strip's first child; '' when absent."""
    return F.coalesce(F.try_element_at(words(first_child), F.lit(3)), F.lit(""))


def colour_from_strip(last_child) -> Column:
    """Last piece of the format strip's last child; '' when absent."""
    return F.coalesce(F.substring_index(_col(last_child), " ", -1), F.lit(""))


def count_from_rating_line(c) -> Column:
    """Announced number of written reviews: fourth piece of the stripped line, commas removed."""
    piece = F.regexp_replace(F.try_element_at(words(strip_ws(c)), F.lit(4)), ",", "")
    return F.when(piece.rlike(r"^[0-9]+\z"), piece.try_cast(LongType()))


def page_count(count, page_size: int = REVIEWS_PER_PAGE) -> Column:
    """Listing pages needed for ``count`` reviews at ``page_size`` per page."""
    padded = (_col(count) + (page_size - 1)).cast(DecimalType(20, 0))
    return F.floor(padded / F.lit(page_size).cast(DecimalType(20, 0))).cast(LongType())


def absolute_link(href, base: str = SITE_BASE) -> Column:
    href = _col(href)
    return F.when(href.isNotNull(), F.concat(F.lit(base), href))


# --- typing of raw review fields -------------------------------------------------


def type_price(c) -> Column:
    """'1,049.00' -> 1049.00 as decimal(12,2); NULL unless digits with up to two decimals."""
    plain = F.regexp_replace(_col(c), ",", "")
    return F.when(plain.rlike(r"^[0-9]+(\.[0-9]{0,2})?\z"), plain.try_cast(PRICE_TYPE))


def type_stars(c) -> Column:
    """'4.0' -> 4.0 as decimal(2,1); NULL unless a number with at most one decimal."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]?)?\z"), c.try_cast(STARS_TYPE))


def type_date(c) -> Column:
    """'dd/MM/yyyy' -> date; NULL when not a real calendar date."""
    return F.try_to_date(_col(c), STORED_DATE_PATTERN)


# --- dashboard numbers -----------------------------------------------------------


def exact_mean(total, count, scale: int, out_type: DecimalType) -> Column:
    """Exact decimal mean ``total / count`` rounded half to even; NULL for count 0."""
    q = F.try_divide(_col(total), _col(count).cast(DecimalType(20, 0)))
    return F.bround(q, scale).cast(out_type)


def rating_label(avg_rating) -> Column:
    """4.2 -> '4.2 out of 5'."""
    r = _col(avg_rating)
    return F.when(r.isNotNull(), F.concat(r.cast("string"), F.lit(" out of 5")))


def price_label(avg_price) -> Column:
    """949.00 -> '949.0 Pounds', 1049.50 -> '1049.5 Pounds', 99.99 -> '99.99 Pounds'."""
    p = _col(avg_price)
    text = F.regexp_replace(p.cast(PRICE_TYPE).cast("string"), r"(\.[0-9])0$", "$1")
    return F.when(p.isNotNull(), F.concat(text, F.lit(" Pounds")))


def star_glyphs(avg_rating) -> Column:
    """':star:' once per star of the rating rounded half to even to a whole number."""
    r = _col(avg_rating)
    return F.when(r.isNotNull(), F.repeat(F.lit(":star:"), F.bround(r, 0).cast("int")))
