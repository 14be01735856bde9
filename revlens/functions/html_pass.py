"""The HTML pass: one parse per stored page, selecting the raw strings that
the review extractor needs.

Spark has no HTML parser, so this step runs Python on the executors. It is a
plain Python function of one page: Spark hands these a hundred rows at a time,
while an Arrow batch holds up to 10,000 pages, and a worker keeps several copies
of it. It only *selects* strings; every rule that cuts, parses or normalizes them
is a Spark expression applied afterwards (see ``revlens.functions.fields``).

Matching rules: elements match by tag name and attribute; ``class`` matches
by any of its space-separated tokens, other attributes by exact value; the
first match is the first in document order. An element's text is all its
descendant text with tags removed and entities decoded. Review fields are
looked up inside their own review block only.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import ship_package

# Elements that never have children or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

BLOCK_SCHEMA = (
    "struct<block_id:string, stars_text:string, date_line:string, has_strip:boolean, "
    "strip_first:string, strip_last:string, body:string>"
)
PAGE_FIELDS_SCHEMA = (
    "title_text string, price_text string, reviews_href string, next_href string, "
    f"count_text string, blocks array<{BLOCK_SCHEMA}>"
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if not isinstance(c, str)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if not isinstance(c, str))

    def matches(self, tag: str, attr: str | None, value: str | None) -> bool:
        if self.tag != tag:
            return False
        if attr is None:
            return True
        got = self.attrs.get(attr)
        if got is None:
            return False
        if attr == "class":
            return value in got.split()
        return got == value

    def find(self, tag: str, attr: str | None = None, value: str | None = None) -> "_Node | None":
        for node in self.iter():
            if node.matches(tag, attr, value):
                return node
        return None


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; unclosed tags are closed by an enclosing end tag.

    Elements do not know their parents, so that a page's tree is freed as soon as it is read.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(_Node(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        kids = self.open[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)


def parse(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _text_of(node) -> str:
    return node if isinstance(node, str) else node.text()


# First-match selectors: name -> (tag, attribute, value); ``class`` matches a token.
PAGE_SELECTORS = {
    "title": ("span", "id", "productTitle"),
    "price": ("span", "class", "a-offscreen"),
    "reviews": ("a", "data-hook", "see-all-reviews-link-foot"),
    "last_li": ("li", "class", "a-last"),
    "count": ("div", "data-hook", "cr-filter-info-review-rating-count"),
}
BLOCK_SELECTOR = ("div", "data-hook", "review")
BLOCK_FIELD_SELECTORS = {
    "stars": ("span", "class", "a-icon-alt"),
    "date": ("span", "data-hook", "review-date"),
    "strip": ("a", "data-hook", "format-strip"),
    "body": ("span", "data-hook", "review-body"),
}


def _by_tag(selectors: dict) -> dict:
    grouped: dict = {}
    for name, (tag, attr, value) in selectors.items():
        grouped.setdefault(tag, []).append((name, attr, value))
    return grouped


_PAGE_BY_TAG = _by_tag(PAGE_SELECTORS)
_BLOCK_BY_TAG = _by_tag(BLOCK_FIELD_SELECTORS)


def _first_matches(root: _Node, by_tag: dict, collect: tuple | None = None) -> tuple[dict, list]:
    """One document-order pass: the first element per selector, and every
    element matching ``collect``."""
    found: dict = {}
    collected: list = []
    for node in root.iter():
        wanted = by_tag.get(node.tag)
        if wanted:
            for name, attr, value in wanted:
                if name not in found and node.matches(node.tag, attr, value):
                    found[name] = node
        if collect is not None and node.matches(*collect):
            collected.append(node)
    return found, collected


def _block_fields(block: _Node) -> dict:
    found, _ = _first_matches(block, _BLOCK_BY_TAG)
    stars, date, strip, body_outer = (found.get(k) for k in ("stars", "date", "strip", "body"))
    body = body_outer.find("span") if body_outer is not None else None
    kids = strip.children if strip is not None else []
    return {
        "block_id": block.attrs.get("id"),
        "stars_text": stars.text() if stars is not None else None,
        "date_line": date.text() if date is not None else None,
        "has_strip": strip is not None,
        "strip_first": _text_of(kids[0]) if kids else None,
        "strip_last": _text_of(kids[-1]) if kids else None,
        "body": body.text() if body is not None else None,
    }


def page_fields(html: str | None) -> dict:
    """Raw strings of one page; absent elements give None."""
    if html is None:
        return {"title_text": None, "price_text": None, "reviews_href": None, "next_href": None,
                "count_text": None, "blocks": []}
    found, blocks = _first_matches(parse(html), _PAGE_BY_TAG, BLOCK_SELECTOR)
    title, price, reviews, last_li, count = (
        found.get(k) for k in ("title", "price", "reviews", "last_li", "count"))
    next_a = last_li.find("a") if last_li is not None else None
    return {
        "title_text": title.text() if title is not None else None,
        "price_text": price.text() if price is not None else None,
        "reviews_href": reviews.attrs.get("href") if reviews is not None else None,
        "next_href": next_a.attrs.get("href") if next_a is not None else None,
        "count_text": count.text() if count is not None else None,
        "blocks": [_block_fields(b) for b in blocks],
    }


def parse_pages(pages: DataFrame, *extra: str) -> DataFrame:
    """(page_id, url, html, *extra) -> page_id, url, extra columns and the raw strings of the page.

    Select and filter pages before calling: Spark does not push filters through the
    Python step, which is marked non-deterministic so that no page is parsed twice.
    """
    spark = pages.sparkSession
    ship_package(spark)
    keep = ["page_id", "url", *extra]
    pages = pages.select(*keep, "html")
    # Parsing is CPU-bound Python: spread it over every core even when the
    # pages come from a few large files (hash partitioning avoids a sort).
    slots = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        pages = pages.repartition(slots, "page_id")
    read = F.udf(page_fields, PAGE_FIELDS_SCHEMA, useArrow=False).asNondeterministic()
    return pages.select(*keep, read("html").alias("fields")).select(*keep, "fields.*")


def blocks_of(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per review block: ``keep`` columns, position and the block's raw strings."""
    return parsed.select(*keep, F.posexplode("blocks").alias("position", "b")).select(
        *keep, F.col("position").cast("int").alias("position"), "b.*"
    )
