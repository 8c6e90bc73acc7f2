"""Event tables out of bulletin pages, parsed on executors.

Spark's XML functions reject the word-processor markup of bulletin pages
(unclosed ``<br>``, nested tables), and regular expressions cannot follow
nesting, so each page goes through the standard library's HTML tokenizer in
an Arrow-batched ``mapInPandas``. The parser only builds a small element tree
per page; choosing rows, skipping headers, stripping and naming cells are
Spark expressions over its output.

The extractor emits, per page, one status row (``row_seq`` NULL) with
``found`` and ``n_tr``, and one row per ``<tr>`` of the event table with its
position and raw cell texts.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.cleaning import cast_coordinate, cast_magnitude, expand_month_names, guard_depth, parse_event_time, strip_cells
from seiscat.schemas import EXTRACT_SCHEMA, RAW_FIELDS

# The functions below run in Python workers; ship them with the task instead
# of requiring this package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The class token that marks bulletin tables, and which of them holds events.
TABLE_CLASS = "MsoNormalTable"
TABLE_INDEX = 2
# Title row and column-header row precede the events.
HEADER_ROWS = 2

# Elements that never have content, so they are never left open.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: an end tag closes the nearest open element of
    that name, and is ignored when none is open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _find_all(node: _Node, tag: str) -> list:
    """Descendant elements with this tag, in document order of start tags."""
    found = []
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            continue
        if item.tag == tag:
            found.append(item)
        todo.extend(reversed(item.children))
    return found


def _own(node: _Node, tag: str, owner: str) -> list:
    """Descendants with this tag that have no other ``owner`` element around them."""
    found = []
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            continue
        if item.tag == tag:
            found.append(item)
        if item.tag != owner:
            todo.extend(reversed(item.children))
    return found


def _text(node: _Node) -> str:
    parts = []
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            todo.extend(reversed(item.children))
    return "".join(parts)


def parse_event_table(html: str, css_class: str = TABLE_CLASS, index: int = TABLE_INDEX):
    """(found, rows) for one page: rows are lists of cell texts of every <tr>
    of the chosen table, in document order, nested rows and cells included."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    bodies = _find_all(builder.root, "body")
    tables = [t for body in bodies[:1] for t in _find_all(body, "table") if css_class in (t.attrs.get("class") or "").split()]
    if len(tables) <= index:
        return False, []
    return True, [[_text(td) for td in _find_all(tr, "td")] for tr in _find_all(tables[index], "tr")]


def _extract_batches(batches: Iterator[pd.DataFrame], css_class: str, index: int) -> Iterator[pd.DataFrame]:
    """What each page holds, one page after another: a task never keeps several."""
    columns = EXTRACT_SCHEMA.fieldNames()
    for pdf in batches:
        for fid, html in zip(pdf["fetch_id"], pdf["html"]):
            try:
                found, rows = parse_event_table(html, css_class, index)
            except Exception as exc:  # a page the tokenizer cannot read is a reject
                yield pd.DataFrame([(fid, False, None, None, None, f"{type(exc).__name__}: {exc}")], columns=columns)
                continue
            status = (fid, found, len(rows) if found else None, None, None, None if found else "no_table")
            yield pd.DataFrame([status, *((fid, True, None, seq, cells, None) for seq, cells in enumerate(rows))], columns=columns)


def extract_tables(pages: DataFrame, css_class: str = TABLE_CLASS, index: int = TABLE_INDEX) -> DataFrame:
    """Parse every page with a body: status rows plus one row per ``<tr>``."""
    src = pages.filter(F.col("html").isNotNull()).select("fetch_id", "html")
    return src.mapInPandas(lambda it: _extract_batches(it, css_class, index), EXTRACT_SCHEMA)


def select_html_table(extracted: DataFrame) -> DataFrame:
    """Per page: whether the event table exists and how many rows it has."""
    return extracted.filter(F.col("row_seq").isNull()).select("fetch_id", "found", "n_tr")


def explode_table_rows(extracted: DataFrame, skip: int = HEADER_ROWS) -> DataFrame:
    """Event rows after the title and header rows, with raw cell texts."""
    return extracted.filter(F.col("row_seq") >= skip).select(
        "fetch_id", "row_seq", "cells", F.size("cells").alias("n_cells")
    )


def strip_table_cells(rows: DataFrame) -> DataFrame:
    """Cells stripped of Unicode white space at both ends."""
    return rows.select("fetch_id", "row_seq", strip_cells("cells").alias("cells"))


def project_cells(stripped: DataFrame) -> DataFrame:
    """The first six cells named as the raw bulletin fields; shorter rows dropped
    (they are reported by ``page_extract_rejects``)."""
    return stripped.filter(F.size("cells") >= len(RAW_FIELDS)).select(
        "fetch_id", "row_seq", *[F.col("cells")[i].alias(name) for i, name in enumerate(RAW_FIELDS)]
    )


def page_extract_rejects(extracted: DataFrame, skip: int = HEADER_ROWS) -> DataFrame:
    """Pages without an event table and event rows with fewer than six cells."""
    no_table = extracted.filter(F.col("row_seq").isNull() & ~F.col("found")).select(
        "fetch_id", F.lit(None).cast("int").alias("row_seq"), F.lit("no_table").alias("reason"), F.lit(None).cast("int").alias("n_cells")
    )
    short = (
        extracted.filter((F.col("row_seq") >= skip) & (F.size("cells") < len(RAW_FIELDS)))
        .select("fetch_id", "row_seq", F.lit("short_row").alias("reason"), F.size("cells").alias("n_cells"))
    )
    return no_table.unionByName(short)


def event_rows_from_parsed(extracted: DataFrame, skip: int = HEADER_ROWS) -> DataFrame:
    """Parser output → named raw fields of every event row."""
    return project_cells(strip_table_cells(explode_table_rows(extracted, skip)))


def event_rows(pages: DataFrame, css_class: str = TABLE_CLASS, index: int = TABLE_INDEX, skip: int = HEADER_ROWS) -> DataFrame:
    """Pages → named raw fields of every event row (the whole extraction chain)."""
    return project_cells(strip_table_cells(explode_table_rows(extract_tables(pages, css_class, index), skip)))


def extraction_summary(extracted: DataFrame, skip: int = HEADER_ROWS) -> DataFrame:
    """Per parsed page: whether the event table was found, its ``<tr>`` count,
    event rows extracted and short rows rejected, for monitoring the scraper."""
    per_row = (
        extracted.filter(F.col("row_seq") >= skip)
        .groupBy("fetch_id")
        .agg(
            F.count_if(F.size("cells") >= len(RAW_FIELDS)).alias("n_rows"),
            F.count_if(F.size("cells") < len(RAW_FIELDS)).alias("n_short"),
        )
    )
    return select_html_table(extracted).join(per_row, "fetch_id", "left").select(
        "fetch_id",
        "found",
        "n_tr",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_short", F.lit(0)).cast("long").alias("n_short"),
    )


# -- tables chosen by what they hold ----------------------------------------------
def _own_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every table's own rows with their own cells; those of inner tables are theirs."""
    for pdf in batches:
        for fid, html in zip(pdf["fetch_id"], pdf["html"]):
            builder = _TreeBuilder()
            try:
                builder.feed(html)
                builder.close()
            except AssertionError:  # markup that the tokenizer gives up on: keep what came before it
                pass
            rows = [
                (fid, place, seq, [_text(td) for td in _own(tr, "td", "tr")])
                for place, table in enumerate(_find_all(builder.root, "table"))
                for seq, tr in enumerate(_own(table, "tr", "table"))
            ]
            yield pd.DataFrame(rows, columns=["fetch_id", "table_seq", "row_seq", "cells"])


def all_table_rows(pages: DataFrame) -> DataFrame:
    """``fetch_id, table_seq, row_seq`` and stripped ``cells`` of all tables of all pages."""
    rows = pages.filter(F.col("html").isNotNull()).select("fetch_id", "html").mapInPandas(_own_rows, "fetch_id long, table_seq int, row_seq int, cells array<string>")
    return rows.withColumn("cells", strip_cells("cells"))


def event_table_by_content(table_rows: DataFrame) -> DataFrame:
    """Event rows of the table that holds them, wherever it stands on the page.

    A page's event table is the one with the most rows that begin with an event
    time, the first of equal ones. Its rows with six cells and at least one
    usable value are returned; headings have none. ``table_rows`` is read
    twice: write it first.
    """
    cell = lambda i: F.get("cells", F.lit(i))
    time = parse_event_time(expand_month_names(cell(0)))
    scored = table_rows.withColumn("time", time).filter("time is not null").groupBy("fetch_id", "table_seq").agg(F.count(F.lit(1)).alias("n"))
    chosen = scored.groupBy("fetch_id").agg((-F.max(F.struct("n", (-F.col("table_seq")).alias("first")))["first"]).alias("table_seq"))
    usable = F.coalesce(time.cast("string"), *[cast_coordinate(cell(i)).cast("string") for i in (1, 2)], guard_depth(cell(3)).cast("string"), cast_magnitude(cell(4)).cast("string"))
    rows = table_rows.join(chosen, ["fetch_id", "table_seq"]).filter((F.size("cells") >= len(RAW_FIELDS)) & usable.isNotNull())
    return rows.select("fetch_id", "row_seq", *[cell(i).alias(name) for i, name in enumerate(RAW_FIELDS)])
