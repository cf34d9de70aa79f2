"""RSS document reader: one Arrow-batched UDF call parses each feed document once.

Spark's built-in ``from_xml`` matches namespace prefixes literally and only a
fixed path, while feeds bind Dublin Core to any prefix and items may sit at
any depth, so each document is read with the standard library's XML parser
inside the task. The UDF only turns a document into a list of item structs;
exploding, limiting, joining and landing are Spark operators.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsloom.functions.pieces import in_pieces
from newsloom.functions.shipping import ship_with_tasks
from newsloom.schemas import FEED_PARSE

ship_with_tasks()

DUBLIN_CORE = "http://purl.org/dc/elements/1.1/"

# Item children read as plain text: (output field, element tag).
ITEM_FIELDS = (
    ("title", "title"),
    ("link", "link"),
    ("pub_date", "pubDate"),
    ("description", "description"),
    ("category", "category"),
    ("creator", f"{{{DUBLIN_CORE}}}creator"),
    ("author", "author"),
)

FAILED, UNPARSEABLE, NO_ITEMS, OK = "failed", "unparseable", "no_items", "ok"


def _child_text(item: ET.Element, tag: str) -> str:
    # First direct child of that name; its character data before any child
    # element (CDATA included, entities decoded), stripped.
    el = item.find(tag)
    if el is None or not el.text:
        return ""
    return el.text.strip()


def read_feed(xml: str | None) -> dict:
    """Parse one document into ``{"status", "items"}``; a broken document has no items."""
    if xml is None:
        return {"status": FAILED, "items": []}
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, ValueError):
        return {"status": UNPARSEABLE, "items": []}
    items = [{name: _child_text(it, tag) for name, tag in ITEM_FIELDS} for it in root.iter("item")]
    return {"status": OK if items else NO_ITEMS, "items": items}


@arrow_udf(FEED_PARSE)
def _read_feeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    items = pa.list_(pa.struct([(name, pa.string()) for name, _ in ITEM_FIELDS]))
    parsed = pa.struct([("status", pa.string()), ("items", items)])
    for documents in in_pieces(batches):
        yield pa.array([read_feed(xml) for xml in documents], parsed)


# Marked non-deterministic so the optimizer never copies the call into an
# inferred filter (exploding the items adds one), which would parse twice.
_read_feeds_once = _read_feeds.asNondeterministic()


def parse_feed(xml: Column) -> Column:
    """``struct<status, items: array<item>>`` for a column of feed documents."""
    return _read_feeds_once(xml)
