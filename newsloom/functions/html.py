"""Lenient HTML reading for article pages and Silver cleaning.

Pages are parsed with the standard library's ``html.parser`` into a small
element tree with these rules: elements nest as written; an end tag closes
the most recent open element of that name (and everything opened after it)
and is ignored when none is open; void elements never open; so an unclosed
``<p>`` stays open until its parent closes, and later paragraphs nest inside
it. ``script``, ``style`` and ``template`` content, comments, the doctype and
processing instructions give no text. Entities are decoded.

Two text rules are built on that tree:

* paragraph text (article extraction): a ``<p>``'s text nodes, each stripped,
  concatenated with nothing between them;
* clean text (Silver): every visible text node, stripped, joined by one space,
  then every run of whitespace collapsed.

Each runs inside an Arrow-batched UDF, one parse per page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from newsloom.functions.pieces import in_pieces
from newsloom.functions.shipping import ship_with_tasks
from newsloom.functions.text import collapse_whitespace
from newsloom.schemas import PAGE_PARSE

ship_with_tasks()

# Elements that never hold content: the HTML void elements and a few legacy ones.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr basefont bgsound frame spacer".split()
)
# Elements whose content is never visible text.
HIDDEN_TAGS = frozenset({"script", "style", "template"})

# Container candidates for the main article text, tried in this order:
# the first <article>, the first element whose class attribute contains each
# of these substrings, then the first <main>.
CLASS_CANDIDATES = ("article-body", "post-content", "entry-content", "story-body")
# A candidate's joined paragraphs must be longer than this to be the extract.
MIN_EXTRACT_CHARS = 200
# Paragraphs of the whole page joined into the fallback text.
FALLBACK_PARAGRAPHS = 20


class Element:
    """An element; ``hidden`` when it is, or sits inside, script, style or template."""

    __slots__ = ("tag", "cls", "children", "hidden")

    def __init__(self, tag: str | None, cls: str | None, hidden: bool = False):
        self.tag = tag
        self.cls = cls
        self.children: list = []
        self.hidden = hidden


def _class_of(attrs) -> str | None:
    # A repeated attribute keeps its last value.
    cls = None
    for k, v in attrs:
        if k == "class" and v is not None:
            cls = v
    return cls


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element(None, None)
        self.stack = [self.root]
        self.pending: list[str] = []

    def _flush(self):
        if self.pending:
            self.stack[-1].children.append("".join(self.pending))
            self.pending = []

    def _element(self, tag, attrs) -> Element:
        parent = self.stack[-1]
        el = Element(tag, _class_of(attrs), parent.hidden or tag in HIDDEN_TAGS)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        self._flush()
        el = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        # A CDATA section is kept as a text node of its own; other
        # declarations give no text.
        self._flush()
        if data.upper().startswith("CDATA["):
            self.stack[-1].children.append(data[len("CDATA["):])


def parse_html(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    b._flush()
    return b.root


def iter_elements(node: Element):
    """Elements below ``node`` in document order (pre-order)."""
    stack = list(reversed([c for c in node.children if isinstance(c, Element)]))
    while stack:
        el = stack.pop()
        yield el
        stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))


def iter_text(node: Element):
    """Visible text nodes below ``node`` in document order (none inside hidden content)."""
    if node.hidden:
        return
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                yield child
            elif child.tag not in HIDDEN_TAGS:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def paragraph_text(p: Element) -> str:
    return "".join(s.strip() for s in iter_text(p))


def _joined_paragraphs(node: Element, limit: int | None = None) -> str:
    ps = [el for el in iter_elements(node) if el.tag == "p"]
    if limit is not None:
        ps = ps[:limit]
    return " ".join(paragraph_text(p) for p in ps)


def _candidates(root: Element):
    elements = list(iter_elements(root))
    yield next((e for e in elements if e.tag == "article"), None)
    for needle in CLASS_CANDIDATES:
        yield next((e for e in elements if e.cls is not None and needle in e.cls), None)
    yield next((e for e in elements if e.tag == "main"), None)


def read_page(html: str) -> dict:
    """``{"extract", "fallback"}`` of one page (see module doc); a page that cannot be read gives neither."""
    try:
        root = parse_html(html)
    except Exception:
        return {"extract": None, "fallback": None}
    extract = None
    for cand in _candidates(root):
        if cand is None:
            continue
        text = _joined_paragraphs(cand)
        if len(text) > MIN_EXTRACT_CHARS:
            extract = text
            break
    fallback = _joined_paragraphs(root, FALLBACK_PARAGRAPHS) or None
    return {"extract": extract, "fallback": fallback}


def clean_text(html: str | None) -> str:
    """Visible text of an HTML fragment, nodes joined by a space, whitespace collapsed."""
    if not html:
        return ""
    try:
        root = parse_html(html)
    except Exception:
        # Markup the parser rejects outright: keep the text as it is, whitespace collapsed.
        return " ".join(html.split())
    joined = " ".join(s for s in (t.strip() for t in iter_text(root)) if s)
    return " ".join(joined.split())


@arrow_udf(PAGE_PARSE)
def _read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    parsed = pa.struct([("extract", pa.string()), ("fallback", pa.string())])
    for pages in in_pieces(batches):
        yield pa.array([{} if html is None else read_page(html) for html in pages], parsed)


@arrow_udf(StringType())
def _clean_markup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in in_pieces(batches):
        yield pa.array([None if html is None else clean_text(html) for html in pages], pa.string())


# Marked non-deterministic so the optimizer never copies a call into a
# filter or a second projection, which would parse the same page twice.
_read_pages_once = _read_pages.asNondeterministic()
_clean_markup_once = _clean_markup.asNondeterministic()


def read_page_column(html: Column) -> Column:
    """``struct<extract, fallback>`` for a column of page HTML."""
    return _read_pages_once(html)


def html_clean(c: Column) -> Column:
    """Clean text of an HTML column; NULL and '' give ''.

    Only values containing ``<`` or ``&`` cross into Python; plain text is
    cleaned by built-in expressions (collapse whitespace, trim), which gives
    the same result because it has no markup and no entities.
    """
    has_markup = c.contains("<") | c.contains("&")
    parsed = _clean_markup_once(F.when(has_markup, c))
    return (
        F.when(c.isNull() | (c == ""), F.lit(""))
        .when(has_markup, parsed)
        .otherwise(collapse_whitespace(c))
    )
