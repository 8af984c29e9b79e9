"""Product-card extraction from page HTML.

This is the only step of the ingest path that runs Python: Spark has no HTML parser that
survives real-world markup, so each task parses its pages with the standard library's
``html.parser`` inside ``mapInArrow`` (Arrow batches in and out, no per-row JVM/Python
round trip).  Everything downstream of the raw card texts is plain Column expressions.

The module depends only on the standard library and pyarrow, so it can be shipped to the
Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never have content or an end tag.
_VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose text is not page text (comments are dropped while parsing).
_NON_TEXT = frozenset(("script", "style"))
# Start tags that implicitly close an open paragraph, as HTML parsers do.
_CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)

# Elements that the end tag of an inline element never closes.
_BLOCKS = _CLOSES_P | frozenset("body button caption center dd dt html li td th tr tbody thead tfoot".split())

CARD_FIELDS = ("title", "button", "description", "price_old", "price_new", "price_actual")

CARD_TYPE = pa.struct([(name, pa.string()) for name in CARD_FIELDS])


class _Element:
    __slots__ = ("tag", "classes", "class_attr", "children")

    def __init__(self, tag: str, class_attr: str | None):
        self.tag = tag
        self.class_attr = class_attr
        self.classes = frozenset(class_attr.split()) if class_attr else frozenset()
        self.children: list = []

    def text(self) -> str:
        """All descendant text, joined with nothing between; non-text elements skipped."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in _NON_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter_descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    """Builds a forgiving element tree: unclosed children close with their parent,
    stray end tags are ignored, void elements never open, comments are dropped.
    Elements of the card class are collected, in document order, as they open."""

    def __init__(self, card_class: str):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", None)
        self.stack = [self.root]
        self.card_class = card_class
        self.cards: list[_Element] = []

    def handle_starttag(self, tag, attrs):
        class_attr = None
        for key, value in attrs:
            if key == "class":
                class_attr = value or ""
                break
        top = self.stack[-1]
        if top.tag == "p" and tag in _CLOSES_P:
            self.stack.pop()
        elif top.tag in ("li", "a") and tag == top.tag:
            # A new list item or link closes an unclosed one, as HTML parsers do.
            self.stack.pop()
        node = _Element(tag, class_attr)
        self.stack[-1].children.append(node)
        if tag == "div" and self.card_class in node.classes:
            self.cards.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return
            if tag not in _BLOCKS and self.stack[depth].tag in _BLOCKS:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _first_link(title_div: _Element) -> _Element | None:
    for node in title_div.iter_descendants():
        if node.tag == "a":
            return node
    return None


def parse_cards(html: str, selectors: dict[str, str]) -> list[dict]:
    """Cards of one page in document order, each a dict of raw element texts.

    A field is the text of the first matching descendant of the card: the first ``a`` of
    the first title div, the first ``a`` whose whole class attribute is the button's, the
    first description div and the first span of each price class.  A field is None when
    its element is absent and '' when the element is empty.
    """
    builder = _TreeBuilder(selectors["card"])
    builder.feed(html)
    builder.close()
    title_class = selectors["title"]
    button_classes = selectors["button"]
    desc_class = selectors["description"]
    price_classes = {
        selectors["price_old"]: "price_old",
        selectors["price_new"]: "price_new",
        selectors["price_actual"]: "price_actual",
    }
    cards = []
    for card_node in builder.cards:
        title_div = button = desc = None
        spans: dict[str, _Element] = {}
        for node in card_node.iter_descendants():
            tag = node.tag
            if tag == "div":
                if title_div is None and title_class in node.classes:
                    title_div = node
                if desc is None and desc_class in node.classes:
                    desc = node
            elif tag == "a":
                if button is None and node.class_attr == button_classes:
                    button = node
            elif tag == "span":
                for cls, field in price_classes.items():
                    if field not in spans and cls in node.classes:
                        spans[field] = node
        link = _first_link(title_div) if title_div is not None else None
        card = {
            "title": link.text() if link is not None else None,
            "button": button.text() if button is not None else None,
            "description": desc.text() if desc is not None else None,
        }
        for field in ("price_old", "price_new", "price_actual"):
            span = spans.get(field)
            card[field] = span.text() if span is not None else None
        cards.append(card)
    return cards


def cards_batches(
    batches: Iterator[pa.RecordBatch], selectors: dict[str, str], rows_per_output: int = 256
) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: replace each page's html with its parse error and card array.

    Input batches are cut into slices of ``rows_per_output`` pages, so the Python side
    never holds more than one slice of parsed output, whatever the input batch size.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_output):
            yield _parse_slice(batch.slice(start, rows_per_output), selectors)


def _parse_slice(batch: pa.RecordBatch, selectors: dict[str, str]) -> pa.RecordBatch:
    html_values = batch.column(batch.schema.get_field_index("html")).to_pylist()
    errors: list[str | None] = []
    cards: list[list[dict] | None] = []
    for html in html_values:
        if html is None:
            errors.append(None)
            cards.append(None)
            continue
        try:
            cards.append(parse_cards(html, selectors))
            errors.append(None)
        except Exception as exc:  # a page that cannot be parsed is reported, not fatal
            errors.append(f"{type(exc).__name__}: {exc}")
            cards.append(None)
    keep = [name for name in batch.schema.names if name != "html"]
    columns = [batch.column(batch.schema.get_field_index(name)) for name in keep]
    columns.append(pa.array(errors, type=pa.string()))
    columns.append(pa.array(cards, type=pa.list_(CARD_TYPE)))
    return pa.RecordBatch.from_arrays(columns, names=keep + ["parse_error", "cards"])
