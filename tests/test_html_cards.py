"""Card extraction checked against an independent brute-force extractor.

The brute force does not build a tree: it scans tags with a regular expression, counts
div depth to find each card's extent, and searches the card's markup for each field.
"""

import html
import re

import pyarrow as pa
import pytest

from vitrina.operators.html_cards import CARD_FIELDS, cards_batches, parse_cards
from vitrina.plans.tables import fetched_pages
from vitrina.profile import DEFAULT_PROFILE

SELECTORS = DEFAULT_PROFILE.selectors()
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)>")


def _strip_non_text(markup):
    markup = re.sub(r"<!--.*?-->", "", markup, flags=re.S)
    return re.sub(r"<(script|style)\b.*?</\1>", "", markup, flags=re.S | re.I)


def _text(markup):
    return html.unescape(re.sub(r"<[^>]*>", "", markup))


def _element_extent(markup, start_match):
    """End offset of the element opened by start_match, counting same-name nesting."""
    name = start_match.group(2).lower()
    depth = 1
    for m in TAG.finditer(markup, start_match.end()):
        if m.group(2).lower() != name:
            continue
        depth += -1 if m.group(1) else 1
        if depth == 0:
            return m.start(), m.end()
    return len(markup), len(markup)


def _classes(attrs):
    m = re.search(r'class="([^"]*)"', attrs)
    return m.group(1) if m else None


def _first(markup, tag, match):
    for m in TAG.finditer(markup):
        if m.group(1) or m.group(2).lower() != tag:
            continue
        cls = _classes(m.group(3))
        if match(cls):
            inner_end, _ = _element_extent(markup, m)
            return markup[m.end():inner_end]
    return None


def brute_force_cards(page_html):
    markup = _strip_non_text(page_html)
    cards = []
    for m in TAG.finditer(markup):
        if m.group(1) or m.group(2).lower() != "div":
            continue
        cls = _classes(m.group(3))
        if cls is None or "product-layout" not in cls.split():
            continue
        inner_end, _ = _element_extent(markup, m)
        card = markup[m.end():inner_end]
        title_div = _first(card, "div", lambda c: c is not None and "us-module-title" in c.split())
        link = _first(title_div, "a", lambda c: True) if title_div is not None else None
        button = _first(card, "a", lambda c: c is not None and c == "us-module-cart-btn button-cart")
        desc = _first(card, "div", lambda c: c is not None and "us-product-list-description" in c.split())
        prices = {
            k: _first(card, "span", lambda c, cls=cls_name: c is not None and cls in c.split())
            for k, cls_name in (
                ("price_old", "us-module-price-old"),
                ("price_new", "us-module-price-new"),
                ("price_actual", "us-module-price-actual"),
            )
        }
        values = {"title": link, "button": button, "description": desc, **prices}
        cards.append({k: (_text(v) if v is not None else None) for k, v in values.items()})
    return cards


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cards_match_brute_force_on_stored_pages(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = fetched_pages(spark, tables).select("html").where("html is not null").collect()
    assert rows
    total = 0
    for row in rows:
        expected = brute_force_cards(row.html)
        assert parse_cards(row.html, SELECTORS) == expected
        total += len(expected)
    assert total > 0


def test_text_rules():
    # Made-up card markup exercising the text rules.
    page = (
        '<div class="product-layout col">'
        '<div class="us-module-title"><a>A<b>B</b> &amp; C<!-- x --><script>no</script></a></div>'
        '<div class="us-product-list-description"></div>'
        '<span class="us-module-price-old">1</span>'
        '<a class="button-cart us-module-cart-btn">В корзину</a>'
        "</div>"
    )
    [card] = parse_cards(page, SELECTORS)
    assert card["title"] == "AB & C"
    assert card["description"] == ""
    assert card["button"] is None
    assert card["price_old"] == "1" and card["price_new"] is None and card["price_actual"] is None


def test_commented_card_and_first_title_div_only():
    page = (
        '<!-- <div class="product-layout"><div class="us-module-title"><a>old</a></div></div> -->'
        '<div class="product-layout"><div class="us-module-title">no link</div>'
        '<div class="us-module-title"><a>second</a></div></div>'
        '<p>open paragraph<div class="x product-layout"></div>'
    )
    cards = parse_cards(page, SELECTORS)
    assert len(cards) == 2
    assert cards[0]["title"] is None
    assert cards[1] == {name: None for name in CARD_FIELDS}


def test_arrow_batches_null_and_empty_html():
    batch = pa.RecordBatch.from_pydict({"page": [1, 2, 3], "html": [None, "", '<div class="product-layout"></div>']})
    [out] = list(cards_batches(iter([batch]), SELECTORS))
    assert out.column_names == ["page", "parse_error", "cards"]
    cards = out.column("cards").to_pylist()
    assert cards[0] is None and cards[1] == [] and len(cards[2]) == 1


def test_unclosed_link_is_closed_by_the_next_link():
    # Made-up card whose title link is never closed.
    page = (
        '<div class="product-layout"><div class="us-module-title"><a>Name'
        '<a class="us-module-cart-btn button-cart">В корзину</a></div></div>'
    )
    [card] = parse_cards(page, SELECTORS)
    assert card["title"] == "Name" and card["button"] == "В корзину"


def test_stray_inline_end_tag_keeps_the_card_open():
    # Made-up markup: a span opened before the card is closed inside it.
    html = (
        '<span><div class="product-layout"><div class="us-module-title"><a>Name</a></div></span>'
        '<div class="us-product-list-description">16 ГБ</div>'
        '<a class="us-module-cart-btn  button-cart">two blanks</a>'
        '<a class="us-module-cart-btn button-cart">В корзину</a></div>'
    )
    (card,) = parse_cards(html, DEFAULT_PROFILE.selectors())
    assert (card["title"], card["description"], card["button"]) == ("Name", "16 ГБ", "В корзину")
