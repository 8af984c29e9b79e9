"""Changes between complete crawls, on product pages made up for the test."""

import datetime

from conftest import bag
from vitrina import schemas
from vitrina.operators.crawl_changes import crawl_changes, crawl_completeness
from vitrina.operators.pages import extract_cards

T0 = datetime.datetime(2026, 5, 1, 12, 0, 0)


def _card(name, price, button="В корзину"):
    return (
        f'<div class="product-layout"><div class="us-module-title"><a>{name}</a></div>'
        f'<div class="us-product-list-description">x</div><span class="us-module-price-actual">{price} руб.</span>'
        f'<a class="us-module-cart-btn button-cart">{button}</a></div>'
    )


def _crawl(crawl_id, category, hours, *pages):
    """Pages numbered from 1; None is a page that was never fetched, "" an empty one."""
    when = T0 + datetime.timedelta(hours=hours)
    return [(crawl_id, category, n, "u", 200, None, when, html or "<p></p>") for n, html in enumerate(pages, 1) if html is not None]


def test_changes_between_complete_crawls(spark):
    pages = [
        # Ids are not in the order of time.
        *_crawl("z", 1, 0, _card("a", 10) + _card("b", 20), _card("c", 30), ""),
        *_crawl("gap", 1, 1, _card("a", 11), None, ""),
        *_crawl("endless", 1, 2, _card("a", 12)),
        *_crawl("m", 1, 3, _card("a", 10) + _card("b", 21) + _card("b", 19), _card("d", 5), "", _card("late", 1)),
        *_crawl("a", 1, 4, _card("b", 19, "Нет") + _card("d", "?") + _card("a", 10), ""),
        *_crawl("none", 2, 0, ""),
        *_crawl("z", 3, 0, _card("a", 1), ""),
    ]
    parsed = extract_cards(spark.createDataFrame(pages, schemas.PAGES)).cache()
    found = crawl_completeness(parsed)
    left_out = {(r.crawl_id, r.category_id): r.pages_missing for r in found.where("not complete").collect()}
    assert left_out == {("gap", 1): 1, ("endless", 1): None, ("none", 2): 0}
    expected = [
        *[("z", 1, name, "new", None, None, price, None, True) for name, price in (("a", 10.0), ("b", 20.0), ("c", 30.0))],
        ("m", 1, "b", "changed", "z", 20.0, 19.0, True, True),
        ("m", 1, "c", "gone", "z", 30.0, None, True, None),
        ("m", 1, "d", "new", "z", None, 5.0, None, True),
        ("a", 1, "b", "changed", "m", 19.0, 19.0, True, False),
        ("a", 1, "d", "changed", "m", 5.0, None, True, True),
        ("z", 3, "a", "new", None, None, 1.0, None, True),
    ]
    assert bag(crawl_changes(parsed, found).collect()) == bag(expected)
