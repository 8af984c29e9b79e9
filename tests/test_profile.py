"""The shop profile drives labels, currency, cart label and selectors."""

import dataclasses

from vitrina import schemas
from vitrina.operators.catalog import clean_catalog
from vitrina.operators.listings import ingest_listings, stamp_listing
from vitrina.operators.pages import extract_cards
from vitrina.profile import DEFAULT_PROFILE


def test_other_shop_profile(spark):
    # A made-up second shop: other labels, currency word, cart label and card class.
    profile = dataclasses.replace(
        DEFAULT_PROFILE,
        source="other.example",
        category_labels=("Laptop", "Monitor (IPS)"),
        currency_pattern="EUR",
        cart_label="add to cart",
        card_class="item",
    )
    raw = spark.createDataFrame(
        [(1, "s", "Monitor (IPS) X", "1 299.5 EUR", None, True, "27 ГБ"), (2, "s", "Laptop Y", "10EUR", "9 EUR", False, "")],
        schemas.RAW,
    )
    rows = clean_catalog(raw, profile, strict=True).orderBy("timestamp").collect()
    assert [(r.category, r.name, r.price, r.price_final) for r in rows] == [
        ("Monitor (IPS)", " X", 1299.5, 1299.5),
        ("Laptop", " Y", 10.0, 9.0),
    ]
    page = (
        '<div class="item"><div class="us-module-title"><a>Laptop Z</a></div>'
        '<div class="us-product-list-description">d</div><span class="us-module-price-actual">5 EUR</span>'
        '<a class="us-module-cart-btn button-cart"> Add To Cart </a></div>'
    )
    pages = spark.createDataFrame([("c", 1, 1, "u", 200, None, None, page)], schemas.PAGES)
    [record] = stamp_listing(extract_cards(pages, profile), profile).collect()
    assert (record.source, record.name, record.available) == ("other.example", "Laptop Z", True)
    assert [r.name for r in ingest_listings(pages, profile).collect()] == ["Laptop Z"]
