"""From parsed pages to raw listing records (the seven-field observation log)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.cards import (
    card_available,
    card_description,
    card_name,
    card_price,
    card_sale_price,
)
from vitrina.operators.pages import (
    GROUP_KEY,
    PAGE_KEY,
    card_is_complete,
    category_summary,
    extract_cards,
    is_kept,
    with_outcomes,
)
from vitrina.functions.timing import epoch_second
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.session import stored


def _records(cards: DataFrame, profile: ShopProfile) -> list:
    """Record columns from one-card-per-row input with ``card`` and ``fetched_at``."""
    c = F.col("card")
    return [
        epoch_second(F.col("fetched_at")).alias("timestamp"),
        F.lit(profile.source).alias("source"),
        card_name(c["title"]).alias("name"),
        card_price(c["price_old"], c["price_new"], c["price_actual"]).alias("price"),
        card_sale_price(c["price_old"], c["price_new"]).alias("price_with_off"),
        card_available(c["button"], profile).alias("available"),
        card_description(c["description"]).alias("description"),
    ]


def stamp_listing(parsed: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """A raw record for every complete card of every page, whatever the page outcome.

    The timestamp is the page's fetch second, so re-running a task gives the same rows.
    """
    exploded = parsed.select(*PAGE_KEY, "fetched_at", F.posexplode("cards").alias("position", "card"))
    complete = exploded.where(card_is_complete(F.col("card")))
    return complete.select(*PAGE_KEY, F.col("position").cast("int").alias("position"), *_records(complete, profile))


def kept_page_records(
    parsed: DataFrame,
    profile: ShopProfile = DEFAULT_PROFILE,
    summary: DataFrame | None = None,
    page_columns: Sequence[str] = (),
) -> DataFrame:
    """Raw records of every card on the pages kept by the pagination rule, all crawls.

    Pages classed error or empty contribute nothing; a non-200 page with usable cards
    stays.  Each page is joined to the one-row-per-category summary (page-1 outcome and
    first empty page) and its cards are exploded only once the page is known to be kept.
    A summary computed earlier (``category_summary``) can be passed in to reuse it.  Columns of
    the page key named in ``page_columns`` come first.
    """
    paged = with_outcomes(parsed)
    if summary is None:
        summary = category_summary(paged.select(*PAGE_KEY, "outcome"))
    joined = paged.select(*PAGE_KEY, "outcome", "fetched_at", "cards").join(summary, on=GROUP_KEY, how="inner")
    kept = joined.where(
        is_kept(F.col("page"), F.col("outcome"), F.col("first_page_outcome"), F.col("first_empty_page"))
    )
    exploded = kept.select(*page_columns, "fetched_at", F.explode("cards").alias("card"))
    return exploded.select(*page_columns, *_records(exploded, profile))


def ingest_listings(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw records of every card on kept pages, from a DataFrame of fetched pages.

    The pages are parsed once and stored in the shared work folder, since the pagination
    summary and the records both read them.
    """
    return kept_page_records(stored(with_outcomes(extract_cards(pages, profile)), "parsed-pages"), profile)
