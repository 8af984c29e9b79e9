"""Page-level operators: card extraction, page outcomes, pagination and crawl health.

A category is crawled page by page until the first page without cards.  Stated as a set
operation over a table of pages, page ``p`` of a crawl and category is kept exactly when
page 1 is ``ok``, ``p`` is ``ok`` and no page below ``p`` is ``empty``.  A page number
without a row counts as an error page: skipped, but it does not stop the category.

Per (crawl, category) facts are computed with a grouped aggregate, which Spark combines
map-side, and joined back on the key.  The join lets adaptive execution pick a broadcast
when the summary turns out small and split skewed keys otherwise, so one huge category
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.cards import card_prices_usable
from vitrina.profile import DEFAULT_PROFILE, ShopProfile

PAGE_KEY = ["crawl_id", "category_id", "page"]
GROUP_KEY = ["crawl_id", "category_id"]


def _ship_parser() -> None:
    """Send the HTML module to Python workers by value, so workers need not import vitrina."""
    from pyspark import cloudpickle

    from vitrina.operators import html_cards

    cloudpickle.register_pickle_by_value(html_cards)


def extract_cards(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse each page's HTML into an ordered array of raw card texts.

    Output: the page columns without ``html``, plus ``parse_error`` and ``cards``
    (``schemas.PARSED_PAGES``).  Null html gives null cards, empty html an empty array.
    Each task parses the pages of its input split; a caller with few large files can
    repartition the pages first.
    """
    from vitrina.operators import html_cards

    _ship_parser()
    selectors = profile.selectors()
    source = pages.select([f.name for f in schemas.PAGES.fields])

    def parse(batches):
        return html_cards.cards_batches(batches, selectors)

    return source.mapInArrow(parse, schemas.PARSED_PAGES)


def card_is_complete(card: Column) -> Column:
    """A card yields a record only with a title link, a button, a description and a price."""
    return (
        card["title"].isNotNull()
        & card["button"].isNotNull()
        & card["description"].isNotNull()
        & card_prices_usable(card["price_old"], card["price_new"], card["price_actual"])
    )


def card_defect(card: Column) -> Column:
    """First missing part of a card, or null when the card is complete."""
    return (
        F.when(card["title"].isNull(), "no_title")
        .when(card["button"].isNull(), "no_button")
        .when(card["description"].isNull(), "no_description")
        .when(~card_prices_usable(card["price_old"], card["price_new"], card["price_actual"]), "no_price")
    )


def with_outcomes(parsed: DataFrame) -> DataFrame:
    """Add ``outcome`` ('ok', 'empty', 'error'), ``card_count`` and ``non_200``.

    Status never changes the outcome: a 500 page with complete cards is ok, a 503 page
    without cards is empty.  Map-only; no shuffle.  Pages that have an outcome keep it, so stored
    ones are classed without reading their cards again.
    """
    if "outcome" in parsed.columns:
        return parsed
    failed = F.col("fetch_error").isNotNull() | F.col("cards").isNull() | F.col("parse_error").isNotNull()
    incomplete = F.exists("cards", lambda c: ~card_is_complete(c))
    outcome = (
        F.when(failed, "error")
        .when(incomplete, "error")
        .when(F.size("cards") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {
            "outcome": outcome,
            "card_count": F.when(F.col("cards").isNull(), F.lit(0)).otherwise(F.size("cards")),
            "non_200": F.col("status") != 200,
        }
    )


def page_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per page: its outcome, card count and non-200 flag."""
    return with_outcomes(parsed).select(*PAGE_KEY, "outcome", "card_count", "non_200")


def page_cards(parsed: DataFrame) -> DataFrame:
    """Every card of every page as its own row, with its 0-based position; any outcome."""
    exploded = parsed.select(*PAGE_KEY, F.posexplode("cards").alias("position", "card"))
    return exploded.select(
        *PAGE_KEY,
        F.col("position").cast("int").alias("position"),
        *[F.col("card")[name].alias(name) for name in schemas.CARD.fieldNames()],
    )


_OUTCOME_CODES = {"ok": 1, "empty": 2, "error": 3}


def category_summary(outcomes: DataFrame) -> DataFrame:
    """Per crawl and category: page-1 outcome ('missing' when absent) and first empty page.

    Outcomes are aggregated as small integer codes so Spark uses a hash aggregate with a
    map-side partial step; the result has one row per crawl and category.
    """
    code = F.lit(None).cast("int")
    for name, value in _OUTCOME_CODES.items():
        code = F.when(F.col("outcome") == name, F.lit(value)).otherwise(code)
    summary = outcomes.groupBy(*GROUP_KEY).agg(
        F.max(F.when(F.col("page") == 1, code)).alias("first_page_code"),
        F.min(F.when(F.col("outcome") == "empty", F.col("page"))).alias("first_empty_page"),
    )
    decoded = F.lit("missing")
    for name, value in _OUTCOME_CODES.items():
        decoded = F.when(F.col("first_page_code") == value, F.lit(name)).otherwise(decoded)
    return summary.select(*GROUP_KEY, decoded.alias("first_page_outcome"), "first_empty_page")


def is_kept(page: Column, outcome: Column, first_page_outcome: Column, first_empty: Column) -> Column:
    return (
        (first_page_outcome == "ok")
        & (outcome == "ok")
        & (first_empty.isNull() | (page < first_empty))
    )


def with_kept(outcomes: DataFrame) -> DataFrame:
    """Add ``kept`` (pagination rule) and the category facts it depends on."""
    joined = outcomes.join(category_summary(outcomes), on=GROUP_KEY, how="inner")
    return joined.withColumn(
        "kept",
        is_kept(F.col("page"), F.col("outcome"), F.col("first_page_outcome"), F.col("first_empty_page")),
    )


def pagination_cutoff(outcomes: DataFrame) -> DataFrame:
    """The kept pages: ok, page 1 ok, and before the first empty page of their category."""
    return with_kept(outcomes).where("kept").select(*PAGE_KEY)


def failed_categories(outcomes: DataFrame, categories: DataFrame) -> DataFrame:
    """Per crawl, the categories whose first page gave no records, with the reason.

    ``reason`` is 'missing', 'error' or 'empty'.  Spark broadcasts the category list when
    its measured size is under the broadcast threshold and shuffles it otherwise.
    """
    return failed_from_summary(category_summary(outcomes), categories)


def failed_from_summary(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """``failed_categories`` from an already computed ``category_summary``."""
    failed = summary.where(F.col("first_page_outcome") != "ok")
    names = categories.select("category_id", "category_name")
    return failed.join(names, on="category_id", how="left").select(
        "crawl_id", "category_id", "category_name", F.col("first_page_outcome").alias("reason")
    )


def page_errors(parsed: DataFrame) -> DataFrame:
    """Pages classed error, with the first defect: a failed fetch or the first bad card."""
    # A page without html has neither cards nor a parse error.
    fetch_failed = F.col("fetch_error").isNotNull() | (F.col("cards").isNull() & F.col("parse_error").isNull())
    defects = F.filter(
        F.transform("cards", lambda c, i: F.struct(i.alias("position"), card_defect(c).alias("reason"))),
        lambda d: d["reason"].isNotNull(),
    )
    first = F.try_element_at(defects, F.lit(1))
    checked = with_outcomes(parsed).where(F.col("outcome") == "error")
    return checked.select(
        *PAGE_KEY,
        "status",
        "fetch_error",
        F.when(fetch_failed, F.lit("fetch_failed"))
        .when(F.col("parse_error").isNotNull(), F.lit("parse_failed"))
        .otherwise(first["reason"])
        .alias("reason"),
        F.when(fetch_failed | F.col("parse_error").isNotNull(), F.lit(None).cast("int"))
        .otherwise(first["position"])
        .alias("position"),
    )


def page_url(category_id: Column, page: Column, base_url: str) -> Column:
    """Listing-page URL: base plus category id, plus '&page=N' above page 1."""
    base = F.concat(F.lit(base_url), category_id.cast("string"))
    return F.when(page > 1, F.concat(base, F.lit("&page="), page.cast("string"))).otherwise(base)


def missing_pages(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE, chunk_pages: int = 4096) -> DataFrame:
    """Page numbers from 1 to the highest stored page that have no row, with their URL.

    Expected page numbers are generated in chunks of ``chunk_pages``, and the chunks are
    spread over tasks before they are expanded, so one category with a very high page
    number never builds one huge array in one task.  The anti-join against the stored
    pages is hashed on the whole page key.
    """
    keys = pages.select(*PAGE_KEY)
    spans = keys.groupBy(*GROUP_KEY).agg(F.max("page").alias("last_page")).where(F.col("last_page") >= 1)
    last_chunk = F.floor((F.col("last_page") - 1) / chunk_pages).cast("int")
    chunks = spans.select(*GROUP_KEY, "last_page", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk"))
    first = F.col("chunk") * chunk_pages + 1
    last = F.least((F.col("chunk") + 1) * chunk_pages, F.col("last_page"))
    expected = chunks.repartition(*GROUP_KEY, "chunk").select(
        *GROUP_KEY, F.explode(F.sequence(first, last)).alias("page")
    )
    absent = expected.join(keys, on=PAGE_KEY, how="left_anti")
    return absent.select(*PAGE_KEY, page_url(F.col("category_id"), F.col("page"), profile.base_url).alias("url"))


def crawl_page_health(outcomes: DataFrame) -> DataFrame:
    """Per crawl and category: pages by outcome, kept pages and cards, first empty page."""
    kept = with_kept(outcomes)

    def count_if(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return kept.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        count_if(F.col("outcome") == "ok").alias("ok_pages"),
        count_if(F.col("outcome") == "empty").alias("empty_pages"),
        count_if(F.col("outcome") == "error").alias("error_pages"),
        count_if(F.col("non_200")).alias("non_200_pages"),
        count_if(F.col("kept")).alias("kept_pages"),
        count_if(F.col("kept") & F.col("non_200")).alias("kept_non_200_pages"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("card_count").cast("bigint"))), F.lit(0)).alias("kept_cards"),
        F.min(F.when(F.col("outcome") == "empty", F.col("page"))).alias("first_empty_page"),
    )


def crawl_coverage(outcomes: DataFrame, categories: DataFrame, max_pages: int = 10) -> DataFrame:
    """Per crawl: how the planned frontier (every listed category, pages 1 to
    ``max_pages``) was covered.

    ``planned`` is categories times ``max_pages``; ``fetched`` counts planned pages with a
    row, split into ``ok_pages``, ``empty_pages`` and ``error_pages``; ``kept_pages``
    counts planned pages kept by the pagination rule; ``never_fetched`` is planned minus
    fetched; ``beyond_plan`` counts fetched pages outside the plan (a higher page number
    or an unlisted category).  Only crawls with at least one page appear.
    """
    listed = categories.select("category_id").distinct().withColumn("listed", F.lit(True))
    planned = F.max("planned").cast("bigint")
    size = listed.agg((F.count("*") * max_pages).alias("planned"))  # one row
    pages = with_kept(outcomes).join(listed, on="category_id", how="left").join(size)
    in_plan = F.coalesce(F.col("listed"), F.lit(False)) & F.col("page").between(1, max_pages)

    def count_if(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    counted = pages.groupBy("crawl_id").agg(
        planned.alias("planned"),
        count_if(in_plan).alias("fetched"),
        count_if(in_plan & (F.col("outcome") == "ok")).alias("ok_pages"),
        count_if(in_plan & (F.col("outcome") == "empty")).alias("empty_pages"),
        count_if(in_plan & (F.col("outcome") == "error")).alias("error_pages"),
        count_if(in_plan & F.col("kept")).alias("kept_pages"),
        count_if(~in_plan).alias("beyond_plan"),
    )
    return counted.select(
        "crawl_id",
        "planned",
        "fetched",
        "ok_pages",
        "empty_pages",
        "error_pages",
        "kept_pages",
        (F.col("planned") - F.col("fetched")).alias("never_fetched"),
        "beyond_plan",
    )
