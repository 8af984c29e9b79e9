"""Page jobs: card extraction, card fields, page outcomes, pagination and ingest.

Jobs that look at pages more than once parse them once: the parsed pages (cards without
HTML) are stored in the shared work folder, and each branch reads the columns that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.cards import (
    card_available,
    card_description,
    card_name,
    card_price,
    card_prices_usable,
    card_sale_price,
)
from vitrina.operators import pages as pg
from vitrina.operators import shop_categories as sc
from vitrina.operators import crawl_changes as changes
from vitrina.operators.catalog import clean_catalog, sort_catalog
from vitrina.operators.listings import kept_page_records, stamp_listing
from vitrina.plans.tables import fetched_pages, raw_listings, shop_categories
from vitrina.session import stored, work_path
from vitrina.sources.pages import page_frontier, pages_with_url_keys

CARD_KEY = pg.PAGE_KEY + ["position"]


def parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its ordered array of raw card texts (HTML dropped)."""
    return pg.extract_cards(fetched_pages(spark, tables_dir))


def _parsed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(pg.with_outcomes(parsed_pages(spark, tables_dir)), "parsed-pages")


def cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card of every page, any outcome, with its position."""
    return pg.page_cards(parsed_pages(spark, tables_dir))


def card_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's product name: its title link text, stripped."""
    return cards(spark, tables_dir).select(*CARD_KEY, card_name(F.col("title")).alias("name"))


def card_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's availability: whether its cart button reads the cart label."""
    return cards(spark, tables_dir).select(*CARD_KEY, card_available(F.col("button")).alias("available"))


def card_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's specification text, stripped."""
    return cards(spark, tables_dir).select(*CARD_KEY, card_description(F.col("description")).alias("description"))


def card_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's list and sale price texts, and whether it has a usable price."""
    c = cards(spark, tables_dir)
    old, new, actual = F.col("price_old"), F.col("price_new"), F.col("price_actual")
    return c.select(
        *CARD_KEY,
        card_price(old, new, actual).alias("price"),
        card_sale_price(old, new).alias("price_with_off"),
        card_prices_usable(old, new, actual).alias("usable"),
    )


def stamped_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A raw record for each complete card of every page; no pagination applied."""
    return stamp_listing(parsed_pages(spark, tables_dir))


def page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page classed ok, empty or error, with its card count and non-200 flag."""
    return pg.page_outcomes(parsed_pages(spark, tables_dir))


def _outcomes_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page outcomes (one small row per page), materialised so the per-category summary
    and the join back to pages do not parse the HTML twice."""
    return stored(pg.page_outcomes(parsed_pages(spark, tables_dir)), "page-outcomes")


def kept_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages kept by the pagination rule, all crawls."""
    return pg.pagination_cutoff(_outcomes_once(spark, tables_dir))


def failed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, the categories whose first page gave no records, with the reason."""
    outcomes = pg.page_outcomes(parsed_pages(spark, tables_dir))
    return pg.failed_categories(outcomes, shop_categories(spark, tables_dir))


def page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages classed error, with the first defect that made each unusable."""
    return pg.page_errors(parsed_pages(spark, tables_dir))


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page numbers absent within each crawl and category, with the URL to fetch them."""
    return pg.missing_pages(fetched_pages(spark, tables_dir))


def crawl_page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl and category: pages by outcome, kept pages and cards, first empty page."""
    return pg.crawl_page_health(_outcomes_once(spark, tables_dir))


def ingest_listings(spark: SparkSession, tables_dir: str, failed_dir: str | None = None) -> DataFrame:
    """Raw records of every card on kept pages of every crawl.

    Pages are parsed once; the categories whose first page gave nothing are written as
    Parquet to ``failed_dir`` (by default a new folder under the checkpoint folder) as
    the run's failure report.
    """
    parsed = _parsed_once(spark, tables_dir)
    # One small row per crawl and category, shared by the failure report and the records.
    summary = stored(pg.category_summary(pg.page_outcomes(parsed)), "category-summary")
    failed = pg.failed_from_summary(summary, shop_categories(spark, tables_dir))
    failed.write.mode("overwrite").parquet(failed_dir or work_path(spark, "failed-categories"))
    return kept_page_records(parsed, summary=summary)


def ingest_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From fetched pages straight to the sorted clean catalogue (lenient prices)."""
    records = kept_page_records(_parsed_once(spark, tables_dir))
    return sort_catalog(clean_catalog(records, strict=False))


def crawl_coverage(spark: SparkSession, tables_dir: str, max_pages: int = 10) -> DataFrame:
    """Per crawl, how the frontier of listed categories and pages 1 to 10 was covered."""
    return pg.crawl_coverage(_outcomes_once(spark, tables_dir), shop_categories(spark, tables_dir), max_pages)


def crawl_changes(spark: SparkSession, tables_dir: str, incomplete_dir: str | None = None) -> DataFrame:
    """Per complete crawl of a category, the products that are new, gone or changed since the one before.

    Crawls of categories that were left out because they are not complete are written as Parquet
    to ``incomplete_dir``, with the number of pages missing.
    """
    parsed = _parsed_once(spark, tables_dir)
    found = stored(changes.crawl_completeness(parsed), "crawl-completeness")
    left_out = found.where("not complete").drop("complete")
    left_out.write.mode("overwrite").parquet(incomplete_dir or work_path(spark, "incomplete-crawls"))
    return changes.crawl_changes(parsed, found)


def assigned_categories(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The shop category of every logged product, learned from the cards on kept pages.

    The accuracy on held-out products is written as Parquet to ``report_dir``.
    """
    cards = kept_page_records(_parsed_once(spark, tables_dir), page_columns=["category_id"]).select("name", "category_id")
    assigned = sc.assign_shop_category(raw_listings(spark, tables_dir), sc.listed_categories(cards))
    assigned = stored(assigned, "assigned-categories")
    sc.assignment_accuracy(assigned).write.mode("overwrite").parquet(report_dir or work_path(spark, "assignment-accuracy"))
    return assigned


def scanned_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages with category and page number taken from each URL."""
    return pages_with_url_keys(fetched_pages(spark, tables_dir))


def frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of pages 1 to 10 of every shop category."""
    return page_frontier(shop_categories(spark, tables_dir), max_pages=10)


# Reference SQL (DuckDB) for the page jobs that need no HTML parsing.
_BASE_URL = "https://shop.example/index.php?route=product/category&path="
MISSING_PAGES_SQL = (
    "WITH spans AS (SELECT crawl_id, category_id, max(page) AS last_page FROM fetched_pages GROUP BY 1, 2), "
    "expected AS (SELECT crawl_id, category_id, CAST(unnest(generate_series(1, last_page)) AS INTEGER) AS page FROM spans) "
    f"SELECT e.crawl_id, e.category_id, e.page, '{_BASE_URL}' || e.category_id || "
    "CASE WHEN e.page > 1 THEN '&page=' || e.page ELSE '' END AS url FROM expected e "
    "WHERE NOT EXISTS (SELECT 1 FROM fetched_pages p WHERE p.crawl_id = e.crawl_id "
    "AND p.category_id = e.category_id AND p.page = e.page)"
)
SCANNED_PAGES_SQL = (
    "SELECT crawl_id, category_id, CASE WHEN category_id IS NULL THEN NULL "
    "WHEN page_param IS NULL THEN 1 ELSE TRY_CAST(page_param AS INTEGER) END AS page, "
    "url, status, fetch_error, fetched_at, html FROM ("
    "SELECT crawl_id, TRY_CAST(regexp_extract(url, '[?&]path=([^&#]*)', 1) AS INTEGER) AS category_id, "
    "CASE WHEN regexp_matches(url, '[?&]page=') THEN regexp_extract(url, '[?&]page=([^&#]*)', 1) END AS page_param, "
    "url, status, fetch_error, fetched_at, html FROM fetched_pages)"
)
FRONTIER_SQL = (
    "SELECT category_id, category_name, CAST(page AS INTEGER) AS page, "
    f"'{_BASE_URL}' || category_id || CASE WHEN page > 1 THEN '&page=' || page ELSE '' END AS url "
    "FROM shop_categories, range(1, 11) AS t(page)"
)
