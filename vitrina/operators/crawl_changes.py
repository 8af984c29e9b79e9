"""What changed in the shop from one complete crawl of a category to the next.

Only a crawl that surely saw all of a category tells which products are gone: page 1 is ok, an
empty page marks the end, and every page below it is there and ok.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.listings import kept_page_records
from vitrina.operators.pages import GROUP_KEY, category_summary, with_outcomes
from vitrina.operators.prices import priced_records
from vitrina.profile import DEFAULT_PROFILE, ShopProfile


def crawl_completeness(parsed: DataFrame) -> DataFrame:
    """Per crawl and category: when it began, the pages missing before its end, and ``complete``.

    ``pages_missing`` counts the pages below the first empty one that are absent or not ok; it
    is null if no page is empty, since the end of the category was not seen.
    """
    pages = with_outcomes(parsed).select(*GROUP_KEY, "page", "outcome", "fetched_at")
    summary = category_summary(pages)
    below = (F.col("outcome") == "ok") & F.col("page").between(1, F.col("first_empty_page") - 1)
    counted = pages.join(summary, GROUP_KEY).groupBy(*GROUP_KEY, "first_page_outcome", "first_empty_page").agg(
        F.min("fetched_at").alias("began_at"), F.countDistinct(F.when(below, F.col("page"))).alias("ok_pages")
    )
    missing = F.col("first_empty_page") - 1 - F.col("ok_pages")
    complete = (F.col("first_page_outcome") == "ok") & F.coalesce(missing == 0, F.lit(False))
    return counted.select(*GROUP_KEY, "began_at", "first_page_outcome", missing.alias("pages_missing"), complete.alias("complete"))


def crawl_changes(parsed: DataFrame, completeness: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per crawl, category and product that is new, gone or changed since the crawl before.

    Each complete crawl is compared with the complete one before it in the same category; all
    products of the first are new.  A product's price is its lowest final price in the crawl,
    and it is available if any of its cards is.
    """
    in_order = Window.partitionBy("category_id").orderBy("began_at", "crawl_id")
    crawls = completeness.where("complete").select(
        *GROUP_KEY, F.row_number().over(in_order).alias("nth"), F.lag("crawl_id").over(in_order).alias("previous_crawl_id")
    )
    records = priced_records(kept_page_records(parsed, profile, page_columns=GROUP_KEY), profile)
    products = records.groupBy(*GROUP_KEY, "name").agg(F.min("price_final").alias("price"), F.max("available").alias("available"))
    states = products.join(crawls.select(*GROUP_KEY, "nth"), GROUP_KEY).select("category_id", "nth", "name", "price", "available")

    before = states.select(
        "category_id", (F.col("nth") + 1).alias("nth"), "name", F.col("price").alias("old_price"), F.col("available").alias("old_available")
    )
    both = states.withColumn("is_there", F.lit(True)).join(
        before.withColumn("was_there", F.lit(True)), ["category_id", "nth", "name"], "full"
    )
    same = F.col("price").eqNullSafe(F.col("old_price")) & F.col("available").eqNullSafe(F.col("old_available"))
    change = F.when(F.col("was_there").isNull(), "new").when(F.col("is_there").isNull(), "gone").when(~same, "changed")
    # The join drops what would be gone after the latest crawl.
    return both.withColumn("change", change).where("change is not null").join(crawls, ["category_id", "nth"]).select(
        "crawl_id", "category_id", "name", "change", "previous_crawl_id", "old_price", "price", "old_available", "available"
    )
