"""Fetched pages and the page frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.pages import page_url
from vitrina.profile import DEFAULT_PROFILE, ShopProfile


def pages_with_url_keys(pages: DataFrame) -> DataFrame:
    """Take ``category_id`` and ``page`` from each page's URL.

    ``category_id`` is the integer query parameter ``path``; ``page`` is the integer
    parameter ``page`` or 1 when absent.  Both are null when either cannot be read so.
    """
    category = F.try_parse_url("url", F.lit("QUERY"), F.lit("path")).try_cast("int")
    page_param = F.try_parse_url("url", F.lit("QUERY"), F.lit("page"))
    page = F.when(page_param.isNull(), F.lit(1)).otherwise(page_param.try_cast("int"))
    readable = category.isNotNull() & page.isNotNull()
    return pages.withColumns({"category_id": F.when(readable, category), "page": F.when(readable, page)}).select(schemas.PAGES.fieldNames())


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored pages with the declared page schema; keys come from the URL."""
    pages = spark.read.format(fmt).schema(schemas.PAGES).load(path)
    return pages_with_url_keys(pages)


def page_frontier(
    categories: DataFrame, profile: ShopProfile = DEFAULT_PROFILE, max_pages: int = 10
) -> DataFrame:
    """Listing-page URLs to fetch: every category with pages 1 to ``max_pages``."""
    pages = categories.select(
        "category_id", "category_name", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page")
    )
    return pages.select(
        "category_id", "category_name", "page", page_url(F.col("category_id"), F.col("page"), profile.base_url).alias("url")
    )
