"""The whole crawl run: pages to log to catalogue to CSV, with its run report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.catalog import clean_catalog, index_catalog, unparseable_prices
from vitrina.operators.listings import kept_page_records
from vitrina.operators.pages import category_summary, extract_cards, failed_from_summary, page_outcomes, with_outcomes
from vitrina.operators.runs import run_report
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.session import stored, work_path
from vitrina.sources.export import export_catalog_csv
from vitrina.sources.log import append_raw, scan_raw


def crawl_to_catalog(
    spark: SparkSession,
    pages_path: str,
    log_dir: str,
    out_dir: str,
    profile: ShopProfile = DEFAULT_PROFILE,
    categories_path: str | None = None,
) -> DataFrame:
    """Run one crawl end to end and return the exported, indexed catalogue.

    1. Parse the fetched pages once (stored in the shared work folder), apply the
       failed-page and pagination rules and append the records to the JSON-lines log
       folder ``log_dir``.  Categories whose first page gave nothing go to
       ``out_dir/failed_categories`` when ``categories_path`` names the category table.
    2. Append the run report (bounds: earliest and latest fetch of the pages) to
       ``out_dir/run_report``, under a new id made for this run.
    3. Scan the whole log after the append, clean it (unparseable prices become null and
       their raw rows go to ``out_dir/price_quarantine``), number it in catalogue order
       and overwrite the CSV export ``out_dir/catalog_csv``.

    Re-running on the same pages appends their records again, as an append-only log does.
    """
    pages = spark.read.schema(schemas.PAGES).parquet(pages_path)
    parsed = stored(with_outcomes(extract_cards(pages, profile)), "parsed-pages")
    # One small row per crawl and category, shared by the failure report and the records.
    summary = stored(category_summary(page_outcomes(parsed)), "category-summary")
    if categories_path:
        categories = spark.read.schema(schemas.CATEGORIES).parquet(categories_path)
        failed_from_summary(summary, categories).write.mode("overwrite").parquet(f"{out_dir}/failed_categories")
    append_raw(kept_page_records(parsed, profile, summary), log_dir)

    bounds = parsed.agg(F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"))
    runs = bounds.select(F.lit(f"run-{uuid.uuid4().hex}").alias("crawl_id"), "started_at", "ended_at")
    # The log is parsed once; its readers then scan only the columns they need.
    parsed_log = work_path(spark, "log")
    scan_raw(spark, log_dir).write.parquet(parsed_log)
    log = spark.read.schema(schemas.RAW).parquet(parsed_log)
    run_report(log, runs).write.mode("append").parquet(f"{out_dir}/run_report")
    unparseable_prices(log, profile).write.mode("overwrite").parquet(f"{out_dir}/price_quarantine")
    indexed = index_catalog(clean_catalog(log, profile, strict=False))
    export_catalog_csv(indexed, f"{out_dir}/catalog_csv")
    return indexed
