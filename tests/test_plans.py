"""Physical-plan checks: Python only where HTML is parsed, map-side combining before
shuffles, pruned and filtered scans."""

import re

from pyspark.sql import functions as F

from vitrina.operators.catalog import _text_ranks, clean_catalog, sort_catalog
from vitrina.plans import attributes, pages, products
from vitrina.plans.tables import raw_listings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_has_exactly_one_python_step(spark, sf001):
    plan = _plan(pages.parsed_pages(spark, sf001))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan


def test_product_views_combine_map_side(spark, sf001):
    plan = _plan(products.current_catalog(spark, sf001))
    assert "partial_max" in plan and "partial_count" in plan


def test_projection_and_filter_reach_the_scan(spark, sf001):
    plan = _plan(attributes.rows_since_mid_2026(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1782864000)]" in plan
    names = _plan(attributes.stripped_names(spark, sf001))
    assert "ReadSchema: struct<name:string>" in names


def test_no_catalogue_sort_key_is_a_text(spark, sf001):
    rows = clean_catalog(raw_listings(spark, sf001), strict=False).withColumn("_vitrina_row", F.monotonically_increasing_id())
    keyed = _text_ranks(rows)
    assert "description" not in keyed.columns and "name" not in keyed.columns
    assert keyed.count() == rows.count()
    plan = sort_catalog(clean_catalog(raw_listings(spark, sf001), strict=False))._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Sort \[(\w+?)#", plan) == ["_vitrina_position"]
