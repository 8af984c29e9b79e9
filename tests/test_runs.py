"""Run statistics against brute force."""

import datetime
import random

from pyspark.sql import functions as F

from conftest import bag
from vitrina import schemas
from vitrina.operators.runs import count_since, new_row_count, run_report, rows_since
from vitrina.sources.pages import page_frontier, pages_with_url_keys


def test_count_since_matches_brute_force_across_buckets(spark):
    rng = random.Random(11)
    stamps = [rng.randint(0, 200) for _ in range(3000)] + [None] * 20 + [50] * 500
    thresholds = [(f"r{i}", rng.randint(-5, 210)) for i in range(60)] + [("edge", 40), ("late", 1000)]
    records = spark.createDataFrame([(t,) for t in stamps], "timestamp bigint")
    runs = spark.createDataFrame(thresholds, "crawl_id string, since bigint")
    for width in (1, 7, 10, 86400):
        got = {r.crawl_id: r.new_rows for r in count_since(records, runs, bucket_seconds=width).collect()}
        expected = {cid: sum(1 for t in stamps if t is not None and t >= since) for cid, since in thresholds}
        assert got == expected, width


def test_new_row_count_uses_the_start_second(spark):
    start = datetime.datetime(2026, 1, 1, 0, 0, 5, 900000)
    runs = spark.createDataFrame([("a", start, start + datetime.timedelta(seconds=8)), ("b", start + datetime.timedelta(days=400), None)], schemas.CRAWL_RUNS)
    base = int(start.replace(tzinfo=datetime.timezone.utc).timestamp())
    rows = [(base - 1,), (base,), (base,), (base + 100,), (None,)]
    records = spark.createDataFrame(rows, "timestamp bigint")
    assert {r.crawl_id: r.new_rows for r in new_row_count(records, runs).collect()} == {"a": 3, "b": 0}
    report = {r.crawl_id: r for r in run_report(records, runs).collect()}
    assert report["a"].seconds == 8 and report["a"].rows_per_second == 0.38
    assert report["b"].seconds is None and report["b"].rows_per_second is None and report["b"].ended_text is None


def test_rows_since_drops_nulls_and_keeps_late_rows(spark):
    df = spark.createDataFrame([(5,), (None,), (10,), (4,)], "timestamp bigint")
    assert sorted(r.timestamp for r in rows_since(df, 5).collect()) == [5, 10]


def test_page_keys_from_urls(spark):
    base = "https://shop.example/index.php?route=product/category&path="
    urls = [base + "7", base + "7&page=3", base + "x", "not a url", base + "7&page=x", None]
    rows = [("c", None, None, u, 200, None, None, "") for u in urls]
    df = pages_with_url_keys(spark.createDataFrame(rows, schemas.PAGES))
    assert [(r.category_id, r.page) for r in df.collect()] == [(7, 1), (7, 3), (None, None), (None, None), (None, None), (None, None)]


def test_page_frontier(spark):
    # Made-up category list; one name ends with a blank on purpose.
    cats = spark.createDataFrame([(5, "Архив "), (6, "SSD")], schemas.CATEGORIES)
    got = page_frontier(cats, max_pages=3).orderBy("category_id", "page").collect()
    assert len(got) == 6 and got[0].category_name == "Архив "
    assert got[0].url.endswith("path=5") and got[2].url.endswith("path=5&page=3")
    assert bag(page_frontier(cats, max_pages=1).select("page").collect()) == [(1,), (1,)]
    assert page_frontier(cats).where(F.col("page") == 10).count() == 2


def test_scan_pages_reads_json_and_parquet(spark, sf001, scratch):
    from vitrina.plans.tables import fetched_pages
    from vitrina.sources.pages import scan_pages

    stored = fetched_pages(spark, sf001)
    json_dir = f"{scratch}/pages-json"
    stored.write.json(json_dir)
    for path, fmt in ((f"{sf001}/fetched_pages.parquet", "parquet"), (json_dir, "json")):
        scanned = scan_pages(spark, path, fmt)
        assert scanned.columns == schemas.PAGES.fieldNames()
        assert bag(scanned.select("crawl_id", "category_id", "page").collect()) == bag(
            stored.select("crawl_id", "category_id", "page").collect()
        )
