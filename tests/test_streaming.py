"""Streaming jobs equal their batch counterparts, whatever the arrival order, and resume
after a restart without loss or duplicates."""

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from conftest import bag
from vitrina import schemas
from vitrina.operators.catalog import clean_catalog
from vitrina.operators.listings import kept_page_records
from vitrina.operators.pages import extract_cards
from vitrina.operators.runs import new_row_count
from vitrina.sources.log import append_raw, scan_raw
from vitrina.streaming.log_jobs import clean_incremental, stream_new_rows
from vitrina.streaming.page_ingest import PageGate, stream_ingest_pages

T0 = datetime.datetime(2026, 5, 1, 12, 0, 0)


def _card(name):
    # Made-up product card markup.
    return (
        f'<div class="product-layout"><div class="us-module-title"><a>{name}</a></div>'
        '<div class="us-product-list-description">16 ГБ, DDR4</div>'
        '<span class="us-module-price-actual">100 руб.</span>'
        '<a class="us-module-cart-btn button-cart">В корзину</a></div>'
    )


def _page(crawl, cat, page, kind, seconds):
    html = {"ok": _card(f"SSD {cat}-{page}"), "empty": "<html></html>", "error": None}[kind]
    error = "timeout" if kind == "error" else None
    return (crawl, cat, page, f"u{cat}-{page}", 200 if html is not None else None, error, T0 + datetime.timedelta(seconds=seconds), html)


class _State(dict):
    """State of one category in memory, which notes the pages whose entries are read or written."""

    def __init__(self):
        self.used = []

    def _key(self, key):
        self.used.append(key[0])
        return key

    def exists(self):
        return bool(self)

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self[self._key(key)]

    def updateValue(self, key, value):
        self[self._key(key)] = value

    def removeKey(self, key):
        del self[key]


class _Handle:
    def getValueState(self, name, *schemas):
        return _State()

    getMapState = getValueState


def _gate(*arrivals):
    """Records released by each arrival: a dict of outcomes by page, or None for the end marker."""
    gate = PageGate()
    gate.init(_Handle())
    released = []
    for pages in arrivals:
        rows = [(None, None, None)] if pages is None else [(p, o, f"r{p}" if o == "ok" else None) for p, o in pages.items()]
        frame = pd.DataFrame(rows, columns=["page", "outcome", "records"])
        released.append([r for out in gate.handleInputRows(("c", 1), iter([frame]), None) for r in out["records"]])
    return released, gate


def test_pages_are_released_by_the_pagination_rule():
    assert _gate({2: "ok"})[0] == [[]]
    assert _gate({1: "ok", 3: "ok"})[0] == [["r1"]]
    assert _gate({1: "ok"}, {3: "ok"}, None)[0] == [["r1"], [], ["r3"]]
    assert _gate({1: "ok", 2: "empty", 3: "ok"}, None)[0] == [["r1"], []]
    assert _gate({3: "ok"}, {2: "empty"}, {1: "ok"}, None)[0] == [[], [], ["r1"], []]
    assert _gate({1: "error", 2: "ok"}, None)[0] == [[], []]
    assert _gate({2: "ok"}, None)[0] == [[], []]
    assert _gate({1: "ok"}, {1: "ok"})[0] == [["r1"], []]


def test_a_new_page_leaves_the_waiting_ones_alone():
    released, gate = _gate({1: "ok"}, {page: "ok" for page in range(3, 50)})
    gate.waiting.used.clear()
    frame = pd.DataFrame({"page": [60], "outcome": ["ok"], "records": ["r60"]})
    assert list(gate.handleInputRows(("c", 1), iter([frame]), None)) == []
    assert gate.waiting.used == [60]


def test_page_stream_equals_batch_ingest(spark, scratch):
    arrivals = [
        # category 1: page 3 arrives before page 1, page 4 never arrives, page 6 is empty
        [_page("c", 1, 3, "ok", 1), _page("c", 1, 2, "ok", 2), _page("c", 2, 2, "ok", 3)],
        [_page("c", 1, 1, "ok", 4), _page("c", 1, 5, "ok", 5), _page("c", 2, 1, "error", 6), _page("c", 3, 2, "ok", 7)],
        # category 3: page 3 empty arrives after page 4; page 1 ok arrives last
        [_page("c", 1, 7, "ok", 20_000), _page("c", 1, 6, "empty", 9), _page("c", 3, 4, "ok", 10), _page("c", 3, 3, "empty", 11)],
        [_page("c", 3, 1, "ok", 12), _page("d", 1, 1, "ok", 13)],
    ]
    src, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    for k, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schemas.PAGES).write.parquet(f"{src}/arrival-{k}")
        stream_ingest_pages(spark, src, out, ckpt)  # each arrival is a restart from the checkpoint
    assert spark.read.schema(schemas.RAW).parquet(out).where("name = 'SSD 1-5'").isEmpty()  # waits for page 4
    # End markers, without a page number.
    end = [(crawl, cat, None, None, None, None, None, None) for crawl, cat in [("c", 1), ("c", 2), ("c", 3), ("d", 1)]]
    spark.createDataFrame(end, schemas.PAGES).write.parquet(f"{src}/end")
    stream_ingest_pages(spark, src, out, ckpt)
    stream_ingest_pages(spark, src, out, ckpt)  # nothing new: nothing added
    streamed = spark.read.schema(schemas.RAW).parquet(out).collect()
    everything = spark.createDataFrame([r for rows in arrivals for r in rows], schemas.PAGES)
    expected = kept_page_records(extract_cards(everything)).collect()
    # Category 1 keeps pages 1, 2, 3, 5 (4 missing, 6 empty, 7 after it); category 2
    # fails on page 1; category 3 keeps pages 1 and 2 (3 empty, 4 after it); crawl d keeps page 1.
    assert sorted(r.name for r in expected) == ["SSD 1-1", "SSD 1-1", "SSD 1-2", "SSD 1-3", "SSD 1-5", "SSD 3-1", "SSD 3-2"]
    assert bag(streamed) == bag(expected)


def test_incremental_cleaning_resumes_without_duplicates(spark, odd, scratch):
    raw = spark.read.schema(schemas.RAW).parquet(os.path.join(odd, "raw_listings.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "table", "ckpt"))
    append_raw(first, log_dir)
    clean_incremental(spark, log_dir, table, ckpt)
    clean_incremental(spark, log_dir, table, ckpt)
    append_raw(second, log_dir)
    clean_incremental(spark, log_dir, table, ckpt)
    got = spark.read.schema(schemas.CATALOG).parquet(table).collect()
    expected = clean_catalog(scan_raw(spark, log_dir), strict=False).collect()
    assert len(got) == raw.count()
    assert bag(got) == bag(expected)


def test_streamed_new_rows_equal_batch_counts(spark, odd, scratch):
    raw = spark.read.schema(schemas.RAW).parquet(os.path.join(odd, "raw_listings.parquet"))
    runs = spark.read.schema(schemas.CRAWL_RUNS).parquet(os.path.join(odd, "crawl_runs.parquet"))
    late, early = raw.where(F.col("timestamp") >= 1782864000), raw.where(~(F.col("timestamp") >= 1782864000))
    log_dir, out, ckpt = (os.path.join(scratch, n) for n in ("log", "out", "ckpt"))
    append_raw(late, log_dir)  # later records arrive first
    stream_new_rows(spark, log_dir, runs, out, ckpt)
    append_raw(early, log_dir)
    stream_new_rows(spark, log_dir, runs, out, ckpt)
    got = spark.read.parquet(out).collect()
    assert bag(got) == bag(new_row_count(scan_raw(spark, log_dir), runs).collect())


def test_new_rows_on_an_empty_log_are_zero(spark, odd, scratch):
    runs = spark.read.schema(schemas.CRAWL_RUNS).parquet(os.path.join(odd, "crawl_runs.parquet"))
    log_dir, out, ckpt = (os.path.join(scratch, n) for n in ("log", "out", "ckpt"))
    os.makedirs(log_dir)
    stream_new_rows(spark, log_dir, runs, out, ckpt)
    got = spark.read.parquet(out).collect()
    assert len(got) == runs.count() and all(r.new_rows == 0 for r in got)
