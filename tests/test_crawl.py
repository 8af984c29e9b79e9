"""The whole crawl run on made-up pages and an existing log."""

import datetime
import os

from vitrina import schemas
from vitrina.plans.crawl import crawl_to_catalog
from vitrina.sources.log import append_raw, scan_raw

T0 = datetime.datetime(2026, 6, 1, 10, 0, 0)


def _card(name, price):
    # Made-up product card markup.
    return (
        f'<div class="product-layout"><div class="us-module-title"><a>{name}</a></div>'
        '<div class="us-product-list-description">сокет AMD AM5, DDR5</div>'
        f'<span class="us-module-price-actual">{price}</span>'
        '<a class="us-module-cart-btn button-cart">В корзину</a></div>'
    )


def test_crawl_run_appends_reports_and_exports(spark, scratch):
    pages = [
        ("c", 1, 1, "u1", 200, None, T0, _card("Процессор A", "100 руб.") + _card("Процессор B", "по запросу")),
        ("c", 1, 2, "u2", 200, None, T0 + datetime.timedelta(seconds=30), "<html></html>"),
        ("c", 1, 3, "u3", 200, None, T0 + datetime.timedelta(seconds=61), _card("Процессор C", "5 руб.")),
        ("c", 2, 1, "u4", None, "timeout", T0 + datetime.timedelta(seconds=2), None),
    ]
    pages_path = os.path.join(scratch, "pages")
    spark.createDataFrame(pages, schemas.PAGES).write.parquet(pages_path)
    categories_path = os.path.join(scratch, "categories")
    spark.createDataFrame([(1, "Процессоры"), (2, "Пустая")], schemas.CATEGORIES).write.parquet(categories_path)
    log_dir, out_dir = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    # A made-up record already in the log.
    old = spark.createDataFrame([(int(T0.timestamp()) - 86400, "shop.example", "SSD old", "1 руб.", None, True, "")], schemas.RAW)
    append_raw(old, log_dir)

    first = crawl_to_catalog(spark, pages_path, log_dir, out_dir, categories_path=categories_path)
    assert first.count() == 3  # the old record and two cards of page 1
    assert sorted(r.row_index for r in first.collect()) == [0, 1, 2]
    second = crawl_to_catalog(spark, pages_path, log_dir, out_dir, categories_path=categories_path)
    assert second.count() == 5 and scan_raw(spark, log_dir).count() == 5

    report = sorted(spark.read.parquet(os.path.join(out_dir, "run_report")).collect(), key=lambda r: r.new_rows)
    assert len({r.crawl_id for r in report}) == 2  # every run has an id of its own
    assert report[0].seconds == 61 and report[0].duration_label == "1 минут 1 секунд"
    assert [r.new_rows for r in report] == [2, 4]
    failed = spark.read.parquet(os.path.join(out_dir, "failed_categories")).collect()
    assert [(r.category_id, r.category_name, r.reason) for r in failed] == [(2, "Пустая", "error")]
    quarantine = spark.read.parquet(os.path.join(out_dir, "price_quarantine")).collect()
    assert [r.price for r in quarantine] == ["по запросу", "по запросу"]
    csv_files = [f for f in os.listdir(os.path.join(out_dir, "catalog_csv")) if f.endswith(".csv")]
    text = "".join(open(os.path.join(out_dir, "catalog_csv", f), encoding="utf-8").read() for f in sorted(csv_files))
    assert text.startswith(",available,description,name,price")
    assert text.count("\n") == 6
    assert sorted((r.category, r.name) for r in second.collect()) == [
        ("SSD", " old"), ("Процессор", " A"), ("Процессор", " A"), ("Процессор", " B"), ("Процессор", " B"),
    ]
