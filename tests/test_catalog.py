"""Catalogue cleaning, total order, global index and CSV export.

Catalogue rows built here are made up for the tests."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import bag
from vitrina import schemas
from vitrina.functions.prices import price_unparseable
from vitrina.operators import catalog as cat
from vitrina.plans.tables import raw_listings
from vitrina.sources.export import export_catalog_csv, read_catalog_csv


def _catalog_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG)


def _row(category, price, final, **kw):
    base = dict(available=True, description="", name="n", price=price, price_with_off=None, source="s", timestamp=1,
                price_final=final, category=category, memory_type="", value=None, unit="", capacity_gb=None, socket="")
    base.update(kw)
    return tuple(base[f] for f in schemas.CATALOG_COLUMNS)


def test_sort_golden_order_any_input_order(spark):
    ordered = [_row("", 5.0, 5.0), _row("SSD", 100.0, 10.0), _row("SSD", 50.0, 50.0), _row("SSD", None, None), _row("Видеокарта", 900.0, 900.0)]
    null_first = _row(None, 1.0, 1.0)
    for rotation in range(len(ordered)):
        rows = ordered[rotation:] + ordered[:rotation] + [null_first]
        got = cat.sort_catalog(_catalog_rows(spark, rows).repartition(3)).collect()
        assert [tuple(r) for r in got] == [null_first] + ordered


def test_label_order_is_code_point_order(spark):
    labels = ["Процессор", "SSD", "Оперативная память", "", "Видеокарта", "Материнская плата", None]
    rows = [_row(label, 1.0, 1.0) for label in labels]
    got = [r.category for r in cat.sort_catalog(_catalog_rows(spark, rows)).collect()]
    assert got == [None, "", "SSD", "Видеокарта", "Материнская плата", "Оперативная память", "Процессор"]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_index_is_gapless_and_follows_order(spark, sf001, partitions):
    catalog = cat.clean_catalog(raw_listings(spark, sf001), strict=False).repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions * 2))
    try:
        indexed = cat.index_catalog(catalog).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.row_index for r in indexed) == list(range(len(indexed)))
    by_index = [tuple(r)[1:] for r in sorted(indexed, key=lambda r: r.row_index)]
    expected = [tuple(r) for r in cat.sort_catalog(catalog).collect()]
    assert by_index == expected


def test_index_splits_a_hot_run_of_identical_rows(spark):
    rows = [_row("SSD", 1.0, 1.0)] * 3000 + [_row("", float(i), float(i)) for i in range(50)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ordered = cat.sort_catalog(_catalog_rows(spark, rows).repartition(4))
        sizes = ordered.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in sizes) < 3000


def test_lenient_equals_strict_without_bad_prices(spark, sf001):
    raw = raw_listings(spark, sf001)
    clean_raw = raw.where(~price_unparseable(F.col("price")) & ~price_unparseable(F.col("price_with_off")))
    assert clean_raw.count() < raw.count()
    strict = cat.sort_catalog(cat.clean_catalog(clean_raw, strict=True)).collect()
    lenient = cat.sort_catalog(cat.clean_catalog(clean_raw, strict=False)).collect()
    assert strict == lenient


def test_csv_export_round_trip(spark, scratch):
    # Made-up rows covering quoting, blanks, line breaks and booleans.
    rows = [
        _row("SSD", 10.0, 10.0, description='  a "quoted", text  ', name=" x\ny ", available=False),
        _row("", None, None, description="", name=None, available=None),
        _row(None, 2.5, 2.0, price_with_off=2.0, socket="AM5", value=1.92, unit="ТБ", capacity_gb=1966.0),
    ]
    indexed = cat.index_catalog(_catalog_rows(spark, rows))
    path = os.path.join(scratch, "csv")
    export_catalog_csv(indexed, path)
    export_catalog_csv(indexed, path)  # writing again replaces the export
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "," + ",".join(schemas.CATALOG_COLUMNS)
    assert "False" in text and '"  a ""quoted"", text  "' in text
    back_schema = schemas.CATALOG.fields
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([StructField("row_index", LongType())] + list(back_schema))
    back = read_catalog_csv(spark, path, schema).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in indexed.collect()]
    assert bag(back) == bag(expected)
    assert len(back) == len(rows)


def test_csv_text_matches_pandas_dialect(spark, scratch):
    import numpy as np

    # Made-up rows with commas, quotes, line breaks, blanks and empty strings.
    rows = [
        _row("SSD", 1299.5, 1299.5, description='  a, "b"  ', name=" Acme\nX ", available=False, value=1.92, unit="ТБ", capacity_gb=1966.0),
        _row("", None, 80.0, price_with_off=80.0, description="", name="", available=None, socket="AM5"),
        _row(None, 12999.9, 12999.9, description="plain", timestamp=None),
    ]
    indexed = cat.index_catalog(_catalog_rows(spark, rows)).coalesce(1)
    path = os.path.join(scratch, "csv")
    export_catalog_csv(indexed, path)
    [part] = [f for f in os.listdir(path) if f.endswith(".csv")]
    ours = open(os.path.join(path, part), encoding="utf-8", newline="").read()

    frame = pd.DataFrame([r.asDict() for r in indexed.orderBy("row_index").collect()]).set_index("row_index")
    frame.index.name = None
    for name in ("price", "price_with_off", "price_final", "value"):
        frame[name] = frame[name].astype(np.float32)
    frame["timestamp"] = frame["timestamp"].astype("Int64")
    theirs = frame.to_csv(lineterminator="\n")
    assert ours == theirs
