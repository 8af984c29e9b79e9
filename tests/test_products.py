"""Product views and record rules on a few rows made up for the tests, with results written by hand."""

import datetime

from conftest import bag
from vitrina import schemas
from vitrina.operators import catalog as cat
from vitrina.operators import products

DAY = 86400


def _observed(spark, *rows):
    """Catalogue rows from (category, name, timestamp, price, available, description)."""
    filled = []
    for category, name, timestamp, price, available, description in rows:
        row = dict.fromkeys(schemas.CATALOG_COLUMNS)
        row |= dict(category=category, name=name, timestamp=timestamp, price=price, price_final=price)
        row |= dict(available=available, description=description)
        filled.append(tuple(row[c] for c in schemas.CATALOG_COLUMNS))
    return spark.createDataFrame(filled, schemas.CATALOG)


def _log(spark):
    return _observed(
        spark,
        ("SSD", "a", 10, 5.0, True, "old"),
        ("SSD", "a", DAY + 7, None, False, "no price"),
        ("SSD", "a", DAY + 5, 8.0, True, "first of two"),
        ("SSD", "a", DAY + 5, 9.0, None, "second of two"),
        ("SSD", None, DAY, 1.0, True, "no name"),
        (None, "b", 20, 3.0, True, "x"),
        (None, "b", 20, 3.0, True, "y"),
        ("", "c", None, 2.0, True, "no time"),
    )


def test_current_catalog_has_the_last_observation(spark):
    got = products.current_catalog(_log(spark)).select(
        "category", "name", "observations", "first_seen", "last_seen", "price", "available", "description"
    )
    assert bag(got.collect()) == bag(
        [
            ("SSD", "a", 4, 10, DAY + 7, None, False, "no price"),
            (None, "b", 2, 20, 20, 3.0, True, "y"),
            ("", "c", 1, None, None, 2.0, True, "no time"),
        ]
    )


def test_price_history_takes_the_last_known_price_of_a_day(spark):
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    assert bag(products.price_history(_log(spark)).collect()) == bag(
        [
            ("SSD", "a", first, 1, 5.0, 5.0, 5.0, None, None),
            ("SSD", "a", second, 3, 8.0, 9.0, 9.0, 5.0, 4.0),
            (None, "b", first, 2, 3.0, 3.0, 3.0, None, None),
        ]
    )


def test_a_day_without_prices_stays_in_the_history(spark):
    got = products.price_history(_observed(spark, ("SSD", "a", 1, None, True, ""))).collect()
    assert [tuple(r) for r in got] == [("SSD", "a", datetime.date(1970, 1, 1), 1, None, None, None, None, None)]


def test_category_price_stats(spark):
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    assert bag(products.category_price_stats(_log(spark)).collect()) == bag(
        [("SSD", first, 1, 1, 1, 5.0, 5.0), ("SSD", second, 4, 2, 3, 1.0, 9.0), (None, first, 2, 2, 2, 3.0, 3.0)]
    )


def test_record_problems_name_every_broken_rule(spark):
    rows = [
        (1, "s", "good", "12 999 руб.", None, True, "d"),
        (None, None, None, None, None, None, None),
        (2, "s", "words", "по запросу", "", True, "d"),
    ]
    checked = cat.validate_raw_listings(spark.createDataFrame(rows, schemas.RAW)).orderBy("timestamp").collect()
    missing = ["timestamp_null", "source_null", "name_null", "price_null", "available_null", "description_null"]
    assert [(r.outcome, r.problems) for r in checked] == [
        ("quarantine", missing),
        ("valid", []),
        ("quarantine", ["price_unparseable", "sale_unparseable"]),
    ]


def test_product_views_do_not_sort_the_log_before_counting(spark):
    plan = products.price_history(_log(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
