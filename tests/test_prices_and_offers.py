"""Price analysis and offers on a few log records made up for the tests, with results written by hand."""

import datetime
import math
import random

import pytest

from conftest import bag
from vitrina import schemas
from vitrina.operators import offers, prices

DAY = 86400


def _log(spark, *rows):
    """Raw records from (timestamp, name, price, sale price, available, description)."""
    filled = [(at, "s", name, *[None if p is None else f"{p} руб." for p in (price, sale)], stock, text) for at, name, price, sale, stock, text in rows]
    return spark.createDataFrame(filled, schemas.RAW)


def _date(day):
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=day)


def test_quartiles_are_prices_that_occur(spark):
    rows = [(5, "SSD a", p, None, True, "") for p in (40, 10, 30, 20)]
    rows += [(DAY, "SSD a", 7, 3, True, ""), (DAY, None, 9, None, None, ""), (None, "SSD a", 1, None, True, ""), (9, "SSD b", None, None, True, "")]
    got = prices.category_price_quantiles(_log(spark, *rows))
    assert bag(got.collect()) == bag([("SSD", _date(0), 4, 10.0, 20.0, 30.0), ("SSD", _date(1), 1, 3.0, 3.0, 3.0), (None, _date(1), 1, 9.0, 9.0, 9.0)])


def test_quartile_ranks_of_a_large_group(spark):
    """Far more rows than distinct prices, one price holding a third of them."""
    rng = random.Random(4)
    values = [rng.choice([500, rng.randint(1, 3000), rng.randint(1, 3000)]) for _ in range(20_000)]
    got = prices.category_price_quantiles(_log(spark, *[(1, "SSD", v, None, True, "") for v in values]).repartition(7)).first()
    ordered = sorted(values)
    assert got.priced_listings == len(values)
    for q, value in [(0.25, got.p25), (0.5, got.median), (0.75, got.p75)]:
        places = [i for i, v in enumerate(ordered, 1) if v == value]
        assert min(abs(place - q * len(values)) for place in places) < 1
    plan = prices.category_price_quantiles(_log(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_count") == 1  # rows become counts before they are sent


def test_index_chains_months_with_common_products(spark):
    month = 31 * DAY
    rows = [
        (0, "SSD a", 100, None, True, ""), (1, "SSD a", 300, None, True, ""), (0, "SSD b", 50, None, True, ""),
        (month, "SSD a", 400, None, True, ""), (month, "SSD b", 50, None, True, ""), (month, "SSD c", 9, None, True, ""),
        # April has no product of February, and March none at all.
        (90 * DAY, "SSD d", 10, None, True, ""), (90 * DAY, "SSD a", 0, None, True, ""),
        (120 * DAY, "SSD d", 5, None, True, ""), (120 * DAY, "SSD a", 1, None, True, ""),
        (0, "other", 1, None, True, ""), (None, "other", 1, None, True, ""), (0, None, 1, None, True, ""),
    ]
    got = prices.price_index(_log(spark, *rows)).orderBy("category", "month").collect()
    assert [(r.category, r.month.month, r.matched) for r in got] == [("", 1, 0), ("SSD", 1, 0), ("SSD", 2, 2), ("SSD", 4, 0), ("SSD", 5, 1)]
    assert [r.change for r in got] == [None, None, pytest.approx(math.sqrt(2)), None, pytest.approx(0.5)]
    assert [r.price_index for r in got] == pytest.approx([100, 100, 100 * math.sqrt(2), 100 * math.sqrt(2), 50 * math.sqrt(2)])


def test_sales_are_compared_with_the_month_before(spark):
    rows = [
        (0, "a", 80, None, True, ""), (10 * DAY, "a", 100, None, True, ""),
        (31 * DAY, "a", 100, 90, True, ""), (31 * DAY + 5, "a", 100, 95, True, ""), (40 * DAY, "a", 100, 70, True, ""),
        (41 * DAY, "a", 60, None, True, ""), (42 * DAY, "a", 100, 60, True, ""),
        (5 * DAY, "b", 10, 9, True, ""), (200 * DAY, "b", 10, 9, True, ""),
    ]
    expected = [
        ("a", _date(31), _date(40), 90.0, 100.0, True),  # the price of day 0 is 31 days old
        ("a", _date(42), _date(42), 60.0, 60.0, False),
        ("b", _date(5), _date(200), 9.0, None, None),
    ]
    late_and_repeated = rows[::-1] + rows[:3]
    for log in (rows, late_and_repeated):
        assert bag(prices.discount_check(_log(spark, *log)).collect()) == bag(expected)


def test_builds_take_the_cheapest_fitting_offers(spark):
    am5, lga = "сокет AMD AM5", "сокет LGA1700"
    rows = [
        (9, "Процессор B", 100, None, True, am5), (9, "Процессор A", 100, None, True, am5), (9, "Процессор C", 300, 90, False, am5),
        (1, "Процессор D", 5, None, True, am5), (9, "Процессор D", 500, None, True, am5), (9, "Процессорный кулер", 1, None, True, am5),
        (9, "Материнская плата X", 70, None, True, f"{am5}, DDR5"), (9, "Материнская плата Y", 60, None, True, f"{am5}, DDR4"),
        (9, "Материнская плата Z", 10, None, True, f"{lga}, DDR5"), (9, "Процессор Q", 9, None, True, "сокет Intel LGA, 1700"),
        (9, "Материнская плата Q", 9, None, True, "сокет Intel LGA, DDR5"),
        (9, "Оперативная память M", 40, 30, True, "16 ГБ, DDR5"), (9, "Оперативная память N", 20, None, None, "16 ГБ, DDR5"),
    ]
    got = offers.cheapest_builds(_log(spark, *rows)).collect()
    assert [tuple(r) for r in got] == [("AM5", "DDR5", "Процессор A", "Материнская плата X", "Оперативная память M", 200.0)]


def test_unbeaten_parts(spark):
    rows = [
        (1, "SSD a", 100, None, True, "1,92 ТБ"), (1, "SSD b", 100, None, True, "1920 ГБ"), (1, "SSD c", 50, None, True, "500 ГБ"),
        (1, "SSD d", 50, None, True, "500 ГБ"), (1, "SSD e", 60, None, True, "500 ГБ"), (1, "SSD f", 1, None, True, "NVMe"),
        (1, "Оперативная память g", 70, None, True, "16 ГБ DDR5"), (1, "Оперативная память h", 60, None, True, "16 ГБ DDR4"),
    ]
    got = offers.best_value_parts(_log(spark, *rows, rows[0])).collect()
    assert sorted((r.name[-1], r.capacity_gb) for r in got) == [("a", 1966.0), ("c", 500.0), ("d", 500.0), ("g", 16.0), ("h", 16.0)]
