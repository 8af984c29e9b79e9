"""Shop categories, price forecasts and description patterns on records made up for the tests."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from conftest import bag
from vitrina import schemas
from vitrina.operators.descriptions import discover_attributes
from vitrina.operators.forecast import price_forecast
from vitrina.operators.shop_categories import assign_shop_category, assignment_accuracy, listed_categories
from vitrina.plans import markets, pages

DAY = 86400


def _log(spark, rows):
    """Raw records from (timestamp, name, price, description)."""
    return spark.createDataFrame([(at, "s", name, price, None, True, text) for at, name, price, text in rows], schemas.RAW)


def test_categories_of_unlisted_products_follow_their_words(spark):
    rng = random.Random(1)
    kinds = {7: ("SSD", "SATA III"), 8: ("SSD", "NVMe"), 9: ("Мышь", "USB")}
    truth = {f"{word} {rng.choice(['Ardo', 'Belt'])} {n}": (c, text) for n in range(80) for c, (word, text) in kinds.items() for n in [1000 * c + n]}
    raw = _log(spark, [(1, name, "1", f"{text}, {rng.randint(1, 9)} ТБ") for name, (_, text) in truth.items()] + [(1, None, "1", ""), (1, "Мышь", "1", None)])
    cards = [(name, c) for name, (c, _) in truth.items() if int(name[-1]) < 8 for _ in range(2)] + [(name, 1) for name in truth if int(name[-1]) < 8]
    got = assign_shop_category(raw, listed_categories(spark.createDataFrame(cards, "name string, category_id int")))
    rows = {r.name: r for r in got.collect()}
    assert len(rows) == len(truth) + 1 and rows["Мышь"].category_id == 9
    for name, (category, _) in truth.items():
        assert rows[name].known_category_id == (category if int(name[-1]) < 8 else None)
        assert rows[name].held_out == (zlib.crc32(name.encode()) % 5 == 0)
        assert rows[name].category_id == category
    report = assignment_accuracy(got).first()
    assert report.products > 10 and report.accuracy == 1


def test_categories_without_anything_to_learn_from(spark):
    raw = _log(spark, [(1, "a", "1", "x"), (1, "b", "1", "x")])
    nothing = spark.createDataFrame([], "name string, known_category_id int")
    assert [r.category_id for r in assign_shop_category(raw, nothing).collect()] == [None, None]
    one = spark.createDataFrame([("a", 5)], "name string, known_category_id int")
    learned = 5 if zlib.crc32(b"a") % 5 else None
    assert [r.category_id for r in assign_shop_category(raw, one).collect()] == [learned] * 2


def test_predictions_are_near_the_rule_of_the_first_word(spark, data_root):
    """On the sample tables: at most 0.03 below the commonest category of names with the same first word."""
    assigned = pages.assigned_categories(spark, f"{data_root}/sf0.1").cache()
    tested = assigned.where("held_out and known_category_id is not null")
    first = F.split("name", " ")[0].alias("first")
    counts = assigned.where("not held_out and known_category_id is not null").groupBy(first, "known_category_id").count()
    rule = counts.groupBy("first").agg(F.max_by("known_category_id", F.struct("count", -F.col("known_category_id"))).alias("rule"))
    by_rule = tested.withColumn("first", first).join(rule, "first", "left")
    accuracy = by_rule.agg(F.avg(F.coalesce(F.col("rule") == F.col("known_category_id"), F.lit(False)).cast("int"))).first()[0]
    assert assignment_accuracy(assigned).first().accuracy >= accuracy - 0.03


def test_forecasts_use_no_row_of_the_test_period(spark):
    steady = [(d * DAY, "a", "100", "") for d in range(0, 120, 5)]
    news = [(119 * DAY + 5, "new", "50", ""), (119 * DAY + 5, "new", "70", ""), (3 * DAY, "old", "9", ""), (3 * DAY, "old", "8", ""), (3 * DAY, "free", "0", "")]
    got = {r.name: r for r in price_forecast(_log(spark, steady + news)).collect()}
    assert set(got) == {"a", "new", "old"}
    assert tuple(got["a"])[1:] == pytest.approx((100, 100, 100, 100))
    assert (got["new"].last_price, got["new"].actual, got["new"].backtest) == (None, 60.0, None) and got["new"].forecast > 0
    assert (got["old"].last_price, got["old"].actual) == (8.0, None) and got["old"].backtest > 0
    changed = [(at, name, "7" if at >= 90 * DAY else price, "") for at, name, price, _ in steady + news]
    again = {r.name: r for r in price_forecast(_log(spark, changed)).collect()}
    assert all(again[name].backtest == got[name].backtest for name in got)
    assert price_forecast(_log(spark, [])).collect() == []


def test_forecasts_beat_the_last_price(spark, data_root):
    got = markets.price_forecast(spark, f"{data_root}/sf0.1").where("actual is not null and backtest is not null")
    error = {c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.col("actual")) for c in ("backtest", "last_price")}
    found = got.agg(F.count("*").alias("n"), *[e.alias(c) for c, e in error.items()]).first()
    assert found.n >= 100 and found.backtest <= found.last_price


def test_description_patterns(spark):
    rows = [
        (1, "SSD a", "1", "1,92 ТБ,  NVMe , PCIe 4.0x4"),
        (2, "SSD a", "1", "1,92 тб, nvme"),
        (1, "SSD b", "1", "2 ТБ,, NVME"),
        (1, "x", "1", "6000 МГц, 2x16ГБ, 1,2,3 мм"),
        (1, "x", "1", None),
        (1, None, "1", "lost"),
    ]
    assert bag(discover_attributes(_log(spark, rows)).collect()) == bag(
        [("SSD", "# тб", 2, 2), ("SSD", "nvme", 2, 1), ("SSD", "pcie #x#", 1, 1), ("", "# мгц", 1, 1), ("", "#x#гб", 1, 1), ("", "#,# мм", 1, 1)]
    )
