"""Golden cases of the Column functions, on small made-up rows (prices, product names,
descriptions and button texts below are invented for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from vitrina.functions import (
    capacity_gb,
    card_available,
    card_name,
    extract_capacity_unit,
    extract_capacity_value,
    extract_category,
    extract_memory_type,
    extract_socket,
    final_price,
    parse_price,
    residual_description,
    sanitize_description,
    strip_category,
)
from vitrina.functions.timing import duration_label, elapsed_seconds, format_instant, rate_per_second

NBSP = " "


def _one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_price(spark):
    values = ["1 299.50 руб.", "100 руб.", "99 руб,", None, "80 руб.", "0 руб.", "-5", "+7.25", "5.", ".5", "1e3"]
    assert _one_column(spark, values, parse_price) == [1299.5, 100.0, 99.0, None, 80.0, 0.0, -5.0, 7.25, 5.0, 0.5, 1000.0]
    bad = ["99 руб", "99 рублей", "1 299,50 руб.", "", f"1{NBSP}299 руб.", "по запросу", "1e", ".", "12999\x85", "12999\u2028", "12999\u2029"]
    assert _one_column(spark, bad, parse_price) == [None] * len(bad)


def test_parse_price_strict_fails_the_job(spark):
    with pytest.raises(Exception, match="unparseable price text"):
        _one_column(spark, ["100 руб.", "99 руб"], lambda c: parse_price(c, strict=True))
    assert _one_column(spark, ["100 руб.", None], lambda c: parse_price(c, strict=True)) == [100.0, None]


def test_final_price(spark):
    df = spark.createDataFrame([(100.0, None), (100.0, 80.0), (100.0, 120.0), (100.0, 0.0), (None, None)], "p float, s float")
    assert [r[0] for r in df.select(final_price(F.col("p"), F.col("s"))).collect()] == [100.0, 80.0, 120.0, 0.0, None]


def test_category_and_name(spark):
    names = ["SSD Acme SSD", "Материнская плата Acme", "Процессорный кулер", "Внешний SSD", "видеокарта Acme", None, "SSD-накопитель", " SSD x"]
    assert _one_column(spark, names, extract_category) == ["SSD", "Материнская плата", "Процессор", "", "", None, "SSD", ""]
    assert _one_column(spark, names, strip_category) == [
        " Acme SSD", " Acme", "ный кулер", "Внешний SSD", "видеокарта Acme", None, "-накопитель", " SSD x",
    ]


# Made-up product descriptions.
DESCRIPTIONS = [
    # input, memory_type, value, unit, capacity_gb, socket, residual
    ("16 ГБ, DDR4, 3200 МГц", "DDR4", 16.0, "ГБ", 16.0, "", "    3200 МГц"),
    ("12 ГБ GDDR6X, 256 бит", "GDDR6X", 12.0, "ГБ", 12.0, "", "   256 бит"),
    ("16 ГБ HBM2e", "HBM2e", 16.0, "ГБ", 16.0, "", " "),
    ("2x8ГБ, LPDDR5X", "DDR5X", 8.0, "ГБ", 8.0, "", "2x  LP"),
    ('2 ТБ, 2.5", кэш 1 ГБ', "", 2.0, "ТБ", 2048.0, "", "  2.5   кэш "),
    ("1.92 ТБ, M.2", "", 1.92, "ТБ", 1966.0, "", "  M.2"),
    ("1,92 ТБ", "", 92.0, "ТБ", 94208.0, "", "1 "),
    ("1.5 ГБ/с", "", 1.5, "ГБ", 1.5, "", "/с"),
    ("сокет AMD AM5, кэш 32 МБ, DDR5", "DDR5", None, "", None, "AM5", "  кэш 32 МБ  "),
    ("сокет Intel LGA1700, DDR4, DDR5", "DDR4", None, "", None, "LGA1700", "    "),
    ("сокет Intel, LGA1700", "", None, "", None, "Intel", "  LGA1700"),
    ("ATX, сокет AM3+, DDR3, до 32 ГБ", "DDR3", 32.0, "ГБ", 32.0, "AM3", "ATX  +    до "),
    ("mATX, сокет LGA 1200", "", None, "", None, "LGA", "mATX   1200"),
    ("", "", None, "", None, "", ""),
    (None, None, None, None, None, None, None),
    ("DDR3L ddr4 16 Гб 16 GB 32 МБ", "DDR3", None, "", None, "", "L ddr4 16 Гб 16 GB 32 МБ"),
    (f"16{NBSP}ГБ", "", None, "", None, "", f"16{NBSP}ГБ"),
]


def test_description_attributes(spark):
    df = spark.createDataFrame([(d[0],) for d in DESCRIPTIONS], "x string")
    d = sanitize_description(F.col("x"))
    out = df.select(
        extract_memory_type(d),
        extract_capacity_value(d).alias("value"),
        extract_capacity_unit(d).alias("unit"),
        extract_socket(d),
        residual_description(d),
    ).select("*", capacity_gb(F.col("value"), F.col("unit")).alias("gb"))
    for row, expected in zip(out.collect(), DESCRIPTIONS):
        memory, value, unit, socket, residual, gb = row
        assert (memory, unit, socket, residual) == (expected[1], expected[3], expected[5], expected[6]), expected[0]
        if expected[2] is None:
            assert value is None and gb is None
        else:
            assert value == pytest.approx(expected[2]) and gb == pytest.approx(expected[4])


def test_sanitize_keeps_length(spark):
    assert _one_column(spark, ['a,"b"', None], sanitize_description) == ["a  b ", None]


def test_card_text_rules(spark):
    # Button texts as the shop renders them, with tabs, newlines and no-break spaces.
    buttons = ["\tВ КОРЗИНУ\n", f"{NBSP}в корзину ", "Под заказ", "", None, "в  корзину"]
    assert _one_column(spark, buttons, card_available) == [True, True, False, False, None, False]
    titles = [f"\n\t Оперативная память X  ", "\x1c a \x85", None]
    assert _one_column(spark, titles, card_name) == ["Оперативная память X", "a", None]


@pytest.mark.parametrize(
    "seconds,label",
    [(0, "0 секунд"), (6, "6 секунд"), (59, "59 секунд"), (60, "1 минут 0 секунд"), (81, "1 минут 21 секунд"), (831, "13 минут 51 секунд"), (90061, "1501 минут 1 секунд")],
)
def test_duration_label(spark, seconds, label):
    assert _one_column(spark, [seconds], duration_label, "bigint") == [label]


def test_timing_is_utc_and_floors(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        start = datetime.datetime(2026, 3, 5, 14, 7, 9, 900000, tzinfo=datetime.timezone.utc)
        end = start + datetime.timedelta(days=1, seconds=1, microseconds=50000)
        df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
        row = df.select(format_instant(F.col("s")), format_instant(F.col("e")), elapsed_seconds(F.col("s"), F.col("e"))).first()
        assert tuple(row) == ("05.03.2026, 14:07:09", "06.03.2026, 14:07:10", 86401)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (25, 0), (152, 6), (201, 200), (5, None)], "n bigint, s bigint")
    assert [r[0] for r in df.select(rate_per_second(F.col("n"), F.col("s"))).collect()] == [0.13, None, 25.33, 1.01, None]
