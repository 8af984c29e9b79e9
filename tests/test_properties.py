"""Property tests: Spark cleaning equals a plain-Python model of the rules on random
texts built from the fragments that matter (all inputs are generated, not real)."""

import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrina.functions import (
    capacity_gb,
    extract_capacity_unit,
    extract_capacity_value,
    extract_category,
    extract_memory_type,
    extract_socket,
    parse_price,
    residual_description,
    sanitize_description,
    strip_category,
)
from vitrina.profile import CAPACITY_PATTERN, MEMORY_TYPE_PATTERN, SOCKET_PATTERN, DEFAULT_PROFILE

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
CURRENCY = re.compile("руб[^\n\r\x85  ]")
BLANKS = re.compile("[ \t\n\x0b\f\r]")


def float32(value):
    return struct.unpack("f", struct.pack("f", value))[0]


def price_model(text):
    if text is None:
        return None
    rest = BLANKS.sub("", CURRENCY.sub("", text))
    return float32(float(rest)) if NUMBER.fullmatch(rest) else None


def attributes_model(desc):
    if desc is None:
        return (None,) * 6
    d = desc.replace('"', " ").replace(",", " ")
    memory = re.search(MEMORY_TYPE_PATTERN, d, re.ASCII)
    cap = re.search(CAPACITY_PATTERN, d, re.ASCII)
    sock = re.search(SOCKET_PATTERN, d, re.ASCII)
    value = float32(float(cap.group(1))) if cap else None
    unit = cap.group(2) if cap else ""
    gb = None if value is None else (float(int(value * 1024 + 0.5)) if unit == "ТБ" else value)
    residual = re.sub(SOCKET_PATTERN, "", d, flags=re.ASCII)
    residual = re.sub(CAPACITY_PATTERN, "", residual, flags=re.ASCII)
    residual = re.sub(MEMORY_TYPE_PATTERN, "", residual, flags=re.ASCII)
    return (memory.group(0) if memory else "", value, unit, gb, sock.group(1) if sock else "", residual)


PRICE_PIECES = ["1", "23", "0", "999", " ", "\xa0", ".", ",", "руб", "руб.", "руб,", "\t", "-", "+", "по", "e5", "5"]
DESC_PIECES = [
    "16", "1", "2", ".", "5", " ", "  ", "\t", "\xa0", ",", '"', "ГБ", "ТБ", "Гб", "GB", "МБ", "x", "DDR", "DDR4",
    "LPDDR5X", "GDDR6X", "DDR3L", "HBM", "HBM2e", "сокет", "Intel", "AMD", "AM5", "AM3+", "LGA", "1700", "_", "/с",
]
NAME_PIECES = ["SSD", "Процессор", "ный", " ", "Видеокарта", "видеокарта", "Материнская плата", "Оперативная память", "-", "X"]


def _texts(pieces, max_size):
    joined = st.lists(st.sampled_from(pieces), max_size=max_size).map("".join)
    return st.lists(st.one_of(st.none(), joined), min_size=20, max_size=80)


@settings(max_examples=6, deadline=None)
@given(_texts(PRICE_PIECES, 8))
def test_price_parsing_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price(F.col("t"))).collect()]
    assert got == [price_model(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(_texts(DESC_PIECES, 14))
def test_description_attributes_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    d = sanitize_description(F.col("t"))
    out = df.select(
        extract_memory_type(d),
        extract_capacity_value(d).alias("v"),
        extract_capacity_unit(d).alias("u"),
        extract_socket(d),
        residual_description(d),
    ).select(F.col("*"), capacity_gb(F.col("v"), F.col("u")).alias("gb"))
    for row, text in zip(out.collect(), texts):
        memory, value, unit, socket, residual, gb = row
        assert (memory, value, unit, gb, socket, residual) == attributes_model(text), repr(text)


@settings(max_examples=6, deadline=None)
@given(_texts(NAME_PIECES, 5))
def test_category_property(spark, texts):
    pattern = re.compile(DEFAULT_PROFILE.category_pattern)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(extract_category(F.col("t")), strip_category(F.col("t"))).collect()]
    expected = [
        (None, None) if t is None else ((m.group(0), t[m.end():]) if (m := pattern.match(t)) else ("", t))
        for t in texts
    ]
    assert got == expected
