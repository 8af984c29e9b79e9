"""Declared schemas of every table the engine reads or writes.

Declaring them avoids an inference pass over the data and fixes column order.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One fetched listing page, as the fetcher stored it.  Key (crawl_id, category_id, page).
PAGES = StructType(
    [
        StructField("crawl_id", StringType()),
        StructField("category_id", IntegerType()),
        StructField("page", IntegerType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetch_error", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

# Raw texts of one product card.  null = element absent, '' = element present but empty.
CARD = StructType(
    [
        StructField("title", StringType()),
        StructField("button", StringType()),
        StructField("description", StringType()),
        StructField("price_old", StringType()),
        StructField("price_new", StringType()),
        StructField("price_actual", StringType()),
    ]
)

# Pages without their HTML, plus the parse result.
PARSED_PAGES = StructType(
    [f for f in PAGES.fields if f.name != "html"]
    + [
        StructField("parse_error", StringType()),
        StructField("cards", ArrayType(CARD)),
    ]
)

# One observation of a product card: the record written to the JSON-lines log.
RAW = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("source", StringType()),
        StructField("name", StringType()),
        StructField("price", StringType()),
        StructField("price_with_off", StringType()),
        StructField("available", BooleanType()),
        StructField("description", StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# The clean catalogue, in output order.
CATALOG = StructType(
    [
        StructField("available", BooleanType()),
        StructField("description", StringType()),
        StructField("name", StringType()),
        StructField("price", FloatType()),
        StructField("price_with_off", FloatType()),
        StructField("source", StringType()),
        StructField("timestamp", LongType()),
        StructField("price_final", FloatType()),
        StructField("category", StringType()),
        StructField("memory_type", StringType()),
        StructField("value", FloatType()),
        StructField("unit", StringType()),
        StructField("capacity_gb", DoubleType()),
        StructField("socket", StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# Crawl categories and crawl runs.
CATEGORIES = StructType(
    [StructField("category_id", IntegerType()), StructField("category_name", StringType())]
)
CRAWL_RUNS = StructType(
    [
        StructField("crawl_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
    ]
)

# The listing log kept as a table of physical lines.
LOG_LINES = StructType(
    [
        StructField("log_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
