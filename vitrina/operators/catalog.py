"""The clean catalogue: raw listing records to fourteen typed columns, sorted and indexed.

Cleaning is one projection of built-in expressions (whole-stage code generated, no
shuffle).  Rows are ordered by short keys: names and descriptions are replaced by their ranks,
so no sort, and no sample of its keys, holds long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.attributes import (
    capacity_gb,
    capacity_match,
    capacity_unit_of,
    capacity_value_of,
    extract_category,
    extract_memory_type,
    extract_socket,
    residual_description,
    sanitize_description,
    strip_category,
)
from vitrina.functions.prices import final_price, parse_price, price_unparseable
from vitrina.profile import DEFAULT_PROFILE, ShopProfile
from vitrina.session import stored


def clean_catalog(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE, strict: bool = True) -> DataFrame:
    """Clean raw records into the catalogue columns (unsorted).

    With ``strict=True`` a non-null price text that does not parse fails the job, whatever
    columns the consumer reads (the check is a row filter, which column pruning keeps);
    otherwise it becomes null.
    """
    if strict:
        raw = raw.where(_fail_on_unparseable_price(profile))
    staged = raw.select(
        "available",
        sanitize_description(F.col("description")).alias("_clean_desc"),
        "name",
        parse_price(F.col("price"), profile.currency_pattern).alias("price"),
        parse_price(F.col("price_with_off"), profile.currency_pattern).alias("price_with_off"),
        "source",
        "timestamp",
    )
    desc = F.col("_clean_desc")
    # The first capacity mention is found once, in its own projection, and both value
    # and unit are read from that short match.
    with_match = staged.withColumn("_capacity", capacity_match(desc, profile))
    value = capacity_value_of(F.col("_capacity"), profile)
    unit = capacity_unit_of(F.col("_capacity"), desc, profile)
    attributes = with_match.select(
        "available",
        residual_description(desc, profile).alias("description"),
        strip_category(F.col("name"), profile).alias("name"),
        "price",
        "price_with_off",
        "source",
        "timestamp",
        final_price(F.col("price"), F.col("price_with_off")).alias("price_final"),
        extract_category(F.col("name"), profile).alias("category"),
        extract_memory_type(desc, profile).alias("memory_type"),
        value.alias("value"),
        unit.alias("unit"),
        extract_socket(desc, profile).alias("socket"),
    )
    return attributes.select(
        *schemas.CATALOG_COLUMNS[:12],
        capacity_gb(F.col("value"), F.col("unit")).alias("capacity_gb"),
        "socket",
    )


def _fail_on_unparseable_price(profile: ShopProfile) -> Column:
    """True for every row; raises on the first row with an unparseable price text."""
    bad = price_unparseable(F.col("price"), profile.currency_pattern) | price_unparseable(
        F.col("price_with_off"), profile.currency_pattern
    )
    message = F.concat(
        F.lit("unparseable price text: "),
        F.to_json(F.struct(F.col("price"), F.col("price_with_off"))),
    )
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))


def catalog_order(prefix: str = "") -> list[Column]:
    """Total order of the catalogue: category ascending (nulls first), list price
    descending (nulls last), then every other column ascending with nulls first."""
    rest = [name for name in schemas.CATALOG_COLUMNS if name not in ("category", "price")]
    return (
        [F.col(prefix + "category").asc_nulls_first(), F.col(prefix + "price").desc_nulls_last()]
        + [F.col(prefix + name).asc_nulls_first() for name in rest]
    )


_ROW, _POSITION = "_vitrina_row", "_vitrina_position"
_GROUP = ["category", "price", "available"]
_TEXTS = ["description", "name"]


def _text_ranks(rows: DataFrame) -> DataFrame:
    """The rows' short sort keys, with ``text_rank`` in place of description and name.

    Different texts are ranked among those of the same category, price and availability, which
    come before them in the order.  Rows find their rank by the texts' SHA-256, so the texts are
    sent once each and not once per row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*_TEXTS)), 256)).alias("digest")
    by_text = Window.partitionBy(*_GROUP).orderBy(*[F.col(c).asc_nulls_first() for c in _TEXTS])
    ranked = rows.select(*_GROUP, *_TEXTS).distinct().select(*_GROUP, digest, F.row_number().over(by_text).alias("text_rank"))
    keyed = rows.withColumn("digest", digest).drop(*_TEXTS).alias("k")
    same = F.col("k.digest") == F.col("r.digest")
    for name in _GROUP:
        same &= F.col(f"k.{name}").eqNullSafe(F.col(f"r.{name}"))
    return keyed.join(ranked.alias("r"), same).select("k.*", "r.text_rank").drop("digest")


def _positions(rows: DataFrame) -> DataFrame:
    """The 0-based position of every row in the catalogue order, by the row's number.

    Only short keys are sorted.  The row number comes last: it separates rows equal in every
    column, which are interchangeable, so a run of identical rows is split over several tasks.
    Each partition numbers its own rows and adds the count of all partitions before it.
    """
    rest = [c for c in schemas.CATALOG_COLUMNS if c not in (*_GROUP, *_TEXTS)]
    order = [F.col("category").asc_nulls_first(), F.col("price").desc_nulls_last(), F.col("available").asc_nulls_first(), F.col("text_rank")]
    ordered = _text_ranks(rows).orderBy(*order, *[F.col(c).asc_nulls_first() for c in rest], F.col(_ROW))
    placed = stored(
        ordered.select(_ROW, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "catalog-order"
    )
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition of the sort: a bounded table, so a window over all of it
    # and a broadcast of the result are both safe.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "catalog-offsets")
    within = F.col("place") - F.shiftleft(F.col("part").cast("bigint"), 33)
    return placed.join(F.broadcast(offsets), "part").select(_ROW, (F.col("offset") + within).alias(_POSITION))


def index_catalog(catalog: DataFrame, index_name: str = "row_index") -> DataFrame:
    """The catalogue with each row's gapless 0-based position in the global order.

    The catalogue is computed once, into a table in the shared work folder.  Positions are
    found from its short keys and joined to it; the rows come in no particular order.
    """
    rows = stored(catalog.withColumn(_ROW, F.monotonically_increasing_id()), "catalog")
    return rows.join(_positions(rows), _ROW).select(F.col(_POSITION).alias(index_name), *catalog.columns)


def sort_catalog(catalog: DataFrame) -> DataFrame:
    """The catalogue in its global order: sorted by position, so every task gets equal shares."""
    return index_catalog(catalog, _POSITION).orderBy(_POSITION).drop(_POSITION)


def preview_catalog(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the global order (a top-k, not a full sort)."""
    return catalog.orderBy(*catalog_order()).limit(n)


def unparseable_prices(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw rows with at least one non-null price text that does not parse (quarantine)."""
    bad = price_unparseable(F.col("price"), profile.currency_pattern) | price_unparseable(
        F.col("price_with_off"), profile.currency_pattern
    )
    return raw.where(bad).select(*schemas.RAW_COLUMNS)


def record_problems(profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Array of the record-rule problems of a raw row, in a fixed order."""
    checks = [
        (F.col("timestamp").isNull(), "timestamp_null"),
        (F.col("source").isNull(), "source_null"),
        (F.col("name").isNull(), "name_null"),
        (F.col("price").isNull(), "price_null"),
        (F.col("available").isNull(), "available_null"),
        (F.col("description").isNull(), "description_null"),
        (price_unparseable(F.col("price"), profile.currency_pattern), "price_unparseable"),
        (price_unparseable(F.col("price_with_off"), profile.currency_pattern), "sale_unparseable"),
    ]
    flagged = F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])
    return F.filter(flagged, lambda p: p.isNotNull())


def validate_raw_listings(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every raw row with its ``problems`` and its ``outcome``: quarantine if it has any, else valid."""
    checked = raw.select(*schemas.RAW_COLUMNS, record_problems(profile).alias("problems"))
    return checked.withColumn("outcome", F.when(F.size("problems") > 0, "quarantine").otherwise("valid"))
