"""What kinds of specification the descriptions hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.attributes import extract_category
from vitrina.functions.text import WHITESPACE_CLASS
from vitrina.profile import DEFAULT_PROFILE, ShopProfile

_SEPARATOR = "(?<![0-9]),|,(?![0-9])"  # a comma between two digits belongs to a number
_NUMBER = "[0-9]+([.,][0-9]+)?"


def discover_attributes(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per category, the patterns of the comma-separated pieces of descriptions.

    A pattern is a piece in lower case with single spaces and '#' for every number, so '16 ГБ'
    and '32 ГБ' are two variants of '# гб'.  ``products`` counts the names that have it.  The
    attributes worth extracting next are those with many products.
    """
    # The log repeats each product's description many times.
    texts = raw.where("name is not null and description is not null").select("name", "description").distinct()
    plain = F.regexp_replace(F.lower("description"), WHITESPACE_CLASS + "+", " ")
    pieces = F.array_distinct(F.transform(F.split(plain, _SEPARATOR), lambda piece: F.trim(piece)))
    pieces = texts.select("name", F.explode(pieces).alias("piece")).where("piece <> ''")
    return pieces.groupBy(
        extract_category(F.col("name"), profile).alias("category"), F.regexp_replace("piece", _NUMBER, "#").alias("pattern")
    ).agg(F.countDistinct("name").alias("products"), F.countDistinct("piece").alias("variants"))
