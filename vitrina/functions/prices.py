"""Price texts to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.profile import CURRENCY_PATTERN

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
# No-break and other Unicode spaces are deliberately kept, so "1 299" fails to parse.
_ASCII_BLANKS = r"\s"
# What a cleaned price must look like to be read as a number: an optional sign, digits with
# at most one point before, among or after them, and an optional exponent.  \z is the very
# end of the text; $ would also match before a final Unicode line break.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def price_rest(c: Column, currency: str = CURRENCY_PATTERN) -> Column:
    """The price text with the currency word and ASCII blanks removed."""
    return F.regexp_replace(F.regexp_replace(c, currency, ""), _ASCII_BLANKS, "")


def parse_price(c: Column, currency: str = CURRENCY_PATTERN, strict: bool = False) -> Column:
    """Parse a price text such as ``'12 999.90 руб.'`` into a 32-bit float.

    The currency word is deleted, then every ASCII blank, and the rest must be a plain
    decimal number (optional sign, digits with at most one point, optional exponent); it is
    rounded to the nearest float.  Null stays null.  A rest that is not such a number gives null, or,
    with ``strict=True``, fails the job with an error naming the text.
    """
    rest = price_rest(c, currency)
    ok = rest.rlike(_NUMBER)
    if strict:
        bad = F.raise_error(F.concat(F.lit("unparseable price text: "), F.to_json(F.struct(c))))
        return F.when(c.isNull(), F.lit(None).cast("float")).when(ok, rest.try_cast("float")).otherwise(
            bad.cast("float")
        )
    return F.when(ok, rest.try_cast("float"))


def price_unparseable(c: Column, currency: str = CURRENCY_PATTERN) -> Column:
    """True for a non-null price text that does not parse, false otherwise."""
    return F.coalesce(c.isNotNull() & ~price_rest(c, currency).rlike(_NUMBER), F.lit(False))


def final_price(price: Column, sale: Column) -> Column:
    """The sale price when it is not null (even zero or above the list price), else the list price."""
    return F.coalesce(sale, price)
