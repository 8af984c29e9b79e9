"""Card fields: raw element texts of a product card to record values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import py_strip
from vitrina.profile import DEFAULT_PROFILE, ShopProfile


def card_name(title: Column) -> Column:
    """Product name: the stripped text of the title link."""
    return py_strip(title)


def card_available(button: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """True when the lower-cased, stripped button text equals the cart label; null if no button."""
    return py_strip(F.lower(button)) == F.lit(profile.cart_label)


def card_description(description: Column) -> Column:
    """Specification text: the stripped text of the description element."""
    return py_strip(description)


def _both(old: Column, new: Column) -> Column:
    return old.isNotNull() & new.isNotNull()


def card_price(old: Column, new: Column, actual: Column) -> Column:
    """List price text: old when old and new both exist, else the actual price."""
    return py_strip(F.when(_both(old, new), old).otherwise(actual))


def card_sale_price(old: Column, new: Column) -> Column:
    """Sale price text: new when old and new both exist, else null."""
    return py_strip(F.when(_both(old, new), new))


def card_prices_usable(old: Column, new: Column, actual: Column) -> Column:
    """True when the card has old and new prices, or an actual price."""
    return _both(old, new) | actual.isNotNull()
