"""Column -> Column functions.  All compile to built-in Spark expressions (no UDFs),
so they stay inside whole-stage code generation."""

from vitrina.functions.attributes import (
    capacity_gb,
    capacity_match,
    capacity_unit_of,
    capacity_value_of,
    extract_capacity_unit,
    extract_capacity_value,
    extract_category,
    extract_memory_type,
    extract_socket,
    residual_description,
    sanitize_description,
    strip_category,
)
from vitrina.functions.cards import (
    card_available,
    card_description,
    card_name,
    card_price,
    card_prices_usable,
    card_sale_price,
)
from vitrina.functions.prices import final_price, parse_price
from vitrina.functions.timing import (
    duration_label,
    elapsed_seconds,
    format_instant,
    rate_per_second,
)

__all__ = [
    "capacity_gb",
    "capacity_match",
    "capacity_unit_of",
    "capacity_value_of",
    "card_available",
    "card_description",
    "card_name",
    "card_price",
    "card_prices_usable",
    "card_sale_price",
    "duration_label",
    "elapsed_seconds",
    "extract_capacity_unit",
    "extract_capacity_value",
    "extract_category",
    "extract_memory_type",
    "extract_socket",
    "final_price",
    "format_instant",
    "parse_price",
    "rate_per_second",
    "residual_description",
    "sanitize_description",
    "strip_category",
]
