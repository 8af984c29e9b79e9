"""Category and hardware attributes derived from product names and descriptions.

Order matters and follows the catalogue job: the description is sanitized first (quotes
and commas become blanks, so ``'1,92 ТБ'`` reads as 92 TB), attributes take the first
match, and the residual description deletes every match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.profile import DEFAULT_PROFILE, ShopProfile


def sanitize_description(c: Column) -> Column:
    """Replace each double quote and each comma with one ordinary space; nothing else."""
    return F.replace(F.replace(c, F.lit('"'), F.lit(" ")), F.lit(","), F.lit(" "))


# Literals every match of a pattern contains.  Checking them first with a plain substring
# search skips the regex engine on the many descriptions that cannot match; the result
# is the same because a text without any of them has no match.
def _needs_any(profile: ShopProfile, pattern: str) -> tuple[str, ...] | None:
    if pattern == profile.capacity_pattern == DEFAULT_PROFILE.capacity_pattern:
        return ("ГБ", "ТБ")
    if pattern == profile.memory_type_pattern == DEFAULT_PROFILE.memory_type_pattern:
        return ("DDR", "HBM")
    if pattern == profile.socket_pattern == DEFAULT_PROFILE.socket_pattern:
        return ("сокет",)
    return None


def _may_match(desc: Column, literals: tuple[str, ...]) -> Column:
    cond = None
    for literal in literals:
        hit = desc.contains(literal)
        cond = hit if cond is None else cond | hit
    return cond


def _extract(desc: Column, pattern: str, group: int, profile: ShopProfile) -> Column:
    """regexp_extract, skipping texts that lack the pattern's required literals."""
    extracted = F.regexp_extract(desc, pattern, group)
    literals = _needs_any(profile, pattern)
    if literals is None:
        return extracted
    return F.when(_may_match(desc, literals), extracted).otherwise(F.when(desc.isNotNull(), F.lit("")))


def _delete(desc: Column, pattern: str, profile: ShopProfile) -> Column:
    """regexp_replace of every match by '', skipping texts that cannot match."""
    replaced = F.regexp_replace(desc, pattern, "")
    literals = _needs_any(profile, pattern)
    if literals is None:
        return replaced
    return F.when(_may_match(desc, literals), replaced).otherwise(desc)


def extract_category(name: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """The category label the name starts with; '' if none, null for null."""
    return F.regexp_extract(name, profile.category_pattern, 0)


def strip_category(name: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """The name without its leading category label; the following space stays."""
    return F.regexp_replace(name, profile.category_pattern, "")


def extract_memory_type(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """First memory-type token such as DDR4, GDDR6X or HBM2e; '' if none."""
    return _extract(desc, profile.memory_type_pattern, 0, profile)


def extract_capacity_value(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Number of the first GB/TB capacity mention as a float; null if none."""
    return _extract(desc, profile.capacity_pattern, 1, profile).try_cast("float")


def extract_capacity_unit(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Unit (ГБ or ТБ) of the first capacity mention; '' if none."""
    return _extract(desc, profile.capacity_pattern, 2, profile)


def capacity_gb(value: Column, unit: Column) -> Column:
    """Terabytes times 1024 rounded half-up to a whole number; gigabytes unrounded, as double."""
    as_double = value.cast("double")
    return F.when(unit == "ТБ", F.round(as_double * 1024, 0)).otherwise(as_double)


def extract_socket(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """CPU socket token after 'сокет', skipping an optional Intel/AMD vendor word; '' if none."""
    return _extract(desc, profile.socket_pattern, 1, profile)


def residual_description(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Delete every socket, then every capacity, then every memory-type match.  No trimming."""
    without_socket = _delete(desc, profile.socket_pattern, profile)
    without_capacity = _delete(without_socket, profile.capacity_pattern, profile)
    return _delete(without_capacity, profile.memory_type_pattern, profile)


def capacity_match(desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """The first capacity mention as text (null if none): one scan of the description,
    from which value and unit are then read cheaply."""
    found = F.regexp_substr(desc, F.lit(profile.capacity_pattern))
    literals = _needs_any(profile, profile.capacity_pattern)
    if literals is None:
        return found
    return F.when(_may_match(desc, literals), found)


def capacity_value_of(match: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Value of a capacity mention found by ``capacity_match`` (null if none)."""
    return F.regexp_extract(match, profile.capacity_pattern, 1).try_cast("float")


def capacity_unit_of(match: Column, desc: Column, profile: ShopProfile = DEFAULT_PROFILE) -> Column:
    """Unit of a capacity mention found by ``capacity_match``: '' if none, null for null text."""
    return F.when(desc.isNotNull(), F.coalesce(F.regexp_extract(match, profile.capacity_pattern, 2), F.lit("")))
