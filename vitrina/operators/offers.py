"""What can be bought now: current offers, and what to choose among them.

An offer is an observation of a product in the last second in which the log has it, in stock
and with a known price.  A product is told apart by its exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.attributes import (
    capacity_gb,
    extract_capacity_unit,
    extract_capacity_value,
    extract_category,
    extract_memory_type,
    extract_socket,
    sanitize_description,
)
from vitrina.operators.prices import priced_records
from vitrina.profile import DEFAULT_PROFILE, ShopProfile

PROCESSOR, MOTHERBOARD, MEMORY, SSD = "Процессор", "Материнская плата", "Оперативная память", "SSD"
# Vendor and family words that remain where a description was cut off before the socket.
NO_SOCKETS = ["", "Intel", "AMD", "LGA"]


def current_offers(raw: DataFrame, wanted: Column, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """name, price_final and description of the offers whose name is ``wanted``."""
    seen = raw.where(wanted & F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    # The last seconds are found from two columns; the texts are read for those rows only.
    last = seen.groupBy("name").agg(F.max("timestamp").alias("timestamp"))
    in_stock = priced_records(seen.where("available"), profile).where("price_final is not null")
    return in_stock.join(last, ["name", "timestamp"]).select("name", "price_final", "description")


def cheapest_builds(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """For each socket and memory type, the cheapest processor, motherboard and memory that fit.

    Each kind is first reduced to its cheapest offer per socket or memory type (at equal prices,
    the first name), so the joins see one row per combination that exists.
    """
    name = F.col("name")
    kinds = {kind: name.startswith(f"{kind} ") for kind in (PROCESSOR, MOTHERBOARD, MEMORY)}
    offers = current_offers(raw, kinds[PROCESSOR] | kinds[MOTHERBOARD] | kinds[MEMORY], profile)
    text = sanitize_description(F.col("description"))
    offers = offers.select(
        "name",
        "price_final",
        extract_socket(text, profile).alias("socket"),
        extract_memory_type(text, profile).alias("memory_type"),
    )
    has_socket, has_memory = ~F.col("socket").isin(NO_SOCKETS), F.col("memory_type") != ""

    def cheapest(kind: str, fits: Column, keys: list[str], alias: str) -> DataFrame:
        return offers.where(kinds[kind] & fits).groupBy(*keys).agg(F.min(F.struct("price_final", "name")).alias(alias))

    boards = cheapest(MOTHERBOARD, has_socket & has_memory, ["socket", "memory_type"], "motherboard")
    processors = cheapest(PROCESSOR, has_socket, ["socket"], "processor")
    memory = cheapest(MEMORY, has_memory, ["memory_type"], "memory")
    parts = ["processor", "motherboard", "memory"]
    total = sum((F.col(f"{part}.price_final").cast("double") for part in parts), F.lit(0.0))
    return boards.join(processors, "socket").join(memory, "memory_type").select(
        "socket", "memory_type", *[F.col(f"{part}.name").alias(part) for part in parts], total.alias("total_price")
    )


def best_value_parts(raw: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Memory and SSD offers that no other of their type beats in both capacity and price.

    A comma between two digits is a decimal comma here, so '1,92 ТБ' is 1966 GB.  Offers are
    reduced to the lowest price per capacity; one stays if it is cheaper than all with more
    capacity.  Different names with the same capacity and price all stay.
    """
    category = extract_category(F.col("name"), profile)
    offers = current_offers(raw, category.isin(MEMORY, SSD), profile)
    text = sanitize_description(F.regexp_replace("description", "(?<=[0-9]),(?=[0-9])", "."))
    capacity = capacity_gb(extract_capacity_value(text, profile), extract_capacity_unit(text, profile))
    kind = ["category", "memory_type"]
    offers = offers.select(
        category.alias("category"), extract_memory_type(text, profile).alias("memory_type"), capacity.alias("capacity_gb"), "price_final", "name"
    ).where("capacity_gb is not null")
    lowest = offers.groupBy(*kind, "capacity_gb").agg(F.min("price_final").alias("price_final"))
    larger = Window.partitionBy(*kind).orderBy(F.desc("capacity_gb")).rowsBetween(Window.unboundedPreceding, -1)
    rival = F.min("price_final").over(larger)
    unbeaten = lowest.withColumn("rival", rival).where("rival is null or price_final < rival").drop("rival")
    return offers.join(unbeaten, [*kind, "capacity_gb", "price_final"]).distinct()
