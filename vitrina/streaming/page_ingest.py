"""Streaming page ingestion with the pagination rule kept as per-category state.

Pages arrive in fetch order, in any batch sizes, and a category's pages may arrive out
of page order.  Page ``p`` is kept when page 1 is ok, ``p`` is ok and no page below it is
empty, so a page can be released as soon as page 1 is ok and every page below it has
arrived without an empty one.  Pages that wait on a gap stay in the state of their
(crawl, category) group.

A group is closed only by an explicit end marker: a page row with the crawl and category and
a null page number, written once no further page of them will come.  A missing page number
then counts as an error page, and the waiting pages are released.  No elapsed time closes a
group, so pages may arrive hours late.

The state holds one entry per page: its outcome and, while it waits, its records.  A new page
adds its own entry and reads those that it releases; the other waiting ones are not touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vitrina import schemas
from vitrina.functions.cards import card_available, card_description, card_name, card_price, card_sale_price
from vitrina.functions.timing import epoch_second
from vitrina.operators.pages import extract_cards, with_outcomes
from vitrina.profile import DEFAULT_PROFILE, ShopProfile

# The state store that keeps every entry of a map by itself.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _page_records(parsed: DataFrame, profile: ShopProfile) -> DataFrame:
    """One row per page or end marker: outcome and the page's records as a JSON array."""

    def record(c):
        return F.struct(
            epoch_second(F.col("fetched_at")).alias("timestamp"),
            F.lit(profile.source).alias("source"),
            card_name(c["title"]).alias("name"),
            card_price(c["price_old"], c["price_new"], c["price_actual"]).alias("price"),
            card_sale_price(c["price_old"], c["price_new"]).alias("price_with_off"),
            card_available(c["button"], profile).alias("available"),
            card_description(c["description"]).alias("description"),
        )

    paged = with_outcomes(parsed)
    records = F.when(F.col("outcome") == "ok", F.to_json(F.transform("cards", record), {"ignoreNullFields": "false"}))
    return paged.select("crawl_id", "category_id", "page", "outcome", records.alias("records"))


class PageGate(StatefulProcessor):
    """Lets the pages of a category through once the pagination rule keeps them.

    ``progress`` has the pages settled so far: ``through`` is the last page up to which all have
    arrived, and ``first_empty`` the lowest empty one (0 if none was seen).
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "through int, first_empty int")
        self.outcomes = handle.getMapState("outcomes", "page int", "outcome string")
        self.waiting = handle.getMapState("waiting", "page int", "records string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        through, first_empty = self.progress.get() if self.progress.exists() else (0, 0)
        closed = False
        for frame in rows:
            for page, outcome, records in zip(frame["page"], frame["outcome"], frame["records"]):
                if pd.isna(page):
                    closed = True
                    continue
                page = int(page)
                if self.outcomes.containsKey((page,)):
                    continue
                self.outcomes.updateValue((page,), (outcome,))
                if outcome == "ok" and not 0 < first_empty < page:
                    self.waiting.updateValue((page,), (records,))
                elif outcome == "empty":
                    first_empty = min(page, first_empty or page)

        released = []
        while self.outcomes.containsKey((through + 1,)):
            through += 1
            released += self._taken(through, first_empty)
        if closed:
            # What still waits stands after a gap.
            rest = sorted(page for (page,) in self.waiting.keys()) if self.waiting.exists() else []
            for page in rest:
                released += self._taken(page, first_empty)
            for state in (self.progress, self.outcomes, self.waiting):
                state.clear()
        else:
            self.progress.update((through, first_empty))
        if released:
            yield pd.DataFrame({"records": released})

    def _taken(self, page: int, first_empty: int) -> list[str]:
        """Take a page out of the waiting ones; its records if the rule keeps it."""
        if not self.waiting.containsKey((page,)):
            return []
        (records,) = self.waiting.getValue((page,))
        self.waiting.removeKey((page,))
        first_is_ok = self.outcomes.containsKey((1,)) and self.outcomes.getValue((1,))[0] == "ok"
        return [records] if first_is_ok and not 0 < first_empty < page else []

    def close(self) -> None:
        pass


def _ship_processor() -> None:
    """Send this module to Python workers by value, so workers need not import vitrina."""
    from pyspark import cloudpickle

    import vitrina.streaming.page_ingest as module

    cloudpickle.register_pickle_by_value(module)


def ingest_page_stream(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw records of kept pages from a stream of fetched pages (append output).

    The stream's session must use the RocksDB state store.
    """
    _ship_processor()
    per_page = _page_records(extract_cards(pages, profile), profile)
    kept = per_page.groupBy("crawl_id", "category_id").transformWithStateInPandas(
        PageGate(), "records string", outputMode="Append", timeMode="None"
    )
    records = F.from_json("records", f"array<{schemas.RAW.simpleString()}>")
    return kept.select(F.inline(records))


def stream_ingest_pages(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    checkpoint: str,
    profile: ShopProfile = DEFAULT_PROFILE,
    available_now: bool = True,
):
    """Ingest the Parquet page files arriving in ``pages_dir`` into a Parquet record table.

    End markers arrive in the same folder, as rows with a null page number.  The query runs in a
    session of its own, which uses the state store that it needs.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    pages = own.readStream.schema(schemas.PAGES).option("recursiveFileLookup", "true").parquet(pages_dir)
    writer = (
        ingest_page_stream(pages, profile)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
