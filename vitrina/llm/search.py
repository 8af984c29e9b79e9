"""The best documents for each of many short queries, ranked by their shared words.

Only words of the queries matter to a score, besides a document's length.  Each document is
therefore reduced to its bag: the query words in it with their counts.  Documents with equal
bags and equal length class have equal scores for every query, so each such class is scored
once, and only the classes that win a place are expanded to documents, smallest ids first.

Scores are integers, so they do not depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.counting import sum_vectors
from vitrina.llm.wordarrays import LETTERS_AND_DIGITS, texts_of, words_of
from vitrina.session import stored

# Pairs of query and word that a task holds at once; more queries are searched in turns.
QUERY_WORDS = 1_000_000
_SCORES = 4_000_000
_LAST_ID = (1 << 63) - 1


class Queries:
    """Queries by number, and for every word the queries that hold it."""

    def __init__(self, pairs: pa.Table):
        item, word = pairs["item"].to_numpy(), pairs["word"].to_numpy().view(np.uint64)
        order = np.argsort(word, kind="stable")
        self.words, begins = np.unique(word[order], return_index=True)
        self.begins = np.append(begins, len(word))
        self.numbers, self.holders = np.unique(item[order], return_inverse=True)


def _item_words(items: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The distinct queries with a number each, and their distinct pairs (item, word)."""
    ids = items.select(F.col(id_col).alias("item_id")).distinct()
    numbered = stored(ids.withColumn("item", F.monotonically_increasing_id()), "queries")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                found = words_of(texts.lowered(), LETTERS_AND_DIGITS)
                rows = np.repeat(np.arange(len(texts)) + texts.first, np.diff(found.of))
                columns = [batch.column(0).take(pa.array(rows)), pa.array(found.hash.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["item", "word"])

    texts = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    texts = texts.join(numbered, texts["item_id"].eqNullSafe(numbered["item_id"])).select("item", "text")
    return numbered, stored(texts.mapInArrow(words, "item long, word long").distinct(), "query-words")


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its id, number of words, and the vocabulary words in it with their counts."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                found = words_of(texts.lowered(), LETTERS_AND_DIGITS)
                at = np.minimum(np.searchsorted(vocabulary, found.hash), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == found.hash) if len(vocabulary) else np.zeros(0, np.int64)
                text = np.searchsorted(found.of, known, "right") - 1
                pairs, counts = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                text, word = np.divmod(pairs, max(1, len(vocabulary)))
                bags = np.stack([word, counts], axis=1).astype(np.uint32)
                cuts = np.searchsorted(text, np.arange(len(texts) + 1))
                packed = [bags[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                columns = [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(found.of)), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "bag"])

    return stored(docs.mapInArrow(bags, "id long, n long, bag binary"), "bags")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of every entry of a column of bags."""
    rows = column.to_pylist()
    entries = np.frombuffer(b"".join(rows), np.uint32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(rows)), [len(r) // 8 for r in rows]), entries[:, 0], entries[:, 1]


def _word_weights(bags: DataFrame, n_words: int, n_docs: int) -> np.ndarray:
    """1000 times the logarithm of each word's rarity, rounded down."""

    def holders(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[1], minlength=n_words)
        return {"documents": total}

    held = sum_vectors(bags.select("bag"), holders).get("documents", np.zeros(n_words, np.int64))
    return np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Which candidates are among the best ``k`` of their query."""
    order = np.lexsort((first, -score, item))
    begins = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < k]


def _best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of each task for every query: item, score, first_id."""
    n_items = len(queries.numbers)

    def scores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        step = max(1, _SCORES // n_items)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            row, word, count = _unpacked(part.column(2))
            length = part.column(0).to_numpy()[row]
            gain = weights[word] * (1_000_000_000 * count // (1000 * count + 20 * length))
            held = queries.begins[word + 1] - queries.begins[word]
            entry = np.repeat(np.arange(len(word)), held)
            nth = np.arange(len(entry)) - np.repeat(np.cumsum(held) - held, held)
            item = queries.holders[queries.begins[word][entry] + nth]
            # Sums stay far below 2**53, so adding them as doubles is exact.
            total = np.bincount(row[entry] * n_items + item, gain[entry], part.num_rows * n_items).astype(np.int64)
            found = np.flatnonzero(total)
            yield found % n_items, total[found], part.column(1).to_numpy()[found // n_items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for found in scores(batch):
                joined = [np.concatenate(pair) for pair in zip(best, found)]
                keep = _best(*joined, k)
                best = [values[keep] for values in joined]
        columns = [queries.numbers[best[0]], best[1], best[2]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "score", "first_id"])

    return classes.select("length", "first_id", "bag").mapInArrow(run, "item long, score long, first_id long")


def _top(rows: DataFrame, group: str, order: list, k: int, rank: str = "rank") -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(rank) <= k)


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """item, rank, id and score of the best documents."""
    bags = _bags(docs, queries.words)
    n_docs, n_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = _word_weights(bags, len(queries.words), n_docs)
    length = F.expr(f"50 + (50 * n * {n_docs}L) div {max(1, n_words)}L")
    classed = bags.where("length(bag) > 0").select("id", length.alias("length"), "bag")

    # Spark groups by a hash of length and bag, and compares the bags themselves.
    classes = classed.groupBy("length", "bag").agg(F.min("id").alias("first_id"))
    # A document among the best k belongs to one of the best k classes, if classes of equal
    # score are ordered by their smallest id.
    best = _top(_best_classes(classes, queries, weights, k), "item", [F.desc("score"), F.asc("first_id")], k)
    best = stored(best.select("item", "score", "first_id"), "best-classes")

    winners = best.select("first_id").distinct()
    winning = classed.join(winners, F.col("id") == F.col("first_id")).select("length", "bag", "first_id").distinct()
    members = _top(classed.join(winning, ["length", "bag"]).select("first_id", "id"), "first_id", [F.asc("id")], k, "nth")
    return _top(best.join(members, "first_id"), "item", [F.desc("score"), F.asc("id")], k).select("item", "rank", "id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """For every item, the ``k`` documents with the highest scores above 0.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in
    lower case.  A word counts once per item, more the rarer it is, and more the oftener it
    stands in a document for its length.  Returns item_id, rank (from 1), doc_id and score;
    equal scores are ranked by ascending id.

    Null and empty texts hold no words.  Items that share an id are one item with the words of
    all; repeated documents are ranked one by one, a null id after all others.
    """
    numbered, pairs = _item_words(items, item_id_col, item_text_col)
    turns = 1 + pairs.count() // QUERY_WORDS
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)), F.col(text_col))
    found = None
    for turn in range(turns):
        own = pairs.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn)
        part = _search(rows, Queries(own.toArrow()), k)
        found = part if found is None else found.unionByName(part)
    id_ = F.when(F.col("id") != _LAST_ID, F.col("id"))
    return found.join(numbered, "item").select("item_id", "rank", id_.alias("doc_id"), "score")
