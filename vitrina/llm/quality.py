"""Quality grades by ordinal regression on hashed text features.

A document's graded rating is modelled by a cumulative link: the probability of a grade of
at most k is the logistic function of threshold k less the document's value, and the value
is the sum of the weights of the features that occur in the text.  All thresholds share the
weights.  The expected grade and the probability of the best grade select documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.wordarrays import BLANK_SEPARATED, LETTERS_AND_DIGITS, hash_text, texts_of, words_of

FEATURES = 1 << 18
_MARKS = BLANK_SEPARATED & ~LETTERS_AND_DIGITS


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and ascending thresholds; ``len(thresholds) + 1`` grades from 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, values: np.ndarray) -> np.ndarray:
        """Per value, the probabilities of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -50, 50)))


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the distinct feature numbers: words, runs of marks, its size and how repetitive it is."""
    shares = {k: [hash_text(f"{k} {i}") for i in range(64)] for k in ("repeated", "marks", "size")}
    for texts in texts_of(column):
        texts = texts.lowered()
        words, marks = words_of(texts, LETTERS_AND_DIGITS), words_of(texts, _MARKS)
        for a, b, c, d in zip(words.of[:-1], words.of[1:], marks.of[:-1], marks.of[1:]):
            own = words.hash[a:b]
            repeated = (own[1:] == own[:-1]).mean() if b - a > 1 else 0
            extra = [
                shares["repeated"][int(10 * repeated)],
                shares["marks"][min(10, int(5 * (d - c) / (b - a + 1)))],
                shares["size"][int(b - a).bit_length()],
            ]
            found = np.concatenate((own, marks.hash[c:d] + np.uint64(1), np.array(extra, np.uint64)))
            yield np.unique((found >> np.uint64(20)) & np.uint64(FEATURES - 1)).astype(np.int32)


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 2.0, rounds: int = 150) -> GradeModel:
    """Maximum penalised likelihood by gradient steps with a rate per weight.

    Features that occur in fewer than three rows keep weight 0.  Without rows every grade
    is equally likely.
    """
    thresholds = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1.0))
    weights = np.zeros(FEATURES)
    if not rows:
        return GradeModel(weights, thresholds)
    index = np.concatenate(rows)
    kept = np.bincount(index, minlength=FEATURES)[index] >= 3
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[kept]
    index = index[kept]
    n, moved, shifted = len(rows), np.zeros(FEATURES), np.zeros(n_grades - 1)
    for _ in range(rounds):
        values = np.bincount(of, weights[index], minlength=n)
        edges = np.concatenate(
            (np.zeros((n, 1)), 1 / (1 + np.exp(np.clip(values[:, None] - thresholds, -50, 50))), np.ones((n, 1))), axis=1
        )  # probability of a grade below 0, at most 0, at most 1, ...
        low, high = edges[np.arange(n), grades], edges[np.arange(n), grades + 1]
        inside = np.maximum(high - low, 1e-12)
        slope = (high * (1 - high) - low * (1 - low)) / inside  # of the loss by the value
        by_weight = np.bincount(index, slope[of], minlength=FEATURES) + penalty * weights
        by_threshold = np.array(
            [
                ((grades == k + 1) * low * (1 - low) / inside - (grades == k) * high * (1 - high) / inside).sum()
                for k in range(n_grades - 1)
            ]
        )
        moved += by_weight**2
        shifted += by_threshold**2
        weights = weights - 0.3 * by_weight / np.sqrt(moved + 1e-9)
        thresholds = np.sort(thresholds - 0.3 * by_threshold / np.sqrt(shifted + 1e-9))
    return GradeModel(weights.astype(np.float32), thresholds)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2 from 0/1 labels: one point for ``quality`` and one for not being ``toxic``."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def train_grades(
    docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000
) -> GradeModel:
    """Fit the model on at most ``max_rows`` rated documents, taken in order of their id's hash.

    ``ratings`` has the id and an integer ``grade`` from 0; rows with a null are left out.
    The sample's feature numbers come to the driver, so ``max_rows`` bounds its memory.
    """
    rated = ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull()).select(id_col, "grade")
    sample = rated.orderBy(F.xxhash64(id_col), id_col, "grade").limit(max_rows)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in text_features(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"grade": batch.column(0), "features": pa.array(found, pa.binary())})

    # The sample is bounded by max_rows, so it can go to every task.
    rows = (
        docs.select(id_col, text_col)
        .join(F.broadcast(sample), id_col)
        .select("grade", text_col)
        .mapInArrow(featured, "grade int, features binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.grade, bytes(r.features)))
    return fit_grades([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], int), n_grades)


def score_grades(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, the probability of the best grade.

    A null text is scored as an empty one.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("expected_grade", "top_probability")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            values = np.array([shared.value.weights[x].sum() for x in text_features(column)], float)
            reached = shared.value.at_least(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(reached.sum(axis=1)), pa.array(reached[:, -1])],
                names=[*batch.schema.names, "expected_grade", "top_probability"],
            )

    return kept.mapInArrow(scored, f"{fields}, expected_grade double, top_probability double")
