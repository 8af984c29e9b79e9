"""Languages of documents by mixture inference over letter trigrams.

Each language has smoothed trigram probabilities learned from all labelled training texts.
A document is a mixture: every word comes from one language.  Expectation-maximisation
estimates the document's language shares, and the set of languages is the one whose
likelihood, less a penalty for each language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.counting import sum_vectors
from vitrina.llm.wordarrays import LETTERS_AND_DIGITS, Texts, texts_of, words_of

TRIGRAMS = 1 << 16
UNKNOWN = "und"
_LETTERS = LETTERS_AND_DIGITS & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))


def _trigrams(texts: Texts) -> np.ndarray:
    """A code per byte for it and its two neighbours; everything but letters counts as a blank."""
    seen = np.where(_LETTERS[texts.data], texts.data, 32).astype(np.uint32)
    around = np.full(len(seen) + 2, 32, np.uint32)
    around[1:-1] = seen
    joined = (around[:-2] << np.uint32(16)) | (around[1:-1] << np.uint32(8)) | around[2:]
    return ((joined * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def trigram_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Trigram counts of every language over all documents; rows without a language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for texts in texts_of(batch.column(1)):
                texts = texts.lowered()
                codes = np.where(_LETTERS[texts.data], _trigrams(texts), -1)
                own = np.array(langs[texts.first : texts.first + len(texts)], object)
                of = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
                for lang in set(own):
                    kept = codes[(own == lang)[of] & (codes >= 0)]
                    sums[lang] = sums.get(lang, 0) + np.bincount(kept, minlength=TRIGRAMS)
        return sums

    return sum_vectors(docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col), count)


def language_shares(scores: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach.

    ``scores`` has a row per word and a column per language: the word's log-probability.
    """
    top = scores.max(axis=1, keepdims=True)
    given = np.exp(scores - top)
    shares = np.full(scores.shape[1], 1 / scores.shape[1])
    for _ in range(rounds):
        mixed = given @ shares
        new = shares * ((1 / mixed) @ given) / len(given)
        done = np.abs(new - shares).max() < 1e-4
        shares = new
        if done:
            break
    return shares, float(np.log(given @ shares).sum() + top.sum())


def chosen_languages(scores: np.ndarray, penalty: float = 2.0) -> dict[int, float]:
    """The languages of a document with their shares: the set with the best penalised likelihood.

    Sets grow in the order of the shares; each language costs ``penalty`` times the
    logarithm of the number of words.
    """
    shares, _ = language_shares(scores)
    order = np.argsort(-shares, kind="stable")
    best, found = -np.inf, {}
    for k in range(1, len(order) + 1):
        if k > 1 and shares[order[k - 1]] * len(scores) < 1:
            break
        own, likelihood = (np.ones(1), scores[:, order[0]].sum()) if k == 1 else language_shares(scores[:, order[:k]])
        value = likelihood - penalty * k * np.log(len(scores) + 1)
        if value <= best:
            break
        best, found = value, dict(zip(order[:k].tolist(), own.tolist()))
    return found


def identify_languages(
    docs: DataFrame, counts: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every document: doc_id, lang_pred, score and ``languages`` (name to share).

    ``lang_pred`` has the largest share, which is the score (0 to 1).  A text that is null
    or has no letter gives ``und`` with score 0 and no languages, as does every text if
    nothing was learned.  Repeated rows give repeated results.
    """
    names = sorted(counts)
    table = np.zeros((TRIGRAMS, len(names)), np.float32)
    for i, name in enumerate(names):
        table[:, i] = np.log((counts[name] + 0.1) / (counts[name].sum() + 0.1 * TRIGRAMS))
    table = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_pylist()
            preds, scores, shares = [], [], []
            for texts in texts_of(batch.column(1)):
                texts = texts.lowered()
                words = words_of(texts, _LETTERS)
                sums = np.zeros((len(texts.data) + 1, len(names)))
                np.cumsum(table.value[_trigrams(texts)], axis=0, dtype=np.float64, out=sums[1:])
                of_word = sums[words.end] - sums[words.start]
                for i, (a, b) in enumerate(zip(words.of[:-1], words.of[1:])):
                    known = b > a and names and lettered[texts.first + i]
                    found = chosen_languages(of_word[a:b]) if known else {}
                    best = max(found, key=found.get, default=None)
                    preds.append(UNKNOWN if best is None else names[best])
                    scores.append(0.0 if best is None else min(1.0, found[best]))
                    shares.append([(names[k], v) for k, v in found.items()])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "lang_pred": pa.array(preds, pa.string()),
                    "score": pa.array(scores, pa.float64()),
                    "languages": pa.array(shares, pa.map_(pa.string(), pa.float64())),
                }
            )

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col), lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string, double>"
    )
