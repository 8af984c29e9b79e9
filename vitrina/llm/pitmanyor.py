"""Language-model scores from a hierarchical Pitman-Yor model of word pairs.

Every word is a restaurant for the words that follow it, and all of them share one parent,
the restaurant of single words.  A restaurant's customers for a word sit at tables, and each
table is one customer of the parent.  Seatings are sampled in rounds: all customers are taken
out and seated again, each at a new table with the probability that the tables of the round
before give.  After the first rounds, the predictions of every round are averaged.

Counts of words and of pairs, and the tables of both levels, are exchanged by blocks; the
model grows with the corpus and is never in one place.  One block seats a pair's customers for
all; the others repeat its draws from the same state where they need them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.blocks import answered, exchange, packed, stored_blocks, stored_by_block, unpacked
from vitrina.llm.wordarrays import Texts, hash_text, mix, words_of

_BUCKET_BYTES = 3_000_000
# A block's words, pairs and rounds take many numbers per token, so blocks are smaller than elsewhere.
_BLOCK_BYTES = 4_000_000
# Pairs whose customers are seated side by side: few enough that their numbers stay in the processor's cache.
_SEATED_TOGETHER = 16384
# A blank cannot be part of a word, so these are no word's hashes.
_START, _END = (np.uint64(hash_text(f" {name}")) for name in ("start", "end"))
_TOKENS = "block long, doc_ids binary, sizes binary, known binary, number binary"
_PAIRS = "block long, context binary, word binary, customers binary"
# Per word: tables of its restaurant, its customers and tables in the parent, and whether this entry counts in sums.
_STATE = [np.uint32, np.uint32, np.uint32, np.uint8]
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
)


def held_out_ids(ids: np.ndarray, folds: int, fold: int) -> np.ndarray:
    """Which ids have the checksum remainder of the fold that is kept out of the training."""
    return np.array([zlib.crc32(str(i).encode()) % folds == fold for i in ids.tolist()], bool)


def seated_tables(keys: np.ndarray, customers: np.ndarray, pull: np.ndarray, discount: float, samples: int) -> np.ndarray:
    """Average number of tables of each dish over sampled seatings.

    ``pull`` is the weight of a new table: the parent's probability of the dish times the
    restaurant's readiness to open tables.  Random numbers come from ``keys``, so a repeated
    task gives the same result.  After the first 32 customers, they are seated in growing
    groups that share one probability.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    many = np.flatnonzero(customers > 1)
    many = many[np.argsort(-customers[many].astype(np.int64), kind="stable")]
    for at in range(0, len(many), _SEATED_TOGETHER):
        own = many[at : at + _SEATED_TOGETHER]
        tables[own] = _seated(keys[own], customers[own].astype(np.int64), np.maximum(pull[own], 1e-12), discount, samples)
    return tables


def _seated(keys: np.ndarray, sizes: np.ndarray, weight: np.ndarray, discount: float, samples: int) -> np.ndarray:
    """``seated_tables`` of dishes with at least two customers each, most customers first."""
    total, falling = np.zeros(len(sizes)), -sizes
    for sample in range(samples):
        own, seated, pulled = np.ones(len(sizes)), 1, weight
        while (active := int(np.searchsorted(falling, -seated, "left"))) > 0:
            group = max(1, seated // 32)
            # A further table takes weight from the old ones for all customers still to come, so it
            # is less likely the more there are; by how much depends on the result, hence the steps.
            here, pulled = seated - discount * own[:active], pulled[:active]
            for _ in range(6 if seated == 1 else 1):
                shift = pulled - discount * own[:active] - (1 + discount) / 2
                pulled = weight[:active] * _power((seated + 1 + shift) / (sizes[:active] + shift), discount)
            new = pulled / (pulled + here)
            drawn = mix(keys[:active] + np.uint64(seated * samples + sample)) >> np.uint64(11)
            own[:active] += np.floor(np.minimum(group, sizes[:active] - seated) * new + drawn / float(1 << 53))
            seated += group
        total += own
    return total / samples


def _power(x: np.ndarray, exponent: float) -> np.ndarray:
    """``x ** exponent``; for 3/4 by roots, which take half the time."""
    if exponent != 0.75:
        return x**exponent
    root = np.sqrt(x)
    return root * np.sqrt(root)


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    folds: int = 5,
    fold: int = 1,
    discount: float = 0.75,
    strength: float = 1.0,
    samples: int = 4,
    burn_in: int = 2,
) -> DataFrame:
    """Log10 probability of every text under the model and under smoothed word frequencies.

    Tokens are lower-cased blank-separated words and one end per document.  The model learns
    from all documents but those whose id's checksum leaves ``fold`` when divided by
    ``folds``.  Predictions are averaged over ``samples`` rounds of seating after ``burn_in``
    rounds (at least one), the first of which gives every pair one table.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score, score and perplexity (per token, of ``score``).  A null or
    empty text has its end only; repeated rows count repeatedly; an empty table gives no rows.
    """
    blocks = stored_blocks(docs, id_col, text_col, _BLOCK_BYTES, _tokenized, _TOKENS)
    size = blocks.agg(F.sum(F.length("known") + F.length("number"))).first()[0] or 0
    buckets = size // _BUCKET_BYTES + 1

    def tokens(row: dict) -> tuple:
        """Ids, token bounds, distinct words, each token's and its predecessor's number in them, and what is trained on."""
        ids, sizes = (np.frombuffer(row[name], np.int64) for name in ("doc_ids", "sizes"))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        known, number = unpacked(row["known"], np.uint64), unpacked(row["number"], np.int32)
        before = np.empty_like(number)
        before[1:] = number[:-1]
        before[bounds[:-1]] = np.searchsorted(known, _START)
        return ids, bounds, known, number, before, np.repeat(~held_out_ids(ids, folds, fold), sizes)

    def pairs(known: np.ndarray, number: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct pairs, a place where each occurs, and every token's number in them."""
        joined = mix(known * np.uint64(0xD6E8FEB86659FD93))[before] + known[number]
        keys, at = np.unique(mix(joined), return_inverse=True)
        place = np.empty(len(keys), np.int64)
        place[at] = np.arange(len(at))
        return keys, place, at

    def send_words(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        _, bounds, known, number, before, trained = tokens(row)
        counts = np.bincount(number[trained], minlength=len(known))
        counts[np.searchsorted(known, _START)] = trained[bounds[:-1]].sum()
        return known, [counts]

    def count_words(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        customers = np.add.reduceat(values[0].astype(np.int64), begins)
        owner = _owners(keys, begins)
        owner[keys == _START] *= 2  # not a token
        return [np.repeat(customers, np.diff(np.append(begins, len(keys)))), owner]

    words = exchange(blocks, send_words, count_words, [np.uint32], buckets, key_bytes=8)
    n_words, vocabulary = _sums(
        words, lambda found: (found[0][found[1] == 1].sum(), (found[0][found[1] == 1] > 0).sum()), [np.int64, np.uint8]
    )
    def send_pairs(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        _, _, known, number, before, trained = tokens(row)
        keys, _, at = pairs(known, number, before)
        return keys, [np.bincount(at[trained], minlength=len(keys))]

    def count_pairs(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        customers = np.add.reduceat(values[0].astype(np.int64), begins)
        return [np.repeat(customers, np.diff(np.append(begins, len(keys)))).astype(np.uint32), _owners(keys, begins)]

    counted = exchange(blocks, send_pairs, count_pairs, [np.uint32], 3 * buckets, key_bytes=7)
    vocabularies = blocks.select("block", "known")
    with_pairs = blocks.join(counted.withColumnRenamed("answers", "pairs"), "block")
    blocks = with_pairs.join(words.withColumnRenamed("answers", "words"), "block")

    def own_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                _, _, known, number, before, _ = tokens(row)
                keys, first, _ = pairs(known, number, before)
                customers, owned = answered(row["pairs"], [np.uint32, np.uint8])
                own = np.flatnonzero((owned == 1) & (customers > 0))
                own = own[np.lexsort((number[first[own]], before[first[own]]))]
                context, word = before[first[own]].astype(np.int32), number[first[own]].astype(np.int32)
                columns = [packed(x) for x in (context, word, customers[own])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), *(pa.array([c], pa.binary()) for c in columns)], names=_PAIRS.replace(",", "").split()[::2]
                )

    owned = vocabularies.join(stored_by_block(with_pairs.mapInArrow(own_pairs, _PAIRS), "pairs"), "block")

    def probabilities(state: list[np.ndarray], totals: tuple[float, float]) -> np.ndarray:
        """The parent's probability of every word."""
        _, customers, tables = (x.astype(float) for x in state)
        new = (strength + discount * totals[1]) / (vocabulary + 1)
        return (customers - discount * tables + new) / (strength + totals[0])

    def seat_pairs(
        turn: int, known: np.ndarray, context: np.ndarray, word: np.ndarray, customers: np.ndarray, state: list[np.ndarray], single: np.ndarray
    ) -> np.ndarray:
        """Tables of every pair in this round, given the state after the round before."""
        tables = np.minimum(customers, 1).astype(float)
        many = np.flatnonzero(customers > 1)
        context, word = context[many], word[many]
        keys = mix(mix(mix(known * np.uint64(0xD6E8FEB86659FD93))[context] + known[word]) + np.uint64(turn))
        pull = (strength + discount * state[0][context].astype(float)) * single[word]
        tables[many] = seated_tables(keys, customers[many], pull, discount, 1)
        return tables

    def seat_round(turn: int, before: DataFrame | None, totals: tuple[float, float]) -> DataFrame:
        """Seat all customers again: per word, the tables of its restaurant, and its customers and tables in the parent."""

        def send_tables(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
            kinds = {"known": np.uint64, "context": np.int32, "word": np.int32, "customers": np.uint32}
            known, context, word, customers = (unpacked(row[name], kind) for name, kind in kinds.items())
            if turn:
                state = answered(row["answers"], _STATE)[:3]
                tables = seat_pairs(turn, known, context, word, customers, state, probabilities(state, totals))
            else:
                tables = np.ones(len(customers))
            return known, [np.bincount(of, tables, minlength=len(known)) for of in (context, word)]

        def seat_words(keys: np.ndarray, begins: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
            opened, customers = (np.add.reduceat(v.astype(np.int64), begins) for v in values)
            pull = np.full(len(begins), (strength + discount * totals[1]) / (vocabulary + 1))
            tables = seated_tables(mix(keys[begins] + np.uint64(turn)), customers, pull, discount, 1)
            times = np.diff(np.append(begins, len(keys)))
            return [*(np.repeat(x, times).astype(np.uint32) for x in (opened, customers, tables)), _owners(keys, begins)]

        asked = owned if before is None else owned.join(before, "block")
        return exchange(asked, send_tables, seat_words, [np.uint32, np.uint32], buckets, key_bytes=8)

    state, totals, rounds = None, (0.0, vocabulary), []
    for turn in range(burn_in + samples):
        state = seat_round(turn, state, totals)
        totals = _sums(state, lambda found: ((found[1] * found[3]).sum(dtype=float), (found[2] * found[3]).sum(dtype=float)), _STATE)
        if turn >= burn_in - 1:
            blocks = blocks.join(state.withColumnRenamed("answers", f"round{turn}"), "block")
            rounds.append((turn, totals))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, bounds, known, number, before, _ = tokens(row)
                counts = answered(row["words"], [np.int64, np.uint8])[0]
                customers = answered(row["pairs"], [np.uint32, np.uint8])[0]
                _, first, at = pairs(known, number, before)
                context, word = before[first], number[first]
                own, state, single = np.zeros(len(first)), None, None
                for turn, totals in rounds:
                    if state:
                        tables = seat_pairs(turn, known, context, word, customers, state, single)
                        own += np.where(customers > 0, customers - discount * tables, 0)
                    state = answered(row[f"round{turn}"], _STATE)[:3]
                    single = probabilities(state, totals)
                    if turn >= burn_in:
                        own += (strength + discount * state[0][context]) * single[word]
                logs = np.log10(own / samples / (strength + counts[context]))[at]
                base = np.log10((counts + 0.5) / (n_words + 0.5 * (vocabulary + 1)))[number]
                sizes = np.diff(bounds)
                scores = np.add.reduceat(logs, bounds[:-1])
                columns = [
                    ids, held_out_ids(ids, folds, fold), sizes, np.add.reduceat((counts[number] > 0).astype(np.int64), bounds[:-1]),
                    np.full(len(ids), n_words, np.int64), np.add.reduceat(base, bounds[:-1]), scores, 10 ** (-scores / sizes),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _SCORES.split(", ")])

    return blocks.mapInArrow(score, _SCORES)


def _tokenized(ids: np.ndarray, texts: Texts) -> list[bytes]:
    """A block's ids, tokens per document, distinct words with the start, and every token's number in them."""
    words = words_of(texts.lowered())
    bounds = words.of + np.arange(len(words.of))
    hashes = np.full(bounds[-1], _END)
    inside = np.ones(len(hashes), bool)
    inside[bounds[1:] - 1] = False
    hashes[inside] = words.hash
    known, number = np.unique(np.concatenate((hashes, [_START])), return_inverse=True)
    return [ids.tobytes(), np.diff(bounds).tobytes(), packed(known), packed(number[:-1].astype(np.int32))]


def _owners(keys: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """1 for one entry of each key, so that sums over blocks count every key once."""
    owner = np.zeros(len(keys), np.uint8)
    owner[begins] = 1
    return owner


def _sums(answers: DataFrame, of_answers: Callable[[list[np.ndarray]], tuple], kinds: list[type]) -> tuple[float, float]:
    """Sums over all blocks of the two numbers that ``of_answers`` gives for a block's answers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(batch.schema.get_field_index("answers")):
                x, y = of_answers(answered(own.as_py(), kinds))
                yield pa.RecordBatch.from_pydict({"x": [float(x)], "y": [float(y)]})

    row = answers.mapInArrow(summed, "x double, y double").agg(F.sum("x"), F.sum("y")).first()
    return row[0] or 0.0, row[1] or 0.0
