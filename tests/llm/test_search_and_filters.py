"""Ranked search, the filter audit and shared lines against plain-Python versions.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from vitrina.llm import filteraudit, linededup, search
from vitrina.llm.perfecthash import PerfectHash

SCHEMA = "doc_id long, text string, source string, id long, line long, bag string, failed int, first boolean"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _frame(spark, rows):
    """Documents from (id, text, source), with extra columns named like the operators' own."""
    return spark.createDataFrame([(*row, 1, 2, "x", 3, True) for row in rows], SCHEMA).repartition(3)


def _documents():
    rng = random.Random(8)
    lexicon = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(60)] + ["The", "THE", "x1", "İß"]
    footer, menu = "  All rights are kept by the makers. ", "Start | News | About us | Find"

    def line(n):
        return " ".join(rng.choices(lexicon, k=n)) + rng.choice(["", ".", " #1"])

    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "İ" * 19, "a"), (5, "é" * 20, "b"), (6, "É" * 20, "b")]
    for i in range(10, 70):
        lines = [line(rng.randint(1, 30)) for _ in range(rng.randint(1, 12))]
        if i % 3:
            lines.insert(rng.randint(0, len(lines)), footer if i % 2 else footer.upper().strip())
        if i % 7 == 0:
            lines += [menu, "é" * 20, menu, ""]
        rows.append((i, "\n".join(lines), rng.choice(["a", "b", None])))
    rows += [(70 + i, rows[10 + i % 3][1], "a") for i in range(12)]
    rows.append((90, "\n".join(line(40) for _ in range(2000)), "long"))
    return rows


DOCUMENTS = _documents()


def _brute_search(docs, items, k):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, *_ in docs]
    n_docs = sum(1 for _, b in bags if b)
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(term for _, b in bags for term in b)
    found = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // max(1, total)
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 20 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("turns", [1, 3])
def test_ranked_search(spark, monkeypatch, turns):
    texts = [t for _, t, _ in DOCUMENTS if t]
    items = [(1, texts[8][:60]), (2, "the The é nowhere"), (3, None), (4, "nowhere"), (5, texts[20][:300]), (None, "x1 a b c")]
    pairs = sum(len(set(TERM.findall((t or "").translate(LOWER)))) for _, t in items)
    monkeypatch.setattr(search, "QUERY_WORDS", pairs if turns == 1 else pairs // 3 + 1)
    monkeypatch.setattr(search, "_SCORES", 40)
    found = search.rank_documents(_frame(spark, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda row: (row[0] or 0, row[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(_brute_search(DOCUMENTS, items, 7), key=key)


def test_ranked_search_of_repeated_and_missing_rows(spark):
    docs = _frame(spark, [(2, "a b", ""), (2, "a b", ""), (None, "a b", ""), (1, "b", ""), (7, "c", "")])
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A!")], "item_id long, text string")
    assert [r.doc_id for r in search.rank_documents(docs, items).orderBy("rank").collect()] == [2, 2, None]
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []


def _brute_audit(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails, parts = {}, defaultdict(list)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            name
            for name, hit in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first[text] < i,
            }.items()
            if hit
        }
        parts[part or ""].append(i)
    rows, shares = [], Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                removed = failing & left
                redundant = failing - left
                left -= removed
                shares[part, name] += len(removed)
                alone = sum(fails[i] == {name} for i in ids)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                rows.append([part, "".join(order), step, len(left), len(removed), len(redundant), alone, *lost])
    return sorted((*row, shares[row[0], row[1][row[2] - 1]]) for row in rows)


def test_filter_audit(spark):
    rng = random.Random(2)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in DOCUMENTS if i % 4}
    table = spark.createDataFrame([(i, *own) for i, own in labels.items()], "doc_id long, quality int, toxic int")
    found = filteraudit.audit_filters(_frame(spark, DOCUMENTS), table)
    expected = _brute_audit(DOCUMENTS, labels)
    assert len(expected) == 600 * len({s or "" for *_, s in DOCUMENTS})
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert filteraudit.audit_filters(_frame(spark, DOCUMENTS).limit(0), table).collect() == []


def test_filter_audit_of_rows_without_id(spark):
    docs = _frame(spark, [(None, "a", "s"), (None, "a", "s"), (1, "b", "s"), (1, "b", "s"), (None, "b", "s")])
    copies = filteraudit.failed_filters(docs).where("failed >= 16").collect()
    assert len(copies) == 1  # the text "b" without an id


@pytest.mark.parametrize("n", [2, 3, 5])
def test_least_squares_gives_shapley_values(n):
    rng = random.Random(n)
    removed = [0] + [rng.randint(0, 99) for _ in range(2**n - 1)]
    for i, weights in enumerate(filteraudit.shapley_weights(n)):
        gains = []
        for order in permutations(range(n)):
            before = sum(1 << j for j in order[: order.index(i)])
            gains.append(removed[before | 1 << i] - removed[before])
        assert sum(w * r for w, r in zip(weights, removed)) * len(gains) == sum(gains)


def _brute_lines(docs):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = []
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


@pytest.mark.parametrize("piece,shard", [(100_000, 50_000), (40, 15)])
def test_shared_lines(spark, monkeypatch, piece, shard):
    monkeypatch.setattr(linededup, "PIECE_LINES", piece)
    monkeypatch.setattr(linededup, "SHARD_LINES", shard)
    found = linededup.drop_shared_lines(_frame(spark, DOCUMENTS))
    expected = _brute_lines(DOCUMENTS)
    assert sum(row[2] for row in expected) > 50
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_shared_lines_of_repeated_and_missing_ids(spark):
    line = "a line of more than twenty characters"
    docs = _frame(spark, [(1, line, ""), (None, f"{line}\nb", ""), (5, line, ""), (5, f"c\n{line}", "")])
    found = {(r.doc_id, r.kept) for r in linededup.drop_shared_lines(docs).collect()}
    assert found == {(1, ""), (None, "b"), (5, line), (5, f"c\n{line}")}
    assert linededup.drop_shared_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_uses_every_place_once(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n).astype(np.uint64)
    keys[: n // 10] = keys[n // 10 : 2 * (n // 10)]  # told apart by their marks alone
    marks = np.arange(n).astype(np.uint32)
    places = PerfectHash.build(keys, marks)
    assert sorted(places.find(keys, marks)) == list(range(n))
    assert 64 * len(places.words) <= 5 * n + 1000
    others = places.find(rng.integers(0, 1 << 63, 100).astype(np.uint64), np.zeros(100, np.uint32))
    assert ((-1 <= others) & (others < max(1, n))).all()
