"""Every operator against a plain-Python version on small made-up documents.

The documents hold null, empty and blank texts, exact and near copies, a shared passage, one
long text, and extra columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrina.llm import decontamination, fingerprints, jaccard, language, licenses, packing, pitmanyor, quality, repeats, tokenfiles
from vitrina.llm.blocks import answered, bucket_cuts, exchange, packed, stored_by_block, text_blocks, texts_in, unpacked
from vitrina.llm.components import connected_components
from vitrina.llm.tokens import PartEncoder, default_tokenizer, tokenizer_json
from vitrina.llm.wordarrays import texts_of, words_of

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hash string, block long, shingle string, part int, lang string"


def _documents() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    lexicon = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choices(lexicon, k=n))

    base, passage = text(120), text(40)
    texts = [None, "", "  \n", "one", "One two", base, base, base.replace(base.split()[60], "changed"), base.upper()]
    texts += [f"{text(rng.randint(20, 80))}\n{passage} {text(10)}" for _ in range(6)]
    texts += [text(30_000), "ab" * 300, "日本語 テキスト ß İ"] + [text(rng.randint(1, 90)) for _ in range(20)]
    return list(enumerate(texts, 10))


DOCUMENTS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, "y", 2, "z") for i, t in DOCUMENTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode().lower())


def _shingles(text: str | None) -> set:
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (60, 70), (80, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_similar_documents(docs, no_docs):
    sets = {i: _shingles(t) for i, t in DOCUMENTS}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_components(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)
    assert jaccard.similarity_components(no_docs).collect() == []


def test_groups_open_only_for_similar_members(spark):
    # Made-up chain: neighbours are similar, the ends are not.
    words = [f"w{i}" for i in range(130)]
    rows = [(k, " ".join(words[6 * k : 6 * k + 60])) for k in range(10)]
    found = jaccard.similarity_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_many_near_copies_in_small_groups(spark, monkeypatch):
    # Made-up copies of two texts with a few words changed; about half of the pairs are similar.
    monkeypatch.setattr(jaccard, "_GROUP_SHINGLES", 500)
    monkeypatch.setattr(jaccard, "_ASKED_TOGETHER", 3)
    rng, rows = random.Random(5), []
    for k in range(120):
        words = [f"{'ab'[k % 2]}{i}" for i in range(80)]
        for at in rng.sample(range(80), rng.choice([1, 2, 3])):
            words[at] = f"x{rng.randrange(4)}"
        rows.append((k, " ".join(words)))
    sets, group = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        before = dict(group)
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        changed = before != group
    found = jaccard.similarity_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_words_learned_together(name):
    # Made-up texts with letters, marks and blanks that tokenizers split in different ways.
    texts = ["", "  a  b", "don't we'll", "abc123 def\tghi\n jkl", "naïve ﬁne x́y σας ΣΑΣ", "日本語 ｱｲｳ", "𞤀𞤁 ꟊꟋ ʰa ªb ⅷ", "</w> a</w> Ġa Ġ"]
    texts += ["<|endoftext|>", "a  <|endoftext|> b", "x<|endoftext|><|startoftext|> <|endoftext|>\n\n", "<|endof", "text|> <|ENDOFTEXT|>"]
    tokenizer = Tokenizer.from_file(default_tokenizer(name))
    ids, bounds = PartEncoder(tokenizer_json(default_tokenizer(name))).encode(next(texts_of(pa.array(texts))))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def _without_repeats(documents):
    seen, expected = set(), {}
    for i, text in documents:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        expected[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    return expected


def test_repeated_strings(docs, no_docs):
    expected = _without_repeats(DOCUMENTS)
    rows = repeats.remove_repeats(docs, with_text=True).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert sum(v[1] for v in expected.values()) > 1000
    assert repeats.remove_repeats(no_docs).collect() == []


def test_anchors_spread_over_the_buckets():
    text = np.random.default_rng(3).integers(97, 123, 50_000).astype(np.uint8)
    found = repeats.anchors(next(texts_of(pa.array([text.tobytes().decode()]))), 100)[0]
    assert np.diff(bucket_cuts(np.sort(found), 10)).max() < 0.15 * len(found)


def test_anchors_of_a_long_text_take_little_memory(monkeypatch):
    text = np.random.default_rng(4).integers(97, 123, 1_000_000).astype(np.uint8)
    texts = next(texts_of(pa.array([text[:400_000].tobytes().decode(), "short", text[400_000:].tobytes().decode()])))
    tracemalloc.start()
    found = repeats.anchors(texts, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(texts.data)
    for together in (1000, 10_000_000):  # wherever the text is cut, its anchors are the same
        monkeypatch.setattr(repeats, "_HASHED_TOGETHER", together)
        assert all((a == b).all() for a, b in zip(found, repeats.anchors(texts, 100), strict=True))


def test_a_line_between_different_texts_is_not_gathered(spark, monkeypatch):
    # Made-up pages that share a line of 60 bytes; every third also shares the text around it.
    rng = random.Random(8)
    around, line = "".join(rng.choices("abcdefgh ", k=90)), "".join(rng.choices("ijklmnop ", k=60))
    rows = []
    for i in range(240):
        own = ["".join(rng.choices("qrstuvwxyz ", k=150)) for _ in range(2)]
        rows.append((i, f"{own[0]}{around}{line}{own[1]}" if i % 3 == 0 else f"{own[0]}{line}{own[1]}"))
    monkeypatch.setattr(repeats, "_SORTED_TOGETHER", 40 * 168)
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 10_000)
    exchange = repeats.exchange

    def watched(blocks, send, combine, kinds, *more, **named):
        def bounded(keys, begins, values):
            if max(v.dtype.itemsize for v in values) > 8:
                assert np.diff(np.append(begins, len(keys))).max() <= 40
            return combine(keys, begins, values)

        return exchange(blocks, send, bounded, kinds, *more, **named)

    monkeypatch.setattr(repeats, "exchange", watched)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), with_text=True)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _without_repeats(rows)


@pytest.mark.parametrize("alphabet", [b"ab", b"a", b"abcdefgh", bytes(range(256))])
def test_suffix_order(alphabet):
    rng = random.Random(1)
    text = np.frombuffer(bytes(rng.choices(alphabet, k=900)), np.uint8).copy()
    text[300:420], text[600:680] = 97, text[:80]
    wanted = np.flatnonzero(np.random.default_rng(1).random(861) < 0.9)
    order = repeats.suffix_order(text, wanted, 40)
    strings = [text[i : i + 40].tobytes() for i in order]
    assert sorted(order.tolist()) == wanted.tolist() and strings == sorted(strings)


def test_language_model_scores(docs, no_docs):
    counts = Counter()
    for i, t in DOCUMENTS:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update([*_words(t), "end"])
    total = sum(counts.values())
    for r in pitmanyor.score_documents(docs).collect():
        tokens = [*_words(dict(DOCUMENTS)[r.doc_id]), "end"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert pitmanyor.score_documents(no_docs).collect() == []


def _sampled_one_by_one(documents, sweeps, skipped, discount=0.75, strength=1.0):
    """Average log10 score per document, moving a single customer at a time."""
    rng = random.Random(3)
    texts = {i: [b"<s>", *_words(t), b"</s>"] for i, t in documents}
    seen = [pair for i, w in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for pair in zip(w, w[1:])]
    uniform = 1 / (len({w for _, w in seen}) + 1)
    seats, customers, opened = {}, Counter(), Counter()  # table sizes by restaurant and word; None is the parent

    def probability(u, w):
        own = seats.get((u, w), [])
        above = uniform if u is None else probability(None, w)
        return (sum(own) - discount * len(own) + (strength + discount * opened[u]) * above) / (strength + customers[u])

    def add(u, w):
        own = seats.setdefault((u, w), [])
        new = (strength + discount * opened[u]) * (uniform if u is None else probability(None, w))
        k = rng.choices(range(len(own) + 1), [*(n - discount for n in own), new])[0]
        customers[u] += 1
        if k < len(own):
            own[k] += 1
            return
        own.append(1)
        opened[u] += 1
        if u is not None:
            add(None, w)

    def remove(u, w):
        own = seats[u, w]
        k = rng.choices(range(len(own)), own)[0]
        customers[u] -= 1
        own[k] -= 1
        if not own[k]:
            del own[k]
            opened[u] -= 1
            if u is not None:
                remove(None, w)

    for pair in seen:
        add(*pair)
    total = Counter()
    for sweep in range(sweeps):
        for pair in seen:
            remove(*pair)
            add(*pair)
        if sweep >= skipped:
            for pair in {pair for w in texts.values() for pair in zip(w, w[1:])}:
                total[pair] += probability(*pair) / (sweeps - skipped)
    return {i: sum(np.log10(total[pair]) for pair in zip(w, w[1:])) / (len(w) - 1) for i, w in texts.items()}


def test_scores_equal_those_of_customers_moved_one_by_one(spark):
    # Made-up texts of few words, so that contexts are frequent.
    rng = random.Random(4)
    after = {w: rng.choices("abcdefghijklmnopqrst", k=3) for w in "abcdefghijklmnopqrst"}
    rows = []
    for i in range(60):
        words = ["a"]
        while len(words) < 60:
            words.append(rng.choice(after[words[-1]]) if rng.random() < 0.9 else rng.choice("abcdefghijklmnopqrst"))
        rows.append((i, " ".join(words)))
    expected = _sampled_one_by_one(rows, 40, 10)
    found = {r.doc_id: r.score / r.n_tokens for r in pitmanyor.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    off = np.array([found[i] - expected[i] for i in expected])
    assert abs(off.mean()) < 0.004 and np.abs(off).max() < 0.02, (off.mean(), np.abs(off).max())


def test_seatings_follow_the_pull_of_the_parent():
    keys, customers = np.arange(1, 2001, dtype=np.uint64), np.full(2000, 20)
    few = pitmanyor.seated_tables(keys, customers, np.full(2000, 0.01), 0.5, 4)
    many = pitmanyor.seated_tables(keys, customers, np.full(2000, 100.0), 0.5, 4)
    assert 1 <= few.mean() < 1.5 and 15 < many.mean() <= 20
    assert (pitmanyor.seated_tables(keys, np.minimum(customers, 1), np.ones(2000), 0.5, 4) == 1).all()


def test_packed_sequences(docs, no_docs):
    path = default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    for i, text in DOCUMENTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert packing.pack_documents(no_docs, path).collect() == []


def test_patterns_place_every_piece_in_few_sequences():
    demand = {4: 40, 5: 80, 6: 40, 16: 9}  # fill 59 sequences without a gap
    patterns = packing.packing_patterns(demand, 16)
    placed = Counter()
    for counts, times in patterns:
        assert sum(size * n for size, n in counts.items()) <= 16
        placed.update({size: n * times for size, n in counts.items()})
    assert placed == demand
    assert sum(times for _, times in patterns) <= 61


def test_token_files(spark, docs, no_docs, scratch):
    path = default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for name, source, documents in (("some", docs, DOCUMENTS), ("none", no_docs, [])):
        tokenfiles.write_token_files(source, os.path.join(scratch, name), path)
        found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfiles.read_token_files(spark, os.path.join(scratch, name)).collect()}
        start = 0
        for i, text in documents:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
            assert found.pop(i) == (start, len(ids), zlib.crc32(ids))
            start += len(ids)
        assert found == {}


def test_parts_of_documents_read_from_token_files(spark, scratch):
    # Made-up texts that repeat themselves, one of them without an id.
    path = default_tokenizer("byte_bpe_50k.json")
    rows = [(None, "one two three " * 90), (4, ""), (4, "four five six seven " * 200), (9, None)]
    tokenfiles.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), os.path.join(scratch, "parts"), path)
    assert [r.doc_id for r in tokenfiles.read_token_files(spark, os.path.join(scratch, "parts")).orderBy("start").collect()] == [None, 4, 4, 9]
    found = []
    for shard in spark.read.parquet(os.path.join(scratch, "parts")).orderBy("part", "before").collect():
        found += [(i, shard.asDict(), k) for k, i in enumerate(shard.doc_ids)]
    for (i, text), (own, shard, k) in zip(rows, found, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert own == i and tokenfiles.read_document(shard, k).tolist() == ids
        for start, length in [(0, 1), (3, 50), (101, 7), (max(len(ids) - 2, 0), 9), (len(ids), 5), (5, 0)]:
            assert tokenfiles.read_document(shard, k, start, length).tolist() == ids[start : start + length]


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(2)
    ids, bounds = rng.integers(0, 6, 20_000).astype(np.uint32), np.array([0, 1, 500, 500 + 7000, 20_000])
    symbols, at, rules = tokenfiles.compress_ids(ids, bounds)
    assert len(symbols) < 0.6 * len(ids) and (tokenfiles.expand_symbols(symbols, rules) == ids).all()
    for a, b, c, d in zip(at[:-1], at[1:], bounds[:-1], bounds[1:]):
        assert (tokenfiles.expand_symbols(symbols[a:b], rules) == ids[c:d]).all()
    pairs = Counter(pair for a, b in zip(at, at[1:]) for pair in zip(symbols[a : b - 1].tolist(), symbols[a + 1 : b].tolist()))
    assert max(pairs.values()) < 24
    sizes = tokenfiles.expansion_lengths(rules)
    assert all(len(tokenfiles.expand_symbols(np.array([tokenfiles.FIRST_SYMBOL + i], np.uint32), rules)) == n for i, n in enumerate(sizes[:200]))


def test_fingerprints_of_edited_documents(docs, no_docs):
    rows = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs, min_idf=0.0).collect()}
    texts = [t or "" for _, t in DOCUMENTS]
    for (i, _), own, after in zip(DOCUMENTS, texts, texts[1:] + texts[:1]):
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        r = rows.pop(i)
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) or own != edited
    assert rows == {} and fingerprints.edit_sensitivity(no_docs).collect() == []


def test_contained_items(spark, docs, no_docs):
    by_id = dict(DOCUMENTS)
    long = by_id[25].split()
    # Made-up items: a passage, one with a changed end, a short one, one that is nowhere, and empty ones.
    texts = [" ".join(long[500:540]), " ".join([*long[900:935], "no", "such"]), "one two", "never seen words stand in here", "", None]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_contamination(docs, items).collect()}
    assert found.pop((25, 0)) == 1.0 and 0.75 <= found.pop((25, 1)) < 1 and found == {(14, 2): 1.0}
    assert decontamination.find_contamination(no_docs, items).collect() == []
    assert decontamination.find_contamination(docs, items.limit(0)).collect() == []


def test_contained_items_equal_those_of_every_pair_compared(spark, monkeypatch):
    # Made-up items of all sizes, copied into documents with some words changed.
    rng = random.Random(6)
    lexicon = [f"w{i}" for i in range(60)]
    items = [(n, " ".join(rng.choices(lexicon, k=n))) for n in [*range(1, 40), 90, 200]] + [(None, "a b c d e f g"), (5, "a b c d e f h")]
    rows = [(None, "x A b, c d e f g! y"), (7, None), (8, "."), (900, "nothing"), (900, "z a b c d e f h")]
    for i in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(lexicon)
        rows.append((i + 10, " ".join([*rng.choices(lexicon, k=rng.randrange(30)), *words, *rng.choices(lexicon, k=9)])))
    expected = {}
    for d, text in rows:
        own = re.findall("[a-z0-9]+", (text or "").lower())
        for i, item in items:
            w = item.split()
            k = min(5, len(w))
            sought = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)}
            share = len(sought & {tuple(own[a : a + k]) for a in range(len(own))}) / len(sought)
            if share >= 0.75:
                expected[d, i] = max(share, expected.get((d, i), 0))
    assert len(expected) > 100 and (None, None) in expected and any(v < 1 for v in expected.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for broadcast_rows in (1_000_000, 0):
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
        found = decontamination.find_contamination(docs, wanted).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in found} == pytest.approx(expected) and len(found) == len(expected)


def test_license_notices(spark, no_docs):
    # Made-up texts around licence wording.
    texts = [
        None, "nothing here", "Under the MIT License, or the Apache-License. MIT license!",
        "x y Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    assert [(rows[i].n_words, rows[i].n_base, rows[i].base_labels, rows[i].labels) for i in range(4)] == [
        (0, 0, "", ""), (2, 0, "", ""), (10, 3, "apache,mit", "apache,mit"), (22, 0, "", "mit"),
    ]
    assert (rows[2].first_word, rows[2].last_word, rows[1].first_word) == (2, 8, None)
    assert rows[3].spans[0].start == 2 and 0.6 <= rows[3].score < 1
    assert licenses.scan_licenses(no_docs).collect() == []


def test_matching_statistics_equal_those_of_every_run_sought():
    # Made-up templates of few words, so that runs branch and repeat.
    rng = random.Random(7)
    templates = [("x", " ".join(rng.choices("abcd", k=n))) for n in (30, 12, 12, 5)]
    automaton = licenses.LicenseAutomaton(templates, {"a b": "y"})
    number = {int(n): w for w, n in zip("abcd", automaton.numbered(licenses.words_of(next(texts_of(pa.array(["a b c d"]))), licenses.LETTERS_AND_DIGITS).hash))}
    occurring = {t[a:b] for t in [text.split() for _, text in templates] for t in [tuple(t)] for a in range(len(t)) for b in range(a + 1, len(t) + 1)} | {("a", "b")}
    for _ in range(30):
        numbers = rng.choices(list(number), k=60)
        words = tuple(number[n] for n in numbers)
        longest = [max(k for k in range(1, i + 1) if words[i - k : i] in occurring) for i in range(1, 61)]
        expected = [(i + 1 - n, n) for i, n in enumerate(longest) if i == 59 or longest[i + 1] <= n]
        runs, named = automaton.matches(numbers, 0)
        assert [(start, size) for start, size, _ in runs] == expected
        assert [at for at, _ in named] == [i for i in range(59) if words[i : i + 2] == ("a", "b")]


def test_every_licence_paragraph_is_known_by_its_own_label(spark):
    # Made-up source headers: each template as a comment, a word dropped, between other words.
    known = licenses.TEMPLATES + licenses.PARAGRAPHS
    texts = []
    for _, text in known:
        words = text.upper().split()
        if len(words) > 12:
            del words[len(words) // 2]
        texts.append("int main;\n * " + "\n * ".join(" ".join(words[a : a + 9]) for a in range(0, len(words), 9)) + "\n */ return")
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: label for i, (label, _) in enumerate(known)}


def test_languages_of_held_out_documents(spark, sf001, no_docs):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    counts = language.trigram_counts(documents.where("doc_id % 2 = 0"))
    found = language.identify_languages(documents.where("doc_id % 2 = 1"), counts).join(documents, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.where("lang is not null").count()
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, counts).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language.identify_languages(documents, {}).collect()} == {"und"}
    assert language.trigram_counts(no_docs) == {}


def test_quality_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    grades = quality.label_grades(spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")))
    model = quality.train_grades(documents, grades.where("doc_id % 2 = 0"), 3)
    scored = quality.score_grades(documents, model).join(grades.where("doc_id % 2 = 1"), "doc_id")
    right = scored.where("(top_probability >= 0.5) = (grade = 2)").count()
    assert right > 0.9 * scored.count()
    untrained = quality.train_grades(documents, grades.limit(0), 3)
    assert quality.score_grades(documents.limit(5), untrained).first().top_probability == pytest.approx(1 / 3)


def test_blocks_of_a_task_are_sent_together(spark):
    rows = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} common") for i in range(60)], "doc_id long, text string").coalesce(2)
    blocks = text_blocks(rows, block_bytes=40)

    def send(row):
        found = np.unique(words_of(texts_in(row)[1]).hash)
        return found, [np.ones(len(found)), found]

    def combine(keys, begins, values):
        times = np.diff(np.append(begins, len(keys)))
        return [np.repeat(times, times), values[1]]

    sent = exchange(blocks, send, combine, [np.uint8, np.uint64], 16, key_bytes=8)
    total, found = Counter(), []
    for row in blocks.join(sent, "block").collect():
        assert len(row.answers) == 1  # and not one per bucket
        keys, _ = send(row.asDict())
        total.update(keys.tolist())
        found.append((keys.tolist(), *(a.tolist() for a in answered(row.answers, [np.int64, np.uint64]))))
    assert len(found) > 20
    assert all(own == keys and times == [total[k] for k in keys] for keys, times, own in found)


def test_stored_blocks_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    rows = spark.range(1000).repartition(3, "id").withColumnRenamed("id", "block")
    stored = stored_by_block(rows, "numbers")
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left
    assert stored.count() == 1000


def test_small_numbers_take_little_room():
    numbers = np.random.default_rng(6).integers(0, 250, 10_000)
    assert len(packed(numbers)) < 1.05 * len(numbers)
    for kind in (bool, np.uint8, np.int32, np.uint64, "V168"):
        for own in (np.zeros(0, kind), np.arange(16_800, dtype=np.uint8).view(kind) if kind is not bool else numbers > 9):
            assert unpacked(packed(own), kind).tobytes() == own.tobytes()
