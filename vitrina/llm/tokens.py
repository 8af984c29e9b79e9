"""Token ids of whole texts, encoding each distinct word once.

Both kinds of tokenizer files in use (byte-level merges, and merges with word ends) split a
text before a blank that leads a non-blank, and between a letter and a mark, before they
merge characters.  A text's ids are therefore the ids of these parts in order, and a worker
remembers the parts it has seen.  The name of a special token is a part of its own and gives
that token's id, as in the tokenizers library.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from vitrina.llm.wordarrays import BLANK_SEPARATED, LETTERS_AND_DIGITS, Texts, hash_spans

END_ID = 2
_MAX_KNOWN = 2_000_000

_codes = np.arange(256)
# First bytes of the non-ASCII blanks: before them, a blank belongs to the blanks that follow.
_MAY_LEAD_BLANK = np.isin(_codes, [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = ((_codes >= 0x41) & (_codes <= 0x5A)) | ((_codes >= 0x61) & (_codes <= 0x7A))
# An apostrophe may lead a shortened word such as 's.
_MARK = BLANK_SEPARATED & ~LETTERS_AND_DIGITS & ~_LETTER & (_codes != ord("'")) & (_codes > 0x20) & (_codes < 0x7F)

_encoders: dict[int, PartEncoder] = {}


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, for sending to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Slots:
    """A growing hash table from 64-bit keys to slots, looked up for whole arrays."""

    def __init__(self, bits: int = 16):
        self.bits, self.keys, self.used = bits, np.zeros(1 << bits, np.uint64), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for unknown ones."""
        mask = np.int64(len(self.keys) - 1)
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        there = self.keys[at]
        slots = np.where(there == keys, at, -1)
        open_ = np.flatnonzero((there != keys) & (there != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            there = self.keys[at[open_]]
            hit = there == keys[open_]
            slots[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit & (there != 0)]
        return slots

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Slots for distinct keys that are not in the table and for which there is room."""
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        open_ = np.arange(len(keys))
        while len(open_):
            free = self.keys[at[open_]] == 0
            self.keys[at[open_[free]]] = keys[open_[free]]
            open_ = open_[self.keys[at[open_]] != keys[open_]]
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
        self.used += len(keys)
        return at


class PartEncoder:
    """Encodes slices of texts with one tokenizer."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(model)
        names = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special, self.special_names = re.compile(b"|".join(map(re.escape, names))), names
        vocabulary = self.tokenizer.get_vocab()
        self.word_ends = any(token.endswith("</w>") for token in vocabulary)
        # Ids that end a word, or else those that begin one with its blank.
        self.edge = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.edge[[i for token, i in vocabulary.items() if (token.endswith("</w>") if self.word_ends else token[0] == "\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots, self.flat, self.filled = _Slots(), np.zeros(1 << 18, np.int32), 0
        self.begin, self.size = (np.zeros(len(self.slots.keys), np.int32) for _ in range(2))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end id after each text, and the bounds of each text's ids."""
        data, n = texts.data, len(texts.data)
        begins = np.zeros(n + 1, bool)
        if n > 1:
            word = BLANK_SEPARATED[data]
            begins[: n - 1] = ~word[:-1] & word[1:] & ~_MAY_LEAD_BLANK[data[1:]]
            begins[np.maximum(texts.bounds[1:] - 1, 0)] = False
            begins[1:n] |= _LETTER[data[:-1]] & _MARK[data[1:]]
            self._part_special(texts, begins)
        begins[texts.bounds] = True
        begins[n] = False
        start = np.flatnonzero(begins)
        end = np.append(start[1:], n) if len(start) else start
        keys = np.maximum(hash_spans(data, start, end), np.uint64(1))
        slots = self.slots.find(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            if self.slots.used + len(new) > _MAX_KNOWN and self.slots.used:
                self._forget()
                new = np.arange(len(keys))
            parts, first = np.unique(keys[new], return_index=True)
            self._learn(parts, data, start[new[first]], end[new[first]])
            slots = self.slots.find(keys)

        sizes = self.size[slots].astype(np.int64)
        upto = np.concatenate(([0], np.cumsum(sizes)))
        bounds = upto[np.searchsorted(start, texts.bounds)] + np.arange(len(texts) + 1)
        take = np.repeat(self.begin[slots] - upto[:-1], sizes) + np.arange(upto[-1])
        ids = np.full(bounds[-1], END_ID, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[bounds[1:] - 1] = False
        ids[inside] = self.flat[take]
        return ids, bounds

    def _part_special(self, texts: Texts, begins: np.ndarray) -> None:
        """Make each special token's name a part; blanks before it stay together, as at a text's end."""
        raw = texts.data.tobytes()
        if not any(name in raw for name in self.special_names):
            return
        bounds = texts.bounds.tolist()
        spans = [m.span() for a, b in zip(bounds, bounds[1:]) for m in self.special.finditer(raw, a, b)]
        for a, b in spans:
            begins[max(a - 1, 0) : b] = False
        for a, b in spans:
            begins[[a, b]] = True

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        while 2 * (self.slots.used + len(keys)) > len(self.slots.keys):
            old, kept = self.slots, np.flatnonzero(self.slots.keys)
            self.slots = _Slots(old.bits + 1)
            at = self.slots.add(old.keys[kept])
            begin, size = (np.zeros(len(self.slots.keys), np.int32) for _ in range(2))
            begin[at], size[at] = self.begin[kept], self.size[kept]
            self.begin, self.size = begin, size
        at = self.slots.add(keys)
        for i in range(0, len(keys), 2000):
            words = [data[a:b].tobytes().decode() for a, b in zip(start[i : i + 2000], end[i : i + 2000])]
            plain = np.array([w[0] == " " and w[1:].isalpha() for w in words])
            for own, encode in ((np.flatnonzero(plain), self._encode_joined), (np.flatnonzero(~plain), self._encode_each)):
                if len(own):
                    self._keep(at[i + own], *encode([words[k] for k in own.tolist()]))

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([x for own in found for x in own], self.flat.dtype), np.array([len(x) for x in found])

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of a blank and letters, which keep their ids in one text: about twice as fast."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, self.flat.dtype)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(words):  # a letter that the tokenizer's older tables don't know splits its word
            return self._encode_each(words)
        return ids, np.diff(edges + 1, prepend=0) if self.word_ends else np.diff(edges, append=len(ids))

    def _keep(self, at: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        while self.filled + len(ids) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.flat[self.filled : self.filled + len(ids)] = ids
        self.begin[at], self.size[at] = self.filled + np.cumsum(sizes) - sizes, sizes
        self.filled += len(ids)


def encoder(model: str) -> PartEncoder:
    """This worker's encoder for the tokenizer, kept between tasks."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PartEncoder(model)
    return _encoders[key]
