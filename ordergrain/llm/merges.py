"""Rank-synchronous byte-pair merging of many pre-tokens at once.

Pre-tokens are held as one ragged array of symbols.  In each round every sequence applies its own
lowest-rank pair, all sequences at once, until no pair is left.  In these vocabularies a pair
always ranks behind the pairs that made its halves, so merging all equal pairs of a sequence in
one round gives what merging them one by one gives.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from ordergrain.llm.pretokens import Pretokens, split_pretokens
from ordergrain.llm.text_arrays import ragged_index

NO_RANK = np.iinfo(np.int32).max
KEPT_WORDS = 1_500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairTable:
    """Finds the rank of many pairs at once: a hash table, and a second one for keys that clash."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        rank = np.arange(len(keys), dtype=np.int32)
        self.first, self.factor = np.zeros(1 << 20, np.int32), np.uint64(0x9E3779B97F4A7C15)
        self.first[self._slots(keys, self.factor)] = rank
        rest = rank[self.first[self._slots(keys, self.factor)] != rank]
        for odd in range(3, 1 << 20, 2):
            self.second, self.other = np.zeros(1 << 20, np.int32), np.uint64(0xD6E8FEB86659FD93 * odd % (1 << 64))
            self.second[self._slots(keys[rest], self.other)] = rest
            if (self.second[self._slots(keys[rest], self.other)] == rest).all():
                break

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.astype(np.uint64) * factor) >> np.uint64(44)).astype(np.int64)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        found = self.first[self._slots(keys, self.factor)]
        missed = np.flatnonzero(self.keys[found] != keys)
        again = self.second[self._slots(keys[missed], self.other)]
        found[missed] = np.where(self.keys[again] == keys[missed], again, NO_RANK)
        return found


class PairMerges:
    """The merges of a ``tokenizers`` byte-pair file, and what the latest pre-tokens merge into."""

    def __init__(self, file_text: str) -> None:
        parts = json.loads(file_text)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("a byte-pair vocabulary that is applied merge by merge is needed")
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.word_ends = bool(suffix)
        self.inner = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in byte_letters()], np.int64)
        self.size = max(vocabulary.values()) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.table = PairTable(np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64))
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pre-tokens, sorted
        self.begins, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16 if self.size <= 1 << 16 else np.uint32)

    def merged(self, words: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another and the ids of each; ``sizes`` are the words' bytes, none 0."""
        data = np.frombuffer(words, np.uint8)
        symbols, place = self.inner[data], np.arange(len(data))
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        result, stays, owners = symbols.copy(), np.ones(len(data), bool), owner
        while len(symbols) > 1:
            rank = self.table.ranks(symbols[:-1] * self.size + symbols[1:])
            rank[owner[1:] != owner[:-1]] = NO_RANK
            heads = np.flatnonzero(np.r_[True, owner[1:-1] != owner[:-2]])
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.r_[heads, len(rank)]))
            picked = np.flatnonzero((rank == lowest) & (rank != NO_RANK))
            if not len(picked):
                break
            # of pairs that overlap ("aaa"), every second one merges, from the left
            run = np.r_[0, np.cumsum(np.diff(picked) != 1)]
            first = np.flatnonzero(np.r_[True, np.diff(run) != 0])
            picked = picked[(np.arange(len(picked)) - first[run]) % 2 == 0]
            symbols[picked] = self.made[rank[picked]]
            result[place[picked]] = symbols[picked]
            stays[place[picked + 1]] = False
            live = np.zeros(len(sizes), bool)
            live[owner[picked]] = True
            keep = live[owner]
            keep[picked + 1] = False
            symbols, owner, place = symbols[keep], owner[keep], place[keep]
        return result[stays], np.bincount(owners[stays], minlength=len(sizes))

    def look_up(self, tokens: Pretokens) -> np.ndarray:
        """For each pre-token, where ``begins`` and ``counts`` tell its ids; each distinct one is merged once."""
        kinds, first, which = tokens.distinct()
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = np.ones(len(kinds), bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, kinds), len(self.known) - 1)] != kinds
        if new.any():
            ids, counts = self.merged(*tokens.utf8(first[new]))
            at = np.searchsorted(self.known, kinds[new])
            self.known = np.insert(self.known, at, kinds[new])
            self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at, counts)
            self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        return np.searchsorted(self.known, kinds)[which]

    def _parts(self, texts: list[str], special: bool = True) -> tuple[list[str], np.ndarray, list[int]]:
        """The texts cut at special strings, the text of each part, and the special id after it (or -1)."""
        parts, owner, after = [], [], []
        for i, text in enumerate(texts):
            found = self.special_pattern.split(text) if special and any(s in text for s in self.special) else [text]
            parts += found[::2]
            owner += [i] * len(found[::2])
            after += [*[self.special[s] for s in found[1::2]], -1]
        return parts, np.array(owner, np.int64), after

    def count(self, texts: list[str], normalized: Callable[[str], str] = str) -> np.ndarray:
        """Number of ids of each text; a special string in a text is one."""
        parts, owner, after = self._parts(texts)
        tokens = split_pretokens([normalized(part) for part in parts], keep_spaces=not self.word_ends)
        which = self.look_up(tokens)
        total = np.r_[0, np.cumsum(self.counts[which], dtype=np.int64)]
        sizes = np.diff(total[tokens.before]) + (np.array(after, np.int64) >= 0)
        return np.bincount(owner, sizes, len(texts)).astype(np.int64)

    def encode(self, texts: list[str], end_id: int, normalized: Callable[[str], str] = str,
               special: bool = True) -> list[np.ndarray]:
        """Ids of each text, then ``end_id``; special strings are one id each, or (special=False) plain text."""
        parts, owner, after = self._parts(texts, special)
        tokens = split_pretokens([normalized(part) for part in parts], keep_spaces=not self.word_ends)
        which = self.look_up(tokens)
        sizes = self.counts[which].astype(np.int64)
        ids = self.ids[ragged_index(self.begins[which].astype(np.int64), sizes)].astype(np.uint32)
        ends = np.r_[0, np.cumsum(sizes)][tokens.before[1:]]
        ids = np.insert(ids, ends, np.where(np.array(after) < 0, end_id, after).astype(np.uint32))
        closing = (ends + np.arange(1, len(parts) + 1))[np.array(after) < 0]
        return np.split(ids, closing[:-1])


@lru_cache(2)
def pair_merges(file_text: str) -> PairMerges:
    """One instance for each file in a worker process."""
    return PairMerges(file_text)
