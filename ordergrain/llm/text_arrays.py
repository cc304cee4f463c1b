"""Texts as flat numpy arrays: Arrow string columns as UTF-8 bytes, words and pre-tokens as hashes.

A column of texts is handled as one byte array plus the offset of each text.  Work goes block by
block (a few megabytes of whole texts), so memory follows the block and the longest text.
Hashes have 64 bits: equal strings have equal hashes, different ones differ but for a chance of about
one in 10^19 per pair.  Short spans are hashed as polynomials; there are long strings that all
such polynomials confuse, so long words and pre-tokens get a cryptographic hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 21
LONG_SPAN = 512
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after another, and the offsets of the texts (a null text is empty)."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] \
        if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` units each, at least one text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def ragged_index(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each span one after another."""
    shift = starts - np.r_[0, np.cumsum(sizes)[:-1]] if len(sizes) else starts
    return np.repeat(shift, sizes) + np.arange(sizes.sum())


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span; zero values add nothing."""
    power, _ = powers(1 << int(len(values) + 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind ``sums``."""
    _, inverse = powers(1 << int(len(sums)).bit_length())
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values, also where somebody chose long spans to collide."""
    hashes = span_hashes(prefix_hashes(values), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
        span = values[starts[i]:ends[i]].astype(np.uint32).tobytes()
        hashes[i] = int.from_bytes(blake2b(span, digest_size=8).digest(), "little")
    return hashes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words before each text (and in all).

    ``gaps`` says which bytes separate words.  No word crosses two texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


#: Values of bytes for hashing: A-Z as a-z, none 0.
FOLDED = np.arange(1, 257, dtype=np.uint64)
FOLDED[65:91] += 32


def hashed_words(data: np.ndarray, offsets: np.ndarray,
                 gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z taken as a-z, and the number of words before each text (and in all)."""
    starts, ends, before = word_spans(data, offsets, gaps)
    return word_hashes(FOLDED[data], starts, ends), before
