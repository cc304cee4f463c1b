"""Splitting texts into the pre-tokens of byte-pair tokenizers, a block of texts at a time.

The split rules are those of the public byte-level and word-end vocabularies: English
contractions, runs of letters, numbers, and runs of other characters; white space either
starts the next pre-token or is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex

from ordergrain.llm.text_arrays import ragged_index, word_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of each code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


@dataclass
class Pretokens:
    """Spans over a block's characters; ``before`` counts the pre-tokens before each text."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct pre-tokens, where each first stands, and which of them each pre-token is."""
        hashes = word_hashes(self.characters.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        return np.unique(hashes, return_index=True, return_inverse=True)

    def utf8(self, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The chosen pre-tokens' bytes one after another, and the number of bytes of each."""
        sizes = self.ends[chosen] - self.starts[chosen]
        characters = self.characters[ragged_index(self.starts[chosen], sizes)]
        widths = 1 + (characters >= 0x80) + (characters >= 0x800) + (characters >= 0x10000)
        ends = np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(sizes)]]
        return characters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.diff(ends)


def split_pretokens(texts: list[str], keep_spaces: bool) -> Pretokens:
    """Pre-tokens of each text.

    keep_spaces: white space is kept, and one blank belongs to the pre-token after it; numbers
    stay whole.  Else white space is dropped and each number character stands alone.
    """
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    kind = _classes()[characters]
    count = len(kind)
    fresh = np.zeros(count + 1, bool)  # a text starts here
    fresh[offsets] = True
    opens = np.ones(count + 1, bool)
    opens[1:count] = kind[1:] != kind[:-1]
    opens[offsets] = True
    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~fresh[1:count]) + 1
    if keep_spaces:
        opens[after_space - 1] = True
        opens[after_space[characters[after_space - 1] == 32]] = False
    else:
        opens[:count] |= kind == NUMBER
    quotes = np.flatnonzero((characters == 39) & opens[:count])
    padded = np.concatenate([characters, np.zeros(2, np.uint32)])
    text_end = offsets[np.searchsorted(offsets, quotes, "right")] if len(quotes) else quotes
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & (quotes + 1 < text_end)
    long = np.zeros(len(quotes), bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1])) & (quotes + 2 < text_end)
    opens[quotes[short | long] + 1] = False
    opens[quotes[short] + 2] = True
    opens[quotes[long] + 2] = False
    opens[quotes[long] + 3] = True
    opens[count] = True
    edges = np.flatnonzero(opens)
    starts, ends = edges[:-1], edges[1:]
    if not keep_spaces:
        wanted = kind[starts] != SPACE
        starts, ends = starts[wanted], ends[wanted]
    return Pretokens(characters, starts, ends, np.searchsorted(starts, offsets))
