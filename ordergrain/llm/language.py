"""Language by cross-parsing: the language whose known text explains a text in the fewest phrases.

For each language a suffix automaton holds a sample of labelled text.  A text is cut greedily into
phrases, each the longest match with any part of the sample; text of the same language gives long
matches and so few phrases.  A phrase is worth what it takes to point into the sample, the logarithm
of its length, so languages with little labelled text compete on equal terms.  Many stretches of text walk the automata of all languages at once,
one character at a time, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.llm.text_arrays import blocks, utf8_column

# A sample has SAMPLE_PARTS * PART_LENGTH characters at most.  Only with more than 64 languages are all samples
# shorter, so that the automata of a worker process stay below a gigabyte.
SAMPLE_PARTS, PART_LENGTH, MOST_CHARACTERS = 200, 200, 64 * 200 * 200
STRETCH = 256

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IS_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def simplified(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small letters and non-ASCII bytes; whatever stands between words becomes one blank."""
    gap = IS_GAP[data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return np.where(gap, 32, FOLD[data]).astype(np.uint8)[keep], np.r_[0, np.cumsum(keep)][offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every part of the text; state 0 is its start."""
    follow: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in follow[at]:
            follow[at][c] = state
            at = link[at]
        if at >= 0:
            target = follow[at][c]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and follow[at].get(c) == target:
                    follow[at][c] = copy
                    at = link[at]
        last = state
    return follow


class CrossParser:
    """The automata of all languages in one table of transitions."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in samples]
        texts = [simplified(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for _, t in samples]
        used = np.unique(np.concatenate(texts))
        self.symbol = np.zeros(256, np.int32)  # 0: in no sample
        self.symbol[used] = np.arange(1, len(used) + 1)
        tables, self.start, total = [], [], 0
        for text in texts:
            follow = suffix_automaton(self.symbol[text].tolist())
            table = np.full((len(follow), len(used) + 1), -1, np.int32)
            for state, nexts in enumerate(follow):
                table[state, list(nexts)] = [total + x for x in nexts.values()]
            self.start.append(total)
            total += len(follow)
            tables.append(table)
        self.table = np.concatenate(tables)
        self.width = self.table.shape[1]
        self.start = np.array(self.start, np.int32)[:, None]
        worth = np.log2([len(text) + 2 for text in texts])
        self.worth = worth / worth.max()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of phrases by text and language, and the length of each text in characters read."""
        data, offsets = simplified(data, offsets)
        symbols = self.symbol[data]
        sizes = np.diff(offsets)
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), stretches)
        begins = offsets[owner] + STRETCH * (np.arange(len(owner)) - (np.cumsum(stretches) - stretches)[owner])
        left = np.minimum(offsets[owner + 1] - begins, STRETCH)
        order = np.argsort(-left, kind="stable")
        begins, left, owner = begins[order], left[order], owner[order]
        count = np.zeros((len(self.names), len(owner)), np.int32)
        state = np.repeat(self.start, len(owner), axis=1)
        flat = self.table.ravel()
        for step in range(int(left.max(initial=0))):
            live = int(np.searchsorted(-left, -step, "left"))  # stretches longer than step
            c = symbols[begins[:live] + step]
            reached = flat[state[:, :live] * self.width + c]
            ended = reached < 0
            count[:, :live] += ended
            again = np.broadcast_to(np.maximum(flat[self.start * self.width + c], self.start), reached.shape)
            state[:, :live] = np.where(ended, again, reached)
        out = np.array([np.bincount(owner, row, len(sizes)) for row in count])
        return out.T + 1, sizes

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text (its index) and its share in exp(-normalised phrases) over all languages."""
        found = self.phrases(data, offsets)[0] * self.worth
        best = found.argmin(axis=1)
        return best, 1 / np.exp(np.clip(found.min(axis=1)[:, None] - found, -700, 0)).sum(axis=1)


@lru_cache(2)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One instance for each set of samples in a worker process."""
    return CrossParser(samples)


def language_samples(docs: DataFrame, learnt: Column, key: str = "doc_id", text: str = "text",
                     lang: str = "lang") -> tuple[tuple[str, str], ...]:
    """Labelled text of each language: up to SAMPLE_PARTS parts of PART_LENGTH characters of the admitted documents.

    Where a language has many documents, each gives one part, and those with the smallest hashes are taken;
    where it has few, each gives several, spread over the document.
    """
    labelled = docs.where(learnt & F.col(lang).isNotNull() & (F.length(text) > 0)) \
        .select(F.col(lang).alias("lang"), F.xxhash64(F.col(key), F.col(text)).alias("h"), F.col(text).alias("text"))
    wanted = labelled.groupBy("lang").agg(F.ceil(F.lit(SAMPLE_PARTS) / F.count("*")).cast("int").alias("wanted"))
    size = F.length("text")
    count = F.least("wanted", F.ceil(size / PART_LENGTH).cast("int"))
    step = F.floor(size / count).cast("int")
    shift = F.pmod("h", F.greatest(step - PART_LENGTH, F.lit(0)) + 1).cast("int")
    parts = labelled.join(F.broadcast(wanted), "lang").withColumn("at", F.explode(F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: i * step + shift))) \
        .select("lang", F.xxhash64("h", "at").alias("h"), F.substr("text", F.col("at") + 1, F.lit(PART_LENGTH)).alias("part"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("h", "part"))
    rows = parts.withColumn("n", first).where(F.col("n") <= SAMPLE_PARTS).orderBy("lang", "n").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["part"])
    most = MOST_CHARACTERS // max(1, len(texts))
    return tuple((name, " ".join(found)[:most]) for name, found in texts.items())


def with_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text",
                  name: str = "language") -> DataFrame:
    """Adds a struct (lang, score) for each whole text.

    lang is one of the sampled languages, and ``und`` (score 0) if the text is null or has no letter, or
    if there is no sample; score, 0 to 1, says how clearly the language wins.  Ties go to the
    language that comes first in the alphabet.
    """
    if not samples:
        return docs.withColumn(name, F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score")))

    @F.arrow_udf("lang string, score double")
    def parsed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = cross_parser(samples)
        for column in columns:
            data, offsets = utf8_column(column)
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for a, b in blocks(offsets):
                found = parser.predict(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                best.append(found[0])
                scores.append(found[1])
            names = pa.array(parser.names, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores))], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return docs.withColumn(name, F.when(F.col(text).rlike(r"\p{L}"), parsed(F.col(text))).otherwise(unknown))
