"""Text quality: random Fourier features over document statistics, ridge fit, isotonic calibration.

The cosines of random projections of a document's statistics approximate a Gaussian kernel, so a
linear fit on them bends where a plain linear one can't.  Spark sums the normal equations over all
labelled rows, one partial sum for each task, and the ridge solution needs only those sums.  The
raw scores are then binned and made a rising share of good texts (isotonic regression).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.llm.text_arrays import blocks, hashed_words, utf8_column, word_spans

STATISTICS = ("words", "word_length", "letters", "capitals", "digits", "marks", "symbols", "lines", "distinct_words",
              "commonest_word", "repeated_neighbours", "repeated_pairs", "shouted_words", "closed_words", "words_a_line")
FEATURES, WIDTH, RIDGE, BINS = 160, 2.5, 1e-3, 400


def _class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


CAPITAL, DIGIT = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789")
LETTER = CAPITAL | _class("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
MARK, SYMBOL, LINE = _class(".,;:!?"), _class("#$%&*|<>{}[]=+^~@\\/_"), _class("\n")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all 0 for an empty one."""
    starts, ends, before = word_spans(data, offsets)
    words, _ = hashed_words(data, offsets)
    size, count = np.maximum(np.diff(offsets), 1), np.diff(before)
    some = np.maximum(count, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(kind[data])]
        return np.diff(total[offsets]) / size

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][before]) / some

    capitals = np.r_[0, np.cumsum(CAPITAL[data])]
    last = data[ends - 1] if len(ends) else data[:0]
    variety = np.zeros((len(count), 4))
    for i in np.flatnonzero(count):
        own = words[before[i]:before[i + 1]]
        _, often = np.unique(own, return_counts=True)
        pairs = own[1:] * np.uint64(31) + own[:-1]
        variety[i] = (len(often) / len(own) ** 0.75, often.max() / len(own), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                      1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0)
    lines = np.diff(np.r_[0, np.cumsum(LINE[data])][offsets]) + 1
    return np.column_stack([
        np.log1p(count), np.diff(np.r_[0, np.cumsum(ends - starts)][before]) / some,
        share(LETTER), share(CAPITAL), share(DIGIT), share(MARK), share(SYMBOL), share(LINE), *variety.T,
        of_words(capitals[ends] - capitals[starts] > (ends - starts) * 0.6), of_words(~LETTER[last]), np.log1p(count / lines)])


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Adds the text's statistics as an array of doubles; a null text counts as empty."""
    @F.arrow_udf("array<double>")
    def measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            data, offsets = utf8_column(column)
            rows = [np.zeros((0, len(STATISTICS)))]
            for a, b in blocks(offsets):
                rows.append(text_statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
            table = np.concatenate(rows)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(table.ravel()))

    return docs.withColumn(name, measured(F.col(text)))


@dataclass
class QualityModel:
    """Scores statistics: ``raw`` by the ridge fit, ``score`` as the share of good texts at that raw score."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raws: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        directions = draw.normal(size=(len(self.centre), FEATURES)) / (WIDTH * np.sqrt(len(self.centre) / 4))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        return np.column_stack([np.cos(scaled @ directions + shifts), np.ones(len(scaled))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.raws, self.shares)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, k), (b, m, j) = pools[-2], pools.pop()
            pools[-1] = [(a * n + b * m) / (n + m), n + m, k + j]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame, label: str = "label", name: str = "statistics") -> QualityModel:
    """Fits on all rows of ``labelled``, which has the statistics and a 0/1 label.

    Rows with a null label are left out.  Only sums come to the driver: means, the normal equations
    (13,000 numbers) and the counts of the bins.  Without labelled rows every text scores 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(name).alias("s"), F.col(label).cast("double").alias("y"))
    moments = rows.select([F.struct(F.avg(F.get("s", i)), F.stddev_pop(F.get("s", i))) for i in range(len(STATISTICS))]).first()
    centre = np.array([m[0] or 0 for m in moments], float)
    spread = np.array([m[1] or 1 for m in moments], float)
    model = QualityModel(centre, spread, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if len(batch):
                joined = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
                total += joined.T @ joined
        at = np.triu_indices(FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(at[0]))), pa.array(total[at])], ["entry", "value"])

    sums = rows.mapInArrow(summed, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    at = np.triu_indices(FEATURES + 2)
    total[at[0][sums.entry], at[1][sums.entry]] = sums.value
    total += np.triu(total, 1).T
    count = total[-2, -2]
    if not count:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * count * np.eye(FEATURES + 1), total[:-1, -1])

    @F.arrow_udf("double")
    def raw(column: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(column)) if len(column) else np.zeros(0))

    bins = rows.select(raw("s").alias("raw"), "y").groupBy(F.floor(F.col("raw") * BINS / 2).alias("bin")) \
        .agg(F.avg("raw").alias("raw"), F.avg("y").alias("share"), F.count("*").alias("n")).orderBy("bin").toPandas()
    model.raws, model.shares = bins.raw.to_numpy(), rising(bins.share.to_numpy(), bins.n.to_numpy())
    return model


def score_quality(rows: DataFrame, model: QualityModel, statistics: str = "statistics", name: str = "score") -> DataFrame:
    """Adds the score, 0 to 1, from a column of statistics."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(column)) if len(column) else np.zeros(0))

    return rows.withColumn(name, scored(F.col(statistics)))
