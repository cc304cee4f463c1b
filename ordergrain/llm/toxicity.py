"""Toxic text by non-negative positive-unlabelled learning.

Only confirmed toxic documents are labels.  Text of any kind is the unlabelled side, and some of it is toxic.
With the class prior p, the risk of taking unlabelled text for clean is corrected by the part
that toxic text has in it: p * risk(toxic as toxic) + max(0, risk(unlabelled as clean) - p * risk(toxic
as clean)).  The bound at 0 keeps the fit from explaining toxic text away.

Features are words and beginnings of words that are commoner in toxic than in unlabelled text.
Texts are cut into stretches of about as many words each, which are fitted and judged alike.  The odds
of a text are the mean of the odds of its stretches: more clean text gives no more false alarms, as it would
with a sum or a maximum, and one plainly toxic stretch still shows in a long text.
The classifier is fitted on a bounded sample and scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrain.llm.text_arrays import FOLDED, SPACES, blocks, prefix_hashes, span_hashes, utf8_column, word_spans

TOXIC_SAMPLE, OTHER_SAMPLE, LONGEST_SAMPLE = 2_500, 5_000, 20_000
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
MOST_FEATURES, LEAST_TOXIC = 1_500, 4
BLOCK_BYTES = 1 << 19  # a text gives some 50 bytes of features for each of its own
STRETCH = 50  # words
STEPS, RATE, DECAY = 400, 0.05, 1e-4

# white space, ASCII digits and ASCII punctuation stand between words
BETWEEN = SPACES | np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the stretch that each is from, and the number of stretches of each text.

    A text has at least one stretch, and its stretches have the same number of words, give or take one.
    """
    starts, ends, before = word_spans(data, offsets, BETWEEN)
    sums = prefix_hashes(FOLDED[data])
    words = np.diff(before)
    parts = np.maximum(1, -(-words // STRETCH))
    place = np.arange(len(starts)) - np.repeat(before[:-1], words)
    owner = np.repeat(np.cumsum(parts) - parts, words) + place * np.repeat(parts, words) // np.repeat(words, words)
    hashes, owners = [span_hashes(sums, starts, ends)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + size) ^ np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners), parts


@dataclass
class ToxicityModel:
    """A logistic classifier over the presence of ``kinds`` (sorted feature hashes)."""

    kinds: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 20, bool)  # a quick first look at 20 bits of the hash
        self.seen[self.kinds >> np.uint64(44)] = True

    def present(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts, pairs (stretch, feature) that occur, each once, and the number of stretches of each text."""
        count = max(1, len(self.kinds))
        for a, b in blocks(offsets, BLOCK_BYTES):
            hashes, owner, parts = word_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            likely = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.kinds, hashes[likely]), count - 1)
            right = self.kinds[at] == hashes[likely]
            pairs = np.unique(owner[likely[right]] * count + at[right])
            yield pairs // count, pairs % count, parts

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        scores = [np.zeros(0)]
        for stretch, feature, parts in self.present(data, offsets):
            raw = self.bias + np.bincount(stretch, self.weights[feature], parts.sum())
            odds = np.add.reduceat(np.exp(np.clip(raw, -50, 50)), np.cumsum(parts) - parts) / parts
            scores.append(odds / (1 + odds))
        return np.concatenate(scores)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return utf8_column(pa.array(texts, pa.string()))


def _common_kinds(texts: list[str]) -> np.ndarray:
    """Features that at least LEAST_TOXIC of the texts have (sorted)."""
    data, offsets = _joined(texts)
    found = []
    for a, b in blocks(offsets, BLOCK_BYTES):
        hashes, stretch, parts = word_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        owner = np.repeat(np.arange(len(parts)), parts)[stretch]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        found.append(hashes[np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]] if len(hashes) else hashes)
    kinds = [np.zeros(0, np.uint64)]
    for part in range(16):  # a sixteenth of all hashes at a time, to bound the memory
        some, count = np.unique(np.concatenate([f[f >> np.uint64(60) == part] for f in found]), return_counts=True)
        kinds.append(some[count >= LEAST_TOXIC])
    return np.concatenate(kinds)


def _shares(model: ToxicityModel, texts: list[str]) -> tuple[np.ndarray, int]:
    """The share of the texts' stretches that have each feature, and the number of stretches."""
    often, total = np.zeros(len(model.kinds)), 0
    for _, feature, parts in model.present(*_joined(texts)):
        often += np.bincount(feature, minlength=len(often))
        total += int(parts.sum())
    return often / total, total


class _Side:
    """The stretches of one side of the fit, as pairs (stretch, feature)."""

    def __init__(self, model: ToxicityModel, texts: list[str]) -> None:
        stretches, features, self.count = [], [], 0
        for stretch, feature, parts in model.present(*_joined(texts)):
            stretches.append(self.count + stretch)
            features.append(feature)
            self.count += int(parts.sum())
        self.stretch, self.feature, self.size = np.concatenate(stretches), np.concatenate(features), len(model.kinds)

    def chances(self, weights: np.ndarray) -> np.ndarray:
        raw = weights[-1] + np.bincount(self.stretch, weights[self.feature], self.count)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def slope(self, errors: np.ndarray) -> np.ndarray:
        """The mean of the errors by feature (0 where it is absent), and over all stretches."""
        return np.r_[np.bincount(self.feature, errors[self.stretch], self.size), errors.sum()] / self.count


def fit_positive_unlabelled(toxic: list[str], other: list[str], prior: float) -> ToxicityModel:
    """Fits on texts in memory; without toxic ones, every text scores about 0."""
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    if not toxic or not other:
        return nothing
    kinds = _common_kinds(toxic)
    if not len(kinds):
        return nothing
    every = ToxicityModel(kinds, np.zeros(0), 0.0)
    (a, n_toxic), (b, n_other) = _shares(every, toxic), _shares(every, other)
    lift = (a - b) / np.sqrt(a * (1 - a) / n_toxic + b * (1 - b) / n_other + 1 / n_toxic ** 2)
    best = np.argsort(-lift, kind="stable")[:MOST_FEATURES]
    model = ToxicityModel(np.sort(kinds[best[lift[best] > 3]]), np.zeros(0), 0.0)
    if not len(model.kinds):
        return nothing
    p, u = _Side(model, toxic), _Side(model, other)
    weights = np.zeros(len(model.kinds) + 1)
    weights[-1] = -3
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        toxic_p, toxic_u = p.chances(weights), u.chances(weights)
        clean_risk = -np.log1p(-np.minimum(toxic_u, 1 - 1e-6)).mean() + prior * np.log1p(-np.minimum(toxic_p, 1 - 1e-6)).mean()
        clean_part = u.slope(toxic_u) - prior * p.slope(toxic_p)
        # below 0 the fit steps back until the corrected risk is possible again
        slope = prior * p.slope(toxic_p - 1) + clean_part if clean_risk >= 0 else -clean_part
        slope[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)  # a sign of toxic text never speaks for clean text
    return ToxicityModel(model.kinds, weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learnt: Column, key: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits on the documents that ``learnt`` (a condition on the key) admits.

    The sample has at most TOXIC_SAMPLE confirmed toxic documents and OTHER_SAMPLE of any kind, those with
    the smallest hashes of their keys.  A text over LONGEST_SAMPLE characters gives so many of them, from a place
    that its key decides.  The class prior is the toxic share of all admitted labels.
    """
    known = labels.where(learnt & F.col(label).isNotNull()).select(key, F.col(label).alias("_toxic"))
    prior = known.agg(F.avg("_toxic")).first()[0] or 0.0
    spare = F.greatest(F.length(text) - LONGEST_SAMPLE, F.lit(0))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("place")), spare + 1).cast("int") + 1
    parts = docs.where(learnt & F.col(text).isNotNull()) \
        .select(F.col(key), F.substr(F.col(text), place, F.lit(LONGEST_SAMPLE)).alias(text))

    def sample(keys: DataFrame, most: int) -> list[str]:
        chosen = keys.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
        rows = parts.join(F.broadcast(chosen), key, "left_semi")  # at most ``most`` keys
        return [row[1] for row in rows.select(key, text).orderBy(F.xxhash64(key), F.xxhash64(text)).limit(most).collect()]

    toxic = sample(known.where("_toxic = 1"), TOXIC_SAMPLE)
    return fit_positive_unlabelled(toxic, sample(parts, OTHER_SAMPLE), float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Adds (or replaces) the score, 0 to 1, of each whole text; a null text scores as an empty one."""
    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(*utf8_column(column)))

    return docs.withColumn(name, scored(F.col(text)))
