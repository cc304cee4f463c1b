"""Spelling variants: words one letter apart, found with bit-sliced position indexes.

For each position and letter, a bitset tells which words of the vocabulary have that letter there.
A word is looked up letter by letter; for all words of the index at once, three bitsets say which
agree so far, which agree but for one replaced letter, and which agree but for one letter that
only the word looked up has (they are compared one position back).

Two words one letter apart share their first or their last half.  So the vocabulary is grouped by
halves, and each task indexes a few whole groups at a time; a group too large for one index is
split, and its parts are compared two at a time in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.session import run_folder

LETTERS = "A-Za-zÀ-ÿ"
INDEX_WORDS, INDEX_LETTERS = 2_048, 1 << 20


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for all runs of letters (A-Z as a-z) with ``shortest`` letters that stand ``least`` times in all texts."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    small = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # counted as written first: most runs need no change of case then
    return docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n")) \
        .groupBy(small.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def one_apart(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of places in ``words`` that are one letter apart and whose longer word has ``length`` letters.

    All words must have ``length`` letters or one less.  Both orders of words of equal length are returned.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    position = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kinds, letter = np.unique(letters, return_inverse=True)
    slots, slot = np.unique(position * len(kinds) + letter, return_inverse=True)
    index = np.zeros((len(slots) + 1, -(-len(words) // 64)), np.uint64)  # the last row is for what no word has
    np.bitwise_or.at(index, (slot, owner >> 6), np.uint64(1) << (owner & 63).astype(np.uint64))
    asked = np.flatnonzero(sizes == length)
    own = letter[sizes[owner] == length].reshape(len(asked), length)
    full = np.packbits(np.r_[np.ones(len(words), bool), np.zeros(-len(words) % 64, bool)], bitorder="little").view(np.uint64)
    same_size = np.packbits(np.r_[sizes == length, np.zeros(-len(words) % 64, bool)], bitorder="little").view(np.uint64)
    exact = np.tile(full, (len(asked), 1))
    replaced, skipped = np.zeros_like(exact), np.zeros_like(exact)
    back = np.zeros_like(exact)
    for i in range(length):
        here = index[np.searchsorted(slots, i * len(kinds) + own[:, i])]
        if i:
            wanted = (i - 1) * len(kinds) + own[:, i]
            at = np.minimum(np.searchsorted(slots, wanted), len(slots) - 1)
            back = index[np.where(slots[at] == wanted, at, len(slots))]
        skipped = (skipped & back) | exact
        replaced = (replaced & here) | (exact & ~here)
        exact &= here
    found = (replaced & same_size) | (skipped & ~same_size & full)
    a, b = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
    return asked[a], b


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two words of ``words(word, n)`` that differ by one inserted, deleted or replaced letter."""
    size = F.length("word")
    half = lambda length: F.array(
        F.struct(length.alias("length"), F.lit(0).alias("side"), F.left("word", F.ceil(length / 2).cast("int")).alias("half")),
        F.struct(length.alias("length"), F.lit(1).alias("side"), F.right("word", F.floor(length / 2).cast("int")).alias("half")))
    keyed = words.select("word", "n", F.explode(F.concat(half(size), half(size + 1))).alias("k")).select("word", "n", "k.*")
    group = ["length", "side", "half"]
    large = keyed.groupBy(*group).count().where(F.col("count") > INDEX_WORDS) \
        .select(*group, F.ceil(F.col("count") * 2 / INDEX_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    blocks = keyed.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        *group, "word", "n", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
            F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))).alias("block"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        letters = 0

        def found() -> pa.RecordBatch:
            count = dict((row[2], row[3]) for row in held)
            names = list(count)
            a, b = one_apart(names, held[0][0])
            one, two = pa.array(names, pa.string()).take(pa.array(a)), pa.array(names, pa.string()).take(pa.array(b))
            n = np.array(list(count.values()), np.int64)
            # words of unequal length are found from the longer one only
            other = np.array([len(names[x]) != len(names[y]) for x, y in zip(a, b, strict=True)], bool)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([one, two.filter(pa.array(other))]), pa.concat_arrays([two, one.filter(pa.array(other))]),
                 pa.array(np.r_[n[b], n[a][other]])], ["word", "near", "near_n"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and row[1] != held[-1][1] and (
                        row[0] != held[0][0] or len(held) >= INDEX_WORDS or letters >= INDEX_LETTERS):
                    yield found()
                    held, letters = [], 0
                held.append(row)
                letters += len(row[2])
        if held:
            yield found()

    return blocks.select("length", F.xxhash64("side", "half", "block.low", "block.high").alias("unit"), "word", "n") \
        .repartition("length", "unit").sortWithinPartitions("length", "unit") \
        .mapInArrow(compared, "word string, near string, near_n long").distinct()


def spelling_forms(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with the usual spelling of each: (word, n, form, form_n, n_near, root).

    Words are runs of at least ``shortest`` letters (A-Z as a-z) that stand at least ``least`` times in all
    texts.  form: of the words one inserted, deleted or replaced letter away (n_near of them), the most frequent
    (the first in code-point order among equals), if it is at least ``ratio`` times as frequent; else null.
    root: where the forms lead in the end, the word itself without a form.  Null and empty texts have no
    words, repeated rows count each, runs of any length are whole words, an empty table gives no rows.
    Writes tables below spark.checkpoint.dir.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(word_counts(docs, text, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = (-F.col("best.less") >= ratio * F.col("n"))
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "forms")
    # Each form is several times as frequent as its word, so the ways are short; every round doubles the steps.
    roots, number, moved = forms.where("form is not null").select("word", F.col("form").alias("root")), 0, 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots_{number}")
        number, moved = number + 1, roots.where("moved").limit(1).count()
        roots = roots.select("word", "root")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
