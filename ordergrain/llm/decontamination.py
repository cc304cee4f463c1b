"""Benchmark decontamination by winnowing, in DataFrame functions alone.

Every word 6-gram of a text is hashed, and of each 8 consecutive hashes (13 words) the smallest is
kept as a fingerprint.  Any 13 words that a document shares with a benchmark item therefore leave
a fingerprint that both have, wherever they stand.  Documents and items are joined on
fingerprints; only documents that share one are looked at again, and there each window of the
items is matched word by word and the hits are extended to all words they cover.

An item of fewer than 13 words is one window.  Such a window has no fingerprint that is sure
to be shared, so for each such length that occurs, every run of that many words counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrain.session import run_folder

WINDOW, GRAM = 13, 6
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
ROW = "_row_key"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z taken as a-z."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BETWEEN_WORDS + CAPITALS, " " * len(BETWEEN_WORDS) + SMALL)
    return F.array_remove(F.split(spaced, " "), "")


def _runs(words: str, size: int, joined) -> Column:
    """``joined`` of every run of ``size`` consecutive elements."""
    runs = F.transform(words, lambda x, i: joined(x, *[F.get(words, i + k) for k in range(1, size)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def _fingerprints(rows: DataFrame, short_sizes: list[int]) -> DataFrame:
    """Turns ``words`` into ``marks``: the winnowed hashes, and those of all runs of the short sizes."""
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))) \
        .withColumn("smallest_1", F.transform("hashes", lambda x, i: F.xxhash64(
            x, *[F.get("hashes", i + k) for k in range(1, GRAM)])))
    for reach in (1, 2, 4):  # the smallest of 2, 4 and then 8 hashes; a step is a column, so that it is computed once
        rows = rows.withColumn(f"smallest_{2 * reach}", F.zip_with(
            f"smallest_{reach}", F.slice(f"smallest_{reach}", reach + 1, 1 << 30), lambda a, b: F.least(a, b)))
    windows = F.slice("smallest_8", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    short = [_runs("hashes", size, lambda *run: F.xxhash64(F.lit(len(run)), *run)) for size in short_sizes]
    return rows.withColumn("marks", F.array_distinct(F.concat(windows, *short))) \
        .drop("words", "hashes", *[f"smallest_{reach}" for reach in (1, 2, 4, 8)])


def _windows(rows: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row for each run of words of one of the sizes: its words, position and size."""
    def placed(size: int) -> Column:
        return F.transform(_runs("words", size, lambda *run: F.concat_ws(" ", *run)),
                           lambda run, i: F.struct(run.alias("run"), i.alias("at"), F.lit(size).alias("size")))

    return rows.select(*keep, F.explode(F.concat(*map(placed, sizes))).alias("w")).select(*keep, "w.*")


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each row of ``docs`` shares with the benchmark.

    Returns the key, n_words, n_hit (words inside a shared window), items (sorted ids, as strings,
    of the items that share one), contaminated (at least a twentieth of the words are hit), and
    a hash of key and text that tells rows with the same key apart.  A null text has no words;
    items without words match nothing; repeated rows and repeated items give equal results; rows
    with a null key are judged like others.  Writes what it gathers below spark.checkpoint.dir.
    """
    folder = run_folder(docs.sparkSession, "contamination")
    spark = docs.sparkSession
    row_key = F.xxhash64(F.col(key), F.col(text)).alias(ROW)
    items = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(item_text)).alias("words")) \
        .where(F.size("words") > 0)
    # at most 12 sizes, whatever the benchmark holds
    short = [row[0] for row in items.select(F.size("words")).where(F.size("words") < WINDOW).distinct().collect()]
    sizes = sorted({*short, WINDOW})

    _fingerprints(docs.select(row_key, F.col(key), words_of(F.col(text)).alias("words"))
                  .withColumn("n_words", F.size("words").cast("long")), short).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    item_marks = _fingerprints(items, short).select(F.explode("marks").alias("mark")).distinct()
    marks.select(ROW, F.explode("marks").alias("mark")).join(item_marks, "mark", "left_semi") \
        .select(ROW).distinct().write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")

    texts = docs.select(row_key, F.col(text).alias("text")).join(suspects, ROW, "left_semi") \
        .select(ROW, words_of(F.col("text")).alias("words"))
    item_windows = _windows(items, sizes, "item", "words") \
        .where((F.col("size") == WINDOW) | (F.size("words") == F.col("size"))) \
        .groupBy("run", "size").agg(F.collect_set("item").alias("items"))  # so a window of many items meets each text once
    hits = _windows(texts, sizes, ROW).join(item_windows, ["run", "size"])
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "size"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, hit: F.struct(
            F.greatest(seen["end"], hit["at"] + hit["size"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), hit["at"] + hit["size"] - F.greatest(seen["end"], hit["at"]))).alias("n")))
    found = hits.groupBy(ROW).agg(covered["n"].cast("long").alias("n_hit"),
                                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return marks.drop("marks").join(found, ROW, "left").select(
        key, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), ROW)


def decontaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark, key, text).where("contaminated").select(ROW).distinct()
    return docs.join(bad, F.xxhash64(F.col(key), F.col(text)) == bad[ROW], "left_anti")
