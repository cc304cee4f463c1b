"""Alignment of two tokenizers over a corpus: which tokens of one stand where which tokens of the other do.

Rows are first grouped by their whole text, so each distinct text is tokenised and aligned once.  Its linked
pairs count as often as the text occurs, and what is measured on it goes back to all its rows by a
digest of the text.

Few pairs make most of the links: these are broadcast, a fixed number of them, and only the links of
rarer pairs are shuffled to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrain.llm.merges import byte_letters, pair_merges
from ordergrain.llm.text_arrays import blocks, ragged_index, utf8_column
from ordergrain.session import run_folder

FREQUENT_PAIRS = 1 << 19
BLOCK_BYTES = 1 << 19  # of text aligned at a time; some 100 bytes of memory for each


class TokenBytes:
    """The bytes of every token of a vocabulary, and its id as decimal text."""

    def __init__(self, entries: list[bytes]) -> None:
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        width = len(str(len(entries)))
        self.digits = np.frombuffer(
            b"".join(str(i).encode().ljust(width + 1, b"\0") for i in range(len(entries))), np.uint8).reshape(-1, width + 1)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged_index(self.starts[ids], self.sizes[ids])]


@lru_cache(2)
def _byte_level(file_text: str) -> TokenBytes:
    import json
    parts = json.loads(file_text)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    entries = {i: bytes(byte[c] for c in e) if all(c in byte for c in e) else e.encode()
               for e, i in parts["model"]["vocab"].items()}
    entries |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return TokenBytes([entries.get(i, b"") for i in range(max(entries) + 1)])


@lru_cache(2)
def _pieces(model: bytes):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
               else library.id_to_piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())]
    return library, TokenBytes(entries)


def _flat(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and the number of them before each text (and in all)."""
    return np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, ids)])


def _groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
            one: TokenBytes, two: TokenBytes, count: int) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for ``count`` groups, and where each group ends in it."""
    width = max(one.digits.shape[1], two.digits.shape[1])
    out = np.zeros((len(a) + len(b), width), np.uint8)
    size_a, size_b = np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)
    for ids, own, others, digits, last in (
            (a, group_a, np.cumsum(size_b) - size_b, one.digits, b"|"), (b, group_b, np.cumsum(size_a), two.digits, b";")):
        at = np.arange(len(ids)) + others[own]
        out[at, :digits.shape[1]] = digits[ids]
        out[at, -1] = np.where(np.r_[own[1:] != own[:-1], True], last[0], ord(","))
    written = (out != 0).sum(axis=1)
    return out.tobytes().translate(None, b"\0"), np.cumsum(written)[np.cumsum(size_a + size_b) - 1]


def _aligned(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligns each row of ``texts(digest, copies, text)``; texts that either tokenizer changes have no tokens."""
    with open(byte_file, encoding="utf-8") as file:
        file_text = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, one, (library, two) = pair_merges(file_text), _byte_level(file_text), _pieces(model)
        for batch in batches:
            for first, last in blocks(utf8_column(batch.column(2))[1], BLOCK_BYTES):
                part = batch.slice(first, last - first)
                texts = part.column(2).to_pylist()
                spaced, offsets = utf8_column(pa.array([" " + t for t in texts]))
                a_ids = [x[:-1] for x in merges.encode([" " + t for t in texts], 0, special=False)]
                b_ids = [np.array(x, np.int64) for x in library.encode(texts, num_threads=1)]
                for i in range(len(texts)):
                    text = spaced[offsets[i]:offsets[i + 1]]
                    if not (np.array_equal(one.joined(a_ids[i].astype(np.int64)), text) and np.array_equal(two.joined(b_ids[i]), text)):
                        a_ids[i] = b_ids[i] = np.zeros(0, np.int64)
                (a, before_a), (b, before_b) = _flat(a_ids), _flat(b_ids)
                # Texts lie one after another, so a place in the block tells the text as well.
                ends_a, ends_b = np.cumsum(one.sizes[a]), np.cumsum(two.sizes[b])
                both, every = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)
                at_a, at_b = np.searchsorted(ends_a, every), np.searchsorted(ends_b, every)
                text_of = np.searchsorted(before_a, at_a, "right") - 1
                code = (text_of * len(one.sizes) + a[at_a]) * len(two.sizes) + b[at_b]
                linked, times = np.unique(code, return_counts=True)
                rest, linked_b = np.divmod(linked, len(two.sizes))
                linked_text, linked_a = np.divmod(rest, len(one.sizes))
                pairs = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (linked_a, linked_b, times)], ["a", "b", "times"])
                written, group_ends = _groups(a, b, np.searchsorted(both, ends_a), np.searchsorted(both, ends_b), one, two, len(both)) \
                    if len(both) else (b"", np.zeros(0, np.int64))
                groups_before = np.searchsorted(both, np.r_[0, ends_a][before_a], "right")
                edges = np.r_[0, group_ends][groups_before].tolist()
                n_links = np.bincount(text_of, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(x.astype(np.int64)) for x in (
                        np.diff(before_a), np.diff(before_b), np.diff(groups_before), n_links)],
                     pa.array([written[x:max(x, y - 1)].decode() for x, y in zip(edges, edges[1:], strict=False)], pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(linked_text, np.arange(len(texts) + 1)), pa.int32()), pairs)],
                    ["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return texts.select("digest", "copies", "text").mapInArrow(
        align, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<struct<a int, b int, times int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, is_best): how many documents hold each pair linked, and whether no pair of its a has more."""
    counts = aligned.select("copies", F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("copies").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None,
                   frequent: int = FREQUENT_PAIRS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns the tokens of a byte-level (A) and a sentence-piece vocabulary (B) in each text, after one blank.

    One row for each row of ``docs``: the key, n_a and n_b (tokens), n_groups (stretches between places where
    both end a token), n_links (token pairs that overlap), n_best (links whose pair is in as many
    documents as any pair of the same A token), count_sum (over the links, the documents with the pair) and
    groups, like ``a1,a2|b1;a3|b2,b3``, or what the expression ``groups`` makes of that column.
    Null and empty texts, and texts that a tokenizer does not give back unchanged, have no
    tokens: zeros and null groups.  Special strings are plain text.  Repeated texts are aligned once and
    count each; an empty table gives no rows.  Writes tables below spark.checkpoint.dir.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "alignment")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    digest = F.unhex(F.sha2(F.col("text"), 256)).alias("digest")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(digest, "copies", "text")
    kept = F.col("groups") if groups is None else groups
    aligned = stored(_aligned(distinct, byte_file, piece_file).withColumn("groups", kept), "texts").where("n_a > 0")
    counts = stored(pair_counts(aligned), "pairs")
    top = F.broadcast(stored(counts.orderBy(F.col("documents").desc(), "a", "b").limit(frequent), "frequent"))
    links = aligned.select("digest", F.explode("pairs").alias("p")).select("digest", "p.*")
    rare = links.join(top.select("a", "b"), ["a", "b"], "left_anti").join(counts, ["a", "b"])
    sums = links.join(top, ["a", "b"]).unionByName(rare).groupBy("digest").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    measures = aligned.drop("pairs", "copies").join(sums, "digest")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return rows.select("key", digest).join(measures, "digest", "left").select(
        F.col("key").alias(key), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], "groups")
