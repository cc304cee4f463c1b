"""Jobs over whole tables: each reads ``<folder>/<table>.parquet`` and returns one row for each document
(packing: for each piece, search: for each match).

Held-out rows, whose labels no model sees, are told by a checksum of the document's key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrain.llm.alignment import aligned_tokens
from ordergrain.llm.best_fit import packed_best_fit, token_pieces
from ordergrain.llm.decontamination import contamination
from ordergrain.llm.language import language_samples, with_language
from ordergrain.llm.near_duplicates import near_duplicates
from ordergrain.llm.packing import pack_sequences
from ordergrain.llm.pseudonyms import pseudonymized
from ordergrain.llm.quality import fit_quality, score_quality, with_statistics
from ordergrain.llm.repeated_passages import without_repeats
from ordergrain.llm.token_counts import count_tokens, folded
from ordergrain.llm.toxicity import fit_toxicity, score_toxicity
from ordergrain.llm.vector_search import top_k
from ordergrain.session import run_folder

SEQUENCE_TOKENS = 2048
GOOD_QUALITY, TOXIC = 0.7, 0.3
# Key of the pseudonyms unless the session sets one; made up, as anyone can read it here.
SAMPLE_SECRET = "sample secret"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its key as text (a null key: 0)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens: one row for each piece."""
    pieces = pack_sequences(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms, and how many values were found."""
    secret = spark.conf.get("spark.ordergrain.pseudonymSecret", SAMPLE_SECRET)
    return pseudonymized(_table(spark, folder, "documents"), secret, count="n_pseudonyms")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that start earlier in the corpus."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from the labels outside one of four folds."""
    place = f"{run_folder(spark, 'quality')}/statistics"
    with_statistics(_table(spark, folder, "documents").select("doc_id", "text")).drop("text").write.parquet(place)
    rows = spark.read.parquet(place).withColumn("held_out", fold(4) == 2)
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(rows.where(~F.col("held_out")).join(labels, "doc_id"))
    return score_quality(rows, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector."""
    return top_k(_table(spark, folder, "embeddings"), every=100).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the labels outside one of five folds."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(5) == 0)
    samples = language_samples(docs, ~F.col("held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), samples).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labels outside one of four folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels"), fold(4) != 2)
    return score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that makes it unfit for training."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = aligned_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"),
                           groups=F.sha2("groups", 256))
    return found.withColumn("groups_sha256", F.coalesce("groups", F.lit(""))).drop("groups")


def pack_documents_tightly(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into as few sequences of at most 2048 tokens as can be found, cutting only longer ones."""
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS,
                          end_id=0, normalized=folded)
    return packed_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), SEQUENCE_TOKENS)
