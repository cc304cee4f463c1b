"""From raw documents to training sequences: the stages of a text corpus, each written before the next reads it.

Toxic documents go, one document of each group of near-duplicates stays, documents that hold
benchmark passages go, personal data becomes pseudonyms, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrain.llm.decontamination import decontaminated
from ordergrain.llm.near_duplicates import near_duplicates
from ordergrain.llm.packing import pack_sequences
from ordergrain.llm.pseudonyms import pseudonymized
from ordergrain.llm.queries import SAMPLE_SECRET, SEQUENCE_TOKENS, TOXIC, tokenizer_path
from ordergrain.llm.toxicity import fit_toxicity, score_toxicity
from ordergrain.session import run_folder


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have yet."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not read as toxic, by a model of all labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    score = _free_name(docs, "toxicity")
    return score_toxicity(docs, model, name=score).where(F.col(score) < TOXIC).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group (five-word shingles, 80 % the same) and those without words.

    Ids may be missing or stand for several texts, so each id and text have a key of their own here.
    """
    key = _free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.when(F.col("text").rlike(r"[^ \t-\r]"), F.xxhash64("doc_id", "text")))
    groups = near_duplicates(keyed, size=5, percent=80, key=key).select(key, "component_id").distinct()
    ids = keyed.select(key, "doc_id").distinct()
    chosen = groups.join(ids, key).groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")).select(f"first.{key}")
    kept = keyed.join(chosen, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(keyed.where(F.col(key).isNull())).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    made = pseudonymized(docs, spark.conf.get("spark.ordergrain.pseudonymSecret", SAMPLE_SECRET))
    return made.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else made


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row for each piece of a document, with its token ids."""
    return pack_sequences(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet``; intermediate tables go below spark.checkpoint.dir."""
    target = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
