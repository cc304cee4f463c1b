"""Exact top-k search by inner product over norm buckets.

Candidates are sorted by length and packed into buckets of about equal length; queries are packed into
blocks.  One bucket gives each query a first k-th best score.  Against any other bucket, that score
becomes a local cosine threshold, which decides how the bucket is pruned for that query:

* above 1: no vector of the bucket is long enough, the bucket is skipped;
* low: only vectors long enough to reach the score are taken (length pruning);
* else: only vectors whose coordinates lie where that cosine allows it, checked on the query's
  largest coordinates (coordinate pruning).

What remains is verified by its integer inner product, so the result is exact.

Blocks and buckets first meet by name and length only.  A block's vectors are then sent to the groups of
buckets that one of its queries may need, so no pair of a block and a bucket is shuffled, and the groups
are dealt out over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.session import run_folder

BUCKET, BLOCK = 2_048, 512
GROUP, SLICE = 8, 256  # the most buckets and, about, blocks that are compared in one place
LOW_COSINE, COORDINATES = 0.3, 4
PACKED = "dims int, name long, part long, ids binary, vectors binary, longest double"
COMPARED = "dims int, name long, q_ids binary, q_vectors binary, floors binary, reach double"


def usable_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with v = floor(scale * component): one vector for each id, the smallest if they differ."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~bad) \
        .select(F.col(key).cast("long").alias("id"),
                F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")) \
        .groupBy("id").agg(F.min("v").alias("v"))


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Packs up to ``size`` consecutive vectors of one dimension into a row, named by its first id.

    ``part`` is the name of the first row in each run of up to ``GROUP`` rows of one dimension.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []
        part, members, width = 0, GROUP, 0

        def row() -> pa.RecordBatch:
            nonlocal part, members, width
            table = np.array(held, np.int64)
            if members == GROUP or width != table.shape[1]:
                part, members, width = ids[0], 0, table.shape[1]
            members += 1
            longest = float(np.sqrt((table.astype(float) ** 2).sum(axis=1).max()))
            made = [width], [ids[0]], [part], [np.array(ids, np.int64).tobytes()], [table.tobytes()], [longest]
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.float64()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(made, kinds, strict=True)],
                                              ["dims", "name", "part", "ids", "vectors", "longest"])

        for batch in batches:
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if held and (len(held) == size or len(vector) != len(held[0])):
                    yield row()
                    ids, held = [], []
                ids.append(name)
                held.append(vector)
        if held:
            yield row()

    return vectors.select("id", "v").mapInArrow(pack, PACKED)


def _unpacked(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, dims)


def bucket_matches(query: np.ndarray, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which vectors of a bucket may reach the score ``least`` with the query."""
    norm = float(np.sqrt((query.astype(float) ** 2).sum()))
    if least <= 0 or norm == 0:
        return np.arange(len(vectors)) if least <= 0 else np.zeros(0, np.int64)
    cosine = least / (norm * max(lengths.max(), 1e-300))
    if cosine > 1 + 1e-9:
        return np.zeros(0, np.int64)
    found = np.flatnonzero(lengths * norm >= least * (1 - 1e-9))
    if cosine < LOW_COSINE:
        return found
    widest = np.arccos(min(1.0, cosine))
    for at in np.argsort(-np.abs(query))[:COORDINATES]:
        angle = np.arccos(np.clip(query[at] / norm, -1, 1))
        low, high = np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))
        part = vectors[found, at] / lengths[found]
        found = found[(part >= low - 1e-9) & (part <= high + 1e-9)]
    return found


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, smaller ids first among equals, without the query's own id."""
    other = np.flatnonzero(ids != own)
    return other[np.lexsort((ids[other], -scores[other]))[:k]]


def shortest_useful(queries: np.ndarray, floors: np.ndarray) -> float:
    """The least length with which a vector may reach the floor of any of the queries."""
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    return float(np.where(floors > 0, floors / np.maximum(norms, 1e-300), 0).min()) * (1 - 1e-9)


def _compare(k: int, keep: bool):
    """Compares blocks of queries with buckets: the best (keep), or each query's k-th best score."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                names, queries = _unpacked(pair["q_ids"], pair["q_vectors"], pair["dims"])
                ids, vectors = _unpacked(pair["ids"], pair["vectors"], pair["dims"])
                lengths = np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)), 1e-300)
                floors = np.frombuffer(pair["floors"]) if keep else np.full(len(names), -np.inf)
                out, made = [], np.full(len(names), -np.inf)
                for i, (name, query) in enumerate(zip(names, queries, strict=True)):
                    found = bucket_matches(query, floors[i], vectors, lengths)
                    scores = vectors[found] @ query
                    best = _best(ids[found], scores, name, k)
                    best = best[scores[best] >= floors[i]]
                    if len(best) == k:
                        made[i] = scores[best[-1]]
                    out.append(np.column_stack([np.full(len(best), name), ids[found[best]], scores[best]]))
                if keep:
                    table = np.concatenate(out)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], ["query_id", "id", "score"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pair["dims"]], pa.int32()), pa.array([pair["name"]], pa.int64()), pa.array([pair["q_ids"]]),
                         pa.array([pair["q_vectors"]]), pa.array([made.tobytes()]), pa.array([shortest_useful(queries, made)])],
                        ["dims", "name", "q_ids", "q_vectors", "floors", "reach"])

    return compare


def top_k(rows: DataFrame, every: int, k: int = 10, scale: int = 1024,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query: (query_id, rank, id, score).

    Queries are the rows whose key is divisible by ``every``.  Components count as floor(scale * x).  Null vectors, vectors with
    null or non-finite components and rows without a key take no part; repeated keys count once;
    a query never finds itself; only vectors of equally many components are compared; ties go to
    the smaller key.  A query with fewer than ``k`` candidates gets all of them.  Writes intermediate
    tables below spark.checkpoint.dir.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "vector-search")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vectors = usable_vectors(rows, key, vector, scale)
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ordered = vectors.withColumn("dims", F.size("v")).withColumn("norm", norm)
    buckets = stored(packed(ordered.repartitionByRange("dims", F.col("norm").desc())
                            .sortWithinPartitions("dims", F.col("norm").desc()), BUCKET), "buckets")
    queries = packed(ordered.where(F.col("id") % every == 0).repartition("dims", F.col("id") % 64), BLOCK) \
        .select("dims", "name", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    longest = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), F.struct("longest", "ids")).alias("b")) \
        .select("dims", "b.*")
    blocks = stored(queries.join(longest, "dims").select("dims", "name", "q_ids", "q_vectors", "ids", "vectors")
                    .mapInArrow(_compare(k, False), COMPARED), "blocks")

    slices = -(-blocks.count() // SLICE) or 1
    each_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    bounds = blocks.select("dims", "name", "reach", F.pmod(F.xxhash64("name"), F.lit(slices)).cast("int").alias("slice"))
    parts = buckets.groupBy("dims", "part").agg(F.max("longest").alias("most")).select("dims", "part", "most", each_slice)
    needed = bounds.join(parts, ["dims", "slice"]).where("most >= reach").select("name", "part", "slice")
    sent = needed.join(blocks, "name").drop("name").repartition(tasks, "part", "slice")
    held = buckets.select("part", "ids", "vectors", "longest", each_slice).repartition(tasks, "part", "slice")
    found = sent.join(held, ["part", "slice"]).where("longest >= reach") \
        .select("dims", "q_ids", "q_vectors", "floors", "ids", "vectors") \
        .mapInArrow(_compare(k, True), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
