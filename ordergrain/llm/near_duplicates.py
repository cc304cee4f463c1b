"""Near-duplicate documents: an exact Jaccard join on word shingles with filters under several token orders.

Two sets that are similar enough share one of their first few tokens under *any* order of all
tokens.  So the join keeps, in turn:

1. under a first order, documents that meet on a first token (rare tokens come first, so that common
   passages are never met on) and whose bitmaps differ no more than similar sets can;
2. among those, documents that also meet under a second order;
3. within the small families that are left, links whose exact Jaccard similarity is high enough.

Families are searched outwards from one member at a time, so a large group of copies gives one row
for each document and not one for each pair; families too large for a task are compared block by
block.  Identical sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.llm.text_arrays import blocks, hashed_words, mixed, utf8_column
from ordergrain.operators.components import connected_components
from ordergrain.session import run_folder

SLOTS, SLOT_BLOCK = 1 << 20, 1 << 14
LEAST_BITS = 1 << 8
FAMILY_BLOCK = 4_096
ORDERS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words (all its words, if fewer)."""
    data, offsets = utf8_column(column)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for a, b in blocks(offsets):
        words, before = hashed_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i:i + len(runs)] * factors[i]
        runs = mixed(runs)
        for first, last in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if last - first >= size:
                yield np.unique(runs[first:last - size + 1])
            else:
                yield mixed(np.array([(words[first:last] * factors[:last - first]).sum() + np.uint64(last - first)])) \
                    if last > first else np.zeros(0, np.uint64)


def most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The most tokens that linked sets of these sizes can have in one of them only."""
    return (a + b) * (100 - percent) // (100 + percent)


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of the tokens; two bitmaps differ in at most as many bits as their sets in tokens."""
    size = max(LEAST_BITS, 1 << int(len(tokens) // 2).bit_length())
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def searched(sizes: np.ndarray, bits: list[np.ndarray], percent: int, linked=None) -> np.ndarray:
    """Labels of what is connected by pairs that may be similar, or for which ``linked`` is true.

    Members are visited outwards from one at a time; only unvisited ones are compared again.
    """
    label = np.full(len(sizes), -1)
    width = min(map(len, bits))
    table = np.array([_folded(b, width) for b in bits])
    rest = np.argsort(sizes, kind="stable")
    while len(rest):
        root, frontier, rest = rest[0], [rest[0]], rest[1:]
        label[root] = root
        while frontier and len(rest):
            at = frontier.pop()
            allowed = most_apart(sizes[rest], sizes[at], percent)
            near = np.flatnonzero((np.abs(sizes[rest] - sizes[at]) <= allowed)
                                  & (np.bitwise_count(table[rest] ^ table[at]).sum(axis=1) <= allowed))
            if linked is not None:
                near = np.array([i for i in near if linked(at, rest[i])], np.int64)
            elif width * 64 > LEAST_BITS or len(bits[at]) > width:
                near = np.array([i for i in near if _close(bits[at], bits[rest[i]], allowed[i])], np.int64)
            label[rest[near]] = root
            frontier += rest[near].tolist()
            rest = np.delete(rest, near)
    return label


def _close(a: np.ndarray, b: np.ndarray, allowed: int) -> bool:
    width = min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, width) ^ _folded(b, width)).sum()) <= allowed


def _token_frequencies(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many documents hold a token of each slot (a hash), on a logarithmic scale; one byte for each slot."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            held = [s >> np.uint64(44) for s in shingle_sets(batch.column(0), size)]
            if held:
                total += np.bincount(np.concatenate(held).astype(np.int64), minlength=SLOTS)
        parts = total.reshape(-1, SLOT_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    rows = docs.select(text).mapInArrow(counted, schema).repartition("part").mapInArrow(summed, schema).collect()
    levels = np.zeros((SLOTS // SLOT_BLOCK, SLOT_BLOCK), np.uint8)
    for part, counts in rows:
        levels[part] = np.log2(np.frombuffer(counts, np.int64) + 1.0) * 2
    return levels.ravel()


def _signatures(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(doc, n, kind, bits, first_0, first_1): a hash of each whole set, its bitmap, its first tokens by order."""
    levels = _token_frequencies(docs, text, size)
    schema = "doc long, n long, kind long, bits binary, first_0 array<long>, first_1 array<long>"

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch.column(1), size):
                count = len(tokens)
                first = count - -(-percent * count // 100) + 1 if count else 0
                level = levels[tokens >> np.uint64(44)].astype(np.uint64) << np.uint64(56)
                order = [np.argpartition(level | (mixed(tokens ^ salt) >> np.uint64(8)), min(first, count - 1))[:first]
                         if count else slice(0) for salt in ORDERS]
                kind = mixed((mixed(tokens).sum() + np.uint64(count)).reshape(1)).view(np.int64)[0]
                rows.append((count, kind, parity_bits(tokens).tobytes(), *[tokens[o].view(np.int64) for o in order]))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                ["doc", "n", "kind", "bits", "first_0", "first_1"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(signed, schema)


def _met(rows: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Edges (node, value) of sets that share a token of ``rows(token, kind)`` and may be similar.

    Only tokens of several sets are given the bitmaps, ``bitmaps(kind, n, bits)``.
    """
    same = Window.partitionBy("token")
    shared = rows.withColumn("other", F.min("kind").over(same) < F.max("kind").over(same)).where("other") \
        .select("token", "kind").distinct()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def group() -> list[tuple[int, int]]:
            kinds = np.array([r[1] for r in held])
            label = searched(np.array([r[2] for r in held]), [np.frombuffer(r[3], np.uint64) for r in held], percent)
            often = np.bincount(label, minlength=len(held))
            return [(k, kinds[i]) for k, i in zip(kinds.tolist(), label.tolist(), strict=True) if often[i] > 1]

        def made(found: list[tuple[int, int]]) -> pa.RecordBatch:
            table = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["node", "value"])

        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and held[0][0] != row[0]:
                    found += group()
                    held = []
                held.append(row)
            yield made(found)
        if held:
            yield made(group())

    return shared.join(bitmaps, "kind").select("token", "kind", "n", "bits").repartition("token") \
        .sortWithinPartitions("token", "kind").mapInArrow(edges, "node long, value long").distinct()


def _linked(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (node, value) of the exact links in each family of ``members(family, block, kind, text)``."""
    def verified(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        kinds, sizes = table["kind"].to_numpy(), np.array([len(s) for s in sets])

        def similar(a: int, b: int) -> bool:
            both = np.concatenate([sets[a], sets[b]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)

        label = searched(sizes, [parity_bits(s) for s in sets], percent, similar)
        return pa.table({"node": kinds, "value": kinds[label]})

    return members.groupBy("family", "block").applyInArrow(verified, "node long, value long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, n_shingles, component_id) for each row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths (words: what white space separates, A-Z as a-z).  component_id is
    the smallest key that links reach, the document's own included.  A text of fewer words is
    one shingle; one without words, or null, is linked with nothing; rows with the same key are one
    document; rows with a null key stay alone, with a null component.  Writes intermediate tables below
    spark.checkpoint.dir.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(_signatures(docs, key, text, size, percent), "signatures")
    usable = every.where("n > 0 and doc is not null")
    bitmaps = usable.groupBy("kind").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    first = usable.select("kind", F.explode("first_0").alias("token"))
    families = stored(connected_components(stored(_met(first, bitmaps, percent), "met")), "families_0")
    second = usable.join(families, usable.kind == families.node) \
        .select("kind", "component", F.explode("first_1").alias("token")).select("kind", F.xxhash64("token", "component").alias("token"))
    families = connected_components(stored(_met(second, bitmaps, percent), "met_again"))
    blocks_of = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("parts"))
    families = stored(families.join(blocks_of, "component"), "families_1")
    chosen = usable.groupBy("kind").agg(F.min("doc").alias("doc"))
    own = F.pmod(F.xxhash64("kind"), F.col("parts")).cast("int")
    members = families.join(chosen, families.node == chosen.kind).select(
        F.col("component").alias("family"), "kind", "doc",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
            F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))).alias("block"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    links = stored(_linked(members.join(texts, "doc").select("family", "block", "kind", "text"), size, percent), "links")
    components = connected_components(links)
    named = usable.select("doc", "kind").join(components, F.col("kind") == F.col("node"), "left") \
        .select("doc", F.coalesce("component", "kind").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    found = named.join(smallest, "component").groupBy("doc").agg(F.min("component_id").alias("component_id"))
    return every.join(found, "doc", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
