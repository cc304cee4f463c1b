"""Packing into as few sequences as possible by a grouping genetic algorithm on islands.

Only texts longer than a sequence are cut, so what is left is bin packing.  Pieces are dealt out at
random into problems of bounded size.  Several islands work on each problem:

* an individual is a grouping of all pieces of the problem into sequences;
* crossover injects whole well-filled sequences of one parent into another, removes the
  sequences that then hold a piece twice, and puts the displaced pieces back by best fit;
* after each epoch the best grouping of every island migrates to the next island.

A problem is left alone as soon as its best grouping has no more sequences than the lower bound.
Only lengths travel between islands, some bytes for each text; the pieces are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergrain.llm.merges import pair_merges
from ordergrain.llm.text_arrays import blocks, utf8_column
from ordergrain.session import run_folder

PROBLEM_SEQUENCES, PROBLEM_PIECES = 4_096, 1 << 15
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 3, 32, 8


def fewest_possible(sizes: np.ndarray, window: int) -> int:
    """A lower bound on the number of sequences.

    For any small size k, pieces over window - k stay without company of at least k, so pieces from k
    to half a window have to fit beside the other large ones or need sequences of their own.
    """
    count = np.bincount(sizes, minlength=window + 1).astype(np.int64)
    held, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(window + 1))]
    half, k = window // 2, np.arange(window // 2 + 1)
    large = held[-1] - held[half + 1]
    room = (held[window - k + 1] - held[half + 1]) * window - (total[window - k + 1] - total[half + 1])
    small = total[half + 1] - total[k]
    return int(large + max(0, (-(-(small - room) // window)).max()))


def best_fit(sizes: np.ndarray, items: np.ndarray, groups: np.ndarray, window: int) -> np.ndarray:
    """Puts ``items``, largest first, each into the fullest group that still holds it; others stay.

    groups: the group of each piece, -1 for those of ``items``.  Returned groups are numbered without gaps.
    """
    used, placed = np.unique(groups[groups >= 0], return_inverse=True)
    out = groups.copy()
    out[groups >= 0] = placed
    room = window - np.bincount(placed, sizes[groups >= 0], len(used)).astype(np.int64)
    open_groups: list[list[int]] = [[] for _ in range(window + 1)]
    for group, free in enumerate(room.tolist()):
        open_groups[free].append(group)
    some = sum(1 << free for free, held in enumerate(open_groups) if held and free)  # bit r: a group with room r
    following, found = len(used), []
    for size in sizes[items].tolist():
        fits = some >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            group = open_groups[free].pop()
            if not open_groups[free]:
                some ^= 1 << free
        else:
            free, group, following = window, following, following + 1
        found.append(group)
        free -= size
        if free:
            open_groups[free].append(group)
            some |= 1 << free
    out[items] = found
    return out


def fitness(sizes: np.ndarray, groups: np.ndarray, window: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, the more unequally they are filled."""
    fill = np.bincount(groups, sizes)
    return -len(fill), float(((fill / window) ** 2).sum())


def crossed(sizes: np.ndarray, one: np.ndarray, two: np.ndarray, window: int, draw: np.random.Generator) -> np.ndarray:
    """The groups of ``one`` with some of the fullest groups of ``two`` in it."""
    fill = np.bincount(two, sizes)
    chosen = (fill >= np.quantile(fill, draw.uniform(0.2, 0.9))) & (draw.random(len(fill)) < draw.uniform(0.05, 0.5))
    injected = chosen[two]
    doubled = np.zeros(one.max() + 1, bool)
    doubled[one[injected]] = True
    groups = np.where(injected, two + len(doubled), np.where(doubled[one], -1, one))
    return best_fit(sizes, np.flatnonzero(groups < 0), groups, window)


def loosened(sizes: np.ndarray, groups: np.ndarray, window: int, draw: np.random.Generator) -> np.ndarray:
    """Dissolves the emptiest groups and a few others, and puts their pieces back in a slightly changed order."""
    fill = np.bincount(groups, sizes)
    gone = (fill <= np.partition(fill, min(2, len(fill) - 1))[min(2, len(fill) - 1)]) | (draw.random(len(fill)) < 0.05)
    items = np.flatnonzero(gone[groups])
    items = items[np.argsort(-sizes[items] * draw.uniform(0.8, 1.0, len(items)), kind="stable")]
    return best_fit(sizes, items, np.where(gone[groups], -1, groups), window)


def evolved(sizes: np.ndarray, elites: list[np.ndarray], window: int, draw: np.random.Generator) -> np.ndarray:
    """The best grouping of one island after an epoch; ``sizes`` fall, ``elites`` are groupings to start from."""
    nothing, every = np.full(len(sizes), -1), np.arange(len(sizes))
    people = list(elites) or [best_fit(sizes, every, nothing, window)]
    least = fewest_possible(sizes, window)
    rank = lambda groups: fitness(sizes, groups, window)
    for _ in range(GENERATIONS):
        people.sort(key=rank, reverse=True)
        if -rank(people[0])[0] <= least:
            break
        while len(people) < POPULATION:
            people.append(loosened(sizes, people[draw.integers(len(people))], window, draw))
        one, two = draw.permutation(len(people))[:2]
        people[-1] = crossed(sizes, people[one], people[two], window, draw)
        people[-2] = loosened(sizes, people[0], window, draw)
    return max(people, key=rank)


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 0,
                 normalized: Callable[[str], str] = str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each text and then ``end_id``, cut every ``window`` tokens: one row for each piece.

    Returns the key, piece (from 0), start (the text's tokens before it), length and tokens (ids as
    little-endian unsigned 32-bit numbers).  A null or empty text is one token; repeated rows and rows
    without a key give pieces each.  ``normalized`` is what the vocabulary does to texts first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        file_text = file.read()
    schema = T.StructType([docs.schema[key], *[T.StructField(n, t) for n, t in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()))]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = pair_merges(file_text)
        for batch in batches:
            for a, b in blocks(utf8_column(batch.column(1))[1]):
                part = batch.slice(a, b - a)
                ids = merges.encode([t or "" for t in part.column(1).to_pylist()], end_id, normalized)
                rows = [(i, at // window, at, found[at:at + window]) for i, found in enumerate(ids)
                        for at in range(0, len(found), window)]
                which, piece, start, held = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(which)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) for x in held], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in held])],
                    names=schema.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(cut, schema)


def _epoch(problems: DataFrame, window: int, number: int) -> DataFrame:
    """One epoch on each row of ``problems(problem, island, sizes, own, guest)``: (problem, island, sizes, own, used, spare)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, often = np.array([(x["length"], x["often"]) for x in row["sizes"]], np.int64).T
                sizes = np.repeat(lengths, often)[::-1]
                elites = [np.frombuffer(row[x], np.uint32).astype(np.int64) for x in ("own", "guest") if row[x]]
                draw = np.random.default_rng([row["problem"], row["island"], number])
                best = evolved(sizes, elites, window, draw)
                used, filled = fitness(sizes, best, window)
                made = [[row["problem"]], [row["island"]], [row["sizes"]], [best.astype(np.uint32).tobytes()],
                        [-used], [filled], [-used - fewest_possible(sizes, window)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(made, out, strict=True)], schema=out)

    names = ["problem", "island", "sizes", "own", "used", "filled", "spare"]
    sized = pa.list_(pa.struct([("length", pa.int64()), ("often", pa.int64())]))
    out = pa.schema(list(zip(names, [pa.int64(), pa.int32(), sized, pa.binary(), pa.int64(), pa.float64(), pa.int64()], strict=True)))
    return problems.select("problem", "island", "sizes", "own", "guest").mapInArrow(
        run, "problem long, island int, sizes array<struct<length long, often long>>, own binary, used long, filled double, spare long")


def _groupings(pieces: DataFrame, window: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(problem, groups): the best grouping of each problem's pieces, which count from the longest."""
    sizes = pieces.groupBy("_problem", "length").agg(F.count("*").alias("often")).groupBy(F.col("_problem").alias("problem")) \
        .agg(F.sort_array(F.collect_list(F.struct("length", "often"))).alias("sizes"))
    islands = F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)]))
    nothing = F.lit(None).cast("binary")
    # The first epoch of one island shows which problems best fit alone solves.
    first = sizes.select("problem", F.lit(0).alias("island"), "sizes", nothing.alias("own"), nothing.alias("guest"))
    state = stored(_epoch(first.repartition("problem"), window, 0), "epoch_0")
    done = state.where("spare <= 0")
    state = state.where("spare > 0").withColumn("island", islands)
    for number in range(1, EPOCHS + 1):
        guests = state.select("problem", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("own").alias("guest"))
        met = state.join(guests, ["problem", "island"]).repartition("problem", "island")
        state = stored(_epoch(met, window, number), f"epoch_{number}")
    return done.unionByName(state).groupBy("problem").agg(
        F.min_by("own", F.struct("used", -F.col("filled"), "island")).alias("groups"))


def packed_best_fit(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, any table with a column ``length`` from 1 to ``window``.

    Sequences hold at most ``window`` and lie without gaps from 0; their number is as small as the search finds.
    Other columns stay; columns called sequence_id or offset are replaced.  An empty table stays empty.
    Sequence ids are unique in a result but not consecutive.  Writes tables below spark.checkpoint.dir.
    """
    spark, folder = pieces.sparkSession, run_folder(pieces.sparkSession, "best-fit")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pieces = pieces.drop("sequence_id", "offset")
    every = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    short = every.where(F.col("length") < window)
    held, tokens = short.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    problems = max(1, -(-held // PROBLEM_PIECES), -(-int(tokens) // (window * PROBLEM_SEQUENCES)))
    short = short.withColumn("_problem", F.pmod(F.xxhash64("_piece"), F.lit(problems)))
    columns = pieces.columns
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def placed(own: pa.Table, grouping: pa.Table) -> pa.Table:
        length = own["length"].to_numpy()
        order = np.lexsort((own["_piece"].to_numpy(), -length))
        groups = np.empty(len(length), np.int64)
        groups[order] = np.frombuffer(grouping["groups"][0].as_py(), np.uint32)
        order = np.argsort(groups, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.searchsorted(groups[order], groups[order])
        offset = np.empty_like(length)
        offset[order] = before - before[first]
        ids = (own["_problem"].to_numpy() << 32) + groups
        return own.select(columns).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    groupings = _groupings(short, window, stored)
    together = short.groupBy("_problem").cogroup(groupings.groupBy("problem")).applyInArrow(placed, schema)
    alone = every.where(F.col("length") == window).select(
        *columns, (-1 - F.col("_piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return together.unionByName(alone)
