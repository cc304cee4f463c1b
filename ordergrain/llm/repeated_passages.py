"""Exact removal of repeated passages by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move far more than the corpus, so suffixes are taken at anchors:
of each 69 consecutive 32-byte grams the one with the smallest hash.  Any 100-byte string holds an
anchor, at the same place in all its copies, and only anchors whose gram repeats can matter.

Each task sorts its suffixes at those anchors (100 bytes onwards, then up to 68 bytes backwards) and
exchanges the sorted run front-coded: the length of the prefix that an entry shares with the one
before, and the rest.  Runs are combined by a tournament tree of losers that knows the common prefix
of each candidate with the last winner: a longer one wins outright, and only equal ones compare
characters, from there on.  In the merged order equal surroundings stand together, and so do
different ones around the same gram; there each 100-byte string is checked for an earlier start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.llm.text_arrays import BASE, powers, blocks, mixed, prefix_hashes, ragged_index, utf8_column

LEAST, GRAM = 100, 32
BACK = LEAST - GRAM  # how far before an anchor a string that holds its gram may start
WIDTH = LEAST + BACK + 2  # a suffix: onwards, backwards, and how much of either there is
RUN_BYTES = 1 << 24


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` of each ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - (size - reach)], values[size - reach:]) if size > reach else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram has the smallest hash of some window, and those hashes."""
    if len(data) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    _, inverse = powers(1 << int(len(sums)).bit_length())
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(sums) - GRAM]) | np.uint64(1)
    lowest = _sliding(grams, BACK + 1, np.minimum)  # by start of a string of LEAST bytes
    for end in offsets[1:-1].tolist():  # strings that would cross texts
        lowest[max(0, end - LEAST + 1):end] = 0
    highest = _sliding(np.concatenate([np.zeros(BACK, np.uint64), lowest, np.zeros(BACK, np.uint64)]), BACK + 1, np.maximum)
    places = np.flatnonzero(highest[:len(grams)] == grams)
    return places, grams[places]


def suffixes(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The suffix of each place as a row of WIDTH bytes; what lies outside the text is 0."""
    ahead = np.minimum(offsets[owner + 1] - places, LEAST)
    behind = np.minimum(places - offsets[owner], BACK)
    padded = np.concatenate([np.zeros(BACK, np.uint8), data, np.zeros(LEAST, np.uint8)])
    table = np.empty((len(places), WIDTH), np.uint8)
    table[:, :LEAST] = sliding_window_view(padded, LEAST)[places + BACK]
    table[:, LEAST:-2] = sliding_window_view(padded, BACK)[places][:, ::-1]
    for start, stop, inside in ((0, LEAST, ahead), (LEAST, LEAST + BACK, behind)):
        short = np.flatnonzero(inside < stop - start)
        part = table[short, start:stop]
        part[np.arange(stop - start) >= inside[short, None]] = 0
        table[short, start:stop] = part
    table[:, -2], table[:, -1] = ahead, behind
    return table


def common_prefixes(table: np.ndarray) -> np.ndarray:
    """Length of the prefix that each sorted row shares with the one before."""
    shared = np.zeros(len(table), np.uint8)
    if len(table) > 1:
        differ = table[1:] != table[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    return shared


def decoded(shared: np.ndarray, rest: bytes) -> list[bytes]:
    """The distinct suffixes of a front-coded run, in order."""
    out, at, last = [], 0, b""
    for prefix in shared.tolist():
        if prefix < WIDTH:
            last = last[:prefix] + rest[at:at + WIDTH - prefix]
            at += WIDTH - prefix
            out.append(last)
    return out


def merged_runs(runs: list[list[bytes]], prefixes: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges sorted runs of distinct strings: the run and place of each, and its prefix shared with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    ends = [len(r) for r in runs] + [0] * (size - len(runs))
    place, current = [0] * size, [r[0] if r else None for r in runs] + [None] * (size - len(runs))
    known = [0 if c is not None else -1 for c in current]  # prefix shared with the last winner; -1: run is over
    losers = [0] * size

    def duel(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        skip = known[a]
        x, y = current[a][skip:], current[b][skip:]
        if x == y:
            known[b] = WIDTH
            return a, b
        apart = int.from_bytes(x) ^ int.from_bytes(y)
        same = skip + len(x) - (apart.bit_length() + 7) // 8
        if x < y:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = duel(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    total = sum(ends)
    run_of, place_of, shared = np.zeros(total, np.int32), np.zeros(total, np.int32), np.zeros(total, np.uint8)
    for i in range(total):
        at = place[top]
        run_of[i], place_of[i], shared[i] = top, at, known[top]
        place[top] = at = at + 1
        if at < ends[top]:
            current[top], known[top] = runs[top][at], prefixes[top][at]
        else:
            known[top] = -1
        node = (size + top) >> 1
        while node:
            other = losers[node]
            # most duels end here, without a look at any character
            if known[other] > known[top]:
                top, losers[node] = other, top
            elif known[other] == known[top]:
                top, losers[node] = duel(top, other)
            node >>= 1
    return run_of, place_of, shared


def covered_spans(table: np.ndarray, group: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings around each suffix start earlier elsewhere: (row, start, end), relative to its place.

    table: different suffixes; group: the same number for the same gram; rank: order of the places.
    """
    ahead, behind = table[:, -2].astype(int), table[:, -1].astype(int)
    line = np.concatenate([table[:, LEAST:-2][:, ::-1], table[:, :LEAST]], axis=1).astype(np.uint64) + np.uint64(1)
    power, inverse = powers(1 << (LEAST + BACK).bit_length())
    sums = np.zeros((len(table), LEAST + BACK + 1), np.uint64)
    np.cumsum(line * power[:LEAST + BACK], axis=1, out=sums[:, 1:])
    found = np.zeros((len(table), BACK + 3), bool)  # by how far before the place the string starts, from 1
    for back in range(BACK + 1):
        rows = np.flatnonzero((behind >= back) & (ahead >= LEAST - back))
        if len(rows) < 2:
            continue
        strings = mixed((sums[rows, BACK - back + LEAST] - sums[rows, BACK - back]) * inverse[BACK - back] + group[rows] * np.uint64(BASE))
        order = np.lexsort((rank[rows], strings))
        heads = np.r_[True, strings[order][1:] != strings[order][:-1]]
        first = rank[rows[order[heads]]][np.cumsum(heads) - 1]
        found[rows[order], back + 1] = rank[rows[order]] > first
    rows, starts = np.nonzero(found[:, 1:] & ~found[:, :-1])
    _, stops = np.nonzero(found[:, :-1] & ~found[:, 1:])
    return rows, -(stops - 1), LEAST - starts


# A run: common prefixes and what follows them, the text and place of each suffix, and the texts' keys and hashes.
RUNS = "part int, shared binary, rest binary, text binary, place binary, doc binary, row binary"
SPANS = "row long, start long, end long"


def _sorted_runs(parts: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data, offsets = utf8_column(batch.column(2))
            docs, rows = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in blocks(offsets, RUN_BYTES):
                own, base = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                lists = batch.column(3).slice(a, b - a)
                owner = np.repeat(np.arange(b - a), lists.value_lengths().to_numpy(zero_copy_only=False))
                places = lists.flatten().to_numpy(zero_copy_only=False) + base[owner]
                table = suffixes(own, base, places, owner)
                order = np.argsort(table.view(f"S{WIDTH}").ravel(), kind="stable")
                table, owner, places = table[order], owner[order], places[order]
                sums = prefix_hashes(own.astype(np.uint64) + np.uint64(1))
                _, inverse = powers(1 << int(len(sums)).bit_length())
                part = (mixed((sums[places + GRAM] - sums[places]) * inverse[places]) >> np.uint64(20)) % np.uint64(parts)
                for p in np.unique(part):
                    mine = np.flatnonzero(part == p)
                    shared = common_prefixes(table[mine])
                    rest = table[mine][np.arange(WIDTH) >= shared[:, None]]
                    texts, who = np.unique(owner[mine], return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(p)], pa.int32()), *[pa.array([packer.compress(x.tobytes())], pa.binary()) for x in (
                            shared, rest, who.astype(np.int32), (places[mine] - base[owner[mine]]).astype(np.int32),
                            docs[a + texts], rows[a + texts])]],
                        ["part", "shared", "rest", "text", "place", "doc", "row"])

    return sort


def _spans(runs: pa.Table) -> pa.Table:
    """Merges the runs of one part and gives the spans that start earlier elsewhere."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(zstandard.decompress(x), kind) for x in runs[name].to_pylist()]

    coded = column("shared", np.uint8)
    lists = [decoded(c, rest.tobytes()) for c, rest in zip(coded, column("rest", np.uint8), strict=True)]
    run_of, place_of, shared = merged_runs(lists, [c[c < WIDTH].tolist() for c in coded])
    place, texts = np.concatenate(column("place", np.int32)).astype(np.int64), column("text", np.int32)
    doc, row = (np.concatenate([x[t] for x, t in zip(column(name, np.int64), texts, strict=True)]) for name in ("doc", "row"))
    rank = np.lexsort((place, doc))
    fresh = np.r_[True, (doc[rank][1:] != doc[rank][:-1]) | (place[rank][1:] != place[rank][:-1])]
    ranks = np.empty(len(doc), np.int64)
    ranks[rank] = np.cumsum(fresh)  # equal for equal places

    # every entry's place in the merged order; entries equal to the one before belong to the same suffix
    heads = [np.cumsum(c < WIDTH) - 1 for c in coded]
    begins = np.cumsum([0, *[len(x) for x in lists]])
    suffix_of_head = np.empty(begins[-1], np.int64)
    suffix_of_head[begins[run_of] + place_of] = np.cumsum(shared < WIDTH) - 1
    suffix = np.concatenate([suffix_of_head[begins[i] + h] for i, h in enumerate(heads)])
    count = int(suffix.max()) + 1
    first = np.full(count, len(doc) + 1)
    np.minimum.at(first, suffix, ranks)
    distinct = np.flatnonzero(shared < WIDTH)
    group = np.cumsum(shared[distinct] < GRAM).astype(np.uint64)
    table = np.frombuffer(b"".join(lists[r][p] for r, p in zip(run_of[distinct].tolist(), place_of[distinct].tolist(), strict=True)),
                          np.uint8).reshape(-1, WIDTH)

    # later copies of the same surroundings are covered whole
    ahead, behind = table[:, -2].astype(np.int64), table[:, -1].astype(np.int64)
    later = np.flatnonzero((ranks > first[suffix]) & ((ahead + behind)[suffix] >= LEAST))
    out = [(row[later], place[later] - behind[suffix[later]], place[later] + ahead[suffix[later]])]
    # the first of each may still share some strings with different surroundings of the same gram
    firsts = np.flatnonzero(ranks == first[suffix])
    several = np.flatnonzero(np.bincount(group.astype(np.int64))[group.astype(np.int64)] > 1)
    entries = np.argsort(suffix[firsts], kind="stable")
    lowest = np.searchsorted(suffix[firsts][entries], np.arange(count + 1))
    edges = np.flatnonzero(np.r_[True, group[several][1:] != group[several][:-1], True]) if len(several) else np.zeros(1, int)
    start = 0
    while start < len(edges) - 1:  # whole groups, some 20,000 suffixes at a time
        stop = max(start + 1, int(np.searchsorted(edges, edges[start] + 20_000)) - 1)
        chosen = several[edges[start]:edges[stop]]
        rows, low, high = covered_spans(table[chosen], group[chosen], first[chosen])
        kinds = chosen[rows]
        sizes = lowest[kinds + 1] - lowest[kinds]
        at = firsts[entries[ragged_index(lowest[kinds], sizes)]]
        out.append((row[at], place[at] + np.repeat(low, sizes), place[at] + np.repeat(high, sizes)))
        start = stop
    return pa.table({name: np.concatenate([o[i] for o in out]) for i, name in enumerate(("row", "start", "end"))})


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The maximal removed runs and the remaining bytes of each text."""
    for texts, lists in batches:
        spans, kept = [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), lists.to_pylist(), strict=True):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in found or []):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            borders = [0, *[x for run in runs for x in run], len(text or b"")]
            spans.append([{"start": a, "end": b} for a, b in runs])
            kept.append(b"".join((text or b"")[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
        yield pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["spans", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte that a 100-byte string covers which also starts earlier in the corpus.

    Earlier means: in a document with a smaller key, or further ahead in the same one.  Strings are
    judged on the input and never cross documents.  Returns one row for each row of ``docs``: the key,
    n_bytes, spans (the maximal removed runs, in UTF-8 bytes) and kept (the remaining bytes, which may
    end inside a character).  A null text is empty.  Rows with the same key are one place: none of
    them is earlier than another; a null key comes before all others.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # both joins below read the same columns, so that the texts are exchanged once
    rows = docs.select(F.col(key), F.xxhash64(F.col(key), F.col(text)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    doc = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in blocks(offsets):
                base = offsets[a:b + 1] - offsets[a]
                places, grams = anchors(data[offsets[a]:offsets[b]], base)
                owner = np.searchsorted(base, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[a + owner]), pa.array((places - base[owner]).astype(np.int64)), pa.array(grams.view(np.int64))],
                    ["row", "place", "gram"])

    found = rows.select("row", "text").mapInArrow(anchored, "row long, place long, gram long")
    often = F.count("*").over(Window.partitionBy("gram"))
    repeated = found.withColumn("often", often).where("often > 1").groupBy("row").agg(F.collect_set("place").alias("places"))
    runs = rows.join(repeated, "row").select(doc, "row", "text", "places").mapInArrow(_sorted_runs(parts), RUNS)
    spans = runs.groupBy("part").applyInArrow(_spans, SPANS).groupBy("row") \
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = F.arrow_udf(_without, "spans array<struct<start:long,end:long>>, kept binary")
    joined = rows.join(spans, "row", "left").withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    whole = F.col("spans").isNull()
    return joined.select(
        key, F.octet_length("text").cast("long").alias("n_bytes"), F.col("cut.spans").alias("spans"),
        F.when(whole, F.encode("text", "UTF-8")).otherwise(F.col("cut.kept")).alias("kept"))
