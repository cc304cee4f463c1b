"""Packing token sequences into training windows by Karmarkar-Karp multiway differencing.

Each task packs the texts it reads, a block of windows at a time, so nothing is shuffled and a
lost task is simply read and packed again.  In a block:

1. texts that fit a window stay whole.  Partial partitions of them are merged two at a time,
   always those with the largest imbalance, and fullest slot with emptiest, which leaves windows
   that are nearly equal.  While one exceeds its capacity, the number of windows rises;
2. longer texts are cut freely: they fill what the windows still hold, then windows of their own.
   If they are too few, the emptiest windows are dissolved and their texts cut as well.

What is left of a block goes on to the next one; at the end of the task it goes out in sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergrain.llm.merges import pair_merges
from ordergrain.llm.text_arrays import blocks, utf8_column

BLOCK_WINDOWS = 128

Piece = tuple[int, int, np.ndarray]  # text of the task, tokens of that text before the piece, ids


def differenced(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """Parts the items into at most ``count`` groups of nearly equal sums: (sum, items) of each."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, tie, two = heapq.heappop(heap)
        shared = max(0, len(one) + len(two) - count)
        tail = len(one) - shared
        merged = one[:tail] + two[:len(two) - shared]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(one[tail:], reversed(two[len(two) - shared:]), strict=True)]
        merged.sort(key=lambda group: -group[0])
        heapq.heappush(heap, ((merged[-1][0] if len(merged) == count else 0) - merged[0][0], tie, merged))
    return heap[0][2] if heap else []


def near_equal_windows(sizes: list[int], window: int) -> list[tuple[int, list[int]]]:
    """Groups of at most ``window``, fullest first; their number rises until none exceeds it."""
    count = -(-sum(sizes) // window)
    while True:
        groups = differenced(sizes, max(count, 1))
        over = sum(total > window for total, _ in groups)
        if not over:
            return groups
        count += max(1, over // 2)


class Packer:
    """Packs one task's texts; ``rows`` holds (sequence, offset, piece) until they are taken."""

    def __init__(self, window: int) -> None:
        self.window, self.sequence = window, 0
        self.loose: deque[Piece] = deque()
        self.rows: list[tuple[int, int, Piece]] = []

    def _fill(self, pieces: list[Piece], size: int) -> None:
        """Writes one sequence: whole pieces, then loose ones cut to reach ``size``."""
        offset = 0
        for piece in pieces:
            self.rows.append((self.sequence, offset, piece))
            offset += len(piece[2])
        while offset < size:
            text, start, ids = self.loose.popleft()
            taken = min(len(ids), size - offset)
            self.rows.append((self.sequence, offset, (text, start, ids[:taken])))
            offset += taken
            if taken < len(ids):
                self.loose.appendleft((text, start + taken, ids[taken:]))
        self.sequence += 1

    def add(self, texts: list[Piece]) -> None:
        whole = [piece for piece in texts if len(piece[2]) <= self.window]
        self.loose += [piece for piece in texts if len(piece[2]) > self.window]
        groups = near_equal_windows([len(piece[2]) for piece in whole], self.window)
        spare = sum(len(ids) for _, _, ids in self.loose)
        gaps = sum(self.window - total for total, _ in groups)
        while groups and gaps > spare:
            total, items = groups.pop()
            gaps -= self.window - total
            spare += total
            self.loose += [whole[i] for i in items]
        for _, items in groups:
            self._fill([whole[i] for i in items], self.window)
        for _ in range((spare - gaps) // self.window):
            self._fill([], self.window)

    def finish(self) -> None:
        """Writes what is left, in sequences of falling powers of two."""
        left = sum(len(ids) for _, _, ids in self.loose)
        while left:
            size = min(self.window, 1 << (left.bit_length() - 1))
            self._fill([], size)
            left -= size


def pack_sequences(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all texts into sequences of at most ``window`` tokens, one row per piece of a text.

    Returns the key, start (the text's tokens before the piece), length, doc_tokens (the text's
    tokens in all, with its end token), sequence_id, offset (in the sequence, without gaps) and
    tokens (the ids as little-endian unsigned 32-bit numbers).  A text's tokens are the ids that
    ``tokenizers`` gives it under ``tokenizer_file`` and then ``end_id``, so a null or empty text
    is one token.  Repeated rows and rows without a key are packed each.  Other columns are left
    out; an empty table gives no rows.  Sequence ids are unique in a result but not consecutive.
    Read ``docs`` from storage: a task that is run again must find the same rows in the same order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        file_text = file.read()
    schema = T.StructType([docs.schema[key], *[T.StructField(name, T.LongType()) for name in (
        "start", "length", "doc_tokens", "sequence_id", "offset")], T.StructField("tokens", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, packer = pair_merges(file_text), Packer(window)
        first_id = TaskContext.get().partitionId() << 36
        waiting: list[Piece] = []
        known: dict[int, tuple[object, int]] = {}  # of the texts that still have pieces to write
        seen = held = 0

        def written() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            loose = {text for text, _, _ in packer.loose}
            columns = [[known[x][0] for _, _, (x, _, _) in rows], [s for _, _, (_, s, _) in rows],
                       [len(ids) for _, _, (_, _, ids) in rows], [known[x][1] for _, _, (x, _, _) in rows],
                       [first_id + n for n, _, _ in rows], [at for _, at, _ in rows],
                       [ids.astype("<u4").tobytes() for _, _, (_, _, ids) in rows]]
            for gone in known.keys() - loose:
                del known[gone]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [key_type, *[pa.int64()] * 5, pa.binary()], strict=True)],
                names=schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for a, b in blocks(utf8_column(batch.column(1))[1]):
                part = batch.slice(a, b - a)
                ids = merges.encode([t or "" for t in part.column(1).to_pylist()], end_id)
                for name, found in zip(part.column(0).to_pylist(), ids, strict=True):
                    known[seen] = (name, len(found))
                    waiting.append((seen, 0, found))
                    seen, held = seen + 1, held + len(found)
                    if held >= window * BLOCK_WINDOWS:
                        packer.add(waiting)
                        waiting, held = [], 0
                        yield written()
        if seen:
            packer.add(waiting)
            packer.finish()
            yield written()

    return docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
