"""Best-fit packing: nothing lost, nothing over the limit, and as few sequences as possible."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ordergrain.llm.best_fit import best_fit, evolved, fewest_possible, packed_best_fit, token_pieces
from ordergrain.llm.token_counts import folded


def test_islands_find_groupings_that_best_fit_misses():
    draw = np.random.default_rng(7)
    for _ in range(5):
        sizes = -np.sort(-draw.integers(200, 350, 400))
        plain = best_fit(sizes, np.arange(len(sizes)), np.full(len(sizes), -1), 1000)
        islands = [evolved(sizes, [], 1000, draw) for _ in range(2)]
        found = evolved(sizes, islands, 1000, draw)
        assert np.bincount(found, sizes).max() <= 1000
        assert fewest_possible(sizes, 1000) <= found.max() + 1 < plain.max() + 1


def test_lower_bound_counts_large_pieces():
    assert fewest_possible(np.array([600, 600, 600]), 1000) == 3
    assert fewest_possible(np.array([500, 500, 500]), 1000) == 2
    assert fewest_possible(np.array([700, 400, 400, 400]), 1000) == 3
    assert fewest_possible(np.array([1000, 1]), 1000) == 2


def test_pieces_lie_in_sequences_without_gaps(spark):
    draw = np.random.default_rng(3)
    sizes = [*draw.integers(1, 700, 900).tolist(), 1000, 1000]
    rows = spark.createDataFrame([(i % 5 or None, n, "x") for i, n in enumerate(sizes)], "doc_id long, length long, offset string")
    found = packed_best_fit(rows, 1000).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == sorted((i % 5, n) for i, n in enumerate(sizes))
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(sequences) <= sum(sizes) // 1000 + 2
    assert packed_best_fit(rows.where(F.lit(False)), 1000).count() == 0


def test_pieces_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some Words here, don't cut.", None, "", "long text " * 90, "<|endoftext|> Ünï", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library, found = Tokenizer.from_file(path), {}
    for r in token_pieces(docs, path, window=64, end_id=0, normalized=folded).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.start == len(found.get(r.doc_id, [])) == 64 * r.piece
        found[r.doc_id] = found.get(r.doc_id, []) + ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
