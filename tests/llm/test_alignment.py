"""Tokenizer alignment against a brute-force version on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from ordergrain.llm.alignment import aligned_tokens
from ordergrain.llm.merges import byte_letters

TEXTS = ["The quick brown fox doesn't jump.", "The quick brown fox doesn't jump.", None, "", "naïve Ünïcode ☃ 12345",
         "  two  blanks\n\nand lines ", "<|endoftext|> <s> plain", "a▁b", "unbelievably tokenisation " * 300, "x", "\u0000nul", "ﬁne ①"]


def brute_force(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    linked, groups = [], []
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode())
             for i in two.encode(text or "")]
        if not text or b"".join(x for _, x in a) != spaced or b"".join(x for _, x in b) != spaced:
            a = b = []
        spans = []
        for tokens in (a, b):
            at, found = 0, []
            for i, x in tokens:
                found.append((i, at, at + len(x)))
                at += len(x)
            spans.append(found)
        linked.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        cuts = [0, *sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})]
        groups.append(";".join("|".join(",".join(str(i) for i, s, e in side if x <= s and e <= y) for side in spans)
                               for x, y in zip(cuts, cuts[1:])))
    counts = Counter(pair for pairs in linked for pair in set(pairs))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [(i, len(pairs), sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs), found or None)
            for i, (pairs, found) in enumerate(zip(linked, groups))]


def test_alignment_equals_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, copies string")
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    expected = brute_force(TEXTS)
    for frequent in (8, 1 << 19):  # few pairs broadcast, and all of them
        rows = aligned_tokens(docs, *files, frequent=frequent).orderBy("doc_id").collect()
        assert [(r.doc_id, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == expected
        for row in rows:
            sides = [part.split("|") for part in (row.groups or "").split(";")] if row.groups else []
            assert row.n_groups == len(sides)
            assert (row.n_a, row.n_b) == tuple(sum(len(s[k].split(",")) for s in sides) for k in (0, 1))
    assert aligned_tokens(docs.where(F.lit(False)), *files).count() == 0
