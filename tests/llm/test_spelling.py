"""Spelling variants against a brute-force search over made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ordergrain.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    forms, found = {}, {}
    for word, n in counts.items():
        others = [x for x in counts if near(word, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = len(others)
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (n, forms[word], counts.get(forms[word]), found[word], root)
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = []
    for stem in ("abcabc", "ÀÉîabc", "Bananas", "zzzzzz", "wordings", "x" * 700):
        kinds = {stem}
        for _ in range(60):
            word = draw.choice(sorted(kinds))
            at = draw.randrange(len(word))
            kinds.add(word[:at] + draw.choice(["", "a", "bé", word[at] * 2, "n"]) + word[at + draw.randrange(2):])
        words += [w for w in sorted(kinds) for _ in range(draw.choice([3, 5, 6, 30, 200]))]
    draw.shuffle(words)
    return [None, "", "...", *[" ".join(words[i:i + 50]) + "." for i in range(0, len(words), 50)]]


def test_forms_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = brute_force(texts)
    assert any(x[4] not in (word, x[1]) for word, x in expected.items())  # a root behind the form
    for size in (spelling.INDEX_WORDS, 16):  # whole groups, and groups split into parts
        monkeypatch.setattr(spelling, "INDEX_WORDS", size)
        rows = spelling.spelling_forms(docs).collect()
        assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in rows} == expected
        assert len(rows) == len(expected)
    assert spelling.spelling_forms(docs.where("false")).count() == 0
