"""Cases that simple versions get wrong: words chosen to collide, rare languages, numbers that must stay valid.

All words and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from ordergrain.llm.language import language_samples, with_language
from ordergrain.llm.near_duplicates import near_duplicates
from ordergrain.llm.packing import pack_sequences
from ordergrain.llm.pseudonyms import pseudonymized
from ordergrain.llm.token_counts import count_tokens


def test_long_words_that_polynomial_hashes_confuse(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    texts = [first, second, f"{first} {second}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    components = {r.doc_id: r.component_id for r in near_duplicates(docs, size=1, percent=90).collect()}
    assert components == {0: 0, 1: 1, 2: 2}
    words, levels = (f"{folder}/{name}" for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    size = lambda path: {i: len(Tokenizer.from_file(path).encode(t).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, words).collect()} == size(words)
    packed = pack_sequences(docs, levels).select("doc_id", "doc_tokens").distinct().collect()
    assert {r.doc_id: r.doc_tokens - 1 for r in packed} == size(levels)


def test_language_with_few_labelled_documents_beside_a_related_one(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    shared = [word() for _ in range(300)]
    words = {name: draw.sample(shared + [word() for _ in range(300)], 600) for name in ("common", "rare")}
    names = ["common"] * 200 + ["rare"] * 6 + ["common", "rare"] * 100
    rows = [(i, " ".join(words[name][int(600 * draw.random() ** 2)] for _ in range(60)), name) for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(docs, F.col("doc_id") < 206)
    assert [name for name, _ in samples] == ["common", "rare"]
    assert len(samples[1][1]) > 0.9 * sum(len(text) for i, text, name in rows[:206] if name == "rare")
    right = with_language(docs, samples).where("doc_id >= 206 and language.lang = lang").groupBy("lang").count().collect()
    assert len(right) == 2 and all(r["count"] >= 90 for r in right)


def test_social_security_numbers_stay_valid_and_distinct(spark):
    draw = random.Random(2)
    numbers = {f"{draw.choice([*range(1, 666), *range(667, 900)]):03}-{draw.randint(1, 99):02}-{draw.randint(1, 9999):04}"
               for _ in range(2000)}
    docs = spark.createDataFrame([(n, 7, 8) for n in numbers], "text string, _found int, _cards int")
    rows = pseudonymized(docs, "test secret").collect()
    made = {r.text for r in rows}
    assert len(made) == len(numbers) and len(made & numbers) < 5 and {(r["_found"], r["_cards"]) for r in rows} == {(7, 8)}
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in made)
