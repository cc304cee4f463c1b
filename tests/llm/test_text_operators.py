"""Text operators on small rows, with nulls, empty and long texts, repeated rows and clashing names.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from ordergrain.llm import vector_search
from ordergrain.llm.decontamination import contamination, decontaminated
from ordergrain.llm.language import language_samples, with_language
from ordergrain.llm.near_duplicates import near_duplicates
from ordergrain.llm.packing import differenced, pack_sequences
from ordergrain.llm.pseudonyms import pseudonymized
from ordergrain.llm.quality import fit_quality, rising, score_quality, with_statistics
from ordergrain.llm.repeated_passages import without_repeats
from ordergrain.llm.token_counts import count_tokens
from ordergrain.llm.toxicity import fit_toxicity, score_toxicity
from ordergrain.llm.vector_search import top_k

WORDS = ["river", "stone", "Cloud", "lamp,", "green.", "walks", "über", "niño", "don't", "7", "paper", "house"]


def prose(seed: int, count: int, words: list[str] = WORDS) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(90)) for _ in range(count))


def table(spark, texts):
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def texts():
    shared, first = prose(1, 60), prose(2, 300)
    changed = first.split(" ")
    changed[150] = "changed"
    return [first, None, "", " ".join(changed), first, prose(3, 40) + " " + shared + " " + prose(4, 40),
            shared + " " + prose(5, 200), "one", "a b", "x" * 5000, "<|endoftext|> tail's  end\n", prose(6, 4000), "ONE"]


def tokenizer(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_are_those_of_the_library(spark, texts):
    path, library = tokenizer("word_bpe_49k.json")
    docs = table(spark, texts)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packing_puts_each_token_in_one_place(spark, texts):
    path, library = tokenizer("byte_bpe_50k.json")
    pieces = pack_sequences(table(spark, texts), path, window=256).collect()
    found: dict[int, dict[int, bytes]] = {}
    sequences: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        found.setdefault(p.doc_id, {})[p.start] = bytes(p.tokens)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part in sorted(found[i].items())), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or a power of two
    assert pack_sequences(table(spark, texts).limit(0), path).count() == 0


def test_differencing_balances_groups():
    groups = differenced([8, 7, 6, 5, 4], 2)
    assert sorted(i for _, items in groups for i in items) == [0, 1, 2, 3, 4]
    assert max(total for total, _ in groups) <= 16


def test_pseudonyms_keep_formats_and_links(spark):
    docs = table(spark, ["card 4111 1111 1111 1111 or 4111-1111-1111-1111, not 4111111111111112", "ann.b@mail.example.com; ANN.B@mail.example.com",
                         "on 1984-02-29 at 10.20.30.40", None, "", "plain 12 words"])
    rows = [r.text for r in pseudonymized(docs, "test secret", count="n_tokens").orderBy("doc_id").collect()]
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", rows[0])
    assert len(cards) == 2 and len({re.sub(r"\D", "", c) for c in cards}) == 1 and "4111 1111" not in rows[0]
    digits = [int(d) for d in re.sub(r"\D", "", cards[0])][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert "4111111111111112" in rows[0]
    mails = rows[1].split("; ")
    assert mails[0] == mails[1] and re.fullmatch(r"\w{3}\.\w@mail\.example\.com", mails[0]) and "ann.b" not in rows[1]
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d at \d+\.\d+\.\d+\.\d+", rows[2]) and "1984-02-29" not in rows[2]
    assert rows[3:] == [None, "", "plain 12 words"]


def test_cards_beside_short_numbers(spark):
    # the usual sample card numbers, beside made-up codes and dates
    cards = ["4111 1111 1111 1111", "3782 822463 10005", "4111111111111111", "4111-1111-1111-1111"]
    around = ["{}", "{} 123", "{} 12/27", "12 {}", "7 123 12 {} 123 9", "{}-123", "on 1984-02-29 {} 1984-02-29"]
    docs = table(spark, [form.format(card) for card in cards for form in around] + ["4111 1111 1111 1112 123"])
    rows = [r.text for r in pseudonymized(docs, "test secret").orderBy("doc_id").collect()]
    for i, card in enumerate(cards):
        alone, *others = rows[i * len(around):(i + 1) * len(around)]
        assert alone != card and others[:-1] == [form.format(alone) for form in around[1:-1]]
        assert alone in others[-1] and "1984-02-29" not in others[-1]
    assert rows[-1] == "4111 1111 1111 1112 123"


def test_dates_of_timestamps(spark):
    docs = table(spark, ["1984-02-29", "1984-02-29T00:00:00Z", "1984-02-29Tx"])
    day, stamp, word = [r.text for r in pseudonymized(docs, "test secret").orderBy("doc_id").collect()]
    assert day != "1984-02-29" and stamp == f"{day}T00:00:00Z" and word == "1984-02-29Tx"


def test_repeats_match_brute_force(spark, texts):
    want, seen = {}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        want[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = without_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in got} == want
    assert without_repeats(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates(table(spark, texts), size=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert label[3] == label[4] == 0 and label[12] == 7


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    one, two, three = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(1, one), (1, two), (2, one), (None, three), (None, three), (None, one), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(row) for row in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (1, two), (None, three), (3, ""), (4, None)], key=str)


def test_contamination_matches_brute_force(spark, texts):
    items = {10: " ".join((texts[5] or "").split(" ")[50:70]), 2: "a b", 3: None, 4: "nothing of this is in any of the texts that we have here today at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, item_text in items.items():
            other = words(item_text)
            size = min(13, len(other))
            windows = {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        want[i] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    got = contamination(table(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    assert {r.doc_id for r in decontaminated(table(spark, texts), benchmark).collect()} == {i for i, w in want.items() if not w[3]}


def test_search_is_exact(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 8)) * draw.uniform(0.1, 3, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (5, vectors[5].tolist())]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=50, k=7).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:7]
        assert [(-r.score, r.id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == best


def test_search_over_many_buckets_is_exact(spark, monkeypatch):
    for name, size in (("BUCKET", 50), ("BLOCK", 4), ("SLICE", 3)):
        monkeypatch.setattr(vector_search, name, size)
    draw = np.random.default_rng(6)
    vectors = [draw.normal(size=8 if i % 7 else 3) * draw.uniform(0.01, 3) for i in range(3000)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in top_k(rows, every=100, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((-row.score, row.id))
    whole = [np.floor(v * 1024).astype(int) for v in vectors]
    assert found == {q: sorted((-int(v @ whole[q]), i) for i, v in enumerate(whole) if i != q and len(v) == len(whole[q]))[:5]
                     for q in range(0, 3000, 100)}
    assert top_k(rows.where("vec_id < 0"), every=100).count() == 0


def test_language_by_fewest_phrases(spark):
    english, other = ["the", "river", "runs", "with", "stone"], ["der", "fluss", "schnell", "über", "nicht"]
    rows = [(i, prose(i, 60, english if i % 2 else other), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "en"), (61, "12 !", None)], "doc_id long, text string, lang string")
    samples = language_samples(docs, F.col("doc_id") < 30)
    got = {r.doc_id: r.language.lang for r in with_language(docs, samples).collect()}
    assert got == {**{i: lang for i, _, lang in rows}, 60: "und", 61: "und"}
    assert with_language(docs, ()).where("language.lang = 'und'").count() == 62


def test_toxicity_from_positive_and_unlabelled(spark):
    rows = [(i, prose(i, 60) + (" vile42 muck" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, F.col("doc_id") < 300)
    got = {r.doc_id: r.score >= 0.3 for r in score_toxicity(docs, model).collect()}
    assert np.mean([got[i] == (i % 5 == 0) for i in range(300, 400)]) > 0.97 and not got[400]
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0), F.lit(True))).where("score > 0.01").count() == 0


def test_toxicity_does_not_grow_with_length(spark):
    # made-up words: each of the ten is commoner in toxic text, and a long clean text has them all
    draw = random.Random(7)
    text = lambda seed, share: prose(seed, 40) + "".join(f" sour{c}" for c in "abcdefghij" if draw.random() < share)
    rows = [(i, text(i, 0.5 if i % 5 == 0 else 0.05)) for i in range(1000)]
    long = [" ".join(text(1000 * i + j, 0.05) for j in range(1, 100)) for i in range(1, 21)]
    docs = spark.createDataFrame([*rows, *((1000 + i, t) for i, t in enumerate(long))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "doc_id long, toxic int")
    got = {r.doc_id: r.score >= 0.3 for r in score_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") < 800)).collect()}
    assert np.mean([got[i] for i in range(800, 1000, 5)]) > 0.9
    assert np.mean([got[1000 + i] for i in range(20)]) < 0.1


def test_toxicity_learns_from_long_texts(spark):
    # made-up words stand for toxic ones
    rows = [(i, " ".join([prose(i, 50) + " vile42 muck" * (i % 4 == 0)] * 70)) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, "vile42 muck"), (81, prose(81, 20))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    assert min(len(text) for _, text in rows) > 20_000
    got = {r.doc_id: r.score >= 0.3 for r in score_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") < 80)).collect()}
    assert got[80] and not got[81]


def test_quality_held_out(spark):
    rows = [(i, prose(i, 80) if i % 3 else "%% | ".join(prose(i, 80).split(" ")), int(i % 3 > 0)) for i in range(300)]
    docs = with_statistics(spark.createDataFrame([*rows, (300, None, None)], "doc_id long, text string, label int"))
    got = score_quality(docs, fit_quality(docs.where("doc_id < 200"))).where("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.7) == (r.label == 1) for r in got if r.label is not None]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in score_quality(docs, fit_quality(docs.limit(0))).collect()} == {0.5}
    assert rising(np.array([1.0, 3.0, 2.0]), np.ones(3)).tolist() == [1.0, 2.5, 2.5]
