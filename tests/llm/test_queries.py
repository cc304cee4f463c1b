"""The jobs over whole tables and the corpus pipeline, on small tables with odd rows.

All texts, addresses and labels below are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ordergrain.llm import queries
from tests.llm.test_text_operators import prose, tokenizer

ORIGINAL, COPY, LEAKED, PERSONAL, NO_TEXT, EMPTY = range(300, 306)
ADDRESS = "anna.sample@example.org"


def toxic(doc: int) -> bool:
    return doc < 300 and doc % 5 == 0


@pytest.fixture(scope="module")
def texts():
    passage = prose(800, 40)
    return {**{i: prose(i, 60) + (" vile42 muck" if toxic(i) else "") for i in range(300)},
            ORIGINAL: prose(900, 300), COPY: prose(900, 300) + " tail", LEAKED: prose(901, 20) + " " + passage,
            PERSONAL: f"{prose(902, 30)} {ADDRESS} {prose(903, 30)}", NO_TEXT: None, EMPTY: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "de" if i % 2 else "en", "web", len(t or "")) for i, t in texts.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(not toxic(i)), int(toxic(i))) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, prose(800, 40)), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(place, f"{name}.parquet"))
    return place


def test_pieces_have_the_checksums_of_their_tokens(spark, folder, texts):
    _, library = tokenizer("byte_bpe_50k.json")
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    covered = dict.fromkeys(ids, 0)
    for row in queries.pack_documents(spark, folder).collect():
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(np.array(part, "<u4").tobytes()), len(ids[row.doc_id]))
        covered[row.doc_id] += row.length
    assert covered == {i: len(x) for i, x in ids.items()}


@pytest.mark.parametrize(("job", "folds", "left_out", "least"), [
    (queries.score_toxic_documents, 4, 2, queries.TOXIC), (queries.classify_quality, 4, 2, queries.GOOD_QUALITY)])
def test_scores_come_with_folds_and_thresholds(spark, folder, texts, job, folds, left_out, least):
    found = job(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        assert 0 <= row.score <= 1
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == left_out)
        assert row.predicted == int(row.score >= least)


def test_toxic_documents_outside_the_fit_are_found(spark, folder):
    held_out = [r for r in queries.score_toxic_documents(spark, folder).collect() if r.held_out]
    assert {r.doc_id for r in held_out if r.predicted} == {r.doc_id for r in held_out if toxic(r.doc_id)}


def test_contaminated_documents_name_their_items(spark, folder):
    found = {r.doc_id: r for r in queries.find_contaminated_documents(spark, folder).collect()}
    assert [i for i, r in found.items() if r.contaminated] == [LEAKED]
    assert (found[LEAKED].n_items, found[NO_TEXT].n_words) == (1, 0)


def test_pipeline_keeps_clean_documents_only(spark, folder, texts):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {i for i in texts if not toxic(i)} - {COPY, LEAKED}
    _, library = tokenizer("byte_bpe_50k.json")
    parts = sorted((p.start, bytes(p.tokens)) for p in pieces if p.doc_id == PERSONAL)
    text = library.decode(np.frombuffer(b"".join(part for _, part in parts), "<u4")[:-1].tolist())
    assert ADDRESS not in text
    assert "@" in text
    assert text.startswith(prose(902, 30))


def test_stages_keep_columns_with_names_of_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 290")
    mine = docs.selectExpr("*", "doc_id AS toxicity", "doc_id AS text_key", "doc_id AS component_id")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, mine, folder)
        assert kept.columns == mine.columns
        assert kept.where("toxicity = doc_id AND text_key = doc_id AND component_id = doc_id").count() == kept.count() > 0
