"""Stored tables: upserts in proportion to their batch, deletes, new columns, and repeated loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ordergrain.sources.tables import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_an_upsert_writes_its_batch_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("kept.lines", spark.range(100_000).select("id", F.lit("old").alias("by")))
    version = store.current_path("kept.lines")
    assert store.upsert("kept.lines", spark.range(7, 8).select("id", F.lit("new").alias("by")), ["id"]) == 100_000
    keys, parts = store.changes("kept.lines")
    assert store.current_path("kept.lines") == version and keys == ["id"] and len(parts) == 1
    assert spark.read.parquet(parts[0]).count() == 1
    gone = spark.createDataFrame([(7, None, True), (8, None, True), (-1, None, True)], "id long, by string, _deleted boolean")
    assert store.upsert("kept.lines", gone, ["id"]) == 99_998
    assert store.upsert("kept.lines", spark.range(8, 9).select("id", F.lit("back").alias("by")), ["id"]) == 99_999
    for df in (store.read("kept.lines"), spark.table("kept.lines"), TableStore(spark, str(tmp_path)).read("kept.lines")):
        assert df.count() == 99_999 and rows(df.where("by <> 'old'")) == [(8, "back")]


def test_changes_that_never_committed_are_not_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), rewrite_share=1000)
    for value in (1, 2, 3):
        store.upsert("kept.few", spark.createDataFrame([(None, value)], "id long, v int"), ["id"])
    assert rows(store.read("kept.few")) == [(None, 3)]
    os.remove(f"{store.changes('kept.few')[1][-1]}/_SUCCESS")
    assert rows(store.read("kept.few")) == [(None, 2)]


def test_many_small_changes_are_written_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), rewrite_share=1000)
    store.upsert("kept.often", spark.createDataFrame([(i, 0) for i in range(5)], "id long, v int"), ["id"])
    for value in range(1, 10):
        store.upsert("kept.often", spark.createDataFrame([(value % 4, value, value == 8)], "id long, v int, _deleted boolean"), ["id"])
    assert len(store.versions("kept.often")) == 1 and len(store.changes("kept.often")[1]) == 3
    assert rows(store.read("kept.often")) == [(1, 9), (2, 6), (3, 7), (4, 0)]


def test_large_changes_become_a_new_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for first in range(0, 5000, 1000):
        store.upsert("kept.grown", spark.range(first, first + 1500), ["id"])
    assert store.count("kept.grown") == 5500
    assert 1 < len(store.versions("kept.grown")) < 5


def test_new_columns_are_added_and_old_rows_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.upsert("kept.wide", spark.createDataFrame([(1, "a")], "id long, x string"), ["id"])
    store.upsert("kept.wide", spark.createDataFrame([(2, "b", 5)], "id long, x string, y int"), ["id"])
    store.upsert("kept.wide", spark.createDataFrame([(3, "c")], "id long, x string"), ["id"])
    assert rows(store.read("kept.wide")) == [(1, "a", None), (2, "b", 5), (3, "c", None)]
    for load, df in enumerate([spark.createDataFrame([(1, "a")], "id long, day string"),
                               spark.createDataFrame([(2, "z", "b")], "id long, more string, day string")]):
        store.append("kept.raw", df, "day", f"load-{load}")
        store.append("kept.raw", df, "day", f"load-{load}")  # the same load again
    for df in (store.read_appended("kept.raw"), spark.table("kept.raw")):
        assert rows(df.select("id", "more", "day")) == [(1, None, "a"), (2, "z", "b")]
    with pytest.raises(ValueError, match="other types for id"):
        store.append("kept.raw", spark.createDataFrame([("1", "a")], "id string, day string"), "day")


def test_upsert_rejects_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="same id"):
        store.upsert("kept.twice", spark.range(3).union(spark.range(1)), ["id"])


def test_loads_are_written_without_sorting_them_by_day(spark, tmp_path, monkeypatch):
    seen, setting = [], "spark.sql.maxConcurrentOutputFileWriters"  # 0: one file at a time, after a sort
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: seen.append(int(spark.conf.get(setting))) or write(*a, **k))
    store, before = TableStore(spark, str(tmp_path)), spark.conf.get(setting)
    store.append("kept.days", spark.range(90).withColumn("day", F.col("id") % 30), "day")
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert rows(store.read_appended("kept.days").groupBy("day").count()) == sorted(((d, 3) for d in range(30)), key=str)
