"""The day-by-day pipeline against the one-pass silver plans, and its restart behaviour."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordergrain.plans import daily, silver
from ordergrain.sources import bronze as src
from ordergrain.sources.tables import TableStore
from tests.conftest import canon_rows, data_dir

ODD = "odd"


def _store(spark, rewrite_share=0.5):
    root = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    return TableStore(spark, root, rewrite_share)


def test_replay_equals_one_pass(spark):
    b = src.read_bronze(spark, data_dir(ODD))
    store = _store(spark)
    rows = daily.backfill_all_batches(store, b)
    assert rows, "no load days"
    replayed = store.read(daily.ORDERS).drop("_processing_date")
    one_pass = silver.enriched_lines(b["bronze_orders"], b["bronze_customers"],
                                     b["bronze_products"])
    assert canon_rows(replayed.collect()) == canon_rows(one_pass.select(*replayed.columns).collect())
    cust = store.read(daily.CUSTOMERS).drop("_processing_date")
    want = silver.customers_master(b["bronze_customers"]).select(*cust.columns)
    assert canon_rows(cust.collect()) == canon_rows(want.collect())
    prod = store.read(daily.PRODUCTS).drop("_processing_date")
    want = silver.products_master(b["bronze_products"]).select(*prod.columns)
    assert canon_rows(prod.collect()) == canon_rows(want.collect())
    gold = store.read("gold.profit_by_year")
    lines_total = one_pass.agg(F.sum("profit")).first()[0]
    assert gold.agg(F.sum("profit_by_year")).first()[0] == lines_total


def test_rerun_after_half_written_version(spark):
    b = src.read_bronze(spark, data_dir(ODD))
    days = daily.all_load_days(b)
    once, again = _store(spark), _store(spark)
    for d in days[:2]:
        daily.run_daily_batch(once, b, d)
    daily.run_daily_batch(again, b, days[0])
    daily.build_customers_day(again, b["bronze_customers"], days[1])
    half = again.next_version_path(daily.PRODUCTS)
    os.makedirs(half)
    with open(os.path.join(half, "part-00000.parquet"), "wb") as fh:
        fh.write(b"truncated")
    assert again.incomplete_versions(daily.PRODUCTS) == [half]
    rows = daily.rerun_batch(again, b, days[1])
    assert len(rows) == 7
    for name in [*daily.SILVER_ORDER, *daily.GOLD]:
        a = once.read(name).drop("_processing_date").collect()
        c = again.read(name).drop("_processing_date").collect()
        assert canon_rows(a) == canon_rows(c), name


def test_upsert_twice_is_upsert_once(spark):
    store = _store(spark)
    schema = "k string, s string, v int"
    store.upsert("t.x", spark.createDataFrame([("a", None, 1), ("b", "s", 2)], schema), ["k", "s"])
    src_rows = spark.createDataFrame([("a", None, 5), ("c", "s", 3)], schema)
    store.upsert("t.x", src_rows, ["k", "s"])
    first = canon_rows(store.read("t.x").collect())
    store.upsert("t.x", src_rows, ["k", "s"])
    assert canon_rows(store.read("t.x").collect()) == first == [("a", None, 5), ("b", "s", 2),
                                                                 ("c", "s", 3)]
    assert spark.table("t.x").count() == 3
