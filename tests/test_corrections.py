"""Corrections, merged accounts and profit history against plain replays and brute force (made-up rows)."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from ordergrain.operators.pairs import sharing_pairs
from ordergrain.plans import daily, history, people, reports, silver
from ordergrain.sources import bronze as src
from ordergrain.sources.tables import TableStore
from tests.conftest import data_dir


def test_profit_history_equals_a_replay(spark):
    b = src.read_bronze(spark, data_dir("odd"))
    days = daily.all_load_days(b)
    found = history.gold_profit_history(b["bronze_orders"], days).collect()
    value = {(r.load_day, r.year): r for r in found}
    assert len(value) == len(found)
    before: dict = {}
    for day in days:
        lines = silver.enriched_lines(b["bronze_orders"], None, None, day)
        now = {r.year: r.profit_by_year for r in reports.profit_by_year(lines).collect()}
        assert now == {year: r.profit_by_year for (d, year), r in value.items() if d == day}
        for year, profit in now.items():
            row = value[day, year]
            assert row.change == (profit or 0) - (before.get(year) or 0) == row.from_new_lines + row.from_corrections
        before = now


def test_pairs_of_a_common_value_are_made_once(spark):
    rows = [("phone", i) for i in range(40)] + [("rare", 1), ("rare", 50), ("alone", 3), (None, 1), (None, 2), ("rare", 1)]
    found = sharing_pairs(spark.createDataFrame(rows, "v string, i int"), "i", "v", part=7).collect()
    assert sorted(map(tuple, found)) == sorted([*[("phone", *p) for p in combinations(range(40), 2)], ("rare", 1, 50)])


def test_accounts_of_one_person_are_merged(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 5, tzinfo=dt.timezone.utc)
    accounts = [("a", "Ann", "X@mail.example ", "222-333-4444", 0), ("b", "Ann", None, "(222)333-4444", 2), ("c", "Bo", "x@mail.example", None, 2),
                ("d", "Di", "", "--", 0), ("e", "Ed", "", "--", 0)]
    rows = [(i, name, mail, phone, *[None] * 7, day + dt.timedelta(days=later)) for i, name, mail, phone, later in accounts]
    customers = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in src.CUSTOMER_COLUMNS[:-1]) + ", _processing_date timestamp")
    pairs = people.customer_merge_candidates(customers).orderBy("customer_id_2").collect()
    assert [tuple(p) for p in pairs] == [("a", "b", "Ann", "Ann", ["phone"], "222-333-4444", None, "a", 3),
                                         ("a", "c", "Ann", "Bo", ["email"], None, "x@mail.example", "a", 3)]
    store = TableStore(spark, str(tmp_path))
    lines = spark.createDataFrame([("b", 2), ("c", 3), ("c", None), ("d", None), ("zz", 9), (None, 9)], "customer_id string, profit int") \
        .withColumn("profit", F.col("profit").cast("decimal(18,2)"))
    merged = people.merge_duplicate_customers(store, customers, lines).orderBy("customer_id").collect()
    assert [(r.customer_id, r.merged_ids, r.customer_name, r.lines, r.profit) for r in merged] == [
        ("a", ["a", "b", "c"], "Ann", 3, 5), ("d", ["d"], "Di", 1, None), ("e", ["e"], "Ed", 0, None)]
    assert {r.customer_id: r.merged_into for r in spark.table(people.MERGES).collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def _stored_customers(spark, path):
    """Customers in a small file, which Spark would take for a small table."""
    rows = spark.range(20).select(*[F.concat(F.lit(f"{c} "), F.col("id") % (20 if c == "customer_id" else 5)).alias(c)
                                    for c in src.CUSTOMER_COLUMNS[:-1]], F.timestamp_seconds("id").alias(src.STAMP))
    rows.write.parquet(path)
    return spark.read.parquet(path)


def test_names_of_merge_candidates_are_joined_without_the_driver(spark, tmp_path):
    found = people.customer_merge_candidates(_stored_customers(spark, f"{tmp_path}/customers"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [customer_id_") == 3 and "HashJoin [customer_id_" not in plan


def test_merged_accounts_are_joined_without_the_driver(spark, tmp_path):
    lines = spark.createDataFrame([("customer_id 1", 2)], "customer_id string, profit int")
    found = people.merge_duplicate_customers(TableStore(spark, f"{tmp_path}/tables"), _stored_customers(spark, f"{tmp_path}/customers"), lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [customer_id#") == 2 and "HashJoin [customer_id#" not in plan
