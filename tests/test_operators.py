"""Operators against brute-force versions on small tables the tests build."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordergrain.operators.components import connected_components
from ordergrain.operators.dedup import latest_per_key


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = {}
    for n, v in edges:
        by_value.setdefault(v, []).append(n)
        find(n)
    for nodes in by_value.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"c{rng.randrange(60):03d}", f"v{rng.randrange(45)}") for _ in range(80)]
    edges += [(f"c{i:03d}", "chain") for i in (100, 101)] + [("c101", "x"), ("c102", "x")]
    df = spark.createDataFrame(edges, "node string, value string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_connected_components_of_a_long_chain_keep_a_true_size_estimate(spark):
    ends = spark.range(60).select(F.xxhash64("id").alias("node"), F.xxhash64(F.col("id") + 1).alias("next"), F.col("id").alias("value"))
    found = connected_components(ends.select("node", "value").union(ends.select("next", "value")))
    assert found.count() == 61 and found.select("component").distinct().count() == 1
    estimate = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(estimate.bitLength() if hasattr(estimate, "bitLength") else estimate.bit_length()) < 64


def test_latest_per_key_ignores_input_order(spark):
    rows = [(1, "b", 5), (1, "a", 5), (1, None, 5), (1, "z", 3), (2, None, 1), (2, None, 1)]
    schema = "k int, v string, _processing_date int"
    a = latest_per_key(spark.createDataFrame(rows, schema), ["k"]).orderBy("k").collect()
    b = latest_per_key(spark.createDataFrame(rows[::-1], schema).repartition(3), ["k"]) \
        .orderBy("k").collect()
    assert a == b
    assert [(r.k, r.v) for r in a] == [(1, "a"), (2, None)]


def test_stamp_and_reject_count(spark):
    import datetime as dt

    from ordergrain.operators.enrich import count_rejects, stamp_processing_time
    from ordergrain.sources.files import read_table

    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, None)], "k int, v string")
    at = dt.datetime(2024, 3, 18, 5, 6, 7)
    stamped = stamp_processing_time(df, at)
    assert {r._processing_date for r in stamped.collect()} == {at}
    now = stamp_processing_time(df).first()._processing_date
    assert now.microsecond == 0
    assert count_rejects(df, ["k"]).first().rejects == 2
    stamped.createOrReplaceTempView("stamped_rows")
    assert read_table(spark, "stamped_rows").count() == 3
