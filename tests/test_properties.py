"""Queries without an exact SQL statement, checked by their stated bounds and invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ordergrain import jobs
from tests.conftest import data_dir, duck_rows

SCALE = "odd"


@pytest.fixture(scope="module")
def lines(spark):
    return jobs.enriched_order_lines(spark, data_dir(SCALE)).cache()


def test_approx_distinct_within_five_percent(spark, lines):
    got = {r.year: (r.lines, r.distinct_customers)
           for r in jobs.approx_distinct_customers_by_year(spark, data_dir(SCALE)).collect()}
    exact = {r[0]: (r[1], r[2]) for r in lines.where("order_date IS NOT NULL").groupBy(
        F.year("order_date")).agg(F.count(F.lit(1)), F.countDistinct("customer_id")).collect()}
    assert set(got) == set(exact)
    for y, (n, d) in exact.items():
        assert got[y][0] == n
        assert abs(got[y][1] - d) <= 0.05 * d


def test_quantiles_are_values_of_near_rank(spark, lines):
    got = jobs.approx_profit_quantiles_by_category(spark, data_dir(SCALE)).collect()
    labelled = lines.where("profit IS NOT NULL").select(
        F.coalesce("category", F.lit("NA")).alias("c"), F.col("profit").cast("double").alias("p"))
    values = {}
    for r in labelled.collect():
        values.setdefault(r.c, []).append(r.p)
    for row in got:
        vs = sorted(values[row.category])
        n = len(vs)
        assert row.lines == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert v in vs
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark, lines):
    a = jobs.sample_order_lines_by_year(spark, data_dir(SCALE), seed=11)
    b = jobs.sample_order_lines_by_year(spark, data_dir(SCALE), seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    per = {r[0]: r[1] for r in lines.groupBy(F.year("order_date")).count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("year").count().collect()}
    for y, n in per.items():
        k = got.get(y, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.join(lines, "row_id", "left_anti").count() == 0


def test_scd2_has_one_current_version_per_customer(spark):
    h = jobs.customer_history_scd2(spark, data_dir(SCALE))
    per = h.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"),
                                       F.max("version").alias("v"), F.count(F.lit(1)).alias("n"))
    assert per.where("c != 1 OR v != n").count() == 0
    bad = h.where("valid_to IS NOT NULL AND valid_to <= valid_from").count()
    assert bad == 0


def test_attribute_changes_name_only_changed_columns(spark):
    ch = jobs.customer_attribute_changes(spark, data_dir(SCALE))
    assert ch.where("size(changed_columns) = 0 OR previous_day >= load_day").count() == 0


def test_null_key_rejects_match_counts(spark):
    rej = jobs.null_key_rejects(spark, data_dir(SCALE))
    counts = {r.source_table: r[1] for r in rej.groupBy("source_table").count().collect()}
    want = duck_rows(data_dir(SCALE), "SELECT 'bronze_orders', count(*) FROM bronze_orders WHERE "
                     "row_id IS NULL UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers "
                     "WHERE customer_id IS NULL UNION ALL SELECT 'bronze_products', count(*) FROM "
                     "bronze_products WHERE product_id IS NULL")
    assert {t: n for t, n in want if n} == counts
    sample = rej.where("source_table = 'bronze_orders'").first()
    if sample is not None:
        assert '"row_id"' not in sample.record and "T" in sample.record


def test_products_in_several_states_counts(spark):
    out = jobs.products_in_several_states(spark, data_dir(SCALE)).collect()
    for r in out:
        assert r.state_count >= 2
        assert r.state_count == len(r.states) + int(r.has_null_state)
        assert r.extra_lines == r.lines * (r.state_count - 1)
        assert r.states == sorted(r.states)


def test_duplicate_clusters_match_union_find(spark):
    from ordergrain.plans import masters

    master = ("SELECT customer_id, lower(trim(email)) AS e, phone_c FROM (SELECT customer_id, email, "
              f"{masters.phone_sql('phone')} AS phone_c FROM ({masters.LATEST_CUSTOMER_ROWS_SQL}))")
    rows = duck_rows(data_dir(SCALE), master)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first_of = {}
    for cid, email, phone in rows:
        links = []
        if phone is not None and len(phone) == 12 and phone[3] == "-" and phone[7] == "-" \
                and phone.replace("-", "").isdigit():
            links.append("p:" + phone)
        if email:
            links.append("e:" + email)
        for link in links:
            if link in first_of:
                a, b = find(first_of[link]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_of[link] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_duplicate_clusters(spark, data_dir(SCALE)).collect()}
    assert want and got == want
