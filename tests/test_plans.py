"""Physical plans: pruning and pushdown reach the scan, and silver and reports stay on the JVM."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ordergrain import jobs
from ordergrain.plans import reports, silver
from ordergrain.sources import bronze
from tests.conftest import data_dir


BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_reports_run_no_python(spark):
    folder = data_dir("odd")
    for job in (jobs.enriched_order_lines, jobs.report_profit_by_year_category,
                jobs.customer_history_scd2, jobs.loss_making_products):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_reports_read_only_the_columns_they_need(spark):
    plan = _plan(jobs.unparseable_values_by_batch(spark, data_dir("odd")))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "customer_id" not in schema and "order_date" in schema


def test_reports_join_only_what_they_show(spark):
    folder = data_dir("odd")
    plan = _plan(jobs.ship_delay_by_mode(spark, folder))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
    plan = _plan(jobs.report_profit_by_year_customer(spark, folder))
    assert "bronze_products" not in plan and "bronze_customers" in plan


def test_silver_lookups_do_not_move_whole_lines(spark):
    b = bronze.read_bronze(spark, data_dir("odd"))
    df = silver.silver_enriched_orders(b["bronze_orders"], b["bronze_customers"], b["bronze_products"])
    spark.conf.set(BROADCAST, -1)  # as if all tables were large
    try:
        parts = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    finally:
        spark.conf.unset(BROADCAST)
    moved = [part for part in parts if ") Exchange" in part and "ship_mode" in part]
    assert moved and all("hashpartitioning(row_id" in part for part in moved)
    assert not any("WindowGroupLimit" in part and "ship_mode" in part for part in parts)  # it would sort every loaded row


def test_gold_summary_does_not_sort_the_lines(spark):
    day = dt.date(2016, 2, 1)
    lines = spark.createDataFrame(
        [(day, "Tables", "Desks", "C-1", "Bo", 1), (day, None, "Desks", "C-1", "Al", 2), (None, "Tables", None, "C-1", None, None),
         (None, None, None, None, None, 4)],
        "order_date date, category string, sub_category string, customer_id string, customer_name string, profit int") \
        .withColumn("profit", F.col("profit").cast("decimal(18,2)"))
    summary = reports.gold_summary(lines)
    steps = [line.strip(" :+-*()0123456789") for line in _plan(summary).split("\n")]
    expand = next(i for i, step in enumerate(steps) if step.startswith("Expand"))
    assert steps[expand - 1].startswith("HashAggregate")
    got = {name: {tuple(map(str, r)) for r in reports.gold_from_summary(summary, name).collect()} for name in reports.GOLD_SETS}
    assert got == {
        "gold.profit_by_year": {("2016", "3.00"), ("None", "4.00")},
        "gold.profit_by_product_category": {("Tables", "1.00"), ("NA", "6.00")},
        "gold.profit_by_product_subcategory": {("Desks", "3.00"), ("NA", "4.00")},
        "gold.profit_by_customer": {("C-1", "Al", "3.00"), ("None", "None", "4.00")}}
