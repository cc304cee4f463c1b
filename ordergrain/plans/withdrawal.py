"""Undo a faulty load: silver and gold become what they would be had the day never been loaded.

Only what the day touched is built again: the master rows whose keys it loaded, and the order lines
that it brought or that look up one of those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.values import load_day
from ordergrain.plans import daily, ingest
from ordergrain.plans.silver import (
    STAMP,
    attach_masters,
    current_order_lines,
    customers_master,
    products_master,
    run_time,
    select_batch,
    type_order_values,
    up_to_day,
)
from ordergrain.sources.tables import DELETED, TableStore

MASTERS = {"customers": (daily.CUSTOMERS, ["customer_id"], customers_master),
           "products": (daily.PRODUCTS, ["product_id", "state"], products_master)}
LOOKED_UP = ("customer_name", "country", "category", "sub_category")


def _restore_master(store: TableStore, entity: str, batch: DataFrame, remaining: DataFrame) -> None:
    """Give each key of ``batch`` the master row that the remaining loads have for it, or none."""
    name, keys, build = MASTERS[entity]
    touched = batch.where(F.col(keys[0]).isNotNull()).select(*keys).distinct()
    same = F.expr(" AND ".join(f"s.{k} <=> c.{k}" for k in keys))
    rebuilt = build(remaining.alias("s").join(touched.alias("c"), same, "left_semi")) \
        .withColumn(STAMP, run_time()).withColumn(DELETED, F.lit(False)).checkpoint()
    gone = touched.alias("s").join(rebuilt.alias("c"), same, "left_anti").withColumn(DELETED, F.lit(True))
    store.upsert(name, rebuilt.unionByName(gone, allowMissingColumns=True), keys)


def _changed_lines(store: TableStore, day: dt.date, batch: dict[str, DataFrame], remaining: dict[str, DataFrame]) -> DataFrame:
    """Lines that differ without the day: their new values, ``_deleted``, ``changed_columns`` and ``profit_before``.

    The day's own lines get the version that was loaded before it; later lines only look up their masters again.
    """
    lines = store.read(daily.ORDERS)
    touched = lines.where(F.col("load_day") >= F.lit(day))
    for entity, key in (("customers", "customer_id"), ("products", "product_id")):
        # staged, so that Spark knows how few keys these are and leaves the lines where they are
        loaded = store.staged(batch[entity].select(key).dropna().distinct().withColumn(f"_{entity}", F.lit(True)))
        touched = touched.join(loaded, key, "left")
    touched = touched.where((F.col("load_day") == F.lit(day)) | F.col("_customers") | F.col("_products")) \
        .select(*lines.columns).checkpoint()
    own = touched.where(F.col("load_day") == F.lit(day)).select("row_id")
    earlier = up_to_day(remaining["orders"], day).join(own, "row_id", "left_semi").select(*remaining["orders"].columns)
    values = [c for c in lines.columns if c not in (*LOOKED_UP, STAMP)]
    rebuilt = touched.where(F.col("load_day") > F.lit(day)).select(*values) \
        .unionByName(type_order_values(current_order_lines(earlier)).select(*values))
    rebuilt = attach_masters(rebuilt, remaining["customers"], remaining["products"]).withColumn(STAMP, run_time())
    compared = [c for c in lines.columns if c not in ("row_id", "load_day", STAMP)]
    differs = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")), F.lit(c)) for c in compared]
    gone = F.col("c.row_id").isNull()
    return touched.alias("s").join(rebuilt.alias("c"), F.col("s.row_id") == F.col("c.row_id"), "left").select(
        "s.row_id", *[f"c.{c}" for c in lines.columns if c != "row_id"], gone.alias(DELETED),
        F.when(gone, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed_columns"),
        F.col("s.profit").alias("profit_before"), (F.col("s.load_day") != F.col("c.load_day")).alias("moved")) \
        .where(F.col(DELETED) | F.col("moved") | (F.size("changed_columns") > 0)).checkpoint()


def withdraw_load_day(store: TableStore, day: dt.date) -> DataFrame:
    """Take one load day out of bronze and correct silver and gold; one row per order line that is gone or differs.

    Bronze is changed last, so a run that stopped part way is simply run again.  A day without rows changes
    nothing.  Lines that the day brought are built from bronze again: changes that silver got in
    another way have to be applied to them once more.
    """
    bronze = {entity: ingest.bronze_table(store, entity) for entity in ingest.BRONZE_NAMES}
    batch = {entity: select_batch(rows, day) for entity, rows in bronze.items()}
    remaining = {entity: rows.where(load_day(F.col(STAMP)) != F.lit(day)) for entity, rows in bronze.items()}
    changed = _changed_lines(store, day, batch, remaining)
    if any(not rows.isEmpty() for rows in batch.values()):
        for entity in MASTERS:
            _restore_master(store, entity, batch[entity], remaining[entity])
        store.upsert(daily.ORDERS, changed.drop("changed_columns", "profit_before", "moved"), ["row_id"])
        daily.refresh_gold(store)
        for name in ingest.BRONZE_NAMES.values():
            store.withdraw(name, ingest.PARTITION, day)
    return changed.where(F.col(DELETED) | (F.size("changed_columns") > 0)).select(
        "row_id", F.when(F.col(DELETED), "removed").otherwise("changed").alias("outcome"), "changed_columns",
        "profit_before", F.col("profit").alias("profit_after"))
