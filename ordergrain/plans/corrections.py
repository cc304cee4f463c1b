"""Corrections to silver after the daily loads: change batches, and lines loaded before their masters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.values import load_day
from ordergrain.operators.enrich import enrich_with_customers, enrich_with_products
from ordergrain.plans import daily
from ordergrain.plans.silver import ENRICHED_COLUMNS, STAMP, one_product_row, run_time, type_order_values
from ordergrain.sources.tables import DELETED, TableStore

QUARANTINE = "quarantine.order_changes"
BATCH = ("batch_day date, applied boolean, rejects bigint, disputed bigint, inserted bigint, updated bigint, "
         "deleted bigint, row_count bigint, profit decimal(28,2)")


def _held(lines: DataFrame, *by: str) -> list:
    """Rows, rows with a profit, and the sum of profits, over all lines or for each value of ``by``."""
    return lines.groupBy(*by).agg(F.count("*").alias("rows"), F.count("profit").alias("priced"), F.sum("profit").alias("profit")).collect()


def apply_batch(store: TableStore, changes: DataFrame, day, held: tuple) -> tuple[tuple, tuple]:
    """Apply one day's changes to ``silver.enriched_orders``, wholly or not at all; return its row of the report.

    Rows without a row_id or with an unknown operation are set aside.  If what remains changes a line
    twice, the whole batch is set aside and the table stays as it is.  Identical rows count once.

    ``held`` tells what the table holds: rows, rows with a profit, and the sum of profits.  It is returned as it is
    after the batch, worked out from the lines that come and go, so the table is read once for each batch.
    """
    # staged, not checkpointed: Spark then knows that the batch is small and does not shuffle the stored lines for it
    batch = store.staged(changes.distinct().withColumn("usable", F.col("row_id").isNotNull() & F.col("op").isin("upsert", "delete")))
    usable = batch.where("usable").drop("usable")
    rejects = batch.where("not coalesce(usable, false)").count()
    disputed = usable.groupBy("row_id").count().where("count > 1").count()
    reason = F.when(F.coalesce("usable", F.lit(False)), "a line is changed twice in this batch").otherwise("no row_id or unknown op")
    aside = batch if disputed else batch.where("not coalesce(usable, false)")
    store.replace_part(QUARANTINE, f"batch={day}", aside.withColumn("reason", reason).drop("usable"))
    counts = {"inserted": 0, "updated": 0, "deleted": 0}
    if not disputed:
        typed = type_order_values(usable)
        gone = {r.op: r for r in _held(store.read(daily.ORDERS).select("row_id", "profit").join(usable.select("row_id", "op"), "row_id"), "op")}
        come = _held(typed.where("op = 'upsert'"))[0]
        updated, deleted = (gone[op].rows if op in gone else 0 for op in ("upsert", "delete"))
        counts = {"inserted": come.rows - updated, "updated": updated, "deleted": deleted}
        lines = enrich_with_customers(typed, store.read(daily.CUSTOMERS))
        lines = enrich_with_products(lines, store.read(daily.PRODUCTS).drop(STAMP))
        store.upsert(daily.ORDERS, lines.select(*ENRICHED_COLUMNS, F.lit(day).alias("load_day"), run_time().alias(STAMP),
                                                (F.col("op") == "delete").alias(DELETED)), ["row_id"], counted=False)
        held = tuple(before + (new or 0) - sum(r[i] or 0 for r in gone.values())
                     for i, (before, new) in enumerate(zip(held, come, strict=True), 1))
    rows, priced, profit = held
    return (day, not disputed, rejects, disputed, *counts.values(), rows, profit if priced else None), held


def apply_order_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply change batches, one per UTC day of ``_processing_date``, in order; one report row per batch."""
    dated = changes.withColumn("day", load_day(F.col(STAMP)))
    days = [r.day for r in dated.select("day").distinct().orderBy("day").collect()]
    rows, priced, profit = _held(store.read(daily.ORDERS))[0]
    held, report = (rows, priced, profit or Decimal(0)), []
    for day in days:
        row, held = apply_batch(store, dated.where(F.col("day") == F.lit(day)).drop("day"), day, held)
        report.append(row)
    return store.spark.createDataFrame(report, BATCH)


def fill_late_master_data(store: TableStore) -> DataFrame:
    """Fill in customers and products that the masters learnt after a line was loaded; refresh gold; return those lines.

    A line loaded before its customer (or product) has no customer name (or category); a known customer without a
    name has ``NA``.  So only lines that lack one are looked up, values found at load time stay, and a second run finds
    nothing to do.  ``filled`` says what was added.
    """
    lines = store.read(daily.ORDERS)
    customers = store.read(daily.CUSTOMERS).select(
        "customer_id", F.col("customer_name").alias("_name"), F.col("country").alias("_country"), F.lit(True).alias("_customer"))
    products = one_product_row(store.read(daily.PRODUCTS).drop(STAMP), stamp="_loaded_at").select(
        "product_id", F.col("category").alias("_category"), F.col("sub_category").alias("_sub"), F.lit(True).alias("_product"))
    lacking = lines.where("(customer_id is not null and customer_name is null) or (product_id is not null and category is null)")
    found = lacking.join(customers, "customer_id", "left").join(products, "product_id", "left") \
        .withColumn("_customer", F.col("_customer").isNotNull() & F.col("customer_name").isNull()) \
        .withColumn("_product", F.col("_product").isNotNull() & F.col("category").isNull()).where("_customer or _product")
    for flag, pairs in (("_customer", {"customer_name": "_name", "country": "_country"}),
                        ("_product", {"category": "_category", "sub_category": "_sub"})):
        for column, value in pairs.items():
            found = found.withColumn(column, F.when(F.col(flag), F.col(value)).otherwise(F.col(column)))
    filled = F.array_compact(F.array(F.when(F.col("_customer"), "customer"), F.when(F.col("_product"), "product")))
    repaired = found.withColumn("filled", filled).checkpoint()
    if not repaired.isEmpty():
        store.upsert(daily.ORDERS, repaired.select(*lines.columns), ["row_id"])
        daily.refresh_gold(store)
    return repaired.select("row_id", "customer_id", "product_id", "filled", "customer_name", "country", "category", "sub_category")
