"""The daily batch: bronze -> silver -> gold for one load day, and replays of many days.

For a load day D, in order: the customers master, the products master, the
enriched orders (which look up the masters just written, i.e. as of the end
of D), then the four gold tables.  Each silver step selects D's rows by a
pushed-down timestamp range, counts and keeps NULL-key rejects aside, keeps the
newest row per key and upserts it.  Every table write is a new committed
version (see :class:`ordergrain.sources.tables.TableStore`), and a stored row of
a later load day is never replaced.  So re-running any day -- after a stop part
way, or after later days have run -- leaves the same tables as one run.

:func:`publish_silver` builds the same final silver tables in one pass over
all days (see :mod:`ordergrain.plans.silver`); a backfill of many days can use
it instead of replaying each day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.text import unquote_if_wrapped
from ordergrain.functions.values import load_day
from ordergrain.operators.dedup import latest_per_key
from ordergrain.operators.enrich import enrich_with_customers, enrich_with_products
from ordergrain.operators.quality import any_null
from ordergrain.plans import reports
from ordergrain.plans.silver import (
    ENRICHED_COLUMNS,
    STAMP,
    clean_customers,
    customers_master,
    label_categories,
    products_master,
    run_time,
    select_batch,
    silver_enriched_orders,
    type_order_values,
)
from ordergrain.sources.bronze import ORDER_COLUMNS
from ordergrain.sources.tables import TableStore

log = logging.getLogger(__name__)

CUSTOMERS = "silver.customers_master"
PRODUCTS = "silver.products_master"
ORDERS = "silver.enriched_orders"
GOLD = {
    "gold.profit_by_year": reports.profit_by_year,
    "gold.profit_by_product_category": reports.profit_by_category,
    "gold.profit_by_product_subcategory": reports.profit_by_subcategory,
    "gold.profit_by_customer": reports.profit_by_customer,
}
SILVER_ORDER = [CUSTOMERS, PRODUCTS, ORDERS]


def _as_date(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _day_batch(store: TableStore, bronze: DataFrame, day, keys: list[str], entity: str):
    """The day's bronze rows split into (clean rows, reject count).

    Rejects are kept aside in ``quarantine.<entity>_rejects``, one versioned
    part per load day, so a re-run of the day writes a new version of that
    day's part only.  The count is observed during that write.
    """
    batch = select_batch(bronze, day)
    d = _as_date(day)
    rejects = batch.filter(any_null(keys)).withColumn("load_day", F.lit(d))
    n = store.replace_part(f"quarantine.{entity}_rejects", f"load_day={d.isoformat()}", rejects)
    return batch.filter(~any_null(keys)), n


def build_customers_day(store: TableStore, customers: DataFrame, day) -> tuple[int, int]:
    """Upsert day D's newest row per customer (names and phones cleaned).

    Returns (rows in the master after the upsert, rejected rows of the day).
    """
    clean, rejects = _day_batch(store, customers, day, ["customer_id"], "customers")
    latest = latest_per_key(clean, ["customer_id"])
    src = clean_customers(latest).withColumnRenamed(STAMP, "_loaded_at").withColumn(STAMP, run_time())
    return store.upsert(CUSTOMERS, src, ["customer_id"], newest="_loaded_at"), rejects


def build_products_day(store: TableStore, products: DataFrame, day) -> tuple[int, int]:
    """Upsert day D's newest row per (product_id, state), NULL state a key value.

    Returns (rows in the master after the upsert, rejected rows of the day).
    """
    clean, rejects = _day_batch(store, products, day, ["product_id"], "products")
    latest = latest_per_key(clean, ["product_id", "state"])
    src = (label_categories(latest)
           .withColumn("product_name", unquote_if_wrapped(F.col("product_name")))
           .withColumnRenamed(STAMP, "_loaded_at").withColumn(STAMP, run_time()))
    return store.upsert(PRODUCTS, src, ["product_id", "state"], newest="_loaded_at"), rejects


def _master_as_of(store: TableStore, name: str, bronze: DataFrame, day, build) -> DataFrame | None:
    """A stored master as it stood after load day ``day``.

    That is the stored table itself, unless later days have run; then the
    master of that day is built from the bronze loads up to it.
    """
    master = store.read(name)
    if master is None:
        return None
    end = dt.datetime.combine(_as_date(day) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    later = master.where(F.col("_loaded_at") >= F.lit(end)).limit(1).count()
    return build(bronze, day) if later else master.drop(STAMP)


def build_orders_day(store: TableStore, bronze: dict[str, DataFrame], day) -> tuple[int, int]:
    """Type day D's newest line per row_id, enrich from the masters as of D, upsert on row_id.

    Returns (rows in silver enriched orders after the upsert, rejected rows of the day).
    """
    clean, rejects = _day_batch(store, bronze["bronze_orders"], day, ["row_id"], "orders")
    out = type_order_values(latest_per_key(clean, ["row_id"], mostly_once=True))
    cust = _master_as_of(store, CUSTOMERS, bronze["bronze_customers"], day, customers_master)
    if cust is not None:
        out = enrich_with_customers(out, cust)
    else:
        out = out.withColumn("customer_name", F.lit(None).cast("string")) \
                 .withColumn("country", F.lit(None).cast("string"))
    prod = _master_as_of(store, PRODUCTS, bronze["bronze_products"], day, products_master)
    if prod is not None:
        out = enrich_with_products(out, prod)
    else:
        out = out.withColumn("category", F.lit(None).cast("string")) \
                 .withColumn("sub_category", F.lit(None).cast("string"))
    more = [c for c in clean.columns if c not in ORDER_COLUMNS]  # whatever else the order files held
    src = out.select(*ENRICHED_COLUMNS, *more, F.lit(_as_date(day)).alias("load_day"), run_time().alias(STAMP))
    return store.upsert(ORDERS, src, ["row_id"], newest="load_day"), rejects


def refresh_gold(store: TableStore) -> dict[str, int]:
    """Replace the four gold tables from the whole silver enriched orders table.

    The silver table is scanned once: the four aggregates come out of one
    grouping-sets aggregate, staged (it holds only the gold rows) and
    split into the four tables.
    """
    summary = store.staged(reports.gold_summary(store.read(ORDERS)))
    return {name: store.replace(name, reports.gold_from_summary(summary, name)) for name in GOLD}


def run_daily_batch(store: TableStore, bronze: dict[str, DataFrame], day) -> list[tuple]:
    """Run load day ``day`` (days before it must have run); rows of (table, row count, rejects)."""
    incomplete = {n: store.incomplete_versions(n) for n in [*SILVER_ORDER, *GOLD]}
    for name, paths in incomplete.items():
        if paths:
            log.warning("ignoring %d uncommitted write(s) of %s: %s", len(paths), name, paths)
    silver = {
        CUSTOMERS: build_customers_day(store, bronze["bronze_customers"], day),
        PRODUCTS: build_products_day(store, bronze["bronze_products"], day),
        ORDERS: build_orders_day(store, bronze, day),
    }
    rows = [(name, *silver[name]) for name in SILVER_ORDER]
    gold = refresh_gold(store)
    rows += [(name, n, 0) for name, n in gold.items()]
    return rows


def all_load_days(bronze: dict[str, DataFrame]) -> list[dt.date]:
    """Distinct UTC load days present in any bronze table, ascending (one small list)."""
    days = None
    for df in bronze.values():
        d = df.select(load_day(F.col(STAMP)).alias("d")).distinct()
        days = d if days is None else days.union(d)
    return [r.d for r in days.distinct().orderBy("d").collect()]


def backfill_all_batches(store: TableStore, bronze: dict[str, DataFrame]) -> list[tuple]:
    """Replay every load day in ascending order from empty silver and gold tables."""
    if any(store.exists(n) for n in [*SILVER_ORDER, *GOLD]):
        raise ValueError(f"backfill needs empty silver and gold tables under {store.root}")
    out = []
    for day in all_load_days(bronze):
        out += [(day, *row) for row in run_daily_batch(store, bronze, day)]
    return out


def rerun_batch(store: TableStore, bronze: dict[str, DataFrame], day) -> list[tuple]:
    """Re-run a load day whose earlier run stopped part way.

    Uncommitted version folders left by the stopped run are reported and
    never read; the day's silver steps and the gold refresh run again and each
    commits a new version, so the end state equals one complete run.
    """
    return run_daily_batch(store, bronze, day)


def publish_silver(store: TableStore, bronze: dict[str, DataFrame],
                   tables: tuple[str, ...] = (CUSTOMERS, PRODUCTS, ORDERS)) -> None:
    """Write the final silver tables (all three by default) in one pass over all bronze loads."""
    o, c, p = bronze["bronze_orders"], bronze["bronze_customers"], bronze["bronze_products"]
    build = {CUSTOMERS: lambda: customers_master(c).withColumn(STAMP, run_time()),
             PRODUCTS: lambda: products_master(p).withColumn(STAMP, run_time()),
             ORDERS: lambda: silver_enriched_orders(o, c, p)}
    for name in tables:
        store.replace(name, build[name]())
