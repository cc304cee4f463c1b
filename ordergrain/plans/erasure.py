"""Erase people on request: their records go from bronze, silver and gold, and their order lines lose the name.

Only bronze loads that hold an erased person are written again; silver and gold get new versions.  The
older files are then deleted as far as the same store object wrote them; folders of earlier runs
are logged, to be deleted by whoever looks after the storage.  Quarantined rows are not searched.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrain.plans import daily, ingest
from ordergrain.sources.tables import LOAD, TableStore

log = logging.getLogger(__name__)

PROFILES, ORDER_CHANGES = "bronze.customer_profiles", "bronze.order_changes"
CUSTOMERS, ORDERS = ingest.BRONZE_NAMES["customers"], ingest.BRONZE_NAMES["orders"]
BY_CUSTOMER = "gold.profit_by_customer"
HELD = "_held"
NAMED = ("customer_id", "customer_name", "country")


def plain_email(email: Column) -> Column:
    """An email without spaces around it and in lower case; an empty one is NULL."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def requested(requests: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer ids, emails) to erase: those requested, and the ids of all records with a requested email."""
    emails = requests.select(plain_email(F.col("email")).alias("email")).dropna().distinct()
    by_email = records.select("customer_id", plain_email(F.col("email")).alias("email")).join(emails, "email", "left_semi")
    ids = requests.select("customer_id").union(by_email.select("customer_id")).dropna().distinct()
    return ids, emails


def marked(rows: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """``rows`` with ``_held``: whether they hold an erased id or a requested email."""
    found = rows.alias("r").join(ids.withColumn("_id", F.lit(True)).alias("i"), F.col("r.customer_id") == F.col("i.customer_id"), "left")
    held = F.col("_id").isNotNull()
    if "email" in rows.columns:
        found = found.join(emails.withColumn("_email", F.lit(True)).alias("e"), plain_email(F.col("r.email")) == F.col("e.email"), "left")
        held = held | F.col("_email").isNotNull()
    return found.select("r.*", held.alias(HELD))


def _without_people(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(HELD)).drop(HELD)


def _without_names(rows: DataFrame) -> DataFrame:
    blank = {c: F.when(~F.col(HELD), F.col(c)) for c in NAMED if c in rows.columns}
    return rows.withColumns(blank).drop(HELD)


def erase_customers(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase everyone whom ``requests`` (customer_id, email) name; one row (table_name, erased, row_count) per table.

    A request by email erases every customer id that was ever loaded with it; links go no further.  Order lines
    stay, without customer, so that totals do not change.  ``erased`` counts the rows that held such a person.
    """
    people = [store.read_appended(name).select("customer_id", "email") for name in (CUSTOMERS, PROFILES)]
    ids, emails = map(store.staged, requested(requests, people[0].union(people[1])))
    result = []
    for name, label, erase in ((CUSTOMERS, "bronze_customers", _without_people), (PROFILES, "customer_profiles", _without_people),
                               (ORDERS, "bronze_orders", _without_names), (ORDER_CHANGES, "order_changes", _without_names)):
        loads = store.staged(marked(store.read_appended(name), ids, emails).groupBy(ingest.PARTITION, LOAD)
                             .agg(F.count("*").alias("n"), F.count_if(HELD).alias("erased")))
        n, erased = loads.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("erased"), F.lit(0))).first()
        if erased:
            store.rewrite_loads(name, loads.where("erased > 0").select(ingest.PARTITION, LOAD),
                                lambda rows, erase=erase: erase(marked(rows, ids, emails)))
        result.append((label, erased, n - erased if erase is _without_people else n))
    for name, erase in ((daily.CUSTOMERS, _without_people), (daily.ORDERS, _without_names)):
        rows = marked(store.read(name), ids, emails)
        erased = rows.where(HELD).count()
        result.append((name, erased, store.replace(name, erase(rows)) if erased else store.count(name)))
    erased = marked(store.read(BY_CUSTOMER), ids, emails).where(HELD).count()
    if erased:
        daily.refresh_gold(store)
    result.append((BY_CUSTOMER, erased, store.count(BY_CUSTOMER)))
    left = [path for name in (CUSTOMERS, PROFILES, ORDERS, ORDER_CHANGES, daily.CUSTOMERS, daily.ORDERS, *daily.GOLD)
            for path in store.discard_older(name)]
    store.discard_staged()
    if left:
        log.warning("%d folder(s) of earlier runs may still hold erased people and have to be deleted: %s", len(left), left)
    return store.spark.createDataFrame(result, "table_name string, erased bigint, row_count bigint")
