"""Queries over the silver masters and the current order lines.

Cleaner previews (names, phones, product names), current raw rows per key,
masters as they stood after a given day, and lookups of the masters from the
current order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.text import (
    clean_person_name,
    format_phone,
    is_full_phone,
    unquote_if_wrapped,
    unquote_text,
)
from ordergrain.operators.dedup import latest_per_key
from ordergrain.plans.silver import (
    CURRENT_LINES_SQL,
    LOAD_DAY_SQL,
    clean_name_sql,
    phone_sql,
    ordered_rest_sql,
    current_order_lines,
    customers_master,
    enriched_lines,
    one_product_row,
    products_master,
)

CUSTOMER_VALUE_COLUMNS = ["customer_name", "email", "phone", "address", "segment", "country",
                          "city", "state", "postal_code", "region"]


# ----------------------------------------------------------- cleaner previews

def clean_customer_names(customers: DataFrame) -> DataFrame:
    """Every distinct raw customer name (NULL included) with its cleaned form."""
    raw = customers.select(F.col("customer_name").alias("raw_name")).distinct()
    return raw.select("raw_name", clean_person_name(F.col("raw_name")).alias("clean_name"))


CLEAN_CUSTOMER_NAMES_SQL = (
    f"SELECT raw_name, {clean_name_sql('raw_name')} AS clean_name FROM "
    "(SELECT DISTINCT customer_name AS raw_name FROM bronze_customers)")


def format_customer_phones(customers: DataFrame) -> DataFrame:
    """Every distinct raw phone (NULL included) with its NNN-NNN-NNNN form or NULL."""
    raw = customers.select(F.col("phone").alias("raw_phone")).distinct()
    return raw.select("raw_phone", format_phone(F.col("raw_phone")).alias("phone_clean"))


FORMAT_CUSTOMER_PHONES_SQL = (
    f"SELECT raw_phone, {phone_sql('raw_phone')} AS phone_clean FROM "
    "(SELECT DISTINCT phone AS raw_phone FROM bronze_customers)")


def unquote_product_names(products: DataFrame) -> DataFrame:
    """Every distinct raw product name, unquoted always and as the products master does."""
    raw = products.select(F.col("product_name").alias("raw_name")).distinct()
    return raw.select("raw_name", unquote_text(F.col("raw_name")).alias("unquoted"),
                      unquote_if_wrapped(F.col("raw_name")).alias("master_name"))


_UNQUOTE_SQL = "replace(regexp_replace(regexp_replace(raw_name, '^\"', ''), '\"$', ''), '\"\"', '\"')"
UNQUOTE_PRODUCT_NAMES_SQL = (
    f"SELECT raw_name, {_UNQUOTE_SQL} AS unquoted, CASE WHEN length(raw_name) >= 2 AND "
    f"starts_with(raw_name, '\"') AND ends_with(raw_name, '\"') THEN {_UNQUOTE_SQL} ELSE raw_name END "
    "AS master_name FROM (SELECT DISTINCT product_name AS raw_name FROM bronze_products)")


# ------------------------------------------------------------ current raw rows

def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """The newest raw row per customer id over all loads, uncleaned."""
    return latest_per_key(customers.filter(F.col("customer_id").isNotNull()), ["customer_id"])


LATEST_CUSTOMER_ROWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "
    f"_processing_date DESC, {ordered_rest_sql(CUSTOMER_VALUE_COLUMNS)}) AS rn FROM bronze_customers "
    "WHERE customer_id IS NOT NULL) WHERE rn = 1")


def latest_product_rows(products: DataFrame) -> DataFrame:
    """One current raw row per product id (newest, then smallest state) and its state count."""
    rows = products.filter(F.col("product_id").isNotNull())
    states = rows.groupBy("product_id").agg(F.countDistinct("state").alias("states"))
    return one_product_row(rows).join(states, "product_id")


LATEST_PRODUCT_ROWS_SQL = (
    "SELECT * EXCLUDE (rn), count(DISTINCT state) OVER (PARTITION BY product_id) AS states FROM ("
    "SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _processing_date DESC, "
    "state ASC NULLS LAST, "
    f"{ordered_rest_sql(['category', 'sub_category', 'product_name', 'price_per_product'])}) AS rn "
    "FROM bronze_products WHERE product_id IS NOT NULL) QUALIFY rn = 1")


def latest_order_lines(orders: DataFrame) -> DataFrame:
    """The newest raw row per order line id and how many bronze rows the id has."""
    return current_order_lines(orders, count_as="loads").drop("load_day")


LATEST_ORDER_LINES_SQL = f"SELECT * EXCLUDE (load_day) FROM ({CURRENT_LINES_SQL})"


# ------------------------------------------------------------- masters as of a day

def customers_master_as_of_day(customers: DataFrame, day) -> DataFrame:
    """The customers master as it stood after load day ``day`` was processed."""
    return customers_master(customers, day).select(
        "customer_id", "customer_name", "phone", "country", "email",
        F.col("_loaded_at").alias("as_of_load"))


def customers_master_as_of_day_sql(day: str) -> str:
    return (f"SELECT customer_id, {clean_name_sql('customer_name')} AS customer_name, "
            f"{phone_sql('phone')} AS phone, country, email, _processing_date AS as_of_load FROM ("
            f"{LATEST_CUSTOMER_ROWS_SQL.replace('WHERE customer_id IS NOT NULL', _upto(day, 'customer_id'))})")


# The day halfway between the first and last order load, as the jobs default to.
MIDDLE_LOAD_DAY_SQL = (
    f"(SELECT min(d) + CAST((max(d) - min(d)) // 2 AS INTEGER) FROM (SELECT "
    f"{LOAD_DAY_SQL.format(c='_processing_date')} AS d FROM bronze_orders))")


def _day_sql(day: str) -> str:
    """A day given as ISO text, or already as a SQL date expression."""
    return day if day.startswith("(") else f"DATE '{day}'"


def _upto(day: str, key: str) -> str:
    return f"WHERE {key} IS NOT NULL AND {LOAD_DAY_SQL.format(c='_processing_date')} <= {_day_sql(day)}"


def products_master_as_of_day(products: DataFrame, day) -> DataFrame:
    """The products master as it stood after load day ``day`` was processed."""
    return products_master(products, day).select(
        "product_id", "state", "category", "sub_category", "product_name", "price_per_product",
        F.col("_loaded_at").alias("as_of_load"))


def products_master_as_of_day_sql(day: str) -> str:
    name = ("CASE WHEN length(product_name) >= 2 AND starts_with(product_name, '\"') AND "
            "ends_with(product_name, '\"') THEN replace(substr(product_name, 2, length(product_name) - 2), "
            "'\"\"', '\"') ELSE product_name END")
    return (f"SELECT product_id, state, coalesce(category, 'NA') AS category, coalesce(sub_category, "
            f"'NA') AS sub_category, {name} AS product_name, price_per_product, _processing_date AS "
            "as_of_load FROM (SELECT *, row_number() OVER (PARTITION BY product_id, state ORDER BY "
            f"_processing_date DESC, {ordered_rest_sql(['category', 'sub_category', 'product_name', 'price_per_product'])}"
            f") AS rn FROM bronze_products {_upto(day, 'product_id')}) WHERE rn = 1")


def enriched_orders_as_of_day(orders: DataFrame, customers: DataFrame, products: DataFrame,
                              day) -> DataFrame:
    """Silver enriched orders as they stood after load day ``day`` was processed."""
    return enriched_lines(orders, customers, products, day).select(
        "row_id", "order_id", "order_date", "customer_id", "product_id", "profit",
        "customer_name", "category", "sub_category")


def enriched_orders_as_of_day_sql(day: str) -> str:
    from ordergrain.plans.silver import ENRICHED_LINES_SQL
    sql = ENRICHED_LINES_SQL
    for table in ("bronze_orders", "bronze_customers", "bronze_products"):
        upto = f"{LOAD_DAY_SQL.format(c='_processing_date')} <= {_day_sql(day)}"
        sql = sql.replace(f"FROM {table} ", f"FROM (SELECT * FROM {table} WHERE {upto}) ")
    return ("SELECT row_id, order_id, order_date, customer_id, product_id, profit, customer_name, "
            f"category, sub_category FROM ({sql})")


# --------------------------------------------------------- lookups from lines

def bad_phone_customers(customers: DataFrame) -> DataFrame:
    """Customers of the final master whose phone is not a complete NNN-NNN-NNNN number."""
    latest = latest_customer_rows(customers)
    cleaned = latest.select("customer_id", F.col("phone").alias("raw_phone"),
                            format_phone(F.col("phone")).alias("phone"))
    raw = F.col("raw_phone")
    problem = (F.when(raw.isNull(), "missing").when(raw == "#ERROR!", "error")
                .when(F.length(raw) < 10, "too_short").otherwise("malformed"))
    return cleaned.where(~is_full_phone(F.col("phone"))).withColumn("problem", problem)


BAD_PHONE_CUSTOMERS_SQL = (
    f"SELECT customer_id, raw_phone, phone, CASE WHEN raw_phone IS NULL THEN 'missing' WHEN raw_phone = "
    "'#ERROR!' THEN 'error' WHEN length(raw_phone) < 10 THEN 'too_short' ELSE 'malformed' END AS problem "
    f"FROM (SELECT customer_id, phone AS raw_phone, {phone_sql('phone')} AS phone FROM "
    f"({LATEST_CUSTOMER_ROWS_SQL})) WHERE phone IS NULL OR NOT regexp_full_match(phone, "
    "'[0-9]{3}-[0-9]{3}-[0-9]{4}')")


def enrich_orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every current line with the final master's customer name and country.

    A left join on the customer id: the master is one row per key, so the line
    count is kept; adaptive execution broadcasts the master when it is small
    and otherwise splits the hot customer's partition.
    """
    master = customers_master(customers).select(
        "customer_id", "customer_name", "country", F.lit(True).alias("_hit"))
    lines = current_order_lines(orders).select("row_id", "customer_id")
    return lines.join(master, "customer_id", "left").select(
        "row_id", "customer_id", "customer_name", "country",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


ENRICH_ORDERS_WITH_CUSTOMERS_SQL = (
    f"SELECT e.row_id, e.customer_id, m.customer_name, m.country, m.customer_id IS NOT NULL AS matched "
    f"FROM ({CURRENT_LINES_SQL}) e LEFT JOIN (SELECT customer_id, {clean_name_sql('customer_name')} AS "
    f"customer_name, country FROM ({LATEST_CUSTOMER_ROWS_SQL})) m ON e.customer_id = m.customer_id")


def enrich_orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every current line with category and sub-category of its product, one row per line.

    The products master holds a row per (product, state); it is reduced to one
    row per product (newest source load, then smallest state) before the join
    so lines of products listed in several states are not repeated.
    """
    master = one_product_row(products_master(products), stamp="_loaded_at").select(
        "product_id", "category", "sub_category", F.lit(True).alias("_hit"))
    lines = current_order_lines(orders).select("row_id", "product_id")
    return lines.join(master, "product_id", "left").select(
        "row_id", "product_id", "category", "sub_category",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


ENRICH_ORDERS_WITH_PRODUCTS_SQL = (
    f"SELECT e.row_id, e.product_id, m.category, m.sub_category, m.product_id IS NOT NULL AS matched "
    f"FROM ({CURRENT_LINES_SQL}) e LEFT JOIN (SELECT product_id, coalesce(category, 'NA') AS category, "
    f"coalesce(sub_category, 'NA') AS sub_category FROM ({LATEST_PRODUCT_ROWS_SQL})) m "
    "ON e.product_id = m.product_id")


def middle_load_day(df: DataFrame):
    """The load day halfway between the first and last load (a small driver-side value)."""
    from ordergrain.functions.values import load_day
    lo, hi = df.agg(F.min(load_day(F.col("_processing_date"))),
                    F.max(load_day(F.col("_processing_date")))).first()
    return lo + (hi - lo) // 2

