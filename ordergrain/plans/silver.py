"""Silver tables computed in one pass over all bronze loads.

Processing load days one by one and upserting gives, per key, the newest row
over all days -- so the final silver state is a plain dedupe, and the
enrichment of a line loaded on day d is an as-of lookup of the dimension
versions current at the end of d.  These functions express exactly that, which
lets a backfill (or any report over silver) run as one distributed job instead
of a sequence of per-day rewrites.  :mod:`ordergrain.plans.daily` runs the
same rules incrementally, day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.text import (
    clean_person_name,
    fill_missing,
    format_phone,
    unquote_if_wrapped,
)
from ordergrain.functions.values import load_day, parse_amount, parse_date
from ordergrain.operators.asof import as_of_join, resolve_versions
from ordergrain.operators.dedup import latest_per_key
from ordergrain.sources.bronze import ORDER_COLUMNS

STAMP = "_processing_date"
# Partition column of bronze tables written by the loads (UTC load day).
LOAD_DAY_PARTITION = "_load_day"

ENRICHED_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                    "product_id", "quantity", "price", "discount", "profit", "customer_name",
                    "country", "category", "sub_category"]
CUSTOMER_MASTER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "segment",
                           "country", "city", "state", "postal_code", "region"]
PRODUCT_MASTER_COLUMNS = ["product_id", "category", "sub_category", "product_name", "state",
                          "price_per_product"]


def run_time() -> Column:
    """The audit stamp of a silver write: now, cut to whole seconds."""
    return F.date_trunc("second", F.current_timestamp())


def with_load_day(df: DataFrame) -> DataFrame:
    return df.withColumn("load_day", load_day(F.col(STAMP)))


def up_to_day(df: DataFrame, day: dt.date | str | None) -> DataFrame:
    """Rows loaded on ``day`` (a UTC date) or earlier; all rows when ``day`` is None.

    The bound is a timestamp literal, so the filter reaches the parquet scan.
    """
    if day is None:
        return df
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return df.filter(F.col(STAMP) < F.lit(end))


def select_batch(df: DataFrame, day: dt.date | str) -> DataFrame:
    """The batch of one load day: rows loaded on that UTC day.

    Written as a timestamp range on ``_processing_date`` so the filter is
    pushed into the Parquet scan (and prunes partitions of a day-partitioned
    bronze table).
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    cond = (F.col(STAMP) >= F.lit(start)) & (F.col(STAMP) < F.lit(end))
    if LOAD_DAY_PARTITION in df.columns:
        # A bronze table partitioned by load day: read only that day's folder.
        return df.filter(cond & (F.col(LOAD_DAY_PARTITION) == F.lit(d))).drop(LOAD_DAY_PARTITION)
    return df.filter(cond)


# ---------------------------------------------------------------- order lines

def current_order_lines(orders: DataFrame, count_as: str | None = None) -> DataFrame:
    """The current version of every order line: newest load per non-NULL ``row_id``.

    Exact copies collapse; remaining ties go to the other columns ascending,
    NULLs last.  Adds ``load_day``, the UTC day of the chosen load.
    """
    lines = latest_per_key(orders.filter(F.col("row_id").isNotNull()), ["row_id"],
                           count_as=count_as, keys_never_null=True, mostly_once=True)
    return with_load_day(lines)


def type_order_values(lines: DataFrame) -> DataFrame:
    """Parse dates and profit of raw lines; unparseable values become NULL."""
    return (lines.withColumn("order_date", parse_date(F.col("order_date")))
                 .withColumn("ship_date", parse_date(F.col("ship_date")))
                 .withColumn("profit", parse_amount(F.col("profit"))))


# ------------------------------------------------------------------ customers

def customer_day_states(customers: DataFrame) -> DataFrame:
    """Per customer and load day, the newest raw row of that day (with ``load_day``)."""
    rows = with_load_day(customers.filter(F.col("customer_id").isNotNull()))
    return latest_per_key(rows, ["customer_id", "load_day"])


def clean_customers(df: DataFrame) -> DataFrame:
    """Clean names and phones of customer rows; other columns unchanged."""
    return (df.withColumn("customer_name", clean_person_name(F.col("customer_name")))
              .withColumn("phone", format_phone(F.col("phone"))))


def customers_master(customers: DataFrame, day=None) -> DataFrame:
    """The customers master after processing load days up to ``day`` (all days when None).

    One cleaned row per non-NULL ``customer_id``; ``_loaded_at`` keeps the
    bronze stamp of the chosen row.
    """
    rows = up_to_day(customers, day).filter(F.col("customer_id").isNotNull())
    latest = latest_per_key(rows, ["customer_id"])
    return clean_customers(latest).withColumnRenamed(STAMP, "_loaded_at")


# ------------------------------------------------------------------- products

def label_categories(df: DataFrame) -> DataFrame:
    return (df.withColumn("category", fill_missing(F.col("category")))
              .withColumn("sub_category", fill_missing(F.col("sub_category"))))


def products_master(products: DataFrame, day=None) -> DataFrame:
    """The products master after load days up to ``day``: one row per (product_id, state).

    NULL state is a key value of its own.  Categories are NA-filled and
    wrapped product names unquoted; ``_loaded_at`` keeps the bronze stamp.
    """
    rows = up_to_day(products, day).filter(F.col("product_id").isNotNull())
    latest = latest_per_key(rows, ["product_id", "state"])
    return (label_categories(latest)
            .withColumn("product_name", unquote_if_wrapped(F.col("product_name")))
            .withColumnRenamed(STAMP, "_loaded_at"))


def one_product_row(master_or_raw: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Reduce product rows to one per ``product_id``: newest stamp, then smallest state (NULL last)."""
    return latest_per_key(master_or_raw, ["product_id"], stamp=stamp, prefer=["state"])


def product_day_states(products: DataFrame) -> DataFrame:
    """Per product and load day, the row the enrichment uses if that day is the newest.

    The products master as of day d reduced per product holds the newest bronze
    row of the product up to d (ties: smallest state), which is the best row
    of the latest load day up to d.
    """
    rows = with_load_day(products.filter(F.col("product_id").isNotNull()))
    return latest_per_key(rows, ["product_id", "load_day"], prefer=["state"])


# ------------------------------------------------------------ enriched orders

def customer_versions(customers: DataFrame, day=None) -> DataFrame:
    """What order lines take from customers: cleaned name and country per customer and load day."""
    return (customer_day_states(up_to_day(customers, day))
            .select("customer_id", "load_day",
                    clean_person_name(F.col("customer_name")).alias("customer_name"), "country"))


def product_versions(products: DataFrame, day=None) -> DataFrame:
    """What order lines take from products: category and sub-category per product and load day."""
    return label_categories(product_day_states(up_to_day(products, day))).select(
        "product_id", "load_day", "category", "sub_category")


def enriched_lines(orders: DataFrame, customers: DataFrame | None, products: DataFrame | None,
                   day=None) -> DataFrame:
    """Silver enriched order lines after all load days up to ``day`` (all when None).

    One row per current ``row_id``: typed dates and 2-place profit, the
    customer's cleaned name and country and the product's category and
    sub-category as they stood at the end of the line's load day.  Keeps
    ``load_day``; the count equals the current lines'.  A report that needs no
    customer or product attributes passes None for that table: its join is
    left out, and so are its columns.  Columns of ``orders`` that its layout does
    not name are carried along.
    """
    more = [c for c in orders.columns if c not in ORDER_COLUMNS]
    loads = up_to_day(orders, day)
    out = type_order_values(current_order_lines(loads))
    # The lookups resolve the (key, day) pairs of all loads, two columns of the raw
    # rows, so the full-width dedupe of the lines is planned once.  Pairs that no
    # current line has do no harm in a left join.
    pairs = with_load_day(loads)
    missing = []
    if customers is None:
        missing += ["customer_name", "country"]
    else:
        by_cust = resolve_versions(pairs, customer_versions(customers, day), "customer_id", "load_day", ["customer_name", "country"])
        out = out.join(by_cust.drop("_version_found"), ["customer_id", "load_day"], "left")
    if products is None:
        missing += ["category", "sub_category"]
    else:
        by_prod = resolve_versions(pairs, product_versions(products, day), "product_id", "load_day", ["category", "sub_category"])
        out = out.join(by_prod.drop("_version_found"), ["product_id", "load_day"], "left")
    return out.select(*[c for c in ENRICHED_COLUMNS if c not in missing], *more, "load_day")


def attach_masters(lines: DataFrame, customers: DataFrame, products: DataFrame, day=None) -> DataFrame:
    """Add to whole lines what :func:`enriched_lines` takes from customers and products.

    So that the lines' other columns do not cross the network once for each lookup, a lookup moves only
    the line's id, key and day, and its result comes back to the line by ``row_id``.
    """
    out = lines
    for key, versions in (("customer_id", customer_versions(customers, day)), ("product_id", product_versions(products, day))):
        values = versions.columns[2:]
        found = as_of_join(lines.select("row_id", key, "load_day"), versions, key, "load_day", values)
        out = out.join(found.select("row_id", *values), "row_id", "left")
    return out


def silver_enriched_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                           day=None) -> DataFrame:
    """The rows of :func:`enriched_lines` in the silver table's layout, stamped with the run time."""
    more = [c for c in orders.columns if c not in ORDER_COLUMNS]
    lines = attach_masters(current_order_lines(up_to_day(orders, day)), customers, products, day)
    return type_order_values(lines).select(*ENRICHED_COLUMNS, *more, "load_day").withColumn(STAMP, run_time())


def orders_with_all_columns(orders: DataFrame) -> DataFrame:
    """The current version of every order line with each column that bronze holds.

    Columns that the layout does not name come last.  Bronze has them as text; those whose values are all whole
    numbers become BIGINT.  A value that the current version lacks is NULL, whatever older versions had.
    """
    more = [c for c in orders.columns if c not in ORDER_COLUMNS]
    whole = orders.agg(F.lit(True), *[F.bool_and(F.col(c).rlike(r"\A-?[0-9]{1,18}\z")) for c in more]).first()[1:]
    lines = type_order_values(latest_per_key(orders.where("row_id is not null"), ["row_id"], mostly_once=True))
    return lines.select(*[c for c in ORDER_COLUMNS if c != STAMP],
                        *[F.col(c).cast("bigint" if numbers else "string") for c, numbers in zip(more, whole, strict=True)])


# ------------------------------------------------------ reference SQL (DuckDB)
# The same rules written as plain SQL over the bronze tables, used by the tests
# to check the DataFrame plans above.

LOAD_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def amount_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(round(TRY_CAST("
            f"regexp_extract({c}, '^(-?[0-9]+(\\.[0-9]{{1,3}})?)', 1) AS DECIMAL(38,3)), 2) "
            f"AS DECIMAL(18,2)) END")


def clean_name_sql(c: str) -> str:
    ws = "[ \\t\\n\\r\\f\\v'']"
    return (f"coalesce(regexp_replace(regexp_replace(trim({c}, ' '), '[^a-zA-Z \\t\\n\\r\\f\\v'']', "
            f"'', 'g'), '{ws}{{2,}}|([a-z]){ws}([a-z])', '\\1\\2', 'g'), 'NA')")


def phone_sql(c: str) -> str:
    digits = (f"regexp_replace(regexp_replace(regexp_replace({c}, 'x[0-9]+', '', 'g'), "
              f"'001[-.]', '', 'g'), '[^0-9]', '', 'g')")
    return (f"CASE WHEN {c} IS NULL OR {c} = '#ERROR!' OR length({c}) < 10 THEN NULL ELSE "
            f"concat_ws('-', regexp_extract({digits}, '([0-9]{{3}})', 1), "
            f"regexp_extract({digits}, '([0-9]{{3}})([0-9]{{3}})', 2), "
            f"regexp_extract({digits}, '([0-9]{{4}})$', 1)) END")


def ordered_rest_sql(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


CURRENT_LINES_SQL = f"""
SELECT * EXCLUDE (rn), {LOAD_DAY_SQL.format(c='_processing_date')} AS load_day FROM (
  SELECT *, count(*) OVER (PARTITION BY row_id) AS loads,
         row_number() OVER (PARTITION BY row_id ORDER BY _processing_date DESC,
           {ordered_rest_sql(["order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                             "product_id", "quantity", "price", "discount", "profit"])}) AS rn
  FROM bronze_orders WHERE row_id IS NOT NULL) WHERE rn = 1
"""

ENRICHED_LINES_SQL = f"""
WITH e AS ({CURRENT_LINES_SQL}),
typed AS (
  SELECT row_id, order_id, {date_sql('order_date')} AS order_date,
         {date_sql('ship_date')} AS ship_date, ship_mode, customer_id, product_id, quantity,
         price, discount, {amount_sql('profit')} AS profit, load_day
  FROM e),
cust AS (
  SELECT customer_id, day, {clean_name_sql('customer_name')} AS customer_name, country FROM (
    SELECT *, {LOAD_DAY_SQL.format(c='_processing_date')} AS day,
           row_number() OVER (PARTITION BY customer_id, {LOAD_DAY_SQL.format(c='_processing_date')}
             ORDER BY _processing_date DESC,
             {ordered_rest_sql(["customer_name", "email", "phone", "address", "segment", "country",
                               "city", "state", "postal_code", "region"])}) AS rn
    FROM bronze_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
prod AS (
  SELECT product_id, day, coalesce(category, 'NA') AS category,
         coalesce(sub_category, 'NA') AS sub_category FROM (
    SELECT *, {LOAD_DAY_SQL.format(c='_processing_date')} AS day,
           row_number() OVER (PARTITION BY product_id, {LOAD_DAY_SQL.format(c='_processing_date')}
             ORDER BY _processing_date DESC, state ASC NULLS LAST,
             {ordered_rest_sql(["category", "sub_category", "product_name", "price_per_product"])}
           ) AS rn
    FROM bronze_products WHERE product_id IS NOT NULL) WHERE rn = 1),
with_cust AS (
  SELECT t.*, c.customer_name, c.country FROM typed t
  ASOF LEFT JOIN cust c ON t.customer_id = c.customer_id AND t.load_day >= c.day)
SELECT w.row_id, w.order_id, w.order_date, w.ship_date, w.ship_mode, w.customer_id, w.product_id,
       w.quantity, w.price, w.discount, w.profit, w.customer_name, w.country, p.category,
       p.sub_category, w.load_day
FROM with_cust w ASOF LEFT JOIN prod p ON w.product_id = p.product_id AND w.load_day >= p.day
"""
