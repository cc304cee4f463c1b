"""Change history of the dimensions: attribute changes, type-2 versions, category moves.

All three compare a key's state on each load day with its state on the
previous load day.  The day states are one row per key and day, so the
ordered windows over each key hold at most one row per load day however many
raw rows the key has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.operators.dedup import latest_per_key
from ordergrain.plans.silver import (
    clean_customers,
    customer_day_states,
    label_categories,
    product_day_states,
    type_order_values,
    with_load_day,
)

TRACKED_CUSTOMER_COLUMNS = ["customer_name", "email", "phone", "address", "segment", "country",
                            "city", "state", "postal_code", "region"]


def _same(cols: list[str], prefix: str = "_prev_") -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in cols])


def customer_attribute_changes(customers: DataFrame) -> DataFrame:
    """Per customer and load day, the raw attributes that differ from the previous load day."""
    states = customer_day_states(customers)
    w = Window.partitionBy("customer_id").orderBy("load_day")
    prev = states.select("customer_id", "load_day",
                         *TRACKED_CUSTOMER_COLUMNS,
                         F.lag("load_day").over(w).alias("previous_day"),
                         *[F.lag(c).over(w).alias("_prev_" + c) for c in TRACKED_CUSTOMER_COLUMNS])
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev_" + c)), F.lit(c))
                  for c in TRACKED_CUSTOMER_COLUMNS]),
        lambda x: x.isNotNull())
    return (prev.where(F.col("previous_day").isNotNull())
                .select("customer_id", "load_day", "previous_day", changed.alias("changed_columns"))
                .where(F.size("changed_columns") > 0))


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Type-2 history: one version per run of days with unchanged cleaned attributes.

    A version starts on a day whose cleaned state differs from the previous
    day's; ``valid_to`` is the next version's start, NULL for the current one.
    """
    states = clean_customers(customer_day_states(customers))
    w = Window.partitionBy("customer_id").orderBy("load_day")
    flagged = states.select(
        "customer_id", "load_day", *TRACKED_CUSTOMER_COLUMNS,
        *[F.lag(c).over(w).alias("_prev_" + c) for c in TRACKED_CUSTOMER_COLUMNS],
        F.lag("load_day").over(w).alias("_prev_day"))
    starts = flagged.withColumn(
        "_new", F.col("_prev_day").isNull() | ~_same(TRACKED_CUSTOMER_COLUMNS))
    numbered = starts.where("_new").withColumn("version", F.row_number().over(w).cast("int"))
    out = numbered.withColumn("valid_to", F.lead("load_day").over(w))
    return out.select("customer_id", "version", "customer_name", "phone", "email", "address",
                      "country", F.col("load_day").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def category_moves(products: DataFrame) -> DataFrame:
    """Products whose (category, sub_category) on a load day differs from the previous load day."""
    states = label_categories(product_day_states(products))
    w = Window.partitionBy("product_id").orderBy("load_day")
    prev = states.select("product_id", "load_day", "category", "sub_category",
                         F.lag("category").over(w).alias("old_category"),
                         F.lag("sub_category").over(w).alias("old_sub_category"),
                         F.lag("load_day").over(w).alias("_prev_day"))
    moved = prev.where(F.col("_prev_day").isNotNull() & (
        (F.col("category") != F.col("old_category")) |
        (F.col("sub_category") != F.col("old_sub_category"))))
    return moved.select("product_id", "load_day", "old_category", "old_sub_category",
                        F.col("category").alias("new_category"),
                        F.col("sub_category").alias("new_sub_category"))




def customer_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by a shared full phone or email.

    Uses the final customers master (cleaned phones).  Emails are compared
    trimmed and lower-cased; NULL and empty values never link.  Only clusters
    of two or more customers are listed, with the smallest id as cluster id.
    """
    from ordergrain.functions.text import is_full_phone
    from ordergrain.operators.components import connected_components
    from ordergrain.plans.silver import customers_master

    master = customers_master(customers).select("customer_id", "phone", "email")
    email = F.lower(F.trim(F.col("email")))
    edges = (master.where(is_full_phone(F.col("phone")))
                   .select(F.col("customer_id").alias("node"),
                           F.concat(F.lit("phone:"), F.col("phone")).alias("value"))
             .unionByName(
                 master.where(email.isNotNull() & (email != ""))
                       .select(F.col("customer_id").alias("node"),
                               F.concat(F.lit("email:"), email).alias("value"))))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
                .select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                        "cluster_size"))


def gold_profit_history(orders: DataFrame, days: list) -> DataFrame:
    """Yearly profit after each refresh day, and how much of its change new lines and corrections made.

    Each version of a line is an entry: it withdraws what the version before gave to its year, and adds its own.  A
    running sum over the days' entries per year then gives every day's totals without replaying any day.
    """
    states = type_order_values(latest_per_key(with_load_day(orders.where("row_id is not null")), ["row_id", "load_day"]))
    version = F.struct(F.year("order_date").alias("year"), "profit")
    before = F.lag("now").over(Window.partitionBy("row_id").orderBy("load_day"))
    moves = states.select("row_id", "load_day", version.alias("now")).withColumn("before", before)
    entry = lambda of, sign, new: F.struct(
        F.col(f"{of}.year").alias("year"), (F.coalesce(f"{of}.profit", F.lit(0)) * sign).alias("change"), F.lit(sign).alias("lines"),
        (F.col(f"{of}.profit").isNotNull().cast("int") * sign).alias("values"), new.alias("new"))
    added, withdrawn = entry("now", 1, F.col("before").isNull()), entry("before", -1, F.lit(False))
    entries = moves.select("load_day", F.explode(F.when(F.col("before").isNull(), F.array(added)).otherwise(
        F.array(added, withdrawn))).alias("e")).select("load_day", "e.*")
    daily = entries.groupBy("load_day", "year").agg(
        F.sum("change").alias("change"), F.sum(F.when(F.col("new"), F.col("change")).otherwise(0)).alias("from_new_lines"),
        F.sum("lines").alias("lines"), F.sum("values").alias("values"))
    every = daily.select("year").distinct().select("year", F.explode(F.array(*[F.lit(d) for d in days])).alias("load_day"))
    grid = every.alias("g").join(daily.alias("d"), F.expr("g.year <=> d.year and g.load_day = d.load_day"), "left")
    so_far = Window.partitionBy("g.year").orderBy("g.load_day")
    total = lambda c: F.sum(c).over(so_far)
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)")
    return grid.select(F.col("g.load_day"), F.col("g.year"), total("lines").alias("lines"),
                       F.when(total("values") > 0, total("change")).cast("decimal(28,2)").alias("profit_by_year"),
                       money(F.col("change")).alias("change"), money(F.col("from_new_lines")).alias("from_new_lines"),
                       money(F.col("change") - F.col("from_new_lines")).alias("from_corrections")).where("lines > 0").drop("lines")


# ------------------------------------------------------ reference SQL (DuckDB)

def _history_sql():
    from ordergrain.plans.silver import LOAD_DAY_SQL, clean_name_sql, phone_sql, ordered_rest_sql

    day = LOAD_DAY_SQL.format(c="_processing_date")
    cust_states = (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, {day} AS load_day, row_number() OVER (PARTITION BY "
        f"customer_id, {day} ORDER BY _processing_date DESC, {ordered_rest_sql(TRACKED_CUSTOMER_COLUMNS)}"
        ") AS rn FROM bronze_customers WHERE customer_id IS NOT NULL) WHERE rn = 1")
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED_CUSTOMER_COLUMNS)
    names = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END"
                      for c in TRACKED_CUSTOMER_COLUMNS)
    changes = (
        f"SELECT * FROM (SELECT customer_id, load_day, previous_day, list_filter([{names}], "
        "lambda x: x IS NOT NULL) AS changed_columns FROM (SELECT *, lag(load_day) OVER w AS previous_day, "
        f"{lags} FROM ({cust_states}) WINDOW w AS (PARTITION BY customer_id ORDER BY load_day)) "
        "WHERE previous_day IS NOT NULL) WHERE len(changed_columns) > 0")
    cleaned = (f"SELECT customer_id, load_day, {clean_name_sql('customer_name')} AS customer_name, "
               f"{phone_sql('phone')} AS phone, email, address, segment, country, city, state, "
               f"postal_code, region FROM ({cust_states})")
    same = " AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in TRACKED_CUSTOMER_COLUMNS)
    scd2 = (
        "SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, customer_name, phone, "
        "email, address, country, load_day AS valid_from, lead(load_day) OVER v AS valid_to, "
        "lead(load_day) OVER v IS NULL AS is_current FROM (SELECT * FROM (SELECT *, lag(load_day) "
        f"OVER w AS pd, {same} AS same FROM ({cleaned}) WINDOW w AS (PARTITION BY customer_id ORDER "
        "BY load_day)) WHERE pd IS NULL OR NOT same) WINDOW v AS (PARTITION BY customer_id ORDER BY "
        "load_day)")
    prod_states = (
        f"SELECT product_id, load_day, coalesce(category, 'NA') AS c, coalesce(sub_category, 'NA') AS sc "
        f"FROM (SELECT *, {day} AS load_day, row_number() OVER (PARTITION BY product_id, {day} ORDER BY "
        "_processing_date DESC, state ASC NULLS LAST, "
        f"{ordered_rest_sql(['category', 'sub_category', 'product_name', 'price_per_product'])}) AS rn "
        "FROM bronze_products WHERE product_id IS NOT NULL) WHERE rn = 1")
    moves = (
        "SELECT product_id, load_day, oc AS old_category, osc AS old_sub_category, c AS new_category, "
        "sc AS new_sub_category FROM (SELECT *, lag(c) OVER w AS oc, lag(sc) OVER w AS osc, "
        f"lag(load_day) OVER w AS pd FROM ({prod_states}) WINDOW w AS (PARTITION BY product_id ORDER "
        "BY load_day)) WHERE pd IS NOT NULL AND (c <> oc OR sc <> osc)")
    return changes, scd2, moves


CUSTOMER_ATTRIBUTE_CHANGES_SQL, CUSTOMER_HISTORY_SCD2_SQL, CATEGORY_MOVES_SQL = _history_sql()
