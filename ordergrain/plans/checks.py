"""Data-quality and load-health queries over the bronze tables and current lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.functions.values import bad_text, load_day, parse_amount, parse_date, profit_total
from ordergrain.operators.quality import any_null, drop_rejects, null_key_rows
from ordergrain.plans.silver import (
    CURRENT_LINES_SQL,
    LOAD_DAY_SQL,
    amount_sql,
    current_order_lines,
    date_sql,
    select_batch,
    type_order_values,
)
from ordergrain.sources.bronze import (
    BRONZE_TABLES,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
)

STAMP = "_processing_date"
_DAY = LOAD_DAY_SQL.format(c="_processing_date")
TABLE_COLUMNS = {"bronze_orders": ORDER_COLUMNS, "bronze_customers": CUSTOMER_COLUMNS,
                 "bronze_products": PRODUCT_COLUMNS}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_key(table: str) -> list[str]:
    return BRONZE_TABLES[table][1]


# --------------------------------------------------------------- rejects

def null_key_rejects(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every bronze row rejected for a NULL key, as JSON text with its table and load day.

    Repeated rows are kept; NULL fields are omitted from the JSON and
    timestamps are written in ISO 8601, UTC.
    """
    frames = []
    for table, df in bronze.items():
        rejects = null_key_rows(df, _check_key(table))
        frames.append(rejects.select(
            F.lit(table).alias("source_table"), load_day(F.col(STAMP)).alias("load_day"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX", "timeZone": "UTC"})
            .alias("record")))
    return _union_all(frames)


def reject_counts_by_batch(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table and load day: rows, NULL-key rejects and distinct kept rows."""
    frames = []
    for table, df in bronze.items():
        bad = any_null(_check_key(table))
        day = load_day(F.col(STAMP))
        totals = df.groupBy(day.alias("load_day")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("rejects"))
        kept = (drop_rejects(df, _check_key(table)).groupBy(day.alias("load_day"))
                .agg(F.count(F.lit(1)).alias("kept_distinct")))
        frames.append(totals.join(kept, "load_day", "left").select(
            F.lit(table).alias("source_table"), "load_day", "rows", "rejects",
            F.coalesce(F.col("kept_distinct"), F.lit(0)).alias("kept_distinct")))
    return _union_all(frames)


def reject_counts_by_batch_sql() -> str:
    parts = []
    for table, (_, keys, _) in BRONZE_TABLES.items():
        bad = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(
            f"SELECT '{table}' AS source_table, t.load_day, t.rows, t.rejects, coalesce(k.n, 0) AS "
            f"kept_distinct FROM (SELECT {_DAY} AS load_day, count(*) AS rows, count(*) FILTER (WHERE "
            f"{bad}) AS rejects FROM {table} GROUP BY 1) t LEFT JOIN (SELECT {_DAY} AS load_day, count(*) "
            f"AS n FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({bad})) GROUP BY 1) k "
            "ON t.load_day = k.load_day")
    return " UNION ALL ".join(parts)


def drop_rejects_distinct(orders: DataFrame, day) -> DataFrame:
    """One load day of bronze orders without NULL-key rows, identical rows collapsed."""
    return drop_rejects(select_batch(orders, day), ["row_id"])


def drop_rejects_distinct_sql(day: str) -> str:
    when = day if day.startswith("(") else f"DATE '{day}'"
    return f"SELECT DISTINCT * FROM bronze_orders WHERE row_id IS NOT NULL AND {_DAY} = {when}"


def data_quality_summary(bronze: dict[str, DataFrame]) -> DataFrame:
    """One health row per bronze table: rows, NULL keys, exact copies, keys and reloads."""
    frames = []
    for table, df in bronze.items():
        check, dedupe = _check_key(table), BRONZE_TABLES[table][2]
        totals = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(any_null(check)).alias("null_keys"),
                        F.min(STAMP).alias("first_load"), F.max(STAMP).alias("last_load"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        per_key = (df.filter(~any_null(check))
                     .groupBy(*dedupe).agg(F.countDistinct(load_day(F.col(STAMP))).alias("days")))
        keys = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                           F.count_if(F.col("days") >= 2).alias("multi_day_keys"))
        one = totals.select(F.lit(table).alias("source_table"), "rows", "null_keys",
                            (F.col("rows") - distinct_rows.scalar()).alias("exact_copies"),
                            F.lit(keys.select("distinct_keys").scalar()).alias("distinct_keys"),
                            F.lit(keys.select("multi_day_keys").scalar()).alias("multi_day_keys"),
                            "first_load", "last_load")
        frames.append(one)
    return _union_all(frames)


def data_quality_summary_sql() -> str:
    parts = []
    for table, (_, check, dedupe) in BRONZE_TABLES.items():
        bad = " OR ".join(f"{k} IS NULL" for k in check)
        key = ", ".join(dedupe)
        parts.append(
            f"SELECT '{table}' AS source_table, count(*) AS rows, count(*) FILTER (WHERE {bad}) AS "
            f"null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_copies, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table} WHERE NOT ({bad}))) AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE NOT ({bad}) GROUP BY {key} "
            f"HAVING count(DISTINCT {_DAY}) >= 2)) AS multi_day_keys, min(_processing_date) AS first_load, "
            f"max(_processing_date) AS last_load FROM {table}")
    return " UNION ALL ".join(parts)


def exact_duplicate_loads(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table and load day, groups of fully identical rows (as left by a double load)."""
    frames = []
    for table, df in bronze.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")) \
                   .where(F.col("copies") >= 2)
        frames.append(groups.groupBy(load_day(F.col(STAMP)).alias("load_day")).agg(
            F.count(F.lit(1)).alias("duplicate_groups"),
            F.sum(F.col("copies") - 1).alias("extra_rows"),
            F.max("copies").alias("largest_group"))
            .select(F.lit(table).alias("source_table"), "load_day", "duplicate_groups",
                    "extra_rows", "largest_group"))
    return _union_all(frames)


def exact_duplicate_loads_sql() -> str:
    parts = []
    for table in BRONZE_TABLES:
        cols = ", ".join(TABLE_COLUMNS[table])
        parts.append(
            f"SELECT '{table}' AS source_table, {_DAY} AS load_day, count(*) AS duplicate_groups, "
            "CAST(sum(copies - 1) AS BIGINT) AS extra_rows, max(copies) AS largest_group FROM ("
            f"SELECT _processing_date, count(*) AS copies FROM {table} GROUP BY {cols} "
            "HAVING count(*) >= 2) GROUP BY 2")
    return " UNION ALL ".join(parts)


# ------------------------------------------------------------ order values

def unparseable_values_by_batch(orders: DataFrame) -> DataFrame:
    """Per load day: rows and the NULL and unparseable order date, ship date and profit texts."""
    od, sd, pr = F.col("order_date"), F.col("ship_date"), F.col("profit")
    return orders.groupBy(load_day(F.col(STAMP)).alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(od.isNull()).alias("null_order_date"),
        F.count_if(bad_text(od, parse_date(od))).alias("bad_order_date"),
        F.count_if(sd.isNull()).alias("null_ship_date"),
        F.count_if(bad_text(sd, parse_date(sd))).alias("bad_ship_date"),
        F.count_if(pr.isNull()).alias("null_profit"),
        F.count_if(bad_text(pr, parse_amount(pr))).alias("bad_profit"))


UNPARSEABLE_VALUES_BY_BATCH_SQL = (
    f"SELECT {_DAY} AS load_day, count(*) AS rows, "
    "count(*) FILTER (WHERE order_date IS NULL) AS null_order_date, "
    f"count(*) FILTER (WHERE order_date IS NOT NULL AND ({date_sql('order_date')}) IS NULL) AS bad_order_date, "
    "count(*) FILTER (WHERE ship_date IS NULL) AS null_ship_date, "
    f"count(*) FILTER (WHERE ship_date IS NOT NULL AND ({date_sql('ship_date')}) IS NULL) AS bad_ship_date, "
    "count(*) FILTER (WHERE profit IS NULL) AS null_profit, "
    f"count(*) FILTER (WHERE profit IS NOT NULL AND ({amount_sql('profit')}) IS NULL) AS bad_profit "
    "FROM bronze_orders GROUP BY 1")


def parse_order_values(orders: DataFrame) -> DataFrame:
    """The current lines typed, with flags for date and profit texts that do not parse."""
    raw = current_order_lines(orders)
    typed = raw.select(
        "row_id", parse_date(F.col("order_date")).alias("order_date"),
        parse_date(F.col("ship_date")).alias("ship_date"),
        parse_amount(F.col("profit")).alias("profit"),
        F.col("order_date").alias("_od"), F.col("ship_date").alias("_sd"), F.col("profit").alias("_pr"))
    return typed.select(
        "row_id", "order_date", "ship_date", F.year("order_date").alias("order_year"), "profit",
        bad_text(F.col("_od"), F.col("order_date")).alias("bad_order_date"),
        bad_text(F.col("_sd"), F.col("ship_date")).alias("bad_ship_date"),
        bad_text(F.col("_pr"), F.col("profit")).alias("bad_profit"))


PARSE_ORDER_VALUES_SQL = (
    f"SELECT row_id, od AS order_date, sd AS ship_date, CAST(year(od) AS INTEGER) AS order_year, "
    "pr AS profit, order_date IS NOT NULL AND od IS NULL AS bad_order_date, ship_date IS NOT NULL AND "
    "sd IS NULL AS bad_ship_date, profit IS NOT NULL AND pr IS NULL AS bad_profit FROM ("
    f"SELECT *, {date_sql('order_date')} AS od, {date_sql('ship_date')} AS sd, "
    f"{amount_sql('profit')} AS pr FROM ({CURRENT_LINES_SQL}))")


def upsert_change_counts(orders: DataFrame) -> DataFrame:
    """Per load day: line ids the day's upsert inserts (new) or updates (seen on an earlier day)."""
    day = load_day(F.col(STAMP))
    keyed = orders.select("row_id", day.alias("load_day"))
    per_day = keyed.where(F.col("row_id").isNotNull()).distinct()
    first = per_day.groupBy("row_id").agg(F.min("load_day").alias("first_day"))
    flagged = per_day.join(first, "row_id")
    counts = flagged.groupBy("load_day").agg(
        F.count_if(F.col("load_day") == F.col("first_day")).alias("inserted"),
        F.count_if(F.col("load_day") > F.col("first_day")).alias("updated"))
    rejected = keyed.groupBy("load_day").agg(F.count_if(F.col("row_id").isNull()).alias("rejected"))
    return rejected.join(counts, "load_day", "left").select(
        "load_day", F.coalesce(F.col("inserted"), F.lit(0)).alias("inserted"),
        F.coalesce(F.col("updated"), F.lit(0)).alias("updated"), "rejected")


UPSERT_CHANGE_COUNTS_SQL = (
    f"WITH k AS (SELECT row_id, {_DAY} AS load_day FROM bronze_orders), "
    "d AS (SELECT DISTINCT row_id, load_day FROM k WHERE row_id IS NOT NULL), "
    "f AS (SELECT row_id, min(load_day) AS first_day FROM d GROUP BY 1), "
    "c AS (SELECT load_day, count(*) FILTER (WHERE load_day = first_day) AS inserted, "
    "count(*) FILTER (WHERE load_day > first_day) AS updated FROM d JOIN f USING (row_id) GROUP BY 1), "
    "r AS (SELECT load_day, count(*) FILTER (WHERE row_id IS NULL) AS rejected FROM k GROUP BY 1) "
    "SELECT r.load_day, coalesce(c.inserted, 0) AS inserted, coalesce(c.updated, 0) AS updated, "
    "r.rejected FROM r LEFT JOIN c ON r.load_day = c.load_day")


def order_totals(orders: DataFrame) -> DataFrame:
    """Per order id (NULL one group) over the current typed lines: lines, quantity, profit."""
    typed = type_order_values(current_order_lines(orders))
    return typed.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        profit_total("profit").alias("profit")).withColumn("has_loss", F.col("profit") < 0)


ORDER_TOTALS_SQL = (
    "SELECT *, profit < 0 AS has_loss FROM (SELECT order_id, min(customer_id) AS customer_id, "
    f"min({date_sql('order_date')}) AS order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS "
    f"quantity, CAST(round(sum({amount_sql('profit')}), 2) AS DECIMAL(28,2)) AS profit FROM "
    f"({CURRENT_LINES_SQL}) GROUP BY 1)")


def late_arriving_lines(orders: DataFrame) -> DataFrame:
    """Current lines whose order date is older than the newest order date loaded on earlier days.

    The per-day maximum is a table of one row per load day; its running
    maximum over earlier days is the day's watermark.  One row per day is small
    enough to broadcast whatever the number of lines, so these stay where they are.
    """
    lines = current_order_lines(orders).select(
        "row_id", "load_day", parse_date(F.col("order_date")).alias("order_date"))
    per_day = lines.groupBy("load_day").agg(F.max("order_date").alias("_max"))
    w = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("load_day", F.max("_max").over(w).alias("watermark"))
    out = lines.join(F.broadcast(marks), "load_day").where(F.col("order_date") < F.col("watermark"))
    return out.select("row_id", "load_day", "order_date", "watermark",
                      F.datediff("watermark", "order_date").alias("days_late"))


LATE_ARRIVING_LINES_SQL = (
    f"WITH l AS (SELECT row_id, load_day, {date_sql('order_date')} AS order_date FROM "
    f"({CURRENT_LINES_SQL})), d AS (SELECT load_day, max(order_date) AS m FROM l GROUP BY 1), "
    "w AS (SELECT load_day, max(m) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND "
    "1 PRECEDING) AS watermark FROM d) SELECT l.row_id, l.load_day, l.order_date, w.watermark, "
    "CAST(w.watermark - l.order_date AS INTEGER) AS days_late FROM l JOIN w USING (load_day) "
    "WHERE l.order_date < w.watermark")


def orphan_order_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines whose customer or product id has no row in the bronze dimension."""
    known_c = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
                       .withColumn("_kc", F.lit(True))
    known_p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
                      .withColumn("_kp", F.lit(True))
    lines = current_order_lines(orders).select("row_id", "order_id", "customer_id", "product_id")
    j = lines.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    mc = F.col("customer_id").isNotNull() & F.col("_kc").isNull()
    mp = F.col("product_id").isNotNull() & F.col("_kp").isNull()
    return j.where(mc | mp).select("row_id", "order_id", "customer_id", "product_id",
                                   mc.alias("missing_customer"), mp.alias("missing_product"))


ORPHAN_ORDER_LINES_SQL = (
    "SELECT row_id, order_id, customer_id, product_id, mc AS missing_customer, mp AS missing_product FROM ("
    "SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bronze_customers "
    "WHERE customer_id IS NOT NULL) AS mc, product_id IS NOT NULL AND product_id NOT IN (SELECT "
    f"product_id FROM bronze_products WHERE product_id IS NOT NULL) AS mp FROM ({CURRENT_LINES_SQL})) "
    "WHERE mc OR mp")


def products_in_several_states(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products listed in two or more states (NULL a state) and the lines a naive join repeats."""
    per = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.array_sort(F.collect_set("state")).alias("states"),
        F.max(F.col("state").isNull()).alias("has_null_state"),
        F.countDistinct("state").alias("_n"))
    per = per.withColumn("state_count", F.col("_n") + F.col("has_null_state").cast("bigint")) \
             .where(F.col("state_count") >= 2)
    lines = current_order_lines(orders).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    out = per.join(lines, "product_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)))
    return out.select("product_id", "states", "has_null_state", "state_count", "lines",
                      (F.col("lines") * (F.col("state_count") - 1)).alias("extra_lines"))


PRODUCTS_IN_SEVERAL_STATES_SQL = (
    "WITH p AS (SELECT product_id, list_sort(list_distinct(list(state))) AS states, "
    "bool_or(state IS NULL) AS has_null_state, count(DISTINCT state) + "
    "CAST(bool_or(state IS NULL) AS BIGINT) AS state_count FROM bronze_products WHERE product_id IS "
    "NOT NULL GROUP BY 1), l AS (SELECT product_id, count(*) AS lines FROM "
    f"({CURRENT_LINES_SQL}) GROUP BY 1) SELECT p.product_id, states, has_null_state, state_count, "
    "coalesce(lines, 0) AS lines, coalesce(lines, 0) * (state_count - 1) AS extra_lines "
    "FROM p LEFT JOIN l ON p.product_id = l.product_id WHERE state_count >= 2")
