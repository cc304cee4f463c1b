"""Profit reports and analyses over silver enriched order lines.

Every function takes the enriched lines (see
:func:`ordergrain.plans.silver.enriched_lines`) and returns a DataFrame.
Aggregates are hash aggregates with map-side partial sums, so a customer
holding a large share of the lines is combined before the shuffle.  Each
``*_SQL`` constant states the same result in DuckDB SQL over the bronze tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrain.functions.text import fill_missing
from ordergrain.functions.values import month_start, profit_total, round_total
from ordergrain.operators.pairs import sharing_pairs
from ordergrain.operators.ranking import global_position
from ordergrain.plans.silver import ENRICHED_LINES_SQL


def _lines_count() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _with_lines(body: str) -> str:
    if body.startswith("WITH "):
        return f"WITH lines AS ({ENRICHED_LINES_SQL}),\n{body[5:]}"
    return f"WITH lines AS ({ENRICHED_LINES_SQL})\n{body}"


_PROFIT_SQL = "CAST(round(sum(profit), 2) AS DECIMAL(28,2))"


# ------------------------------------------------------------ gold reports

def profit_by_year(lines: DataFrame) -> DataFrame:
    """Profit per order year; NULL order dates form the NULL year."""
    return (lines.groupBy(F.year("order_date").alias("year"))
                 .agg(profit_total("profit").alias("profit_by_year")))


def profit_by_category(lines: DataFrame) -> DataFrame:
    """Profit per category, unmatched and NULL categories labelled NA before grouping."""
    return (lines.groupBy(fill_missing(F.col("category")).alias("category"))
                 .agg(profit_total("profit").alias("profit_by_category")))


def profit_by_subcategory(lines: DataFrame) -> DataFrame:
    """Profit per sub-category label (category is not part of the key)."""
    return (lines.groupBy(fill_missing(F.col("sub_category")).alias("sub_category"))
                 .agg(profit_total("profit").alias("profit_by_sub_category")))


def profit_by_customer(lines: DataFrame) -> DataFrame:
    """Profit per customer with the smallest non-NULL name of its lines."""
    return (lines.groupBy("customer_id")
                 .agg(F.min("customer_name").alias("customer_name"),
                      profit_total("profit").alias("profit_by_customer")))


def profit_by_year_category(lines: DataFrame) -> DataFrame:
    """Profit per order year and category label, sorted by both (NULL year first)."""
    return (lines.groupBy(F.year("order_date").alias("year"),
                          fill_missing(F.col("category")).alias("product_category"))
                 .agg(profit_total("profit").alias("profit"))
                 .orderBy(F.col("year").asc_nulls_first(), F.col("product_category").asc()))


def profit_by_year_customer(lines: DataFrame) -> DataFrame:
    """Profit per order year and customer with the smallest name, sorted, NULLs first."""
    return (lines.groupBy(F.year("order_date").alias("year"), "customer_id")
                 .agg(F.min("customer_name").alias("customer_name"),
                      profit_total("profit").alias("profit"))
                 .orderBy(F.col("year").asc_nulls_first(), F.col("customer_id").asc_nulls_first()))


PROFIT_BY_YEAR_SQL = _with_lines(
    f"SELECT CAST(year(order_date) AS INTEGER) AS year, {_PROFIT_SQL} AS profit_by_year "
    "FROM lines GROUP BY 1")
PROFIT_BY_CATEGORY_SQL = _with_lines(
    f"SELECT coalesce(category, 'NA') AS category, {_PROFIT_SQL} AS profit_by_category "
    "FROM lines GROUP BY 1")
PROFIT_BY_SUBCATEGORY_SQL = _with_lines(
    f"SELECT coalesce(sub_category, 'NA') AS sub_category, {_PROFIT_SQL} AS profit_by_sub_category "
    "FROM lines GROUP BY 1")
PROFIT_BY_CUSTOMER_SQL = _with_lines(
    f"SELECT customer_id, min(customer_name) AS customer_name, {_PROFIT_SQL} AS profit_by_customer "
    "FROM lines GROUP BY 1")
REPORT_PROFIT_BY_YEAR_SQL = PROFIT_BY_YEAR_SQL + " ORDER BY year NULLS FIRST"
REPORT_PROFIT_BY_CUSTOMER_SQL = PROFIT_BY_CUSTOMER_SQL + " ORDER BY customer_id NULLS FIRST"
PROFIT_BY_YEAR_CATEGORY_SQL = _with_lines(
    f"SELECT CAST(year(order_date) AS INTEGER) AS year, coalesce(category, 'NA') AS product_category, "
    f"{_PROFIT_SQL} AS profit FROM lines GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2")
PROFIT_BY_YEAR_CUSTOMER_SQL = _with_lines(
    f"SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, min(customer_name) AS customer_name, "
    f"{_PROFIT_SQL} AS profit FROM lines GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")


# ------------------------------------------------------- breakdowns

def profit_by_country(lines: DataFrame) -> DataFrame:
    """Lines, distinct customers and profit per customer country (NULL country one row)."""
    return lines.groupBy("country").agg(
        _lines_count(), F.countDistinct("customer_id").alias("customers"),
        profit_total("profit").alias("profit"))


PROFIT_BY_COUNTRY_SQL = _with_lines(
    f"SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers, "
    f"{_PROFIT_SQL} AS profit FROM lines GROUP BY 1")


def profit_by_year_month(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and profit per (year, month) of the order date."""
    return lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        _lines_count(), F.countDistinct("order_id").alias("orders"),
        profit_total("profit").alias("profit"))


PROFIT_BY_YEAR_MONTH_SQL = _with_lines(
    f"SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, "
    f"count(*) AS lines, count(DISTINCT order_id) AS orders, {_PROFIT_SQL} AS profit "
    "FROM lines GROUP BY 1, 2")


def profit_rollup_category_subcategory(lines: DataFrame) -> DataFrame:
    """Profit per (category, sub-category), per category and in total, in one rollup.

    ``level`` is 2 for pairs, 1 for category subtotals (sub_category NULL) and
    0 for the grand total.  Labels are NA-filled before grouping, so a NULL
    in the output always marks a subtotal.
    """
    labelled = lines.select(fill_missing(F.col("category")).alias("category"),
                            fill_missing(F.col("sub_category")).alias("sub_category"), "profit")
    g = labelled.rollup("category", "sub_category").agg(
        F.grouping_id().alias("_gid"), _lines_count(), profit_total("profit").alias("profit"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "category", "sub_category", "lines", "profit")


PROFIT_ROLLUP_CATEGORY_SUBCATEGORY_SQL = _with_lines(
    "SELECT CAST(CASE grouping(category, sub_category) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) "
    f"AS level, category, sub_category, count(*) AS lines, {_PROFIT_SQL} AS profit FROM ("
    "SELECT coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category, profit "
    "FROM lines) GROUP BY ROLLUP (category, sub_category)")


def top_customers_per_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customers of each order year (ties: smaller id first).

    The ``row_number() <= k`` filter is planned with a partial top-k per map
    task, so only k rows per year and task cross the shuffle.
    """
    per = (lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
                .groupBy(F.year("order_date").alias("year"), "customer_id")
                .agg(profit_total("profit").alias("profit"),
                     F.min("customer_name").alias("customer_name"))
                .where(F.col("profit").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("profit").desc(), F.col("customer_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("year", "rank", "customer_id", "customer_name", "profit"))


TOP_CUSTOMERS_PER_YEAR_SQL = _with_lines(
    "SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, customer_name, profit FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit DESC, customer_id) AS rank FROM ("
    "SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, min(customer_name) AS customer_name, "
    f"{_PROFIT_SQL} AS profit FROM lines WHERE order_date IS NOT NULL AND customer_id IS NOT NULL "
    "GROUP BY 1, 2) WHERE profit IS NOT NULL) WHERE rank <= 10")


def loss_making_products(lines: DataFrame) -> DataFrame:
    """Products with negative total profit, worst first (``position`` 1 is the largest loss)."""
    per = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("category").alias("category"), F.min("sub_category").alias("sub_category"),
        _lines_count(), F.count_if(F.col("profit") < 0).alias("loss_lines"),
        profit_total("profit").alias("profit"))
        .where(F.col("profit") < 0))
    ranked = global_position(per, [F.col("profit").asc(), F.col("product_id").asc()])
    return ranked.select("position", "product_id", "category", "sub_category", "lines",
                         "loss_lines", "profit")


LOSS_MAKING_PRODUCTS_SQL = _with_lines(
    "SELECT row_number() OVER (ORDER BY profit, product_id) AS position, * FROM ("
    "SELECT product_id, min(category) AS category, min(sub_category) AS sub_category, "
    "count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines, "
    f"{_PROFIT_SQL} AS profit FROM lines WHERE product_id IS NOT NULL GROUP BY 1) WHERE profit < 0")


def customer_cumulative_profit(lines: DataFrame) -> DataFrame:
    """Per customer and order month: the month's profit and the running total so far.

    The running sum windows over one row per customer and month, so a customer
    with many lines still has only one row per month in its partition.
    """
    monthly = (lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                    .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
                    .agg(round_total(F.coalesce(F.sum("profit"), F.lit(0))).alias("month_profit")))
    w = (Window.partitionBy("customer_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_profit", round_total(F.sum("month_profit").over(w)))


CUSTOMER_CUMULATIVE_PROFIT_SQL = _with_lines(
    "SELECT customer_id, month, month_profit, CAST(round(sum(month_profit) OVER (PARTITION BY "
    "customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(28,2)) "
    "AS running_profit FROM (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, "
    "CAST(round(coalesce(sum(profit), 0), 2) AS DECIMAL(28,2)) AS month_profit FROM lines "
    "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)")


def category_profit_yoy(lines: DataFrame) -> DataFrame:
    """Per category and year: profit, the previous year's profit, change and ratio."""
    per = (lines.where(F.col("order_date").isNotNull())
                .groupBy(fill_missing(F.col("category")).alias("category"),
                         F.year("order_date").alias("year"))
                .agg(profit_total("profit").alias("profit")))
    prev = per.select("category", (F.col("year") + 1).alias("year"),
                      F.col("profit").alias("previous_profit"))
    out = per.join(prev, ["category", "year"], "left")
    change = round_total(F.col("profit") - F.col("previous_profit"))
    ratio = F.when(F.col("previous_profit") != 0,
                   change.cast("double") / F.abs(F.col("previous_profit")).cast("double"))
    return out.select("category", "year", "profit", "previous_profit",
                      change.alias("change"), ratio.alias("change_ratio"))


CATEGORY_PROFIT_YOY_SQL = _with_lines(
    "WITH per AS (SELECT coalesce(category, 'NA') AS category, CAST(year(order_date) AS INTEGER) AS year, "
    f"{_PROFIT_SQL} AS profit FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.category, a.year, a.profit, b.profit AS previous_profit, "
    "CAST(a.profit - b.profit AS DECIMAL(28,2)) AS change, "
    "CASE WHEN b.profit <> 0 THEN CAST(a.profit - b.profit AS DOUBLE) / abs(CAST(b.profit AS DOUBLE)) END "
    "AS change_ratio FROM per a LEFT JOIN per b ON a.category = b.category AND b.year = a.year - 1")


def category_share_by_year(lines: DataFrame) -> DataFrame:
    """Each category's share of its year's profit (dated lines with a profit only)."""
    per = (lines.where(F.col("order_date").isNotNull() & F.col("profit").isNotNull())
                .groupBy(F.year("order_date").alias("year"),
                         fill_missing(F.col("category")).alias("category"))
                .agg(profit_total("profit").alias("profit")))
    year_profit = round_total(F.sum("profit").over(Window.partitionBy("year")))
    out = per.withColumn("year_profit", year_profit)
    share = F.when(F.col("year_profit") != 0,
                   F.col("profit").cast("double") / F.col("year_profit").cast("double"))
    return out.select("year", "category", "profit", "year_profit", share.alias("share"))


CATEGORY_SHARE_BY_YEAR_SQL = _with_lines(
    "SELECT year, category, profit, year_profit, CASE WHEN year_profit <> 0 THEN "
    "CAST(profit AS DOUBLE) / CAST(year_profit AS DOUBLE) END AS share FROM ("
    "SELECT *, CAST(sum(profit) OVER (PARTITION BY year) AS DECIMAL(28,2)) AS year_profit FROM ("
    "SELECT CAST(year(order_date) AS INTEGER) AS year, coalesce(category, 'NA') AS category, "
    f"{_PROFIT_SQL} AS profit FROM lines WHERE order_date IS NOT NULL AND profit IS NOT NULL "
    "GROUP BY 1, 2))")


def ship_delay_by_mode(lines: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Shipping delay per ship mode and order year (lines with both dates parsed)."""
    delay = F.datediff("ship_date", "order_date")
    dated = lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()) \
                 .select("ship_mode", F.year("order_date").alias("year"), delay.alias("delay"))
    return dated.groupBy("ship_mode", "year").agg(
        _lines_count(), F.avg("delay").alias("avg_delay"),
        F.min("delay").cast("int").alias("min_delay"), F.max("delay").cast("int").alias("max_delay"),
        F.avg((F.col("delay") > late_after_days).cast("double")).alias("late_share"))


SHIP_DELAY_BY_MODE_SQL = _with_lines(
    "SELECT ship_mode, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines, "
    "avg(ship_date - order_date) AS avg_delay, CAST(min(ship_date - order_date) AS INTEGER) AS min_delay, "
    "CAST(max(ship_date - order_date) AS INTEGER) AS max_delay, "
    "avg(CASE WHEN ship_date - order_date > 4 THEN 1.0 ELSE 0.0 END) AS late_share FROM lines "
    "WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1, 2")


def customer_order_activity(lines: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders and years, lines, profit."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("orders"), _lines_count(),
        F.countDistinct(F.year("order_date")).alias("active_years"),
        profit_total("profit").alias("profit")))


CUSTOMER_ORDER_ACTIVITY_SQL = _with_lines(
    "SELECT customer_id, min(customer_name) AS customer_name, min(order_date) AS first_order, "
    "max(order_date) AS last_order, count(DISTINCT order_id) AS orders, count(*) AS lines, "
    f"count(DISTINCT year(order_date)) AS active_years, {_PROFIT_SQL} AS profit FROM lines "
    "WHERE customer_id IS NOT NULL GROUP BY 1")


def monthly_profit_rolling_average(lines: DataFrame) -> DataFrame:
    """Profit per month over the whole order-date range, with a trailing 3-month mean.

    Months without lines count as 0.  The range is one row per calendar month,
    so the final ordered window runs over a table bounded by the date span,
    not by the data volume.
    """
    dated = lines.where(F.col("order_date").isNotNull()).select(
        month_start(F.col("order_date")).alias("month"), "profit")
    monthly = dated.groupBy("month").agg(F.sum("profit").alias("_sum"))
    months = dated.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, "month", "left").select(
        "month", round_total(F.coalesce(F.col("_sum"), F.lit(0))).alias("profit"))
    w = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return filled.withColumn("rolling_avg_3", F.avg(F.col("profit").cast("double")).over(w))


MONTHLY_PROFIT_ROLLING_AVERAGE_SQL = _with_lines(
    "WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, profit FROM lines "
    "WHERE order_date IS NOT NULL), r AS (SELECT CAST(unnest(generate_series(min(month), max(month), "
    "INTERVAL 1 MONTH)) AS DATE) AS month FROM m), s AS (SELECT month, sum(profit) AS p FROM m GROUP BY 1) "
    "SELECT r.month, CAST(round(coalesce(s.p, 0), 2) AS DECIMAL(28,2)) AS profit, "
    "avg(CAST(round(coalesce(s.p, 0), 2) AS DOUBLE)) OVER (ORDER BY r.month ROWS BETWEEN 2 PRECEDING "
    "AND CURRENT ROW) AS rolling_avg_3 FROM r LEFT JOIN s ON r.month = s.month")


def profit_by_hot_and_other_customers(lines: DataFrame) -> DataFrame:
    """Per year: the customer with the most lines against all other lines together.

    The top customer is found by a scalar subquery (one value), so the main
    aggregate needs no join and the hot key is combined map-side.
    """
    top = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("customer_id").asc()).limit(1)
                .select("customer_id").scalar())
    is_top = F.coalesce(F.col("customer_id") == top, F.lit(False))
    g = lines.groupBy(F.year("order_date").alias("year"),
                      F.when(is_top, "top").otherwise("other").alias("group_name")).agg(
        _lines_count(), profit_total("profit").alias("profit"))
    w = Window.partitionBy("year")
    top_lines = F.sum(F.when(F.col("group_name") == "top", F.col("lines")).otherwise(0)).over(w)
    return g.select("year", "group_name",
                    F.when(F.col("group_name") == "top", top).alias("customer_id"),
                    "lines", "profit",
                    (top_lines / F.sum("lines").over(w)).alias("top_share"))


PROFIT_BY_HOT_AND_OTHER_CUSTOMERS_SQL = _with_lines(
    "WITH top AS (SELECT customer_id FROM lines WHERE customer_id IS NOT NULL GROUP BY 1 "
    "ORDER BY count(*) DESC, customer_id LIMIT 1), g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, "
    "CASE WHEN customer_id IS NOT DISTINCT FROM (SELECT customer_id FROM top) THEN 'top' ELSE 'other' END "
    f"AS group_name, count(*) AS lines, {_PROFIT_SQL} AS profit FROM lines GROUP BY 1, 2) "
    "SELECT year, group_name, CASE WHEN group_name = 'top' THEN (SELECT customer_id FROM top) END "
    "AS customer_id, lines, profit, CAST(sum(CASE WHEN group_name = 'top' THEN lines ELSE 0 END) OVER "
    "(PARTITION BY year) AS DOUBLE) / sum(lines) OVER (PARTITION BY year) AS top_share FROM g")


# ------------------------------------------------------ sketches and samples

def approx_distinct_customers_by_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order year by HyperLogLog++ (relative std. error ``rsd``)."""
    return (lines.where(F.col("order_date").isNotNull())
                 .groupBy(F.year("order_date").alias("year"))
                 .agg(_lines_count(),
                      F.approx_count_distinct("customer_id", rsd).cast("double")
                      .alias("distinct_customers")))


def approx_profit_quantiles_by_category(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25/50/75/95th percentiles of line profit per category label.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is
    one pass with bounded memory per category; rank error is 1/accuracy.
    """
    qs = F.percentile_approx(F.col("profit").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    g = (lines.where(F.col("profit").isNotNull())
              .groupBy(fill_missing(F.col("category")).alias("category"))
              .agg(_lines_count(), qs.alias("_q")))
    return g.select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in
                                           enumerate(["p25", "p50", "p75", "p95"])])


def sample_order_lines_by_year(lines: DataFrame, seed: int = 42,
                               fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample of lines, drawn within each order-year stratum.

    Each line's draw is a hash of (seed, row_id), so the sample does not depend
    on partitioning or task retries the way ``rand()`` does.
    """
    mask = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), F.col("row_id")).bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53)
    return lines.where(u < fraction).select(
        "row_id", F.year("order_date").alias("year"), "customer_id", "category", "profit")


def heavy_hitter_customers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the lines with a customer id.

    Counts come from one hash aggregate with map-side combining; the total is
    a scalar subquery, so no global window gathers the customers in one task.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    total = known.agg(F.count(F.lit(1))).scalar()
    counts = known.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return (counts.withColumn("share", F.col("est_lines") / total)
                  .where(F.col("share") >= min_share))


HEAVY_HITTER_CUSTOMERS_SQL = _with_lines(
    "SELECT customer_id, CAST(count(*) AS DOUBLE) AS est_lines, count(*) / (SELECT count(*) FROM lines "
    "WHERE customer_id IS NOT NULL) AS share FROM lines WHERE customer_id IS NOT NULL GROUP BY 1 "
    "HAVING count(*) / (SELECT count(*) FROM lines WHERE customer_id IS NOT NULL) >= 0.01")


# ------------------------------------------------------ gold in one scan

# Gold table -> (grouping id in the summary, key columns, profit column name).
# The grouping id has one bit per grouped column (year, category, sub_category,
# customer_id, customer_name), set when that column is not grouped.
GOLD_SETS = {
    "gold.profit_by_year": (0b01111, ["year"], "profit_by_year"),
    "gold.profit_by_product_category": (0b10111, ["category"], "profit_by_category"),
    "gold.profit_by_product_subcategory": (0b11011, ["sub_category"], "profit_by_sub_category"),
    "gold.profit_by_customer": (0b11100, ["customer_id", "customer_name"], "profit_by_customer"),
}


def gold_summary(lines: DataFrame) -> DataFrame:
    """All four gold aggregates from one scan of the lines, as grouping sets.

    Each line is expanded once per set before the partial aggregate, so the
    shuffle carries at most one row per group and map task; the result has one
    row per gold row and ``_set`` telling which table it belongs to.

    Spark sorts its whole input for the smallest of several texts, but sums by
    hashing.  So customers are first summed per name, and the smallest name is
    taken from those few rows.
    """
    keyed = lines.select(F.year("order_date").alias("year"),
                         fill_missing(F.col("category")).alias("category"),
                         fill_missing(F.col("sub_category")).alias("sub_category"),
                         "customer_id", "customer_name", "profit")
    keys = ["year", "category", "sub_category", "customer_id"]
    sets = [["year"], ["category"], ["sub_category"], ["customer_id", "customer_name"]]
    by_name = keyed.groupingSets([[F.col(k) for k in one] for one in sets], *keys, "customer_name").agg(
        F.grouping_id().alias("_set"), F.sum("profit").alias("profit"))
    return by_name.groupBy(*keys, "_set").agg(F.min("customer_name").alias("customer_name"),
                                              profit_total("profit").alias("profit"))


def gold_from_summary(summary: DataFrame, name: str) -> DataFrame:
    """One gold table's rows out of :func:`gold_summary`."""
    gid, cols, measure = GOLD_SETS[name]
    return summary.where(F.col("_set") == gid).select(*cols, F.col("profit").alias(measure))


# ------------------------------------------------------ gold reconciliation

GOLD_PROFIT_COLUMNS = {
    "gold.profit_by_year": "profit_by_year",
    "gold.profit_by_product_category": "profit_by_category",
    "gold.profit_by_product_subcategory": "profit_by_sub_category",
    "gold.profit_by_customer": "profit_by_customer",
}


def gold_reconciliation(gold: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Per gold table: groups, its profit total, the silver total and whether they match."""
    silver_total = lines.agg(round_total(F.sum("profit"))).scalar()
    parts = [g.agg(F.lit(name).alias("gold_table"), F.count(F.lit(1)).alias("groups"),
                   round_total(F.sum(GOLD_PROFIT_COLUMNS[name])).alias("gold_total"))
             for name, g in gold.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("gold_table", "groups", "gold_total", silver_total.alias("silver_total"),
                      F.coalesce(F.col("gold_total") == silver_total,
                                 F.col("gold_total").isNull() & silver_total.isNull())
                      .alias("matches"))


# ---------------------------------------------------------- customer behaviour

def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how many orders do, and how much more often than chance (lift)."""
    held = lines.select("order_id", "product_id").dropna().distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = sharing_pairs(held, "product_id", "order_id").groupBy("item_1", "item_2").agg(F.count("*").alias("orders_together"))
    named = lambda i: orders.select(F.col("product_id").alias(f"item_{i}"), F.col("orders").alias(f"orders_{i}"))
    every = held.agg(F.count_distinct("order_id")).scalar()
    return pairs.join(named(1), "item_1").join(named(2), "item_2").select(
        F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"), "orders_together", "orders_1", "orders_2",
        (F.col("orders_together").cast("double") * every / (F.col("orders_1") * F.col("orders_2"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = _with_lines(
    "WITH held AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1) "
    "SELECT a.product_id, b.product_id, count(*), any_value(x.orders), any_value(y.orders), CAST(count(*) AS DOUBLE) * "
    "(SELECT count(DISTINCT order_id) FROM held) / (any_value(x.orders) * any_value(y.orders)) FROM held a JOIN held b "
    "ON a.order_id = b.order_id AND a.product_id < b.product_id JOIN n x ON x.product_id = a.product_id "
    "JOIN n y ON y.product_id = b.product_id GROUP BY 1, 2")


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again in each later month, and with what profit."""
    monthly = lines.where("customer_id is not null and order_date is not null") \
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(F.sum("profit").alias("profit"))
    first = F.min("month").over(Window.partitionBy("customer_id"))  # one row per customer and month by now
    active = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number")) \
        .agg(F.count("*").alias("active"), round_total(F.sum("profit")).alias("profit"))
    size = F.first("active").over(Window.partitionBy("cohort_month").orderBy("month_number"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "profit")


CUSTOMER_COHORT_RETENTION_SQL = _with_lines(
    "WITH dated AS (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort FROM lines "
    "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL), "
    "sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM dated GROUP BY 1) "
    "SELECT CAST(d.cohort AS DATE), CAST(date_diff('month', d.cohort, date_trunc('month', order_date)) AS INTEGER), "
    "any_value(n), count(DISTINCT customer_id), count(DISTINCT customer_id) / any_value(n), "
    f"{_PROFIT_SQL} FROM dated d JOIN sizes s ON s.cohort = d.cohort GROUP BY 1, 2, d.cohort")


def overdue_customers(lines: DataFrame) -> DataFrame:
    """Customers with two order days or more: their usual gap between orders, and how long the next one is overdue."""
    days = lines.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct()
    gap = F.date_diff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    per = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count("*").alias("order_days"), F.max("order_date").alias("last_order"), F.median("gap").alias("usual_gap"))
    since = F.date_diff(days.agg(F.max("order_date")).scalar(), "last_order")
    return per.where("order_days > 1").withColumn("days_since", since).withColumn(
        "overdue", F.col("days_since") / F.col("usual_gap"))


OVERDUE_CUSTOMERS_SQL = _with_lines(
    "WITH days AS (SELECT DISTINCT customer_id, order_date FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL), "
    "gaps AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days), "
    "per AS (SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order, median(gap) AS usual_gap, "
    "(SELECT max(order_date) FROM days) - max(order_date) AS since FROM gaps GROUP BY 1 HAVING count(*) > 1) "
    "SELECT *, since / usual_gap FROM per")
