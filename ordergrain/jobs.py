"""Runnable jobs: each reads the tables in a folder and returns its result.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``.  Parameters that a job needs (a load day, a seed, a load
time) default to values derived from the data, so a job reads and grows with
its input alone.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrain.functions.values import load_day
from ordergrain.plans import checks, corrections, daily, erasure, history, ingest, masters, models, people, refresh, reports, silver, tracing, withdrawal
from ordergrain.plans.silver import CUSTOMER_MASTER_COLUMNS, PRODUCT_MASTER_COLUMNS
from ordergrain.session import run_folder
from ordergrain.sources import bronze as src
from ordergrain.sources import landing
from ordergrain.sources.tables import TableStore

log = logging.getLogger(__name__)
REPORTED_ERRORS = 20


def _b(spark: SparkSession, folder: str):
    return src.read_bronze(spark, folder)


def _lines(spark: SparkSession, folder: str, customers: bool = False, products: bool = False) -> DataFrame:
    """Current order lines with the attributes that the caller asks for."""
    b = _b(spark, folder)
    return silver.enriched_lines(b["bronze_orders"], b["bronze_customers"] if customers else None,
                                 b["bronze_products"] if products else None)


def default_day(spark: SparkSession, folder: str):
    """The load day the one-day jobs use by default: halfway through the bronze loads."""
    return masters.middle_load_day(src.bronze_orders(spark, folder))


# ------------------------------------------------------------- silver views

def enriched_order_lines(spark, folder, customers=True, products=True):
    """Silver enriched order lines after all load days, computed in one pass."""
    return _lines(spark, folder, customers=True, products=True)


def latest_customer_rows(spark, folder):
    """The newest raw bronze row per customer id, uncleaned."""
    return masters.latest_customer_rows(src.bronze_customers(spark, folder))


def latest_product_rows(spark, folder):
    """One current raw row per product id and how many states it was listed in."""
    return masters.latest_product_rows(src.bronze_products(spark, folder))


def latest_order_lines(spark, folder):
    """The newest raw bronze row per order line id and how many times it was loaded."""
    return masters.latest_order_lines(src.bronze_orders(spark, folder))


def clean_customer_names(spark, folder):
    """Every distinct raw customer name with its cleaned form."""
    return masters.clean_customer_names(src.bronze_customers(spark, folder))


def format_customer_phones(spark, folder):
    """Every distinct raw phone with its NNN-NNN-NNNN form, or NULL."""
    return masters.format_customer_phones(src.bronze_customers(spark, folder))


def unquote_product_names(spark, folder):
    """Every distinct raw product name, unquoted always and as the master does."""
    return masters.unquote_product_names(src.bronze_products(spark, folder))


def customers_master_as_of_day(spark, folder, day=None):
    """The customers master as it stood after a load day (default: mid-way)."""
    return masters.customers_master_as_of_day(src.bronze_customers(spark, folder),
                                              day or default_day(spark, folder))


def products_master_as_of_day(spark, folder, day=None):
    """The products master as it stood after a load day (default: mid-way)."""
    return masters.products_master_as_of_day(src.bronze_products(spark, folder),
                                             day or default_day(spark, folder))


def enriched_orders_as_of_day(spark, folder, day=None):
    """Silver enriched orders as they stood after a load day (default: mid-way)."""
    b = _b(spark, folder)
    return masters.enriched_orders_as_of_day(b["bronze_orders"], b["bronze_customers"],
                                             b["bronze_products"], day or default_day(spark, folder))


def bad_phone_customers(spark, folder):
    """Master customers whose phone is not a complete NNN-NNN-NNNN number, with the reason."""
    return masters.bad_phone_customers(src.bronze_customers(spark, folder))


def enrich_orders_with_customers(spark, folder):
    """Current lines with the final master's customer name and country."""
    return masters.enrich_orders_with_customers(src.bronze_orders(spark, folder),
                                                src.bronze_customers(spark, folder))


def enrich_orders_with_products(spark, folder):
    """Current lines with category and sub-category, one row per line."""
    return masters.enrich_orders_with_products(src.bronze_orders(spark, folder),
                                               src.bronze_products(spark, folder))


# ---------------------------------------------------------------- checks

def null_key_rejects(spark, folder):
    """Every bronze row rejected for a NULL key, as JSON with its table and load day."""
    return checks.null_key_rejects(_b(spark, folder))


def reject_counts_by_batch(spark, folder):
    """Per bronze table and load day: rows, NULL-key rejects and distinct kept rows."""
    return checks.reject_counts_by_batch(_b(spark, folder))


def drop_rejects_distinct(spark, folder, day=None):
    """One load day of bronze orders without NULL-key rows and exact copies."""
    return checks.drop_rejects_distinct(src.bronze_orders(spark, folder),
                                        day or default_day(spark, folder))


def data_quality_summary(spark, folder):
    """One health row per bronze table."""
    return checks.data_quality_summary(_b(spark, folder))


def exact_duplicate_loads(spark, folder):
    """Per bronze table and load day, groups of fully identical rows."""
    return checks.exact_duplicate_loads(_b(spark, folder))


def unparseable_values_by_batch(spark, folder):
    """Per load day, NULL and unparseable dates and profits in raw orders."""
    return checks.unparseable_values_by_batch(src.bronze_orders(spark, folder))


def parse_order_values(spark, folder):
    """Current lines typed, with flags for values that do not parse."""
    return checks.parse_order_values(src.bronze_orders(spark, folder))


def upsert_change_counts(spark, folder):
    """Per load day, lines the daily upsert inserts, updates and rejects."""
    return checks.upsert_change_counts(src.bronze_orders(spark, folder))


def order_totals(spark, folder):
    """Per order id: lines, quantity, profit, customer and first order date."""
    return checks.order_totals(src.bronze_orders(spark, folder))


def late_arriving_lines(spark, folder):
    """Current lines older than the newest order date loaded on earlier days."""
    return checks.late_arriving_lines(src.bronze_orders(spark, folder))


def orphan_order_lines(spark, folder):
    """Current lines whose customer or product id is unknown to bronze."""
    b = _b(spark, folder)
    return checks.orphan_order_lines(b["bronze_orders"], b["bronze_customers"], b["bronze_products"])


def products_in_several_states(spark, folder):
    """Products listed in several states and the lines a naive join repeats."""
    return checks.products_in_several_states(src.bronze_products(spark, folder),
                                             src.bronze_orders(spark, folder))


# --------------------------------------------------------------- reports

def profit_by_country(spark, folder):
    """Lines, customers and profit per customer country."""
    return reports.profit_by_country(_lines(spark, folder, customers=True))


def profit_by_year_month(spark, folder):
    """Lines, orders and profit per calendar month of the order date."""
    return reports.profit_by_year_month(_lines(spark, folder))


def profit_rollup_category_subcategory(spark, folder):
    """Profit per category and sub-category with subtotals and a total."""
    return reports.profit_rollup_category_subcategory(_lines(spark, folder, products=True))


def top_customers_per_year(spark, folder):
    """The ten most profitable customers of each order year."""
    return reports.top_customers_per_year(_lines(spark, folder, customers=True))


def loss_making_products(spark, folder):
    """Products with negative total profit, worst first."""
    return reports.loss_making_products(_lines(spark, folder, products=True))


def customer_cumulative_profit(spark, folder):
    """Per customer and month: the month's profit and the running total."""
    return reports.customer_cumulative_profit(_lines(spark, folder))


def category_profit_yoy(spark, folder):
    """Year-over-year profit change per category."""
    return reports.category_profit_yoy(_lines(spark, folder, products=True))


def category_share_by_year(spark, folder):
    """Each category's share of its year's profit."""
    return reports.category_share_by_year(_lines(spark, folder, products=True))


def ship_delay_by_mode(spark, folder):
    """Shipping delay statistics per ship mode and order year."""
    return reports.ship_delay_by_mode(_lines(spark, folder))


def customer_order_activity(spark, folder):
    """Per customer: first and last order, orders, lines, years and profit."""
    return reports.customer_order_activity(_lines(spark, folder, customers=True))


def monthly_profit_rolling_average(spark, folder):
    """Monthly profit over the whole date range with a 3-month trailing mean."""
    return reports.monthly_profit_rolling_average(_lines(spark, folder))


def profit_by_hot_and_other_customers(spark, folder):
    """Per year, the busiest customer against all other lines (skew check)."""
    return reports.profit_by_hot_and_other_customers(_lines(spark, folder))


def approx_distinct_customers_by_year(spark, folder):
    """Distinct customers per order year by HyperLogLog++."""
    return reports.approx_distinct_customers_by_year(_lines(spark, folder))


def approx_profit_quantiles_by_category(spark, folder):
    """Approximate profit quartiles and 95th percentile per category."""
    return reports.approx_profit_quantiles_by_category(_lines(spark, folder, products=True))


def sample_order_lines_by_year(spark, folder, seed: int = 42):
    """A reproducible 1% sample of lines within each order year."""
    return reports.sample_order_lines_by_year(_lines(spark, folder, products=True), seed)


def heavy_hitter_customers(spark, folder):
    """Customers holding at least 1% of the lines."""
    return reports.heavy_hitter_customers(_lines(spark, folder))


def products_bought_together(spark, folder):
    """Pairs of products that share orders, with their lift."""
    return reports.products_bought_together(_lines(spark, folder))


def customer_cohort_retention(spark, folder):
    """Monthly cohorts of customers: size, active customers, retention and profit."""
    return reports.customer_cohort_retention(_lines(spark, folder))


def overdue_customers(spark, folder):
    """Customers who are late with their next order by their own habit."""
    return reports.overdue_customers(_lines(spark, folder))


def report_profit_by_year_category(spark, folder):
    """Profit per order year and category from silver, sorted."""
    return reports.profit_by_year_category(_lines(spark, folder, products=True))


def report_profit_by_year_customer(spark, folder):
    """Profit per order year and customer from silver, sorted."""
    return reports.profit_by_year_customer(_lines(spark, folder, customers=True))


def gold_reconciliation(spark, folder):
    """Publish silver, refresh gold; compare each stored gold table's profit total with silver's."""
    store = _published(spark, folder)
    daily.refresh_gold(store)
    return reports.gold_reconciliation({name: store.read(name) for name in daily.GOLD}, store.read(daily.ORDERS))


# ------------------------------------------------------ daily pipeline jobs
# These write real tables: each run gets a new folder below the session's
# shared checkpoint folder (``spark.checkpoint.dir``).


RUN_SCHEMA = "table_name string, row_count bigint, rejects bigint"
BACKFILL_SCHEMA = "load_day date, table_name string, row_count bigint, rejects bigint"


def new_store(spark: SparkSession, purpose: str = "lakehouse") -> TableStore:
    """A table store in a new folder below the shared checkpoint folder."""
    return TableStore(spark, run_folder(spark, purpose))


def build_customers_master(spark, folder, store: TableStore | None = None):
    """Replay every load day into silver.customers_master and return the table."""
    store = store or new_store(spark)
    customers = src.bronze_customers(spark, folder)
    for day in daily.all_load_days({"c": customers}):
        daily.build_customers_day(store, customers, day)
    return store.read(daily.CUSTOMERS).select(*CUSTOMER_MASTER_COLUMNS, "_processing_date")


def build_products_master(spark, folder, store: TableStore | None = None):
    """Replay every load day into silver.products_master and return the table."""
    store = store or new_store(spark)
    products = src.bronze_products(spark, folder)
    for day in daily.all_load_days({"p": products}):
        daily.build_products_day(store, products, day)
    return store.read(daily.PRODUCTS).select(*PRODUCT_MASTER_COLUMNS, "_processing_date")


def build_enriched_orders(spark, folder, store: TableStore | None = None):
    """Replay every load day through the three silver steps; return silver.enriched_orders."""
    store = store or new_store(spark)
    b = _b(spark, folder)
    for day in daily.all_load_days(b):
        daily.build_customers_day(store, b["bronze_customers"], day)
        daily.build_products_day(store, b["bronze_products"], day)
        daily.build_orders_day(store, b, day)
    return store.read(daily.ORDERS).drop("load_day")


def run_daily_batch(spark, folder, day=None, store: TableStore | None = None):
    """Run one load day (the first by default, which needs no earlier days)."""
    store = store or new_store(spark)
    b = _b(spark, folder)
    day = day or daily.all_load_days(b)[0]
    return spark.createDataFrame(daily.run_daily_batch(store, b, day), RUN_SCHEMA)


def backfill_all_batches(spark, folder, store: TableStore | None = None):
    """Replay all load days from empty silver and gold; one row per day and table."""
    store = store or new_store(spark)
    return spark.createDataFrame(daily.backfill_all_batches(store, _b(spark, folder)),
                                 BACKFILL_SCHEMA)


def _published(spark, folder) -> TableStore:
    """A store holding silver enriched orders built in one pass (the input of gold)."""
    store = new_store(spark)
    daily.publish_silver(store, _b(spark, folder), tables=(daily.ORDERS,))
    return store


def _all_silver(spark, folder) -> TableStore:
    """A store holding all three silver tables after the last load day."""
    store = new_store(spark)
    daily.publish_silver(store, _b(spark, folder))
    return store


def apply_order_changes(spark, folder):
    """Apply the daily change batches to silver enriched orders; one row per batch."""
    return corrections.apply_order_changes(_all_silver(spark, folder), src.read_table_file(spark, folder, "order_changes"))


def fill_late_master_data(spark, folder):
    """Fill in customers and products that became known after their lines; the repaired lines."""
    return corrections.fill_late_master_data(_all_silver(spark, folder))


def _all_tables(spark, folder) -> TableStore:
    """A store holding bronze, silver and gold after the last load day."""
    store = new_store(spark)
    for entity, rows in zip(ingest.BRONZE_NAMES, (src.bronze_orders, src.bronze_products, src.bronze_customers), strict=True):
        dated = rows(spark, folder).withColumn(ingest.PARTITION, load_day(F.col(src.STAMP)))
        store.append(ingest.BRONZE_NAMES[entity], dated, ingest.PARTITION)
    daily.publish_silver(store, {f"bronze_{entity}": ingest.bronze_table(store, entity) for entity in ingest.BRONZE_NAMES})
    daily.refresh_gold(store)
    return store


def withdraw_load_day(spark, folder, day=dt.date(2024, 3, 19)):
    """Undo the load of one day in bronze, silver and gold; the order lines that are gone or differ."""
    return withdrawal.withdraw_load_day(_all_tables(spark, folder), day)


def erase_customers(spark, folder):
    """Erase the people who asked for it from bronze, silver and gold; what was erased in each table."""
    store = _all_tables(spark, folder)
    for name, table in ((erasure.PROFILES, "customer_profiles"), (erasure.ORDER_CHANGES, "order_changes")):
        rows = src.read_table_file(spark, folder, table)
        store.append(name, rows.withColumn(ingest.PARTITION, load_day(F.col(src.STAMP))), ingest.PARTITION)
    return erasure.erase_customers(store, src.read_table_file(spark, folder, "erasure_requests"))


def _refresh(spark, folder, name):
    store = _published(spark, folder)
    daily.refresh_gold(store)
    return store.read(name)


def refresh_profit_by_year(spark, folder):
    """Publish silver, refresh gold; return gold.profit_by_year."""
    return _refresh(spark, folder, "gold.profit_by_year")


def refresh_profit_by_category(spark, folder):
    """Publish silver, refresh gold; return gold.profit_by_product_category."""
    return _refresh(spark, folder, "gold.profit_by_product_category")


def refresh_profit_by_subcategory(spark, folder):
    """Publish silver, refresh gold; return gold.profit_by_product_subcategory."""
    return _refresh(spark, folder, "gold.profit_by_product_subcategory")


def refresh_profit_by_customer(spark, folder):
    """Publish silver, refresh gold; return gold.profit_by_customer."""
    return _refresh(spark, folder, "gold.profit_by_customer")


def report_profit_by_year(spark, folder):
    """Gold yearly profit, sorted by year with the NULL year first."""
    return refresh_profit_by_year(spark, folder).orderBy(F.col("year").asc_nulls_first())


def report_profit_by_customer(spark, folder):
    """Gold customer profit, sorted by customer id with NULL first."""
    return refresh_profit_by_customer(spark, folder).orderBy(F.col("customer_id").asc_nulls_first())


# ------------------------------------------------------------ landing files

def _landing(spark, folder):
    return src.landing_files(spark, folder)


def parse_order_documents(spark, folder):
    """Every object of every order JSON file with its path and position."""
    return landing.parse_order_documents(_landing(spark, folder))


def parse_product_csv(spark, folder):
    """Every record of every product CSV file with its path and record number."""
    return landing.parse_product_csv(_landing(spark, folder))


def decode_customer_workbooks(spark, folder):
    """Every non-empty cell of every customer workbook's first sheet; unreadable workbooks are logged."""
    lf = _landing(spark, folder)
    for problem in landing.workbook_errors(lf).limit(REPORTED_ERRORS).collect():
        log.warning("cannot read %s: %s", problem.path, problem.error)
    return landing.workbook_cells(lf)


def normalize_landing_headers(spark, folder):
    """Every distinct landing-file header with its normalised name and collisions."""
    return ingest.normalize_landing_headers(_landing(spark, folder))


def validate_landing_files(spark, folder):
    """Validate every landing file, quarantine the invalid ones and load only the valid."""
    lf = _landing(spark, folder)
    return ingest.load_valid_files(new_store(spark), lf, ingest.default_load_time(lf))


def _ingest(spark, folder, entity, load_time=None):
    lf = _landing(spark, folder)
    store = new_store(spark)
    ingest.ingest(store, lf, entity, load_time or ingest.default_load_time(lf))
    return ingest.bronze_table(store, entity)


def ingest_orders_bronze(spark, folder, load_time=None):
    """Load the order JSON files into bronze.orders at load time T."""
    return _ingest(spark, folder, "orders", load_time)


def ingest_products_bronze(spark, folder, load_time=None):
    """Load the product CSV files into bronze.products at load time T."""
    return _ingest(spark, folder, "products", load_time)


def ingest_customers_bronze(spark, folder, load_time=None):
    """Load the customer workbooks into bronze.customers at load time T."""
    return _ingest(spark, folder, "customers", load_time)


def reprocess_ingest_idempotence(spark, folder):
    """Load every file twice and show bronze doubling while silver stays the same."""
    lf = _landing(spark, folder)
    first = ingest.default_load_time(lf)
    rows = ingest.reprocess_ingest_idempotence(new_store(spark), lf, first,
                                               first + dt.timedelta(seconds=1))
    return spark.createDataFrame(rows, "entity string, bronze_once bigint, bronze_twice bigint, "
                                       "silver_once bigint, silver_twice bigint")


def carry_new_order_columns(spark, folder):
    """Load the order files of a landing folder day by day and publish silver orders with all their columns."""
    return refresh.carry_order_columns(new_store(spark), src.read_table_file(spark, folder, "landing_drops"))


def trace_landing_files(spark, folder):
    """Tell for each file of a landing folder what became of its records."""
    return tracing.trace_landing_files(new_store(spark), src.read_table_file(spark, folder, "landing_drops"))


# ----------------------------------------------------------------- history

def customer_attribute_changes(spark, folder):
    """Per customer and load day, the raw attributes that changed."""
    return history.customer_attribute_changes(src.bronze_customers(spark, folder))


def customer_history_scd2(spark, folder):
    """Type-2 history of customers with validity days."""
    return history.customer_history_scd2(src.bronze_customers(spark, folder))


def category_moves(spark, folder):
    """Products whose category or sub-category changed between load days."""
    return history.category_moves(src.bronze_products(spark, folder))


def gold_profit_history(spark, folder):
    """Yearly gold profit after each load day, split into new lines and corrections."""
    b = _b(spark, folder)
    return history.gold_profit_history(b["bronze_orders"], daily.all_load_days(b))


def _all_customers(spark, folder) -> DataFrame:
    """Customer loads and profile forms together."""
    return src.bronze_customers(spark, folder).unionByName(src.read_table_file(spark, folder, "customer_profiles"))


def customer_merge_candidates(spark, folder):
    """Pairs of customers who share a phone or an email, for review before merging."""
    return people.customer_merge_candidates(_all_customers(spark, folder))


def merge_duplicate_customers(spark, folder):
    """One row per person, with all accounts merged and their order lines totalled."""
    return people.merge_duplicate_customers(new_store(spark), _all_customers(spark, folder), _lines(spark, folder))


def customer_duplicate_clusters(spark, folder):
    """Customers linked through a shared phone or email, as clusters."""
    return history.customer_duplicate_clusters(src.bronze_customers(spark, folder))


# ------------------------------------------------------------------ models

def predict_loss_lines(spark, folder, customers=True, products=True):
    """Loss probability of every last-year line; the ROC area is logged."""
    scores, _ = models.predict_loss_lines(_lines(spark, folder, customers=True, products=True))
    return scores


def forecast_monthly_profit(spark, folder):
    """Next three months of profit per category from trend and season."""
    return models.forecast_monthly_profit(_lines(spark, folder, products=True))
