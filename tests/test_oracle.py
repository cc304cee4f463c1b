"""Each query against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ordergrain import jobs
from ordergrain.plans import checks, history, masters, reports, silver
from tests.conftest import canon_rows, data_dir, duck_rows

# name -> (job, reference SQL, or a builder taking the job's load day, row order matters)
CASES = {
    "enriched_order_lines": (jobs.enriched_order_lines, silver.ENRICHED_LINES_SQL, False),
    "latest_customer_rows": (jobs.latest_customer_rows, masters.LATEST_CUSTOMER_ROWS_SQL, False),
    "latest_product_rows": (jobs.latest_product_rows, masters.LATEST_PRODUCT_ROWS_SQL, False),
    "latest_order_lines": (jobs.latest_order_lines, masters.LATEST_ORDER_LINES_SQL, False),
    "clean_customer_names": (jobs.clean_customer_names, masters.CLEAN_CUSTOMER_NAMES_SQL, False),
    "format_customer_phones": (jobs.format_customer_phones, masters.FORMAT_CUSTOMER_PHONES_SQL, False),
    "unquote_product_names": (jobs.unquote_product_names, masters.UNQUOTE_PRODUCT_NAMES_SQL, False),
    "customers_master_as_of_day": (jobs.customers_master_as_of_day,
                                   masters.customers_master_as_of_day_sql, False),
    "products_master_as_of_day": (jobs.products_master_as_of_day,
                                  masters.products_master_as_of_day_sql, False),
    "enriched_orders_as_of_day": (jobs.enriched_orders_as_of_day,
                                  masters.enriched_orders_as_of_day_sql, False),
    "bad_phone_customers": (jobs.bad_phone_customers, masters.BAD_PHONE_CUSTOMERS_SQL, False),
    "enrich_orders_with_customers": (jobs.enrich_orders_with_customers,
                                     masters.ENRICH_ORDERS_WITH_CUSTOMERS_SQL, False),
    "enrich_orders_with_products": (jobs.enrich_orders_with_products,
                                    masters.ENRICH_ORDERS_WITH_PRODUCTS_SQL, False),
    "reject_counts_by_batch": (jobs.reject_counts_by_batch, checks.reject_counts_by_batch_sql(), False),
    "drop_rejects_distinct": (jobs.drop_rejects_distinct, checks.drop_rejects_distinct_sql, False),
    "data_quality_summary": (jobs.data_quality_summary, checks.data_quality_summary_sql(), False),
    "exact_duplicate_loads": (jobs.exact_duplicate_loads, checks.exact_duplicate_loads_sql(), False),
    "unparseable_values_by_batch": (jobs.unparseable_values_by_batch,
                                    checks.UNPARSEABLE_VALUES_BY_BATCH_SQL, False),
    "parse_order_values": (jobs.parse_order_values, checks.PARSE_ORDER_VALUES_SQL, False),
    "upsert_change_counts": (jobs.upsert_change_counts, checks.UPSERT_CHANGE_COUNTS_SQL, False),
    "order_totals": (jobs.order_totals, checks.ORDER_TOTALS_SQL, False),
    "late_arriving_lines": (jobs.late_arriving_lines, checks.LATE_ARRIVING_LINES_SQL, False),
    "orphan_order_lines": (jobs.orphan_order_lines, checks.ORPHAN_ORDER_LINES_SQL, False),
    "products_in_several_states": (jobs.products_in_several_states,
                                   checks.PRODUCTS_IN_SEVERAL_STATES_SQL, False),
    "customer_attribute_changes": (jobs.customer_attribute_changes,
                                   history.CUSTOMER_ATTRIBUTE_CHANGES_SQL, False),
    "customer_history_scd2": (jobs.customer_history_scd2, history.CUSTOMER_HISTORY_SCD2_SQL, False),
    "category_moves": (jobs.category_moves, history.CATEGORY_MOVES_SQL, False),
    "products_bought_together": (jobs.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "customer_cohort_retention": (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL, False),
    "overdue_customers": (jobs.overdue_customers, reports.OVERDUE_CUSTOMERS_SQL, False),
    "profit_by_country": (jobs.profit_by_country, reports.PROFIT_BY_COUNTRY_SQL, False),
    "profit_by_year_month": (jobs.profit_by_year_month, reports.PROFIT_BY_YEAR_MONTH_SQL, False),
    "profit_rollup_category_subcategory": (jobs.profit_rollup_category_subcategory,
                                           reports.PROFIT_ROLLUP_CATEGORY_SUBCATEGORY_SQL, False),
    "top_customers_per_year": (jobs.top_customers_per_year, reports.TOP_CUSTOMERS_PER_YEAR_SQL, False),
    "loss_making_products": (jobs.loss_making_products, reports.LOSS_MAKING_PRODUCTS_SQL, False),
    "customer_cumulative_profit": (jobs.customer_cumulative_profit,
                                   reports.CUSTOMER_CUMULATIVE_PROFIT_SQL, False),
    "category_profit_yoy": (jobs.category_profit_yoy, reports.CATEGORY_PROFIT_YOY_SQL, False),
    "category_share_by_year": (jobs.category_share_by_year, reports.CATEGORY_SHARE_BY_YEAR_SQL, False),
    "ship_delay_by_mode": (jobs.ship_delay_by_mode, reports.SHIP_DELAY_BY_MODE_SQL, False),
    "customer_order_activity": (jobs.customer_order_activity, reports.CUSTOMER_ORDER_ACTIVITY_SQL,
                                False),
    "monthly_profit_rolling_average": (jobs.monthly_profit_rolling_average,
                                       reports.MONTHLY_PROFIT_ROLLING_AVERAGE_SQL, False),
    "profit_by_hot_and_other_customers": (jobs.profit_by_hot_and_other_customers,
                                          reports.PROFIT_BY_HOT_AND_OTHER_CUSTOMERS_SQL, False),
    "heavy_hitter_customers": (jobs.heavy_hitter_customers, reports.HEAVY_HITTER_CUSTOMERS_SQL, False),
    "report_profit_by_year_category": (jobs.report_profit_by_year_category,
                                       reports.PROFIT_BY_YEAR_CATEGORY_SQL, True),
    "report_profit_by_year_customer": (jobs.report_profit_by_year_customer,
                                       reports.PROFIT_BY_YEAR_CUSTOMER_SQL, True),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    folder = data_dir(scale)
    if callable(sql):
        day = jobs.default_day(spark, folder)
        got = job(spark, folder, day).collect()
        sql = sql(day.isoformat())
    else:
        got = job(spark, folder).collect()
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert canon_rows(got, ordered) == canon_rows(want, ordered)
