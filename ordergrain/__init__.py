"""ordergrain: a Spark-native bronze -> silver -> gold pipeline for retail orders.

Raw landing files (order JSON, product CSV, customer workbooks) are loaded into
append-only bronze tables; silver keeps one clean, current row per key
(customers, products, enriched order lines); gold holds profit aggregates and
reports.  Every step is a DataFrame or Column function so Catalyst plans,
prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
