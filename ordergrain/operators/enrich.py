"""Lookup joins that attach dimension attributes to order lines without changing their count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``facts`` by ``key``; ``dim`` must be one row per key.

    Unmatched and NULL keys get NULLs.  No broadcast is forced: adaptive
    execution broadcasts the dimension when its measured size is small and
    otherwise plans a sort-merge join whose skewed partitions it splits.
    """
    return facts.join(dim.select(key, *columns), key, "left")


def enrich_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customers master's ``customer_name`` and ``country`` to each line."""
    return lookup_join(orders, customers, "customer_id", ["customer_name", "country"])


def enrich_with_products(orders: DataFrame, products: DataFrame,
                         stamp: str = "_loaded_at") -> DataFrame:
    """Add ``category`` and ``sub_category``, reducing the products to one row per product first.

    The products master holds a row per (product, state); joining it directly
    would repeat a line once per state.  The newest row (by ``stamp``, then the
    smallest state) stands for the product.
    """
    from ordergrain.operators.dedup import latest_per_key

    one = latest_per_key(products, ["product_id"], stamp=stamp, prefer=["state"])
    return lookup_join(orders, one, "product_id", ["category", "sub_category"])


def stamp_processing_time(df: DataFrame, at=None, column: str = "_processing_date") -> DataFrame:
    """Add or replace the load stamp: ``at`` if given, else now cut to whole seconds."""
    value = F.lit(at).cast("timestamp") if at is not None else F.date_trunc("second", F.current_timestamp())
    return df.withColumn(column, value)


def count_rejects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of rows with a NULL key."""
    from ordergrain.operators.quality import any_null

    return df.agg(F.count_if(any_null(keys)).alias("rejects"))
