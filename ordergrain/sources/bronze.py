"""The three bronze tables: their columns, keys and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAMP = "_processing_date"

ORDER_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                 "product_id", "quantity", "price", "discount", "profit", STAMP]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "segment",
                    "country", "city", "state", "postal_code", "region", STAMP]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name", "state",
                   "price_per_product", STAMP]

# Bronze table -> (entity, quality-check key, dedupe key).
BRONZE_TABLES = {
    "bronze_orders": ("orders", ["row_id"], ["row_id"]),
    "bronze_customers": ("customers", ["customer_id"], ["customer_id"]),
    "bronze_products": ("products", ["product_id"], ["product_id", "state"]),
}


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parquet parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "bronze_orders").select(*ORDER_COLUMNS)


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "bronze_customers").select(*CUSTOMER_COLUMNS)


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "bronze_products").select(*PRODUCT_COLUMNS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing area as rows of (path, format, modified, length, content).

    A real landing directory reads the same way with
    ``spark.read.format("binaryFile")``; see :mod:`ordergrain.sources.landing`.
    """
    return read_table_file(spark, folder, "landing_files")


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"bronze_orders": bronze_orders(spark, folder),
            "bronze_customers": bronze_customers(spark, folder),
            "bronze_products": bronze_products(spark, folder)}
