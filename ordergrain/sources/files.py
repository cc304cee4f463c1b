"""Readers for landing files on storage: CSV, multi-line JSON and Excel workbooks.

These read a path (a file, a folder or a glob) the way a daily load finds its
files.  Every column is text except what the JSON reader infers or is given;
column names are normalised as in :func:`ordergrain.functions.text.normalize_name`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrain.functions.text import normalize_column_names
from ordergrain.sources import landing


def read_csv(spark: SparkSession, path: str, normalize: bool = True) -> DataFrame:
    """CSV with a header row; all columns text; a quote inside quotes is written twice.

    ``escape='"'`` makes a doubled quote one quote, so a quote followed by a
    comma inside a quoted field does not shift the columns.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("quote", '"').option("escape", '"').option("multiLine", True).csv(path))
    return normalize_column_names(df) if normalize else df


def read_json(spark: SparkSession, path: str, schema=None, normalize: bool = True) -> DataFrame:
    """Multi-line JSON documents (one array of objects per file), one row per object.

    Without ``schema`` the types are inferred, which reads the files once more.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return normalize_column_names(df) if normalize else df


def read_excel(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The first sheet of every workbook under ``path``, header row first, all cells text.

    Workbooks are decoded on the executors, one file per task; columns are
    named by each file's normalised header (or ``columns``, in that order).
    """
    files = landing.read_landing_dir(spark, path).where(F.col("format") == "xlsx")
    if columns is None:
        header = (landing.workbook_cells(files).where(F.col("row_number") == 1)
                  .select(landing.normalize_header(F.col("value")).alias("name"),
                          "column_number").groupBy("name").agg(F.min("column_number").alias("c"))
                  .orderBy("c").collect())
        columns = [r.name for r in header]
    return landing.workbook_rows(files, columns).select(*columns)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)
