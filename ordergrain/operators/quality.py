"""Data-quality checks on bronze rows: NULL keys, exact copies, reject counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    """True when any of the key columns is NULL (empty strings pass)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows the quality check rejects: a key column is NULL."""
    return df.filter(any_null(keys))


def drop_rejects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove NULL-key rows and collapse fully identical rows (NULL equals NULL).

    The same result as subtracting the rejects with ``EXCEPT DISTINCT``, planned
    as a filter and one distinct aggregate with no join.
    """
    return df.filter(~any_null(keys)).distinct()
