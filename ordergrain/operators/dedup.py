"""Keep one row per key: the newest load, ties broken deterministically."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAMP = "_processing_date"


def newest_first(df: DataFrame, keys: Sequence[str], stamp: str = STAMP,
                 prefer: Sequence[str] = ()) -> list[Column]:
    """Ordering: newest stamp first, then ``prefer``, then every other column; ascending, NULLs last.

    Ordering on all remaining columns makes the survivor independent of input
    order, so re-running on shuffled input picks the same row.
    """
    rest = [c for c in df.columns if c not in keys and c != stamp and c not in prefer]
    return [F.col(stamp).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in [*prefer, *rest]]]


def latest_per_key(df: DataFrame, keys: Sequence[str], stamp: str = STAMP,
                   prefer: Sequence[str] = (), count_as: str | None = None,
                   keys_never_null: bool = False, mostly_once: bool = False) -> DataFrame:
    """One row per key: the newest by ``stamp``; ties by ``prefer`` then all other columns.

    Planned as ``row_number() = 1`` over a window on the keys, which Spark turns
    into a partial top-1 before the shuffle, so a key loaded many times sends
    one row per map task.  ``count_as`` adds the number of input rows per key;
    ``keys_never_null`` (the caller has filtered NULL keys out) lets that count
    join by plain equality and reuse the keys' hash partitioning.  ``mostly_once`` tells that
    most keys have one row: then nothing is cut before the shuffle, for which every task
    would have to sort all its rows first, and spill them when they are many.
    """
    keys = list(keys)
    order = newest_first(df, keys, stamp, prefer)
    w = Window.partitionBy(*keys).orderBy(*order)
    if mostly_once:
        out = df.withColumn("_newer", F.lag(F.lit(True)).over(w)).filter(F.col("_newer").isNull()).drop("_newer")
    else:
        out = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    if count_as:
        # Counted by an aggregate (combined map-side), not a window, so a key
        # with very many rows never gathers them in one task.
        if keys_never_null:
            # Keys known to be non-NULL join by plain equality, so both sides
            # keep the hash partitioning on the keys and no extra shuffle runs.
            counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
            return out.join(counts, keys).select(*df.columns, count_as)
        counts = df.groupBy(*[F.col(k).alias(f"_c_{k}") for k in keys]).agg(
            F.count(F.lit(1)).alias(count_as))
        cond = reduce(lambda a, b: a & b,
                      [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys])
        out = out.join(counts, cond).drop(*[f"_c_{k}" for k in keys])
    return out
