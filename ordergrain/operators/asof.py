"""As-of lookup: attach the dimension version that was current on each fact's day.

Spark has no as-of join.  Joining every fact to every version of its key and
filtering would emit all fact x version pairs and concentrate a hot key in one
task.  Instead the distinct (key, day) pairs of the facts -- at most one per key
and day, however skewed the facts are -- are merged with the versions and a
running ``last`` over each key carries the newest version forward.  The
resolved pairs then join back to the facts on the equality (key, day), which
adaptive execution plans as a broadcast when the pair table is small and splits
when a pair is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_versions(fact_keys: DataFrame, versions: DataFrame, key: str, day: str,
                     value_cols: Sequence[str]) -> DataFrame:
    """For each distinct (key, day) in ``fact_keys``, the newest version with version day <= day.

    ``versions`` holds one row per (key, day) with ``value_cols``.  Returns
    (key, day, *value_cols, _version_found).
    """
    payload = F.struct(*[F.col(c) for c in value_cols])
    pairs = (fact_keys.select(key, day).where(F.col(key).isNotNull()).distinct()
             .select(key, day, F.lit(1).alias("_is_fact"),
                     F.lit(None).cast(versions.select(payload.alias("v")).schema["v"].dataType)
                     .alias("_v")))
    vers = versions.select(key, day, F.lit(0).alias("_is_fact"), payload.alias("_v"))
    w = (Window.partitionBy(key).orderBy(F.col(day).asc(), F.col("_is_fact").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (pairs.unionByName(vers)
               .withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
               .where(F.col("_is_fact") == 1))
    return carried.select(key, day, *[F.col(f"_cur.{c}").alias(c) for c in value_cols],
                          F.col("_cur").isNotNull().alias("_version_found"))


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, day: str,
               value_cols: Sequence[str]) -> DataFrame:
    """Left-join each fact to the version of its key current on the fact's ``day``.

    Row count is preserved; facts with a NULL key or no earlier version get
    NULL values.  ``versions`` holds one row per (key, day); those of a key are gathered
    into one list, no longer than there are days, so the facts are read once and
    meet one row per key.
    """
    newest_first = F.sort_array(F.collect_list(F.struct(day, *value_cols)), asc=False)
    history = versions.where(F.col(key).isNotNull()).groupBy(key).agg(newest_first.alias("_history"))
    found = facts.join(history, key, "left").withColumn(
        "_current", F.get(F.filter("_history", lambda v: v[day] <= F.col(day)), F.lit(0)))
    return found.select(*facts.columns, *[F.col("_current")[c].alias(c) for c in value_cols])
