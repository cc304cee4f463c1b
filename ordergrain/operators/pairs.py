"""Pairs of items that share a value, such as products of one order or customers with one phone.

A value that very many items share gives very many pairs.  Its items are dealt out into parts, and
every two parts meet in a join of their own, so the pairs of one value are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1_000


def sharing_pairs(rows: DataFrame, item: str, value: str, part: int = PART) -> DataFrame:
    """(value, item_1, item_2), item_1 before item_2, for each two items of ``rows(item, value)`` with the same value.

    Repeated rows count once; rows with a NULL item or value are left out.
    """
    every = rows.select(F.col(value).alias("value"), F.col(item).alias("item")).dropna().distinct()
    parts = every.groupBy("value").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    meetings = every.join(parts, "value").select("value", "item", own.alias("own"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
            F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))).alias("met"))
    one, two = (meetings.select("value", F.col("met.low").alias("low"), F.col("met.high").alias("high"),
                                F.col("item").alias(f"item_{i}"), F.col("own").alias(f"own_{i}")) for i in (1, 2))
    # items of the same part meet wherever that part goes, and count where it meets itself
    once = (F.col("own_1") != F.col("own_2")) | (F.col("low") == F.col("high"))
    return one.join(two, ["value", "low", "high"]).where((F.col("item_1") < F.col("item_2")) & once) \
        .select("value", "item_1", "item_2")
