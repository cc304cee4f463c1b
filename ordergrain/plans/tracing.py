"""What became of delivered files: which of their records were rejected, replaced, or stand in silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.values import load_day
from ordergrain.operators.dedup import latest_per_key
from ordergrain.plans import ingest
from ordergrain.plans.silver import STAMP
from ordergrain.sources.bronze import BRONZE_TABLES
from ordergrain.sources.tables import TableStore


def record_fates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per path of ``rows``: records, rejects (no value in the first key) and in_silver (equal to the newest row of their key).

    Rows are matched on all their columns, not on the key alone, so a key with very many versions is spread out.
    """
    chosen = latest_per_key(rows.where(F.col(keys[0]).isNotNull()).drop("path"), keys)
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in chosen.columns])
    found = rows.alias("r").join(chosen.withColumn("chosen", F.lit(True)).alias("c"), same, "left")
    return found.groupBy("r.path").agg(F.count("*").alias("records"), F.count_if(F.col(f"r.{keys[0]}").isNull()).alias("rejects"),
                                       F.count("chosen").alias("in_silver"))


def trace_landing_files(store: TableStore, landing: DataFrame) -> DataFrame:
    """One row per delivered file: its load day, whether it was loaded, and what became of its records.

    Files count as loaded day by day, each day with its newest modification as load time, as the refresh from a
    landing folder does.  An invalid file has no records.  Records equal to the one that silver chose all count as
    in silver, also when several files hold them.
    """
    files = landing.select("path", "format", load_day(F.col("modified")).alias("load_day"), F.unix_seconds("modified").alias("at"))
    times = files.groupBy("load_day").agg(F.timestamp_seconds(F.max("at")).alias(STAMP))
    report, records = ingest.checked_files(store, landing, files)
    dated = records.join(files.join(times, "load_day").select("path", STAMP), "path")
    fates = [record_fates(dated.where((F.col("format") == ingest.FORMATS[entity]) & (F.col("position") > 0))
                          .select("path", *ingest.layout_columns(entity), STAMP), keys)
             for entity, _, keys in BRONZE_TABLES.values()]
    count = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("records", "rejects", "in_silver")}
    return files.join(report.select("path", F.col("valid").alias("loaded")), "path") \
        .join(reduce(DataFrame.unionByName, fates), "path", "left").select(
            "path", "load_day", "loaded", count["records"].alias("records"), count["rejects"].alias("rejects"),
            (count["records"] - count["rejects"] - count["in_silver"]).alias("replaced"), count["in_silver"].alias("in_silver"))
