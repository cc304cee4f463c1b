"""Connected components of a bipartite graph of entities and shared attribute values.

Two entities are linked when they share a value (a phone, an email).  Emitting
every pair of entities per value would grow with the square of a popular
value's count, so the graph is kept as (entity, value) edges and labels are
propagated instead: each round, every value takes the smallest label of its
entities and every entity the smallest label of its values, and so does the entity
that its old label names; then each entity jumps to its label's own label (pointer
jumping).  So whole groups join at once, and long chains take few rounds.
All steps are aggregates with map-side combining, so a very common value sends
one partial minimum per task.  Each round's labels are written and read again, which
cuts the lineage and gives the next round their true size: a checkpoint keeps the
planner's estimate, and that is multiplied by every join, so after some
rounds the number alone would fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.session import run_folder


def connected_components(edges: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Label each node of ``edges(node, value)`` with the smallest node of its component.

    Returns (node, component).  Nodes without edges do not appear.  Writes below spark.checkpoint.dir.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    e = stored(edges.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct(), "edges")
    labels = stored(e.select("n").distinct().select("n", F.col("n").alias("label"), F.lit(True).alias("moved")), "labels_0")
    rounds = 0
    while not labels.where("moved").isEmpty():
        rounds += 1
        # a small file may hold very many labels, so they are never sent whole through the driver
        with_label = e.join(labels.hint("merge"), "n").select("n", "v", "label")
        by_value = with_label.groupBy("v").agg(F.min("label").alias("vl"))
        proposed = with_label.join(by_value, "v").select(F.explode(F.array("n", "label")).alias("n"), "vl") \
            .groupBy("n").agg(F.min("vl").alias("cand"))
        merged = labels.join(proposed, "n", "left").select(
            "n", F.col("label").alias("old"), F.least("label", F.coalesce("cand", "label")).alias("label"))
        parent = merged.select(F.col("n").alias("label"), F.col("label").alias("pl"))
        jumped = merged.join(parent, "label", "left").select(
            "n", "old", F.least("label", F.coalesce("pl", "label")).alias("label"))
        labels = stored(jumped.select("n", "label", (F.col("label") != F.col("old")).alias("moved")), f"labels_{rounds}")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
