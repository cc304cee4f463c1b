"""Customers who hold several accounts: pairs for review, and one customer per person.

Tables with a row per customer are joined by merging (``hint("merge")``): their estimated size is that of
compressed files, so Spark would take them for small and send them whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.functions.text import is_full_phone
from ordergrain.functions.values import profit_total
from ordergrain.operators.components import connected_components
from ordergrain.operators.pairs import sharing_pairs
from ordergrain.plans.silver import customers_master
from ordergrain.sources.tables import TableStore

MERGES = "silver.customer_merges"


def contacts(master: DataFrame) -> DataFrame:
    """(customer_id, kind, contact): full phones, and emails trimmed and in small letters; empty ones are left out."""
    email = F.lower(F.trim("email"))
    found = {"phone": F.when(is_full_phone(F.col("phone")), F.col("phone")), "email": F.when(email != "", email)}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("contact")) for kind, value in found.items()])
    return master.select("customer_id", F.explode(kinds).alias("c")).select("customer_id", "c.*").where("contact is not null")


def clusters(shared: DataFrame) -> DataFrame:
    """(customer_id, cluster_id) for all customers with a contact; cluster_id is the smallest id that links reach."""
    edges = shared.select("customer_id", F.concat_ws(":", "kind", "contact").alias("value"))
    return connected_components(edges, "customer_id", "value").withColumnRenamed("component", "cluster_id")


def customer_merge_candidates(customers: DataFrame) -> DataFrame:
    """Pairs of customers with the same phone or email, what they share, and the cluster they belong to."""
    master = customers_master(customers).select("customer_id", "customer_name", "phone", "email").checkpoint()
    shared = contacts(master).checkpoint()
    linked = sharing_pairs(shared.withColumn("value", F.struct("kind", "contact")), "customer_id", "value")
    value = lambda kind: F.max(F.when(F.col("value.kind") == kind, F.col("value.contact"))).alias(kind)
    pairs = linked.groupBy(F.col("item_1").alias("customer_id_1"), F.col("item_2").alias("customer_id_2")).agg(value("phone"), value("email"))
    groups = clusters(shared)
    groups = groups.join(groups.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")), "cluster_id")
    named = lambda i: master.select(F.col("customer_id").alias(f"customer_id_{i}"), F.col("customer_name").alias(f"name_{i}"))
    by = F.array_compact(F.array(F.when(F.col("phone").isNotNull(), "phone"), F.when(F.col("email").isNotNull(), "email")))
    return pairs.join(named(1).hint("merge"), "customer_id_1").join(named(2).hint("merge"), "customer_id_2") \
        .join(groups.withColumnRenamed("customer_id", "customer_id_1").hint("merge"), "customer_id_1") \
        .select("customer_id_1", "customer_id_2", "name_1", "name_2", by.alias("linked_by"), "phone", "email", "cluster_id", "cluster_size")


def merge_duplicate_customers(store: TableStore, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per person: the id that stays, all merged ids, the newest contact data, and the order lines' totals.

    Writes ``silver.customer_merges``, which leads from every customer id to the one that stays.  ``lines`` are
    summed per customer before they meet that table, so a customer with very many lines is no hot spot.
    """
    master = customers_master(customers).select("customer_id", "customer_name", "phone", "email", "country", "_loaded_at").checkpoint()
    kept = master.join(clusters(contacts(master)).hint("merge"), "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("merged_into"))
    store.replace(MERGES, kept)
    totals = lines.groupBy("customer_id").agg(F.count("*").alias("lines"), F.sum("profit").alias("profit"))
    people = store.read(MERGES).join(master.hint("merge"), "customer_id").join(totals.hint("merge"), "customer_id", "left")
    newest = F.min_by(F.struct("customer_name", "phone", "email", "country"), F.struct(-F.unix_micros("_loaded_at"), "customer_id"))
    return people.groupBy(F.col("merged_into").alias("customer_id")).agg(
        F.array_sort(F.collect_list("customer_id")).alias("merged_ids"), newest.alias("newest"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), profit_total("profit").alias("profit")) \
        .select("customer_id", "merged_ids", "newest.*", "lines", "profit")
