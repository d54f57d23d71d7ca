"""Identity clusters: member keys that are probably one person.

Keys link through a shared attribute: the same trimmed, lower-cased e-mail, or the same
(birth date, phone). The graph is kept bipartite (key - attribute), so a popular attribute
is one node with many edges and no pairs are ever generated. The number of rounds that
finding the connected components takes grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.components import connected_components
from rosterflow.schemas import MEMBER_KEY
from rosterflow.session import checkpoint_root, stored


def key_attribute_edges(valid: DataFrame) -> DataFrame:
    """Distinct (key, attribute) edges."""
    email = F.lower(F.trim(F.col("email")))
    by_email = valid.where(email.isNotNull() & (email != "")).select(
        *MEMBER_KEY, F.concat(F.lit("e:"), email).alias("attr")
    )
    by_dob_phone = valid.where(F.col("dob").isNotNull() & F.col("phone").isNotNull()).select(
        *MEMBER_KEY, F.concat(F.lit("p:"), F.col("dob").cast("string"), F.lit("|"), F.col("phone")).alias("attr")
    )
    return by_email.unionByName(by_dob_phone).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: one ``node`` column of longs. ``edges``: ``node``, ``attr``. Every node is linked
    with the smallest one of each of its attributes, so there are never more links than edges.
    """
    edges = stored(edges, "edges")
    least = edges.groupBy("attr").agg(F.min("node").alias("b"))
    roots = connected_components(edges.join(least, ["attr"]).select(F.col("node").alias("a"), "b"))
    return nodes.join(roots, ["node"], "left").select("node", F.coalesce("root", "node").alias("label"))


def member_identity_clusters(valid: DataFrame) -> DataFrame:
    """Per distinct key: its cluster id (smallest non-NULL member id in the component) and size.

    Keys get compact ``long`` node ids once (materialized by a checkpoint, so they are
    stable under recomputation); every round then joins and takes minimums over longs, which
    Spark hash-aggregates.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    # Keys and edges both come from the same projection of the valid rows; keep it once.
    base = valid.select(*MEMBER_KEY, "email", "dob", "phone").persist()
    try:
        keys = base.select(*MEMBER_KEY).distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
        pairs = key_attribute_edges(base)
        ids = keys.select(*[F.col(k).alias(f"k_{k}") for k in MEMBER_KEY], F.col("node"))
        cond = [pairs[k].eqNullSafe(ids[f"k_{k}"]) for k in MEMBER_KEY]
        edges = pairs.join(ids, cond).select("node", "attr")
        labels = stored(connected_labels(keys.select("node"), edges), "labels")
    finally:
        base.unpersist()
    clusters = (
        labels.join(keys, ["node"])
        .groupBy("label")
        .agg(F.min("member_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    )
    return labels.join(clusters, ["label"]).join(keys, ["node"]).select(
        *MEMBER_KEY,
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )
