"""Graph jobs on customers and stores: identity clusters and store PageRank.

Both are iterative DataFrame jobs. Every round or two the working table is
checkpointed to the session's shared folder, which cuts the lineage so a
lost executor recomputes one round, not the whole history.

Identity resolution never forms all pairs of accounts that share a key:
each account links to the first account of each key (its normalised email, its
name and city), which gives a star per key instead of a clique, and connected components of
that graph are found in a logarithmic number of rounds.
"""

from __future__ import annotations

import unicodedata
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.components import connected_components
from emporium.session import shared_dir
from emporium.sources.tables import Tables

# Each PageRank round reads the state twice, so its plan doubles until the next checkpoint.
CHECKPOINT_EVERY = 2


@F.pandas_udf(T.StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """Trim surrounding white space, apply Unicode NFC, then full Unicode lower-casing."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Trim surrounding white space and apply full Unicode lower-casing."""
    return values.map(lambda v: None if v is None else v.strip().lower())


def normalized_email(col: Column | str) -> Column:
    return normalize_text(F.col(col) if isinstance(col, str) else col)


def customer_email_dedup(db: Tables) -> DataFrame:
    """Emails shared by several accounts once case and surrounding white space are ignored."""
    emails = (
        db["customers"]
        .where(F.col("email").isNotNull())
        .select("customer_id", normalized_email("email").alias("normalized_email"))
        .distinct()
    )
    return (
        emails.groupBy("normalized_email")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .where(F.size("customer_ids") >= 2)
        .select(
            "normalized_email",
            F.size("customer_ids").cast("bigint").alias("accounts"),
            "customer_ids",
            F.element_at("customer_ids", 1).alias("keep_customer_id"),
        )
    )


def identity_clusters(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """`node` and `label`, the smallest node reachable over shared keys; `keys` has `node` and `key`.

    Each node links to the smallest node of each of its keys: a star for each key.
    """
    lowest = keys.groupBy("key").agg(F.min("node").alias("src"))
    edges = keys.join(lowest, "key").select("src", F.col("node").alias("dst"))
    found = connected_components(edges)
    return nodes.distinct().join(found, nodes["node"] == found["id"], "left").select("node", F.coalesce("component", "node").alias("label"))


def customer_identity_resolution(db: Tables) -> DataFrame:
    """Clusters of accounts linked by normalised email or by equal name and city, transitively."""
    customers = db["customers"].select(
        F.col("customer_id").alias("node"), "email", "first_name", "last_name", "customer_city"
    ).distinct()
    by_email = customers.where(F.col("email").isNotNull()).select(
        "node", F.concat(F.lit("e:"), normalized_email("email")).alias("key")
    )
    parts = [fold_text(F.col(c)) for c in ("first_name", "last_name", "customer_city")]
    complete = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("customer_city").isNotNull()
    by_name = customers.where(complete).select(
        "node", F.concat(F.lit("n:"), F.to_json(F.array(*parts))).alias("key")
    )
    labels = identity_clusters(customers.select("node"), by_email.unionByName(by_name))
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of an undirected graph given as distinct (src, dst) node pairs in both directions.

    Every node has at least one edge, so no rank leaks and ranks sum to 1. The
    fixed point r = (1 - d) / N + d * A D^-1 r is found by Chebyshev
    acceleration of the power iteration: on an undirected graph A D^-1 has
    real eigenvalues in [-1, 1], so the iteration's spectrum lies in [-d, d]
    and each round shrinks the error by about d / (1 + sqrt(1 - d^2)) (0.56
    for d = 0.85) instead of d. A round is one join of the edge table
    (pre-partitioned by source, weights 1 / degree) to the ranks, one
    aggregate by destination and one join by node with the previous ranks,
    which share that partitioning. The state is checkpointed every other
    round; iteration stops once no rank moves by more than the share `tolerance`
    of itself, which holds alike for graphs of any size.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    links = (
        edges.join(degrees, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("degree")).alias("weight"))
        .repartition("src")
        .checkpoint(eager=True)
    )
    n = degrees.count()
    base = (1.0 - damping) / n
    state = degrees.select(F.col("src").alias("node"), F.lit(1.0 / n).alias("rank"), F.lit(1.0 / n).alias("prev"))
    state = state.checkpoint(eager=True)
    omega = 1.0
    for round_no in count(1):
        if round_no == 2:
            omega = 1.0 / (1.0 - damping * damping / 2.0)
        elif round_no > 2:
            omega = 1.0 / (1.0 - damping * damping * omega / 4.0)
        step = (
            links.join(state.select("node", "rank"), links["src"] == state["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("weight"))).alias("step"))
        )
        state = step.join(state, "node").select(
            "node",
            (F.lit(omega) * (F.col("step") - F.col("prev")) + F.col("prev")).alias("rank"),
            F.col("rank").alias("prev"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            state = state.checkpoint(eager=True)
            moved = state.agg(F.max(F.abs(F.col("rank") / F.col("prev") - 1))).first()[0]
            if moved is None or moved < tolerance:
                return state.select("node", "rank")


def store_customer_rank(db: Tables) -> DataFrame:
    """PageRank of stores over the undirected graph of customers and the stores they bought live from."""
    pairs = (
        db.live_orders("customer_id", "store_id")
        .where(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull())
        .distinct()
        # Numbers are far cheaper than texts to sort and join in every round: odd ones for customers, even ones for stores.
        .select("store_id", (F.shiftleft("customer_id", 1) + 1).alias("c"), F.shiftleft("store_id", 1).alias("s"))
    )
    edges = pairs.select(F.col("c").alias("src"), F.col("s").alias("dst")).unionByName(
        pairs.select(F.col("s").alias("src"), F.col("c").alias("dst"))
    )
    ranks = pagerank(edges)
    degrees = pairs.groupBy("s", "store_id").agg(F.count("*").alias("customers"))
    return (
        ranks.join(degrees, ranks["node"] == degrees["s"])
        .select(
            "store_id",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("rank").alias("pagerank"),
        )
    )
