"""Connected components of a graph of any size in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component` (the smallest id reachable) for each vertex of the undirected edges `src`, `dst`.

    Every vertex points at a smaller one. In each round a vertex looks two
    steps up, takes the smallest vertex that it or a neighbour sees there, and
    hands it to the vertex it pointed at, so even long chains close quickly.
    The rounds end when nothing changes. Vertices with a null end or only a
    loop are left out. Hubs are safe: rows are reduced to minima before they
    are shuffled, and the joins' sides are stored tables, which adaptive
    execution splits where a key is hot.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select("src", "dst").where("src != dst")
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    state = both.groupBy("src").agg(F.min("dst").alias("low")).select(F.col("src").alias("id"), F.least("src", "low").alias("parent")).checkpoint()
    total = None
    while True:
        reached = state.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
        if reached == total:
            return state.withColumnRenamed("parent", "component")
        total = reached
        above = state.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
        seen = state.join(above, "parent").select("id", "parent", "top").checkpoint()
        near = both.join(seen.select(F.col("id").alias("dst"), "top"), "dst").groupBy("src").agg(F.min("top").alias("low"))
        best = seen.join(near, F.col("id") == F.col("src")).select("id", "parent", F.least("top", "low").alias("best"))
        told = best.select(F.explode(F.array("id", "parent")).alias("id"), F.col("best").alias("parent"))
        state = told.groupBy("id").agg(F.min("parent").alias("parent")).checkpoint()
