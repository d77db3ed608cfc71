"""Connected components of very large graphs by alternating star contractions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``id, component``: the smallest id reachable from each id that has an edge to another.

    ``edges`` holds undirected links in its first two columns (loops and nulls
    are ignored). Each round first hangs every larger neighbour on the smallest
    neighbour of a node, then every smaller one, which halves long chains, so
    the rounds grow with the logarithm of the longest chain. Rounds go on until
    no edge changes. Each is written to ``folder``, a shared folder, so that a
    lost executor repeats at most one round.
    """
    spark = edges.sparkSession
    root = f"{folder.rstrip('/')}/components-{uuid.uuid4().hex}"
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.expr(f"`{a}` != `{b}`"))
    state, rounds = None, 0
    while True:
        path = f"{root}/{rounds}"
        links.distinct().write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state or not now[0]:
            break
        state, rounds = now, rounds + 1
        links = _small_star(_large_star(links))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
