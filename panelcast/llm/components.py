"""Connected components of an edge table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.runs import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Per node of ``edges`` (a, b), the least node it is connected to: (node, component).

    Each round hangs every node on the least node that it or a neighbour hangs
    on, first seen from the larger and then from the smaller end, which keeps
    the number of edges and halves the depth of the trees. Rounds go on until
    nothing changes and are stored under ``folder``, so a lost executor costs
    one round. A node with very many neighbours is combined before each shuffle
    and met in joins that can be split.
    """
    current = stored(_pairs(edges), f"{folder}/round-0")
    number = 0
    while True:
        number += 1
        following = stored(_small_star(_large_star(current)), f"{folder}/round-{number}")
        checksum = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if current.agg(checksum).first() == following.agg(checksum).first():
            break
        current = following
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours hang on the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _pairs(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours hang on the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pairs(moved.unionByName(least.select("a", F.col("m").alias("b"))))
