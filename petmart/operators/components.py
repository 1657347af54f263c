"""Connected components of a link table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.runtime import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node; ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes.  First every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.  Links
    only ever move towards smaller nodes and their number never grows, so a node
    with very many neighbours costs one partial minimum per task and a join whose
    large side Spark can split.  Each round is written to the shared work folder.
    """
    different = links.where(F.col(a) != F.col(b))
    tree = materialize(different.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = materialize(smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
        state = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = tree.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return tree.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
