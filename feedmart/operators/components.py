"""Connected components of a graph of any size and shape.

Every round rewires the edges twice: each node links its larger neighbours, then
its smaller ones, to the smallest node next to it. Long chains shrink by half or
more in a round, so the number of rounds grows with the logarithm of the longest
path, and it ends only when no edge changes. Each round is written to shared
storage, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import work_dir


def _store(edges: DataFrame) -> tuple[DataFrame, tuple]:
    path = work_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    stored = edges.sparkSession.read.schema(edges.schema).parquet(path)
    mark = stored.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return stored, tuple(mark)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, to) with ``least``, the smallest of the node and all that it points to."""
    least = edges.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (node, to); a component is named by its smallest node.

    Null ends and loops are ignored, repeated edges count once, and no edges give no rows.
    """
    proper = edges.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    current, mark = _store(proper.distinct())
    while True:
        both = current.unionByName(current.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = _to_smallest(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        smaller = _to_smallest(larger.distinct())
        links = F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))
        after, new_mark = _store(smaller.select(F.inline(links)).where("node <> to").distinct())
        if new_mark == mark:
            break
        current, mark = after, new_mark
    nodes = after.select("node", F.col("to").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
