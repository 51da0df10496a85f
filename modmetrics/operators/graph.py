"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modmetrics.config import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node (the larger ones, or the others) on the least node around it."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    around = edges.join(least, F.col("src") == F.col("node"))
    if larger:
        return around.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    down = around.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    own = least.select(F.col("node").alias("src"), F.col("least").alias("dst"))
    return down.unionByName(own).where("src != dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of an edge ``src, dst``: the least node of its component.

    Alternates between two star operations until nothing changes, which takes a
    number of rounds that grows with the logarithm of the component size.  Every
    round is stored, so a lost executor costs one round at most.  Null ends and
    loops are ignored.
    """
    edges = checkpointed(edges.select("src", "dst").where("src != dst").distinct())
    before = None
    while True:
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(roots)
