"""Connected components of a link table, found by repeated grouping and joining.

Every round points each node at the smallest node it can see, first from its larger
neighbours, then from its smaller ones. Links thereby turn into stars around the smallest
node of each component, in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.storage import written


def _smallest_seen(links: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for links ``a``, ``b``.

    Nodes may be of any ordered type. Links with a null end are ignored; repeated links and
    links of a node with itself change nothing. An empty table gives an empty table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = both.join(_smallest_seen(both), "node").where("other > node") \
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = _smallest_seen(large)
        small = large.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = written(small.union(least.select("node", F.col("least").alias("other"))).where("node <> other").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots.select("node", F.col("node").alias("component")))
