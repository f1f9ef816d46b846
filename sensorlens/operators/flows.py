"""Flow graphs (weighted edge lists) and id/parent hierarchies.

Iterative graph algorithms (cycle peeling, tree expansion) run as a driver loop of
DataFrame joins; each round's result is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import checkpoint_root


def edge_shares(edges: DataFrame) -> DataFrame:
    """Each edge's share of the total leaving its source and entering its target."""
    out_tot = edges.groupBy("source").agg(F.sum("value").alias("_out"))
    in_tot = edges.groupBy("target").agg(F.sum("value").alias("_in"))
    return (edges.join(out_tot, "source").join(in_tot, "target")
            .select("source", "target", "value",
                    F.try_divide(F.col("value"), F.col("_out")).alias("share_of_source"),
                    F.try_divide(F.col("value"), F.col("_in")).alias("share_of_target")))


def node_weights(edges: DataFrame) -> DataFrame:
    """Incoming and outgoing weight per node; zero and NULL edges skipped; a self-loop counts
    on both sides."""
    kept = edges.filter(F.col("value").isNotNull() & (F.col("value") != 0))
    ends = kept.select(F.explode(F.array(
        F.struct(F.col("source").alias("node"), F.lit(0.0).alias("i"), F.col("value").alias("o")),
        F.struct(F.col("target").alias("node"), F.col("value").alias("i"), F.lit(0.0).alias("o")))).alias("e"))
    per = ends.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.i").alias("weight_in"), F.sum("e.o").alias("weight_out"))
    return per.withColumn("total", F.col("weight_in") + F.col("weight_out"))


def flow_matrix(edges: DataFrame) -> DataFrame:
    """Zero-filled square matrix over all nodes in long form: (target, source, value).

    The grid is nodes × nodes, so its size is bounded by the node count squared (for trade
    flows between nations, a fixed set), not by the number of underlying rows.
    """
    nodes = edges.select(F.col("source").alias("n")).union(edges.select(F.col("target").alias("n"))).distinct()
    grid = nodes.select(F.col("n").alias("target")).crossJoin(nodes.select(F.col("n").alias("source")))
    return (grid.join(edges.select("source", "target", "value"), ["source", "target"], "left")
            .select("target", "source", F.coalesce("value", F.lit(0.0)).alias("value")))


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def peel_to_cycles(edges: DataFrame) -> DataFrame:
    """Repeatedly remove edges whose source has no incoming edge or whose target has no
    outgoing edge. What remains is empty exactly when the graph has no directed cycle."""
    current = _cut(edges.select("source", "target", "value"))
    size = current.count()
    while True:
        has_in = current.select(F.col("target").alias("source")).distinct()
        has_out = current.select(F.col("source").alias("target")).distinct()
        nxt = current.join(has_in, "source", "left_semi").join(has_out, "target", "left_semi") \
            .select("source", "target", "value")
        nxt = _cut(nxt)
        new_size = nxt.count()
        current = nxt
        if new_size == size:
            break
        size = new_size
    return current


def expand_tree(nodes: DataFrame, root: str) -> DataFrame:
    """Nodes reachable from ``root`` in (id, parent) rows, with depth and root-to-node path.

    Breadth-first: each round joins the frontier to the children of its nodes; nodes seen
    before are skipped, so cycles end the expansion.
    """
    top = nodes.filter(F.col("id") == root).select(
        "id", "parent", F.lit(0).alias("depth"), F.array(F.col("id")).alias("path"))
    found = _cut(top)
    frontier = found
    for depth in count(1):
        children = nodes.join(frontier.select(F.col("id").alias("_pid"), F.col("path").alias("_ppath")),
                              F.col("parent") == F.col("_pid"))
        children = children.join(found.select("id"), "id", "left_anti").select(
            "id", "parent", F.lit(depth).alias("depth"), F.concat("_ppath", F.array(F.col("id"))).alias("path"))
        frontier = _cut(children)
        if frontier.isEmpty():
            break
        found = _cut(found.unionByName(frontier))
    return found.select("id", "parent", F.col("depth").cast("int").alias("depth"), "path")
