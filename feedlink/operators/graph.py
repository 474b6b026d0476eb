"""Connected components of linked records, without emitting pairs or following chains hop by hop.

Every round each node joins the neighbour that comes first in a fixed random order, or
stays if it comes first itself, and the graph shrinks to the nodes that were joined. About
half of the nodes of a chain disappear in a round, and nearly all of a dense group, so the
number of rounds grows with the logarithm of the longest chain. Each round is a partially
aggregated minimum and joins whose skewed keys adaptive execution can split; its tables are
written to the shared checkpoint folder, so a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.session import materialize


def link_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Components of the nodes that appear in ``links``, an undirected edge per row.

    Returns ``(node, component)`` with ``component`` the smallest node of its component.
    Repeated links, links of a node with itself and links with a null end do no harm.
    """
    edges = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    edges = materialize(edges.distinct(), "component-links")
    joined = None  # original node and the node that stands for it now
    while joined is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        hop = materialize(first.select("a", F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b"))
                                       .otherwise(F.col("a")).alias("to")), "component-hops")
        # The neighbour may itself have joined another node: follow that too.
        hop = materialize(hop.alias("x").join(hop.alias("y"), F.col("x.to") == F.col("y.a"))
                          .select(F.col("x.a").alias("from"), F.col("y.to").alias("to")), "component-hops")
        joined = (hop.select(F.col("from").alias("node"), F.col("to").alias("now")) if joined is None else
                  joined.join(hop, F.col("now") == F.col("from"), "left")
                  .select("node", F.coalesce("to", "now").alias("now")))
        edges = materialize(
            edges.join(hop.select(F.col("from").alias("a"), F.col("to").alias("a2")), "a")
            .join(hop.select(F.col("from").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "component-links")
    joined = materialize(joined, "component-nodes")
    smallest = materialize(joined.groupBy("now").agg(F.min("node").alias("component")), "component-names")
    return joined.join(smallest, "now").select("node", "component")


def connected_components(edges: DataFrame, node_col: str = "node", key_col: str = "key") -> DataFrame:
    """Components of nodes joined through shared keys.

    ``edges`` has one row per (node, key) occurrence. Each key links its nodes to the
    smallest of them, so a key shared by a third of all records costs one link per record.
    Nodes whose key is null everywhere form components of their own. Returns
    ``(node, component)`` with ``component`` the smallest node id of its component.
    """
    rows = materialize(edges.select(F.col(node_col).alias("n"), F.col(key_col).alias("k"))
                       .where(F.col("n").isNotNull()).distinct(), "component-keys")
    smallest = materialize(rows.where(F.col("k").isNotNull()).groupBy("k").agg(F.min("n").alias("m")),
                           "component-centres")
    links = rows.join(smallest, "k", "left").select("n", F.coalesce("m", "n").alias("m"))
    return link_components(links, "n", "m").select(F.col("node").alias(node_col), "component")
