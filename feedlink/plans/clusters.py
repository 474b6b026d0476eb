"""Entity clusters: listings of both platforms grouped by shared addresses and names.

Unlike the one-hop linkage (B listing → first A listing), clusters follow shared keys
transitively, within and across platforms, so a brand's branches and the shops of one
building end up in one cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.functions.values import is_blank
from feedlink.operators.graph import connected_components
from feedlink.operators.relational import union_all
from feedlink.plans.model import RestaurantModel


def entity_clusters(linkage_keys: DataFrame) -> DataFrame:
    """One row per distinct restaurant id: cluster_id (smallest id of its component in
    code-point order) and cluster_size (distinct ids in the component)."""
    k = linkage_keys
    edges = union_all([
        k.where(~is_blank("std_address")).select(F.col("restaurant_id").alias("node"),
                                                 F.concat(F.lit("address:"), "std_address").alias("key")),
        k.where(~is_blank("std_name")).select(F.col("restaurant_id").alias("node"),
                                              F.concat(F.lit("name:"), "std_name").alias("key")),
        k.select(F.col("restaurant_id").alias("node"), F.lit(None).cast("string").alias("key")),
    ])
    comps = connected_components(edges)
    sizes = comps.groupBy(F.col("component").alias("cluster_id")).agg(
        F.count(F.lit(1)).cast("long").alias("cluster_size"))
    out = comps.join(sizes, comps["component"] == sizes["cluster_id"])
    return out.select(F.col("node").alias("restaurant_id"), "cluster_id", "cluster_size")


def restaurant_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return entity_clusters(RestaurantModel.from_feeds(spark, root).linkage_keys)
