"""Cross-source record linkage by exact keys with rule priority.

Each secondary record links to the *first* primary record (by order) sharing its key,
trying keys in priority order (address before name). The primary side is first reduced
to one target per key value with a partially-aggregated ``min_by``, so a key shared by a
huge number of primary rows (a chain name) cannot multiply rows; the secondary side then
joins the reduced targets (many-to-one) and a second partial aggregate keeps one link per
secondary id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.functions.values import is_blank
from feedlink.sources.tables import ORD


def key_targets(primary: DataFrame, key_col: str, id_col: str, order_col: str = ORD) -> DataFrame:
    """One row per non-blank key value: the id of its first primary row."""
    return (primary.where(~is_blank(key_col))
            .groupBy(F.col(key_col).alias("_key"))
            .agg(F.min_by(F.col(id_col), F.col(order_col)).alias("_target")))


def link_records(primary: DataFrame, secondary: DataFrame, keys: Sequence[tuple[str, str]],
                 primary_id: str, secondary_id: str, order_col: str = ORD,
                 out_secondary: str = "secondary_id", out_primary: str = "primary_id",
                 out_rule: str = "rule") -> DataFrame:
    """Link secondary ids to primary ids.

    ``keys`` is a priority list of ``(rule_name, key_column)``; both frames carry every
    key column. A secondary row links by the first rule whose key has a target; a
    secondary id with several rows keeps the best rule over all its rows, then its
    earliest row. Null or blank keys never match. Returns one row per linked secondary
    id: ``(secondary_id, primary_id, rule)``.
    """
    candidates = None
    for priority, (rule, key_col) in enumerate(keys):
        targets = key_targets(primary, key_col, primary_id, order_col)
        side = secondary.select(F.col(secondary_id).alias("_sid"), F.col(key_col).alias("_key"),
                                F.col(order_col).alias("_sord"))
        hits = (side.where(~is_blank("_key")).join(targets, "_key")
                .select("_sid", "_target", "_sord", F.lit(priority).alias("_prio"),
                        F.lit(rule).alias("_rule")))
        candidates = hits if candidates is None else candidates.unionByName(hits)
    best = (candidates.groupBy("_sid")
            .agg(F.min(F.struct("_prio", "_sord", "_target", "_rule")).alias("_best")))
    return best.select(F.col("_sid").alias(out_secondary),
                       F.col("_best._target").alias(out_primary),
                       F.col("_best._rule").alias(out_rule))


def common_values(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Distinct non-blank values of ``col`` present on both sides."""
    a = left.select(col).where(~is_blank(col))
    b = right.select(col).where(~is_blank(col))
    return a.intersect(b)
