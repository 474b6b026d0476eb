"""Differences between two states of a table, and their application to a stored copy.

A change set holds whole rows with ``_change``: ``inserted``, ``changed`` or ``deleted``. Applied
to the earlier state it gives the later one, and applied again it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"


def change_set(before: DataFrame, after: DataFrame, keys: Sequence[str], with_unchanged: bool = False) -> DataFrame:
    """The rows of ``after`` that differ from ``before``, and those of ``before`` whose key is gone.

    ``keys`` are unique and not null in both states; values compare exactly, nulls being equal.
    ``with_unchanged`` lists the other rows as ``unchanged``.
    """
    rest = [c for c in after.columns if c not in keys]
    sides = [df.select(*keys, F.struct(F.lit(True).alias("_present"), *rest).alias(name))
             for df, name in ((before, "_old"), (after, "_new"))]
    both = sides[0].join(sides[1], list(keys), "full_outer")
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
              .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("changed"))
    rows = both.select(*keys, F.coalesce("_new", "_old").alias("_row"), change.alias(CHANGE))
    rows = rows if with_unchanged else rows.where(F.col(CHANGE) != "unchanged")
    return rows.select(CHANGE, *[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in after.columns])


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with a change set applied."""
    kept = table.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.where(F.col(CHANGE).isin("inserted", "changed")).select(*table.columns))
