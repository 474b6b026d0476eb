"""Row-level relational operators: keep-first, null drop, unions, reference filters, top-k.

Order-sensitive operators take the name of an ordering column (``_ord`` by default)
instead of relying on physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.session import materialize
from feedlink.sources.tables import ORD


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ORD) -> DataFrame:
    """One row per key value, the row with the smallest ``order_col``; null keys form one group.

    Written as an aggregate (``min`` of a struct led by the order value) rather than a
    ``row_number`` window, so each map task first reduces its rows to one per key
    (partial aggregation) and a hot key never arrives whole in a single task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(F.col(order_col).alias(order_col),
                           *[F.col(f"`{c}`") for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in [order_col] + rest])


def drop_later_copies(df: DataFrame, key: str, order_col: str = ORD) -> DataFrame:
    """As ``keep_first`` on one key without nulls, for wide rows whose keys seldom repeat.

    Repeated keys are found from key and order alone and stored. While that table is small
    enough to broadcast, the wide rows are filtered where they are, without shuffle or sort.
    ``df`` is read twice, so its order must not depend on how a scan is split: Parquet's
    row index qualifies, positions in CSV splits do not.
    """
    repeated = materialize(df.groupBy(F.col(key).alias("_key"))
                           .agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
                           .where("_n > 1").drop("_n"), "repeated-keys")
    joined = df.join(repeated, F.col(key) == F.col("_key"), "left")
    return joined.where(F.col("_key").isNull() | (F.col(order_col) == F.col("_first"))).select(*df.columns)


def drop_incomplete_condition(df: DataFrame, columns: Sequence[str]) -> Column:
    """True where none of ``columns`` is null (or NaN for floating columns)."""
    cond = F.lit(True)
    for name in columns:
        c = F.col(f"`{name}`")
        test = c.isNotNull()
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            test = test & ~F.isnan(c)
        cond = test if name == columns[0] else (cond & test)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns`` (default: all public columns).

    Written as a conjunction of ``IS NOT NULL`` tests (not ``na.drop``) so the optimiser
    can push the null tests into the Parquet scan."""
    cols = list(columns) if columns is not None else [c for c in df.columns if not c.startswith("_")]
    if not cols:
        return df
    return df.where(drop_incomplete_condition(df, cols))


def conform_columns(df: DataFrame, keep: Sequence[str], rename: dict[str, str] | None = None,
                    constants: dict[str, object] | None = None) -> DataFrame:
    """Select ``keep`` in that order (plus helper columns), rename some and add constants."""
    rename = rename or {}
    cols = [F.col(f"`{c}`").alias(rename.get(c, c)) for c in keep]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    cols += [F.col(f"`{c}`") for c in df.columns if c.startswith("_")]
    return df.select(*cols)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def keep_referenced(child: DataFrame, parent: DataFrame, child_key: str,
                    parent_key: str | None = None) -> DataFrame:
    """Child rows whose key exists in the parent (semi join); nulls never match."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_ref_key")).where(F.col("_ref_key").isNotNull())
    return child.join(keys, child[child_key] == keys["_ref_key"], "left_semi")


def drop_referenced(child: DataFrame, parent: DataFrame, child_key: str,
                    parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is absent from the parent (anti join); a null key is absent."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_ref_key")).where(F.col("_ref_key").isNotNull())
    return child.join(keys, child[child_key] == keys["_ref_key"], "left_anti")


def split_by_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``keep_referenced`` and ``drop_referenced`` for many child rows per key.

    The keys that the parent lacks are found from keys alone and stored. While that table is small
    enough to broadcast, the child's rows are not moved, however large the parent is."""
    keys = child.select(key).distinct()
    missing = materialize(drop_referenced(keys, parent, key).withColumnRenamed(key, "_key"), "missing-keys")
    is_missing = child[key].eqNullSafe(missing["_key"])
    return child.join(missing, is_missing, "left_anti"), child.join(missing, is_missing, "left_semi")


def split_referenced(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``keep_referenced`` and ``drop_referenced`` for few child rows per key: one join, stored for both sides."""
    keys = parent.select(F.col(key).alias("_ref_key")).where(F.col("_ref_key").isNotNull()).distinct()
    joined = materialize(child.join(keys, child[key] == keys["_ref_key"], "left")
                         .withColumn("_known", F.col("_ref_key").isNotNull()).drop("_ref_key"), "references")
    return joined.where("_known").drop("_known"), joined.where("NOT _known").drop("_known")


def remap_key(df: DataFrame, col: str, mapping: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Replace ``col`` by ``mapping.to_col`` where it equals ``mapping.from_col``; others unchanged.

    ``mapping`` must be unique on ``from_col``, so the row count is kept. The join is
    planned by AQE: broadcast when the mapping is measured small, otherwise a shuffle
    join whose skewed partitions (one very popular restaurant) are split.
    """
    m = mapping.select(F.col(from_col).alias("_map_from"), F.col(to_col).alias("_map_to"))
    joined = df.join(m, df[col] == m["_map_from"], "left")
    cols = [F.coalesce(F.col("_map_to"), F.col(f"`{c}`")).alias(c) if c == col else F.col(f"`{c}`")
            for c in df.columns]
    return joined.select(*cols)


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    Plans as a single ``TakeOrderedAndProject`` (per-partition top-k, then a merge of
    k rows per partition); the numbering window runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias(rank_col), *top.columns)


def count_rows_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")

