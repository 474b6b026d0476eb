"""Data-quality profiles: nulls, repeated keys, reference checks.

Each profile is one aggregation pass per table (plus one keyed aggregation where key
repetition is measured); results are small report DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.operators.relational import count_rows_if


def _is_missing(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(f"`{col}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame, table_name: str, key: str, may_hold_nulls: bool = False) -> DataFrame:
    """One row about a table, from one pass: rows, nulls per column, and what is left without nulls and repeats.

    Columns: ``table_name``, ``row_count``, ``complete_rows`` (no column null; NaN counts as null, empty
    strings don't), ``complete_keys`` (distinct keys of these), ``repeated_keys`` (keys on several of
    them) and ``nulls``, an array of (column_name, null_count). With ``may_hold_nulls`` all rows count
    as complete. Rows are added up per key first, so a very frequent key does no harm."""
    columns = [c for c in df.columns if not c.startswith("_")]
    missing = [_is_missing(df, c) for c in columns]
    complete = F.lit(True) if may_hold_nulls else ~reduce(or_, missing)
    per_key = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), count_rows_if(complete).alias("_complete"),
        *[count_rows_if(is_missing).alias(f"_n{i}") for i, is_missing in enumerate(missing)])
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return per_key.agg(
        F.lit(table_name).alias("table_name"), total("_rows").alias("row_count"), total("_complete").alias("complete_rows"),
        count_rows_if(F.col("_complete") > 0).alias("complete_keys"), count_rows_if(F.col("_complete") > 1).alias("repeated_keys"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), total(f"_n{i}").alias("null_count"))
                  for i, c in enumerate(columns)]).alias("nulls"))


def key_repetition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` (null is one value), ``repeated_keys`` (values
    on more than one row) and ``surplus_rows`` (rows beyond one per key)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        count_rows_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row ``distinct_rows``: whole-row distinct count, nulls comparing equal."""
    cols = [c for c in df.columns if not c.startswith("_")]
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))


def reference_status(child_keys: DataFrame, parent_keys: DataFrame, key: str,
                     missing: str = "missing", unused: str = "unused") -> DataFrame:
    """Distinct key values present on one side only: ``missing`` when only the child has
    it, ``unused`` when only the parent has it. Nulls are ignored."""
    c = child_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_c", F.lit(True))
    p = parent_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_p", F.lit(True))
    both = c.join(p, key, "full_outer")
    return (both.where(F.col("_c").isNull() | F.col("_p").isNull())
            .select(key, F.when(F.col("_p").isNull(), F.lit(missing)).otherwise(F.lit(unused)).alias("status")))


def reference_counts(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count`` of the child, ``matched_rows`` whose key the parent has, and
    ``orphan_rows`` and ``orphan_keys`` of non-null keys that it lacks.

    Child rows are counted per key first, so a key on many rows meets the parent once."""
    keys = child.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = parent.select(F.col(key).alias("_key"), F.lit(True).alias("_known")).distinct()
    joined = keys.join(known, "_key", "left")
    orphan = F.col("_known").isNull() & F.col("_key").isNotNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")
    return joined.agg(total(F.lit(True)).alias("row_count"), total(F.col("_known")).alias("matched_rows"),
                      total(orphan).alias("orphan_rows"), count_rows_if(orphan).alias("orphan_keys"))
