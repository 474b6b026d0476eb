"""Change sets between two states of the final tables, for databases that follow without a full reload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlink.operators.changes import CHANGE, apply_changes, change_set
from feedlink.operators.relational import count_rows_if
from feedlink.plans.rules import PRIMARY_KEYS
from feedlink.sources.tables import public

KINDS = ("inserted", "changed", "deleted", "unchanged")
TABLES = [*PRIMARY_KEYS, "Feedback_label"]


def with_key(name: str, table: DataFrame) -> DataFrame:
    """A final table with its ``_key``. Both platforms number their labels alike, so a label's key names its platform."""
    key = ["feedback_label_id", F.substring_index("rating_id", "_", 1)] if name == "Feedback_label" else [PRIMARY_KEYS[name]]
    return table.withColumn("_key", F.struct(*key))


def save_change_sets(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the change set of every table as Parquet to ``folder``.

    Returns one row per table with the number of keys that were inserted, changed, deleted and
    left unchanged, counted while the changes are written."""
    counts = []
    for name in TABLES:
        seen = Observation()
        rows = change_set(*[with_key(name, public(state[name])) for state in (before, after)], ["_key"], with_unchanged=True)
        rows = rows.observe(seen, *[count_rows_if(F.col(CHANGE) == kind).alias(kind) for kind in KINDS])
        rows.where(F.col(CHANGE) != "unchanged").drop("_key").write.mode("overwrite").parquet(f"{folder}/{name}")
        counts.append((name, *[seen.get[kind] for kind in KINDS]))
    return before["City"].sparkSession.createDataFrame(counts, "table_name string, " + ", ".join(f"{kind} bigint" for kind in KINDS))


def apply_change_sets(spark: SparkSession, tables: str, changes: str, out: str) -> None:
    """Write the tables stored in ``tables``, with the change sets in ``changes`` applied, to ``out``.

    The tables may have had these changes before: they stay right."""
    for name in TABLES:
        table, changed = (with_key(name, spark.read.parquet(f"{folder}/{name}")) for folder in (tables, changes))
        apply_changes(table, changed, ["_key"]).drop("_key").write.mode("overwrite").parquet(f"{out}/{name}")
