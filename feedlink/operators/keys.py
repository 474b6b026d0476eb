"""Id assignment: dictionary numbering and gap-free sequential ids over large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlink.session import materialize


def ids_by_first_seen(df: DataFrame, col: str, values: Sequence[str], id_col: str, order_col: str = "_ord") -> DataFrame:
    """The ``values`` that ``col`` holds, numbered 1..n by first appearance.

    For columns whose few possible values are known: one aggregate without keys finds the first row
    of each, so no row is shuffled or sorted. Columns of free text need ``sequential_ids``.
    """
    firsts = df.agg(F.array(*[F.struct(F.min(F.when(F.col(col) == value, F.col(order_col))).alias("_first"),
                                       F.lit(value).alias(col)) for value in values]).alias("_values"))
    found = firsts.select(F.inline("_values")).where("_first is not null")
    return found.select(col, F.row_number().over(Window.orderBy("_first")).cast("long").alias(id_col))


def sequential_ids(df: DataFrame, order: Sequence[Column | str], id_col: str, start: int = 1,
                   num_partitions: int | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Add gap-free ids start..start+n-1 following ``order`` (which must be a total order).

    Numbering starts anew for each value of ``groups``, columns without nulls that lead the order.

    Distributed, with no single-partition window over the table: rows are
    range-partitioned and sorted by ``order``; each row's position inside its partition
    comes from ``monotonically_increasing_id`` (partition index in the upper bits); the
    per-partition counts (one small row per partition) give running offsets, joined
    back by broadcast. The ranged table is written once to the shared checkpoint folder
    first, so counts and positions come from one materialisation and survive lost
    executors.
    """
    # Without an explicit count AQE sizes the range partitions from the data.
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (by_range.sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = materialize(ranged, "sequential-ids")
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_from"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_from")).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), ["_part", *groups])
    return (out.withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long"))
            .drop("_part", "_pos", "_offset"))
