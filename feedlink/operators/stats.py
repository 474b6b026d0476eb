"""Descriptive statistics over groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.operators.relational import count_rows_if


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group`` (null values ignored).

    Quartiles interpolate linearly between order statistics (exact ``percentile``, which
    keeps one counter per distinct value and merges partially, so a hot group is fine).
    Whiskers are the most extreme values within 1.5 IQR of the box; outliers lie beyond.
    The per-group fences (one small row per group) are joined back for a second pass.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    quart = (vals.groupBy("_g")
             .agg(F.count(F.lit(1)).cast("long").alias("n"),
                  F.percentile(F.col("_v"), [0.25, 0.5, 0.75]).alias("_q"))
             .select("_g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fenced = quart.select("_g", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    whisk = (vals.join(fenced, "_g")
             .groupBy("_g")
             .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
                  F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
                  count_rows_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers")))
    return (quart.join(whisk, "_g")
            .select(F.col("_g").alias(group), "n", "q1", "median", "q3", "whisker_low",
                    "whisker_high", "outliers"))


def suppress_dominant(counts: DataFrame, name_col: str, count_col: str, label: str,
                      factor: float = 5.0) -> DataFrame:
    """Drop the row named ``label`` when its count exceeds ``factor`` times the largest
    other count; keep it when it is the only row. ``counts`` has one row per name."""
    largest_other = counts.where(F.col(name_col) != F.lit(label)).agg(F.max(count_col)).scalar()
    dominant = (F.col(name_col) == F.lit(label)) & (F.col(count_col) > F.lit(factor) * largest_other)
    return counts.where(~F.coalesce(dominant, F.lit(False)))
