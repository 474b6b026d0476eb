"""Tables that one job writes and the next one reads.

A table is stored as typed rows in Parquet for the jobs that follow and, unless it only passes
from one step to the next, as headed CSV for people and other tools. The rows carry their place in table order (``_ord``), so
keep-first rules don't depend on how files are named or split, nothing has to be sorted before it
is written, and a job that needs two columns reads two. Reading prefers the stored rows; a folder
that holds only CSV is read in the order of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.sources.csv import read_csv, write_csv
from feedlink.sources.files import path_exists
from feedlink.sources.tables import ORD

ROWS = "_rows"


def save_table(df: DataFrame, folder: str, name: str, as_csv: bool = True) -> int:
    """Overwrite table ``name`` in ``folder`` and return its number of rows, counted on the way."""
    rows, written = f"{folder}/{ROWS}/{name}", Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("compression", "zstd").parquet(rows))
    if not as_csv:
        return written.get["rows"]
    return write_csv(df.sparkSession.read.parquet(rows), f"{folder}/{name}", order_col=None)


def has_rows(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a table is stored as typed rows, whose order is the same each time they are read."""
    return path_exists(spark, f"{folder}/{ROWS}/{name}")


def load_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, src: int = 0) -> DataFrame:
    """A table with its order, or without it if it was stored without. ``src`` ranks tables read from CSV."""
    rows = f"{folder}/{ROWS}/{name}"
    return spark.read.parquet(rows) if has_rows(spark, folder, name) else read_csv(spark, f"{folder}/{name}", schema, src)
