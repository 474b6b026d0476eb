"""Headed UTF-8 CSV at the edges of the jobs.

Values with commas, doubled quotes, line breaks, padding, tabs, NBSP, emoji and accents
must survive a write and a read unchanged, so both sides use RFC 4180 quoting (quote and
escape are ``"``), multi-line records and no white-space trimming (Spark's CSV writer
trims by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.sources.tables import ORD, file_order, split_order

# Quoted empty fields (`""`) are read as this marker and turned back into empty strings;
# unquoted empty fields are nulls. Spark's reader otherwise makes both null.
_EMPTY_MARK = "\u0000feedlink-empty\u0000"

# Fields that mean "missing" in exported feeds, next to empty ones.
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                  "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, keep_empty_strings: bool = True,
              order_col: str | None = ORD, compression: str = "none") -> int:
    """Overwrite ``path`` with ``df`` as headed UTF-8 CSV; return the number of rows, counted while writing.

    When ``order_col`` is a column of ``df`` the rows are range-partitioned and sorted by
    it, so part files (named by partition index) hold the rows in table order and a
    reader that attaches ``_ord`` gets the same order back. Helper columns (leading
    ``_``) are not written. ``keep_empty_strings`` writes empty strings as ``""`` so they
    come back as empty strings; otherwise they are written like nulls and read back null.
    """
    if order_col and order_col in df.columns:
        df = df.orderBy(order_col)
    written = Observation()
    out = df.select(*[F.col(f"`{c}`") for c in df.columns if not c.startswith("_")]).observe(
        written, F.count(F.lit(1)).alias("rows"))
    writer = (out.write.mode("overwrite")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("lineSep", "\n").option("compression", compression))
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    if not keep_empty_strings:
        writer = writer.option("emptyValue", "")
    writer.csv(path)
    return written.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, src: int = 0,
             encoding: str = "UTF-8", with_order: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema; multi-line quoted values stay one record."""
    reader = (spark.read.schema(schema)
              .option("multiLine", "true")
              .option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    reader = reader.option("encoding", encoding).option("emptyValue", _EMPTY_MARK)
    df = reader.csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(field.name)
        cols.append(c)
    if with_order:
        return df.select(*cols, split_order(src))
    return df.select(*cols)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType, src: int = 0) -> DataFrame:
    """Read headed CSV in which empty fields and ``MISSING_TOKENS``, quoted or not, are nulls.

    Fields are read as text first, so that a token in a numeric column is a null as well."""
    text = T.StructType([T.StructField(name, T.StringType()) for name in schema.fieldNames()])
    df = read_csv(spark, path, text, src)
    return df.select(*[F.when(~F.col(f"`{f.name}`").isin("", *MISSING_TOKENS), F.col(f"`{f.name}`"))
                       .try_cast(f.dataType).alias(f.name) for f in schema.fields], ORD)


def file_encodings(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file``, as named in ``_ord``, and ``utf8`` (all lines valid UTF-8).

    Lines are read as raw bytes, so no substitution hides an invalid sequence; the check
    is a distributed aggregate, one small row per file.
    """
    lines = spark.read.text(path)
    return lines.groupBy(file_order().alias("file")).agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"))


def read_csv_fallback(spark: SparkSession, path: str, schema: T.StructType,
                      src: int = 0) -> DataFrame:
    """Read CSV files as UTF-8, or as Latin-1 when a file is not valid UTF-8 throughout.

    The decision is made per whole file, never per line. All files are read as Latin-1 first, which
    maps every byte to a character of its own, so nothing is lost; the text of files that turn out to
    be UTF-8 is then decoded again. The encodings are joined by file and never reach the driver.
    """
    rows = read_csv(spark, path, schema, src, "ISO-8859-1")
    encodings = file_encodings(spark, path)
    rows = rows.join(encodings, rows[ORD]["file"] == encodings["file"], "left")
    decoded = {f.name: F.when(F.col("utf8"), F.decode(F.encode(f"`{f.name}`", "ISO-8859-1"), "UTF-8")).otherwise(F.col(f"`{f.name}`"))
               for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(decoded).select(
        *[f"`{name}`" for name in schema.names], ORD, F.when(F.col("utf8"), "UTF-8").otherwise("ISO-8859-1").alias("source_encoding"))


def read_catalog(spark: SparkSession, folder: str, schemas: dict[str, T.StructType],
                 exclude: tuple[str, ...] = ()) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Read ``<folder>/<name>`` for every declared table as ordered CSV.

    Returns the tables that could be read and, separately, the names that could not
    with the reason, so one missing or unreadable table does not stop the others.
    """
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name, schema in schemas.items():
        if name in exclude:
            continue
        try:
            df = read_csv(spark, f"{folder.rstrip('/')}/{name}", schema)
            df.schema  # resolves the path now, so a missing table fails here
            tables[name] = df
        except Exception as err:  # reported to the caller, who decides what to do
            failures[name] = str(err).splitlines()[0]
    return tables, failures
