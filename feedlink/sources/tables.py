"""Declared schemas and order-preserving readers for the raw and cleaned feeds.

Keep-first rules (first listing per key, first review per id, first-seen user) depend on
the order rows have in their feed. Spark has no row order, so every reader attaches an
explicit ``_ord`` column: ``struct(src, file, block, pos)``, where ``src`` ranks the feed
(platform A before B in unions), ``file`` and ``block`` locate the split and ``pos`` is
the row's position inside it. Comparing ``_ord`` values restores feed order across files
and splits. ``_ord`` never reaches an output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORD = "_ord"

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds as the cleaning job receives them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "a_restaurants": _schema(
        ("restaurant_id", S), ("restaurant_name", S), ("latitude", D), ("longitude", D),
        ("address", S), ("restaurant_rating", S), ("review_count", S), ("district_mapped", S),
        ("platform_id", S), ("city_id", S)),
    "b_restaurants": _schema(
        ("restaurant_id", S), ("restaurant_name", S), ("latitude", D), ("longitude", D),
        ("address", S), ("restaurant_rating", S), ("review_count", S), ("city", S),
        ("district_raw", S), ("platform_id", S)),
    "a_restaurant_categories": _schema(
        ("restaurant_id", S), ("merchant_category_id", S), ("merchant_category_name", S)),
    "a_dishes": _schema(
        ("dish_id", S), ("item_name", S), ("restaurant_id", S), ("category_id", S),
        ("category_name", S), ("price", S)),
    "b_dishes": _schema(
        ("restaurant_id", S), ("dish_type_id", S), ("dish_type_name", S), ("dish_id", S),
        ("dish_name", S), ("price", S), ("description", S)),
    "a_reviews": _schema(
        ("rating_id", L), ("restaurant_id", S), ("user_id", L), ("user_name", S),
        ("platform_id", S), ("rating", S), ("review_text", S), ("review_time", S)),
    "b_reviews": _schema(
        ("rating_id", L), ("restaurant_id", S), ("user_id", L), ("user_name", S),
        ("platform_id", S), ("rating", S), ("review_text", S), ("review_time", S)),
    "a_sentiment": _schema(
        ("feedback_id", L), ("category", S), ("re_rating", D), ("rating_id", L)),
    "b_sentiment": _schema(
        ("feedback_id", L), ("category", S), ("re_rating", D), ("rating_id", L)),
}

# Feed rank used in ``_ord``: platform A feeds sort before platform B feeds.
FEED_RANK = {name: (0 if name.startswith("a_") else 1) for name in RAW_SCHEMAS}

# Cleaned tables written by the cleaning job and read by integration.
CLEANED_SCHEMAS: dict[str, T.StructType] = {
    "restaurants_a_cleaned": _schema(
        ("restaurant_id", S), ("restaurant_name", S), ("latitude", D), ("longitude", D),
        ("address", S), ("restaurant_rating", D), ("review_count", L), ("district_name", S),
        ("platform_id", S), ("district_id", L), ("city_name", S), ("city_id", L)),
    "restaurants_b_cleaned": _schema(
        ("restaurant_id", S), ("restaurant_name", S), ("latitude", D), ("longitude", D),
        ("address", S), ("restaurant_rating", D), ("review_count", L), ("city_name", S),
        ("district_name", S), ("platform_id", S), ("city_id", L), ("district_id", L)),
    "reviews_a_cleaned": _schema(
        ("rating_id", S), ("restaurant_id", S), ("user_id", S), ("user_name", S),
        ("platform_id", S), ("rating", D), ("review_text", S), ("review_time", S),
        ("review_date", T.DateType())),
    "reviews_b_cleaned": _schema(
        ("rating_id", S), ("restaurant_id", S), ("user_id", S), ("user_name", S),
        ("platform_id", S), ("rating", D), ("review_text", S), ("review_time", S),
        ("review_date", T.DateType())),
    "dishes_a_cleaned": _schema(
        ("dish_id", S), ("item_name", S), ("restaurant_id", S), ("category_id", S),
        ("category_name", S), ("price", D)),
    "dishes_b_cleaned": _schema(
        ("restaurant_id", S), ("category_id", S), ("category_name", S), ("dish_id", S),
        ("item_name", S), ("price", D), ("platform_id", S)),
}

CLEANED_RANK = {name: (0 if "_a_" in name else 1) for name in CLEANED_SCHEMAS}


def file_order() -> Column:
    """The file's path as text that sorts in writing order.

    Folders come first. Part numbers have five digits until they need more, so among the part
    files of a folder the shorter name comes first: ``part-99999`` before ``part-100000``.
    """
    path = F.col("_metadata.file_path")
    name = F.substring_index(path, "/", -1)
    folder = F.substring(path, F.lit(1), F.length(path) - F.length(name))
    return F.when(name.startswith("part-"), F.concat(folder, F.lpad(F.length(name).cast("string"), 6, "0"), name)).otherwise(path)


def parquet_order(src: int) -> Column:
    """``_ord`` for a Parquet scan: file path and the row's index inside the file."""
    return F.struct(
        F.lit(src).alias("src"),
        file_order().alias("file"),
        F.lit(0).cast("long").alias("block"),
        F.col("_metadata.row_index").alias("pos"),
    ).alias(ORD)


def split_order(src: int) -> Column:
    """``_ord`` for formats without a row index (CSV): split start plus position in it."""
    return F.struct(
        F.lit(src).alias("src"),
        file_order().alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    ).alias(ORD)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 src: int = 0) -> DataFrame:
    """Read a Parquet table (file or folder) with a declared schema and ``_ord``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols, parquet_order(src))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw feed ``name`` stored as ``<root>/<name>.parquet``."""
    return read_parquet(spark, f"{root.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name],
                        FEED_RANK[name])


def public(df: DataFrame) -> DataFrame:
    """Drop helper columns (names starting with ``_``) before a table leaves the library."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not c.startswith("_")])
