"""Simple merge of both platforms' cleaned tables: prefix ids and union, no linkage.

This is the quick integration used for exploration; ids keep their raw text, so float
artefacts stay (`B_12.0`). ``fix_dish_ids`` removes them from a merged dish table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.functions.values import namespace_id, strip_float_suffix
from feedlink.plans.cleaning import NUMBER_SQL
from feedlink.operators.relational import keep_first, union_all
from feedlink.plans import rules as R
from feedlink.sources.tables import ORD

A, B = R.PRIMARY_PREFIX, R.SECONDARY_PREFIX


def platforms(spark: SparkSession) -> DataFrame:
    """Both platforms under the codes that the raw feeds use."""
    return spark.createDataFrame([(str(i), name) for i, (_, name) in enumerate(R.PLATFORM_ROWS)],
                                 "platform_id string, platform_name string")


def merge_restaurants(clean_a: DataFrame, clean_b: DataFrame) -> DataFrame:
    cols = ["restaurant_name", "latitude", "longitude", "address", "restaurant_rating", "review_count",
            "city_id", "district_id"]
    parts = [df.select(namespace_id(p, F.col("restaurant_id")).alias("restaurant_id"), *cols, ORD)
             for p, df in ((A, clean_a), (B, clean_b))]
    return union_all(parts)


def platform_ratings(clean_a: DataFrame, clean_b: DataFrame) -> DataFrame:
    parts = []
    for p, df in ((A, clean_a), (B, clean_b)):
        rid = namespace_id(p, F.col("restaurant_id"))
        parts.append(df.select(F.concat(F.col("platform_id"), F.lit("_"), rid).alias("unique_id"),
                               rid.alias("restaurant_id"), "platform_id", "restaurant_rating", ORD))
    return union_all(parts)


def merge_dishes(dishes_a: DataFrame, dishes_b: DataFrame) -> DataFrame:
    parts = [df.select(namespace_id(p, F.col("dish_id")).alias("dish_id"), "item_name",
                       namespace_id(p, F.col("restaurant_id")).alias("restaurant_id"),
                       "category_id", "category_name", "price", ORD)
             for p, df in ((A, dishes_a), (B, dishes_b))]
    return union_all(parts)


def merge_reviews(reviews_a: DataFrame, reviews_b: DataFrame) -> DataFrame:
    parts = [df.select(namespace_id(rp, F.col("rating_id")).alias("rating_id"),
                       namespace_id(p, F.col("restaurant_id")).alias("restaurant_id"),
                       "user_id", "rating", "review_text", "review_time", ORD)
             for rp, p, df in ((R.PRIMARY_REVIEW_PREFIX, A, reviews_a), (R.SECONDARY_REVIEW_PREFIX, B, reviews_b))]
    return union_all(parts)


def users_first_seen(reviews_a: DataFrame, reviews_b: DataFrame) -> DataFrame:
    """One row per user id (null is one group): first (name, raw platform code) seen."""
    rows = union_all([df.select("user_id", "user_name", "platform_id", ORD) for df in (reviews_a, reviews_b)])
    return keep_first(rows, ["user_id"])


def fix_dish_ids(dishes: DataFrame) -> DataFrame:
    """Remove one trailing `.0` from dish_id and category_id."""
    return (dishes.withColumn("dish_id", strip_float_suffix("dish_id"))
            .withColumn("category_id", strip_float_suffix("category_id")))


# DuckDB statements stating what the dish merge returns (see cleaning.py for the number rule).
def _merged_dishes_sql() -> str:
    price = NUMBER_SQL.format(c="price")
    return (
        "SELECT 'B_' || dish_id AS dish_id, item_name, 'B_' || restaurant_id AS restaurant_id, category_id, "
        f"category_name, {price} AS price FROM a_dishes "
        "UNION ALL SELECT 'F_' || dish_id, dish_name, 'F_' || restaurant_id, dish_type_id, dish_type_name, "
        f"{price} FROM b_dishes")


MERGED_DISHES_SQL = _merged_dishes_sql()

DISH_IDS_FIXED_SQL = (
    "SELECT regexp_replace(dish_id, '\\.0$', '') AS dish_id, item_name, restaurant_id, "
    "regexp_replace(category_id, '\\.0$', '') AS category_id, category_name, price "
    f"FROM ({MERGED_DISHES_SQL})")
