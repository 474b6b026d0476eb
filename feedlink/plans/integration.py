"""Integration of the cleaned feeds into one relational model (stage one).

Restaurants of both platforms are scoped to the two big cities, keyed for linkage,
linked (B listing → A listing), and the dimensions and facts are built with
source-prefixed ids. Dishes and reviews of linked B restaurants are pointed at the A
restaurant with one join against the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.functions.values import (integral_text, is_number, map_lookup, namespace_id,
                                       normalize_address, normalize_name, strip_float_suffix,
                                       to_integral, to_number)
from feedlink.operators.keys import sequential_ids
from feedlink.operators.linkage import link_records
from feedlink.operators.relational import keep_first, remap_key, union_all
from feedlink.plans import rules as R
from feedlink.sources.tables import ORD

IN_SCOPE_CITIES = [R.HCM, R.HANOI]

RESTAURANT_COLUMNS = ["restaurant_id", "restaurant_name", "latitude", "longitude", "address",
                      "restaurant_rating", "review_count", "city_id", "district_id", "food_type_id"]
DISH_COLUMNS = ["dish_id", "item_name", "restaurant_id", "category_id", "category_name", "price"]
REVIEW_COLUMNS = ["rating_id", "restaurant_id", "user_id", "rating", "feedback", "review_time"]


def scoped_primary(clean_a: DataFrame) -> DataFrame:
    """Platform A listings of the two big cities, with `B_` + integer id and linkage keys."""
    city = F.when(F.col("city_name") == R.HCM_LONG_NAME, F.lit(R.HCM)).otherwise(F.col("city_name"))
    df = clean_a.withColumn("city_name", city).where(F.col("city_name").isin(IN_SCOPE_CITIES))
    return (df.withColumn("original_id", F.col("restaurant_id"))
            .withColumn("restaurant_id", namespace_id(R.PRIMARY_PREFIX, integral_text("restaurant_id")))
            .withColumn("std_address", normalize_address("address"))
            .withColumn("std_name", normalize_name("restaurant_name")))


def scoped_secondary(clean_b: DataFrame) -> DataFrame:
    """Platform B listings of the two big cities, with `F_` ids and linkage keys."""
    df = clean_b.where(F.col("city_name").isin(IN_SCOPE_CITIES))
    return (df.withColumn("original_id", F.col("restaurant_id"))
            .withColumn("restaurant_id", namespace_id(R.SECONDARY_PREFIX, F.col("restaurant_id")))
            .withColumn("std_address", normalize_address("address"))
            .withColumn("std_name", normalize_name("restaurant_name")))


def linkage_keys(scoped_a: DataFrame, scoped_b: DataFrame) -> DataFrame:
    cols = ["restaurant_id", "std_name", "std_address", ORD]
    return union_all([scoped_a.select(F.lit("A").alias("source"), *cols),
                      scoped_b.select(F.lit("B").alias("source"), *cols)])


def link_restaurants(scoped_a: DataFrame, scoped_b: DataFrame) -> DataFrame:
    """B id → A id by standardised address first, name second (first A row per key)."""
    return link_records(scoped_a, scoped_b, [("address", "std_address"), ("name", "std_name")],
                        primary_id="restaurant_id", secondary_id="restaurant_id")


def flag_linked(scoped_b: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.select(F.col("secondary_id"), F.col("primary_id").alias("primary_equivalent"))
    df = scoped_b.join(m, scoped_b["restaurant_id"] == m["secondary_id"], "left")
    return df.select("restaurant_id", "original_id", "restaurant_name", "address", "city_name",
                     "district_name", "restaurant_rating", "review_count", "std_address", "std_name",
                     F.col("secondary_id").isNotNull().alias("is_duplicate"), "primary_equivalent", ORD)


def build_food_types(categories: DataFrame) -> DataFrame:
    """Distinct (category number, name) pairs of the raw categories; a null id becomes 0.
    ``_ord`` is the pair's first appearance."""
    pairs = categories.select(to_number("merchant_category_id").alias("_num"),
                              F.col("merchant_category_name").alias("food_type_name"), ORD)
    firsts = pairs.groupBy("_num", "food_type_name").agg(F.min(ORD).alias(ORD))
    return firsts.select(
        F.coalesce(F.col("_num").try_cast("long"), F.lit(R.UNKNOWN_FOOD_TYPE_ID).cast("long")).alias("food_type_id"),
        "food_type_name", ORD)


def build_districts(scoped_a: DataFrame, scoped_b: DataFrame) -> DataFrame:
    """District dimension: distinct names of both platforms numbered 1..n in descending
    code-point order, a null name last."""
    names = scoped_a.select("district_name").unionByName(scoped_b.select("district_name")).distinct()
    numbered = sequential_ids(names, [F.col("district_name").desc_nulls_last()], "district_id")
    return numbered.select("district_id", "district_name")


def build_restaurants(scoped_a: DataFrame, scoped_b: DataFrame, categories: DataFrame,
                      districts: DataFrame) -> DataFrame:
    """Restaurant table of stage one, A rows (each expanded per matching category row)
    then B rows. ``_ord`` = (listing order, category order)."""
    cat_ord_type = categories.schema[ORD].dataType
    cats = categories.select(strip_float_suffix("restaurant_id").alias("_cat_rid"),
                             to_integral("merchant_category_id").alias("_cat_type"),
                             F.col(ORD).alias("_cat_ord"))
    a = scoped_a.withColumn("_rid", strip_float_suffix("original_id"))
    a = (a.join(cats, a["_rid"] == cats["_cat_rid"], "left")
         .withColumn("food_type_id", F.coalesce(F.col("_cat_type"), F.lit(R.UNKNOWN_FOOD_TYPE_ID).cast("long"))))
    b = (scoped_b.withColumn("food_type_id", F.lit(R.UNKNOWN_FOOD_TYPE_ID).cast("long"))
         .withColumn("_cat_ord", F.lit(None).cast(cat_ord_type)))
    city_ids = {name: cid for cid, name in R.CITY_ROWS}
    both = union_all([a, b])
    both = (both.withColumn("city_id", map_lookup(city_ids, "city_name").cast("long"))
            .withColumn(ORD, F.struct(F.col(ORD).alias("row"), F.col("_cat_ord").alias("cat")))
            .drop("district_id"))
    both = both.join(districts, "district_name", "left")
    return both.select(*RESTAURANT_COLUMNS, ORD)


def primary_dishes(clean_dishes_a: DataFrame) -> DataFrame:
    """A dishes with a numeric restaurant id, ids prefixed, float artefacts removed."""
    df = clean_dishes_a.where(is_number("restaurant_id"))
    return df.select(
        strip_float_suffix(namespace_id(R.PRIMARY_PREFIX, F.col("dish_id"))).alias("dish_id"),
        "item_name",
        namespace_id(R.PRIMARY_PREFIX, integral_text("restaurant_id")).alias("restaurant_id"),
        strip_float_suffix("category_id").alias("category_id"),
        "category_name", "price", ORD)


def secondary_dishes(clean_dishes_b: DataFrame) -> DataFrame:
    """B dishes with prefixed ids, before pointing linked restaurants at A."""
    return clean_dishes_b.select(
        strip_float_suffix(namespace_id(R.SECONDARY_PREFIX, F.col("dish_id"))).alias("dish_id"),
        "item_name",
        namespace_id(R.SECONDARY_PREFIX, F.col("restaurant_id")).alias("restaurant_id"),
        strip_float_suffix("category_id").alias("category_id"),
        "category_name", "price", ORD)


def build_dishes(clean_dishes_a: DataFrame, clean_dishes_b: DataFrame, mapping: DataFrame) -> DataFrame:
    b = remap_key(secondary_dishes(clean_dishes_b), "restaurant_id", mapping, "secondary_id", "primary_id")
    return union_all([primary_dishes(clean_dishes_a), b]).select(*DISH_COLUMNS, ORD)


def primary_reviews(clean_reviews_a: DataFrame) -> DataFrame:
    return clean_reviews_a.select(
        namespace_id(R.PRIMARY_REVIEW_PREFIX, F.col("rating_id")).alias("rating_id"),
        namespace_id(R.PRIMARY_PREFIX, integral_text("restaurant_id")).alias("restaurant_id"),
        "user_id", "rating", F.col("review_text").alias("feedback"), "review_time", ORD)


def secondary_reviews(clean_reviews_b: DataFrame) -> DataFrame:
    """B reviews with prefixed ids, before pointing linked restaurants at A."""
    return clean_reviews_b.select(
        namespace_id(R.SECONDARY_REVIEW_PREFIX, F.col("rating_id")).alias("rating_id"),
        namespace_id(R.SECONDARY_PREFIX, F.col("restaurant_id")).alias("restaurant_id"),
        "user_id", "rating", F.col("review_text").alias("feedback"), "review_time", ORD)


def build_reviews(clean_reviews_a: DataFrame, clean_reviews_b: DataFrame, mapping: DataFrame) -> DataFrame:
    b = remap_key(secondary_reviews(clean_reviews_b), "restaurant_id", mapping, "secondary_id", "primary_id")
    return union_all([primary_reviews(clean_reviews_a), b]).select(*REVIEW_COLUMNS, ORD)


def build_users(clean_reviews_a: DataFrame, clean_reviews_b: DataFrame) -> DataFrame:
    """First (name, platform) seen per user id, A reviews before B reviews; a null id is
    one group. Keep-first is a partial aggregate, so very active users are cheap."""
    a = clean_reviews_a.select("user_id", "user_name",
                               F.lit(R.PRIMARY_PLATFORM_CODE).cast("long").alias("platform_id"), ORD)
    b = clean_reviews_b.select("user_id", "user_name",
                               F.lit(R.SECONDARY_PLATFORM_CODE).cast("long").alias("platform_id"), ORD)
    return keep_first(union_all([a, b]), ["user_id"])


def build_platform_ratings(restaurants: DataFrame, scoped_a: DataFrame, scoped_b: DataFrame,
                           mapping: DataFrame) -> DataFrame:
    """Temp: every A row of Restaurant (platform 1), unlinked B rows (platform 2), then per
    link (by secondary id) the B rating and the A rating under the A id; numbered 1..n in
    that order without gaps."""
    ord_type = restaurants.schema[ORD].dataType
    # A listing whose id is no number has a null id; its place in the feeds still tells its platform.
    is_a = F.coalesce(F.col("restaurant_id").startswith(R.PRIMARY_PREFIX), F.col(ORD)["row"]["src"] == 0)
    rest = restaurants.select("restaurant_id", "restaurant_rating", ORD, is_a.alias("_is_a"))
    a_rows = rest.where("_is_a").select(
        F.lit(0).alias("_sec"), F.col(ORD).alias("_rord"), F.lit(None).cast("string").alias("_sid"),
        F.lit(0).alias("_pp"), "restaurant_id",
        F.lit(R.PRIMARY_PLATFORM_CODE).cast("long").alias("platform_id"), "restaurant_rating")
    b_all = rest.where(~F.col("_is_a"))
    b_unlinked = b_all.join(mapping, b_all["restaurant_id"] == mapping["secondary_id"], "left_anti")
    b_rows = b_unlinked.select(
        F.lit(1).alias("_sec"), F.col(ORD).alias("_rord"), F.lit(None).cast("string").alias("_sid"),
        F.lit(0).alias("_pp"), "restaurant_id",
        F.lit(R.SECONDARY_PLATFORM_CODE).cast("long").alias("platform_id"), "restaurant_rating")
    first_b = keep_first(scoped_b.select("restaurant_id", "restaurant_rating", ORD), ["restaurant_id"])
    first_a = keep_first(scoped_a.select("restaurant_id", "restaurant_rating", ORD), ["restaurant_id"])
    pairs = (mapping
             .join(first_b.select(F.col("restaurant_id").alias("secondary_id"),
                                  F.col("restaurant_rating").alias("_b_rating")), "secondary_id", "left")
             .join(first_a.select(F.col("restaurant_id").alias("primary_id"),
                                  F.col("restaurant_rating").alias("_a_rating")), "primary_id", "left"))
    pair_rows = pairs.select(
        F.lit(2).alias("_sec"), F.lit(None).cast(ord_type).alias("_rord"), F.col("secondary_id").alias("_sid"),
        F.col("primary_id").alias("restaurant_id"),
        F.inline(F.array(
            F.struct(F.lit(0).alias("_pp"), F.lit(R.SECONDARY_PLATFORM_CODE).cast("long").alias("platform_id"),
                     F.col("_b_rating").alias("restaurant_rating")),
            F.struct(F.lit(1).alias("_pp"), F.lit(R.PRIMARY_PLATFORM_CODE).cast("long").alias("platform_id"),
                     F.col("_a_rating").alias("restaurant_rating")))))
    rows = union_all([a_rows, b_rows, pair_rows])
    numbered = sequential_ids(rows, ["_sec", "_rord", "_sid", "_pp"], "unique_id")
    return numbered.select("unique_id", "restaurant_id", "platform_id", "restaurant_rating",
                           F.struct("_sec", "_rord", "_sid", "_pp").alias(ORD))


def refused_ids(scoped_a: DataFrame, clean_reviews_a: DataFrame, clean_dishes_a: DataFrame) -> DataFrame:
    """Platform A rows whose restaurant id can't become an integer.

    Integration needs one for listings and reviews (``stops_run``) and leaves dishes without one out."""
    def refused(table: str, df: DataFrame, row_id: str, id_col: str, stops_run: bool) -> DataFrame:
        return df.where(~is_number(id_col)).select(
            F.lit(table).alias("table_name"), F.col(row_id).cast("string").alias("row_id"), F.col(id_col).alias("restaurant_id"),
            F.when(F.col(id_col).isNull(), "null").otherwise("not a number").alias("reason"), F.lit(stops_run).alias("stops_run"))

    return union_all([refused("a_restaurants", scoped_a, "original_id", "original_id", True),
                      refused("a_reviews", clean_reviews_a, "rating_id", "restaurant_id", True),
                      refused("a_dishes", clean_dishes_a, "dish_id", "restaurant_id", False)])


def require_integer_ids(refused: DataFrame, path: str) -> None:
    """Write refused rows to ``path``, and fail if any of them stops the run."""
    refused.write.mode("overwrite").parquet(path)
    stopping = refused.sparkSession.read.parquet(path).where("stops_run").groupBy("table_name").count().orderBy("table_name")
    found = ", ".join(f"{r['table_name']}.restaurant_id: {r['count']} rows" for r in stopping.collect())  # two tables at most
    if found:
        raise ValueError(f"restaurant ids that can't become integers ({found}); see {path}")


def literal_city(spark) -> DataFrame:
    schema = T.StructType([T.StructField("city_id", T.LongType()), T.StructField("city_name", T.StringType())])
    return spark.createDataFrame(R.CITY_ROWS, schema)


def literal_platform(spark) -> DataFrame:
    schema = T.StructType([T.StructField("platform_id", T.LongType()),
                           T.StructField("platform_name", T.StringType())])
    return spark.createDataFrame(R.PLATFORM_ROWS, schema)


def feedback_labels(sentiment_a: DataFrame, sentiment_b: DataFrame) -> DataFrame:
    """Both label files under prefixed review ids, A file first (``_ord``)."""
    def one(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(F.col("feedback_id").alias("feedback_label_id"), F.col("category").alias("label"),
                         F.col("re_rating").cast("double").alias("rating_label"),
                         namespace_id(prefix, F.col("rating_id").cast("string")).alias("rating_id"), ORD)
    return union_all([one(sentiment_a, R.PRIMARY_REVIEW_PREFIX), one(sentiment_b, R.SECONDARY_REVIEW_PREFIX)])


# DuckDB statement stating the food-type dimension, over the raw category feed.
FOOD_TYPES_SQL = (
    "SELECT DISTINCT coalesce(TRY_CAST(trunc(n) AS BIGINT), 0) AS food_type_id, food_type_name FROM ("
    "SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(merchant_category_id, "
    "'^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(regexp_replace(merchant_category_id, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') "
    "AS DOUBLE) END AS n, merchant_category_name AS food_type_name FROM a_restaurant_categories)")
