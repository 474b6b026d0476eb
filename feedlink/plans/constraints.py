"""Constraint repair of the integrated tables (stage two) and the checks after it.

Order of operations: name and renumber the unknown food type; drop incomplete rows from
every keyed table except Food_type; keep the first row per primary key; point restaurant
food types that are 0 or dangling at the default member.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.functions.values import is_blank
from feedlink.operators.integrity import reference_status, table_profile
from feedlink.operators.relational import count_rows_if, drop_incomplete, keep_first, split_referenced, union_all
from feedlink.plans import rules as R
from feedlink.session import materialize
from feedlink.sources.tables import ORD


def name_unknown_food_type(food_types: DataFrame) -> DataFrame:
    """Member 0 is named Unknown, then deleted if member 1 exists, else renumbered to 1.

    The existence test is a subquery with one value, so no task sees the whole dimension.
    """
    has_default = food_types.where(F.col("food_type_id") == R.DEFAULT_FOOD_TYPE_ID).exists()
    is_unknown = F.col("food_type_id") == R.UNKNOWN_FOOD_TYPE_ID
    return (food_types.where(~(is_unknown & has_default))
            .withColumn("food_type_name", F.when(is_unknown, F.lit(R.UNKNOWN)).otherwise(F.col("food_type_name")))
            .withColumn("food_type_id", F.when(is_unknown, F.lit(R.DEFAULT_FOOD_TYPE_ID).cast("long"))
                        .otherwise(F.col("food_type_id"))))


def final_food_types(food_types: DataFrame) -> DataFrame:
    return keep_first(name_unknown_food_type(food_types), ["food_type_id"])


def complete_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows without nulls, then the first row per key."""
    return keep_first(drop_incomplete(df), [key])


def repair_food_types(restaurants: DataFrame, food_types: DataFrame) -> DataFrame:
    """food_type_id becomes the default where it is 0 or not a food type id."""
    ids = food_types.select(F.col("food_type_id").alias("_ft")).distinct()
    joined = restaurants.join(ids, restaurants["food_type_id"] == ids["_ft"], "left")
    bad = (F.col("food_type_id") == R.UNKNOWN_FOOD_TYPE_ID) | F.col("_ft").isNull()
    fixed = F.when(bad, F.lit(R.DEFAULT_FOOD_TYPE_ID).cast("long")).otherwise(F.col("food_type_id"))
    return joined.withColumn("food_type_id", fixed).drop("_ft")


def final_restaurants(restaurants: DataFrame, food_types_final: DataFrame) -> DataFrame:
    return repair_food_types(complete_unique(restaurants, "restaurant_id"), food_types_final)


def final_users(users: DataFrame) -> DataFrame:
    return drop_incomplete(users)


def profile_tables(stage_one: Mapping[str, DataFrame], food_types_named: DataFrame) -> DataFrame:
    """The profile of every keyed table, each read once: ``cleaning_report`` and ``null_report`` are views of it.

    Food_type is exempt from the null drop."""
    return union_all([table_profile(food_types_named if table == "Food_type" else stage_one[table], table, key,
                                    may_hold_nulls=table == "Food_type") for table, key in R.PRIMARY_KEYS.items()])


def cleaning_report(profiles: DataFrame) -> DataFrame:
    """Per keyed table: original_rows, null_dropped, duplicate_dropped, final_rows, repeated_keys."""
    return profiles.select(
        "table_name", F.col("row_count").alias("original_rows"),
        (F.col("row_count") - F.col("complete_rows")).alias("null_dropped"),
        (F.col("complete_rows") - F.col("complete_keys")).alias("duplicate_dropped"),
        F.col("complete_keys").alias("final_rows"), "repeated_keys")


def null_report(profiles: DataFrame) -> DataFrame:
    """Per column with nulls, Food_type's left out: null_count, and the table's rows before and after the null drop."""
    columns = profiles.where("table_name <> 'Food_type'").select("*", F.inline("nulls")).where("null_count > 0")
    return columns.select("table_name", "column_name", "null_count", F.col("row_count").alias("rows_before"),
                          F.col("complete_rows").alias("rows_after"))


def remap_report(pre_dishes: DataFrame, pre_reviews: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per fact table and mapped secondary id: rows that the mapping replaces.

    Facts are counted per restaurant id first (partial aggregation absorbs a hot
    restaurant), and only those counts meet the mapping."""
    out = []
    for table, facts in (("Dish", pre_dishes), ("Review", pre_reviews)):
        counts = facts.groupBy(F.col("restaurant_id").alias("secondary_id")).agg(
            F.count(F.lit(1)).cast("long").alias("rows_affected"))
        out.append(counts.join(mapping.select("secondary_id", "primary_id"), "secondary_id")
                   .select(F.lit(table).alias("fact_table"), "secondary_id", "primary_id", "rows_affected"))
    return union_all(out)


def residual_mapped_keys(dishes: DataFrame, reviews: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapped secondary ids still present in a fact table after remapping (should be none)."""
    out = []
    keys = mapping.select(F.col("secondary_id"))
    for table, facts in (("Dish", dishes), ("Review", reviews)):
        present = facts.select("restaurant_id").where(F.col("restaurant_id").isNotNull()).distinct()
        out.append(present.join(keys, present["restaurant_id"] == keys["secondary_id"], "left_semi")
                   .select(F.lit(table).alias("fact_table"), "restaurant_id"))
    return union_all(out)


def user_name_check(users: DataFrame) -> DataFrame:
    return users.agg(F.count(F.lit(1)).cast("long").alias("total_users"),
                     count_rows_if(F.col("user_name").isNull()).alias("null_names"),
                     count_rows_if(F.col("user_name") == "").alias("empty_names"))


def user_reference_check(reviews: DataFrame, users: DataFrame) -> DataFrame:
    return reference_status(reviews.select("user_id"), users.select("user_id"), "user_id")


def user_repair_list(users: DataFrame, reviews: DataFrame, clean_reviews_a: DataFrame, clean_reviews_b: DataFrame) -> DataFrame:
    """Users that reviews name but User lacks (missing), without a review (unused) or without a name (unnamed).

    Each has the first name that the cleaned reviews give, platform A's before B's, and its number of reviews."""
    problems = user_reference_check(reviews, users).select(F.col("status").alias("problem"), "user_id").unionByName(
        users.where(F.coalesce("user_name", F.lit("")) == "").select(F.lit("unnamed").alias("problem"), "user_id"))
    problems = materialize(problems, "user-problems")
    given = union_all([df.select("user_id", "user_name", ORD) for df in (clean_reviews_a, clean_reviews_b)])
    names = (given.where(~is_blank("user_name")).join(problems.select("user_id"), "user_id", "left_semi")
             .groupBy("user_id").agg(F.min_by("user_name", ORD).alias("suggested_name")))
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    return problems.join(names, "user_id", "left").join(counts, "user_id", "left").select(
        "problem", "user_id", "suggested_name", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"))


def validation_summary(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """One verdict row; unused users never fail it, and nothing aborts."""
    names = user_name_check(users).select(
        "null_names", "empty_names", F.lit(None).cast("long").alias("missing_users"),
        F.lit(None).cast("long").alias("unused_users"))
    refs = user_reference_check(reviews, users).agg(
        count_rows_if(F.col("status") == "missing").alias("missing_users"),
        count_rows_if(F.col("status") == "unused").alias("unused_users"))
    refs = refs.select(F.lit(None).cast("long").alias("null_names"), F.lit(None).cast("long").alias("empty_names"),
                       "missing_users", "unused_users")
    merged = names.unionByName(refs).agg(*[F.max(c).alias(c) for c in
                                           ["null_names", "empty_names", "missing_users", "unused_users"]])
    passed = (F.col("null_names") == 0) & (F.col("empty_names") == 0) & (F.col("missing_users") == 0)
    return merged.withColumn("passed", passed)


def split_labels(labels: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) labels by whether their review id exists in Review."""
    return split_referenced(labels, reviews, "rating_id")
