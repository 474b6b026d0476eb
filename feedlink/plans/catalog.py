"""Named queries over a folder of feeds: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the raw feeds as ``<name>.parquet``. Jobs that write
tables put them in a fresh folder under the session's checkpoint folder and return a
summary of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlink.operators.keys import sequential_ids
from feedlink.plans import analytics as Q
from feedlink.plans import cleaning as C
from feedlink.plans import constraints as K
from feedlink.plans import merge as M
from feedlink.plans.model import RestaurantModel
from feedlink.sources.tables import ORD, public


def _model(spark: SparkSession, root: str) -> RestaurantModel:
    return RestaurantModel.from_feeds(spark, root)


def _cleaned(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return public(_model(spark, root).cleaned[name])
    query.__name__ = name
    query.__doc__ = f"The cleaned table {name}."
    return query


clean_primary_restaurants = _cleaned("restaurants_a_cleaned")
clean_secondary_restaurants = _cleaned("restaurants_b_cleaned")
clean_primary_reviews = _cleaned("reviews_a_cleaned")
clean_secondary_reviews = _cleaned("reviews_b_cleaned")
clean_primary_dishes = _cleaned("dishes_a_cleaned")
clean_secondary_dishes = _cleaned("dishes_b_cleaned")


def _pair(m: RestaurantModel, kind: str) -> tuple[DataFrame, DataFrame]:
    return m.cleaned[f"{kind}_a_cleaned"], m.cleaned[f"{kind}_b_cleaned"]


def merge_restaurants_simple(spark: SparkSession, root: str) -> DataFrame:
    return public(M.merge_restaurants(*_pair(_model(spark, root), "restaurants")))


def platform_ratings_simple(spark: SparkSession, root: str) -> DataFrame:
    return public(M.platform_ratings(*_pair(_model(spark, root), "restaurants")))


def merge_dishes_simple(spark: SparkSession, root: str) -> DataFrame:
    return public(M.merge_dishes(*_pair(_model(spark, root), "dishes")))


def merge_reviews_simple(spark: SparkSession, root: str) -> DataFrame:
    return public(M.merge_reviews(*_pair(_model(spark, root), "reviews")))


def users_first_seen_simple(spark: SparkSession, root: str) -> DataFrame:
    return public(M.users_first_seen(*_pair(_model(spark, root), "reviews")))


def fix_dish_ids(spark: SparkSession, root: str) -> DataFrame:
    return public(M.fix_dish_ids(M.merge_dishes(*_pair(_model(spark, root), "dishes"))))


def restaurant_linkage_keys(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).linkage_keys)


def link_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).mapping)


def flag_linked_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).flagged)


def build_food_types(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).food_types)


def build_districts(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).districts)


def build_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).restaurants)


def build_dishes(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).dishes)


def build_reviews(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).reviews)


def build_users(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).users)


def build_platform_ratings(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).platform_ratings)


def final_food_types(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).final_food_types)


def final_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).final_restaurants)


def final_reviews(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).final_reviews)


def final_users(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).final_users)


def final_dishes(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).final_dishes)


def orphan_dishes(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).orphan_dishes)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    return K.cleaning_report(_model(spark, root).profiles())


def remap_report(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return K.remap_report(m.dishes_before_remap, m.reviews_before_remap, m.mapping)


def residual_mapped_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return K.residual_mapped_keys(m.dishes, m.reviews, m.mapping)


def user_name_check(spark: SparkSession, root: str) -> DataFrame:
    return K.user_name_check(_model(spark, root).final_users)


def user_reference_check(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return K.user_reference_check(m.final_reviews, m.final_users)


def user_repair_list(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return K.user_repair_list(m.final_users, m.final_reviews, m.cleaned["reviews_a_cleaned"], m.cleaned["reviews_b_cleaned"])


def recovered_review_dates(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return C.recovered_dates(m.raw["a_reviews"], m.raw["b_reviews"], m.as_of)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return K.validation_summary(m.final_users, m.final_reviews)


def build_feedback_labels(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).accepted_labels)


def rejected_feedback_labels(spark: SparkSession, root: str) -> DataFrame:
    return public(_model(spark, root).rejected_labels)


def renumber_feedback_labels(spark: SparkSession, root: str) -> DataFrame:
    """Accepted labels numbered 1..n, A file first, each file in table order."""
    accepted = _model(spark, root).accepted_labels.drop("feedback_label_id")
    numbered = sequential_ids(accepted, [ORD], "feedback_label_id")
    return numbered.select("feedback_label_id", "label", "rating_label", "rating_id")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return K.null_report(_model(spark, root).profiles())


def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.raw_duplicate_profile(_model(spark, root))


def linkage_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.linkage_summary(_model(spark, root))


def id_artifact_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.id_artifact_counts(_model(spark, root))


def violation_samples(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return Q.violation_samples(m, M.merge_dishes(*_pair(m, "dishes")))


def _analytic(fn):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return fn(_model(spark, root))
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


city_stats = _analytic(Q.city_stats)
city_stats_deduplicated = _analytic(Q.city_stats_deduplicated)
top_districts_by_count = _analytic(Q.top_districts_by_count)
district_ratings = _analytic(Q.district_ratings)
top_districts_by_rating = _analytic(Q.top_districts_by_rating)
bottom_districts_by_rating = _analytic(Q.bottom_districts_by_rating)
top_food_types = _analytic(Q.top_food_types)
feedback_label_counts = _analytic(Q.feedback_label_counts)
rating_box_stats_by_food_type = _analytic(Q.rating_box_stats_by_food_type)
review_count_vs_rating = _analytic(Q.review_count_vs_rating)
restaurant_review_summary = _analytic(Q.restaurant_review_summary)
monthly_review_volume = _analytic(Q.monthly_review_volume)
rating_gap_by_link = _analytic(Q.rating_gap_by_link)
top_reviewers = _analytic(Q.top_reviewers)
label_rating_agreement = _analytic(Q.label_rating_agreement)
review_date_parse_coverage = _analytic(Q.review_date_parse_coverage)
secondary_city_dictionary = _analytic(Q.secondary_city_dictionary)
secondary_district_dictionary = _analytic(Q.secondary_district_dictionary)
primary_district_dictionary = _analytic(Q.primary_district_dictionary)
approx_distinct_reviewers_by_restaurant = _analytic(Q.approx_distinct_reviewers_by_restaurant)
approx_rating_quantiles_by_food_type = _analytic(Q.approx_rating_quantiles_by_food_type)
dish_price_by_category = _analytic(Q.dish_price_by_category)

