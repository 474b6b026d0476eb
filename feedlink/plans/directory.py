"""Tables that answer questions across both platforms: one directory, one scale, one review mart.

Platform A rates to five stars and platform B to ten, so B ratings are halved wherever
the two meet. Linked listings come from the duplicate mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.functions.dates import review_date
from feedlink.functions.values import namespace_id
from feedlink.operators.relational import drop_incomplete, keep_first, keep_referenced, union_all
from feedlink.plans import integration as I
from feedlink.plans import rules as R
from feedlink.plans.model import RestaurantModel
from feedlink.session import materialize
from feedlink.sources.tables import ORD

EARTH_RADIUS_KM = 6371.0


def five_stars(rating: str, row_id: str, secondary_prefix: str) -> Column:
    """A rating on the five-star scale; the id tells the platform."""
    return F.when(F.col(row_id).startswith(secondary_prefix), F.col(rating) / 2).otherwise(F.col(rating))


def area_ratings(m: RestaurantModel) -> DataFrame:
    """Restaurants and mean rating on the five-star scale, per city and per district."""
    stars = five_stars("restaurant_rating", "restaurant_id", R.SECONDARY_PREFIX)
    areas = (m.final_restaurants.groupBy("city_id", "district_id")
             .agg(F.count(F.lit(1)).alias("restaurants"), F.sum(stars).alias("stars")))
    levels = areas.select("restaurants", "stars", F.inline(F.array(
        F.struct(F.lit("city").alias("level"), F.col("city_id").alias("area_id")),
        F.struct(F.lit("district").alias("level"), F.col("district_id").alias("area_id")))))
    names = union_all([
        m.city.select(F.lit("city").alias("level"), F.col("city_id").alias("area_id"), F.col("city_name").alias("name")),
        m.districts.select(F.lit("district").alias("level"), F.col("district_id").alias("area_id"),
                           F.col("district_name").alias("name"))])
    totals = levels.groupBy("level", "area_id").agg(F.sum("restaurants").alias("restaurant_count"),
                                                    F.sum("stars").alias("stars"))
    return totals.join(names, ["level", "area_id"]).select(
        "level", "name", "restaurant_count", (F.col("stars") / F.col("restaurant_count")).alias("mean_rating"))


def unified_restaurants(m: RestaurantModel) -> DataFrame:
    """One row per real restaurant: B listings are folded into the A listing they duplicate.

    A B listing whose A listing didn't reach the final table stands for itself. The rating
    is the mean of all listings on the five-star scale."""
    restaurants = materialize(m.final_restaurants, "final-restaurants")
    links = keep_referenced(m.mapping.select("secondary_id", "primary_id"), restaurants, "primary_id", "restaurant_id")
    listings = restaurants.join(links, F.col("restaurant_id") == F.col("secondary_id"), "left")
    places = listings.groupBy(F.coalesce("primary_id", "restaurant_id").alias("place")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("review_count").alias("all_reviews"),
        F.avg(five_stars("restaurant_rating", "restaurant_id", R.SECONDARY_PREFIX)).alias("rating"))
    return restaurants.join(places, F.col("restaurant_id") == F.col("place")).select(
        "restaurant_id", "restaurant_name", "latitude", "longitude", "address", "city_id", "district_id",
        "food_type_id", "listings", F.col("all_reviews").alias("review_count"), "rating")


def shared_reviewers(m: RestaurantModel, accounts: DataFrame) -> DataFrame:
    """Per linked restaurant, the people who reviewed it on both platforms and how their ratings differ.

    ``accounts`` ties ``a_user_id`` to ``b_user_id`` of the same person. The difference is
    the mean A rating less half the mean B rating, averaged over those people."""
    reviews = union_all([I.primary_reviews(m.cleaned["reviews_a_cleaned"]), m.reviews_before_remap])
    kept = keep_first(drop_incomplete(reviews).select("rating_id", "restaurant_id", "user_id", "rating", ORD),
                      ["rating_id"])
    visits = materialize(kept.groupBy("restaurant_id", "user_id")
                         .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("reviews")), "visits")
    people = accounts.where("a_user_id is not null and b_user_id is not null").select(
        namespace_id(R.PRIMARY_USER_PREFIX, F.col("a_user_id").cast("string")).alias("a_user"),
        namespace_id(R.SECONDARY_USER_PREFIX, F.col("b_user_id").cast("string")).alias("b_user")).distinct()
    on_b = (visits.withColumnsRenamed({"restaurant_id": "secondary_id", "user_id": "b_user"})
            .join(m.mapping.select("secondary_id", "primary_id"), "secondary_id").join(people, "b_user")
            .groupBy("secondary_id", "primary_id", "a_user")
            .agg((F.sum("total") / F.sum("reviews")).alias("b_mean")))
    on_a = visits.select(F.col("restaurant_id").alias("primary_id"), F.col("user_id").alias("a_user"),
                         (F.col("total") / F.col("reviews")).alias("a_mean"))
    shared = (on_b.join(on_a, ["primary_id", "a_user"]).groupBy("secondary_id")
              .agg(F.count(F.lit(1)).alias("people"), F.avg(F.col("a_mean") - F.col("b_mean") / 2).alias("difference")))
    return m.mapping.join(shared, "secondary_id", "left").select(
        "secondary_id", "primary_id", F.coalesce("people", F.lit(0)).alias("shared_reviewers"),
        F.round("difference", 6).alias("rating_difference"))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude``; null if one isn't on Earth."""
    on_earth = F.lit(True)
    for place in (a, b):
        on_earth = (on_earth & F.col(f"{place}.latitude").between(-90, 90)
                    & F.col(f"{place}.longitude").between(-180, 180))
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_chord = (F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b)
                  * F.pow(F.sin((F.radians(f"{a}.longitude") - F.radians(f"{b}.longitude")) / 2), 2))
    return F.when(on_earth, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0)))))


def link_locations(m: RestaurantModel) -> DataFrame:
    """Distance between the listings of every link and whether their city is the same.

    Links rest on addresses and names alone, so branches in different places can be joined."""
    links = m.mapping
    for side, listings in (("primary", m.scoped_a), ("secondary", m.scoped_b)):
        first = keep_first(listings.select("restaurant_id", "city_name", "latitude", "longitude", ORD), ["restaurant_id"])
        links = links.join(first.select(F.col("restaurant_id").alias(f"{side}_id"),
                                        F.struct("city_name", "latitude", "longitude").alias(side)), f"{side}_id", "left")
    return links.select("secondary_id", "primary_id", "rule",
                        (F.col("primary.city_name") == F.col("secondary.city_name")).alias("same_city"),
                        distance_km("primary", "secondary").alias("distance_km"))


def review_mart(m: RestaurantModel) -> DataFrame:
    """Every final review with its place, food type, reviewer and sentiment labels, written as one table."""
    places = (m.final_restaurants.select("restaurant_id", "restaurant_name", "city_id", "district_id", "food_type_id")
              .join(m.city, "city_id", "left").join(m.districts, "district_id", "left")
              .join(m.final_food_types.select("food_type_id", "food_type_name"), "food_type_id", "left")
              .select("restaurant_id", "restaurant_name", "city_name", "district_name", "food_type_name"))
    labels = m.labels.groupBy("rating_id").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    wide = (m.final_reviews.join(places, "restaurant_id", "left")
            .join(m.final_users.select("user_id", "user_name"), "user_id", "left").join(labels, "rating_id", "left"))
    of_b = F.col("rating_id").startswith(R.SECONDARY_REVIEW_PREFIX)
    return materialize(wide.select(
        "rating_id", F.when(of_b, "B").otherwise("A").alias("platform"), "restaurant_id", "restaurant_name", "city_name",
        "district_name", "food_type_name", "user_id", "user_name",
        five_stars("rating", "rating_id", R.SECONDARY_REVIEW_PREFIX).alias("stars"),
        review_date(F.col("review_time")).alias("review_date"), "feedback",
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels")), "review-mart")


def area_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    return area_ratings(RestaurantModel.from_feeds(spark, root))


def unified_restaurants_query(spark: SparkSession, root: str) -> DataFrame:
    return unified_restaurants(RestaurantModel.from_feeds(spark, root))


def shared_reviewers_query(spark: SparkSession, root: str) -> DataFrame:
    return shared_reviewers(RestaurantModel.from_feeds(spark, root), spark.read.parquet(f"{root}/user_links.parquet"))


def link_locations_query(spark: SparkSession, root: str) -> DataFrame:
    return link_locations(RestaurantModel.from_feeds(spark, root))


def review_mart_query(spark: SparkSession, root: str) -> DataFrame:
    return review_mart(RestaurantModel.from_feeds(spark, root))
