"""The integrated restaurant model, built lazily from the feeds.

``RestaurantModel`` holds the cleaned feeds and exposes every derived table as a cached
DataFrame property. Nothing runs until an action or a sink; a property used by several
outputs (the linkage mapping, the scoped listings) is planned once per query and shared
through exchange reuse, or materialised by the whole jobs in ``feedlink.plans.jobs``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedlink.functions.dates import DEFAULT_AS_OF
from feedlink.operators.relational import (drop_incomplete, drop_later_copies, drop_referenced, keep_first,
                                           keep_referenced)
from feedlink.plans import cleaning as C
from feedlink.plans import constraints as K
from feedlink.plans import integration as I
from feedlink.session import materialize
from feedlink.sources.tables import read_feed

CLEANED_NAMES = ["restaurants_a_cleaned", "restaurants_b_cleaned", "reviews_a_cleaned",
                 "reviews_b_cleaned", "dishes_a_cleaned", "dishes_b_cleaned"]


FEED_NAMES = ["a_restaurants", "b_restaurants", "a_restaurant_categories", "a_dishes", "b_dishes",
              "a_reviews", "b_reviews", "a_sentiment", "b_sentiment"]


class LazyTables(Mapping):
    """A read-only mapping whose DataFrames are built on first access, then kept.

    Building a DataFrame costs driver-side round trips to the JVM; a query that needs
    one cleaned table should not pay for the other five."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def read_raw_feeds(spark: SparkSession, root: str) -> LazyTables:
    return LazyTables({name: (lambda n=name: read_feed(spark, root, n)) for name in FEED_NAMES})


def clean_feeds(raw: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> LazyTables:
    """The six cleaned tables (with ``_ord``) from the raw feeds, built on first use."""
    return LazyTables({
        "restaurants_a_cleaned": lambda: C.clean_primary_restaurants(raw["a_restaurants"]),
        "restaurants_b_cleaned": lambda: C.clean_secondary_restaurants(raw["b_restaurants"]),
        "reviews_a_cleaned": lambda: C.clean_primary_reviews(raw["a_reviews"], as_of),
        "reviews_b_cleaned": lambda: C.clean_secondary_reviews(raw["b_reviews"]),
        "dishes_a_cleaned": lambda: C.clean_primary_dishes(raw["a_dishes"]),
        "dishes_b_cleaned": lambda: C.clean_secondary_dishes(raw["b_dishes"]),
    })


class RestaurantModel:
    """Every table of the integrated model as a lazily built DataFrame."""

    def __init__(self, spark: SparkSession, cleaned: Mapping[str, DataFrame], categories: DataFrame | None,
                 sentiment_a: DataFrame | None = None, sentiment_b: DataFrame | None = None):
        self.spark = spark
        self.cleaned = cleaned
        self._categories = categories
        self._sentiment_a = sentiment_a
        self._sentiment_b = sentiment_b
        self.as_of = DEFAULT_AS_OF
        self.raw: Mapping[str, DataFrame] = {}

    @property
    def categories(self) -> DataFrame:
        return self._categories if self._categories is not None else self.raw["a_restaurant_categories"]

    @property
    def sentiment_a(self) -> DataFrame:
        return self._sentiment_a if self._sentiment_a is not None else self.raw["a_sentiment"]

    @property
    def sentiment_b(self) -> DataFrame:
        return self._sentiment_b if self._sentiment_b is not None else self.raw["b_sentiment"]

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> "RestaurantModel":
        return cls.from_frames(spark, read_raw_feeds(spark, root), as_of)

    @classmethod
    def from_frames(cls, spark: SparkSession, raw: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> "RestaurantModel":
        """The model of raw feeds given by name, each with its order."""
        model = cls(spark, clean_feeds(raw, as_of), None)
        model.raw = raw
        model.as_of = as_of
        return model

    # ---- stage one -------------------------------------------------------------------
    # Integration numbers places itself, so listings straight from the feeds skip the ids that
    # the cleaned tables carry, and with them several scans of the feeds.
    @cached_property
    def scoped_a(self) -> DataFrame:
        return I.scoped_primary(C.primary_listings(self.raw["a_restaurants"]) if self.raw
                                else self.cleaned["restaurants_a_cleaned"])

    @cached_property
    def scoped_b(self) -> DataFrame:
        return I.scoped_secondary(C.secondary_listings(self.raw["b_restaurants"]) if self.raw
                                  else self.cleaned["restaurants_b_cleaned"])

    @cached_property
    def linkage_keys(self) -> DataFrame:
        return I.linkage_keys(self.scoped_a, self.scoped_b)

    @cached_property
    def mapping(self) -> DataFrame:
        """The duplicate mapping, computed once and written to the checkpoint folder: dishes,
        reviews, Temp, the flagged list and reports all reuse it, and their plans stay
        shallow."""
        return materialize(I.link_restaurants(self.scoped_a, self.scoped_b), "duplicate-mapping")

    @cached_property
    def flagged(self) -> DataFrame:
        return I.flag_linked(self.scoped_b, self.mapping)

    @cached_property
    def food_types(self) -> DataFrame:
        return I.build_food_types(self.categories)

    @cached_property
    def districts(self) -> DataFrame:
        return I.build_districts(self.scoped_a, self.scoped_b)

    @cached_property
    def restaurants(self) -> DataFrame:
        return I.build_restaurants(self.scoped_a, self.scoped_b, self.categories, self.districts)

    @cached_property
    def dishes_before_remap(self) -> DataFrame:
        return I.secondary_dishes(self.cleaned["dishes_b_cleaned"])

    @cached_property
    def reviews_before_remap(self) -> DataFrame:
        return I.secondary_reviews(self.cleaned["reviews_b_cleaned"])

    @cached_property
    def dishes(self) -> DataFrame:
        return I.build_dishes(self.cleaned["dishes_a_cleaned"], self.cleaned["dishes_b_cleaned"], self.mapping)

    @cached_property
    def reviews(self) -> DataFrame:
        return I.build_reviews(self.cleaned["reviews_a_cleaned"], self.cleaned["reviews_b_cleaned"], self.mapping)

    @cached_property
    def users(self) -> DataFrame:
        return I.build_users(self.cleaned["reviews_a_cleaned"], self.cleaned["reviews_b_cleaned"])

    @cached_property
    def platform_ratings(self) -> DataFrame:
        return I.build_platform_ratings(self.restaurants, self.scoped_a, self.scoped_b, self.mapping)

    @cached_property
    def city(self) -> DataFrame:
        return I.literal_city(self.spark)

    @cached_property
    def platform(self) -> DataFrame:
        return I.literal_platform(self.spark)

    def stage_one(self) -> dict[str, DataFrame]:
        """The nine keyed tables and two side outputs of stage one."""
        return {
            "City": self.city, "Platform": self.platform, "Food_type": self.food_types,
            "District": self.districts, "Restaurant": self.restaurants, "Dish": self.dishes,
            "Review": self.reviews, "User": self.users, "Temp": self.platform_ratings,
            "duplicate_restaurant_mapping": self.mapping, "flagged_b_restaurants": self.flagged,
        }

    # ---- stage two and later ---------------------------------------------------------
    @cached_property
    def food_types_named(self) -> DataFrame:
        return K.name_unknown_food_type(self.food_types)

    @cached_property
    def final_food_types(self) -> DataFrame:
        return keep_first(self.food_types_named, ["food_type_id"])

    @cached_property
    def final_restaurants(self) -> DataFrame:
        return K.final_restaurants(self.restaurants, self.final_food_types)

    @cached_property
    def final_reviews(self) -> DataFrame:
        return drop_later_copies(drop_incomplete(self.reviews), "rating_id")

    @cached_property
    def final_users(self) -> DataFrame:
        return K.final_users(self.users)

    @cached_property
    def final_districts(self) -> DataFrame:
        return K.complete_unique(self.districts.withColumn("_ord", self.districts["district_id"]), "district_id")

    @cached_property
    def final_platform_ratings(self) -> DataFrame:
        return K.complete_unique(self.platform_ratings, "unique_id")

    @cached_property
    def unique_dishes(self) -> DataFrame:
        """Dish after the null drop and key dedupe, before the restaurant check."""
        return drop_later_copies(drop_incomplete(self.dishes), "dish_id")

    @cached_property
    def final_dishes(self) -> DataFrame:
        return keep_referenced(self.unique_dishes, self.final_restaurants, "restaurant_id")

    @cached_property
    def orphan_dishes(self) -> DataFrame:
        return drop_referenced(self.unique_dishes, self.final_restaurants, "restaurant_id")

    @cached_property
    def labels(self) -> DataFrame:
        return I.feedback_labels(self.sentiment_a, self.sentiment_b)

    @cached_property
    def accepted_labels(self) -> DataFrame:
        return keep_referenced(self.labels, self.final_reviews, "rating_id")

    @cached_property
    def rejected_labels(self) -> DataFrame:
        return drop_referenced(self.labels, self.final_reviews, "rating_id")

    def final_tables_of_listings(self) -> dict[str, DataFrame]:
        """The final tables that can change as a whole with any new listing or label."""
        return {
            "City": self.city, "Platform": self.platform, "District": self.final_districts,
            "Food_type": self.final_food_types, "Restaurant": self.final_restaurants,
            "Temp": self.final_platform_ratings, "Feedback_label": self.accepted_labels,
            "rejected_feedback_label": self.rejected_labels,
            "duplicate_restaurant_mapping": self.mapping, "flagged_b_restaurants": self.flagged,
        }

    def final_tables(self) -> dict[str, DataFrame]:
        """Every final table of the seven stages."""
        return self.final_tables_of_listings() | {
            "Dish": self.final_dishes, "Review": self.final_reviews, "User": self.final_users}

    def store_listings(self) -> None:
        """Compute the listings once and store them, for jobs that build several tables from them."""
        self.store("scoped_a", "scoped_b", "restaurants")

    def store(self, *names: str) -> None:
        """Compute tables once, in this order, and store them, for jobs that read them several times."""
        for name in names:
            setattr(self, name, materialize(getattr(self, name), name))

    def store_shared(self) -> None:
        """Store every table that several final ones are built from, for jobs that need them all."""
        self.store_listings()
        self.store("final_restaurants", "dishes", "reviews")

    def profiles(self) -> DataFrame:
        """Rows, nulls and repeated keys of every stage-one table."""
        self.store_listings()
        return K.profile_tables(self.stage_one(), self.food_types_named)


__all__ = ["RestaurantModel", "read_raw_feeds", "clean_feeds", "CLEANED_NAMES"]
