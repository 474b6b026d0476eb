"""Strict integration: rows whose restaurant id can't become an integer."""

from __future__ import annotations

import pytest

from feedlink.functions.values import is_number
from feedlink.plans import jobs
from feedlink.plans.integration import refused_ids
from feedlink.sources.files import path_exists
from feedlink.sources.tables import read_feed


def test_refused_rows_and_what_stops_a_run(spark):
    listings = spark.createDataFrame([("12.0",), ("x1",), (None,), ("12",)], "original_id string")
    reviews = spark.createDataFrame([(1, "7"), (2, ""), (2, "")], "rating_id long, restaurant_id string")
    dishes = spark.createDataFrame([("d1", "N/A"), ("d2", "3")], "dish_id string, restaurant_id string")
    assert sorted(map(tuple, refused_ids(listings, reviews, dishes).collect()), key=repr) == sorted([
        ("a_restaurants", "x1", "x1", "not a number", True), ("a_restaurants", None, None, "null", True),
        ("a_reviews", "2", "", "not a number", True), ("a_reviews", "2", "", "not a number", True),
        ("a_dishes", "d1", "N/A", "not a number", False)], key=repr)


def test_strict_run_stops_before_it_writes_a_table(spark, odd, tmp_path):
    cleaned, out = f"{tmp_path}/cleaned", f"{tmp_path}/out"
    jobs.clean_source_feeds(spark, odd, cleaned)
    bad = jobs.read_cleaned(spark, cleaned)["reviews_a_cleaned"].where(~is_number("restaurant_id")).count()
    assert bad
    with pytest.raises(ValueError, match=f"a_reviews.restaurant_id: {bad} rows"):
        jobs.build_tables(spark, cleaned, read_feed(spark, odd, "a_restaurant_categories"), out, strict=True)
    assert path_exists(spark, f"{out}/_reports/refused_ids") and not path_exists(spark, f"{out}/Restaurant")
