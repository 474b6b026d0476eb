"""Cross-platform tables against row-by-row versions over the final tables they are built from."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean

import pytest

from feedlink.operators.integrity import reference_counts
from feedlink.plans import directory, jobs
from feedlink.plans.model import RestaurantModel
from feedlink.sources.csv import read_exported_csv
from feedlink.session import materialize
from feedlink.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def model(spark, odd):
    m = RestaurantModel.from_feeds(spark, odd)
    for name in ("final_restaurants", "districts", "final_reviews", "final_users", "final_food_types", "scoped_a", "scoped_b"):
        m.__dict__[name] = materialize(getattr(m, name), "test")
    return m


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def stars(row):
    return row["restaurant_rating"] / (2 if row["restaurant_id"].startswith("F_") else 1)


def test_area_ratings(model):
    districts = {r["district_id"]: r["district_name"] for r in rows(model.districts)}
    want = defaultdict(list)
    for r in rows(model.final_restaurants):
        want["city", {1: "TP. HCM", 2: "Hà Nội"}[r["city_id"]]].append(stars(r))
        want["district", districts[r["district_id"]]].append(stars(r))
    got = {(r["level"], r["name"]): (r["restaurant_count"], r["mean_rating"]) for r in rows(directory.area_ratings(model))}
    assert got == {k: (len(v), pytest.approx(mean(v))) for k, v in want.items()}


def test_unified_restaurants(model):
    listings = {r["restaurant_id"]: r for r in rows(model.final_restaurants)}
    links = {r["secondary_id"]: r["primary_id"] for r in rows(model.mapping)}
    places = defaultdict(list)
    for key, r in listings.items():
        places[links[key] if links.get(key) in listings else key].append(r)
    got = {r["restaurant_id"]: r for r in rows(directory.unified_restaurants(model))}
    assert got.keys() == places.keys() and any(len(v) > 1 for v in places.values())
    for key, members in places.items():
        assert got[key]["listings"] == len(members)
        assert got[key]["review_count"] == sum(r["review_count"] for r in members)
        assert got[key]["rating"] == pytest.approx(mean(map(stars, members)))
        assert got[key]["restaurant_name"] == listings[key]["restaurant_name"]


def test_review_mart(model):
    restaurants = {r["restaurant_id"]: r for r in rows(model.final_restaurants)}
    users = {r["user_id"]: r["user_name"] for r in rows(model.final_users)}
    food_types = {r["food_type_id"]: r["food_type_name"] for r in rows(model.final_food_types)}
    labels = defaultdict(list)
    for r in rows(model.labels):
        if r["label"] is not None:
            labels[r["rating_id"]].append(r["label"])
    reviews = {r["rating_id"]: r for r in rows(model.final_reviews)}
    mart = rows(directory.review_mart(model))
    assert len(mart) == len(reviews) and {r["rating_id"] for r in mart} == reviews.keys()
    for r in mart:
        review, place = reviews[r["rating_id"]], restaurants.get(r["restaurant_id"])
        assert (r["restaurant_id"], r["user_id"], r["feedback"]) == (review["restaurant_id"], review["user_id"], review["feedback"])
        assert r["restaurant_name"] == (place and place["restaurant_name"])
        assert r["food_type_name"] == (place and food_types.get(place["food_type_id"]))
        assert r["user_name"] == users.get(r["user_id"])
        assert r["labels"] == sorted(labels[r["rating_id"]])
        assert r["stars"] == review["rating"] / (1 if r["platform"] == "A" else 2)


def test_shared_reviewers(spark, model, odd):
    """Every link is compared with loops over the reviews of its two listings."""
    accounts = spark.read.parquet(f"{odd}/user_links.parquet")
    tied = defaultdict(set)
    for a, b in accounts.collect():
        if a is not None and b is not None:
            tied[f"BU_{a}"].add(f"FU_{b}")
    # Listings of B reviews before the mapping moved them to their A restaurant.
    origin = {r["rating_id"]: r["restaurant_id"] for r in rows(model.reviews_before_remap.select("rating_id", "restaurant_id"))}
    ratings = defaultdict(list)
    for r in rows(model.final_reviews):
        ratings[origin.get(r["rating_id"], r["restaurant_id"]), r["user_id"]].append(r["rating"])
    visitors = defaultdict(set)
    for place, user in ratings:
        visitors[place].add(user)
    got = {r["secondary_id"]: r for r in rows(directory.shared_reviewers(model, accounts))}
    links = rows(model.mapping)
    assert got.keys() == {r["secondary_id"] for r in links}
    for link in links:
        differences = []
        for user in visitors[link["primary_id"]]:
            on_b = [x for v in tied[user] & visitors[link["secondary_id"]] for x in ratings[link["secondary_id"], v]]
            if on_b:
                differences.append(mean(ratings[link["primary_id"], user]) - mean(on_b) / 2)
        row = got[link["secondary_id"]]
        assert row["shared_reviewers"] == len(differences)
        assert row["rating_difference"] == (pytest.approx(mean(differences), abs=2e-6) if differences else None)


def test_distance(spark):
    place = "struct<latitude:double,longitude:double>"
    points = spark.createDataFrame([((0.0, 0.0), (0.0, 180.0)), ((10.0, 106.0), (10.0, 106.0)), ((91.0, 0.0), (0.0, 0.0)),
                                    ((None, 0.0), (0.0, 0.0)), ((math.nan, 0.0), (0.0, 0.0))], f"a {place}, b {place}")
    got = [r[0] for r in points.select(directory.distance_km("a", "b")).collect()]
    assert got == [pytest.approx(math.pi * 6371), 0.0, None, None, None]


def test_link_locations(model):
    got = rows(directory.link_locations(model))
    assert len(got) == model.mapping.count()
    assert {r["same_city"] for r in got} <= {True, False}


def test_reference_counts(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert tuple(reference_counts(child, parent, "k").first()) == (5, 2, 2, 1)
    assert tuple(reference_counts(child.limit(0), parent, "k").first()) == (0, 0, 0, 0)


def test_exported_csv_tokens_are_nulls(spark, tmp_path):
    (tmp_path / "dishes.csv").write_text(
        'dish_id,item_name,restaurant_id,category_id,category_name,price\n'
        '1,"Phở, ""đặc biệt""\nlớn", NA,none,"NULL",NaN\n2,"",N/A,NaT,null,\n', encoding="utf-8")
    got = [tuple(r)[:6] for r in read_exported_csv(spark, str(tmp_path / "dishes.csv"), RAW_SCHEMAS["a_dishes"]).collect()]
    assert got == [("1", 'Phở, "đặc biệt"\nlớn', " NA", "none", None, None), ("2", None, None, "NaT", None, None)]


def test_mapping_is_applied_once(spark, tmp_path):
    """Stored tables made up for the test: one dish and two reviews of a mapped restaurant."""
    stored, out, again = (str(tmp_path / name) for name in ("stored", "out", "again"))
    dishes = [("F_1", "tea", "F_9", "1", "drinks", 1.0), ("F_2", "tea", None, "1", "drinks", 1.0)]
    reviews = [("FR_1", "F_9", "FU_1", 8.0, "good", "01/01/2025")] * 2 + [("BR_1", "B_1", "BU_1", 4.0, "ok", "01/01/2025")]
    for name, data in (("Dish", dishes), ("Review", reviews)):
        jobs.write_csv(spark.createDataFrame(data, jobs.TABLE_SCHEMAS[name]), f"{stored}/{name}")
    without = {tuple(r) for r in jobs.apply_mapping(spark, stored, out).collect()}
    assert without == {("Dish", 2, 0, 0, 0), ("Review", 3, 0, 0, 0)}
    mapping = spark.createDataFrame([("F_9", "B_1", "name")], jobs.TABLE_SCHEMAS["duplicate_restaurant_mapping"])
    for folder in (stored, again):
        jobs.write_csv(mapping, f"{folder}/duplicate_restaurant_mapping")
    assert {tuple(r) for r in jobs.apply_mapping(spark, stored, again).collect()} == {("Dish", 2, 1, 1, 0), ("Review", 3, 1, 2, 0)}
    assert {tuple(r) for r in jobs.apply_mapping(spark, again, out).collect()} == {("Dish", 2, 0, 0, 0), ("Review", 3, 0, 0, 0)}
