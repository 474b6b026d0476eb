"""Relational golden cases: linkage, dictionaries, constraint repair, labels, statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedlink.operators.graph import connected_components
from feedlink.operators.keys import sequential_ids
from feedlink.operators.relational import keep_first, split_by_missing_keys, split_referenced
from feedlink.operators.stats import box_stats, suppress_dominant
from feedlink.plans import cleaning as C
from feedlink.plans import constraints as K
from feedlink.plans import integration as I
from feedlink.plans.analytics import linkage_summary
from feedlink.plans.model import RestaurantModel
from feedlink.sources.tables import ORD, public
from tests.helpers import RESTAURANT_A, RESTAURANT_B, listing_a, listing_b, ordered

CATEGORY = "restaurant_id string, merchant_category_id string, merchant_category_name string"


def linkage_model(spark):
    a = ordered(spark, [listing_a("1", "Phở Hà", "1 Lê Lợi, Q. 1", 4.5),
                        listing_a("2", "Bún Bò", "1 lê lợi, quận 1", 4.0),
                        listing_a("3", "Cơm Tấm", "9 Huế", 3.5)], RESTAURANT_A, 0)
    b = ordered(spark, [listing_b("1", "Cơm Tấm", "1 LÊ LỢI, Q. 1", 3.0),
                        listing_b("2", "cơm tấm", None, 5.0),
                        listing_b("3", "Chè", "1 Lê Lợi, Q.1", 2.0),
                        listing_b("4", "Trà", "1 lê lợi, quận 1", 1.0)], RESTAURANT_B, 1)
    cats = ordered(spark, [("1", "5", "Cafe")], CATEGORY)
    empty = spark.createDataFrame([], "x string")
    cleaned = {"restaurants_a_cleaned": a, "restaurants_b_cleaned": b}
    for name in ["reviews_a_cleaned", "reviews_b_cleaned", "dishes_a_cleaned", "dishes_b_cleaned"]:
        cleaned[name] = empty
    return RestaurantModel(spark, cleaned, cats)


def test_linkage_golden(spark):
    m = linkage_model(spark)
    links = {r["secondary_id"]: (r["primary_id"], r["rule"]) for r in m.mapping.collect()}
    assert links == {"F_1": ("B_1", "address"), "F_2": ("B_3", "name"), "F_4": ("B_1", "address")}
    summary = linkage_summary(m).first().asDict()
    assert summary == {"common_addresses": 1, "common_names": 1, "links": 3, "address_links": 2, "name_links": 1}
    flagged = {r["restaurant_id"]: (r["is_duplicate"], r["primary_equivalent"]) for r in m.flagged.collect()}
    assert flagged["F_3"] == (False, None) and flagged["F_2"] == (True, "B_3")


def test_restaurants_and_temp_golden(spark):
    m = linkage_model(spark)
    assert m.restaurants.count() == 7
    assert m.final_restaurants.count() == 6
    temp = m.platform_ratings.orderBy("unique_id").collect()
    assert [r["unique_id"] for r in temp] == list(range(1, 11))
    assert sum(1 for r in temp if (r["restaurant_id"], r["platform_id"], r["restaurant_rating"]) == ("B_1", 1, 4.5)) == 3
    # Order: three A rows, the unlinked B row, then (B rating, A rating) per link by secondary id.
    assert [(r["restaurant_id"], r["platform_id"]) for r in temp] == [
        ("B_1", 1), ("B_2", 1), ("B_3", 1), ("F_3", 2), ("B_1", 2), ("B_1", 1), ("B_3", 2), ("B_3", 1),
        ("B_1", 2), ("B_1", 1)]
    food = {r["restaurant_id"]: r["food_type_id"] for r in m.restaurants.collect()}
    assert food["B_1"] == 5 and food["B_2"] == 0 and food["F_1"] == 0


def test_secondary_city_ids(spark):
    rows = [("Đà Nẵng",)] * 3 + [("Huế",)] * 5 + [("Hà Nội",)] + [("Unknown",)] * 9
    df = spark.createDataFrame([(*row, None) for row in rows], "city_name string, district_name string")
    ids = {r["name"]: r["id"] for r in C.secondary_place_ids(df).where("kind = 'city'").collect()}
    assert ids == {"Hà Nội": 2, "Huế": 3, "Đà Nẵng": 4, "Unknown": 0}


def test_district_dictionaries(spark):
    a = spark.createDataFrame([("quận 10",), ("Unknown",)], "district_name string")
    b = spark.createDataFrame([("quận 2",), ("quận đống đa",), ("quận 10",)], "district_name string")
    ids = {r["district_name"]: r["district_id"] for r in I.build_districts(a, b).collect()}
    assert ids == {"quận đống đa": 1, "quận 2": 2, "quận 10": 3, "Unknown": 4}
    names = spark.createDataFrame([("quận 1",), ("huyện củ chi",), ("Unknown",), ("UNKNOWN",), ("zone",)], "district_name string")
    places = C.secondary_place_ids(names.withColumn("city_name", F.lit("Huế")))
    ids = {r["name"]: r["id"] for r in places.where("kind = 'district'").collect()}
    assert ids == {"quận 1": 2, "huyện củ chi": 42, "unknown": 43, "zone": 44}


def test_unknown_food_type(spark):
    schema = "food_type_id bigint, food_type_name string"
    one = ordered(spark, [(0, None), (5, "Cafe")], schema)
    assert sorted(tuple(r) for r in public(K.final_food_types(one)).collect()) == [(1, "Unknown"), (5, "Cafe")]
    two = ordered(spark, [(0, None), (1, "Cơm")], schema)
    assert [tuple(r) for r in public(K.final_food_types(two)).collect()] == [(1, "Cơm")]


def test_repair_food_types(spark):
    rest = spark.createDataFrame([("r0", 0), ("r5", 5), ("r99", 99)], "restaurant_id string, food_type_id bigint")
    types = spark.createDataFrame([(1, "Unknown"), (5, "Cafe")], "food_type_id bigint, food_type_name string")
    fixed = {r["restaurant_id"]: r["food_type_id"] for r in K.repair_food_types(rest, types).collect()}
    assert fixed == {"r0": 1, "r5": 5, "r99": 1}


def test_null_drop_then_keep_first_and_report(spark):
    df = ordered(spark, [("k1", None), ("k1", "a"), ("k1", "b"), ("k2", "c")], "id string, v string")
    kept = sorted(tuple(r) for r in public(K.complete_unique(df, "id")).collect())
    assert kept == [("k1", "a"), ("k2", "c")]


def test_users_and_reference_check(spark):
    schema = "rating_id string, restaurant_id string, user_id string, user_name string, platform_id string"
    a = ordered(spark, [("1", "1", "BU_1", None, "0"), ("2", "1", "BU_1", "An", "0"), ("3", "1", "BU_2", "Bình", "0")],
                schema)
    b = ordered(spark, [], schema, 1)
    users = K.final_users(I.build_users(a, b))
    assert [r["user_id"] for r in users.collect()] == ["BU_2"]
    reviews = spark.createDataFrame([("BU_1",), ("BU_2",)], "user_id string")
    status = {r["user_id"]: r["status"] for r in K.user_reference_check(reviews, users).collect()}
    assert status == {"BU_1": "missing"}
    summary = K.validation_summary(users, reviews).first()
    assert summary["passed"] is False and summary["missing_users"] == 1


def test_label_split(spark):
    schema = "feedback_id bigint, category string, re_rating double, rating_id bigint"
    a = ordered(spark, [(1, "positive", 4.0, 1), (2, "negative", 2.0, 1), (3, "neutral", None, 9)], schema)
    b = ordered(spark, [], schema, 1)
    labels = I.feedback_labels(a, b)
    reviews = spark.createDataFrame([("BR_1",)], "rating_id string")
    accepted, rejected = K.split_labels(labels, reviews)
    assert accepted.count() == 2 and rejected.count() == 1


def test_splits_by_reference_keep_every_row_once(spark):
    """Repeated keys on both sides and nulls: a null key is never known."""
    child = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, "c"), (6, "c")], "id int, key string")
    parent = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    for split in (split_by_missing_keys, split_referenced):
        known, unknown = split(child, parent, "key")
        assert known.columns == unknown.columns == ["id", "key"]
        assert sorted(r["id"] for r in known.collect()) == [1, 2, 6, 6], split
        assert sorted(r["id"] for r in unknown.collect()) == [3, 4, 5], split


def test_rows_are_not_moved_to_a_large_parent(spark, tmp_path):
    """A parent too large to broadcast doesn't make its child's rows shuffle if few keys are missing."""
    spark.range(50_000).selectExpr("uuid() AS key").write.parquet(f"{tmp_path}/parent")
    parent = spark.read.parquet(f"{tmp_path}/parent")
    lost = spark.range(3).selectExpr("concat('lost', id) AS key")
    parent.limit(20_000).unionByName(lost).selectExpr("key", "repeat(key, 9) AS text").write.parquet(f"{tmp_path}/child")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        sides = split_by_missing_keys(spark.read.parquet(f"{tmp_path}/child"), parent, "key")
        assert [side.count() for side in sides] == [20_000, 3]
        for side in sides:
            assert "hashpartitioning" not in side._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_suppress_dominant(spark):
    def kept(unknown):
        df = spark.createDataFrame([("Unknown", unknown), ("Cơm", 10), ("Phở", 3)], "name string, n bigint")
        return {r["name"] for r in suppress_dominant(df, "name", "n", "Unknown").collect()}
    assert "Unknown" in kept(50) and "Unknown" not in kept(51)
    alone = spark.createDataFrame([("Unknown", 99)], "name string, n bigint")
    assert suppress_dominant(alone, "name", "n", "Unknown").count() == 1


def test_box_stats(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 100]] + [("h", None)], "g string, v double")
    row = box_stats(df, "g", "v").first().asDict()
    assert row == {"g": "g", "n": 5, "q1": 2.0, "median": 3.0, "q3": 4.0, "whisker_low": 1.0, "whisker_high": 4.0,
                   "outliers": 1}


def test_box_stats_against_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(3.5, 1.0, 400).round(1)
    groups = rng.integers(0, 4, 400)
    df = spark.createDataFrame([(f"g{g}", float(v)) for g, v in zip(groups, values)], "g string, v double")
    got = {r["g"]: r for r in box_stats(df, "g", "v").collect()}
    for g in range(4):
        vals = values[groups == g]
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[f"g{g}"]
        assert np.isclose(r["q1"], q1) and np.isclose(r["median"], med) and np.isclose(r["q3"], q3)
        assert r["whisker_low"] == vals[vals >= lo].min() and r["whisker_high"] == vals[vals <= hi].max()
        assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum())


def test_keep_first_with_hot_key(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", 7), (None, 3), (None, 1)]
    df = ordered(spark, rows, "k string, v int").repartition(7)
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"]).collect()}
    assert got == {"hot": 0, "cold": 7, None: 3}


def test_sequential_ids_are_gap_free_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    grouped = sequential_ids(df.withColumn("g", F.floor(F.col("k") / 37)), ["g", "k"], "n", 5, 4, ["g"]).collect()
    for group in {r["g"] for r in grouped}:
        own = sorted((r["k"], r["n"]) for r in grouped if r["g"] == group)
        assert [n for _, n in own] == list(range(5, 5 + len(own)))
    out = sequential_ids(df, ["k"], "n", num_partitions=4).orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, 1001))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_connected_components_against_union_find(spark):
    rng = np.random.default_rng(3)
    edges = [(f"n{int(a):03d}", f"k{int(b)}") for a, b in zip(rng.integers(0, 120, 150), rng.integers(0, 90, 150))]
    nodes = [f"n{i:03d}" for i in range(130)]
    rows = edges + [(n, None) for n in nodes]
    df = spark.createDataFrame(rows, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key: dict[str, list[str]] = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps: dict[str, list[str]] = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comps.values() for n in members}
    assert got == expected


def test_order_column_name(spark):
    assert ORD == "_ord"
