"""Tables refreshed delivery by delivery equal those built from all feeds at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlink.functions.dates import DEFAULT_AS_OF
from feedlink.operators.changes import apply_changes, change_set
from feedlink.plans.change_sets import TABLES, apply_change_sets, save_change_sets
from feedlink.plans.model import FEED_NAMES, RestaurantModel
from feedlink.plans.refresh import delivered_facts, refresh, refreshed_table
from feedlink.sources.tables import public, read_feed
from test_bruteforce import multiset, spark_rows


def files_of(store, name, delivery):
    """Data files of a partitioned table, by bucket."""
    top = os.path.join(store, "tables", name, f"delivery={delivery}")
    return {bucket: {f for f in os.listdir(os.path.join(top, bucket)) if f.startswith("part-")} for bucket in os.listdir(top)}


def test_deliveries_add_up(spark, odd, tmp_path):
    feeds = {name: read_feed(spark, odd, name) for name in FEED_NAMES}
    cuts = {name: feed.count() // 3 for name, feed in feeds.items()}
    cuts["a_restaurants"] = 0  # B listings, their dishes and reviews come before the A listings they duplicate
    position = F.col("_ord.pos")
    first = {name: feed.where(position < cuts[name]) for name, feed in feeds.items()}
    second = {name: feed.where(position >= cuts[name]) for name, feed in feeds.items()}

    store = str(tmp_path)
    refresh(spark, first, store, 1)
    refresh(spark, second, store, 2)
    counts = dict(spark_rows(refresh(spark, second, store, 2)))  # a repeated delivery counts once
    before = [files_of(store, name, 1) for name in ("Review", "Dish")]
    # Reviews and dishes alone move no restaurant, so nothing stored is rewritten for them.
    facts = {name: feed if "reviews" in name or "dishes" in name else feed.limit(0) for name, feed in second.items()}
    refresh(spark, facts, store, 3)
    assert [files_of(store, name, 1) for name in ("Review", "Dish")] == before

    for name, table in RestaurantModel.from_feeds(spark, odd).final_tables().items():
        want = multiset(spark_rows(public(table)))
        assert multiset(spark_rows(refreshed_table(spark, store, name).select(*public(table).columns))) == want, name
        assert counts[name] == len(want)


def test_change_sets_lead_from_one_state_to_the_other(spark):
    schema = "a int, b string, c double, _d int"
    rows = [(1, "x", 1.0, 0), (2, "x", None, 0), (2, "y", float("nan"), 0), (3, "x", 0.0, None), (4, "x", 4.0, 4)]
    before = spark.createDataFrame(rows, schema)
    after = spark.createDataFrame([rows[1], rows[2], (3, "x", None, None), (4, "x", 4.0, 5), (9, "z", 1.0, 0)], schema)
    changes = change_set(before, after, ["a", "b"])
    assert {(r["_change"], r["a"]) for r in changes.collect()} == {("deleted", 1), ("changed", 3), ("changed", 4), ("inserted", 9)}
    once = apply_changes(before, changes, ["a", "b"])
    for state in (once, apply_changes(once, changes, ["a", "b"])):
        assert sorted(map(repr, state.collect())) == sorted(map(repr, after.collect()))
    assert change_set(after, after, ["a", "b"]).count() == 0


def test_change_sets_of_final_tables(spark, odd, tmp_path):
    """Sets saved between half of the feeds and all of them lead the stored tables to those of all feeds."""
    feeds = {name: read_feed(spark, odd, name) for name in FEED_NAMES}
    half = {name: feed.where(F.col("_ord.pos") < feed.count() // 2) for name, feed in feeds.items()}
    before, after = (RestaurantModel.from_frames(spark, raw).final_tables() for raw in (half, feeds))
    for name in TABLES:
        public(before[name]).write.parquet(f"{tmp_path}/0/{name}")
    stored = {name: spark.read.parquet(f"{tmp_path}/0/{name}") for name in TABLES}
    counts = {r["table_name"]: r for r in save_change_sets(stored, after, f"{tmp_path}/changes").collect()}
    for state in (0, 1):  # the second time to tables that have the changes
        apply_change_sets(spark, f"{tmp_path}/{state}", f"{tmp_path}/changes", f"{tmp_path}/{state + 1}")
    for name in TABLES:
        want = multiset(spark_rows(public(after[name])))
        for state in (1, 2):
            assert multiset(spark_rows(spark.read.parquet(f"{tmp_path}/{state}/{name}").select(*public(after[name]).columns))) == want
        r = counts[name]
        assert r["inserted"] + r["changed"] + r["unchanged"] == len(want)
        assert r["deleted"] + r["changed"] + r["unchanged"] == stored[name].count()


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_reviews_of_a_delivery_are_cleaned_once(spark, odd):
    """What follows reads stored rows, so no review time is parsed again."""
    feeds = {name: read_feed(spark, odd, name) for name in FEED_NAMES}
    assert "gettimestamp" in plan_of(RestaurantModel.from_frames(spark, feeds).reviews)
    assert "gettimestamp" not in plan_of(delivered_facts(feeds, DEFAULT_AS_OF)["Review"])


def test_shared_tables_are_computed_once(spark, odd):
    model = RestaurantModel.from_feeds(spark, odd)
    model.store_shared()
    for name, table in model.final_tables().items():
        assert "gettimestamp" not in plan_of(table), name
