"""Daily refresh: bring the final tables up to date with newly delivered feed rows.

A delivery holds the next rows of every feed. Its reviews, dishes and users are cleaned once
and stored unless an earlier delivery had their key. Any new listing can change links,
districts and numbers, so the tables of listings are built anew from all listings stored.

Review and Dish are far larger. They are partitioned by delivery and by the restaurant under which
a row was delivered. New rows get partitions of their own. Of the stored ones, only those are
rewritten that hold a restaurant whose place has changed: it now duplicates another listing, no
longer does, or has entered or left the Restaurant table. Partitions are overwritten as a whole,
so a delivery that failed and is applied again counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.functions.dates import DEFAULT_AS_OF
from feedlink.operators.relational import drop_incomplete, drop_later_copies, union_all
from feedlink.plans import integration as I
from feedlink.plans.jobs import TABLE_SCHEMAS
from feedlink.plans.model import RestaurantModel, clean_feeds
from feedlink.session import materialize
from feedlink.sources.files import path_exists
from feedlink.sources.tables import ORD, public

REBUILT_FEEDS = ["a_restaurants", "b_restaurants", "a_restaurant_categories", "a_sentiment", "b_sentiment"]
FACT_KEYS = {"Review": "rating_id", "Dish": "dish_id", "User": "user_id"}
PARTITIONED = ("Review", "Dish")
BUCKETS = 64  # partitions of each delivery


def in_delivery(feed: DataFrame, delivery: int) -> DataFrame:
    """Let the rows of a feed follow those of earlier deliveries in table order."""
    place = F.col(ORD)
    return feed.withColumn(ORD, place.withField("file", F.concat(F.lit(f"{delivery:09d}/"), place["file"])))


def delivered_facts(feeds: Mapping[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """First complete review and dish, and first user, per key of one delivery, under their own restaurants."""
    cleaned = clean_feeds(feeds, as_of)
    reviews_a, reviews_b = cleaned["reviews_a_cleaned"], cleaned["reviews_b_cleaned"]
    facts = {
        "Review": union_all([I.primary_reviews(reviews_a), I.secondary_reviews(reviews_b)]),
        "Dish": union_all([I.primary_dishes(cleaned["dishes_a_cleaned"]), I.secondary_dishes(cleaned["dishes_b_cleaned"])]),
    }
    # Stored first, so that each row is cleaned once and wide rows stay where they are while repeated keys are found.
    first = {name: drop_later_copies(drop_incomplete(materialize(df, f"delivered-{name}")), FACT_KEYS[name])
             for name, df in facts.items()}
    return first | {"User": I.build_users(reviews_a, reviews_b).where("user_id IS NOT NULL")}


def bucket_of(restaurant_id: str) -> Column:
    return F.pmod(F.xxhash64(restaurant_id), F.lit(BUCKETS)).cast("int")


def restaurant_places(mapping: DataFrame, restaurants: DataFrame) -> DataFrame:
    """For each restaurant id in the feeds: the ``place`` that its rows belong to, and whether it is ``listed``.

    Ids that are neither linked nor in Restaurant are left out: they are their own place, not listed."""
    listed = restaurants.select(F.col("restaurant_id").alias("place"), F.lit(True).alias("listed"))
    linked = mapping.select(F.col("secondary_id").alias("restaurant_id"), F.col("primary_id").alias("place"))
    own = listed.select(F.col("place").alias("restaurant_id"), "place", "listed").join(linked, "restaurant_id", "left_anti")
    return linked.join(listed, "place", "left").select(
        "restaurant_id", "place", F.coalesce("listed", F.lit(False)).alias("listed")).unionByName(own)


def moved_restaurants(before: DataFrame, after: DataFrame) -> DataFrame:
    """``restaurant_id`` of those whose place, or its being listed, differs between two states."""
    sides = [df.select("restaurant_id", F.struct("place", "listed").alias(name)) for df, name in ((before, "_old"), (after, "_new"))]
    alone = F.struct(F.col("restaurant_id").alias("place"), F.lit(False).alias("listed"))
    return (sides[0].join(sides[1], "restaurant_id", "full_outer")
            .where(F.coalesce("_old", alone) != F.coalesce("_new", alone)).select("restaurant_id"))


def place_facts(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Facts under the restaurants where they belong now, with ``listed``."""
    to = places.select(F.col("restaurant_id").alias("_from"), F.col("place").alias("_place"), F.col("listed").alias("_listed"))
    return facts.join(to, facts["restaurant_id"] == to["_from"], "left").withColumns({
        "restaurant_id": F.coalesce("_place", "restaurant_id"), "listed": F.coalesce("_listed", F.lit(False))}).drop(*to.columns)


def read_partitions(spark: SparkSession, path: str, name: str, *columns: str) -> DataFrame:
    """Rows of Review, Dish or User with further ``columns``; the schema is given as there may be no row yet."""
    schema = T.StructType(list(TABLE_SCHEMAS[name].fields))
    for column in columns:
        schema = schema.add(column, T.BooleanType() if column == "listed" else T.IntegerType())
    return spark.read.schema(schema).parquet(path)


def refreshed_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A final table as of the last delivery. Stored dishes without a listed restaurant aren't part of Dish."""
    path = f"{store}/tables/{name}"
    if name not in PARTITIONED:
        return spark.read.parquet(path).drop("delivery")
    table = read_partitions(spark, path, name, "listed", "delivery", "bucket")
    return (table.where("listed") if name == "Dish" else table).drop("listed", "delivery", "bucket")


def refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], store: str, delivery: int,
            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add delivery number ``delivery`` to ``store`` and update the final tables (see ``refreshed_table``).

    ``feeds`` maps the name of every feed to its new rows (with ``_ord``), which may be none.
    Deliveries are numbered in the order in which they arrive, and only the last may be repeated.
    Returns ``table_name`` and ``row_count`` of every final table."""
    feeds = {name: in_delivery(feed, delivery) for name, feed in feeds.items()}
    for name in REBUILT_FEEDS:
        feeds[name].write.mode("overwrite").parquet(f"{store}/feeds/{name}/delivery={delivery}")
    facts = {}
    for name, new in delivered_facts(feeds, as_of).items():
        path = f"{store}/facts/{name}"
        if path_exists(spark, path):
            earlier = read_partitions(spark, path, name, "delivery", "bucket").where(F.col("delivery") < delivery)
            new = new.join(earlier.select(FACT_KEYS[name]), FACT_KEYS[name], "left_anti")
        bucket = bucket_of("restaurant_id") if name in PARTITIONED else F.lit(0)
        # Rebalancing splits the partition of a very popular restaurant.
        (new.select(*TABLE_SCHEMAS[name].names, bucket.alias("bucket")).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/delivery={delivery}"))
        facts[name] = read_partitions(spark, path, name, "delivery", "bucket")

    model = RestaurantModel(spark, {}, None)
    model.raw = {name: spark.read.parquet(f"{store}/feeds/{name}").drop("delivery") for name in REBUILT_FEEDS}
    model.store_listings()
    model.final_restaurants = materialize(model.final_restaurants, "final-restaurants")
    model.final_reviews = facts["Review"]  # for labels, which only ask whether a review exists

    places = materialize(restaurant_places(model.mapping, model.final_restaurants), "places")
    before = places.limit(0)
    if path_exists(spark, f"{store}/places"):
        stored = spark.read.parquet(f"{store}/places").where(F.col("delivery") < delivery)
        last = stored.agg(F.max("delivery")).first()[0]
        before = stored.where(F.col("delivery") == F.lit(last)).drop("delivery")
    moved = moved_restaurants(before, places).select(bucket_of("restaurant_id").alias("bucket")).distinct()
    stale = [row["bucket"] for row in moved.collect()]  # BUCKETS at most
    for name in PARTITIONED:
        touched = facts[name].where((F.col("delivery") == delivery) | F.col("bucket").isin(stale))
        (place_facts(touched, places).select(*TABLE_SCHEMAS[name].names, "listed", "delivery", "bucket")
         .hint("rebalance", "delivery", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery", "bucket")
         .parquet(f"{store}/tables/{name}"))
    users = facts["User"].where(F.col("delivery") == delivery).drop("bucket", "delivery")
    drop_incomplete(users).write.mode("overwrite").parquet(f"{store}/tables/User/delivery={delivery}")
    tables = model.final_tables_of_listings()
    for name, table in tables.items():
        public(table).write.mode("overwrite").parquet(f"{store}/tables/{name}")
    places.write.mode("overwrite").parquet(f"{store}/places/delivery={delivery}")

    return union_all([refreshed_table(spark, store, name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count") for name in [*tables, *FACT_KEYS]])
