"""Cleaners for the raw feeds of both platforms.

Each cleaner takes a raw feed (with ``_ord``) and returns the cleaned table (``_ord``
kept for later keep-first rules). They are narrow projections and filters, except the
small dictionaries (city ids, new district ids), which are aggregated from the data and
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlink.functions.dates import (DEFAULT_AS_OF, free_form_date, primary_review_time, review_date,
                                      secondary_review_time)
from feedlink.functions.values import map_lookup, namespace_id, strip_ws, to_count, to_number
from feedlink.operators.keys import ids_by_first_seen, sequential_ids
from feedlink.operators.relational import conform_columns, drop_incomplete
from feedlink.plans import rules as R
from feedlink.sources.tables import ORD, RAW_SCHEMAS

PRIMARY_RESTAURANT_COLUMNS = [
    "restaurant_id", "restaurant_name", "latitude", "longitude", "address", "restaurant_rating",
    "review_count", "district_name", "platform_id", "district_id", "city_name", "city_id"]
SECONDARY_RESTAURANT_COLUMNS = [
    "restaurant_id", "restaurant_name", "latitude", "longitude", "address", "restaurant_rating",
    "review_count", "city_name", "district_name", "platform_id", "city_id", "district_id"]
REVIEW_COLUMNS = [
    "rating_id", "restaurant_id", "user_id", "user_name", "platform_id", "rating",
    "review_text", "review_time", "review_date"]


def city_of_district(district: Column) -> Column:
    """City of a platform A district name: one of the two big cities, else OTHER_CITY."""
    return (F.when(district.isin(R.HCM_DISTRICTS), F.lit(R.HCM_LONG_NAME))
            .when(district.isin(R.HANOI_DISTRICTS), F.lit(R.HANOI))
            .otherwise(F.lit(R.OTHER_CITY)))


def primary_listings(raw: DataFrame) -> DataFrame:
    """Platform A listings without a city id: drop incomplete rows, coerce numbers, correct
    districts, derive district id and city name."""
    raw_cols = RAW_SCHEMAS["a_restaurants"].fieldNames()
    df = drop_incomplete(raw, raw_cols)
    renames = {k: v for k, v in R.PRIMARY_DISTRICT_CORRECTIONS.items() if v is not None}
    removed = [k for k, v in R.PRIMARY_DISTRICT_CORRECTIONS.items() if v is None]
    district = F.coalesce(map_lookup(renames, "district_mapped"), F.col("district_mapped"))
    df = (df.where(~F.col("district_mapped").isin(removed))
          .select(
              "restaurant_id", "restaurant_name", "latitude", "longitude", "address",
              to_number("restaurant_rating").alias("restaurant_rating"),
              to_count("review_count").alias("review_count"),
              district.alias("district_name"),
              "platform_id", ORD))
    return (df.withColumn("district_id", map_lookup(R.DISTRICT_IDS, "district_name").cast("long"))
            .withColumn("city_name", city_of_district(F.col("district_name"))))


def clean_primary_restaurants(raw: DataFrame) -> DataFrame:
    """Platform A listings with a city id, numbered by first appearance."""
    df = primary_listings(raw)
    # At most three city names exist, so the dictionary is a tiny broadcast.
    cities = ids_by_first_seen(df, "city_name", [R.HCM_LONG_NAME, R.HANOI, R.OTHER_CITY], "city_id")
    df = df.join(F.broadcast(cities), "city_name", "left")
    return df.select(*PRIMARY_RESTAURANT_COLUMNS, ORD)


def standard_city(raw_city: Column) -> Column:
    """Platform B city: null → Unknown; trimmed; known spellings of the two big cities
    mapped to one name each; other names pass trimmed."""
    trimmed = strip_ws(raw_city)
    return (F.when(raw_city.isNull(), F.lit(R.UNKNOWN))
            .otherwise(F.coalesce(map_lookup(R.CITY_ALIASES, trimmed), trimmed)))


def _drop_all(text: Column, tokens: list[str]) -> Column:
    for token in tokens:
        text = F.replace(text, F.lit(token), F.lit(""))
    return text


def standard_district(raw_district: Column, city_name: Column) -> Column:
    """Platform B district, first matching rule:

    null → Unknown; trim and lower-case; alias table; names starting `quận ` or `q. `
    kept; bare digits → `quận N` in TP. HCM; `tp.`/`thành phố`, `h.`/`huyện`, `q.`/`quận`
    prefixes → every occurrence of both spellings removed, stripped, full prefix added.
    """
    d = F.lower(strip_ws(raw_district))

    def rewrite(prefix: str, spellings: list[str]) -> Column:
        return F.concat(F.lit(prefix + " "), strip_ws(_drop_all(d, spellings)))

    return (F.when(raw_district.isNull(), F.lit(R.UNKNOWN))
            .when(map_lookup(R.DISTRICT_ALIASES, d).isNotNull(), map_lookup(R.DISTRICT_ALIASES, d))
            .when(d.startswith("quận ") | d.startswith("q. "), d)
            .when(d.rlike(r"(?U)^\d+$") & (city_name == F.lit(R.HCM)), F.concat(F.lit("quận "), d))
            .when(d.startswith("tp.") | d.startswith("thành phố"), rewrite("thành phố", ["tp.", "thành phố"]))
            .when(d.startswith("h.") | d.startswith("huyện"), rewrite("huyện", ["h.", "huyện"]))
            .when(d.startswith("q.") | d.startswith("quận"), rewrite("quận", ["q.", "quận"]))
            .otherwise(d))


def secondary_place_ids(df: DataFrame) -> DataFrame:
    """``kind``, ``name`` and ``id`` of every city and district (lower-cased) in cleaned B rows.

    Pinned cities come first (1, 2, even if absent), then other cities by falling row count, ties
    by name; Unknown is 0. Districts have the ids of the fixed dictionary, and unseen names are
    numbered from FIRST_NEW_DISTRICT_ID in ascending order. One pass over the rows counts both.
    """
    names = df.select(F.inline(F.array(
        F.struct(F.lit("city").alias("kind"), F.col("city_name").alias("name")),
        F.struct(F.lit("district").alias("kind"), F.lower("district_name").alias("name"))))).where("name is not null")
    is_city = F.col("kind") == "city"
    pinned = {R.UNKNOWN: 0} | {name: i + 1 for i, name in enumerate(R.PINNED_CITIES)}
    known = F.when(is_city, map_lookup(pinned, "name")).otherwise(map_lookup(R.DISTRICT_IDS, "name")).cast("long")
    places = names.groupBy("kind", "name").agg(F.when(is_city, -F.count(F.lit(1))).otherwise(0).alias("_rank"))
    places = places.withColumns({"_known": known, "_is_new": known.isNull()})
    numbered = sequential_ids(places, ["kind", "_is_new", "_rank", "name"], "_number", start=0, groups=["kind", "_is_new"])
    first_new = F.when(is_city, len(R.PINNED_CITIES) + 1).otherwise(R.FIRST_NEW_DISTRICT_ID)
    return numbered.select("kind", "name", F.coalesce("_known", first_new + F.col("_number")).alias("id"))


def secondary_listings(raw: DataFrame) -> DataFrame:
    """Platform B listings without ids of places: remove foreign places, standardise city and
    district, coerce numbers. Rows with nulls stay."""
    df = raw.where(F.coalesce(~F.col("city").isin(R.FOREIGN_PLACES), F.lit(True)))
    df = df.withColumn("city_name", standard_city(F.col("city")))
    df = df.withColumn("district_name", standard_district(F.col("district_raw"), F.col("city_name")))
    return df.select(
        "restaurant_id", "restaurant_name", "latitude", "longitude", "address",
        to_number("restaurant_rating").alias("restaurant_rating"),
        to_count("review_count").alias("review_count"),
        "city_name", "district_name", "platform_id", ORD)


def clean_secondary_restaurants(raw: DataFrame) -> DataFrame:
    """Platform B listings with city and district ids from the names in the feed."""
    df = secondary_listings(raw)
    # One row per distinct place name, which adaptive execution broadcasts while they are few.
    places = secondary_place_ids(df)
    cities = places.where("kind = 'city'").select(F.col("name").alias("city_name"), F.col("id").alias("city_id"))
    districts = places.where("kind = 'district'").select(F.col("name").alias("district_key"), F.col("id").alias("district_id"))
    df = (df.join(cities, "city_name", "left")
          .withColumn("district_key", F.lower("district_name"))
          .join(districts, "district_key", "left"))
    return df.select(*SECONDARY_RESTAURANT_COLUMNS, ORD)


def _clean_reviews(raw: DataFrame, user_prefix: str, time_expr: Column) -> DataFrame:
    df = raw.select(
        F.col("rating_id").cast("string").alias("rating_id"),
        F.col("restaurant_id"),
        namespace_id(user_prefix, F.col("user_id").cast("string")).alias("user_id"),
        "user_name", "platform_id",
        to_number("rating").alias("rating"),
        "review_text",
        time_expr.alias("review_time"),
        ORD)
    return df.withColumn("review_date", review_date(F.col("review_time"))).select(*REVIEW_COLUMNS, ORD)


def clean_primary_reviews(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Platform A reviews: `BU_` user ids, numeric ratings, dd/mm/yyyy review times."""
    return _clean_reviews(raw, R.PRIMARY_USER_PREFIX, primary_review_time(F.col("review_time"), as_of))


def clean_secondary_reviews(raw: DataFrame) -> DataFrame:
    """Platform B reviews: `FU_` user ids, numeric ratings, review times normalised with
    unparseable text kept."""
    return _clean_reviews(raw, R.SECONDARY_USER_PREFIX, secondary_review_time(F.col("review_time")))


def recovered_dates(raw_a: DataFrame, raw_b: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reviews that cleaning leaves undated though they have a time, with the free-form date that it may hold."""
    def undated(platform: str, raw: DataFrame, time: Column, month_first: bool) -> DataFrame:
        return raw.where(F.col("review_time").isNotNull() & review_date(time).isNull()).select(
            F.lit(platform).alias("platform"), "rating_id", "review_time",
            free_form_date(F.col("review_time"), month_first).alias("recovered_date"))

    return undated("A", raw_a, primary_review_time(F.col("review_time"), as_of), False).unionByName(
        undated("B", raw_b, secondary_review_time(F.col("review_time")), True))


def clean_primary_dishes(raw: DataFrame) -> DataFrame:
    """Platform A menu items: ids as text, numeric price."""
    return raw.select("dish_id", "item_name", "restaurant_id", "category_id", "category_name",
                      to_number("price").alias("price"), ORD)


def clean_secondary_dishes(raw: DataFrame) -> DataFrame:
    """Platform B menu items in platform A's layout, tagged with platform code `1`."""
    renamed = conform_columns(
        raw, ["restaurant_id", "dish_type_id", "dish_type_name", "dish_id", "dish_name", "price"],
        rename={"dish_type_id": "category_id", "dish_type_name": "category_name", "dish_name": "item_name"},
        constants={"platform_id": "1"})
    return renamed.withColumn("price", to_number("price"))


# DuckDB statements stating what the dish cleaners return, over the raw feeds registered
# as views under their names; tests compare them with the Spark results.
NUMBER_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), "
    "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS DOUBLE) END")

PRIMARY_DISHES_CLEANED_SQL = (
    "SELECT dish_id, item_name, restaurant_id, category_id, category_name, "
    + NUMBER_SQL.format(c="price") + " AS price FROM a_dishes")

SECONDARY_DISHES_CLEANED_SQL = (
    "SELECT restaurant_id, dish_type_id AS category_id, dish_type_name AS category_name, dish_id, "
    "dish_name AS item_name, " + NUMBER_SQL.format(c="price") + " AS price, '1' AS platform_id FROM b_dishes")
