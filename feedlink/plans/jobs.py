"""Whole jobs: cleaning, integration (stages one to seven), CSV round trip.

Every result is written as headed UTF-8 CSV. Tables that a later stage reads are stored as typed
rows with their order (``feedlink.sources.stored``), those that no one else needs only so. Thus no stage sorts a table or parses
CSV. Rows are counted while they are written. The seven-stage run records a marker per finished
stage, with the row counts of its final tables; a restarted run skips finished stages and
overwrites every output of the stage that was interrupted, so nothing is appended twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.functions.dates import DEFAULT_AS_OF
from feedlink.functions.values import ends_with_float_suffix
from feedlink.operators.integrity import reference_counts
from feedlink.operators.relational import (count_rows_if, drop_incomplete, drop_later_copies, rank_top, remap_key,
                                           split_by_missing_keys, union_all)
from feedlink.plans import constraints as K
from feedlink.plans.integration import (feedback_labels, link_restaurants, primary_dishes, primary_reviews, refused_ids,
                                        require_integer_ids)
from feedlink.plans.merge import (fix_dish_ids, merge_dishes, merge_restaurants, merge_reviews, platform_ratings,
                                  platforms, users_first_seen)
from feedlink.plans.rules import PRIMARY_KEYS
from feedlink.plans.model import CLEANED_NAMES, RestaurantModel, clean_feeds, read_raw_feeds
from feedlink.session import materialize, scratch_dir
from feedlink.sources.csv import read_catalog, read_csv, read_exported_csv, write_csv
from feedlink.sources.files import folder_bytes, path_exists, read_note, write_note
from feedlink.sources.stored import has_rows, load_table, save_table
from feedlink.sources.tables import CLEANED_RANK, CLEANED_SCHEMAS, FEED_RANK, ORD, RAW_SCHEMAS, public, read_feed

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Tables written by the integration stages.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "City": _schema(("city_id", L), ("city_name", S)),
    "Platform": _schema(("platform_id", L), ("platform_name", S)),
    "Food_type": _schema(("food_type_id", L), ("food_type_name", S)),
    "District": _schema(("district_id", L), ("district_name", S)),
    "Restaurant": _schema(("restaurant_id", S), ("restaurant_name", S), ("latitude", D), ("longitude", D),
                          ("address", S), ("restaurant_rating", D), ("review_count", L), ("city_id", L),
                          ("district_id", L), ("food_type_id", L)),
    "Dish": _schema(("dish_id", S), ("item_name", S), ("restaurant_id", S), ("category_id", S),
                    ("category_name", S), ("price", D)),
    "Review": _schema(("rating_id", S), ("restaurant_id", S), ("user_id", S), ("rating", D), ("feedback", S),
                      ("review_time", S)),
    "User": _schema(("user_id", S), ("user_name", S), ("platform_id", L)),
    "Temp": _schema(("unique_id", L), ("restaurant_id", S), ("platform_id", L), ("restaurant_rating", D)),
    "duplicate_restaurant_mapping": _schema(("secondary_id", S), ("primary_id", S), ("rule", S)),
    "flagged_b_restaurants": _schema(
        ("restaurant_id", S), ("original_id", S), ("restaurant_name", S), ("address", S), ("city_name", S),
        ("district_name", S), ("restaurant_rating", D), ("review_count", L), ("std_address", S),
        ("std_name", S), ("is_duplicate", B), ("primary_equivalent", S)),
    "Feedback_label": _schema(("feedback_label_id", L), ("label", S), ("rating_label", D), ("rating_id", S)),
    "rejected_feedback_label": _schema(("feedback_label_id", L), ("label", S), ("rating_label", D),
                                       ("rating_id", S)),
    "Review_keys": _schema(("rating_id", S), ("restaurant_id", S), ("user_id", S)),
}
KEYED_TABLES = ["City", "Platform", "Food_type", "District", "Restaurant", "Dish", "Review", "User", "Temp"]
LARGE_TABLES = ["Dish", "Review", "User"]
SIDE_OUTPUTS = ["duplicate_restaurant_mapping", "flagged_b_restaurants"]
FINAL_TABLES = ["City", "Platform", "District", "Food_type", "Restaurant", "Dish", "Review", "User", "Temp",
                "Feedback_label", "rejected_feedback_label", "duplicate_restaurant_mapping",
                "flagged_b_restaurants"]


def row_counts(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def read_cleaned(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name, CLEANED_SCHEMAS[name], CLEANED_RANK[name]) for name in CLEANED_NAMES}


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name, TABLE_SCHEMAS[name]) for name in names}


# ---- cleaning job ---------------------------------------------------------------------
CLEANED_FEEDS = ["a_restaurants", "b_restaurants", "a_reviews", "b_reviews", "a_dishes", "b_dishes"]


def clean_source_feeds(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                       as_csv: bool = True) -> DataFrame:
    """Read the six raw feeds, write the six cleaned tables, return their row counts.

    Without ``as_csv`` the tables are stored for the integration only."""
    cleaned = clean_feeds(read_raw_feeds(spark, root), as_of)
    return row_counts(spark, {name: save_table(cleaned[name], out_dir, name, as_csv) for name in CLEANED_NAMES})


def clean_exported_feeds(spark: SparkSession, csv_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean the six feeds from headed CSV (``<csv_dir>/<feed>``) and write the six cleaned tables.

    Returns ``table_name``, ``row_count`` and ``null_cells``, the nulls in all columns."""
    raw = {name: read_exported_csv(spark, f"{csv_dir}/{name}", RAW_SCHEMAS[name], FEED_RANK[name])
           for name in CLEANED_FEEDS}
    cleaned = clean_feeds(raw, as_of)
    counts = []
    for name in CLEANED_NAMES:
        save_table(cleaned[name], out_dir, name)
        table = public(load_table(spark, out_dir, name, CLEANED_SCHEMAS[name]))
        nulls = sum((F.col(c).isNull().cast("long") for c in table.columns), F.lit(0).cast("long"))
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"))
                      .select(F.lit(name).alias("table_name"), "row_count", "null_cells"))
    return union_all(counts)


# ---- simple merge -----------------------------------------------------------------------
def merge_sources(spark: SparkSession, cleaned: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write both platforms' cleaned tables as six merged ones, without linkage; return their row counts."""
    restaurants, reviews, dishes = ((cleaned[f"{kind}_a_cleaned"], cleaned[f"{kind}_b_cleaned"])
                                    for kind in ("restaurants", "reviews", "dishes"))
    tables = {
        "platform_table": platforms(spark),
        "restaurants_table": merge_restaurants(*restaurants),
        "temp_table": platform_ratings(*restaurants),
        "dishes_table": merge_dishes(*dishes),
        "users_table": users_first_seen(*reviews),
        "reviews_table": merge_reviews(*reviews),
    }
    return row_counts(spark, {name: write_csv(table, f"{out_dir}/{name}", order_col=None) for name, table in tables.items()})


# ---- stage one ------------------------------------------------------------------------
def build_tables(spark: SparkSession, cleaned_dir: str, categories: DataFrame, out_dir: str,
                 table_dirs: Mapping[str, str] | None = None, strict: bool = False, as_csv: bool = True) -> dict[str, int]:
    """Stage one: link duplicates once, build and write the eleven tables; return their row counts.

    The mapping is written first and read back, so dishes, reviews and Temp reuse one
    materialised linkage instead of recomputing it. ``table_dirs`` sends chosen tables to another
    folder (the final one) instead of ``out_dir``, so no table is copied later; without ``as_csv``,
    only these are written as CSV. With ``strict``,
    nothing is written but a list of refused rows if a restaurant id of a platform A listing or
    review can't become an integer."""
    dirs = table_dirs or {}
    model = RestaurantModel(spark, read_cleaned(spark, cleaned_dir), categories)
    if strict:
        require_integer_ids(refused_ids(model.scoped_a, model.cleaned["reviews_a_cleaned"], model.cleaned["dishes_a_cleaned"]),
                            f"{out_dir}/_reports/refused_ids")

    def save(name: str, table: DataFrame) -> int:
        if name in KEYED_TABLES and ORD not in table.columns:  # dimensions numbered without gaps or repeats
            table = table.withColumn(ORD, F.col(PRIMARY_KEYS[name]))
        return save_table(table, dirs.get(name, out_dir), name, as_csv or name in dirs)

    mapping = "duplicate_restaurant_mapping"
    counts = {mapping: save(mapping, link_restaurants(model.scoped_a, model.scoped_b))}
    model.mapping = load_table(spark, dirs.get(mapping, out_dir), mapping, TABLE_SCHEMAS[mapping])
    counts |= {name: save(name, table) for name, table in model.stage_one().items() if name != mapping}
    write_csv(K.remap_report(model.dishes_before_remap, model.reviews_before_remap, model.mapping),
              f"{out_dir}/_reports/remap_report", order_col=None)
    return counts


def integrate_sources(spark: SparkSession, cleaned_dir: str, categories: DataFrame, out_dir: str,
                      strict: bool = False, as_csv: bool = True) -> DataFrame:
    """Stage one as a job of its own; returns one row per written table with its row count."""
    return row_counts(spark, build_tables(spark, cleaned_dir, categories, out_dir, strict=strict, as_csv=as_csv))


# ---- stage two ------------------------------------------------------------------------
def constrain_tables(spark: SparkSession, stage_one_dir: str, out_dir: str,
                     table_dirs: Mapping[str, str] | None = None, as_csv: bool = True) -> dict[str, int]:
    """Stage two: unknown food type, null drop, keep-first per key, food-type repair.

    Rewrites the nine keyed tables (to ``out_dir``, or the folder ``table_dirs`` names for
    a table; without ``as_csv``, only these as CSV), writes the cleaning report and returns the
    tables' row counts. Rows of the large tables are not moved to find repeated keys. Where Review
    is written as CSV, only its keys are stored as typed rows too (``Review_keys`` in ``out_dir``),
    as the checks that follow need no texts."""
    dirs = table_dirs or {}

    def save(name: str, table: DataFrame) -> int:
        to_csv = as_csv or name in dirs
        if name != "Review" or not to_csv:
            return save_table(table, dirs.get(name, out_dir), name, to_csv)
        save_table(table.select(*TABLE_SCHEMAS["Review_keys"].names), out_dir, "Review_keys", as_csv=False)
        return write_csv(table, f"{dirs.get(name, out_dir)}/{name}", order_col=None)

    tables = read_tables(spark, stage_one_dir, KEYED_TABLES)
    out = {name: drop_later_copies(drop_incomplete(tables[name]), PRIMARY_KEYS[name])
           if name in LARGE_TABLES and has_rows(spark, stage_one_dir, name) else K.complete_unique(tables[name], PRIMARY_KEYS[name])
           for name in KEYED_TABLES if name != "Food_type"}
    out["Food_type"] = K.final_food_types(tables["Food_type"])
    out["Restaurant"] = K.repair_food_types(out["Restaurant"], out["Food_type"])
    counts = {name: save(name, table) for name, table in out.items()}
    profiles = materialize(K.profile_tables(tables, K.name_unknown_food_type(tables["Food_type"])), "profiles")
    for name, report in (("cleaning_report", K.cleaning_report(profiles)), ("null_profile", K.null_report(profiles))):
        write_csv(report, f"{out_dir}/_reports/{name}", order_col=None)
    return counts


def enforce_constraints(spark: SparkSession, stage_one_dir: str, out_dir: str) -> DataFrame:
    """Stage two as a job of its own; returns the cleaning report."""
    constrain_tables(spark, stage_one_dir, out_dir)
    return _cleaning_report(spark, out_dir)


def _cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    schema = _schema(("table_name", S), ("original_rows", L), ("null_dropped", L), ("duplicate_dropped", L),
                     ("final_rows", L), ("repeated_keys", L))
    return read_csv(spark, f"{folder}/_reports/cleaning_report", schema, with_order=False)


# ---- stages one to seven --------------------------------------------------------------
def run_integration(spark: SparkSession, cleaned_dir: str, raw_root: str, out_dir: str,
                    stop_after: int | None = None, strict: bool = False) -> DataFrame:
    """Run (or resume) stages one to seven; return (table_name, row_count) per final table.

    Layout under ``out_dir``: ``stage1``…``stage5`` hold intermediate tables,
    ``final`` every final table (each written once, by the stage that finalises it),
    ``reports`` the reports and ``_done/stageN`` the markers of finished stages.
    ``stop_after`` ends the run after that stage (a planned stop; run again to resume).
    ``strict`` fails the run before it writes a table if a restaurant id can't become an integer.
    """
    final, reports = f"{out_dir}/final", f"{out_dir}/reports"
    s1, s2, s4 = f"{out_dir}/stage1", f"{out_dir}/stage2", f"{out_dir}/stage4"

    def stage1():
        categories = read_feed(spark, raw_root, "a_restaurant_categories")
        counts = build_tables(spark, cleaned_dir, categories, s1, dict.fromkeys(SIDE_OUTPUTS, final), strict, as_csv=False)
        write_csv(read_csv(spark, f"{s1}/_reports/remap_report", _remap_schema(), with_order=False),
                  f"{reports}/remap_report", order_col=None)
        return {name: counts[name] for name in SIDE_OUTPUTS}

    def stage2():
        to_final = [name for name in KEYED_TABLES if name != "Dish"]
        counts = constrain_tables(spark, s1, s2, dict.fromkeys(to_final, final), as_csv=False)
        write_csv(_cleaning_report(spark, s2), f"{reports}/cleaning_report", order_col=None)
        return {name: counts[name] for name in to_final}

    def stage3():
        t = read_tables(spark, s2, ["Dish", "Review_keys"])
        mapping = read_tables(spark, final, ["duplicate_restaurant_mapping"])["duplicate_restaurant_mapping"]
        write_csv(K.residual_mapped_keys(t["Dish"], t["Review_keys"], mapping),
                  f"{reports}/residual_mapped_keys", order_col=None)
        return {}

    def stage4():
        dish = read_tables(spark, s2, ["Dish"])["Dish"]
        changed = dish.agg(count_rows_if(ends_with_float_suffix("dish_id")).alias("dish_ids_changed"),
                           count_rows_if(ends_with_float_suffix("category_id")).alias("category_ids_changed"))
        write_csv(changed, f"{reports}/dish_id_fixes", order_col=None)
        save_table(fix_dish_ids(dish), s4, "Dish", as_csv=False)
        return {}

    def stage5():
        dish = read_tables(spark, s4, ["Dish"])["Dish"]
        restaurants = read_tables(spark, final, ["Restaurant"])["Restaurant"]
        with_restaurant, orphans = split_by_missing_keys(dish, restaurants, "restaurant_id")
        kept = write_csv(with_restaurant, f"{final}/Dish", order_col=None)
        removed = write_csv(orphans, f"{reports}/orphan_dishes", order_col=None)
        write_csv(kept_and_removed_counts(spark, "Dish", kept, removed), f"{reports}/removed_dishes", order_col=None)
        return {"Dish": kept}

    def stage6():
        users, reviews = read_tables(spark, final, ["User"])["User"], read_tables(spark, s2, ["Review_keys"])["Review_keys"]
        write_csv(K.user_reference_check(reviews, users), f"{reports}/user_reference_check", order_col=None)
        write_csv(K.validation_summary(users, reviews), f"{reports}/validation_summary", order_col=None)
        return {}

    def stage7():
        if not all(path_exists(spark, f"{raw_root}/{n}.parquet") for n in ("a_sentiment", "b_sentiment")):
            return {}
        labels = feedback_labels(read_feed(spark, raw_root, "a_sentiment"), read_feed(spark, raw_root, "b_sentiment"))
        accepted, rejected = K.split_labels(public(labels), read_tables(spark, s2, ["Review_keys"])["Review_keys"])
        counts = {name: write_csv(table, f"{final}/{name}", order_col=None)
                  for name, table in (("Feedback_label", accepted), ("rejected_feedback_label", rejected))}
        write_csv(kept_and_removed_counts(spark, "Feedback_label", *counts.values()), f"{reports}/removed_labels", order_col=None)
        return counts

    counts: dict[str, int] = {}
    stages: list[Callable[[], dict[str, int]]] = [stage1, stage2, stage3, stage4, stage5, stage6, stage7]
    for number, stage in enumerate(stages, start=1):
        marker = f"{out_dir}/_done/stage{number}"
        note = read_note(spark, marker) if path_exists(spark, marker) else ""
        if not note:  # a marker cut off while it was written is empty
            note = json.dumps(stage())
            write_note(spark, marker, note)
        counts |= json.loads(note)
        if stop_after is not None and number >= stop_after:
            return row_counts(spark, {})
    write_csv(table_inventory(spark, final, counts), f"{reports}/table_inventory", order_col=None)
    return row_counts(spark, counts)


# ---- jobs on stored tables --------------------------------------------------------------
REPLACEMENTS_SHOWN = 10


def apply_mapping(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Point the stored Dish and Review at the restaurants of the stored duplicate mapping.

    Reads ``Dish``, ``Review`` and ``duplicate_restaurant_mapping`` in ``tables_dir`` and writes
    both tables to ``out_dir``, with the largest replacements of each in ``_reports``. Without a
    stored mapping the tables stay as they are. Returns, per table, its rows, the distinct ids
    replaced, the rows changed and the mapped ids still left."""
    name = "duplicate_restaurant_mapping"
    if path_exists(spark, f"{tables_dir}/{name}"):
        mapping = read_csv(spark, f"{tables_dir}/{name}", TABLE_SCHEMAS[name], with_order=False)
    else:
        mapping = spark.createDataFrame([], TABLE_SCHEMAS[name])
    ids = mapping.select(F.col("secondary_id").alias("restaurant_id"))
    reports, largest = [], []
    for table in ("Dish", "Review"):
        facts = read_csv(spark, f"{tables_dir}/{table}", TABLE_SCHEMAS[table], with_order=False)
        write_csv(remap_key(facts, "restaurant_id", mapping, "secondary_id", "primary_id"), f"{out_dir}/{table}")
        rewritten = read_csv(spark, f"{out_dir}/{table}", TABLE_SCHEMAS[table], with_order=False)
        replaced = facts.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("rows_changed")).join(ids, "restaurant_id")
        largest.append(rank_top(replaced, [F.col("rows_changed").desc(), F.col("restaurant_id")], REPLACEMENTS_SHOWN)
                       .withColumn("fact_table", F.lit(table)))
        before = replaced.agg(F.count(F.lit(1)).alias("ids_replaced"),
                              F.coalesce(F.sum("rows_changed"), F.lit(0)).alias("rows_changed"))
        left = rewritten.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n")).join(
            ids.withColumn("mapped", F.lit(True)), "restaurant_id", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), count_rows_if(F.col("mapped")).alias("ids_left"))
        reports.append(left.join(F.broadcast(before)).select(  # one row each
            F.lit(table).alias("fact_table"), "row_count", "ids_replaced", "rows_changed", "ids_left"))
    write_csv(union_all(largest), f"{out_dir}/_reports/largest_replacements", order_col=None)
    return union_all(reports)


REFERENCES = [
    ("Restaurant", "city_id", "City"), ("Restaurant", "district_id", "District"),
    ("Restaurant", "food_type_id", "Food_type"), ("Dish", "restaurant_id", "Restaurant"),
    ("Review", "restaurant_id", "Restaurant"), ("Review", "user_id", "User"), ("User", "platform_id", "Platform"),
    ("Temp", "restaurant_id", "Restaurant"), ("Temp", "platform_id", "Platform"),
    ("Feedback_label", "rating_id", "Review")]


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys of every reference between the written tables that point nowhere.

    A reference with a table that can't be read has null counts; the others are still checked."""
    tables, _ = read_catalog(spark, folder, {n: TABLE_SCHEMAS[n] for n in [*KEYED_TABLES, "Feedback_label"]})
    rows = []
    for child, column, parent in REFERENCES:
        names = [F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table")]
        if child in tables and parent in tables:
            counts = reference_counts(tables[child], tables[parent], column)
            rows.append(counts.select(*names, F.col("row_count").alias("child_rows"), "orphan_rows", "orphan_keys"))
        else:
            rows.append(spark.range(1).select(*names, *[F.lit(None).cast("long").alias(c) for c in
                                                        ("child_rows", "orphan_rows", "orphan_keys")]))
    return union_all(rows)


def kept_and_removed(name: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: rows of a table, and how many a reference check keeps and removes."""
    return reference_counts(child, parent, key).select(
        F.lit(name).alias("table_name"), F.col("row_count").alias("input_rows"), F.col("matched_rows").alias("kept_rows"),
        (F.col("row_count") - F.col("matched_rows")).alias("removed_rows"))


def kept_and_removed_counts(spark: SparkSession, name: str, kept: int, removed: int) -> DataFrame:
    """As ``kept_and_removed``, from the numbers of rows written to either side."""
    return spark.createDataFrame([(name, kept + removed, kept, removed)],
                                 "table_name string, input_rows bigint, kept_rows bigint, removed_rows bigint")


def _remap_schema() -> T.StructType:
    return _schema(("fact_table", S), ("secondary_id", S), ("primary_id", S), ("rows_affected", L))


def table_inventory(spark: SparkSession, folder: str, counts: Mapping[str, int]) -> DataFrame:
    """Rows, as counted when they were written, and bytes of each CSV table in ``folder``; no table is read."""
    return spark.createDataFrame([(name, rows, folder_bytes(spark, f"{folder}/{name}")) for name, rows in counts.items()],
                                 "table_name string, row_count bigint, bytes bigint")


# ---- queries over a feed folder ---------------------------------------------------------
def clean_source_feeds_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_source_feeds(spark, root, scratch_dir(spark, "cleaned"))


def integrate_sources_query(spark: SparkSession, root: str) -> DataFrame:
    cleaned_dir = scratch_dir(spark, "cleaned")
    clean_source_feeds(spark, root, cleaned_dir, as_csv=False)
    return integrate_sources(spark, cleaned_dir, read_feed(spark, root, "a_restaurant_categories"),
                             scratch_dir(spark, "stage1"))


def enforce_constraints_query(spark: SparkSession, root: str) -> DataFrame:
    cleaned_dir = scratch_dir(spark, "cleaned")
    stage_one = scratch_dir(spark, "stage1")
    clean_source_feeds(spark, root, cleaned_dir, as_csv=False)
    integrate_sources(spark, cleaned_dir, read_feed(spark, root, "a_restaurant_categories"), stage_one, as_csv=False)
    return enforce_constraints(spark, stage_one, scratch_dir(spark, "stage2"))


def integration_end_to_end_query(spark: SparkSession, root: str) -> DataFrame:
    cleaned_dir = scratch_dir(spark, "cleaned")
    clean_source_feeds(spark, root, cleaned_dir, as_csv=False)
    return run_integration(spark, cleaned_dir, root, scratch_dir(spark, "integration"))


def refused_ids_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows that strict integration refuses, written as a report."""
    model = RestaurantModel.from_feeds(spark, root)
    return materialize(refused_ids(model.scoped_a, model.cleaned["reviews_a_cleaned"], model.cleaned["dishes_a_cleaned"]),
                       "refused-ids")


def merge_sources_query(spark: SparkSession, root: str) -> DataFrame:
    return merge_sources(spark, clean_feeds(read_raw_feeds(spark, root)), scratch_dir(spark, "merged"))


def apply_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    """Store Dish and Review under their own restaurants, and the mapping, then apply it."""
    stored, model = scratch_dir(spark, "before-mapping"), RestaurantModel.from_feeds(spark, root)
    write_csv(model.mapping, f"{stored}/duplicate_restaurant_mapping", order_col=None)
    write_csv(union_all([primary_dishes(model.cleaned["dishes_a_cleaned"]), model.dishes_before_remap]),
              f"{stored}/Dish", order_col=None)
    write_csv(union_all([primary_reviews(model.cleaned["reviews_a_cleaned"]), model.reviews_before_remap]),
              f"{stored}/Review", order_col=None)
    return apply_mapping(spark, stored, scratch_dir(spark, "after-mapping"))


def audit_references_query(spark: SparkSession, root: str) -> DataFrame:
    cleaned_dir, out_dir = scratch_dir(spark, "cleaned"), scratch_dir(spark, "integration")
    clean_source_feeds(spark, root, cleaned_dir, as_csv=False)
    run_integration(spark, cleaned_dir, root, out_dir)
    return audit_references(spark, f"{out_dir}/final")


def removed_row_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Dishes and labels that integration keeps and removes, written as a report."""
    model = RestaurantModel.from_feeds(spark, root)
    return materialize(union_all([
        kept_and_removed("Dish", model.unique_dishes, model.final_restaurants, "restaurant_id"),
        kept_and_removed("Feedback_label", model.labels, model.final_reviews, "rating_id")]), "removed-rows")


def csv_export_roundtrip(spark: SparkSession, feed: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write a feed as headed UTF-8 CSV and read it back with its declared schema.

    Empty strings are written like nulls, so they come back null."""
    write_csv(feed, path, keep_empty_strings=False, order_col=None)
    return read_csv(spark, path, schema, with_order=False)


def csv_export_roundtrip_query(spark: SparkSession, root: str) -> DataFrame:
    feed = read_feed(spark, root, "b_reviews")
    return csv_export_roundtrip(spark, feed, RAW_SCHEMAS["b_reviews"], scratch_dir(spark, "b_reviews_csv"))
