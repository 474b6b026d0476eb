"""Descriptive queries over the integrated model, plus data-quality reports on the feeds.

Group-bys aggregate partially on the map side before shuffling, so a group holding a
third of all rows (the Unknown food type, one very popular restaurant) costs one
partial row per map task. Dimension joins (city, district, food type) are planned by
AQE, which broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.functions.dates import primary_review_time, review_date, secondary_review_time
from feedlink.functions.values import ends_with_float_suffix, is_number
from feedlink.operators.integrity import distinct_row_count, key_repetition
from feedlink.operators.linkage import common_values
from feedlink.operators.relational import count_rows_if, drop_referenced, keep_first, rank_top, union_all
from feedlink.operators.stats import box_stats, suppress_dominant
from feedlink.plans import rules as R
from feedlink.plans.constraints import user_reference_check
from feedlink.plans.model import RestaurantModel
from feedlink.sources.tables import ORD

TOP_K = 10
SAMPLE_SIZE = 5


def _rating_groups(restaurants: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    return restaurants.select(key, "restaurant_rating").join(dim.select(key, name), key)


def city_stats(m: RestaurantModel, restaurants: DataFrame | None = None) -> DataFrame:
    """Restaurant count and mean rating (unscaled, nulls skipped) per city."""
    restaurants = restaurants if restaurants is not None else m.final_restaurants
    joined = _rating_groups(restaurants, m.city, "city_id", "city_name")
    return joined.groupBy("city_name").agg(F.count(F.lit(1)).cast("long").alias("restaurant_count"),
                                           F.avg("restaurant_rating").alias("mean_rating"))


def city_stats_deduplicated(m: RestaurantModel) -> DataFrame:
    """As city_stats, with B listings that duplicate an A listing left out."""
    kept = drop_referenced(m.final_restaurants, m.mapping, "restaurant_id", "secondary_id")
    return city_stats(m, kept)


def district_counts(m: RestaurantModel) -> DataFrame:
    joined = _rating_groups(m.final_restaurants, m.districts, "district_id", "district_name")
    return joined.groupBy("district_name").agg(F.count(F.lit(1)).cast("long").alias("restaurant_count"))


def top_districts_by_count(m: RestaurantModel) -> DataFrame:
    return rank_top(district_counts(m), [F.col("restaurant_count").desc(), F.col("district_name").asc()], TOP_K)


def district_ratings(m: RestaurantModel) -> DataFrame:
    """Mean rating of every district with at least one restaurant; count of rated ones."""
    joined = _rating_groups(m.final_restaurants, m.districts, "district_id", "district_name")
    return joined.groupBy("district_name").agg(F.avg("restaurant_rating").alias("mean_rating"),
                                               F.count("restaurant_rating").cast("long").alias("restaurant_count"))


def _districts_by_rating(m: RestaurantModel, best: bool) -> DataFrame:
    rated = district_ratings(m).where(F.col("mean_rating").isNotNull()).select("district_name", "mean_rating")
    rounded = F.round("mean_rating", 9)
    order = [rounded.desc() if best else rounded.asc(), F.col("district_name").asc()]
    return rank_top(rated, order, TOP_K)


def top_districts_by_rating(m: RestaurantModel) -> DataFrame:
    return _districts_by_rating(m, best=True)


def bottom_districts_by_rating(m: RestaurantModel) -> DataFrame:
    return _districts_by_rating(m, best=False)


def food_type_counts(m: RestaurantModel) -> DataFrame:
    joined = _rating_groups(m.final_restaurants, m.final_food_types, "food_type_id", "food_type_name")
    return (joined.where(F.col("food_type_name").isNotNull()).groupBy("food_type_name")
            .agg(F.count(F.lit(1)).cast("long").alias("restaurant_count")))


def top_food_types(m: RestaurantModel) -> DataFrame:
    """Ten commonest food types; Unknown hidden when it dwarfs (5×) every other type."""
    kept = suppress_dominant(food_type_counts(m), "food_type_name", "restaurant_count", R.UNKNOWN)
    return rank_top(kept, [F.col("restaurant_count").desc(), F.col("food_type_name").asc()], TOP_K)


def dish_price_by_category(m: RestaurantModel) -> DataFrame:
    """Menu prices per dish category of the final Dish table: dishes, restaurants, and
    the minimum, median (linear interpolation) and maximum of non-null prices.

    Prices keep one counter per distinct value inside the exact percentile, which merges
    partially, so a category holding most dishes does not gather them in one task."""
    dishes = m.final_dishes.where(F.col("category_name").isNotNull())
    return (dishes.groupBy("category_name")
            .agg(F.count(F.lit(1)).cast("long").alias("dishes"),
                 F.count_distinct("restaurant_id").cast("long").alias("restaurants"),
                 F.min("price").alias("min_price"),
                 F.percentile("price", 0.5).alias("median_price"),
                 F.max("price").alias("max_price")))


def _labelled_reviews(m: RestaurantModel) -> DataFrame:
    labels = m.accepted_labels.select("rating_id", "label", "rating_label")
    return m.final_reviews.select("rating_id", "rating").join(labels, "rating_id")


def feedback_label_counts(m: RestaurantModel) -> DataFrame:
    return (_labelled_reviews(m).where(F.col("label").isNotNull()).groupBy("label")
            .agg(F.count(F.lit(1)).cast("long").alias("review_count")))


def rating_box_stats_by_food_type(m: RestaurantModel) -> DataFrame:
    joined = _rating_groups(m.final_restaurants, m.final_food_types, "food_type_id", "food_type_name")
    return box_stats(joined.where(F.col("food_type_name").isNotNull()), "food_type_name", "restaurant_rating")


def approx_rating_quantiles_by_food_type(m: RestaurantModel, accuracy: int = 10000) -> DataFrame:
    """Quartiles per food type from a mergeable quantile sketch (rank error 1/accuracy)."""
    joined = _rating_groups(m.final_restaurants, m.final_food_types, "food_type_id", "food_type_name")
    rated = joined.where(F.col("food_type_name").isNotNull() & F.col("restaurant_rating").isNotNull())
    q = F.percentile_approx("restaurant_rating", [0.25, 0.5, 0.75], accuracy)
    out = rated.groupBy("food_type_name").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select("food_type_name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def review_count_vs_rating(m: RestaurantModel) -> DataFrame:
    return m.final_restaurants.select("restaurant_id", "review_count", "restaurant_rating")


def restaurant_review_summary(m: RestaurantModel) -> DataFrame:
    """Per final restaurant: reviews, mean review rating and distinct reviewers.

    Two aggregation levels instead of a distinct aggregate (which Spark plans by
    duplicating every review row): first per (restaurant, user) — a restaurant holding a
    large share of all reviews is spread over its users and reduced map-side — then per
    restaurant over those partial rows, whose count is the distinct-reviewer count."""
    per_user = (m.final_reviews.groupBy("restaurant_id", "user_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"),
                     F.count("rating").alias("_rated")))
    per = (per_user.groupBy("restaurant_id")
           .agg(F.sum("_n").cast("long").alias("reviews"),
                F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("mean_review_rating"),
                F.count("user_id").cast("long").alias("distinct_reviewers")))
    rest = m.final_restaurants.select("restaurant_id")
    out = rest.join(per, "restaurant_id", "left")
    return out.select("restaurant_id", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                      "mean_review_rating",
                      F.coalesce("distinct_reviewers", F.lit(0)).cast("long").alias("distinct_reviewers"))


def approx_distinct_reviewers_by_restaurant(m: RestaurantModel, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per restaurant (relative std. error rsd)."""
    return (m.final_reviews.groupBy("restaurant_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_reviewers")))


def monthly_review_volume(m: RestaurantModel) -> DataFrame:
    """Reviews, mean rating and distinct restaurants per platform and month."""
    parts = []
    for platform, name in (("A", "reviews_a_cleaned"), ("B", "reviews_b_cleaned")):
        firsts = keep_first(m.cleaned[name].select("rating_id", "restaurant_id", "rating", "review_date", ORD),
                            ["rating_id"])
        parts.append(firsts.where(F.col("review_date").isNotNull())
                     .select(F.lit(platform).alias("platform"), "restaurant_id", "rating", "review_date"))
    reviews = union_all(parts).withColumn("month", F.trunc("review_date", "month"))
    # Two aggregation levels (per restaurant, then per month) instead of a distinct
    # aggregate, which would duplicate every review row.
    per_restaurant = (reviews.groupBy("platform", "month", "restaurant_id")
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"),
                           F.count("rating").alias("_rated")))
    return (per_restaurant.groupBy("platform", "month")
            .agg(F.sum("_n").cast("long").alias("reviews"),
                 F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("mean_rating"),
                 F.count("restaurant_id").cast("long").alias("distinct_restaurants")))


def rating_gap_by_link(m: RestaurantModel) -> DataFrame:
    first_a = keep_first(m.scoped_a.select("restaurant_id", "restaurant_rating", ORD), ["restaurant_id"])
    first_b = keep_first(m.scoped_b.select("restaurant_id", "restaurant_rating", ORD), ["restaurant_id"])
    out = (m.mapping
           .join(first_a.select(F.col("restaurant_id").alias("primary_id"),
                                F.col("restaurant_rating").alias("primary_rating")), "primary_id", "left")
           .join(first_b.select(F.col("restaurant_id").alias("secondary_id"),
                                F.col("restaurant_rating").alias("secondary_rating")), "secondary_id", "left"))
    return out.select("secondary_id", "primary_id", "rule", "primary_rating", "secondary_rating")


def top_reviewers(m: RestaurantModel) -> DataFrame:
    counts = m.final_reviews.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("reviews"))
    top = rank_top(counts, [F.col("reviews").desc(), F.col("user_id").asc()], TOP_K)
    named = top.join(m.final_users.select("user_id", "user_name"), "user_id", "left")
    return named.select("rank", "user_id", "user_name", "reviews")


def label_rating_agreement(m: RestaurantModel) -> DataFrame:
    joined = _labelled_reviews(m).where(F.col("label").isNotNull())
    platform = F.when(F.col("rating_id").startswith(R.PRIMARY_REVIEW_PREFIX), F.lit("A")).otherwise(F.lit("B"))
    return (joined.groupBy(platform.alias("platform"), "label")
            .agg(F.count(F.lit(1)).cast("long").alias("label_rows"),
                 F.avg("rating_label").alias("mean_rating_label"),
                 F.avg("rating").alias("mean_review_rating")))


def review_date_parse_coverage(m: RestaurantModel) -> DataFrame:
    """Per platform: rows, missing raw times, times parsed to a date, and the rest.

    The cleaning expressions are evaluated on the raw rows in the same pass, so each
    raw time is compared with its own cleaned date without a join."""
    parts = []
    for platform, raw_name in (("A", "a_reviews"), ("B", "b_reviews")):
        raw_time = F.col("review_time")
        cleaned_time = (primary_review_time(raw_time, m.as_of) if platform == "A"
                        else secondary_review_time(raw_time))
        parsed = review_date(cleaned_time).isNotNull()
        parts.append(m.raw[raw_name].agg(
            F.lit(platform).alias("platform"), F.count(F.lit(1)).cast("long").alias("rows"),
            count_rows_if(raw_time.isNull()).alias("null_time"), count_rows_if(parsed).alias("parsed")))
    out = union_all(parts)
    return out.select("platform", "rows", "null_time", "parsed",
                      (F.col("rows") - F.col("null_time") - F.col("parsed")).alias("unparsed"))


def secondary_city_dictionary(m: RestaurantModel) -> DataFrame:
    b = m.cleaned["restaurants_b_cleaned"]
    return b.groupBy("city_name", "city_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def secondary_district_dictionary(m: RestaurantModel) -> DataFrame:
    b = m.cleaned["restaurants_b_cleaned"]
    return b.groupBy("district_name", "district_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def primary_district_dictionary(m: RestaurantModel) -> DataFrame:
    a = m.cleaned["restaurants_a_cleaned"]
    return a.select("district_name", "district_id").distinct().orderBy("district_id", "district_name")


# Raw text id columns profiled for artefacts, per feed.
ID_COLUMNS = [
    ("a_restaurants", "restaurant_id"), ("b_restaurants", "restaurant_id"),
    ("a_restaurant_categories", "restaurant_id"), ("a_restaurant_categories", "merchant_category_id"),
    ("a_dishes", "restaurant_id"), ("a_dishes", "dish_id"), ("a_dishes", "category_id"),
    ("b_dishes", "restaurant_id"), ("b_dishes", "dish_id"), ("b_dishes", "dish_type_id"),
    ("a_reviews", "restaurant_id"), ("b_reviews", "restaurant_id"),
]


def id_artifact_counts(m: RestaurantModel) -> DataFrame:
    """Per raw id column: rows, `.0` artefacts, non-numeric values, empties and nulls."""
    parts = []
    for table in dict.fromkeys(t for t, _ in ID_COLUMNS):
        cols = [c for t, c in ID_COLUMNS if t == table]
        df = m.raw[table]
        aggs = [F.count(F.lit(1)).cast("long").alias("_rows")]
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs += [count_rows_if(ends_with_float_suffix(v)).alias(f"_f{i}"),
                     count_rows_if(v.isNotNull() & ~is_number(v)).alias(f"_n{i}"),
                     count_rows_if(v == "").alias(f"_e{i}"),
                     count_rows_if(v.isNull()).alias(f"_z{i}")]
        one = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("float_suffix"),
                                            F.col(f"_n{i}").alias("non_numeric"), F.col(f"_e{i}").alias("empty"),
                                            F.col(f"_z{i}").alias("null_count"))
                                   for i, c in enumerate(cols)]))
        parts.append(one.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), rows.alias("_c"))
                     .select("table_name", "_c.column_name", "rows", "_c.float_suffix", "_c.non_numeric",
                             "_c.empty", "_c.null_count"))
    return union_all(parts)


# Natural key of each raw feed.
NATURAL_KEYS = {
    "a_restaurants": "restaurant_id", "b_restaurants": "restaurant_id",
    "a_restaurant_categories": "restaurant_id", "a_dishes": "dish_id", "b_dishes": "dish_id",
    "a_reviews": "rating_id", "b_reviews": "rating_id", "a_sentiment": "feedback_id",
    "b_sentiment": "feedback_id",
}


def raw_duplicate_profile(m: RestaurantModel) -> DataFrame:
    parts = []
    for table, key in NATURAL_KEYS.items():
        df = m.raw[table]
        keyed = key_repetition(df.select(key), [key]).select(
            F.lit(table).alias("table_name"), "rows", "distinct_keys", "repeated_keys", "surplus_rows",
            F.lit(None).cast("long").alias("_distinct_rows"))
        whole = distinct_row_count(df).select(
            F.lit(table).alias("table_name"), *[F.lit(None).cast("long").alias(c) for c in
                                                ["rows", "distinct_keys", "repeated_keys", "surplus_rows"]],
            F.col("distinct_rows").alias("_distinct_rows"))
        parts += [keyed, whole]
    merged = union_all(parts).groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ["rows", "distinct_keys", "repeated_keys", "surplus_rows", "_distinct_rows"]])
    return merged.select("table_name", "rows", "distinct_keys", "repeated_keys", "surplus_rows",
                         (F.col("rows") - F.col("_distinct_rows")).alias("exact_duplicate_rows"))


def linkage_summary(m: RestaurantModel) -> DataFrame:
    keys_a, keys_b = m.scoped_a, m.scoped_b
    parts = [
        common_values(keys_a, keys_b, "std_address").agg(F.count(F.lit(1)).cast("long").alias("v"))
        .select(F.lit("common_addresses").alias("k"), "v"),
        common_values(keys_a, keys_b, "std_name").agg(F.count(F.lit(1)).cast("long").alias("v"))
        .select(F.lit("common_names").alias("k"), "v"),
        m.mapping.groupBy(F.col("rule").alias("k")).agg(F.count(F.lit(1)).cast("long").alias("v")),
    ]
    u = union_all(parts)
    def pick(k):
        return F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("long")
    out = u.agg(pick("common_addresses").alias("common_addresses"), pick("common_names").alias("common_names"),
                pick("address").alias("address_links"), pick("name").alias("name_links"))
    return out.select("common_addresses", "common_names",
                      (F.col("address_links") + F.col("name_links")).alias("links"), "address_links", "name_links")


def violation_samples(m: RestaurantModel, merged_dishes: DataFrame) -> DataFrame:
    """Up to five examples per reported data problem, as (check, position, sample)."""
    def first_five(df: DataFrame, check: str, order) -> DataFrame:
        top = rank_top(df, order, SAMPLE_SIZE, "position")
        return top.select(F.lit(check).alias("check"), "position", F.col("sample"))
    bad_rest = m.raw["a_dishes"].where(~is_number("restaurant_id")).select(F.col("dish_id").alias("sample"), ORD)
    float_ids = merged_dishes.where(ends_with_float_suffix("dish_id")).select(F.col("dish_id").alias("sample"), ORD)
    missing = (user_reference_check(m.final_reviews, m.final_users).where(F.col("status") == "missing")
               .select(F.col("user_id").alias("sample")))
    return union_all([first_five(bad_rest, "non_numeric_dish_restaurant", [F.col(ORD)]),
                      first_five(float_ids, "float_suffix_dish_id", [F.col(ORD)]),
                      first_five(missing, "missing_user", [F.col("sample")])])



# DuckDB statements stating the two raw-feed profiles; tests compare them with Spark.
def _raw_duplicate_profile_sql() -> str:
    parts = []
    for table, key in NATURAL_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, count(*)::BIGINT AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))::BIGINT AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1))::BIGINT "
            f"AS repeated_keys, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})))::BIGINT AS surplus_rows, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS exact_duplicate_rows "
            f"FROM {table}")
    return " UNION ALL ".join(parts)


def _id_artifact_counts_sql() -> str:
    number = ("regexp_matches(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), "
              "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')")
    parts = []
    for table, col in ID_COLUMNS:
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE suffix({col}, '.0'))::BIGINT AS float_suffix, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT {number.format(c=col)})::BIGINT AS non_numeric, "
            f"count(*) FILTER (WHERE {col} = '')::BIGINT AS empty, "
            f"count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS null_count FROM {table}")
    return " UNION ALL ".join(parts)


RAW_DUPLICATE_PROFILE_SQL = _raw_duplicate_profile_sql()
ID_ARTIFACT_COUNTS_SQL = _id_artifact_counts_sql()
