"""Queries over the test tables: DuckDB statements, invariants, streaming against batch."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlink.plans import analytics, catalog, cleaning, integration, merge
from feedlink.plans.model import RestaurantModel
from feedlink.sources.tables import RAW_SCHEMAS, public
from feedlink.streaming import reviews as S

REFERENCE_SQL = {
    "clean_primary_dishes": cleaning.PRIMARY_DISHES_CLEANED_SQL,
    "clean_secondary_dishes": cleaning.SECONDARY_DISHES_CLEANED_SQL,
    "merge_dishes_simple": merge.MERGED_DISHES_SQL,
    "fix_dish_ids": merge.DISH_IDS_FIXED_SQL,
    "raw_duplicate_profile": analytics.RAW_DUPLICATE_PROFILE_SQL,
    "id_artifact_counts": analytics.ID_ARTIFACT_COUNTS_SQL,
    "build_food_types": integration.FOOD_TYPES_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    return v


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')")
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(catalog, name)(spark, root).collect()]
    assert _multiset(got) == _multiset(want)


@pytest.fixture(scope="module")
def model(spark, odd):
    return RestaurantModel.from_feeds(spark, odd)


def test_final_keys_are_unique_and_complete(model):
    for df, key in [(model.final_restaurants, "restaurant_id"), (model.final_reviews, "rating_id"),
                    (model.final_users, "user_id"), (model.unique_dishes, "dish_id"),
                    (model.final_food_types, "food_type_id"), (model.final_platform_ratings, "unique_id")]:
        assert df.groupBy(key).count().where("count > 1").count() == 0
    pub = public(model.final_reviews)
    assert pub.dropna().count() == pub.count()


def test_partitions_of_results(model):
    labels = model.labels.count()
    assert model.accepted_labels.count() + model.rejected_labels.count() == labels
    assert model.final_dishes.count() + model.orphan_dishes.count() == model.unique_dishes.count()
    ids = [r[0] for r in model.final_dishes.select("dish_id").collect()]
    assert not any(i.endswith(".0") for i in ids)


def test_remap_is_complete_and_idempotent(spark, model):
    from feedlink.operators.relational import remap_key
    from feedlink.plans import constraints as K
    assert K.residual_mapped_keys(model.dishes, model.reviews, model.mapping).count() == 0
    again = remap_key(model.reviews, "restaurant_id", model.mapping, "secondary_id", "primary_id")
    assert again.count() == model.reviews.count()
    assert again.exceptAll(model.reviews).count() == 0


def test_same_result_for_any_partitioning(spark, odd):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        m = RestaurantModel.from_feeds(spark, odd)
        results.append({
            "restaurants": _multiset(public(m.final_restaurants).collect()),
            "users": _multiset(public(m.final_users).collect()),
            "temp": _multiset(public(m.platform_ratings).collect()),
            "mapping": _multiset(m.mapping.collect()),
        })
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_renumbered_labels_are_contiguous(spark, small):
    df = catalog.renumber_feedback_labels(spark, small)
    ids = sorted(r[0] for r in df.select("feedback_label_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) == catalog.build_feedback_labels(spark, small).count()


def test_approximate_queries_within_bounds(spark, small):
    exact = {r["restaurant_id"]: r["distinct_reviewers"] for r in catalog.restaurant_review_summary(spark, small).collect()}
    approx = {r["restaurant_id"]: r["approx_reviewers"]
              for r in catalog.approx_distinct_reviewers_by_restaurant(spark, small).collect()}
    for rid, n in exact.items():
        if rid in approx:
            assert abs(approx[rid] - n) <= max(2, 0.1 * n)
    qs = catalog.approx_rating_quantiles_by_food_type(spark, small).collect()
    box = {r["food_type_name"]: r["n"] for r in catalog.rating_box_stats_by_food_type(spark, small).collect()}
    assert {r["food_type_name"]: r["n"] for r in qs} == box
    assert all(r["q1"] <= r["median"] <= r["q3"] for r in qs)


def test_streams_equal_batch(spark, odd, tmp_path):
    m = RestaurantModel.from_feeds(spark, odd)
    mapping = m.mapping.checkpoint(eager=True)
    folders = S.StreamFolders(str(tmp_path / "streams"))
    # Split each review feed into three files so it arrives over several micro-batches.
    feeds = {}
    for source, feed in S.SOURCES.items():
        raw = spark.read.parquet(f"{odd}/{feed}.parquet")
        path = str(tmp_path / feed)
        with_index = raw.withColumn("_i", F.monotonically_increasing_id())
        for part in range(3):
            chunk = with_index.where(F.col("_i") % 3 == part).drop("_i").coalesce(1)
            chunk.write.mode("overwrite").parquet(f"{path}/part={part}")
        feeds[source] = path
    for source in S.SOURCES:
        S.ingest_reviews(spark, feeds[source] + "/*", source, mapping, folders, files_per_batch=1)
    streamed = S.review_table(spark, folders)
    assert streamed.groupBy("rating_id").count().where("count > 1").count() == 0
    assert streamed.count() == m.final_reviews.count()
    for source in S.SOURCES:
        S.count_reviews(spark, feeds[source] + "/*", source, mapping, folders, files_per_batch=1)
    counts = {r["restaurant_id"]: r["reviews"] for r in S.review_counts(spark, folders).collect()}
    exact = {r["restaurant_id"]: r["n"] for r in m.reviews.where(F.col("restaurant_id").isNotNull())
             .groupBy("restaurant_id").agg(F.count_distinct("rating_id").alias("n")).collect()}
    assert counts == exact


def test_stream_review_ingest_matches_final_reviews(spark, small):
    from pyspark.sql import DataFrame
    streamed: DataFrame = S.stream_review_ingest_query(spark, small)
    batch = catalog.final_reviews(spark, small)
    assert _multiset(streamed.collect()) == _multiset(batch.collect())


def test_label_split_stream(spark, small):
    out = S.stream_feedback_label_split_query(spark, small)
    accepted = out.where("accepted").drop("accepted")
    assert _multiset(accepted.collect()) == _multiset(catalog.build_feedback_labels(spark, small).collect())
    rejected = out.where("NOT accepted").drop("accepted")
    assert _multiset(rejected.collect()) == _multiset(catalog.rejected_feedback_labels(spark, small).collect())


def test_entity_clusters_cover_every_id(spark, small):
    clusters = catalog_clusters(spark, small)
    ids = public(RestaurantModel.from_feeds(spark, small).linkage_keys).select("restaurant_id").distinct().count()
    assert clusters.count() == ids
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("n"), F.max("cluster_size").alias("s"))
    assert sizes.where("n != s").count() == 0


def catalog_clusters(spark, root):
    from feedlink.plans.clusters import restaurant_entity_clusters
    return restaurant_entity_clusters(spark, root)


def test_review_stream_survives_restart(spark, odd, tmp_path):
    """Part of the feed arrives, the query stops, the rest arrives, the query restarts from
    its checkpoint: the result equals the batch Review table, with no id twice."""
    m = RestaurantModel.from_feeds(spark, odd)
    mapping = m.mapping.checkpoint(eager=True)
    folders = S.StreamFolders(str(tmp_path / "restart"))
    for source, feed in S.SOURCES.items():
        raw = spark.read.parquet(f"{odd}/{feed}.parquet").withColumn("_i", F.monotonically_increasing_id())
        path = str(tmp_path / f"in_{feed}")
        first_half = raw.where(F.col("_i") % 2 == 0).drop("_i").coalesce(1)
        second_half = raw.where(F.col("_i") % 2 == 1).drop("_i").coalesce(1)
        first_half.write.parquet(f"{path}/part=0")
        S.ingest_reviews(spark, path + "/*", source, mapping, folders, files_per_batch=1)
        second_half.write.parquet(f"{path}/part=1")
        S.ingest_reviews(spark, path + "/*", source, mapping, folders, files_per_batch=1)
        S.ingest_reviews(spark, path + "/*", source, mapping, folders, files_per_batch=1)
        state = spark.read.format("statestore").load(folders.checkpoint(f"review_{source}"))
        assert state.count() > 0 and "feedback" not in state.schema.simpleString()  # ids and places, no texts
    streamed = S.review_table(spark, folders)
    assert streamed.groupBy("rating_id").count().where("count > 1").count() == 0
    want = public(m.final_reviews).select("rating_id")
    assert _multiset(streamed.select("rating_id").collect()) == _multiset(want.collect())


def test_staged_run_writes_the_final_tables(spark, small, tmp_path):
    """Every table written by the seven-stage CSV run equals the in-memory query result."""
    from feedlink.plans import jobs
    cleaned, out = str(tmp_path / "cleaned"), str(tmp_path / "run")
    jobs.clean_source_feeds(spark, small, cleaned)
    counts = {r["table_name"]: r["row_count"] for r in jobs.run_integration(spark, cleaned, small, out).collect()}
    assert not os.path.exists(f"{out}/stage1/Review") and os.path.exists(f"{out}/final/Review")
    assert not os.path.exists(f"{out}/final/_rows/Review")  # final review texts are written once
    m = RestaurantModel.from_feeds(spark, small)
    expected = m.final_tables()
    assert set(counts) == set(expected)
    written = jobs.read_tables(spark, f"{out}/final", list(expected))
    for name, df in expected.items():
        got = _multiset(public(written[name]).collect())
        assert got == _multiset(public(df).collect()), name
        assert counts[name] == len(got)


def test_dish_price_by_category_against_pandas(spark, odd):
    import numpy as np
    m = RestaurantModel.from_feeds(spark, odd)
    dishes = public(m.final_dishes).toPandas()
    dishes = dishes[dishes["category_name"].notna()]
    got = {r["category_name"]: r for r in catalog.dish_price_by_category(spark, odd).collect()}
    assert set(got) == set(dishes["category_name"])
    for name, group in dishes.groupby("category_name"):
        r = got[name]
        prices = group["price"].dropna().to_numpy()
        assert r["dishes"] == len(group) and r["restaurants"] == group["restaurant_id"].nunique()
        assert np.isclose(r["median_price"], np.percentile(prices, 50))
        assert r["min_price"] == prices.min() and r["max_price"] == prices.max()


def test_learned_jobs_beat_naive_baselines(spark, odd):
    """Held-out accuracy above the majority label; held-out MAE below the training mean's."""
    from feedlink.plans import learning as L
    m = RestaurantModel.from_feeds(spark, odd)
    predicted = L.sentiment_label_classifier(m)
    examples = L.labelled_examples(m, "label")
    majority = (examples.where(~L.held_out()).groupBy("label").count()
                .orderBy(F.desc("count"), "label").first()["label"])
    scores = predicted.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
                           F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("base")).first()
    assert predicted.count() == examples.where(L.held_out()).count()
    assert scores["acc"] > scores["base"]
    regressed = L.re_rating_regressor(m)
    train_mean = L.labelled_examples(m, "rating_label").where(~L.held_out()).agg(F.avg("rating_label")).first()[0]
    errors = regressed.agg(F.avg(F.abs(F.col("predicted") - F.col("rating_label"))).alias("mae"),
                           F.avg(F.abs(F.lit(train_mean) - F.col("rating_label"))).alias("base")).first()
    assert errors["mae"] < errors["base"]


def test_fitting_reads_each_text_once(spark):
    from feedlink.plans import learning as L
    read = spark.sparkContext.accumulator(0)

    def text(number):
        read.add(1)
        return f"good food {number % 3}"  # made up for the test

    train = spark.range(30).select(F.concat(F.lit("BR_"), "id").alias("rating_id"), F.udf(text)("id").alias("feedback"),
                                   (F.col("id") % 5 + 1.0).alias("rating"), (F.col("id") % 3 + 1.0).alias("rating_label"))
    model = L.train_score_regressor(train)
    assert read.value == 30
    assert model.transform(train).where("predicted IS NOT NULL").count() == 30


def test_written_label_tables_match_batch(spark, odd, tmp_path):
    """Half of the reviews come before the labels and half after; whole rows of both tables are compared."""
    model, folders = RestaurantModel.from_feeds(spark, odd), S.StreamFolders(str(tmp_path))
    S.ingest_reviews(spark, f"{odd}/a_reviews.parquet", "A", model.mapping, folders)
    for source, feed in S.LABEL_SOURCES.items():
        S.store_labels(spark, f"{odd}/{feed}.parquet", source, folders)
    S.write_label_tables(spark, folders)
    assert not spark.read.parquet(folders.accepted_table).where("rating_id LIKE 'FR%'").count()
    S.ingest_reviews(spark, f"{odd}/b_reviews.parquet", "B", model.mapping, folders)
    S.write_label_tables(spark, folders)
    for path, want in ((folders.accepted_table, model.accepted_labels), (folders.rejected_table, model.rejected_labels)):
        got = spark.read.parquet(path).select(*S.LABEL_COLUMNS)
        assert _multiset(got.collect()) == _multiset(want.select(*S.LABEL_COLUMNS).collect())
