"""Row order across part files, ids that are no numbers, and dictionaries in id order."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlink.functions.values import to_integral
from feedlink.operators.relational import keep_first
from feedlink.plans import catalog
from feedlink.plans import integration
from feedlink.sources.csv import read_csv
from feedlink.sources.stored import load_table, save_table
from feedlink.sources.tables import ORD, public, read_parquet
from tests.helpers import ordered


def test_first_row_past_99999_part_files(spark, tmp_path):
    for number, name in ((99999, "first"), (100000, "second")):
        part = spark.createDataFrame([(1, name)], "id long, name string").toPandas()
        part.to_parquet(tmp_path / f"part-{number}-x.parquet")
    rows = keep_first(read_parquet(spark, str(tmp_path)), ["id"]).collect()
    assert [r["name"] for r in rows] == ["first"]


def test_folders_come_before_part_numbers(spark, tmp_path):
    for folder, number, name in (("split=1", 100000, "first"), ("split=2", 99999, "second")):
        (tmp_path / folder).mkdir()
        part = spark.createDataFrame([(1, name)], "id long, name string").toPandas()
        part.to_parquet(tmp_path / folder / f"part-{number}-x.parquet")
    rows = keep_first(read_parquet(spark, str(tmp_path)), ["id"]).collect()
    assert [r["name"] for r in rows] == ["first"]


def test_stored_rows_keep_their_order_however_they_are_split(spark, tmp_path):
    rows = [(i % 500, f"text {i}\nline", None if i % 7 else "") for i in range(4000)]
    table = ordered(spark, rows, "id long, text string, note string")
    assert save_table(table.repartition(7, "text"), str(tmp_path), "t") == 4000
    back = load_table(spark, str(tmp_path), "t", public(table).schema)
    first = keep_first(back, ["id"]).collect()
    assert {(r["id"], r["text"], r["note"]) for r in first} == set(rows[:500])
    as_csv = read_csv(spark, f"{tmp_path}/t", public(table).schema, with_order=False)
    assert sorted(map(repr, map(tuple, as_csv.collect()))) == sorted(map(repr, rows))


def test_tables_between_steps_are_stored_once(spark, tmp_path):
    table = ordered(spark, [(1, "a"), (2, "b"), (1, "c")], "id long, text string")
    assert save_table(table, str(tmp_path), "t", as_csv=False) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["_rows"]
    assert {tuple(r) for r in public(keep_first(load_table(spark, str(tmp_path), "t", table.schema), ["id"])).collect()} == {(1, "a"), (2, "b")}


def test_integral_values_are_truncated(spark):
    df = spark.createDataFrame([("12.9999999",), ("-3.9",), ("5.0",), ("9007199254740993",), ("x",)], "v string")
    assert [r[0] for r in df.select(to_integral("v")).collect()] == [12, -3, 5, 9007199254740993, None]


def test_platform_ratings_keep_listings_without_id(spark):
    columns = "restaurant_id string, restaurant_rating double"
    a = ordered(spark, [("B_1", 4.0), (None, 3.0)], columns)
    b = ordered(spark, [("F_1", 8.0)], columns, src=1)
    mapping = spark.createDataFrame([], "primary_id string, secondary_id string")
    restaurants = a.unionByName(b).withColumn(ORD, F.struct(F.col(ORD).alias("row"), F.lit(0).alias("cat")))
    rows = integration.build_platform_ratings(restaurants, a, b, mapping).collect()
    assert len({r["platform_id"] for r in rows if r["restaurant_rating"] < 5}) == 1
    assert sorted(r["restaurant_rating"] for r in rows) == [3.0, 4.0, 8.0]


def test_districts_in_id_order(spark, odd):
    ids = [r["district_id"] for r in catalog.primary_district_dictionary(spark, odd).collect()]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0)) and len(ids) > 1
