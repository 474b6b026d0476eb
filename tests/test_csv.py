"""CSV edge: lossless round trip and per-file encoding fallback."""

from __future__ import annotations

import os
import tempfile

from feedlink.sources.csv import read_csv, read_csv_fallback, write_csv
from feedlink.sources.tables import public
from tests.helpers import ordered

SCHEMA = "id bigint, text string, note string, score double"


def test_round_trip_keeps_values_and_order(spark):
    rows = [
        (1, 'a, "quoted" value', "  padded\t", 1.5),
        (2, "line one\nline two\r\nline three", "\xa0NBSP\xa0", None),
        (3, "Phở bò ngon 👍 — giá hợp lý", "", float("nan")),
        (4, None, "NA", 0.0),
        (5, "None", "N/A", -2.0),
    ]
    df = ordered(spark, rows * 40, SCHEMA)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df.repartition(6), f"{folder}/t")
    back = read_csv(spark, f"{folder}/t", df.drop("_ord").schema)
    got = [tuple(r) for r in public(back.orderBy("_ord")).collect()]
    want = [tuple(r) for r in public(df).collect()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert (g[3] == w[3]) or (g[3] != g[3] and w[3] != w[3])


def test_empty_strings_can_be_written_as_nulls(spark):
    df = spark.createDataFrame([(1, "", "x")], "id bigint, a string, b string")
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, f"{folder}/t", keep_empty_strings=False)
    assert tuple(read_csv(spark, f"{folder}/t", df.schema, with_order=False).first()) == (1, None, "x")


def test_latin1_file_falls_back_whole(spark):
    folder = tempfile.mkdtemp(prefix="enc-")
    os.makedirs(f"{folder}/in")
    with open(f"{folder}/in/utf8.csv", "w", encoding="utf-8") as fh:
        fh.write("restaurant_id,merchant_category_id,merchant_category_name\n1,2,Cơm\n")
    # A made-up Latin-1 file: byte 0xE9 is "é" in Latin-1 and invalid as UTF-8.
    with open(f"{folder}/in/latin1.csv", "wb") as fh:
        fh.write("restaurant_id,merchant_category_id,merchant_category_name\n2,3,Café\n4,5,Plain\n".encode("latin-1"))
    from feedlink.sources.tables import RAW_SCHEMAS
    df = read_csv_fallback(spark, f"{folder}/in", RAW_SCHEMAS["a_restaurant_categories"])
    got = {r["restaurant_id"]: (r["merchant_category_name"], r["source_encoding"]) for r in df.collect()}
    assert got == {"1": ("Cơm", "UTF-8"), "2": ("Café", "ISO-8859-1"), "4": ("Plain", "ISO-8859-1")}


def test_catalog_scan_reports_missing_tables(spark):
    from feedlink.sources.csv import read_catalog
    folder = tempfile.mkdtemp(prefix="catalog-")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    write_csv(df, f"{folder}/present")
    schemas = {"present": df.schema, "absent": df.schema}
    tables, failures = read_catalog(spark, folder, schemas)
    assert list(tables) == ["present"] and list(failures) == ["absent"]
    assert [tuple(r) for r in public(tables["present"]).collect()] == [(1, "a")]
