"""Golden cases for the column functions: numbers, ids, names, addresses, places, dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlink.functions import dates as D
from feedlink.functions import values as V
from feedlink.plans import cleaning as C


def evaluate(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr_fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_number_rule(spark):
    values = ["4.5", " 4.5 ", "-3", "1e2", ".5", "4,5", "12d", "999+", "", None, "nan", "inf", "4.5đ"]
    assert evaluate(spark, values, V.to_number) == [4.5, 4.5, -3.0, 100.0, 0.5] + [None] * 8


def test_count_rule(spark):
    assert evaluate(spark, ["12.9", "999+", None, "7", "-2.5", "12.0"], V.to_count) == [12, 0, 0, 7, -2, 12]


def test_integral_text_and_prefix(spark):
    assert evaluate(spark, ["12.0", "12", "abc", None, "0012"], V.integral_text) == ["12", "12", None, None, "12"]
    assert evaluate(spark, ["12.0", None], lambda c: V.namespace_id("B_", c)) == ["B_12.0", None]


def test_strip_float_suffix(spark):
    values = ["B_12.0", "B_120", "B_12.05", "B_12.00", "B_1.0.0", None]
    assert evaluate(spark, values, V.strip_float_suffix) == ["B_12", "B_120", "B_12.05", "B_12.00", "B_1.0", None]


def test_normalize_name(spark):
    assert evaluate(spark, [" Phở  Hà ", "\tCƠM\xa0", None], V.normalize_name) == ["phở  hà", "cơm", None]


def test_normalize_address(spark):
    values = [" 12  CMTT, P. 5, Q. 3", "Q.1", "TP. HCM", "Ấp. 4", None, "12 lvt, d.3", "xq.1 lvtx"]
    assert evaluate(spark, values, V.normalize_address) == [
        "12 cách mạng tháng tám, phường 5, quận 3", "quận1", "tp. hcm", "ấp. 4", None,
        "12 lê văn thiêm, đường3", "xq.1 lvtx"]


def test_standard_city(spark):
    values = [" HCM", "Ha Noi", "hcm", "TP. Hồ Chí Minh", None, "TP.HCM", "Hà Nội "]
    assert evaluate(spark, values, C.standard_city) == [
        "TP. HCM", "Hà Nội", "hcm", "TP. Hồ Chí Minh", "Unknown", "TP. HCM", "Hà Nội"]


@pytest.mark.parametrize("raw,city,expected", [
    ("Q.1", "TP. HCM", "quận 1"), ("Thủ Đức", "TP. HCM", "thành phố thủ đức"), ("q. 13", "TP. HCM", "q. 13"),
    ("q.13", "TP. HCM", "quận 13"), ("h. cần giờ", "TP. HCM", "huyện cần giờ"), ("Tp. Huế", "Huế", "thành phố huế"),
    (None, "TP. HCM", "Unknown"), ("7", "TP. HCM", "quận 7"), ("7", "Hà Nội", "7"), ("Phường 5", "TP. HCM", "phường 5"),
    ("H. Củ Chi", "TP. HCM", "huyện củ chi"), ("Huyện Hoài Đức", "Hà Nội", "huyện hoài đức"),
])
def test_standard_district(spark, raw, city, expected):
    df = spark.createDataFrame([(raw, city)], "d string, c string")
    assert df.select(C.standard_district(F.col("d"), F.col("c"))).first()[0] == expected


def test_city_of_district(spark):
    values = ["quận 1", "quận tây hồ", "huyện củ chi", "Quận 1"]
    assert evaluate(spark, values, C.city_of_district) == ["TP. Hồ Chí Minh", "Hà Nội", "Khác", "Khác"]


def test_primary_review_time(spark):
    values = ["10:30 03/04/2024", "03/04/2024 10:30", "5 phút trước", "15 phút trước", "2 giờ trước",
              "3 ngày trước", "2 tuần trước", "2 tháng trước", "2024-04-03", "03/04/2024", "13/04/2024",
              "1 năm trước", "junk", None, "phút trước", "NaT"]
    assert evaluate(spark, values, D.primary_review_time) == [
        "03/04/2024", "10:30", "01/05/2025", "30/04/2025", "30/04/2025", "28/04/2025", "17/04/2025",
        "02/03/2025", "03/04/2024", "04/03/2024", "13/04/2024", None, None, None, None, None]


def test_secondary_review_time(spark):
    values = ["3/4/2024", "31/02/2024", "junk", "2024-04-03 10:30:00", "NaT", None, "2024/04/03",
              "13/04/2024 10:30", "vừa xong"]
    assert evaluate(spark, values, D.secondary_review_time) == [
        "3/4/2024", "31/02/2024", "junk", "03/04/2024", None, None, "03/04/2024", "13/04/2024", "vừa xong"]


def test_review_date(spark):
    import datetime as dt
    values = ["3/4/2024", "31/02/2024", "junk", "10:30", "01/05/2025"]
    assert evaluate(spark, values, D.review_date) == [dt.date(2024, 4, 3), None, None, None, dt.date(2025, 5, 1)]
