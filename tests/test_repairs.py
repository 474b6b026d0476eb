"""Lists for repairing what cleaning and the user checks leave open."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlink.functions.dates import free_form_date
from feedlink.plans import catalog
from feedlink.plans.constraints import user_repair_list
from feedlink.plans.model import RestaurantModel
from tests.helpers import ordered

DATES = {
    "3 April 2024": (2024, 4, 3), " Apr 3, 2024 ": (2024, 4, 3), "2024-Apr-03": (2024, 4, 3), "MAY 31 2024 9:05 pm": (2024, 5, 31),
    "10:30:15 3-sep-2020": (2020, 9, 3), "2024/04/03 11:00 AM": (2024, 4, 3), "29 feb 2023": None, "3 Apri 2024": None,
    "3 Apr 24": None, "9:00 3 Apr 2024 9:00": None, "3 Apr 2024 and 4 Apr 2024": None, "5 phút trước": None, "": None, None: None,
}


@pytest.mark.parametrize("month_first, digits", [(False, {"03/04/2024 10:30": (2024, 4, 3), "03/25/2024 1:00 PM": None}),
                                                 (True, {"03/04/2024 10:30": (2024, 3, 4), "25/03/2024 1:00 PM": (2024, 3, 25)})])
def test_free_form_dates(spark, month_first, digits):
    wanted = DATES | digits
    df = spark.createDataFrame([(text,) for text in wanted], "t string")
    found = {r["t"]: r["d"] for r in df.select("t", free_form_date(F.col("t"), month_first).alias("d")).collect()}
    assert found == {text: parts and date(*parts) for text, parts in wanted.items()}


def test_every_undated_review_is_listed(spark, odd):
    model = RestaurantModel.from_feeds(spark, odd)
    listed = {r["platform"]: r["n"] for r in catalog.recovered_review_dates(spark, odd).groupBy("platform").agg(F.count("*").alias("n")).collect()}
    for platform, name in (("A", "a"), ("B", "b")):
        timed = model.raw[f"{name}_reviews"].where("review_time is not null").count()
        assert listed[platform] == timed - model.cleaned[f"reviews_{name}_cleaned"].where("review_date is not null").count()


def test_users_to_repair(spark):
    users = spark.createDataFrame([("u1", "An", 1), ("u2", "", 1), ("u3", "Bo", 2)], "user_id string, user_name string, platform_id long")
    reviews = spark.createDataFrame([("u1",), ("u2",), ("u4",), ("u4",), ("u5",)], "user_id string")
    a = ordered(spark, [("u4", None), ("u4", " \t"), ("u2", "Chi "), ("u2", "Other")], "user_id string, user_name string")
    b = ordered(spark, [("u4", "Dung"), ("u3", "Bo"), ("u2", "Late"), ("u5", "")], "user_id string, user_name string", src=1)
    assert sorted(map(tuple, user_repair_list(users, reviews, a, b).collect())) == [
        ("missing", "u4", "Dung", 2), ("missing", "u5", None, 1), ("unnamed", "u2", "Chi ", 1), ("unused", "u3", "Bo", 0)]
