"""Physical-plan checks: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from feedlink.plans import catalog

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

QUERIES = ["final_restaurants", "final_reviews", "final_dishes", "build_users", "link_restaurants",
           "restaurant_review_summary", "top_food_types", "rating_box_stats_by_food_type", "city_stats",
           "remap_report", "cleaning_report", "monthly_review_volume", "top_districts_by_rating"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_only(spark, small, name):
    plan = plan_text(getattr(catalog, name)(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_text(catalog.top_reviewers(spark, small))
    scans = [line for line in plan.splitlines() if "a_reviews.parquet" in line and "ReadSchema" in line]
    # The review branch needs every column (incomplete reviews are dropped); the user
    # branch reads only the user columns.
    assert any("review_text" not in line and "user_name" in line for line in scans)


def test_null_filters_reach_the_scan(spark, small):
    plan = plan_text(catalog.clean_primary_restaurants(spark, small))
    scans = [line for line in plan.splitlines() if "a_restaurants.parquet" in line]
    assert any("PushedFilters: [IsNotNull(restaurant_id)" in line for line in scans)
