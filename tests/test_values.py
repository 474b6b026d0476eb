"""Analyses, reports and simple merges against row-by-row versions over the tables they read."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

import pytest

from feedlink.plans import analytics as Q
from feedlink.plans import catalog, rules as R
from feedlink.plans import constraints as K
from feedlink.plans.model import RestaurantModel
from feedlink.session import materialize
from test_bruteforce import (clean_a_restaurants, clean_b_restaurants, clean_reviews, count, feed, linkage, multiset,
                             number, spark_rows, time_a, time_b)

MODEL_TABLES = ["districts", "final_restaurants", "final_food_types", "final_reviews", "final_users", "accepted_labels"]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(spark, request):
    """A folder of feeds, its model and the model's tables as lists of rows."""
    root = request.getfixturevalue(request.param)
    model = RestaurantModel.from_feeds(spark, root)
    for name in MODEL_TABLES:
        model.__dict__[name] = materialize(getattr(model, name), "test")
    return root, model, {name: getattr(model, name).collect() for name in [*MODEL_TABLES, "mapping", "city"]}


def average(values):
    known = [v for v in values if v is not None]
    return mean(known) if known else None


def whole(text):
    return None if number(text) is None else str(count(text))


def prefixed(prefix, value):
    return None if value is None else f"{prefix}{value}"


def grouped(rows, names, key):
    """Ratings of restaurants by the name that ``names`` gives their ``key``."""
    out = defaultdict(list)
    for r in rows:
        if r[key] in names:
            out[names[r[key]]].append(r["restaurant_rating"])
    return out


def ranked(pairs, k=10):
    return [(i, *row) for i, row in enumerate(pairs[:k], 1)]


def by_city(root, t):
    groups = grouped(t["final_restaurants"], {r["city_id"]: r["city_name"] for r in t["city"]}, "city_id")
    return [(name, len(v), average(v)) for name, v in groups.items()]


def by_city_deduplicated(root, t):
    linked = {r["secondary_id"] for r in t["mapping"]}
    return by_city(root, t | {"final_restaurants": [r for r in t["final_restaurants"] if r["restaurant_id"] not in linked]})


def districts_of(t):
    return grouped(t["final_restaurants"], {r["district_id"]: r["district_name"] for r in t["districts"]}, "district_id")


def largest_districts(root, t):
    return ranked(sorted(((name, len(v)) for name, v in districts_of(t).items()), key=lambda x: (-x[1], x[0])))


def district_means(root, t):
    return [(name, average(v), sum(x is not None for x in v)) for name, v in districts_of(t).items()]


def best_districts(root, t, sign=-1):
    rated = [(name, m) for name, m, _ in district_means(root, t) if m is not None]
    return ranked(sorted(rated, key=lambda x: (sign * round(x[1], 9), x[0])))


def largest_food_types(root, t):
    groups = grouped(t["final_restaurants"], {r["food_type_id"]: r["food_type_name"] for r in t["final_food_types"]},
                     "food_type_id")
    counts = {name: len(v) for name, v in groups.items() if name is not None}
    others = [n for name, n in counts.items() if name != R.UNKNOWN]
    if others and counts.get(R.UNKNOWN, 0) > 5 * max(others):
        del counts[R.UNKNOWN]
    return ranked(sorted(counts.items(), key=lambda x: (-x[1], x[0])))


def labelled(t):
    stars = {r["rating_id"]: r["rating"] for r in t["final_reviews"]}
    return [(r, stars[r["rating_id"]]) for r in t["accepted_labels"] if r["label"] is not None and r["rating_id"] in stars]


def labels(root, t):
    return Counter(r["label"] for r, _ in labelled(t)).items()


def label_agreement(root, t):
    groups = defaultdict(list)
    for r, stars in labelled(t):
        groups["A" if r["rating_id"].startswith("BR_") else "B", r["label"]].append((r["rating_label"], stars))
    return [(*key, len(v), average(x for x, _ in v), average(x for _, x in v)) for key, v in groups.items()]


def review_summary(root, t):
    reviews = defaultdict(list)
    for r in t["final_reviews"]:
        reviews[r["restaurant_id"]].append(r)
    return [(key, len(v), average(r["rating"] for r in v), len({r["user_id"] for r in v}))
            for key in (r["restaurant_id"] for r in t["final_restaurants"]) for v in [reviews[key]]]


def busiest_reviewers(root, t):
    names = {r["user_id"]: r["user_name"] for r in t["final_users"]}
    top = sorted(Counter(r["user_id"] for r in t["final_reviews"]).items(), key=lambda x: (-x[1], x[0]))
    return [(i, user, names.get(user), n) for i, user, n in ranked(top)]


def cleaned_reviews(root):
    return {"A": clean_reviews(root, "a_reviews", "BU_", time_a), "B": clean_reviews(root, "b_reviews", "FU_", time_b)}


def months(root, t):
    groups = defaultdict(list)
    for platform, rows in cleaned_reviews(root).items():
        firsts = {}
        for r in rows:
            firsts.setdefault(r[0], r)
        for r in firsts.values():
            if r[8] is not None:
                groups[platform, r[8].replace(day=1)].append(r)
    return [(*key, len(v), average(r[5] for r in v), len({r[1] for r in v} - {None})) for key, v in groups.items()]


def parsed_times(root, t):
    out = []
    for platform, rows in cleaned_reviews(root).items():
        missing = sum(r.review_time is None for r in feed(root, f"{platform.lower()}_reviews"))
        parsed = sum(r[8] is not None for r in rows)
        out.append((platform, len(rows), missing, parsed, len(rows) - missing - parsed))
    return out


def linked_ratings(root, t):
    stars = {}
    for r in clean_a_restaurants(root):
        if r[10] in (R.HCM, R.HCM_LONG_NAME, R.HANOI):
            stars.setdefault(prefixed("B_", whole(r[0])), r[5])
    for r in clean_b_restaurants(root):
        if r[7] in (R.HCM, R.HANOI):
            stars.setdefault(prefixed("F_", r[0]), r[5])
    return [(b, a, rule, stars[a], stars[b]) for b, a, rule in linkage(root)]


ANALYSES = {
    Q.city_stats: by_city,
    Q.city_stats_deduplicated: by_city_deduplicated,
    Q.top_districts_by_count: largest_districts,
    Q.district_ratings: district_means,
    Q.top_districts_by_rating: best_districts,
    Q.bottom_districts_by_rating: lambda root, t: best_districts(root, t, 1),
    Q.top_food_types: largest_food_types,
    Q.feedback_label_counts: labels,
    Q.label_rating_agreement: label_agreement,
    Q.restaurant_review_summary: review_summary,
    Q.top_reviewers: busiest_reviewers,
    Q.monthly_review_volume: months,
    Q.review_date_parse_coverage: parsed_times,
    Q.rating_gap_by_link: linked_ratings,
    Q.review_count_vs_rating: lambda root, t: [(r["restaurant_id"], r["review_count"], r["restaurant_rating"])
                                               for r in t["final_restaurants"]],
    Q.secondary_city_dictionary: lambda root, t: [(*k, n) for k, n in Counter(
        (r[7], r[10]) for r in clean_b_restaurants(root)).items()],
    Q.secondary_district_dictionary: lambda root, t: [(*k, n) for k, n in Counter(
        (r[8], r[11]) for r in clean_b_restaurants(root)).items()],
    Q.primary_district_dictionary: lambda root, t: {(r[7], r[9]) for r in clean_a_restaurants(root)},
}


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_analysis(case, analysis):
    root, model, tables = case
    assert multiset(spark_rows(analysis(model))) == multiset(ANALYSES[analysis](root, tables))


def all_dishes(root):
    """Dishes of both platforms with prefixed ids; those of platform A need a numeric restaurant id."""
    for r in feed(root, "a_dishes"):
        if number(r.restaurant_id) is not None:
            yield (prefixed("B_", r.dish_id), r.item_name, prefixed("B_", whole(r.restaurant_id)), r.category_id,
                   r.category_name, number(r.price))
    for r in feed(root, "b_dishes"):
        yield (prefixed("F_", r.dish_id), r.dish_name, prefixed("F_", r.restaurant_id), r.dish_type_id, r.dish_type_name,
               number(r.price))


def all_reviews(root):
    cleaned = cleaned_reviews(root)
    for r in cleaned["A"]:
        yield (prefixed("BR_", r[0]), prefixed("B_", whole(r[1])), r[2], *r[5:8])
    for r in cleaned["B"]:
        yield (prefixed("FR_", r[0]), prefixed("F_", r[1]), r[2], *r[5:8])


def test_facts_follow_the_mapping(case):
    root, model, _ = case
    target = {b: a for b, a, _ in linkage(root)}

    def short(text):
        return text and text.removesuffix(".0")

    dishes = [(short(d), name, target.get(r, r), short(c), *rest) for d, name, r, c, *rest in all_dishes(root)]
    assert multiset(spark_rows(model.dishes.drop("_ord"))) == multiset(dishes)
    reviews = [(key, target.get(r, r), *rest) for key, r, *rest in all_reviews(root)]
    assert multiset(spark_rows(model.reviews.drop("_ord"))) == multiset(reviews)

    replaced = [("Dish", r[2]) for r in all_dishes(root)] + [("Review", r[1]) for r in all_reviews(root)]
    want = [(table, b, target[b], n) for (table, b), n in Counter(replaced).items() if b in target]
    report = K.remap_report(model.dishes_before_remap, model.reviews_before_remap, model.mapping)
    assert multiset(spark_rows(report)) == multiset(want)


def test_null_and_cleaning_reports(case):
    _, model, _ = case
    nulls, cleaning = [], []
    stages = {name: [tuple(r) for r in df.select(*[c for c in df.columns if c != "_ord"]).collect()]
              for name, df in (model.stage_one() | {"Food_type": model.food_types_named}).items() if name in R.PRIMARY_KEYS}
    for name, rows in stages.items():
        columns = [c for c in model.stage_one()[name].columns if c != "_ord"]
        complete = rows if name == "Food_type" else [r for r in rows if None not in r]
        if name != "Food_type":
            missing = [(c, sum(r[i] is None for r in rows)) for i, c in enumerate(columns)]
            nulls += [(name, c, n, len(rows), len(complete)) for c, n in missing if n]
        keys = Counter(r[columns.index(R.PRIMARY_KEYS[name])] for r in complete)
        cleaning.append((name, len(rows), len(rows) - len(complete), len(complete) - len(keys), len(keys),
                         sum(n > 1 for n in keys.values())))
    profiles = materialize(model.profiles(), "test")
    assert multiset(spark_rows(K.null_report(profiles))) == multiset(nulls)
    assert multiset(spark_rows(K.cleaning_report(profiles))) == multiset(cleaning)


def test_simple_ratings_and_samples(spark, case):
    root, model, tables = case
    rows = [(p, r[8] if p == "B_" else r[9], r) for p, table in
            (("B_", clean_a_restaurants(root)), ("F_", clean_b_restaurants(root))) for r in table]
    want = [(None if None in (code, r[0]) else f"{code}_{p}{r[0]}", prefixed(p, r[0]), code, r[5]) for p, code, r in rows]
    assert multiset(spark_rows(catalog.platform_ratings_simple(spark, root))) == multiset(want)

    dishes = [r.dish_id for r in feed(root, "a_dishes") if number(r.restaurant_id) is None]
    merged = [prefixed(p, r.dish_id) for p, name in (("B_", "a_dishes"), ("F_", "b_dishes")) for r in feed(root, name)]
    missing = sorted({r["user_id"] for r in tables["final_reviews"]} - {r["user_id"] for r in tables["final_users"]})
    samples = {"non_numeric_dish_restaurant": dishes, "float_suffix_dish_id": [x for x in merged if x and x.endswith(".0")],
               "missing_user": missing}
    want = [(check, i, x) for check, found in samples.items() for i, x in ranked([(x,) for x in found], 5)]
    assert multiset(spark_rows(catalog.violation_samples(spark, root))) == multiset(want)


def test_checks_find_what_is_wrong(spark):
    mapping = spark.createDataFrame([("F_1", "B_1"), ("F_2", "B_1")], "secondary_id string, primary_id string")
    facts = spark.createDataFrame([("F_1",), ("F_1",), ("B_1",), (None,)], "restaurant_id string")
    assert spark_rows(K.residual_mapped_keys(facts, facts.where("restaurant_id = 'B_1'"), mapping)) == [("Dish", "F_1")]
    users = spark.createDataFrame([("a", None), ("b", ""), ("c", ""), ("d", "An")], "user_id string, user_name string")
    assert spark_rows(K.user_name_check(users)) == [(4, 1, 2)]
