"""Rule-heavy and order-dependent queries against straightforward row-by-row versions.

The brute-force versions read the Parquet feeds with pyarrow (which keeps file order) and
apply the rules one row at a time in plain Python, so they share no code with the Spark
implementation.
"""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from feedlink.plans import catalog, rules as R

AS_OF = datetime(2025, 5, 1, 0, 10, 0)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Rows(list):
    def itertuples(self, index=False):
        return iter(self)


def feed(root, name):
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    return Rows(SimpleNamespace(**row) for row in table.to_pylist())


def number(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    return float(t) if NUMBER.fullmatch(t) else None


def count(v):
    n = number(v)
    return 0 if n is None or math.isinf(n) else int(n)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def clean_a_restaurants(root):
    df = feed(root, "a_restaurants")
    out, cities = [], {}
    for r in df.itertuples(index=False):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vars(r).values()):
            continue
        d = r.district_mapped
        if d in R.PRIMARY_DISTRICT_CORRECTIONS:
            d = R.PRIMARY_DISTRICT_CORRECTIONS[d]
            if d is None:
                continue
        city = R.HCM_LONG_NAME if d in R.HCM_DISTRICTS else R.HANOI if d in R.HANOI_DISTRICTS else R.OTHER_CITY
        cities.setdefault(city, len(cities) + 1)
        out.append((r.restaurant_id, r.restaurant_name, r.latitude, r.longitude, r.address,
                    number(r.restaurant_rating), count(r.review_count), d, r.platform_id,
                    R.DISTRICT_IDS.get(d), city, cities[city]))
    return out


def district_b(raw, city):
    if raw is None:
        return "Unknown"
    d = raw.strip().lower()
    if d in R.DISTRICT_ALIASES:
        return R.DISTRICT_ALIASES[d]
    if d.startswith("quận ") or d.startswith("q. "):
        return d
    if d.isdigit() and city == R.HCM:
        return f"quận {d}"
    for prefix, spellings in (("thành phố", ("tp.", "thành phố")), ("huyện", ("h.", "huyện")),
                              ("quận", ("q.", "quận"))):
        if d.startswith(spellings[0]) or d.startswith(spellings[1]):
            for s in spellings:
                d = d.replace(s, "")
            return f"{prefix} {d.strip()}"
    return d


def clean_b_restaurants(root):
    df = feed(root, "b_restaurants")
    rows = []
    for r in df.itertuples(index=False):
        if r.city in R.FOREIGN_PLACES:
            continue
        city = "Unknown" if r.city is None else R.CITY_ALIASES.get(r.city.strip(), r.city.strip())
        rows.append((r, city, district_b(r.district_raw, city)))
    freq: dict[str, int] = {}
    for _, city, _ in rows:
        freq[city] = freq.get(city, 0) + 1
    others = sorted((c for c in freq if c not in (R.HCM, R.HANOI, "Unknown")), key=lambda c: (-freq[c], c))
    city_ids = {R.HCM: 1, R.HANOI: 2, **{c: i + 3 for i, c in enumerate(others)}}
    new = sorted({d.lower() for _, _, d in rows} - set(R.DISTRICT_IDS))
    district_ids = {**R.DISTRICT_IDS, **{d: 42 + i for i, d in enumerate(new)}}
    return [(r.restaurant_id, r.restaurant_name, r.latitude, r.longitude, r.address, number(r.restaurant_rating),
             count(r.review_count), city, d, r.platform_id, city_ids.get(city, 0), district_ids[d.lower()])
            for r, city, d in rows]


FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y"]


def parse_date(text):
    for fmt in FORMATS:
        for suffix in ("", " %H:%M", " %H:%M:%S"):
            try:
                return datetime.strptime(text, fmt + suffix)
            except ValueError:
                pass
    for fmt in ("%Y-%m-%dT%H:%M", "%Y-%m-%dT%H:%M:%S"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def time_a(t):
    if t is None:
        return None
    if ":" in t and "/" in t and len(t.split(" ")) > 1:
        return t.split(" ")[1]
    units = [("phút trước", "minutes"), ("giờ trước", "hours"), ("ngày trước", "days"), ("tuần trước", "weeks"),
             ("tháng trước", "months")]
    for phrase, unit in units:
        if phrase in t:
            m = re.search(r"([0-9]+)", t)
            if m:
                n = int(m.group(1))
                delta = timedelta(days=30 * n) if unit == "months" else timedelta(**{unit: n})
                return (AS_OF - delta).strftime("%d/%m/%Y")
            break
    d = parse_date(t)
    return d.strftime("%d/%m/%Y") if d else None


def time_b(t):
    if t is None:
        return None
    if re.match(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", t):
        return t
    d = parse_date(t)
    if d:
        return d.strftime("%d/%m/%Y")
    return None if t == "NaT" else t


def to_date(t):
    if t is None or not re.match(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", t):
        return None
    try:
        return datetime.strptime(t, "%d/%m/%Y").date()
    except ValueError:
        return None


def clean_reviews(root, name, prefix, rule):
    out = []
    for r in feed(root, name).itertuples(index=False):
        t = rule(r.review_time)
        out.append((str(r.rating_id), r.restaurant_id, None if r.user_id is None else f"{prefix}{r.user_id}",
                    r.user_name, r.platform_id, number(r.rating), r.review_text, t, to_date(t)))
    return out


def std_address(a):
    if a is None:
        return None
    a = re.sub(r"\s+", " ", a.lower().strip())
    for pattern, repl in [(r"\bq\.", "quận"), (r"\bp\.", "phường"), (r"\bd\.", "đường"),
                          (r"\bcmtt\b", "cách mạng tháng tám"), (r"\blvt\b", "lê văn thiêm"),
                          (r"\blvd\b", "lê văn duyệt")]:
        a = re.sub(pattern, repl, a)
    return a


def linkage(root):
    a_rows = [r for r in clean_a_restaurants(root)
              if (R.HCM if r[10] == R.HCM_LONG_NAME else r[10]) in (R.HCM, R.HANOI)]
    b_rows = [r for r in clean_b_restaurants(root) if r[7] in (R.HCM, R.HANOI)]
    targets = {"address": {}, "name": {}}
    for r in a_rows:
        rid = "B_" + str(int(float(r[0])))
        keys = {"address": std_address(r[4]), "name": None if r[1] is None else r[1].lower().strip()}
        for kind, key in keys.items():
            if key is not None and key.strip() != "" and key not in targets[kind]:
                targets[kind][key] = rid
    links = {}
    for r in b_rows:
        sid = "F_" + r[0]
        keys = {"address": std_address(r[4]), "name": None if r[1] is None else r[1].lower().strip()}
        for rank, kind in enumerate(("address", "name")):
            key = keys[kind]
            if key is not None and key.strip() != "" and key in targets[kind]:
                if sid not in links or links[sid][0] > rank:
                    links[sid] = (rank, targets[kind][key], kind)
                break
    return [(sid, target, kind) for sid, (_, target, kind) in links.items()]


def users_first_seen(root):
    seen = {}
    for name, prefix in (("a_reviews", "BU_"), ("b_reviews", "FU_")):
        for r in feed(root, name).itertuples(index=False):
            uid = None if r.user_id is None else f"{prefix}{r.user_id}"
            if uid not in seen:
                seen[uid] = (uid, r.user_name, r.platform_id)
    return list(seen.values())


CASES = {
    "clean_primary_restaurants": clean_a_restaurants,
    "clean_secondary_restaurants": clean_b_restaurants,
    "clean_primary_reviews": lambda root: clean_reviews(root, "a_reviews", "BU_", time_a),
    "clean_secondary_reviews": lambda root: clean_reviews(root, "b_reviews", "FU_", time_b),
    "link_restaurants": linkage,
    "users_first_seen_simple": users_first_seen,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_against_brute_force(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    want = CASES[name](root)
    got = spark_rows(getattr(catalog, name)(spark, root))
    assert multiset(got) == multiset(want)
