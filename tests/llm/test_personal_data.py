"""Personal data: spans by form against Python's patterns, and identifiers found by their introduction.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from feedlink.llm import personal_data

SCHEMA = "doc_id long, text string, document string, known int, spans string"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1, "y") for i, text in enumerate(texts)], SCHEMA)


def is_right(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))]
        return 12 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def spans_by_form(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if is_right(kind, m[0])]
    return sorted(found)


def found_spans(spark, texts):
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}


def test_spans_by_form(spark):
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@d.e", "x@y.zz", "_", "%", ".", "-", " ", "  ", "\n", "1", "25", "256", "0255", ".7", ".1.2.3", "+",
              "+1 ", "(", ")", "4111 1111 1111 1111", "4111-1111-1111-1112", "79927398713", "00", "\U0001F600", "é", "+84 90 123 45 67"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "a" * 5_000, "1" * 5_000, "a." * 3_000, "1.2.3.4" + ".5" * 3_000, "x@y" + ".z" * 30_000,
              "+1" + " " * 50_000, " ".join(f"u{i}@mail.example" for i in range(3000)), "1 2-" * 20_000]
    found = found_spans(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [span for span in found[i] if span[3] != personal_data.OTHER] == spans_by_form(text), text[:200]


def test_introductions_lead_to_unseen_identifiers(spark):
    texts = [f"Order {i}: call me at +1 (555) 010-{1000 + i} today" for i in range(12)]
    texts += ["You can call me at 555 010-7777 now", "Please call me at jo@intranet!"]
    # Room numbers follow words of their own, and the rest of this text is no personal data.
    texts += [f"The meeting is in room {10_000 + i}." for i in range(30)] + ["We met in room 55510 at noon"]
    # Copies don't make an introduction usual.
    texts += ["the office is +1 555 010 9999"] * 20 + ["the office is 555 010 9998"]
    found = found_spans(spark, texts)
    others = {i: [texts[i][s[0]:s[2]] for s in spans if s[3] == personal_data.OTHER] for i, spans in found.items()}
    assert {i: values for i, values in others.items() if values} == {12: ["555 010-7777"], 13: ["jo@intranet"]}


def test_trust_spreads_between_introductions(spark):
    links = [(1, i, True) for i in range(20)] + [(1, i, False) for i in range(100, 106)]
    links += [(2, i, False) for i in range(100, 106)] + [(3, i, False) for i in range(200, 220)]
    rows = personal_data.scored_introductions(spark.createDataFrame(links, "introduction long, instance long, seed boolean")).collect()
    scores = {r["introduction"]: r["score"] for r in rows}
    assert scores[1] > personal_data.TRUSTED and scores[3] == 0


def test_report(spark, tmp_path):
    texts = ["é a@b.cc, +1 555 010 0000", None, "1.2.3.4, 4111 1111 1111 1111, 5.6.7.8"]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    listed = {0: "email:2:8,phone:10:25", 1: "", 2: "ip:0:7,card:9:28,ip:30:37"}
    assert {i: r["spans"] for i, r in rows.items()} == listed
    assert {i: r["base_sha256"] for i, r in rows.items()} == {i: hashlib.sha256(x.encode()).hexdigest() for i, x in listed.items()}
    assert [rows[2][f"n_{kind}"] for kind in personal_data.KINDS] == [0, 2, 1, 0]


def test_no_documents(spark):
    assert personal_data.find_personal_data(frame(spark, [])).count() == 0
