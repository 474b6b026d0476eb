"""The audit of filters against a plain run of every order, on invented rows."""

from __future__ import annotations

import re
from itertools import permutations

from feedlink.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, part string, A string, words int"
NAMES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(rows):
    """The filters that each document fails, by the definitions."""
    result = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(other < doc_id and (copy or "") == text for other, copy, *_ in rows)}
        result.append({name for name, fails in tests.items() if fails})
    return result


def test_every_order_is_as_if_run(spark):
    prose = " ".join(f"w{i}" for i in range(60))
    texts = [prose, prose, None, "", " \n ", prose + " #", "ÀÉ" + prose.upper(), "a b " * 40, "a b " * 40, "A|" * 5,
             prose + "\x0bx\u0085y", " ".join(["same"] * 20_000), prose + " $", prose, "\tx" + prose, "50% OFF", None]
    rows = [(i, text, ["s", "t", None, ""][i % 4], "p", "a", 1) for i, text in enumerate(texts)]
    rows.append(rows[1])  # a repeated row
    labels = [(0, 1, 0), (1, 1, 0), (1, 1, 0), (1, 0, 1), (5, 0, 1), (6, None, None), (7, 1, 1), (99, 1, 1)]
    judged = filter_audit.judge_documents(spark.createDataFrame(rows, DOCUMENTS),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): [r[name] for name in NAMES]
             for r in filter_audit.interactions(judged).collect()}

    fails = failed(rows)
    good, toxic = ({label[0] for label in labels if label[k] == 1} for k in (1, 2))
    expected = {}
    for part in {row[2] or "" for row in rows}:
        members = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                redundant = sum(name in fails[i] for i in members) - len(gone)
                left = [i for i in left if name not in fails[i]]
                sums[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[i] == {name} for i in members),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone)]
        for key in expected:
            if key[0] == part:
                expected[key].append(sums[key[1][key[2] - 1]])
    assert found == expected


def test_no_documents(spark):
    judged = filter_audit.judge_documents(spark.createDataFrame([], DOCUMENTS),
                                          spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.interactions(judged).count() == 0


def test_paths_of_the_lattice():
    reaching, leaving = filter_audit.orders_through(3)
    assert reaching == [1, 1, 1, 2, 1, 2, 2, 6] and leaving == [6, 2, 2, 1, 2, 1, 1, 1]
