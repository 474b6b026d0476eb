"""Text operators against plain versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

from feedlink.llm import byte_pairs, language, line_templates, packing, repeated_passages, secrets, shingle_join

SCHEMA = "doc_id long, text string, lang string, size int, family string, line int, anchors int"


def frame(spark, texts, schema=SCHEMA):
    """Documents 0, 1, ... with further columns whose names the operators also use."""
    rows = [(i, text, "en", 1, "x", 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def texts():
    """Invented prose: copies, near copies, shared passages, repeats, nulls and a long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(rng.randrange(2, 7)))
    passage = [word() for _ in range(40)]
    result = [None, "", "  \n\t ", "one", "One", "two words", "a b c d e", "A b c D e", " x\u0085y z"]
    for size in (20, 34, 35, 36, 80, 200, 200):
        words = [word() for _ in range(size)]
        result += [" ".join(words)] * 2 + [" ".join(words[:9] + [word()] + words[10:])]
        result.append("\n".join(words[:15] + passage + words[15:]))
    result.append(" ".join(passage * 3))
    result.append(" ".join(word() for _ in range(30_000)))
    return result


def split(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark, texts):
    windows = Counter(tuple(w[i:i + 35]) for w in map(split, texts) for i in range(len(w) - 34))
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeats(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(map(split, texts)):
        gone = {k for j in range(len(words) - 34) if windows[tuple(words[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words), len(gone))
        assert rows[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_shingle_join(spark, texts):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    component = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = sorted((component[i], component[j]))
                component = [a if c == b else c for c in component]
    rows = shingle_join.join_similar(frame(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == \
        [(i, len(x), c) for i, (x, c) in enumerate(zip(sets, component))]


def test_pieces_of_chunks_meet():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("ab 's\n\t ,.1é'l l ") * rng.choice([1, 1, 5]) for _ in range(rng.randrange(90)))
        assert byte_pairs.split_pieces(text, rng.randrange(1, 40), rng.randrange(20)) == byte_pairs.PIECES.findall(text)


def test_encoding_like_the_library_and_back(spark, texts):
    path = byte_pairs.rank_file("byte_bpe_multi_50k.tiktoken")
    known = byte_pairs.codec(path).encoding
    assert isinstance(known, tiktoken.Encoding)
    texts = texts + ["<|endoftext|> \U0001F600 it's  x", "x" * 100_000]
    for row in byte_pairs.encode_documents(frame(spark, texts), path).collect():
        text = texts[row["doc_id"]] or ""
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))
        assert bytes(row["decoded"]).decode() == text


def test_packing(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = texts + ["a  b \n\n c \n \n d", " lead", "trail  "]
    rows = packing.pack_documents(frame(spark, texts), byte_pairs.rank_file("byte_bpe_50k.tiktoken"), 512).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(x for _, x in sorted(pieces[i])) == b"".join(x.to_bytes(4, "little") for x in ids)
    for places in sequences.values():
        ends = [0] + [start + size for start, size in sorted(places)]
        assert [start for start, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512


def test_tightest_window_is_taken():
    places, used = packing.best_fit_decreasing([7, 5, 5, 3, 2, 10], 10)
    assert used == 4 and places[3][0] == places[0][0] and places[1][0] == places[2][0]


def test_secrets():
    # Invented credentials, none of them in use.
    header = "eyJhbGciOiJIUzI1NiJ9"
    text = f'password = "abcdefghijkl" \U0001F511 AKIAABCDEFGHIJKLMN 0123456789abcdef {header}.eyJhIjoxfQ.c2ln token: short'
    kinds = [kind for kind, *_ in secrets.find_secrets(text)]
    assert kinds == ["assign", "access", "hex", "token"]
    assert secrets.find_secrets("secret: token: abcdefghijklmnop") == []
    assert secrets.find_secrets("eyJub3RhbGciOjF9.eyJhIjoxfQ.c2ln") == []
    der = bytes([0x30, 38, 2, 1, 0, 4, 33]) + bytes(33)
    assert secrets.is_key(der) and not secrets.is_key(der[:-1]) and not secrets.is_key(der + b"x")


def test_public_keys_are_no_secrets():
    """Invented fields in the order in which keys and certificates hold them."""
    field = lambda tag, *parts: bytes([tag, sum(map(len, parts))]) + b"".join(parts)
    number, algorithm = field(2, bytes(5)), field(0x30, field(6, bytes(9)))
    private = [[number, algorithm, field(4, bytes(32))], [number, field(4, bytes(32)), algorithm], [number] * 9,
               [algorithm, field(4, bytes(40))]]
    public = [[algorithm, field(3, bytes(40))], [field(2, bytes(40)), number], [field(0x30, bytes(20)), algorithm, field(3, bytes(30))]]
    assert all(secrets.is_key(field(0x30, *fields)) for fields in private)
    assert not any(secrets.is_key(field(0x30, *fields)) for fields in public)


@pytest.mark.parametrize("line_break", ["\n", "\\n", "\\r\\n", "\\\\n"])
def test_keys_with_written_line_breaks(line_break):
    # An invented key without any secret in it.
    body = base64.b64encode(bytes([0x30, 68, 2, 1, 0, 4, 63]) + bytes([255] * 63)).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", body[:64], body[64:], "-----END PRIVATE KEY-----"]
    for key in (line_break.join(lines), line_break.join(lines).replace("/", "\\/")):
        text = f'{{"private_key": "{key}{line_break}"}}'
        assert secrets.find_secrets(text) == [("key", text.index(key), text.index(key) + len(key))]


def test_redacting_nulls_and_overlaps(spark):
    rows = frame(spark, [None, "", "a password=0123456789abcdef b"]).select(secrets.redact("text").alias("t")).collect()
    assert [r["t"] for r in rows] == [None, "", "a [secret] b"]


def test_recurring_lines(spark):
    rng = random.Random(2)
    word = lambda n=6: "".join(rng.choice("abcdefghijk") for _ in range(n))
    own = lambda: " ".join(word() for _ in range(9)) + " " + word(20)
    texts = [f"{own()}\nPage {i} of 77 printed on {i}.1.2020\n{own()}" for i in range(20)]
    copied = f"{own()}\n{own()}"
    texts += [copied] * 30 + [None, "", "Page 3 of 77 printed on 3.1.2020", "x" * 50_000]
    rows = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        assert rows[i]["text"] == ("\n".join(lines[::2]) if i < 20 else text)
        assert rows[i]["n_dropped"] == (i < 20)


def own_words(rng, count=12):
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(count))


def dropped(spark, texts):
    """Numbers of the documents that lose lines."""
    rows = line_templates.drop_recurring_lines(frame(spark, texts)).where("n_dropped > 0").collect()
    return sorted(r["doc_id"] for r in rows)


def test_recurring_line_with_the_longest_word(spark):
    rng = random.Random(3)
    notice = "See the full terms at https://example.org/terms-of-use-and-privacy"
    texts = [f"{own_words(rng)}\n{notice}\n{own_words(rng)}" for _ in range(20)]
    # Near copies of one document, each with another word changed.
    words = own_words(rng, 120).split()
    texts += ["\n".join(" ".join((words[:i] + ["changed" * i] + words[i + 1:])[k:k + 12]) for k in range(0, 120, 12))
              for i in range(60)]
    assert dropped(spark, texts) == list(range(20))


def test_recurring_line_in_many_copies(spark):
    rng = random.Random(4)
    notice = "This work may be shared under the same terms"
    texts = [f"{own_words(rng)}\n{notice}\n{own_words(rng)}" for _ in range(13)]
    texts += texts[-1:] * 150
    assert dropped(spark, texts) == list(range(len(texts)))
    assert dropped(spark, [own_words(rng) + f"\n{notice}" * 7 for _ in range(12)]) == list(range(12))


def test_many_near_copies_keep_their_lines(spark):
    """Each copy has a few words of its own; a notice in unrelated documents goes all the same."""
    rng = random.Random(8)
    lines = [own_words(rng).split() for _ in range(20)]
    copies = ["\n".join(" ".join(f"x{rng.random()}" if rng.random() < 0.01 else word for word in line) for line in lines)
              for _ in range(1500)]
    notice = "All rights to this page are reserved by its owner."
    unrelated = ["\n".join([own_words(rng), notice, own_words(rng), own_words(rng)]) for _ in range(20)]
    assert dropped(spark, copies + unrelated) == list(range(1500, 1520))


def test_line_removal_with_clashing_names(spark):
    """Columns named like the operator's own results and helpers."""
    rows = [(i, f"{own_words(random.Random(i))}\nSee the terms of use below.", 7, [3], "r") for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, dropped array<int>, row string")
    found = line_templates.drop_recurring_lines(table)
    assert found.columns == [*table.columns, "n_dropped"]
    assert {(r["n_lines"], *r["dropped"], r["row"], r["n_dropped"]) for r in found.collect()} == {(2, 3, "r", 1)}


def test_several_templates_in_a_leaf(spark):
    rng = random.Random(6)
    notices = ["Licensed under the Apache License, Version 2.0."] * 18 + ["Licensed under the Mozilla Public License, 2.0."] * 12
    ordinary = [f"Licensed under the {own_words(rng, 4)}" for _ in range(40)]
    texts = [f"{own_words(rng)}\n{line}\n{own_words(rng)}" for line in notices + ordinary]
    assert dropped(spark, texts) == list(range(30))


def test_short_lines(spark):
    rng = random.Random(7)
    endings = "know why. like tea. see him. want it. feel well. go out. eat fish. hear you. sing well. run far. read much. own cats."
    ordinary = [f"I do not {ending.strip()}." for ending in endings.split(".")[:-1]]
    texts = [f"{own_words(rng)}\n{line}" for line in ordinary]
    assert dropped(spark, texts + [f"{own_words(rng)}\n{line}\n{own_words(rng)}" for line in ["}", "---", "12"] * 12]) == []
    for notice in ("Privacy Policy", "Home", "\u7248\u6743\u6240\u67092020\u5e74"):
        assert dropped(spark, [f"{text}\n{notice}" for text in texts] + [f"{notice}\n\n"]) == list(range(12))


def test_language_held_out_accuracy(spark, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    rows = language.document_languages(spark, medium).join(table.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r["held_out"]]
    assert len(rows) == table.count() and 0 < len(held_out) < len(rows) / 2
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_copies_do_not_fill_the_language_sample(spark):
    rows = [("the same text again", "en")] * 1000 + [(f"text number {i}", "en") for i in range(2000)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    chosen = language.chosen_texts(labelled, language.text_counts(labelled), 300).collect()
    assert 200 < len(chosen) < 400 and len({r["text"] for r in chosen}) == len(chosen)


def test_odd_labels_do_not_make_strange_texts_familiar(spark, small):
    """One document of a language of its own, and one whose label is made wrong for the test."""
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()]
    strange = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan."
    for odd in ((rows[0][0], "xx"), ("Все люди рождаются свободными и равными в своем достоинстве.", "en")):
        model = language.fit_familiarity(spark.createDataFrame([odd] + rows[1:], "text string, lang string"))
        assert not model.knows(strange)
        assert all(model.knows(text) for text, lang in rows if lang and text)


def test_language_without_letters_or_labels(spark):
    model = language.LanguageModel([], None, None, 1.0)
    assert model.predict("text") == ("und", 0.0)
    empty = language.fit_language_model(frame(spark, ["a"]).where("false"))
    assert empty.languages == []
    model = language.fit_language_model(frame(spark, ["some words", "more words", None]))
    assert [model.predict(t)[0] for t in (None, "", "12 !?", "words")] == ["und", "und", "und", "en"]


@pytest.mark.parametrize("operator", [
    repeated_passages.remove_repeats, shingle_join.join_similar, line_templates.drop_recurring_lines,
    lambda d: packing.pack_documents(d, byte_pairs.rank_file("byte_bpe_50k.tiktoken")),
    lambda d: byte_pairs.encode_documents(d, byte_pairs.rank_file("byte_bpe_50k.tiktoken"))])
def test_empty_table(spark, operator):
    assert operator(frame(spark, ["x"]).where("doc_id < 0")).collect() == []


def test_line_removal_runs_without_python(spark, small):
    df = line_templates.documents_without_boilerplate(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
