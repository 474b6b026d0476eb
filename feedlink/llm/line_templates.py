"""Removal of lines whose template recurs across unrelated documents.

Lines are parsed like log messages, by a tree of fixed depth: the number of tokens, then
the leading tokens, with every token that holds a digit counted as variable. The other
tokens of a line form up to five fields. A template is a leaf with the values of more than
half of its fields, and the rest variable. A leaf has any number of templates, and each is
counted on its own, so lines that differ can't hide each other. Lines of one or two tokens,
such as any line in a script without spaces, are matched whole, with only their digits
variable. Lines without a word, such as rules, brackets and numbers, are never dropped.

Licence notes, navigation and other boilerplate recur in documents that have nothing else
in common. Copies of one document share most of their text instead, so they count as one
family, also when there are thousands. Copies are told by min-hashes over the word pairs of
the whole document: sharing a few lines doesn't make documents copies. All steps are built-in Spark expressions.
"""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.operators.graph import link_components
from feedlink.session import materialize

LEADING = 3  # tokens that lead to a leaf
FIELDS = 5
# By number of fields: the sets of fields, as bits, that may vary while most of them agree.
VARIABLE = [[sum(1 << i for i in chosen) for chosen in combinations(range(size), max(size - 1, 0) // 2)]
            for size in range(FIELDS + 1)]
LEAST_FAMILIES = 10  # unrelated documents that make a template recurring

# Copies with four fifths of their word pairs in common nearly always share a band (99.9 %). Others may too; their word pairs tell.
BANDS, BAND_SIZE = 10, 3
ALIKE = 60  # percent of their word pairs together that copies share
SAMPLED_PAIRS = 64  # about as many word pairs of a document are compared
SAMPLE_RANGE = 1 << 20
_SEEDED = random.Random(1)
ORDERS = [[_SEEDED.getrandbits(63) for _ in range(BAND_SIZE)] for _ in range(BANDS)]

LETTER = r"\p{L}"
DIGIT_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


def document_bands(documents: DataFrame) -> DataFrame:
    """``doc_id``, a sample of its word ``pairs``, and their ``bands``: min-hashes of which near copies share some."""
    # Exploding, unlike selecting, computes each array only once.
    words = documents.where("trim(text) <> ''").select("doc_id", F.explode(F.array(F.split("text", " "))).alias("words"))
    pairs = words.select("doc_id", F.explode(F.array(F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))))).alias("pairs"))
    chosen = F.filter("pairs", lambda pair: pair.bitwiseAND(SAMPLE_RANGE - 1) * F.size("pairs") <= SAMPLED_PAIRS * SAMPLE_RANGE)
    sampled = pairs.select("doc_id", F.explode(F.array(chosen)).alias("pairs")).where(F.size("pairs") > 0)
    orders = F.array(*[F.array(*map(F.lit, band)) for band in ORDERS])
    return sampled.select("doc_id", F.transform("pairs", lambda pair: F.shiftright(pair, 32).cast("int")).alias("pairs"),
                          F.transform(orders, lambda band, i: F.xxhash64(i, F.transform(band, lambda order: F.array_min(
                              F.transform("pairs", lambda pair: pair.bitwiseXOR(order)))))).alias("bands"))


def copy_families(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of documents that have near copies; the others are families of their own.

    A shared band proposes a document as a copy of the first one with that band, and their
    word pairs confirm it. What these links connect is one family, however large.
    """
    known = materialize(document_bands(documents), "document-bands")
    bands = known.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    proposed = (bands.join(materialize(shared.drop("n"), "shared-bands"), "band").where("doc_id <> first")
                .select("doc_id", "first").distinct())
    pairs = known.select("doc_id", "pairs")
    firsts = known.select(F.col("doc_id").alias("first"), F.col("pairs").alias("others"))
    alike = 100 * F.size(F.array_intersect("pairs", "others")) >= ALIKE * F.size(F.array_union("pairs", "others"))
    links = proposed.join(pairs, "doc_id").join(firsts, "first").where(alike)
    return link_components(links, "doc_id", "first").select(F.col("node").alias("doc_id"),
                                                            F.xxhash64("component").alias("family"))


def parsed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` number, ``leaf`` and ``fields`` of lines with a word."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(
        F.col("content").rlike(LETTER))
    trimmed = F.trim("content")
    # Few lines have digits, and the search for tokens with one is slow.
    masked = F.when(trimmed.rlike("[0-9]"), F.regexp_replace(trimmed, DIGIT_TOKEN, "<*>")).otherwise(trimmed)
    tokens = lines.select("doc_id", "line", "content", F.explode(F.array(F.split(masked, r"\s+"))).alias("tokens"))
    count = F.size("tokens")
    rest = F.greatest(count - LEADING, F.lit(0))
    size = F.least(rest, F.lit(FIELDS))
    bound = lambda i: LEADING + F.floor(i * rest / size).cast("int")
    fields = F.transform(F.slice(F.array(*map(F.lit, range(FIELDS))), F.lit(1), size),
                         lambda i: F.xxhash64(F.slice("tokens", bound(i) + 1, bound(i + 1) - bound(i))))
    leaf = F.when(count < LEADING, F.xxhash64(F.regexp_replace(F.trim("content"), "[0-9]+", "0"))).otherwise(
        F.xxhash64(count, F.slice("tokens", 1, LEADING)))
    has_word = (count < LEADING) | F.exists("tokens", lambda token: token.rlike(LETTER))
    return tokens.where(has_word).select("doc_id", "line", leaf.alias("leaf"), fields.alias("fields"))


def with_templates(lines: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``family`` of lines, once for every ``template`` that they fit."""
    variable = F.array(*[F.array(*map(F.lit, sets)) for sets in VARIABLE])
    templates = F.transform(F.get(variable, F.size("fields")), lambda bits: F.xxhash64("leaf", bits, F.transform(
        "fields", lambda value, i: F.when(F.getbit(bits, i) == 0, value))))
    return lines.select("doc_id", "line", "family", F.explode(templates).alias("template"))


def recurring_templates(lines: DataFrame) -> DataFrame:
    """Templates in enough documents that are no copies of each other, however many copies there are."""
    families = lines.select("template", "family").distinct()
    return families.groupBy("template").count().where(F.col("count") >= LEAST_FAMILIES).select("template")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` number of every line with a recurring template."""
    lines = materialize(parsed_lines(documents), "parsed-lines")
    frequent = lines.groupBy("leaf").count().where(F.col("count") >= LEAST_FAMILIES).select("leaf")
    families = materialize(copy_families(documents), "copy-families")
    candidates = with_templates(materialize(
        lines.join(materialize(frequent, "frequent-leaves"), "leaf").join(families, "doc_id", "left")
        .withColumn("family", F.coalesce("family", F.xxhash64("doc_id"))), "candidate-lines"))
    return candidates.join(materialize(recurring_templates(candidates), "recurring-templates"), "template").select("doc_id", "line")


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with recurring lines cut out of ``text``.

    Two columns are added, or replaced if they exist: ``n_lines`` before, and ``n_dropped``.
    Null and empty texts stay as they are, and so do documents in which every line recurs:
    they are whole copies, not documents with boilerplate. Texts may have any length, and an
    empty table gives an empty one. ``doc_id`` names a document, so it must not repeat.
    """
    dropped = (recurring_lines(documents.select("doc_id", "text")).groupBy("doc_id")
               .agg(F.collect_set("line").alias("dropped")))
    # Packed into one column, the columns of the table can have any names.
    joined = documents.select(F.struct("*").alias("row")).join(dropped, F.col("row.doc_id") == F.col("doc_id"), "left")
    lines = F.split("row.text", "\n")
    filled = F.size(F.filter(lines, lambda line: F.trim(line) != ""))
    joined = joined.withColumn("dropped", F.when(F.size("dropped") < filled, F.col("dropped")))
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    results = {"text": F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept),
               "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
               "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    others = {name: F.col("row").getField(name) for name in documents.columns}
    return joined.select(*[column.alias(name) for name, column in (others | results).items()])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across unrelated documents."""
    cleaned = drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")
