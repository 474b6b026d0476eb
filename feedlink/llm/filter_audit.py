"""How filters of documents overlap, for every order in which they can run.

Which documents a filter removes depends on the filters before it, but only on which they
are, not on their order. So all orders are paths through the lattice of filter subsets, and an
edge of it is "these filters have run, this one runs next". Documents are counted per
set of failed filters once, and each edge gets its numbers from these few counts. A forward
pass over the lattice counts the orders that reach a subset, a backward pass those that leave
it; their product weighs an edge in the sum over all orders (the Shapley value, times the
number of orders). The steps of single orders are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlink.session import materialize

SPACE = " \t\n\x0b\f\r"  # what separates words

LEAST_WORDS = 50
LEAST_DISTINCT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
MARKUP = "[#$%&*|]"

FILTERS = ("A", "B", "C", "D", "E")  # short, repetitive, capitals, markup, copy of an earlier document


def orders_through(size: int) -> tuple[list[int], list[int]]:
    """By subset of ``size`` filters, as bits: the orders that reach it, and those that lead on from it."""
    full = (1 << size) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full):
        for bit in (1 << i for i in range(size) if not state >> i & 1):
            reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(size) if not state >> i & 1)
    return reaching, leaving


def interactions(judged: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter does at its place in every order, for each ``part``.

    ``judged`` has one row per document: ``part``, a boolean column per filter, true where the
    document fails it, and the booleans ``good`` and ``toxic``. A null flag counts as false.
    There are as many steps as filters times their orders, so keep to a handful of filters.
    Returns ``part``, ``filter_order`` (names joined), ``step`` and the counts ``kept``,
    ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing nothing
    else), ``good_lost``, ``toxic_lost`` and ``shapley`` (``removed`` summed over all orders).
    Without documents there are no parts and no rows.
    """
    spark, size = judged.sparkSession, len(filters)
    failed = sum((F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(filters)), F.lit(0))
    by_failures = judged.select("part", "good", "toxic", failed.alias("failed")).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    edges = (by_failures.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))))
             .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
             .where(F.col("state").bitwiseAND(bit) == 0))
    fails = F.col("failed").bitwiseAND(bit) != 0
    gone = F.col("failed").bitwiseAND(F.col("state")) != 0
    total = lambda number, condition: F.sum(F.when(condition, F.col(number)).otherwise(0))
    edges = edges.groupBy("part", "state", "filter").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"), total("n", F.col("failed") == bit).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"))

    reaching, leaving = (F.array(*map(F.lit, counts)) for counts in orders_through(size))
    orders = F.get(reaching, F.col("state")) * F.get(leaving, F.col("state").bitwiseOR(bit))
    edges = edges.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")))

    steps = [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
             for order in permutations(range(size)) for step in range(size)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(steps), ["state", "filter"]).select(  # a fixed number of rows
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``good``, ``toxic`` and the failed filters A to E of every document.

    Null texts count as empty, and a null source as the empty string. A document is a copy if
    any smaller ``doc_id`` has the same text; rows without an id are no copies. Repeated rows
    count each on their own, and repeated labels once, good or toxic if any of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    # Exploding, unlike selecting, computes the words only once.
    features = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals > MOST_CAPITALS * F.length(text).cast("long")).alias("C"), text.rlike(MARKUP).alias("D"),
        F.explode(F.array(words)).alias("words"))
    count, distinct = F.size("words"), F.size(F.array_distinct("words"))
    features = materialize(features.select(
        "doc_id", "part", "digest", (count < LEAST_WORDS).alias("A"), (100 * distinct < LEAST_DISTINCT * count).alias("B"),
        "C", "D"), "document-features")
    repeated = materialize(features.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "first"), "repeated-texts")
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (features.join(repeated, "digest", "left").join(materialize(labelled, "document-labels"), "doc_id", "left")
            .select("part", "good", "toxic", "A", "B", "C", "D", (F.col("doc_id") > F.col("first")).alias("E")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters of documents interact in every order, for each source."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return interactions(judge_documents(read("documents"), read("labels")))
