"""Personal data in text: by form, and by the words that introduce it.

E-mail and IP addresses, card and phone numbers have forms that patterns can tell. Other
identifiers, such as a phone number without a country code or a customer number, look like any
number, but people introduce them with the same words. The known entities are seeds: the two
words before them become lexical patterns, and every other identifier-like text that follows
such a pattern is an instance of it. Patterns and instances form a graph that is scored in
rounds. A pattern is as trustworthy as its instances, and an unknown instance as its other
patterns: it never vouches for the pattern that proposes it. What follows a pattern with a high
score is reported as well. Copies of a text count once, as instances are distinct.

All steps are built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.session import materialize

# In a run of digits or other characters that a match may begin with, the later places can't match
# if the first doesn't, so they aren't tried: only its start, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")  # in the order in which spans with the same start are listed
IP_PART = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"

# Handles, addresses of local machines, and five or more digits with up to four letters before them.
OTHER = "identifier"
LIKE_IDENTIFIER = (r"(?<![\p{L}\p{N}._%+@-])(?:[A-Za-z0-9._%+-]*+@[A-Za-z0-9_.-]{3,}+"
                   r"|(?:[A-Za-z]{1,4}[_-]?)?[(+]?[0-9](?:[\x20().:/-]{0,2}[0-9]){4,}+)(?![\p{L}\p{N}])")

CONTEXT = 60  # characters before an entity in which its introduction is sought
LEAST_SUPPORT = 5  # trusted instances, all different, that a pattern needs
TRUSTED = 0.7  # score of patterns whose instances are reported
SCORING_ROUNDS = 3


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sum of the elements before each element of an array, and of all.

    Sums are taken in blocks of about the root of the length, so that texts with very many
    matches don't take time that grows with the square of their number.
    """
    total = lambda some: F.aggregate(some, F.lit(0), lambda x, y: x + y)
    size = F.ceil(F.sqrt(F.size(numbers) + 1)).cast("int")
    return let(size, lambda size: let(
        F.transform(F.sequence(F.lit(0), size), lambda block: total(F.slice(numbers, block * size + 1, size))),
        lambda sums: let(
            F.transform(F.sequence(F.lit(0), size), lambda block: total(F.slice(sums, F.lit(1), block))),
            lambda starts: F.transform(F.sequence(F.lit(0), F.size(numbers)), lambda i: F.get(starts, (i / size).cast("int")) + total(
                F.slice(numbers, (i / size).cast("int") * size + 1, i % size))))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), in code points.

    ``before`` is the text since the last match, as far as a context reaches.
    """
    def placed(values: Column, gaps: Column) -> Column:
        lengths = F.flatten(F.transform(values, lambda value, i: F.array(F.length(F.get(gaps, i)), F.length(value))))
        return let(let(lengths, running_totals), lambda at: F.transform(values, lambda value, i: F.struct(
            F.get(at, 2 * i + 1).alias("start"), F.get(at, 2 * i + 2).alias("end"), value.alias("value"),
            F.substring(F.get(gaps, i), -CONTEXT, CONTEXT).alias("before"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: let(F.split(text, pattern), lambda gaps: placed(values, gaps)))


def passes_luhn(number: Column) -> Column:
    """Whether the last of up to 20 digits is the check digit of the others."""
    every_second = lambda text, first: [F.substring(text, i, 1).cast("int") for i in range(first, 21, 2)]
    # From the right, every second digit is doubled, and the digits of the result are added.
    return let(F.lpad(number, 20, "0"), lambda padded: let(
        F.translate(padded, "0123456789", "0246813579"),
        lambda doubled: sum(every_second(padded, 2) + every_second(doubled, 1), F.lit(0)) % 10 == 0))


def occurrences(text: Column, kind: str, pattern: str, is_right: Callable[[Column], Column] | None = None) -> Column:
    """Matches of one kind as (start, rank of the kind, end, kind, introduction, instance).

    Introductions and instances are hashed; an introduction is null without a word on the same line.
    """
    rank = [*KINDS, OTHER].index(kind)

    def described(match: Column) -> Column:
        words = F.regexp_extract(match["before"], r"(?:\S+[\x20\t]+)?\S+[\x20\t]*$", 0)
        words = F.regexp_replace(F.regexp_replace(F.lower(F.trim(words)), "[0-9]", "0"), r"\s+", " ")
        value = F.regexp_replace(F.lower(match["value"]), r"[^\p{L}\p{N}@]", "")
        return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"),
                        F.when(words.rlike(r"\p{L}"), F.xxhash64(words)).alias("introduction"), F.xxhash64(value).alias("instance"))

    found = matches(text, pattern)
    found = F.filter(found, lambda match: is_right(match["value"])) if is_right else found
    return F.when(text.rlike(pattern), F.transform(found, described)).otherwise(F.array())


def entities(text: Column) -> Column:
    """Occurrences of the four kinds that are told by their form."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    return F.concat(
        occurrences(text, "email", EMAIL),
        occurrences(text, "ip", IP, lambda value: F.forall(F.split(value, "[.]"), lambda part: part.rlike(IP_PART))),
        occurrences(text, "card", CARD, lambda value: passes_luhn(digits(value))),
        occurrences(text, "phone", PHONE, lambda value: F.length(digits(value)).between(9, 15)))


def introduced_instances(found: DataFrame) -> DataFrame:
    """``introduction``, ``instance`` and whether it is a ``seed``: the graph, without introductions of too few instances."""
    links = [found.select(F.explode(name).alias("o")).select("o.introduction", "o.instance", F.lit(name == "known").alias("seed"))
             for name in ("known", "others")]
    links = links[0].unionByName(links[1]).where("introduction is not null")
    links = materialize(links.groupBy("introduction", "instance").agg(F.max("seed").alias("seed")), "introduced-instances")
    usual = links.groupBy("introduction").count().where(F.col("count") >= LEAST_SUPPORT).select("introduction")
    return links.join(materialize(usual, "usual-introductions"), "introduction")


def scored_introductions(links: DataFrame) -> DataFrame:
    """``introduction`` and ``score``, from 0 to 1: how surely an identifier follows."""
    links = materialize(links.withColumn("trust", F.col("seed").cast("double")), "trusted-instances")
    for number in range(SCORING_ROUNDS):
        support = F.sum("trust")
        scores = materialize(links.groupBy("introduction").agg(
            F.when(support >= LEAST_SUPPORT, support / (F.count("*") + 1)).otherwise(0.0).alias("score")), "introductions")
        if number == SCORING_ROUNDS - 1:
            return scores
        scored = materialize(links.join(scores, "introduction").select(
            "introduction", "instance", "seed", F.log1p(-F.col("score")).alias("doubt")), "scored-instances")
        doubts = materialize(scored.where("not seed").groupBy("instance").agg(F.sum("doubt").alias("doubts")), "doubted-instances")
        links = materialize(scored.join(doubts, "instance", "left").select(
            "introduction", "instance", "seed",
            F.when(F.col("seed"), 1.0).otherwise(1 - F.exp(F.col("doubts") - F.col("doubt"))).alias("trust")), "trusted-instances")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in each text, as (start, rank, end, kind), in order.

    Offsets are in code points. Spans of the kind ``identifier`` are those found by their
    introduction; they never overlap others. Null and empty texts have no spans, repeated rows are
    searched each on their own, and columns other than ``doc_id`` and ``text`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = materialize(documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document"), entities(text).alias("known"),
        occurrences(text, OTHER, LIKE_IDENTIFIER).alias("others")), "identifiers")
    scores = scored_introductions(introduced_instances(found))
    others = found.select("document", F.explode("others").alias("o")).select("document", "o.*")
    discovered = (others.join(materialize(scores.where(F.col("score") >= TRUSTED), "trusted-introductions"), "introduction")
                  .groupBy("document").agg(F.collect_set(F.struct("start", "rank", "end", "kind")).alias("discovered")))
    spans = lambda name: F.transform(name, lambda o: F.struct(o["start"], o["rank"], o["end"], o["kind"]))
    apart = F.filter("discovered", lambda new: ~F.exists("known", lambda o: (o["start"] < new["end"]) & (new["start"] < o["end"])))
    return found.join(materialize(discovered, "discovered-identifiers"), "document", "left").select(
        "document.doc_id", F.sort_array(F.concat(spans("known"), F.coalesce(apart, F.array()))).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by form, and where each of them stands."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_form = F.filter("spans", lambda s: s["kind"] != OTHER)
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
