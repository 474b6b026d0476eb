"""Allow and block decisions for page addresses.

Rules name a host and the start of a path and decide the addresses they fit. Those
addresses are also the labels from which boosted trees learn, on lexical features alone,
to judge the addresses that no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.session import materialize

TRAINING_ROWS = 50_000  # about as many different labelled addresses, chosen by hash, are fitted
SMOOTHING = 20.0  # labelled addresses at the overall rate that every suffix starts from


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and the start of a path, such as ``example.com/en/``."""

    address: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """The rule's host or a subdomain of it, and a path that starts like the rule's."""
        name, slash, start = self.address.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "suffix_rate")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url column; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], field: str) -> Column:
    """A field of the longest rule that fits; null if none does."""
    longest_first = sorted(rules, key=lambda rule: len(rule.address), reverse=True)
    return F.coalesce(*[F.when(rule.fits(host, path), F.lit(getattr(rule, field))) for rule in longest_first],
                      F.lit(None).cast("string"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add every feature but the suffix statistics to pages with ``_url``, ``host`` and ``path``."""
    url, length = F.col("_url"), F.greatest(F.length("_url"), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    entropy = F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_depth": count(F.col("host"), "[.]"),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": count(url, "[0-9]") / length,
        "entropy": entropy,
        "parameters": count(url, "[?&][^=&#?]+="),
        "_suffix": F.substring_index("host", ".", -1)})


def with_suffix_rate(pages: DataFrame, rates: DataFrame, overall: float) -> DataFrame:
    """Join ``rates``; suffixes without one get the overall rate."""
    return (pages.join(rates, "_suffix", "left")
            .withColumn("suffix_rate", F.coalesce("_rate", F.lit(overall))).drop("_rate"))


def fit_trees(labelled: DataFrame, rows: int, total: int) -> Model:
    """Boosted trees over about ``rows`` of the ``total`` different labelled addresses, chosen by hash."""
    buckets = 1_000_000
    chosen = F.pmod(F.xxhash64("_url"), F.lit(buckets)) < min(buckets, round(buckets * rows / max(total, 1)))
    taken = labelled.where(chosen).dropDuplicates(["_url"])  # copies would all be chosen together
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(taken)
    sample = materialize(vectors.select("_features", "_label"), "url-labels")
    return GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction", maxIter=12,
                         maxDepth=4, stepSize=0.3, seed=7).fit(sample)


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` of every page.

    Without labels of both kinds the trees can't be fitted; pages that no rule fits then
    get the only known verdict, or ``allow``. Null and empty addresses have an empty host
    and path and are judged by their features like any other. Repeated rows get the same
    verdict each, and other columns are left out.
    """
    host, path = address_parts(F.col("_url"))
    parts = (pages.select("page_id", F.coalesce("url", F.lit("")).alias("_url"))
             .select("page_id", "_url", host.alias("host"), path.alias("path")))
    ruled = parts.withColumns({field: matching_rule(F.col("host"), F.col("path"), rules, name)
                               for field, name in (("rule", "address"), ("_ruled", "verdict"))})
    featured = lexical_features(ruled).withColumn("_label", (F.col("_ruled") == "block").cast("double"))
    labelled = featured.where("_label is not null")
    blocked, total, different = labelled.agg(F.coalesce(F.sum("_label"), F.lit(0.0)), F.count("*"),
                                             F.approx_count_distinct("_url")).first()
    output = ("page_id", "host", "path", "rule")
    if blocked in (0, total):
        only = "block" if blocked else "allow"
        return featured.select(*output, F.coalesce("_ruled", F.lit(only)).alias("verdict"))
    overall = blocked / total
    # Where all labels of a suffix agree, they tell about the rules for it, not about its other pages.
    rates = (labelled.groupBy("_suffix").agg(F.sum("_label").alias("_blocked"), F.count("*").alias("_n"))
             .where((F.col("_blocked") > 0) & (F.col("_blocked") < F.col("_n")))
             .select("_suffix", ((F.col("_blocked") + SMOOTHING * overall) / (F.col("_n") + SMOOTHING)).alias("_rate")))
    rates = materialize(rates, "url-suffixes")
    trees = fit_trees(with_suffix_rate(labelled, rates, overall), training_rows, different)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    judged = trees.transform(vectors.transform(with_suffix_rate(featured, rates, overall)))
    learned = F.when(F.col("_prediction") == 1, "block").otherwise("allow")
    return judged.select(*output, F.coalesce("_ruled", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep: the verdict on every page's address, and the rule behind it."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
