"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents kept so far and the
folder of input tables. All but the last return documents with the columns they came with;
the last returns packed token sequences. Every stage's result is written and read again, so
that a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.llm import language, line_templates, packing, secrets, shingle_join
from feedlink.llm.byte_pairs import rank_file
from feedlink.session import materialize


def with_text(documents: DataFrame, text: Column | str) -> DataFrame:
    """Replace the text of documents and the length that goes with it."""
    return (documents.withColumn("text", F.col(text) if isinstance(text, str) else text)
            .withColumn("n_chars", F.length("text").cast("long")))


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those in no language that the labels teach.

    A labelled document is in a taught language; the others are judged by their n-grams.
    """
    model = language.fit_language_model(documents)
    found = documents.withColumn("_language", language.identify("text", model))
    unlabelled = F.when(F.col("lang").isNull(), F.col("text"))
    familiar = language.is_familiar(unlabelled, language.fit_familiarity(documents))
    return found.where((F.col("_language.lang_pred") != language.UNKNOWN) & familiar).select(*documents.columns)


def drop_boilerplate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across unrelated documents; every document stays."""
    return with_text(line_templates.drop_recurring_lines(documents), "text").select(*documents.columns)


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = shingle_join.similar_components(documents).where("doc_id <> component_id").select("doc_id")
    return documents.join(groups, "doc_id", "left_anti").select(*documents.columns)


def redact_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and keys in the texts; every document stays."""
    return with_text(documents, secrets.redact("text")).select(*documents.columns)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, ready for training."""
    return packing.pack_documents(documents, rank_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` in ``folder`` through all stages."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), name)
    return documents
