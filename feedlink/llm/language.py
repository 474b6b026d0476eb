"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weighted n-grams of one to three characters
is fitted with follow-the-regularised-leader steps, whose elastic-net penalty leaves most
weights at zero, and its scores are calibrated with one temperature. N-grams are hashed
into a fixed number of buckets, so a model has the same size whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
FITTED_PER_LANGUAGE = 1500  # about as many different labelled texts of each language are fitted
CALIBRATION_SHARE = 5  # every fifth of them only sets the temperature
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1  # learning rate and elastic net of the fit
UNKNOWN = "und"
STRANGER = 0.22  # by so much a text may be stranger than the typical held-back one

# Odd multipliers that spread the n-grams of each length over the buckets.
SPREAD = tuple(np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
STEP = np.uint32(0x01000193)


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each bucket occur in the whole text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(BUCKETS, np.int64)
    grams = codes
    for size, spread in enumerate(SPREAD):
        if size:
            grams = grams[:-1] * STEP + codes[size:]
        counts += np.bincount((grams * spread) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur in a text and their weights, of length one together."""
    counts = ngram_counts(text)
    buckets = np.flatnonzero(counts)
    weights = (1 + np.log(counts[buckets])) * idf[buckets]
    return buckets, weights / max(np.linalg.norm(weights), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted weights by language and bucket, and the temperature of the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language with its calibrated probability; unknown without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, values = tf_idf(text, self.idf)
        shares = softmax(self.weights[:, buckets] @ values / self.temperature)
        return self.languages[int(shares.argmax())], float(shares.max())


def document_frequencies(labelled: DataFrame) -> np.ndarray:
    """In how many documents each bucket occurs; the summed table has a row per bucket."""
    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += ngram_counts(text.as_py()) > 0
        buckets = np.flatnonzero(total)
        yield pa.record_batch([pa.array(buckets, pa.int32()), pa.array(total[buckets])], ["bucket", "documents"])

    frequencies = np.zeros(BUCKETS, np.int64)
    summed = labelled.select("text").mapInArrow(per_task, "bucket int, documents long").groupBy("bucket")
    for row in summed.agg(F.sum("documents").alias("documents")).toLocalIterator():
        frequencies[row["bucket"]] = row["documents"]
    return frequencies


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """Follow-the-regularised-leader over (buckets, values, language) examples."""
    z, squares = np.zeros((2, languages, BUCKETS))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        rate = (BETA + np.sqrt(squares[:, at])) / ALPHA + L2
        return -np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - L1, 0) / rate

    for _ in range(EPOCHS):
        for buckets, values, language in examples:
            weights = leader(buckets)
            error = softmax(weights @ values)
            error[language] -= 1
            gradient = np.outer(error, values)
            before = squares[:, buckets]
            after = before + gradient ** 2
            z[:, buckets] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
            squares[:, buckets] = after
    return leader(slice(None))


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    if not len(scores):
        return 1.0
    candidates = np.geomspace(0.02, 5, 60)
    rows = np.arange(len(scores))
    loss = [-np.log(softmax(scores / t)[rows, languages] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def text_counts(labelled: DataFrame) -> dict[str, tuple[int, int]]:
    """By language, how many documents and about how many different texts there are."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"), F.approx_count_distinct("text").alias("texts"))
    return {row["lang"]: (row["documents"], row["texts"]) for row in counts.collect()}


def chosen_texts(labelled: DataFrame, counts: dict[str, tuple[int, int]], per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language and their ``position``, by hash.

    A text counts once, however many copies it has, so the sample stays bounded.
    """
    buckets = 1_000_000
    position = F.pmod(F.xxhash64("text"), F.lit(buckets))
    share = F.create_map(*[F.lit(x) for lang, (_, texts) in counts.items()
                           for x in (lang, min(buckets, round(buckets * per_language / max(texts, 1))))])
    return labelled.withColumn("position", position).where(F.col("position") < share[F.col("lang")]).distinct()


def fit_language_model(labelled: DataFrame, per_language: int = FITTED_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows in which either is null are left out.

    Bucket frequencies come from all rows, the weights from about ``per_language``
    different texts of each language, chosen by hash and fitted in one task.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = text_counts(labelled)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((0, BUCKETS)), 1.0)
    total = sum(documents for documents, _ in counts.values())
    idf = np.log((1 + total) / (1 + document_frequencies(labelled))) + 1

    chosen = chosen_texts(labelled, counts, per_language)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["position"], row["text"], row["lang"]) for batch in batches for row in batch.to_pylist())
        examples = [(*tf_idf(text, idf), languages.index(lang)) for _, text, lang in rows]
        held_back = examples[::CALIBRATION_SHARE] if len(examples) > 10 * CALIBRATION_SHARE else []
        fitted = [x for i, x in enumerate(examples) if i % CALIBRATION_SHARE] if held_back else examples
        weights = fit_weights(fitted, len(languages))
        scores = np.array([weights[:, at] @ values for at, values, _ in held_back])
        temperature = fit_temperature(scores, np.array([language for *_, language in held_back], int))
        yield pa.record_batch([[weights.tobytes()], [temperature]], ["weights", "temperature"])

    fitted = chosen.repartition(1).mapInArrow(fit, "weights binary, temperature double").first()
    weights = np.frombuffer(fitted["weights"]).reshape(len(languages), BUCKETS)
    return LanguageModel(languages, idf, weights, fitted["temperature"])


def letter_counts(text: str) -> np.ndarray:
    """N-gram counts of a text's words, without digits and punctuation."""
    return ngram_counts(re.sub(r"[\W\d_]+", " ", text))


@dataclass(frozen=True)
class Familiarity:
    """How rare each bucket is in each language (0 to 1), and how rare a text's n-grams may be on average."""

    rarity: np.ndarray
    limit: float

    def knows(self, text: str) -> bool:
        """Whether a text's n-grams are common enough in at least one language."""
        counts = letter_counts(text)
        return bool((self.rarity @ counts / max(counts.sum(), 1) <= self.limit).any())


def fit_familiarity(labelled: DataFrame, per_language: int = FITTED_PER_LANGUAGE) -> Familiarity:
    """Learn from ``text`` and ``lang`` which texts are in none of the languages.

    The likeliest of a few languages always has a fair share, so a language model's score
    can't tell. The limit is the same for all languages and comes from the middle one of the
    held-back texts, so neither a wrong label nor a language with few documents moves it.
    With fewer labelled texts than it takes to hold one back, every text counts as familiar.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = text_counts(labelled)
    if not counts:
        return Familiarity(np.zeros((0, BUCKETS)), 0.0)

    def fit(documents: pa.Table) -> pa.Table:
        texts = [row["text"] for row in sorted(documents.to_pylist(), key=lambda row: (row["position"], row["text"]))]
        taught = [text for i, text in enumerate(texts, 1) if i % CALIBRATION_SHARE]
        found = np.zeros(BUCKETS)
        for text in taught:
            found += letter_counts(text) > 0
        rarity = 1 - np.log1p(found) / np.log1p(max(len(taught), 1))
        held_back = [float(counts @ rarity / max(counts.sum(), 1))
                     for counts in map(letter_counts, texts[CALIBRATION_SHARE - 1::CALIBRATION_SHARE])]
        return pa.table({"rarity": [rarity.tobytes()], "held_back": pa.array([held_back], pa.list_(pa.float64()))})

    chosen = chosen_texts(labelled, counts, per_language)
    rows = chosen.groupBy("lang").applyInArrow(fit, "rarity binary, held_back array<double>").collect()
    held_back = [value for row in rows for value in row["held_back"]]
    return Familiarity(np.array([np.frombuffer(row["rarity"]) for row in rows]).reshape(-1, BUCKETS),
                       float(np.median(held_back)) + STRANGER if held_back else 1.0)


def is_familiar(text: Column | str, familiarity: Familiarity) -> Column:
    """Whether a text is in one of the languages learnt; true for null."""
    @F.pandas_udf("boolean")
    def familiar(texts: pd.Series) -> pd.Series:
        return pd.Series([text is None or familiarity.knows(text) for text in texts], dtype=bool)

    return familiar(text)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predicted(text)


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with three quarters of them as teachers.

    Null texts and texts without a letter are ``und`` with score 0, as is every text where
    nothing is labelled. Repeated rows get the same answer each.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.where(~F.coalesce(is_held_out("doc_id"), F.lit(False))))
    return documents.select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
                            identify("text", model).alias("found")).select("doc_id", "held_out", "found.*")
