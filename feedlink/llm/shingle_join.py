"""Documents with nearly the same word shingles: an exact Jaccard join by index lists.

Shingles are put in one order, frequent ones last. Two sets that are similar enough share
one of their first shingles in that order, so an index of those finds every pair. The work
on its lists is kept in proportion to their length:

- The first document of a list answers for the others. Documents found similar to it are
  in its component, whose links needn't be found again one by one; documents with the same
  set have the same answers and leave the lists.
- What remains are lists over several components. Their entries are joined across
  components only, skipping those whose position in their set is too late for a pair of
  that size: the shingles after it can't make up the overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlink.llm.words import rolling_hashes, word_hashes, words_of
from feedlink.operators.graph import link_components
from feedlink.session import materialize

SHINGLE = 5  # words
PERCENT = 75  # of the union that two sets must share
ORDERING_SHARE = 8  # every so many documents, chosen by hash, one tells which shingles are frequent
FREQUENT_SHINGLES = 2_000_000  # at most so many, the most frequent, get a place at the end of the order


def shingles_of(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; a shorter text is one shingle."""
    words = words_of(text and text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
    return np.unique(rolling_hashes(word_hashes(words), min(size, len(words)) or 1).view(np.int64))


def least_overlap(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The smallest intersection of two similar sets with ``total`` elements together."""
    return -(-percent * total // (100 + percent))


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, of shingles in several sampled documents, and in how many.

    They only order the index: any order finds the same pairs, a good one with short lists.
    A fixed share of the documents keeps lists about as short however many documents there are.
    """
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles_of(text.as_py()) for text in batch.column(0)]
            if sets:
                yield pa.record_batch([pa.array(np.concatenate(sets))], ["shingle"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING_SHARE)) == 0).select("text")
    counts = sample.mapInArrow(explode, "shingle long").groupBy("shingle").count().where("count > 2")
    rows = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).toPandas().sort_values("shingle")
    return rows["shingle"].to_numpy(np.int64), rows["count"].to_numpy(np.int64)


def index_entries(documents: DataFrame, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The first shingles of every set, enough for each similar pair to share one.

    ``place`` counts from 0 in the order of the set, ``size`` is that of the whole set.
    """
    known, counts = frequent

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes = [], []
            for text in batch.column(1):
                shingles = shingles_of(text.as_py())
                if len(known) and len(shingles):
                    at = np.minimum(known.searchsorted(shingles), len(known) - 1)
                    rank = np.where(known[at] == shingles, counts[at], 0)
                    shingles = shingles[np.argsort(rank, kind="stable")]
                sizes.append(len(shingles))
                firsts.append(shingles[:len(shingles) + 1 + -percent * len(shingles) // 100] if sizes[-1] else shingles)
            if sizes:
                lengths = [len(x) for x in firsts]
                yield pa.record_batch([
                    pa.array(np.concatenate(firsts)),
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), lengths), pa.int64()),
                    pa.array(np.repeat(sizes, lengths).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))],
                    ["shingle", "doc_id", "size", "place"])

    return documents.mapInArrow(entries, "shingle long, doc_id long, size int, place int")


def compared(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The similar ones among ``pairs`` of documents ``a`` and ``b``, and whether their sets are the ``same``."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, text_a, text_b in zip(*(column.to_pylist() for column in batch.columns)):
                x, y = shingles_of(text_a), shingles_of(text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    rows.append((a, b, both == len(x) == len(y)))
            yield pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in
                                   enumerate((pa.int64(), pa.int64(), pa.bool_()))], ["a", "b", "same"])

    texts = [documents.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    found = pairs.select("a", "b").join(texts[0], "a").join(texts[1], "b").select("a", "b", "text_a", "text_b")
    return materialize(found.mapInArrow(compare, "a long, b long, same boolean"), "similar-pairs")


def similar_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document that is similar to another one."""
    documents = documents.select("doc_id", "text")
    in_list = Window.partitionBy("shingle")
    lists = index_entries(documents, percent, frequent_shingles(documents))
    lists = materialize(lists.withColumns({"first": F.min("doc_id").over(in_list), "n": F.count("*").over(in_list)})
                        .where("n > 1").drop("n"), "shingle-lists")

    # A first document that shares few of another's entries can't be similar to it.
    leading = (lists.where("doc_id <> first").groupBy(F.col("first").alias("a"), F.col("doc_id").alias("b"))
               .agg(F.count("*").alias("shared"), F.first("size").alias("size"))
               .where(F.col("shared") * 12 >= F.col("size")))
    led = compared(leading, documents, percent)
    components = link_components(led, "a", "b")
    components = materialize(components.select(F.col("node").alias("doc_id"), "component"), "led-components")

    answered = led.where("same").select(F.col("b").alias("doc_id")).distinct()
    open_lists = materialize(lists.drop("first").join(answered, "doc_id", "left_anti")
                             .join(components, "doc_id", "left")
                             .withColumn("component", F.coalesce("component", "doc_id")), "open-lists")
    several = materialize(open_lists.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                          .where("x <> y").select("shingle"), "several-components")
    entries = materialize(open_lists.join(several, "shingle"), "open-entries")
    needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    across = (entries.alias("x").join(entries.alias("y"), "shingle")
              .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
                     & (F.col("x.size") - F.col("x.place") >= needed) & (F.col("y.size") - F.col("y.place") >= needed))
              .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    rest = compared(materialize(across, "open-pairs"), documents, percent)
    links = led.select("a", "b").unionByName(rest.select("a", "b"))
    return link_components(links, "a", "b").select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def set_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the number of distinct shingles of every document."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(shingles_of(text.as_py())) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], ["doc_id", "n_shingles"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long")


def join_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A component is what links of at least ``percent`` shared shingles connect, named by its
    smallest ``doc_id``. Texts without words, null ones included, link with nothing.
    ``doc_id`` names a document, so it must not repeat; no other column than it and
    ``text`` is read.
    """
    return (set_sizes(documents).join(similar_components(documents, percent), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: the component of each."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
