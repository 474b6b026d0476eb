"""Removal of passages that occur more than once in a corpus.

A passage is judged by its windows of a fixed number of words: every window whose words
also start somewhere else is removed, and overlapping windows merge into maximal intervals.

Most windows are unique, and counting them all would shuffle more than the corpus itself.
Every window is therefore first represented by its anchor, the short word sequence inside
it with the smallest hash. Neighbouring windows share anchors, and equal windows always
have equal ones, so only windows with a repeated anchor are hashed whole and counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.llm.words import rolling_hashes, sliding_minimum, word_hashes, words_of
from feedlink.session import materialize

WINDOW = 35  # words of a passage that must not repeat
ANCHOR = 8  # words of an anchor


def window_anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the hashes of all sequences as long as an anchor."""
    sequences = rolling_hashes(hashes, anchor).view(np.int64)
    if len(hashes) < window:
        return sequences[:0], sequences
    return sliding_minimum(sequences, window - anchor + 1), sequences


def anchors(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """``doc_id``, each distinct ``anchor`` in it and in how many ``places`` of the document."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, sizes = [], [], []
            for text in batch.column(1):
                of_windows, sequences = window_anchors(word_hashes(words_of(text.as_py())), window, anchor)
                distinct = np.unique(of_windows[np.flatnonzero(np.diff(of_windows, append=0))])
                sequences = np.sort(sequences)
                found.append(distinct)
                places.append(sequences.searchsorted(distinct, "right") - sequences.searchsorted(distinct))
                sizes.append(len(distinct))
            if sizes:
                yield pa.record_batch([pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes),
                                                pa.int64()),
                                       pa.array(np.concatenate(found)), pa.array(np.concatenate(places), pa.int64())],
                                      ["doc_id", "anchor", "places"])

    return documents.mapInArrow(find, "doc_id long, anchor long, places long")


def anchored_windows(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """``passage`` (hash), ``doc_id`` and ``start`` of the windows whose anchor is in the row's ``anchors``, if any."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, repeated in zip(*batch.columns):
                if not repeated.is_valid:
                    continue
                hashes = word_hashes(words_of(text.as_py()))
                of_windows, _ = window_anchors(hashes, window, anchor)
                starts = np.flatnonzero(np.isin(of_windows, repeated.values.to_numpy()))
                passages = rolling_hashes(hashes, window).view(np.int64)[starts]
                yield pa.record_batch([pa.array(passages), pa.array(np.full(len(starts), doc_id.as_py(), np.int64)),
                                       pa.array(starts.astype(np.int32))], ["passage", "doc_id", "start"])

    return documents.mapInArrow(find, "passage long, doc_id long, start int")


def without_windows(documents: DataFrame, window: int) -> DataFrame:
    """Cut the windows at ``starts`` out of each text: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = words_of(text.as_py())
                counts.append(len(words))
                removed.append(0)
                if starts.is_valid:
                    changes = np.zeros(len(words) + 1, np.int64)
                    places = starts.values.to_numpy()
                    np.add.at(changes, places, 1)
                    np.add.at(changes, places + window, -1)
                    stays = np.cumsum(changes)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                    removed[-1] = counts[-1] - len(words)
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return documents.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Remove every window of words that occurs more than once, within or across documents.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the words ``kept``, joined by single
    spaces. ``doc_id`` names a document, so it must not repeat; no other column is read.
    Null and empty texts have no words, and texts shorter than a window keep all of theirs.
    """
    documents = documents.select("doc_id", "text")
    found = materialize(anchors(documents, window, anchor), "passage-anchors")
    repeated = materialize(found.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1")
                           .select("anchor"), "repeated-anchors")
    by_document = materialize(found.select("doc_id", "anchor").join(repeated, "anchor")
                              .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "document-anchors")
    # Outer joins here and below need the same shuffle of the texts, which Spark then does only once.
    windows = anchored_windows(documents.join(by_document, "doc_id", "left").select("doc_id", "text", "anchors"),
                               window, anchor)
    twice = windows.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    starts = windows.join(twice, "passage").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return without_windows(documents.join(starts, "doc_id", "left").select("doc_id", "text", "starts"), window)


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
