"""Compression of vectors to one byte for each of their parts (product quantisation).

Every part position has a codebook, found by k-means on integer vectors, so that results don't
depend on how Spark deals the rows out. Most distances are never computed: every part keeps the
few entries closest to it with a lower bound for each, in order, and one bound for all others.
When entries move, the bounds shrink by how far they moved. Comparing the exact distance to a
part's own entry with the bounds tells how many of the close entries may have come nearer,
and only if the outer bound fails are all entries compared. The number of close entries adapts
to what the last pass needed. Floating-point results decide only where rounding can't matter;
other cases are settled in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.llm.vectors import matrix
from feedlink.session import materialize

SCALE = 1024
LARGEST = 1 << 26  # of an integer component, so that squared distances fit in 64 bits
PARTS, ENTRIES, ROUNDS = 4, 256, 4

MOST_CLOSE, LEAST_CLOSE = 16, 3  # close entries that a part keeps
SUFFICIENT = 0.95  # share of parts for which their number should do
SLACK = 1e-5  # relative error allowed to bounds, which are stored in single precision
CHUNK = 4096  # parts whose distances to all entries are in memory at once

# What a pass keeps for each vector, with the parts' values one after the other.
STATE = [("codes", T.ShortType()), ("close", T.ShortType()), ("bounds", T.FloatType()), ("needed", T.ShortType())]


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``vector`` of rows with finite components only.

    Components are ``floor(1024 * x)``, and at most 2^26 in size. Empty vectors and those of
    another length than most are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))
    vectors = embeddings.where(finite & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: bounded(x).cast("int")).alias("vector"))
    vectors = materialize(vectors, "integer-vectors")
    usual = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    return vectors.where(F.size("vector") == F.lit(usual))


def cut(vectors: np.ndarray) -> np.ndarray:
    """Vectors as (position, vector, component) of their parts, filled up with zeros to equal lengths."""
    padded = np.pad(vectors.astype(np.int64), ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return padded.reshape(len(vectors), PARTS, -1).swapaxes(0, 1)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    difference = parts - entries
    return np.einsum("...i,...i->...", difference, difference)


def compare_all(parts: np.ndarray, entries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` closest entries of each part, the nearest first, with bounds for them and for the others."""
    floats, norms = entries.astype(float), squared_distances(entries, 0).astype(float)
    own = squared_distances(parts, 0).astype(float)[:, None]
    about = own - 2 * (parts.astype(float) @ floats.T) + norms
    # Up to 2^53, all terms are integers that floats hold exactly.
    error = np.where(own + norms.max() < 2.0 ** 51, 0, (own + norms.max()) * (parts.shape[1] + 4) * 2.0 ** -50)
    nearest = about.argmin(1)  # the first of equal ones
    for i in np.flatnonzero((error[:, 0] > 0) & ((about <= about.min(1, keepdims=True) + 2 * error).sum(1) > 1)):
        nearest[i] = squared_distances(parts[i], entries).argmin()
    lengths = np.sqrt(np.maximum(about - error, 0)) * (1 - SLACK)
    lengths[np.arange(len(parts)), nearest] = -1  # so that it comes first; this bound isn't used
    lengths = np.pad(lengths, ((0, 0), (0, max(0, count + 1 - len(entries)))), constant_values=np.inf)
    order = np.argpartition(lengths, count, 1)[:, :count + 1]
    bounds = np.take_along_axis(lengths, order, 1)
    by_length = bounds.argsort(1)
    close = np.minimum(np.take_along_axis(order, by_length, 1)[:, :count], len(entries) - 1)
    return close, np.take_along_axis(bounds, by_length, 1)


def compare_close(parts: np.ndarray, entries: np.ndarray, close: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Update the close entries of each part and their bounds, and return how many had to be compared."""
    count = close.shape[1]
    own = np.sqrt(squared_distances(parts, entries[close[:, 0]])) * (1 + SLACK)
    following = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1]  # bounds of an entry and all after it
    needed = 1 + (following[:, 1:] <= own[:, None]).sum(1)
    some = np.flatnonzero((needed > 1) & (needed <= count))
    distances = squared_distances(parts[some, None], entries[close[some]])
    order = np.lexsort((close[some], distances))  # equal distances by index
    close[some] = np.take_along_axis(close[some], order, 1)
    bounds[some, :count] = np.sqrt(np.take_along_axis(distances, order, 1)) * (1 - SLACK)
    rest = np.flatnonzero(needed > count)
    for low in range(0, len(rest), CHUNK):
        rows = rest[low:low + CHUNK]
        close[rows], bounds[rows] = compare_all(parts[rows], entries, count)
    return needed


def assign(vectors: DataFrame, codebooks: np.ndarray, moved: np.ndarray, count: int) -> DataFrame:
    """``vectors`` with the nearest entry of each part, the ``error`` and what the next pass needs to know.

    ``codebooks`` are (position, entry, component); ``moved`` is how far each entry has moved
    since the last pass, if there was one.
    """
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            known = "close" in batch.schema.names
            state: dict[str, list[np.ndarray]] = {name: [] for name, _ in STATE}
            error = np.zeros(len(batch), np.int64)
            for position, (parts, entries) in enumerate(zip(cut(matrix(batch["vector"])), codebooks)):
                if known:
                    close, bounds = (matrix(batch[name]).reshape(len(batch), PARTS, -1)[:, position].astype(kind)
                                     for name, kind in (("close", np.int64), ("bounds", float)))
                    bounds[:, :-1] -= moved[position][close]
                    bounds[:, -1] -= moved[position].max()
                    bounds[:, count] = bounds[:, count:].min(1)  # fewer close entries may do from now on
                    close, bounds = close[:, :count].copy(), bounds[:, :count + 1].copy()
                else:
                    close, bounds = np.zeros((len(batch), count), np.int64), np.full((len(batch), count + 1), -np.inf)
                needed = compare_close(parts, entries, close, bounds)
                error += squared_distances(parts, entries[close[:, 0]])
                for name, values in zip(state, (close[:, :1], close, bounds, needed[:, None])):
                    state[name].append(values)
            columns = {name: batch[name] for name in ("vec_id", "label", "vector")} | {"error": pa.array(error)}
            for name, _ in STATE:
                values = np.concatenate(state[name], 1)
                columns[name] = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]),
                    pa.array(values.ravel().astype(np.float32 if name == "bounds" else np.int16)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*vectors.select("vec_id", "label", "vector").schema, T.StructField("error", T.LongType())])
    for name, kind in STATE:
        schema.add(name, T.ArrayType(kind))
    return vectors.mapInArrow(passed, schema)


def part_sums(assigned: DataFrame, entries: int, width: int) -> DataFrame:
    """``position``, ``entry``, the number of its parts and their componentwise sums, added up in each task first."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((PARTS, entries), np.int64), np.zeros((PARTS, entries, width), np.int64)
        for batch in filter(len, batches):
            for position, (parts, codes) in enumerate(zip(cut(matrix(batch["vector"])), matrix(batch["codes"]).T)):
                counts[position] += np.bincount(codes, minlength=entries)
                for i in range(width):  # the sums of a batch are small enough to be exact
                    sums[position, :, i] += np.bincount(codes, parts[:, i], entries).astype(np.int64)
        positions, used = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "position": pa.array(positions), "entry": pa.array(used), "parts": pa.array(counts[positions, used]),
            "sums": pa.array(list(sums[positions, used]), pa.list_(pa.int64()))})

    partial = assigned.select("vector", "codes").mapInArrow(summed, "position long, entry long, parts long, sums array<long>")
    return partial.groupBy("position", "entry").agg(
        F.sum("parts").alias("parts"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))


def sufficient_count(assigned: DataFrame, count: int) -> int:
    """How many close entries would have done for most parts in the last pass; at most ``count``."""
    needed = sorted(assigned.select(F.explode("needed").alias("needed")).groupBy("needed").count().collect())
    shares = np.cumsum([row["count"] for row in needed]) / sum(row["count"] for row in needed)
    return min(count, max(LEAST_CLOSE, needed[int(np.argmax(shares >= SUFFICIENT))]["needed"]))


def compress(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors with finite components, and the codebooks that decode them.

    Returns ``vec_id``, ``label``, ``codes`` (an entry's index per part position) and ``error``
    (the squared distance to what the codes stand for), and the codebooks as an integer array of
    (position, entry, component). A codebook starts as the parts of the vectors with the smallest
    ids, repeated rows being taken each on its own. Equal distances go to the entry with the lower
    index. Entries that no part uses stay. For tables without usable vectors, both are empty.
    """
    vectors = integer_vectors(embeddings)
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).collect()
    if not first:
        empty = vectors.select("vec_id", "label", F.array().cast("array<smallint>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    codebooks = cut(np.array([row["vector"] for row in first]))
    moved, count = np.zeros(codebooks.shape[:2]), MOST_CLOSE
    for number in range(ROUNDS):
        vectors = materialize(assign(vectors, codebooks, moved, count), "assigned-vectors")
        if number:  # the first pass compares all entries
            count = sufficient_count(vectors, count)
        before, codebooks = codebooks, codebooks.copy()
        for row in part_sums(vectors, *codebooks.shape[1:]).collect():  # a row per entry at most
            codebooks[row["position"], row["entry"]] = np.array(row["sums"]) // row["parts"]
        moved = np.sqrt(squared_distances(codebooks, before)) * (1 + SLACK)
    coded = materialize(assign(vectors, codebooks, moved, count).select("vec_id", "label", "codes", "error"), "vector-codes")
    return coded, codebooks


def decompress(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for, in the scale of the originals."""
    return np.concatenate([entries[column] for entries, column in zip(codebooks, codes.T)], 1) / SCALE


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with their errors, summed by label as well, and a digest of the codebooks."""
    coded, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    by_label = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
