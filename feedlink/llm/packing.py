"""Packing of tokenised documents into sequences of fixed length with little padding.

Every task packs the documents it reads, a bounded number of tokens at a time, so nothing
is shuffled and a lost executor costs only its own tasks. Best-fit decreasing needs a few
thousand documents at once to fill windows almost completely, which is far less than a
task reads.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.llm.byte_pairs import codec, rank_file

LENGTH = 2048  # tokens of a sequence
END_OF_DOCUMENT = 1  # id that closes every document
BUFFERED_TOKENS = 6_000_000  # tokens that a task packs together
CACHED_WORDS = 600_000  # encoded words that a Python worker remembers

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


class WordEncoder(dict):
    """Packed ids of words that follow a space.

    A single space between words always starts a new piece of the tokeniser, so a text can
    be encoded word by word, most of them from this table. Only runs of white space around
    a space need the whole text.
    """

    spaces_meet = re.compile(r"\s \s").search

    def __init__(self, ranks_path: str):
        super().__init__()
        self.encoding = codec(ranks_path).encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.whole(" " + word)
        return ids

    def whole(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if self.spaces_meet(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)  # windows below each node
        self.by_capacity: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, window: int, capacity: int) -> None:
        if capacity:
            self.by_capacity[capacity].append(window)
            self._count(capacity, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``needed``."""
        node = self.leaves + needed
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.by_capacity[capacity].pop(), capacity

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], length: int) -> tuple[list[tuple[int, int]], int]:
    """``(window, offset)`` of every piece of at most ``length`` tokens, and the windows used."""
    windows, used = OpenWindows(length), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, capacity = windows.take_tightest(lengths[piece]) or (used, length)
        used = max(used, window + 1)
        places[piece] = window, length - capacity
        windows.add(window, capacity - lengths[piece])
    return places, used


def pack_tokens(documents: list[tuple[int, bytes]], length: int, first_id: int) -> tuple[list[tuple], int]:
    """Rows of PIECE_SCHEMA for documents given as packed ids, and the sequences used.

    Documents longer than a window are first cut into full windows and a rest.
    """
    pieces = [(doc_id, start, ids[4 * start:4 * (start + length)], len(ids) // 4)
              for doc_id, ids in documents for start in range(0, len(ids) // 4, length)]
    places, used = best_fit_decreasing([len(ids) // 4 for _, _, ids, _ in pieces], length)
    return [(doc_id, start, len(ids) // 4, ids, total, first_id + window, offset)
            for (doc_id, start, ids, total), (window, offset) in zip(pieces, places)], used


def pack_documents(documents: DataFrame, ranks_path: str, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece.

    A row holds the piece's packed ``ids``, where it starts in its document, and its place
    in its sequence. Null and empty texts are a document of the closing id alone, repeated
    rows are packed each on their own, ties in length keep any order, and columns other
    than ``doc_id`` and ``text`` are left out.
    """
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                        for name, kind in (column.split() for column in PIECE_SCHEMA.split(", "))])
    end = struct.pack("<I", END_OF_DOCUMENT)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_encoder(ranks_path)
        first_id = TaskContext.get().partitionId() << 33
        held: list[tuple[int, bytes]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal first_id
            rows, used = pack_tokens(held, length, first_id)
            first_id += used
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)],
                                   schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, words.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= BUFFERED_TOKENS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, PIECE_SCHEMA)


_encoders: dict[str, WordEncoder] = {}


def _word_encoder(ranks_path: str) -> WordEncoder:
    """One encoder per Python worker, so that its table outlives a task."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = WordEncoder(ranks_path)
    return _encoders[ranks_path]


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
