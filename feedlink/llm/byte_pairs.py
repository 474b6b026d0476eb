"""Byte-level BPE encoding and decoding of whole documents.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column:
a quarter of the rows' Arrow overhead of integer arrays, and ready for hashing or files.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split rule that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(PATTERN)

CHUNK = 1 << 16  # characters of a text that are split into pieces on their own
OVERLAP = 256  # further characters that a chunk shares with the next one
LOOKAHEAD = 2  # characters after a piece that can still change where it ends
DOCUMENTS = 256  # that leave a Python worker at once
CACHED_PIECES = 400_000  # encoded pieces that a Python worker remembers


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Ranks of one vocabulary with the pieces encoded so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.pieces = _Pieces(self.encoding)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, split_pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Packed ids by piece; emptied when full, as rare pieces would fill it for good."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        return ids


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a rank file, loaded once per Python worker."""
    return Codec(path)


def split_pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The pieces of ``text`` that are encoded separately, in order.

    A long text is cut into overlapping chunks that threads split independently. A chunk
    may start inside a piece, so its first boundaries can be wrong; from the first
    boundary that it shares with the chunk before, both agree, as a piece depends only on
    what follows its start. Where they don't meet (a run longer than the overlap), single
    pieces are matched on the whole text until they do.
    """
    if len(text) <= chunk + overlap:
        return PIECES.findall(text)
    lows = range(0, len(text), chunk)
    with ThreadPoolExecutor(4) as pool:
        split = pool.map(lambda low: PIECES.findall(text[low:low + chunk + overlap], concurrent=True), lows)
        pieces: list[str] = []
        at = 0
        for low, found in zip(lows, split):
            high = min(len(text), low + chunk + overlap)
            starts = list(accumulate(map(len, found), initial=low))
            while at < high and starts[first := bisect_left(starts, at)] != at:
                pieces.append(PIECES.match(text, at)[0])
                at += len(pieces[-1])
            if at >= high:
                continue
            last = min(bisect_left(starts, low + chunk), len(found))
            if high < len(text):
                while last > first and starts[last] > high - LOOKAHEAD:
                    last -= 1
            if last > first:
                pieces += found[first:last]
                at = starts[last]
    return pieces


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, packed ``ids`` and the ``decoded`` bytes of every document.

    Null texts count as empty, repeated rows are encoded each on their own, and columns
    other than ``doc_id`` and ``text`` are left out, whatever their names. One Python worker per
    core encodes and decodes, a few documents at a time, so that it holds one vocabulary and little text.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(ranks_path)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                some = batch.slice(start, DOCUMENTS)
                ids = [known.encode(text or "") for text in some["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some["doc_id"], "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array(map(known.decode, ids), pa.binary())})

    schema = documents.select("doc_id").schema.add("ids", "binary").add("decoded", "binary")
    return documents.select("doc_id", "text").mapInArrow(encoded, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(documents, rank_file("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
