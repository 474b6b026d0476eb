"""Secrets in text: credential assignments, access keys, digests and structured keys.

Plain patterns find what looks like a credential by its form. Longer encoded runs are
reported only after their structure is confirmed: a signed token must start with a header
object that names its algorithm, key material must decode to nested fields whose lengths
add up exactly, and other encoded text must itself hold a credential.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("token", "key", "encoded")
KINDS = PATTERN_KINDS + STRUCTURE_KINDS

ASSIGNMENT = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
LEAST_VALUE = 12  # characters of an assigned value
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Keys in JSON or source strings have their line breaks, and sometimes slashes, written with backslashes.
ESCAPE = re.compile(r"\\+(?:[nrt]|(?=/))")
KEY_BLOCK = re.compile(
    rf"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]++|{ESCAPE.pattern})+)-----END \1-----")
ENCODED_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9A-Z])[A-Za-z0-9+/_-]{24,}={0,2}")

SPANS = "array<struct<kind: string, start: int, end: int>>"


def decoded(run: str) -> bytes:
    """The bytes of a hex or base64 run in either alphabet; empty if it is neither."""
    try:
        if len(run) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", run):
            return bytes.fromhex(run)
        plain = re.sub(r"\s", "", run).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token is an object that names its algorithm."""
    try:
        header = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def nested_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER fields that fill ``data`` exactly, else None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def is_key(data: bytes) -> bool:
    """Whether bytes are an encoded private key.

    Private keys hold an octet string after their version or algorithm, or a row of at least six numbers.
    Public keys and certificates have a similar form, but a bit string or fewer numbers there.
    """
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at < len(data)
    if len(data) < 32 or data[0] != 0x30:
        return False
    outer = nested_fields(data)
    inner = nested_fields(outer[0][1]) if outer and len(outer) == 1 else None
    tags = [tag for tag, _ in inner or []]
    number, octets, sequence = 0x02, 0x04, 0x30
    return tags[:2] == [sequence, octets] or tags[:1] == [number] and (octets in tags[1:3] or tags[:6] == [number] * 6)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans found by form alone, leftmost and without overlap within a kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *match.span()) for match in ASSIGNMENT.finditer(text) if len(match[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [("access", *match.span()) for match in ACCESS_KEY.finditer(text)]
    return spans + [("hex", *match.span()) for match in HEX_RUN.finditer(text)]


def structure_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of encoded runs whose decoded structure is that of a secret."""
    spans = []
    if "eyJ" in text:
        spans += [("token", *match.span()) for match in SIGNED_TOKEN.finditer(text)
                  if is_token_header(match[0].split(".")[0])]
    if "PRIVATE KEY-----" in text:
        spans += [("key", *match.span()) for match in KEY_BLOCK.finditer(text) if is_key(decoded(ESCAPE.sub("", match[2])))]
    for match in ENCODED_RUN.finditer(text):
        start, end = match.span()
        if any(a < end and start < b for _, a, b in spans):
            continue
        data = decoded(match[0])
        if is_key(data):
            spans.append(("key", start, end))
        elif data.isascii() and pattern_spans(data.decode("ascii")):
            spans.append(("encoded", start, end))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end) in code points, by start and then kind."""
    return sorted(pattern_spans(text) + structure_spans(text), key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column | str) -> Column:
    """Spans of secrets in a text column; null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)]
                          for text in texts], dtype=object)

    return spans(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def redact(text: Column | str, mark: str = "[secret]") -> Column:
    """A text column with every secret replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else _without(text, find_secrets(text), mark) for text in texts],
                         dtype=object)

    return redacted(text)


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """Overlapping spans share one mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def of_kind(*kinds: str) -> Callable[[Column], Column]:
    """A test of a span's kind for ``F.filter``."""
    return lambda span: span["kind"].isin(*kinds)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and where each of them stands.

    Repeated rows are reported each on their own.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", secret_spans("text").alias("found"))
    by_pattern = F.filter("found", of_kind(*PATTERN_KINDS))
    counts = [F.size(F.filter("found", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
