"""Column expressions for numbers, ids and free text.

All are native Spark expressions (no Python UDF), safe under ANSI mode: invalid input
yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent literal, after trimming ASCII white space: `4.5`, `-3`,
# `1e2`, `.5`, `12.`. Text such as `4,5`, `12d`, `999+`, `nan` or empty is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space as Python's str.strip()/str.isspace() sees it: Unicode white space plus the
# ASCII separators U+001C..U+001F. Used with the (?U) flag.
_WS = r"[\s\x{1c}-\x{1f}]"
_WORD = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def is_number(c: Column | str) -> Column:
    """True when the text is a number by the number rule; null input gives false."""
    return F.coalesce(trim_ascii(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Text to double by the number rule; anything else is null."""
    t = trim_ascii(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_count(c: Column | str) -> Column:
    """Number rule, truncated toward zero, null to 0 (`12.9`→12, `999+`→0)."""
    return F.coalesce(to_number(c).try_cast("long"), F.lit(0).cast("long"))


def to_integral(c: Column | str) -> Column:
    """Number rule truncated toward zero, null when not a number (`5.0`→5, `12.9999999`→12)."""
    t = trim_ascii(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)").try_cast("long"))


def integral_text(c: Column | str) -> Column:
    """An id as integer text (`12.0`→`12`); null when it is not a number."""
    return to_integral(c).cast("string")


def namespace_id(prefix: str, c: Column | str) -> Column:
    """Source prefix in front of an id; a null id stays null."""
    return F.concat(F.lit(prefix), _col(c))


def strip_float_suffix(c: Column | str) -> Column:
    """Remove one trailing `.0` (`B_12.0`→`B_12`); `B_120`, `B_12.05`, `B_12.00` stay."""
    return F.regexp_replace(_col(c), r"\.0\z", "")


def ends_with_float_suffix(c: Column | str) -> Column:
    return F.coalesce(_col(c).endswith(".0"), F.lit(False))


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, NBSP, ...)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def normalize_name(c: Column | str) -> Column:
    """Name linkage key: lower-cased, ends stripped; inner spaces and accents kept."""
    return strip_ws(F.lower(_col(c)))


def _word_start(token: str) -> str:
    # The token must not follow a letter, digit or underscore (a word start).
    return rf"(?<!{_WORD}){token}"


def _whole_word(token: str) -> str:
    return rf"(?<!{_WORD}){token}(?!{_WORD})"


# Address abbreviations expanded for linkage, applied in this order. The first three
# fire where the letter starts a word; the street names only as whole words. No space is
# inserted, so `q.1` becomes `quận1`.
ADDRESS_RULES: list[tuple[str, str]] = [
    (_word_start(r"q\."), "quận"),
    (_word_start(r"p\."), "phường"),
    (_word_start(r"d\."), "đường"),
    (_whole_word("cmtt"), "cách mạng tháng tám"),
    (_whole_word("lvt"), "lê văn thiêm"),
    (_whole_word("lvd"), "lê văn duyệt"),
]


def normalize_address(c: Column | str) -> Column:
    """Address linkage key: lower-cased, stripped, white-space runs collapsed, then the
    abbreviation rules. No Unicode normalisation; null stays null."""
    out = strip_ws(F.lower(_col(c)))
    out = F.regexp_replace(out, rf"(?U){_WS}+", " ")
    for pattern, replacement in ADDRESS_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


# Literal map columns built once per Spark application and rule table: a rule table of
# many entries costs one driver round trip per literal to build.
_LITERAL_MAPS: dict[tuple, Column] = {}


def _literal_map(mapping: dict) -> Column:
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else "", tuple(mapping.items()))
    cached = _LITERAL_MAPS.get(key)
    if cached is None:
        pairs = []
        for k, v in mapping.items():
            pairs.extend([F.lit(k), F.lit(v)])
        cached = _LITERAL_MAPS[key] = F.create_map(*pairs)
    return cached


def map_lookup(mapping: dict, c: Column | str) -> Column:
    """Exact lookup in a literal map; a miss or null key gives null."""
    return F.try_element_at(_literal_map(mapping), _col(c))
