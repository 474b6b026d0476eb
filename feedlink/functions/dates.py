"""Review-time normalisation to zero-padded dd/mm/yyyy text.

Platform A publishes absolute, relative ("5 phút trước") and mixed times; platform B
publishes absolute times in several layouts. The collection instant is a parameter, so
relative times resolve the same way on every run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlink.functions.values import map_lookup, strip_ws

# Moment the feeds were collected; relative review times count back from it.
DEFAULT_AS_OF = "2025-05-01 00:10:00"

# Date layouts tried in order, month first when ambiguous, each with an optional time.
DATE_FORMATS = [
    "yyyy-M-d[ H:mm[:ss]]",
    "yyyy/M/d[ H:mm[:ss]]",
    "M/d/yyyy[ H:mm[:ss]]",
    "d/M/yyyy[ H:mm[:ss]]",
    "M-d-yyyy[ H:mm[:ss]]",
    "d-M-yyyy[ H:mm[:ss]]",
    "yyyy-M-d'T'H:mm[:ss]",
]

# Vietnamese "N <unit> ago" phrases, tested in this order, with the unit in seconds.
# A month counts as 30 days. Seconds and years have no rule.
RELATIVE_UNITS = [
    ("phút trước", 60),
    ("giờ trước", 3600),
    ("ngày trước", 86400),
    ("tuần trước", 7 * 86400),
    ("tháng trước", 30 * 86400),
]

OUTPUT_FORMAT = "dd/MM/yyyy"
_FIRST_DAY_EPOCH = -62135596800  # 0001-01-01T00:00:00, the earliest representable date


def _epoch_seconds(as_of: str) -> int:
    dt = datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp())


# Cheap shape tests, one per layout above: a loose superset of the text each layout can
# parse. A layout is tried only on text of its shape, so most rows skip the failing
# parses (which throw inside the date parser) without changing any result.
_TIME = r"( [0-9]+:[0-9]+(:[0-9]+)?)?"
DATE_SHAPES = [
    rf"^[0-9]+-[0-9]+-[0-9]+{_TIME}$",
    rf"^[0-9]+/[0-9]+/[0-9]+{_TIME}$",
    rf"^[0-9]+/[0-9]+/[0-9]+{_TIME}$",
    rf"^[0-9]+/[0-9]+/[0-9]+{_TIME}$",
    rf"^[0-9]+-[0-9]+-[0-9]+{_TIME}$",
    rf"^[0-9]+-[0-9]+-[0-9]+{_TIME}$",
    r"^[0-9]+-[0-9]+-[0-9]+T[0-9]+:[0-9]+(:[0-9]+)?$",
]


def parse_mixed_date(c: Column) -> Column:
    """Timestamp from the first layout of ``DATE_FORMATS`` that parses; else null."""
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))
                        for fmt, shape in zip(DATE_FORMATS, DATE_SHAPES)])


def format_mixed_date(c: Column) -> Column:
    return F.date_format(parse_mixed_date(c), OUTPUT_FORMAT)


def relative_date(c: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """dd/mm/yyyy of ``as_of`` minus N units for "N <unit> trước"; null otherwise.

    The unit is that of the first phrase contained in the text; N is the first run of
    digits anywhere in it. Without digits, or if the date would fall before year 1, the
    result is null so the caller can try other rules.
    """
    unit = None
    for phrase, seconds in RELATIVE_UNITS:
        cond = c.contains(phrase)
        unit = F.when(cond, F.lit(seconds)) if unit is None else unit.when(cond, F.lit(seconds))
    n = F.regexp_extract(c, r"([0-9]+)", 1)
    n = F.when(F.length(n).between(1, 15), n.try_cast("long"))
    back = F.try_multiply(n, unit.cast("long"))
    epoch = F.lit(_epoch_seconds(as_of)).cast("long") - back
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch / 86400).cast("int"))
    return F.when(epoch >= F.lit(_FIRST_DAY_EPOCH), F.date_format(day, OUTPUT_FORMAT))


def primary_review_time(c: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Platform A review time.

    First matching rule: null → null; text holding both `:` and `/` → its second
    space-separated token, unchecked (`10:30 03/04/2024`→`03/04/2024`); a relative phrase
    → as_of minus N units; a date in ``DATE_FORMATS`` → dd/mm/yyyy; else null.
    """
    parts = F.split(c, " ")
    clock_first = c.contains(":") & c.contains("/") & (F.size(parts) > 1)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(clock_first, F.get(parts, 1))
            .otherwise(F.coalesce(relative_date(c, as_of), format_mixed_date(c))))


# d/m/yyyy with one- or two-digit day and month: kept exactly as published.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def secondary_review_time(c: Column) -> Column:
    """Platform B review time.

    null → null; `d/m/yyyy` passes unchanged (even impossible dates); a date or
    date-time in ``DATE_FORMATS`` → dd/mm/yyyy; the text `NaT` → null; other text is
    kept as it is.
    """
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c.rlike(DAY_MONTH_YEAR), c)
            .otherwise(F.coalesce(format_mixed_date(c),
                                  F.when(c == "NaT", F.lit(None).cast("string")).otherwise(c))))


def review_date(c: Column) -> Column:
    """Typed date of a day/month/year review time; null when it is not a valid date."""
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
_CLOCK = r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?(\s*[ap]m)?"
_GAP = r"[\s,-]+"
# Pattern and the groups that hold day, month and year.
FREE_LAYOUTS = [
    (r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})$", (3, 2, 1)),
    (rf"^([0-9]{{1,2}}){_GAP}([a-z]+){_GAP}([0-9]{{4}})$", (1, 2, 3)),
    (rf"^([a-z]+){_GAP}([0-9]{{1,2}}){_GAP}([0-9]{{4}})$", (2, 1, 3)),
    (rf"^([0-9]{{4}}){_GAP}([a-z]+){_GAP}([0-9]{{1,2}})$", (3, 2, 1)),
]
DAY_FIRST = (r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$", (1, 2, 3))
MONTH_FIRST = (DAY_FIRST[0], (2, 1, 3))


def free_form_date(c: Column, month_first: bool = False) -> Column:
    """Date of a text that is one date, alone or with a clock time before or after it; else null.

    Dates are in digits, or have an English month name or its first three letters: `3 April 2024`,
    `Apr 3, 2024`, `2024-Apr-03`. Years have four digits and case doesn't matter. Digits that could be
    either are day/month, or month/day with ``month_first``. The clock time isn't checked.
    """
    text = F.lower(strip_ws(c))
    alone = F.when(text.rlike(rf"^{_CLOCK}{_GAP}"), F.regexp_replace(text, rf"^{_CLOCK}{_GAP}", "")).otherwise(
        F.regexp_replace(text, rf"{_GAP}{_CLOCK}$", ""))
    numbers = {name: i for i, month in enumerate(MONTHS, 1) for name in (month, month[:3])}

    def read(pattern: str, groups: tuple[int, int, int]) -> Column:
        day, month, year = (F.regexp_extract(alone, pattern, group) for group in groups)
        number = F.coalesce(map_lookup(numbers, month).cast("string"), month)
        return F.when(alone.rlike(pattern), F.try_to_date(F.concat_ws("/", day, number, year), "d/M/yyyy"))

    in_digits = [MONTH_FIRST, DAY_FIRST] if month_first else [DAY_FIRST]
    return F.coalesce(*[read(*layout) for layout in in_digits + FREE_LAYOUTS])
