"""Parsers for pit-stop durations, race times, points and positions.

Each function maps one text column to typed values with built-in regular
expressions; nothing here looks at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import col_of, is_blank, leading_int, strip_ws

# Pit-stop duration read from the start of the text: optional minutes, two-digit
# seconds and three-digit milliseconds, as in "1:02.345" or "22.213".
STOP_DURATION = r"^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})"

# Race time cell patterns, tested in this order (a lapped car before a gap,
# because "+1 lap" also starts with '+').
LAPPED = r"(?iU)^\+?\s*([0-9]+)\s*laps?\b"
CLOCK = r"^(?:([0-9]{1,2}):)?([0-9]{1,2}):([0-9]{2})\.([0-9]{3})"
GAP = r"(?U)^\+\s*(?:(?:([0-9]+):)?([0-9]+):)?([0-9]+)(?:\.([0-9]{1,3}))?"

# Points: the leading number, digits with optional decimals.
POINTS = r"^([0-9]+(?:\.[0-9]+)?)"
# Position: the leading run of ASCII digits, or else of letters.
POSITION = r"^([0-9]+|\p{L}+)"


def _group_long(text: Column, pattern: str, idx: int) -> Column:
    g = F.regexp_extract(text, pattern, idx)
    return F.when(g != "", g.try_cast("long")).otherwise(F.lit(0).cast("long"))


def stop_duration_s(c: Column | str) -> Column:
    """Seconds of a pit-stop duration text, NULL when it does not parse.

    "[M:]SS.mmm" at the start gives minutes * 60 + seconds; otherwise the whole
    trimmed text is read as a decimal number ("23" is 23.0); "", "n/a" and
    "1:05:14.123" are NULL.
    """
    text = col_of(c)
    matched = text.rlike(STOP_DURATION)
    ms = (
        _group_long(text, STOP_DURATION, 1) * 60000
        + _group_long(text, STOP_DURATION, 2) * 1000
        + _group_long(text, STOP_DURATION, 3)
    )
    plain = strip_ws(text).try_cast("decimal(38,10)").cast("double")
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        matched, ms.cast("double") / 1000.0
    ).otherwise(plain)


def points_value(c: Column | str) -> Column:
    """Points of a footnoted cell: blank is 0, else the leading number, else NULL."""
    text = strip_ws(c)
    num = F.regexp_extract(text, POINTS, 1)
    return F.when(is_blank(c), F.lit(0.0)).when(num != "", num.cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def position_value(c: Column | str) -> Column:
    """Leading digits of the trimmed cell, else its leading letters, else NULL."""
    tok = F.regexp_extract(strip_ws(c), POSITION, 1)
    return F.when(tok != "", tok)


def laps_value(c: Column | str) -> Column:
    """Leading digits of the laps cell as an int."""
    return leading_int(c)


def time_fields(c: Column | str) -> dict[str, Column]:
    """Classify a Time/Retired cell and parse its numeric parts.

    Returns columns ``time_kind`` (lapped, clock, gap, status or NULL for a blank
    cell), ``clock_ms``, ``gap_ms``, ``laps_down`` and ``status``; the fields not
    of the row's kind are NULL.
    """
    text = strip_ws(c)
    blank = is_blank(c)
    is_lapped = text.rlike(LAPPED)
    is_clock = text.rlike(CLOCK)
    is_gap = text.rlike(GAP)
    kind = (
        F.when(blank, F.lit(None).cast("string"))
        .when(is_lapped, F.lit("lapped"))
        .when(is_clock, F.lit("clock"))
        .when(is_gap, F.lit("gap"))
        .otherwise(F.lit("status"))
    )
    clock_ms = (
        (_group_long(text, CLOCK, 1) * 60 + _group_long(text, CLOCK, 2)) * 60000
        + _group_long(text, CLOCK, 3) * 1000
        + _group_long(text, CLOCK, 4)
    )
    frac = F.rpad(F.regexp_extract(text, GAP, 4), 3, "0")
    gap_ms = (
        (_group_long(text, GAP, 1) * 60 + _group_long(text, GAP, 2)) * 60000
        + _group_long(text, GAP, 3) * 1000
        + frac.try_cast("long")
    )
    laps_down = F.regexp_extract(text, LAPPED, 1).try_cast("int")
    return {
        "time_kind": kind,
        "clock_ms": F.when(kind == "clock", clock_ms),
        "gap_ms": F.when(kind == "gap", gap_ms),
        "laps_down": F.when(kind == "lapped", laps_down),
        "status": F.when(kind == "status", text),
    }


def truncated_gap_parts(c: Column | str) -> tuple[Column, Column]:
    """Gap milliseconds as the original tool computed them, and a "treat as lapped" flag.

    The gap text without '+' and spaces is split on ':'.  One part: its first
    three characters are the seconds ("5.123" gives 5.1, "22.457" gives 22.0).
    Two parts: minutes * 60 plus the first three characters of the seconds
    ("1:05.678" gives 65.0).  Three parts count as a lapped car.
    """
    text = F.regexp_replace(col_of(c), r"[+ ]", "")
    parts = F.split(text, ":")
    n = F.size(parts)

    def head3(p: Column) -> Column:
        return F.substring(p, 1, 3).try_cast("decimal(20,6)")

    secs = F.when(n == 1, head3(F.get(parts, 0))).when(
        n == 2, F.get(parts, 0).try_cast("decimal(20,6)") * 60 + head3(F.get(parts, 1))
    )
    return (secs * 1000).cast("long"), n >= 3
