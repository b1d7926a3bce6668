"""Text cleaning expressions shared by the table jobs.

Everything here returns a Spark ``Column`` built from built-in functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware so that non-breaking spaces count.
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space at both ends, non-breaking spaces included."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def leading_int(c: Column | str) -> Column:
    """The leading run of ASCII digits of the trimmed text as an int, else NULL."""
    return _try_int(F.regexp_extract(strip_ws(c), r"^([0-9]+)", 1))


def _try_int(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("int")).otherwise(c.try_cast("int"))


def whole_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal, kept as an int only when it is whole (44.0 is 44)."""
    d = strip_ws(c).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def url_season(url: Column | str) -> Column:
    """Season of a page url: the first four digits between '/' and '_', else NULL."""
    return _try_int(F.regexp_extract(col_of(url), r"/([0-9]{4})_", 1))


def url_slug(url: Column | str) -> Column:
    """The text after the url's last '/', left percent-encoded."""
    return F.substring_index(col_of(url), "/", -1)


def url_series(url: Column | str) -> Column:
    """Championship code of a season page: last segment after its first '_', lower case."""
    rest = F.regexp_extract(url_slug(url), r"^[^_]*_(.*)$", 1)
    return F.when(rest != "", F.lower(rest))
