"""Lenient parsing of text fields into typed columns.

Feeds deliver every field as text.  A value that does not have the expected
form becomes NULL instead of failing the job (ANSI casts would raise), and
forms that Spark's casts accept but the feeds do not mean (``'1d'``, ``'NaN'``,
``'2021-01-15'`` for a timestamp) are rejected by an explicit pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import strip_outer_ws

# Dot-decimal number with optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date, then 'T' or a space, then a clock time with an optional fraction; there is no year 0.
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# Date with an optional 'T' or space time part.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Outer white space removed, then a dot-decimal number; anything else is NULL."""
    raw = _col(c)
    s = strip_outer_ws(raw)
    # Most values have nothing to remove, and looking for it costs more than the match.
    return (F.when(raw.rlike(NUMBER_PATTERN.replace("$", r"\z")), raw.try_cast("double"))
            .when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))


def parse_count(c: Column | str) -> Column:
    """Impact count: a parsed number, with null, empty or words as 0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def parse_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD[T ]HH:MM:SS[.fraction]' to a timestamp; other forms and impossible dates are NULL."""
    s = _col(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' with an optional time part to a date; other forms ('DD/MM/YYYY') are NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
