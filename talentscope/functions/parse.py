"""Tolerant parsing of text feed values.

Every helper returns NULL for values it cannot read instead of failing, so
jobs keep running under ANSI mode on dirty feeds. Patterns are anchored, so
'85,000.00', 'confidential' or '<10' never parse as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Trimmed text read as a whole number of ``dtype``; NULL when not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def code_bigint(c: Column | str) -> Column:
    """Code text (trimmed) read as a 64-bit integer, else NULL."""
    return whole_number(c, "bigint")


def decimal_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal number (double); NULL when not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def iso_date(c: Column | str) -> Column:
    """Text in the form yyyy-mm-dd read as a date; NULL for any other text."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def digits_only(c: Column | str) -> Column:
    """The text with every non-digit removed."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def non_blank(c: Column | str) -> Column:
    """True when the text is not NULL and not empty after trimming."""
    t = _col(c)
    return t.isNotNull() & (F.trim(t) != F.lit(""))
