"""Ordered rule cascades compiled to one CASE expression.

A cascade is a list of (condition, value) pairs evaluated in order, the first
true condition giving the value. Compiling the whole list into a single
``when`` chain keeps the work inside generated code instead of a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A regular expression that is nothing but words to choose from.
WORD_LIST = re.compile(r"[A-Za-z0-9 ]+(\|[A-Za-z0-9 ]+)*")


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END."""
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def pattern_cascade(text: Column, rules: Sequence[tuple[str, object]], default: object) -> Column:
    """First rule whose regular expression is found in ``text`` wins.

    A pattern that only lists words is looked up as these words, which takes a fraction of the time.
    """
    def found(pattern: str) -> Column:
        return contains_any(text, pattern.split("|")) if WORD_LIST.fullmatch(pattern) else text.rlike(pattern)

    return first_match([(found(pattern), value) for pattern, value in rules], default)


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of the literal words (case-sensitive)."""
    cond = None
    for word in words:
        c = text.contains(word)
        cond = c if cond is None else (cond | c)
    return cond


def clamp(c: Column, low: float, high: float) -> Column:
    """Bound a value to [low, high]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def kept_in_order(candidates: Sequence[tuple[Column, str | Column]], limit: int) -> Column:
    """Array of the texts whose condition holds, in order, at most ``limit``.

    Used for factor lists: ``slice(filter(array(when(c1, t1), ...), notnull), 1, n)``.
    """
    items = F.array(*[F.when(cond, F.lit(text)) for cond, text in candidates])
    return F.slice(F.filter(items, lambda x: x.isNotNull()), 1, limit)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the value as written to nine decimals.

    Rounding the double directly acts on its binary value, so 63.85 (stored
    as 63.8499999...) would round down; going through a decimal with nine
    places first rounds the value as it reads.
    """
    return F.round(c.cast("decimal(30,9)"), digits).cast("double")
