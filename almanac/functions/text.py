"""Cleaning of untyped text fields as the series files deliver them.

Fields are padded with U+0020 spaces only; Spark's `trim` removes exactly
those, leaving tabs and non-breaking spaces alone.  Numbers are read
strictly: a value is a decimal number or it is null, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with \A and \z: unlike `$`, `\z` does not match
# before a final line break, so "12\n" is not a number.
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A year as the reports compare it: exactly four decimal digits.
YEAR_PATTERN = r"\A[0-9]{4}\z"
# Whole numbers written with decimal digits only.
DIGITS_PATTERN = r"\A[0-9]+\z"

# White space that separates words in free text: space, tab, CR and LF.
WORD_SPACE = "[ \\t\\r\\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def double_value(c) -> Column:
    """Trimmed text read as a double, null unless it is a decimal number."""
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def four_digit_year(c) -> Column:
    """Trimmed year as int when it is exactly four digits, else null."""
    t = strip_spaces(c)
    return F.when(t.rlike(YEAR_PATTERN), t.cast("int"))


def digits_to_int(c) -> Column:
    """Trimmed text as int when it is only decimal digits (and fits), else null."""
    t = strip_spaces(c)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def is_unparseable(c) -> Column:
    """Non-empty trimmed text that is not a decimal number; null input is false."""
    t = strip_spaces(c)
    return F.coalesce((t != "") & ~t.rlike(DECIMAL_PATTERN), F.lit(False))


def is_blank(c) -> Column:
    """Empty or only space, tab, CR and LF; null input gives null."""
    return _col(c).rlike(f"\\A{WORD_SPACE}*\\z")


def word_count(c) -> Column:
    """Number of maximal runs of characters other than space, tab, CR, LF
    (counted by the matcher; no array of words is built)."""
    return F.regexp_count(_col(c), F.lit("[^ \\t\\r\\n]+"))
