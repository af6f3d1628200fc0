"""String predicates and cleaners used by the line parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a Java-style trim removes from both ends.
# U+3000 and other Unicode spaces are text and stay.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))
# A decimal number: optional sign, digits, optional fraction ("12", "-3", "12.0").
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The same between characters U+0000 to U+0020, which a cast to a number ignores too.
PADDED_INTEGER_PATTERN = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"
# One LIBSVM term entry "index:count".
TERM_PATTERN = r"\A[+-]?[0-9]+:[+-]?[0-9]+(\.[0-9]*)?\z"
# Runs of ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(c.endswith(F.lit("\r")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def control_trim(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends (SQL TRIM with a character set, no regex)."""
    return F.trim(c, F.lit(CONTROL_CHARS))


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def as_long(c: Column) -> Column:
    """The value as a 64-bit integer, or null when it is not a base-10 integer in range."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def padded_long(c: Column) -> Column:
    """``as_long(control_trim(c))`` without making the trimmed text."""
    return F.when(c.rlike(PADDED_INTEGER_PATTERN), c.try_cast("bigint"))


def rows_where(rows: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """The named ``columns`` of the rows that meet ``condition``.

    Unlike a filter, this is not moved below the steps that made ``rows``, so costly
    expressions that the condition needs, such as the parts of a line, are computed once.
    """
    return rows.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def drop_trailing(c: Column, sep: str) -> Column:
    """Remove trailing copies of the one-character ``sep``, so a split drops trailing empty fields."""
    return F.rtrim(c, F.lit(sep))
