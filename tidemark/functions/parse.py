"""Strict parsing of delimited text fields.

Spark's casts are lenient (they trim blanks and accept shapes such as a bare
year), so every cast here sits behind a pattern that states exactly which text
is a number or a time. Patterns end in ``\\z`` rather than ``$`` because ``$``
also matches before a trailing line terminator, and a carriage return left at
the end of a line must make the field invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Optional sign, then ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Positive decimal record number (checked against the 64-bit range by the cast).
SEQ_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int32(c: str | Column) -> Column:
    """32-bit integer, or NULL when the text is not exactly a signed integer in range."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int")).cast("int")


def lenient_int64(c: str | Column) -> Column:
    """64-bit counter, or NULL for empty, blank, decimal, lettered or overflowing text."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint")).cast("bigint")


def strict_time(c: str | Column) -> Column:
    """Zone-less time to the microsecond, or NULL when the text has another
    shape or names no real calendar time (month 13, February 30, hour 24)."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def positive_seq(c: str | Column) -> Column:
    """A record number: ASCII digits with a value from 1 to 2^63-1, else NULL."""
    c = _col(c)
    v = F.when(c.rlike(SEQ_PATTERN), c.try_cast("bigint"))
    return F.when(v > 0, v).cast("bigint")


def render_time6(c: str | Column) -> Column:
    """A zone-less time as text ``yyyy-MM-dd HH:mm:ss.ffffff`` with always six
    fraction digits. Built from the time's own text form, so no time zone or
    daylight-saving rule can shift it."""
    s = _col(c).cast("string")
    frac = F.when(s.contains("."), F.substring_index(s, ".", -1)).otherwise(F.lit(""))
    return F.concat(F.substring_index(s, ".", 1), F.lit("."), F.rpad(frac, 6, "0"))


def split_keep_empty(c: str | Column, sep: str) -> Column:
    """Split on every occurrence of a one-character separator, keeping leading,
    inner and trailing empty items (an empty text gives one empty item)."""
    pattern = "\\Q" + sep + "\\E"
    return F.split(_col(c), pattern, -1)
