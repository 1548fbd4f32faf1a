"""User identifiers.

A uid is one prefix character followed by a number. The profile joins users
both by the whole text and by that number (the user key), so both forms are
needed: ``U000000042``, ``X000000042`` and ``U42`` share key 42.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tidemark.functions.parse import INT_PATTERN


def nonempty(col: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def user_key(uid: str | Column = "uid") -> Column:
    """The uid without its first character, as a 32-bit signed integer.

    Only an optional sign followed by ASCII digits that fits the range is
    accepted; blanks, letters and overflow give NULL, as do NULL and empty ids.
    """
    c = F.col(uid) if isinstance(uid, str) else uid
    rest = F.substring(c, 2, 1 << 30)
    return F.when(rest.rlike(INT_PATTERN), rest.try_cast("int")).cast("int")
