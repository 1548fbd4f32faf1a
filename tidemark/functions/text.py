"""Normalization of free-text tags (interests and skills)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode White_Space, which includes the ideographic space U+3000.
_WS = r"\p{IsWhite_Space}"


def normalize_tag(c: str | Column) -> Column:
    """Trim Unicode white space at both ends, collapse inner runs of white
    space to one ASCII space and lower-case by Unicode rules."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, f"^{_WS}+|{_WS}+\\z", "")
    return F.lower(F.regexp_replace(trimmed, f"{_WS}+", " "))
