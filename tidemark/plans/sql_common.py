"""Pieces of the DuckDB reference SQL shared by several queries."""

from __future__ import annotations


def sql_user_key(c: str) -> str:
    """The user key in SQL: the uid without its first character when that is
    an optional sign and ASCII digits that fit 32 bits."""
    return (f"CASE WHEN regexp_full_match(substr({c}, 2), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(substr({c}, 2) AS INTEGER) END")


# Unicode White_Space as an RE2 character class.
WS_CLASS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def sql_normalize(c: str) -> str:
    """Trim white space, collapse inner runs to one space, lower-case."""
    trimmed = f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{WS_CLASS}+', ' ', 'g'))"


def nonempty(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"
