"""Per-entity record checks and typing, shared by landing-line ingest and
topic-message routing so the two can never disagree."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tidemark.functions.parse import lenient_int64, strict_int32, strict_time
from tidemark.schemas import ENTITIES, INT32, INT64, TIME


def typed_value(kind: str, text: Column) -> Column:
    """A field's typed value; NULL when malformed."""
    if kind == INT32:
        return strict_int32(text)
    if kind == INT64:
        return lenient_int64(text)
    if kind == TIME:
        return strict_time(text)
    return text


def reject_reason(tag: Column, items: Column, offset: int = 0) -> Column:
    """The first failing value check of a record whose fields start at
    position ``offset`` of ``items``: bad_integer or bad_time, NULL when the
    record is valid. The tag must be known and the field count already
    checked by the caller."""
    bad_int, bad_time = None, None
    for e in ENTITIES:
        for i, (_, kind) in enumerate(e.fields):
            v = F.get(items, offset + i)
            if kind == INT32:
                cond = (tag == e.tag) & strict_int32(v).isNull()
                bad_int = cond if bad_int is None else bad_int | cond
            elif kind == TIME:
                cond = (tag == e.tag) & strict_time(v).isNull()
                bad_time = cond if bad_time is None else bad_time | cond
    return (F.when(bad_int, F.lit("bad_integer"))
             .when(bad_time, F.lit("bad_time"))
             .otherwise(F.lit(None).cast("string")))


def expected_fields(tag: Column) -> Column:
    expr = None
    for e in ENTITIES:
        expr = (F.when(tag == e.tag, F.lit(e.n_fields)) if expr is None
                else expr.when(tag == e.tag, F.lit(e.n_fields)))
    return expr.cast("int")
