"""Column expressions shared by all jobs; all are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tidemark.functions.keys import nonempty, user_key
from tidemark.functions.parse import (
    lenient_int64, render_time6, strict_int32, strict_time, split_keep_empty,
)
from tidemark.functions.text import normalize_tag

__all__ = [
    "nonempty", "user_key", "lenient_int64", "render_time6", "strict_int32",
    "strict_time", "split_keep_empty", "normalize_tag",
]
