"""Schemas of the detail tables and of the raw record layouts.

Each entity has a fixed, positional field list. The same specification drives
raw-line parsing, topic-message routing and the typed detail tables, so the
three can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field kinds:
#   text   copied unchanged; an empty field stays the empty string
#   int32  32-bit integer; a malformed value rejects the record
#   int64  64-bit counter; a malformed value becomes NULL and the record stays
#   time   zone-less time, yyyy-MM-dd HH:mm:ss[.f{1,6}]; malformed rejects
TEXT, INT32, INT64, TIME = "text", "int32", "int64", "time"

_SPARK_TYPE = {
    TEXT: T.StringType(),
    INT32: T.IntegerType(),
    INT64: T.LongType(),
    TIME: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Entity:
    """One record type: its tag on the topic, the name its landing files carry,
    its table name and its ordered fields."""

    tag: int
    file_token: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def n_fields(self) -> int:
        return len(self.fields)

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    def schema(self, with_seq: bool = True) -> T.StructType:
        cols = [T.StructField("seq", T.LongType(), True)] if with_seq else []
        cols += [T.StructField(n, _SPARK_TYPE[k], True) for n, k in self.fields]
        return T.StructType(cols)


# Tags, landing-file names and field orders of the six record types, in tag
# order; this order is also the order in which file names are matched.
ENTITIES: tuple[Entity, ...] = (
    Entity(0, "articleInfo", "article_info", (
        ("aid", TEXT), ("digg_count", INT64), ("bury_count", INT64),
        ("view_count", INT64), ("comment_count", INT64), ("article_type", TEXT),
        ("is_top", TEXT), ("status", TEXT))),
    Entity(1, "userBasic", "user_basic", (
        ("uid", TEXT), ("gender", TEXT), ("status", TEXT), ("follow_num", INT64),
        ("fans_num", INT64), ("friend_num", INT64))),
    Entity(2, "userBehavior", "user_behavior", (
        ("uid", TEXT), ("behavior", INT32), ("aid", TEXT), ("behavior_time", TIME))),
    Entity(3, "userEdu", "user_edu", (
        ("uid", TEXT), ("degree", INT32), ("school_name", TEXT), ("major_str", TEXT))),
    Entity(4, "userInterest", "user_interest", (("uid", TEXT), ("interest_name", TEXT))),
    Entity(5, "userSkill", "user_skill", (("uid", TEXT), ("skill_name", TEXT))),
)

BY_TABLE = {e.table: e for e in ENTITIES}
BY_TAG = {e.tag: e for e in ENTITIES}

RAW_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("byte_offset", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

USER_PROFILE = T.StructType([
    T.StructField("uid", T.StringType(), True),
    T.StructField("degree", T.IntegerType(), True),
    T.StructField("interest_name", T.StringType(), True),
    T.StructField("publish_count", T.LongType(), True),
    T.StructField("view_count", T.LongType(), True),
    T.StructField("comment_count", T.LongType(), True),
    T.StructField("last_time", T.TimestampNTZType(), True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {e.table: e.schema() for e in ENTITIES}
TABLE_SCHEMAS["raw_lines"] = RAW_LINES
TABLE_SCHEMAS["ingest_messages"] = TOPIC_MESSAGES
