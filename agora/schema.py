"""Declared schemas, seeded lookups and the forum's key rules, kept as data.

Every reader, writer and integrity check takes its definitions from here, so the
table layout is stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Parquet columns are always read as nullable; the required columns below are
# enforced by the column checks rather than by the schema.
SCHEMAS: dict[str, T.StructType] = {
    "logs": _struct(
        ("id", LONG),
        ("user_id", LONG),
        ("action_id", INT),
        ("entity_type_id", INT),
        ("entity_id", LONG),
        ("status_type_id", INT),
        ("time", TS),
    ),
    "users": _struct(("id", LONG), ("name", STR)),
    "topics": _struct(("id", LONG), ("user_id", LONG), ("title", STR), ("created_time", TS)),
    "messages": _struct(
        ("id", LONG), ("user_id", LONG), ("topic_id", LONG), ("content", STR), ("created_time", TS)
    ),
    "payloads": _struct(
        ("log_id", LONG), ("name", STR), ("title", STR), ("topic_id", LONG), ("content", STR)
    ),
    "action_type": _struct(("id", INT), ("title", STR)),
    "status_type": _struct(("id", INT), ("name", STR)),
    "entity_type": _struct(("id", INT), ("name", STR)),
    "raw_events": _struct(
        ("event_seq", LONG),
        ("ip", STR),
        ("user_id", LONG),
        ("action", STR),
        ("status", STR),
        ("entity", STR),
        ("entity_id", LONG),
        ("topic_id", LONG),
        ("name", STR),
        ("title", STR),
        ("content", STR),
        ("event_time", TS),
        ("received_time", TS),
    ),
}

FACT_TABLES = ("logs", "users", "topics", "messages", "payloads")
LOOKUP_TABLES = ("action_type", "status_type", "entity_type")
FORUM_TABLES = FACT_TABLES + LOOKUP_TABLES

# Label column of each lookup table.
LOOKUP_LABEL = {"action_type": "title", "status_type": "name", "entity_type": "name"}

# Seeded lookup rows: the eight forum actions, the two statuses and the two
# entity kinds a log row may point at.
ACTIONS = [
    (1, "first_visit"),
    (2, "registration"),
    (3, "login"),
    (4, "logout"),
    (5, "create_topic"),
    (6, "view_topic"),
    (7, "delete_topic"),
    (8, "write_message"),
]
STATUSES = [(1, "success"), (2, "error")]
ENTITIES = [(1, "topic"), (2, "message")]
LOOKUP_ROWS = {"action_type": ACTIONS, "status_type": STATUSES, "entity_type": ENTITIES}

# Primary key (first column) of every forum table.
PRIMARY_KEY = {name: SCHEMAS[name].fields[0].name for name in FORUM_TABLES}

# Labels that must be unique, compared ignoring case and accents.
UNIQUE_LABELS = {
    "users": "name",
    "action_type": "title",
    "status_type": "name",
    "entity_type": "name",
}

# Columns that may not be NULL.
REQUIRED = {
    "logs": ["id", "action_id", "status_type_id", "time"],
    "users": ["id", "name"],
    "topics": ["id", "user_id", "title"],
    "messages": ["id", "topic_id", "content"],
    "payloads": ["log_id"],
    "action_type": ["id", "title"],
    "status_type": ["id", "name"],
    "entity_type": ["id", "name"],
}

# Length limits: varchar(255) columns count characters, text columns count bytes.
MAX_CHARS = 255
MAX_TEXT_BYTES = 65535
CHAR_LIMITS = {
    "users": ["name"],
    "topics": ["title"],
    "action_type": ["title"],
    "status_type": ["name"],
    "entity_type": ["name"],
}
BYTE_LIMITS = {"messages": ["content"]}

# Foreign keys as (child table, child column, parent table, parent column, on delete).
FOREIGN_KEYS = [
    ("logs", "user_id", "users", "id", "set_null"),
    ("logs", "action_id", "action_type", "id", "restrict"),
    ("logs", "entity_type_id", "entity_type", "id", "restrict"),
    ("logs", "status_type_id", "status_type", "id", "restrict"),
    ("messages", "user_id", "users", "id", "restrict"),
    ("messages", "topic_id", "topics", "id", "cascade"),
    ("topics", "user_id", "users", "id", "restrict"),
]

# Default of an omitted column on insert: "now" for creation times, NULL otherwise.
CREATION_TIME_COLUMNS = {"topics": "created_time", "messages": "created_time"}
