"""Encode and decode the post topic's JSON messages, in both streaming and batch queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from feedtide.functions.json_values import (
    as_int,
    has_value,
    to_json_line,
    with_parsed_json,
)
from feedtide.functions.once import with_column_evaluated_once
from feedtide.functions.times import format_iso_timestamp, parse_iso_timestamp
from feedtide.schemas import (
    INT,
    VARIANT,
    POST_SCHEMA,
    POST_MESSAGE_SCHEMA,
    STRING,
    TOPIC_RECORD_SCHEMA,
    UNDETERMINED_LANGUAGE,
    make_schema,
)

# Maps each post column to its message field; only two names differ.
_COLUMN_TO_FIELD = {name: name for name in POST_SCHEMA.names} | {
    "lang": "language",
    "content_txt": "content",
}
_TYPED_FIELDS = [
    field.name for field in POST_MESSAGE_SCHEMA if field.dataType != STRING
]


def encode_post_message() -> Column:
    """Serialise a row's ten post columns as a JSON message."""
    values = {field: col(column) for column, field in _COLUMN_TO_FIELD.items()}
    values["created_at"] = format_iso_timestamp("created_at")
    return to_json_line(
        *[values[field].alias(field) for field in POST_MESSAGE_SCHEMA.names]
    )


def decode_messages(records: DataFrame, *kept: Column) -> DataFrame:
    """Decode the ten message fields without applying defaults, passing through ``kept`` columns."""
    message = from_json(col("msg_value").cast("string"), POST_MESSAGE_SCHEMA)
    return (
        records.select(*kept, message.alias("message"))
        .select("*", "message.*")
        .drop("message")
    )


def parse_messages(
    records: DataFrame,
    columns: Sequence[str] = tuple(POST_SCHEMA.names),
    kept: Sequence[str] = ("msg_offset", "appended_at"),
) -> DataFrame:
    """Parse the post ``columns`` from each record's value, passing through ``kept`` columns.

    No records are dropped. A type mismatch nulls only the affected field, a value that is not a
    JSON object nulls all fields, and a missing language defaults to ``und``. Only the fields
    required by ``columns`` are decoded.
    """
    return _with_parsed_post(records, columns).select(*kept, "post.*")


def key_by_post_id(records: DataFrame) -> DataFrame:
    """Add the post id to each topic record as ``msg_key``, or null if it has none."""
    return parse_messages(records, ["id"], TOPIC_RECORD_SCHEMA.names).withColumnRenamed(
        "id", "msg_key"
    )


def validate_messages(records: DataFrame) -> DataFrame:
    """Parse each record and add a ``verdict``: ``ok`` or the first validation error."""
    raw, post = col("raw"), col("post")
    type_mismatches = [
        has_value(raw[field]) & post[field].isNull() for field in _TYPED_FIELDS
    ]
    validation_status = (
        when(raw.isNull(), "not_object")
        .when(post["id"].isNull(), "no_id")
        .when(post["created_at"].isNull(), "bad_time")
        .when(greatest(*type_mismatches), "bad_field")
        .otherwise("ok")
    )
    parsed = _with_parsed_post(records, POST_SCHEMA.names)
    return parsed.select(
        *TOPIC_RECORD_SCHEMA.names, validation_status.alias("verdict"), "post.*"
    )


def _with_parsed_post(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the decoded message as ``raw`` and a struct of the typed post columns as ``post``."""
    fields = [_COLUMN_TO_FIELD[column] for column in columns]
    schema = make_schema(
        **{field: VARIANT if field in _TYPED_FIELDS else STRING for field in fields}
    )
    payload = try_validate_utf8(col("msg_value").cast("string"))
    post = struct(*[_parse_post_column(column).alias(column) for column in columns])
    return with_column_evaluated_once(
        with_parsed_json(records, "raw", payload, schema), "post", post
    )


def _parse_post_column(column: str) -> Column:
    value = col("raw")[_COLUMN_TO_FIELD[column]]
    if column == "created_at":
        return parse_iso_timestamp(value)
    if column == "lang":
        return coalesce(value, lit(UNDETERMINED_LANGUAGE))
    data_type = POST_SCHEMA[column].dataType
    return as_int(value) if data_type == INT else value.try_cast(data_type)
