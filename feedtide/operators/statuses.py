"""Parse and validate public feed deliveries, producing typed posts or rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    from_json,
    lit,
    nullif,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from feedtide.functions.json_values import (
    as_int,
    as_string,
    json_type,
    to_json_line,
    with_parsed_json,
)
from feedtide.functions.markup import with_plain_text
from feedtide.functions.once import with_column_evaluated_once
from feedtide.functions.times import format_iso_timestamp, parse_iso_timestamp, utc_hour
from feedtide.operators.filters import FeedFilter
from feedtide.operators.messages import encode_post_message
from feedtide.schemas import (
    DELIVERY_SCHEMA,
    VARIANT,
    LONG,
    STRING,
    STRING_ARRAY,
    UNDETERMINED_LANGUAGE,
    extend_schema,
    make_schema,
)

# Status fields that can fail validation. STATUS_SCHEMA adds the rest needed to build a post.
_VALIDATED_FIELDS_SCHEMA = make_schema(
    created_at=VARIANT,
    favourites_count=VARIANT,
    reblogs_count=VARIANT,
    account=VARIANT,
    tags=VARIANT,
)
STATUS_SCHEMA = extend_schema(
    _VALIDATED_FIELDS_SCHEMA, id=STRING, language=VARIANT, content=VARIANT
)
_STRING_FIELDS = ("created_at", "language", "content")
ACCOUNT_SCHEMA = make_schema(id=STRING, acct=STRING)
TAG_SCHEMA = make_schema(name=STRING)

NOT_OBJECT = "not_object"
PUBLISHED = "published"
FILTERED = "filtered"
UNREADABLE = "unreadable"

# Schema of the JSON message value on the error topic.
ERROR_MESSAGE_SCHEMA = make_schema(
    error=STRING, delivery_id=LONG, received_at=STRING, payload=STRING
)


def parse_statuses(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into post columns (except ``content_txt``), with a ``reason`` if rejected.

    Missing fields and invalid ones (listed in ``bad_fields``) get default values. A missing or
    invalid ``created_at`` falls back to ``received_at``.
    """
    typed = col("typed")
    language = nullif(col("strings.language"), lit(""))
    is_invalid = _invalid_field_conditions()
    invalid_fields = [when(condition, name) for name, condition in is_invalid.items()]
    tags = when(~is_invalid["tags"], typed["tags"])
    tag_names = transform(tags, lambda tag: coalesce(tag["name"], lit("")))
    return _validate_payloads(deliveries, STATUS_SCHEMA).select(
        *DELIVERY_SCHEMA.names,
        "reason",
        array_compact(array(*invalid_fields)).alias("bad_fields"),
        col("raw.id").alias("id"),
        coalesce(typed["created_at"], "received_at").alias("created_at"),
        typed["account"]["acct"].alias("username"),
        typed["account"]["id"].alias("user_id"),
        coalesce(language, lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        coalesce("strings.content", lit("")).alias("content_html"),
        coalesce(tag_names, array().cast(STRING_ARRAY)).alias("hashtags"),
        zeroifnull(typed["favourites_count"]).alias("favourites"),
        zeroifnull(typed["reblogs_count"]).alias("reblogs"),
    )


def _validate_payloads(deliveries: DataFrame, schema: StructType) -> DataFrame:
    """Add the payload's ``raw`` fields, their validated values and the rejection ``reason``.

    Fields in ``strings`` and ``typed`` are null when missing or of the wrong type.
    """
    raw = col("raw")
    string_cols = [
        as_string(raw[name]).alias(name)
        for name in _STRING_FIELDS
        if name in schema.names
    ]
    typed = struct(
        parse_iso_timestamp(col("strings.created_at")).alias("created_at"),
        as_int(raw["favourites_count"]).alias("favourites_count"),
        as_int(raw["reblogs_count"]).alias("reblogs_count"),
        raw["account"].try_cast(ACCOUNT_SCHEMA).alias("account"),
        raw["tags"].try_cast(ArrayType(TAG_SCHEMA)).alias("tags"),
    )
    parsed_df = with_parsed_json(deliveries, "raw", col("payload"), schema)
    strings_df = with_column_evaluated_once(parsed_df, "strings", struct(*string_cols))
    return with_column_evaluated_once(strings_df, "typed", typed).withColumn(
        "reason", _rejection_reason()
    )


def _invalid_field_conditions() -> dict[str, Column]:
    """Map each validated field to a condition that is true when it fails validation."""

    def failed_to_parse(field: str, source_col: str = "raw") -> Column:
        return col(source_col)[field].isNotNull() & col("typed")[field].isNull()

    return {
        "account": failed_to_parse("account"),
        "created_at": failed_to_parse("created_at", source_col="strings"),
        "favourites_count": failed_to_parse("favourites_count"),
        "reblogs_count": failed_to_parse("reblogs_count"),
        "tags": failed_to_parse("tags")
        | exists("typed.tags", lambda tag: tag.isNull()),
    }


def _rejection_reason() -> Column:
    is_invalid = _invalid_field_conditions()
    return (
        when(col("raw").isNull(), NOT_OBJECT)
        .when(is_invalid["tags"], "bad_tags")
        .when(is_invalid["account"], "bad_account")
        .when(is_invalid["favourites_count"] | is_invalid["reblogs_count"], "bad_count")
        .when(is_invalid["created_at"], "bad_time")
    )


def get_valid_statuses(deliveries: DataFrame) -> DataFrame:
    """Return the valid deliveries as flattened statuses, without applying the feed filter."""
    valid_df = parse_statuses(deliveries).where(col("reason").isNull())
    return valid_df.drop("payload", "reason", "bad_fields")


def build_ingest_records(deliveries: DataFrame, feed_filter: FeedFilter) -> DataFrame:
    """Build topic records for posts that pass the filter and for rejections (``is_error``).

    Each payload is parsed once. The language filter runs first, so only the remaining posts are
    converted from HTML to plain text.
    """
    is_error = col("reason").isNotNull()
    candidates = parse_statuses(deliveries).where(
        is_error | feed_filter.allows_language()
    )
    pruned_df = candidates.withColumn("payload", when(is_error, col("payload")))
    text_df = with_plain_text(
        pruned_df, "content_txt", when(~is_error, col("content_html"))
    )
    message = when(is_error, _encode_error_message()).otherwise(encode_post_message())
    return text_df.where(is_error | feed_filter.finds_keyword()).select(
        *_topic_record_columns(message),
        col("id").alias("msg_key"),
        is_error.alias("is_error"),
    )


def build_error_records(deliveries: DataFrame) -> DataFrame:
    """Build a topic record per rejected delivery, with the reason and the data to replay it."""
    rejected_df = _validate_payloads(deliveries, _VALIDATED_FIELDS_SCHEMA).where(
        col("reason").isNotNull()
    )
    return rejected_df.select(*_topic_record_columns(_encode_error_message()))


def recovered(deliveries: DataFrame, feed_filter: FeedFilter) -> DataFrame:
    """Reprocess rejected deliveries with their invalid fields dropped.

    Adds ``outcome``, ``dropped_fields`` and the topic record columns. ``msg_value`` is null unless
    the outcome is ``published``.
    """
    statuses = with_plain_text(
        parse_statuses(deliveries), "content_txt", col("content_html")
    )
    passes_filter = feed_filter.allows_language() & feed_filter.finds_keyword()
    outcome = when(col("reason") == NOT_OBJECT, UNREADABLE).when(
        passes_filter, PUBLISHED
    )
    return statuses.select(
        *DELIVERY_SCHEMA.names,
        outcome.otherwise(FILTERED).alias("outcome"),
        col("bad_fields").alias("dropped_fields"),
        *_topic_record_columns(when(outcome == PUBLISHED, encode_post_message())),
        col("id").alias("msg_key"),
    )


def _encode_error_message() -> Column:
    received_at = format_iso_timestamp("received_at").alias("received_at")
    return to_json_line(
        col("reason").alias("error"), "delivery_id", received_at, "payload"
    )


def _topic_record_columns(message: Column) -> list[Column]:
    """Return topic record columns for ``message``, using the delivery's ID and arrival time."""
    return [
        col("delivery_id").alias("msg_offset"),
        col("received_at").alias("appended_at"),
        message.cast("binary").alias("msg_value"),
    ]


def parse_dead_letters(records: DataFrame) -> DataFrame:
    """Parse error topic records back into deliveries, each with its rejection ``reason``."""
    message = from_json(col("msg_value").cast("string"), ERROR_MESSAGE_SCHEMA)
    return records.select(message.alias("message")).select(
        "message.delivery_id",
        parse_iso_timestamp(col("message.received_at")).alias("received_at"),
        col("message.error").alias("reason"),
        "message.payload",
    )


def extract_plain_texts(deliveries: DataFrame) -> DataFrame:
    """Extract plain text from every JSON object payload, even those that fail validation."""
    parsed_df = with_parsed_json(
        deliveries, "raw", col("payload"), make_schema(content=VARIANT)
    )
    json_objects = parsed_df.where(col("raw").isNotNull())
    text_df = with_plain_text(json_objects, "content", as_string(col("raw.content")))
    return text_df.select("delivery_id", "content")


def compute_hourly_funnel(deliveries: DataFrame, feed_filter: FeedFilter) -> DataFrame:
    """Count the deliveries received, rejected, filtered out and published per hour of arrival."""
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(~feed_filter.allows_language(), "wrong_language")
        .when(~feed_filter.finds_keyword(), "no_keyword")
        .otherwise("published")
    )
    html = when(
        col("reason").isNull() & feed_filter.allows_language(), col("content_html")
    )
    outcomes = with_plain_text(parse_statuses(deliveries), "content_txt", html).select(
        utc_hour("received_at").alias("hour"), outcome.alias("outcome")
    )
    counts = [
        count_if(col("outcome") == name).alias(f"n_{name}")
        for name in ("rejected", "wrong_language", "no_keyword", "published")
    ]
    return outcomes.groupBy("hour").agg(count("*").alias("n_received"), *counts)


def profile_payload_fields(deliveries: DataFrame) -> DataFrame:
    """Return the count and first and last seen times per top-level field and JSON type."""
    parsed_df = with_parsed_json(deliveries, "raw", col("payload"), VARIANT)
    entries = explode(col("raw").try_cast(MapType(STRING, VARIANT)))
    fields = parsed_df.select("received_at", entries.alias("field_name", "value"))
    return fields.groupBy("field_name", json_type(col("value")).alias("json_type")).agg(
        count("*").alias("n"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
