"""The record layouts that several jobs share."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
# A JSON value of any type. Untrusted fields are read as this and checked before they are cast.
VARIANT = VariantType()


def make_schema(**types: DataType) -> StructType:
    """A struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """``schema`` followed by further fields."""
    return StructType(schema.fields + make_schema(**types).fields)


# One delivery of the public feed; the payload should be a status in JSON.
DELIVERY_SCHEMA = make_schema(delivery_id=LONG, received_at=TIMESTAMP, payload=STRING)

# One record of a topic; a lower offset is earlier.
TOPIC_RECORD_SCHEMA = make_schema(
    msg_offset=LONG, appended_at=TIMESTAMP, msg_value=BINARY
)

# The JSON value of a record on the post topic.
POST_MESSAGE_SCHEMA = make_schema(
    id=STRING,
    created_at=STRING,
    username=STRING,
    user_id=STRING,
    language=STRING,
    content_html=STRING,
    content=STRING,
    hashtags=STRING_ARRAY,
    favourites=INT,
    reblogs=INT,
)

# One row of the post history.
POST_SCHEMA = make_schema(
    id=STRING,
    created_at=TIMESTAMP,
    username=STRING,
    user_id=STRING,
    lang=STRING,
    content_txt=STRING,
    content_html=STRING,
    hashtags=STRING_ARRAY,
    favourites=INT,
    reblogs=INT,
)

# A post as the sentiment model receives it, and as it leaves the scoring job.
POST_TEXT_SCHEMA = make_schema(
    id=STRING, created_at=TIMESTAMP, username=STRING, lang=STRING, text=STRING
)
SCORED_POST_SCHEMA = extend_schema(
    POST_TEXT_SCHEMA, label_bin=INT, prob_pos=DOUBLE, label_str=STRING
)

# One labelled example; the target is 0 for negative, 2 for neutral and 4 for positive.
LABELLED_POST_SCHEMA = make_schema(
    target=INT, ids=LONG, date_text=STRING, flag=STRING, user_name=STRING, text=STRING
)

# The language code of a post whose language is not known.
UNDETERMINED_LANGUAGE = "und"
