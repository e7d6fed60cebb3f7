"""Strict parsing of untrusted JSON.

Fields whose type matters are parsed as variants. This preserves distinctions that a typed parse
would lose: a missing field versus a null one, and the number 5 versus the string "5".
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from feedtide.functions.once import with_column_evaluated_once
from feedtide.schemas import VARIANT, STRING, extend_schema, make_schema
from feedtide.session import set_defaults

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Randomized so that untrusted input cannot forge the envelope it is parsed in.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Add ``text`` parsed as ``schema``; null unless it is exactly one valid value of that schema.

    The schema is a variant, or a struct of strings and variants; both accept any JSON. Spark stops
    parsing after the first complete value, so the text is wrapped in an array, followed by a
    sentinel. It is valid only if the sentinel is the array's second and last element.
    """
    # Duplicate object keys are legal JSON; the last value wins.
    set_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    items = col(output_col)[_SENTINEL_FIELD]
    value = get(items, 0)
    last_item = get(items, 1)
    if isinstance(schema, StructType):
        schema = extend_schema(schema, seal=STRING)
        sentinel_json = f'{{"seal":"{_SENTINEL_FIELD}"}}'
        value = value.dropFields("seal")
        parsed_sentinel = last_item["seal"]
    else:
        sentinel_json = f'"{_SENTINEL_FIELD}"'
        parsed_sentinel = as_string(last_item)
    envelope_schema = make_schema(
        **{_SENTINEL_FIELD: ArrayType(schema)}, damaged=STRING
    )
    wrapped = concat(lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f",{sentinel_json}]}}"))
    is_valid = (
        col(output_col)["damaged"].isNull()
        & (size(items) == 2)
        & (parsed_sentinel == _SENTINEL_FIELD)
    )
    df = with_column_evaluated_once(
        df, output_col, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return df.withColumn(output_col, when(is_valid, value))


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array, object); SQL null if missing."""
    sql_type = _sql_type(value)
    type_name = when(
        sql_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(sql_type)
    )
    return type_name.when(is_variant_null(value), "null").when(
        value.isNotNull(), "number"
    )


def _sql_type(value: Column) -> Column:
    """Return the top-level SQL type of a variant.

    ``schema_of_variant`` is only called on scalars. It recurses through all levels, so a single
    deeply nested object would overflow the stack and crash the executor.
    """
    return (
        when(value.try_cast(ArrayType(VARIANT)).isNotNull(), "ARRAY")
        .when(value.try_cast(make_schema(any_field=VARIANT)).isNotNull(), "OBJECT")
        .otherwise(schema_of_variant(value))
    )


def has_value(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(_sql_type(value) == "STRING", value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return when(_sql_type(value) == "BIGINT", value.try_cast("int"))


def to_json_line(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
