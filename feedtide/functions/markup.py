"""Convert the HTML body of a status to plain text."""

import html

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    when,
)

from feedtide.functions.once import with_column_evaluated_once
from feedtide.functions.text import trim_white_space

_LINE_BREAK_PATTERN = r"(?U)<br\s*/?>"
# Matches a single-line tag. An unclosed "<" is captured and restored along with the rest of its
# line, so that a long run of them is scanned only once.
_TAG_PATTERN = r"<[^>\n]*+>|(<[^>\n]*+)"

# The entities that servers emit when escaping text. "&amp;" is decoded last to avoid
# double decoding.
_COMMON_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
_OTHER_ENTITY_PATTERN = (
    f"&(?!{'|'.join(entity[1:] for entity in _COMMON_ENTITIES)})[#A-Za-z]"
)
# Python rejects integers with thousands of digits. Eight digits already exceed every code point.
_DECIMAL_ENTITY_PATTERN = r"&#0*(\d{1,8})\d*"


def _strip_tags(markup: Column) -> Column:
    """Replace ``<br>`` with a newline and remove all other tags."""
    with_newlines = when(
        markup.contains("<br"), regexp_replace(markup, _LINE_BREAK_PATTERN, "\n")
    )
    return regexp_replace(with_newlines.otherwise(markup), _TAG_PATTERN, "$1")


def _decode_entities(text: Column) -> Column:
    """Decode the HTML5 entities in the text exactly once.

    Nearly all texts contain only the five common entities and are decoded in the JVM. Only the
    rest are sent to Python, whose standard library has the full entity table.
    """

    # Defined locally so that it is pickled by value and executors need not import this package.
    @arrow_udf("string")
    def unescape(texts: pa.Array) -> pa.Array:
        return pa.array(
            [t and html.unescape(t) for t in texts.to_pylist()], pa.string()
        )

    decoded = text
    for entity, character in _COMMON_ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    needs_udf = text.contains("&") & text.rlike(_OTHER_ENTITY_PATTERN)
    udf_input = when(needs_udf, regexp_replace(text, _DECIMAL_ENTITY_PATTERN, "&#$1"))
    return coalesce(unescape(udf_input), when(text.contains("&"), decoded), text)


def with_plain_text(df: DataFrame, output_col: str, markup: Column) -> DataFrame:
    """Add ``markup`` with tags removed, entities decoded and both ends trimmed; null gives ``''``.

    Each step references its input several times, so each gets its own projection.
    """
    df = df.withColumn(output_col, coalesce(markup, lit("")))
    for step in (_strip_tags, _decode_entities):
        df = df.withColumn(output_col, step(col(output_col)))
    return with_column_evaluated_once(df, output_col, trim_white_space(col(output_col)))
