"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)


def coalesce_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_into_words(text: Column, separators: str = r"[\x09-\x0D]+") -> Column:
    """Split into non-empty words on spaces and ``separators`` (ASCII whitespace by default)."""
    return array_remove(split(regexp_replace(text, separators, " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or a lambda reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def collection_literal(value: object, data_type: str) -> Column:
    """Build one literal from a list or mapping; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def hash128(*cols: Column | str) -> Column:
    """Compute a 128-bit hash of ``cols``, wide enough to use as a key across trillions of rows."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def in_hash_sample(sample_size: int, total: int, *cols: Column | str) -> Column:
    """Return a predicate that selects about ``sample_size`` of ``total`` rows by hashing ``cols``."""
    return pmod(xxhash64(lit("sample"), *cols), lit(max(total, 1))) < sample_size
