"""Measure, clean and tokenize the plain text of posts."""

import functools

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    split_part,
    transform,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Stripped during training preprocessing, in this order: links, then mentions and hashtags.
LINK_PATTERN = r"http\S+"
MENTION_OR_HASHTAG_PATTERN = r"[@#]\S+"

# A token for the sentiment model: a run of ASCII letters, digits and underscores.
TOKEN_PATTERN = r"\w+"

# Matches "@name" or "@name@host", unless it is part of a word or a URL path.
_MENTION_PATTERN = r"(?<![\w/])@(\w++(?:@[\w-]++(?:\.[\w-]++)++)?)"
# Captures the host of a URL in lowercase text, excluding any user info, "www." and port.
_HOST_LABEL_PATTERN = r"[\p{L}\p{M}\p{N}_-]++"
_URL_HOST_PATTERN = rf"https?://(?:[^\s/?#\\]*@)?+(?:www\.)?({_HOST_LABEL_PATTERN}(?:\.{_HOST_LABEL_PATTERN})++)"


def text_length(text: Column | str) -> Column:
    """Return the length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_links_and_tags(text: Column | str) -> Column:
    """Replace each link, mention and hashtag with a single space."""
    without_links = regexp_replace(text, LINK_PATTERN, " ")
    return regexp_replace(without_links, MENTION_OR_HASHTAG_PATTERN, " ")


def clean_text(text: Column | str) -> Column:
    """Preprocess text for training: strip links, mentions and hashtags, then lowercase."""
    return lower(strip_links_and_tags(text))


def tokens(lower_text: Column) -> Column:
    """Tokenize lowercase text into runs of ASCII letters, digits and underscores, in order."""
    return regexp_extract_all(lower_text, lit(TOKEN_PATTERN), 0)


@functools.cache
def stop_words() -> tuple[str, ...]:
    """Return Spark's English stop words. Requires an active SparkSession."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(words: Column | str) -> Column:
    """Remove stop words from an array of lowercase words, preserving order and duplicates."""
    return F.filter(words, lambda word: ~word.isin(*stop_words()))


def extract_terms(text: Column | str) -> Column:
    """Extract training terms: clean the text, tokenize it and remove stop words."""
    return remove_stop_words(tokens(clean_text(text)))


def extract_mentions(text: Column | str) -> Column:
    """Extract the mentioned accounts as written, without the leading ``@``."""
    return regexp_extract_all(text, lit(_MENTION_PATTERN), 1)


def extract_link_hosts(text: Column | str) -> Column:
    """Extract the lowercase host of each link, without a leading ``www.``."""
    return regexp_extract_all(lower(text), lit(_URL_HOST_PATTERN), 1)


def extract_home_server(username: Column | str) -> Column:
    """Extract the lowercase host of ``name@host``, or ``''`` for accounts on the source server."""
    return lower(split_part(username, lit("@"), lit(2)))


def normalize_hashtags(hashtags: Column | str) -> Column:
    """Lowercase the hashtags and drop null and empty ones. Duplicates are kept."""
    lowercased = transform(hashtags, lambda tag: lower(tag))
    return coalesce(
        F.filter(lowercased, lambda tag: tag != ""), array().cast("array<string>")
    )


def parse_comma_separated(text: Column) -> Column:
    """Split on commas into distinct, trimmed, non-empty entries; null gives an empty array."""
    entries = transform(split(coalesce(text, lit("")), ","), trim_white_space)
    return array_distinct(array_remove(entries, ""))
