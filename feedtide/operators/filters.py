"""The collector's keyword and language filter, and reports for tuning its settings."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    nullif,
    size,
    struct,
    zeroifnull,
)

from feedtide.functions.text import (
    WHITESPACE,
    parse_comma_separated,
    normalize_hashtags,
)
from feedtide.operators.skew import SkewAwareLookup
from feedtide.schemas import UNDETERMINED_LANGUAGE

DEFAULT_KEYWORDS = "data,ai,cloud,spark"
DEFAULT_LANGUAGES = "en,fr,und"

# Wildcard join key for profiles with no languages. A post's normalised language is never empty.
_ANY_LANGUAGE = ""


def normalised_language() -> Column:
    """Return ``lang`` with null and empty values replaced by the undetermined language code."""
    return coalesce(nullif(col("lang"), lit("")), lit(UNDETERMINED_LANGUAGE))


@dataclass(frozen=True)
class FeedFilter:
    """Keyword and language filter for posts. An empty list disables the corresponding check."""

    keywords: tuple[str, ...]
    languages: tuple[str, ...]

    @classmethod
    def parse(
        cls,
        keywords: str | None = DEFAULT_KEYWORDS,
        languages: str | None = DEFAULT_LANGUAGES,
    ) -> "FeedFilter":
        """Parse comma-separated keywords (case-insensitive) and languages (case-sensitive)."""
        return cls(
            _parse_comma_list((keywords or "").lower()),
            _parse_comma_list(languages or ""),
        )

    def allows_language(self) -> Column:
        """Return a predicate that checks whether a post's language is allowed."""
        return (
            normalised_language().isin(*self.languages) if self.languages else lit(True)
        )

    def finds_keyword(self) -> Column:
        """Return a predicate matching keywords as ``content_txt`` substrings or whole hashtags."""
        if not self.keywords:
            return lit(True)
        text_match = lower("content_txt").rlike("|".join(map(re.escape, self.keywords)))
        hashtag_match = exists("hashtags", lambda tag: lower(tag).isin(*self.keywords))
        return coalesce(text_match | hashtag_match, lit(False))

    def apply(self, posts: DataFrame) -> DataFrame:
        """Filter posts by language and keyword, and normalise ``lang``."""
        filtered_posts = posts.where(self.allows_language() & self.finds_keyword())
        return filtered_posts.withColumn("lang", normalised_language())


def _parse_comma_list(text: str) -> tuple[str, ...]:
    trimmed = (entry.strip(WHITESPACE) for entry in text.split(","))
    return tuple(dict.fromkeys(entry for entry in trimmed if entry))


def _search_columns() -> list[Column]:
    return [
        lower(coalesce("content_txt", lit(""))).alias("text"),
        normalize_hashtags("hashtags").alias("tags"),
    ]


def count_profile_matches(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the posts and users matching each filter profile, in a single pass over posts.

    Posts are joined to candidate profiles on language, and the keyword predicate is evaluated
    as part of the join.
    """
    parsed_profiles = profiles.select(
        "profile_id",
        parse_comma_separated(lower("keywords")).alias("keywords"),
        parse_comma_separated(col("langs")).alias("langs"),
    )
    profiles_by_lang = parsed_profiles.select(
        explode_outer("langs").alias("lang"), "profile_id", "keywords"
    ).fillna({"lang": _ANY_LANGUAGE})
    candidates = posts.select("username", "lang", *_search_columns()).withColumn(
        "lang", explode(array(normalised_language(), lit(_ANY_LANGUAGE)))
    )
    has_keyword = exists(
        "keywords", lambda k: col("text").contains(k) | array_contains("tags", k)
    )
    matches = (
        SkewAwareLookup(profiles_by_lang, "lang")
        .join_to(candidates)
        .where((size("keywords") == 0) | has_keyword)
    )
    match_counts = matches.groupBy("profile_id").agg(
        count("*").alias("posts_count"), count_distinct("username").alias("users_count")
    )
    return parsed_profiles.join(match_counts, "profile_id", "left").select(
        "profile_id",
        size("keywords").alias("n_keywords"),
        size("langs").alias("n_langs"),
        zeroifnull("posts_count").alias("posts_count"),
        zeroifnull("users_count").alias("users_count"),
    )


def count_keyword_hits(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count posts per lowercase keyword by match type: substring, word, hashtag, any and sole."""
    if not keywords:
        raise ValueError("at least one keyword is needed")

    def build_match_flags(keyword: str) -> Column:
        substring = col("text").contains(keyword)
        word = substring & col("text").rlike(rf"(?<!\w){re.escape(keyword)}(?!\w)")
        hashtag = array_contains("tags", keyword)
        return struct(
            substring.alias("substring"), word.alias("word"), hashtag.alias("hashtag")
        )

    def is_match(flags: Column) -> Column:
        return flags["substring"] | flags["hashtag"]

    def count_matches(keyword: str, flags: Column) -> Column:
        return struct(
            lit(keyword).alias("keyword"),
            count_if(flags["substring"]).alias("n_substring"),
            count_if(flags["word"]).alias("n_word"),
            count_if(flags["hashtag"]).alias("n_hashtag"),
            count_if(is_match(flags)).alias("n_matched"),
            count_if(is_match(flags) & (col("n_keywords") == 1)).alias("n_sole"),
        )

    post_flags = (
        posts.select(*_search_columns())
        .select(array(*map(build_match_flags, keywords)).alias("hits"))
        .withColumn("n_keywords", size(F.filter("hits", is_match)))
    )
    totals = [
        count_matches(keyword, col("hits")[index])
        for index, keyword in enumerate(keywords)
    ]
    return post_flags.agg(array(*totals).alias("totals")).select(inline("totals"))
