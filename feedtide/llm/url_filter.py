"""Rule-based URL filtering, with each rule indexed by its rarest literal token.

A URL is joined only to the rules indexed by one of its own tokens, and only their regular
expressions are evaluated. The cost per URL therefore barely grows with the number of rules.

A pattern is a host, optionally followed by a path: ``example.org/es/``. It matches that host and
all its subdomains, and the path is matched as a prefix. ``*`` matches any characters within the
host or the path, and ``^`` matches the boundary of an alphanumeric token.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from feedtide.llm.expressions import ascii_lower, collection_literal, coalesce_empty
from feedtide.llm.rows import nest_rows, unnest_rows
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import SkewAwareLookup

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and piracy sites.
_BLOCKED_HOST_WORDS = """
    bets betting casino casinos jackpot poker
    adult escort escorts porn xxx
    pills viagra
    ads adserver clicktrack spam
    keygen warez
""".split()
# Path patterns for forms, checkout pages and executables rather than text content.
_BLOCKED_PATHS = """
    /wp-admin^ /wp-login.php /cgi-bin/ /login^ /logout^ /signup^ /cart^ /checkout^
    /*.apk^ /*.exe^ /*.torrent^
""".split()

DEFAULT_BLOCKLIST = {
    **{f"*^{word}^*": BLOCK for word in _BLOCKED_HOST_WORDS},
    **{f"*{path}": BLOCK for path in _BLOCKED_PATHS},
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip literals next to a wildcard, as they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def build_rule_table(spark: SparkSession, *tiers: Mapping[str, str]) -> DataFrame:
    """Build ``classify_urls`` rules from pattern-to-verdict mappings, highest priority first."""
    rules = [
        {"pattern": pattern, "verdict": verdict, "tier": tier}
        for tier, verdicts in enumerate(tiers)
        for pattern, verdict in verdicts.items()
    ]
    rules_array = collection_literal(
        rules, "array<struct<pattern: string, verdict: string, tier: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url`` and the columns of its best matching rule.

    ``rules`` has the columns ``pattern``, ``tier`` and ``verdict`` and may be of any size. Matches
    are ranked by lowest tier, then longest pattern, then blocking rules first, then pattern in code
    point order. Rules containing a null are ignored. If no rule matches, the verdict is ``default``
    and the other rule columns are null.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Returns one
    row per input row, including duplicates.
    """
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = nest_rows(pages, host=ascii_lower(host), path=path)
    with_address = parsed.withColumn("address", concat("host", "path"))
    token_array = array_union(
        regexp_extract_all("address", lit(_TOKEN_PATTERN), 0), lit([_CATCH_ALL_TOKEN])
    )
    tokens = with_address.select("address", explode(token_array).alias("token"))

    candidates = SkewAwareLookup(index_rules(rules, tokens), "token").join_to(tokens)
    precedence = struct("tier", -length("pattern"), col("verdict") != BLOCK, "pattern")
    best_rule = min_by(struct("pattern", "tier", "verdict"), precedence).alias("winner")
    best_matches = (
        candidates.where(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(best_rule)
    )

    joined = SkewAwareLookup(
        best_matches.select("address", "winner.*"), "address"
    ).join_to(with_address, "left")
    classified = joined.withColumn("verdict", coalesce("verdict", lit(default)))
    return unnest_rows(classified, "host", "path", "pattern", "tier", "verdict")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and index ``token``, its least frequent literal in ``tokens``."""
    columns = ["pattern", "verdict", "tier"]
    host = ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    prefix_pattern = concat(
        host, when(path == "", "").otherwise(concat(path, lit("*")))
    )
    literals = explode_outer(
        regexp_extract_all(prefix_pattern, lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    rule_tokens = filter_not_null(rules, *columns).select(
        *columns, literals.alias("token")
    )

    token_lookup = SkewAwareLookup(rule_tokens.select("token").distinct(), "token")
    counts = (
        token_lookup.join_to(tokens.select("token"), "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = min_by("token", struct(zeroifnull("count"), "token"))
    with_counts = SkewAwareLookup(counts, "token").join_to(rule_tokens, "left")
    indexed = with_counts.groupBy(*columns).agg(
        coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token")
    )

    subdomains = lit(r"(?s)\A(?:[^/]*\.)?")
    host_end = lit("(?![^/])")
    regex = concat(
        subdomains,
        _pattern_to_regex(host, "[^/]*"),
        host_end,
        _pattern_to_regex(path, ".*"),
    )
    return indexed.withColumn("regex", regex)


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN))
    return replace(with_boundaries, lit("*"), lit(wildcard))
