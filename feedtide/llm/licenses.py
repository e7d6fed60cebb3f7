"""License scanning with ordered signature rules and a keyword prefilter.

Text is normalized to lowercase words separated by single spaces, so rules can ignore punctuation,
line breaks and comment markers. A rule runs only on texts that contain all its literal words.
The scan is a narrow transformation in the JVM: nothing is shuffled or sent to Python.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    concat_ws,
    exists,
    flatten,
    forall,
    greatest,
    least,
    lit,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from feedtide.llm.expressions import (
    ascii_lower,
    collection_literal,
    let,
    coalesce_empty,
    split_into_words,
)
from feedtide.llm.rows import with_struct_fields

_SEPARATOR_PATTERN = r"[\p{Cntrl}\p{Punct}]+"
_RULES_TYPE = """array<struct<
    rule: int, label: string, confidence: double, regex: string, keywords: array<string>
>>"""


@dataclass(frozen=True)
class LicenseRule:
    """A whole-word regex, the license it identifies, and a confidence between 0 and 1."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """Words required in every match, longest first. A rule without keywords always runs."""
        simplified = re.sub(r"\\.|\[(?:\\.|[^\]])+\]", ".", self.pattern)
        while (collapsed := re.sub(r"\([^()]*\)", ".", simplified)) != simplified:
            simplified = collapsed
        if "|" in simplified:
            return []
        words = re.sub(r".(?:[?*+]|\{[^}]*\})+", ".", simplified).split()
        literal_words = {word for word in words if not re.search(r"[.^$]", word)}
        return sorted(literal_words, key=lambda word: (-len(word), word))


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse rules in the ``license_rules.txt`` format, preserving their order."""
    rules, confidence = [], 1.0
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("confidence "):
            confidence = float(line.split()[1])
        elif line and not line.startswith("#"):
            rules.append(LicenseRule(*line.split(maxsplit=1), confidence))
    return rules


def load_default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library."""
    rules_file = resources.files(__package__) / "license_rules.txt"
    return parse_rules(rules_file.read_text("utf-8"))


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan each row's ``text`` with ``rules`` (the bundled ones by default) and add these columns:

    - ``n_words``: the number of runs of ASCII letters, digits and non-ASCII characters;
    - ``matches``: every rule match in text order, with zero-based ``first_word`` and ``last_word``,
      the ``rule`` index, its ``label`` and its ``confidence``;
    - ``detections``: the matches left after resolving overlaps. Matches contained in a longer one
      are dropped first, then those that overlap a remaining match of an earlier rule;
    - ``licenses``: the sorted distinct detection labels, and ``score``: their highest confidence.

    Null or empty text yields zero words, empty arrays and a score of 0. Texts are never truncated,
    and duplicate rows are scanned identically.
    """
    rules = load_default_rules() if rules is None else rules

    def build_summary(words: Column, matches: Column, detections: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            sort_array(array_distinct(detections["label"])).alias("licenses"),
            coalesce(array_max(detections["confidence"]), lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        return let(
            _find_matches(words, _candidates(words, rules)),
            lambda matches: let(
                _resolve_overlaps(matches),
                lambda detections: build_summary(words, matches, detections),
            ),
        )

    return with_struct_fields(
        docs,
        let(
            split_into_words(ascii_lower(coalesce_empty("text")), _SEPARATOR_PATTERN),
            scan_words,
        ),
    )


def _candidates(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules whose keywords all appear in ``words``."""
    rule_records = [
        {
            "rule": index,
            "label": rule.label,
            "confidence": rule.confidence,
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "keywords": rule.keywords,
        }
        for index, rule in enumerate(rules)
    ]
    keywords = sorted({word for rule in rule_records for word in rule["keywords"]})
    return let(
        array_intersect(words, collection_literal(keywords, "array<string>")),
        lambda found_keywords: F.filter(
            collection_literal(rule_records, _RULES_TYPE),
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(found_keywords, word)
            ),
        ),
    )


def _find_matches(words: Column, candidates: Column) -> Column:
    """Find the word offsets of matches. Bracketing them locates all of a rule's in one pass."""
    text = concat_ws(" ", words)

    def find_rule_matches(rule: Column) -> Column:
        def build_match(first_word: Column, last_word: Column) -> Column:
            rule_fields = [
                rule[name].alias(name) for name in ("rule", "label", "confidence")
            ]
            return struct(
                first_word.alias("first_word"),
                last_word.alias("last_word"),
                *rule_fields,
            )

        def extract_matches(marked_words: Column) -> Column:
            indices = sequence(lit(0), size(marked_words) - 1)
            starts = F.filter(
                indices, lambda index: marked_words[index].startswith("<")
            )
            ends = F.filter(indices, lambda index: marked_words[index].endswith(">"))
            return zip_with(starts, ends, build_match)

        bracketed = regexp_replace(text, rule["regex"], lit("<$0>"))
        return let(split(bracketed, " "), extract_matches)

    matching_rules = F.filter(candidates, lambda rule: regexp_like(text, rule["regex"]))
    return sort_array(flatten(transform(matching_rules, find_rule_matches)))


def _resolve_overlaps(matches: Column) -> Column:
    def strictly_contains(other: Column, match: Column) -> Column:
        return (_overlap_length(other, match) == _match_length(match)) & (
            _match_length(other) > _match_length(match)
        )

    def takes_precedence(other: Column, match: Column) -> Column:
        return (_overlap_length(other, match) > 0) & (other["rule"] < match["rule"])

    return let(
        _drop_dominated_matches(matches, strictly_contains),
        lambda outermost: _drop_dominated_matches(outermost, takes_precedence),
    )


def _drop_dominated_matches(
    matches: Column, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop every match that an overlapping match ``dominates``.

    At most one match per rule starts at each word, so only nearby matches need to be compared.
    """

    def filter_within_radius(radius: Column) -> Column:
        def is_undominated(match: Column, index: Column) -> Column:
            nearby = F.slice(
                matches, greatest(index + 1 - radius, lit(1)), 2 * radius + 1
            )
            return ~exists(nearby, lambda other: dominates(other, match))

        return F.filter(matches, is_undominated)

    n_rules = size(array_distinct(matches["rule"]))
    return let(
        array_max(transform(matches, _match_length)) * n_rules, filter_within_radius
    )


def _match_length(match: Column) -> Column:
    return match["last_word"] - match["first_word"] + 1


def _overlap_length(a: Column, b: Column) -> Column:
    overlap_end = least(a["last_word"], b["last_word"])
    return overlap_end - greatest(a["first_word"], b["first_word"]) + 1
