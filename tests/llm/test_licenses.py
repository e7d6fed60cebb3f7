"""Rules detect the correct license, and overlapping matches are resolved by span and priority."""

import random
import re

import pytest

from feedtide.llm.licenses import LicenseRule, scan_licenses, load_default_rules
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_documents_df
from tests.support import collect_rows

# Synthetic notices that use standard license wording.
LICENSE_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Neither the name of the copyright holder may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "Tous droits réservés. Code: MIT License or GPLv3.": [
        "gpl-3.0",
        "mit",
        "proprietary",
    ],
    "This file is not licensed under the MIT License.": ["disclaimed"],
    "Submit license plates mit der Post to the general public.": [],
}


def extract_spans(matches):
    return [
        (match["first_word"], match["last_word"], match["rule"]) for match in matches
    ]


def reference_matches(text, rules):
    """Match every rule against the text without prefiltering."""
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
    )
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rf"(?<!\S)(?:{rule.pattern})(?!\S)", normalized)
    )


def reference_detections(matches):
    positions = {match: set(range(match[0], match[1] + 1)) for match in matches}
    outermost = [
        match
        for match in matches
        if not any(positions[match] < positions[other] for other in matches)
    ]
    return [
        a
        for a in outermost
        if not any(positions[a] & positions[b] and b[2] < a[2] for b in outermost)
    ]


def test_notices_are_labeled_correctly_and_prefilter_drops_no_matches(spark):
    rows = collect_rows(scan_licenses(create_documents_df(spark, LICENSE_NOTICES)))
    rules = load_default_rules()
    assert {row["text"]: row["licenses"] for row in rows} == LICENSE_NOTICES
    for row in rows:
        assert extract_spans(row["matches"]) == reference_matches(row["text"], rules)
        assert 0 < row["score"] <= 1 if row["licenses"] else row["score"] == 0


def test_default_rules_are_unique_and_have_keywords():
    rules = load_default_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 250
    assert all(rule.keywords and re.compile(rule.pattern) for rule in rules)


@pytest.mark.parametrize(
    ("pattern", "keywords"),
    [
        ("open (font|data) licen[cs]e 1", ["open", "1"]),
        ("non ?commercial use", ["use"]),
        ("names? of ((a|b) ){1,3}the holder", ["holder", "of"]),
        ("this one|that one", []),
    ],
)
def test_keywords_include_only_words_required_by_pattern(pattern, keywords):
    assert LicenseRule("any", pattern, 1).keywords == keywords


def test_overlap_resolution_matches_brute_force(spark):
    patterns = ["b c", "a b", "c a b", "a b", "(c )+a", "b b c a", "a|c c"]
    rules = [LicenseRule(pattern, pattern, 0.5) for pattern in patterns]
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(200)]
    for row in collect_rows(scan_licenses(create_documents_df(spark, texts), rules)):
        assert extract_spans(row["matches"]) == reference_matches(row["text"], rules)
        assert extract_spans(row["detections"]) == reference_detections(
            extract_spans(row["matches"])
        )


def test_text_with_many_notices_is_fully_scanned(spark):
    text = "Apache License 2.0, MIT License. " * 20_000
    (row,) = collect_rows(scan_licenses(create_documents_df(spark, [text])))
    assert (len(row["matches"]), len(row["detections"])) == (60_000, 40_000)


def test_edge_case_rows_preserve_passthrough_columns(odd_documents):
    rows = collect_rows(scan_licenses(odd_documents.withColumnRenamed("lang", "score")))
    assert len(rows) == odd_documents.count()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert {(row["n_words"], row["score"]) for row in rows if not row["text"]} == {
        (0, 0)
    }
