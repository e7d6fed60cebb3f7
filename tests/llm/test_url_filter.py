"""The token index gives the same verdicts as evaluating every rule. All URLs are synthetic."""

import random
import re

from feedtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCKLIST,
    index_rules,
    classify_urls,
    build_rule_table,
)
from feedtide.schemas import INT, STRING, make_schema
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TABLES,
    PAGE_SCHEMA,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows


def matches_url_pattern(pattern, host, path):
    def to_regex(part):
        return "".join(
            {"*": ".*", "^": r"(?:(?<!\w)|(?!\w))"}.get(c, re.escape(c)) for c in part
        )

    host_pattern, slash, path_prefix = pattern.partition("/")
    labels = host.split(".")
    domains = [".".join(labels[start:]) for start in range(len(labels))]
    host_matches = any(
        re.fullmatch(to_regex(host_pattern), domain) for domain in domains
    )
    return host_matches and re.match(to_regex(slash + path_prefix), path)


def test_verdicts_match_brute_force_for_random_rules(spark, any_size):
    rng = random.Random(1)

    def generate_url(fragments):
        lengths = rng.choices([1, 2], k=rng.randint(1, 2))
        host = ".".join("".join(rng.choices(fragments, k=length)) for length in lengths)
        return host + "".join(
            f"/{rng.choice(fragments)}" for _ in range(rng.randrange(3))
        )

    literals = ["a", "b", "ab", "1", "-a", "c+", "(d"]
    tiers = [
        {
            generate_url([*literals, "*", "^"]): rng.choice([ALLOW, BLOCK])
            for _ in range(count)
        }
        for count in (20, 60)
    ]
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"https://{generate_url(literals)}") for n in range(500)],
    )
    rows = collect_rows(
        classify_urls(pages, build_rule_table(spark, *tiers), default="open")
    )
    assert len(rows) == 500 and len({row["pattern"] for row in rows}) > 15
    for row in rows:
        matching_rules = [
            (tier, -len(pattern), verdict != BLOCK, pattern, verdict)
            for tier, rules in enumerate(tiers)
            for pattern, verdict in rules.items()
            if matches_url_pattern(pattern, row["host"], row["path"])
        ]
        assert (row["pattern"], row["verdict"]) == min(
            matching_rules, default=(None, "open")
        )[-2:]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = table(
        spark,
        make_schema(token=STRING),
        zip(["org"] * 9 + ["example"] * 5 + ["en"] * 2),
    )
    expected = {
        "example.org/en/1": "en",
        "example.org/en": "example",
        "Rare.Example.org": "rare",
        "*rare.org/": "org",
        "*^rare^*": "rare",
        "*/*": "",
    }
    index = index_rules(build_rule_table(spark, dict.fromkeys(expected, BLOCK)), tokens)
    assert {row["pattern"]: row["token"] for row in collect_rows(index)} == expected


def test_default_blocklist_matches_whole_words_only(spark):
    expected = {
        "https://m.best-casino.example/en/": BLOCK,
        "https://ads.news.example/": BLOCK,
        "https://shop.example/cart?item=1": BLOCK,
        "https://files.example/get/setup.exe": BLOCK,
        "https://roads.example/": ALLOW,
        "https://news.example/casino-opens": ALLOW,
        "https://shop.example/cartoons": ALLOW,
    }
    pages = table(spark, PAGE_SCHEMA, enumerate(expected))
    classified_rows = collect_rows(
        classify_urls(pages, build_rule_table(spark, DEFAULT_BLOCKLIST))
    )
    assert {row["url"]: row["verdict"] for row in classified_rows} == expected


def test_edge_case_pages_with_tied_duplicate_and_incomplete_rules(spark):
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, EDGE_CASE_TABLES["pages"])
    )
    rule_rows = [
        ("org", ALLOW, 1),
        *[("org", BLOCK, 1)] * 2,
        (None, BLOCK, 0),
        ("*", None, 0),
        ("*", BLOCK),
    ]
    rules = table(
        spark, make_schema(pattern=STRING, verdict=STRING, tier=INT), rule_rows
    )
    rows = collect_rows(classify_urls(pages.withColumnRenamed("word", "host"), rules))
    assert [row["page_id"] for row in rows if row["verdict"] == BLOCK] == [
        1,
        1,
        2,
        3,
        4,
        None,
    ]

    rows_without_rules = collect_rows(classify_urls(pages, build_rule_table(spark)))
    assert [row["verdict"] for row in rows_without_rules] == [ALLOW] * len(
        EDGE_CASE_TABLES["pages"]
    )
    assert all(
        row[name] == name
        for row in rows_without_rules
        for name in CONFLICTING_COLUMN_NAMES
    )
