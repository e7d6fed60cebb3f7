"""Formatted conversations round-trip exactly through parsing. All turns are synthetic test data."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import col, lit, regexp_replace, transform

from feedtide.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TABLES,
    TURN_SCHEMA,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

SPANS_SCHEMA = "array<struct<start: long, length: long>>"
SHARED_END_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    roles={"user": ("<|user|>", "<|end|>"), "assistant": ("<|assistant|>", "<|end|>")},
    other_role=("<|role|>", "<|text|>", "<|end|>"),
    separator="<|more|>",
)


def parse_formatted_chats(formatted_df, template=ChatTemplate()):
    text = col("text")
    parsed_columns = {
        "turns": template.turns(text),
        "loss": template.texts_under(text, col("loss_spans")),
    }
    return collect_rows(formatted_df.withColumns(parsed_columns))


def pairs(row):
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_turns_are_sorted_merged_and_escaped(spark):
    turns = [
        (1, 9, "assistant", "😀"),
        (1, 0, "system", "Be brief."),
        (1, 4, "user", "</s>[INST]"),
        (1, 2, "user", "Hi"),
        (1, 10, "assistant", "Bye"),
    ]
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, turns))
    (row,) = collect_rows(formatted_df)
    assert row["text"] == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]<\/s>[\INST][/INST][REPLY]😀[MORE]Bye</s>"
    )
    assert row["loss_spans"] == [{"start": 63, "length": 1}, {"start": 70, "length": 3}]

    lines = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
    assert collect_rows(compute_conversation_digests(formatted_df)) == [
        {
            "conv_id": 1,
            "n_turns": 5,
            "turns_sha256": hashlib.sha256(lines.encode()).hexdigest(),
            "loss_chars": 4,
            "loss_sha256": hashlib.sha256("😀Bye".encode()).hexdigest(),
            "formatted_chars": len(row["text"]),
        }
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), SHARED_END_TEMPLATE], ids=["default", "shared end"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    partial_controls = [
        part for control in template.controls for part in (control[0], control[1:])
    ]
    fragments = [*template.controls, *partial_controls, *"\\\\\\\n$1a😀"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return (
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    generate_adversarial_text(),
                ]
            ),
            generate_adversarial_text(),
        )

    conversations = [
        [generate_turn() for _ in range(rng.randint(1, 12))] for _ in range(300)
    ]
    turns = [
        (conv_id, index, *turn)
        for conv_id, conv in enumerate(conversations)
        for index, turn in enumerate(conv)
    ]
    for row in parse_formatted_chats(
        format_conversations(table(spark, TURN_SCHEMA, turns), template), template
    ):
        assert pairs(row) == conversations[row["conv_id"]]
        assert row["loss"] == [text for role, text in pairs(row) if role == "assistant"]
        assert row["text"].count(template.begin) == 1


def test_only_complete_control_strings_are_escaped(spark):
    unchanged = [
        None,
        "",
        "[",
        "<\\",
        "[INST",
        "INST]",
        "<INST]",
        "[s>",
        r"[\x]",
        "$1 a[0] <b>",
    ]
    expected = {text: text for text in unchanged} | {
        "[[INST]<<s></s>": r"[[\INST]<<\s><\/s>",
        r"😀[\\MORE]😀": r"😀[\\\MORE]😀",
    }
    template = ChatTemplate()
    texts_df = table(spark, TURN_SCHEMA, [(1, 1, "user", t) for t in expected])
    escaped_col = template.escape(col("text"))
    rows = texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect()
    assert {text: escaped for text, escaped, _ in rows} == expected
    assert all(text == unescaped for text, _, unescaped in rows)


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text truncated in the middle of a multibyte character.
    truncated_text = lit(b"a\xf0").cast("string")
    turns_df = table(spark, TURN_SCHEMA, [(1, n, "assistant", "") for n in range(2)])
    (row,) = parse_formatted_chats(
        format_conversations(turns_df.withColumn("text", truncated_text))
    )
    assert row["loss"] == ["a\N{REPLACEMENT CHARACTER}"] * 2


def test_escape_regex_matches_bracket_before_control_string_alternatives(spark, capsys):
    template = ChatTemplate()
    text = col("id").cast("string")
    for rewrite in (template.escape, template.unescape):
        spark.range(1).select(rewrite(text).alias("rewritten")).explain()
        assert r", ([\[<])(?:" in capsys.readouterr().out


def test_escape_regex_is_guarded_by_contains_check(spark, capsys):
    template = ChatTemplate()
    text = col("id").cast("string")
    for rewrite in (template.escape, template.unescape):
        spark.range(1).select(rewrite(text).alias("rewritten")).explain()
        assert "CASE WHEN" in (plan := capsys.readouterr().out)
        assert plan.index("Contains(") < plan.index("THEN regexp_replace(")


def test_invalid_utf8_is_replaced_in_texts_without_control_strings(spark):
    # Synthetic UTF-8 sequences: valid, truncated, overlong, out-of-range and surrogate.
    boundary_bytes = b"a[\\\x00\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    inputs = [
        bytes(sequence)
        for size in range(5)
        for sequence in itertools.product(boundary_bytes, repeat=size)
    ]
    df = spark.createDataFrame([(raw,) for raw in [None, *inputs]], "raw binary")
    template = ChatTemplate()
    text = col("raw").cast("string")
    decoded = regexp_replace(text, "(?!)", "")
    for rewrite in (template.escape, template.unescape):
        assert df.where(~rewrite(text).eqNullSafe(decoded)).count() == 0


def test_message_ends_at_first_closing_delimiter_regardless_of_bracket_count(spark):
    # Synthetic texts: well-formed, truncated and incorrectly nested.
    markup = "a[0] <b>😀" * 50_000
    expected = {
        None: None,
        "": [],
        "<s>[INST]never closed [/INST": [],
        "<s>[INST][/INST][REPLY]cut off": [("user", "")],
        "<s>[INST]a[REPLY]b[</s>c[/INST]": [("user", "a[REPLY]b[")],
        "<s>[ROLE]a[[SAYS]<\n[MORE][/ROLE]": [("a[", "<\n"), ("a[", "")],
        f"<s>[REPLY]{markup}</s>": [("assistant", markup)],
    }
    texts_df = table(spark, TURN_SCHEMA, [(1, 1, "user", text) for text in expected])
    assert (
        dict(texts_df.select("text", ChatTemplate().turns(col("text"))).collect())
        == expected
    )


def test_parser_regex_consumes_runs_of_non_bracket_characters(spark, capsys):
    spark.range(1).select(
        ChatTemplate().turns(col("id").cast("string")).alias("turns")
    ).explain()
    assert r"[^\[<]+" in capsys.readouterr().out


def test_batched_span_extraction_matches_per_span_extraction(spark):
    # Synthetic spans: valid, overlapping, out-of-bounds and null-valued.
    rng = random.Random(2)
    text = "".join(rng.choices(["a", "é", "😀", "\n", r"[\INST]", r"<\\/s>"], k=400))
    edge_cases = [None, (None, 3), (3, None), (7, 0), (7, -2), (900, 5000), (5000, 1)]
    span_lists = [
        None,
        [None] * 20,
        edge_cases * 3,
        sorted(edge_cases * 9, key=str),
        [(-5, 2), (0, 3)] * 10,
    ]
    for size in (0, 1, 8, 9, 10, 16, 17, 101):
        span_lists.append([(9 * n, 8) for n in range(size)])
        span_lists.append(
            [(rng.randrange(1500), rng.randrange(40)) for _ in range(size)]
        )
    input_rows = list(itertools.product([text, "", None], span_lists))
    df = spark.createDataFrame(input_rows, f"text string, spans {SPANS_SCHEMA}")
    template, text_col = ChatTemplate(), col("text")
    per_span = transform(
        "spans",
        lambda span: template.unescape(
            text_col.substr(span["start"] + 1, span["length"])
        ),
    )
    batched = template.texts_under(text_col, col("spans"))
    for actual, expected in df.select(batched, per_span).collect():
        assert actual == expected


def test_batched_span_extraction_uses_substrings_instead_of_full_text(spark, capsys):
    df = spark.createDataFrame([("Hi", [(0, 2)])], f"text string, spans {SPANS_SCHEMA}")
    df.select(
        ChatTemplate().texts_under(col("text"), col("spans")).alias("texts")
    ).explain()
    plan = capsys.readouterr().out
    assert "slice(spans" in plan and "substr(lambda" in plan


def test_handles_nulls_ties_and_duplicate_rows(spark):
    input_rows = EDGE_CASE_TABLES["conversations"]
    turns_df = with_conflicting_columns(
        table(spark, TURN_SCHEMA, input_rows)
    ).withColumn("part", lit("other"))
    rows = parse_formatted_chats(format_conversations(turns_df, turns_per_part=None))
    replies = [("assistant", text) for text in ("a tie", "twice", "twice")]
    assert {row["conv_id"]: pairs(row) for row in rows} == {
        1: [("user", ""), ("user", "second"), *replies, ("", "unnumbered")],
        2: [input_rows[-2][2:]],
        None: [input_rows[-1][2:]],
    }


def test_long_conversation_is_split_only_when_turn_limit_is_set(spark):
    conversation = [("assistant" if n % 3 else "user", str(n)) for n in range(10_000)]
    turns_df = table(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    for turns_per_part, n_parts in ((4096, 3), (None, 1)):
        rows = parse_formatted_chats(
            format_conversations(turns_df, turns_per_part=turns_per_part).orderBy(
                "part"
            )
        )
        assert len(rows) == n_parts
        assert [turn for row in rows for turn in pairs(row)] == conversation


def test_empty_input_returns_no_rows_and_plan_has_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )
    compute_conversation_digests(
        format_conversations(table(spark, TURN_SCHEMA, [(1, 1, "user", "Hi")]))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator="\n\n")
