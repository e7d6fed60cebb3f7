"""Ingest tests, with reference implementations in SQL for validation and Python for text."""

import html
import json
import re
from collections import Counter

import pytest

from feedtide.functions.text import WHITESPACE
from feedtide.jobs.ingest import (
    REPLAY_OUTCOMES,
    UNREADABLE_DELIVERIES,
    replay_dead_letters,
    run_ingest,
)
from feedtide.operators.filters import FeedFilter
from feedtide.operators.statuses import (
    profile_payload_fields,
    extract_plain_texts,
    parse_statuses,
)
from feedtide.plans import feed
from feedtide.plans.shared_sql import json_object
from feedtide.schemas import DELIVERY_SCHEMA, TOPIC_RECORD_SCHEMA
from feedtide.sources.topics import FolderTopic
from feedtide.streaming.runner import StreamRun
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    read_input_rows,
    collect_rows,
    fetch_sql_rows,
    create_topic_record,
)

KEYWORDS = {"data", "ai", "cloud", "spark"}


def strip_html(markup):
    lines = [
        line for part in re.split(r"<br\s*/?>", markup) for line in part.split("\n")
    ]
    text = "\n".join("".join(re.split("<[^>]*>", line)) for line in lines)
    return html.unescape(text).strip(WHITESPACE)


def get_expected_posts(data_dir):
    rows = fetch_sql_rows(data_dir, feed.STATUS_NORMALISE_SQL)
    return {
        row.pop("delivery_id"): row | {"content": strip_html(row["content_html"])}
        for row in rows
    }


def get_expected_outcome(post):
    if post is None:
        return "n_rejected"
    if post["language"] not in ("en", "fr", "und"):
        return "n_wrong_language"
    matched_keywords = KEYWORDS.intersection(map(str.lower, post["hashtags"]))
    matched_keywords.update(re.findall("|".join(KEYWORDS), post["content"].lower()))
    return "n_published" if matched_keywords else "n_no_keyword"


def test_published_messages_match_reference(spark, any_data):
    expected = [
        post
        for post in get_expected_posts(any_data).values()
        if get_expected_outcome(post) == "n_published"
    ]
    assert expected
    assert_same_rows(feed.status_ingest_job(spark, any_data), expected)


def test_funnel_counts_outcomes_per_hour(spark, any_data):
    posts = get_expected_posts(any_data)
    hourly_counts = {}
    for delivery in read_input_rows(any_data, "status_feed"):
        hour = delivery["received_at"].replace(minute=0, second=0, microsecond=0)
        outcome = get_expected_outcome(posts.get(delivery["delivery_id"]))
        hourly_counts.setdefault(hour, Counter()).update(["n_received", outcome])
    columns = [
        "n_received",
        "n_rejected",
        "n_wrong_language",
        "n_no_keyword",
        "n_published",
    ]
    expected = [
        {"hour": hour} | {name: counts[name] for name in columns}
        for hour, counts in hourly_counts.items()
    ]
    assert_same_rows(feed.ingest_funnel(spark, any_data), expected)


def test_extracts_plain_text_from_every_json_object(spark, any_data):
    bodies = fetch_sql_rows(
        any_data,
        f"""SELECT delivery_id,
                CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> '$.content' END body
            FROM (SELECT *, {json_object("payload")} doc FROM status_feed) WHERE doc IS NOT NULL""",
    )
    expected = [
        {"delivery_id": row["delivery_id"], "content": strip_html(row["body"] or "")}
        for row in bodies
    ]
    assert_same_rows(feed.status_plain_text(spark, any_data), expected)


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    payload = '{"a": 1, "b": null, "\\u0061": "1"}'
    deliveries = create_df(
        spark, DELIVERY_SCHEMA, [{"received_at": timestamp_at(), "payload": payload}]
    )
    field_types = {
        (row["field_name"], row["json_type"])
        for row in collect_rows(profile_payload_fields(deliveries))
    }
    assert field_types == {("a", "string"), ("b", "null")}


def test_extreme_values_affect_only_their_own_field_or_status(spark):
    # Synthetic values that are valid JSON but far larger or more deeply nested than real data.
    values = ['{"a":' * 990 + "1" + "}" * 990, "[" * 990 + "]" * 990, "1e400", "9" * 60]
    reasons = {
        "content": None,
        "language": None,
        "created_at": None,
        "reblogs_count": "bad_count",
    }
    payloads = [
        f'{{"id": "{field}", "{field}": {value}}}'
        for field in reasons
        for value in values
    ]
    deliveries = create_df(
        spark, DELIVERY_SCHEMA, [{"payload": payload} for payload in payloads]
    )

    expected = [{"id": field, "reason": reason} for field, reason in reasons.items()]
    assert_same_rows(
        parse_statuses(deliveries).select("id", "reason"), expected * len(values)
    )
    assert {
        row["content"] for row in collect_rows(extract_plain_texts(deliveries))
    } == {""}
    profile = collect_rows(
        profile_payload_fields(deliveries).where("field_name = 'content'")
    )
    assert {row["json_type"]: row["n"] for row in profile} == {
        "object": 1,
        "array": 1,
        "number": 2,
    }


def test_filter_parsing_trims_values_and_lowercases_only_keywords():
    parsed = FeedFilter.parse(" Data ,,data,so good", "EN, en,")
    assert parsed == FeedFilter(("data", "so good"), ("EN", "en"))
    assert FeedFilter.parse(None, " , ") == FeedFilter((), ())


class IngestHarness:
    """Test harness that appends payloads to a feed directory and runs the ingest job on it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.delivered = 0
        self.posts = FolderTopic(f"{folder}/posts")
        self.errors = FolderTopic(f"{folder}/errors")

    def run(self, payloads, **filter_options):
        rows = [
            {
                "delivery_id": delivery_id,
                "received_at": timestamp_at(),
                "payload": payload,
            }
            for delivery_id, payload in enumerate(payloads, start=self.delivered)
        ]
        self.delivered += len(rows)
        create_df(self.spark, DELIVERY_SCHEMA, rows).write.parquet(
            f"{self.folder}/feed", "append"
        )
        deliveries = self.spark.readStream.schema(DELIVERY_SCHEMA).parquet(
            f"{self.folder}/feed"
        )
        stream_run = StreamRun(f"{self.folder}/progress")
        run_ingest(deliveries, self.posts, self.errors, stream_run, **filter_options)

    def messages(self, topic):
        records = collect_rows(topic.read(self.spark).orderBy("msg_offset"))
        return [json.loads(record["msg_value"]) for record in records]


@pytest.mark.parametrize(
    ("lists", "kept"),
    [
        ({"keywords": "", "languages": ""}, ["1", "2", "3"]),
        ({"keywords": "C++, :(", "languages": ""}, ["1", "2"]),
        ({"keywords": "", "languages": "de,und"}, ["2", "3"]),
    ],
)
def test_ingest_treats_filter_values_as_literals(spark, tmp_path, lists, kept):
    harness = IngestHarness(spark, tmp_path)
    statuses = [
        {"id": "1", "language": "en", "content": "c++"},
        {"id": "2", "language": "de", "content": "schade :("},
        {"id": "3", "content": "ccc"},
    ]
    harness.run(map(json.dumps, statuses), **lists)
    assert [message["id"] for message in harness.messages(harness.posts)] == kept


def test_restart_does_not_lose_or_duplicate_messages(spark, tmp_path):
    # All payloads, including the malformed ones, are synthetic.
    harness = IngestHarness(spark, tmp_path)
    harness.run(
        [
            '{"id": 1, "content": "ai", "created_at": "2025-03-03T02:00:00+02:00"}',
            "junk",
        ]
    )
    harness.run([])
    harness.run(['{"id": 2, "content": "ai"}', '{"tags": null}'])

    posts = harness.messages(harness.posts)
    errors = harness.messages(harness.errors)
    assert [post["id"] for post in posts] == ["1", "2"]
    assert {post["created_at"] for post in posts} == {"2025-03-03T00:00:00+00:00"}
    assert [(error["error"], error["payload"]) for error in errors] == [
        ("not_object", "junk"),
        ("bad_tags", '{"tags": null}'),
    ]


def test_dead_letter_replay_is_idempotent_and_drops_invalid_fields(
    spark, folders, tmp_path
):
    # The malformed payloads are synthetic.
    harness = IngestHarness(spark, tmp_path)
    stream_run = StreamRun(f"{tmp_path}/replay")
    repairable = dict(
        content="ai", tags=5, created_at="soon", account=None, reblogs_count=3
    )
    keyword_in_invalid_tags = {
        "content": "other",
        "tags": [{"name": "ai"}, None],
        "favourites_count": 1.5,
    }
    harness.run([json.dumps(repairable), json.dumps(keyword_in_invalid_tags), "{junk"])
    for _ in range(2):
        replay_dead_letters(harness.errors, harness.posts, folders, stream_run)

    outcomes = collect_rows(folders.read(REPLAY_OUTCOMES).orderBy("delivery_id"))
    assert [(row["outcome"], row["dropped_fields"]) for row in outcomes] == [
        ("published", ["account", "created_at", "tags"]),
        ("filtered", ["favourites_count", "tags"]),
        ("unreadable", []),
    ]
    (post,) = harness.messages(harness.posts)
    assert (post["created_at"], post["hashtags"], post["reblogs"]) == (
        timestamp_at().isoformat(),
        [],
        3,
    )
    assert [
        row["payload"] for row in collect_rows(folders.read(UNREADABLE_DELIVERIES))
    ] == ["{junk"]


def test_replay_query_assigns_outcome_to_every_dead_letter(spark, any_data):
    rejected = fetch_sql_rows(any_data, feed.STATUS_DEAD_LETTERS_SQL)
    reasons = {row["delivery_id"]: row["reason"] for row in rejected}
    rows = collect_rows(feed.dead_letter_replay_job(spark, any_data))
    assert sorted(row["delivery_id"] for row in rows) == sorted(reasons)
    for row in rows:
        is_unreadable = reasons[row["delivery_id"]] == "not_object"
        assert (
            (row["outcome"] == "unreadable")
            == is_unreadable
            == (row["dropped_fields"] == [])
        )
        was_published = row["content"] is not None
        assert was_published == (row["outcome"] == "published")
        assert not was_published or get_expected_outcome(row) == "n_published"


def test_folder_topic_publish_batch_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=2)
    records = create_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [create_topic_record(offset, b"{}") for offset in (9, 4)],
    )
    for batch_id in ("first", "first", "second"):
        topic.publish_batch(records, batch_id)
    assert sorted(
        row["partition_offset"] for row in collect_rows(topic.read(spark))
    ) == [0, 1, 2, 3]
