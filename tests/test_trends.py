"""Tests that injected outages, bursts and drift are detected without false positives."""

from feedtide.operators.hashtags import (
    detect_bursts,
    count_hashtags_by_hour,
    get_top_hashtags,
)
from feedtide.operators.outages import detect_outage_hours
from feedtide.operators.sentiment import compute_daily_drift
from feedtide.schemas import POST_SCHEMA, SCORED_POST_SCHEMA
from tests.support import assert_same_rows, timestamp_at, create_df, collect_rows


def test_outages_include_low_volume_and_empty_hours_but_not_incomplete_last_hour(spark):
    posts_per_hour = {
        timestamp_at(days=day, hours=hour): 8
        for day in range(12)
        if day != 9
        for hour in (9, 10)
    }
    posts_per_hour |= {
        timestamp_at(days=7, hours=9): 1,
        timestamp_at(days=7, hours=10): 2,
        timestamp_at(days=11, hours=10): 1,
    }
    posts = [
        {"created_at": hour} for hour, n in posts_per_hour.items() for _ in range(n)
    ]
    expected_outages = {
        timestamp_at(days=7, hours=9): 1,
        timestamp_at(days=9, hours=9): 0,
        timestamp_at(days=9, hours=10): 0,
    }
    assert_same_rows(
        detect_outage_hours(create_df(spark, POST_SCHEMA, [*posts, {}])),
        [
            {"hour": hour, "posts_count": n, "usual_count": 8}
            for hour, n in expected_outages.items()
        ],
    )


def test_outages_cover_long_gaps_and_ignore_outlier_timestamps(spark):
    gap_hours = range(4 * 24 + 5, 14 * 24 + 5)
    hours = [hour for hour in range(17 * 24) if hour not in gap_hours] * 8 + [
        -60,
        25 * 24,
        10**6,
    ]
    posts_df = create_df(
        spark, POST_SCHEMA, [{"created_at": timestamp_at(hours=hour)} for hour in hours]
    )
    for as_of, missing_hours in (
        (None, gap_hours),
        (timestamp_at(days=18), [*gap_hours, *range(17 * 24, 18 * 24)]),
    ):
        expected = [
            {"hour": timestamp_at(hours=hour), "posts_count": 0, "usual_count": 8}
            for hour in missing_hours
        ]
        assert_same_rows(detect_outage_hours(posts_df, as_of), expected)


def test_steady_hashtag_is_not_a_burst_at_start_of_data_or_after_outage(spark):
    backdated = dict.fromkeys(range(-20, 0), 1)
    users_per_hour = backdated | dict.fromkeys([*range(60), *range(90, 150)], 20)
    posts = [
        {
            "created_at": timestamp_at(hours=hour),
            "username": f"user{n}",
            "hashtags": ["steady"],
        }
        for hour, n_users in users_per_hour.items()
        for n in range(n_users)
    ]
    assert detect_bursts(create_df(spark, POST_SCHEMA, posts)).isEmpty()


def test_burst_requires_many_distinct_users_and_ends_at_first_normal_hour(spark):
    users_per_hour = dict.fromkeys(range(40), 2) | {30: 20, 31: 30, 33: 40}
    posts = [
        {
            "created_at": timestamp_at(hours=hour),
            "username": f"user{n}",
            "hashtags": ["Storm"],
        }
        for hour, n_users in users_per_hour.items()
        for n in range(n_users)
    ]
    bot_posts = [
        {
            "created_at": timestamp_at(hours=35),
            "username": "bot",
            "hashtags": ["storm", "sale"],
        }
    ] * 200
    bursts = collect_rows(
        detect_bursts(create_df(spark, POST_SCHEMA, posts + bot_posts)).orderBy(
            "burst_start"
        )
    )
    assert [tuple(row.values()) for row in bursts] == [
        ("storm", timestamp_at(hours=30), timestamp_at(hours=32), 50, 30),
        ("storm", timestamp_at(hours=33), timestamp_at(hours=34), 40, 40),
    ]


def test_drift_is_detected_on_day_score_distribution_changes(spark):
    scores = [
        {
            "created_at": timestamp_at(days=day),
            "prob_pos": (n / 100) ** (3 if day == 5 else 1),
        }
        for day in range(6)
        for n in range(101)
    ]
    daily_drift = collect_rows(
        compute_daily_drift(create_df(spark, SCORED_POST_SCHEMA, scores)).orderBy("day")
    )
    first_psi, *stable_psis, shifted_psi = (row["psi"] for row in daily_drift)
    assert first_psi is None
    assert max(stable_psis) < 0.01 and shifted_psi > 0.25


def test_hashtag_counts_respect_once_per_post_and_min_uses(spark):
    posts_df = create_df(
        spark,
        POST_SCHEMA,
        [{"hashtags": ["A", "a", "b", None]}, {"hashtags": ["a", ""]}, {}],
    )
    hashtag_counts = collect_rows(count_hashtags_by_hour(posts_df, once_per_post=True))
    assert {row["hashtag"]: row["posts_count"] for row in hashtag_counts} == {
        "a": 2,
        "b": 1,
    }
    assert collect_rows(get_top_hashtags(posts_df, min_uses=3)) == [
        {"rank": 1, "hashtag": "a", "n": 3}
    ]
