"""Data quality checks for the post store, the score table and the message topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
    unix_micros,
    when,
)

from feedtide.functions.json_values import to_json_line
from feedtide.functions.labels import nan_as_null
from feedtide.functions.times import MICROS_PER_MINUTE, utc_day
from feedtide.operators.filters import normalised_language
from feedtide.operators.messages import parse_messages
from feedtide.operators.ordered import with_running
from feedtide.operators.rows import filter_not_null
from feedtide.schemas import POST_SCHEMA, UNDETERMINED_LANGUAGE
from feedtide.workspace import checkpoint_reliably

CANDIDATE_DELAY_MINUTES = (1, 10, 60, 360, 1440)


def audit_daily_quality(posts: DataFrame) -> DataFrame:
    """Count rows with missing fields or invalid hashtags, replayed rows and changed posts per day.

    Rows are compared by a SHA-256 digest of all their columns to avoid shuffling the text.
    """
    quality_checks = {
        "n_no_id": col("id").isNull(),
        "n_no_user": col("username").isNull(),
        "n_no_text": coalesce("content_txt", lit("")) == "",
        "n_no_lang": normalised_language() == UNDETERMINED_LANGUAGE,
        "n_bad_tags": exists("hashtags", lambda tag: coalesce(tag, lit("")) == ""),
    }
    # JSON serialisation would truncate the timestamp to milliseconds.
    created_micros = unix_micros("created_at").alias("created_at")
    row_json = to_json_line(
        created_micros, *[name for name in POST_SCHEMA.names if name != "created_at"]
    )
    digest = when(col("id").isNotNull(), unhex(sha2(row_json, 256)))

    per_version = posts.groupBy(
        utc_day("created_at").alias("day"), "id", digest.alias("digest")
    ).agg(
        count("*").alias("n_rows"),
        *[
            count_if(is_invalid).alias(name)
            for name, is_invalid in quality_checks.items()
        ],
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", *quality_checks)]
    per_id = per_version.groupBy("day", "id").agg(
        *sum_exprs, count("digest").alias("n_versions")
    )
    n_replayed = when(
        col("id").isNotNull(), col("n_rows") - col("n_versions")
    ).otherwise(0)
    return per_id.groupBy("day").agg(
        *sum_exprs,
        F.sum(n_replayed).alias("n_replayed"),
        count_if(col("n_versions") > 1).alias("n_changed_ids"),
    )


def audit_scores(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return post ids with missing, orphaned, conflicting or excess duplicate scores."""
    stored = filter_not_null(posts, "id", "content_txt").select(
        "id", lit(False).alias("is_score")
    )
    scored = filter_not_null(scores, "id").select(
        "id",
        lit(True).alias("is_score"),
        nan_as_null(col("prob_pos")).alias("prob_pos"),
    )
    combined = stored.unionByName(scored, allowMissingColumns=True)
    per_id = combined.groupBy("id").agg(
        count_if(~col("is_score")).alias("n_stored"),
        count_if("is_score").alias("n_scores"),
        (F.min("prob_pos") != F.max("prob_pos")).alias("disagree"),
    )
    problem = (
        when(col("n_scores") == 0, "unscored")
        .when(col("n_stored") == 0, "orphan")
        .when(col("disagree"), "conflicting")
        .when(col("n_scores") > col("n_stored"), "doubled")
    )
    classified = per_id.select("id", problem.alias("problem"), "n_stored", "n_scores")
    return filter_not_null(classified, "problem")


def count_late_messages(
    records: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the messages whose lateness exceeds each candidate watermark delay.

    Lateness is the maximum event time at earlier offsets minus the message's event time. Posts
    dated after their append time are excluded, as they would make subsequent messages look late.
    """
    posts = parse_messages(records, ["created_at"])
    event_times = posts.where(col("created_at") <= col("appended_at")).select(
        "msg_offset", unix_micros("created_at").alias("created")
    )
    lateness = col("created_before") - col("created")
    count_exprs = [
        struct(
            lit(minutes).alias("delay_minutes"),
            count("*").alias("n_messages"),
            count_if(lateness > minutes * MICROS_PER_MINUTE).alias("n_late"),
        )
        for minutes in delay_minutes
    ]
    # Checkpoint first so that computing the range boundaries does not parse the topic again.
    with_running_max = with_running(
        checkpoint_reliably(event_times), [], "msg_offset", maxima=["created"]
    )
    per_delay = with_running_max.agg(array(*count_exprs).alias("delays")).select(
        inline("delays")
    )
    return per_delay.withColumn("late_share", try_divide("n_late", "n_messages"))
