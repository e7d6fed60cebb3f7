"""Streaming hashtag reports: trending hashtags, new hashtags and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    nth_value,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.text import normalize_hashtags
from feedtide.operators.activity import window_bounds
from feedtide.operators.hashtags import explode_hashtags
from feedtide.operators.messages import parse_messages
from feedtide.operators.rows import filter_not_null, collect_scalar
from feedtide.operators.skew import SkewAwareLookup, top_n_per_group
from feedtide.schemas import LONG, STRING, extend_schema, make_schema
from feedtide.sources.stores import BATCH_ID, Store, Table
from feedtide.streaming.runner import StreamRun
from feedtide.streaming.windows import WINDOW

TREND_LEADERS = Table(
    "trend_leaders",
    extend_schema(WINDOW, hashtag=STRING, n=LONG),
    batched=True,
    key=("window_start", "hashtag"),
)
NEW_HASHTAGS = Table(
    "new_hashtags",
    make_schema(
        hashtag=STRING, first_offset=LONG, first_username=STRING, n_messages=LONG
    ),
    batched=True,
    key=("hashtag",),
)
# Each batch is a full snapshot of the summary. The row with a null hashtag holds the total count.
HASHTAG_SUMMARY = Table(
    "hashtag_summary", make_schema(hashtag=STRING, n=LONG), batched=True
)

TREND_TOP_N = 10
SUMMARY_COUNTERS = 2000


def start_trending(
    records: DataFrame,
    store: Store,
    run: StreamRun,
    width: str = "60 minutes",
    step: str = "10 minutes",
    places: int = TREND_TOP_N,
) -> StreamingQuery:
    """Track the top hashtags per sliding window. Late posts are never dropped.

    Each batch writes the top N of its updated hashtags per window. Counts only increase, so a
    hashtag outside that set cannot enter the window's top N until it is updated again. The
    ranking returned by ``read_trending`` is therefore exact after every batch.
    """
    hashtags = explode_hashtags(
        parse_messages(records, ["created_at", "hashtags"]), "created_at"
    )
    counts = hashtags.groupBy(F.window("created_at", width, step), "hashtag").count()
    updates = counts.select(*window_bounds(), "hashtag", col("count").alias("n"))

    def write_top_hashtags(batch_df: DataFrame, batch_id: int) -> None:
        store.write_batch(TREND_LEADERS, _rank_hashtags(batch_df, places), batch_id)

    return run.each_batch(updates, TREND_LEADERS.name, write_top_hashtags)


def read_trending(store: Store, places: int = TREND_TOP_N) -> DataFrame:
    """Return the current ranking per window. ``places`` must not exceed the stream's setting."""
    return _rank_hashtags(store.read(TREND_LEADERS), places)


def _rank_hashtags(counts: DataFrame, places: int) -> DataFrame:
    ranked = top_n_per_group(counts, ["window_start"], [desc("n"), "hashtag"], places)
    return ranked.select(*WINDOW.names, "rank", "hashtag", "n")


def start_new_hashtags(
    records: DataFrame, store: Store, run: StreamRun, history: DataFrame
) -> StreamingQuery:
    """Track the first message and the message count of each hashtag not found in ``history``.

    The history is read once at startup. Messages are aggregated before the anti join, so the
    join processes one row per hashtag.
    """
    known_hashtags = SkewAwareLookup(explode_hashtags(history).distinct(), "hashtag")
    message_hashtags = parse_messages(records, ["username", "hashtags"]).withColumn(
        "hashtag", explode(array_distinct(normalize_hashtags("hashtags")))
    )
    hashtag_stats = message_hashtags.groupBy("hashtag").agg(
        F.min("msg_offset").alias("first_offset"),
        min_by("username", "msg_offset").alias("first_username"),
        count("*").alias("n_messages"),
    )

    def write_new_hashtags(batch_df: DataFrame, batch_id: int) -> None:
        store.write_batch(
            NEW_HASHTAGS,
            known_hashtags.join_to(batch_df, "left_anti", skewed=False),
            batch_id,
        )

    return run.each_batch(hashtag_stats, NEW_HASHTAGS.name, write_new_hashtags)


def start_hashtag_summary(
    records: DataFrame, store: Store, run: StreamRun, counters: int = SUMMARY_COUNTERS
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of hashtag occurrences, with at most ``counters`` counters.

    Counts are never overestimated, and are underestimated by at most ``total / (counters + 1)``
    (Agarwal et al., "Mergeable summaries", 2012).
    """

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        counter_key = explode(array("hashtag", lit(None))).alias("hashtag")
        increments = batch_df.select(counter_key, lit(1).alias("n"))
        merged = increments.unionByName(store.read_batch(HASHTAG_SUMMARY, batch_id - 1))
        counts = merged.groupBy("hashtag").agg(F.sum("n").alias("n"))
        store.write_batch(HASHTAG_SUMMARY, _prune_counters(counts, counters), batch_id)

    hashtags = explode_hashtags(parse_messages(records, ["hashtags"]))
    return run.each_batch(hashtags, HASHTAG_SUMMARY.name, update_summary)


def _prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Keep the top counters, decremented by the largest evicted count, and the unchanged total."""
    is_total = col("hashtag").isNull()
    first_evicted_rank = counters + 2
    sort_cols = [is_total.desc(), desc("n")]
    top_counts = counts.orderBy(*sort_cols).limit(first_evicted_rank)
    window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_cutoff = top_counts.withColumn(
        "cut", nth_value("n", first_evicted_rank).over(window)
    )
    decremented = col("n") - when(is_total, 0).otherwise(zeroifnull("cut"))
    return with_cutoff.select("hashtag", decremented.alias("n")).where(col("n") > 0)


def read_heavy_hashtags(store: Store, min_share: float = 0.004) -> DataFrame:
    """Return hashtags whose approximate count is at least ``min_share`` of all occurrences.

    With the defaults, this includes every hashtag above 0.45% and none below 0.4%.
    """
    latest_batch_id = collect_scalar(
        store.read_batches(HASHTAG_SUMMARY), F.max(BATCH_ID)
    )
    summary = store.read_batch(HASHTAG_SUMMARY, latest_batch_id or 0)
    n_total = collect_scalar(summary, F.max("n")) or 0
    heavy_hitters = filter_not_null(summary, "hashtag").where(
        col("n") >= min_share * n_total
    )
    return heavy_hitters.select(
        "hashtag",
        col("n").alias("approx_n"),
        lit(n_total).cast("long").alias("n_total"),
    )
