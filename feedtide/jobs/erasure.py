"""Erase accounts from the post history, the score table and the derived reports and marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from feedtide.functions.text import text_length
from feedtide.functions.times import utc_day
from feedtide.jobs.batch_report import REPORTS, run_batch_report
from feedtide.jobs.marts import export_marts
from feedtide.jobs.score import SCORES
from feedtide.operators.rows import filter_not_null, union_named_tables
from feedtide.operators.skew import SkewAwareLookup, join_null_safe
from feedtide.schemas import DATE, LONG, STRING, make_schema
from feedtide.sources.stores import Store
from feedtide.streaming.posts import RAW_POSTS
from feedtide.workspace import checkpoint_reliably

_INVENTORY_SCHEMA = make_schema(
    table_name=STRING, day=DATE, n_kept=LONG, n_users=LONG, n_chars=LONG
)
_TEXT_COLUMNS = {RAW_POSTS: "content_txt", SCORES: "text"}


def erase_accounts(
    store: Store, requests: DataFrame, mart_dir: str
) -> tuple[DataFrame, list[str]]:
    """Erase the posts of each ``user_id`` in ``requests``, and rebuild the reports and marts.

    History and score rows are deleted if they match the id or username of such a post. Concurrent
    writes to these tables are not allowed. Rerunning completes an interrupted call, and leaves both
    tables unchanged after a successful one. Other tables in the store and topics are not searched.

    Returns the erased and retained row counts per table and day, and the obsolete directories from
    earlier runs. These are no longer read but may hold erased rows, so the owner must remove them.
    """
    inventory_before = checkpoint_reliably(_compute_inventory(store))
    user_id_lookup = _build_key_lookup(requests, "user_id")
    posts = store.read_existing(RAW_POSTS).select("user_id", "id", "username")
    matched_posts = checkpoint_reliably(user_id_lookup.join_to(posts, "left_semi"))
    post_lookups = [
        _build_key_lookup(matched_posts, "id"),
        _build_key_lookup(matched_posts, "username"),
    ]

    # Rewrite the history last, since it is the only mapping from user_id to post ids and usernames.
    for table, lookups in (
        (SCORES, post_lookups),
        (RAW_POSTS, [*post_lookups, user_id_lookup]),
    ):
        existing = remaining = store.read(table)
        for lookup in lookups:
            remaining = lookup.join_to(remaining, "left_anti")
        if remaining.count() < existing.count():
            store.replace(table, remaining)

    run_batch_report(store.read(RAW_POSTS), store)
    export_marts(store.read(SCORES), store.read(RAW_POSTS), mart_dir)
    tables = (SCORES, RAW_POSTS, *REPORTS)
    obsolete_dirs = [path for table in tables for path in store.discard_obsolete(table)]
    return (
        checkpoint_reliably(
            _diff_inventories(inventory_before, _compute_inventory(store))
        ),
        obsolete_dirs,
    )


def _build_key_lookup(df: DataFrame, key_col: str) -> SkewAwareLookup:
    return SkewAwareLookup(
        filter_not_null(df, key_col).select(key_col).distinct(), key_col
    )


def _compute_inventory(store: Store) -> DataFrame:
    stats_by_table = {
        table.name: store.read(table)
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("n_kept"),
            count_distinct("username").alias("n_users"),
            F.sum(text_length(text_col)).alias("n_chars"),
        )
        for table, text_col in _TEXT_COLUMNS.items()
    }
    return union_named_tables(stats_by_table, _INVENTORY_SCHEMA)


def _diff_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["table_name", "day"]
    counts_before = before.select(*join_keys, col("n_kept").alias("n_before"))
    joined = join_null_safe(counts_before, after, join_keys, "left")
    n_erased = (col("n_before") - col("n_kept")).alias("n_erased")
    return joined.fillna(0).select(*join_keys, n_erased, "n_kept", "n_users", "n_chars")
