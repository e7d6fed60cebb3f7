"""Skew-aware operators return exact results, and query plans scan only the data they need."""

import itertools
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from feedtide.operators.co_use import (
    find_frequent_itemsets,
    cluster_hashtags,
    find_hashtag_pairs,
)
from feedtide.operators.components import connected_components
from feedtide.operators.ordered import with_running
from feedtide.operators.page_rank import page_rank
from feedtide.operators.skew import HotKeys, SkewAwareLookup, join_null_safe
from feedtide.plans import activity, hashtags, history, sentiment
from feedtide.schemas import LONG, POST_SCHEMA, STRING, make_schema
from feedtide.sources.dataset import read_repartitioned
from feedtide.workspace import checkpoint_reliably, create_scratch_dir, get_shared_root
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    session_settings,
)

EDGE_SCHEMA = make_schema(src=LONG, dst=LONG)


def get_max_partition_fraction(df):
    sizes = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def create_edges_df(spark, edges):
    return create_df(
        spark, EDGE_SCHEMA, [{"src": src, "dst": dst} for src, dst in edges]
    )


def create_tagged_posts_df(spark, hashtag_lists):
    return create_df(
        spark,
        POST_SCHEMA,
        [{"id": str(n), "hashtags": tags} for n, tags in enumerate(hashtag_lists)],
    )


def count_subsets(hashtag_lists, sizes):
    return Counter(
        subset
        for tags, size in itertools.product(hashtag_lists, sizes)
        for subset in itertools.combinations(sorted(set(tags)), size)
    )


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_skew_aware_lookup_matches_plain_join(spark, any_size, how, nulls_match):
    keys = [*["hot"] * 60, *["hot but absent"] * 40, *[None] * 30, "a", "b", "absent"]
    df = create_df(spark, make_schema(key=STRING), [{"key": key} for key in keys])
    lookup_rows = [
        {"key": key, "n": n}
        for n, key in enumerate(["hot", "hot", None, "a", "unused"])
    ]
    lookup_df = create_df(spark, make_schema(key=STRING, n=LONG), lookup_rows)
    matchable_df = lookup_df if nulls_match else lookup_df.dropna()
    expected = collect_rows(join_null_safe(df, matchable_df, ["key"], how))
    assert_same_rows(
        SkewAwareLookup(lookup_df, "key", nulls_match=nulls_match).join_to(df, how),
        expected,
    )


def test_non_broadcast_lookup_spreads_identical_rows_across_partitions(
    spark, as_if_large
):
    df = spark.range(6400, numPartitions=64).select((col("id") * 0).alias("key"))
    lookup = SkewAwareLookup(spark.range(10).toDF("key"), "key")
    assert not lookup.is_small
    assert get_max_partition_fraction(lookup.join_to(df)) < 0.3


def test_hot_key_split_isolates_only_oversized_keys_without_losing_rows(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 > 0, col("id") % 40).alias("key")
    )
    regular_df, hot_df = HotKeys(df, "key").divide(df)
    assert collect_rows(hot_df.groupBy("key").count()) == [
        {"key": None, "count": 200_000}
    ]
    assert regular_df.count() == 400_000
    assert not HotKeys(regular_df, "key").found


@pytest.mark.parametrize(("rows_per_group", "shuffled"), [(4000, True), (100, False)])
def test_file_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, capsys, rows_per_group, shuffled
):
    rng = random.Random(3)
    posts_table = create_arrow_table(
        POST_SCHEMA, [{"content_txt": rng.randbytes(300).hex()} for _ in range(4000)]
    )
    pq.write_table(
        posts_table, tmp_path / "stored_posts.parquet", row_group_size=rows_per_group
    )
    df = read_repartitioned(spark, str(tmp_path), "stored_posts")
    has_idle_cores = shuffled and spark.sparkContext.defaultParallelism > 2
    assert ("Exchange" in get_physical_plan(df, capsys)) == has_idle_cores
    assert df.count() == 4000


def test_running_totals_continue_across_range_partitions(spark, any_size):
    rng = random.Random(2)
    rows = [
        {
            "key": rng.choice(["hot"] * 6 + ["a", "z", None]),
            "at": i,
            "n": rng.randrange(-5, 99),
        }
        for i in range(300)
    ]
    expected = []
    for row in rows:
        group_rows = [other for other in rows if other["key"] == row["key"]]
        preceding_rows = [other for other in group_rows if other["at"] < row["at"]]
        aggregates = {
            "n_before": sum(other["n"] for other in preceding_rows),
            "n_total": sum(other["n"] for other in group_rows),
            "at_before": max((other["at"] for other in preceding_rows), default=None),
        }
        expected.append(row | aggregates)
    df = create_df(spark, make_schema(key=STRING, at=LONG, n=LONG), rows)
    assert_same_rows(
        with_running(df, ["key"], "at", sums=["n"], maxima=["at"]), expected
    )


def test_running_total_of_single_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(8000).withColumn("key", lit("only"))
    assert (
        get_max_partition_fraction(with_running(df, ["key"], "id", sums=["id"])) < 0.5
    )


def test_connected_components_of_long_chain_star_and_pair(spark, any_size):
    chain = list(range(120))
    random.Random(4).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(501, 560)],
        (900, 901),
    ]
    nodes_by_component = {}
    # With single-row Arrow batches no task sees a whole component, forcing several contraction rounds.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        component_rows = collect_rows(
            connected_components(create_edges_df(spark, edges).repartition(8))
        )
    for row in component_rows:
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    actual = sorted(map(sorted, nodes_by_component.values()))
    assert actual == [list(range(120)), list(range(500, 560)), [900, 901]]


def test_page_rank_matches_power_iteration(spark, any_size):
    rng, n = random.Random(6), 40
    edges = {(0, node) for node in range(1, n)} | {(node, 1) for node in range(2, 25)}
    edges |= {tuple(rng.sample(range(30), 2)) for _ in range(30)}
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    ranks = np.full(n, 1 / n)
    for _ in range(4):
        ranks = 0.15 / n + 0.85 * ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    actual = collect_rows(
        page_rank(create_edges_df(spark, edges), iterations=4).orderBy("node")
    )
    assert [row["rank"] for row in actual] == pytest.approx(ranks.tolist(), rel=1e-12)


def test_hashtag_pairs_match_brute_force(spark, any_size):
    rng = random.Random(8)
    hashtag_lists = [
        [f"t{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 2, 3, 5, 5, 25]))]
        for _ in range(70)
    ]
    hashtag_lists += [*hashtag_lists[:15], *[["only", "copied", "t1"]] * 2]
    pairs = collect_rows(
        find_hashtag_pairs(create_tagged_posts_df(spark, hashtag_lists))
    )
    actual = {(row["hashtag_a"], row["hashtag_b"]): row["n_both"] for row in pairs}
    assert actual == {
        pair: n for pair, n in count_subsets(hashtag_lists, [2]).items() if n >= 2
    }


def test_post_with_50k_hashtags_is_counted_without_pair_explosion(spark):
    hashtag_lists = [
        [f"t{n}" for n in range(50_000)],
        ["t1", "t2"],
        ["t2", "t3", "other"],
    ]
    pairs = collect_rows(
        find_hashtag_pairs(create_tagged_posts_df(spark, hashtag_lists))
    )
    assert sorted((row["hashtag_a"], row["hashtag_b"]) for row in pairs) == [
        ("t1", "t2"),
        ("t2", "t3"),
    ]


def test_pairs_are_generated_once_per_distinct_hashtag_set(spark):
    shared_tags = lit([f"t{n}" for n in range(300)])
    posts_df = spark.range(3000).select(
        col("id").cast("string"), shared_tags.alias("hashtags")
    )
    actual = collect_rows(
        find_hashtag_pairs(posts_df).groupBy("n_both", "n_a", "lift").count()
    )
    assert actual == [
        {"n_both": 3000, "n_a": 3000, "lift": 1.0, "count": 300 * 299 // 2}
    ]


def test_hashtag_clusters_match_brute_force(spark, any_size):
    rng = random.Random(10)
    tag_id_lists = [rng.sample(range(50), rng.choice([1, 2, 3, 6])) for _ in range(80)]
    hashtag_lists = [
        [f"t{n}{suffix}" for n in tag_ids for suffix in "abc"[: 1 + n % 3]]
        for tag_ids in tag_id_lists
    ]
    hashtag_lists += [["common"]] * 90 + [["common", "t0a"]] * 2 + [["once", "too"]]
    counts = count_subsets(hashtag_lists, [1, 2])
    clusters = {tag: {tag} for tags in hashtag_lists for tag in tags}
    for a, b in itertools.combinations(sorted(clusters), 2):
        if counts[a, b] >= 2 and 11 * counts[a, b] >= counts[a,] + counts[b,]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    actual = {
        tuple(row.values())
        for row in collect_rows(
            cluster_hashtags(create_tagged_posts_df(spark, hashtag_lists))
        )
    }
    assert actual == {
        (tag, min(members), len(members), counts[tag,])
        for tag, members in clusters.items()
    }


def test_two_posts_sharing_50k_hashtags_form_one_cluster(spark):
    clusters_df = cluster_hashtags(
        create_tagged_posts_df(spark, [[f"t{n}" for n in range(50_000)]] * 2)
    )
    actual = collect_rows(clusters_df.groupBy("cluster_tag", "cluster_size").count())
    assert actual == [{"cluster_tag": "t0", "cluster_size": 50_000, "count": 50_000}]


def test_frequent_itemsets_match_brute_force(spark, any_size):
    rng = random.Random(9)
    shared_tags = [f"template{n}" for n in range(12)]
    hashtag_lists = [
        *[shared_tags] * 5,
        *[rng.choices("abcdefghij", k=rng.randrange(7)) for _ in range(90)],
    ]
    n_tagged = sum(map(bool, hashtag_lists))
    counts = count_subsets(hashtag_lists, [2, 3, 4])
    itemsets = collect_rows(
        find_frequent_itemsets(create_tagged_posts_df(spark, hashtag_lists), one_in=20)
    )
    actual = {tuple(row["hashtags"]): row["n_posts"] for row in itemsets}
    assert actual == {
        subset: n for subset, n in counts.items() if n >= 3 and 20 * n >= n_tagged
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (activity.active_users, {"username", "content_txt"}),
        (activity.hourly_volume_series, {"created_at"}),
        (activity.weekly_retention, {"username", "created_at"}),
        (hashtags.top_hashtags, {"hashtags"}),
        (sentiment.sentiment_distribution, {"prob_pos"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, tiny_data, capsys, query, columns
):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(query(spark, tiny_data), capsys)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_null_filters_are_pushed_down(spark, tiny_data, capsys):
    plan = get_physical_plan(history.score_coverage(spark, tiny_data), capsys)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(content_txt)]" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_data, capsys):
    plan = get_physical_plan(activity.top_posts_per_day(spark, tiny_data), capsys)
    assert "row_number(), 10, Partial" in plan


def test_checkpoint_and_scratch_dirs_are_under_shared_root(spark):
    checkpoint_reliably(spark.range(3))
    assert get_shared_root(spark) in spark.sparkContext.getCheckpointDir()
    assert create_scratch_dir(spark, "trial").startswith(get_shared_root(spark))
    assert create_scratch_dir(spark, "trial") != create_scratch_dir(spark, "trial")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_root(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
