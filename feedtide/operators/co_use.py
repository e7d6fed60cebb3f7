"""Hashtag co-occurrence analysis: pairs, clusters and frequent itemsets.

A post's hashtags are the union over all rows with its id. There is no cap on hashtags per post.
"""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedtide.operators.components import connected_components
from feedtide.operators.hashtags import get_distinct_post_hashtags
from feedtide.operators.rows import collect_scalar
from feedtide.operators.skew import SkewAwareLookup, get_max_rows_per_task
from feedtide.session import get_shuffle_partitions
from feedtide.workspace import checkpoint_reliably

MIN_SHARED_POSTS = 2


class _HashtagCooccurrence:
    """Precomputed tables for finding hashtag pairs that co-occur in at least two posts.

    Posts with identical hashtag sets are deduplicated, with their count stored as ``weight``.

    A post's width is its hashtag count. Two hashtags that share two posts must share one that is
    not the widest post of either. Candidate generation therefore excludes each hashtag from its
    widest post of weight 1 (prefix filtering), and that post is checked afterwards. The result is
    exact, but neither single-use hashtags nor a spam post wider than all others produce candidates.
    """

    def __init__(self, post_hashtags: DataFrame) -> None:
        checkpointed = checkpoint_reliably(post_hashtags)
        distinct_posts = SkewAwareLookup(_deduplicate_hashtag_sets(checkpointed), "id")
        self.posts = distinct_posts.table
        self.uses = checkpoint_reliably(distinct_posts.join_to(checkpointed))
        # A hashtag with no weight-1 post falls back to a higher-weight post, which is not filtered.
        widest_post = F.max(
            struct(when(col("weight") == 1, col("width")).alias("width"), "id")
        )
        per_hashtag = self.uses.groupBy("hashtag").agg(
            F.sum("weight").alias("n_posts"), widest_post.alias("widest")
        )
        self.hashtags = SkewAwareLookup(per_hashtag, "hashtag")

    def pairs(self, max_ratio: float = math.inf) -> DataFrame:
        """Return pairs sharing at least ``MIN_SHARED_POSTS`` posts, with joint and marginal counts.

        A pair is excluded if one hashtag's post count exceeds ``max_ratio`` times the other's.
        """
        a, b = col("a"), col("b")
        # Of the two widest posts, only the narrower one can contain both hashtags.
        a_is_narrower = a["widest"] < b["widest"]
        candidates = self._candidates(max_ratio).select(
            a["hashtag"].alias("hashtag_a"),
            b["hashtag"].alias("hashtag_b"),
            "n_both",
            a["n_posts"].alias("n_a"),
            b["n_posts"].alias("n_b"),
            least(a["widest"], b["widest"])["id"].alias("id"),
            when(a_is_narrower, b["hashtag"]).otherwise(a["hashtag"]).alias("hashtag"),
        )
        unit_weight_rows = self.uses.where(col("weight") == 1).select(
            "id", "hashtag", "weight"
        )
        pair_counts = candidates.join(
            unit_weight_rows.hint("merge"), ["id", "hashtag"], "left"
        ).withColumn("n_both", col("n_both") + zeroifnull("weight"))
        return pair_counts.where(col("n_both") >= MIN_SHARED_POSTS).drop(
            "id", "hashtag", "weight"
        )

    def _candidates(self, max_ratio: float) -> DataFrame:
        """Count candidate pairs after prefix filtering, self-joining very wide posts in blocks."""
        spark = self.uses.sparkSession
        n_blocks = ceil(col("width") / math.isqrt(get_max_rows_per_task(spark)))
        filtered = (
            self.hashtags.join_to(self.uses.where(col("width") > 1))
            .where((col("weight") > 1) | (col("id") != col("widest.id")))
            .select(
                "id",
                "weight",
                pmod(xxhash64("hashtag"), n_blocks).alias("own_block"),
                explode(sequence(lit(0), n_blocks - 1)).alias("other_block"),
                struct("hashtag", "n_posts", "widest").alias("member"),
            )
        )
        # Blocks are small but have high fan-out, so use all shuffle partitions regardless of size.
        join_keys = ["id", "weight", "block_a", "block_b"]
        n_partitions = get_shuffle_partitions(spark)
        left = filtered.toDF("id", "weight", "block_a", "block_b", "a").repartition(
            n_partitions, *join_keys
        )
        right = filtered.toDF("id", "weight", "block_b", "block_a", "b")
        pairs = left.join(right.hint("merge"), join_keys).where(
            col("a.hashtag") < col("b.hashtag")
        )
        post_counts = col("a.n_posts"), col("b.n_posts")
        pairs_within_ratio = pairs.where(
            greatest(*post_counts) <= max_ratio * least(*post_counts)
        )
        return pairs_within_ratio.groupBy("a", "b").agg(F.sum("weight").alias("n_both"))


def _fingerprint_sets(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Return the size (``width``) and 128-bit ``fingerprint`` of each key's set of members.

    This allows sets to be compared without collecting any of them into a single row.
    """
    hashes = [bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2)]
    fingerprint = struct(*hashes).alias("fingerprint")
    return df.groupBy(key_col).agg(count("*").alias("width"), fingerprint)


def _deduplicate_hashtag_sets(post_hashtags: DataFrame) -> DataFrame:
    """Return a representative ``id``, the ``width`` and the post count (``weight``) per hashtag set."""
    per_set = _fingerprint_sets(post_hashtags, "id", "hashtag").groupBy(
        "fingerprint", "width"
    )
    return per_set.agg(F.min("id").alias("id"), count("*").alias("weight")).drop(
        "fingerprint"
    )


def _group_equivalent_hashtags(post_hashtags: DataFrame) -> DataFrame:
    """Return each hashtag's ``n_posts`` and, as ``node``, the minimum hashtag with the same posts."""
    fingerprints = _fingerprint_sets(post_hashtags, "hashtag", "id")
    hashtags = checkpoint_reliably(fingerprints.withColumnRenamed("width", "n_posts"))
    equivalence_groups = hashtags.where(col("n_posts") >= MIN_SHARED_POSTS).groupBy(
        "fingerprint"
    )
    representatives = SkewAwareLookup(
        equivalence_groups.agg(F.min("hashtag").alias("node")), "fingerprint"
    )
    return checkpoint_reliably(
        representatives.join_to(hashtags, "left").drop("fingerprint")
    )


def find_hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with Jaccard similarity and lift."""
    cooccurrence = _HashtagCooccurrence(get_distinct_post_hashtags(posts))
    n_tagged = collect_scalar(cooccurrence.posts, F.sum("weight")) or 0
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return cooccurrence.pairs().withColumns(
        {
            "jaccard": n_both / (n_a + n_b - n_both),
            "lift": n_both * n_tagged / (n_a * n_b),
        }
    )


def cluster_hashtags(posts: DataFrame, one_in: int = 10) -> DataFrame:
    """Cluster hashtags by the connected components of their similarity graph.

    A co-occurring pair forms an edge if its Jaccard similarity is at least 1/``one_in``.
    Each cluster is labelled with its lexicographically smallest hashtag.

    Hashtags with identical post sets are connected and have the same neighbours. Only one
    representative is paired, so a hashtag list pasted into several posts generates no pairs.
    """
    post_hashtags = checkpoint_reliably(get_distinct_post_hashtags(posts))
    hashtag_nodes = _group_equivalent_hashtags(post_hashtags)
    representatives = SkewAwareLookup(
        hashtag_nodes.where(col("hashtag") == col("node")).select("hashtag"), "hashtag"
    )
    pairs = _HashtagCooccurrence(
        representatives.join_to(post_hashtags, "left_semi")
    ).pairs(max_ratio=one_in)
    n_either = col("n_a") + col("n_b") - col("n_both")
    edges = pairs.where(one_in * col("n_both") >= n_either).select(
        "hashtag_a", "hashtag_b"
    )

    with_components = SkewAwareLookup(
        connected_components(edges.toDF("src", "dst")), "node"
    ).join_to(hashtag_nodes, "left")
    component = coalesce("component", "node", "hashtag")
    members = checkpoint_reliably(with_components.withColumn("component", component))
    clusters = members.groupBy("component").agg(
        F.min("hashtag").alias("cluster_tag"), count("*").alias("cluster_size")
    )
    labelled = SkewAwareLookup(clusters, "component").join_to(members)
    return labelled.select("hashtag", "cluster_tag", "cluster_size", "n_posts")


def find_frequent_itemsets(
    posts: DataFrame, max_size: int = 4, min_posts: int = 3, one_in: int = 1000
) -> DataFrame:
    """Find sets of 2 to ``max_size`` hashtags in at least ``min_posts`` and 1/``one_in`` of tagged posts.

    Each pass extends only the frequent itemsets by one hashtag. MLlib's FP-growth has no size
    limit and would enumerate all 2^60 subsets of a template with 60 hashtags.
    """
    # Each row covers ``weight`` posts, represented by ``id``, that extend ``prefix`` with ``hashtag``.
    extensions = checkpoint_reliably(get_distinct_post_hashtags(posts)).withColumns(
        {"prefix": array().cast("array<string>"), "weight": lit(1)}
    )
    n_tagged = extensions.select("id").distinct().count()
    min_support_count = max(min_posts, -(-n_tagged // one_in))

    levels = []
    for size in range(1, max_size + 1):
        counts = extensions.groupBy("prefix", "hashtag").agg(
            F.sum("weight").alias("n_posts")
        )
        frequent = SkewAwareLookup(
            counts.where(col("n_posts") >= min_support_count), "prefix", "hashtag"
        )
        levels.append(frequent.table)
        if size < max_size:
            extensions = _extend_prefixes(frequent.join_to(extensions, "left_semi"))

    itemsets = functools.reduce(DataFrame.unionByName, levels).where(
        F.size("prefix") > 0
    )
    return itemsets.select(
        array_append("prefix", col("hashtag")).alias("hashtags"),
        (F.size("prefix") + 1).alias("set_size"),
        "n_posts",
        try_divide("n_posts", lit(n_tagged)).alias("support"),
    )


def _extend_prefixes(frequent_extensions: DataFrame) -> DataFrame:
    """Append each frequent extension to its prefix and emit the post's later ones as candidates.

    The collected lists hold only frequent hashtags, so their length is at most ``one_in`` times the
    mean number of hashtags per post. Posts with identical lists are merged and their weights summed.
    """
    per_post = frequent_extensions.groupBy("id", "prefix", "weight").agg(
        sort_array(collect_list("hashtag")).alias("following")
    )
    merged = (
        per_post.where(F.size("following") > 1)
        .groupBy("prefix", "following")
        .agg(F.min("id").alias("id"), F.sum("weight").alias("weight"))
    )
    # The lists are small but have high fan-out, so use all shuffle partitions regardless of size.
    repartitioned = checkpoint_reliably(
        merged.repartition(get_shuffle_partitions(frequent_extensions.sparkSession))
    )
    exploded = repartitioned.select(
        "*", posexplode("following").alias("position", "moved")
    )
    suffix = F.slice("following", col("position") + 2, F.size("following"))
    return exploded.select(
        "id",
        array_append("prefix", col("moved")).alias("prefix"),
        "weight",
        explode(suffix).alias("hashtag"),
    )
