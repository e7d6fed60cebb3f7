"""The directed graph of mentions between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower

from feedtide.functions.text import extract_mentions
from feedtide.operators.page_rank import page_rank
from feedtide.operators.rows import filter_not_null


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build distinct lowercase edges from author ``src`` to mention ``dst``, without self-loops."""
    candidates = filter_not_null(posts, "username").where(
        col("content_txt").contains("@")
    )
    mentions = candidates.select(
        "username", explode(extract_mentions("content_txt")).alias("mention")
    )
    edges = mentions.select(
        lower("username").alias("src"), lower("mention").alias("dst")
    )
    return edges.where(col("src") != col("dst")).distinct()


def compute_account_influence(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's in-degree, out-degree and PageRank (as ``influence``)."""
    ranks = page_rank(build_mention_edges(posts), iterations)
    return ranks.withColumnsRenamed({"node": "account", "rank": "influence"})
