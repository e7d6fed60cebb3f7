"""Post activity aggregated by home server and by linked site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_distinct, explode

from feedtide.functions.text import extract_home_server, extract_link_hosts, text_length
from feedtide.operators.rows import filter_not_null


def compute_server_activity(posts: DataFrame) -> DataFrame:
    """Compute post count, user count, mean post length and top user's share per home server.

    A share near 1 means a single account produces almost all of the server's posts.
    """
    user_totals = (
        filter_not_null(posts, "username")
        .groupBy("username")
        .agg(
            count("*").alias("n_posts"),
            F.sum(text_length("content_txt")).alias("n_chars"),
        )
    )
    posts_count = F.sum("n_posts")
    return user_totals.groupBy(extract_home_server("username").alias("server")).agg(
        posts_count.alias("posts_count"),
        count("*").alias("n_users"),
        (F.sum("n_chars") / posts_count).alias("avg_len"),
        (F.max("n_posts") / posts_count).alias("top_user_share"),
    )


def summarise_linked_sites(posts: DataFrame) -> DataFrame:
    """Compute post count, distinct author count and first and last timestamps per linked site."""
    candidates = posts.where(col("content_txt").contains("://"))
    sites = array_distinct(extract_link_hosts("content_txt"))
    links = candidates.select("username", "created_at", explode(sites).alias("site"))
    return links.groupBy("site").agg(
        count("*").alias("posts_count"),
        count_distinct("username").alias("n_users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
