"""Hashtag queries over the stored post history."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators import co_use, hashtags, sketches
from feedtide.plans import shared_sql as sql
from feedtide.sources.dataset import read_input
from feedtide.sources.layouts import DayPartitionedTable
from feedtide.sources.stores import Table
from feedtide.workspace import create_scratch_dir

HASHTAG_BY_HOUR_SQL = f"""
WITH {sql.HASHTAG_USES_CTE}
SELECT date_trunc('hour', created_at) AS hour, hashtag, count(*) AS posts_count
FROM uses GROUP BY ALL
"""


def hashtag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each hashtag per hour."""
    return hashtags.count_hashtags_by_hour(read_input(spark, data_dir, "stored_posts"))


TOP_HASHTAGS_SQL = f"""
WITH {sql.HASHTAG_USES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag)::INTEGER AS rank, hashtag, count(*) AS n
FROM uses GROUP BY hashtag QUALIFY rank <= 30
"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 hashtags, ranked by occurrence count."""
    return hashtags.get_top_hashtags(read_input(spark, data_dir, "stored_posts"))


RISING_HASHTAGS_SQL = f"""
WITH {sql.HASHTAG_USES_CTE},
daily AS (
    SELECT day, hashtag, count(DISTINCT username) AS n_users
    FROM uses WHERE day IS NOT NULL AND username IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(n_users), 0)::BIGINT FROM daily earlier
               WHERE earlier.hashtag = daily.hashtag AND daily.day - earlier.day BETWEEN 1 AND 7
              ) AS prior_user_days
    FROM daily)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY rise DESC, n_users DESC, hashtag)::INTEGER AS rank,
    hashtag, n_users, prior_user_days, rise
FROM (SELECT *, 7 * (n_users + 1) / (prior_user_days + 7) AS rise FROM compared)
QUALIFY rank <= 10
"""


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 hashtags by growth in distinct users over the previous week."""
    return hashtags.find_rising_hashtags(read_input(spark, data_dir, "stored_posts"))


_PAIRS = f"""{sql.HASHTAG_USES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM post_tags),
pairs AS (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_both,
        a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b ON a.id = b.id AND a.hashtag < b.hashtag
    GROUP BY ALL HAVING count(*) >= 2)"""

HASHTAG_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
    n_both * (SELECT count(DISTINCT id) FROM post_tags) / (n_a * n_b) AS lift
FROM pairs
"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their Jaccard similarity and lift."""
    return co_use.find_hashtag_pairs(read_input(spark, data_dir, "stored_posts"))


HASHTAG_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS src, unnest([hashtag_b, hashtag_a]) AS dst
    FROM pairs WHERE 10 * n_both >= n_a + n_b - n_both),
reached(hashtag, n_posts, other) AS (
    SELECT hashtag, n, hashtag FROM counted
    UNION SELECT hashtag, n_posts, dst FROM reached JOIN links ON other = src)
SELECT hashtag, min(other) AS cluster_tag, count(*) AS cluster_size, n_posts
FROM reached GROUP BY hashtag, n_posts
"""


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into connected components of strongly co-occurring pairs."""
    return co_use.cluster_hashtags(read_input(spark, data_dir, "stored_posts"))


FREQUENT_HASHTAG_SETS_SQL = f"""
WITH RECURSIVE {sql.HASHTAG_USES_CTE},
tagged AS (SELECT count(DISTINCT id) AS n FROM post_tags),
common AS (
    SELECT * FROM post_tags
    QUALIFY count(*) OVER (PARTITION BY hashtag) >= greatest(3, (SELECT n / 1000 FROM tagged))),
subsets(id, hashtags) AS (
    SELECT id, [hashtag] FROM common
    UNION ALL
    SELECT id, list_append(hashtags, hashtag) FROM subsets JOIN common USING (id)
    WHERE len(hashtags) < 4 AND hashtag > hashtags[-1])
SELECT hashtags, len(hashtags)::INTEGER AS set_size, count(*) AS n_posts,
    count(*) / (SELECT n FROM tagged) AS support
FROM subsets WHERE len(hashtags) > 1
GROUP BY hashtags HAVING count(*) >= greatest(3, (SELECT n / 1000 FROM tagged))
"""


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags, typical of campaigns and templates."""
    return co_use.find_frequent_itemsets(read_input(spark, data_dir, "stored_posts"))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily distinct-user sketches per hashtag and use them to estimate seven-day reach."""
    table = Table("hashtag_sketches", sketches.HASHTAG_DAY_SKETCH)
    sketch_table = DayPartitionedTable(create_scratch_dir(spark, "reach"), table)
    sketch_table.replace(
        sketches.build_hashtag_day_sketches(read_input(spark, data_dir, "stored_posts"))
    )
    return sketches.estimate_weekly_reach(sketch_table.read(spark))


HASHTAG_BURSTS_SQL = f"""
WITH {sql.HASHTAG_USES_CTE},
hourly AS (
    SELECT hashtag, date_trunc('hour', created_at) AS hour, count(*) AS n_uses,
        count(DISTINCT username) AS n_users
    FROM uses WHERE created_at IS NOT NULL AND username IS NOT NULL GROUP BY ALL),
collected AS (
    SELECT date_trunc('hour', created_at) AS hour
    FROM posts WHERE created_at IS NOT NULL AND username IS NOT NULL
    GROUP BY hour QUALIFY 4 * count(*) >= median(count(*)) OVER ()),
compared AS (
    SELECT hourly.*, count(*) AS n_hours, coalesce(sum(earlier.n_users), 0) AS earlier_users
    FROM hourly JOIN collected ON date_diff('hour', collected.hour, hourly.hour) BETWEEN 1 AND 24
    LEFT JOIN hourly earlier ON earlier.hashtag = hourly.hashtag AND earlier.hour = collected.hour
    GROUP BY ALL),
bursting AS (
    SELECT *, hour - lag(hour) OVER (PARTITION BY hashtag ORDER BY hour) > INTERVAL 1 HOUR AS is_new
    FROM compared WHERE n_hours >= 6 AND n_users >= 3 AND n_hours * n_users >= 5 * earlier_users)
SELECT hashtag, min(hour) AS burst_start, max(hour) + INTERVAL 1 HOUR AS burst_end,
    sum(n_uses)::BIGINT AS n_uses, max(n_users) AS peak_users
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY hashtag ORDER BY hour) AS run
      FROM bursting)
GROUP BY hashtag, run
"""


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a hashtag's hourly distinct user count spiked."""
    return hashtags.detect_bursts(read_input(spark, data_dir, "stored_posts"))
