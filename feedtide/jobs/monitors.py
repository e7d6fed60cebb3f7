"""Registry of optional streaming reports on the post topic, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedtide.sources.stores import Store
from feedtide.streaming import hashtags, posts, sentiment, users, windows
from feedtide.streaming.runner import Consumer

# Consumers whose only input is the topic. Any of them can share a store and a checkpoint.
MONITORS: dict[str, Consumer] = {
    "quarantine": posts.start_quarantine,
    "unique-posts": posts.start_unique_posts,
    "current-posts": posts.start_current_posts,
    "closed-windows": windows.start_closed_windows,
    "trending": hashtags.start_trending,
    "heavy-hashtags": hashtags.start_hashtag_summary,
    "active-users": users.start_active_users,
    "sessions": users.start_sessions,
}

# Readers that build each report's current state from the batches written by its consumer.
LIVE_VIEWS: dict[str, Callable[[Store], DataFrame]] = {
    "language-metrics": lambda store: store.read(windows.LANGUAGE_METRICS),
    "user-metrics": lambda store: store.read(windows.USER_METRICS),
    "quarantine": lambda store: store.read(posts.QUARANTINE),
    "unique-posts": lambda store: store.read(posts.UNIQUE_POSTS),
    "current-posts": posts.read_current_posts,
    "closed-windows": lambda store: store.read(windows.CLOSED_WINDOWS),
    "trending": hashtags.read_trending,
    "heavy-hashtags": hashtags.read_heavy_hashtags,
    "active-users": users.read_active_users,
    "sessions": users.read_sessions,
    "new-hashtags": lambda store: store.read(hashtags.NEW_HASHTAGS),
    "live-sentiment": sentiment.read_sentiment_windows,
}
