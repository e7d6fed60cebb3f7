"""Shared DuckDB CTEs and expressions used to build the ``*_SQL`` constants.

All timestamps are returned in UTC, without a time zone.
"""

from feedtide.functions.text import WHITESPACE


def to_utc(column: str) -> str:
    """Build SQL to convert a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def iso_instant(text: str) -> str:
    """Build SQL to parse an ISO-8601 date or datetime as a UTC timestamp, or null if invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
        THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")} END"""


def json_int(field: str) -> str:
    """Build SQL to extract a field from the JSON column ``doc``, or null if not a 32-bit int."""
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{field}' AS INTEGER) END"""


def json_object(text: str) -> str:
    """Build SQL to parse text as JSON, or null if it is not a single JSON object."""
    return f"""CASE WHEN json_valid({text})
        THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"""


def split_comma_list(text: str) -> str:
    """Build SQL to split comma-separated text into distinct, trimmed, non-empty entries."""
    return f"""list_distinct(list_filter(
        [trim(entry, '{WHITESPACE}') FOR entry IN string_split(coalesce({text}, ''), ',')],
        lambda entry: entry <> ''))"""


def clean_text(text: str) -> str:
    """Build SQL to strip URLs, mentions and hashtags and lowercase the result."""
    return f"""lower(regexp_replace(
        regexp_replace({text}, 'http[^[:space:]]+', ' ', 'g'), '[@#][^[:space:]]+', ' ', 'g'))"""


def tokens(lower_text: str) -> str:
    """Build SQL to tokenise text that is already lowercase."""
    return f"regexp_extract_all({lower_text}, '[a-z0-9_]+')"


def remove_stop_words(token_list: str) -> str:
    """Build SQL to remove stop words from a token list."""
    return f"list_filter({token_list}, lambda word: word NOT IN {tuple(STOP_WORDS)})"


def extract_terms(text: str) -> str:
    """Build SQL to extract training terms: clean the text, tokenise it and remove stop words."""
    return remove_stop_words(tokens(clean_text(text)))


# Spark's English stop words, excluding contractions, which can never match a token.
STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being
    below between both but by can cannot could did do does doing don down during each few for from
    further had has have having he her here hers herself him himself his how i if in into is it its
    itself just me more most my myself no nor not now of off on once only or other ought our ours
    ourselves out over own s same she should so some such t than that the their theirs them
    themselves then there these they this those through to too under until up very was we were what
    when where which while who whom why will with would you your yours yourself yourselves
""".split()

LABEL_COUNTS = """count(*) FILTER (label_str = 'positive') AS n_pos,
    count(*) FILTER (label_str = 'negative') AS n_neg,
    count(*) FILTER (label_str = 'neutral') AS n_neu"""

POSTS_CTE = f"""posts AS (
    SELECT * REPLACE ({to_utc("created_at")} AS created_at),
        {to_utc("created_at")}::DATE AS day, coalesce(length(content_txt), 0) AS len
    FROM stored_posts)"""

# `uses` has one row per hashtag occurrence; `post_tags` has one per distinct (id, hashtag).
HASHTAG_USES_CTE = f"""{POSTS_CTE},
uses AS (SELECT posts.*, lower(tag) AS hashtag FROM posts, unnest(hashtags) t(tag) WHERE tag <> ''),
post_tags AS (SELECT DISTINCT id, hashtag FROM uses WHERE id IS NOT NULL)"""

SCORES_CTE = f"""scores AS (
    SELECT *, created_at::DATE AS day,
        CASE WHEN prob_pos >= 0.55::DOUBLE THEN 'positive'
             WHEN prob_pos <= 0.45::DOUBLE THEN 'negative' ELSE 'neutral' END AS label_str
    FROM (SELECT * REPLACE ({to_utc("created_at")} AS created_at,
                            CASE WHEN NOT isnan(prob_pos) THEN prob_pos END AS prob_pos)
          FROM post_scores))"""

MESSAGES_CTE = f"""message_docs AS (
    SELECT msg_offset, {to_utc("appended_at")} AS appended_at, {json_object("body")} AS doc
    FROM (SELECT *, try(decode(msg_value)) AS body FROM post_messages)),
messages AS (
    SELECT msg_offset, appended_at, doc, doc ->> '$.id' AS id,
        {iso_instant("(doc ->> '$.created_at')")} AS created_at,
        doc ->> '$.username' AS username, doc ->> '$.user_id' AS user_id,
        coalesce(doc ->> '$.language', 'und') AS lang,
        doc ->> '$.content' AS content_txt, doc ->> '$.content_html' AS content_html,
        CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
             THEN doc ->> '$.hashtags[*]' END AS hashtags,
        {json_int("favourites")} AS favourites, {json_int("reblogs")} AS reblogs,
        coalesce(length(doc ->> '$.content'), 0) AS len
    FROM message_docs)"""

MINUTE_BOUNDS = """date_trunc('minute', created_at) AS window_start,
    date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS window_end"""

EXAMPLES_CTE = """examples AS (
    SELECT ids, (target = 4)::DOUBLE AS label, text
    FROM labelled_posts WHERE target IN (0, 4) AND text IS NOT NULL)"""
