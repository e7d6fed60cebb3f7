"""Queries for training data preparation and term statistics on labelled examples and posts."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.ml import examples
from feedtide.ml.tfidf import compute_hashed_term_counts
from feedtide.operators import terms
from feedtide.plans import shared_sql as sql
from feedtide.plans.training_inputs import read_examples
from feedtide.sources.csv_files import read_labelled_csv
from feedtide.sources.dataset import restore_labelled_csv, read_repartitioned

LABELLED_CSV_SCAN_SQL = r"""
WITH records AS (
    SELECT [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM labelled_lines WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}'))
SELECT try_cast(fields[1] AS INTEGER) AS target, try_cast(fields[2] AS BIGINT) AS ids,
    fields[3] AS date_text, fields[4] AS flag, fields[5] AS user_name, fields[6] AS text
FROM records
WHERE (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?\d+') AND target IS NOT NULL)
    AND (fields[2] IS NULL OR regexp_full_match(fields[2], '[+-]?\d+') AND ids IS NOT NULL)
"""


def labelled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled CSV file into typed columns, dropping malformed lines."""
    return read_labelled_csv(spark, restore_labelled_csv(spark, data_dir), crlf=False)


TRAINING_TEXT_PREPARE_SQL = f"""
WITH {sql.EXAMPLES_CTE}
SELECT ids, label, {sql.clean_text("text")} AS text FROM examples
"""


def training_text_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid examples with binary labels, stripped of URLs, mentions and hashtags."""
    return examples.clean_examples(read_examples(spark, data_dir))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of the examples for a quick training run."""
    return examples.sample(read_examples(spark, data_dir), 0.1)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split with no id in both sets."""
    return examples.split_by_id(read_examples(spark, data_dir))


POST_TOKENS_SQL = f"""
SELECT id, {sql.tokens("lower(content_txt)")} AS tokens, {sql.remove_stop_words("tokens")} AS terms
FROM stored_posts WHERE content_txt IS NOT NULL
"""


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each stored post the same way the sentiment model does."""
    return terms.tokenise_posts(read_repartitioned(spark, data_dir, "stored_posts"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's sparse vector of hashed term counts for each example."""
    return compute_hashed_term_counts(read_examples(spark, data_dir))


_EXAMPLE_TERMS = f"""{sql.EXAMPLES_CTE},
counts AS (
    SELECT row_no, ids, term, count(*) AS tf
    FROM (SELECT *, row_number() OVER () AS row_no FROM examples),
        unnest({sql.extract_terms("text")}) t(term)
    GROUP BY ALL),
weights AS (
    SELECT term, count(*) AS df, ln((SELECT count(*) + 1 FROM examples) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term)"""

TERM_IDF_SQL = f"WITH {_EXAMPLE_TERMS} SELECT * FROM weights"


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every term in the examples."""
    return terms.compute_idf(read_examples(spark, data_dir))


TFIDF_TERMS_SQL = f"""
WITH {_EXAMPLE_TERMS}
SELECT ids, term, tf, tf * idf AS tfidf FROM counts JOIN weights USING (term)
"""


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every term in every example."""
    return terms.compute_tfidf(read_examples(spark, data_dir), "ids")


DAILY_TOP_TERMS_SQL = f"""
WITH {sql.POSTS_CTE},
documents AS MATERIALIZED (
    SELECT day, content_txt, row_number() OVER () AS row_no
    FROM posts WHERE day IS NOT NULL AND content_txt IS NOT NULL),
words AS (SELECT day, row_no, unnest({sql.extract_terms("content_txt")}) AS term FROM documents),
scored AS (
    SELECT *, tf * ln((SELECT count(*) + 1 FROM documents) / (df + 1)) AS score
    FROM (SELECT day, term, count(*) AS tf FROM words GROUP BY ALL)
    JOIN (SELECT term, count(DISTINCT row_no) AS df FROM words GROUP BY ALL) USING (term))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, term)::INTEGER AS rank,
    term, tf, df, score
FROM scored QUALIFY rank <= 10
"""


def daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 terms by summed TF-IDF."""
    return terms.get_daily_top_terms(
        read_repartitioned(spark, data_dir, "stored_posts")
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {sql.EXAMPLES_CTE},
known AS (SELECT DISTINCT unnest({sql.extract_terms("text")}) AS term FROM examples),
per_post AS (
    SELECT lang, len(words) AS n_words,
        (SELECT count(*) FROM unnest(words) t(term) JOIN known USING (term)) AS n_found
    FROM (SELECT lang, {sql.extract_terms("content_txt")} AS words
          FROM stored_posts WHERE content_txt IS NOT NULL))
SELECT lang, count(*) AS posts_count, sum(n_words)::BIGINT AS n_terms,
    sum(n_found)::BIGINT AS n_known, n_known / nullif(n_terms, 0) AS known_share,
    count(*) FILTER (n_found = 0) AS n_blind
FROM per_post GROUP BY lang
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of post terms found in the training vocabulary, per language."""
    posts = read_repartitioned(spark, data_dir, "stored_posts")
    return terms.compute_vocabulary_coverage(posts, read_examples(spark, data_dir))
