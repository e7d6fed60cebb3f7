"""Readable term statistics using the sentiment model's tokenisation, without feature hashing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from feedtide.functions.text import extract_terms, tokens, remove_stop_words
from feedtide.functions.times import utc_day
from feedtide.operators.rows import filter_not_null
from feedtide.operators.skew import SkewAwareLookup, top_n_per_group


def tokenise_posts(posts: DataFrame) -> DataFrame:
    """Return each post's ``tokens`` as used for scoring, and its ``terms`` without stop words."""
    text_df = filter_not_null(posts, "content_txt")
    tokenised_df = text_df.select("id", tokens(lower("content_txt")).alias("tokens"))
    return tokenised_df.withColumn("terms", remove_stop_words("tokens"))


def compute_term_frequencies(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``term`` and ``tf`` for each distinct term in each document's ``text``.

    Terms are counted within each row by run-length encoding the sorted term array, so no
    document ID or shuffle is needed.
    """
    terms, starts = col("words"), col("starts")
    positions = sequence(lit(0), size(terms))
    # The index past the end of the array yields null, a sentinel that closes the last run.
    run_starts = F.filter(
        positions, lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1))
    )
    runs = (
        documents.select(*columns, sort_array(extract_terms("text")).alias("words"))
        .withColumn("starts", run_starts)
        .select("*", posexplode_outer("starts").alias("run", "start"))
    )
    return runs.where(col("start") < size(terms)).select(
        *columns,
        get(terms, col("start")).alias("term"),
        (get(starts, col("run") + 1) - col("start")).cast("long").alias("tf"),
    )


def _idf(n_documents: int) -> Column:
    return log((n_documents + 1) / (col("df") + 1))


def _explode_distinct_terms(documents: DataFrame) -> DataFrame:
    return documents.select(
        explode(array_distinct(extract_terms("text"))).alias("term")
    )


def compute_idf(documents: DataFrame) -> DataFrame:
    """Compute the document frequency ``df`` and the ``idf`` of each term in ``text``."""
    doc_frequencies = (
        _explode_distinct_terms(documents).groupBy("term").agg(count("*").alias("df"))
    )
    return doc_frequencies.withColumn("idf", _idf(documents.count()))


def compute_tfidf(documents: DataFrame, *columns: str) -> DataFrame:
    """Weight the output of ``compute_term_frequencies`` by inverse document frequency."""
    idf_lookup = SkewAwareLookup(compute_idf(documents).drop("df"), "term")
    joined_df = idf_lookup.join_to(compute_term_frequencies(documents, *columns))
    return joined_df.select(
        *columns, "term", "tf", (col("tf") * col("idf")).alias("tfidf")
    )


def get_daily_top_terms(posts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms per day, ranked by TF-IDF summed over that day's posts."""
    documents = filter_not_null(posts, "created_at", "content_txt").select(
        utc_day("created_at").alias("day"), col("content_txt").alias("text")
    )
    daily_counts = (
        compute_term_frequencies(documents, "day")
        .groupBy("day", "term")
        .agg(F.sum("tf").alias("tf"), count("*").alias("n_documents"))
    )
    # Each term now has at most one row per day, so common terms do not skew this window.
    scored_df = daily_counts.withColumn(
        "df", F.sum("n_documents").over(Window.partitionBy("term"))
    )
    scored_df = scored_df.withColumn("score", col("tf") * _idf(documents.count()))
    ranked_df = top_n_per_group(scored_df, ["day"], [desc("score"), "term"], n)
    return ranked_df.select("day", "rank", "term", "tf", "df", "score")


def compute_vocabulary_coverage(posts: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute how many of the posts' terms are in the training vocabulary, per language.

    ``n_blind`` counts posts with no in-vocabulary terms, whose scores are therefore uninformative.
    """
    vocabulary = (
        _explode_distinct_terms(training_df).distinct().withColumn("known", lit(True))
    )
    # The text digest is the key for regrouping exploded terms. Duplicate texts share a digest,
    # which is safe because their coverage is identical.
    text_df = filter_not_null(posts, "content_txt").select(
        "lang", unhex(sha2("content_txt", 256)).alias("digest"), "content_txt"
    )
    terms_df = text_df.select(
        "lang",
        "digest",
        posexplode_outer(extract_terms("content_txt")).alias("position", "term"),
    )
    coverage_by_text = (
        SkewAwareLookup(vocabulary, "term")
        .join_to(terms_df, "left")
        .groupBy("lang", "digest")
        .agg(
            count_if(zeroifnull("position") == 0).alias("n_posts"),
            count("term").alias("n_terms"),
            count("known").alias("n_known"),
        )
    )
    return coverage_by_text.groupBy("lang").agg(
        F.sum("n_posts").alias("posts_count"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_known").alias("n_known"),
        try_divide(F.sum("n_known"), F.sum("n_terms")).alias("known_share"),
        F.sum(when(col("n_known") == 0, col("n_posts")).otherwise(0)).alias("n_blind"),
    )
