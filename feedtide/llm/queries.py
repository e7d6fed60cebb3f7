"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

Where result columns can be expressed in SQL, the query is preceded by a ``*_SQL`` constant with a
DuckDB reference implementation, and the tests compare the two.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    size,
    sort_array,
    when,
)

from feedtide.llm.expressions import coalesce_empty
from feedtide.llm.language_model import EncodedTexts, LanguageModel
from feedtide.llm.licenses import scan_licenses, load_default_rules
from feedtide.llm.mixing import plan_mix
from feedtide.llm.near_duplicates import find_near_duplicates
from feedtide.llm.packing import pack_documents
from feedtide.llm.quality import QualityModel
from feedtide.llm.rows import document_key
from feedtide.llm.sharding import assign_shards
from feedtide.llm.similar_vectors import link_similar_vectors
from feedtide.llm.subwords import SubwordTokenizer
from feedtide.llm.tables import read_table
from feedtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCKLIST,
    classify_urls,
    build_rule_table,
)
from feedtide.llm.word_model import WordModel

# Every occurrence of these phrases is reported, even if a longer signature suppresses the match.
BASE_PHRASES = ("mit license", "apache license", "general public license")
PACKING = {"capacity": 1024, "end_id": 2}
MIN_COSINE = 0.93
MIXTURE = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
N_SHARDS = 8
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_SQL_TEXT = "coalesce(text, '')"
_SQL_WORD = r"'[^\x20\x09-\x0D]+'"
_SQL_CASES = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 1,024-token training sequences."""
    return pack_documents(
        _read_documents(spark, data_dir, "doc_id", "text"),
        SubwordTokenizer(spark),
        **PACKING,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    clusters = find_near_duplicates(_read_documents(spark, data_dir, "doc_id", "text"))
    return clusters.select("doc_id", "class_id", "kept")


BASE_PHRASE_PLACES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(
        translate({_SQL_TEXT}, {_SQL_CASES}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT row_no, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text]
            = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY row_no ORDER BY place))
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with base phrase match positions."""
    rules = load_default_rules()
    base_rule_ids = [
        idx for idx, rule in enumerate(rules) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(_read_documents(spark, data_dir, "doc_id", "text"), rules)
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


EMBEDDING_CLASSES_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT DISTINCT vec_id, label, embedding::DOUBLE[] AS given FROM embeddings),
usable AS (
    SELECT vec_id, label, [x FOR x IN given IF isfinite(x)] AS v FROM vectors
    WHERE len(v) = len(given) AND len([x FOR x IN given IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS src, b.vec_id AS dst FROM usable a JOIN usable b USING (label)
    WHERE src <> dst
        AND CASE WHEN len(a.v) = len(b.v)
            THEN list_cosine_similarity(a.v, b.v) END >= {MIN_COSINE}),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM vectors
    UNION SELECT vec_id, dst FROM reached JOIN links ON other = src)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
    min(other) AS component_id, vec_id IS NOT DISTINCT FROM min(other) AS kept
FROM reached GROUP BY vec_id
"""


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in its label's cosine similarity graph."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeats."""
    plan = plan_mix(
        _read_documents(spark, data_dir, "doc_id", "source", "text"), **MIXTURE
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word count and attention models.

    Both models are trained on all documents except the one in seven flagged ``held_out``.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    docs = _read_documents(
        spark, data_dir, "doc_id", held_out, document_key().alias("key"), "text"
    )
    is_train = ~col("held_out")
    word_scores = WordModel.fit(docs.where(is_train)).score(docs)
    encoded = EncodedTexts.of(docs.drop("doc_id"), SubwordTokenizer(spark))
    attention_scores = LanguageModel.fit(encoded.where(is_train)).score(encoded)
    scores_by_key = attention_scores.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("score", "n_subwords")]
    )
    return word_scores.join(scores_by_key, "key").drop("key")


QUALITY_MEASURES_SQL = f"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no,
        regexp_extract_all({_SQL_TEXT}, {_SQL_WORD}) AS words,
        len(regexp_extract_all({_SQL_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [l FOR l IN string_split({_SQL_TEXT}, chr(10)) IF regexp_matches(l, {_SQL_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)),
twice AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM twice, range(8) t(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, score against the trusted set, and filter result."""
    docs = _read_documents(spark, data_dir, "doc_id", "text")
    scored = QualityModel.fit(docs, read_table(spark, data_dir, "labels")).judge(docs)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shards with equal row counts and source mix."""
    text_bytes = coalesce_empty("text").cast("binary")
    doc_metadata = _read_documents(spark, data_dir, "doc_id", "source", "text").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


SITE_RULE_MATCHES_SQL = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_SQL_CASES}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules AS (SELECT rule, split_part(rule, '/', 1) AS site FROM unnest({list(SITE_RULES)}) t(rule))
SELECT *, (SELECT arg_max(rule, length(rule)) FROM rules
           WHERE ends_with('.' || host, '.' || site) AND starts_with(site || path, rule)) AS rule
FROM urls
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching site ``rule``, falling back to the general patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, build_rule_table(spark, SITE_RULES, DEFAULT_BLOCKLIST)
    )
    site_rule = when(col("tier") == 0, col("pattern")).alias("rule")
    return classified.select("page_id", "host", "path", site_rule, "verdict", "pattern")


def _read_documents(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)
