"""Text quality filtering with fixed heuristics and a likelihood ratio over hashed n-grams.

The ratio compares two multinomials over hashed n-grams, one fit on trusted documents and one on the
whole corpus (Xie et al., "Data selection for language models via importance resampling", 2023). The
n-grams are unigrams, bigrams and two-character word suffixes, which capture all-caps text and stray
symbols even in unseen words. Scoring is a map-only step in the JVM and does not shuffle text.
"""

import itertools
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedtide.llm.expressions import (
    in_hash_sample,
    collection_literal,
    let,
    coalesce_empty,
    split_into_words,
)
from feedtide.llm.rows import with_struct_fields
from feedtide.operators.skew import SkewAwareLookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_REPEAT_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Hold out 1 in N trusted documents from the target set to measure how unseen clean text scores.
_HOLDOUT_MODULUS = 4
_SCORE_DECIMALS = 3
# A threshold is near-optimal if it achieves this fraction of the best gain in correct predictions.
_GOOD_SHARE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of target to raw probability, and the minimum passing score."""

    log_ratios: tuple[float, ...]
    threshold: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_buckets: int = 2**15,
        max_examples: int = 500_000,
    ) -> "QualityModel":
        """Count n-grams in all ``docs`` and in the trusted subset, then select the threshold.

        ``labels`` maps a subset of ``doc_id`` values to a ``quality``: 1 for trusted, 0 for low
        quality. Nulls are ignored, and conflicting labels resolve to low quality. If there are
        more than ``max_examples`` labels, about that many are sampled by hash; the raw counts
        always cover every document. Without examples of both classes the model rejects nothing.
        """
        example_lookup = SkewAwareLookup(
            _select_examples(labels, max_examples), "doc_id"
        )
        texts = docs.select("doc_id", "text")
        model = cls(_fit_log_ratios(example_lookup.join_to(texts, "left"), n_buckets))
        holdout = model.judge(example_lookup.join_to(texts).where(~col("in_target")))
        return replace(
            model, threshold=_select_threshold(holdout.where(~col("base_failed")))
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics, a ``score`` and a ``kept`` flag for each row's ``text``.

        - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``);
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
        - ``base_failed``: fewer than 20 words, or more than 30% of them repeated;
        - ``score``: the mean log ratio of the text's n-grams;
        - ``kept``: the heuristic checks pass and the score is at or above the threshold.

        A null or empty text gets 0 for every metric and is not kept. Texts are never truncated,
        and duplicate rows get identical results.
        """
        return with_struct_fields(docs, self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` flags as ``kept``, unchanged."""
        return docs.where(self._verdict()["kept"])

    def _score(self, ngrams: Column) -> Column:
        ratios = collection_literal(self.log_ratios, "array<double>")

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + ratios[_ngram_bucket(ngram, len(self.log_ratios))]

        return let(
            ngrams,
            lambda hashes: aggregate(hashes, lit(0.0), add_log_ratio)
            / _size_at_least_one(hashes),
        )

    def _verdict(self) -> Column:
        text = coalesce_empty("text")

        def compute_metrics(words: Column, unigrams: Column, bigrams: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": length(concat_ws("", words)),
                "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
                "n_dup_lines": let(_non_blank_lines(text), _count_duplicates),
                "n_repeat_words": let(
                    _eight_gram_hashes(bigrams), _count_words_in_repeats
                ),
            }
            score = self._score(
                concat(unigrams, bigrams, transform(words, _suffix_hash))
            ).alias("score")
            return struct(
                *[n.cast("long").alias(name) for name, n in counts.items()], score
            )

        def bind_unigrams(words: Column) -> Column:
            def bind_bigrams(unigrams: Column) -> Column:
                return let(
                    _double_ngram_hashes(unigrams, 1),
                    lambda bigrams: compute_metrics(words, unigrams, bigrams),
                )

            return let(transform(words, _word_hash), bind_bigrams)

        def apply_thresholds(metrics: Column) -> Column:
            is_repetitive = (
                100 * metrics["n_repeat_words"]
                > MAX_REPEAT_PERCENT * metrics["n_words"]
            )
            base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
            passed = ~base_failed & (metrics["score"] >= self.threshold)
            return metrics.withField("base_failed", base_failed).withField(
                "kept", passed
            )

        return let(let(split_into_words(text), bind_unigrams), apply_thresholds)


def _word_hash(word: Column) -> Column:
    return xxhash64(word)


def _suffix_hash(word: Column) -> Column:
    return crc32(substring(word, -2, 2))


def _combine_ngram_hashes(left: Column, right: Column, n: int) -> Column:
    """Combine two adjacent n-gram hashes into the XOR of their position-shifted word hashes."""
    return shiftrightunsigned(left, n).bitwiseXOR(right)


def _double_ngram_hashes(hashes: Column, n: int) -> Column:
    """Compute the hashes of all 2n-grams from the hashes of all n-grams."""
    count = greatest(size(hashes) - n, lit(0))
    halves = F.slice(hashes, 1, count), F.slice(hashes, n + 1, count)
    return zip_with(*halves, lambda left, right: _combine_ngram_hashes(left, right, n))


def _ngram_bucket(ngram: Column, n_buckets: int) -> Column:
    return pmod(ngram, lit(n_buckets))


def _size_at_least_one(items: Column) -> Column:
    return greatest(size(items), lit(1))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _eight_gram_hashes(bigrams: Column) -> Column:
    return let(
        _double_ngram_hashes(bigrams, 2),
        lambda four_grams: _double_ngram_hashes(four_grams, 4),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, idx + offset)["hash"] for offset in (-1, 1)
            )
            return (prev_hash == window["hash"]) | (next_hash == window["hash"])

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, size(starts))
        span_lengths = zip_with(
            starts, next_starts, lambda a, b: least(b - a, lit(_REPEAT_WINDOW))
        )
        return aggregate(span_lengths, lit(0), lambda acc, n: acc + n)

    indexed_windows = transform(
        windows, lambda ngram, idx: struct(ngram.alias("hash"), idx.alias("start"))
    )
    n_repeat_words = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(n_repeat_words)


def _select_examples(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isNotNull())
    sampled = valid_labels.where(
        in_hash_sample(max_examples, valid_labels.count(), "doc_id")
    )
    doc_labels = sampled.groupBy("doc_id").agg((F.min("quality") > 0).alias("trusted"))
    held_out = pmod(xxhash64("doc_id"), lit(_HOLDOUT_MODULUS)) == 0
    return doc_labels.withColumn("in_target", col("trusted") & ~held_out)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per n-gram. Unlike the higher-order functions in scoring, this uses codegen."""
    tokenized = texts.select(
        "in_target", split_into_words(coalesce_empty("text")).alias("word")
    )
    next_word = F.slice("word", 2, size("word")).alias("following")
    word_pairs = tokenized.select("in_target", inline(arrays_zip("word", next_word)))
    word = col("word")
    next_word = col("following")
    bigram = when(
        next_word.isNotNull(),
        _combine_ngram_hashes(_word_hash(word), _word_hash(next_word), 1),
    )
    ngram = explode(array(_word_hash(word), bigram, _suffix_hash(word))).alias("ngram")
    return word_pairs.select("in_target", ngram).where(col("ngram").isNotNull())


def _fit_log_ratios(texts: DataFrame, n_buckets: int) -> tuple[float, ...]:
    """Estimate the log ratio of target to raw probability for each bucket.

    Both multinomials get the same proportion of uniform smoothing, so an unseen bucket scores 0.
    """
    by_bucket = _explode_ngrams(texts).groupBy(_ngram_bucket(col("ngram"), n_buckets))
    counts = by_bucket.agg(count_if("in_target"), F.count("*")).collect()
    target_fraction = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    ratios = [0.0] * n_buckets
    for bucket, n_target, n_raw in counts:
        ratios[bucket] = round(
            math.log((n_target + 1) / (n_raw * target_fraction + 1)), 4
        )
    return tuple(ratios)


def _select_threshold(examples: DataFrame) -> float:
    """Return the midpoint of the near-optimal thresholds.

    Using the midpoint stops a single outlier from pushing the threshold towards clean texts. It
    never exceeds 0, so a text more likely under the target than under the corpus always passes.
    """
    gain = F.sum(when(col("trusted"), -1).otherwise(1))
    below_zero = examples.where(col("score") < 0)
    gains_by_score = sorted(
        below_zero.groupBy(F.round("score", _SCORE_DECIMALS)).agg(gain).collect()
    )
    cumulative_gains = list(itertools.accumulate(delta for _, delta in gains_by_score))
    if (best_gain := max(cumulative_gains, default=0)) <= 0:
        return -math.inf
    scores = [*(score for score, _ in gains_by_score), 0.0]
    near_optimal = [
        idx
        for idx, total_gain in enumerate(cumulative_gains)
        if total_gain >= _GOOD_SHARE * best_gain
    ]
    return (scores[near_optimal[0]] + scores[near_optimal[-1] + 1]) / 2
