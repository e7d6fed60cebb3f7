"""Baseline unigram language model: exact word counts with add-one smoothing.

The vocabulary grows with the corpus, so it stays a DataFrame. A bounded number of the most frequent
words is broadcast for map-side lookup. The rest are joined; they are rare, so the join has no skew.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from feedtide.llm.arrays import to_list_array, segment_sums, split_words
from feedtide.llm.expressions import coalesce_empty
from feedtide.llm.rows import nest_rows, unnest_rows
from feedtide.llm.tasks import Batches, Columns, rebatch_by_size, map_column
from feedtide.operators.rows import sum_if
from feedtide.schemas import DOUBLE, LONG, STRING, STRING_ARRAY, make_schema
from feedtide.workspace import materialise_as_parquet, checkpoint_reliably

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = ""
_WORD_BYTES_PER_BATCH = 48 * 2**20
_MAX_COMMON_WORD_LENGTH = 32
_LOOKUP_RESULT_SCHEMA = make_schema(
    n_tokens=LONG, n_common=LONG, logs=DOUBLE, rare=STRING_ARRAY
)


@dataclass(frozen=True)
class WordModel:
    """Unigram model holding the training ``count`` of each ``word``, including the end token."""

    vocabulary: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordModel":
        """Count the words in ``text``, split on ASCII whitespace and ASCII-lowercased."""
        texts = docs.select(coalesce_empty("text").alias("text"))
        partial_counts = texts.mapInArrow(
            _partial_counts, make_schema(word=STRING, count=LONG)
        )
        counts = (
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        return cls(materialise_as_parquet(counts, "vocabulary"))

    def score(self, docs: DataFrame, common_words: int = 2**19) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and its log10 probability ``base_score``.

        A token with count c has probability (c + 1) / (N + V + 1), where N (``train_tokens``) is
        the number of training tokens and V is the vocabulary size. A null or empty text has only
        the end token. Duplicate rows get the same score. At most ``common_words`` words are
        broadcast.
        """
        common, n_train_tokens, vocab_size, n_end_tokens = self._summary(common_words)
        lookup_fn = functools.partial(
            _look_up_common_words, docs.sparkSession.sparkContext.broadcast(common)
        )
        texts = nest_rows(docs, text=coalesce_empty("text"))
        pruned = texts.withColumn("row", col("row").withField("text", lit("")))
        lookup_results = map_column(pruned, "text", lookup_fn, _LOOKUP_RESULT_SCHEMA)
        partial_scores = checkpoint_reliably(
            lookup_results.withColumn("id", monotonically_increasing_id())
        )

        rare_words = partial_scores.select("id", explode("rare").alias("word")).join(
            self.vocabulary, "word"
        )
        rare_sums = rare_words.groupBy("id").agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        log_count_sum = (
            col("logs") + zeroifnull("rare_logs") + math.log10(n_end_tokens + 1)
        )
        score_columns = {
            "n_known": col("n_common") + zeroifnull("n_rare") + int(n_end_tokens > 0),
            "train_tokens": lit(n_train_tokens).cast("long"),
            "base_score": log_count_sum
            - col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1),
        }
        scored = (
            partial_scores.drop("rare")
            .join(rare_sums, "id", "left")
            .withColumns(score_columns)
        )
        return unnest_rows(scored, "n_tokens", *score_columns).drop("text")

    def _summary(self, common_words: int) -> tuple[pa.Table, int, int, int]:
        """Return the most frequent words, token count, vocabulary size and end token count."""
        count, word = col("count"), col("word")
        histogram = self.vocabulary.groupBy(floor(4 * log2(count))).agg(
            F.min(count),
            F.count("*"),
            F.sum(count),
            sum_if(word == _END_TOKEN, "count"),
        )
        bins = np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(
            -1, 5
        )
        _, min_counts, n_distinct, n_tokens, n_end_tokens = bins.T
        cutoffs = min_counts[np.cumsum(n_distinct) <= common_words]
        is_common = count >= int(cutoffs[-1]) if len(cutoffs) else lit(False)
        common = self.vocabulary.where(
            is_common & (octet_length(word) <= _MAX_COMMON_WORD_LENGTH)
        )
        totals = (int(counts.sum()) for counts in (n_tokens, n_distinct, n_end_tokens))
        return common.toArrow().combine_chunks(), *totals


def _partial_counts(batches: Batches) -> Batches:
    """Yield partial word counts for a partition, flushing whenever the buffer is full."""
    buffer, n_bytes = [], 0
    for batch in rebatch_by_size(batches, "text"):
        words = split_words(batch["text"])[0]
        end_tokens = pa.repeat(_END_TOKEN, len(batch))
        buffer += [words, end_tokens]
        n_bytes += words.nbytes + end_tokens.nbytes
        if n_bytes > _WORD_BYTES_PER_BATCH:
            yield _count_words(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _count_words(buffer)


def _count_words(words: list[pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        pa.chunked_array(words).value_counts().flatten(), ["word", "count"]
    )


def _look_up_common_words(common: Broadcast[pa.Table], texts: pa.Array) -> Columns:
    words, n_words = split_words(texts)
    indices = pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy()
    log_counts = np.log10(np.append(common.value["count"], 0) + 1)
    is_rare = indices < 0
    n_rare = segment_sums(is_rare, n_words)
    rare_words = to_list_array(words.filter(is_rare), n_rare)
    return [
        n_words + 1,
        n_words - n_rare,
        segment_sums(log_counts.take(indices), n_words),
        rare_words,
    ]
