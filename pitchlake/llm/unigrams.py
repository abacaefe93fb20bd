"""Baseline unigram language model with add-one (Laplace) smoothing over exact word counts."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from pitchlake.llm.arrays import RaggedArray, lengths_to_offsets, sums
from pitchlake.llm.frames import (
    TextMetricFn,
    with_text_metrics,
    temp_column_name,
    materialize_to_parquet,
    text_bytes,
)
from pitchlake.llm.texts import iter_text_batches, lower_ascii, split_words

_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_WORD_LENGTH = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` over all ASCII-lowercased texts. The empty word marks end of text."""
    partial_counts = docs.select(text_bytes()).mapInArrow(
        _count_partition_words, "word binary, count long"
    )
    return materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def score_unigrams(
    docs: DataFrame,
    counts: DataFrame,
    broadcast_words: int = 1 << 19,
    alongside: tuple[TextMetricFn, str, str | None] | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its words plus an end-of-text (EOS) token. The score is the sum of
    ``log10((c + 1) / (N + V + 1))`` over them, where ``c`` is the token's frequency in ``counts``,
    ``N`` is the total count and ``V`` is the vocabulary size.

    Up to ``broadcast_words`` of the most frequent short words are broadcast to avoid shuffling hot
    keys. The remaining words are joined, and the limit does not affect the result. Use
    ``alongside`` to score with another model in the same pass and the same Python worker.

    Null and empty texts contain only EOS. Duplicate rows are preserved, and empty input returns
    no rows. Other columns pass through, including nulls, unless an output column overwrites them.
    """
    is_short = length("word") <= _MAX_BROADCAST_WORD_LENGTH
    histogram = counts.groupBy(floor(log2("count")).alias("band"), length("word") == 0)
    histogram = histogram.agg(
        count("*").alias("words"), F.sum("count").alias("tokens")
    ).collect()
    train_tokens = sum(row.tokens for row in histogram)
    vocab_size = sum(row.words for row in histogram)
    eos_count = sum(tokens for _, is_eos, _, tokens in histogram if is_eos)
    frequent_words = counts.where(
        is_short & (col("count") >= _find_count_threshold(histogram, broadcast_words))
    )
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )

    stats_col, key_col, known_col, log_sum_col = (temp_column_name() for _ in range(4))
    extra_fn, extra_schema, consumed_col = alongside or (lambda texts: {}, "", None)
    schema = f"{stats_col} struct<words: long, known: long, logs: double, rest: array<binary>>"
    stats_df = with_text_metrics(
        docs,
        lambda texts, *args: {
            stats_col: _lookup_frequent_words(texts, frequent_words.value),
            **extra_fn(texts, *args),
        },
        f"{schema}, {extra_schema}" if alongside else schema,
        _BATCH_BYTES,
        consumed_col,
    )
    # The generated ids are nondeterministic, so materialize them before using them as a join key.
    stats_df = materialize_to_parquet(
        stats_df.drop("text").withColumn(key_col, monotonically_increasing_id())
    )
    remaining_stats_df = (
        stats_df.select(key_col, explode(col(stats_col).rest).alias("word"))
        .join(counts, "word")
        .groupBy(key_col)
        .agg(
            count("*").alias(known_col),
            F.sum(log10(col("count") + 1)).alias(log_sum_col),
        )
    )
    n_tokens = col(stats_col).words + 1
    log_numerator = (
        col(stats_col).logs + zeroifnull(log_sum_col) + log10(lit(eos_count + 1))
    )
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": col(stats_col).known + zeroifnull(known_col) + int(eos_count > 0),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": log_numerator
        - n_tokens * log10(lit(train_tokens + vocab_size + 1)),
    }
    return (
        stats_df.join(remaining_stats_df, key_col, "left")
        .withColumns(output_cols)
        .drop(stats_col, key_col, known_col, log_sum_col)
    )


def _find_count_threshold(histogram: list, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``max_words`` words."""
    words_per_bucket = Counter()
    for row in histogram:
        words_per_bucket[row.band] += row.words
    buckets_desc = range(62, -1, -1)
    cumulative_words = accumulate(words_per_bucket[bucket] for bucket in buckets_desc)
    return 2 ** min(
        bucket
        for bucket, total in zip(buckets_desc, cumulative_words)
        if total <= max_words
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for texts in (
        texts
        for batch in batches
        for texts in iter_text_batches(batch[0], _BATCH_BYTES)
    ):
        word_counts = split_words(lower_ascii(texts))[0].as_binary().value_counts()
        pending.append(pa.table(word_counts.flatten(), ["word", "count"]))
        pending.append(pa.table({"word": [b""], "count": [len(texts)]}))
        if sum(table.nbytes for table in pending) > 8 * _BATCH_BYTES:
            yield from _sum_counts(pending)
            pending = []
    if pending:
        yield from _sum_counts(pending)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by("word", use_threads=False)
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns(["word", "count"])
        .to_batches(1 << 16)
    )


def _lookup_frequent_words(texts: RaggedArray, frequent_words: pa.Table) -> pa.Array:
    words, doc_offsets = split_words(lower_ascii(texts))
    words = words.as_binary()
    indices = pc.index_in(words, frequent_words["word"]).fill_null(-1).to_numpy()
    log_counts = RaggedArray(
        np.log10(np.append(frequent_words["count"].to_numpy(), 0) + 1)[indices],
        doc_offsets,
    )
    n_unmatched = sums(indices < 0, doc_offsets)
    return pa.StructArray.from_arrays(
        [
            log_counts.lengths,
            log_counts.lengths - n_unmatched,
            np.bincount(log_counts.owners(), log_counts.values, len(texts)).astype(
                np.float64
            ),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_unmatched), words.filter(indices < 0)
            ),
        ],
        ["words", "known", "logs", "rest"],
    )
