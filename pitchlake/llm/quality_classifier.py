"""Document quality scoring with an additive model over text-only features."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from pitchlake.llm.additive_model import AdditiveModel
from pitchlake.llm.arrays import RaggedArray, concat_ranges
from pitchlake.llm.frames import (
    assign_fold,
    with_text_metrics,
    row_key,
    materialize_to_parquet,
)
from pitchlake.llm.texts import (
    count_byte_classes,
    mark_repeated_windows,
    mark_duplicates,
    fraction_flagged,
    split_lines,
    split_words,
)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one fold of five held out for evaluation."""
    return assign_fold(5) == 0


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Fit a model to ``labels``, rows of ``(doc_id, quality)`` where 1 is good and 0 is bad.

    Training runs on the driver, using features from at most ``max_examples`` labelled documents
    sampled by hash. Labels that are null, are neither 0 nor 1 or match no document are ignored.
    Duplicate labels count once, and conflicting labels are both kept.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    matched = materialize_to_parquet(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter by hash to reduce the rows sent to the single task that applies the limit.
    sample_key = pmod(xxhash64("doc_id"), lit(max(matched.count(), 1)))
    sampled = (
        matched.where(sample_key < 2 * max_examples)
        .orderBy(sample_key, *matched.columns)
        .limit(max_examples)
    )
    examples = with_text_metrics(
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id"),
        lambda texts: {"features": list(extract_text_features(texts))},
        "features array<double>",
    )
    # Duplicate ids can fan out the join, so apply the limit again.
    examples = examples.select(row_key().alias("key"), "quality", "features")
    examples = examples.orderBy("key", "quality").limit(max_examples).toArrow()
    n_features = extract_text_features(RaggedArray.of_bytes(examples["key"][:0])).shape[
        1
    ]
    features = RaggedArray.of_lists(examples["features"]).values.reshape(-1, n_features)
    return AdditiveModel.fit(features, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted`` as 1 or 0.

    Scores at or above ``threshold`` predict 1. Null text is scored as empty, and a model trained
    on no examples scores every text 0.5. Rows are scored independently without a shuffle, so
    duplicates are preserved and empty input returns no rows. Other columns pass through,
    including nulls; any with the same name as an output column are overwritten.
    """
    scored = with_text_metrics(
        docs,
        lambda texts: {"score": model.probabilities(extract_text_features(texts))},
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_text_features(texts: RaggedArray) -> np.ndarray:
    """Return one row of length, character-class and repetition features per text."""
    words, word_offsets = split_words(texts)
    lines, line_offsets = split_lines(texts)
    word_codes = RaggedArray(words.codes(), word_offsets)
    n_words = word_codes.lengths
    class_counts = count_byte_classes(texts)
    n_chars = np.maximum(texts.lengths - class_counts.pop("continuation"), 1)
    is_consecutive_repeat = (np.diff(word_codes.values, prepend=-1) == 0) & (
        concat_ranges(0, n_words) > 0
    )
    return np.column_stack(
        [
            n_words,
            n_words / np.diff(line_offsets),
            (n_chars - class_counts["space"]) / np.maximum(n_words, 1),
            *(count / n_chars for count in class_counts.values()),
            fraction_flagged(words.lengths <= 3, word_offsets),
            fraction_flagged(words.lengths >= 20, word_offsets),
            fraction_flagged(is_consecutive_repeat, word_offsets),
            fraction_flagged(mark_duplicates(word_codes), word_offsets),
            fraction_flagged(mark_repeated_windows(word_codes, 4), word_offsets),
            fraction_flagged(
                mark_duplicates(RaggedArray(lines.codes(), line_offsets)), line_offsets
            ),
        ]
    )
