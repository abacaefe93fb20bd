"""Document quality filtering based on the fraction of content versus boilerplate.

A conditional random field (CRF) classifies each line. Training is weakly supervised and needs no
manual labels: heuristics label the unambiguous lines, and from those the CRF learns to weigh a
line's features against its neighbours to resolve the ambiguous ones.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from pitchlake.llm.arrays import RaggedArray, lengths_to_offsets, find_run_offsets, sums
from pitchlake.llm.chain_field import UNKNOWN_LABEL, LinearChainCRF
from pitchlake.llm.frames import with_text_metrics
from pitchlake.llm.texts import (
    count_byte_classes,
    mark_repeated_windows,
    mark_duplicates,
    fraction_flagged,
    split_lines,
    split_words,
)

BOILERPLATE, CONTENT = 0, 1

_REPEAT_WINDOW = 8
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<long>"
)


def train_line_crf(
    docs: DataFrame, max_docs: int = 1000, max_lines: int = 20_000
) -> LinearChainCRF:
    """Fit the CRF on the driver, using up to ``max_docs`` distinct texts sampled by hash.

    At most ``max_lines`` lines are used. With no training lines, the CRF always predicts content.
    """
    texts = docs.select(xxhash64("text").alias("key"), "text")
    sampled_keys = texts.select("key").distinct().orderBy("key").limit(max_docs)
    sample = texts.join(broadcast(sampled_keys), "key").distinct()
    lines = (
        with_text_metrics(sample, _extract_training_lines, "lines array<array<double>>")
        .select("key", posexplode("lines").alias("line", "measures"))
        .orderBy("key", "line")
        .limit(max_lines)
        .toArrow()
    )
    n_columns = (
        1
        + _LineMetrics(RaggedArray.of_bytes(lines["key"][:0].cast("string")))
        .features()
        .values.shape[1]
    )
    examples = RaggedArray.of_lists(lines["measures"]).values.reshape(-1, n_columns)
    sequences = RaggedArray(examples[:, 1:], find_run_offsets(lines["key"].to_numpy()))
    return LinearChainCRF.fit(sequences, examples[:, 0])


def apply_quality_rules(
    docs: DataFrame,
    field: LinearChainCRF,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add full-text quality metrics and the ``base_failed`` and ``kept`` flags.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in any 8-gram repeated within the text. A text fails the base rules if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of them are repeated. Otherwise it is
    kept if ``content_share``, the fraction of words outside ``boilerplate_lines`` (0-based), is at
    least ``min_content_share``.

    Null or empty text has no words and therefore fails. Rows are evaluated independently without a
    shuffle, so duplicates are preserved and empty input returns no rows. Other columns pass
    through, including nulls; any with the same name as an output column are overwritten.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        with_text_metrics(docs, partial(_compute_metrics, field=field), _METRICS_SCHEMA)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


class _LineMetrics:
    """Metrics for lines with at least one word. ``bounds`` holds each text's line offsets."""

    def __init__(self, texts: RaggedArray):
        lines, line_offsets = split_lines(texts)
        words, word_offsets = split_words(lines)
        codes = words.codes()
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self.bounds = np.searchsorted(non_blank, line_offsets)
        self.numbers = non_blank - np.repeat(line_offsets[:-1], np.diff(self.bounds))
        self.n_words = np.diff(word_offsets)[non_blank]
        self.kinds = {
            byte_class: count[non_blank]
            for byte_class, count in count_byte_classes(lines).items()
        }
        n_excluded_bytes = self.kinds.pop("space") + self.kinds.pop("continuation")
        self.n_chars = lines.lengths[non_blank] - n_excluded_bytes
        self.is_duplicate = mark_duplicates(RaggedArray(lines.codes(), line_offsets))[
            non_blank
        ]
        is_repeated = mark_repeated_windows(
            RaggedArray(codes, word_offsets[line_offsets]), _REPEAT_WINDOW
        )
        self.n_repeat_words = sums(is_repeated, word_offsets)[non_blank]
        self.monotony = fraction_flagged(
            mark_duplicates(RaggedArray(codes, word_offsets)), word_offsets
        )[non_blank]

    def share_of(self, *byte_classes: str) -> np.ndarray:
        return sum(self.kinds[byte_class] for byte_class in byte_classes) / np.maximum(
            self.n_chars, 1
        )

    def features(self) -> RaggedArray:
        columns = [
            np.ones(len(self.n_words)),
            1 / self.n_words,
            3 * self.monotony**2,
            3 * np.minimum(self.kinds["symbol"] / self.n_words, 1),
            self.is_duplicate,
            self.n_repeat_words / self.n_words,
            # The square root spreads out small fractions, where the decision boundary lies.
            *(np.sqrt(10 * self.share_of(byte_class)) for byte_class in self.kinds),
        ]
        return RaggedArray(np.column_stack(columns), self.bounds)

    def plain_labels(self) -> np.ndarray:
        """Label prose as content, and markup, menus, all-caps, numbers and repeats as boilerplate."""
        symbol_ratio = self.share_of("symbol", "exclamation")
        letter_ratio = self.share_of("lower", "wide")
        is_noisy = (symbol_ratio > 0.08) | (self.monotony > 0.75)
        has_low_letter_ratio = (letter_ratio < 0.4) & (self.n_words >= 3)
        is_prose = (
            (letter_ratio > 0.75)
            & (symbol_ratio < 0.03)
            & (self.monotony < 0.6)
            & (self.n_words >= 3)
        )
        return np.select(
            [is_noisy | has_low_letter_ratio | self.is_duplicate, is_prose],
            [BOILERPLATE, CONTENT],
            UNKNOWN_LABEL,
        )


def _extract_training_lines(texts: RaggedArray) -> dict:
    lines = _LineMetrics(texts)
    examples = np.column_stack([lines.plain_labels(), lines.features().values])
    return {"lines": [rows.tolist() for rows in RaggedArray(examples, lines.bounds)]}


def _compute_metrics(texts: RaggedArray, field: LinearChainCRF) -> dict:
    lines = _LineMetrics(texts)
    is_content = field.decode(lines.features())
    sum_per_text = partial(sums, offsets=lines.bounds)
    boilerplate = RaggedArray(
        lines.numbers[~is_content], lengths_to_offsets(sum_per_text(~is_content))
    )
    n_words = sum_per_text(lines.n_words)
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(lines.n_chars),
        "n_symbols": sum_per_text(lines.kinds["symbol"]),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": sum_per_text(lines.n_repeat_words),
        "content_share": sum_per_text(lines.n_words * is_content)
        / np.maximum(n_words, 1),
        "boilerplate_lines": boilerplate.as_lists(),
    }
