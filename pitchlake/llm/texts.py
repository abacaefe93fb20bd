"""Word splitting, line splitting and character classification for batches of UTF-8 texts.

A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    sums,
)

WHITESPACE = " \t\n\v\f\r"

# Where classes overlap, the later entry takes precedence. A non-ASCII character is one "wide"
# lead byte followed by "continuation" bytes.
BYTE_CLASSES = {
    "other": bytes(range(128)),
    "space": WHITESPACE.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "continuation": bytes(range(0x80, 0xC0)),
    "wide": bytes(range(0xC0, 0x100)),
}


def iter_text_batches(column: pa.Array, batch_bytes: int) -> Iterator[RaggedArray]:
    """Yield a column in batches of about ``batch_bytes`` bytes, without splitting any text."""
    for batch_slice in iter_batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy(), batch_bytes
    ):
        yield RaggedArray.of_bytes(column[batch_slice])
    # Otherwise Arrow's pool retains its peak memory, on top of what numpy allocates next.
    pa.default_memory_pool().release_unused()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return RaggedArray(texts.values + is_upper * np.uint8(32), texts.offsets)


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split on whitespace and return all words, plus each text's offsets into them."""
    is_word_byte = ~is_space(texts.values)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[texts.offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = texts.values[is_word_byte]
    words = RaggedArray(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)


def split_lines(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return all lines, plus each text's offsets into them. An empty text has one empty line."""
    lines = pc.split_pattern(texts.as_binary(), b"\n")
    return RaggedArray.of_bytes(lines.flatten()), lengths_to_offsets(
        lines.value_lengths().to_numpy()
    )


def count_byte_classes(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Return per-text byte counts for each class in ``BYTE_CLASSES``."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(BYTE_CLASSES)
    bins = (
        np.repeat(np.arange(len(texts)) * n_classes, texts.lengths)
        + byte_to_class[texts.values]
    )
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    return dict(zip(BYTE_CLASSES, counts.T))


def mark_duplicates(codes: RaggedArray) -> np.ndarray:
    """Flag codes that already occurred earlier in the same row."""
    return pd.Index(_row_scoped_codes(codes)).duplicated()


def mark_repeated_windows(codes: RaggedArray, width: int) -> np.ndarray:
    """Flag codes covered by a window of ``width`` codes that occurs more than once in the row.

    Windows get collision-free ids by prefix doubling: two shorter windows identify a longer one.
    A window that crosses a row boundary is always unique, because rows never share ids.
    """
    size = len(codes.values)
    if size < width:
        return np.zeros(size, bool)
    window_ids = pd.factorize(_row_scoped_codes(codes))[0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_ids = pd.factorize(window_ids[:-step] * size + window_ids[step:])[0]
        current_width += step
    return np.convolve(np.bincount(window_ids)[window_ids] > 1, np.ones(width, bool))


def fraction_flagged(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of true flags between consecutive offsets, or 0 for an empty segment."""
    return sums(flags, offsets) / np.maximum(np.diff(offsets), 1)


def _row_scoped_codes(codes: RaggedArray) -> np.ndarray:
    return codes.owners() * len(codes.values) + codes.values
