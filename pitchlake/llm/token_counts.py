"""BPE token counting using a heap and a linked list, without materializing the token ids."""

from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import RaggedArray, sums
from pitchlake.llm.frames import with_text_metrics, cache_per_worker
from pitchlake.llm.symbol_chains import (
    SymbolBatch,
    iter_symbol_batches,
    iter_long_pieces,
)
from pitchlake.llm.vocabulary import (
    NO_SYMBOL,
    BATCH_BYTES,
    Vocabulary,
    WordCache,
    read_vocabulary,
    split_words_with_whitespace,
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: each text's full length in UTF-8 bytes and BPE tokens.

    No special tokens are added, but one that appears in the text counts as a single token. Null
    and empty texts have length 0. Rows are processed independently without a shuffle, so duplicate
    rows are preserved and empty input returns no rows. Other columns pass through, including
    nulls, unless an output column overwrites them.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _make_token_counter, read_vocabulary(tokenizer_file)
    )

    def count_batch(texts: RaggedArray) -> dict:
        words, indices = split_words_with_whitespace(texts)
        counts = np.array(get_counter()(words), np.int64)
        return {
            "n_bytes": texts.lengths,
            "n_tokens": sums(counts[indices.values], indices.offsets),
        }

    return with_text_metrics(
        docs, count_batch, "n_bytes long, n_tokens long", BATCH_BYTES
    )


def count_word_tokens(words: list[bytes], vocabulary: Vocabulary) -> list[int]:
    """Count each word's tokens as its number of symbols minus its number of merges.

    Each piece has its own heap, and short pieces are processed in vectorised batches.
    """
    pieces, word_offsets = vocabulary.split(words)
    merge_counts = np.zeros(len(pieces), np.int64)
    for indices, batch in iter_symbol_batches(pieces, vocabulary):
        merge_counts[indices] = _count_merges_batch(batch)
    for index, symbols in iter_long_pieces(pieces):
        merge_counts[index] = count_merges(symbols, vocabulary)
    return sums(pieces.lengths - merge_counts, word_offsets).tolist()


def count_merges(symbols: list[int], vocabulary: Vocabulary) -> int:
    """Count the BPE merges applied to ``symbols``, lowest rank first and leftmost on ties.

    Merging leaves stale entries in the heap. An entry is skipped if the pair at its position no
    longer has the recorded rank.
    """
    size = len(symbols)
    ranks = vocabulary.ranks
    merged = vocabulary.merged
    # One sentinel terminates both ends of the list, as index ``size`` and as index -1.
    symbols = [*symbols, NO_SYMBOL]
    next_links = list(range(1, size + 1))
    prev_links = list(range(-1, size))
    heap = [
        (rank, pos)
        for pos in range(size)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)

    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        right_pos = next_links[pos]
        if ranks[symbols[pos]].get(symbols[right_pos]) != rank:
            continue
        n_merges += 1
        token = symbols[pos] = merged[rank]
        symbols[right_pos] = NO_SYMBOL
        prev_pos = prev_links[pos]
        next_pos = next_links[pos] = next_links[right_pos]
        prev_links[next_pos] = pos
        if (rank := ranks[symbols[prev_pos]].get(token)) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := ranks[token].get(symbols[next_pos])) is not None:
            heappush(heap, (rank, pos))
    return n_merges


def _count_merges_batch(batch: SymbolBatch) -> np.ndarray:
    """Vectorised ``count_merges``: each iteration pops one entry from every heap in the batch.

    Each heap is a row with its root at index 1. The first half is initialized with the sorted
    keys, and the second half reserves a free leaf for the entry pushed by each merge.
    """
    width = batch.width
    rows = np.arange(len(batch.keys))
    heaps = np.full((len(rows), 2 * width), batch.no_merge)
    merge_counts = np.zeros_like(rows)
    heaps[:, 1:width] = np.sort(batch.keys[:, :-1])

    while len(rows := rows[heaps[rows, 1] < batch.no_merge]):
        min_keys = heaps[rows, 1]
        is_current = batch.keys[rows, min_keys & width - 1] == min_keys
        merge_rows = rows[is_current]
        replacements = np.full(len(rows), batch.no_merge)
        prev_keys, replacements[is_current], _ = batch.merge(
            merge_rows, min_keys[is_current]
        )
        _heap_replace(heaps.ravel(), rows * 2 * width, replacements, width)
        _heap_push(
            heaps.ravel(),
            merge_rows * 2 * width,
            width + merge_counts[merge_rows],
            prev_keys,
        )
        merge_counts[merge_rows] += 1
    return merge_counts


def _heap_replace(
    heaps: np.ndarray, offsets: np.ndarray, keys: np.ndarray, width: int
) -> None:
    """Replace the root of the heap at each offset with a new key and sift it down."""
    nodes = np.ones_like(offsets)
    for _ in range(width.bit_length() - 1):
        left = heaps[offsets + 2 * nodes]
        right = heaps[offsets + 2 * nodes + 1]
        min_child = np.minimum(left, right)
        heaps[offsets + nodes] = np.minimum(min_child, keys)
        active = np.flatnonzero(min_child < keys)
        offsets = offsets[active]
        nodes = (2 * nodes + (right < left))[active]
        keys = keys[active]
    heaps[offsets + nodes] = keys


def _heap_push(
    heaps: np.ndarray, offsets: np.ndarray, nodes: np.ndarray, keys: np.ndarray
) -> None:
    """Insert a key at a free leaf of the heap at each offset and sift it up."""
    while len(nodes):
        parents = heaps[offsets + (nodes >> 1)]
        should_swap = (nodes > 1) & (keys < parents)
        heaps[offsets + nodes] = np.where(should_swap, parents, keys)
        offsets = offsets[should_swap]
        nodes = nodes[should_swap] >> 1
        keys = keys[should_swap]


def _make_token_counter(spec: str) -> WordCache[int]:
    return WordCache(partial(count_word_tokens, vocabulary=Vocabulary(spec)))
