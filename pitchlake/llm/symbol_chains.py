"""Batched linked lists of symbols for vectorised BPE: each numpy step merges one pair per piece."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from pitchlake.llm.arrays import RaggedArray
from pitchlake.llm.vocabulary import NO_SYMBOL, Vocabulary

# Each piece is padded to the smallest width above its length. Longer pieces are too rare to batch.
_PADDED_WIDTHS = (4, 8, 16, 32, 64)
_CELLS_PER_BATCH = 1 << 16


class SymbolBatch:
    """A batch of pieces, one per row of ``symbols``, each padded with at least one ``NO_SYMBOL``.

    The pair starting at position ``i`` of a row has key ``rank * width + i``, so the minimum key
    identifies the leftmost lowest-ranked merge. Keys at or above ``no_merge`` mean no merge applies.
    """

    def __init__(self, pieces: RaggedArray, width: int, vocabulary: Vocabulary):
        self.width, self._vocabulary = width, vocabulary
        self.no_merge = len(vocabulary.merged) * width
        self.symbols = np.full((len(pieces), width), NO_SYMBOL)
        self.symbols[np.arange(width) < pieces.lengths[:, None]] = pieces.values
        nodes = np.arange(self.symbols.size).reshape(-1, width)
        self._after, self._before = (
            np.roll(nodes, shift, axis=1).ravel() for shift in (-1, 1)
        )
        self.keys = np.empty_like(nodes)
        self._rank(nodes.ravel())

    def merge(self, rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Merge one pair in each of ``rows``; return the previous, merged and removed nodes' new keys."""
        ranks, positions = np.divmod(keys, self.width)
        nodes = rows * self.width + positions
        prev_nodes = self._before[nodes]
        removed_nodes = self._after[nodes]
        next_nodes = self._after[nodes] = self._after[removed_nodes]
        self._before[next_nodes] = nodes
        self.symbols.put(nodes, self._vocabulary.merged_ids[ranks])
        self.symbols.put(removed_nodes, NO_SYMBOL)
        return [self._rank(changed) for changed in (prev_nodes, nodes, removed_nodes)]

    def _rank(self, nodes: np.ndarray) -> np.ndarray:
        left = self.symbols.take(nodes)
        right = self.symbols.take(self._after[nodes])
        keys = self._vocabulary.ranks_of(left, right) * self.width + (
            nodes & self.width - 1
        )
        self.keys.put(nodes, keys)
        return keys


def iter_symbol_batches(
    pieces: RaggedArray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, SymbolBatch]]:
    """Yield ``(indices, batch)`` for pieces bucketed by length, except those in ``iter_long_pieces``."""
    lengths = pieces.lengths
    for min_length, width in pairwise((0, *_PADDED_WIDTHS)):
        bucket_indices = np.flatnonzero((lengths >= min_length) & (lengths < width))
        batch_size = _CELLS_PER_BATCH // width
        for start in range(0, len(bucket_indices), batch_size):
            indices = bucket_indices[start : start + batch_size]
            yield indices, SymbolBatch(pieces.take(indices), width, vocabulary)


def iter_long_pieces(pieces: RaggedArray) -> Iterator[tuple[int, list[int]]]:
    """Iterate over ``(index, symbols)`` for the pieces that are too long to batch."""
    indices = np.flatnonzero(pieces.lengths >= _PADDED_WIDTHS[-1])
    return zip(indices.tolist(), (piece.tolist() for piece in pieces.take(indices)))
