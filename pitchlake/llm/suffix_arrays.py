"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009)."""

import numpy as np

from pitchlake.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sums,
)

_EMPTY_SLOT = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data`` in lexicographic order."""
    return _sort_suffixes(np.append(data + np.int16(1), np.int16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, in text order.

    Each value is the previous value minus one, unless the two suffixes are preceded by different
    bytes. Only those irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009),
    eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    preceding_bytes = np.append(np.int16(-1), data)[order]
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = order[irreducible + 1]
    deltas = order[irreducible] - order[irreducible + 1]
    limits = size - np.maximum(deltas, 0)

    match_ends, positions = np.arange(size), starts
    while len(positions):
        diff_bits = words[positions] ^ words[positions + deltas]
        positions = np.minimum(
            positions + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8, limits
        )
        match_ends[starts] = positions
        active = np.flatnonzero((diff_bits == 0) & (positions < limits))
        positions = positions[active]
        starts = starts[active]
        deltas = deltas[active]
        limits = limits[active]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel.

    A suffix is S-type if it sorts before the next one. An LMS (leftmost S-type) suffix is an
    S-type suffix that follows a non-S-type one.
    """
    run_offsets = find_run_offsets(text)
    symbols = text[run_offsets[:-1]]
    is_s_type = np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_offsets)
    )
    is_lms = is_s_type & ~np.append(len(text) > 1, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    lms_names = np.empty(len(lms_positions), np.int32)
    lms_names[lms_order] = _name_lms_substrings(text, lms_positions, lms_order)
    has_ties = lms_names.max() + 1 < len(lms_names)
    return _induced_sort(
        text,
        is_s_type,
        lms_positions[_sort_suffixes(lms_names) if has_ties else lms_order],
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS substrings, so equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    first_symbols = text[starts]
    candidates = np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & (first_symbols[1:] == first_symbols[:-1])
    )
    lengths = lengths[candidates]
    positions = concat_ranges(starts[candidates], lengths)
    is_mismatch = (
        text[positions]
        != text[
            positions + np.repeat(starts[candidates + 1] - starts[candidates], lengths)
        ]
    )
    is_new = np.ones(len(order), bool)
    is_new[candidates + 1] = sums(is_mismatch, lengths_to_offsets(lengths)) > 0
    return np.cumsum(is_new) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS suffixes in ``sorted_lms``."""
    s_type_counts = np.bincount(text[is_s_type], minlength=text.max() + 1)
    bucket_sizes = np.bincount(text)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_type_slots = concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)

    # Suffix 0 has no predecessor and induces nothing, so it is a placeholder for slots to skip.
    order = np.full(len(text), _EMPTY_SLOT)
    order[s_type_slots] = 0
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_sizes))
    order[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = sorted_lms
    _run_induction_pass(order, bucket_offsets[:-1].copy(), text, ~is_s_type)
    order[s_type_slots[1:]] = _EMPTY_SLOT
    _run_induction_pass(order[::-1], len(text) - bucket_offsets[1:], text, is_s_type)
    return order


def _run_induction_pass(
    order: np.ndarray, heads: np.ndarray, text: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan ``order`` and put each suffix's predecessor, if in ``type_mask``, at its bucket head.

    All entries before the next empty slot are final, so they are processed in one vectorised step.
    """
    predecessor_buckets = np.append(
        text.dtype.type(-1), np.where(type_mask, text, -1)[:-1]
    )
    cursor, lookahead = 0, 64
    while cursor < len(order):
        batch = order[cursor : cursor + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY_SLOT:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        lookahead = 4 * len(batch) + 256
        buckets = predecessor_buckets[batch]
        inducing = (buckets >= 0).nonzero()[0]
        inducing = inducing[buckets[inducing].argsort(kind="stable")]
        buckets = buckets[inducing].astype(np.intp)
        slots = heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        order[slots] = batch[inducing] - 1
        np.maximum.at(heads, buckets, slots + 1)
