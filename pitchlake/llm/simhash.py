"""Near-duplicate detection with SimHash and an inverted index on (byte position, byte value).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index counts matching bytes per pair, and only pairs that reach this threshold are compared.

A single posting list per position and value would hold 1/256 of the corpus, so the index is
partitioned into *cells* of fingerprints that match under a bit mask. The masks guarantee that every
near-duplicate pair shares a cell. Oversized cells are split again on their remaining bits.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pitchlake.llm.arrays import (
    RaggedArray,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)
from pitchlake.llm.frames import (
    with_text_metrics,
    row_key,
    count_chunks,
    temp_column_name,
    materialize_to_parquet,
    tidy,
)
from pitchlake.llm.texts import lower_ascii, split_words
from pitchlake.operators.components import connected_components
from pitchlake.operators.groups import top_per_key
from pitchlake.tasks import merge_components

_HASH_SEED = 42
_NUM_SALTS = 1024
_ROWS_PER_SHARD = 16_384


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: the bitwise strict majority of the shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased, space-joined and hashed
    with XXH64. A shorter text is a single shingle, and a text with no words has fingerprint 0.
    """
    return with_text_metrics(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the component. Fingerprints are deduplicated first, so exact copies add no
    candidate pairs. ``cell_rows`` limits the size of an index cell and does not affect the result.

    Null and empty texts share fingerprint 0 and so form a group. Duplicate rows are preserved.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """
    members, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, cell_rows
    )
    return members.join(representatives, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by a digest of the text.
    """
    _, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, cell_rows
    )
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keys_to_keep = representatives.where("own.key = first.key").select(
        col("first.key").alias(key_col)
    )
    distinct_docs = top_per_key(
        docs.withColumn(key_col, row_key()), [key_col], [key_col], 1, rank_col
    )
    return distinct_docs.join(keys_to_keep, key_col, "left_semi").drop(
        key_col, rank_col
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and the representatives of each ``(fingerprint, salt)``.

    ``own`` is the first row for that salted key, and ``first`` is the first row of its component.
    """
    members = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    members = members.select("doc_id", "fingerprint", row_key().alias("key"))
    members = materialize_to_parquet(
        members.withColumn("salt", pmod(xxhash64("key"), lit(_NUM_SALTS)))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    salted_groups = members.groupBy("fingerprint", "salt").agg(
        F.min(sort_key).alias("own")
    )
    salted_groups = salted_groups.join(
        _label_components(members, max_distance, cell_rows), "fingerprint", "left"
    )
    salted_groups = materialize_to_parquet(
        salted_groups.withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = materialize_to_parquet(
        salted_groups.groupBy("label").agg(F.min("own").alias("first"))
    )
    return members, salted_groups.join(representatives, "label")


@tidy
def _label_components(
    members: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    edges = find_spanning_edges(
        members.select("fingerprint").distinct(), max_distance, cell_rows
    )
    return connected_components(edges).toDF("fingerprint", "label")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component."""
    if not 0 <= max_distance < 8:
        raise ValueError("Beyond 7 differing bits, fingerprints need not share a byte.")
    spark = fingerprints.sparkSession
    cell_keys, masks, finalized_dfs = ["mask", "bits"], [0], []
    pending_df = materialize_to_parquet(
        fingerprints.withColumn("mask", lit(0).cast("long"))
    )
    total_rows = 0
    while masks:
        # Each level has only a few masks, regardless of corpus size.
        refinements = [
            (mask, refined)
            for mask in masks
            for refined in refine_mask(mask, max_distance)
        ]
        refinements = spark.createDataFrame(
            pa.table(list(zip(*refinements)), names=["mask", "finer"])
        )
        level_df = pending_df.join(broadcast(refinements), "mask").select(
            "fingerprint", "finer"
        )
        level_df = level_df.toDF("fingerprint", "mask")
        level_df = level_df.distinct() if finalized_dfs else level_df
        level_df = level_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        cell_sizes = level_df.groupBy(*cell_keys).count()
        oversized = materialize_to_parquet(
            cell_sizes.where(col("count") > cell_rows).select(*cell_keys)
        )
        total_rows += level_df.count()
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        finalized_dfs.append(
            level_df.join(oversized, cell_keys, "left_anti") if masks else level_df
        )
        if masks:
            pending_df = materialize_to_parquet(
                level_df.join(oversized, cell_keys, "left_semi").select(
                    "fingerprint", "mask"
                )
            )

    shard_id = pmod(
        xxhash64(*cell_keys), lit(count_chunks(total_rows, _ROWS_PER_SHARD))
    )
    shards = (
        reduce(DataFrame.unionByName, finalized_dfs)
        .withColumn("shard", shard_id)
        .groupBy("shard")
    )
    return shards.applyInArrow(
        lambda cells: _link_fingerprints(cells, max_distance), "node long, other long"
    )


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return finer masks such that near-duplicates matching under ``mask`` match under at least one.

    The unmasked bits are split into eight blocks (initially the bytes), in two halves of four.
    One half has at most ``max_distance // 2`` differing bits, so each new mask adds all but that
    many blocks of one half.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    if len(free_bits) < 8:
        raise ValueError("A cell must be allowed to hold at least 128 fingerprints.")
    blocks = [
        sum(free_bits[len(free_bits) * i // 8 : len(free_bits) * (i + 1) // 8])
        for i in range(8)
    ]
    halves = (blocks[:4], blocks[4:])
    n_matching = 4 - max_distance // 2
    unsigned_masks = [
        mask | sum(selected)
        for half in halves
        for selected in combinations(half, n_matching)
    ]
    return [(refined + 2**63) % 2**64 - 2**63 for refined in unsigned_masks]


def _link_fingerprints(cells: pa.Table, max_distance: int) -> pa.Table:
    cells = cells.sort_by([("mask", "ascending"), ("bits", "ascending")])
    fingerprints, masks, bits = (
        cells[name].to_numpy() for name in ("fingerprint", "mask", "bits")
    )
    cell_ids = RaggedArray(fingerprints, find_run_offsets(masks, bits)).owners()
    roots = np.arange(len(fingerprints))
    for pairs in _find_candidate_pairs(fingerprints, masks, cell_ids, 8 - max_distance):
        diff_bits = (fingerprints[pairs[:, 0]] ^ fingerprints[pairs[:, 1]]).view(
            np.uint64
        )
        roots = merge_components(
            roots, pairs[np.bitwise_count(diff_bits) <= max_distance]
        )
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _find_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, cell_ids: np.ndarray, min_shared: int
) -> Iterator[np.ndarray]:
    """Yield batches of same-cell row pairs that match in at least ``min_shared`` byte positions."""
    n_rows = len(fingerprints)
    # Fully masked bytes match across the whole cell, so they are counted without a posting list.
    is_fixed = masks.view(np.uint8).reshape(n_rows, 8) == 0xFF
    is_fixed &= is_fixed.cumsum(axis=1) < min_shared
    required_matches = min_shared - is_fixed.sum(axis=1)
    rows, positions = np.nonzero(~is_fixed)
    terms = (cell_ids[rows] * 8 + positions) * 256 + fingerprints.view(np.uint8)[
        rows * 8 + positions
    ]

    order = np.argsort(terms, kind="stable")
    postings = RaggedArray(rows[order], find_run_offsets(terms[order]))
    posting_indices = np.argsort(order)
    n_following = (
        postings.offsets[postings.owners() + 1][posting_indices] - posting_indices - 1
    )
    row_offsets = find_run_offsets(rows)
    for batch_slice in iter_batch_slices(
        np.add.reduceat(n_following, row_offsets[:-1]), 1 << 20
    ):
        term_slice = slice(
            row_offsets[batch_slice.start], row_offsets[batch_slice.stop]
        )
        matched_rows = postings.values[
            concat_ranges(posting_indices[term_slice] + 1, n_following[term_slice])
        ]
        pair_keys = (
            np.repeat(rows[term_slice], n_following[term_slice]) * n_rows + matched_rows
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.column_stack(
            np.divmod(pairs[match_counts >= required_matches[pairs // n_rows]], n_rows)
        )


def _compute_fingerprints(texts: RaggedArray, width: int) -> dict:
    words, doc_offsets = split_words(lower_ascii(texts))
    joined_words = np.insert(words.values, words.offsets[1:], ord(" ")).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = concat_ranges(doc_offsets[:-1], n_shingles)
    ends = (
        word_starts[np.minimum(first_words + width, doc_offsets[doc_indices + 1])] - 1
    )
    shingles = zip(word_starts[first_words].tolist(), ends.tolist())
    hashes = np.array(
        [
            xxh64_intdigest(joined_words[start:end], _HASH_SEED)
            for start, end in shingles
        ],
        "<u8",
    )

    # A per-document histogram of each nibble is cheaper than counting its four bits separately.
    nibble_bits = np.arange(16)[:, None] >> np.arange(4) & 1
    bit_counts = []
    for shift in range(0, 64, 4):
        bins = doc_indices * 16 + (hashes.view(np.int64) >> shift & 15)
        bit_counts.append(
            np.bincount(bins, minlength=16 * len(texts)).reshape(-1, 16) @ nibble_bits
        )
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
