"""Split texts into fragments so that identical byte windows are routed to the same shard.

Every window has an *anchor*: the hash of a long, content-defined substring, chosen so that
adjacent windows usually share it (mod-sampling; Groot Koerkamp and Pibiri, 2024). Identical
windows have identical anchors, so a window whose anchor occurs in no other text has no duplicate
there and is skipped. The rest are routed by their anchor's *home*, which is the shard key. A
*fragment* is a run of consecutive windows with the same shard key. Hash collisions only increase
the shuffle size and do not affect correctness.

Input rows are ``(key, doc_id, data)`` and must contain at least one window. Fragments add the
``start`` and ``home`` columns.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from pitchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from pitchlake.llm.frames import count_chunks

_FRAGMENT_SCHEMA = "key binary, doc_id long, start long, home long, data binary"
_MESSAGE_SCHEMA = "sender long, receiver long, records binary"

# Maximum windows per fragment, and the length of the text segment that maps to one shard key.
_SEGMENT_BYTES = 4096

# Anchors are shuffled as 64-bit records: 32-bit hash, 31-bit shard key and a multi-text flag.
_HOME_BITS = np.uint64(0xFFFF_FFFE)
_SHARED_BIT = np.uint64(1)


def find_shared_fragments(
    texts: DataFrame,
    window: int,
    block_bytes: int,
    stride: int,
    split_interval: int = _SEGMENT_BYTES,
) -> DataFrame:
    """Return fragments covering every window that occurs in more than one text.

    An anchor's shard key is the lowest hash among the text segments that contain it. Anchors of a
    duplicated passage therefore share a shard key, and the passage is shuffled as a unit. Texts are
    hash-partitioned into blocks, and each block sends one request per distinct anchor.

    Up to ``stride`` windows share an anchor; with a stride of 1, each window is its own anchor.
    One in ``split_interval`` anchors always starts a fragment, so that texts containing different
    parts of a passage are split at the same boundaries.
    """
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0]
    n_blocks = count_chunks(n_bytes, block_bytes)
    n_buckets = count_chunks(n_bytes, stride * block_bytes // 4)
    # Split texts longer than a block into chunks that overlap by ``window - 1`` bytes.
    starts = sequence(lit(0), F.length("data") - window, lit(block_bytes))
    chunk = substring("data", col("start") + 1, block_bytes + window - 1)
    dedup_window = Window.partitionBy("block", "key", "start").orderBy("key")
    blocks = (
        texts.withColumn("start", explode(starts))
        .withColumns(
            {"data": chunk, "block": pmod(xxhash64("key", "start"), lit(n_blocks))}
        )
        .repartition("block")
        .withColumn("twin", row_number().over(dedup_window))
        .where("twin = 1")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        lambda block: _build_anchor_requests(block, window, stride, n_buckets),
        _MESSAGE_SCHEMA,
    )
    responses = requests.groupBy("receiver").applyInArrow(
        _resolve_anchor_requests, _MESSAGE_SCHEMA
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        lambda block, parcels: _build_fragments(
            block, parcels, window, stride, split_interval, n_buckets
        ),
        _FRAGMENT_SCHEMA,
    )


def max_anchor_stride(window: int) -> int:
    """Return the maximum windows per anchor, at which an anchor is just over half a window long."""
    return max(1, (window - 6) // 4 * 2)


class _AnchorRuns:
    """Runs of windows sharing an anchor, with their ``row``, ``first`` byte, ``count`` and hash."""

    def __init__(self, texts: RaggedArray, window: int, stride: int):
        words = np.ascontiguousarray(sliding_uint64(texts.values))
        anchor_starts = _choose_anchors(words, window, stride)
        ends = texts.offsets[1:] - window + 1
        is_run_start = np.append(True, anchor_starts[1:] != anchor_starts[:-1])
        is_run_start[texts.offsets[:-1]] = True
        first = np.flatnonzero(is_run_start)
        row = np.searchsorted(texts.offsets, first, side="right") - 1
        count = np.minimum(np.append(first[1:], len(anchor_starts)), ends[row]) - first
        self.row = row[count > 0]
        self.first = first[count > 0]
        self.count = count[count > 0]

        length = window - stride + 1
        positions = anchor_starts[self.first]
        self.anchor = np.zeros(len(positions), np.uint64)
        for offset in range(0, length, 8):
            self.anchor = (
                self.anchor
                ^ _keep_leading_bytes(words[positions + offset], length - offset)
            ) * GOLDEN_RATIO_64
            self.anchor ^= self.anchor >> 29

    def short_anchor(self, n_buckets: int) -> np.ndarray:
        """Return the anchors with a bucket id in the high 32 bits and a hash in the low 32 bits."""
        return self.anchor % np.uint64(n_buckets << 32)


def _keep_leading_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    return words & np.uint64(2 ** (8 * min(n_bytes, 8)) - 1)


def _choose_anchors(words: np.ndarray, window: int, stride: int) -> np.ndarray:
    """Return each window's anchor start, from the offset of its minimizer modulo ``stride``."""
    starts = np.arange(len(words) - window, dtype=np.uint32)
    if stride == 1:
        return starts
    ngrams_per_window = 2 * max_anchor_stride(window)
    min_hashes = (
        _keep_leading_bytes(words, window - ngrams_per_window + 1) * GOLDEN_RATIO_64
    )
    min_hashes.view("<u4")[::2] = np.arange(len(words), dtype=np.uint32)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    min_positions = min_hashes[: len(starts)].astype(np.uint32)
    return min_positions - (min_positions - starts) // stride * stride


def _block_to_text_offsets(block: pa.Table, texts: RaggedArray) -> np.ndarray:
    """Return the per-row offset that converts a block position to a position in the full text."""
    return block["start"].to_numpy() - texts.offsets[:-1]


def _build_anchor_requests(
    block: pa.Table, window: int, stride: int, n_buckets: int
) -> pa.Table:
    """Build per-bucket requests of the block's distinct anchors, each with its lowest shard key."""
    texts = RaggedArray.of_bytes(block["data"])
    runs = _AnchorRuns(texts, window, stride)
    keys = RaggedArray.of_bytes(block["key"])
    segments = (
        (runs.first + _block_to_text_offsets(block, texts)[runs.row]) // _SEGMENT_BYTES
    ).astype(np.uint64)
    shard_keys = (
        sliding_uint64(keys.values)[keys.offsets[runs.row]] + segments
    ) * GOLDEN_RATIO_64 >> 32

    anchors = runs.short_anchor(n_buckets)
    sort_indices = np.argsort(anchors)
    anchors = anchors[sort_indices]
    rows = runs.row[sort_indices]
    starts = find_run_offsets(anchors)[:-1]
    is_shared = np.minimum.reduceat(rows, starts) != np.maximum.reduceat(rows, starts)
    shard_keys = np.minimum.reduceat(shard_keys[sort_indices], starts) & _HOME_BITS
    anchors = anchors[starts]
    return _pack_messages(
        block["block"][0], anchors >> 32, anchors << 32 | shard_keys | is_shared
    )


def _resolve_anchor_requests(parcels: pa.Table) -> pa.Table:
    """Return, for each block, the shard keys of its anchors that occur in more than one text."""
    senders, records = _unpack_messages(parcels)
    sort_indices = np.argsort(records)
    sorted_records = records[sort_indices]
    group_offsets = find_run_offsets(sorted_records >> 32)
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    is_shared = (sizes > 1) | (sorted_records[starts] & _SHARED_BIT > 0)
    request_indices = sort_indices[concat_ranges(starts[is_shared], sizes[is_shared])]
    min_records = np.repeat(sorted_records[starts[is_shared]], sizes[is_shared])
    by_sender = np.argsort(request_indices)
    return _pack_messages(
        parcels["receiver"][0],
        senders[request_indices[by_sender]],
        min_records[by_sender],
    )


def _pack_messages(
    sender: pa.Scalar, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    bounds = find_run_offsets(receivers)
    return pa.table(
        {
            "sender": pa.repeat(sender, len(bounds) - 1),
            "receiver": receivers[bounds[:-1]].astype(np.int64),
            "records": RaggedArray(records.view(np.uint8), 8 * bounds).as_binary(),
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed = RaggedArray.of_bytes(parcels["records"])
    senders = np.repeat(
        parcels["sender"].to_numpy().astype(np.uint64), packed.lengths // 8
    )
    return senders, packed.values.view(np.uint64)


def _build_fragments(
    block: pa.Table,
    parcels: pa.Table,
    window: int,
    stride: int,
    split_interval: int,
    n_buckets: int,
) -> pa.Table:
    """Merge adjacent shared runs with the same shard key into fragments of bounded length."""
    texts = RaggedArray.of_bytes(block["data"])
    runs, (senders, records) = _AnchorRuns(texts, window, stride), _unpack_messages(
        parcels
    )
    response_indices = pd.Index(senders << 32 | records >> 32).get_indexer(
        runs.short_anchor(n_buckets)
    )
    shared_runs = np.flatnonzero(response_indices >= 0)
    shard_keys = records[response_indices[shared_runs]] & _HOME_BITS
    gaps = shared_runs - np.arange(len(shared_runs))
    breaks = np.cumsum(runs.anchor[shared_runs] % split_interval == 0)
    group_offsets = find_run_offsets(runs.row[shared_runs], shard_keys, gaps, breaks)

    first_runs = shared_runs[group_offsets[:-1]]
    last_runs = shared_runs[group_offsets[1:] - 1]
    stops = runs.first[last_runs] + runs.count[last_runs]
    fragment_counts = -(-(stops - runs.first[first_runs]) // _SEGMENT_BYTES)
    group_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
    starts = (
        runs.first[first_runs[group_ids]]
        + concat_ranges(0, fragment_counts) * _SEGMENT_BYTES
    )
    rows = runs.row[first_runs[group_ids]]
    lengths = np.minimum(stops[group_ids] - starts, _SEGMENT_BYTES) + window - 1
    return pa.table(
        {
            "key": block["key"].take(rows),
            "doc_id": block["doc_id"].take(rows),
            "start": starts + _block_to_text_offsets(block, texts)[rows],
            "home": shard_keys[group_offsets[group_ids]].view(np.int64),
            "data": RaggedArray(
                texts.values[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
            ).as_binary(),
        }
    )
