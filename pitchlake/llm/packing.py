"""Best-fit packing of documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Documents are
split only if they exceed the maximum sequence length (Ding et al., 2024).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pitchlake.llm.arrays import concat_ranges
from pitchlake.llm.frames import with_text_metrics, count_chunks, materialize_to_parquet
from pitchlake.llm.texts import split_words

# Training cost per sequence: fixed overhead, linear token cost and quadratic attention cost.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096)
}

_PIECE_SCHEMA = (
    "doc_id long, piece long, first_token long, n_tokens long, "
    "sequence_id long, position long, sequence_length long"
)
_COPIES_PER_BATCH = 64


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, a packing length that needs no tokenizer. Null text counts as 0."""
    return with_text_metrics(
        docs, lambda texts: {"n_words": np.diff(split_words(texts)[1])}, "n_words long"
    )


def pack(
    docs: DataFrame,
    length_column: str = "n_tokens",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    docs_per_shard: int = 2048,
) -> DataFrame:
    """Pack all document tokens into sequences whose lengths are keys of ``costs``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), its ``first_token`` and ``n_tokens``
    in the document, and its assigned ``sequence_id``, ``position`` and ``sequence_length``.
    Only documents exceeding the maximum sequence length are split into multiple pieces.

    Documents are hash-partitioned into shards of about ``docs_per_shard``, which are packed
    independently. Only ids and lengths are shuffled, and the result does not depend on the input
    partitioning. Ties in length are broken by id.

    A document with a null or non-positive length gets one piece with no tokens or sequence.
    Null ids and duplicate rows are packed normally, other columns are ignored, and empty input
    returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    length = greatest(col(length_column).cast("long"), lit(0))
    sizes = docs.select(col("doc_id").cast("long"), length.alias("length"))
    sizes = materialize_to_parquet(sizes.groupBy("doc_id", "length").count())
    n_shards = count_chunks(sizes.agg(F.sum("count")).first()[0], docs_per_shard)
    # Distribute duplicate rows in batches so that a large group does not skew one shard.
    batch_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BATCH))
    batches = sizes.withColumn("lot", explode(batch_starts)).select(
        pmod(xxhash64("doc_id", "length", "lot"), lit(n_shards)).alias("shard"),
        "doc_id",
        "length",
        least(col("count") - col("lot"), lit(_COPIES_PER_BATCH)).alias("copies"),
    )
    return batches.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PIECE_SCHEMA
    )


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack items in the given order and return a ``(bin, position, bin size)`` row for each.

    Each item goes into the open bin, of any size, that leaves the least remaining capacity. If none
    fits, a new bin is opened with the lowest cost per token among sizes that fit. Finally, each
    bin is resized to the cheapest size that holds its contents.
    """
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins: list[tuple[int, int]] = []
    bin_loads, placements = [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            remaining, bin_id = open_bins.pop(best_fit_index)
        else:
            remaining = next(s for s in by_unit_cost if s >= size)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    bin_sizes = [next(s for s in by_cost if s >= load) for load in bin_loads]
    return np.array(
        [(*placement, bin_sizes[placement[0]]) for placement in placements], np.int64
    ).reshape(-1, 3)


def _pack_shard(batches: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    batches = batches.sort_by([("doc_id", "ascending"), ("length", "ascending")])
    max_length = max(costs)
    lengths = batches["length"].to_numpy()
    doc_indices = np.repeat(np.arange(len(batches)), batches["copies"].to_numpy())
    n_pieces = np.maximum(1, -(-lengths[doc_indices] // max_length))
    doc_indices = np.repeat(doc_indices, n_pieces)
    pieces = concat_ranges(0, n_pieces)
    sizes = np.minimum(lengths[doc_indices] - pieces * max_length, max_length)

    order = np.argsort(-sizes, kind="stable")
    doc_indices = doc_indices[order]
    pieces = pieces[order]
    sizes = sizes[order]
    is_empty = sizes == 0
    placements = np.zeros((3, len(sizes)), np.int64)
    placements[:, ~is_empty] = pack_best_fit(sizes[~is_empty].tolist(), costs).T
    return pa.table(
        {
            "doc_id": batches["doc_id"].take(doc_indices),
            "piece": pieces,
            "first_token": pieces * max_length,
            "n_tokens": sizes,
            "sequence_id": pa.array(
                (batches["shard"][0].as_py() << 32) + placements[0], mask=is_empty
            ),
            "position": pa.array(placements[1], mask=is_empty),
            "sequence_length": pa.array(placements[2], mask=is_empty),
        }
    )
