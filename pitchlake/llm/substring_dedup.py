"""Exact substring deduplication across documents, using one suffix array per shard.

The ``fragments`` module co-locates identical windows in a shard of bounded size. They are adjacent
in that shard's suffix array, and all occurrences except those with the smallest id are duplicates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    isnotnull,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pitchlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    find_run_offsets,
    sums,
)
from pitchlake.llm.fragments import find_shared_fragments, max_anchor_stride
from pitchlake.llm.frames import (
    row_key,
    count_chunks,
    temp_column_name,
    materialize_to_parquet,
    text_bytes,
    tidy,
    with_struct_fields,
)
from pitchlake.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array

_SPANS_TYPE = "array<struct<start: long, end: long>>"

# Inserted between fragments to keep runs of the same byte short. Never occurs in UTF-8.
_SEPARATOR = 0xFF

# Approximate windows per fragment in each extra pass over skewed ``home`` partitions.
_GRANULARITIES = (256, 16, 1)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text minus passages in earlier documents.

    A byte is removed if it lies in a ``window``-byte substring that also occurs in the original
    text of a document with a smaller id. Repeats within a document are kept. Spans are the maximal
    removed ranges ``[start, end)``. With ``whole_characters``, removing any byte removes its whole
    character, so the output is valid UTF-8. ``shard_bytes`` sets the target shard size and does
    not affect the result.

    Null text is treated as empty. Rows with a null id are excluded from matching, and rows with
    the same id are not deduplicated against each other. Duplicate rows are preserved, and empty
    input returns no rows. Other columns pass through unless an output column overwrites them.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte.")
    repeats = _find_document_repeats(docs, window, shard_bytes)

    def remove_batch_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                RaggedArray.of_bytes(batch.field("data")).lengths, 1 << 20
            ):
                yield _remove_spans(batch[batch_slice], whole_characters)

    key_col = temp_column_name()
    spans_col = temp_column_name()
    removal_udf = arrow_udf(
        remove_batch_spans, f"removed_spans {_SPANS_TYPE}, kept_bytes binary"
    ).asNondeterministic()
    docs_with_spans = docs.withColumn(key_col, row_key()).join(
        repeats.toDF(key_col, spans_col), key_col, "left"
    )
    result = removal_udf(
        struct(text_bytes().alias("data"), col(spans_col).alias("spans"))
    )
    return with_struct_fields(docs_with_spans, result).drop(key_col, spans_col)


@tidy
def _find_document_repeats(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    texts = docs.where(isnotnull("doc_id") & (octet_length("text") >= window)).select(
        row_key().alias("key"), col("doc_id").cast("long"), text_bytes().alias("data")
    )
    fragments = find_shared_fragments(
        texts, window, shard_bytes, max_anchor_stride(window)
    )
    return _find_repeated_spans(fragments, window, shard_bytes, _GRANULARITIES)


def _find_repeated_spans(
    fragments: DataFrame, window: int, shard_bytes: int, granularities: Sequence[int]
) -> DataFrame:
    """Return ``(key, spans)``: the ranges of each text's fragments also found under a smaller id.

    Identical fragments are deduplicated to their smallest id before sorting. A ``home`` partition
    larger than a shard, usually one passage with varying boundaries, is processed recursively: its
    fragments are trimmed to their shared windows and split at the next of ``granularities`` so
    they become identical. After the last pass, a partition has no more fragments than windows.
    """
    summary_cols = {"digest": unhex(md5("data")), "length": length("data")}
    fragments = materialize_to_parquet(fragments.withColumns(summary_cols))
    distinct_df = fragments.groupBy("home", "digest", "data").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_df = materialize_to_parquet(distinct_df.withColumnRenamed("digest", "key"))
    partition_sizes = materialize_to_parquet(
        distinct_df.groupBy("home").agg(F.sum(length("data")).alias("n_bytes"))
    )
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("n_bytes"), zeroifnull(F.max("n_bytes"))
    ).first()
    n_shards = count_chunks(total_bytes, shard_bytes)

    if granularities and max_partition_bytes > shard_bytes:
        oversized = partition_sizes.where(col("n_bytes") > shard_bytes)
        texts = materialize_to_parquet(
            distinct_df.join(oversized, "home", "left_semi").drop("home")
        )
        subfragments = find_shared_fragments(
            texts, window, shard_bytes, 1, granularities[0]
        )
        repeats = _sort_shards(
            distinct_df.join(oversized, "home", "left_anti"), window, n_shards
        )
        repeats = repeats.unionByName(
            _find_repeated_spans(subfragments, window, shard_bytes, granularities[1:])
        )
    else:
        repeats = _sort_shards(distinct_df, window, n_shards)

    def to_text_offsets(span: Column) -> Column:
        return struct(
            [(col("start") + span[field]).alias(field) for field in ("start", "end")]
        )

    # Only the first occurrence of a digest needs its spans. Later ones are duplicates in full.
    first_occurrences = distinct_df.select("key", col("doc_id").alias("first_id")).join(
        repeats, "key", "left"
    )
    full_span = array(struct(lit(0).alias("start"), col("length").alias("end")))
    spans = when(col("doc_id") > col("first_id"), full_span).otherwise(col("spans"))
    return (
        fragments.join(
            materialize_to_parquet(first_occurrences).withColumnRenamed(
                "key", "digest"
            ),
            "digest",
        )
        .groupBy("key")
        .agg(flatten(collect_list(transform(spans, to_text_offsets))).alias("spans"))
    )


def _sort_shards(fragments: DataFrame, window: int, shards: int) -> DataFrame:
    sharded_df = fragments.withColumn("shard", pmod(xxhash64("home"), lit(shards)))
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _find_shard_repeats(shard, window),
        f"key binary, spans {_SPANS_TYPE}",
    )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    fragments = RaggedArray.of_bytes(shard["data"])
    data = np.insert(fragments.values, fragments.offsets[1:], _SEPARATOR)
    joined = RaggedArray(data, fragments.offsets + np.arange(len(fragments) + 1))
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < window
    )

    row_indices = joined.owners()
    window_fits = np.arange(len(data)) + window < joined.offsets[row_indices + 1]
    doc_ids = np.where(
        window_fits, shard["doc_id"].to_numpy()[row_indices], np.iinfo(np.int64).max
    )[suffix_array]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffix_array] = doc_ids > min_doc_ids

    spans = _flags_to_spans(
        RaggedArray(is_repeat & window_fits, joined.offsets), overhang=window - 1
    )
    return pa.table({"key": shard["key"], "spans": spans})


def _flags_to_spans(flags: RaggedArray, overhang: int = 0) -> pa.Array:
    """Convert each row's maximal runs of true flags to spans, extending each end by ``overhang``."""
    bounds = np.union1d(find_run_offsets(flags.values), flags.offsets)
    is_set = flags.values[bounds[:-1]]
    starts = bounds[:-1][is_set]
    ends = bounds[1:][is_set] + overhang
    span_offsets = np.searchsorted(starts, flags.offsets)
    row_starts = np.repeat(flags.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)


def _remove_spans(rows: pa.StructArray, whole_characters: bool) -> pa.Array:
    texts = RaggedArray.of_bytes(rows.field("data"))
    spans = rows.field("spans")
    row_starts = np.repeat(
        texts.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
    for field, delta in (("start", 1), ("end", -1)):
        np.add.at(
            coverage_deltas, row_starts + spans.flatten().field(field).to_numpy(), delta
        )
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        continuation_indices = np.flatnonzero(is_continuation)
        # Propagate removal across each UTF-8 character, which has up to three continuation bytes.
        for _ in range(3):
            is_removed[continuation_indices] |= is_removed[continuation_indices - 1]
            is_removed[continuation_indices - 1] |= is_removed[continuation_indices]
    deduplicated = RaggedArray(
        texts.values[~is_removed], lengths_to_offsets(sums(~is_removed, texts.offsets))
    )
    results = [
        _flags_to_spans(RaggedArray(is_removed, texts.offsets)),
        deduplicated.as_binary(),
    ]
    return pa.StructArray.from_arrays(results, ["removed_spans", "kept_bytes"])
