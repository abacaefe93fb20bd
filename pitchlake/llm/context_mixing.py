"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

The predictor of each *order* predicts the next bit from that many preceding bytes, using exact
counts from the whole training corpus. A mixer combines their log-odds with one of several weight
sets, selected by a gate, and an adaptive gain scales the sum. Weights and gains are updated online,
only from bits already scored, and are reset for each document. A score is therefore a true code
length, and is independent of the other documents and of their partitioning.

An *n-gram* (or *gram*) is a context plus the following byte, encoded as a big-endian integer.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pitchlake.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    lengths_to_offsets,
    find_run_offsets,
    sums,
)
from pitchlake.llm.frames import (
    TextMetricFn,
    with_text_metrics,
    row_key,
    count_chunks,
    temp_column_name,
    materialize_to_parquet,
    text_bytes,
    tidy,
)
from pitchlake.llm.texts import iter_text_batches, lower_ascii

# Terminates a text and pads the context before its first byte. It never occurs in UTF-8.
END_OF_TEXT = 0xFF

_CONTEXT_SCHEMA = "context long, count long, entries binary"
_ENTRY_DTYPE = np.dtype([("order", "u1"), ("gram", "<u8"), ("odds", "<u8")])

# Multipliers that convert one byte's log-odds to another's, indexed by their XOR. The log-odds are
# equal before the first differing bit, negated at it and unknown after. Row 256: unseen context.
_SIGNS = np.array([1, -1, 0], np.int8)[
    (np.arange(257)[:, None] >> np.arange(7, -1, -1)).clip(0, 2)
]

_BATCH_BYTES = 4 << 20

_LOG_ODDS_UNIT = np.float32(1 / 12)

# Bytes scored between mixer updates, and the number of documents in a vectorized batch.
_STEP_BYTES, _COHORT = 128, 64
_MIXER_RATE, _GAIN_RATE = 0.003, 0.003
# The gate switches weight sets when the longest context's absolute log-odds reach this many units.
_CONFIDENCE_THRESHOLD = 18
_GAIN_BANDS = 8


class ContextModel:
    """Maps each n-gram to eight signed bytes: the predicted log-odds of each observed bit.

    ``tables`` has two rows per order: the sorted n-grams of the most frequent contexts, and their
    log-odds. ``rest`` has one row per remaining context, or is None if there are none.
    """

    def __init__(
        self,
        orders: Sequence[int],
        tables: list[np.ndarray],
        rest: DataFrame | None = None,
    ):
        self.orders = tuple(orders)
        self.tables = tables
        self.rest = rest


def train_context_model(
    docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 5),
    table_bits: int = 22,
    task_grams: int = 1 << 19,
) -> ContextModel:
    """Train a model by counting the contexts of every byte in the ASCII-lowercased texts.

    Counts are exact per context, so the model grows with the corpus. At most ``2**table_bits``
    n-grams of 16 bytes each are broadcast. The rest are looked up with a join, so the limit never
    affects scores. Each task processes about ``task_grams`` n-grams at a time. A model trained on
    an empty corpus assigns every bit a probability of 0.5.
    """
    if not all(0 <= order <= 7 for order in orders) or table_bits < 0 or task_grams < 1:
        raise ValueError(
            "Orders go from 0 to 7, and tables and tasks need room for a gram."
        )
    contexts = _count_contexts(docs, sorted(set(orders)), task_grams)
    freq_bin = floor(log2("count"))
    remaining_bytes = _ENTRY_DTYPE.itemsize * 2**table_bits
    cutoff_bin = -1
    bin_sizes = contexts.groupBy(freq_bin).agg(F.sum(length("entries"))).collect()
    for bin_id, size in sorted(bin_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            cutoff_bin = bin_id
            break
    frequent = contexts.where(freq_bin > cutoff_bin).select("entries").toArrow()
    rest = (
        contexts.where(freq_bin <= cutoff_bin).drop("count")
        if cutoff_bin >= 0
        else None
    )
    return ContextModel(orders, _unpack_tables(frequent["entries"], orders), rest)


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score``, the log10 probability of each whole text, and its ``bits_per_byte``.

    The end-of-text marker is coded as an extra byte, so null and empty texts also get a score.
    Rows are scored independently: duplicates are preserved and empty input gives empty output.
    Rows are shuffled only if the model is too large to broadcast. Other columns pass through,
    nulls included; existing columns with an output column's name are replaced.
    """
    docs, (score, output_schema, entries_col) = build_context_scorer(docs, model)
    return with_text_metrics(docs, score, output_schema, _BATCH_BYTES, entries_col)


def build_context_scorer(
    docs: DataFrame, model: ContextModel
) -> tuple[DataFrame, tuple[TextMetricFn, str, str | None]]:
    """Build the components of ``score_texts`` so that scoring can run as part of another pass.

    Returns the documents, joined to the entries they need from ``model.rest``, and a tuple of the
    metric function, its output schema and the name of the joined column it consumes, if any.
    """
    orders = model.orders
    tables = docs.sparkSession.sparkContext.broadcast(model.tables)

    def score(texts: RaggedArray, entries: pa.Array | None = None) -> dict:
        shards = [tables.value] + (
            [] if entries is None else [_unpack_tables(entries.flatten(), orders)]
        )
        bits = compute_code_lengths(
            texts, *(ContextModel(orders, shard) for shard in shards)
        )
        return {
            "score": -bits * np.log10(2),
            "bits_per_byte": bits / (texts.lengths + 1),
        }

    def find_missing(texts: RaggedArray) -> dict:
        return {
            "lacking": _find_missing_contexts(texts, orders, tables.value).as_lists()
        }

    output_schema = "score double, bits_per_byte double"
    if model.rest is None:
        return docs, (score, output_schema, None)
    key_col = temp_column_name()
    entries_col = temp_column_name()
    # Rows with the same join key also get each other's contexts, which does not affect scores.
    docs = docs.withColumn(key_col, xxhash64(row_key()))
    entries_by_key = (
        with_text_metrics(
            docs.select(key_col, "text"),
            find_missing,
            "lacking array<long>",
            _BATCH_BYTES,
        )
        .select(key_col, explode("lacking").alias("context"))
        .join(model.rest.hint("merge"), "context")
        .groupBy(key_col)
        .agg(collect_set("entries").alias(entries_col))
    )
    return docs.join(
        materialize_to_parquet(entries_by_key).hint("merge"), key_col, "left"
    ).drop(key_col), (score, output_schema, entries_col)


def compute_code_lengths(texts: RaggedArray, *shards: ContextModel) -> np.ndarray:
    """Return each text's code length in bits. The model ``shards`` must have disjoint contexts."""
    if any(shard.rest is not None for shard in shards):
        raise ValueError(
            "Some contexts of this model are not in memory. Use score_texts."
        )
    orders = shards[0].orders
    ngrams, starts = _extract_ngrams(texts, max(orders))
    ngrams, codes = _dictionary_encode(ngrams)
    packed_log_odds = np.zeros((len(ngrams), len(orders)), np.uint64)
    for order_idx, order in enumerate(orders):
        order_ngrams, inverse = np.unique(
            ngrams & _ngram_mask(order), return_inverse=True
        )
        packed_log_odds[:, order_idx] = sum(
            _lookup_log_odds(shard.tables[order_idx], order_ngrams) for shard in shards
        )[inverse]

    lengths = texts.lengths + 1
    bits = np.zeros(len(texts))
    longest_first = np.argsort(-lengths)
    step_offsets = np.arange(_STEP_BYTES)
    for batch in np.split(longest_first, range(_COHORT, len(texts), _COHORT)):
        mixer = _Mixer(len(batch), len(orders))
        for step_start in range(0, lengths[batch].max(initial=0), _STEP_BYTES):
            active = batch[lengths[batch] > step_start]
            in_bounds = step_start + step_offsets < lengths[active, None]
            log_odds = packed_log_odds.take(
                codes[starts[active, None] + (step_start + step_offsets) * in_bounds],
                axis=0,
            )
            log_odds = log_odds.view(np.int8).reshape(*log_odds.shape, 2, 4)
            costs = mixer.code(log_odds.transpose(0, 2, 3, 1, 4))
            bits[active] += (costs * in_bounds).sum(axis=1, dtype=np.float64)
    return bits


class _Mixer:
    """Logistic mixer with per-document weights (by bit and gate state) and gains (by band)."""

    def __init__(self, n_docs: int, n_orders: int):
        confident_weights = 2.5 ** np.arange(n_orders)
        uncertain_weights = np.append(
            confident_weights[:-1], confident_weights[-1] / 2.5
        )
        initial_weights = (
            np.stack(
                [
                    uncertain_weights / uncertain_weights.sum(),
                    confident_weights / confident_weights.sum(),
                ]
            )
            * 1.1
        )
        self.weights = np.tile(initial_weights.astype(np.float32), (n_docs, 8, 1, 1))
        self.gains = np.ones(n_docs * _GAIN_BANDS, np.float32)

    def code(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each byte in a step, and update the weights and gains.

        ``log_odds`` covers the leading documents of the batch, and is indexed by document, order,
        nibble, byte and bit. All log-odds are for the observed bit. Gate and gain selection use
        only their magnitude, so the observed bit does not leak into the prediction.
        """
        n_docs, n_orders = log_odds.shape[:2]
        log_odds = log_odds.transpose(0, 2, 4, 1, 3).reshape(n_docs, 8, n_orders, -1)
        inputs = log_odds * _LOG_ODDS_UNIT
        is_confident = (np.abs(log_odds[:, :, -1]) >= _CONFIDENCE_THRESHOLD).astype(
            np.float32
        )
        by_gate = self.weights[:n_docs] @ inputs
        mixed = by_gate[:, :, 0] + is_confident * (by_gate[:, :, 1] - by_gate[:, :, 0])
        bands = np.minimum(np.abs(mixed), _GAIN_BANDS - 1).astype(np.intp)
        bands += _GAIN_BANDS * np.arange(n_docs)[:, None, None]
        inverse_prob = 1 + np.exp(np.minimum(-mixed * self.gains.take(bands), 80))

        error = 1 - 1 / inverse_prob
        gate_errors = np.stack(
            [error - error * is_confident, error * is_confident], axis=2
        )
        self.weights[:n_docs] += _MIXER_RATE * (gate_errors @ inputs.swapaxes(2, 3))
        gain_gradient = np.bincount(
            bands.ravel(), (error * mixed).ravel(), len(self.gains)
        )
        self.gains += np.clip(_GAIN_RATE * gain_gradient, -0.1, 0.1)
        return np.log(inverse_prob).sum(axis=1) / np.float32(np.log(2))


def _ngram_mask(order: int) -> np.uint64:
    return np.uint64(256 ** (order + 1) - 1)


def _extract_ngrams(texts: RaggedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, and each text's start offset."""
    padded = np.insert(
        lower_ascii(texts).values, np.repeat(texts.offsets, 7), END_OF_TEXT
    )
    ends = texts.offsets[1:] + 7 * np.arange(len(texts))
    padding = (ends[:, None] + np.arange(1, 7)).ravel()
    ngrams = np.delete(sliding_uint64(padded)[: len(padded) - 7], padding).byteswap(
        inplace=True
    )
    ngrams &= _ngram_mask(order)
    return ngrams, texts.offsets[:-1] + np.arange(len(texts))


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the dictionary index of each input n-gram."""
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _compute_context_ids(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's context, prefixed with a marker bit that identifies the order."""
    return (ngrams >> 8 | 256**order).view(np.int64)


def _unpack_tables(
    packed: pa.Array | pa.ChunkedArray, orders: Sequence[int]
) -> list[np.ndarray]:
    entries = RaggedArray.of_bytes(packed).values.view(_ENTRY_DTYPE)
    tables = []
    for order in orders:
        rows = np.flatnonzero(entries["order"] == order)
        rows = rows[np.argsort(entries["gram"][rows])]
        tables.append(np.stack([entries["gram"][rows], entries["odds"][rows]]))
    return tables


def _find_longest_prefix_match(
    known_ngrams: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each n-gram's longest bit-prefix match, and its row in ``_SIGNS``."""
    if not len(known_ngrams):
        return np.zeros(len(ngrams), np.intp), np.full(len(ngrams), 256)
    right = np.minimum(known_ngrams.searchsorted(ngrams), len(known_ngrams) - 1)
    left = np.maximum(right - 1, 0)
    nearest = np.where(
        known_ngrams[left] ^ ngrams < known_ngrams[right] ^ ngrams, left, right
    )
    return nearest, np.minimum(known_ngrams[nearest] ^ ngrams, 256).astype(np.intp)


def _lookup_log_odds(table: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the log-odds of seen and unseen n-grams, or 0 if the context is not in the table."""
    known_ngrams, log_odds = table
    if not len(known_ngrams):
        return np.zeros_like(ngrams)
    nearest, sign_rows = _find_longest_prefix_match(known_ngrams, ngrams)
    return (
        log_odds[nearest].view(np.int8) * _SIGNS.take(sign_rows, axis=0).ravel()
    ).view(np.uint64)


def _find_missing_contexts(
    texts: RaggedArray, orders: Sequence[int], tables: list[np.ndarray]
) -> RaggedArray:
    """Return each text's distinct context ids that are missing from the tables."""
    ngrams, starts = _extract_ngrams(texts, max(orders))
    ngrams, codes = _dictionary_encode(ngrams)
    missing = []
    for order, (known_ngrams, _) in zip(orders, tables):
        order_ngrams, inverse = np.unique(
            ngrams & _ngram_mask(order), return_inverse=True
        )
        is_missing = (_find_longest_prefix_match(known_ngrams, order_ngrams)[1] == 256)[
            inverse
        ]
        positions = (
            np.flatnonzero(is_missing[codes])
            if is_missing.any()
            else np.zeros(0, np.intp)
        )
        text_indices = starts.searchsorted(positions, "right") - 1
        missing.append(
            np.stack(
                [
                    _compute_context_ids(
                        order_ngrams[inverse[codes[positions]]], order
                    ),
                    text_indices,
                ]
            )
        )
    missing = np.hstack(missing)
    missing = missing[:, np.lexsort(missing)]
    contexts, text_indices = missing[:, find_run_offsets(*missing)[:-1]]
    return RaggedArray(
        contexts, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    )


@tidy
def _count_contexts(
    docs: DataFrame, orders: Sequence[int], task_grams: int
) -> DataFrame:
    """Return one row per order and context, with its id, occurrence count and packed entries."""

    def extract_suffix(order: int) -> Column:
        ngram = col("gram").bitwiseAND(int(_ngram_mask(order).view(np.int64)))
        return struct(lit(order).alias("order"), ngram.alias("gram"))

    # Count only the highest-order n-grams in the texts, since lower orders are their suffixes.
    count_partition = partial(
        _count_partition_ngrams, order=max(orders), task_grams=task_grams
    )
    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "gram long, count long"
    )
    max_order_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    ngrams = max_order_counts.select(
        inline(array([extract_suffix(order) for order in orders])), "count"
    )
    ngrams = materialize_to_parquet(
        ngrams.groupBy("order", "gram").agg(F.sum("count").alias("count"))
    )
    n_stripes = lit(count_chunks(ngrams.count(), task_grams))
    ngrams = ngrams.withColumn(
        "stripe", pmod(xxhash64(shiftright("gram", 8)), n_stripes)
    )
    return ngrams.groupBy("order", "stripe").applyInArrow(
        _build_context_table, _CONTEXT_SCHEMA
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, task_grams: int
) -> Iterator[pa.RecordBatch]:
    ngrams = counts = empty = np.zeros(0, np.int64)
    for texts in (
        texts
        for batch in batches
        for texts in iter_text_batches(batch[0], _BATCH_BYTES)
    ):
        batch_ngrams, batch_counts = np.unique(
            _extract_ngrams(texts, order)[0].view(np.int64), return_counts=True
        )
        ngrams = np.append(ngrams, batch_ngrams)
        counts = np.append(counts, batch_counts)
        sort_indices = np.argsort(ngrams, kind="stable")
        run_offsets = find_run_offsets(ngrams[sort_indices])
        ngrams = ngrams[sort_indices[run_offsets[:-1]]]
        counts = sums(counts[sort_indices], run_offsets)
        if len(ngrams) >= task_grams:
            yield from pa.table({"gram": ngrams, "count": counts}).to_batches(1 << 16)
            ngrams = counts = empty
    yield from pa.table({"gram": ngrams, "count": counts}).to_batches(1 << 16)


def _build_context_table(stripe: pa.Table) -> pa.Table:
    order = stripe["order"][0].as_py()
    ngrams = stripe["gram"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = stripe["count"].to_numpy()[sort_indices]
    fields = [np.full(len(ngrams), order), ngrams, _log_odds(ngrams, counts)]
    packed = np.frombuffer(np.rec.fromarrays(fields, _ENTRY_DTYPE).tobytes(), np.uint8)
    run_offsets = find_run_offsets(ngrams >> 8)
    return pa.table(
        {
            "context": _compute_context_ids(ngrams[run_offsets[:-1]], order),
            "count": sums(counts, run_offsets),
            "entries": RaggedArray(
                packed, run_offsets * _ENTRY_DTYPE.itemsize
            ).as_binary(),
        }
    )


def _log_odds(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute eight per-bit log-odds per n-gram. Input must be sorted and cover whole contexts."""

    def count_by_prefix(n_bits: int) -> np.ndarray:
        run_offsets = find_run_offsets(ngrams >> (8 - n_bits))
        return np.repeat(sums(counts, run_offsets), np.diff(run_offsets))

    log_odds = np.empty((len(ngrams), 8), np.int8)
    totals = count_by_prefix(0)
    for bit in range(8):
        matches = count_by_prefix(bit + 1)
        ratio = (matches + 0.2) / (totals - matches + 0.2)
        log_odds[:, bit], totals = (
            np.rint(np.log(ratio) / _LOG_ODDS_UNIT).clip(-127, 127),
            matches,
        )
    return log_odds.view(np.uint64).ravel()
