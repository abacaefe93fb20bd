"""Byte-pair encoding (BPE) and decoding. Merges use a segment tree over adjacent pair ranks."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pitchlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from pitchlake.llm.frames import with_text_metrics, cache_per_worker
from pitchlake.llm.symbol_chains import (
    SymbolBatch,
    iter_symbol_batches,
    iter_long_pieces,
)
from pitchlake.llm.vocabulary import (
    NON_PRINTABLE_BYTE_MAP,
    NO_SYMBOL,
    BATCH_BYTES,
    Vocabulary,
    WordCache,
    read_vocabulary,
    split_words_with_whitespace,
)


def encode(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``: each whole text in the ids of a byte-level BPE vocabulary.

    No token is added, but the string of a special token inside a text becomes that token. A null
    or empty text has no ids, and bytes that are not UTF-8 read as U+FFFD. Rows are encoded on
    their own and without a shuffle, so repeated rows stay and an empty table stays empty. Other
    columns pass through, nulls included; one named ``token_ids`` is replaced.
    """
    encoder = _make_encoder(docs_df.sparkSession, tokenizer_file)

    def encode_batch(texts: RaggedArray) -> dict:
        return {"token_ids": encoder(texts).as_lists()}

    return with_text_metrics(docs_df, encode_batch, "token_ids array<int>", BATCH_BYTES)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids``, including special tokens.

    Null arrays decode to empty strings, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns pass through as in ``encode``.
    """
    decoder = _make_decoder(df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch.value_lengths().fill_null(0).to_numpy(), 1 << 20
            ):
                yield decoder(RaggedArray.of_lists(batch[batch_slice]))

    return df.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single pass, using one Python worker per task instead of two.

    Adds ``decoded`` and ``packed_ids`` columns. The latter holds token IDs as little-endian 32-bit
    integers, matching the training shard format.
    """
    spark = docs_df.sparkSession
    encoder = _make_encoder(spark, tokenizer_file)
    decoder = _make_decoder(spark, tokenizer_file)

    def round_trip_batch(texts: RaggedArray) -> dict:
        ids = encoder(texts)
        packed = RaggedArray(ids.values.astype("<u4").view(np.uint8), 4 * ids.offsets)
        return {"packed_ids": packed.as_binary(), "decoded": decoder(ids)}

    return with_text_metrics(
        docs_df, round_trip_batch, "packed_ids binary, decoded string", BATCH_BYTES
    )


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> RaggedArray:
    """Encode each word to token IDs, using one segment tree per piece and batching short pieces."""
    pieces, word_offsets = vocabulary.split(words)
    ids = np.full(len(pieces.values), NO_SYMBOL, np.int32)
    lengths = pieces.lengths
    for piece_indices, batch in iter_symbol_batches(pieces, vocabulary):
        _merge_batch(batch)
        in_bounds = np.arange(batch.width) < lengths[piece_indices, None]
        ids[concat_ranges(pieces.offsets[piece_indices], lengths[piece_indices])] = (
            batch.symbols[in_bounds]
        )
    for index, symbols in iter_long_pieces(pieces):
        tokens = merge_symbols(symbols, vocabulary)
        ids[pieces.offsets[index] :][: len(tokens)] = tokens
    is_token = ids != NO_SYMBOL
    return RaggedArray(
        ids[is_token], lengths_to_offsets(is_token)[pieces.offsets[word_offsets]]
    )


def merge_symbols(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Repeatedly apply the leftmost lowest-rank merge until none remain, in ``O(n log n)``.

    Segment tree leaf ``size + i`` stores ``rank * size + i`` for the pair starting at symbol ``i``.
    Each internal node stores the minimum of its children, so the root identifies the next merge.
    """
    size = len(symbols)
    ranks = vocabulary.ranks
    merged_ids = vocabulary.merged
    sentinel_rank = len(merged_ids)
    sentinel_key = sentinel_rank * size
    symbols = [*symbols, NO_SYMBOL]
    tree = [sentinel_key] * size
    tree += [
        ranks[symbols[i]].get(symbols[i + 1], sentinel_rank) * size + i
        for i in range(size)
    ]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    next_links = list(range(1, size + 1))
    prev_links = list(range(-1, size))

    while tree[1] < sentinel_key:
        rank, pos = divmod(tree[1], size)
        prev_pos = prev_links[pos]
        right_pos = next_links[pos]
        next_pos = next_links[pos] = next_links[right_pos]
        prev_links[next_pos] = pos
        token = symbols[pos] = merged_ids[rank]
        symbols[right_pos] = NO_SYMBOL
        _update(tree, size + right_pos, sentinel_key)
        if prev_pos >= 0:
            rank = ranks[symbols[prev_pos]].get(token, sentinel_rank)
            _update(tree, size + prev_pos, rank * size + prev_pos)
        _update(
            tree,
            size + pos,
            ranks[token].get(symbols[next_pos], sentinel_rank) * size + pos,
        )
    return [symbol for symbol in symbols if symbol != NO_SYMBOL]


def _update(tree: list[int], node: int, key: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != key:
        tree[node] = key
        sibling_key = tree[node ^ 1]
        if sibling_key < key:
            key = sibling_key
        node >>= 1


def _merge_batch(batch: SymbolBatch) -> None:
    """Run a vectorized ``merge_symbols``, applying the merge at each tree's root per iteration."""
    width = batch.width
    active_rows = np.arange(len(batch.keys))
    trees = np.hstack([batch.keys, batch.keys])
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
    nodes, roots = trees.ravel(), trees[:, 1]

    while len(active_rows := active_rows[roots[active_rows] < batch.no_merge]):
        tree_offsets = active_rows * 2 * width
        for keys in batch.merge(active_rows, roots[active_rows]):
            leaves = width + (keys & width - 1)
            for level in range(width.bit_length() - 1):
                node_indices = tree_offsets + (leaves >> level)
                nodes[node_indices] = keys
                keys = np.minimum(keys, nodes[node_indices ^ 1])
            roots[active_rows] = keys


def _make_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[RaggedArray], RaggedArray]:
    get_word_encoder = cache_per_worker(
        spark, _make_word_encoder, read_vocabulary(tokenizer_file)
    )

    def encode_texts(texts: RaggedArray) -> RaggedArray:
        words, indices = split_words_with_whitespace(texts)
        encoded = pa.array(get_word_encoder()(words), pa.large_binary())
        packed = RaggedArray.of_bytes(encoded.take(indices.values))
        return RaggedArray(
            packed.values.view(np.int32), packed.offsets[indices.offsets] // 4
        )

    return encode_texts


def _make_decoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[RaggedArray], pa.Array]:
    spec = read_vocabulary(tokenizer_file)
    if (json.loads(spec)["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_file} has no byte-level decoder.")
    get_decode_table = cache_per_worker(spark, _build_decode_table, spec)

    def decode_ids(ids: RaggedArray) -> pa.Array:
        unknown_id = len(get_decode_table()) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = RaggedArray.of_bytes(get_decode_table().take(lookup_ids))
        texts = RaggedArray(tokens.values, tokens.offsets[ids.offsets])
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())

    return decode_ids


def _make_word_encoder(spec: str) -> WordCache[bytes]:
    return WordCache(partial(_encode_packed_ids, vocabulary=Vocabulary(spec)))


def _encode_packed_ids(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    ids = encode_words(words, vocabulary)
    packed = ids.values.tobytes()
    return [packed[start:end] for start, end in pairwise((4 * ids.offsets).tolist())]


def _build_decode_table(text: str) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a trailing empty entry for unknown IDs."""
    spec = json.loads(text)
    vocab = spec["model"]["vocab"]
    id_to_bytes = {
        i: token.translate(NON_PRINTABLE_BYTE_MAP).encode("latin-1")
        for token, i in vocab.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
