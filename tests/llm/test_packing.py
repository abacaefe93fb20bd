"""Test best-fit bin selection, and that every token is packed exactly once."""

from collections import defaultdict
from itertools import accumulate
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.packing import pack_best_fit, pack, with_word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, split_words
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_sorted

# Sequence length 16 has the lowest cost per token.
COSTS = {4: 6, 8: 10, 16: 17, 32: 40}


def test_best_fit_opens_cheapest_size_fills_tightest_bin_and_shrinks_bins():
    placements = pack_best_fit([20, 13, 9, 3, 3, 2], COSTS).tolist()
    assert placements == [
        [0, 0, 32],
        [1, 0, 16],
        [0, 20, 32],
        [0, 29, 32],
        [1, 13, 16],
        [2, 0, 4],
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_linear_scan(sizes):
    free_space, expected_bins = [], []
    for size in sizes:
        if not any(space >= size for space in free_space):
            free_space.append(16 if size <= 16 else 32)
        expected_bins.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected_bins[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[:, 0].tolist() == expected_bins


def test_each_token_is_packed_once_regardless_of_partitioning(spark):
    rng = Random(0)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(300)]
    rows += [(7, 5)] * 200 + [
        (None, 9),
        (None, 9),
        (900, 3200),
        (901, 0),
        (902, None),
        (903, -4),
    ]
    docs = make_df(spark, "doc_id long, n_tokens long", rows).selectExpr(
        "*", "1 AS shard", "2 count"
    )
    packed = pack(docs, costs=COSTS, docs_per_shard=100).collect()
    assert sort_rows(packed) == collect_sorted(
        pack(docs.repartition(5), costs=COSTS, docs_per_shard=100)
    )

    expected = [
        (doc_id, offset // 32, offset, min(32, length - offset))
        for doc_id, length in (
            (doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens in rows
        )
        for offset in range(0, max(length, 1), 32)
    ]
    assert sort_rows(chunk[:4] for chunk in packed) == sort_rows(expected)
    sequences = defaultdict(list)
    for chunk in sorted(packed, key=lambda chunk: chunk.position or 0):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(chunk.doc_id for chunk in sequences.pop(None)) == [901, 902, 903]
    for chunks in sequences.values():
        *starts, total = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert [chunk.position for chunk in chunks] == starts
        assert {chunk.sequence_length for chunk in chunks} == {
            min(s for s in COSTS if s >= total)
        }
    total_capacity = sum(chunks[0].sequence_length for chunks in sequences.values())
    assert sum(chunk.n_tokens for chunk in packed) >= 0.97 * total_capacity
    assert (
        len({chunk.sequence_id >> 32 for chunk in packed if chunk[:4] == (7, 0, 0, 5)})
        > 1
    )


def test_word_count_handles_edge_case_texts(spark):
    result = with_word_count(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS), "n_words")
    )
    expected = [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(result, "doc_id", "n_words") == expected


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack(with_word_count(make_documents_df(spark, [])), "n_words").collect() == []
    )
