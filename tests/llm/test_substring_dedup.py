"""Tests for suffix arrays against a naive sort, and passage removal against a full window index."""

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pitchlake.llm import substring_dedup
from pitchlake.llm.fragments import find_shared_fragments, max_anchor_stride
from pitchlake.llm.frames import row_key, text_bytes
from pitchlake.llm.substring_dedup import remove_repeated_passages
from pitchlake.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import Doc, make_documents_df, prose, with_edge_cases
from tests.support.compare import sort_rows, collect_sorted

RESULT_COLUMNS = ["doc_id", "kept_bytes", "removed_spans.start", "removed_spans.end"]


def expected_removed_spans(docs: list[Doc], window: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    rows = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = list(re.finditer(b"x+", removal_mask))
        rows.append(
            (
                doc_id,
                kept_bytes,
                [span.start() for span in spans],
                [span.end() for span in spans],
            )
        )
    return sort_rows(rows)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes), st.integers(1, 3)
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize("window", [50, 7])
def test_removal_is_exact_across_shards(spark, window):
    rng, source = Random(0), prose(0, 4000)
    docs = [
        (50, source),
        (51, prose(1, 30) * 3),
        (52, "a" * 20_000),
        (53, "b" + "a" * 60),
    ]
    for i in range(40):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        excerpts = [
            source[start : start + rng.choice([45, 49, 50, 51, 300])]
            for start in starts
        ]
        docs.append((3 * i, prose(100 + i, 3).join(excerpts)))
    docs = with_edge_cases([*docs, (200, "q" * 30), (201, "q" * 30), (202, "q" * 60)])
    docs_df = make_documents_df(spark, docs, "key", "data", "spans", "kept_bytes")
    result_df = remove_repeated_passages(docs_df, window, shard_bytes=30_000)
    assert collect_sorted(result_df, *RESULT_COLUMNS) == expected_removed_spans(
        docs, window
    )


def test_splits_shards_skewed_by_common_passage_until_within_size_limit(
    spark, monkeypatch
):
    def make_padding(seed: int) -> str:
        return "".join(Random(seed).choices("ab", k=30))

    passage = "".join(Random(0).choices("cdefgh", k=100))
    docs = [
        (n, make_padding(n) + passage[n % 17 : 100 - n % 19] + make_padding(n + 500))
        for n in range(300)
    ]
    max_shard_sizes = []
    original_sort_shards = substring_dedup._sort_shards

    def sort_shards_spy(fragments_df, *args):
        sizes_df = fragments_df.groupBy("home").agg(F.sum(length("data")).alias("size"))
        max_shard_sizes.append(sizes_df.agg(F.max("size")).first()[0] or 0)
        return original_sort_shards(fragments_df, *args)

    monkeypatch.setattr(substring_dedup, "_sort_shards", sort_shards_spy)
    result_df = remove_repeated_passages(
        make_documents_df(spark, docs), shard_bytes=4000
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == expected_removed_spans(docs)
    assert len(max_shard_sizes) >= 3 and max(max_shard_sizes) <= 4000


def test_emits_only_shared_text_with_one_fragment_per_passage(spark):
    passage = prose(0, 200)
    docs = [
        (1, prose(1, 300) + passage),
        (2, passage + prose(2, 300)),
        (3, prose(3, 300)),
    ]
    texts_df = make_documents_df(spark, docs).select(row_key(), "doc_id", text_bytes())
    fragments_df = find_shared_fragments(
        texts_df.toDF("key", "doc_id", "data"), 50, 4096, max_anchor_stride(50)
    )
    sizes = collect_sorted(fragments_df, "doc_id", "length(data)")
    assert [doc_id for doc_id, _ in sizes] == [1, 2]
    assert all(0 <= size - len(passage.encode()) < 50 for _, size in sizes)


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and the two emoji share their first three.
    docs = [(1, "é" + "x" * 60 + "🙂"), (2, "aũ" + "x" * 60 + "🙃b")]
    result_df = remove_repeated_passages(
        make_documents_df(spark, docs), whole_characters=True
    )
    assert collect_sorted(result_df.where("doc_id = 2"), *RESULT_COLUMNS) == [
        (2, b"ab", [1], [67])
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
