"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` package."""

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlake.llm.arrays import RaggedArray
from pitchlake.llm.bpe import decode, encode, encode_words, merge_symbols
from pitchlake.llm.token_counts import count_merges, count_tokens, count_word_tokens
from pitchlake.llm.vocabulary import (
    Vocabulary,
    WordCache,
    read_vocabulary,
    split_words_with_whitespace,
    tokenizer_path,
)
from tests.llm.corpus import make_documents_df, prose, with_edge_cases
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_sorted

BYTES = tokenizer_path("byte_bpe_50k.json")
WORDS = tokenizer_path("word_bpe_49k.json")
DOCS = with_edge_cases(
    [(1, prose(1, 50)), (2, prose(2, 20_000)), (3, "a" * 30_001 + " " * 5000)]
)

edge_case_strategy = st.sampled_from(
    [*" \n\t\xa0 \x85\x1c'sA1.,é́…", "'ll", "aa", "<|endoftext|>"]
)
text_strategy = st.lists(
    edge_case_strategy | st.characters(codec="utf-8"), max_size=30
).map("".join)


@cache
def loaded(path: str) -> tuple[Tokenizer, Vocabulary]:
    return Tokenizer.from_file(path), Vocabulary(read_vocabulary(path))


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return loaded(path)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text_strategy)
@example("aaaaaaa ananananana ........")
def test_scalar_merges_match_reference_tokenizer(path, text):
    vocabulary = loaded(path)[1]
    words, indices = split_words_with_whitespace(RaggedArray.of_bytes(pa.array([text])))
    pieces = [
        piece for index in indices.values for piece in vocabulary.pieces(words[index])
    ]
    ids = [token for piece in pieces for token in merge_symbols(piece, vocabulary)]
    assert ids == reference_token_ids(path, text)
    assert sum(len(piece) - count_merges(piece, vocabulary) for piece in pieces) == len(
        ids
    )


def make_mixed_words() -> list[bytes]:
    """Generate words in several scripts, covering every length around the length-bucket widths."""
    rng = random.Random(1)
    alphabets = [
        "a",
        "an",
        "etaoinshr",
        "ciónñÉß",
        "ΣσςабвİK",
        "a1'.s\u0301",
        "日本語🙂",
    ]
    random_words = [
        "".join([prefix, *rng.choices(alphabet, k=length)])
        for length in range(70)
        for alphabet in alphabets
        for prefix in ("", " ", "\n", "  ")
    ]
    doubled_chars = [f" {chr(code_point) * 2}" for code_point in range(0x600)]
    return [
        word.encode() for word in [*random_words, *doubled_chars, "a<|endoftext|>b"]
    ] + [b" a\xc3", b"\xff"]


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize(
    "words", [make_mixed_words(), [b" plain"], [b"1"], [b" "], []], ids=len
)
def test_batched_merges_match_reference_tokenizer(path, words):
    expected = [
        reference_token_ids(path, word.decode(errors="replace")) for word in words
    ]
    assert [ids.tolist() for ids in encode_words(words, loaded(path)[1])] == expected
    assert count_word_tokens(words, loaded(path)[1]) == list(map(len, expected))


@pytest.mark.parametrize("bound", [{"most_words": 2}, {"most_bytes": 5}])
def test_word_cache_is_cleared_when_full(bound):
    cache_misses = []
    length_cache = WordCache(
        lambda words: cache_misses.append(words) or list(map(len, words)), **bound
    )
    batches = [[b"a", b"bb"], [b"bb"], [b"ccc", b"a"], [b"a"]]
    assert list(map(length_cache, batches)) == [[1, 2], [2], [3, 1], [1]]
    assert cache_misses == [[b"a", b"bb"], [b"ccc"], [b"a"]]


def test_encode_decode_round_trips_every_row(spark):
    docs_df = make_documents_df(spark, DOCS, "token_ids", "decoded", "other")
    decoded_df = decode(encode(docs_df, BYTES), BYTES)
    expected = [
        (doc_id, text or "", reference_token_ids(BYTES, text), "extra")
        for doc_id, text in DOCS
    ]
    assert collect_sorted(
        decoded_df, "doc_id", "decoded", "token_ids", "other"
    ) == sort_rows(expected)


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark):
    truncated_ids = reference_token_ids(BYTES, "a🙂")[:-1] + reference_token_ids(
        BYTES, "b"
    )
    rows = [(1, truncated_ids), (2, None), (3, [64, None, -1, 10**6, 65])]
    decoded_df = decode(make_df(spark, "n int, token_ids array<int>", rows), BYTES)
    expected_text = loaded(BYTES)[0].decode(truncated_ids)
    assert collect_sorted(decoded_df, "n", "decoded") == [
        (1, expected_text),
        (2, ""),
        (3, "ab"),
    ]
    assert "�" in expected_text


def test_counts_bytes_and_tokens_for_every_row(spark):
    counts_df = count_tokens(
        make_documents_df(spark, DOCS, "n_bytes", "N_TOKENS"), WORDS
    )
    expected = [
        (i, len((text or "").encode()), len(reference_token_ids(WORDS, text)))
        for i, text in DOCS
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        decode(encode(docs_df, BYTES), BYTES).collect()
        == count_tokens(docs_df, WORDS).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_configs(spark, tmp_path):
    spec = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_vocabulary(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="decoder"):
        decode(make_documents_df(spark, []), WORDS)
