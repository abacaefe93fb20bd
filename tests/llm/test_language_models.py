"""Test unigram scores against reference counts, and that context mixing gives valid probabilities."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm.arrays import RaggedArray
from pitchlake.llm.context_mixing import (
    END_OF_TEXT,
    _extract_ngrams,
    _lookup_log_odds,
    _ngram_mask,
    _Mixer,
    compute_code_lengths,
    build_context_scorer,
    score_texts,
    train_context_model,
)
from pitchlake.llm.unigrams import count_words, score_unigrams
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    junk,
    lower_ascii,
    prose,
    with_edge_cases,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted

BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
TRAINING_DOCS = with_edge_cases(
    [(i, prose(i, 200)) for i in range(40)] + [(50, "w" * 99)]
)
SCORING_DOCS = with_edge_cases(
    [(1, prose(1, 200)), (2, prose(99, 10_000)), (3, "w" * 99)]
)


def expected_baseline(training: list[Doc], docs: list[Doc]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text in training for token in tokenize(text))
    rows, total = [], counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return rows


def bits(model, *texts: str | bytes) -> np.ndarray:
    return compute_code_lengths(RaggedArray.of_bytes(pa.array(texts)), model)


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(make_documents_df(spark, TRAINING_DOCS), table_bits=18)


@pytest.mark.parametrize(
    ("training", "limit"), [(TRAINING_DOCS, 30), (TRAINING_DOCS, 10**6), ([], 30)]
)
def test_unigram_scores_are_independent_of_broadcast_limit(spark, training, limit):
    counts = count_words(make_documents_df(spark, training, "word", "count"))
    scored = score_unigrams(
        make_documents_df(spark, SCORING_DOCS, "word", "count", "n_known"),
        counts,
        limit,
    )
    assert_same_rows(
        collect_sorted(scored, *BASELINE_COLUMNS),
        expected_baseline(training, SCORING_DOCS),
        1e-7,
    )


def test_next_byte_probabilities_sum_to_one(model):
    texts = [b"anbe d" + bytes([byte]) for byte in range(256)]
    ngrams, starts = _extract_ngrams(RaggedArray.of_bytes(pa.array(texts)), 7)
    # Input is lowercased on read, so set the final byte after extraction.
    ngrams = ngrams[starts + 6] >> 8 << 8 | np.arange(256, dtype=np.uint64)
    log_odds = [
        _lookup_log_odds(table, ngrams & _ngram_mask(order))
        for order, table in zip(model.orders, model.tables)
    ]
    log_odds = (
        np.array([log_odds])
        .view(np.int8)
        .reshape(1, len(model.orders), 256, 2, 4)
        .swapaxes(2, 3)
    )
    mixer = _Mixer(1, len(model.orders))
    for _ in range(3):
        probabilities = 2.0 ** -mixer.code(log_odds)[0]
        assert (
            probabilities.sum() == pytest.approx(1, abs=1e-4)
            and probabilities[END_OF_TEXT] > 0
        )


def test_unseen_prose_needs_fewer_bits_per_byte_than_junk(model):
    texts = [prose(77, 300), junk(0, 300), junk(1, 300), junk(2, 300)]
    prose_bits_per_byte, *junk_bits_per_byte = bits(model, *texts) / [
        len(text.encode()) for text in texts
    ]
    assert (
        prose_bits_per_byte < 2.5
        and min(junk_bits_per_byte) > 1.5 * prose_bits_per_byte
    )


def test_mixer_adapts_within_a_document(model):
    junk_text = junk(2, 100)
    single_bits, repeated_bits = bits(model, junk_text, junk_text * 10)
    assert repeated_bits < 9.5 * single_bits


def test_score_is_independent_of_other_documents(spark, model):
    scored = score_texts(make_documents_df(spark, SCORING_DOCS, "score"), model)
    expected = [
        (doc_id, -math.log10(2) * bits(model, text or "")[0])
        for doc_id, text in SCORING_DOCS
    ]
    assert_same_rows(collect_sorted(scored, "doc_id", "score"), expected, 1e-6)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained_model = train_context_model(make_documents_df(spark, []), table_bits=10)
    assert bits(untrained_model, "", "abc") == pytest.approx([8, 32])
    assert score_texts(make_documents_df(spark, []), untrained_model).collect() == []


def test_model_is_independent_of_partitioning_and_task_size(spark, model):
    repartitioned = make_documents_df(spark, TRAINING_DOCS).repartition(5)
    tables = train_context_model(repartitioned, table_bits=18, task_grams=200).tables
    assert all(np.array_equal(*pair) for pair in zip(tables, model.tables, strict=True))


@pytest.mark.parametrize("table_bits", [0, 10])
def test_context_scores_are_independent_of_broadcast_table_size(
    spark, model, table_bits
):
    small_model = train_context_model(
        make_documents_df(spark, TRAINING_DOCS), table_bits=table_bits
    )
    docs = make_documents_df(spark, SCORING_DOCS, "context", "entries", "lacking")
    scored = score_texts(docs, small_model)
    expected = [
        (doc_id, -math.log10(2) * bits(model, text or "")[0])
        for doc_id, text in SCORING_DOCS
    ]
    assert_same_rows(collect_sorted(scored, "doc_id", "score"), expected, 1e-6)
    assert scored.columns == [*docs.columns, "score", "bits_per_byte"]
    assert sum(table.nbytes for table in small_model.tables) <= 16 * 2**table_bits
    with pytest.raises(ValueError, match="not in memory"):
        bits(small_model, "abc")


def test_log_odds_match_exact_per_context_counts(spark):
    def extract_bit_events(text: str | None, order: int) -> list[tuple]:
        data = (
            bytes([END_OF_TEXT] * order)
            + lower_ascii(text).encode()
            + bytes([END_OF_TEXT])
        )
        return [
            (data[offset : offset + order], bit, byte >> 7 - bit)
            for offset, byte in enumerate(data[order:])
            for bit in range(8)
        ]

    model = train_context_model(
        make_documents_df(spark, TRAINING_DOCS), orders=(0, 5, 7)
    )
    text = prose(1, 30) + prose(99, 200) + junk(1, 30)
    for order, table in zip(model.orders, model.tables):
        counts = Counter(
            event
            for _, training_text in TRAINING_DOCS
            for event in extract_bit_events(training_text, order)
        )
        expected_odds = [
            (counts[context, bit, prefix] + 0.2)
            / (counts[context, bit, prefix ^ 1] + 0.2)
            for context, bit, prefix in extract_bit_events(text, order)
        ]
        log_odds = _lookup_log_odds(
            table, _extract_ngrams(RaggedArray.of_bytes(pa.array([text])), order)[0]
        )
        assert (
            log_odds.view(np.int8).tolist()
            == np.rint(12 * np.log(expected_odds)).clip(-127, 127).tolist()
        )


def test_joined_contexts_are_scored_alongside_unigrams(spark, model):
    training = make_documents_df(spark, TRAINING_DOCS)
    docs = make_documents_df(spark, SCORING_DOCS)
    joined, context_scorer = build_context_scorer(
        docs, train_context_model(training, table_bits=10)
    )
    scored = score_unigrams(joined, count_words(training), alongside=context_scorer)
    expected = collect_sorted(score_texts(docs, model), "doc_id", "score")
    assert_same_rows(collect_sorted(scored, "doc_id", "score"), expected, 1e-6)
