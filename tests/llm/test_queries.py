"""Tests for each query on the sample tables, against its operator's reference implementation."""

import struct
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from pitchlake.llm import queries
from tests.llm.test_language_models import BASELINE_COLUMNS, expected_baseline
from tests.llm.test_line_dedup import expected_lines
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_quality import METRIC_COLUMNS, expected_metrics
from tests.llm.test_simhash import expected_groups
from tests.llm.test_substring_dedup import expected_removed_spans
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids
from tests.support.compare import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def folder(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    docs_pdf = pd.read_parquet(f"{folder}/documents.parquet")
    return sorted(zip(docs_pdf.doc_id.tolist(), docs_pdf.text))


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_bpe_round_trip(spark, folder, docs):
    encoded = [
        (doc_id, reference_token_ids(BYTES, text), text.encode())
        for doc_id, text in docs
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, folder)) == [
        (doc_id, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(data))
        for doc_id, ids, data in encoded
    ]


def test_packed_sequences(spark, folder, docs):
    totals_df = (
        queries.packed_sequences(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted(totals_df) == [
        (doc_id, len(reference_token_ids(WORDS, text))) for doc_id, text in docs
    ]


def test_token_counts(spark, folder, docs):
    sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(WORDS, text)))
        for doc_id, text in docs
    ]
    assert collect_sorted(queries.token_counts(spark, folder)) == [
        (*row, row[2] > 2048) for row in sizes
    ]


def test_simhash_groups(spark, folder, docs):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in expected_groups(docs)
    ]
    assert collect_sorted(queries.simhash_groups(spark, folder)) == expected


def test_nearest_neighbours(spark, folder):
    embeddings_pdf = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = exact_neighbours(
        np.stack(embeddings_pdf.embedding).astype("f8"),
        range(0, len(embeddings_pdf), 20),
        20,
    )
    result_df = queries.nearest_neighbours(spark, folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(
        set(collect_sorted(result_df, "query_id", "vec_id")) & expected
    ) >= 0.9 * len(expected)


def test_quality_verdicts(spark, folder, docs):
    result_df = queries.quality_verdicts(spark, folder)
    assert collect_sorted(result_df, "doc_id", *METRIC_COLUMNS) == expected_metrics(
        docs
    )
    labelled_pdf = result_df.toPandas().merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    base_passed_pdf = labelled_pdf[~labelled_pdf.base_failed]
    assert (base_passed_pdf.kept == base_passed_pdf.quality).mean() >= 0.95


def test_language_model_scores(spark, folder, docs):
    train_docs = [doc for doc in docs if crc32(str(doc[0]).encode()) % 7 != 2]
    scored_df = queries.language_model_scores(spark, folder)
    assert_same_rows(
        collect_sorted(scored_df, *BASELINE_COLUMNS),
        expected_baseline(train_docs, docs),
        1e-7,
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert (
        len(held_out_pdf) == len(docs) - len(train_docs)
        and held_out_pdf.bits_per_byte.median() < 3
    )


def test_passage_dedup(spark, folder, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert collect_sorted(queries.passage_dedup(spark, folder)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(starts),
            digest(kept_bytes),
        )
        for doc_id, kept_bytes, starts, _ in expected_removed_spans(docs)
    ]


def test_quality_scores(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    scored_pdf = queries.quality_scores(spark, str(folder)).toPandas()
    assert scored_pdf.held_out.tolist() == [
        crc32(str(i).encode()) % 5 == 0 for i in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(folder / "labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97


def test_line_dedup(spark, folder, docs):
    expected = [
        (*counts, digest(kept_text.encode()))
        for *counts, kept_text in expected_lines(docs)
    ]
    assert collect_sorted(queries.line_dedup(spark, folder)) == expected
