"""Tests for each corpus pipeline stage, using a corpus with one targeted case per stage."""

import pandas as pd
import pytest

import corpus_pipeline
from pitchlake.llm.frames import materialize_to_parquet
from tests.llm.corpus import make_documents_df, junk, prose, with_edge_cases
from tests.llm.test_tokens import WORDS, reference_token_ids
from tests.support.compare import sort_rows, collect_sorted

FOOTER, PASSAGE = prose(900, 8), prose(901, 60)
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "kept_text",
    "n_lines",
    "fingerprint",
    "kept_bytes",
    "row",
]


@pytest.fixture
def folder(tmp_path):
    labels = pd.DataFrame(
        {"doc_id": range(120), "quality": [int(n < 80) for n in range(120)]}
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_schema(spark, folder):
    texts = {n: (prose if n < 80 else junk)(n, 100) for n in range(120)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in (10, 11, 12)}
    texts |= {21: texts[20], 30: f"{texts[30]}é{PASSAGE}", 31: f"{texts[31]}ũ{PASSAGE}"}
    docs_df = make_documents_df(
        spark, [*texts.items(), (40, texts[40])], *CONFLICTING_COLUMNS
    )
    docs_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(collect_sorted(docs_df, "doc_id", "text")))
    filtered, line_deduped, doc_deduped, passage_deduped = stage_outputs

    assert filtered == {n: texts[n] for n in range(80)}
    assert line_deduped == filtered | {n: prose(n, 100) for n in (10, 11)}
    assert doc_deduped == {n: text for n, text in line_deduped.items() if n != 21}
    assert passage_deduped == doc_deduped | {31: prose(31, 100)}
    assert (
        collect_sorted(docs_df, "n_chars = length(text)", *CONFLICTING_COLUMNS)
        == [(True, *["extra"] * 7)] * 79
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    expected_counts = [
        (n, len(reference_token_ids(WORDS, text)))
        for n, text in passage_deduped.items()
    ]
    assert collect_sorted(packed_df, "doc_id", "n_tokens") == expected_counts


def test_packs_long_text_without_spaces_by_token_count(spark, folder):
    text = "漢字" * 3000
    n_tokens = len(reference_token_ids(WORDS, text))
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, [(1, text)]), folder
    )
    chunks = [
        (start, min(4096, n_tokens - start)) for start in range(0, n_tokens, 4096)
    ]
    assert (
        len(chunks) > 1
        and collect_sorted(packed_df, "first_token", "n_tokens") == chunks
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_lines, corpus_pipeline.dedup_passages]
)
def test_line_and_passage_dedup_preserve_edge_case_rows(spark, folder, stage):
    docs = with_edge_cases([(1, "a"), (2, "b")])
    assert collect_sorted(
        stage(spark, make_documents_df(spark, docs), folder)
    ) == sort_rows(docs)


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
