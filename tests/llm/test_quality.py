"""Tests for the line CRF and the additive model, using brute-force references and held-out text."""

from collections import Counter
from itertools import pairwise, product

import numpy as np

from pitchlake.llm.additive_model import AdditiveModel
from pitchlake.llm.arrays import RaggedArray, lengths_to_offsets
from pitchlake.llm.chain_field import UNKNOWN_LABEL, LinearChainCRF
from pitchlake.llm.quality_classifier import score_quality, train_quality_model
from pitchlake.llm.quality_rules import apply_quality_rules, train_line_crf
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    junk,
    prose,
    with_edge_cases,
    split_words,
)
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_sorted

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def expected_metrics(docs: list[Doc]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
        chars = "".join(words)
        n_dup_lines = len(lines) - len(set(lines))
        n_symbols = sum(map(chars.count, "#*$%&|<>"))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(chars),
                n_symbols,
                n_dup_lines,
                len(repeated),
                failed,
            )
        )
    return sort_rows(rows)


def make_page(make_text, seed: int) -> str:
    return "\n".join(
        make_text(4 * (seed + 100 * line) + seed % 4, 12) for line in range(5)
    )


class TestChainField:
    def test_viterbi_matches_brute_force(self):
        rng = np.random.default_rng(0)
        crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        sequences = RaggedArray(rng.normal(size=(28, 3)), lengths_to_offsets(range(8)))

        def find_best_path(features: np.ndarray) -> tuple:
            def score_path(path: tuple) -> float:
                transition_score = sum(crf.transitions[pair] for pair in pairwise(path))
                return transition_score + features @ crf.weights @ path

            return max(product([0, 1], repeat=len(features)), key=score_path)

        assert crf.decode(sequences).tolist() == [
            x for features in sequences for x in find_best_path(features)
        ]

    def test_infers_label_of_uninformative_item_from_neighbours(self):
        labels = np.repeat([0, 1] * 10, 6)
        is_masked = np.arange(120) % 6 == 3
        sequences = RaggedArray(
            np.where(is_masked, 0, 2.0 * labels - 1)[:, None], np.arange(0, 121, 6)
        )
        crf = LinearChainCRF.fit(sequences, np.where(is_masked, UNKNOWN_LABEL, labels))
        assert crf.decode(sequences).tolist() == labels.tolist()


class TestQualityRules:
    def test_computes_metrics_and_filter_decisions(self, spark):
        train_docs = [
            (n, make_page(junk if n % 3 == 0 else prose, n)) for n in range(60)
        ]
        train_docs += [
            (n, f"{junk(n, 9)}\n{make_page(prose, n)}\n{junk(-n, 9)}")
            for n in range(60, 80)
        ]
        crf = train_line_crf(
            make_documents_df(spark, with_edge_cases(train_docs), "key", "lines")
        )
        text_with_boilerplate = "\n".join(
            [junk(0, 8), "", prose(1, 40), prose(2, 40), junk(2, 8)]
        )
        clean_docs = [
            (1, text_with_boilerplate),
            (2, prose(3, 20)),
            (3, prose(4, 30_000)),
            (4, make_page(prose, 99)),
        ]
        bad_docs = [
            (5, prose(5, 19)),
            (6, f"{prose(6, 10)} " * 3),
            (7, f"{prose(7, 6)}\n" * 9),
        ]
        bad_docs += [(10 + n, make_page(junk, 70 + n)) for n in range(4)]
        docs = with_edge_cases(clean_docs + bad_docs)
        result_df = apply_quality_rules(
            make_documents_df(spark, docs, "kept", "n_words"), crf
        )

        assert collect_sorted(result_df, "doc_id", *METRIC_COLUMNS) == expected_metrics(
            docs
        )
        rows_by_doc = {(row.doc_id, row.text): row for row in result_df.collect()}
        assert [rows_by_doc[doc].kept for doc in clean_docs + bad_docs] == [
            True
        ] * 4 + [False] * 7
        assert rows_by_doc[1, text_with_boilerplate].boilerplate_lines == [0, 4]
        assert not rows_by_doc[None, None].kept

    def test_crf_trained_on_empty_input_labels_all_lines_as_content(self, spark):
        crf = train_line_crf(make_documents_df(spark, []))
        assert apply_quality_rules(make_documents_df(spark, []), crf).collect() == []
        assert (
            apply_quality_rules(make_documents_df(spark, [(1, junk(0, 30))]), crf)
            .first()
            .kept
        )


class TestClassifier:
    def test_learning_xor_requires_pairwise_interaction(self):
        features = np.random.default_rng(0).normal(size=(3000, 4))
        labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

        def held_out_accuracy(n_pairs: int) -> float:
            model = AdditiveModel.fit(features[:2000], labels[:2000], pairs=n_pairs)
            return (
                (model.probabilities(features[2000:]) > 0.5) == labels[2000:]
            ).mean()

        assert held_out_accuracy(0) < 0.6 and held_out_accuracy(1) > 0.95

    def test_classifies_unlabelled_documents(self, spark):
        docs = [(n, (junk if n % 3 == 0 else prose)(n, 20 + n)) for n in range(300)]
        labels = [(n, int(n % 3 != 0)) for n in range(200)]
        labels += [(1, 1), (2, 0), (4, None), (5, 7), (None, 1), (777, 0)]
        docs_df = make_documents_df(
            spark, with_edge_cases([*docs, (500, prose(0, 30_000))]), "score", "quality"
        )
        model = train_quality_model(
            docs_df, make_df(spark, LABEL_SCHEMA, labels), max_examples=150
        )
        scored_rows = score_quality(docs_df, model).collect()

        assert len(scored_rows) == docs_df.count() and all(
            0 <= row.score <= 1 for row in scored_rows
        )
        predictions = {row.doc_id: row.predicted for row in scored_rows}
        assert all(predictions[n] == (n % 3 != 0) for n in [*range(200, 300), 500])
        assert len({row.score for row in scored_rows if not row.text}) == 1

    def test_score_defaults_to_half_without_labels(self, spark):
        model = train_quality_model(
            make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
        )
        assert score_quality(make_documents_df(spark, []), model).collect() == []
        scored_df = score_quality(
            make_documents_df(spark, [(1, "a")]), model, threshold=0.5
        )
        assert collect_sorted(scored_df, "score", "predicted") == [(0.5, 1)]
