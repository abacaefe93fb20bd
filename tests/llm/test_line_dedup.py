"""Test line deduplication against an in-memory reference, and compaction of the line index."""

import re
from collections import defaultdict
from random import Random

import pytest

from pitchlake.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.corpus import Doc, make_documents_df, lower_ascii, prose, with_edge_cases
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_sorted


def expected_lines(docs: list[Doc]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owners = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if owners.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(rows)


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batching_and_compaction(spark, batches):
    rng = Random(0)
    lines = [prose(seed, 6) for seed in range(40)]
    lines += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 20,
        " \tX" + "x" * 19 + "\r",
        "",
        "Éa" * 10,
    ]
    lines += ["ÉA" * 10]
    docs = [(doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in range(30)]
    docs = with_edge_cases(
        [*docs, (15_000, lines[0]), (40, "\n".join(lines[20:] * 1000))]
    )
    df = make_documents_df(spark, docs, "key", "hash", "line", "n_lines")
    result = drop_common_lines(df, batches=batches, fanout=2)
    assert collect_sorted(
        result, "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == expected_lines(docs)


def test_first_batch_sets_line_owner_and_full_levels_are_compacted(spark, capsys):
    def make_batch(*rows):
        return make_df(spark, "hash binary, doc_id long", rows)

    index = LineIndex(spark, fanout=2)
    index.add(make_batch((b"a", 1), (b"a", 2), (b"a", 2)))
    index.add(make_batch((b"a", 9), (b"b", 8)))
    index.add(make_batch((b"b", 30), (b"c", None)))
    assert {level: len(runs) for level, runs in index.levels.items()} == {0: 1, 1: 1}
    assert collect_sorted(index.entries()) == [
        (b"a", 2, 3),
        (b"b", 8, 2),
        (b"c", None, 1),
    ]
    assert not spark.catalog.listTables(pattern="line_run_*")

    index.unseen(make_batch((b"a", 0), (b"d", 0))).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("SortMergeJoin.*LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") == 1


def test_counts_are_summed_across_runs_with_all_buckets_populated(spark):
    index = LineIndex(spark, fanout=3)
    for doc_id in range(5):
        lines = spark.range(100).selectExpr(
            "unhex(md5(string(id))) hash", f"{doc_id}L doc_id"
        )
        index.add(lines)
    assert [run.count() for run in index.runs] == [100] * 3
    assert collect_sorted(index.entries(), "owner", "n_docs") == [(0, 5)] * 100


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    result = drop_common_lines(make_documents_df(spark, []))
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert result.collect() == []
