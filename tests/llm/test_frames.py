"""Tests for cleanup of the operators' intermediate files in the shared directory."""

from pathlib import Path

from pitchlake.llm.frames import materialize_to_parquet, tidy
from tests.support.compare import collect_sorted


def test_tidy_deletes_intermediate_files_and_keeps_input_and_result(spark):
    @tidy
    def double_ids(df):
        intermediates.append(materialize_to_parquet(df.selectExpr("2 * id AS id")))
        return intermediates[0]

    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    intermediates = []
    input_df = materialize_to_parquet(spark.range(3))
    result = double_ids(input_df)
    assert collect_sorted(result) == [(0,), (2,), (4,)]
    assert [exists_on_disk(df) for df in (input_df, *intermediates, result)] == [
        True,
        False,
        True,
    ]
