"""Tests for table storage, upserts and selective overwrites."""

import shutil
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr

from pitchlake.operators.merge import (
    MergeCounts,
    replace_where,
    prefilter_by_key_bitmap,
    upsert,
)
from pitchlake.session import new_workspace_path
from pitchlake.sources.filesystem import Folder
from pitchlake.sources.tables import (
    DayPartitionedTable,
    NotATable,
    WriteRejected,
    StagedWrite,
    Table,
    TableBusy,
    WriteConflict,
    write_and_reload,
)
from tests.support.build import make_df, to_local_path
from tests.support.compare import sort_rows, collect_sorted
from tests.support.stops import Stopped, stopping_at

MON, TUE, WED, THU = (date(2026, 1, day) for day in (5, 6, 7, 8))
TABLE_SCHEMA = "id int, note string, match_day date"
VENUE_SCHEMA = "id int, venue string, match_day date"
INITIAL_ROWS = [(1, "a", MON), (2, "b", TUE), (3, "c", WED)]

days_by_id = st.dictionaries(st.integers(0, 4), st.sampled_from([MON, TUE]))


@pytest.fixture
def rows(spark):
    return lambda *values, schema=TABLE_SCHEMA: make_df(spark, schema, values)


@pytest.fixture
def table(spark, rows, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path / "table"))
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def list_partition_files(table, day):
    return set(to_local_path(table.folder).glob(f"match_day={day}/*.parquet"))


class TestStorage:
    def test_distinguishes_missing_table_from_empty_table(self, spark, rows, tmp_path):
        table = DayPartitionedTable(spark, str(tmp_path / "new"))
        assert not table.exists()
        with pytest.raises(FileNotFoundError):
            table.read()
        table.overwrite(rows())
        assert table.exists()
        assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)

    def test_interoperates_with_native_spark_parquet(
        self, spark, table, rows, tmp_path
    ):
        table.replace_days(rows((4, "d", MON)), [MON])
        assert collect_sorted(spark.read.parquet(table.folder.path)) == [
            *INITIAL_ROWS[1:],
            (4, "d", MON),
        ]
        rows(*INITIAL_ROWS).write.parquet(
            str(tmp_path / "plain"), partitionBy="match_day"
        )
        assert collect_sorted(
            DayPartitionedTable(spark, str(tmp_path / "plain")).read([TUE])
        ) == [INITIAL_ROWS[1]]

    def test_read_prunes_partitions(self, table):
        assert collect_sorted(table.read([TUE, THU])) == [INITIAL_ROWS[1]]
        assert len(table.read([TUE, THU]).inputFiles()) == 1

    def test_keeps_rows_with_null_partition_value(self, table, rows):
        table.append(rows((4, "d", None)))
        assert table.days() == [str(MON), str(TUE), str(WED), None]
        assert collect_sorted(table.read([None])) == [(4, "d", None)]

    def test_table_can_be_overwritten_from_itself(self, rows, tmp_path):
        stored_df = write_and_reload(rows(*INITIAL_ROWS), str(tmp_path / "report"))
        assert (
            collect_sorted(
                write_and_reload(stored_df.where("id > 1"), str(tmp_path / "report"))
            )
            == INITIAL_ROWS[1:]
        )

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.overwrite(table.read().withColumn("id", expr("int(1 / (id - 2))")))
        assert collect_sorted(table.read()) == INITIAL_ROWS

    def test_rejects_column_type_change(self, table, rows):
        with pytest.raises(WriteRejected, match="note"):
            table.append(rows((4, 4, THU), schema="id int, note int, match_day date"))

    def test_does_not_overwrite_non_table_folder(self, rows, tmp_path):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(NotATable, match="notes.txt"):
            write_and_reload(rows(*INITIAL_ROWS), str(tmp_path))
        assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]

    def test_read_only_table_rejects_writes(self, spark, table, rows):
        with pytest.raises(WriteRejected, match="reading only"):
            Table(spark, table.folder.path, read_only=True).overwrite(rows())

    def test_obsolete_folders_contain_only_replaced_files(self, table, rows):
        table.replace_days(rows((4, "d", MON)), [MON])
        assert table.spent_folders(date(2000, 1, 1)) == []
        for folder in table.spent_folders(date.max):
            shutil.rmtree(folder.removeprefix("file:"))
        assert len(list(to_local_path(table.folder).rglob("*.parquet"))) == 3
        assert collect_sorted(table.read()) == [*INITIAL_ROWS[1:], (4, "d", MON)]


class TestHardStops:
    def test_uncommitted_append_output_is_never_published(
        self, table, rows, monkeypatch
    ):
        original_save = DataFrameWriter.save

        def crash_before_job_commit(writer, path, **options):
            original_save(writer, f"{path}/_temporary/0/task_20260110_0001_m_000000")
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(DataFrameWriter, "save", crash_before_job_commit)
            table.append(rows((4, "d", MON)))
        table.append(rows((4, "d", MON)))
        assert collect_sorted(table.read()) == [*INITIAL_ROWS, (4, "d", MON)]

    def test_partially_published_append_is_hidden_until_recovered(
        self, spark, table, rows
    ):
        appended_rows = [(4, "d", MON), (5, "e", THU)]
        with stopping_at(Folder, "move", 3):
            table.append(rows(*appended_rows))
        reader = DayPartitionedTable(spark, table.folder.path, read_only=True)
        with pytest.raises(TableBusy):
            reader.read()
        assert (
            collect_sorted(table.read())
            == collect_sorted(reader.read())
            == INITIAL_ROWS + appended_rows
        )

    @pytest.mark.parametrize("direction", ["out", "in"])
    def test_recovers_from_partial_folder_move(
        self, table, rows, monkeypatch, direction
    ):
        """Folder renames on object stores are not atomic: each file is copied, then deleted."""
        original_move = Folder.move
        root = to_local_path(table.folder)
        partition_dir = f"match_day={MON}"

        def crash_during_move(folder, source, target):
            if (source if direction == "out" else target).strip("/") != partition_dir:
                return original_move(folder, source, target)
            moved_file, copied_file, *_ = sorted(
                (root / source.strip("/")).glob("*.parquet")
            )
            destination = root / target.strip("/")
            destination.mkdir()
            shutil.move(moved_file, destination)
            shutil.copy(copied_file, destination)
            raise Stopped

        old_rows, new_rows = (
            [(n, note, MON) for n in range(9)] for note in ("old", "new")
        )
        table.stage(rows(*old_rows).repartitionByRange(3, "id")).publish()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Folder, "move", crash_during_move)
            table.stage(rows(*new_rows).repartitionByRange(3, "id")).publish()
        assert collect_sorted(table.read()) == new_rows


class TestReplace:
    def test_overwrites_or_clears_only_specified_partitions(self, table, rows):
        original_files = list_partition_files(table, WED)
        table.replace_days(rows((9, "z", MON)), [MON, TUE])
        assert collect_sorted(table.read()) == [INITIAL_ROWS[2], (9, "z", MON)]
        assert list_partition_files(table, WED) == original_files != set()

    def test_rejects_rows_outside_specified_partitions(self, table, rows):
        with pytest.raises(WriteRejected, match="outside"):
            table.replace_days(rows((9, "z", MON), (8, "y", TUE)), [MON])
        assert collect_sorted(table.read()) == INITIAL_ROWS

    def test_keeps_rows_where_predicate_is_null(self, table, rows):
        table.append(rows((4, None, MON)))
        for _ in range(2):
            replace_where(table, rows((5, "a", THU)), col("note") == "a")
            assert collect_sorted(table.read()) == [
                *INITIAL_ROWS[1:],
                (4, None, MON),
                (5, "a", THU),
            ]

    @pytest.mark.parametrize("note", ["b", None])
    def test_rejects_rows_not_matching_predicate(self, table, rows, note):
        with pytest.raises(WriteRejected):
            replace_where(table, rows((5, note, MON)), col("note") == "a")
        assert collect_sorted(table.read()) == INITIAL_ROWS


class TestUpsert:
    def test_updates_inserts_and_moves_rewrite_only_affected_partitions(
        self, table, rows
    ):
        original_files = list_partition_files(table, WED)
        changes = [(1, "moved", TUE), (2, None, TUE), (4, "new", THU)]
        assert upsert(table, rows(*changes), "id") == MergeCounts(inserted=1, updated=2)
        assert collect_sorted(table.read()) == sort_rows([*changes, INITIAL_ROWS[2]])
        assert (list_partition_files(table, MON), list_partition_files(table, WED)) == (
            set(),
            original_files,
        )

    def test_rejects_second_commit_of_concurrent_upserts(
        self, spark, table, rows, monkeypatch
    ):
        def publish_after_concurrent_upsert(staged):
            monkeypatch.undo()
            upsert(
                DayPartitionedTable(spark, table.folder.path),
                rows((4, "first", MON)),
                "id",
            )
            staged.publish()

        monkeypatch.setattr(StagedWrite, "publish", publish_after_concurrent_upsert)
        with pytest.raises(WriteConflict):
            upsert(table, rows((4, "second", TUE)), "id")
        assert collect_sorted(table.read()) == [*INITIAL_ROWS, (4, "first", MON)]

    def test_prefilters_target_keys_for_large_source(
        self, spark, table, rows, tiny_tasks
    ):
        filtered_df = prefilter_by_key_bitmap(
            spark.range(100_000), spark.range(0, 100_000, 100), "id", words=1000
        )
        assert (
            filtered_df.where("id % 100 = 0").count() == 1000
            and filtered_df.count() < 3000
        )
        assert (
            "Exchange hashpartitioning(id"
            not in filtered_df._jdf.queryExecution().toString()
        )

        source_rows = [(n, "new", THU) for n in range(2, 20)]
        assert upsert(table, rows(*source_rows), "id") == MergeCounts(
            inserted=16, updated=2
        )
        assert collect_sorted(table.read()) == [INITIAL_ROWS[0], *source_rows]

    @pytest.mark.parametrize("move", [3, 4])
    def test_crash_during_single_file_swap_loses_no_rows(self, table, rows, move):
        table.append(rows((4, "d", MON)))
        with stopping_at(Folder, "move", move):
            upsert(table, rows((4, "changed", MON)), "id")
        assert collect_sorted(table.read()) == [*INITIAL_ROWS, (4, "changed", MON)]

    def test_preserves_source_and_target_columns(self, table, rows):
        upsert(
            table, rows((1, "Arena", THU), (4, "Park", THU), schema=VENUE_SCHEMA), "id"
        )
        expected = [
            (1, "a", "Arena"),
            (2, "b", None),
            (3, "c", None),
            (4, None, "Park"),
        ]
        assert collect_sorted(table.read(), "id", "note", "venue") == expected
        assert collect_sorted(table.read([WED]), "venue") == [(None,)]

    def test_empty_source_still_evolves_schema(self, table, rows):
        upsert(table, rows(schema=VENUE_SCHEMA), "id")
        assert collect_sorted(table.read()) == [(*row, None) for row in INITIAL_ROWS]

    def test_updates_matched_rows_only_when_condition_holds(self, table, rows):
        source_df = rows((1, "z", TUE), (3, "a", MON), (4, "a", MON))
        counts = upsert(table, source_df, "id", only_if=expr("new.note > old.note"))
        assert counts == MergeCounts(inserted=1, updated=1, outdated=1)
        assert collect_sorted(table.read()) == [
            (1, "z", TUE),
            *INITIAL_ROWS[1:],
            (4, "a", MON),
        ]

    @pytest.mark.parametrize(
        "second", [(7, "y", TUE), (None, "y", TUE), (8, "y", None)]
    )
    def test_rejects_duplicate_keys_null_keys_and_null_partition_values(
        self, table, rows, second
    ):
        with pytest.raises(WriteRejected):
            upsert(table, rows((7, "x", MON), second), "id")
        assert collect_sorted(table.read()) == INITIAL_ROWS

    @pytest.mark.parametrize("move", range(1, 7))
    def test_crash_at_any_step_causes_no_data_loss_or_duplicates(
        self, table, rows, move
    ):
        changes = [(1, "moved", THU), (2, "changed", TUE)]
        with stopping_at(Folder, "move", move):
            upsert(table, rows(*changes), "id")
        assert collect_sorted(table.read()) in (
            INITIAL_ROWS,
            [*changes, INITIAL_ROWS[2]],
        )
        upsert(table, rows(*changes), "id")
        assert collect_sorted(table.read()) == [*changes, INITIAL_ROWS[2]]

    @settings(max_examples=4, deadline=None, derandomize=True, database=None)
    @given(days_by_id, days_by_id)
    def test_matches_dict_update_and_is_idempotent(
        self, spark, first_batch, second_batch
    ):
        table = DayPartitionedTable(spark, new_workspace_path(spark))
        expected = {}
        for batch in [first_batch, second_batch, second_batch]:
            upsert(table, make_df(spark, "id int, match_day date", batch.items()), "id")
            expected |= batch
            assert collect_sorted(table.read()) == sort_rows(expected.items())
