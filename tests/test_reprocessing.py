"""Test withdrawing faulty files and recovering fields that the raw schema drops."""

from datetime import datetime

import pytest

from pitchlake.plans.medallion import backfill
from pitchlake.plans.withdrawal import withdraw_files
from pitchlake.schemas import SILVER_COLUMNS
from pitchlake.sources.tables import DayPartitionedTable, StagedWrite
from tests.support.build import DAY, RUN_TS, entry, envelope, write_landing_file, match
from tests.support.compare import collect_sorted
from tests.support.stops import stopping_at

SERIE_A = "Brasileirão Série A"
NEXT_DAY = "2026-01-11T19:00:00Z"


@pytest.mark.parametrize("stops", [[], [2, 4]])
def test_withdrawn_matches_are_restored_from_remaining_files(
    spark, lake, leagues, tmp_path, stops
):
    valid_path = write_landing_file(
        lake, "20260110_115959", [envelope(entry(1), entry(2), entry(5, (1, 0)))]
    )
    faulty_paths = [
        write_landing_file(
            lake, "20260110_120000", [envelope(entry(1, (9, 9)), entry(3), entry(4))]
        ),
        write_landing_file(
            lake, "20260111_235959", [envelope(entry(2, kickoff=NEXT_DAY))]
        ),
    ]
    backfill(lake, leagues, RUN_TS)
    lake.silver.overwrite(lake.matches().where("match_id != 4"))
    quarantine = DayPartitionedTable(spark, str(tmp_path / "withdrawn"), "file_day")
    time_range = datetime(2026, 1, 10, 12), datetime(2026, 1, 11, 23, 59, 59)

    for call_number in stops:
        with stopping_at(StagedWrite, "publish", call_number):
            withdraw_files(lake, leagues, quarantine, *time_range)
    assert collect_sorted(withdraw_files(lake, leagues, quarantine, *time_range)) == [
        (1, "restored", valid_path, DAY, SERIE_A, "TIMED", None, None),
        (2, "restored", valid_path, DAY, SERIE_A, "TIMED", None, None),
        (3, "absent" if stops else "deleted", *[None] * 6),
        (4, "absent", *[None] * 6),
    ]
    assert withdraw_files(lake, leagues, quarantine, *time_range).isEmpty()
    silver = collect_sorted(lake.matches(), "match_id", "match_day", "score_home")
    assert silver == [(1, DAY, None), (2, DAY, None), (5, DAY, 1)]
    assert collect_sorted(lake.figures()) == [(SERIE_A, DAY, 3, 1, 0.33)]
    assert collect_sorted(lake.bronze.read(), "source_file") == [(valid_path,)]
    assert collect_sorted(quarantine.read(), "source_file") == [
        (path,) for path in faulty_paths
    ]
