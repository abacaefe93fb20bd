"""Tests for the daily job, backfill and end-to-end pipeline, using synthetic landing files."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader

from pitchlake.operators.merge import MergeCounts
from pitchlake.plans.medallion import RunReport, backfill, run_day, run_from_responses
from pitchlake.schemas import SILVER_COLUMNS
from pitchlake.sources.filesystem import Folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable
from tests.support.build import (
    DAY,
    RUN_TS,
    as_json,
    entry,
    envelope,
    write_landing_file,
    match,
    to_local_path,
    response,
    make_responses_df,
)
from tests.support.compare import collect_sorted
from tests.support.scenarios import land_three_days, collect_layers
from tests.support.stops import stopping_at

SERIE_A = "Brasileirão Série A"


def test_match_is_written_to_all_three_layers(lake, leagues):
    path = write_landing_file(
        lake, "20260110_200000", [envelope(entry(1, (2, 1), venue="dropped"))]
    )
    assert run_day(lake, leagues, DAY, RUN_TS) == RunReport(
        "ok", 1, silver=MergeCounts(1)
    )

    lineage = collect_sorted(
        lake.bronze.read(), "source_file", "ingestion_ts", "matches.id"
    )
    assert lineage == [(path, RUN_TS, [1])]
    expected = match(
        1, (2, 1), logo_home="acores.png", logo_away="", ingestion_ts=RUN_TS
    )
    assert lake.matches().select(*SILVER_COLUMNS).first().asDict() == expected
    assert collect_sorted(lake.figures()) == [(SERIE_A, DAY, 1, 3, 3.0)]


def test_deduplication_prefers_latest_timestamp_then_greatest_path_then_last_entry(
    lake, leagues
):
    write_landing_file(lake, "20260110_050000", [envelope(entry(1, (9, 9)))], feed="z")
    write_landing_file(
        lake,
        "20260110_200000",
        [envelope(entry(1, (1, 0)), entry(2, (9, 9)))],
        feed="a",
    )
    last_envelope = envelope(entry(3, (3, 0)), entry(2), entry(2, (2, 0)))
    write_landing_file(
        lake,
        "20260110_200000",
        [envelope(entry(3, (9, 9)), code="CL"), last_envelope],
        feed="b",
    )
    run_day(lake, leagues, DAY, RUN_TS)
    assert collect_sorted(lake.matches(), "match_id", "score_home") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_keeps_only_local_day_matches_from_same_day_files(lake, leagues):
    kickoffs = ["10T02:59:59", "10T03:00:00", "11T02:59:59", "11T03:00:00"]
    entries = [entry(n, kickoff=f"2026-01-{time}Z") for n, time in enumerate(kickoffs)]
    write_landing_file(lake, "20260110_050000", [envelope(*entries)])
    write_landing_file(lake, "20260109_200000", [envelope(entry(9))])
    run_day(lake, leagues, DAY, RUN_TS)
    assert collect_sorted(lake.matches(), "match_id", "match_time") == [
        (1, "00:00"),
        (2, "23:59"),
    ]
    assert lake.bronze.days() == [str(DAY)]


def test_gold_includes_unplayed_matches_in_mean_and_groups_unknown_codes(lake, leagues):
    known = envelope(entry(1, (3, 1)), entry(2), entry(3, (1, None)))
    unknown = [envelope(entry(4), code="ZZ"), envelope(entry(5), code=None)]
    write_landing_file(lake, "20260110_200000", [known, *unknown])
    run_day(lake, leagues, DAY, RUN_TS)
    assert collect_sorted(lake.figures()) == [
        (None, DAY, 2, 0, 0.0),
        (SERIE_A, DAY, 3, 5, 1.67),
    ]


def test_invalid_files_and_entries_are_reported_without_failing_run(lake, leagues):
    # The truncated body and invalid entries are synthetic.
    truncated_body = as_json([envelope(entry(8)), envelope(entry(9))])[:-40]
    invalid = [entry(None), entry(2**31), None, entry(2, kickoff="TBD")]
    write_landing_file(
        lake,
        "20260110_050000",
        [envelope(entry(1), *invalid), envelope(matches=None, code="CL")],
    )
    write_landing_file(lake, "20260110_060000", truncated_body)
    write_landing_file(lake, "20260110_070000", " \n")
    write_landing_file(lake, "20260110_990000", [envelope(entry(7))])

    assert run_day(lake, leagues, DAY, RUN_TS) == RunReport(
        "ok", 3, 1, 3, MergeCounts(1)
    )
    bronze_rows = collect_sorted(lake.bronze.read(), "competition_code", "corrupt_body")
    assert bronze_rows == [(None, truncated_body), ("BSA", None), ("CL", None)]
    assert collect_sorted(lake.matches(), "match_id") == [(1,)]


def test_day_without_files_succeeds_and_writes_nothing(lake, leagues):
    assert run_day(lake, leagues, DAY, RUN_TS) == RunReport("no_input")
    write_landing_file(lake, "20260109_200000", [envelope(entry(1))])
    assert run_day(lake, leagues, DAY, RUN_TS) == RunReport("no_input")
    assert [
        path.name for path in to_local_path(lake.landing.folder).parent.iterdir()
    ] == ["landing"]


@pytest.mark.parametrize("failing", [(Folder, "children"), (DataFrameReader, "load")])
def test_read_errors_other_than_missing_input_propagate(lake, leagues, failing):
    write_landing_file(lake, "20260110_050000", [envelope(entry(1))])
    with stopping_at(*failing):
        run_day(lake, leagues, DAY, RUN_TS)


@pytest.mark.parametrize("body", ["[]", ""])
def test_rerun_with_empty_input_clears_gold_partition_but_keeps_silver(
    lake, leagues, body
):
    write_landing_file(
        lake, "20260109_050000", [envelope(entry(1, kickoff="2026-01-09T19:00:00Z"))]
    )
    write_landing_file(lake, "20260110_050000", [envelope(entry(2))])
    backfill(lake, leagues, RUN_TS)
    write_landing_file(lake, "20260110_050000", body)
    assert run_day(lake, leagues, DAY, RUN_TS).status == "ok"
    assert (lake.gold.days(), lake.matches().count()) == (["2026-01-09"], 2)


def test_backfill_equals_sequential_daily_runs(spark, lake, leagues, tmp_path):
    days = land_three_days(lake)
    backfill(lake, leagues, RUN_TS)
    daily_lake = Lake.at(
        spark, str(tmp_path / "daily"), landing=lake.landing.folder.path
    )
    for day in days:
        run_day(daily_lake, leagues, day, RUN_TS)

    assert collect_layers(lake) == collect_layers(daily_lake)
    assert collect_sorted(lake.matches().where("match_id = 1"), "match_day") == [
        (days[-1],)
    ]
    assert collect_sorted(lake.figures(), "sum(total_matches)") == [
        (lake.matches().count() + 1,)
    ]


def test_backfill_respects_date_range(lake, leagues):
    middle_day = land_three_days(lake)[1]
    backfill(lake, leagues, RUN_TS, middle_day, middle_day)
    assert (
        lake.bronze.days()
        == lake.silver.days()
        == lake.gold.days()
        == [str(middle_day)]
    )


def test_reruns_after_failures_between_layers_are_idempotent(
    spark, lake, leagues, tmp_path
):
    land_three_days(lake)
    run_day(lake, leagues, DAY, RUN_TS)
    retried_lake = Lake.at(
        spark, str(tmp_path / "troubled"), landing=lake.landing.folder.path
    )
    for failure_point in [("append",), ("replace_files", 2), ("stage_days",)]:
        with stopping_at(DayPartitionedTable, *failure_point):
            run_day(retried_lake, leagues, DAY, RUN_TS)
    for _ in range(2):
        run_day(retried_lake, leagues, DAY, RUN_TS)
        assert collect_layers(retried_lake) == collect_layers(lake)


def test_end_to_end_run_tolerates_response_with_type_mismatch(spark, lake, leagues):
    responses = [
        response(1, entry(1)),
        response(2, entry(1, (2, 2)), run_ts=datetime(2026, 1, 10, 23)),
        response(
            3, entry("two"), competition_code="CL", run_ts=datetime(2026, 1, 10, 23)
        ),
    ]
    with stopping_at(DayPartitionedTable, "stage_days"):
        run_from_responses(lake, make_responses_df(spark, responses), leagues, RUN_TS)
    run_from_responses(lake, make_responses_df(spark, responses), leagues, RUN_TS)
    assert collect_sorted(lake.figures()) == [(SERIE_A, DAY, 1, 4, 4.0)]
    assert lake.bronze.read().count() == 2
