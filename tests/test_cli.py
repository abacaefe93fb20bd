"""End-to-end tests that invoke the CLI as a scheduler would."""

import json
import re
from datetime import datetime

import pytest
from pitchlake.cli import main
from pitchlake.sources.lake import Lake
from tests.support.build import entry, make_feed_df, response, update, write_snapshot
from tests.support.compare import collect_sorted


@pytest.fixture
def pitchlake(spark, capsys):
    def run_cli(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_daily_pipeline_and_maintenance_commands_end_to_end(spark, pitchlake, tmp_path):
    write_snapshot(
        tmp_path,
        api_responses=[response(1, entry(1, (2, 1)), entry(2))],
        match_updates=[update(1, 2, datetime(2026, 1, 11, 3), (0, 1))],
    )
    lake = tmp_path / "lake"
    run_ts_args = ("--run-ts", "2026-01-10T23:30-03:00")

    assert json.loads(pitchlake("run-day", lake, *run_ts_args))["status"] == "no_input"
    landing_output = pitchlake(
        "land-responses", lake, tmp_path / "api_responses.parquet"
    )
    assert json.loads(landing_output) == {"files": 1, "envelopes": 1, "skipped": {}}
    assert (
        json.loads(pitchlake("run-day", lake, *run_ts_args))["silver"]["inserted"] == 2
    )
    assert (
        pitchlake("page", lake, *run_ts_args).splitlines()[-1]
        == "3 goals, 1.50 per match"
    )

    merge_report = json.loads(
        pitchlake("merge-feed", lake, tmp_path / "match_updates.parquet")
    )
    assert merge_report["merged"] == {"inserted": 0, "updated": 1, "outdated": 0}
    for layer in ("bronze", "silver", "gold"):
        pitchlake("compact", lake, layer)
    pitchlake("recompute-gold", lake, "--first-day", "2026-01-10")
    assert json.loads(pitchlake("dedupe-bronze", lake)) == {"removed": 0}
    assert json.loads(pitchlake("repair-results", lake)) == {"repaired": 0}
    assert json.loads(pitchlake("refresh-leagues", lake)) == {"renamed": 0}

    pitchlake("query", "league_standings", lake, "--output", tmp_path / "table")
    standings = spark.read.parquet(str(tmp_path / "table"))
    assert collect_sorted(standings, "team", "points") == [("Açores", 3), ("Brisa", 3)]
    assert json.loads(pitchlake("dedupe-fixtures", lake)) == {"removed": 1}


def test_builds_lake_from_change_feed(spark, pitchlake, tmp_path):
    feed_path = tmp_path / "feed"
    lake_path = tmp_path / "lake"
    result_update = update(1, 1, datetime(2026, 1, 10, 21), (1, 0), venue="Arena")
    make_feed_df(spark, [result_update]).write.parquet(str(feed_path))
    lake = Lake.at(spark, str(lake_path))

    landing_output = pitchlake(
        "land-window", lake_path, feed_path, "--run-ts", "2026-01-10T23:00"
    )
    assert json.loads(landing_output) == {"files": 1}
    for command in ("load-bronze", "ingest", "rebuild-silver"):
        pitchlake(command, lake_path)
    pitchlake("merge-venues", lake_path, feed_path)
    pitchlake("restate-league", lake_path, feed_path, "BSA", "2026-01-01")
    assert lake.bronze.read().count() == 1
    assert collect_sorted(lake.matches(), "match_id", "venue") == [(1, "Arena")]
    assert collect_sorted(lake.figures(), "total_goals") == [(1,)]

    pitchlake("follow", lake_path, "score-alerts", feed_path)
    alerts = spark.read.parquet(f"{lake_path}/streams/score-alerts/alerts")
    assert collect_sorted(alerts, "kind") == [("goal",)]


@pytest.mark.parametrize(
    "arguments",
    ["", "query unknown lake", "run-day lake --day today", "compact lake platinum"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_ingest_reuses_checkpoint_created_with_files_per_batch(pitchlake, tmp_path):
    pitchlake("ingest", tmp_path, "--files-per-batch", 2)
    pitchlake("ingest", tmp_path)
    assert [path.name for path in (tmp_path / "streams/ingest").iterdir()] == [
        "checkpoint"
    ]
