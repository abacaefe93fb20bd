"""Test physical plan properties that matter at scale but are not visible in small results."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from pitchlake.catalog import QUERIES
from pitchlake.session import (
    materialize,
    new_workspace_path,
    with_default_settings,
    get_shared_folder,
)
from pitchlake.sources.tables import empty_dataframe
from tests.support.scenarios import land_three_days


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, str(sample_tables / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_lines(plan: str, label: str) -> str:
    return "\n".join(re.findall(rf"^{label}: .*", plan, re.MULTILINE))


def test_superseded_updates_are_dropped_before_the_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("latest_match_version")


@pytest.mark.parametrize(
    "name", ["layer_reconciliation", "unmapped_competitions", "head_to_head"]
)
def test_unused_crest_and_referee_columns_are_pruned(plan_of, name):
    read_schema = extract_plan_lines(plan_of(name), "ReadSchema")
    assert read_schema and not re.search("crest|logo|referees", read_schema)


def test_time_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(received_at" in extract_plan_lines(
        plan_of("team_next_fixture"), "PushedFilters"
    )


@pytest.mark.parametrize("name", ["team_form", "team_streaks", "rescheduled_matches"])
def test_windowed_reports_shuffle_once(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name", ["missed_runs", "referee_double_bookings", "standings_progress"]
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_join_with_empty_dataframe_is_optimized_away(spark, capsys):
    empty_dataframe(spark, "id bigint").join(spark.range(10), "id", "anti").explain()
    assert "Join" not in capsys.readouterr().out


def test_league_lookup_above_threshold_is_not_broadcast(spark, plan_of):
    with with_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" not in plan_of("latest_match_version")


def test_date_range_prunes_input_files(spark, lake, tmp_path):
    land_three_days(lake)
    middle_day = date(2026, 1, 11)
    ledger = QUERIES["daily_run_ledger"](
        spark, str(tmp_path / "lake"), middle_day, middle_day
    )
    for df in (lake.landing.read_between(middle_day, middle_day), ledger):
        assert ["_20260111_" in path for path in df.inputFiles()] == [True, True]


def test_intermediate_data_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(1))
    assert new_workspace_path(spark).startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
