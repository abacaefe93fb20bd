import json
from datetime import date, datetime

import pytest

from pitchlake import schemas
from pitchlake.plans import dashboard, queries
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.sources.snapshot import Snapshot
from tests.support.build import DAY, make_df, match, make_silver_df
from tests.support.compare import collect_sorted


@pytest.fixture
def matches(spark):
    rows = [
        match(1, (3, 2), league_name="Série A", logo_home="acores.png", logo_away=""),
        match(
            2,
            kickoff=datetime(2026, 1, 10, 15),
            teams=("Cais", None),
            league_name="Série A",
        ),
        match(3, (1, 0), league_name="Taça"),
        match(4, league_name=None),
        match(5, kickoff=datetime(2026, 1, 9, 19)),
    ]
    return make_silver_df(spark, rows)


@pytest.fixture
def served(lake, matches):
    lake.silver.overwrite(matches)
    lake.gold.overwrite(compute_daily_stats(matches))
    return lake


def test_cards_fall_back_to_team_names_and_zero_scores(served):
    assert collect_sorted(dashboard.build_day_page(served, DAY, "Série A")) == [
        ("Série A", 1, "16:00", "acores.png", "Brisa", 3, 2, 5, "2.50"),
        ("Série A", 2, "12:00", "Cais", None, 0, 0, 5, "2.50"),
    ]


def test_page_prunes_partitions_and_excludes_null_league(served):
    page = dashboard.build_day_page(served, DAY)
    assert collect_sorted(page, "match_id") == [(1,), (2,), (3,)]
    assert all(f"match_day={DAY}" in path for path in page.inputFiles())


def test_page_is_empty_until_silver_and_gold_exist(lake, matches):
    assert dashboard.build_day_page(lake, DAY).isEmpty()
    lake.silver.overwrite(matches)
    assert dashboard.build_day_page(lake, DAY).isEmpty()


def test_missing_match_time_column_shows_placeholder(served, matches):
    served.silver.overwrite(matches.drop("match_time"))
    assert collect_sorted(
        dashboard.build_day_page(served, DAY, "Taça"), "match_time"
    ) == [("--:--",)]


def test_rendered_page_defaults_to_first_league(served):
    assert list(dashboard.render_page_lines(served, DAY)) == [
        "Série A, 2026-01-10",
        "12:00 Cais 0 X 0 ?",
        "16:00 acores.png 3 X 2 Brisa",
        "5 goals, 2.50 per match",
    ]
    assert list(dashboard.render_page_lines(served, date(2026, 1, 11))) == [
        "No matches on 2026-01-11."
    ]


def test_exports_pages_as_utf8_json_partitioned_by_day(matches, tmp_path):
    dashboard.export_pages(matches, str(tmp_path))
    [exported_file] = (tmp_path / f"match_day={DAY}").glob("*.json")
    [line] = [
        line
        for line in exported_file.read_text("utf-8").splitlines()
        if "Série A" in line
    ]
    assert json.loads(line)["cards"] == "12:00 Cais 0 X 0 ?\n16:00 Açores 3 X 2 Brisa"


def test_lake_queries_read_stored_gold(spark, served, tmp_path):
    gold_rows = [
        ("Série A", DAY, 9, 7, 0.78),
        ("Série A", DAY, 9, 7, 0.78),
        (None, DAY, 1, 1, 1.0),
    ]
    served.gold.overwrite(make_df(spark, schemas.GOLD, gold_rows))
    lake_path = str(tmp_path / "lake")
    assert collect_sorted(queries.dashboard_day_overview(spark, lake_path, DAY)) == [
        (None, 3, 1, False, None, None),
        ("Série A", 1, 2, True, 7, "0.78"),
        ("Taça", 2, 1, False, None, None),
    ]
    page = queries.dashboard_day_page(spark, lake_path, DAY, "Série A")
    assert collect_sorted(page, "total_goals") == [(7,), (7,)]


def test_league_selector_reads_only_requested_partition(spark, lake, matches, tmp_path):
    lake.silver.overwrite(matches)
    lake_path = str(tmp_path / "lake")
    [path] = Snapshot(spark, lake_path).silver_on(DAY).inputFiles()
    assert f"match_day={DAY}" in path
    assert queries.dashboard_league_selector(spark, lake_path, DAY).count() == 3
    assert queries.dashboard_day_overview(spark, lake_path, DAY).isEmpty()
