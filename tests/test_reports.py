"""Test the league, team, referee and history reports against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from pitchlake.catalog import QUERIES
from pitchlake.sources.tables import Table
from tests.support.build import entry, bronze_row, match, update, write_snapshot
from tests.support.compare import collect_sorted

SERIE_A = "Brasileirão Série A"


def make_timestamp(day: int, hour: float = 19) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=day - 1, hours=hour)


def result(match_id: int, day: int, teams: str, score: tuple, **fields) -> dict:
    return match(match_id, score, make_timestamp(day), tuple(teams), **fields)


def make_referee(
    referee_id: int | None, name: str | None = "Ana", role: str = "REFEREE"
) -> dict:
    return {"id": referee_id, "name": name, "nationality": None, "type": role}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a report on four valid match results and three invalid ones."""
    matches = [
        result(1, 1, "AB", (2, 0)),
        result(2, 4, "CA", (1, 1)),
        result(3, 4, "AC", (0, 2)),
        result(4, 9, "BC", (0, 0)),
        result(5, 9, "AB", (9, 0), status="finished"),
        result(6, 9, "AA", (1, 0)),
        result(7, 9, "BA", (3, None)),
    ]
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("season"), silver_matches=matches
    )
    return lambda name, *columns: collect_sorted(
        QUERIES[name](spark, str(snapshot_dir)), *columns
    )


@pytest.fixture
def stored_by(spark, query, tmp_path):
    """Return a function that runs a report with a ``target`` and reads back the output table."""

    def run_and_read_target(name: str, **tables):
        query(name, target=str(tmp_path / "target"), **tables)
        return Table(spark, str(tmp_path / "target")).read()

    return run_and_read_target


class TestASmallSeason:
    """A wins, draws and loses; B loses and draws; C draws, wins and draws."""

    def test_positions_include_teams_that_did_not_play_that_day(self, report):
        columns = ["team", "day(match_day)", "played", "points", "position"]
        assert report("standings_progress", *columns) == [
            ("A", 1, 1, 3, 1),
            ("A", 4, 3, 4, 1),
            ("B", 1, 1, 0, 2),
            ("B", 9, 2, 1, 3),
            ("C", 4, 2, 4, 1),
            ("C", 9, 3, 5, 1),
        ]

    def test_form_excludes_current_match_and_breaks_ties_by_id(self, report):
        assert report("team_form") == [
            ("A", 1, "W", "", 0, None),
            ("A", 2, "D", "W", 3, 3),
            ("A", 3, "L", "WD", 4, 0),
            ("B", 1, "L", "", 0, None),
            ("B", 4, "D", "L", 0, 8),
            ("C", 2, "D", "", 0, None),
            ("C", 3, "W", "D", 1, 0),
            ("C", 4, "D", "DW", 4, 5),
        ]

    def test_streaks(self, report):
        assert report("team_streaks") == [
            ("A", 3, 1, 2, 1, make_timestamp(1), "L", 1),
            ("B", 2, 0, 1, 1, make_timestamp(9), "D", 1),
            ("C", 3, 1, 3, 0, make_timestamp(4), "D", 1),
        ]

    def test_head_to_head_aggregates_home_and_away_matches(self, report):
        assert report("head_to_head") == [
            ("A", "B", 1, 1, 0, 0, 2, 0, 1, date(2026, 1, 1)),
            ("A", "C", 2, 0, 1, 1, 1, 3, 3, date(2026, 1, 4)),
            ("B", "C", 1, 0, 0, 1, 0, 0, 4, date(2026, 1, 9)),
        ]

    def test_top_scoring_matches_break_ties_by_kickoff_then_id(self, report):
        top_matches = report("top_scoring_matches", "place", "match_id", "goals")
        assert top_matches == [(1, 1, 2), (2, 2, 2), (3, 3, 2)]


def test_rollup_distinguishes_null_league_from_grand_total(query):
    matches = [
        match(1, (2, 1)),
        match(2, kickoff=make_timestamp(32, 2)),
        match(3, (1, None), league_name=None),
    ]
    january = date(2026, 1, 1)
    serie_a_stats = (2, 3, 1.5, 1, 3.0)
    null_league_stats = (1, 1, 1.0, 0, None)
    assert collect_sorted(query("goals_rollup", silver_matches=matches)) == [
        ("all", None, None, None, 3, 4, 1.33, 1, 3.0),
        ("league", None, None, None, *null_league_stats),
        ("league", SERIE_A, None, None, *serie_a_stats),
        ("month", None, 2026, january, *null_league_stats),
        ("month", SERIE_A, 2026, january, *serie_a_stats),
        ("season", None, 2026, None, *null_league_stats),
        ("season", SERIE_A, 2026, None, *serie_a_stats),
    ]


def test_rolling_trend_lookback_is_exactly_27_days(query):
    matches = [
        match(1, (4, 0), make_timestamp(1)),
        match(2, (1, 0), make_timestamp(28)),
        match(3, kickoff=make_timestamp(29)),
    ]
    columns = [
        "day(match_day)",
        "window_matches",
        "window_avg_goals",
        "day(previous_day)",
    ]
    trend = collect_sorted(
        query("rolling_goal_trend", silver_matches=matches), *columns
    )
    assert trend == [(1, 1, 4.0, None), (28, 2, 2.5, 1), (29, 2, 0.5, 28)]


def test_kickoff_slots_use_local_time(query):
    hours = [8.99, 9, 15, 21, 21.01, 26]
    matches = [
        match(n, kickoff=make_timestamp(10, hour)) for n, hour in enumerate(hours)
    ]
    slots = query("kickoff_slots", silver_matches=matches)
    assert collect_sorted(slots) == [(SERIE_A, 6, 1, 1, 1, 3, 6, 2)]


def test_peak_concurrency_includes_overnight_matches_and_excludes_just_ended(query):
    matches = [
        match(n, kickoff=make_timestamp(11, hour)) for n, hour in enumerate([2, 3.5, 4])
    ]
    matches.append(match(9, kickoff=make_timestamp(11, 4), status="POSTPONED"))
    assert collect_sorted(query("peak_concurrent_matches", silver_matches=matches)) == [
        (SERIE_A, date(2026, 1, 10), 1, 1, make_timestamp(11, 2)),
        (SERIE_A, date(2026, 1, 11), 2, 2, make_timestamp(11, 3.5)),
    ]


def test_next_fixture_ignores_updates_received_after_as_of_time(query):
    updates = [
        update(1, 7, make_timestamp(1)),
        update(
            2, 7, make_timestamp(2), status="POSTPONED", received_at=make_timestamp(6)
        ),
        update(3, 8, make_timestamp(1), away_team="Açores"),
        update(4, 9, make_timestamp(1), utc_date="2026-01-05T19:00:00Z"),
    ]
    assert collect_sorted(
        query("team_next_fixture", match_updates=updates, moment=make_timestamp(5))
    ) == [
        ("Açores", 7, "Brisa", True, make_timestamp(10, 16), "BSA", 2),
        ("Brisa", 7, "Açores", False, make_timestamp(10, 16), "BSA", 1),
    ]


class TestClubs:
    """One club has three aliases: two normalize to the same name, and the third shares a crest."""

    MATCHES = [
        match(
            1,
            (1, 0),
            make_timestamp(1),
            ("São Luís", "Brisa"),
            logo_home="old.png",
            competition_code="CL",
        ),
        match(2, (2, 0), make_timestamp(2), (" SÃO  LUÍS", "Brisa"), logo_away=""),
        match(3, (1, 1), make_timestamp(3), ("Brisa", "Luisense"), logo_away="old.png"),
        match(
            4, kickoff=make_timestamp(4), teams=("São Luís", None), logo_home="new.png"
        ),
        match(5, kickoff=make_timestamp(5), teams=("Cais", "Cais"), logo_home=""),
    ]

    def test_team_directory_is_written_to_target(self, stored_by):
        directory = stored_by("team_directory", silver_matches=self.MATCHES)
        assert collect_sorted(directory.where("team IN ('Cais', 'São Luís')")) == [
            ("Cais", 2, date(2026, 1, 5), date(2026, 1, 5), 0, None, "BSA"),
            ("São Luís", 2, date(2026, 1, 1), date(2026, 1, 4), 2, "new.png", "BSA"),
        ]

    def test_networks_are_labeled_with_min_team_name(self, query):
        min_team = self.MATCHES[1]["home_team"]
        assert collect_sorted(query("team_networks", silver_matches=self.MATCHES)) == [
            (min_team, min_team, 4, 1),
            ("Brisa", min_team, 4, 3),
            ("Cais", "Cais", 1, 0),
            ("Luisense", min_team, 4, 1),
            ("São Luís", min_team, 4, 1),
        ]

    def test_aliases_are_written_to_target(self, stored_by):
        assert collect_sorted(
            stored_by("team_alias_resolution", silver_matches=self.MATCHES)
        ) == [
            (self.MATCHES[1]["home_team"], "São Luís", 3, 1),
            ("Brisa", "Brisa", 1, 3),
            ("Cais", "Cais", 1, 2),
            ("Luisense", "São Luís", 3, 1),
            ("São Luís", "São Luís", 3, 2),
        ]

    def test_standings_have_one_row_per_club(self, query):
        standings = query("club_standings", silver_matches=self.MATCHES)
        rows = collect_sorted(
            standings.where("competition_code = 'BSA'"), "position", "team", "points"
        )
        assert rows == [(1, "São Luís", 4), (2, "Brisa", 1)]


class TestReferees:
    def test_only_latest_referee_list_is_stored(self, stored_by):
        older = [
            entry(1, referees=[make_referee(5)]),
            entry(2, referees=[make_referee(5)]),
        ]
        newer = [entry(1, referees=[make_referee(6), None]), entry(2)]
        bronze = [
            bronze_row("20260110_200000", *newer, at=make_timestamp(10)),
            bronze_row("20260110_050000", *older),
        ]
        assert collect_sorted(
            stored_by("referee_assignments", bronze_history=bronze)
        ) == [
            (1, 1, "BSA", 6, "Ana", None, "REFEREE"),
            (1, 2, "BSA", None, None, None, None),
        ]

    def test_workload_deduplicates_referees_within_match(self, query):
        referees = [
            make_referee(5, "Bia", "VAR"),
            make_referee(5),
            make_referee(6, None, "ASSISTANT"),
        ]
        updates = [
            update(1, 1, make_timestamp(1), (3, 0), referees=referees),
            update(
                2,
                2,
                make_timestamp(1),
                (1, 1),
                referees=[make_referee(5)],
                competition_code="CL",
            ),
            update(
                3,
                3,
                make_timestamp(1),
                referees=[make_referee(5), make_referee(None)],
                competition_code=None,
            ),
        ]
        workload = collect_sorted(query("referee_workload", match_updates=updates))
        assert workload == [
            (5, "Ana", 3, 2, 2, 2.5, 0.5),
            (6, None, 1, 1, 0, None, None),
        ]

    def test_matches_two_hours_apart_do_not_overlap(self, query):
        kickoffs = ["10T23:00:00", "11T00:59:59.5", "11T01:00:00", "11T01:00:00"]
        updates = [
            update(
                n,
                n,
                make_timestamp(1),
                utc_date=f"2026-01-{kickoff}Z",
                referees=[make_referee(5)] * 2,
            )
            for n, kickoff in enumerate(kickoffs)
        ]
        updates[3]["status"] = "CANCELLED"
        bookings = query("referee_double_bookings", match_updates=updates)
        assert collect_sorted(bookings) == [(5, 0, 1, 7199), (5, 1, 2, 0)]


class TestHistory:
    """A match is rescheduled by a day, then gets a result and a correction at the same timestamp."""

    MOVED = {"utc_date": "2026-01-11T19:00:00Z"}
    FEED = [
        update(1, 1, make_timestamp(1)),
        update(1, 1, make_timestamp(1)),
        update(2, 1, make_timestamp(2), utc_date="2026-01-10T16:00:00-03:00"),
        update(3, 1, make_timestamp(3), **MOVED),
        update(4, 1, make_timestamp(12), (1, 0), **MOVED),
        update(5, 1, make_timestamp(12), (1, 1), **MOVED),
        update(6, None, make_timestamp(12)),
    ]

    def test_state_history_is_written_to_target(self, stored_by):
        assert collect_sorted(
            stored_by("match_state_history", match_updates=self.FEED)
        ) == [
            (
                1,
                1,
                make_timestamp(10),
                "TIMED",
                None,
                None,
                make_timestamp(1),
                make_timestamp(3),
                False,
                2,
            ),
            (
                1,
                2,
                make_timestamp(11),
                "TIMED",
                None,
                None,
                make_timestamp(3),
                make_timestamp(12),
                False,
                1,
            ),
            (
                1,
                3,
                make_timestamp(11),
                "FINISHED",
                1,
                0,
                make_timestamp(12),
                make_timestamp(12),
                False,
                1,
            ),
            (
                1,
                4,
                make_timestamp(11),
                "FINISHED",
                1,
                1,
                make_timestamp(12),
                None,
                True,
                1,
            ),
        ]

    def test_same_kickoff_with_different_utc_offset_is_not_a_reschedule(self, query):
        rescheduled = query("rescheduled_matches", match_updates=self.FEED)
        assert collect_sorted(rescheduled) == [
            (
                1,
                1,
                make_timestamp(3),
                make_timestamp(10),
                make_timestamp(11),
                86_400,
                True,
            )
        ]

    def test_correction_can_change_outcome(self, query):
        corrections = query("result_corrections", match_updates=self.FEED)
        assert collect_sorted(corrections) == [
            (5, 1, make_timestamp(12), 1, 0, 1, 1, True)
        ]

    def test_status_duration_is_measured_from_its_first_update(self, query):
        extra_updates = [
            update(7, 2, make_timestamp(1)),
            update(8, 2, make_timestamp(2), (0, 0)),
            update(9, 3, make_timestamp(1)),
        ]
        extra_updates += [
            update(10, 3, make_timestamp(1), status=None),
            update(11, 3, make_timestamp(1), status="timed"),
        ]
        assert collect_sorted(
            query("status_transitions", match_updates=self.FEED + extra_updates)
        ) == [
            ("TIMED", "FINISHED", 2, 2, 6 * 86_400, 6 * 86_400, 2 / 3),
            ("TIMED", "timed", 1, 1, 0, 0, 1 / 3),
        ]
