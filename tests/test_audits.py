"""Tests for the audit and preview queries, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from pitchlake.plans.queries import flatten_matches, silver_as_of
from pitchlake.quality.queries import layer_reconciliation, never_merged_matches
from tests.support.build import (
    DAY,
    RUN_TS,
    as_json,
    entry,
    envelope,
    file_path,
    bronze_row,
    match,
    response,
    update,
    write_snapshot,
)
from tests.support.compare import collect_sorted

SERIE_A = "Brasileirão Série A"
LEAGUES = [("BSA", SERIE_A), ("CL", "Champions League")]
NEXT_DAY = "2026-01-11T19:00:00Z"


def at(hours: float) -> datetime:
    return datetime(2026, 1, 10) + timedelta(hours=hours)


class TestBronze:
    def test_flatten_keeps_invalid_entries(self, spark, tmp_path):
        entries = [
            entry(1, (2, 0), "2018-12-10T02:30:00Z"),
            entry(2**31, kickoff="TBD"),
            None,
        ]
        write_snapshot(
            tmp_path, bronze_history=[bronze_row("copy", *entries), bronze_row("empty")]
        )
        columns = ["match_id", "match_time", "match_day", "home_team", "score_home"]
        assert collect_sorted(flatten_matches(spark, str(tmp_path)), *columns) == [
            (None, None, None, None, None),
            (None, None, None, "Açores", None),
            (1, "00:30", date(2018, 12, 10), "Açores", 2),
        ]

    def test_silver_as_of_includes_only_rows_ingested_by_cutoff(self, spark, tmp_path):
        morning = bronze_row("20260110_050000", entry(1), at=at(8))
        evening = bronze_row(
            "20260110_200000", entry(1, (1, 0)), entry(2), at=at(8.001)
        )
        write_snapshot(tmp_path, bronze_history=[morning, evening])
        as_of_df = silver_as_of(spark, str(tmp_path), at(8))
        assert collect_sorted(as_of_df, "match_id", "status") == [(1, "TIMED")]

    def test_reconciliation_assigns_each_expected_match_one_category(
        self, spark, tmp_path
    ):
        bronze = [
            bronze_row("20260110_200000", *map(entry, range(4))),
            bronze_row("20260112_050000"),
        ]
        silver = [match(1, kickoff=at(-5)), match(2, status=None), match(3), match(4)]
        write_snapshot(tmp_path, bronze_history=bronze, silver_matches=silver)
        daily_counts = collect_sorted(layer_reconciliation(spark, str(tmp_path)))
        assert daily_counts == [
            (DAY, 4, 1, 1, 1, 1, 1),
            (date(2026, 1, 12), 0, 0, 0, 0, 0, 0),
        ]

    def test_matches_listed_only_on_other_days_never_merge(self, spark, tmp_path):
        previous_day_row = bronze_row(
            "20260109_200000", entry(1), entry(2), entry(3, kickoff=NEXT_DAY)
        )
        write_snapshot(
            tmp_path,
            bronze_history=[previous_day_row, bronze_row("20260110_050000", entry(1))],
        )
        unmerged = collect_sorted(
            never_merged_matches(spark, str(tmp_path)), "match_id", "reason"
        )
        assert unmerged == [(2, "not_listed"), (3, "day_not_run")]

    def test_suggests_league_for_misspelled_competition_code(self, query):
        bronze = [
            bronze_row("a", entry(1), entry(None), code=" cl", at=at(1)),
            bronze_row("b", entry(1), entry(2), code=" cl", at=at(2)),
            bronze_row("b", code=None, matches=None),
            bronze_row("b", entry(3)),
        ]
        assert collect_sorted(
            query("unmapped_competitions", bronze_history=bronze, leagues=LEAGUES)
        ) == [
            (None, 1, 0, RUN_TS, RUN_TS, None),
            (" cl", 2, 2, at(1), at(2), "Champions League"),
        ]


class TestFeed:
    def test_latest_version_does_not_fill_nulls_from_older_versions(self, query):
        first = update(1, 2**40, at(1), (1, 0), received_at=at(9))
        feed = [
            first,
            first,
            update(2, 2**40, at(1), utc_date="TBD"),
            update(3, None, at(2)),
        ]
        latest = query("latest_match_version", match_updates=feed, leagues=LEAGUES)
        columns = ["update_id", "league_name", "utc_date", "score_home", "versions"]
        assert collect_sorted(latest, *columns) == [(2, SERIE_A, "TBD", None, 2)]

    def test_merge_preview_classifies_each_change(self, query):
        feed = [
            update(1, 1, at(1), logo_home="ignored.png"),
            update(2, 2, at(1), (1, None)),
            update(3, 3, at(1), utc_date=NEXT_DAY),
            update(4, 4, at(1)),
        ]
        silver = [match(match_id) for match_id in (1, 2, 3, 5)]
        preview = query(
            "merge_change_preview", match_updates=feed, silver_matches=silver
        )
        assert collect_sorted(preview) == [
            (1, "unchanged", "", DAY, DAY),
            (2, "update", "status,score_home", DAY, DAY),
            (3, "move", "match_timestamp_utc", DAY, date(2026, 1, 11)),
            (4, "insert", None, None, DAY),
        ]

    def test_season_rule_audit_counts_season_mismatches(self, query):
        seasons = enumerate([2025, 2025, 2025, 2026, None])
        feed = [
            update(n, n, at(1), competition_code="CL", season=season)
            for n, season in seasons
        ]
        audit = query("season_rule_audit", match_updates=feed)
        assert collect_sorted(audit) == [("CL", date(2026, 1, 1), 2025, 4, 1, 0.25)]

    def test_capture_timing_uses_first_result_per_match(self, query):
        feed = [
            update(n, n, at(hour), (1, 0))
            for n, hour in enumerate([23, 23.01, 26.99, 27])
        ]
        timing = query(
            "result_capture_timing", match_updates=[*feed, update(9, 0, at(40), (2, 0))]
        )
        assert collect_sorted(timing) == [("BSA", 4, 1, 2, 1)]

    def test_update_at_merge_timestamp_is_not_counted_as_newer(self, query):
        newer = update(3, 1, at(9) + timedelta(seconds=0.9), (1, 0))
        feed = [update(1, 1, at(8)), update(2, 1, at(8), status="PAUSED"), newer, newer]
        silver = [match(1), match(2)]
        staleness = query(
            "silver_staleness_asof", match_updates=feed, silver_matches=silver
        )
        assert collect_sorted(staleness) == [
            (1, "TIMED", 2, "PAUSED", 1, 3600),
            (2, "TIMED", None, None, 0, None),
        ]


class TestProvider:
    def test_extraction_health_assigns_each_response_one_category(self, query):
        # The malformed and edge-case bodies are synthetic.
        malformed = ['{"matches": 3}', "[]", '{"matches": [1]}],"x":[1']
        empty = ["{}", '{"matches": null}']
        non_empty = [
            '{"matches": [null, 1]}',
            '{"matches": [{"id": 1, "odds": 1, "odds": 2}]}',
        ]
        responses = [
            response(n, body=body)
            for n, body in enumerate([*malformed, *empty, *non_empty])
        ]
        responses += [response(20, http_status=None)] * 2
        responses += [response(21, entry(1), http_status=503), response(22, body=None)]
        health = query("extraction_health", api_responses=responses)
        assert collect_sorted(health) == [("BSA", DAY, 10, 1, 1, 4, 2, 2, 3, 0.6)]

    def test_run_15_minutes_late_counts_as_missed(self, query):
        responses = [
            response(1, run_ts=at(8.25)),
            response(2, run_ts=at(23), http_status=None),
        ]
        responses += [
            response(n, feed="other", run_ts=at(hour))
            for n, hour in [(3, 8), (4, 23.24)]
        ]
        assert collect_sorted(query("missed_runs", api_responses=responses)) == [
            ("main", at(8), "not_run", None),
            ("main", at(23), "all_failed", at(8.25)),
        ]


class TestLanding:
    def test_only_files_landing_after_local_midnight_are_late(self, query):
        on_time_body = as_json([envelope(entry(1), entry(2))])
        late_body = as_json([envelope(entry(1, (1, 0)), entry(2), entry(3))])
        files = [
            (file_path("20260110_050000"), at(26.99), on_time_body),
            (file_path("20260110_200000"), at(27), late_body),
        ]
        assert collect_sorted(query("late_landing_impact", landing_files=files)) == [
            (DAY, 2, 1, 1, 1)
        ]

    def test_schema_drift_reports_unknown_keys_without_their_nested_fields(self, query):
        drifted_entry = entry(1, odds={"home": 2}, homeTeam={"name": "A", "id": None})
        # The duplicate-key and truncated bodies are synthetic.
        duplicate_key_body = '[{"v": 1, "v": null, "matches": {"odds": 1, "odds": null}}, {"matches": "{}"}]'
        files = [
            ("a", at(1), as_json([envelope(drifted_entry, drifted_entry, Season=1)])),
            ("b", at(2), duplicate_key_body),
            ("c", at(3), '[{"cut": 1}'),
        ]
        assert collect_sorted(query("landing_schema_drift", landing_files=files)) == [
            ("Season", 1, 0, 1, at(1), at(1)),
            ("matches.homeTeam.id", 2, 2, 1, at(1), at(1)),
            ("matches.odds", 3, 1, 2, at(1), at(2)),
            ("v", 1, 1, 1, at(2), at(2)),
        ]


class TestSilver:
    def test_quality_profile_counts_each_issue(self, query):
        logos = {"logo_home": "a.png", "logo_away": "b.png"}
        matches = [
            match(1, kickoff=at(-16), **logos),
            match(2, kickoff=at(-16.01), teams=("", "Brisa"), **logos),
            match(3, (1, None), league_name=None),
            match(4, status="timed", **logos),
        ]
        profile = query("silver_quality_profile", silver_matches=matches)
        assert collect_sorted(profile) == [("BSA", 4, 1, 1, 1, 1, 1, 1, 1)]

    def test_drift_compares_with_stored_gold(self, query):
        matches = [
            match(1, (2, 1)),
            match(2, league_name=None),
            match(3, league_name="New"),
        ]
        gold = [(SERIE_A, DAY, 1, 3, 3.0)] * 2 + [(None, DAY, 2, None, None)]
        drift = query(
            "gold_silver_drift", silver_matches=matches, gold_daily_stats=gold
        )
        assert collect_sorted(drift) == [
            (DAY, None, 2, 0, 1, 0),
            (DAY, "New", 0, 0, 1, 0),
        ]

    def test_deduplication_keeps_record_with_result(self, query):
        duplicates = [match(1, (2, 1)), match(2, ingestion_ts=at(20))]
        gold = query("duplicate_fixture_removal", silver_matches=duplicates)
        assert collect_sorted(gold) == [(SERIE_A, DAY, 1, 3, 3.0)]
        audit = query("duplicate_fixtures", silver_matches=duplicates)
        assert collect_sorted(audit, "kept_match_id") == [(2,), (2,)]

    def test_refetch_plan_covers_all_overdue_matches_without_results(self, query):
        def make_match_on_day(day: int, *score, **fields) -> dict:
            return match(day, *score, kickoff=datetime(2026, 1, day, 19), **fields)

        matches = [
            make_match_on_day(1),
            make_match_on_day(2, (1, None)),
            make_match_on_day(3, (1, 0)),
            make_match_on_day(4, status=None),
            make_match_on_day(5, status="CANCELLED"),
            make_match_on_day(6, season=None, competition_code="CL"),
            make_match_on_day(7, competition_code="ZZ"),
            make_match_on_day(9),
        ]
        plan = query("result_refetch_plan", silver_matches=matches, leagues=LEAGUES)
        columns = [
            "competition_code",
            "season",
            "day(date_from)",
            "day(date_to)",
            "open_matches",
        ]
        expected = [
            ("BSA", 2026, 1, 2, 2),
            ("BSA", 2026, 4, 4, 1),
            ("CL", 2025, 6, 6, 1),
        ]
        assert collect_sorted(plan, *columns) == expected
