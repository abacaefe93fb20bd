"""Tests for landing API responses and for reading and writing the landing zone."""

import json
from datetime import date, datetime

from pitchlake.plans.extraction import (
    ExtractionReport,
    land_responses,
    land_window,
    extract_landed_matches,
    plan_requests,
)
from tests.support.build import (
    DAY,
    entry,
    envelope,
    make_feed_df,
    make_df,
    write_landing_file,
    to_local_path,
    response,
    make_responses_df,
    update,
)
from tests.support.compare import collect_sorted

MORNING_FILE = "raw/main/matches_data_20260110_050000.json"
EVENING = datetime(2026, 1, 10, 23)


def read_landed_files(lake) -> dict[str, str]:
    root = to_local_path(lake.landing.folder)
    files = [path for path in root.rglob("*") if path.is_file()]
    return {
        str(path.relative_to(root)): path.read_text(encoding="utf-8") for path in files
    }


def test_run_lands_as_one_json_array_with_matches_unchanged(spark, lake, leagues):
    matches = [
        entry(2, odds={"home": 1.5}, note="⚽🏆"),
        None,
        entry(2),
        {"id": "not a number"},
    ]
    responses = [response(1, *matches), response(2, entry(3), competition_code="CL")]
    land_responses(make_responses_df(spark, responses), leagues, lake.landing)

    [(path, text)] = read_landed_files(lake).items()
    assert path == MORNING_FILE
    assert json.loads(text) == [
        envelope(*matches),
        envelope(entry(3), code="CL", season=2025),
    ]
    assert "Açores" in text and "⚽🏆" in text


def test_landing_preserves_numeric_literals_and_duplicate_keys(spark, lake, leagues):
    # This edge-case match is synthetic.
    match_json = (
        '{"id":1,"odds":0.12345678901234567890123,"odds":1e400,"note":"🏆\\\\uD83C"}'
    )
    api_response = response(1, body=f'{{"matches": [{match_json}]}}')
    land_responses(make_responses_df(spark, [api_response]), leagues, lake.landing)
    assert match_json in read_landed_files(lake)[MORNING_FILE]
    assert collect_sorted(extract_landed_matches(lake.landing.read()), "match_id") == [
        (1,)
    ]


def test_unusable_responses_are_reported_without_failing_run(spark, lake, leagues):
    # The malformed bodies are synthetic.
    responses = [
        response(1, entry(1)),
        response(2, entry(2)),
        response(2, entry(2)),
        response(3, entry(3), http_status=500),
        response(4, http_status=None, body=None),
        response(5, body='{"matches": [{"id": 5}'),
        response(6, body="<html>busy</html>"),
        response(7, entry(7), competition_code="ZZ"),
        response(8, feed="idle"),
    ]
    report = land_responses(make_responses_df(spark, responses), leagues, lake.landing)

    skip_reasons = [
        "superseded",
        "http_error",
        "connection_error",
        "untracked",
        "empty_answer",
    ]
    assert report == ExtractionReport(
        1, 1, {**dict.fromkeys(skip_reasons, 1), "bad_body": 2}
    )
    first_run_files = read_landed_files(lake)
    assert {path: json.loads(text) for path, text in first_run_files.items()} == {
        MORNING_FILE: [envelope(entry(2))]
    }
    land_responses(make_responses_df(spark, responses[::-1]), leagues, lake.landing)
    assert read_landed_files(lake) == first_run_files


def test_each_request_covers_two_utc_days_of_one_season(leagues):
    window = (DAY, date(2026, 1, 11))
    expected = [("2152", 2026, *window), ("BSA", 2026, *window), ("CL", 2025, *window)]
    assert collect_sorted(plan_requests(leagues, EVENING)) == expected


def test_window_reflects_feed_as_of_run_timestamp(spark, lake, leagues):
    earlier = datetime(2026, 1, 9)
    feed = [
        update(1, 2, earlier, utc_date="2026-01-11T23:59:59Z"),
        update(2, 1, EVENING, (1, 0)),
        update(3, 1, datetime(2026, 1, 11), (2, 0)),
        update(4, 3, earlier, utc_date="2026-01-12T00:00:00Z"),
        update(5, 4, earlier, season=2025),
        update(6, 5, earlier, competition_code="ZZ"),
    ]
    assert land_window(make_feed_df(spark, feed), leagues, lake.landing, EVENING) == 1

    [(path, text)] = read_landed_files(lake).items()
    [landed_envelope] = json.loads(text)
    assert path.endswith("/matches_data_20260110_200000.json")
    home_scores = [
        (match["id"], match["score"]["fullTime"]["home"])
        for match in landed_envelope["matches"]
    ]
    assert home_scores == [(1, 1), (2, None)]


def test_empty_window_writes_no_files(spark, lake, leagues):
    assert land_window(make_feed_df(spark, []), leagues, lake.landing, EVENING) == 0
    assert not lake.landing.folder.exists()


def test_special_paths_round_trip_and_stay_inside_landing_zone(spark, lake):
    paths = [
        "../out",
        "/root",
        "raw/_a/.b",
        "raw/a:b/c",
        "raw/%2E %41/é",
        "raw/[a]*{b}/c?",
    ]
    files = sorted((path, f"körper of {path}") for path in paths)
    assert (
        lake.landing.write_bodies(
            make_df(spark, "file_path string, body string", files)
        )
        == 6
    )
    assert len(read_landed_files(lake)) == 6
    assert collect_sorted(lake.landing.read_everything(), "file_path", "body") == files


def test_filters_files_by_filename_date(lake):
    first, second, _ = (
        write_landing_file(lake, f"202601{day}_050000", [])
        for day in ("09", "10", "11")
    )
    assert collect_sorted(lake.landing.read(DAY), "file_path") == [(second,)]
    assert collect_sorted(lake.landing.read_between(date.min, DAY), "file_path") == [
        (first,),
        (second,),
    ]


def test_daily_read_finds_nested_files_without_indexing_other_days(lake):
    bodies = {"a b%20": "", "b/[c]*": "[]"}
    expected = [
        (write_landing_file(lake, "20260110_050000", body, feed), body)
        for feed, body in bodies.items()
    ]
    write_landing_file(lake, "20260109_050000", [])
    write_landing_file(lake, "20260110_050000", [], feed=".hidden")
    files = lake.landing.read(DAY)
    assert collect_sorted(files, "file_path", "body") == expected
    assert len(files.inputFiles()) == 2
