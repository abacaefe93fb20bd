"""Test data quality audit output and the accuracy of approximate aggregations."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pitchlake import schemas
from pitchlake.plans.queries import rejected_matches
from pitchlake.quality import queries, sketches
from pitchlake.quality.landing import audit_files, detect_schema_drift
from pitchlake.sources.tables import Table
from tests.support.build import (
    DAY,
    RUN_TS,
    as_json,
    entry,
    envelope,
    file_path,
    make_df,
    write_landing_file,
    bronze_row,
    write_snapshot,
)
from tests.support.compare import collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def snapshot(request, sample_tables, awkward_snapshot):
    return sample_tables / "sf0.01" if request.param == "sample" else awkward_snapshot


def test_invalid_files_are_quarantined_with_body(spark, tmp_path):
    # The HTML error page is synthetic test data.
    valid_body = as_json([envelope(entry(1))])
    bodies = {
        "050000": valid_body,
        "060000": "<html>",
        "070000": "",
        "copy": valid_body,
    }
    files = [
        (file_path(f"20260110_{suffix}"), RUN_TS, body)
        for suffix, body in bodies.items()
    ]
    quarantine = Table(spark, str(tmp_path))
    audit_files(make_df(spark, schemas.LANDING_FILES, files), quarantine)
    expected = [("bad_name", valid_body), ("blank", ""), ("malformed", "<html>")]
    assert collect_sorted(quarantine.read(), "verdict", "body") == expected


def test_rejected_entries_are_quarantined_with_full_payload(spark, tmp_path):
    row = bronze_row(
        "20260110_050000", entry(1), entry(None, (2, 1)), entry(3, (0, 4), "TBD")
    )
    write_snapshot(tmp_path, bronze_history=[row, row])
    rejected_matches(spark, str(tmp_path), target=str(tmp_path / "quarantine"))
    quarantined_df = Table(spark, str(tmp_path / "quarantine")).read()
    assert collect_sorted(quarantined_df, "reason", "entry.score.fullTime.away") == [
        ("bad_date", 4),
        ("null_id", 1),
    ]


def test_ledger_allows_missing_input_but_raises_on_corrupt_input(spark, tmp_path):
    ledger = queries.daily_run_ledger(spark, str(tmp_path), DAY, DAY)
    assert collect_sorted(ledger, "status", "files") == [("no_input", 0)]
    # The corrupt export is synthetic test data.
    (tmp_path / "landing_files.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        queries.daily_run_ledger(spark, str(tmp_path), DAY, DAY).collect()


def test_zero_byte_file_is_blank_and_counts_as_input(spark, lake, tmp_path):
    path = write_landing_file(lake, "20260110_050000", "")
    lake_dir = str(tmp_path / "lake")
    audit = queries.landing_file_audit(spark, lake_dir)
    assert collect_sorted(audit, "file_path", "verdict", "body_bytes") == [
        (path, "blank", 0)
    ]
    assert collect_sorted(
        queries.daily_run_ledger(spark, lake_dir, DAY, DAY), "status"
    ) == [("ok",)]


def test_detects_schema_drift_in_array_exceeding_variant_size_limit(spark):
    entries_expr = (
        """repeat('{"odds": "' || repeat('x', int(id) + 1000000) || '"},', 140)"""
    )
    body_expr = f"""'[{{"matches": [' || {entries_expr} || 'null]}}]' AS body"""
    files_df = spark.range(1).selectExpr(
        "'big' AS file_path", "localtimestamp() AS landed_at", body_expr
    )
    assert collect_sorted(
        detect_schema_drift(files_df), "field_path", "occurrences"
    ) == [("matches.odds", 140)]


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, snapshot, tmp_path
):
    groups = defaultdict(list)
    bronze = pd.read_parquet(snapshot / "bronze_history.parquet")
    for row in bronze.dropna(subset="matches").itertuples():
        code = row.competition_code
        month = row.ingestion_ts.date().replace(day=1)
        for record in row.matches:
            for group in [
                ("month", code, month),
                ("competition", code, None),
                ("all", None, None),
            ]:
                groups[group].append(record or {})

    estimates = collect_sorted(
        queries.approx_distinct_coverage(spark, str(snapshot), str(tmp_path))
    )
    assert {row[:3] for row in estimates} == set(groups)
    for *group, entry_count, match_count, team_count in estimates:
        record = groups[tuple(group)]
        teams = [
            match.get(side) or {}
            for match in record
            for side in ("homeTeam", "awayTeam")
        ]
        assert entry_count == len(record)
        assert match_count == pytest.approx(
            len({match.get("id") for match in record} - {None}), 0.05, 2
        )
        assert team_count == pytest.approx(
            len({team.get("name") for team in teams} - {None}), 0.05, 2
        )
    assert collect_sorted(
        sketches.estimate_coverage(Table(spark, str(tmp_path)).read()), "entries"
    ) == sorted((row[3],) for row in estimates)


def test_approx_delay_quantiles_are_within_rank_tolerance(spark, snapshot):
    updates = pd.read_parquet(snapshot / "match_updates.parquet").drop_duplicates(
        "update_id"
    )
    delays = defaultdict(list)
    for row in updates.itertuples():
        delays[row.competition_code].append(
            (row.received_at - row.updated_at).total_seconds()
        )

    estimates = queries.approx_delay_quantiles(spark, str(snapshot)).collect()
    assert len(estimates) == len(delays)
    for code, count, *quantiles, max_delay in estimates:
        sorted_delays = sorted(delays[code])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert estimate in sorted_delays[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_are_all_found_and_counted_exactly(spark, snapshot):
    updates = pd.read_parquet(snapshot / "match_updates.parquet")
    expected = [
        (column, value, count, len(updates))
        for column in ("competition_code", "home_team", "away_team")
        for value, count in Counter(updates[column].dropna()).items()
        if count >= 0.002 * len(updates)
    ]
    assert collect_sorted(queries.approx_heavy_hitters(spark, str(snapshot))) == sorted(
        expected
    )
