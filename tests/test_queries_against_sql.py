"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from pitchlake import crosscheck
from pitchlake.catalog import QUERIES
from tests.support.build import write_snapshot
from tests.support.compare import assert_same_table, run_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if crosscheck.has_sql(name)]

SKEW_AWARE_QUERIES = [
    "match_state_history",
    "rescheduled_matches",
    "result_corrections",
    "status_transitions",
    "stream_score_alerts",
    "team_alias_resolution",
    "team_form",
    "team_networks",
    "team_streaks",
]

TIMEZONE_SENSITIVE_QUERIES = [
    "extract_responses_to_landing",
    "flatten_matches",
    "kickoff_slots",
    "missed_runs",
    "referee_double_bookings",
    "silver_staleness_asof",
]


def check(spark, name, data_dir):
    expected = run_sql(crosscheck.render_sql(name), data_dir)
    assert_same_table(QUERIES[name](spark, str(data_dir)), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    check(spark, name, sample_tables / "sf0.001")


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_snapshot, name):
    check(spark, name, awkward_snapshot)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_when_hot_keys_are_split(spark, tiny_tasks, awkward_snapshot, name):
    check(spark, name, awkward_snapshot)


@pytest.mark.parametrize("name", TIMEZONE_SENSITIVE_QUERIES)
def test_matches_sql_in_non_utc_session(spark, awkward_snapshot, name):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    check(non_utc_session, name, awkward_snapshot)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, tmp_path, name):
    write_snapshot(tmp_path)
    if name in QUERIES_WITH_REFERENCE_SQL:
        check(spark, name, tmp_path)
    else:
        assert QUERIES[name](spark, str(tmp_path)).collect() == []
