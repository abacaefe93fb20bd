"""Analytics queries that run against a snapshot folder.

Queries that accept a ``target`` also write their result there as a table when it is set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import clubs, history, leagues, referees, teams
from pitchlake.sources.snapshot import Snapshot
from pitchlake.sources.tables import write_and_reload


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings for each competition and season."""
    return leagues.compute_standings(Snapshot(spark, folder).silver)


def club_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings with each club's aliases merged under its canonical name."""
    silver = Snapshot(spark, folder).silver
    return leagues.compute_standings(
        clubs.apply_canonical_names(silver, clubs.resolve_team_aliases(silver))
    )


def standings_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's points and position after each day it played."""
    return leagues.compute_daily_standings(Snapshot(spark, folder).silver)


def goals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up goal statistics by month, season, league and grand total."""
    return leagues.compute_goal_totals(Snapshot(spark, folder).silver)


def rolling_goal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and rolling four-week goal statistics for each league."""
    return leagues.compute_goal_trend(Snapshot(spark, folder).silver)


def top_scoring_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-scoring matches per competition and season."""
    return leagues.get_highest_scoring_matches(Snapshot(spark, folder).silver)


def kickoff_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Count each league's kick-offs by local weekday and time of day."""
    return leagues.compute_kickoff_distribution(Snapshot(spark, folder).silver)


def peak_concurrent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent matches per league and day."""
    return leagues.compute_peak_concurrency(Snapshot(spark, folder).silver)


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's last five outcomes and rest days before each finished match."""
    return teams.compute_recent_form(Snapshot(spark, folder).silver)


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest and current streaks."""
    return teams.compute_streaks(Snapshot(spark, folder).silver)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(Snapshot(spark, folder).silver)


def team_next_fixture(
    spark: SparkSession, folder: str, moment: datetime = datetime(2019, 2, 16, 12)
) -> DataFrame:
    """Return each team's next fixture as of ``moment``."""
    return teams.get_next_fixtures(Snapshot(spark, folder).match_updates, moment)


def team_directory(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """List each team name with its crest and main competition."""
    return write_and_reload(
        clubs.build_team_directory(Snapshot(spark, folder).silver), target
    )


def team_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of teams connected by fixtures, within which ratings are comparable."""
    return clubs.find_team_networks(Snapshot(spark, folder).silver)


def team_alias_resolution(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Map each team name to its club's canonical name."""
    return write_and_reload(
        clubs.resolve_team_aliases(Snapshot(spark, folder).silver), target
    )


def referee_assignments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """List the officials assigned to each match in bronze."""
    return write_and_reload(
        referees.extract_assignments(Snapshot(spark, folder).bronze), target
    )


def referee_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each referee's assignment counts and match statistics as main referee."""
    return referees.compute_workload(Snapshot(spark, folder).match_updates)


def referee_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find referees assigned to overlapping matches."""
    return referees.find_double_bookings(Snapshot(spark, folder).match_updates)


def match_state_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each match's state history with validity intervals (SCD Type 2)."""
    return write_and_reload(
        history.build_state_history(Snapshot(spark, folder).match_updates), target
    )


def rescheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches whose kick-off was rescheduled."""
    return history.find_rescheduled_matches(Snapshot(spark, folder).match_updates)


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find final scores that the provider later corrected."""
    return history.find_score_corrections(Snapshot(spark, folder).match_updates)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return match status transition counts and the time spent in each status."""
    return history.transitions(Snapshot(spark, folder).match_updates)
