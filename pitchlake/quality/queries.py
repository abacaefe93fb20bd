"""Entry points for running data quality audits on a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.plans.maintenance import delete_matches
from pitchlake.plans.sandbox import create_sandbox
from pitchlake.quality import landing, layers, provider, sketches
from pitchlake.session import new_workspace_path
from pitchlake.sources.snapshot import Snapshot
from pitchlake.sources.tables import Table, write_and_reload


def landing_file_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return a validation result per landing file and quarantine invalid files at ``target``."""
    quarantine = Table(spark, target or new_workspace_path(spark))
    return landing.audit_files(Snapshot(spark, folder).landing_files, quarantine)


def daily_run_ledger(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2019, 2, 14),
    last_day: date = date(2019, 2, 23),
) -> DataFrame:
    """Summarize the input and processing outcome of each daily run."""
    files = Snapshot(spark, folder).landed_between(first_day, last_day)
    return landing.build_run_ledger(files, first_day, last_day)


def late_landing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving files and the matches they would insert or update."""
    return landing.compute_late_file_impact(Snapshot(spark, folder).landing_files)


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return provider fields that are missing from the raw schema."""
    return landing.detect_schema_drift(Snapshot(spark, folder).landing_files)


def extraction_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize provider response outcomes per competition and day."""
    return provider.summarize_response_health(Snapshot(spark, folder).api_responses)


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return scheduled extractions that did not run or got no successful response."""
    return provider.find_missed_runs(Snapshot(spark, folder).api_responses)


def season_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches that extraction misses by requesting the wrong season."""
    return provider.count_season_mismatches(Snapshot(spark, folder).match_updates)


def result_capture_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count results published in time or too late for the extraction schedule."""
    return provider.summarize_result_timeliness(Snapshot(spark, folder).match_updates)


def unmapped_competitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return competition codes in bronze that have no league mapping."""
    snapshot = Snapshot(spark, folder)
    return layers.find_unmapped_codes(snapshot.bronze, snapshot.leagues)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile silver against bronze for each day."""
    snapshot = Snapshot(spark, folder)
    return layers.reconcile(snapshot.bronze, snapshot.silver)


def gold_silver_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (day, league) pairs whose gold aggregates do not match silver."""
    snapshot = Snapshot(spark, folder)
    return layers.detect_stats_drift(snapshot.gold, snapshot.silver)


def never_merged_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze matches that the same-day filter excludes from every daily run."""
    return layers.find_unmerged_matches(Snapshot(spark, folder).bronze)


def silver_staleness_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each silver match lags behind the provider."""
    snapshot = Snapshot(spark, folder)
    return layers.compute_staleness(snapshot.silver, snapshot.match_updates)


def silver_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver matches with data quality issues, per competition and issue type."""
    return layers.profile_quality_issues(Snapshot(spark, folder).silver)


def duplicate_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return fixtures stored under more than one match id."""
    return layers.find_duplicate_fixtures(Snapshot(spark, folder).silver).drop(
        "match_day"
    )


def duplicate_fixture_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate fixtures in a sandbox copy of silver and return the corrected gold table."""
    lake = create_sandbox(Snapshot(spark, folder), "silver", "gold")
    duplicates = layers.find_duplicate_fixtures(lake.matches(), prefer_results=True)
    delete_matches(lake, duplicates.where("NOT is_kept"))
    return lake.figures()


def result_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges to refetch from the provider to backfill missing results."""
    snapshot = Snapshot(spark, folder)
    return layers.plan_refetch_requests(snapshot.silver, snapshot.leagues)


def approx_distinct_coverage(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct matches and teams in bronze from monthly sketches written to ``target``."""
    monthly_sketches = sketches.build_monthly_coverage_sketches(
        Snapshot(spark, folder).bronze
    )
    return sketches.estimate_coverage(write_and_reload(monthly_sketches, target))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate delivery delay quantiles of the change feed, per competition."""
    return sketches.estimate_delay_quantiles(Snapshot(spark, folder).match_updates)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent competitions and teams in the change feed."""
    updates = Snapshot(spark, folder).match_updates
    return sketches.find_heavy_hitters(
        updates, ["competition_code", "home_team", "away_team"]
    )
