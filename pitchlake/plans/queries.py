"""Batch job entry points that run against a snapshot folder.

Jobs that write use a sandbox lake and read their results back from the written output.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode, size

from pitchlake.plans import (
    bronze,
    cleansing,
    dashboard,
    extraction,
    feed,
    gold,
    maintenance,
    medallion,
    silver,
    withdrawal,
)
from pitchlake.plans.sandbox import create_sandbox
from pitchlake.schemas import SILVER_COLUMNS
from pitchlake.session import new_workspace_path
from pitchlake.sources.landing import parse_files
from pitchlake.sources.snapshot import Snapshot
from pitchlake.sources.tables import DayPartitionedTable, write_and_reload

RUN_DAY = date(2019, 2, 16)
EVENING_EXTRACTION = datetime(2019, 2, 16, 23)
DAILY_RUN = datetime(2019, 2, 17, 2)
CATCH_UP_RUN = datetime(2019, 2, 26)


def extract_responses_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the API responses and return every match in the written files."""
    snapshot = Snapshot(spark, folder)
    landing = create_sandbox(snapshot).landing
    extraction.land_responses(snapshot.api_responses, snapshot.leagues, landing)
    return extraction.extract_landed_matches(landing.read())


def extract_window_to_landing(
    spark: SparkSession, folder: str, run_ts: datetime = EVENING_EXTRACTION
) -> DataFrame:
    """Land one run's two-day window of matches from the change feed, and read them back."""
    snapshot = Snapshot(spark, folder)
    landing = create_sandbox(snapshot).landing
    extraction.land_window(snapshot.match_updates, snapshot.leagues, landing, run_ts)
    header_columns = ["competition_code", "season", "extraction_date"]
    return (
        parse_files(landing.read())
        .select(inline("envelopes"))
        .withColumn("envelope_size", size("matches"))
        .select(
            *header_columns,
            "envelope_size",
            posexplode("matches").alias("offset", "entry"),
        )
        .selectExpr(
            *header_columns,
            "envelope_size",
            "offset + 1 AS position",
            "entry.id AS match_id",
            "entry.utcDate AS utc_date",
            "entry.status",
            "entry.homeTeam.name AS home_team",
            "entry.awayTeam.name AS away_team",
            "entry.score.fullTime.home AS score_home",
            "entry.score.fullTime.away AS score_away",
            "zeroifnull(array_size(entry.referees)) AS referee_count",
        )
    )


def daily_medallion_run(
    spark: SparkSession, folder: str, day: date = RUN_DAY, run_ts: datetime = DAILY_RUN
) -> DataFrame:
    """Run the daily job against existing bronze and silver, and return that day's gold rows."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "landing", "bronze", "silver")
    medallion.run_day(lake, snapshot.leagues, day, run_ts)
    return lake.figures([day])


def daily_silver_merge(
    spark: SparkSession, folder: str, day: date = RUN_DAY, run_ts: datetime = DAILY_RUN
) -> DataFrame:
    """Run the daily job against existing silver, and return the full silver table."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "landing", "silver")
    medallion.run_day(lake, snapshot.leagues, day, run_ts)
    return lake.matches().select(*SILVER_COLUMNS)


def backfill_medallion(
    spark: SparkSession, folder: str, run_ts: datetime = CATCH_UP_RUN
) -> DataFrame:
    """Backfill all three layers from the landing files alone, and return gold."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "landing")
    medallion.backfill(lake, snapshot.leagues, run_ts)
    return lake.figures()


def end_to_end_responses_to_gold(
    spark: SparkSession, folder: str, run_ts: datetime = datetime(2019, 3, 1, 2)
) -> DataFrame:
    """Run the full pipeline on the API responses in an empty lake, and return gold."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot)
    medallion.run_from_responses(lake, snapshot.api_responses, snapshot.leagues, run_ts)
    return lake.figures()


def bronze_append_new_files(
    spark: SparkSession, folder: str, run_ts: datetime = CATCH_UP_RUN
) -> DataFrame:
    """Append the landing files not yet ingested, and return a summary of each bronze row."""
    lake = create_sandbox(Snapshot(spark, folder), "landing", "bronze")
    bronze.ingest_missing_files(lake.bronze, lake.landing.read(), run_ts)
    return lake.bronze.read().selectExpr(
        "source_file",
        "competition_code",
        "extraction_date",
        "season",
        "array_size(matches.id) AS match_count",
        "ingestion_ts",
        "corrupt_body IS NOT NULL AS is_corrupt",
    )


def bronze_remove_reingested(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate re-ingested files in bronze, and return the remaining envelopes."""
    return bronze.deduplicate_envelopes(
        create_sandbox(Snapshot(spark, folder), "bronze").bronze
    )


def flatten_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten bronze into one typed row per match entry, without filtering."""
    return cleansing.parse_match_entries(Snapshot(spark, folder).bronze).select(
        "source_file",
        "competition_code",
        "season",
        col("match_id").cast("int"),
        "match_timestamp_utc",
        "match_timestamp_br",
        "match_time",
        "match_day",
        "status",
        "home_team",
        "away_team",
        "score_home",
        "score_away",
        "logo_home",
        "logo_away",
        "ingestion_ts",
    )


def rejected_matches(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine the bronze entries rejected from silver at ``target``, and return them."""
    quarantined = write_and_reload(
        cleansing.get_rejected_entries(Snapshot(spark, folder).bronze), target
    )
    return quarantined.selectExpr(
        "source_file",
        "competition_code",
        "position",
        "reason",
        "entry.id AS raw_id",
        "entry.utcDate AS raw_date",
    )


def latest_match_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each match in the change feed."""
    snapshot = Snapshot(spark, folder)
    return feed.get_current_versions(snapshot.match_updates, snapshot.leagues)


def rebuild_silver_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from bronze alone, and return it."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot)
    silver.rebuild(lake.silver, snapshot.bronze, snapshot.leagues)
    return lake.matches().select(*SILVER_COLUMNS)


def silver_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2019, 2, 1)
) -> DataFrame:
    """Return the silver table as of ``moment``, reconstructed from bronze."""
    snapshot = Snapshot(spark, folder)
    return silver.reconstruct_as_of(snapshot.bronze, snapshot.leagues, moment).select(
        *SILVER_COLUMNS
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed into existing silver, and return the full silver table."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "silver")
    silver.merge_feed(lake.silver, snapshot.match_updates, snapshot.leagues)
    return lake.matches().select(*SILVER_COLUMNS)


def silver_upsert_schema_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed, evolving the schema to add ``venue``, and return silver."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "silver")
    silver.merge_feed_with_venues(lake.silver, snapshot.match_updates)
    return lake.matches().select(*SILVER_COLUMNS, "venue")


def merge_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the change feed merge, returning the action for each match without writing."""
    snapshot = Snapshot(spark, folder)
    return silver.preview_merge(snapshot.silver, snapshot.match_updates)


def late_results_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing final scores from bronze, and return the repaired matches."""
    snapshot = Snapshot(spark, folder)
    return maintenance.repair_late_results(
        create_sandbox(snapshot, "silver", "gold"), snapshot.bronze
    )


def league_name_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the league names in silver and gold, and return the changed matches."""
    snapshot = Snapshot(spark, folder)
    return maintenance.refresh_league_names(
        create_sandbox(snapshot, "silver", "gold"), snapshot.leagues
    )


def bad_files_withdrawal(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2019, 2, 9, 12),
    last: datetime = datetime(2019, 2, 10, 23, 59, 59),
) -> DataFrame:
    """Roll back a time range of bad files across all layers, and return each match's outcome."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "bronze", "silver", "exported_gold")
    quarantine = DayPartitionedTable(spark, new_workspace_path(spark), "file_day")
    return withdrawal.withdraw_files(lake, snapshot.leagues, quarantine, first, last)


def silver_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact silver, and return statistics for each partition."""
    snapshot = Snapshot(spark, folder)
    table = create_sandbox(snapshot).silver
    maintenance.compact(table, snapshot.silver)
    return maintenance.describe_partitions(table)


def gold_sql_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold metrics for all of silver, using SQL on the ``silver`` temp view."""
    return gold.compute_daily_stats_sql(Snapshot(spark, folder).silver)


def gold_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the gold partitions that bronze covers, and return the full gold table."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "gold")
    gold.recompute_from_bronze(lake.gold, snapshot.bronze, snapshot.leagues)
    return lake.figures()


def gold_replace_league(
    spark: SparkSession,
    folder: str,
    code: str = "CL",
    first_day: date = date(2018, 11, 1),
) -> DataFrame:
    """Restate one league from the change feed, and return the full gold table."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "gold")
    gold.restate_league(
        lake.gold, snapshot.match_updates, snapshot.leagues, code, first_day
    )
    return lake.figures()


def dashboard_day_page(
    spark: SparkSession,
    folder: str,
    day: date = date(2019, 2, 9),
    league: str | None = None,
) -> DataFrame:
    """Return one day's match cards and goal metrics from the silver and gold tables."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_day_page(
        snapshot.served_lake or create_sandbox(snapshot, "silver", "gold"), day, league
    )


def dashboard_day_overview(
    spark: SparkSession, folder: str, day: date = date(2019, 2, 9)
) -> DataFrame:
    """Return one day's league selector, with each league's metrics from the gold table."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_day_overview(snapshot.silver_on(day), snapshot.gold_on(day))


def dashboard_league_selector(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return the league selector options for each day, reading only ``day`` if given."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_league_options(
        snapshot.silver_on(day) if day else snapshot.silver
    )


def dashboard_pages_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export one JSON page per day and league to ``target``, and read the pages back."""
    matches = Snapshot(spark, folder).silver
    return dashboard.export_pages(matches, target or new_workspace_path(spark)).read()
