"""Silver layer: the current state of each match, one row per ID, partitioned by local match day."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, when

from pitchlake import schemas
from pitchlake.functions.clock import utc_literal
from pitchlake.operators.merge import MergeCounts, upsert
from pitchlake.plans.cleansing import get_expected_matches, count_rejected_ids
from pitchlake.plans.feed import is_valid_update, get_latest_valid_updates
from pitchlake.session import run_concurrently
from pitchlake.sources.leagues import with_league_name
from pitchlake.sources.tables import DayPartitionedTable

log = logging.getLogger(__name__)

# Columns that describe match state, as opposed to display-only attributes.
_STATE_COLUMNS = (
    "competition_code",
    "match_timestamp_utc",
    "status",
    "home_team",
    "away_team",
    "score_home",
    "score_away",
)


@dataclass(frozen=True)
class FeedMergeReport:
    """Silver merge counts and the number of invalid updates for a change feed batch."""

    merged: MergeCounts
    invalid_updates: int


def build_silver_rows(
    matches: DataFrame, leagues: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add league names to cleansed matches, and select the silver columns and ``extra_columns``."""
    return with_league_name(matches, leagues).select(
        *schemas.SILVER_COLUMNS, "match_day", *extra_columns
    )


def rebuild(silver: DayPartitionedTable, bronze: DataFrame, leagues: DataFrame) -> int:
    """Rebuild silver from bronze, and return the number of entries with an invalid ID."""
    silver.overwrite(build_silver_rows(get_expected_matches(bronze), leagues))
    rejected_count = (
        bronze.agg(F.sum(count_rejected_ids(col("matches.id")))).first()[0] or 0
    )
    log.info("Rebuilt silver; %d entries had an unusable id.", rejected_count)
    return rejected_count


def reconstruct_as_of(
    bronze: DataFrame, leagues: DataFrame, as_of_ts: datetime
) -> DataFrame:
    """Reconstruct the daily runs' silver output from the bronze rows ingested by ``as_of_ts``."""
    ingested = bronze.where(col("ingestion_ts") <= utc_literal(as_of_ts))
    return build_silver_rows(get_expected_matches(ingested), leagues)


def merge_feed(
    silver: DayPartitionedTable, updates: DataFrame, leagues: DataFrame
) -> FeedMergeReport:
    """Upsert the latest valid update for each match, even if the existing row is newer."""
    return _merge(
        silver, build_silver_rows(_prepare_updates(updates), leagues), updates
    )


def merge_feed_with_venues(
    silver: DayPartitionedTable, updates: DataFrame
) -> FeedMergeReport:
    """Upsert each match's state and ``venue``, evolving the silver schema to add that column.

    The display columns (time of day, crests and league name) keep their existing values.
    """
    time_columns = ["season", "match_timestamp_br", "match_day", "ingestion_ts"]
    source = _prepare_updates(updates).select(
        "match_id", *_STATE_COLUMNS, *time_columns, "venue"
    )
    return _merge(silver, source, updates)


def merge_newer(
    silver: DayPartitionedTable, updates: DataFrame, leagues: DataFrame
) -> FeedMergeReport:
    """Upsert like ``merge_feed``, but only overwrite a row if the update was published later.

    Merged rows store their publication time as ``ingestion_ts`` and gain an ``update_id`` column
    to break timestamp ties. Batches can therefore arrive out of order.
    """
    latest = get_latest_valid_updates(updates).withColumnRenamed(
        "updated_at", "ingestion_ts"
    )
    is_newer = expr(
        """new.ingestion_ts > old.ingestion_ts
                      OR new.ingestion_ts = old.ingestion_ts AND new.update_id > old.update_id"""
    )
    return _merge(
        silver,
        build_silver_rows(latest, leagues, "update_id"),
        updates,
        only_if=is_newer,
    )


def _prepare_updates(updates: DataFrame) -> DataFrame:
    return get_latest_valid_updates(updates).withColumnRenamed(
        "received_at", "ingestion_ts"
    )


def _merge(
    silver: DayPartitionedTable,
    source: DataFrame,
    updates: DataFrame,
    only_if: Column | None = None,
) -> FeedMergeReport:
    merge_counts, invalid_count = run_concurrently(
        silver.spark,
        lambda: upsert(silver, source, "match_id", only_if=only_if),
        updates.where(~is_valid_update()).count,
    )
    report = FeedMergeReport(merge_counts, invalid_count)
    log.info("Merged the feed into silver: %s", report)
    return report


def preview_merge(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Dry-run ``merge_feed``, classifying each match as insert, move, update or unchanged."""
    latest = get_latest_valid_updates(updates)
    joined = latest.alias("new").join(silver.alias("old"), "match_id", "left")
    changed_columns = concat_ws(
        ",",
        *(
            expr(f"IF(new.{name} <=> old.{name}, NULL, '{name}')")
            for name in _STATE_COLUMNS
        ),
    )
    diff = joined.select(
        "match_id",
        when(isnotnull("old.match_day"), changed_columns).alias("changed_columns"),
        col("old.match_day").alias("old_day"),
        col("new.match_day").alias("new_day"),
    )
    action = (
        when(isnull("old_day"), "insert")
        .when(col("old_day") != col("new_day"), "move")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return diff.select(
        "match_id", action.alias("action"), "changed_columns", "old_day", "new_day"
    )
