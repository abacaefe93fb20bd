"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct

from pitchlake.functions.clock import parse_local_date
from pitchlake.functions.football import LIVE_STATUSES
from pitchlake.operators.merge import MergeCounts, replace_groups, upsert
from pitchlake.plans.bronze import build_bronze_rows, filter_timestamped_files
from pitchlake.plans.cleansing import (
    SCORE_FIELDS,
    get_daily_matches,
    get_latest_entries,
    get_same_day_entries,
    with_kickoff_columns,
)
from pitchlake.plans.feed import PUBLICATION_ORDER, is_valid_update
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.plans.medallion import RunReport, load_bronze
from pitchlake.plans.silver import FeedMergeReport, merge_newer, build_silver_rows
from pitchlake.session import cached, run_concurrently
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable, collect_distinct_days
from pitchlake.streaming.runner import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingIngestJob(StreamJob):
    """Ingests each micro-batch of ``LandingFolder.arrivals`` into bronze, silver and gold.

    A batch may contain only some of a day's files, so its matches are deduplicated against all
    bronze rows for that day. Only those matches are upserted into silver; gold needs just the ids
    and scores of the others. A late-arriving file never moves a match back to an earlier day.
    """

    lake: Lake
    leagues: DataFrame
    clock: Callable[[], datetime] = field(default=lambda: datetime.now(UTC))

    def apply(self, files_df: DataFrame, batch_id: int) -> RunReport:
        now = self.clock()
        with cached(filter_timestamped_files(files_df)) as timestamped_df:
            load_result = load_bronze(self.lake, timestamped_df, now)
            if not load_result.files:
                return RunReport("no_input")
            bronze_df = self.lake.bronze.read(load_result.days)
            stats_df = compute_daily_stats(
                get_daily_matches(bronze_df, SCORE_FIELDS), self.leagues
            )
            merge_counts, _ = run_concurrently(
                files_df.sparkSession,
                lambda: self._merge(bronze_df, build_bronze_rows(timestamped_df, now)),
                lambda: self.lake.gold.replace_days(stats_df, load_result.days),
            )
        report = RunReport(
            "ok",
            load_result.files,
            load_result.malformed_files,
            load_result.rejected_ids,
            merge_counts,
        )
        log.info("Batch %d of landing files: %s", batch_id, report)
        return report

    def _merge(self, bronze_df: DataFrame, batch_df: DataFrame) -> MergeCounts:
        match_ids_df = get_same_day_entries(batch_df, ()).select("match_id").distinct()
        entries_df = get_same_day_entries(bronze_df).join(
            match_ids_df, "match_id", "semi"
        )
        silver_df = build_silver_rows(
            with_kickoff_columns(get_latest_entries(entries_df, ["match_id"])),
            self.leagues,
        )
        is_same_or_later_day = expr("new.match_day >= old.match_day")
        return upsert(
            self.lake.silver, silver_df, "match_id", only_if=is_same_or_later_day
        )


@dataclass(frozen=True)
class SilverUpsertJob(StreamJob):
    """Upserts each micro-batch of the change feed into silver, skipping stale updates."""

    silver: DayPartitionedTable
    leagues: DataFrame

    def apply(self, updates_df: DataFrame, batch_id: int) -> FeedMergeReport:
        return merge_newer(self.silver, updates_df, self.leagues)


class LiveLeagueStatsJob(StreamJob):
    """Maintains ``figures`` (gold stats plus a ``live_matches`` count) from the change feed.

    The state store tracks each match's latest update and every day it has been assigned to, and
    ``shares`` holds its current contribution to the stats. A corrected or rescheduled match can
    therefore be located, and its days re-aggregated, without scanning other partitions.
    """

    def __init__(self, spark: SparkSession, base_path: str, leagues: DataFrame):
        self.shares = DayPartitionedTable(spark, f"{base_path}/shares")
        self.figures = DayPartitionedTable(spark, f"{base_path}/figures")
        self.leagues = leagues

    def track(self, updates_df: DataFrame) -> DataFrame:
        state_columns = [
            "match_day",
            "competition_code",
            "status",
            "score_home",
            "score_away",
        ]
        return (
            updates_df.where(is_valid_update())
            .withColumn("match_day", parse_local_date(col("utc_date")))
            .groupBy("match_id")
            .agg(
                F.max(struct(*PUBLICATION_ORDER, *state_columns)).alias("latest"),
                collect_set("match_day").alias("days"),
            )
        )

    def apply(self, matches_df: DataFrame, batch_id: int) -> None:
        with cached(matches_df):
            affected_days = collect_distinct_days(matches_df, explode("days"))
            latest_df = matches_df.select("match_id", "latest.*").drop(
                *PUBLICATION_ORDER
            )
            replace_groups(
                self.shares, latest_df, latest_df.select("match_id"), affected_days
            )
        is_live = col("status").isin(*LIVE_STATUSES)
        stats_df = compute_daily_stats(
            self.shares.read(affected_days), self.leagues, live_matches=is_live
        )
        self.figures.replace_days(stats_df, affected_days)
