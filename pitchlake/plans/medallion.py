"""Pipeline runs that process landing files through the bronze, silver and gold layers.

Each layer's write is idempotent, so an interrupted run can safely be restarted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_set, count, lit, zeroifnull

from pitchlake.functions.file_names import extract_feed_folder
from pitchlake.operators.groups import latest_per_key
from pitchlake.operators.merge import MergeCounts, upsert
from pitchlake.plans.bronze import (
    append_new_files,
    build_bronze_rows,
    filter_timestamped_files,
)
from pitchlake.plans.cleansing import get_daily_matches, count_rejected_ids
from pitchlake.plans.extraction import land_responses
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.plans.silver import build_silver_rows
from pitchlake.session import cached, run_concurrently
from pitchlake.sources.filesystem import tune_for_small_files
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import Day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's status and its counts of input files, invalid input and silver changes."""

    status: Literal["ok", "no_input"]
    files: int = 0
    malformed_files: int = 0
    rejected_ids: int = 0
    silver: MergeCounts = MergeCounts()


def run_day(lake: Lake, leagues: DataFrame, day: date, run_ts: datetime) -> RunReport:
    """Load one local day's files, upsert their matches and overwrite that day's gold partition.

    Succeeds without writing if the day has no files. Any other read error is raised.
    """
    return _run(lake, leagues, lake.landing.read(day), run_ts)


def backfill(
    lake: Lake,
    leagues: DataFrame,
    run_ts: datetime,
    first_day: date = date.min,
    last_day: date = date.max,
) -> RunReport:
    """Process a date range in one job, equivalent to running each day in chronological order."""
    return _run(lake, leagues, lake.landing.read_between(first_day, last_day), run_ts)


def run_from_responses(
    lake: Lake, responses: DataFrame, leagues: DataFrame, run_ts: datetime
) -> RunReport:
    """Run end to end: land the API responses, then process every day that has files.

    If two feeds list a match in the same second, the feed whose name sorts last takes precedence.
    """
    land_responses(responses, leagues, lake.landing, check_types=True)
    feed_folder = extract_feed_folder(col("source_file"))
    return _run(lake, leagues, lake.landing.read(), run_ts, file_order=feed_folder)


def load_bronze(lake: Lake, timestamped_files: DataFrame, run_ts: datetime) -> Row:
    """Append new files to bronze, and return statistics for all input files.

    Expects the output of ``filter_timestamped_files``. The returned row contains the distinct
    ``days`` and counts of ``files``, ``malformed_files`` and ``rejected_ids``.
    """
    rejected_count = aggregate(
        "envelopes",
        lit(0),
        lambda acc, envelope: acc + count_rejected_ids(envelope["matches"]["id"]),
    )
    stats = timestamped_files.agg(
        collect_set(col("file_day").cast("string")).alias("days"),
        count("*").alias("files"),
        count("corrupt_body").alias("malformed_files"),
        zeroifnull(F.sum(rejected_count)).alias("rejected_ids"),
    ).first()
    if stats.files:
        append_new_files(lake.bronze, timestamped_files, run_ts, stats.days)
    return stats


def publish_days(
    lake: Lake, leagues: DataFrame, matches: DataFrame, days: Sequence[Day]
) -> MergeCounts:
    """Upsert ``matches`` into silver, and overwrite gold for ``days`` from those matches only.

    Expects the output of ``get_daily_matches``. A rescheduled match is counted in gold on each
    of its days, while silver keeps only the latest.
    """
    with cached(build_silver_rows(matches, leagues)) as silver_rows:
        latest = (
            silver_rows
            if len(days) == 1
            else latest_per_key(silver_rows, ["match_id"], ["match_day"])
        )
        merge_counts, _ = run_concurrently(
            silver_rows.sparkSession,
            lambda: upsert(lake.silver, latest, "match_id"),
            lambda: lake.gold.replace_days(compute_daily_stats(silver_rows), days),
        )
    return merge_counts


def _run(
    lake: Lake,
    leagues: DataFrame,
    files: DataFrame,
    run_ts: datetime,
    file_order: Column | str = "source_file",
) -> RunReport:
    with tune_for_small_files(files.sparkSession), cached(
        filter_timestamped_files(files)
    ) as timestamped_files:
        stats = load_bronze(lake, timestamped_files, run_ts)
        if not (days := stats.days):
            return RunReport("no_input")
        matches = get_daily_matches(
            build_bronze_rows(timestamped_files, run_ts), file_order=file_order
        )
        merge_counts = publish_days(lake, leagues, matches, days)
    report = RunReport(
        "ok", stats.files, stats.malformed_files, stats.rejected_ids, merge_counts
    )
    log.info("Ran %d day(s): %s", len(days), report)
    return report
