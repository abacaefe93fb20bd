"""Rollback of a time range of bad files across bronze, silver and gold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, isnull, lit, when

from pitchlake.operators.merge import replace_groups, read_or_empty
from pitchlake.plans.cleansing import (
    SCORE_FIELDS,
    get_daily_matches,
    get_latest_entries,
    get_same_day_entries,
    with_kickoff_columns,
)
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.plans.silver import build_silver_rows
from pitchlake.session import materialize
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable, collect_distinct_days


def withdraw_files(
    lake: Lake,
    leagues: DataFrame,
    quarantine: DayPartitionedTable,
    start_ts: datetime,
    end_ts: datetime,
) -> DataFrame:
    """Move files timestamped ``start_ts`` to ``end_ts`` (inclusive, local time) to ``quarantine``.

    Returns an ``action`` for each match that a daily run could have loaded from those files:
    ``absent`` if it is not in silver, ``restored`` if it was reverted to its latest entry in the
    remaining files, or ``deleted`` otherwise. The affected gold partitions are recomputed from
    the remaining files.

    Bronze is updated last, so retrying an interrupted run finds the same files. The landing
    folder is not modified: remove the files from it before reprocessing their days.
    """
    base_version = lake.bronze.version()
    bounds = (lit(ts.isoformat()).cast("timestamp_ntz") for ts in (start_ts, end_ts))
    is_faulty = col("file_ts").between(*bounds)
    candidate_days = [
        day
        for day in lake.bronze.days_from(start_ts.date())
        if day <= str(end_ts.date())
    ]
    withdrawn = lake.bronze.read(candidate_days).where(is_faulty)
    days = collect_distinct_days(withdrawn, col("file_day"))

    join_keys = ["source_file", "ingestion_ts"]
    quarantined_keys = (
        read_or_empty(quarantine, withdrawn, days).select(*join_keys).distinct()
    )
    quarantine.append(
        withdrawn.join(quarantined_keys, join_keys, "anti").select(*withdrawn.columns)
    )
    outcomes = _roll_back_matches(
        lake, leagues, withdrawn, lake.bronze.read().where(~is_faulty)
    )
    if days:
        remaining = lake.bronze.read(days).where(~is_faulty)
        lake.gold.replace_days(
            compute_daily_stats(get_daily_matches(remaining, SCORE_FIELDS), leagues),
            days,
        )
        lake.bronze.replace_days(remaining, days, base_version)
    return outcomes


def _roll_back_matches(
    lake: Lake, leagues: DataFrame, withdrawn: DataFrame, remaining: DataFrame
) -> DataFrame:
    base_version = lake.silver.version()
    existing = lake.matches().selectExpr("match_id", "match_day AS old_day")
    withdrawn_ids = get_same_day_entries(withdrawn, ()).select("match_id").distinct()
    affected = materialize(withdrawn_ids.join(existing, "match_id", "left"))
    ids_in_silver = affected.dropna().select("match_id")
    entries = get_same_day_entries(remaining).join(ids_in_silver, "match_id", "semi")
    fallbacks = with_kickoff_columns(get_latest_entries(entries, ["match_id"]))
    fallbacks = materialize(build_silver_rows(fallbacks, leagues, "source_file"))

    outcomes = affected.join(fallbacks, "match_id", "left")
    if days := collect_distinct_days(
        outcomes, explode(array_compact(array("old_day", "match_day")))
    ):
        replace_groups(
            lake.silver,
            fallbacks.drop("source_file"),
            ids_in_silver,
            days,
            since=base_version,
        )
    action = (
        when(isnull("old_day"), "absent")
        .when(isnull("source_file"), "deleted")
        .otherwise("restored")
    )
    restored_columns = ["source_file", "match_day", "league_name", *SCORE_FIELDS]
    return outcomes.select("match_id", action.alias("action"), *restored_columns)
