"""Queries that replay a snapshot folder through a streaming job and return its final table.

The input is split into ``waves`` batches, and the job restarts from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pitchlake.operators.groups import join_null_safe
from pitchlake.plans.sandbox import create_sandbox
from pitchlake.schemas import SILVER_COLUMNS
from pitchlake.session import new_workspace_path
from pitchlake.sources.snapshot import Snapshot
from pitchlake.streaming.layers import (
    LandingIngestJob,
    LiveLeagueStatsJob,
    SilverUpsertJob,
)
from pitchlake.streaming.matches import UPDATE_DAY, KickoffToResultJob, ScoreAlertsJob
from pitchlake.streaming.monitors import RUN_DAY, SourceOutagesJob, UpdateRateJob
from pitchlake.streaming.runner import StreamJob, split_into_batches, replay, run

_SCORE_COLUMNS = ("match_id", "status", "score_home", "score_away")


def _replay_feed(job: StreamJob, data: Snapshot, waves: int, *columns: str) -> None:
    """Replay match updates through ``job``, selecting only the ID, timestamps and ``columns``."""
    updates = data.match_updates.select(
        "update_id", "updated_at", "received_at", *columns
    )
    replay(job, updates, "received_at", waves)


def arrival_stream_medallion(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Ingest landing files in arrival order and return gold joined with silver row counts."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot)
    checkpoint_path = new_workspace_path(spark)
    for files in split_into_batches(snapshot.landing_files, "landed_at", waves):
        lake.landing.write_bodies(files)
        run(
            LandingIngestJob(lake, snapshot.leagues),
            lake.landing.arrivals(),
            checkpoint_path,
        )
    join_keys = ["league_name", "match_day"]
    silver_counts = (
        lake.matches().groupBy(*join_keys).agg(count("*").alias("silver_rows"))
    )
    return join_null_safe(lake.figures(), silver_counts, join_keys, "left").fillna(
        0, ["silver_rows"]
    )


def stream_silver_upsert(spark: SparkSession, folder: str, waves: int = 2) -> DataFrame:
    """Upsert the full change feed into silver and return the resulting table."""
    snapshot = Snapshot(spark, folder)
    lake = create_sandbox(snapshot, "silver")
    updates = snapshot.match_updates.drop("referees", "venue")
    replay(
        SilverUpsertJob(lake.silver, snapshot.leagues), updates, "received_at", waves
    )
    return lake.matches().select(*SILVER_COLUMNS)


def stream_live_league_stats(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Return the gold metrics, updated incrementally from the change feed."""
    snapshot = Snapshot(spark, folder)
    job = LiveLeagueStatsJob(spark, new_workspace_path(spark), snapshot.leagues)
    _replay_feed(job, snapshot, waves, *_SCORE_COLUMNS, "competition_code", "utc_date")
    return job.figures.read()


def stream_score_alerts(spark: SparkSession, folder: str, waves: int = 2) -> DataFrame:
    """Return an alert for every goal scored or retracted."""
    job = ScoreAlertsJob(spark, new_workspace_path(spark))
    _replay_feed(job, Snapshot(spark, folder), waves, *_SCORE_COLUMNS)
    return job.alerts.read().drop(UPDATE_DAY)


def stream_kickoff_to_result(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Return each kick-off event left-joined to its results within the time limit."""
    job = KickoffToResultJob(spark, new_workspace_path(spark))
    _replay_feed(job, Snapshot(spark, folder), waves, *_SCORE_COLUMNS)
    return job.pairs.read().drop(UPDATE_DAY)


def stream_update_rate(spark: SparkSession, folder: str, waves: int = 2) -> DataFrame:
    """Count deliveries, distinct updates and late updates per competition and hour."""
    job = UpdateRateJob(spark, new_workspace_path(spark))
    _replay_feed(job, Snapshot(spark, folder), waves, "competition_code")
    return job.hourly.read().drop(UPDATE_DAY)


def stream_source_outages(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Group each feed's failed requests into incidents."""
    job = SourceOutagesJob(spark, new_workspace_path(spark))
    replay(job, Snapshot(spark, folder).api_responses.drop("body"), "run_ts", waves)
    return job.incidents.read().drop(RUN_DAY)
