"""Test the streaming jobs with late data, replayed batches and injected failures."""

import os
import time
from datetime import date, datetime, timedelta

import pytest

from pitchlake.operators.merge import MergeCounts
from pitchlake.plans.medallion import backfill
from pitchlake.session import overriding
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable
from pitchlake.streaming.layers import (
    LandingIngestJob,
    LiveLeagueStatsJob,
    SilverUpsertJob,
)
from pitchlake.streaming.matches import KickoffToResultJob, ScoreAlertsJob
from pitchlake.streaming.monitors import SourceOutagesJob, UpdateRateJob
from pitchlake.streaming.runner import (
    STATE_STORES_SETTING,
    StreamJob,
    split_into_batches,
    run,
)
from tests.support.build import (
    DAY,
    RUN_TS,
    entry,
    envelope,
    make_feed_df,
    write_landing_file,
    match,
    to_local_path,
    response,
    make_responses_df,
    make_silver_df,
    update,
)
from tests.support.compare import collect_sorted
from tests.support.scenarios import THREE_DAYS, collect_layers
from tests.support.stops import stopping_at


def at(hours: float) -> datetime:
    return datetime(2026, 1, 10) + timedelta(hours=hours)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream rows to a job as one micro-batch, fail just before the commit, and restart."""
    source_dir = str(tmp_path / "inbox")
    checkpoint = tmp_path / "checkpoint"

    def run_with_restart(job, df):
        df.write.parquet(source_dir, mode="append")
        stream = spark.readStream.schema(df.schema).parquet(source_dir)
        with stopping_at(type(job), "apply", after=True):
            run(job, stream, str(checkpoint))
        run(job, stream, str(checkpoint))

    return run_with_restart


def test_out_of_order_ingestion_matches_backfill(spark, lake, leagues, tmp_path):
    job = LandingIngestJob(lake, leagues, clock=lambda: RUN_TS)
    checkpoint = str(tmp_path / "checkpoint")
    timestamps = sorted(THREE_DAYS, reverse=True)
    for run_timestamps in (timestamps[:-1], timestamps[-1:]):
        for timestamp in run_timestamps:
            write_landing_file(lake, timestamp, THREE_DAYS[timestamp])
        with stopping_at(DayPartitionedTable, "stage_days"):
            run(job, lake.landing.arrivals(files_per_batch=2), checkpoint)
        run(job, lake.landing.arrivals(files_per_batch=2), checkpoint)

    backfill_lake = Lake.at(
        spark, str(tmp_path / "batch"), landing=lake.landing.folder.path
    )
    backfill(backfill_lake, leagues, RUN_TS)
    assert collect_layers(lake) == collect_layers(backfill_lake)


def test_restored_file_with_old_mtime_is_ingested_once(lake, leagues, tmp_path):
    job = LandingIngestJob(lake, leagues)
    checkpoint = str(tmp_path / "checkpoint")
    write_landing_file(lake, "20260110_200000", [envelope(entry(1))])
    run(job, lake.landing.arrivals(), checkpoint)
    restored_path = to_local_path(lake.landing.folder) / write_landing_file(
        lake, "20260110_050000", [envelope(entry(2))]
    )
    os.utime(restored_path, (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        run(job, lake.landing.arrivals(), checkpoint)
    assert collect_sorted(lake.bronze.read(), "matches.id") == [([1],), ([2],)]


class RecordingJob(StreamJob):
    def __init__(self):
        self.files = []

    def apply(self, batch_df, batch_id):
        self.files += collect_sorted(batch_df)


def test_checkpoint_logs_do_not_contain_file_paths(lake, tmp_path):
    job = RecordingJob()
    checkpoint = tmp_path / "checkpoint"
    path = write_landing_file(lake, "20260110_050000", [envelope(entry(1))])
    for _ in range(2):
        run(job, lake.landing.arrivals(), str(checkpoint))
    assert [file[0] for file in job.files] == [path]
    logs = set(checkpoint.rglob("*")) - set((checkpoint / "state").rglob("*"))
    assert not any(path.encode() in log.read_bytes() for log in logs if log.is_file())


def test_executor_file_listing_matches_spark_file_source(spark, lake, tmp_path):
    feeds = [f"feed{n}" for n in range(5 * spark.sparkContext.defaultParallelism)]
    feeds += [".", "deep/er/still", "São Paulo 100%", "a%3Ab", "_day=1"]
    for feed in [*feeds, ".hidden", "_temporary"]:
        write_landing_file(lake, "20260110_050000", [envelope(entry(1))], feed)
    write_landing_file(lake, "20260110_060000", "")
    write_landing_file(lake, "20260110_070000", f"[{' ' * 5_000_000}]")
    (to_local_path(lake.landing.folder) / "notes.json").write_text("[]")

    polling_job = RecordingJob()
    file_source_job = RecordingJob()
    run(polling_job, lake.landing.arrivals(), str(tmp_path / "polled"))
    run(
        file_source_job,
        lake.landing.arrivals(files_per_batch=10**6),
        str(tmp_path / "counted"),
    )
    assert (
        polling_job.files == file_source_job.files
        and len(polling_job.files) == len(feeds) + 1
    )


def test_file_arriving_during_downtime_is_included_in_replayed_batch(
    spark, lake, leagues, tmp_path
):
    job = LandingIngestJob(lake, leagues)
    checkpoint = str(tmp_path / "checkpoint")
    write_landing_file(lake, "20260110_200000", [envelope(entry(1))])
    with stopping_at(DayPartitionedTable, "stage_days"):
        run(job, lake.landing.arrivals(), checkpoint)
    write_landing_file(
        lake, "20260111_050000", [envelope(entry(2, kickoff="2026-01-11T19:00:00Z"))]
    )
    run(job, lake.landing.arrivals(), checkpoint)
    assert collect_sorted(lake.bronze.read(), "matches.id") == [([1],), ([2],)]
    assert collect_sorted(lake.figures(), "day(match_day)", "total_matches") == [
        (10, 1),
        (11, 1),
    ]


def test_new_file_upserts_only_its_own_matches(lake, leagues):
    write_landing_file(lake, "20260110_050000", [envelope(*map(entry, range(50)))])
    backfill(lake, leagues, RUN_TS)
    write_landing_file(lake, "20260110_200000", [envelope(entry(7, (2, 0)))])
    new_files_df = lake.landing.read().where("file_path LIKE '%200000.json'")
    assert LandingIngestJob(lake, leagues).apply(new_files_df, 0).silver == MergeCounts(
        updated=1
    )
    assert collect_sorted(lake.figures(), "total_matches", "total_goals") == [(50, 2)]


def test_small_batches_rewrite_only_affected_data_files(spark, lake, leagues):
    def list_data_files() -> set:
        return set(to_local_path(lake.silver.folder).glob("match_day=*/*.parquet"))

    job = SilverUpsertJob(lake.silver, leagues)
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        job.apply(make_feed_df(spark, [update(n, n, at(0)) for n in range(200)]), 0)
        for batch_id in range(1, 5):
            files_before = list_data_files()
            results = [update(999, 40 * batch_id + n, at(21), (1, 0)) for n in range(3)]
            job.apply(make_feed_df(spark, results), batch_id)
            assert (len(files_before), len(files_before - list_data_files())) == (20, 1)
    assert collect_sorted(lake.matches(), "count(*)", "sum(score_home)") == [(200, 12)]


def test_late_update_never_overwrites_newer_state(spark, lake, leagues, deliver):
    existing_matches = [
        match(match_id, (0, 0), ingestion_ts=at(8)) for match_id in (1, 2)
    ]
    lake.silver.overwrite(make_silver_df(spark, existing_matches))
    job = SilverUpsertJob(lake.silver, leagues)
    stale_score = (9, 9)
    first_batch = [
        update(5, 1, at(8), stale_score),
        update(6, 2, at(21), (2, 0)),
        update(7, 3, at(21), stale_score),
    ]
    late_batch = [
        update(4, 2, at(21), stale_score),
        update(8, 3, at(21), (3, 0)),
        update(9, 2, at(20), stale_score),
    ]
    deliver(job, make_feed_df(spark, first_batch))
    deliver(job, make_feed_df(spark, late_batch))
    assert collect_sorted(lake.matches(), "match_id", "score_home") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_rescheduled_match_moves_its_stats_to_new_day(
    spark, leagues, deliver, tmp_path
):
    job = LiveLeagueStatsJob(spark, str(tmp_path / "job"), leagues)
    columns = ["match_day", "total_matches", "total_goals", "live_matches"]
    deliver(job, make_feed_df(spark, [update(2, 1, at(20), (1, 0), status="IN_PLAY")]))
    assert collect_sorted(job.figures.read(), *columns) == [(DAY, 1, 1, 1)]

    rescheduled = update(3, 1, at(70), (2, 2), utc_date="2026-01-12T19:00:00Z")
    deliver(job, make_feed_df(spark, [rescheduled, update(1, 1, at(0))]))
    assert collect_sorted(job.figures.read(), *columns) == [
        (date(2026, 1, 12), 1, 4, 0)
    ]


def test_late_update_amends_and_retracts_alerts(spark, deliver, tmp_path):
    job = ScoreAlertsJob(spark, str(tmp_path / "job"))
    columns = ["update_id", "home_change", "kind"]
    goals = [update(2, 1, at(25), (1, 0)), update(4, 1, at(27), (2, 0))]
    deliver(job, make_feed_df(spark, [*goals, update(9, 2, at(25), (1, 0))]))
    assert collect_sorted(job.alerts.read(), *columns) == [
        (2, 1, "goal"),
        (4, 1, "goal"),
        (9, 1, "goal"),
    ]

    deliver(
        job,
        make_feed_df(
            spark, [update(1, 1, at(23), (1, 0)), update(3, 1, at(26), (3, 0))]
        ),
    )
    expected = [(1, 1, "goal"), (3, 2, "goal"), (4, -1, "taken_back"), (9, 1, "goal")]
    assert collect_sorted(job.alerts.read(), *columns) == expected


def test_kickoffs_join_to_results_regardless_of_arrival_order(spark, deliver, tmp_path):
    job = KickoffToResultJob(spark, str(tmp_path / "job"))
    columns = ["start_update_id", "end_update_id", "elapsed_seconds"]
    kickoff_1, kickoff_2, kickoff_3 = (
        update(n, n, at(23), (0, 0), status="IN_PLAY") for n in (1, 2, 3)
    )
    deliver(
        job, make_feed_df(spark, [kickoff_1, kickoff_3, update(12, 2, at(25), (1, 0))])
    )
    assert collect_sorted(job.pairs.read(), *columns) == [
        (1, None, None),
        (3, None, None),
    ]

    results = [update(11, 1, at(27), (1, 0)), update(13, 3, at(27.01), (1, 0))]
    deliver(job, make_feed_df(spark, [kickoff_2, kickoff_1, *results]))
    assert collect_sorted(job.pairs.read(), *columns) == [
        (1, 11, 14_400),
        (2, 12, 7_200),
        (3, None, None),
    ]


def test_duplicate_in_later_batch_counts_as_delivery_but_not_as_update(
    spark, deliver, tmp_path
):
    job = UpdateRateJob(spark, str(tmp_path / "job"))
    late_update = update(1, None, at(20.5), received_at=at(90))
    deliver(job, make_feed_df(spark, [late_update, late_update, update(2, 1, at(45))]))
    deliver(job, make_feed_df(spark, [late_update, update(3, 1, at(20))]))
    counts = collect_sorted(
        job.hourly.read(), "window_start", "deliveries", "updates", "late_updates"
    )
    assert counts == [(at(20), 4, 2, 1), (at(45), 1, 1, 0)]


def test_late_failure_merges_two_incidents(spark, deliver, tmp_path):
    job = SourceOutagesJob(spark, str(tmp_path / "job"))
    columns = ["feed", "first_failure", "last_failure", "failures", "connection_errors"]
    separate_failures = [
        response(n, run_ts=at(hour), http_status=500) for n, hour in enumerate([8, 40])
    ]
    other_feed_failure = response(5, feed="other", run_ts=at(23), http_status=429)
    deliver(
        job,
        make_responses_df(
            spark, [*separate_failures, other_feed_failure, response(6, run_ts=at(23))]
        ),
    )
    assert job.incidents.read().count() == 3

    deliver(
        job, make_responses_df(spark, [response(7, run_ts=at(24), http_status=None)])
    )
    expected = [("main", at(8), at(40), 3, 1), ("other", at(23), at(23), 1, 0)]
    assert collect_sorted(job.incidents.read(), *columns) == expected


def test_state_store_count_is_independent_of_shuffle_partitions(
    spark, deliver, tmp_path
):
    with overriding(spark, {STATE_STORES_SETTING: 2}):
        deliver(
            ScoreAlertsJob(spark, str(tmp_path / "job")),
            make_feed_df(spark, [update(1, 1, at(0))]),
        )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_and_caller_sessions_preserve_shuffle_partitions(spark, deliver):
    class ConfigRecordingJob(StreamJob):
        def track(self, stream):
            return stream.groupBy("match_id").count()

        def apply(self, batch_df, batch_id):
            for session in (spark, batch_df.sparkSession):
                observed_settings.add(session.conf.get("spark.sql.shuffle.partitions"))
            assert batch_df.count() == 1

    observed_settings = set()
    with overriding(spark, {STATE_STORES_SETTING: 2}):
        deliver(ConfigRecordingJob(), make_feed_df(spark, [update(1, 1, at(0))]))
    assert observed_settings == {"8"}


@pytest.mark.parametrize("count", [1, 3])
def test_split_into_batches_emits_each_row_once_in_arrival_order(spark, count):
    feed_df = make_feed_df(spark, [update(n, 1, at(n)) for n in range(9)])
    batches = [
        collect_sorted(batch, "update_id")
        for batch in split_into_batches(feed_df, "received_at", count)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == [(n,) for n in range(9)]
