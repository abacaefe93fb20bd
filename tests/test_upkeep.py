"""Tests for table contents after merges, repairs and maintenance jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from pitchlake.operators.merge import MergeCounts
from pitchlake.plans import bronze, gold, maintenance, silver
from pitchlake.plans.medallion import run_day
from pitchlake.plans.migration import import_table
from pitchlake.quality.queries import gold_silver_drift
from pitchlake.sources.tables import WriteRejected, StagedWrite
from tests.support.build import (
    DAY,
    RUN_TS,
    make_bronze_df,
    entry,
    envelope,
    make_feed_df,
    write_landing_file,
    bronze_row,
    match,
    to_local_path,
    make_silver_df,
    update,
)
from tests.support.compare import collect_sorted
from tests.support.stops import stopping_at

SERIE_A = "Brasileirão Série A"
EARLIER = datetime(2026, 1, 3, 19)


@pytest.fixture
def store(spark, lake):
    """Return a function that seeds silver with the given matches and builds gold from it."""

    def seed_tables(*matches):
        lake.silver.overwrite(make_silver_df(spark, matches))
        lake.gold.overwrite(gold.compute_daily_stats(lake.matches()))

    return seed_tables


def assert_gold_matches_silver(lake):
    assert collect_sorted(lake.figures()) == collect_sorted(
        gold.compute_daily_stats(lake.matches())
    )


class TestSilver:
    def test_feed_merge_creates_table_and_counts_invalid_rows(
        self, spark, lake, leagues
    ):
        feed = [
            update(1, 1, EARLIER, (1, 0)),
            update(2, 1, RUN_TS, (9, 9), utc_date="TBD"),
            update(3, None, RUN_TS),
            update(4, 2**31, RUN_TS),
        ]
        report = silver.merge_feed(lake.silver, make_feed_df(spark, feed), leagues)
        assert report == silver.FeedMergeReport(
            MergeCounts(inserted=1), invalid_updates=3
        )
        assert collect_sorted(
            lake.matches(), "match_id", "score_home", "league_name"
        ) == [(1, 1, SERIE_A)]

    def test_rebuild_drops_matches_missing_from_bronze(
        self, spark, lake, leagues, store
    ):
        store(match(7, kickoff=EARLIER))
        bronze_df = make_bronze_df(
            spark, [bronze_row("20260110_050000", entry(1), entry(None), None)]
        )
        assert silver.rebuild(lake.silver, bronze_df, leagues) == 2
        assert collect_sorted(lake.matches(), "match_id") == [(1,)]


class TestGold:
    def test_sql_stats_register_view_and_sort_latest_day_first(self, spark):
        matches_df = make_silver_df(
            spark, [match(1, kickoff=EARLIER), match(2, (1, 0))]
        )
        stats_df = gold.compute_daily_stats_sql(matches_df, "fixtures")
        assert [row.match_day for row in stats_df.collect()] == [DAY, EARLIER.date()]
        assert collect_sorted(stats_df) == collect_sorted(
            gold.compute_daily_stats(spark.sql("SELECT * FROM fixtures"))
        )

    def test_recompute_clears_partition_without_matches(
        self, spark, lake, leagues, store
    ):
        store(match(1, kickoff=EARLIER), match(2))
        bronze_df = make_bronze_df(spark, [bronze_row("20260110_050000")])
        gold.recompute_from_bronze(lake.gold, bronze_df, leagues)
        assert lake.gold.days() == [str(EARLIER.date())]

    def test_restating_unknown_league_is_noop(self, spark, lake, leagues, store):
        store(match(1, (1, 0)))
        gold.restate_league(
            lake.gold, make_feed_df(spark, []), leagues, "ZZ", date(2026, 1, 1)
        )
        assert_gold_matches_silver(lake)


class TestRepairs:
    def test_late_results_reach_silver_and_gold_on_retry_after_crash(
        self, spark, lake, store, tmp_path
    ):
        store(
            match(1, logo_home="kept.png"), match(2, (1, 1)), match(3, kickoff=EARLIER)
        )
        next_day_row = bronze_row(
            "20260111_050000", entry(1, (2, 0)), entry(2, (5, 5)), entry(4, (1, 0))
        )
        bronze_df = make_bronze_df(spark, [next_day_row])
        with stopping_at(StagedWrite, "publish", 2):
            maintenance.repair_late_results(lake, bronze_df)

        assert collect_sorted(
            maintenance.repair_late_results(lake, bronze_df), "match_id"
        ) == [(1,)]
        assert collect_sorted(
            lake.matches(), "match_id", "status", "score_home", "logo_home"
        ) == [
            (1, "FINISHED", 2, "kept.png"),
            (2, "FINISHED", 1, None),
            (3, "TIMED", None, None),
        ]
        assert_gold_matches_silver(lake)
        assert gold_silver_drift(spark, str(tmp_path / "lake")).isEmpty()
        assert maintenance.repair_late_results(lake, bronze_df).isEmpty()

    def test_refresh_leaves_no_stale_league_names_in_gold(self, lake, leagues, store):
        unknown_league_match = match(3, kickoff=EARLIER, competition_code="ZZ")
        store(match(1, league_name="Old"), match(2), unknown_league_match)
        assert maintenance.refresh_league_names(lake, leagues).count() == 2
        assert collect_sorted(lake.matches(), "league_name") == [
            (None,),
            (SERIE_A,),
            (SERIE_A,),
        ]
        assert_gold_matches_silver(lake)
        assert maintenance.refresh_league_names(lake, leagues).isEmpty()

    def test_deletes_matches_from_silver_and_gold(self, lake, store):
        store(match(1, (1, 0)), match(2, (1, 0)), match(3, kickoff=EARLIER))
        assert (
            maintenance.delete_matches(lake, lake.matches().where("match_id > 1")) == 2
        )
        assert collect_sorted(lake.matches(), "match_id") == [(1,)]
        assert_gold_matches_silver(lake)


class TestBronze:
    def test_backfill_ingests_each_file_once(self, spark, lake):
        bronze_df = make_bronze_df(
            spark, [bronze_row("20260110_050000", entry(1), at=EARLIER)]
        )
        lake.bronze.overwrite(bronze.with_lineage(bronze_df))
        write_landing_file(lake, "20260110_050000", [envelope(entry(1))])
        write_landing_file(lake, "20260111_050000", [envelope(entry(2))])
        for run_ts in (RUN_TS, datetime(2026, 2, 1)):
            bronze.ingest_missing_files(lake.bronze, lake.landing.read(), run_ts)
        ingested_rows = collect_sorted(lake.bronze.read(), "matches.id", "ingestion_ts")
        assert ingested_rows == [([1], EARLIER), ([2], RUN_TS)]

    def test_deduplication_removes_only_duplicates_after_crash(self, spark, lake):
        original_row = bronze_row(
            "20260110_050000", entry(1, referees=[{"id": 5, "name": "Ana"}]), at=EARLIER
        )
        malformed_row = bronze_row("copy", code=None, matches=None)
        bronze_rows = [
            original_row,
            original_row,
            {**original_row, "ingestion_ts": RUN_TS},
            malformed_row,
            malformed_row,
        ]
        lake.bronze.overwrite(bronze.with_lineage(make_bronze_df(spark, bronze_rows)))
        with stopping_at(StagedWrite, "publish"):
            bronze.deduplicate_envelopes(lake.bronze)

        assert collect_sorted(
            bronze.deduplicate_envelopes(lake.bronze), "removed_rows"
        ) == [(1,), (2,)]
        expected_df = bronze.with_lineage(
            make_bronze_df(spark, [original_row, malformed_row])
        )
        assert collect_sorted(lake.bronze.read()) == collect_sorted(expected_df)
        assert collect_sorted(
            bronze.deduplicate_envelopes(lake.bronze), "removed_rows"
        ) == [(0,), (0,)]

    def test_large_arrays_increase_parallelism_and_sort_runs_after_shuffle(
        self, spark, lake, monkeypatch
    ):
        cores = spark.sparkContext.defaultParallelism
        original_row = bronze_row(
            "20260110_050000", *map(entry, range(20 * cores)), at=EARLIER
        )
        bronze_df = make_bronze_df(
            spark, [original_row, {**original_row, "ingestion_ts": RUN_TS}]
        )
        lake.bronze.overwrite(bronze.with_lineage(bronze_df))
        written_dfs = []
        monkeypatch.setattr(bronze, "_ENTRIES_PER_TASK", 10)
        monkeypatch.setattr(
            lake.bronze, "replace_days", lambda df, *_: written_dfs.append(df)
        )
        bronze.deduplicate_envelopes(lake.bronze)

        [deduplicated_df] = written_dfs
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan.rpartition("Exchange")[2]
        assert deduplicated_df.rdd.getNumPartitions() > 4 * cores
        assert collect_sorted(deduplicated_df, "size(matches)", "ingestion_ts") == [
            (20 * cores, EARLIER)
        ]

    def test_keeps_distinct_envelopes_with_same_file_and_competition(
        self, lake, leagues
    ):
        write_landing_file(
            lake, "20260110_050000", [envelope(entry(1)), envelope(entry(2))]
        )
        run_day(lake, leagues, DAY, RUN_TS)
        bronze.deduplicate_envelopes(lake.bronze)
        assert collect_sorted(lake.bronze.read(), "matches.id") == [([1],), ([2],)]


class TestCompaction:
    @pytest.fixture
    def scattered(self, spark, lake):
        matches = [
            *map(match, range(25)),
            match(30, kickoff=EARLIER),
            match(31, kickoff=EARLIER),
        ]
        lake.silver.stage(make_silver_df(spark, matches).repartition(8)).publish()
        return collect_sorted(lake.matches())

    def test_compacts_each_partition_to_minimum_file_count(self, lake, scattered):
        maintenance.compact(lake.silver, lake.matches(), rows_per_file=10)
        partitions_df = maintenance.describe_partitions(lake.silver)
        assert collect_sorted(partitions_df, "matches", "data_files") == [
            (2, 1),
            (25, 3),
        ]
        assert collect_sorted(lake.matches()) == scattered

    def test_sizes_files_by_bytes_for_wide_rows(self, spark, lake):
        long_text_expr = "array_join(transform(sequence(1, 300), n -> md5(string(id * 300 + n))), '') AS text"
        lake.bronze.overwrite(
            spark.range(200).selectExpr(long_text_expr, f"DATE '{DAY}' AS file_day")
        )
        [data_file] = to_local_path(lake.bronze.folder).glob("file_day=*/*.parquet")
        maintenance.compact_to_size(lake.bronze, data_file.stat().st_size // 4 + 1)
        assert len(lake.bronze.read().inputFiles()) == 4

    def test_rejects_rewrite_with_missing_row(self, lake, scattered, monkeypatch):
        original_read = StagedWrite.read
        monkeypatch.setattr(
            StagedWrite,
            "read",
            lambda staged: original_read(staged).where("match_id != 3"),
        )
        with pytest.raises(WriteRejected):
            maintenance.compact(lake.silver, lake.matches())
        assert collect_sorted(lake.matches()) == scattered


class TestMigration:
    def test_pipeline_resumes_from_imported_tables_without_reingesting(
        self, spark, lake, leagues
    ):
        path = write_landing_file(lake, "20260110_050000", [envelope(entry(1, (1, 0)))])
        source_uri = f"{lake.landing.folder.path}/{path}".replace("file:", "file://")
        bronze_df = make_bronze_df(
            spark, [{**bronze_row("", entry(1, (1, 0))), "source_file": source_uri}]
        )
        timestamp_cols = ["match_timestamp_utc", "match_timestamp_br", "ingestion_ts"]
        matches_df = make_silver_df(spark, [match(1), match(2, kickoff=EARLIER)])
        column_types = {"match_id": "int", **dict.fromkeys(timestamp_cols, "timestamp")}
        cast_exprs = {
            name: col(name).cast(dtype) for name, dtype in column_types.items()
        }
        external_df = matches_df.drop("match_day").withColumns(cast_exprs)
        import_table(lake, "bronze", bronze_df)
        import_table(lake, "silver", external_df)
        assert collect_sorted(lake.matches()) == collect_sorted(matches_df)

        assert run_day(lake, leagues, DAY, RUN_TS).silver == MergeCounts(updated=1)
        assert lake.bronze.read().count() == 1
        with pytest.raises(WriteRejected, match="already"):
            import_table(lake, "silver", external_df)
