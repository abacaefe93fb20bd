"""Data lake jobs run by an operator or a scheduler. Each public method is a CLI subcommand."""

from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchlake import schemas
from pitchlake.functions.clock import to_local_date
from pitchlake.plans import (
    bronze,
    dashboard,
    extraction,
    gold,
    maintenance,
    medallion,
    migration,
    recovery,
    silver,
    withdrawal,
)
from pitchlake.quality.layers import find_duplicate_fixtures
from pitchlake.sources.filesystem import file_stream_reader
from pitchlake.sources.filesystem import Folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.leagues import read_leagues
from pitchlake.sources.snapshot import Snapshot
from pitchlake.sources.tables import DayPartitionedTable, Table
from pitchlake.streaming import layers, matches, monitors, runner

StreamingJobName = Literal[
    "silver", "live-stats", "score-alerts", "results", "update-rate", "outages"
]


class Commands:
    """Job entry points for the data lake rooted at ``lake``.

    The landing directory defaults to ``<lake>/landing``. The league list defaults to
    ``<lake>/leagues.parquet``, falling back to the built-in list. ``run_ts`` defaults to now.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        landing: str | None = None,
        leagues: str | None = None,
        run_ts: datetime | None = None,
    ):
        self._spark = spark
        self._base = lake
        self._lake = Lake.at(spark, lake, landing=landing)
        self._leagues = (
            read_leagues(spark, leagues) if leagues else Snapshot(spark, lake).leagues
        )
        self._run_ts = run_ts or datetime.now(UTC)

    def land_responses(self, responses: str) -> extraction.ExtractionReport:
        """Write landing files from a Parquet table of the provider's HTTP responses."""
        responses_df = self._read(responses, schemas.API_RESPONSES)
        return extraction.land_responses(
            responses_df, self._leagues, self._lake.landing
        )

    def land_window(self, updates: str) -> dict[str, int]:
        """Land matches for the UTC run date and the next day from a Parquet change feed."""
        updates_df = self._read(updates, schemas.MATCH_UPDATES)
        file_count = extraction.land_window(
            updates_df, self._leagues, self._lake.landing, self._run_ts
        )
        return {"files": file_count}

    def run_day(self, day: date | None = None) -> medallion.RunReport:
        """Load the files for one local date (default: today) into bronze, silver and gold."""
        day = day or to_local_date(self._run_ts)
        return medallion.run_day(self._lake, self._leagues, day, self._run_ts)

    def backfill(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> medallion.RunReport:
        """Backfill a date range (default: all dates with files) in a single job."""
        return medallion.backfill(
            self._lake, self._leagues, self._run_ts, first_day, last_day
        )

    def run_responses(self, responses: str) -> medallion.RunReport:
        """Run the pipeline from landing to gold on a Parquet table of HTTP responses."""
        responses_df = self._read(responses, schemas.API_RESPONSES)
        return medallion.run_from_responses(
            self._lake, responses_df, self._leagues, self._run_ts
        )

    def load_bronze(self) -> None:
        """Append landing files that are missing from bronze, without updating silver or gold."""
        bronze.ingest_missing_files(
            self._lake.bronze, self._lake.landing.read(), self._run_ts
        )

    def ingest(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> None:
        """Incrementally ingest new landing files, once or repeatedly at the given interval."""
        job = layers.LandingIngestJob(self._lake, self._leagues)
        stream_dir = Folder(self._spark, f"{self._base}/streams/ingest")
        # If Spark's file source has tracked this lake so far, resume from its checkpoint.
        if stream_dir.exists("checkpoint"):
            files_per_batch = files_per_batch or 2**31 - 1
        checkpoint_path = (
            f"{stream_dir.path}/{'checkpoint' if files_per_batch else 'polled'}"
        )
        runner.run(
            job, self._lake.landing.arrivals(files_per_batch), checkpoint_path, every
        )

    def follow(
        self, job: StreamingJobName, inbox: str, every: str | None = None
    ) -> None:
        """Run a streaming job on a directory of Parquet updates (API responses for outages)."""
        spark = self._spark
        stream_dir = f"{self._base}/streams/{job}"
        jobs = {
            "silver": layers.SilverUpsertJob(self._lake.silver, self._leagues),
            "live-stats": layers.LiveLeagueStatsJob(spark, stream_dir, self._leagues),
            "score-alerts": matches.ScoreAlertsJob(spark, stream_dir),
            "results": matches.KickoffToResultJob(spark, stream_dir),
            "update-rate": monitors.UpdateRateJob(spark, stream_dir),
            "outages": monitors.SourceOutagesJob(spark, stream_dir),
        }
        schema = schemas.API_RESPONSES if job == "outages" else schemas.MATCH_UPDATES
        stream_df = file_stream_reader(spark).schema(schema).parquet(inbox)
        runner.run(jobs[job], stream_df, f"{stream_dir}/checkpoint", every)

    def merge_feed(self, updates: str) -> silver.FeedMergeReport:
        """Merge a Parquet batch of the change feed into silver."""
        updates_df = self._read(updates, schemas.MATCH_UPDATES)
        return silver.merge_feed(self._lake.silver, updates_df, self._leagues)

    def merge_venues(self, updates: str) -> silver.FeedMergeReport:
        """Merge a Parquet batch of the change feed into silver, adding venues to its schema."""
        updates_df = self._read(updates, schemas.MATCH_UPDATES)
        return silver.merge_feed_with_venues(self._lake.silver, updates_df)

    def rebuild_silver(self) -> dict[str, int]:
        """Fully rebuild silver from bronze."""
        rejected_count = silver.rebuild(
            self._lake.silver, self._lake.bronze.read(), self._leagues
        )
        return {"rejected_ids": rejected_count}

    def recompute_gold(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Recompute gold from bronze for a date range (default: all dates in bronze)."""
        in_range = col("file_day").between(str(first_day), str(last_day))
        envelopes_df = self._lake.bronze.read().where(in_range)
        gold.recompute_from_bronze(self._lake.gold, envelopes_df, self._leagues)

    def restate_league(self, updates: str, code: str, first_day: date) -> None:
        """Restate one league's gold rows from a Parquet change feed, starting at a given date."""
        updates_df = self._read(updates, schemas.MATCH_UPDATES)
        gold.restate_league(self._lake.gold, updates_df, self._leagues, code, first_day)

    def repair_results(self) -> dict[str, int]:
        """Update silver and gold with late-arriving final scores found only in bronze."""
        repaired_df = maintenance.repair_late_results(
            self._lake, self._lake.bronze.read()
        )
        return {"repaired": repaired_df.count()}

    def refresh_leagues(self) -> dict[str, int]:
        """Refresh league names in silver and gold from the current league list."""
        return {
            "renamed": maintenance.refresh_league_names(
                self._lake, self._leagues
            ).count()
        }

    def dedupe_bronze(self) -> dict[str, int]:
        """Deduplicate bronze rows from files that were loaded more than once."""
        dedup_report_df = bronze.deduplicate_envelopes(self._lake.bronze)
        return {"removed": dedup_report_df.agg(F.sum("removed_rows")).first()[0] or 0}

    def dedupe_fixtures(self) -> dict[str, int]:
        """Deduplicate fixtures stored under multiple IDs in silver and update gold."""
        duplicates_df = find_duplicate_fixtures(
            self._lake.matches(), prefer_results=True
        )
        return {
            "removed": maintenance.delete_matches(
                self._lake, duplicates_df.where("NOT is_kept")
            )
        }

    def withdraw_files(self, first: datetime, last: datetime) -> dict[str, int]:
        """Quarantine files in a local timestamp range from all layers to ``<lake>/withdrawn``."""
        quarantine = DayPartitionedTable(
            self._spark, f"{self._base}/withdrawn", "file_day"
        )
        outcomes_df = withdrawal.withdraw_files(
            self._lake, self._leagues, quarantine, first, last
        )
        return dict(outcomes_df.groupBy("action").count().collect())

    def recover_fields(self) -> None:
        """Backfill silver with the team IDs and venues found only in the landing files."""
        recovery.recover_dropped_fields(self._lake.silver, self._lake.landing.read())

    def compact(
        self, layer: migration.StoredLayer, file_bytes: int = maintenance.FILE_BYTES
    ) -> None:
        """Compact a layer's daily partitions into as few files as the target size allows."""
        maintenance.compact_to_size(getattr(self._lake, layer), file_bytes)

    def spent_folders(self, table: str, keep_days: int = 7) -> Iterator[str]:
        """List a table's superseded data directories that are past retention and safe to delete."""
        cutoff_date = self._run_ts.date() - timedelta(keep_days)
        return iter(
            Table(self._spark, f"{self._base}/{table}").spent_folders(cutoff_date)
        )

    def import_table(
        self, layer: migration.StoredLayer, source: str, format: str = "parquet"
    ) -> None:
        """Initialize a layer from an existing table in any format the Spark session can read."""
        migration.import_table(self._lake, layer, self._spark.read.load(source, format))

    def page(self, day: date | None = None, league: str | None = None) -> Iterator[str]:
        """Render the dashboard page for a date (default: today) and a league."""
        lake = Lake.at(self._spark, self._base, read_only=True)
        return dashboard.render_page_lines(
            lake, day or to_local_date(self._run_ts), league
        )

    def export_pages(self, target: str) -> None:
        """Export a precomputed JSON dashboard page for each date and league."""
        dashboard.export_pages(self._lake.matches(), target)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)
