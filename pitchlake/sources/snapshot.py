"""A snapshot: one folder with a Parquet export of each input, as ``<table>.parquet``.

A lake folder can also be read as a snapshot, using its layers instead of the exports, so every
report and audit can run on either.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchlake import schemas
from pitchlake.functions.file_names import parse_file_timestamp
from pitchlake.sources.filesystem import Folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.leagues import read_leagues
from pitchlake.sources.tables import empty_dataframe


class Snapshot:
    """Reads the tables under ``path`` with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def api_responses(self) -> DataFrame:
        """One row per HTTP request made by an extraction run."""
        return self._on_every_core(self._export("api_responses", schemas.API_RESPONSES))

    @property
    def match_updates(self) -> DataFrame:
        """The provider's change feed, with the full match state in each published update."""
        return self._export("match_updates", schemas.MATCH_UPDATES)

    @property
    def landing_files(self) -> DataFrame:
        """One row per file in the landing folder; empty for a lake with no landed files."""
        if self._lacks_export("landing_files"):
            return self._lake().landing.read_everything()
        return self._on_every_core(self._export("landing_files", schemas.LANDING_FILES))

    def landed_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the ``landing_files`` whose file name timestamp falls in a local date range.

        For a lake, files outside the range are not opened.
        """
        if self._lacks_export("landing_files"):
            return self._lake().landing.read_between(start_date, end_date)
        file_date = parse_file_timestamp(col("file_path")).cast("date")
        return self.landing_files.where(
            file_date.between(str(start_date), str(end_date))
        )

    @property
    def bronze(self) -> DataFrame:
        """The envelopes loaded by earlier runs."""
        if self._folder.exists("bronze"):
            return self._lake().bronze.read()
        return self._export("bronze_history", schemas.BRONZE)

    @property
    def silver(self) -> DataFrame:
        """One row per match, with its local ``match_day``."""
        if self._folder.exists("silver"):
            return self._lake().matches().select(*schemas.SILVER_COLUMNS, "match_day")
        matches_df = self._export("silver_matches", schemas.SILVER)
        return matches_df.withColumn(
            "match_day", col("match_timestamp_br").cast("date")
        )

    @property
    def gold(self) -> DataFrame:
        """The stored daily stats; empty if the table does not exist."""
        if self._folder.exists("gold"):
            return self._lake().figures()
        if self._lacks_export("gold_daily_stats"):
            return empty_dataframe(self.spark, schemas.GOLD)
        return self._export("gold_daily_stats", schemas.GOLD)

    def silver_on(self, day: date) -> DataFrame:
        """Read only ``day`` from ``silver``; the result is empty if the table does not exist."""
        if self._folder.exists("silver") or self._lacks_export("silver_matches"):
            return self._lake().matches([day])
        return self.silver.where(col("match_day") == day)

    def gold_on(self, day: date) -> DataFrame | None:
        """Read only ``day`` from ``gold``, or return None if the table does not exist."""
        if self._folder.exists("gold"):
            return self._lake().figures([day])
        if self._lacks_export("gold_daily_stats"):
            return None
        return self.gold.where(col("match_day") == day)

    @property
    def served_lake(self) -> Lake | None:
        """The folder as a read-only lake, or None if it has no gold layer."""
        return self._lake() if self._folder.exists("gold") else None

    @property
    def leagues(self) -> DataFrame:
        """The league lookup table from the folder, falling back to the default leagues."""
        has_export = self._folder.exists("leagues.parquet")
        return read_leagues(
            self.spark, f"{self._folder.path}/leagues.parquet" if has_export else None
        )

    def _lake(self) -> Lake:
        return Lake.at(self.spark, self._folder.path, read_only=True)

    def _lacks_export(self, table_name: str) -> bool:
        """Return whether the folder exists but has no export of ``table_name``.

        A missing folder is an error, which the subsequent read will raise.
        """
        return self._folder.exists() and not self._folder.exists(
            f"{table_name}.parquet"
        )

    def _export(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._folder.path}/{table_name}.parquet"
        )

    def _on_every_core(self, df: DataFrame) -> DataFrame:
        """Repartition to the default parallelism, unless ``df`` already has enough partitions.

        JSON compresses so well that a single input split can be expensive to parse.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() >= parallelism
            else df.repartition(parallelism)
        )
