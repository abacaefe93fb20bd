"""Storage layout of a data lake deployment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchlake import schemas
from pitchlake.sources.landing import LandingFolder
from pitchlake.sources.tables import Day, DayPartitionedTable, empty_dataframe


@dataclass(frozen=True)
class Lake:
    """The landing folder and medallion tables of one deployment.

    Bronze holds every ingested envelope, silver one row per match, and gold daily league stats.
    """

    landing: LandingFolder
    bronze: DayPartitionedTable
    silver: DayPartitionedTable
    gold: DayPartitionedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        landing: str | None = None,
        read_only: bool = False,
    ) -> "Lake":
        """Return a lake with the standard layout under ``root`` and an optional landing path."""
        return cls(
            landing=LandingFolder(spark, landing or f"{root}/landing"),
            bronze=DayPartitionedTable(
                spark, f"{root}/bronze", "file_day", read_only=read_only
            ),
            silver=DayPartitionedTable(spark, f"{root}/silver", read_only=read_only),
            gold=DayPartitionedTable(spark, f"{root}/gold", read_only=read_only),
        )

    def matches(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Read the silver table, or return an empty DataFrame if no run has written it yet."""
        if self.silver.exists():
            return self.silver.read(days)
        return empty_dataframe(self.silver.spark, f"{schemas.SILVER}, match_day date")

    def figures(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Read the gold table, or return an empty DataFrame if no run has written it yet."""
        if self.gold.exists():
            return self.gold.read(days)
        return empty_dataframe(self.gold.spark, schemas.GOLD)
