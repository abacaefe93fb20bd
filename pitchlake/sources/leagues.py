"""Lookup table of tracked competitions."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake import schemas

# Provider code and display name of the competitions tracked by default.
DEFAULT_LEAGUES = {
    "CL": "Champions League",
    "BSA": "Brasileirão Série A",
    "2152": "Copa Libertadores",
}


def read_leagues(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the ``(code, league_name)`` Parquet table at ``path``, or return the default leagues."""
    if path is None:
        return spark.createDataFrame(
            list(DEFAULT_LEAGUES.items()), schemas.LEAGUES
        ).hint("broadcast")
    return spark.read.schema(schemas.LEAGUES).parquet(path)


def with_league_name(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``league_name`` by joining on ``competition_code``; unmatched codes get null.

    The lookup table can grow, so the join has no broadcast hint: Spark broadcasts the table while
    it is under the auto-broadcast threshold, and otherwise shuffles and splits skewed partitions.
    """
    lookup_df = leagues.selectExpr("code AS competition_code", "league_name")
    return df.join(lookup_df, "competition_code", "left")
