"""Rating and forecast queries over a snapshot folder.

Each forecast trains on data before its ``cutoff`` and returns predictions from the cutoff onwards,
alongside the actual results.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pitchlake.functions.clock import utc_literal
from pitchlake.functions.football import is_result, match_outcome
from pitchlake.models.elo import compute_elo_ratings
from pitchlake.models.goals import GoalModel
from pitchlake.models.live import LiveModel, get_final_outcomes
from pitchlake.models.seasons import projected_points
from pitchlake.models.strength import compute_strength_ratings
from pitchlake.models.styles import cluster_team_styles
from pitchlake.sources.snapshot import Snapshot

FIXTURE_CUTOFF = datetime(2018, 9, 1)
LIVE_CUTOFF = datetime(2019, 2, 10)


def _split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(time_col) < utc_literal(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's Elo rating per competition."""
    return compute_elo_ratings(Snapshot(spark, folder).silver)


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate all teams on a common strength scale, measured in goals."""
    return compute_strength_ratings(Snapshot(spark, folder).silver)


def team_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group teams into four clusters by goals scored, goals conceded and draw rate."""
    return cluster_team_styles(Snapshot(spark, folder).silver)


def expected_goals_model(
    spark: SparkSession, folder: str, cutoff: datetime = FIXTURE_CUTOFF
) -> DataFrame:
    """Predict expected home and away goals for each fixture from ``cutoff`` onwards."""
    train_df, test_df = _split_at_cutoff(
        Snapshot(spark, folder).silver, "match_timestamp_utc", cutoff
    )
    forecasts = GoalModel.fit(train_df).with_expected_goals(test_df)
    return forecasts.select(
        "match_id",
        "expected_home",
        "expected_away",
        when(is_result(), col("score_home")).alias("actual_home"),
        when(is_result(), col("score_away")).alias("actual_away"),
    )


def match_outcome_model(
    spark: SparkSession, folder: str, cutoff: datetime = FIXTURE_CUTOFF
) -> DataFrame:
    """Predict home win, draw and away win probabilities for fixtures from ``cutoff`` onwards."""
    train_df, test_df = _split_at_cutoff(
        Snapshot(spark, folder).silver, "match_timestamp_utc", cutoff
    )
    forecasts = GoalModel.fit(train_df).with_outcome_probabilities(test_df)
    actual = when(is_result(), match_outcome()).alias("actual")
    return forecasts.select("match_id", "p_home", "p_draw", "p_away", actual)


def season_projection(
    spark: SparkSession, folder: str, cutoff: datetime = FIXTURE_CUTOFF
) -> DataFrame:
    """Project each team's end-of-season points as of ``cutoff``."""
    return projected_points(
        *_split_at_cutoff(Snapshot(spark, folder).silver, "match_timestamp_utc", cutoff)
    )


def live_win_probability(
    spark: SparkSession, folder: str, cutoff: datetime = LIVE_CUTOFF
) -> DataFrame:
    """Predict win, draw and loss probabilities for each in-play update from ``cutoff`` onwards."""
    updates = Snapshot(spark, folder).match_updates
    train_df, test_df = _split_at_cutoff(updates, "updated_at", cutoff)
    forecasts = (
        LiveModel.fit(train_df)
        .predict(test_df)
        .join(get_final_outcomes(updates), "match_id", "left")
    )
    return forecasts.select(
        "update_id", "match_id", "p_home", "p_draw", "p_away", "actual"
    )
