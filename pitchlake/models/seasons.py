"""Season projections: points to date plus expected points from the remaining fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, zeroifnull

from pitchlake.analytics.leagues import SEASON_KEYS
from pitchlake.analytics.sides import explode_match_sides, get_team_results
from pitchlake.models.goals import GoalModel
from pitchlake.operators.groups import join_null_safe
from pitchlake.session import materialize


def projected_points(past_matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Project each team's final points for seasons with remaining ``fixtures``.

    Only the fixture schedule is used. Probabilities come from a model fitted to ``past_matches``.
    """
    scheduled = fixtures.where("home_team != away_team")
    forecasts = GoalModel.fit(past_matches).with_outcome_probabilities(scheduled)
    expected_points = explode_match_sides(forecasts).selectExpr(
        *SEASON_KEYS, "team", "3 * IF(is_home, p_home, p_away) + p_draw AS expected"
    )
    projections = (
        get_team_results(past_matches)
        .select(*SEASON_KEYS, "team", "points")
        .unionByName(expected_points, allowMissingColumns=True)
        .groupBy(*SEASON_KEYS, "team")
        .agg(
            count("points").alias("played"),
            zeroifnull(F.sum("points")).alias("points"),
            count("expected").alias("remaining"),
            F.sum(coalesce("points", "expected")).alias("projected_points"),
        )
    )
    return join_null_safe(
        projections,
        materialize(scheduled.select(*SEASON_KEYS).distinct()),
        SEASON_KEYS,
        "semi",
    )
