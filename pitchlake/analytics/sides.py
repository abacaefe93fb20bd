"""Reshape matches to one row per team per match, the grain that most reports need."""

from pyspark.sql import DataFrame

from pitchlake.functions.football import is_result

KICKOFF_ORDER = ("match_timestamp_utc", "match_id")


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row, dropping sides with a null team name.

    Keeps all match columns and adds ``team``, ``opponent``, ``is_home``, ``goals_for``,
    ``goals_against`` and ``crest``. ``crest`` is null when the logo is missing or empty.
    """
    # Explode only a flag so that column pruning can still skip unused columns at read time.
    return (
        matches.selectExpr("*", "explode(array(true, false)) AS is_home")
        .selectExpr(
            "*",
            "IF(is_home, home_team, away_team) AS team",
            "IF(is_home, away_team, home_team) AS opponent",
            "IF(is_home, score_home, score_away) AS goals_for",
            "IF(is_home, score_away, score_home) AS goals_against",
            "nullif(IF(is_home, logo_home, logo_away), '') AS crest",
        )
        .where("team IS NOT NULL")
    )


def get_team_results(silver: DataFrame) -> DataFrame:
    """Return one row per side of each result, with its ``outcome`` (W, D or L) and ``points``."""
    return explode_match_sides(silver.where(is_result())).selectExpr(
        "*",
        """CASE WHEN goals_for > goals_against THEN 'W'
                WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS outcome""",
        """CASE WHEN goals_for > goals_against THEN 3
                WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points""",
    )
