"""Business rules for matches, goals and seasons, using the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when, year, zeroifnull

# The provider's match statuses.
UPCOMING_STATUSES = ("SCHEDULED", "TIMED")
LIVE_STATUSES = ("IN_PLAY", "PAUSED")
FINISHED = "FINISHED"
NOT_PLAYED_STATUSES = ("POSTPONED", "CANCELLED", "AWARDED")
KNOWN_STATUSES = (
    *UPCOMING_STATUSES,
    *LIVE_STATUSES,
    FINISHED,
    "SUSPENDED",
    *NOT_PLAYED_STATUSES,
)

# How long a match occupies its teams and officials, measured from kickoff.
MATCH_DURATION_SECONDS = 120 * 60

# Competitions whose season spans two calendar years and is identified by the earlier one.
SPLIT_YEAR_CODES = ("CL",)


def is_valid_match_id(match_id: Column) -> Column:
    """Check that the ID is non-null and fits a signed 32-bit int, as silver needs. Never null."""
    return match_id.isNotNull() & match_id.between(-(2**31), 2**31 - 1)


def has_score() -> Column:
    """Check that the home and away scores are both non-null."""
    return expr("score_home IS NOT NULL AND score_away IS NOT NULL")


def has_final_score() -> Column:
    """Check that the match is finished and both scores are non-null. Never null."""
    return col("status").eqNullSafe(FINISHED) & has_score()


def is_result() -> Column:
    """Check for a final score between distinct, non-null teams, as standings and ratings need."""
    return has_final_score() & (col("home_team") != col("away_team"))


def is_played_as_scheduled() -> Column:
    """Check that the match is not postponed, cancelled or awarded. True for a null status."""
    return col("status").isNull() | ~col("status").isin(*NOT_PLAYED_STATUSES)


def match_goals() -> Column:
    """Sum the home and away goals, treating null scores as 0."""
    return zeroifnull("score_home") + zeroifnull("score_away")


def match_outcome() -> Column:
    """Return ``H`` (home win), ``D`` (draw) or ``A`` (away win); null if either score is null."""
    home = col("score_home")
    away = col("score_away")
    return when(home > away, "H").when(home == away, "D").when(home < away, "A")


def goals_per_match(goals_col: str, matches_col: str) -> Column:
    """Return goals per match as a decimal rounded half up to two places; null for 0 matches."""
    return F.round(
        try_divide(col(goals_col).cast("decimal(19, 0)"), col(matches_col)), 2
    )


def requested_season(competition_code: Column, day: Column) -> Column:
    """Return the season to request from the provider for an extraction on ``day``."""
    return year(day).cast("bigint") - competition_code.isin(*SPLIT_YEAR_CODES).cast(
        "int"
    )
