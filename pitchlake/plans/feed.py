"""Reduce the provider's change feed to the current state of each match.

Updates can arrive late, out of order and more than once, so recency is determined only by
``PUBLICATION_ORDER``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct

from pitchlake.functions.clock import parse_instant
from pitchlake.functions.football import is_valid_match_id
from pitchlake.operators.groups import latest_per_key
from pitchlake.plans.cleansing import with_kickoff_columns
from pitchlake.sources.leagues import with_league_name

PUBLICATION_ORDER = ("updated_at", "update_id")


def is_valid_update() -> Column:
    """Check that an update has a match id valid for silver and a parseable kick-off timestamp."""
    return (
        is_valid_match_id(col("match_id")) & parse_instant(col("utc_date")).isNotNull()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest published update for each non-null match id."""
    return latest_per_key(
        updates.where("match_id IS NOT NULL"), ["match_id"], PUBLICATION_ORDER
    )


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each match, with silver's kick-off columns added."""
    return with_kickoff_columns(get_latest_updates(updates.where(is_valid_update())))


def get_current_versions(updates: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return the latest version of each match, with its league name and version count."""
    version_counts = updates.groupBy("match_id").agg(
        count_distinct("update_id").alias("versions")
    )
    return with_league_name(
        get_latest_updates(updates).join(version_counts, "match_id"), leagues
    ).select(
        "match_id",
        "update_id",
        "updated_at",
        "competition_code",
        "league_name",
        "utc_date",
        "status",
        "home_team",
        "away_team",
        "score_home",
        "score_away",
        "versions",
    )
