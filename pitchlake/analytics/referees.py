"""Reports on match officials, who are listed in each source record but not stored in silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    posexplode,
    when,
)

from pitchlake.functions.clock import parse_instant, whole_seconds_between
from pitchlake.functions.football import (
    MATCH_DURATION_SECONDS,
    match_goals,
    has_final_score,
    is_played_as_scheduled,
)
from pitchlake.operators.intervals import join_within
from pitchlake.plans.cleansing import get_latest_entries, explode_matches
from pitchlake.plans.feed import get_latest_updates
from pitchlake.session import materialize

# Role that identifies a match's main referee.
MAIN_ROLE = "REFEREE"


def extract_assignments(bronze: DataFrame) -> DataFrame:
    """Return one row per official listed in the latest extracted entry for each match."""
    entries = explode_matches(bronze, ["referees"]).dropna(subset=["file_ts", "raw_id"])
    return (
        get_latest_entries(entries, ["raw_id"])
        .select(
            "raw_id",
            "competition_code",
            posexplode("referees").alias("offset", "official"),
        )
        .selectExpr(
            "raw_id AS match_id",
            "offset + 1 AS position",
            "competition_code",
            "official.id AS referee_id",
            "official.name AS referee_name",
            "official.nationality",
            "official.type AS role",
        )
    )


def _explode_referees(updates: DataFrame) -> DataFrame:
    """Explode each match's latest published update into one row per distinct ``referee_id``."""
    referee_ids = array_distinct(array_compact("referees.id"))
    return get_latest_updates(updates).withColumn("referee_id", explode(referee_ids))


def compute_workload(updates: DataFrame) -> DataFrame:
    """Compute each referee's assignment counts, goals per match and home win rate.

    Goals and home wins cover only finished matches in which they were the main referee.
    """

    def has_same_referee_id(official: Column) -> Column:
        return official["id"] == col("referee_id")

    led_finished_match = array_contains("listings.type", MAIN_ROLE) & has_final_score()
    return (
        _explode_referees(updates)
        .withColumn("listings", F.filter("referees", has_same_referee_id))
        .groupBy("referee_id")
        .agg(
            F.min(array_min("listings.name")).alias("referee_name"),
            count("*").alias("matches"),
            count_distinct("competition_code").alias("competitions"),
            count_if(led_finished_match).alias("led"),
            avg(when(led_finished_match, match_goals())).alias("goals_per_match"),
            avg(when(led_finished_match, expr("int(score_home > score_away)"))).alias(
                "home_win_share"
            ),
        )
    )


def find_double_bookings(updates: DataFrame) -> DataFrame:
    """Find pairs of overlapping matches that share a referee, with the earlier match first."""
    assignments = materialize(
        _explode_referees(updates)
        .where(is_played_as_scheduled())
        .select(
            "referee_id", "match_id", parse_instant(col("utc_date")).alias("kickoff")
        )
        .dropna()
    )
    candidate_pairs = join_within(
        assignments.toDF("referee_id", "first_match_id", "first_kickoff"),
        assignments.toDF("referee_id", "second_match_id", "second_kickoff"),
        "referee_id",
        ("first_kickoff", "second_kickoff"),
        MATCH_DURATION_SECONDS,
    )
    gap = whole_seconds_between(col("first_kickoff"), col("second_kickoff"))
    return (
        candidate_pairs.where(
            "first_kickoff < second_kickoff OR first_match_id < second_match_id"
        )
        .select(
            "referee_id", "first_match_id", "second_match_id", gap.alias("gap_seconds")
        )
        .where(col("gap_seconds") < MATCH_DURATION_SECONDS)
    )
