"""Team form, streaks, head-to-head records and next fixtures, keyed by exact team name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, struct

from pitchlake.analytics.sides import (
    KICKOFF_ORDER,
    explode_match_sides,
    get_team_results,
)
from pitchlake.functions.clock import utc_literal
from pitchlake.functions.football import UPCOMING_STATUSES
from pitchlake.operators.timeline import Timeline
from pitchlake.plans.cleansing import with_kickoff_columns
from pitchlake.plans.feed import get_latest_updates


def _build_results_timeline(silver: DataFrame) -> Timeline:
    results = get_team_results(silver).select(
        "team", *KICKOFF_ORDER, "match_day", "outcome"
    )
    return Timeline.of(results, "team", KICKOFF_ORDER)


def compute_recent_form(silver: DataFrame, num_results: int = 5) -> DataFrame:
    """Compute each team's form, form points and rest days before each finished match.

    Form is the previous ``num_results`` outcomes, oldest first.
    """
    timeline = (
        _build_results_timeline(silver)
        .with_recent("recent", "outcome", num_results)
        .with_previous("previous", "match_day")
    )
    return timeline.rows.withColumn("form", array_join("recent", "")).selectExpr(
        "team",
        "match_id",
        "outcome",
        "form",
        "3 * length(translate(form, 'DL', '')) + length(translate(form, 'WL', '')) AS form_points",
        "datediff(match_day, previous.match_day) AS rest_days",
    )


def compute_streaks(silver: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    timeline = _build_results_timeline(silver).with_running_counts(
        wins=expr("outcome = 'W'"),
        draws=expr("outcome = 'D'"),
        losses=expr("outcome = 'L'"),
    )
    return timeline.per_key(_compute_longest_streaks)


def _compute_longest_streaks(counted: DataFrame) -> DataFrame:
    """Aggregate running outcome counts into streak statistics (gaps and islands).

    The running count of results that would break a streak is constant within that streak, so it
    serves as the grouping key.
    """
    streaks = counted.groupBy(
        "team",
        "outcome",
        expr(
            "decode(outcome, 'W', draws + losses, 'D', wins + losses, wins + draws) AS run"
        ),
        expr("IF(outcome = 'L', NULL, losses) AS unbeaten_run"),
    ).agg(
        count("*").alias("length"),
        F.min("match_timestamp_utc").alias("started"),
        expr("max(wins + draws + losses) AS last_result"),
    )
    unbeaten_streaks = streaks.groupBy("team", "unbeaten_run").agg(
        F.sum("length").alias("results"),
        F.min("started").alias("started"),
        expr("max(IF(outcome = 'W', length, 0)) AS winning"),
        expr("max(IF(outcome = 'L', length, 0)) AS losing"),
        F.max(struct("last_result", "outcome", "length")).alias("last_run"),
    )
    return unbeaten_streaks.groupBy("team").agg(
        F.sum("results").alias("results"),
        F.max("winning").alias("longest_winning"),
        expr("max(IF(unbeaten_run IS NULL, 0, results)) AS longest_unbeaten"),
        F.max("losing").alias("longest_losing"),
        expr("""max_by(started, struct(results, -unbeaten_run))
                  FILTER (WHERE unbeaten_run IS NOT NULL) AS unbeaten_from"""),
        F.max("last_run")["outcome"].alias("current_outcome"),
        F.max("last_run")["length"].alias("current_length"),
    )


def compute_head_to_head(silver: DataFrame) -> DataFrame:
    """Compute the head-to-head record per pair of opponents. ``team_a`` sorts first by name."""
    return (
        get_team_results(silver)
        .where("team < opponent")
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            expr("count_if(outcome = 'W') AS wins_a"),
            expr("count_if(outcome = 'L') AS wins_b"),
            expr("count_if(outcome = 'D') AS draws"),
            F.sum("goals_for").alias("goals_a"),
            F.sum("goals_against").alias("goals_b"),
            F.max(struct(*KICKOFF_ORDER, "match_day")).alias("latest"),
        )
        .selectExpr(
            "*", "latest.match_id AS last_match_id", "latest.match_day AS last_day"
        )
        .drop("latest")
    )


def get_next_fixtures(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return each team's next fixture and upcoming match count from updates received by ``as_of``."""
    cutoff = utc_literal(as_of)
    latest = with_kickoff_columns(
        get_latest_updates(updates.where(col("received_at") <= cutoff))
    )
    upcoming = latest.where(
        col("status").isin(*UPCOMING_STATUSES) & (col("match_timestamp_utc") > cutoff)
    )
    fixture = struct(
        *KICKOFF_ORDER,
        "opponent",
        "is_home",
        col("match_timestamp_br").alias("kickoff_local"),
        "competition_code",
    )
    return (
        explode_match_sides(upcoming)
        .where("is_home OR opponent IS DISTINCT FROM team")
        .groupBy("team")
        .agg(F.min(fixture).alias("next"), count("*").alias("upcoming"))
        .select("team", "next.*", "upcoming")
        .drop("match_timestamp_utc")
    )
