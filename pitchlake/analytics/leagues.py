"""League standings, goal aggregates and trends, and scheduling statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    hour,
    lag,
    trunc,
    unix_date,
    weekday,
    when,
)

from pitchlake.analytics.sides import KICKOFF_ORDER, get_team_results
from pitchlake.functions.clock import at_hour, add_seconds
from pitchlake.functions.football import (
    MATCH_DURATION_SECONDS,
    match_goals,
    goals_per_match,
    has_final_score,
    is_played_as_scheduled,
)
from pitchlake.operators.groups import join_null_safe, top_per_key, with_rank
from pitchlake.plans.extraction import RUN_HOURS_UTC
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.session import materialize

SEASON_KEYS = ("competition_code", "season")

# Maximum number of point levels that a single row is exploded into.
_POINTS_BUCKET_WIDTH = 1024


def compute_standings(silver: DataFrame) -> DataFrame:
    """Rank teams per competition and season by points, goal difference, then goals scored."""
    totals = materialize(
        get_team_results(silver)
        .groupBy(*SEASON_KEYS, "team")
        .agg(
            count("*").alias("played"),
            F.expr("count_if(outcome = 'W') AS won"),
            F.expr("count_if(outcome = 'D') AS drawn"),
            F.expr("count_if(outcome = 'L') AS lost"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            (F.sum("goals_for") - F.sum("goals_against")).alias("goal_difference"),
            F.sum("points").alias("points"),
        )
    )
    ranked = with_rank(
        totals, SEASON_KEYS, ["points", "goal_difference", "goals_for"], "position"
    )
    return ranked.select(
        *SEASON_KEYS, "team", "position", *totals.drop(*SEASON_KEYS, "team").columns
    )


def compute_daily_standings(silver: DataFrame) -> DataFrame:
    """Compute each team's cumulative matches, points and position after each day it played.

    Points never decrease, so the teams with more than p points are those that have ever passed p.
    Each team is counted once per point level it passes. A running sum per level then ranks all
    teams without building the full standings for every day.
    """
    team_window = Window.partitionBy(*SEASON_KEYS, "team").orderBy("match_day")
    running_totals = materialize(
        get_team_results(silver)
        .groupBy(*SEASON_KEYS, "team", "match_day")
        .agg(count("*").alias("results"), F.sum("points").alias("earned"))
        .withColumns(
            {
                "played": F.sum("results").over(team_window),
                "points": F.sum("earned").over(team_window),
            }
        )
    )
    # Pre-aggregate teams with the same points range, and split wide ranges into buckets.
    bucket_starts = F.expr(
        f"explode(sequence(points - earned, points, {_POINTS_BUCKET_WIDTH}))"
    )
    bucket_counts = (
        running_totals.withColumn("low", bucket_starts)
        .groupBy(*SEASON_KEYS, "match_day", "low", "points")
        .agg(count("*").alias("teams"))
    )
    point_levels = F.expr(
        f"explode(sequence(low, least(low + {_POINTS_BUCKET_WIDTH - 1}, points)))"
    )
    level_window = Window.partitionBy(*SEASON_KEYS, "level").orderBy("match_day")
    positions = (
        bucket_counts.withColumn("level", point_levels)
        .groupBy(*SEASON_KEYS, "level", "match_day")
        .agg(F.expr("sum(IF(level < points, teams, 0)) AS passed"))
        .select(
            *SEASON_KEYS,
            "match_day",
            col("level").alias("points"),
            (F.sum("passed").over(level_window) + 1).cast("int").alias("position"),
        )
    )
    ranked = join_null_safe(
        running_totals, positions, [*SEASON_KEYS, "match_day", "points"]
    )
    return ranked.drop("results", "earned")


def compute_goal_totals(silver: DataFrame) -> DataFrame:
    """Roll up match counts and goals by month, season, league and grand total.

    Average goals are reported both for all matches and for finished matches only.
    """
    keys = ["league_name", "season", "match_month"]
    measures = {
        "total_matches": count("*"),
        "total_goals": F.sum(match_goals()),
        "finished_matches": count_if(has_final_score()),
        "finished_goals": F.sum(when(has_final_score(), match_goals())),
    }
    # Pre-aggregate by month, because rollup replicates its input once per grouping level.
    monthly_totals = (
        silver.withColumn("match_month", trunc("match_day", "month"))
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    rollup_totals = monthly_totals.rollup(*keys).agg(
        F.expr(
            "decode(grouping_id(), 0, 'month', 1, 'season', 3, 'league', 'all') AS level"
        ),
        *(F.sum(name).alias(name) for name in measures),
    )
    return rollup_totals.select(
        "level",
        *keys,
        "total_matches",
        "total_goals",
        goals_per_match("total_goals", "total_matches")
        .cast("double")
        .alias("avg_goals_match"),
        "finished_matches",
        goals_per_match("finished_goals", "finished_matches")
        .cast("double")
        .alias("avg_goals_finished"),
    )


def compute_goal_trend(silver: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute daily matches and goals per league, with rolling stats over ``window_days`` days."""
    league_window = Window.partitionBy("league_name").orderBy(unix_date("match_day"))
    rolling_window = league_window.rangeBetween(1 - window_days, 0)
    return (
        compute_daily_stats(silver)
        .drop("avg_goals_match")
        .withColumns(
            {
                "window_matches": F.sum("total_matches").over(rolling_window),
                "window_goals": F.sum("total_goals").over(rolling_window),
                "previous_day": lag("match_day").over(league_window),
            }
        )
        .select(
            "league_name",
            "match_day",
            "total_matches",
            "total_goals",
            "window_matches",
            "window_goals",
            goals_per_match("window_goals", "window_matches")
            .cast("double")
            .alias("window_avg_goals"),
            "previous_day",
        )
    )


def get_highest_scoring_matches(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest-scoring finished matches per competition and season.

    Ties are broken by earliest kick-off.
    """
    finished = silver.where(has_final_score()).withColumn("goals", match_goals())
    return top_per_key(
        finished, SEASON_KEYS, [desc("goals"), *KICKOFF_ORDER], top_n, "place"
    ).select(
        *SEASON_KEYS,
        "place",
        "match_id",
        "home_team",
        "away_team",
        "score_home",
        "score_away",
        "goals",
    )


def compute_kickoff_distribution(silver: DataFrame) -> DataFrame:
    """Count each league's kick-offs by local weekday (Monday is 1) and six-hour time slot.

    ``after_last_run`` counts matches that end after the day's last scheduled extraction,
    whose results the daily job therefore never ingests.
    """
    time_slot = floor(hour("match_timestamp_br") / 6)
    end_time = add_seconds(col("match_timestamp_utc"), MATCH_DURATION_SECONDS)
    last_run_time = at_hour(col("match_day"), max(RUN_HOURS_UTC))
    return silver.groupBy(
        "league_name", (weekday("match_day") + 1).alias("weekday")
    ).agg(
        *(
            count_if(time_slot == index).alias(name)
            for index, name in enumerate(["night", "morning", "afternoon", "evening"])
        ),
        count("*").alias("matches"),
        count_if(end_time > last_run_time).alias("after_last_run"),
    )


def compute_peak_concurrency(silver: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent matches, and when it occurs, per league and day.

    Concurrency is measured at each of the day's kick-offs with a sweep line: a running sum is
    incremented when a match starts and decremented when it ends. The sum is partitioned by
    league and UTC date, so a match that spans midnight is included under both dates.
    """
    kickoffs = (
        silver.where(is_played_as_scheduled())
        .groupBy(
            "league_name", "match_day", col("match_timestamp_utc").alias("kickoff")
        )
        .agg(count("*").alias("matches"))
        .withColumn("whistle", add_seconds(col("kickoff"), MATCH_DURATION_SECONDS))
    )
    events = kickoffs.selectExpr(
        "*", "explode(array_distinct(array(date(kickoff), date(whistle)))) AS utc_day"
    ).selectExpr("*", "stack(2, kickoff, matches, whistle, -matches) AS (at, change)")
    concurrency = F.sum("change").over(
        Window.partitionBy("league_name", "utc_day").orderBy("at")
    )
    return (
        events.withColumn("running", concurrency)
        .where("change > 0 AND utc_day = date(kickoff)")
        .groupBy("league_name", "match_day")
        .agg(
            F.sum("matches").alias("matches"),
            F.max("running").alias("peak"),
            F.expr("min_by(kickoff, struct(-running, kickoff)) AS peak_at"),
        )
    )
