"""Gold layer: match and goal aggregates per league and local date.

Matches of every status are included and null scores count as 0, so unplayed matches lower the
average. Matches with a null league name form their own group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pitchlake.functions.football import match_goals, goals_per_match
from pitchlake.operators.merge import DeriveDays, replace_where
from pitchlake.plans.bronze import with_lineage
from pitchlake.plans.cleansing import SCORE_FIELDS, get_daily_matches
from pitchlake.plans.feed import get_latest_valid_updates
from pitchlake.sources.leagues import with_league_name
from pitchlake.sources.tables import DayPartitionedTable, collect_distinct_days

DAILY_STATS_SQL = """
    SELECT *, double(round(CAST(total_goals AS decimal(19, 0)) / total_matches, 2))
                  AS avg_goals_match
    FROM (SELECT league_name, match_day, count(*) AS total_matches,
                 sum(zeroifnull(score_home) + zeroifnull(score_away)) AS total_goals
          FROM IDENTIFIER(:matches)
          GROUP BY ALL)
    ORDER BY match_day DESC, league_name
"""


def compute_daily_stats(
    matches: DataFrame, leagues: DataFrame | None = None, **count_conditions: Column
) -> DataFrame:
    """Aggregate ``matches`` into gold metrics, plus a match count for each of ``count_conditions``.

    ``league_name`` is looked up in ``leagues`` if given; otherwise ``matches`` must contain it.
    The join runs after pre-aggregating by competition, so it never shuffles match-level rows.
    """
    measures = {
        "total_matches": lit(1),
        "total_goals": match_goals(),
        **{
            name: when(condition, 1).otherwise(0)
            for name, condition in count_conditions.items()
        },
    }
    totals = matches.groupBy(
        "league_name" if leagues is None else "competition_code", "match_day"
    ).agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    if leagues is not None:
        totals = (
            with_league_name(totals, leagues)
            .groupBy("league_name", "match_day")
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
    avg_goals = (
        goals_per_match("total_goals", "total_matches")
        .cast("double")
        .alias("avg_goals_match")
    )
    return totals.select(
        "league_name",
        "match_day",
        "total_matches",
        "total_goals",
        avg_goals,
        *count_conditions
    )


def compute_daily_stats_sql(silver: DataFrame, view_name: str = "silver") -> DataFrame:
    """Register silver as a temp view and compute the gold metrics in SQL, newest day first."""
    silver.createOrReplaceTempView(view_name)
    return silver.sparkSession.sql(DAILY_STATS_SQL, args={"matches": view_name})


def derive_from_silver(gold: DayPartitionedTable) -> DeriveDays:
    """Return a callback that recomputes gold for the days a silver merge or rewrite affects."""
    return lambda matches, days: gold.replace_days(compute_daily_stats(matches), days)


def recompute_from_bronze(
    gold: DayPartitionedTable, bronze: DataFrame, leagues: DataFrame
) -> None:
    """Overwrite gold for every day with a file in ``bronze``, even if no matches remain."""
    days = [
        day
        for day in collect_distinct_days(with_lineage(bronze), col("file_day"))
        if day
    ]
    gold.replace_days(
        compute_daily_stats(get_daily_matches(bronze, SCORE_FIELDS), leagues), days
    )


def restate_league(
    gold: DayPartitionedTable,
    updates: DataFrame,
    leagues: DataFrame,
    code: str,
    first_day: date,
) -> None:
    """Recompute one league's metrics from the change feed, starting at ``first_day``.

    Covers every competition code with the same league name as ``code``. An unknown code is
    a no-op.
    """
    league = leagues.where(col("code") == code).first()
    if league is None:
        return
    in_scope = (col("league_name") == league.league_name) & (
        col("match_day") >= first_day
    )
    restated = compute_daily_stats(get_latest_valid_updates(updates), leagues).where(
        in_scope
    )
    replace_where(gold, restated, in_scope)
