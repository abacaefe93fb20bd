"""Dashboard views: the league selector, match cards and daily goal statistics."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from pitchlake import schemas
from pitchlake.functions.football import match_goals, goals_per_match
from pitchlake.operators.timeline import Timeline
from pitchlake.session import materialize
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable, empty_dataframe

# Display placeholders for a missing kick-off time or team name.
UNKNOWN_TIME = "--:--"
UNKNOWN_TEAM = "?"


def build_match_cards(silver: DataFrame) -> DataFrame:
    """Build one card per match. Missing crests fall back to the team name and null scores to 0."""
    if "match_time" not in silver.columns:
        silver = silver.withColumn("match_time", lit(UNKNOWN_TIME))
    return silver.selectExpr(
        "league_name",
        "match_id",
        "match_time",
        "coalesce(nullif(logo_home, ''), home_team) AS home_display",
        "coalesce(nullif(logo_away, ''), away_team) AS away_display",
        "zeroifnull(score_home) AS score_home",
        "zeroifnull(score_away) AS score_away",
    )


def format_goal_stats(gold: DataFrame) -> DataFrame:
    """Format gold's goal statistics for display: nulls as 0 and the average to two decimals."""
    return gold.distinct().selectExpr(
        "league_name",
        "match_day",
        "zeroifnull(total_goals) AS total_goals",
        "string(CAST(zeroifnull(avg_goals_match) AS decimal(22, 2))) AS avg_goals_text",
    )


def build_day_page(lake: Lake, day: date, league: str | None = None) -> DataFrame:
    """Join a day's match cards to their league's statistics, for one league or all named leagues.

    Only that day's partition is read. The page is empty if silver or gold does not exist.
    """
    league_filter = (
        isnotnull("league_name") if league is None else col("league_name") == league
    )
    cards = build_match_cards(lake.matches([day]).where(league_filter))
    goal_stats = format_goal_stats(lake.figures([day]).where(league_filter)).drop(
        "match_day"
    )
    page = cards.join(goal_stats, "league_name", "left")
    return page if lake.gold.exists() else page.limit(0)


def render_page_lines(
    lake: Lake, day: date, league: str | None = None
) -> Iterator[str]:
    """Yield ``build_day_page`` as text lines for one league, by default the day's first by name."""
    first_row = build_day_page(lake, day, league).orderBy("league_name").first()
    if first_row is None:
        yield f"No matches on {day}."
        return
    yield f"{first_row.league_name}, {day}"
    cards = build_day_page(lake, day, first_row.league_name).orderBy(
        "match_time", "match_id"
    )
    for card in cards.toLocalIterator():
        home = card.home_display or UNKNOWN_TEAM
        away = card.away_display or UNKNOWN_TEAM
        yield f"{card.match_time} {home} {card.score_home} X {card.score_away} {away}"
    if first_row.total_goals is not None:
        yield f"{first_row.total_goals} goals, {first_row.avg_goals_text} per match"


def build_league_options(silver: DataFrame) -> DataFrame:
    """Build each day's league options, numbered by name. A null league is last and disabled."""
    options = materialize(
        silver.groupBy("match_day", "league_name")
        .agg(count("*").alias("matches"))
        .withColumn("nameless", isnull("league_name"))
    )
    timeline = Timeline.of(options, "match_day", ["nameless", "league_name"])
    return timeline.with_running_counts(number=lit(True)).rows.selectExpr(
        "match_day",
        "league_name",
        "int(number) AS option_number",
        "NOT nameless AS selectable",
        "matches",
    )


def build_day_overview(silver: DataFrame, gold: DataFrame | None) -> DataFrame:
    """Join one day's league options to their goal statistics from gold, where available.

    Both inputs must already be filtered to that day. The result is empty if ``gold`` is None.
    """
    if gold is None:
        silver, gold = silver.limit(0), empty_dataframe(
            silver.sparkSession, schemas.GOLD
        )
    options = build_league_options(silver).join(
        format_goal_stats(gold), ["match_day", "league_name"], "left"
    )
    return options.select(
        "league_name",
        "option_number",
        "matches",
        isnotnull("total_goals").alias("has_stats"),
        "total_goals",
        "avg_goals_text",
    )


def render_text_pages(silver: DataFrame) -> DataFrame:
    """Render a text page per day and named league, with one line per match in kick-off order.

    A page is a single value, so a league's matches for a day must fit in one row. Only rendered
    lines are shuffled. ``build_day_page`` returns the same content row by row, without that limit.
    """

    def format_team(column: str) -> Column:
        return coalesce(column, lit(UNKNOWN_TEAM))

    score = [zeroifnull("score_home"), lit("X"), zeroifnull("score_away")]
    line = concat_ws(
        " ", "match_time", format_team("home_team"), *score, format_team("away_team")
    )
    lines = collect_list(struct("match_timestamp_utc", "match_id", line.alias("text")))
    return (
        silver.where("league_name IS NOT NULL")
        .groupBy("match_day", "league_name")
        .agg(
            count("*").alias("match_count"),
            array_join(sort_array(lines)["text"], "\n").alias("cards"),
            F.sum(match_goals()).alias("total_goals"),
        )
        .withColumn(
            "avg_goals_text",
            goals_per_match("total_goals", "match_count").cast("string"),
        )
    )


def export_pages(silver: DataFrame, output_dir: str) -> DayPartitionedTable:
    """Write the rendered text pages as UTF-8 JSON Lines under ``<output_dir>/match_day=<day>``."""
    pages = DayPartitionedTable(silver.sparkSession, output_dir, format="json")
    pages.overwrite(render_text_pages(silver))
    return pages
