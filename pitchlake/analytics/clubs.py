"""Team entity resolution. Matches have no team IDs, so identity is derived from team names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from pitchlake.analytics.sides import KICKOFF_ORDER, explode_match_sides
from pitchlake.functions.names import normalize_name
from pitchlake.operators.components import connected_components
from pitchlake.operators.groups import with_group_totals
from pitchlake.session import materialize


def build_team_directory(silver: DataFrame) -> DataFrame:
    """Return one row per team name with its date range, latest valid crest and main competition."""
    sides = explode_match_sides(silver)
    crest_stats = sides.groupBy("team", "crest").agg(
        count("*").alias("appearances"),
        F.min("match_day").alias("first_day"),
        F.max("match_day").alias("last_day"),
        F.max(struct(*KICKOFF_ORDER, "is_home")).alias("last_shown"),
    )
    teams = crest_stats.groupBy("team").agg(
        F.sum("appearances").alias("appearances"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        count("crest").alias("crests"),
        expr("max_by(crest, last_shown) FILTER (WHERE crest IS NOT NULL) AS crest"),
    )
    main_competitions = (
        sides.where("competition_code IS NOT NULL")
        .groupBy("team", col("competition_code").alias("code"))
        .agg(count("*").alias("matches"))
        .groupBy("team")
        .agg(expr("min_by(code, struct(-matches, code)) AS main_competition"))
    )
    return teams.join(main_competitions, "team", "left")


def find_team_networks(silver: DataFrame) -> DataFrame:
    """Find the fixture graph's connected components, labelling each by its minimum team name."""
    edges = materialize(
        explode_match_sides(silver).select("team", "opponent").distinct()
    )
    teams = edges.groupBy("team").agg(expr("count_if(opponent != team) AS opponents"))
    return with_group_totals(
        _with_component(teams, edges.where("team < opponent")),
        ["component"],
        spread_by="team",
        network=(F.min, col("team")),
        network_size=(F.sum, lit(1)),
    ).select("team", "network", "network_size", "opponents")


def resolve_team_aliases(silver: DataFrame) -> DataFrame:
    """Map each team name to its club's canonical (most frequent) name.

    Names belong to the same club if they are transitively linked by a shared normalized name or
    crest. Names that share a value are linked to the group's minimum name rather than pairwise.
    """
    crest_counts = materialize(
        explode_match_sides(silver).groupBy("team", "crest").count()
    )
    teams = crest_counts.groupBy("team").agg(F.sum("count").alias("appearances"))
    linkage_keys = materialize(
        crest_counts.withColumn("folded", normalize_name(col("team")))
        .unpivot("team", ["crest", "folded"], "kind", "trait")
        .dropna()
    )
    edges = with_group_totals(
        linkage_keys, ["kind", "trait"], "team", least=(F.min, col("team"))
    )
    return with_group_totals(
        _with_component(teams, edges.select("team", "least")),
        ["component"],
        spread_by="team",
        most_used=(F.min, expr("struct(-appearances AS rarity, team)")),
        club_names=(F.sum, lit(1)),
    ).selectExpr(
        "team", "most_used.team AS canonical_name", "club_names", "appearances"
    )


def apply_canonical_names(silver: DataFrame, mapping: DataFrame) -> DataFrame:
    """Canonicalize home and away team names using a ``mapping`` from ``resolve_team_aliases``."""
    aliases = materialize(
        mapping.where("team != canonical_name").select("team", "canonical_name")
    )
    for team_col in ("home_team", "away_team"):
        silver = (
            silver.join(aliases.withColumnRenamed("team", team_col), team_col, "left")
            .withColumn(team_col, coalesce("canonical_name", team_col))
            .drop("canonical_name")
        )
    return silver


def _with_component(teams: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "team")
    labelled = teams.join(components, "team", "left")
    return materialize(labelled.withColumn("component", coalesce("component", "team")))
