"""Elo ratings, computed per competition and carried across seasons.

Elo updates are sequential, so the unit of parallelism is a *pool*: a set of results that shares
no team with any other set. A normal-sized competition is a single pool. A larger one is split
into consecutive batches of bounded size (the ``leg`` column). Most teams never meet within a
batch, so its connected components form many pools. A table carries ratings between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pitchlake import tasks
from pitchlake.analytics.sides import KICKOFF_ORDER
from pitchlake.functions.football import is_result
from pitchlake.operators.components import connected_components
from pitchlake.operators.timeline import SLICE_COLUMN, Timeline
from pitchlake.session import materialize, new_workspace_path, rows_per_task
from pitchlake.sources.tables import empty_dataframe

# Standard Elo constants: the initial rating, the maximum change per result, and the rating
# difference at which the stronger side's expected score is ten times the weaker side's.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

_RATINGS_SCHEMA = "competition_code string, team string, played bigint, rating double, peak_rating double"


def compute_elo_ratings(silver: DataFrame) -> DataFrame:
    """Return each team's matches played, latest rating and peak rating per competition."""
    results = silver.where(is_result() & isnotnull("competition_code")).selectExpr(
        "competition_code",
        *KICKOFF_ORDER,
        "home_team",
        "away_team",
        "(sign(score_home - score_away) + 1) / 2 AS home_share",
    )
    # Batches run sequentially, so make them as large as a task allows.
    batch_size = rows_per_task(silver.sparkSession)
    timeline = Timeline.of(
        results, "competition_code", KICKOFF_ORDER, slice_rows=batch_size
    )
    ratings = empty_dataframe(silver.sparkSession, _RATINGS_SCHEMA)
    unbatched_ratings = _apply_results(
        timeline.ordinary.withColumn("pool", lit(0)), ratings
    )
    if timeline.sliced is None:
        return unbatched_ratings

    batches, num_batches = _plan_batches(timeline.sliced)
    for batch_id in range(num_batches):
        batch_ratings = _apply_results(batches.where(col("leg") == batch_id), ratings)
        ratings = materialize(_merge_ratings(ratings, batch_ratings))
    return unbatched_ratings.union(ratings)


def _plan_batches(sliced: DataFrame) -> tuple[DataFrame, int]:
    """Assign each result a ``leg`` and ``pool``, and return the results and the batch count.

    The results are written partitioned by ``leg`` so that each batch can be read on its own.
    """
    keys = ["competition_code", SLICE_COLUMN]
    home_node, away_node = (
        to_json(struct(*keys, col(side).alias("team")))
        for side in ("home_team", "away_team")
    )
    batch_id = (
        row_number().over(Window.partitionBy("competition_code").orderBy(SLICE_COLUMN))
        - 1
    )
    batch_ids = materialize(sliced.select(*keys).distinct().withColumn("leg", batch_id))
    pools = connected_components(sliced.select(home_node, away_node)).select(
        "node", xxhash64("component").alias("pool")
    )
    batches = (
        sliced.withColumn("node", home_node)
        .join(pools, "node")
        .drop("node")
        .join(batch_ids, keys)
    )
    path = new_workspace_path(sliced.sparkSession)
    batches.hint("rebalance", "leg").write.parquet(path, partitionBy="leg")
    return (
        sliced.sparkSession.read.parquet(path),
        batch_ids.agg(F.max("leg")).first()[0] + 1,
    )


def _apply_results(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Apply each pool's results to ``ratings`` and return new ratings for the teams involved."""
    for side in ("home", "away"):
        initial_ratings = ratings.selectExpr(
            "competition_code", f"team AS {side}_team", f"rating AS {side}_opening"
        )
        results = results.join(
            initial_ratings, ["competition_code", f"{side}_team"], "left"
        )
    rating_cols = ["home_opening", "away_opening"]
    return (
        results.repartition("competition_code", "pool")
        .sortWithinPartitions("competition_code", "pool", *KICKOFF_ORDER)
        .select(
            "competition_code",
            "pool",
            "home_team",
            "away_team",
            "home_share",
            *rating_cols,
        )
        .fillna(INITIAL_RATING, rating_cols)
        .mapInArrow(
            partial(tasks.play_elo, k_factor=K_FACTOR, scale=SCALE), _RATINGS_SCHEMA
        )
    )


def _merge_ratings(ratings: DataFrame, batch_ratings: DataFrame) -> DataFrame:
    combined = ratings.selectExpr("*", "false AS is_new").union(
        batch_ratings.selectExpr("*", "true")
    )
    return combined.groupBy("competition_code", "team").agg(
        F.sum("played").alias("played"),
        max_by("rating", "is_new").alias("rating"),
        F.max("peak_rating").alias("peak_rating"),
    )
