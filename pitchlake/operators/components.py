"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from pitchlake import tasks
from pitchlake.session import materialize, rows_per_task


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list of two string or integer columns.

    Returns ``(node, component)`` for every node connected to another. The component label is an
    arbitrary member of the component.

    In each iteration, every task finds the local components of its bounded partition of edges,
    and each node is contracted into the lowest-hash node it reached in any task (its leader).
    This removes a constant fraction of the nodes even on a long chain, so the iteration count is
    logarithmic and the graph shrinks each time. Edges are partitioned by both endpoints to avoid
    skew from high-degree nodes. The first iteration uses every core; only later ones may run in a
    single task. The loop ends when no edges remain, so the result is independent of partitioning.
    """
    edges = _deduplicate_edges(links.toDF("node", "other"))
    spark, contractions = links.sparkSession, []
    while num_edges := edges.count():
        min_partitions = (
            1 if contractions else max(2, spark.sparkContext.defaultParallelism)
        )
        num_partitions = max(
            min_partitions, math.ceil(num_edges / rows_per_task(spark))
        )
        leaders = materialize(
            _leaders(
                edges.repartition(num_partitions, "node", "other"), len(contractions)
            )
        )
        contractions.append(leaders)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, leaders, "node"), leaders, "other")
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for leaders in reversed(contractions):
        labels = _relabel(leaders, labels, "leader")
    return labels.selectExpr("node", "leader AS component")


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    endpoints = ["least(node, other) AS node", "greatest(node, other) AS other"]
    return materialize(pairs.where("node != other").selectExpr(*endpoints).distinct())


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = dict(edges.dtypes)["node"]
    local_leaders = edges.mapInArrow(
        partial(tasks.lowest_linked, seed=seed),
        f"node {node_type}, leader {node_type}, hash bigint",
    )
    return local_leaders.groupBy("node").agg(
        F.min(struct("hash", "leader"))["leader"].alias("leader")
    )


def _relabel(df: DataFrame, leaders: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = df.join(leaders.toDF(node_col, "_leader"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )
