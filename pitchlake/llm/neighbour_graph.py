"""Approximate k-NN graph by inner product, built with NN-descent (Dong et al., 2011).

A neighbour's neighbour is likely to be a neighbour. Each pass groups every node's forward and
reverse neighbours and scores them pairwise (a local join) to generate candidate edges. Runtime
and shuffle volume per pass are linear in the number of nodes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    reverse,
    sequence,
    xxhash64,
    zeroifnull,
)

from pitchlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from pitchlake.llm.frames import count_chunks, materialize_to_parquet, tidy
from pitchlake.operators.groups import top_per_key
from pitchlake.sources.tables import empty_dataframe

_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<double>"

# Candidate edges are shuffled as one binary payload per (local join block, node block) pair.
_EDGE_DTYPE = np.dtype([("node", "<i8"), ("other", "<i8"), ("score", "<f8")])

# Number of random groups per node, and approximate group size, for the initial neighbour lists.
_FIRST_MEETINGS, _FIRST_MEETING_SIZE = 3, 128


class NeighbourGraph:
    """A k-NN graph of ``size`` vectors, with one ``(node, vector, links)`` row each in ``nodes``."""

    def __init__(self, nodes: DataFrame, size: int, dimensions: int):
        self.nodes = nodes
        self.size = size
        self.dimensions = dimensions


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert ``(vec_id, embedding)`` rows to ``(node, vector)``, deduplicated by id.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the lexicographically greatest vector is kept.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    valid = embeddings.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    valid = valid.select(
        col("vec_id").cast("long").alias("node"), vector.alias("vector")
    )
    return top_per_key(valid, ["node"], [desc("vector")], 1, "place").drop("place")


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    tolerance: float = 0.1,
    max_passes: int = 20,
    block_nodes: int = 1024,
) -> NeighbourGraph:
    """Build a graph linking each valid vector to its ``degree`` approximate nearest neighbours.

    Input is filtered by ``select_valid_vectors``. Iteration stops once a pass replaces at most a
    ``tolerance`` fraction of the edges. To support search, each node also gets reverse edges and a
    few of its initial random edges, which connect clusters. A task holds the local joins of about
    ``block_nodes`` nodes at a time. Shorter vectors are zero-padded to the longest.
    """
    vectors = materialize_to_parquet(select_valid_vectors(embeddings))
    size, dimensions = vectors.agg(
        count("*"), zeroifnull(F.max(F.size("vector")))
    ).first()
    blocks = count_chunks(size, block_nodes)
    improve = partial(
        _refine_neighbours, degree=degree, dimensions=dimensions, blocks=blocks
    )
    nodes = _run_nn_descent(vectors, size, improve, degree, tolerance, max_passes)
    return NeighbourGraph(nodes, size, dimensions)


@tidy
def _run_nn_descent(
    vectors: DataFrame,
    size: int,
    improve: Callable[[DataFrame, DataFrame], DataFrame],
    degree: int,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    n_groups = count_chunks(size, _FIRST_MEETING_SIZE)
    group_ids = [
        pmod(xxhash64("node", lit(seed)), lit(n_groups)) + seed * n_groups
        for seed in range(_FIRST_MEETINGS)
    ]
    assignments = vectors.withColumn("meeting", explode(array(group_ids)))
    assignments = assignments.withColumn("floor", lit(-np.inf))
    lists = initial_lists = improve(
        assignments, empty_dataframe(vectors.sparkSession, _NEIGHBOUR_LIST_SCHEMA)
    )

    for iteration in range(max_passes):
        min_score = coalesce(get("scores", degree - 1), lit(-np.inf)).alias("floor")
        with_min_score = vectors.join(lists.select("node", min_score), "node")
        previous_lists = lists
        lists = improve(
            with_min_score.join(
                _assign_local_join_groups(lists, degree, iteration), "node"
            ),
            lists,
        )
        joined = lists.join(
            previous_lists.select("node", col("neighbours").alias("former")), "node"
        )
        n_replaced = joined.agg(
            F.sum(F.size(array_except("neighbours", "former")))
        ).first()[0]
        if (n_replaced or 0) <= tolerance * size * degree:
            break

    long_range_edges = initial_lists.select(
        "node", F.slice(reverse("neighbours"), 1, 4).alias("far")
    )
    edges = array_distinct(concat("neighbours", "far", coalesce("links", array())))
    nodes = vectors.join(lists, "node", "left").join(long_range_edges, "node", "left")
    nodes = nodes.join(_sample_reverse_edges(lists, degree, max_passes), "node", "left")
    return nodes.select("node", "vector", coalesce(edges, array()).alias("links"))


def _assign_local_join_groups(lists: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return ``(node, meeting)`` rows assigning each edge endpoint to the other's local join group.

    Groups of high in-degree nodes (hubs) are salted to keep them small. Reverse neighbours are
    rehashed each pass, about ``2 * degree`` per salt. Forward neighbours go to every salt.
    """
    edges = lists.select("node", explode("neighbours").alias("host"))
    hubs = edges.groupBy("host").agg(ceil(count("*") / (2 * degree)).alias("sittings"))
    hubs = hubs.where(col("sittings") > 1)
    n_salts = coalesce("sittings", lit(1))
    salt = pmod(xxhash64("node", "host", lit(seed)), n_salts)
    incoming = edges.join(hubs, "host", "left").withColumn("sitting", salt)
    outgoing = (
        lists.withColumnRenamed("node", "host")
        .join(hubs, "host", "left")
        .withColumn("sitting", explode(sequence(lit(0), n_salts - 1)))
        .withColumn("node", explode("neighbours"))
    )
    output_columns = ["node", xxhash64("host", "sitting").alias("meeting")]
    return (
        incoming.select(output_columns)
        .union(outgoing.select(output_columns))
        .distinct()
    )


def _sample_reverse_edges(lists: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return each node's reverse neighbours as ``links``, sampled to at most ``2 * degree``."""
    edges = lists.select("node", explode("neighbours").alias("other"))
    sample_order = [xxhash64("node", "other", lit(seed)), "node"]
    sampled = top_per_key(edges, ["other"], sample_order, 2 * degree, "place")
    return sampled.groupBy("other").agg(collect_set("node")).toDF("node", "links")


def _refine_neighbours(
    visits: DataFrame, lists: DataFrame, degree: int, dimensions: int, blocks: int
) -> DataFrame:
    """Run a local join per ``meeting`` group in ``visits`` and merge the edges into ``lists``."""
    join_blocks = visits.withColumn(
        "block", assign_block(col("meeting"), blocks)
    ).groupBy("block")
    candidates = join_blocks.applyInArrow(
        lambda block: _run_local_joins(block, degree, dimensions, blocks),
        "block long, links binary",
    )
    node_blocks = lists.withColumn("block", assign_block(col("node"), blocks)).groupBy(
        "block"
    )
    cogrouped = node_blocks.cogroup(candidates.groupBy("block"))
    return materialize_to_parquet(
        cogrouped.applyInArrow(
            lambda current, new: _merge_neighbour_lists(current, new, degree),
            _NEIGHBOUR_LIST_SCHEMA,
        )
    )


def assign_block[T: (Column, np.ndarray)](nodes: T, blocks: int) -> T:
    """Map ids to blocks with a Lehmer hash that matches in Spark and NumPy, even for negative ids."""
    modulus = 2**31 - 1
    return (nodes % modulus + modulus) * 1_583_458_089 % modulus % blocks


def to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, truncated or zero-padded to ``dimensions``."""
    rows = RaggedArray.of_lists(vectors)
    if (rows.lengths == dimensions).all():
        return rows.values.reshape(len(rows), dimensions).astype(np.float64)
    matrix = np.zeros((len(rows), dimensions))
    columns = concat_ranges(0, rows.lengths)
    in_bounds = columns < dimensions
    matrix[rows.owners()[in_bounds], columns[in_bounds]] = rows.values[in_bounds]
    return matrix


def top_k_per_group(
    group_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest-scoring distinct nodes in each group.

    Results are ordered by group, descending score, then id. Duplicates keep the first occurrence.
    """
    order = np.lexsort((nodes, group_ids))
    order = order[find_run_offsets(group_ids[order], nodes[order])[:-1]]
    order = order[np.lexsort((-scores[order], group_ids[order]))]
    return order[concat_ranges(0, np.diff(find_run_offsets(group_ids[order]))) < k]


def _run_local_joins(
    visits: pa.Table, degree: int, dimensions: int, blocks: int
) -> pa.Table:
    nodes, min_scores, group_ids = (
        visits[name].to_numpy() for name in ("node", "floor", "meeting")
    )
    vectors = to_matrix(visits["vector"], dimensions)
    order = np.lexsort((nodes, group_ids))

    def generate_candidates() -> Iterator[tuple[np.ndarray, ...]]:
        for members in RaggedArray(order, find_run_offsets(group_ids[order])):
            scores = vectors[members] @ vectors[members].T
            np.fill_diagonal(scores, np.nan)
            is_candidate = scores >= min_scores[members, None]
            if np.count_nonzero(is_candidate) > degree * len(members):
                pruned_indices = np.argsort(-scores, kind="stable")[:, degree:]
                np.put_along_axis(is_candidate, pruned_indices, False, axis=1)
            rows, columns = np.nonzero(is_candidate)
            yield nodes[members[rows]], nodes[members[columns]], scores[is_candidate]

    sources, targets, scores = map(np.concatenate, zip(*generate_candidates()))
    top_k = top_k_per_group(sources, targets, scores, degree)
    top_k = top_k[np.argsort(assign_block(sources[top_k], blocks), kind="stable")]
    block_ids, counts = np.unique(
        assign_block(sources[top_k], blocks), return_counts=True
    )
    edges = np.rec.fromarrays(
        [sources[top_k], targets[top_k], scores[top_k]], _EDGE_DTYPE
    )
    payloads = RaggedArray(
        np.frombuffer(edges.tobytes(), np.uint8),
        lengths_to_offsets(counts * _EDGE_DTYPE.itemsize),
    )
    return pa.table({"block": block_ids, "links": payloads.as_binary()})


def _merge_neighbour_lists(
    lists: pa.Table, payloads: pa.Table, degree: int
) -> pa.Table:
    current = RaggedArray.of_lists(lists["neighbours"])
    edge_bytes = RaggedArray.of_bytes(payloads["links"])
    candidates = edge_bytes.values.view(_EDGE_DTYPE)
    sources = np.append(lists["node"].to_numpy()[current.owners()], candidates["node"])
    targets = np.append(current.values, candidates["other"])
    scores = np.append(
        RaggedArray.of_lists(lists["scores"]).values, candidates["score"]
    )

    top_k = top_k_per_group(sources, targets, scores, degree)
    nodes, counts = np.unique(sources[top_k], return_counts=True)
    merged = [
        RaggedArray(column[top_k], lengths_to_offsets(counts)).as_lists()
        for column in (targets, scores)
    ]
    return pa.table([nodes, *merged], ["node", "neighbours", "scores"])
