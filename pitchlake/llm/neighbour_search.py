"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes seen so far. Each hop scores the neighbours of nodes
newly added to the beam, and the query finishes when none of them enters it. The graph is
partitioned into blocks and queries are shuffled to them, so no task holds all nodes or queries.

The beam width needed for a given recall grows with the graph, so it is tuned empirically: a sample
of *probe* queries is also scored against every node to provide ground truth.
"""

import logging
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from pitchlake.llm.arrays import RaggedArray, lengths_to_offsets, find_run_offsets
from pitchlake.llm.frames import count_chunks, materialize_to_parquet
from pitchlake.llm.neighbour_graph import (
    NeighbourGraph,
    to_matrix,
    top_k_per_group,
    assign_block,
    select_valid_vectors,
)
from pitchlake.operators.groups import top_per_key

_LOG = logging.getLogger(__name__)

# The frontier holds the nodes to score next, grouped by graph block.
_BEAM_SCHEMA = (
    "query long, vector array<double>, nodes array<long>, scores array<double>, "
    "frontier array<struct<block: long, wanted: array<long>>>"
)
_CANDIDATE_SCHEMA = "query long, node long, score double, links array<long>"

_NUM_ENTRY_NODES = 256

# Probe recall must exceed the target by this margin plus three standard errors.
_PROBES, _MARGIN = 256, 0.02
# Expanding a beam that holds this fraction of the nodes costs as much as a full scan.
_MAX_BEAM_FRACTION = 1 / 16


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 256,
    block_nodes: int = 4096,
    block_queries: int = 128,
    task_requests: int = 8192,
    recall: float = 0.9,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest nodes.

    ``queries`` holds ``(vec_id, embedding)`` and is filtered by ``select_valid_vectors``; other
    columns are ignored. The node with the query's own id is excluded. Scores are inner products of
    the original vectors in double precision, ranked from 1 with ties broken by smaller id. The
    result is empty if there are no queries or nodes.

    The ``beam`` width is doubled until the probe queries reach the target ``recall``, treating
    neighbours with equal scores as interchangeable. Falls back to a full scan if no cheaper beam
    width reaches the target.

    A task scores about ``task_requests`` requests against ``block_nodes`` nodes, or updates
    ``block_queries`` beams; batches shrink as the beam widens. Blocks with more requests are
    replicated across several tasks.
    """
    beam, blocks = max(beam, k + 1), count_chunks(graph.size, block_nodes)
    valid_queries = select_valid_vectors(queries).withColumnRenamed("node", "query")
    valid_queries = materialize_to_parquet(
        valid_queries.withColumn("vector", col("vector").cast("array<double>"))
    )
    probes = materialize_to_parquet(
        valid_queries.orderBy(xxhash64("query"), "query").limit(_PROBES)
    )
    scan = partial(_scan, graph, k=k, blocks=blocks)
    ground_truth = scan(probes, task_requests=None).toArrow()

    def run_search(batch: DataFrame, scale: int) -> DataFrame:
        batch_sizes = count_chunks(block_queries, scale), count_chunks(
            task_requests, scale
        )
        return _run_beam_search(graph, batch, k, beam * scale, blocks, *batch_sizes)

    def meets_recall_target(results: DataFrame, scale: int) -> bool:
        probe_results = results.join(
            probes.select(col("query").alias("query_id")), "query_id", "semi"
        )
        mean, std_error = _estimate_recall(probe_results.toArrow(), ground_truth)
        _LOG.info(
            "A beam of %d has a recall of %.3f on %d nodes.",
            beam * scale,
            mean,
            graph.size,
        )
        return mean - 3 * std_error >= min(recall + _MARGIN, 1)

    if meets_recall_target(results := run_search(valid_queries, 1), 1):
        return results
    scale = 2
    while beam * scale < _MAX_BEAM_FRACTION * graph.size:
        if meets_recall_target(run_search(probes, scale), scale):
            return run_search(valid_queries, scale)
        scale *= 2
    _LOG.warning(
        "No beam reaches a recall of %g, so all %d nodes are scored.",
        recall,
        graph.size,
    )
    return scan(valid_queries, task_requests=task_requests)


def _estimate_recall(results: pa.Table, ground_truth: pa.Table) -> tuple[float, float]:
    """Return the mean recall over the probe queries and its standard error."""
    if not len(ground_truth):
        return 1.0, 0.0
    true_scores = ground_truth.to_pandas().groupby("query_id").score
    results = results.to_pandas()
    hits = results.query_id[
        results.score >= results.query_id.map(true_scores.min())
    ].value_counts()
    recalls = hits.div(true_scores.size(), fill_value=0).to_numpy()
    return recalls.mean(), recalls.std() / np.sqrt(len(recalls))


def _scan(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    blocks: int,
    task_requests: int | None,
) -> DataFrame:
    """Find the exact nearest neighbours by scoring every query against every block."""
    partitioned_nodes = graph.nodes.select(
        "node", "vector", assign_block(col("node"), blocks).alias("block")
    )
    requests = queries.withColumn(
        "block", expr(f"explode(sequence(0L, {blocks - 1}L))")
    )
    dimensions = graph.dimensions
    candidates = _cogroup_with_salting(
        partitioned_nodes, requests, task_requests
    ).applyInArrow(
        lambda block, block_requests: _top_k_in_block(
            block, block_requests, k, dimensions
        ),
        "query_id long, vec_id long, score double",
    )
    top_k = top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _top_k_in_block(
    block: pa.Table, requests: pa.Table, k: int, dimensions: int
) -> pa.Table:
    block = block.sort_by("node")
    queries = requests["query"].to_numpy()
    nodes = block["node"].to_numpy()
    vectors = to_matrix(block["vector"], dimensions)
    neighbours = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for query, vector in zip(queries, to_matrix(requests["vector"], dimensions)):
        products = (vectors * vector).sum(axis=1)
        rows = np.argsort(-products, kind="stable")[: k + 1]
        rows = rows[nodes[rows] != query][:k]
        neighbours.append(nodes[rows])
        scores.append(products[rows])
    return pa.table(
        {
            "query_id": np.repeat(queries, [len(part) for part in neighbours[1:]]),
            "vec_id": np.concatenate(neighbours),
            "score": np.concatenate(scores),
        }
    )


def _run_beam_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int,
    blocks: int,
    block_queries: int,
    task_requests: int,
) -> DataFrame:
    """Find each query's top ``k`` neighbours by traversing the graph with the given beam width."""
    partitioned_nodes = graph.nodes.withColumn(
        "block", assign_block(col("node"), blocks)
    )
    dimensions = graph.dimensions
    # Start from the node with the query's id, if any, plus other entry nodes in its block.
    initial_request = struct(
        assign_block(col("query"), blocks).alias("block"),
        array("query").alias("wanted"),
    )
    beams = queries.select(
        "query",
        "vector",
        array().cast("array<long>").alias("nodes"),
        array().cast("array<double>").alias("scores"),
        array(initial_request).alias("frontier"),
    )
    beams = materialize_to_parquet(beams)
    is_active = size("frontier") > 0
    finished = []
    # Start with a narrow beam so its score threshold is high before many nodes are scored.
    for width in chain([k + 1, max(k + 1, beam // 3)], repeat(beam)):
        finished.append(beams.where(~is_active))
        if not (n_active := beams.where(is_active).count()):
            break
        beams = beams.where(is_active)
        requests = beams.select(
            "query",
            "vector",
            when(size("scores") > k, array_min("scores"))
            .otherwise(-np.inf)
            .alias("floor"),
            (size("nodes") == 0).alias("is_opening"),
            inline("frontier"),
        )
        cogrouped = _cogroup_with_salting(
            partitioned_nodes,
            requests,
            task_requests if n_active > task_requests else None,
        )
        candidates = cogrouped.applyInArrow(
            lambda block, block_requests: _score_requests(
                block, block_requests, dimensions
            ),
            _CANDIDATE_SCHEMA,
        )
        beams = materialize_to_parquet(
            _update_beams(
                beams, candidates, width, blocks, count_chunks(n_active, block_queries)
            )
        )

    neighbours = F.filter(
        arrays_zip("nodes", "scores"), lambda x: x.nodes != col("query")
    )
    ranked = posexplode(F.slice(neighbours, 1, k)).alias("place", "found")
    return (
        reduce(DataFrame.unionByName, finished)
        .select("query", ranked)
        .select("query", col("place") + 1, "found.nodes", "found.scores")
        .toDF("query_id", "rank", "vec_id", "score")
    )


def _cogroup_with_salting(
    nodes: DataFrame, requests: DataFrame, max_requests: int | None
) -> PandasCogroupedOps:
    """Cogroup nodes and requests by block, salting blocks that exceed ``max_requests``."""
    if max_requests is None:
        return nodes.groupBy("block").cogroup(requests.groupBy("block"))
    salt_counts = materialize_to_parquet(
        requests.groupBy("block").agg(ceil(count("*") / max_requests).alias("salts"))
    )
    all_salts = expr("explode(sequence(0, salts - 1))")
    query_salt = expr("pmod(xxhash64(query), salts)")
    nodes = nodes.join(salt_counts, "block").withColumn("salt", all_salts).drop("salts")
    requests = (
        requests.join(salt_counts, "block").withColumn("salt", query_salt).drop("salts")
    )
    return nodes.groupBy("block", "salt").cogroup(requests.groupBy("block", "salt"))


def _update_beams(
    beams: DataFrame, candidates: DataFrame, width: int, blocks: int, n_groups: int
) -> DataFrame:
    def group_by_query_hash(df: DataFrame) -> GroupedData:
        return df.withColumn("group", pmod(xxhash64("query"), lit(n_groups))).groupBy(
            "group"
        )

    cogrouped = group_by_query_hash(beams).cogroup(group_by_query_hash(candidates))
    return cogrouped.applyInArrow(
        lambda current, new: _merge_beam_candidates(current, new, width, blocks),
        _BEAM_SCHEMA,
    )


def _score_requests(block: pa.Table, requests: pa.Table, dimensions: int) -> pa.Table:
    """Score a block's requested nodes and keep those that meet each query's score threshold."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    vectors = to_matrix(block["vector"], dimensions)
    entry_rows = np.arange(0, len(nodes), len(nodes) // _NUM_ENTRY_NODES + 1)
    candidate_rows = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for vector, requested_nodes, min_score, is_first_hop in zip(
        to_matrix(requests["vector"], dimensions),
        RaggedArray.of_lists(requests["wanted"]),
        requests["floor"].to_pylist(),
        requests["is_opening"].to_pylist(),
    ):
        rows = nodes.searchsorted(requested_nodes)
        if is_first_hop:
            rows = np.union1d(entry_rows, rows[rows < len(nodes)])
        # Unlike a matrix product, this scores equal vectors identically regardless of position.
        products = (vectors[rows] * vector).sum(axis=1)
        candidate_rows.append(rows[products >= min_score])
        scores.append(products[products >= min_score])
    rows = np.concatenate(candidate_rows)
    return pa.table(
        {
            "query": np.repeat(
                requests["query"].to_numpy(), [len(part) for part in candidate_rows[1:]]
            ),
            "node": nodes[rows],
            "score": np.concatenate(scores),
            "links": block["links"].take(rows),
        }
    )


def _merge_beam_candidates(
    beams: pa.Table, candidates: pa.Table, beam: int, blocks: int
) -> pa.Table:
    """Merge candidates into the beams. Neighbours of newly added nodes form the next frontier."""
    beams = beams.sort_by("query")
    queries = beams["query"].to_numpy()
    current = RaggedArray.of_lists(beams["nodes"])
    query_indices = np.append(
        current.owners(), queries.searchsorted(candidates["query"].to_numpy())
    )
    nodes = np.append(current.values, candidates["node"].to_numpy())
    scores = np.append(
        RaggedArray.of_lists(beams["scores"]).values, candidates["score"].to_numpy()
    )
    top_k = top_k_per_group(query_indices, nodes, scores, beam)
    top_k = RaggedArray(
        top_k,
        lengths_to_offsets(np.bincount(query_indices[top_k], minlength=len(queries))),
    )

    neighbours = RaggedArray.of_lists(candidates["links"])
    frontiers = []
    for selected in top_k:
        added = selected[selected >= len(current.values)] - len(current.values)
        frontier = np.setdiff1d(neighbours.take(added).values, nodes[selected])
        frontiers.append(frontier[np.argsort(assign_block(frontier, blocks))])
    return pa.table(
        {
            "query": queries,
            "vector": beams["vector"],
            "nodes": RaggedArray(nodes[top_k.values], top_k.offsets).as_lists(),
            "scores": RaggedArray(scores[top_k.values], top_k.offsets).as_lists(),
            "frontier": _group_by_block(frontiers, blocks),
        }
    )


def _group_by_block(frontiers: list[np.ndarray], blocks: int) -> pa.Array:
    nodes = RaggedArray(
        np.concatenate(frontiers), lengths_to_offsets([len(part) for part in frontiers])
    )
    block_ids = assign_block(nodes.values, blocks)
    run_offsets = find_run_offsets(nodes.owners(), block_ids)
    requests = [
        block_ids[run_offsets[:-1]],
        RaggedArray(nodes.values, run_offsets).as_lists(),
    ]
    return pa.ListArray.from_arrays(
        pa.array(run_offsets.searchsorted(nodes.offsets), pa.int32()),
        pa.StructArray.from_arrays(requests, ["block", "wanted"]),
    )
