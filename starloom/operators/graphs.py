"""Connected components and PageRank for undirected graphs, using joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

_HOPS_PER_CONTRACTION = 2
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` with its ``component`` label.

    Each iteration merges every node into the nearby node with the lowest hash and contracts the
    graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor each time, so even a long chain converges in a logarithmic number
    of iterations. Each component is labelled with an arbitrary member node.
    """
    edges = materialize(edges.toDF("node", "neighbour"))
    leader_mappings = []
    for seed in count():
        leaders = materialize(_find_local_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup(leaders, labels.toDF("leader", "last_leader"), "leader")
        labels = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def weighted_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``neighbours`` count, ``strength`` and PageRank ``score``.

    ``edges`` has one row per undirected edge: two endpoints and a weight. Scores start uniform.
    """
    directed_edges = _symmetrize_edges(
        materialize(edges.toDF("node", "neighbour", "weight"))
    )
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = materialize(
        lookup(directed_edges, nodes, "node", "inner").selectExpr(
            "node", "neighbour", "weight / strength AS share"
        )
    )
    score = (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        next_scores = (
            lookup(transitions, scores, "node", "inner").groupBy("neighbour").agg(score)
        )
        scores = next_scores.toDF("node", "score")
    return nodes.join(scores, "node")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = "stack(2, node, neighbour, neighbour, node) AS (one_end, other_end)"
    return edges.selectExpr(endpoints, *edges.columns[2:]).toDF(*edges.columns)


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within ``_HOPS_PER_CONTRACTION`` hops."""
    adjacency = _symmetrize_edges(edges).selectExpr(
        "node", "explode(array(node, neighbour)) AS via"
    )
    min_hash_leader = min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    leaders = (
        adjacency.withColumnRenamed("via", "leader")
        .groupBy("node")
        .agg(min_hash_leader)
    )
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        neighbour_leaders = lookup(
            adjacency, leaders.toDF("via", "leader"), "via", "inner"
        )
        leaders = neighbour_leaders.groupBy("node").agg(min_hash_leader)
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_node_leader = lookup(edges, leaders, "node", "inner")
    with_both_leaders = lookup(
        with_node_leader, leaders.toDF("neighbour", "other"), "neighbour", "inner"
    )
    return (
        with_both_leaders.where("leader <> other")
        .selectExpr(
            "least(leader, other) AS node", "greatest(leader, other) AS neighbour"
        )
        .distinct()
    )
