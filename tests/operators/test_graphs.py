"""Tests for connected components and PageRank."""

import random
from itertools import pairwise

import numpy as np
import pytest

from starloom.operators.graphs import connected_components, weighted_pagerank


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = random.Random(5).sample(range(1000, 2000), 600)
    star = list(range(-200, 0))
    pairs = [[1, 2], [3, 4]]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs),
        (2, 1),
    ]
    components = {}
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_pagerank_matches_power_iteration(spark, as_if_large):
    edges = [(0, 1, 3), (0, 2, 1), (0, 3, 9), (2, 3, 4), (4, 5, 2)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.2 / 6 + 0.8 * weights @ (scores / weights.sum(axis=0))

    result = sorted(weighted_pagerank(spark.createDataFrame(edges), 7, 0.8).collect())
    assert [row.score for row in result] == pytest.approx(scores.tolist())
    assert (result[0].neighbours, result[0].strength) == (3, 13)
