"""The vector graph against comparing all vectors."""

import numpy as np
import pytest

from cohortcast.llm.vector_graph import beam_search, build_graph


def directions(n: int, size: int = 8) -> np.ndarray:
    x = np.random.default_rng(n).normal(size=(n, size)).astype(np.float32)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


@pytest.mark.parametrize("n", [1, 2, 63, 65, 3000])
def test_edges_and_search(n):
    x = directions(n)
    graph, entries = build_graph(x)
    for node, edges in enumerate(graph):
        edges = edges[edges >= 0]
        assert len(set(edges)) == len(edges) and node not in edges
    near, far = beam_search(x, graph, entries, x, beam=32)
    hits = 0
    for query, (ids, distances) in enumerate(zip(near, far)):
        found = ids[ids >= 0]
        assert len(found) == len(set(found)) == min(n, 32) and np.isinf(distances[len(found) :]).all()
        assert (np.diff(distances[: len(found)]) >= 0).all()
        exact = 1 - x @ x[query]
        assert np.allclose(distances[: len(found)], exact[found], atol=1e-5)
        hits += len(set(found[:5]) & set(np.argsort(exact)[:5]))
    assert hits >= 0.98 * n * min(n, 5)
