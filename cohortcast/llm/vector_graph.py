"""A navigable graph over vectors, searched by beam.

Vectors are put in one batch after another. A greedy search of the graph so far proposes
neighbours for each; robust pruning keeps the nearest and drops those that are much nearer to a
kept one than to the vector itself, so that edges lead in different directions. The distance is
one less the cosine; all vectors have length 1.
"""

from __future__ import annotations

import numpy as np

#: Searches start from this many vectors spread over the data.
ENTRIES = 64
# A place in a beam is one number that sorts by distance, then vector: the distance's bits, the
# vector, and a last bit that says whether its edges were followed. Unused places sort last.
_UNUSED = np.iinfo(np.int64).max


def _places(distance: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bits = np.maximum(distance, 0).astype(np.float32).view(np.int32).astype(np.int64)
    return bits << 32 | ids.astype(np.int64) << 1


def _side_by_side(row: np.ndarray, values: np.ndarray, rows: int, fill: int) -> np.ndarray:
    """A table with the ``values`` of each of the ``rows``, which ``row`` gives in ascending order."""
    count = np.bincount(row, minlength=rows)
    table = np.full((rows, count.max(initial=0)), fill, values.dtype)
    table[row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)] = values
    return table


def beam_search(x: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``beam`` nearest vectors found for each query, nearest first, and their distances.

    Each step follows the edges of the ``wide`` nearest vectors not yet followed, and the search
    ends when the whole beam has been. Places beyond what was found hold -1 and infinity.
    """
    n, count = len(x), len(queries)
    seen = np.zeros((count, n), bool)
    seen[:, entries] = True
    seen = seen.ravel()
    best = np.full((count, beam), _UNUSED)
    first = np.sort(_places(1 - queries @ x[entries].T, entries), axis=1)[:, :beam]
    best[:, : first.shape[1]] = first
    active = np.arange(count)
    while len(active):
        now = best[active]
        ahead = now & 1 == 0
        ahead &= np.cumsum(ahead, axis=1) <= wide
        row, at = np.nonzero(ahead)
        near = graph[(now[row, at] & 0xFFFFFFFF) >> 1]
        now[row, at] |= 1
        pair = (active[row, None] * n + near)[near >= 0]
        pair = np.sort(pair[~seen[pair]])
        pair = pair[np.diff(pair, prepend=-1) > 0]
        seen[pair] = True
        query, near = np.divmod(pair, n)
        found = _places(1 - np.einsum("md,md->m", x[near], queries[query]), near)
        row = np.searchsorted(active, query)
        now = np.hstack([now, _side_by_side(row, found, len(active), _UNUSED)])
        now.sort(axis=1)
        best[active] = now[:, :beam]
        active = active[(now[:, :beam] & 1 == 0).any(axis=1)]
    far = (best >> 32).astype(np.int32).view(np.float32)
    return np.where(best == _UNUSED, -1, (best & 0xFFFFFFFF) >> 1), np.where(best == _UNUSED, np.inf, far)


def robust_prune(x: np.ndarray, near: np.ndarray, distance: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """For each row of candidates, sorted by distance, up to ``degree`` to keep; -1 fills up."""
    kept = np.full((len(near), degree), -1, np.int32)
    rows = np.arange(len(near))
    vectors = x[np.maximum(near, 0)]
    between = slack * slack * (1 - vectors @ vectors.transpose(0, 2, 1))
    alive = near >= 0
    for i in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[some, i] = near[rows, pick][some]
        alive &= between[rows, pick] > distance
        alive[rows, pick] = False
    return kept


def build_graph(x: np.ndarray, degree: int = 24, beam: int = 48, slack: float = 1.2, batch: int = 512, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Out-edges of every vector (-1 fills up), and the entry vectors.

    A vector gets up to ``degree`` edges when it is put in. Later ones may add half as many again
    before its edges are pruned back to ``degree``.
    """
    n = len(x)
    order = np.random.default_rng(seed).permutation(n)
    entries, graph = order[:ENTRIES], np.full((n, degree + degree // 2), -1, np.int32)
    done = 0
    while done < n:
        new = order[done : done + min(batch, max(ENTRIES, done))]
        near, distance = beam_search(x, graph, entries, x[new], beam)
        own = near == new[:, None]
        near, distance = np.where(own, -1, near), np.where(own, np.inf, distance)
        graph[new, :degree] = robust_prune(x, near, distance, degree, slack)
        _link_back(x, graph, new, degree, slack)
        done += len(new)
    return graph, entries


def _link_back(x: np.ndarray, graph: np.ndarray, new: np.ndarray, degree: int, slack: float) -> None:
    """Give the neighbours of the new vectors edges back to them, pruning where there are too many."""
    source, target = np.repeat(new, degree), graph[new, :degree].ravel()
    source, target = source[target >= 0], target[target >= 0]
    distance = 1 - np.einsum("nd,nd->n", x[source], x[target])
    order = np.lexsort((distance, target))
    nodes, node = np.unique(target[order], return_inverse=True)
    incoming = _side_by_side(node, source[order], len(nodes), -1)[:, :degree]
    known = graph[nodes]
    for i in range(incoming.shape[1]):  # an edge that is there already
        incoming[(known == incoming[:, i : i + 1]).any(axis=1), i] = -1
    both = -np.sort(-np.hstack([known, incoming]), axis=1)
    full = (both >= 0).sum(axis=1) > graph.shape[1]
    graph[nodes[~full]] = both[~full, : graph.shape[1]]
    nodes, both = nodes[full], both[full]
    for i in range(0, len(nodes), 1024):
        at, near = nodes[i : i + 1024], both[i : i + 1024]
        far = np.where(near >= 0, 1 - np.einsum("nmd,nd->nm", x[np.maximum(near, 0)], x[at]), np.inf)
        by = np.argsort(far, axis=1, kind="stable")
        near, far = np.take_along_axis(near, by, 1), np.take_along_axis(far, by, 1)
        graph[at] = -1
        graph[at, :degree] = robust_prune(x, near, far, degree, slack)
