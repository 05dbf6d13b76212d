"""A directed proximity graph over one shard of vectors, searched by beam.

Nodes are linked while greedy searches walk the graph built so far; pruning then
keeps an edge only if no kept neighbour is clearly closer to its target, so the
few edges a node may have point in different directions.  Nearness is the inner
product.  One extra coordinate gives all vectors of a shard the same length,
which makes the order by inner product that by distance.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
RELAXATION = 1.2
BUILD_WIDTH = 64
BATCH = 512
STEP = 4  # nodes expanded at once per query


def level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with a coordinate that brings them all to the largest length."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.concatenate([vectors, extra[:, None]], axis=1).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int,
                entry: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their products.

    Missing results are node -1.  ``edges`` is filled up with -1.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    nodes = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    nodes[:, 0], near[:, 0] = entry, queries @ points[entry]
    done = nodes < 0
    while not done.all():
        front = np.argsort(done, axis=1, kind="stable")[:, :STEP]  # the nearest not expanded yet
        current = np.where(done[rows, front], -1, nodes[rows, front])
        done[rows, front] = True
        fresh = np.where(current[:, :, None] >= 0, edges[current], -1).reshape(count, -1)
        fresh.sort(axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh[seen[rows, fresh]] = -1
        seen[rows, fresh] = True
        product = np.matmul(points[fresh], queries[:, :, None])[:, :, 0]
        product[fresh < 0] = -np.inf
        nodes = np.concatenate([nodes, fresh], axis=1)
        near = np.concatenate([near, product], axis=1)
        done = np.concatenate([done, fresh < 0], axis=1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        nodes, near, done = nodes[rows, best], near[rows, best], done[rows, best]
    return nodes, near


def prune(points: np.ndarray, centres: np.ndarray, found: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of each centre among the found nodes."""
    rows = np.arange(len(centres))
    found = np.where(found == centres[:, None], -1, found)
    found = np.sort(found, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    target = points[found]
    length = float((points[0] ** 2).sum())
    apart = np.maximum(length - np.matmul(target, points[centres][:, :, None])[:, :, 0], 0)
    between = np.maximum(length - np.matmul(target, target.transpose(0, 2, 1)), 0)
    apart[found < 0] = np.inf
    open_, kept = apart.copy(), np.full((len(centres), DEGREE), -1)
    for k in range(DEGREE):
        pick = open_.argmin(axis=1)
        alive = np.isfinite(open_[rows, pick])
        if not alive.any():
            break
        kept[alive, k] = found[rows, pick][alive]
        open_[rows, pick] = np.inf
        # Half squared distances: the relaxation enters squared.
        open_[RELAXATION ** 2 * between[rows, pick] <= apart] = np.inf
    return kept


def build(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (nodes, DEGREE) of a graph over levelled vectors, and its entry node."""
    count = len(points)
    draw = np.random.default_rng(count)
    entry = int((points @ points.mean(axis=0)).argmax())
    edges = np.full((count, DEGREE), -1)
    if count > 1:
        edges[:, :DEGREE // 2] = draw.integers(0, count, (count, DEGREE // 2))
    order = draw.permutation(count)
    for start in range(0, count, BATCH):
        batch = order[start:start + BATCH]
        found, _ = beam_search(points, edges, points[batch], BUILD_WIDTH, entry)
        edges[batch] = prune(points, batch, np.concatenate([found, edges[batch]], axis=1))
        link_back(points, edges, batch)
    return edges, entry


def link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Let the new neighbours of a batch point back, pruning those with too many edges."""
    target, source = edges[batch].ravel(), np.repeat(batch, DEGREE)
    order = np.argsort(target[target >= 0], kind="stable")
    target, source = target[target >= 0][order], source[target >= 0][order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    for lot in np.array_split(np.argsort(count), -(-len(nodes) // BATCH) or 1):
        if len(lot):
            more = np.full((len(lot), count[lot].max()), -1)
            at = np.arange(more.shape[1])
            filled = at < count[lot][:, None]
            more[filled] = source[(first[lot][:, None] + at)[filled]]
            edges[nodes[lot]] = prune(points, nodes[lot], np.concatenate([edges[nodes[lot]], more], axis=1))
