"""Outline of overlapping polygons from their directed edges.

Works on the edges of one group that other members do not cancel exactly, as
arrays: edges are cut wherever they cross or touch, equal pieces are merged, and
a piece is kept if the union lies on one side of it only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Points this close to an edge, in layer units, lie on it.
TOLERANCE = 1e-6
# Edges compared at once.
CHUNK = 512
# The counting rays run at this angle, so that none runs along an edge.
RAY_ANGLE = 0.7316


def _near_pairs(edges: np.ndarray, tolerance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of edges whose bounding boxes meet, each once."""
    low = np.minimum(edges[:, :2], edges[:, 2:]) - tolerance
    high = np.maximum(edges[:, :2], edges[:, 2:]) + tolerance
    order = np.argsort(low[:, 0], kind="stable")
    low, high = low[order], high[order]
    for start in range(0, len(edges), CHUNK):
        stop = min(start + CHUNK, len(edges))
        last = np.searchsorted(low[:, 0], high[start:stop, 0].max(), side="right")
        a, b = slice(start, stop), slice(start, last)
        meet = ((low[a, None, 0] <= high[None, b, 0]) & (low[None, b, 0] <= high[a, None, 0])
                & (low[a, None, 1] <= high[None, b, 1]) & (low[None, b, 1] <= high[a, None, 1]))
        i, j = np.nonzero(np.triu(meet, 1))
        yield order[i + start], order[j + start]


def _on_edge(points: np.ndarray, edges: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether each point lies on its edge, and whether also away from its ends."""
    along = edges[:, 2:] - edges[:, :2]
    length = np.hypot(along[:, 0], along[:, 1])
    from_start = points - edges[:, :2]
    place = (from_start * along).sum(axis=1) / length
    off = np.abs(from_start[:, 1] * along[:, 0] - from_start[:, 0] * along[:, 1]) / length
    on = (off <= tolerance) & (place >= -tolerance) & (place <= length + tolerance)
    return on, on & (place > tolerance) & (place < length - tolerance)


def _cuts(edges: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Edge numbers and the points at which to cut them."""
    cut, at = [np.zeros(0, np.int64)], [np.zeros((0, 2))]
    for i, j in _near_pairs(edges, tolerance):
        touching = np.zeros(len(i), bool)
        for a, b in ((i, j), (j, i)):
            for end in (edges[b, :2], edges[b, 2:]):
                on, inside = _on_edge(end, edges[a], tolerance)
                touching |= on
                cut.append(a[inside])
                at.append(end[inside])
        i, j = i[~touching], j[~touching]
        p, r = edges[i, :2], edges[i, 2:] - edges[i, :2]
        q, s = edges[j, :2] - p, edges[j, 2:] - edges[j, :2]
        turn = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
        turn[turn == 0] = np.nan
        t, u = (q[:, 0] * s[:, 1] - q[:, 1] * s[:, 0]) / turn, (q[:, 0] * r[:, 1] - q[:, 1] * r[:, 0]) / turn
        cross = (t > 0) & (t < 1) & (u > 0) & (u < 1)
        meeting = p[cross] + t[cross, None] * r[cross]
        cut += [i[cross], j[cross]]
        at += [meeting, meeting]
    return np.concatenate(cut), np.concatenate(at)


def _pieces(edges: np.ndarray, count: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The edges cut apart; equal pieces are one, opposite ones cancel."""
    cut, at = _cuts(edges, tolerance)
    if len(cut):
        whole = np.arange(len(edges))
        owner = np.concatenate([whole, cut, whole])
        points = np.concatenate([edges[:, :2], at, edges[:, 2:]])
        along = edges[owner, 2:] - edges[owner, :2]
        place = ((points - edges[owner, :2]) * along).sum(axis=1)
        place[:len(edges)], place[-len(edges):] = -np.inf, np.inf
        order = np.lexsort((place, owner))
        owner, points = owner[order], points[order]
        same = owner[1:] == owner[:-1]
        edges, count = np.hstack([points[:-1], points[1:]])[same], count[owner[:-1][same]]
    backward = (edges[:, 0] > edges[:, 2]) | ((edges[:, 0] == edges[:, 2]) & (edges[:, 1] > edges[:, 3]))
    ordered = np.where(backward[:, None], edges[:, [2, 3, 0, 1]], edges)
    ordered, place = np.unique(ordered, axis=0, return_inverse=True)
    net = np.bincount(place.ravel(), np.where(backward, -count, count), len(ordered)).round().astype(np.int64)
    real = (net != 0) & (ordered[:, :2] != ordered[:, 2:]).any(axis=1)
    return ordered[real], net[real]


def _members_beside(edges: np.ndarray, net: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many members cover the left and the right side of each piece: edges
    that a ray from its middle crosses, counted by direction."""
    c, s = np.cos(RAY_ANGLE), np.sin(RAY_ANGLE)
    origin = edges[:, :2].mean(axis=0)
    a, b = (edges[:, :2] - origin) @ np.array([[c, s], [-s, c]]), (edges[:, 2:] - origin) @ np.array([[c, s], [-s, c]])
    upward = b[:, 1] > a[:, 1]
    signed = np.where(upward, net, -net)
    low, high = np.minimum(a[:, 1], b[:, 1]), np.maximum(a[:, 1], b[:, 1])
    slope = (b[:, 0] - a[:, 0]) / np.where(b[:, 1] == a[:, 1], np.inf, b[:, 1] - a[:, 1])
    middle = (a + b) / 2
    beyond = np.zeros(len(edges), np.int64)
    order = np.argsort(middle[:, 1])
    for own in np.array_split(order, -(-len(order) // CHUNK)):
        y = middle[own, 1]
        near = np.flatnonzero((high > y[0]) & (low <= y[-1]))
        crossed = (low[near] <= y[:, None]) & (high[near] > y[:, None]) & (own[:, None] != near)
        x = a[near, 0] + (y[:, None] - a[near, 1]) * slope[near]
        beyond[own] = ((crossed & (x > middle[own, :1])) * signed[near]).sum(axis=1)
    # The ray starts on one side of the piece; the other side has the piece itself in between.
    other = beyond + signed
    return np.where(upward, other, beyond), np.where(upward, beyond, other)


def union_outline(edges: np.ndarray, count: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """Directed edges (ax, ay, bx, by) around the union, which lies on their left.

    `edges` run around each member with its interior on the left, `count` times each.
    """
    pieces, net = _pieces(edges, count, tolerance)
    if not len(pieces):
        return pieces
    left, right = _members_beside(pieces, net)
    outline = (left != 0) != (right != 0)
    return np.where((left == 0)[:, None], pieces[:, [2, 3, 0, 1]], pieces)[outline]
