"""An M-tree over integer vectors, in pages, searched best first.

All points lie on a sphere: a vector gets one more coordinate that brings it
to the length of the longest.  A query has zero there, so the largest inner
product is the nearest point, and distances obey the triangle inequality.

An inner page holds routing points with covering radii, a leaf page holds
vectors; both know each entry's distance to the page's own routing point.
With the query's distance to that point, it tells for most entries that they
are too far, without computing their distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from fareway.llm.shipping import ship_by_value

PAGE_ENTRIES = 128
# Of the sphere's radius: more than rounding can add to a distance.
SLACK = 1e-6
LONG = (-(2**63), 2**63 - 1)
EXACT = 2.0**53


@dataclass
class Page:
    """Entries of one page: child pages with radii, or row ids with none."""

    points: np.ndarray
    to_parent: np.ndarray
    items: np.ndarray
    radii: np.ndarray | None


def on_sphere(vectors: np.ndarray, square: float) -> np.ndarray:
    """Points of squared length ``square`` for vectors that are not longer."""
    rest = np.maximum(square - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of every point to every centre."""
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * (points @ centres.T)
    return np.sqrt(np.maximum(squares, 0))


def grow(points: np.ndarray, ids: np.ndarray, centre: np.ndarray, entries: int = PAGE_ENTRIES) -> list[Page]:
    """The pages of a tree over all points, the top one first.

    Points are dealt to the nearest of a few of them, again and again, until
    they fit a page.
    """
    pages: list[Page | None] = [None]
    todo = [(0, np.arange(len(ids)), centre)]
    while todo:
        number, rows, centre = todo.pop()
        own = points[rows]
        to_centre = distances(own, centre[None])[:, 0]
        step = max(1, len(rows) // min(entries, 2 * len(rows) // entries + 2))
        routing = np.unique(own[::step], axis=0)
        if len(rows) <= entries or len(routing) == 1 and (own == own[0]).all():
            pages[number] = Page(own, to_centre, ids[rows], None)
            continue
        if len(routing) == 1:  # the ones looked at are all the same
            routing = np.stack([routing[0], own[(own != routing[0]).any(axis=1)][0]])
        away = distances(own, routing)
        nearest = away.argmin(axis=1)
        used = np.unique(nearest)
        if len(used) == 1:  # closer together than rounding can tell
            pages[number] = Page(own, to_centre, ids[rows], None)
            continue
        routing = routing[used]
        children = len(pages) + np.arange(len(used))
        pages += [None] * len(used)
        radii = np.array([away[nearest == k, k].max() for k in used])
        pages[number] = Page(routing, distances(routing, centre[None])[:, 0], children, radii)
        todo += [(int(child), rows[nearest == k], routing[i]) for i, (child, k) in enumerate(zip(children, used))]
    return pages


def products(vectors: np.ndarray, query: np.ndarray, square: float) -> np.ndarray:
    """Exact inner products, held within the range of a long."""
    if square * len(query) < EXACT:  # no sum on the way is rounded
        return (vectors @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors.tolist()]
    return np.array([min(max(s, LONG[0]), LONG[1]) for s in whole], np.int64)


def search(
    pages: list[Page], centre: np.ndarray, query: np.ndarray, own_id: int, k: int, square: float, reach: float = np.inf
) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) within ``reach`` of the query, without its own row; ties go to smaller ids."""
    point = np.append(query, 0.0)
    base, slack = float(query @ query) + square, SLACK * np.sqrt(square)
    reach += slack
    best: list[tuple[int, int]] = []
    waiting = [(0.0, 0, float(np.linalg.norm(point - centre)))]
    while waiting:
        least, number, away = heappop(waiting)
        if least > reach:
            break
        page = pages[number]
        bound = np.abs(page.to_parent - away)
        if page.radii is not None:
            close = np.flatnonzero(bound - page.radii <= reach)
            far = np.linalg.norm(page.points[close] - point, axis=1)
            least_here = np.maximum(far - page.radii[close], 0)
            for i in np.flatnonzero(least_here <= reach):
                heappush(waiting, (float(least_here[i]), int(page.items[close[i]]), float(far[i])))
            continue
        close = np.flatnonzero((bound <= reach) & (page.items != own_id))
        scores = products(page.points[close, :-1], query, square)
        if len(best) == k:
            better = scores >= best[-1][0]
            close, scores = close[better], scores[better]
        if len(close):
            best = sorted([*best, *zip(scores.tolist(), page.items[close].tolist())], key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                reach = min(reach, np.sqrt(max(base - 2 * best[-1][0], 0)) + slack)
    return best


ship_by_value(__name__)
