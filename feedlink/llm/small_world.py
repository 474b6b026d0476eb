"""A hierarchical navigable small-world graph over one shard of vectors.

Neighbours are flat integer arrays, one per level with a row for each vector; free places
hold -1. Nearness is the inner product. Vectors get one more component that makes all of
them equally long, which leaves inner products with queries as they are and keeps long
vectors from drawing all links to themselves.
"""

from __future__ import annotations

import numpy as np

CHOSEN = 16  # links that a vector picks when it is inserted, spread over directions
RETURNED = 32  # links back from vectors inserted later, the nearest are kept
BUILD_WIDTH = 80  # candidates held while a vector is inserted
EXPANDED = 8  # candidates whose links are followed at once


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors with a further component that makes them equally long."""
    squares = (vectors ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


class SmallWorld:
    """``links[level][vector]`` lists neighbours; ``entry`` starts every search at the top."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, entry: int = 0):
        self.vectors = levelled(vectors)
        self.seen = np.zeros(len(vectors), np.int64)
        self.searches = 0
        self.entry = entry
        if links is None:
            self._build()
        else:
            self.links = links

    def nearest(self, query: np.ndarray, width: int) -> np.ndarray:
        """About ``width`` near vectors of a query, nearest first."""
        query = np.append(query, 0).astype(np.float32)
        start = np.array([self.entry])
        for level in range(len(self.links) - 1, 0, -1):
            start = self._search(query, start, 1, level)[0]
        return self._search(query, start, width, 0)[0]

    def _search(self, query: np.ndarray, start: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search from ``start`` on one level, holding ``width`` candidates."""
        links, seen = self.links[level], self.seen
        self.searches += 1
        seen[start] = self.searches
        held, scores = start, self.vectors[start] @ query
        fresh = np.ones(len(held), bool)
        while len(ahead := np.flatnonzero(fresh)[:EXPANDED]):
            fresh[ahead] = False
            found = links[held[ahead]].ravel()
            found = np.unique(found[found >= 0])
            found = found[seen[found] != self.searches]
            if not len(found):
                continue
            seen[found] = self.searches
            held = np.concatenate([held, found])
            scores = np.concatenate([scores, self.vectors[found] @ query])
            fresh = np.concatenate([fresh, np.ones(len(found), bool)])
            best = np.argsort(-scores, kind="stable")[:width]
            held, scores, fresh = held[best], scores[best], fresh[best]
        return held, scores

    def _build(self) -> None:
        size = len(self.vectors)
        heights = np.random.default_rng(size).geometric(1 - 1 / CHOSEN, size) - 1
        self.links = np.full((int(heights.max(initial=0)) + 1, size, CHOSEN + RETURNED), -1, np.int32)
        nearness = np.full((len(self.links), size, RETURNED), -np.inf, np.float32)
        self.entry = 0
        for new in range(1, size):
            top, start, query = heights[self.entry], np.array([self.entry]), self.vectors[new]
            for level in range(top, heights[new], -1):
                start = self._search(query, start, 1, level)[0]
            for level in range(min(top, heights[new]), -1, -1):
                start, scores = self._search(query, start, BUILD_WIDTH, level)
                chosen = self._spread(start, scores)
                targets = start[chosen]
                self.links[level, new, :len(targets)] = targets
                # Each target keeps the new vector in place of its least near link back.
                places = nearness[level, targets].argmin(axis=1)
                nearer = scores[chosen] > nearness[level, targets, places]
                targets, places = targets[nearer], places[nearer]
                self.links[level, targets, CHOSEN + places] = new
                nearness[level, targets, places] = scores[chosen][nearer]
            if heights[new] > top:
                self.entry = new

    def _spread(self, found: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Positions of up to CHOSEN candidates, first those not nearer to one chosen before."""
        between = self.vectors[found] @ self.vectors[found].T
        open_, chosen = np.ones(len(found), bool), []
        while len(chosen) < CHOSEN and open_.any():
            position = int(open_.argmax())
            chosen.append(position)
            open_ &= between[position] <= scores
            open_[position] = False
        if len(chosen) < CHOSEN:
            rest = np.setdiff1d(np.arange(len(found)), chosen)[:CHOSEN - len(chosen)]
            chosen += rest.tolist()
        return np.array(chosen)
