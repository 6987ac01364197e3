"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Every layer holds about a sixteenth of the nodes below it.  A search walks down the
layers and keeps a beam of the closest nodes, whose neighbours it visits next.
Whole batches of nodes or queries move together, as array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BATCH = 512
BUILD_BEAM = 48


def _similar(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Dot product of each query with the vectors named in its row."""
    return np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]


class SmallWorld:
    """Layers of links between vectors; ``layers[0]`` holds all nodes, in rows of ``2 * LINKS`` ids (own id: empty)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or []

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Link all vectors, layer by layer from the top; a layer holds the first ones, so their order must be random."""
        world = cls(vectors)
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(sizes[-1] // LINKS)
        for size in reversed(sizes):
            world.layers.insert(0, np.tile(np.arange(size, dtype=np.int32)[:, None], 2 * LINKS))
            start = 0
            while start < size:
                end = min(size, start + min(BATCH, max(LINKS, start)))
                world._insert(start, end)
                start = end
        return world

    def _insert(self, start: int, end: int) -> None:
        new, links = np.arange(start, end), self.layers[0]
        queries = self.vectors[start:end]
        inside = queries @ queries.T
        np.fill_diagonal(inside, -2)
        near = new[np.argsort(-inside, axis=1)[:, : 2 * LINKS]] if end - start > 1 else new[:, None]
        if start:
            near = np.hstack([self._walk(queries, BUILD_BEAM, start)[0], near])
        links[start:end, :LINKS] = self._choose(new, near, LINKS)
        source, target = np.repeat(new, LINKS), links[start:end, :LINKS].ravel()
        real = source != target
        source, target = source[real], target[real]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        back = np.tile(touched[:, None], 2 * LINKS)
        fits = place < 2 * LINKS
        back[np.repeat(np.arange(len(touched)), counts)[fits], place[fits]] = source[fits]
        for a in range(0, len(touched), BATCH):
            part = touched[a : a + BATCH]
            links[part] = self._choose(part, np.hstack([links[part], back[a : a + BATCH]]), 2 * LINKS)

    def _choose(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each node's candidates: first those closer to it than to any chosen one, then the closest."""
        near = np.sort(near, axis=1)
        same = near == nodes[:, None]
        same[:, 1:] |= near[:, 1:] == near[:, :-1]
        score = np.where(same, -2, _similar(self.vectors, near, self.vectors[nodes]))
        order = np.argsort(-score, axis=1, kind="stable")[:, : 3 * LINKS]
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        own = self.vectors[near]
        between = np.matmul(own, own.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            closest = np.where(chosen, between[:, i], -2).max(axis=1)
            chosen[:, i] = (closest < score[:, i]) & (score[:, i] > -2) & (chosen.sum(axis=1) < most)
        rank = np.argsort(np.where(score == -2, 2, ~chosen), axis=1, kind="stable")[:, :most]
        picked = np.where(np.take_along_axis(score, rank, 1) == -2, nodes[:, None], np.take_along_axis(near, rank, 1))
        out = np.tile(nodes[:, None], most)
        out[:, : picked.shape[1]] = picked
        return out

    def _walk(self, queries: np.ndarray, beam: int, upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the closest nodes found for each query; ``upto``: nodes the bottom layer has so far."""
        ids = None
        for depth, links in reversed(list(enumerate(self.layers))):
            size = upto if depth == 0 and upto else len(links)
            if ids is None:  # the top layer is small enough to look at all of it, but for one that is being built
                ids = np.tile(np.arange(min(size, BATCH)), (len(queries), 1))
            width = beam if depth == 0 else LINKS
            score = _similar(self.vectors, ids, queries)
            order = np.argsort(-score, axis=1)[:, :width]
            ids, score = np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)
            seen = np.zeros((len(queries), len(links)), bool)
            np.put_along_axis(seen, ids, True, 1)
            done = np.zeros(ids.shape, bool)
            active = np.arange(len(queries))
            while len(active):
                rows = active[:, None]
                waiting = np.where(done[active], -3, score[active])
                best = np.argsort(-waiting, axis=1)[:, :4]
                open_ = np.take_along_axis(waiting, best, 1) > -2
                done[rows, best] = True
                found = links[np.where(open_, ids[rows, best], ids[rows, best[:, :1]])].reshape(len(active), -1)
                found = np.sort(found, axis=1)
                fresh = ~seen[rows, found]
                fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
                seen[rows, found] = True
                gained = np.where(fresh, _similar(self.vectors, found, queries[active]), -2)
                all_ids = np.hstack([ids[active], found])
                all_scores = np.hstack([score[active], gained])
                all_done = np.hstack([done[active], ~fresh])
                top = np.argsort(-all_scores, axis=1)[:, :width]
                if ids.shape[1] < top.shape[1]:
                    grow = top.shape[1] - ids.shape[1]
                    ids = np.pad(ids, ((0, 0), (0, grow)))
                    score = np.pad(score, ((0, 0), (0, grow)), constant_values=-2)
                    done = np.pad(done, ((0, 0), (0, grow)), constant_values=True)
                ids[active], score[active] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_scores, top, 1)
                done[active] = np.take_along_axis(all_done, top, 1)
                active = active[(~done[active]).any(axis=1)]
        return ids, score

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest nodes found for each query, closest first; a similarity of -2 marks an empty place."""
        parts = [self._walk(queries[a : a + BATCH], beam) for a in range(0, len(queries), BATCH)]
        width = max(p[0].shape[1] for p in parts)
        pad = lambda x, value: np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=value)
        return np.vstack([pad(p[0], 0) for p in parts]), np.vstack([pad(p[1], -2) for p in parts])
