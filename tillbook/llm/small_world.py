"""A hierarchical navigable small-world graph over the rows of one matrix.

All steps work on many rows at once: a batch of queries walks the graph together,
and rows are inserted in growing batches.
"""

from __future__ import annotations

import numpy as np

DEGREE, BUILD_BEAM, STEP = 16, 48, 4
#: A layer holds one row in so many of the layer below; the top one is scanned whole.
THINNING, TOP = 16, 256


def _diverse(x: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates (-1: none) the best ``DEGREE``: first those that are
    closer to the row than to any chosen before, then the closest of the rest."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    among = x[ids] @ x[ids].transpose(0, 2, 1)
    closest = np.full(near.shape, -np.inf, dtype=np.float32)
    chosen = np.zeros(near.shape, dtype=bool)
    for k in range(ids.shape[1]):
        take = (ids[:, k] >= 0) & (near[:, k] > closest[:, k]) & (chosen.sum(axis=1) < DEGREE)
        chosen[:, k] = take
        closest[take] = np.maximum(closest[take], among[take, k])
    first = np.argsort(~chosen + 2 * (ids < 0), axis=1, kind="stable")[:, :DEGREE]
    return np.take_along_axis(ids, first, 1)


class SmallWorld:
    """``x`` holds unit vectors. Row ``i`` of the graph is row ``order[i]`` of ``x``."""

    def __init__(self, x: np.ndarray, seed: int = 3):
        self.order = np.random.default_rng(seed).permutation(len(x))
        self.x = x[self.order].astype(np.float32)
        sizes = [len(x)]
        while sizes[-1] > TOP:
            sizes.append(-(-sizes[-1] // THINNING))
        self.top, self.layers = sizes.pop(), []
        for size in reversed(sizes):
            self.layers.append(self._layer(size))

    def _layer(self, size: int) -> np.ndarray:
        links = np.full((size, DEGREE), -1, dtype=np.int64)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(64, min(done, 512))))
            among = self.x[new] @ self.x[new].T
            np.fill_diagonal(among, -np.inf)
            width = min(DEGREE, len(new) - 1)
            peers = np.argpartition(-among, width, axis=1)[:, :width] if width < len(new) - 1 else np.argsort(-among, axis=1)[:, :width]
            ids, near = new[peers], np.take_along_axis(among, peers, 1)
            if done:
                old, close = self._walk(self.x[new], links[:done], self._entries(self.x[new], self.layers), BUILD_BEAM)
                ids, near = np.hstack([ids, old]), np.hstack([near, close])
            best = _diverse(self.x, ids, near) if ids.shape[1] else ids
            links[new, :best.shape[1]] = best
            self._link_back(links, new, best)
            done = int(new[-1]) + 1
        return links

    def _link_back(self, links: np.ndarray, new: np.ndarray, best: np.ndarray) -> None:
        rows, to = np.repeat(new, best.shape[1]), best.ravel()
        rows, to = rows[to >= 0], to[to >= 0]
        near = np.einsum("ij,ij->i", self.x[rows], self.x[to])
        order = np.lexsort((-near, to))
        rows, to = rows[order], to[order]
        target, first, index = np.unique(to, return_index=True, return_inverse=True)
        place = np.arange(len(to)) - first[index]
        extra = np.full((len(target), DEGREE), -1, dtype=np.int64)
        extra[index[place < DEGREE], place[place < DEGREE]] = rows[place < DEGREE]
        extra[(extra[:, :, None] == links[target][:, None, :]).any(axis=2)] = -1
        both = np.hstack([links[target], extra])
        near = np.where(both >= 0, np.einsum("ij,ikj->ik", self.x[target], self.x[both]), -np.inf)
        links[target] = _diverse(self.x, both, near)

    def _entries(self, queries: np.ndarray, above: list[np.ndarray], spare: int = 4) -> np.ndarray:
        """Where to start in the layer below those of ``above``."""
        near = queries @ self.x[:self.top].T
        spare = min(spare, self.top)
        at = np.argpartition(-near, spare - 1, axis=1)[:, :spare]
        for links in above:
            at = self._walk(queries, links, at, 2 * spare)[0][:, :spare]
        return at

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest rows that each query reaches, closest first (-1: fewer)."""
        rows = np.arange(len(queries))[:, None]
        start = np.where(start < len(links), start, 0)
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column stands for -1
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        near = np.full(ids.shape, -np.inf, dtype=np.float32)
        fresh = np.zeros(ids.shape, dtype=bool)
        new = start
        active = np.arange(len(queries))
        while len(active):
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            close = np.where(new >= 0, np.einsum("ij,ikj->ik", queries[active], self.x[new]), -np.inf)
            all_ids, all_near = np.hstack([ids[active], new]), np.hstack([near[active], close])
            all_fresh = np.hstack([fresh[active], new >= 0])
            top = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[active], near[active] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_near, top, 1)
            fresh[active] = np.take_along_axis(all_fresh, top, 1)
            active = np.flatnonzero(fresh.any(axis=1))
            step = np.argsort(~fresh[active], axis=1, kind="stable")[:, :STEP]
            open_ = np.take_along_axis(fresh[active], step, 1)
            at = np.where(open_, np.take_along_axis(ids[active], step, 1), -1)
            fresh[active[:, None], step] = False
            new = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(active), step.shape[1] * DEGREE)
        return ids, near

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row of the matrix) with an inner product of ``least`` or more.
        A query whose beam holds nothing else goes again with a wider one."""
        queries = queries.astype(np.float32)
        found, left = [], np.arange(len(queries))
        while len(left):
            again = []
            for part in np.array_split(left, -(-len(left) * max(beam, 64) // 32_768)):
                if beam >= len(self.x) or not self.layers:  # so wide a beam holds every row
                    i, j = np.nonzero(queries[part] @ self.x.T >= least)
                else:
                    ids, near = self._walk(queries[part], self.layers[-1], self._entries(queries[part], self.layers[:-1]), beam)
                    full = near[:, -1] >= least
                    again.append(part[full])
                    i, k = np.nonzero((near >= least) & ~full[:, None])
                    j = ids[i, k]
                found.append((part[i], self.order[j]))
            left, beam = np.concatenate(again) if again else left[:0], 4 * beam
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (left, left)
