"""A hierarchical navigable small-world graph over the vectors of one shard.

The first rows of a shard, one in sixteen on each level, form the upper layers; a search
starts in the smallest and goes down. All steps work on blocks of vectors at once, so a
graph is built and searched by array operations. Vectors within a small angle of a node
join it as its members instead of becoming nodes, so very large groups of near copies
take one node.
"""

from __future__ import annotations

import numpy as np

LINKS, THINNING, BUILD_BEAM, BLOCK, STEP = 16, 16, 32, 256, 4


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` best nodes found for each query, best first, and their cosines.

    `vectors` ends with a row of zeros, whose number fills unused places. `start` has the
    first nodes of each query. Each step follows the links of the best nodes not yet used.
    """
    none = len(vectors) - 1
    ids = np.full((len(queries), width), none, np.int32)
    scores = np.full((len(queries), width), -2.0, np.float32)
    unused = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), none + 1), bool)
    seen[:, none] = True
    live, found = np.arange(len(queries)), start
    while len(live):
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = none
        rows = live[:, None]
        fresh = ~seen[rows, found]
        seen[rows, found] = True
        near = np.where(fresh, np.matmul(vectors[found], queries[live][:, :, None])[:, :, 0], np.float32(-2))
        all_ids, all_scores = np.concatenate([ids[live], found], 1), np.concatenate([scores[live], near], 1)
        top = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        ids[live], scores[live] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_scores, top, 1)
        unused[live] = np.take_along_axis(np.concatenate([unused[live], fresh], 1), top, 1)
        live = live[unused[live].any(1)]
        ranked = np.where(unused[live], scores[live], np.float32(-3))
        step = min(STEP, width)
        best = np.argpartition(-ranked, step - 1, axis=1)[:, :step]
        usable = np.take_along_axis(ranked, best, 1) > -3
        follow = np.where(usable, ids[live[:, None], best], none)
        unused[live[:, None], best] = False
        found = links[follow].reshape(len(live), step * links.shape[1])
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def spread(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Up to LINKS of the candidates, best first: those nearer to the node than to one already taken, then the rest."""
    among = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
    taken, real = np.zeros(ids.shape, bool), scores > -2
    for j in range(ids.shape[1]):
        taken[:, j] = real[:, j] & ~((among[:, j] > scores[:, j, None]) & taken).any(1)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(np.where(real, ids, len(vectors) - 1), order, 1)


class Graph:
    """The graph of a shard's unit vectors; `owner` names the node of each, itself if it is one.

    Vectors at a cosine of `member` or more from a node join it.
    """

    def __init__(self, unit: np.ndarray, member: float):
        self.member = member
        self.vectors = np.concatenate([unit, np.zeros((1, unit.shape[1]))]).astype(np.float32)
        self.owner = np.arange(len(unit))
        self.layers: list[np.ndarray] = []
        sizes = [len(unit)]
        while sizes[-1] > BLOCK:
            sizes.append(sizes[-1] // THINNING)
        for above, size in zip([0, *reversed(sizes)], reversed(sizes)):
            self._add_layer(above, size)

    def dump(self) -> list[bytes]:
        """The links of all layers; rows that a layer does not have are left out."""
        none = len(self.vectors) - 1
        return [links[: int(np.max(np.flatnonzero((links != none).any(1)), initial=-1)) + 1].tobytes() for links in self.layers]

    @classmethod
    def load(cls, unit: np.ndarray, layers: list[bytes]) -> Graph:
        """A graph made before from the same vectors, to be searched."""
        self = cls.__new__(cls)
        self.vectors = np.concatenate([unit, np.zeros((1, unit.shape[1]))]).astype(np.float32)
        self.layers = []
        for layer in layers:
            links = np.full((len(self.vectors), 2 * LINKS), len(unit), np.int32)
            given = np.frombuffer(layer, np.int32).reshape(-1, 2 * LINKS)
            links[: len(given)] = given
            self.layers.append(links)
        return self

    def start(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The nodes that the layers above lead to."""
        at = np.zeros((len(queries), 1), np.int32)
        for links in layers:
            at = beam_search(self.vectors, links, queries, at, STEP)[0]
        return at

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` best nodes for each of a block of queries, and their cosines; exact if there are no more vectors."""
        if width >= len(self.vectors) - 1:
            scores = queries @ self.vectors[:-1].T
            return np.broadcast_to(np.arange(scores.shape[1]), scores.shape), scores
        return beam_search(self.vectors, self.layers[-1], queries, self.start(queries, self.layers[:-1]), width)

    def _add_layer(self, above: int, size: int) -> None:
        """Add the first `size` vectors as a layer; the first `above` of them were judged as members before."""
        none = len(self.vectors) - 1
        links = np.full((none + 1, 2 * LINKS), none, np.int32)
        done = 0
        while done < size:
            end = min(size, done + min(BLOCK, max(32, done)))
            new = np.arange(done, end)
            new = new[self.owner[new] == new]
            ids, scores = np.full((len(new), 1), none, np.int32), np.full((len(new), 1), -2, np.float32)
            if done:
                ids, scores = beam_search(self.vectors, links, self.vectors[new], self.start(self.vectors[new], self.layers), BUILD_BEAM)
            joins = (scores[:, 0] >= self.member) & (new >= above)
            self.owner[new[joins]] = ids[joins, 0]
            new, ids, scores = new[~joins], ids[~joins], scores[~joins]
            same = self.vectors[new] @ self.vectors[new].T
            for i in np.flatnonzero((same >= self.member).sum(1) > 1):
                if self.owner[new[i]] == new[i]:
                    near = np.flatnonzero((same[i] >= self.member) & (self.owner[new] == new) & (new >= above))
                    self.owner[new[near[near > i]]] = new[i]
            kept = self.owner[new] == new
            new, ids, scores, same = new[kept], ids[kept], scores[kept], same[kept][:, kept]
            np.fill_diagonal(same, -2)
            ids = np.concatenate([ids, np.broadcast_to(new.astype(np.int32), same.shape)], 1)
            scores = np.concatenate([scores, same], 1)
            best = np.argsort(-scores, axis=1)[:, :BUILD_BEAM]
            links[new, :LINKS] = _pad(spread(self.vectors, np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)), none)
            self._link_back(links, new)
            done = end
        self.layers.append(links)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Let the neighbours of new nodes link to them too; each node keeps its nearest ones."""
        none = len(self.vectors) - 1
        source = np.repeat(new, LINKS)
        target = links[new, :LINKS].ravel()
        source, target = source[target != none], target[target != none]
        touched = np.unique(target)
        nodes = np.concatenate([target, np.repeat(touched, links.shape[1])])
        others = np.concatenate([source, links[touched].ravel()])
        nodes, others = np.divmod(np.unique((nodes * (none + 1) + others)[others != none]), none + 1)
        near = np.einsum("ij,ij->i", self.vectors[nodes], self.vectors[others])
        order = np.lexsort((-near, nodes))
        nodes, others = nodes[order], others[order]
        place = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
        links[touched] = none
        kept = place < links.shape[1]
        links[nodes[kept], place[kept]] = others[kept]


def _pad(ids: np.ndarray, none: int) -> np.ndarray:
    return np.pad(ids, ((0, 0), (0, LINKS - ids.shape[1])), constant_values=none)
