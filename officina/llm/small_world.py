"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

The vectors come in random order. Level 0 links all of them, each level above the first
sixteenth of the one below. A search starts at the top and hands the nearest nodes down
as entry points. Many queries move together: in each step every query opens its nearest
unopened nodes and keeps the best of what it has seen, as many as its beam is wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 16
THINNING = 16
BEAM = 32
# A search with a wider beam takes longer than a comparison with every node.
WIDEST_BEAM = 128
OPENED_AT_ONCE = 4
# Queries that move together, and nodes that join the graph together.
BATCH = 1024
# Queries compared with every node at a time; all pairs may be links.
COMPARED = 64
# Queries scored at a time, so few that the vectors of their candidates stay in the processor's cache.
SCORED = 64


def _similarity(vectors: np.ndarray, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How similar each query is to the nodes in its row of ``others``."""
    near = np.empty(others.shape, dtype=np.float32)
    for first in range(0, len(others), SCORED):
        part = slice(first, first + SCORED)
        near[part] = np.einsum("qd,qkd->qk", queries[part], vectors.take(others[part], axis=0))
    return near


def _nearest(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
             beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and similarities of the nearest nodes found, best first; -1 where fewer exist."""
    ids = np.full((len(queries), max(beam, entries.shape[1])), -1, dtype=np.int32)
    ids[:, :entries.shape[1]] = entries
    near = np.full(ids.shape, -2, dtype=np.float32)
    near[:, :entries.shape[1]] = np.where(entries < 0, -2, _similarity(vectors, queries, entries))
    opened = ids < 0
    moving = np.arange(len(queries))
    while len(moving):
        own, seen = ids[moving], opened[moving]
        order = np.argsort(np.where(seen, 3, -near[moving]), axis=1, kind="stable")[:, :OPENED_AT_ONCE]
        rows = np.arange(len(moving))[:, None]
        fresh = ~seen[rows, order]
        seen[rows, order] = True
        found = np.where(fresh[:, :, None], links[own[rows, order]], -1).reshape(len(moving), -1)
        found.sort(axis=1)
        known = found < 0
        known[:, 1:] |= found[:, 1:] == found[:, :-1]
        for k in range(own.shape[1]):
            known |= found == own[:, k:k + 1]
        score = _similarity(vectors, queries[moving], found)
        score[known] = -2
        every = np.concatenate((near[moving], score), axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :ids.shape[1]]
        near[moving] = every[rows, best]
        ids[moving] = np.concatenate((own, np.where(known, -1, found)), axis=1)[rows, best]
        opened[moving] = np.concatenate((seen, known), axis=1)[rows, best]
        moving = moving[~opened[moving].all(axis=1)]
    return ids[:, :beam], near[:, :beam]


def _spread(vectors: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Up to LINKS of the ``others`` of each node, nearest first, leaving out those nearer to one
    already chosen than to the node, so that links also lead out of dense groups; free places
    then go to the nearest ones left out."""
    near = _similarity(vectors, vectors[nodes], others)
    near[others < 0] = -2
    order = np.argsort(-near, axis=1, kind="stable")
    others, near = np.take_along_axis(others, order, 1), np.take_along_axis(near, order, 1)
    between = np.empty((*others.shape, others.shape[1]), dtype=np.float32)
    for part in range(0, len(others), SCORED):
        own = vectors.take(others[part:part + SCORED], axis=0)
        between[part:part + SCORED] = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(others.shape, dtype=bool)
    for k in range(others.shape[1]):
        closest = np.where(chosen[:, :k], between[:, k, :k], -3).max(axis=1, initial=-3)
        chosen[:, k] = (near[:, k] > closest) & (near[:, k] > -2)
    first = np.argsort(np.where(chosen, 0, 1) + np.where(near > -2, 0, 2), axis=1, kind="stable")[:, :LINKS]
    kept = np.take_along_axis(others, first, 1)
    return np.where(np.take_along_axis(near, first, 1) > -2, kept, -1)


def _padded(groups: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups and a row of up to ``width`` values for each, filled up with -1."""
    order = np.argsort(groups, kind="stable")
    nodes, start = np.unique(groups[order], return_index=True)
    place = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
    table = np.full((len(nodes), width), -1, dtype=np.int32)
    fits = place < width
    table[np.searchsorted(nodes, groups[order][fits]), place[fits]] = values[order][fits]
    return nodes, table


class SmallWorld:
    """The graph: ``vectors`` of length 1 and one table of links per level."""

    links = LINKS

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.levels: list[np.ndarray] = levels or []
        if levels is None:
            sizes = [len(vectors)]
            while sizes[-1] > BATCH:
                sizes.append(-(-sizes[-1] // THINNING))
            for size in reversed(sizes):
                self._build_level(size)

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Where the searches of the lowest level built so far begin."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for links in self.levels[:0:-1]:
            entries, _ = _nearest(self.vectors, links, queries, entries, OPENED_AT_ONCE)
        return entries

    def _build_level(self, size: int) -> None:
        links = np.full((size, LINKS), -1, dtype=np.int32)
        self.levels.insert(0, links)
        first = 0
        while first < size:
            new = np.arange(first, min(size, first + min(BATCH, max(first, 64))), dtype=np.int32)
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -3)
            others = new[np.argsort(-among, axis=1)[:, :LINKS]]
            others = np.where(others == new[:, None], -1, others)
            if first:
                found, _ = _nearest(self.vectors, links, self.vectors[new], self._entries(self.vectors[new]), BEAM)
                others = np.concatenate((others, found), axis=1)
            links[new] = _spread(self.vectors, new, others)
            to = links[new]
            back, proposed = _padded(to[to >= 0], np.repeat(new, LINKS)[(to >= 0).ravel()], LINKS)
            for part in range(0, len(back), BATCH):
                nodes = back[part:part + BATCH]
                both = np.concatenate((links[nodes], proposed[part:part + BATCH]), axis=1)
                both.sort(axis=1)
                both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
                links[nodes] = _spread(self.vectors, nodes, both)
            first = int(new[-1]) + 1

    def links_in_parts(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) with a similarity of about ``least`` or more, a part at a time, so
        that large groups need no more memory than small ones.

        A query whose beam holds nothing else may have more of them than the beam is wide;
        it is compared with every node, as are all queries if the beam has room for every node.
        """
        least -= 1e-5
        for first in range(0, len(queries), BATCH):
            own = np.asarray(queries[first:first + BATCH], dtype=np.float32)
            full = np.ones(len(own), dtype=bool)
            if beam < len(self.vectors):
                ids, near = _nearest(self.vectors, self.levels[0], own, self._entries(own), beam)
                full = (near >= least).all(axis=1)
                row, column = np.nonzero((near >= least) & ~full[:, None])
                yield row + first, ids[row, column].astype(np.int64)
            many = np.flatnonzero(full)
            for part in range(0, len(many), COMPARED):
                rows = many[part:part + COMPARED]
                row, column = np.nonzero(own[rows] @ self.vectors.T >= least)
                yield rows[row] + first, column

    def linked(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of :meth:`links_in_parts` at once."""
        none = np.zeros(0, dtype=np.int64)
        return tuple(map(np.concatenate, zip((none, none), *self.links_in_parts(queries, least, beam))))

    def _probes(self, least: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that lie just within reach of random nodes, and how many links each has.

        Large groups fill their beams and are compared in full, so more probes follow until
        ``wanted`` of them have fewer links than that, or every node has had its probe.
        """
        pick = np.random.default_rng(len(self.vectors))
        order, close = pick.permutation(len(self.vectors)), min(1.0, least + 0.01)
        probes, links, few = [], [], 0
        for first in range(0, len(order), wanted):
            near = self.vectors[order[first:first + wanted]]
            aside = pick.standard_normal(near.shape).astype(np.float32)
            aside -= np.einsum("qd,qd->q", aside, near)[:, None] * near
            aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-9)[:, None]
            made = close * near + np.sqrt(1 - close * close) * aside
            count = (made @ self.vectors.T >= least - 1e-5).sum(axis=1)
            kept = (count < BEAM) | (first == 0)
            probes.append(made[kept])
            links.append(count[kept])
            few += int((count < BEAM).sum())
            if few >= wanted:
                break
        return np.concatenate(probes), np.concatenate(links)

    def audited_beam(self, least: float, recall: float, probes: int = 512) -> int:
        """The first beam, doubling from BEAM, that finds on average at least ``recall`` of the
        links of a probe; room for every node if that takes more than WIDEST_BEAM.

        Each probe counts the same, however many links it has, and those that were compared
        with every node do not count, so a large group cannot hide what small ones lose.
        """
        queries, links = self._probes(least, probes)
        beam = BEAM
        while beam <= WIDEST_BEAM and beam < len(self.vectors):
            found = np.concatenate([
                np.bincount(self.linked(part, least, beam)[0], minlength=len(part))
                for part in (queries[i:i + COMPARED] for i in range(0, len(queries), COMPARED))])
            searched = (links > 0) & ((links < beam) | (found < links))
            if not searched.any() or (found[searched] / links[searched]).mean() >= recall:
                return beam
            beam *= 2
        return len(self.vectors)
