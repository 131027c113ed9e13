"""Near-duplicate vectors against a full comparison."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from officina.llm import embedding_dedup
from officina.llm.small_world import SmallWorld


def _expected(rows):
    usable = {i: np.array(v, dtype=float) for i, (_, v) in enumerate(rows)
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {i: set() for i in range(len(rows))}
    for i, a in usable.items():
        for j, b in usable.items():
            if i != j and len(a) == len(b):
                a1, b1 = a / np.abs(a).max(), b / np.abs(b).max()
                if a1 @ b1 / np.linalg.norm(a1) / np.linalg.norm(b1) >= 0.9:
                    near[i].add(j)
    found = []
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        smallest = min(ids, default=None)
        found.append((rows[i][0], len(near[i]), smallest, rows[i][0] == smallest))
    return sorted(found, key=str)


def test_groups_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "QUERY_ROWS", 100)
    pick = np.random.default_rng(5)
    rows = [(i, pick.standard_normal(8).tolist()) for i in range(250)]
    rows += [(1000 + i, (np.array(rows[i % 9][1]) + 0.2 * pick.standard_normal(8)).tolist()) for i in range(90)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (2000, None), (2001, []), (2002, [0.0] * 8),
             (2003, [float("nan")] + [1.0] * 7), (2004, [float("inf")] + [1.0] * 7), (2005, [None] + [1.0] * 7),
             (2006, [1e-200] * 8), (2007, [1e200] * 8), (2008, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_dedup.embedding_groups(table)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_recall_of_a_graph_with_a_dense_group():
    pick = np.random.default_rng(1)
    vectors = pick.standard_normal((3000, 32))
    vectors[::4] = vectors[0] + 0.15 * pick.standard_normal((750, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors[:2500])
    left, _ = graph.linked(vectors, 0.9, graph.audited_beam(0.9, 0.98))
    links = (vectors @ vectors[:2500].T >= 0.9).sum(axis=1)
    recall = np.bincount(left, minlength=len(vectors))[links > 0] / links[links > 0]
    assert recall.mean() >= 0.98 and recall[links[links > 0] < 32].mean() >= 0.98


class _MissesSmallGroups(SmallWorld):
    """A search made up for the test: a narrow beam finds the links of large groups only."""

    def linked(self, queries, least, beam):
        left, right = np.nonzero(queries @ self.vectors.T >= least - 1e-5)
        found = (np.bincount(left, minlength=len(queries)) >= 32)[left] | (beam >= self.enough)
        return left[found], right[found]


@pytest.mark.parametrize("part", [0.3, 0.998])
@pytest.mark.parametrize("enough, beam", [(64, 64), (1000, 2000)])
def test_a_large_group_does_not_hide_what_small_ones_lose(part, enough, beam):
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((2000, 32))
    vectors[:int(part * 2000)] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = _MissesSmallGroups(pick.permutation(vectors))
    graph.enough = enough
    assert graph.audited_beam(0.9, 0.98) == beam


def test_a_large_group_of_copies_needs_little_memory():
    """A third of all vectors may be copies of one; their pairs are never held at once."""
    vectors = np.random.default_rng(3).standard_normal((6000, 16))
    vectors[1000:] = vectors[0]
    rows = pd.DataFrame({"row_id": np.arange(6000), "place": np.arange(6000), "embedding": list(vectors)})
    graph = embedding_dedup._build_graph((16, 0), rows, 0.9)
    tracemalloc.start()
    found = embedding_dedup._query(rows[3000:5000], graph, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.n_links[:2000] == 5000).all() and len(found) == 2000 + 5000
    assert (found.other[2000:] == 0).all()
    # All pairs as two columns of numbers would take 160 MB.
    assert peak < 60e6


def test_a_search_holds_the_candidates_of_few_queries_at_once():
    """Vectors may be wide and come twice; queries that move together find what each finds alone."""
    vectors = np.random.default_rng(6).standard_normal((1500, 256))
    vectors[1::3] = vectors[0:1499:3] + 0.2 * vectors[1::3]
    vectors[2::3] = vectors[0:1498:3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors)
    tracemalloc.start()
    left, right = graph.linked(vectors[:1000], 0.9, 32)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for query in range(0, 1000, 97):
        assert set(right[left == query]) == set(graph.linked(vectors[query:query + 1], 0.9, 32)[1])
    # The vectors of all 64 candidates of 1,000 queries would take 65 MB.
    assert peak < 30e6


def test_a_stored_graph_has_small_rows_and_reads_back_whole():
    """Sorting and copying rows of many megabytes would exhaust an executor."""
    vectors = np.random.default_rng(4).standard_normal((1500, 16))
    rows = pd.DataFrame({"row_id": np.arange(1500), "place": np.arange(1500), "embedding": list(vectors)})
    stored = embedding_dedup._build_graph((16, 0), rows, 0.9)
    assert len(stored) == 1500
    assert (stored.vector.str.len() + stored.links.str.len()).max() <= 16 * 8 + 2 * 4 * SmallWorld.links
    built = SmallWorld(embedding_dedup._units(rows)).levels
    read = embedding_dedup._levels(stored.links)
    assert len(built) == len(read) == 2 and all(map(np.array_equal, built, read))
