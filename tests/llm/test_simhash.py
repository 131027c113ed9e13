"""SimHash fingerprints and groups against brute force."""

import random
import re

import numpy as np
import xxhash

from officina.llm import simhash
from officina.llm.components import connected_components
from tests.llm.rows import TEXTS, documents


def _plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, linked):
    """Smallest member reachable from each value."""
    found = {}
    for value in values:
        seen, todo = {value}, [value]
        while todo:
            near = [v for v in values if v not in seen and linked(todo[-1], v)]
            todo.pop()
            seen.update(near)
            todo += near
        found[value] = min(seen)
    return found


def test_fingerprints_match_the_definition():
    for _, text in TEXTS:
        assert simhash.fingerprint(text) == _plain_fingerprint(text)
    long_text = " ".join(str(i % 1013) for i in range(70_000))
    assert simhash.fingerprint(long_text) == _plain_fingerprint(long_text)


def _close_values(seed, n):
    pick = random.Random(seed)
    values = {0, 1, (1 << 64) - 1}
    while len(values) < n:
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 6)):
            values.add(value)
            for _ in range(pick.randint(1, 5)):
                value ^= 1 << pick.randrange(64)
    return sorted(values)


def test_links_join_exactly_the_close_fingerprints(spark, monkeypatch):
    for max_bits, at_once in ((3, 1 << 22), (3, 7), (5, 100)):
        monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", at_once)
        monkeypatch.setattr(simhash, "INDEX_ROWS", 50)
        values = _close_values(at_once, 600)
        signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
        prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
        links = [(a % 2**64, b % 2**64) for a, b in
                 simhash.fingerprint_links(prints, max_bits).collect()]
        expected = _groups(values, lambda a, b: (a ^ b).bit_count() <= max_bits)
        edges = {v: {v} for v in values}
        for a, b in links:
            edges[a].add(b)
            edges[b].add(a)
        assert _groups(values, lambda a, b: b in edges[a]) == expected


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_groups_and_kept_documents(spark):
    docs = documents(spark)
    prints = [(i, _plain_fingerprint(t)) for i, t in TEXTS]
    expected = _groups({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for i, p in prints:
        ids = smallest.setdefault(expected[p], [])
        ids += [i] if i is not None else []
    rows = docs.selectExpr("monotonically_increasing_id() row_id", "doc_id", "text")
    found = simhash.near_duplicates(rows).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.fingerprint % 2**64, r.component_id) for r in found) == \
        sorted(((i is None, i or 0), p, min(smallest[expected[p]], default=None)) for i, p in prints)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(smallest)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
