"""Runs of words that repeat with a period, found from the classes of alike suffixes.

Two places of a text belong to one class while the words from there on agree for long enough.
As that length falls, classes grow together like the trees of Kruskal's algorithm: the pairs
of neighbours in suffix order are united by falling common prefix. Each class keeps its places
in order. When two places become neighbours in it, q words apart, and at least q words from
there on agree, the text repeats with period q from the first one on; no shorter period can
hold, or a place between them would be in the class already. Every run shows up this way
once, at its start.

Only words in windows that occur twice in their text can be part of a run, so the others
are left out before suffixes are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officina.llm.common import row_groups
from officina.llm.suffix_order import suffix_array

# Text whose suffixes are sorted at once, unless one document has more.
GROUP_TEXT = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _repeated_windows(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words also stand elsewhere in the same text.

    Windows are compared by a hash, so a few more places may be named, but none is missed.
    """
    n = len(words)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _FACTOR
    mixed ^= mixed >> np.uint64(29)
    powers = np.cumprod(np.full(n, _FACTOR))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mixed * powers)))
    # The factor is odd, so dividing by its power is multiplying by the inverse's.
    back = np.cumprod(np.full(n, np.uint64(pow(int(_FACTOR), -1, 1 << 64))))
    text = np.searchsorted(ends, np.arange(n), side="right")
    places = np.flatnonzero(np.arange(width, n + 1) <= ends[text[:n - width + 1]])
    hashes = (sums[places + width] - sums[places]) * back[places]
    hashes ^= (hashes >> np.uint64(31)) + text[places].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return np.sort(places[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]])


def _common_prefixes(text: list[int], order: np.ndarray, least: int) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in ``order``.

    Going through the suffixes by place, the next one shares at least all but the first of
    them, as long as those are ``least``, which puts both suffixes in ``order``.
    """
    before = dict(zip(order[1:].tolist(), order[:-1].tolist()))
    rank = dict(zip(order.tolist(), range(len(order))))
    found, shared, last = np.zeros(len(order), dtype=np.int64), 0, -2
    for i in np.sort(order).tolist():
        shared = shared - 1 if i == last + 1 and shared > least else 0
        last = i
        if (j := before.get(i)) is None:
            shared = 0
            continue
        while text[i + shared] == text[j + shared]:
            shared += 1
        found[rank[i]] = shared
    return found


def _neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs from both sorted lists that are next to each other once the lists are one."""
    at, last = 0, len(small) - 1
    for n, place in enumerate(small):
        at = bisect_left(large, place, at)
        if at and (n == 0 or small[n - 1] < large[at - 1]):
            yield large[at - 1], place
        if at < len(large) and (n == last or small[n + 1] > large[at]):
            yield place, large[at]


def _seeds(places: list[int], shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(first, second, shared)`` for places that become neighbours in a class.

    ``places`` are in suffix order; each shares ``shared`` words with the one before it.
    """
    parent, members = list(range(len(places))), [[p] for p in places]

    def root(n: int) -> int:
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return n

    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    for n, common in zip(links.tolist(), shared[links].tolist()):
        large, small = root(n - 1), root(n)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        for first, second in _neighbours(members[large], members[small]):
            yield first, second, common
        parent[small] = large
        if 16 * len(members[small]) < len(members[large]):
            for place in members[small]:
                insort(members[large], place)
        else:
            members[large] += members[small]
            members[large].sort()  # two sorted stretches, which merge in one pass
        members[small] = []


def find_runs(words: np.ndarray, ends: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs in texts that stand one after another.

    ``words`` are numbers that tell words apart, ``ends`` the places where the texts end.
    Rows are sorted by start and period.
    """
    least = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))
    repeated = _repeated_windows(words, ends, least)
    if not len(repeated):
        return np.zeros((0, 3), dtype=np.int64)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[repeated] += 1
    np.subtract.at(edges, repeated + least, 1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1])
    # Each text gets symbols of its own, and so does each gap.
    text = np.searchsorted(ends, kept, side="right")
    symbols = np.unique(text * (int(words.max()) + 1) + words[kept], return_inverse=True)[1] + 1
    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
    symbols = np.insert(symbols, gaps, symbols.max() + 1 + np.arange(len(gaps)))
    place = np.insert(kept, gaps, -1)
    order = suffix_array(symbols)
    wanted = np.zeros(len(words), dtype=bool)
    wanted[repeated] = True
    order = order[(place[order] >= 0) & wanted[place[order]]]
    shared = _common_prefixes([*symbols.tolist(), 0], order, least)

    runs = np.array([(first, second - first + common, second - first)
                     for first, second, common in _seeds(place[order].tolist(), shared, least)
                     if common >= (min_repeats - 1) * (second - first) and second - first + common >= min_length],
                    dtype=np.int64).reshape(-1, 3)
    # A run starts where the word before it breaks the period, or the text begins.
    start, period = runs[:, 0], runs[:, 2]
    begins = np.isin(start, np.concatenate(([0], ends)))
    runs = runs[begins | (words[start - 1] != words[start - 1 + period])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, each text's words as places among them, and where texts end."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    values = lists.flatten().dictionary_encode()
    numbers, ends = values.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(values.dictionary, "").to_numpy(zero_copy_only=False)[numbers] \
        if len(numbers) else np.zeros(0, dtype=bool)
    return values.dictionary, numbers[filled], np.concatenate(([0], np.cumsum(filled)))[ends[1:]]


def _of_texts(texts: pa.Array, min_length: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """Per text its runs and what is left of it."""
    names, words, ends = _words(texts)
    runs = find_runs(words, ends, min_length, min_repeats)
    text = np.searchsorted(ends, runs[:, 0], side="right")
    begins = np.concatenate(([0], ends[:-1]))
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(ends) + 1)), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - begins[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
            names=["start", "length", "period"]))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    kept = np.cumsum(edges)[:-1] == 0
    left = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(left, pa.int32()), names.take(pa.array(words[kept]))), " ")
    return listed, collapsed


def with_periodic_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for documents with ``doc_id, text``, one row per document.

    Words are separated by ASCII white space. A run is a longest stretch with smallest period
    q, of at least ``min_length`` words and ``min_repeats`` times q. ``runs`` lists start (from
    0), length and period by start and period. ``collapsed`` is the text without what
    repeats: each run keeps its first q words, and words are joined by one space. Null and empty texts have
    no runs and collapse to an empty string. ``min_repeats`` is 2 or more.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for start, stop in row_groups(sizes, GROUP_TEXT):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *_of_texts(part["text"], min_length, min_repeats)],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of :func:`with_periodic_runs` its number of runs, the one that repeats most
    often (of equal ones the first), and digests of all runs and of the collapsed text."""
    more = lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    most = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                        F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                                 more).alias("most"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return most.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                       F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
