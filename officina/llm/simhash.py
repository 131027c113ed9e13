"""Near-duplicate documents by SimHash and a Gray-ordered index of the fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least one of
``d + 1`` blocks of bits. Each block in turn is rotated to the top and the
fingerprints are sorted by the Gray rank of the result, which puts those with a
common top pattern next to each other. The patterns are the upper nodes of an
index: first the whole block, then one byte more per level. Pairs of nodes descend
together, adding up the bits in which their patterns differ, and a pair is dropped
with everything below it as soon as the sum exceeds ``d``.

Only distinct fingerprints enter the index, and a task returns at most one link per
fingerprint and block, to the smallest fingerprint of its group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import documents_of, numbered, read_table, with_row_id
from officina.llm.components import connected_components, merge_groups
from officina.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of one index and node pairs compared at a time; both bound memory,
# and neither leaves anything out.
INDEX_ROWS = 1 << 20
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, repeats included; 0 without words.

    Words are split at ASCII white space and A-Z lower-cased. A bit is set if over
    half of the shingles' XXH64 hashes have it. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32).tolist()
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(joined)]
    shingles = zip(starts, ends[min(shingle_words, len(words)) - 1:])
    digest, ones, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), 0
    while len(hashes := np.fromiter((digest(joined[s:e], SEED) for s, e in
                                     islice(shingles, 1 << 16)), dtype=">u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]),
                             dtype=np.uint64, count=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["doc_id"], pa.array(prints.view(np.int64))],
            names=["row_id", "doc_id", "fingerprint"])


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row_id, doc_id, fingerprint`` of ``rows`` with ``row_id, doc_id, text``, written once."""
    return materialize(rows.select("row_id", F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words),
        "row_id long, doc_id long, fingerprint long"), "fingerprints")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the Gray code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values if bits % 64 == 0 else (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _index_levels(codes: np.ndarray, top_bits: int) -> tuple[list[int], list[np.ndarray]]:
    """Depths in bits, and per depth where each run of equal top patterns starts."""
    depths = [top_bits, *range(top_bits + 8 - top_bits % 8, 65, 8)]
    starts = []
    for depth in depths:
        pattern = codes >> np.uint64(64 - depth)
        starts.append(np.flatnonzero(np.r_[True, pattern[1:] != pattern[:-1]]))
    return depths, starts


def _descend(codes, depths, starts, level, left, right, differing, max_bits) -> Iterator[tuple]:
    """Leaf pairs (positions in ``codes``) below the given node pairs, in slices."""
    if level == len(depths) - 1:
        yield left, right
        return
    ends = np.searchsorted(starts[level + 1], np.r_[starts[level], len(codes)])
    n_left, n_right = ends[left + 1] - ends[left], ends[right + 1] - ends[right]
    total = np.cumsum(n_left * n_right)
    first = 0
    while first < len(left):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        part = slice(first, last)
        counts = n_left[part] * n_right[part]
        pair = np.repeat(np.arange(first, last), counts)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        a = ends[left[pair]] + within // n_right[pair]
        b = ends[right[pair]] + within % n_right[pair]
        bits = np.uint64(64 - depths[level + 1])
        new = (codes[starts[level + 1][a]] ^ codes[starts[level + 1][b]]) >> bits
        new &= np.uint64((1 << (depths[level + 1] - depths[level])) - 1)
        apart = differing[pair] + np.bitwise_count(new)
        near = (apart <= max_bits) & (a <= b)
        yield from _descend(codes, depths, starts, level + 1, a[near], b[near], apart[near], max_bits)
        first = last


def near_links(codes: np.ndarray, top_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` of each other whose top
    ``top_bits`` agree. ``codes`` are distinct and in Gray order."""
    depths, starts = _index_levels(codes, top_bits)
    label, nodes = np.arange(len(codes)), np.arange(len(starts[0]))
    for left, right in _descend(codes, depths, starts, 0, nodes, nodes,
                                np.zeros(len(nodes), dtype=np.uint8), max_bits):
        merge_groups(label, left, right)
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit from the top and width of each of ``max_bits + 1`` blocks."""
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _link_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block and rank; whole groups of a pattern are indexed together."""
    blocks = _blocks(max_bits)

    def links(block: np.ndarray, rank: np.ndarray) -> Iterator[pa.RecordBatch]:
        for number in np.unique(block):
            start, width = blocks[number]
            own = rank[block == number].view(np.uint64)
            ends = near_links(own ^ (own >> np.uint64(1)), width, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_rotated(x, 64 - start).view(np.int64)) for x in ends], names=["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch["block"].to_numpy(), batch["rank"].to_numpy()))
        if sum(len(b) for b, _ in held) >= INDEX_ROWS:
            block, rank = (np.concatenate(x) for x in zip(*held))
            widths = np.array([w for _, w in blocks])[block]
            pattern = rank.view(np.uint64) >> (64 - widths).astype(np.uint64)
            full = np.flatnonzero((block != block[-1]) | (pattern != pattern[-1]))
            cut = full[-1] + 1 if len(full) else 0
            if cut:
                yield from links(block[:cut], rank[:cut])
            held = [(block[cut:], rank[cut:])]
    if held:
        yield from links(*(np.concatenate(x) for x in zip(*held)))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links joining all distinct values of ``fingerprint`` that can reach each
    other in steps of at most ``max_bits`` differing bits."""
    def rank_of(start: int) -> F.Column:
        value = F.col("fingerprint")
        if start:
            value = F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, 64 - start))
        for shift in (1, 2, 4, 8, 16, 32):
            value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
        return value

    tops = F.array(*[F.struct(F.lit(i).alias("block"), rank_of(start).alias("rank"),
                              F.shiftrightunsigned(rank_of(start), 64 - width).alias("pattern"))
                     for i, (start, width) in enumerate(_blocks(max_bits))])
    return (prints.select("fingerprint").distinct().select(F.inline(tops))
            .repartition("block", "pattern").sortWithinPartitions("block", "pattern", "rank")
            .select("block", "rank")
            .mapInArrow(lambda batches: _link_sorted(batches, max_bits), "a long, b long"))


def near_duplicates(rows: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``rows`` (``row_id, doc_id, text``): ``row_id, doc_id, fingerprint,
    component_id, winner_row``.

    ``component_id`` is the smallest doc_id among the documents reachable through
    links, null if none of them has a doc_id; ``winner_row`` is that document's row.
    Texts that are null, empty or blank have fingerprint 0 and link like any other.
    """
    prints = fingerprints(rows, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    nodes = prints.groupBy("fingerprint").agg(first.alias("first"))
    hung = connected_components(fingerprint_links(prints, max_bits))
    nodes = materialize(nodes.join(hung, nodes["fingerprint"] == hung["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")),
        "fingerprint_groups")
    firsts = nodes.groupBy("component").agg(F.min("first").alias("first"))
    groups = nodes.select("fingerprint", "component").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.row_id").alias("winner_row"))
    return prints.join(groups, "fingerprint").select(
        "row_id", "doc_id", "fingerprint", "component_id", "winner_row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    docs = numbered(docs)
    rows = docs.select("row_id", "doc.doc_id", "doc.text")
    kept = near_duplicates(rows, shingle_words, max_bits).where("row_id = winner_row")
    return documents_of(docs.join(kept.select("row_id"), "row_id", "left_semi"))


def simhash_job(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = with_row_id(read_table(spark, location, "documents"), "doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
