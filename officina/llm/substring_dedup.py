"""Remove text that repeats an earlier passage, by suffix sorting over all documents.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier. Suffixes
are sorted with the difference-cover algorithm, and neighbours in that order are
compared. So that no task sorts all text, windows are first dealt out by an anchor: of the
``GRAM``-byte strings inside a window the one with the smallest hash. Equal windows
have equal anchors and meet in one task, and windows whose anchor occurs only once need
no sorting.

Long copies are settled before that: where the ``LONG`` bytes from an anchor on also occur
earlier, all windows within them repeat. What is left to sort are first occurrences
that someone still needs, short repeats and the ends of long ones. Where one anchor still
has more pieces than a task should sort, their windows are compared by digest instead.

Anchors that a sample of the documents shows often are dealt to several tasks. Each of
these settles the copies it sees and leaves the first of them open, so the sample decides
how the work is spread, never what is found.

Documents are ordered by doc_id, nulls last; a row that repeats a whole other row, doc_id
included, is the same document. Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import read_table
from officina.llm.suffix_order import suffix_array
from officina.session import materialize

WINDOW = 100
GRAM = 40
LONG = 256
# Rows, and bytes of text, that a task works on at a time; groups are never cut. Texts that
# fit into a processor's cache are sorted faster.
ROWS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 256
# Windows of a text whose anchors are found at a time; this takes about 100 bytes of memory each.
PART = 1 << 20
# Pieces of text with one anchor that a task sorts; windows of more are compared by digest.
SORTED_PIECES = 1 << 15
# An anchor goes to one more task for every SEEN_PER_TASK times that it occurs in about
# SAMPLED_DOCUMENTS documents.
SAMPLED_DOCUMENTS = 5_000
SEEN_PER_TASK = 25
ANCHOR = ("gram", "far", "doc", "mark", "at")

_PLACE = np.uint64((1 << 28) - 1)
_BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of strings made of one that ``left`` covers, ``width`` long, and one of ``right``."""
    mixed = left[:max(0, len(right) - width)] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed + right[width:width + len(mixed)]


def anchors(data: bytes, windows: int | None = None) -> tuple[np.ndarray, ...]:
    """For each anchor of the first ``windows`` windows, or of all: its place, the first and last
    window it stands for, the hash of its gram and that of the long string from it on, 0 where
    the text ends before."""
    if len(data) < WINDOW:
        return (np.zeros(0, dtype=np.int64),) * 5
    hashes = {1: _BYTE_HASHES[np.frombuffer(data, dtype=np.uint8)]}
    for width in (1, 2, 4, 8, 16, 32, 64, 128):
        hashes[2 * width] = _joined(hashes[width], hashes[width], width)
    grams = _joined(hashes[32], hashes[8], 32)
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    reach = WINDOW - GRAM + 1
    for step in (1, 2, 4, 8, 16, reach - 32):
        least = np.minimum(least[:-step], least[step:])
    place = (least[:windows] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    place, last = place[first], np.r_[first[1:], len(place)] - 1
    far = np.zeros(len(data), dtype=np.uint64)
    far[:len(hashes[LONG])] = hashes[LONG] | np.uint64(1)
    return place, first, last, grams[place].view(np.int64), far[place].view(np.int64)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str], size) -> Iterator[pa.Table]:
    """Rows sorted by ``keys`` in pieces of at least ``size`` that end with a group."""
    held: list[pa.RecordBatch] = []
    weight = 0
    for batch in batches:
        held.append(batch)
        weight += size(batch)
        if weight >= 1 and batch.num_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            values = [table[k].to_numpy() for k in keys]
            full = np.flatnonzero(np.logical_or.reduce([v != v[-1] for v in values]))
            if len(full):
                yield table.slice(0, full[-1] + 1)
                held = table.slice(full[-1] + 1).to_batches()
                weight = sum(map(size, held))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most TEXTS_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _anchor_rows(found: list[tuple]) -> pa.RecordBatch:
    """One row per anchor, for parts of texts with their ``doc``, ``mark``, start and anchors."""
    count = [len(a[0]) for *_, a in found]
    doc, mark, start = (np.repeat(np.array(c, dtype=np.int64), count) for c in list(zip(*found))[:3])
    place, first, last, gram, far = (np.concatenate(c).astype(np.int64) for c in zip(*(a for *_, a in found)))
    # One number for the place and how far before it its windows begin and end.
    at = start + place << 14 | (place - first) << 7 | (place - last)
    return _batch(gram=gram, far=far, doc=doc, mark=mark, at=at)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts, long ones taken a part at a time.

    A part goes on for as far as its last window's anchor looks ahead. An anchor whose windows
    lie in two parts gets a row for each.
    """
    found, held = [], 0
    for batch in _few_texts(batches):
        for doc, mark, text in zip(batch["doc"].to_numpy(), batch["mark"].to_numpy(), batch["text"]):
            data = memoryview(text.as_buffer() or b"")
            for start in range(0, len(data) - WINDOW + 1, PART):
                part = data[start:start + PART + WINDOW + LONG]
                found.append((doc, mark, start, anchors(part, PART)))
                held += len(part)
                if held >= PART:
                    yield _anchor_rows(found)
                    found, held = [], 0
    if found:
        yield _anchor_rows(found)


def _dealt_anchors(docs: DataFrame) -> DataFrame:
    """All anchors of ``docs``, and the number of ``tasks`` that share each one's gram."""
    found = lambda rows: rows.mapInArrow(_find_anchors, "gram long, far long, doc long, mark long, at long")
    sample = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count())), seed=0)
    # The sample bounds the size of this table, so it can be broadcast.
    often = found(sample).groupBy("gram").agg(
        F.floor(F.count("*") / SEEN_PER_TASK).alias("more")).where("more > 0")
    return found(docs).join(F.broadcast(often), "gram", "left").select(
        *ANCHOR, (F.coalesce("more", F.lit(0)) + 1).alias("tasks"))


def _later(*columns: np.ndarray) -> np.ndarray:
    """Which rows are equal to another in all but the last three columns and come after the
    first such row by those three."""
    order = np.lexsort(columns[::-1])
    rows = [c[order] for c in columns]
    new = np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in rows[:-3]])] if len(order) else order > 0
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.empty(len(order), dtype=bool)
    later[order] = np.logical_or.reduce([c != c[head] for c in rows[-3:]])
    return later


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose gram occurs again, and whether their long string occurs earlier in this task.

    Rows come sorted by all columns. Only one is kept from batch to batch, however often a
    gram occurs: the last, as the next one may share its gram. A gram that several tasks
    share counts as occurring again.
    """
    columns = (*ANCHOR, "tasks")
    rows = [np.zeros(0, dtype=np.int64)] * len(columns)
    seen, head = False, None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = [np.r_[r, batch[c].to_numpy()] for r, c in zip(rows, columns)]
        ready = len(rows[0]) - (batch is not None)
        if ready < 1:
            continue
        gram, far, doc, mark, at, tasks = rows
        again = np.r_[seen, gram[1:] == gram[:-1]]
        new = np.r_[head is None, ~again[1:] | (far[1:] != far[:-1])]
        # Where the run of equal long strings began; -1 in an earlier batch, at ``head``.
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        place = (doc, mark, at >> 14)
        first = [np.where(start < 0, h, c[start]) for c, h in zip(place, head or (0, 0, 0))]
        copied = np.logical_or.reduce([c != f for c, f in zip(place, first)]) & (far != 0)
        often = np.flatnonzero((again | np.r_[again[1:], False] | (tasks > 1))[:ready])
        yield _batch(doc=doc[often], mark=mark[often], at=at[often], gram=gram[often], copied=copied[often])
        rows, seen, head = [r[-1:] for r in rows], again[-1], [f[-1] for f in first]


def _open_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, ranges of windows known to repeat (no gram), and per anchor those still open."""
    for table in _groups(batches, ["doc", "mark"], lambda b: b.num_rows / ROWS_AT_ONCE):
        doc, mark, at, gram, copied = (table[c].to_numpy() for c in ("doc", "mark", "at", "gram", "copied"))
        place = at >> 14
        first, last = place - (at >> 7 & 127), place - (at & 127)
        # Documents one after the other on one line, with a gap that no copy reaches over.
        head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])])
        length = np.maximum.reduceat(place, head) + LONG + 1
        base = np.repeat(np.cumsum(length) - length, np.diff(np.r_[head, len(doc)]))
        # All windows within a long copy repeat. Copies that touch make one run, ``start`` to ``end``.
        copy = (base + place)[copied]
        ends = copy + LONG - WINDOW + 1
        new = np.flatnonzero(np.r_[True, copy[1:] > ends[:-1]]) if len(copy) else copy
        start, end = copy[new], ends[np.r_[new[1:], len(copy)] - 1] if len(copy) else copy
        owner = head[np.searchsorted(base[head], start, "right") - 1]
        # What is open of an anchor's windows begins after a run and ends before one.
        bounds = [np.r_[-1, c] for c in (start, end)]
        run = [np.searchsorted(start, base + c, "right") for c in (first, last)]
        low = np.maximum(base + first, bounds[1][run[0]])
        high = np.where(base + last < bounds[1][run[1]], bounds[0][run[1]] - 1, base + last)
        left = low <= high
        join = lambda a, b: np.concatenate((a, b))
        yield _batch(
            doc=join(doc[owner], doc[left]), mark=join(mark[owner], mark[left]),
            first=join(start - base[owner], (low - base)[left]), last=join(end - 1 - base[owner], (high - base)[left]),
            gram=join(np.zeros(len(start), dtype=np.int64), gram[left]),
            open=join(np.zeros(len(start), dtype=bool), np.ones(int(left.sum()), dtype=bool)))


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_texts(batches):
        rows = [(r["gram"], doc, mark, r["first"], text[r["first"]:r["last"] + WINDOW])
                for doc, mark, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc", "mark", "text", "ranges")))
                for r in ranges]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
            names=["gram", "doc", "mark", "first", "piece"])


def repeated_windows(pieces: list[bytes], gram, doc, mark, first) -> np.ndarray:
    """Numbered windows of the joined pieces that repeat an earlier one; true at their start."""
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    length = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    base = np.cumsum(length) - length
    order = suffix_array(text.astype(np.int64) + 1)
    piece = np.searchsorted(base, order, "right") - 1
    whole = order + WINDOW <= base[piece] + length[piece]
    order, piece = order[whole], piece[whole]
    differs = np.ones(len(order), dtype=bool)
    views = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    for part in range(1, len(order), 1 << 16):
        span = slice(part, part + (1 << 16))
        differs[span] = (views[order[span]] != views[order[part - 1:part - 1 + len(order[span])]]).any(axis=1)
    repeats = np.zeros(len(text), dtype=bool)
    repeats[order] = _later(np.cumsum(differs), doc[piece], mark[piece], first[piece] + order - base[piece])
    return repeats


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _groups(_few_texts(batches), ["gram"], lambda b: b.nbytes / BYTES_AT_ONCE):
        pieces = table["piece"].to_pylist()
        gram, doc, mark, first = (table[c].to_numpy() for c in ("gram", "doc", "mark", "first"))
        repeats = repeated_windows(pieces, gram, doc, mark, first)
        length = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        base = np.cumsum(length) - length
        # A piece ends with places where no window starts, so runs do not go over its end.
        runs = np.flatnonzero(np.diff(np.r_[False, repeats, False].astype(np.int8))).reshape(-1, 2)
        owner = np.searchsorted(base, runs[:, 0], "right") - 1
        start = runs[:, 0] - base[owner] + first[owner]
        yield _batch(doc=doc[owner], mark=mark[owner], first=start, last=start + runs[:, 1] - runs[:, 0] - 1)


def _pieces(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The text of open ranges of windows, one row per range."""
    wanted = ranges.groupBy("doc", "mark").agg(F.collect_set(F.struct("gram", "first", "last")).alias("ranges"))
    return docs.join(wanted, ["doc", "mark"]).dropDuplicates(["doc", "mark"]).mapInArrow(
        _cut_pieces, "gram long, doc long, mark long, first long, piece binary")


def _repeats_by_digest(pieces: DataFrame) -> DataFrame:
    """Windows of ``pieces`` that repeat an earlier one, found by their digests.

    The earliest place of each digest is combined before the shuffle, so no task holds all
    pieces of a group.
    """
    start = F.explode(F.sequence(F.lit(0), F.length("piece") - WINDOW)).alias("start")
    windows = pieces.select("doc", "mark", "first", "piece", start).select(
        F.struct("doc", "mark", (F.col("first") + F.col("start")).alias("at")).alias("place"),
        F.unhex(F.md5(F.substring("piece", F.col("start") + 1, F.lit(WINDOW)))).alias("digest"))
    earliest = windows.groupBy("digest").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")
                                             ).where("earliest != latest").drop("latest")
    return windows.join(earliest, "digest").where("place != earliest").select(
        "place.doc", "place.mark", F.col("place.at").alias("first"), F.col("place.at").alias("last"))


def removed_ranges(docs: DataFrame) -> DataFrame:
    """``doc, mark, first, last``: ranges of windows that repeat, for ``doc, mark, text`` rows."""
    often = _dealt_anchors(docs).repartition(
        "gram", F.pmod(F.xxhash64("doc", "at"), "tasks")).sortWithinPartitions(*ANCHOR).mapInArrow(
        _repeated_anchors, "doc long, mark long, at long, gram long, copied boolean")
    ranges = materialize(often.repartition("doc", "mark").sortWithinPartitions("doc", "mark", "at").mapInArrow(
        _open_ranges, "doc long, mark long, first long, last long, gram long, open boolean"), "window_ranges")
    still_open = ranges.where("open")
    sizes = still_open.groupBy("gram").count()
    shared = sizes.where((F.col("count") > 1) & (F.col("count") <= SORTED_PIECES)).select("gram")
    sorted_out = _pieces(docs, still_open.join(shared, "gram", "left_semi")).repartition("gram").sortWithinPartitions(
        "gram").mapInArrow(_sort_pieces, "doc long, mark long, first long, last long")
    removed = ranges.where("not open").select("doc", "mark", "first", "last").union(sorted_out)
    frequent = materialize(sizes.where(F.col("count") > SORTED_PIECES).select("gram"), "frequent_anchors")
    if frequent.isEmpty():
        return removed
    return removed.union(_repeats_by_digest(_pieces(docs, still_open.join(frequent, "gram", "left_semi"))))


def _without(data: bytes, ranges: list | None) -> tuple[bytes, int]:
    """What is left of ``data``, and how many runs were removed."""
    kept, end, runs = [], 0, 0
    for first, last in sorted((r["first"], r["last"] + WINDOW) for r in ranges or ()):
        if first > end or not runs:
            kept.append(data[end:first])
            runs += 1
        end = max(end, last)
    return b"".join((*kept, data[end:])), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_text`` (bytes) for each of ``docs``
    (``doc_id, text``). A null text is empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("mark"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"))
    ranges = removed_ranges(keyed.select("doc", "mark", "text")).groupBy("doc", "mark").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            texts = batch["text"].to_pylist()
            left = [_without(t, r) for t, r in zip(texts, batch["ranges"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                 pa.array((len(t) - len(k) for t, (k, _) in zip(texts, left)), pa.int64()),
                 pa.array((n for _, n in left), pa.int64()), pa.array((k for k, _ in left), pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return keyed.join(ranges, ["doc", "mark"], "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")


def substring_dedup_job(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return remove_repeats(read_table(spark, location, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
