"""Spelling variants: rare words that are one edit away from a far more frequent one.

Two different words are one inserted, deleted or replaced letter apart if their common prefix
and common suffix together reach the longer word's length minus one. Either the prefix then
covers the first half of the longer length or the suffix covers the second, so words are
dealt out by both halves. What shares a half is laid out as padded matrices of code
points, and blocks of words are compared with each other as a whole. Groups of more than one
block are split into tiles, one for each pair of blocks, so that no task holds a whole group.
Tiles return counts and the best neighbour of each word, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officina.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_WORDS = 2048
# Pairs that are compared at once.
TILE_PAIRS = 1 << 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TILE = ["longer", "side", "half", "first", "second"]


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, letters: str = LETTERS) -> DataFrame:
    """``word, n``: unbroken runs of ``letters`` in the column ``text``, lower-cased from A to Z only.

    Runs with fewer than ``min_letters`` code points and words that occur fewer than
    ``min_count`` times are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([{letters}]{{{min_letters},}})"))
    return (docs.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _tiles(words: DataFrame) -> DataFrame:
    """Each word once for every tile that it takes part in, with its block there."""
    length = F.length("word")
    halves = lambda m: [F.struct(m.alias("longer"), F.lit(0).alias("side"), F.left("word", F.floor(m / 2)).alias("half")),
                        F.struct(m.alias("longer"), F.lit(1).alias("side"), F.right("word", F.ceil(m / 2)).alias("half"))]
    dealt = words.select("word", "n", F.explode(F.array(*halves(length), *halves(length + 1))).alias("h")) \
        .select("word", "n", "h.*")
    large = dealt.groupBy("longer", "side", "half").count().where(F.col("count") > BLOCK_WORDS).select(
        "longer", "side", "half", F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks)
    return (dealt.join(large, ["longer", "side", "half"], "left")
            .withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("longer", "side", "half", F.least("block", "other").alias("first"),
                    F.greatest("block", "other").alias("second"), "block", "word", "n"))


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of rows, the number of leading columns in which they agree."""
    alike = np.ones((len(left), len(right)), dtype=bool)
    found = np.zeros(alike.shape, dtype=np.uint16)
    for a, b in zip(left.T, right.T):
        alike &= a[:, None] == b
        if not alike.any():
            break
        found += alike
    return found


def _code_points(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as matrices of code points, from the left and from the right."""
    forward = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)
    lengths = (forward != 0).sum(axis=1)
    column = lengths[:, None] - 1 - np.arange(width)
    return forward, np.where(column >= 0, np.take_along_axis(forward, np.maximum(column, 0), axis=1), 0)


def near_pairs(words: np.ndarray, blocks: np.ndarray, longer: int, side: int) -> np.ndarray:
    """Rows ``(i, j)`` of the words one edit apart in one tile, each pair in both directions.

    Only pairs count whose longer word has ``longer`` code points, and if the words share their
    ends (``side`` 1) only those that don't also share the first half. If the tile has
    two blocks, only pairs between them count.
    """
    forward, backward = _code_points(words, longer)
    full = np.flatnonzero(forward[:, -1] != 0)
    found = [np.zeros((0, 2), dtype=np.int64)]
    step = max(1, TILE_PAIRS // len(words))
    for start in range(0, len(full), step):
        rows = full[start:start + step]
        prefix = _agreeing(forward[rows], forward)
        near = prefix + _agreeing(backward[rows], backward) >= longer - 1
        near &= prefix < (longer // 2 if side else longer)
        if blocks.min() < blocks.max():
            near &= blocks[rows][:, None] != blocks
        i, j = np.nonzero(near)
        pairs = np.stack((rows[i], j), axis=1)
        # Two words of full length meet in both directions already.
        found += [pairs, pairs[forward[j, -1] == 0][:, ::-1]]
    return np.concatenate(found)


def _compare(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words per word of each tile: how many, and the most frequent one, for sorted tiles."""
    rest = None
    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        words = np.array(table["word"].to_pylist(), dtype=object)
        n, blocks, longer, side = (table[c].to_numpy() for c in ("n", "block", "longer", "side"))
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                pairs.append(near_pairs(words[a:b], blocks[a:b], int(longer[a]), int(side[a])) + a)
        i, j = np.concatenate(pairs).T
        # Words of a tile are in order, so the earlier of equally frequent ones comes first.
        order = np.lexsort((j, -n[j], i))
        i, j = i[order], j[order]
        word, first, count = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        return pa.RecordBatch.from_arrays([pa.array(words[word], pa.string()), pa.array(count, pa.int64()),
                                           pa.array(words[best], pa.string()), pa.array(n[best])], schema=schema)

    for batch in tiles:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        changed = np.zeros(len(table) - 1, dtype=bool)
        for name in TILE:
            changed |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(changed) + 1))
        # The last tile may go on in the next batch.
        rest = table.slice(starts[-1])
        yield compare(table.slice(0, starts[-1]), starts)
    if rest is not None and len(rest):
        yield compare(rest, np.array([0, len(rest)]))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, root`` where a root may have a further one.

    Each round doubles the steps taken; counts grow with each step, so chains are short.
    """
    roots = materialize(forms, "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "spelling_roots")


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Group the spellings among ``word, n``, one row per different word.

    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them (of
    equal ones the first by code point) if it occurs at least ``times`` times as often, else
    null, and ``form_n`` its count. ``root`` is where the forms lead from word to word, and the word
    itself if it has none. ``times`` is over 1. Words are neither null nor empty.
    """
    if times <= 1:
        raise ValueError("a form is more frequent than its variants")
    words = materialize(counts.select("word", F.col("n").cast("long")), "spelling_words")
    near = (_tiles(words).repartition(*TILE).sortWithinPartitions(*TILE, "word")
            .mapInArrow(_compare, "word string, near long, form string, form_n long")
            .groupBy("word").agg(F.sum("near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")))
    accepted = F.col("best.form_n") >= times * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(accepted, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("best.form_n")).alias("form_n")), "spellings")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
