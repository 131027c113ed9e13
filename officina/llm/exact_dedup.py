"""Exact deduplication against a perfect-hash index of the texts seen so far.

The history is the set of distinct text digests, each with the row that stays (its
winner) and the number of its rows. It is cut into shards by a hash of the digest.
A shard's digests get a minimal perfect hash: bit arrays in which a digest owns the
first position that no other digest of its level shares. The rank of that position
is the slot, and the slots hold the full digests, the winners and the sizes. A
lookup compares the whole digest in its slot, so a text that the history lacks is
always recognised; such rows are grouped among themselves.

Very frequent texts: sizes are combined before the shuffle, and a shard that many
rows look up is copied to several tasks, each of which serves a part of the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import documents_of, numbered, read_table, with_row_id
from officina.session import materialize

# Digests per shard and looked-up rows per task. Both bound the memory of one task.
SHARD_DIGESTS = 16_384
TASK_ROWS = 65_536

_SLOTS = "shard long, levels array<binary>, digests binary, winners binary, rows binary, sizes binary"
_FOUND = "row_id long, doc_id long, digest binary, winner_row long, keep_id long, group_size long"
# Stands for a null doc_id in the slots, which hold plain 64-bit numbers.
_NO_ID = np.iinfo(np.int64).min


def text_digest(text) -> F.Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")),
                                           r"[\x20\x09-\x0D]+", " "), 256))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest, given as four 64-bit words, falls in a level's bit array."""
    step = np.uint64(2 * level + 1)
    mixed = words[:, level % 4] * step + words[:, (level + 1) % 4]
    mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.int64)


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def build_perfect_hash(digests: list[bytes]) -> list[np.ndarray]:
    """Bit arrays, one per level, that give each distinct digest a position of its own."""
    rest, levels = _words(digests), []
    while len(rest):
        bits = np.zeros(2 * len(rest) + 1, dtype=bool)
        at = _positions(rest, len(levels), len(bits))
        alone = np.bincount(at, minlength=len(bits)) == 1
        bits[at[alone[at]]] = True
        levels.append(bits)
        rest = rest[~alone[at]]
    return levels


def perfect_slots(levels: list[np.ndarray], digests: list[bytes]) -> np.ndarray:
    """Each digest's slot; -1 if no level holds it. A digest outside the set may
    still get a slot, so callers compare the digest stored there."""
    words = _words(digests)
    slots, open_rows, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _positions(words[open_rows], level, len(bits))
        hit = bits[at]
        slots[open_rows[hit]] = start + np.cumsum(bits)[at[hit]] - 1
        open_rows, start = open_rows[~hit], start + int(bits.sum())
    return slots


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    digests = list(rows["digest"])
    levels = build_perfect_hash(digests)
    order = np.argsort(perfect_slots(levels, digests))
    column = lambda name, missing: rows[name].fillna(missing).astype("int64").to_numpy()[order]
    return pd.DataFrame({
        "shard": [key[0]],
        "levels": [[len(b).to_bytes(8, "little") + np.packbits(b).tobytes() for b in levels]],
        "digests": [b"".join(digests[i] for i in order)],
        "winners": [column("keep_id", _NO_ID).tobytes()],
        "rows": [column("winner_row", 0).tobytes()],
        "sizes": [column("group_size", 0).tobytes()]})


def _groups(rows: DataFrame) -> DataFrame:
    """Per digest: the row with the smallest doc_id (nulls last, then row_id) and the size."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    return rows.groupBy("digest").agg(first.alias("w"), F.count("*").alias("group_size")).select(
        "digest", F.col("w.doc_id").alias("keep_id"), F.col("w.row_id").alias("winner_row"),
        "group_size")


def build_history(rows: DataFrame) -> DataFrame:
    """Index of ``rows`` (``row_id``, ``doc_id``, ``digest``): one row per shard."""
    groups = materialize(_groups(rows), "digest_groups")
    shards = max(1, -(-groups.count() // SHARD_DIGESTS))
    return materialize(
        groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_build_shard, _SLOTS)
        .withColumn("shards", F.lit(shards)), "digest_index")


def _look_up(key: tuple, rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    rows = rows[["row_id", "doc_id", "digest"]].reset_index(drop=True)
    found = np.zeros(len(rows), dtype=bool)
    winner = keep = size = np.zeros(len(rows), dtype=np.int64)
    if len(index) and len(rows):
        shard = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b[8:], dtype=np.uint8),
                                count=int.from_bytes(b[:8], "little")).astype(bool)
                  for b in shard["levels"]]
        slots = perfect_slots(levels, list(rows["digest"]))
        stored = np.frombuffer(shard["digests"], dtype="<u8").reshape(-1, 4)
        found = (slots >= 0) & (stored[slots] == _words(rows["digest"])).all(axis=1)
        winner, keep, size = (np.frombuffer(shard[c], dtype=np.int64)[slots]
                              for c in ("rows", "winners", "sizes"))
    number = lambda values, known: pd.Series(values).astype("Int64").where(known)
    return rows.assign(winner_row=number(winner, found), keep_id=number(keep, found & (keep != _NO_ID)),
                       group_size=number(size, found))


def look_up(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with ``winner_row``, ``keep_id`` and ``group_size`` of their text in the
    history; rows whose text it lacks have null there."""
    shards = history.agg(F.max("shards")).first()[0]
    if shards is None:
        return rows.select("row_id", "doc_id", "digest", *[
            F.lit(None).cast("long").alias(c) for c in ("winner_row", "keep_id", "group_size")])
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    copies = rows.groupBy("shard").agg(
        F.ceil(F.count("*") / F.lit(TASK_ROWS)).alias("copies"))
    asked = rows.join(copies, "shard").withColumn(
        "part", F.pmod(F.xxhash64("row_id"), F.col("copies"))).drop("copies")
    served = history.join(copies, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies", "shards")
    return asked.groupBy("shard", "part").cogroup(served.groupBy("shard", "part")) \
        .applyInPandas(_look_up, _FOUND)


def mark_repeats(rows: DataFrame, history: DataFrame) -> DataFrame:
    """One row per row of ``rows``: ``row_id, doc_id, digest, keep_id, group_size, kept``.

    ``rows`` must be a written table. A text of the history keeps the history's
    winner. Other texts are grouped among ``rows``: the smallest doc_id stays, a null
    doc_id counts as the largest, and of rows that repeat a doc_id one stays.
    """
    found = materialize(look_up(rows, history), "digest_lookups")
    fresh = found.where("winner_row is null").select("row_id", "doc_id", "digest")
    fresh = fresh.join(_groups(fresh), "digest")
    columns = ["row_id", "doc_id", "digest", "keep_id", "group_size",
               (F.col("row_id") == F.col("winner_row")).alias("kept")]
    return found.where("winner_row is not null").select(*columns).union(fresh.select(*columns))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents repeat an earlier one, for a table with ``doc_id`` and ``text``.

    A null text counts as empty. See :func:`mark_repeats` for the columns.
    """
    rows = materialize(with_row_id(docs, "doc_id", text_digest(F.col("text")).alias("digest")),
                       "digests")
    return mark_repeats(rows, build_history(rows))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat a text; all columns stay as they are."""
    docs = numbered(docs)
    rows = materialize(docs.select("row_id", "doc.doc_id", text_digest(F.col("doc.text"))
                                   .alias("digest")), "digests")
    kept = mark_repeats(rows, build_history(rows)).where("kept").select("row_id")
    return documents_of(docs.join(kept, "row_id", "left_semi"))


def exact_dedup_job(spark: SparkSession, location: str) -> DataFrame:
    """Which documents repeat another's text, and which document stays for each text."""
    return exact_duplicates(read_table(spark, location, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
