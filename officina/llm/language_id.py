"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of one to three letters of a language, in
order of frequency. A document gets the same kind of list and the language whose
profile it fits best: the out-of-place distance adds up by how many places each of
the document's n-grams is off, with the full length of a profile for a missing one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officina.llm.common import documents_of, numbered, read_table, with_row_id
from officina.session import materialize

UNKNOWN = "und"
PROFILE_GRAMS = 300
# Labelled documents per language that profiles are learned from, about.
TRAINING_DOCUMENTS = 5_000
# Profiles pass through the driver: this many languages of PROFILE_GRAMS n-grams each.
MAX_LANGUAGES = 8_000
_BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters within words, as numbers in ascending order,
    and how often each occurs. Each word counts as if it had a space on either side."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint64)
    keys, counts = [], []
    for start in range(0, len(letters), _BLOCK):
        a = letters[start:start + _BLOCK + 2]
        b, c = a[1:], a[2:]
        one = a[:_BLOCK]
        two = (a[:-1] << np.uint64(21) | b)[:_BLOCK][((a[:-1] > 0) | (b > 0))[:_BLOCK]]
        three = (a[:-2] << np.uint64(42) | b[:-1] << np.uint64(21) | c)[b[:-1] > 0]
        found = np.unique(np.concatenate((one[one > 0], two | np.uint64(1 << 63), three)),
                          return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    if len(keys) == 1:
        return keys[0], counts[0]
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def top_grams(keys: np.ndarray, counts: np.ndarray, length: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in the order of the keys."""
    return keys[np.argsort(-counts, kind="stable")[:length]]


class Profiles:
    """Rank-order profiles of several languages, ready to compare."""

    def __init__(self, grams: dict[str, list[int]], length: int = PROFILE_GRAMS):
        self.length, self.languages = length, sorted(grams)
        own = {k: np.array(v, dtype=np.int64).view(np.uint64) for k, v in grams.items()}
        self.keys = np.unique(np.concatenate([*own.values(), np.array([0], dtype=np.uint64)]))
        self.ranks = np.full((len(self.languages), len(self.keys)), -1, dtype=np.int32)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.keys, own[language])] = np.arange(len(own[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and ``1 - distance / largest possible distance``; equal
        distances go to the first language by name. Texts without a letter get
        ``und`` and 0, as do all texts if there is no profile."""
        top = top_grams(*letter_grams(text), self.length)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.keys, top), len(self.keys) - 1)
        ranks = np.where(self.keys[at] == top, self.ranks[:, at], -1)
        off = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(off.argmin())
        return self.languages[best], float(1 - off[best] / (self.length * len(top)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts per language, summed within each batch."""
    for batch in batches:
        texts: dict[str, list] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts.setdefault(language, []).append(letter_grams(text.as_py()))
        for language, found in texts.items():
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in found]), len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                 pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                   length: int = PROFILE_GRAMS) -> Profiles:
    """Profiles from ``doc_id, text, lang``, for every language that ``docs`` labels.

    Rows without a label or text are left out. About ``documents`` per language are
    used, those with the lowest hash of their doc_id, which bounds the fitting.
    """
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    parts = known.sparkSession.createDataFrame(
        [(r["lang"], documents / r["count"]) for r in counts], "lang string, part double")
    # A hash of the doc_id as a number from 0 to 1; the table of a line per language is broadcast.
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 12) / float(1 << 52)
    sample = known.join(F.broadcast(parts), "lang").where(place <= F.col("part"))
    grams = sample.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    lists = (grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= length)
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
             .collect())
    return Profiles({r["lang"]: [g["gram"] for g in r["grams"]] for r in lists}, length)


def predict_languages(rows: DataFrame, profiles: Profiles) -> DataFrame:
    """``row_id, doc_id, lang_pred, score`` of ``rows`` with ``row_id, doc_id, text``."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["row_id", "doc_id", "lang_pred", "score"])

    return rows.select("row_id", F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "row_id long, doc_id long, lang_pred string, score double")


def held_out(doc_id) -> F.Column:
    """A quarter of the documents, by the checksum of their id; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def least_score(found: DataFrame) -> float:
    """The score below which a text is in none of the learned languages.

    It is half of what 99 of 100 held-out documents reach whose label is predicted (``doc_id, lang,
    lang_pred, score``), to the cent: short or noisy texts stay well above it, letters at random and
    other scripts below. It is 0 if there is no such document.
    """
    right = found.where(held_out(F.col("doc_id")) & (F.col("lang") == F.col("lang_pred")))
    # At most 101 rows, whatever the number of documents.
    counts = sorted(map(tuple, right.groupBy(F.floor(F.col("score") * 100)).count().collect()))
    below, total = 0, sum(n for _, n in counts)
    for cents, n in counts:
        below += n
        if below * 100 >= total:
            return cents / 200
    return 0.0


def keep_identified(docs: DataFrame, min_score: float | None = 0.0) -> DataFrame:
    """``docs`` whose language is recognised with a score of at least ``min_score``.

    Without a minimum (``None``), profiles are learned from three quarters of the documents and
    the rest tells the minimum (see :func:`least_score`). Texts that are null or have no letter go. If no
    document has a label, there is nothing to score the others by and they all stay.
    Columns, ``lang`` included, stay as they are.
    """
    labelled = docs.select("doc_id", "text", "lang")
    profiles = learn_profiles(labelled if min_score is not None else labelled.where(~held_out(F.col("doc_id"))))
    if not profiles.languages:
        # An empty profile fits every text with a letter, with a score of 0.
        profiles, min_score = Profiles({"any": []}), 0.0
    docs = numbered(docs)
    found = predict_languages(docs.select("row_id", "doc.doc_id", "doc.text"), profiles)
    if min_score is None:
        found = materialize(found, "language_scores")
        min_score = least_score(found.join(docs.select("row_id", "doc.lang"), "row_id"))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return documents_of(docs.join(kept.select("row_id"), "row_id", "left_semi"))


def language_id_job(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, with profiles learned from the documents not held out."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(with_row_id(docs, "doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
