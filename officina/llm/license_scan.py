"""Find licence notices in documents by an exact set-similarity join.

Documents are cut into overlapping blocks of words, longer ones for longer templates. A
block matches a template if it holds at least a given part of the template's different words. Words are ordered by
how rare they are in all documents, so that only blocks with one of a template's few
rarest words need to be compared: a match must share a word of both prefixes, the
block must hold enough template words, and enough must follow the first shared one.

Short phrases are templates of which every word is needed; the places where their
words stand side by side are then counted within the matching blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import read_table, with_row_id
from officina.session import materialize

#: Phrases and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Common licence notices and their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
}
#: Whole licence texts and their labels.
LICENSES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
    WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
    OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE
    IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
    LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
    OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
    IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""": "bsd",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License.""": "apache-2.0",
}
CONTAINMENT = 0.9
# A whole text counts even where its first sentence is missing.
LICENSE_CONTAINMENT = 0.6
# The shortest distance between blocks.
STEP = 24

_SPACED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F
                else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other non-ASCII characters; A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


def _codes(text: str | None, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word of the text, -1 for words in no template."""
    words = words_of(text)
    return np.fromiter((numbers.get(w, -1) for w in words), dtype=np.int32, count=len(words))


def word_counts(docs: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in ``text`` over all documents."""
    numbers = {w: i for i, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = _codes(text.as_py(), numbers)
                total += np.bincount(codes[codes >= 0], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return dict.fromkeys(words, 0) | {words[r[0]]: r[1] for r in found}


def step_of(n_words: int) -> int:
    """The distance between the blocks that a template of so many words is compared with.

    Blocks hold twice as many words, so each run of up to ``step + 1`` words lies whole in one.
    """
    step = STEP
    while step + 1 < n_words:
        step *= 2
    return step


def _templates(parts: list[tuple[dict[str, str], float]]) -> list[tuple]:
    """Label, whether it is a phrase, words, words needed and block distance of each template."""
    found = []
    for place, (texts, part) in enumerate(parts):
        for text, label in texts.items():
            words = words_of(text)
            if not words:
                raise ValueError(f"a template has at least one word: {text!r}")
            found.append((label, place == 0, words, ceil(part * len(set(words))), step_of(len(words))))
    return found


def _rare_blocks(docs: DataFrame, numbers: dict[bytes, int], sizes: dict[int, tuple[np.ndarray, int]]) -> DataFrame:
    """Per document its word count and the blocks of each size that may match a template: those that
    hold a word of a template's prefix and as many known words as the least demanding one needs."""
    def blocks(codes: np.ndarray) -> list[dict]:
        found = []
        for step, (rare, least) in sizes.items():
            at = np.flatnonzero((codes >= 0) & rare[codes]) // step
            for i in np.unique(np.concatenate((at, at[at > 0] - 1))).tolist():
                words = codes[i * step:(i + 2) * step].tolist()
                if len(set(words) - {-1}) >= least:
                    found.append({"step": step, "start": i * step, "words": words})
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("step", pa.int32()), ("start", pa.int64()), ("words", pa.list_(pa.int32()))]))
        for batch in batches:
            codes = [_codes(t.as_py(), numbers) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["doc_id"], pa.array(map(len, codes), pa.int64()),
                 pa.array(map(blocks, codes), kind)], names=["row_id", "doc_id", "n_words", "blocks"])

    return materialize(docs.select("row_id", F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "row_id long, doc_id long, n_words long, "
              "blocks array<struct<step: int, start: long, words: array<int>>>"), "license_blocks")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, containment: float = CONTAINMENT,
                  licenses: dict[str, str] | None = None,
                  license_containment: float = LICENSE_CONTAINMENT) -> DataFrame:
    """Licence labels of documents with ``row_id, doc_id, text``; one row per document.

    ``n_base``, ``first_word`` and ``last_word`` are the number of places of all phrases
    and their smallest and largest first word, counted from 0. ``base_labels`` are the
    phrases' labels, ``labels`` also those of the notices and whole licence texts; ``score`` is the largest part
    of a template found in a block that matches it, 0 without one. A null text is empty.
    """
    spark = docs.sparkSession
    templates = _templates([(PHRASES if phrases is None else phrases, 1.0),
                            (NOTICES if notices is None else notices, containment),
                            (LICENSES if licenses is None else licenses, license_containment)])
    vocabulary = sorted({w for _, _, words, _, _ in templates for w in words})
    counts = word_counts(docs, vocabulary)
    numbers = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts[w], w)))}
    rows, sizes = [], {}
    for label, is_phrase, words, need, step in templates:
        rare, least = sizes.get(step, (np.zeros(len(numbers), dtype=bool), need))
        sizes[step] = rare, min(least, need)
        in_order = [numbers[w] for w in words]
        ordered = sorted(set(in_order))
        for place, code in enumerate(ordered[:len(ordered) - need + 1]):
            rare[code] = True
            rows.append((label, is_phrase, in_order, ordered, need, step, code, place))
    prefixes = spark.createDataFrame(rows, "label string, is_phrase boolean, phrase array<int>, "
                                           "template array<int>, need int, step int, code int, place int")

    scanned = _rare_blocks(docs, numbers, sizes)
    blocks = (scanned.select("row_id", F.inline("blocks"))
              .withColumn("known", F.array_sort(F.array_distinct(F.filter("words", lambda w: w >= 0)))))
    near = blocks.select("*", F.posexplode("known").alias("at", "code")).join(prefixes, ["step", "code"]).where(
        (F.size("known") >= F.col("need"))
        & (F.col("at") <= F.size("known") - F.col("need"))
        & (F.least(F.size("template") - F.col("place"), F.size("known") - F.col("at")) >= F.col("need")))
    # A pair that shares several prefix words counts once, at the rarest.
    shared = F.array_intersect("known", "template")
    matches = near.withColumn("shared", shared).where(
        (F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("code")))
    places = F.expr("filter(sequence(1, least(size(words), step)), i -> slice(words, i, size(phrase)) = phrase)")
    matches = matches.withColumn("places", F.when(F.col("is_phrase"), places)).where(
        "not is_phrase or size(places) > 0")
    found = matches.groupBy("row_id").agg(
        F.sum(F.when(F.col("is_phrase"), F.size("places"))).alias("n_base"),
        F.min(F.col("start") + F.array_min("places") - 1).alias("first_word"),
        F.max(F.col("start") + F.array_max("places") - 1).alias("last_word"),
        F.collect_set(F.when(F.col("is_phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max(F.size("shared") / F.size("template")).alias("score"))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))
    return scanned.select("row_id", "doc_id", "n_words").join(found, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base_labels").alias("base_labels"), joined("labels").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan_job(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(with_row_id(read_table(spark, location, "documents"), "doc_id", "text"))
