"""Token files: ids in shuffled, compressed planes, with an index for reading any part.

A file holds the ids of whole documents, one after another, in blocks of a fixed number of
ids. A block is transposed: the first bytes (or bits) of all its ids, then the second ones,
and so on. Such planes compress far better than ids do, above all the high ones. Each plane
is compressed with Zstandard on its own. The file ends in an index of its blocks and documents,
the length of that index and a mark. Every block and the index are followed by a line feed::

    block | block | ... | index, its length as 8 bytes, MARK

The table writer commits the files, so a lost executor leaves no half file behind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officina.llm.common import read_table, row_groups
from officina.llm.word_bpe import VOCABULARY, WordBpe
from officina.session import fresh_dir, materialize

MARK = b"TOKPLANE"
BLOCK_IDS = 1 << 16
# Text that one file holds the ids of, about. A task reads a whole file.
FILE_TEXT = 32 << 20
# Text that is encoded at once, and ids that are read at once, unless one document has more.
GROUP_TEXT, GROUP_IDS = 4 << 20, 1 << 20
TOKENS = "part long, place long, doc_id long, ids binary"


def shuffle_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte or bit planes of 32-bit ids, lowest byte first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(rows, axis=1, bitorder="little").T]
    return [plane.tobytes() for plane in rows.T]


def join_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`shuffle_planes` took apart."""
    rows = [np.frombuffer(plane, dtype=np.uint8) for plane in planes]
    if len(rows) == 32:
        rows = np.packbits(np.stack([np.unpackbits(r, count=n_ids) for r in rows], axis=1), axis=1,
                           bitorder="little").T
    return np.ascontiguousarray(np.stack(list(rows), axis=1)).view("<u4").reshape(-1)


class TokenFileWriter:
    """Turns documents into the sections of one file; each is written with a line feed behind it."""

    def __init__(self, part: int, bits: bool = False, block_ids: int = BLOCK_IDS):
        self._bits, self._size, self._at = bits, block_ids, 0
        self._pack = zstandard.ZstdCompressor(level=3)
        self._left = np.zeros(0, dtype="<u4")
        self._index = {"part": part, "block_ids": block_ids, "blocks": [], "doc_ids": [], "n_tokens": []}

    def _block(self, ids: np.ndarray) -> bytes:
        planes = [self._pack.compress(plane) for plane in shuffle_planes(ids, self._bits)]
        self._index["blocks"].append([self._at, len(ids), *map(len, planes)])
        self._at += sum(map(len, planes)) + 1
        return b"".join(planes)

    def add(self, doc_ids: list[int | None], n_tokens: list[int], ids: np.ndarray) -> Iterator[bytes]:
        """Add documents, given as their ids in a row; yields the blocks that are full."""
        self._index["doc_ids"] += doc_ids
        self._index["n_tokens"] += n_tokens
        ids = np.concatenate((self._left, ids))
        full = len(ids) - len(ids) % self._size
        for start in range(0, full, self._size):
            yield self._block(ids[start:start + self._size])
        self._left = ids[full:].copy()

    def finish(self) -> Iterator[bytes]:
        """The last block and the index."""
        if len(self._left):
            yield self._block(self._left)
        index = self._pack.compress(json.dumps(self._index).encode())
        yield index + len(index).to_bytes(8, "little") + MARK


class TokenFile:
    """Reads any part of a file of :class:`TokenFileWriter`, given its content."""

    def __init__(self, content: bytes):
        if content[-9:-1] != MARK:
            raise ValueError("not a whole token file")
        self._content = memoryview(content)
        end = len(content) - 17
        length = int.from_bytes(content[end:end + 8], "little")
        self._unpack = zstandard.ZstdDecompressor()
        index = json.loads(self._unpack.decompress(content[end - length:end]))
        self.part, self._size, self._blocks = index["part"], index["block_ids"], index["blocks"]
        self.doc_ids = index["doc_ids"]
        #: Where each document's ids start in the file, and where the last one's end.
        self.starts = np.cumsum([0, *index["n_tokens"]], dtype=np.int64)

    def _block(self, number: int) -> np.ndarray:
        at, n_ids, *lengths = self._blocks[number]
        ends = at + np.cumsum([0, *lengths])
        return join_planes([self._unpack.decompress(self._content[a:b]) for a, b in zip(ends, ends[1:])], n_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place of the file to another; reads only the blocks between them."""
        first = start // self._size
        blocks = [self._block(n) for n in range(first, -(-stop // self._size))] if start < stop else []
        return np.concatenate([np.zeros(0, dtype="<u4"), *blocks])[start - first * self._size:][:stop - start]


def write_token_files(docs: DataFrame, bpe: WordBpe, folder: str, end_id: int | None = None,
                      bits: bool = False) -> None:
    """Encode ``doc_id, text`` and write the ids as token files, in ascending order of ``doc_id``.

    Null ids come first; rows with the same id are ordered by a hash of their text, so that
    many of them still spread over files. A null text counts as empty. ``end_id`` is put
    behind each document. ``bits`` stores bit planes instead of byte planes.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = TokenFileWriter(TaskContext.get().partitionId(), bits)
        section = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["section"])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for start, stop in row_groups(sizes, GROUP_TEXT):
                found = bpe.encode(batch["text"][start:stop])
                ends = found.offsets.to_numpy().astype(np.int64)
                ids = found.values.to_numpy()[:ends[-1]]
                if end_id is not None:
                    ids = np.insert(ids, ends[1:], end_id)
                    ends = ends + np.arange(len(ends))
                yield from map(section, out.add(batch["doc_id"][start:stop].to_pylist(),
                                                np.diff(ends).tolist(), ids))
        yield from map(section, out.finish())

    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // FILE_TEXT))
    order = [F.col("doc_id"), F.xxhash64("text")]
    # The text writer adds the line feeds; the cast keeps the bytes as they are.
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, *order)
     .sortWithinPartitions(*order).mapInArrow(write, "section binary")
     .select(F.col("section").cast("string")).write.text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in a folder.

    ``part`` orders the files, ``place`` is where the document's ids start in its file, and
    ``ids`` are its ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_py())
                for start, stop in row_groups(np.diff(file.starts), GROUP_IDS):
                    places = file.starts[start:stop + 1]
                    data = file.ids(*places[[0, -1]].tolist()).tobytes()
                    ends = ((places - places[0]) * 4).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.part] * (stop - start), pa.int64()), pa.array(places[:-1]),
                         pa.array(file.doc_ids[start:stop], pa.int64()),
                         pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                        names=["part", "place", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(read, TOKENS)


def token_files_job(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids as token files, and report what is read back from them.

    Per document ``start``, the number of ids of all documents before it, its number of ids
    with the end id, and their checksum. ``tokenizers`` is the folder of the vocabulary files,
    by default ``TOKENIZER_DIR``; only the calling process reads it.
    """
    bpe = WordBpe.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    folder = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, location, "documents"), bpe, folder, end_id=1)
    found = materialize(read_token_files(spark, folder).select(
        "part", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "tokens_read")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return found.join(files, "part").select(
        "doc_id", (F.col("earlier") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
