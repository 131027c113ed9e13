"""Byte-level BPE: texts to token ids, and ids back to bytes.

The vocabulary is a file of base64 tokens with their ranks. The ``tiktoken`` library cuts a
text at the split pattern and merges the bytes of each piece in one pass. Decoding looks ids
up in a table of bytes. A token may end inside a character, so ids are joined as bytes before
they are read as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import read_table

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pieces whose ids are remembered while one text is cut up here; the memory is emptied when it is full.
REMEMBERED_PIECES = 200_000


def _ranks(source: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in source.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank per line."""
    return _ranks(Path(path).read_bytes())


class ByteBpe:
    """Encoder and decoder for one vocabulary; travels to the workers as the content of its file."""

    def __init__(self, source: bytes, pattern: str = SPLIT_PATTERN):
        self._source = source, pattern

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=_ranks(self._source[0]),
                                 special_tokens={})

    @cached_property
    def _texts(self) -> tiktoken.Encoding:
        return self._encoding(self._source[1])

    @cached_property
    def _pieces(self) -> tiktoken.Encoding:
        """The same vocabulary for pieces that are already cut."""
        return self._encoding("(?s:.+)")

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token's start and how many they are."""
        ranks = _ranks(self._source[0])
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        lengths = np.array([*map(len, tokens)], dtype=np.int64)
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths

    def __reduce__(self):
        return _shared, self._source

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        return cls(Path(path).read_bytes(), pattern)

    def _encode_pieces(self, text: str) -> np.ndarray:
        known, found = {}, []
        for match in regex.finditer(self._source[1], text):
            piece = match[0]
            if piece not in known:
                if len(known) >= REMEMBERED_PIECES:
                    known.clear()
                known[piece] = self._pieces.encode_to_numpy(piece)
            found.append(known[piece])
        return np.concatenate(found)

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for a null text."""
        for text in texts:
            try:
                ids = self._texts.encode_to_numpy(text or "")
            except ValueError:
                # The library gives up on about a million white-space characters in a row.
                ids = self._encode_pieces(text)
            yield ids

    def decode(self, ids: Sequence[int] | np.ndarray) -> bytes:
        """The bytes that the ids stand for, whole characters or not."""
        table, starts, lengths = self._bytes
        ids = np.asarray(ids, dtype=np.int64)
        sizes = lengths[ids]
        ends = np.cumsum(sizes)
        return table[np.repeat(starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()

    def offsets(self, ids: Sequence[int] | np.ndarray) -> list[tuple[int, int]]:
        """First and last (exclusive) character that each token has bytes of."""
        starts = (np.frombuffer(self.decode(ids), dtype=np.uint8) & 0xC0) != 0x80
        character = np.cumsum(starts)
        sizes = self._bytes[2][np.asarray(ids, dtype=np.int64)]
        ends = np.cumsum(sizes)
        return [*zip((character[ends - sizes] - 1).tolist(), character[ends - 1].tolist())] if len(sizes) else []


@cache
def _shared(source: bytes, pattern: str) -> ByteBpe:
    """One encoder per worker process."""
    return ByteBpe(source, pattern)


def encode_documents(docs: DataFrame, bpe: ByteBpe, offsets: bool = False,
                     decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for documents with ``doc_id, text``, one row per document.

    With ``offsets`` also the first and last (exclusive) character of each token, with
    ``decoded`` the SHA-256 digest of the bytes that the ids decode to.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(bpe.encode_batch(t.as_py() for t in batch["text"]))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([*found, np.zeros(0, dtype=np.uint32)]).astype(np.int32)
            ends = pa.array(ends, pa.int32())
            columns = {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends, values)}
            if offsets:
                spans = chain.from_iterable(bpe.offsets(ids) for ids in found)
                spans = np.fromiter(chain.from_iterable(spans), dtype=np.int32).reshape(-1, 2)
                columns["offsets"] = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(spans[:, 0]), pa.array(spans[:, 1])], names=["start", "end"]))
            if decoded:
                columns["decoded_sha256"] = pa.array(
                    [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>" + ", offsets array<struct<start: int, end: int>>" * offsets
        + ", decoded_sha256 string" * decoded)


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(doc_ids: pa.Array, found: list[np.ndarray], bpe: ByteBpe) -> pa.RecordBatch:
    digest = lambda parts: pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([*map(len, found)], pa.int64()), digest(ids.astype("<u4").tobytes() for ids in found),
         digest(map(bpe.decode, found))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests of the ids, as little-endian unsigned 32-bit
    numbers, and of the decoded bytes, for rows of :func:`encode_documents`."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _digests(batch["doc_id"], [ids.values.to_numpy() for ids in batch["ids"]], bpe)

    return encoded.mapInArrow(decode, DIGESTS)


def check_round_trip(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """The rows of :func:`decode_documents` for texts that are encoded and decoded in one go, so
    that no ids leave the task."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _digests(batch["doc_id"], list(bpe.encode_batch(t.as_py() for t in batch["text"])), bpe)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(check, DIGESTS)


def byte_bpe_job(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document.

    ``tokenizers`` is the folder of the vocabulary files, by default ``TOKENIZER_DIR``.
    Only the calling process reads it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe.from_file(os.path.join(folder, VOCABULARY))
    return check_round_trip(read_table(spark, location, "documents"), bpe)
