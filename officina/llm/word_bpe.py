"""BPE with word ends: texts to token ids, each different word encoded once.

The vocabulary ignores case and white space, so a text's ids are those of its words in a
row. Words are told apart in whole Arrow columns, and only pieces that a worker has not met
before go through the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
# Pieces whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_PIECES = 250_000
# Texts that the library encodes at once; what it returns for each takes far more memory than the ids.
BATCH_TEXTS = 2_000
# Pieces that are put in one text for the library, which takes longer over many short texts.
TEXT_PIECES = 100
# Words of these characters only are lower-cased and cut here. Others, whose composition or
# case depends on Unicode tables, are left whole to the library.
PLAIN_WORD = "^[\x00-\x7FÀ-ÿ]*$"
# The vocabulary's own split pattern, for lower-cased plain words.
PIECE = "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-zß-öø-ÿ0-9]+"


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _lists(rows: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
        np.fromiter((i for row in rows for i in row), dtype=np.int32, count=ends[-1])))


def _encode_all(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    parts = [_lists([e.ids for e in tokenizer.encode_batch_fast(texts[n:n + BATCH_TEXTS], add_special_tokens=False)])
             for n in range(0, len(texts), BATCH_TEXTS)]
    return pa.concat_arrays([_lists([]), *parts])


def _gather(rows: pa.ListArray, picked: pa.ListArray) -> pa.ListArray:
    """Per list of row numbers, those rows joined."""
    found = rows.take(picked.values)
    ends = found.offsets.to_numpy()[picked.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)


def _numbered(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """The different values in the lists, and the lists as places among them."""
    values = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return values.dictionary, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.indices)


class WordBpe:
    """Encoder for one vocabulary; travels to the workers as text."""

    def __init__(self, source: str):
        self._source = source
        self._forget()

    def _forget(self) -> None:
        # The empty piece has no ids.
        self._known, self._ids = pa.array([""]), _lists([[]])

    def __reduce__(self):
        return _shared, (self._source,)

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        return cls(Path(path).read_text("utf-8"))

    @cached_property
    def _whole(self) -> Tokenizer:
        """The library's encoder; strings that look like special tokens are ordinary text."""
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _bare(self) -> Tokenizer:
        """The same encoder for pieces that are already cut and spelled, with spaces between them."""
        return Tokenizer.from_str(json.dumps(json.loads(self._source) | {
            "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Whether each id is the last one of a piece."""
        model = json.loads(self._source)["model"]
        ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        ends[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        return ends

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        names = pieces.to_numpy(zero_copy_only=False).tolist()
        # No piece has a space, so those between the pieces are left as they are.
        spelling = {byte: char for byte, char in enumerate(byte_characters()) if byte != ord(" ")}
        texts = [" ".join(names[n:n + TEXT_PIECES]).encode().decode("latin-1").translate(spelling)
                 for n in range(0, len(names), TEXT_PIECES)]
        ids = _encode_all(self._bare, texts).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        places = pc.index_in(pieces, self._known)
        if len(self._known) + places.null_count > REMEMBERED_PIECES:
            self._forget()
            places = pc.index_in(pieces, self._known)
        if places.null_count:
            new = pieces.filter(places.is_null())
            numbers = pa.array(np.arange(len(self._known), len(self._known) + len(new), dtype=np.int32))
            places = pc.replace_with_mask(places, places.is_null(), numbers)
            self._known = pa.concat_arrays([self._known, new])
            self._ids = pa.concat_arrays([self._ids, self._encode_new(new)])
        return self._ids.take(places)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for a null text."""
        words, places = _numbered(pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null("")))
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        cut = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PIECE, r"\0 ")
        pieces, in_word = _numbered(pc.ascii_split_whitespace(cut))
        others = _encode_all(self._whole, words.filter(pc.invert(plain)).to_pylist())
        # Plain words first, then the others: where each word went.
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        where = np.empty(len(order), dtype=np.int32)
        where[order] = np.arange(len(order), dtype=np.int32)
        ids = pa.concat_arrays([_gather(self._encode_pieces(pieces), in_word), others])
        return _gather(ids.take(pa.array(where)), places)


@cache
def _shared(source: str) -> WordBpe:
    """One encoder per worker process."""
    return WordBpe(source)
