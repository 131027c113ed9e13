"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
import time

import pytest
import regex
import tiktoken

from officina.llm import byte_bpe
from tests.llm.rows import TEXTS, documents


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    return byte_bpe.ByteBpe.from_file(path), plain


def test_ids_match_tiktoken_on_odd_strings(vocabulary):
    bpe, plain = vocabulary
    pick = random.Random(3)
    letters = ["ab", "a", "a b", "é ", "- ", "的是", "0 1", "\n \t", "🙂a", "aA'sl", "=-", "xyz 　 ", "\x00\x85"]
    texts = ["".join(pick.choice(some) for _ in range(pick.randint(0, 60)))
             for some in letters for _ in range(300)]
    texts += [t or "" for _, t in TEXTS] + ["<|endoftext|>", "a" * 5000, "\n" * 3000]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        assert ids.tolist() == plain.encode_ordinary(text)
        assert bpe.decode(ids.tolist()) == text.encode()


def merged_by_rank(piece, ranks):
    """The tokens of a piece: join the neighbours of lowest rank until none can be joined."""
    parts = [bytes([b]) for b in piece.encode()]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_ids_are_those_of_merging_by_rank(vocabulary):
    bpe, plain = vocabulary
    pick = random.Random(5)
    ranks = plain._mergeable_ranks
    texts = ["".join(pick.choice("aeinrst éñ的是🙂'1\n") for _ in range(80)) for _ in range(200)]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        pieces = regex.findall(byte_bpe.SPLIT_PATTERN, text)
        assert ids.tolist() == [i for piece in pieces for i in merged_by_rank(piece, ranks)]


def test_over_a_million_spaces_in_a_row(vocabulary, monkeypatch):
    bpe, _ = vocabulary
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 3)
    start, gap, end = "one two, one 的 two", " " * 1_500_000, " three one"
    ids = next(bpe.encode_batch([start + gap + end]))
    # The last space of a gap belongs to the word behind it.
    assert ids.tolist() == [i.item() for part in bpe.encode_batch([start, gap, end]) for i in part]


def test_rare_words_take_little_more_time_than_the_library(vocabulary):
    bpe, plain = vocabulary
    pick = random.Random(7)
    texts = [" ".join("".join(pick.choices("aeioubdklmnrst", k=8)) for _ in range(500)) for _ in range(200)]

    def seconds(encode):
        start = time.process_time()
        encode()
        return time.process_time() - start

    library = min(seconds(lambda: [*map(plain.encode_ordinary, texts)]) for _ in range(3))
    assert seconds(lambda: [*bpe.encode_batch(texts)]) < 3 * library + 0.1


def test_offsets_cover_split_characters(vocabulary):
    bpe, _ = vocabulary
    text = "naïve 🙂 的"
    ids = next(bpe.encode_batch([text]))
    offsets = bpe.offsets(ids.tolist())
    assert offsets[0][0] == 0 and offsets[-1][1] == len(text)
    assert all(a[1] in (b[0], b[0] + 1) for a, b in zip(offsets, offsets[1:]))
    assert bpe.offsets([]) == []


def test_documents_round_trip(spark, vocabulary, monkeypatch):
    bpe, plain = vocabulary
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 5)
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark), bpe), bpe)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for i, text in TEXTS:
        ids = plain.encode_ordinary(text or "")
        expected.append((i, len(ids), digest(b"".join(n.to_bytes(4, "little") for n in ids)),
                         digest((text or "").encode())))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    direct = byte_bpe.check_round_trip(documents(spark), bpe)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(expected, key=str)
    assert byte_bpe.encode_documents(documents(spark).limit(0), bpe).count() == 0
    for row in byte_bpe.encode_documents(documents(spark), bpe, offsets=True).collect():
        assert [tuple(o) for o in row.offsets] == bpe.offsets(row.ids)
