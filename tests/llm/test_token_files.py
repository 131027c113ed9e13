"""Token files: exact round trips, and ids as the library gives them for whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from officina.llm import token_files, word_bpe
from officina.llm.token_files import TokenFile, TokenFileWriter
from tests.llm.rows import TEXTS, documents


@pytest.fixture(scope="module")
def encoders():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return word_bpe.WordBpe.from_file(path), lambda text: plain.encode(text or "", add_special_tokens=False).ids


def test_ids_match_the_library_on_odd_strings(encoders, monkeypatch):
    bpe, plain = encoders
    pick = random.Random(3)
    letters = ["ab", "a b", "é ", "- ", "的是", "0 1", "\n \t", "🙂a", "aA'sl", "\x00\x85\x1c", "ÀÉßÿ×÷",
               "é É", "\xa0µªº²a", "'S'rEx", "İΣς a"]
    texts = ["".join(pick.choice(some) for _ in range(pick.randint(0, 40)))
             for some in [*letters, "".join(letters)] for _ in range(100)]
    texts += [t for _, t in TEXTS] + ["<|endoftext|> a", "b<|startoftext|>", None]
    expected = list(map(plain, texts))
    assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == expected
    monkeypatch.setattr(word_bpe, "REMEMBERED_PIECES", 5)
    assert bpe.encode(pa.array(texts, pa.large_string())[7:]).to_pylist() == expected[7:]
    assert bpe.encode(pa.array([], pa.string())).to_pylist() == []


def test_new_words_reach_the_library_in_few_texts(encoders, monkeypatch):
    bpe, plain = encoders
    sizes, encode_all = [], word_bpe._encode_all
    monkeypatch.setattr(word_bpe, "_encode_all",
                        lambda tokenizer, texts: sizes.append(len(texts)) or encode_all(tokenizer, texts))
    text = " ".join(f"qx{a}{b}é" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")
    assert bpe.encode(pa.array([text])).to_pylist() == [plain(text)]
    assert sum(sizes) < 20


@pytest.mark.parametrize("bits", [False, True])
def test_any_part_of_a_file_can_be_read(bits):
    pick = np.random.default_rng(1)
    sizes = [0, 1, 9, 10, 11, 0, 35]
    ids = pick.integers(0, 1 << 32, sum(sizes), dtype=np.uint32)
    out = TokenFileWriter(4, bits, block_ids=10)
    parts = [*out.add([3, None, 5], sizes[:3], ids[:10]), *out.add([5, 6, 7, 8], sizes[3:], ids[10:]), *out.finish()]
    content = b"".join(part + b"\n" for part in parts)
    file = TokenFile(content)
    assert (file.part, file.doc_ids, file.starts.tolist()) == (4, [3, None, 5, 5, 6, 7, 8], np.cumsum([0, *sizes]).tolist())
    for start in range(len(ids) + 1):
        for stop in range(start, len(ids) + 1):
            assert (file.ids(start, stop) == ids[start:stop]).all()
    with pytest.raises(ValueError):
        TokenFile(content[:-3])


def test_documents_are_read_back_in_order(spark, encoders, tmp_path, monkeypatch):
    bpe, plain = encoders
    texts = TEXTS + [(None, f"null {i}") for i in range(5)]
    for bits, end in ((False, [7]), (True, [])):
        folder = str(tmp_path / f"tokens-{bits}")
        token_files.write_token_files(documents(spark, texts), bpe, folder, end_id=end[0] if end else None, bits=bits)
        rows = token_files.read_token_files(spark, folder).orderBy("part", "place").collect()
        keys = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
        assert keys == sorted(keys)
        assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows), key=str) == \
            sorted(((i, plain(t) + end) for i, t in texts), key=str)
    empty = str(tmp_path / "empty")
    token_files.write_token_files(documents(spark).limit(0), bpe, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_report_of_a_whole_table(spark, encoders, tiny_dir):
    start, expected = 0, []
    for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array([*encoders[1](r.text), 1], dtype="<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files_job(spark, tiny_dir).collect())) == expected
