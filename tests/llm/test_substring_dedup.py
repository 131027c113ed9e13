"""Repeated passages against a plain search over all strings."""

import random

import numpy as np
import pyarrow as pa

from officina.llm import substring_dedup
from officina.llm.suffix_order import suffix_array
from tests.llm.rows import TEXTS, documents


def test_suffix_arrays_match_plain_sorting():
    pick = np.random.default_rng(0)
    for n in [*range(12), 50, 301, 1000]:
        for top in (1, 2, 5, 1 << 40):
            text = pick.integers(1, top + 1, n)
            assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def _expected(texts):
    """Kept bytes and number of removed runs per document, documents in order."""
    seen, found = {}, []
    order = sorted(range(len(texts)), key=lambda i: (texts[i][0] is None, texts[i][0] or 0))
    for i in order:
        data = (texts[i][1] or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for start in range(len(data) - 99):
            if seen.setdefault(data[start:start + 100], (texts[i], start)) != (texts[i], start):
                gone[start:start + 100] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((texts[i][0], len(data), len(data) - len(kept), int((np.diff(gone.astype(int)) == 1).sum()
                                                                      + gone[0]), kept))
    return sorted(found, key=str)


def _texts():
    pick = random.Random(2)
    letters = lambda n: "".join(pick.choice("abcdefgh ijké") for _ in range(n))
    passages = [letters(n) for n in (60, 99, 100, 101, 130, 255, 256, 300, 900)]
    texts = [(100 + i, "".join(pick.choice([letters(pick.randint(0, 150)), pick.choice(passages),
                                            pick.choice(passages)[pick.randint(0, 50):]])
                               for _ in range(pick.randint(1, 9)))) for i in range(120)]
    texts += [(300, "ab" * 300), (301, "-" * 700), (302, "-" * 99), (303, "x" + "-" * 400), (304, passages[8] * 3)]
    pick.shuffle(texts)
    return texts


def test_anchors_repeat_alike_in_batches_of_any_size():
    pick = np.random.default_rng(3)
    rows = np.stack([*pick.integers(0, 4, (2, 300)), *pick.integers(0, 9, (2, 300)), pick.integers(0, 5, 300) << 14])
    rows = rows[:, np.lexsort(rows[::-1])]
    found = []
    for size in (1, 7, 300):
        batches = [substring_dedup._batch(**dict(zip(substring_dedup.ANCHOR, rows[:, i:i + size])),
                                          tasks=np.ones(len(rows[0, i:i + size]), dtype=np.int64))
                   for i in range(0, 300, size)]
        found.append([tuple(r.values()) for b in substring_dedup._repeated_anchors(iter(batches)) for r in b.to_pylist()])
    first = {}
    for gram, far, *place in rows.T.tolist():
        first.setdefault((gram, far), place)
    assert found[0] == [(doc, mark, at, gram, far != 0 and first[gram, far] != [doc, mark, at])
                        for gram, far, doc, mark, at in rows.T.tolist()]
    assert found[0] == found[1] == found[2]


def test_long_texts_have_the_same_anchors_in_parts(monkeypatch):
    data = np.random.default_rng(5).integers(97, 101, 5000).astype(np.uint8).tobytes() + b"ab" * 500
    batch = pa.RecordBatch.from_pydict({"doc": [1], "mark": [2], "text": pa.array([data], pa.binary())})
    # Every window with the place and hashes of its anchor.
    windows = lambda: [(r["gram"], r["far"], r["at"] >> 14, w) for b in substring_dedup._find_anchors(iter([batch]))
                       for r in b.to_pylist() for w in range((r["at"] >> 14) - (r["at"] >> 7 & 127),
                                                             (r["at"] >> 14) - (r["at"] & 127) + 1)]
    whole = windows()
    assert [w for *_, w in whole] == list(range(len(data) - 99))
    for part in (1, 64, 1000):
        monkeypatch.setattr(substring_dedup, "PART", part)
        assert windows() == whole


def test_removed_passages_match_a_plain_search(spark, monkeypatch):
    texts = _texts() + [t for t in TEXTS if t[0] != 11]
    for rows, size, pieces, seen, part in ((1 << 17, 1 << 21, 1 << 15, 25, 1 << 20), (20, 3000, 1 << 15, 1000, 333),
                                           (20, 3000, 3, 2, 50)):
        monkeypatch.setattr(substring_dedup, "PART", part)
        monkeypatch.setattr(substring_dedup, "SORTED_PIECES", pieces)
        monkeypatch.setattr(substring_dedup, "SEEN_PER_TASK", seen)
        monkeypatch.setattr(substring_dedup, "ROWS_AT_ONCE", rows)
        monkeypatch.setattr(substring_dedup, "BYTES_AT_ONCE", size)
        found = substring_dedup.remove_repeats(documents(spark, texts)).collect()
        assert sorted(((*tuple(r)[:4], bytes(r.kept_text)) for r in found), key=str) == _expected(texts)
    assert substring_dedup.remove_repeats(documents(spark).limit(0)).count() == 0
