"""Periodic runs against a search over every period and start."""

import hashlib
import random

import numpy as np
import pytest

from officina.llm import periodic_runs
from tests.llm.rows import TEXTS, documents


def _plain(words, min_length, min_repeats):
    """Longest stretches for each period, shortest periods first."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(min_length, min_repeats * q) and (i, length) not in found:
                found[i, length] = q
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    """Made up for the test: stretches that repeat, with a word changed here and there."""
    pick = random.Random(5)
    for _ in range(400):
        words = []
        for _ in range(pick.randint(1, 5)):
            unit = [pick.choice("abcdé") for _ in range(pick.choice([1, 2, 3, 5, 8, 20]))]
            words += (unit * pick.randint(1, 30))[:pick.randint(1, 120)]
            if pick.random() < .5:
                words[pick.randrange(len(words))] = "x"
        yield words


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (2, 2), (10, 2), (5, 4)])
def test_runs_of_joined_texts_match_plain_search(min_length, min_repeats):
    texts = list(_texts())
    codes = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}))}
    ends = np.cumsum([len(t) for t in texts])
    runs = periodic_runs.find_runs(np.array([codes[w] for t in texts for w in t]), ends, min_length, min_repeats)
    begins = [0, *ends.tolist()]
    expected = [(begin + start, length, q) for begin, words in zip(begins, texts)
                for start, length, q in _plain(words, min_length, min_repeats)]
    assert len(expected) > 300 and list(map(tuple, runs.tolist())) == expected


def test_documents_and_digests(spark):
    spaces = [" ", "\n", "\t \r", "\x0b", "\x0c"]
    texts = [(100 + n, " " * (n % 2) + "".join(w + spaces[(i + n) % 5] for i, w in enumerate(words)))
             for n, words in enumerate(_texts())]
    texts += TEXTS + [(999, "ha " * 5000), (1000, "a\x85b\xa0c " * 30)]
    found = periodic_runs.with_periodic_runs(documents(spark, texts))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected, digests = [], []
    for i, text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _plain(words, 24, 3)
        left = _collapse(words, runs)
        expected.append((i, runs, left))
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digests.append((i, len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                        digest("".join("%d,%d,%d\n" % r for r in runs)), digest(left)))
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, periodic_runs.run_digests(found).collect()), key=str) == sorted(digests, key=str)
    assert periodic_runs.run_digests(periodic_runs.with_periodic_runs(documents(spark).limit(0))).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.with_periodic_runs(documents(spark), min_repeats=1)
