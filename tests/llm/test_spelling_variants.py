"""Spelling variants against edits tried one by one."""

import random

import pytest

from officina.llm import spelling_variants
from tests.llm.rows import documents


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts, times):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= times * n else None
        found[word] = form, n, len(near), form and counts[form]
    rows = set()
    for word, (form, *numbers) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, *numbers))
    return rows


def _counts():
    """Words made up for the test, with a few letters so that many are close."""
    pick = random.Random(4)
    words = {"".join(pick.choice(letters) for _ in range(pick.randint(1, 9)))
             for letters in ("ab", "abc", "aé", "a🙂b") for _ in range(150)}
    chain = {"variants": 5000, "variant": 400, "varant": 30, "varat": 3}
    return {w: pick.choice([1, 1, 2, 3, 20, 20, 300]) for w in sorted(words)} | chain


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_match_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling_variants, "TILE_PAIRS", 500)
    counts = _counts()
    df = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(3)
    rows = list(map(tuple, spelling_variants.spelling_variants(df, times=10).collect()))
    assert len(rows) == len(counts) and set(rows) == _plain(counts, 10)
    assert ("varat", "varant", "variants", 3, 1, 30) in rows
    assert spelling_variants.spelling_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(df, times=1)


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Élan élan ÉLAN9élan"), (2, None), (3, ""), (4, "naïve" * 5000 + " Naïve-naïve"), (None, "élan ab×cd")]
    rows = spelling_variants.count_words(documents(spark, texts), min_letters=4, min_count=2).collect()
    assert sorted(map(tuple, rows)) == [("naïve", 2), ("Élan", 2), ("élan", 3)]
