"""Source targets and drawn documents."""

import pytest

from officina.llm import mixing
from tests.llm.rows import documents


def test_targets_share_out_the_excess():
    assert mixing.share_targets({"a": 100, "b": 100, None: 100}) == {"a": 200, "b": 500 / 3, None: 250 / 3}
    capped = mixing.share_targets({"a": 10, "b": 1000, "c": 10, "d": 10})
    assert capped["a"] == 20 and capped["d"] == 20
    assert sum(capped.values()) == pytest.approx(1.5 * 1030)
    assert mixing.share_targets({}) == {} and mixing.share_targets({"a": 0}) == {"a": 0}


def _taken(spark, rows):
    """Per source the target, the words taken and the largest document."""
    docs = spark.createDataFrame(rows, "row_id long, doc_id long, source string, text string")
    found = mixing.mix(mixing.sized_documents(docs, "doc_id"))
    sources = {r[0]: r[2] for r in rows}
    by_source = {}
    for r in found.collect():
        assert 0 <= r.copies <= 2
        own = by_source.setdefault(sources[r.row_id], [r.target, 0, 0])
        own[1] += r.copies * r.size
        own[2] = max(own[2], r.size)
    return by_source, sorted(map(tuple, found.select("row_id", "copies").collect()))


def test_taken_words_come_near_the_target(spark, monkeypatch):
    rows = [(i, i, f"s{i % 5}" if i % 7 else None, "w " * (i * 37 % 50)) for i in range(3000)]
    rows += [(3000, None, "alone", "one document"), (3001, None, "silent", None)]
    found, once = _taken(spark, rows)
    for target, taken, largest in found.values():
        assert abs(taken - target) <= largest / 2
    monkeypatch.setattr(mixing, "SLICES", 8)
    monkeypatch.setattr(mixing, "ORDERED_ROWS", 3)
    sliced, again = _taken(spark, rows)
    assert again == once and sliced == found


def test_documents_are_drawn_as_often_as_their_chance_says(spark):
    sizes = [1, 4, 9, 16, 25, 400] * 50
    rows = [(i, i, "s", "w " * n) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "row_id long, doc_id long, source string, text string")
    sized = mixing.sized_documents(docs, "doc_id")
    # The larger share makes the longest documents certain.
    for share, sure in ((0.3, set()), (0.93, {400})):
        needed, certain = share * sum(sizes), set()
        while True:
            rest = [n for n in sizes if n not in certain]
            rate = (needed - sum(n for n in sizes if n in certain)) / sum(n ** 1.5 for n in rest)
            if rate * max(rest) ** .5 <= 1:
                break
            certain.add(max(rest))
        taken, seeds = dict.fromkeys(sizes, 0), 12
        for seed in range(seeds):
            for r in mixing.mix(sized, seed=seed, weights=(1.0,), share=share).where("copies > 0").collect():
                taken[r.size] += 1
        for n, times in taken.items():
            chance = 1 if n in certain else rate * n ** .5
            assert abs(times / (50 * seeds) - chance) < 0.1
        assert certain == sure and all(taken[n] == 50 * seeds for n in sure)


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
