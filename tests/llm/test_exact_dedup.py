"""Exact deduplication against a plain grouping in Python."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from officina.llm import exact_dedup
from officina.llm.common import with_row_id
from officina.session import materialize
from tests.llm.rows import TEXTS, documents


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_perfect_hash_is_minimal_and_checked():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    levels = exact_dedup.build_perfect_hash(digests)
    slots = exact_dedup.perfect_slots(levels, digests)
    assert sorted(slots) == list(range(5000))
    assert exact_dedup.build_perfect_hash([]) == []
    assert len(exact_dedup.perfect_slots(levels, [b"\0" * 32])) == 1


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 3)
    monkeypatch.setattr(exact_dedup, "TASK_ROWS", 2)
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[_plain(text)].append(i)
    found = exact_dedup.exact_duplicates(documents(spark)).collect()
    assert len(found) == len(TEXTS)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for row in found:
        ids = by_digest[bytes(row.digest)]
        known = [i for i in ids if i is not None]
        assert row.keep_id == (min(known) if known else None)
        assert row.group_size == len(ids)
        assert not row.kept or row.doc_id == row.keep_id
        kept[bytes(row.digest)] += row.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_history_keeps_its_winners_and_new_texts_group_separately(spark):
    def rows(texts):
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        return materialize(with_row_id(docs, "doc_id", exact_dedup.text_digest(docs.text)
                                       .alias("digest")), "digests")

    history = exact_dedup.build_history(rows([(7, "old"), (8, "old"), (9, "other")]))
    new = rows([(1, "old"), (2, "new"), (3, "new"), (4, "alone")])
    found = {r.doc_id: (r.keep_id, r.group_size)
             for r in exact_dedup.mark_repeats(new, history).collect()}
    assert found == {1: (7, 2), 2: (2, 2), 3: (2, 2), 4: (4, 1)}


def test_drop_keeps_columns_and_one_row_per_text(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(_plain(r.text) for r in kept.collect()) == sorted({_plain(t) for _, t in TEXTS})
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_random_bytes_do_not_match_a_slot():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(100)]
    levels = exact_dedup.build_perfect_hash(digests)
    other = [hashlib.sha256(f"-{i}".encode()).digest() for i in range(100)]
    slots = exact_dedup.perfect_slots(levels, other)
    assert slots.max() < 100 and np.all(slots >= -1)
