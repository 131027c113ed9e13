"""Licence notices against a plain search in Python."""

import re

from officina.llm import license_scan
from tests.llm.rows import TEXTS, documents

# Texts made up for the test.
NOTICES = [
    (20, "x " * 23 + "CC-BY y all\nrights RESERVED " + "z " * 50 + "cc by"),
    (21, "Licensed under the Apache License, Version 2.0."), (22, "by cc all reserved rights"),
    (23, "GNU General Public License " * 40), (24, "cc. by " * 100), (25, "ccby général public license"),
    (26, "2.0 of version; license apache, the word under the LICENSED"), (27, "licensed under apache"),
]


def _plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        labels |= {label} if at else set()
    more = set(labels)
    for templates, part in ((license_scan.NOTICES, 0.9), (license_scan.LICENSES, 0.6)):
        for notice, label in templates.items():
            own = [w.decode() for w in license_scan.words_of(notice)]
            step, own = license_scan.step_of(len(own)), set(own)
            if any(len(own & set(words[i:i + 2 * step])) >= part * len(own) for i in range(0, len(words), step)):
                more.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)), ",".join(sorted(more)))


def test_labels_and_places_match_a_plain_search(spark):
    texts = TEXTS + NOTICES
    docs = documents(spark, texts).selectExpr("monotonically_increasing_id() row_id", "doc_id", "text")
    found = license_scan.scan_licenses(docs).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == \
        sorted(((i, *_plain(t)) for i, t in texts), key=str)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_whole_licenses_are_found_without_their_first_sentence(spark):
    # Licence texts among made-up words, at every place in a block, and texts that only share some words.
    texts, wanted = [], []
    for license, label in license_scan.LICENSES.items():
        rest = re.split(r"(?:conditions are met:|conditions:|with the License\.)", license, maxsplit=1)[1]
        for before in range(0, 400, 37):
            texts.append("word " * before + rest + " more" * (before % 90))
            wanted.append(label)
        texts.append(" ".join(rest.split()[:len(rest.split()) // 3]))
        wanted.append("")
    docs = documents(spark, list(enumerate(texts))).selectExpr("monotonically_increasing_id() row_id", "doc_id", "text")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs, notices={}).collect()}
    assert found == dict(enumerate(wanted))
    assert {i: _plain(t)[-1] for i, t in enumerate(texts) if wanted[i]}.items() <= found.items()
