"""The pipeline as a whole on made-up documents."""

import hashlib
import os

import pytest

import corpus_pipeline
from tests.llm.rows import TEXTS, documents


def test_stages_follow_each_other(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, TEXTS + [(1000 + i, f"document number {i} " * (i % 9 + 1)) for i in range(60)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    digests = {hashlib.sha256(r.text.encode()).hexdigest() for r in docs.where("text is not null").collect()}
    assert encoded and all(r.ids and r.decoded_sha256 in digests for r in encoded)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    # A stage may read another's result before it is written.
    chained = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        chained = stage(spark, chained, str(tmp_path))
        assert chained.columns == docs.columns
    assert chained.count() > 0
