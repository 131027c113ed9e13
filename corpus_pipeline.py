"""Turn the documents table into an encoded training mix, stage by stage.

Every stage reads all documents that the one before it kept. Its result is written as
Parquet before the next stage begins, so a failed run can start again from the last
written stage. The tables that a stage works with go when the next one begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from officina.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from officina.session import WorkingTables, fresh_dir

_last: list[WorkingTables] = []


def _stage(work: Callable) -> Callable:
    """Let a stage own its working tables, and remove those of the stage before, unless the
    documents still read them."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        still_read = " ".join(docs.inputFiles()) if _last else ""
        for tables in [t for t in _last if not any(folder in still_read for folder in t.folders)]:
            _last.remove(tables)
            tables.release()
        with WorkingTables(spark).collect() as tables:
            result = work(spark, docs, sf_dir)
        _last.append(tables)
        return result
    return run_stage


@_stage
def keep_identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled documents are in."""
    return language_id.keep_identified(docs, min_score=None)


@_stage
def drop_repeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share of the words."""
    return mixing.mixed_documents(docs)


@_stage
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, beside a digest of the bytes that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    return byte_bpe.encode_documents(docs, byte_bpe.ByteBpe.from_file(path), decoded=True)


STAGES = [
    ("language_id", keep_identified_language),
    ("exact_dedup", drop_repeated_texts),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
