"""Language identification on held-out documents."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from officina.llm import language_id
from tests.llm.rows import documents


def test_grams_match_a_plain_count(monkeypatch):
    text = "Ab1 é的 aB\n" * 5
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    keys, counts = language_id.letter_grams(text)
    plain = Counter()
    letters = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    for n in (1, 2, 3):
        for i in range(len(letters) - n + 1):
            gram = letters[i:i + n]
            if gram.strip() and (n < 3 or gram[1] != " "):
                plain[gram] += 1
    assert sorted(counts) == sorted(plain.values()) and np.all(np.diff(keys) > 0)


def test_held_out_accuracy(spark, sf_dir):
    found = language_id.language_id_job(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right, n = found.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.95


def test_odd_rows(spark):
    docs = documents(spark)
    profiles = language_id.learn_profiles(docs)
    assert profiles.languages == ["en"]
    assert profiles.predict(None) == profiles.predict("12 ##") == (language_id.UNKNOWN, 0.0)
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where("text rlike '\\\\p{L}'").count()
    assert language_id.keep_identified(docs.limit(0)).count() == 0
    without = docs.withColumn("lang", F.lit(None).cast("string"))
    for least in (0.0, 0.5):
        assert sorted(language_id.keep_identified(without, least).select("n_chars").collect()) == \
            sorted(docs.where("text rlike '\\\\p{L}'").select("n_chars").collect())
    unlabelled = language_id.learn_profiles(docs.where("lang is null"))
    assert unlabelled.predict("text") == (language_id.UNKNOWN, 0.0)


def test_texts_in_no_learned_language_go(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: other scripts, letters at random, and no letter.
    foreign = ["一二三四五" * 9, "Ωκεανός και γη", "zqxj kqzv wxqz jjkq vvxz qkzj" * 3, "12 ##", None]
    odd = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], docs.schema)
    kept = language_id.keep_identified(docs.union(odd), min_score=None)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where("text rlike '\\\\p{L}'").count()


def test_distances_match_a_plain_comparison():
    for text in ("x", "ab", "hello you", "été là"):
        # Spell the profiles with the text's own n-grams, so that some are found.
        top = language_id.top_grams(*language_id.letter_grams(text), 4).view(np.int64).tolist()
        own = {"a": top[::-1], "b": [7, 5, *top[:1]], "c": top[1:2]}
        profiles = language_id.Profiles(own, length=4)
        off = {name: sum(abs(grams.index(g) - i) if g in grams else 4 for i, g in enumerate(top))
               for name, grams in own.items()}
        best = min(off, key=lambda name: (off[name], name))
        assert profiles.predict(text) == (best, 1 - off[best] / (4 * len(top)))
