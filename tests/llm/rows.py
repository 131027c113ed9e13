"""Small document rows made up for the tests: nulls, repeats, odd and long texts."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, digest string"

_STORY = " ".join(f"word{i % 97}x{i % 13}" for i in range(400))

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, "The  quick\tbrown fox jumps over the lazy\n\ndog."),
    (3, None), (4, ""), (5, " \n "), (6, "a"), (None, "a"), (None, "null id only"),
    (7, _STORY), (8, _STORY + " end"), (9, _STORY.upper()), (9, _STORY.upper()),
    (10, "naïve café 的 🙂 " * 30), (11, "x" * 200_000), (12, "一二三四五"),
    (-5, "The quick brown fox jumps over the lazy dog."), (13, "### $$$ 123"),
]


def documents(spark, texts=TEXTS):
    """Documents with two further columns whose names operators use themselves."""
    rows = [(i, t, "en" if n % 3 else None, f"src{n % 3}" if n % 4 else None,
             len(t or ""), f"r{n}", "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
