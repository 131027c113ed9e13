"""Row numbers that stay put, and the tables the operators read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.session import materialize


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def with_row_id(df: DataFrame, *columns) -> DataFrame:
    """The given columns behind a unique ``row_id``.

    The numbers hold only for one evaluation: write the result, or what is derived
    from it, before using them twice.
    """
    return df.select(F.monotonically_increasing_id().alias("row_id"), *columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once as ``row_id`` and one struct ``doc`` of all its columns.

    The struct keeps the columns apart from those an operator adds, whatever
    their names, and scans of it still read only the fields they use.
    """
    return materialize(with_row_id(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns])
                                   .alias("doc")), "numbered")


def documents_of(rows: DataFrame) -> DataFrame:
    """The original columns of :func:`numbered` rows."""
    return rows.select("doc.*")


def row_groups(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges that cover all rows, of about ``most`` in size unless one row has more."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])
