"""Typed loading of the network tables.

Every table is read with its declared schema, never inferred, so that a job sees
the same types whatever the file format, and Parquet scans prune columns and
push filters down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS

# Null needs a sign of its own, as empty strings are written as such.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_SUFFIX = {"parquet": ".parquet", "csv": ".csv", "json": ".json", "orc": ".orc"}


def table_path(location: str, name: str, fmt: str = "parquet",
               suffix: str | None = None) -> str:
    """Where table ``name`` lives under ``location``: ``{location}/{name}{suffix}``."""
    ext = _SUFFIX.get(fmt, "") if suffix is None else suffix
    return f"{location.rstrip('/')}/{name}{ext}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               suffix: str | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", True).option("mode", "FAILFAST")
    return reader.load(table_path(location, name, fmt, suffix))


class Tables:
    """The network tables of one location, read lazily and once each.

    Attribute access (``tables.ventes``) returns the typed DataFrame. Nothing is
    read until an action runs, and only the columns a job selects are scanned.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet",
                 suffix: str | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.location, name,
                                            self.fmt, self.suffix)
        return self._frames[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        copy = Tables(self.spark, self.location, self.fmt, self.suffix)
        copy._frames = dict(self._frames)
        copy._frames.update(frames)
        return copy

    def items(self, names: Iterable[str]):
        return [(name, self[name]) for name in names]


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                suffix: str | None = None) -> Tables:
    """Open the tables stored under ``location`` in ``fmt`` (Parquet, CSV, JSON, ORC)."""
    return Tables(spark, location, fmt, suffix)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Wrap DataFrames built elsewhere (for example in a test) as a table set."""
    tables = Tables(spark, "<memory>")
    tables._frames = dict(frames)
    return tables
